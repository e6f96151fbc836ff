"""Load the sources into the base tables, and build the wide trip table from them."""

import dataclasses
from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.config import TableSpec
from kerbside.operators.conversion import convert_lenient, read_converted
from kerbside.operators.dedupe import clean_rows
from kerbside.operators.enrichment import BaseTables, Lookups, enrich, prepare_lookups
from kerbside.operators.reshape import union_all, with_all_columns
from kerbside.operators.validation import audit
from kerbside.session import cached, map_concurrently
from kerbside.sources.files import read_source
from kerbside.sources.warehouse import (
    Commit,
    SchemaChangeError,
    Warehouse,
    range_partition_by_time,
)
from kerbside.tables import AIR_QUALITY, BASE_TABLES, TRIPS, WEATHER, WIDE_TRIPS, ZONES


@dataclass(frozen=True)
class LoadStats:
    """Row counts for a table load: rows read from the source, and rows dropped as invalid or duplicate."""

    table_name: str
    source_rows: int
    invalid_rows: int = 0
    repeated_rows: int = 0


def build_warehouse(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Rebuild the base tables and the wide table, and return a row count reconciliation for each."""
    load_stats = load_clean_tables(warehouse, specs)
    build_wide_table(warehouse)
    load_stats.append(LoadStats(WIDE_TRIPS, warehouse.table(TRIPS).commit().rows_after))
    return union_all(_reconcile_row_counts(warehouse, stats) for stats in load_stats)


def ingest_table(
    warehouse: Warehouse, spec: TableSpec, change_schema: bool = False
) -> Commit:
    """Overwrite a table with its source data, converted to the target types but not cleaned."""
    typed_df = read_converted(warehouse.spark, spec)
    return warehouse.table(spec.name).replace(
        typed_df, "ingest", change_schema=change_schema
    )


def load_clean_tables(
    warehouse: Warehouse, specs: Iterable[TableSpec]
) -> list[LoadStats]:
    """Overwrite each table with its cleaned source data, without staging the uncleaned rows first."""
    return map_concurrently(
        warehouse.spark, lambda spec: _load_clean_table(warehouse, spec), specs
    )


def read_base_tables(warehouse: Warehouse) -> BaseTables:
    return BaseTables(*(warehouse.read(name) for name in BASE_TABLES))


def read_lookups(warehouse: Warehouse) -> Lookups:
    return prepare_lookups(
        warehouse.read(ZONES), warehouse.read(WEATHER), warehouse.read(AIR_QUALITY)
    )


def build_wide_table(warehouse: Warehouse) -> Commit:
    """Rebuild the wide table from the stored base tables, which must already be cleaned."""
    wide_df = enrich(warehouse.read(TRIPS), read_lookups(warehouse))
    return warehouse.table(WIDE_TRIPS).replace(wide_df, "enrich", change_schema=True)


def _load_clean_table(warehouse: Warehouse, spec: TableSpec) -> LoadStats:
    """Clean and load one table.

    Missing optional columns are reported and loaded as null. Missing key or required columns raise
    ``SchemaChangeError``.
    """
    typed_df = convert_lenient(read_source(warehouse.spark, spec), spec)
    if missing_columns := {
        *spec.primary_keys,
        *spec.foreign_keys,
        *spec.required_columns,
    } - set(typed_df.columns):
        raise SchemaChangeError(
            f"{spec.source} lacks the source of {', '.join(sorted(missing_columns))}"
        )
    # Caching the few typed columns is cheaper than parsing CSV again; Parquet is cheaper to rescan.
    with cached(typed_df) if spec.format == "csv" else nullcontext():
        audit_result = audit(typed_df, spec)
        clean_df = clean_rows(
            with_all_columns(typed_df, spec.column_types).select(spec.column_names),
            spec,
        )
        commit = warehouse.table(spec.name).replace(
            range_partition_by_time(clean_df),
            "load",
            change_schema=True,
            unique_keys=spec.primary_keys,
        )
    return LoadStats(
        spec.name,
        audit_result.rows,
        audit_result.invalid_rows,
        audit_result.rows - audit_result.invalid_rows - commit.rows_after,
    )


def _reconcile_row_counts(warehouse: Warehouse, stats: LoadStats) -> DataFrame:
    counts = dataclasses.asdict(stats)
    table_name = counts.pop("table_name")
    return warehouse.read(table_name).agg(
        F.lit(table_name).alias("table_name"),
        *(
            F.lit(count).cast("bigint").alias(metric)
            for metric, count in counts.items()
        ),
        F.count("*").alias("stored_rows"),
    )
