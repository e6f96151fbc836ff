"""Validate and clean stored tables. Tables with no invalid or duplicate rows are not rewritten."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from kerbside.config import TableSpec
from kerbside.operators.bloom import split_by_bloom_filter
from kerbside.operators.broadcast import MAX_BROADCAST_BYTES
from kerbside.operators.dedupe import clean_rows, has_duplicate_keys, deduplicate_by_key
from kerbside.operators.reshape import union_with_label
from kerbside.operators.rules import rejected_rows, valid_rows
from kerbside.operators.validation import check_table
from kerbside.session import map_concurrently
from kerbside.sources.warehouse import Commit, Table, Warehouse, range_partition_by_time


def validate_tables(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Run the data quality checks on each table and return all results, both passed and failed."""
    return union_with_label(
        "table_name",
        {spec.name: check_table(warehouse.read(spec.name), spec) for spec in specs},
    )


def clean_tables(warehouse: Warehouse, specs: Iterable[TableSpec]) -> None:
    map_concurrently(warehouse.spark, lambda spec: clean_table(warehouse, spec), specs)


def clean_table(warehouse: Warehouse, spec: TableSpec) -> Commit | None:
    """Remove invalid rows and deduplicate by primary key in a single rewrite.

    Every row is validated, but only potential duplicates are shuffled.
    """
    table = warehouse.table(spec.name)
    keys = spec.primary_keys
    if rejected_rows(table.read(), spec).isEmpty() and not _table_has_duplicate_keys(
        table, keys
    ):
        return None

    def clean(df: DataFrame) -> DataFrame:
        candidates_df, unique_df = _split_duplicate_candidates(table, df, keys)
        return range_partition_by_time(clean_rows(candidates_df, spec)).unionByName(
            valid_rows(unique_df, spec)
        )

    return table.retain(clean, "clean", unique_keys=keys)


def delete_invalid(warehouse: Warehouse, spec: TableSpec) -> Commit | None:
    """Delete invalid rows (the first cleaning step) in a separate commit."""
    table = warehouse.table(spec.name)
    if rejected_rows(table.read(), spec).isEmpty():
        return None
    return table.retain(lambda df: valid_rows(df, spec), "delete_invalid")


def deduplicate(warehouse: Warehouse, spec: TableSpec) -> Commit | None:
    """Deduplicate by primary key (the second cleaning step) in a separate commit."""
    table = warehouse.table(spec.name)
    keys = spec.primary_keys
    if not _table_has_duplicate_keys(table, keys):
        return None

    def drop_duplicates(df: DataFrame) -> DataFrame:
        candidates_df, unique_df = _split_duplicate_candidates(table, df, keys)
        return range_partition_by_time(
            deduplicate_by_key(candidates_df, keys)
        ).unionByName(unique_df)

    return table.retain(drop_duplicates, "deduplicate", unique_keys=keys)


def get_quarantine_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return the table that stores the rows rejected from ``table_name``."""
    return warehouse.table(f"{table_name}_quarantine")


def write_with_quarantine(
    warehouse: Warehouse, typed_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Overwrite the table with the valid rows and its quarantine table with the rejected rows.

    Return the quarantined rows, including their rejection reasons.
    """
    quarantine = get_quarantine_table(warehouse, spec.name)
    # Write the quarantine table first so that an interrupted job cannot lose rejected rows.
    quarantine.replace(rejected_rows(typed_df, spec), "quarantine", change_schema=True)
    warehouse.table(spec.name).replace(valid_rows(typed_df, spec), "ingest")
    return quarantine.read()


def _table_has_duplicate_keys(table: Table, keys: Sequence[str]) -> bool:
    candidates_df, _ = _split_duplicate_candidates(table, table.read(), keys)
    return has_duplicate_keys(candidates_df, keys)


def _split_duplicate_candidates(
    table: Table, table_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the table's rows into potential duplicates and rows whose key is known to be unique.

    A row whose key was unique when it was written can only be duplicated by a row appended later.
    """
    parts = table.unique_and_appended(keys)
    if parts is None:
        return table_df, table_df.limit(0)
    deduplicated_df, appended_df = parts
    maybe_matched_df, unique_df = split_by_bloom_filter(
        deduplicated_df, appended_df, keys, appended_df.count(), MAX_BROADCAST_BYTES
    )
    return appended_df.unionByName(maybe_matched_df), unique_df
