"""Incremental loads: insert-only merges that evolve the target schema with any new columns.

Rows are never updated or deleted. Batches are always validated, but cleaned only on request. Each input file is
merged exactly once: reprocessing it would reinsert rows that cleaning has since removed, and would compare its
rows on columns that the file itself added.
"""

import dataclasses
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.config import TableSpec
from kerbside.jobs import ledgers
from kerbside.jobs.build import build_wide_table
from kerbside.jobs.cleaning import clean_tables
from kerbside.jobs.deliveries import ProcessedFileLog
from kerbside.operators.conversion import read_converted
from kerbside.operators.merge import find_new_rows
from kerbside.operators.rules import count_violations, reported_rules, valid_rows
from kerbside.operators.validation import audit
from kerbside.session import cached, materialize, map_concurrently
from kerbside.sources.warehouse import Table, Values, Warehouse
from kerbside.tables import WIDE_TRIPS

log = logging.getLogger(__name__)

DROP_FOLDER_PREFIX = "drop_no="
DROP_LOG_SCHEMA = "drop_no int, processed_records bigint, inserted_records bigint, rejected_records bigint, rows_after bigint"


@dataclass(frozen=True)
class MergeResult:
    """Row counts for one merged batch. Any row that was not inserted counts as rejected."""

    processed_records: int
    inserted_records: int
    rows_after: int

    @property
    def rejected_records(self) -> int:
        return self.processed_records - self.inserted_records


def validate_batch(
    converted: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count violations per rule and ``by`` group, and log a warning if there are any. No rows are removed."""
    counts = materialize(count_violations(converted, reported_rules(spec), by))
    if violations := dict(
        counts.filter("violations > 0").groupBy("rule_name").sum("violations").collect()
    ):
        log.warning("%s: the update rows break these rules: %s", spec.name, violations)
    return counts


def merge_batch(
    table: Table,
    converted: DataFrame,
    spec: TableSpec,
    *,
    properties: Values | None = None,
    only_valid: bool = False,
    once_each: bool = False,
) -> MergeResult:
    """Log data quality warnings for the batch, then atomically insert its new rows.

    ``only_valid`` filters out rows that violate a cleaning rule. ``once_each`` deduplicates the batch before
    inserting. ``properties`` are committed along with the rows.
    """
    started_at = datetime.now(UTC).isoformat(timespec="microseconds")
    with cached(converted) as batch:
        stats = audit(batch, spec)
        if only_valid:
            batch = valid_rows(batch, spec)
        if once_each:
            batch = batch.distinct()
        commit = table.append(
            find_new_rows(batch, table.read()),
            ledgers.MERGE,
            properties=properties,
            metrics={
                "started_at": started_at,
                "batch_rows": stats.rows,
                "invalid_rows": stats.invalid_rows,
            },
        )
    return MergeResult(
        stats.rows, commit.rows_added if commit else 0, table.commit().rows_after
    )


def merge_update_folder(
    warehouse: Warehouse,
    spec: TableSpec,
    only_valid: bool = False,
    labels: Values | None = None,
) -> MergeResult | None:
    """Merge an update folder's unprocessed files as one batch. Returns None if there are no new files."""
    file_log = ProcessedFileLog(warehouse, spec.name)
    files = file_log.begin(spec.source, labels or {})
    if not files:
        log.info("%s: no new update files in %s", spec.name, spec.source)
        return None
    batch = read_converted(
        warehouse.spark, dataclasses.replace(spec, files=tuple(files))
    )
    result = merge_batch(
        warehouse.table(spec.name),
        batch,
        spec,
        properties=file_log.receipt,
        only_valid=only_valid,
    )
    file_log.finish(**dataclasses.asdict(result))
    return result


def run_update_cycle(
    warehouse: Warehouse, specs: Iterable[TableSpec], only_valid: bool = False
) -> DataFrame:
    """Merge all update folders, version the schemas and log loads that changed a table. Returns the load monitor."""
    specs = list(specs)
    table_names = [spec.name for spec in specs]
    # Register the initial schemas and backfill log entries missed by an interrupted cycle.
    ledgers.log_loads(warehouse, table_names)
    map_concurrently(
        warehouse.spark,
        lambda spec: merge_update_folder(warehouse, spec, only_valid),
        specs,
    )
    ledgers.log_loads(warehouse, table_names)
    return ledgers.read_monitor(warehouse).orderBy("table_name", "table_version")


def rebuild_wide_table(warehouse: Warehouse, specs: Iterable[TableSpec]) -> int:
    """Clean the updated tables, rebuild the wide table from them and return its schema version.

    Cleaning is required because merges can introduce duplicate keys, which would fan out trips in the joins.
    """
    if warehouse.table(WIDE_TRIPS).exists():
        ledgers.register_schemas(warehouse, [WIDE_TRIPS])
    clean_tables(warehouse, specs)
    build_wide_table(warehouse)
    return ledgers.current_schema_version(warehouse, WIDE_TRIPS)


def waiting_drops(warehouse: Warehouse, spec: TableSpec) -> list[int]:
    """Return the sorted numbers of the ``drop_no=N`` folders under ``spec.source`` that have unprocessed files."""
    files = ProcessedFileLog(warehouse, spec.name).unloaded(
        f"{spec.source}/{DROP_FOLDER_PREFIX}*"
    )
    drop_no_col = F.regexp_extract("path", rf".*/{DROP_FOLDER_PREFIX}(-?\d+)/", 1).cast(
        "int"
    )
    return sorted(
        drop_no for (drop_no,) in files.select(drop_no_col).distinct().collect()
    )


def merge_drop(
    warehouse: Warehouse, spec: TableSpec, drop_no: int
) -> MergeResult | None:
    """Merge the unprocessed files of one numbered file drop."""
    drop_spec = dataclasses.replace(
        spec, source=f"{spec.source}/{DROP_FOLDER_PREFIX}{drop_no}"
    )
    return merge_update_folder(warehouse, drop_spec, labels={"drop_no": drop_no})


def load_drop(warehouse: Warehouse, spec: TableSpec, drop_no: int) -> None:
    """Idempotently merge and log one numbered file drop."""
    _log_last_drop(warehouse, spec)
    merge_drop(warehouse, spec, drop_no)
    _log_last_drop(warehouse, spec)


def load_drops(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Merge and log file drops in order, skipping those already loaded. Returns the drop log."""
    _log_last_drop(warehouse, spec)
    for drop_no in waiting_drops(warehouse, spec):
        load_drop(warehouse, spec, drop_no)
    return get_drop_log(warehouse, spec).read()


def get_drop_log(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the audit table with one row per loaded drop. Its commit properties describe the latest drop."""
    return ledgers.get_or_create_audit_table(
        warehouse, f"{spec.name}_drops", DROP_LOG_SCHEMA
    )


def _log_last_drop(warehouse: Warehouse, spec: TableSpec) -> None:
    """Log the latest drop if not yet logged. Also called before a load, in case a run stopped after its commit."""
    last_load = ProcessedFileLog(warehouse, spec.name).last_load
    drop_log = get_drop_log(warehouse, spec)
    if "drop_no" in last_load and last_load[
        "load_no"
    ] != drop_log.commit().properties.get("load_no"):
        rejected_count = last_load["processed_records"] - last_load["inserted_records"]
        ledgers.append_records(
            drop_log, [{**last_load, "rejected_records": rejected_count}], last_load
        )
