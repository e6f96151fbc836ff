"""Warehouse audit metadata: the schema registry, the load monitor and the commit history.

The registry and monitor are append-only tables with one row per schema change and per load, respectively.
"""

import hashlib
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbside.operators.reshape import union_all
from kerbside.sources.files import from_records
from kerbside.sources.warehouse import Commit, Table, Values, Warehouse

MERGE = "merge"

REGISTRY_TABLE = "schema_versions"
REGISTRY_SCHEMA = (
    "table_name string, schema_version bigint, table_version bigint, column_count int, "
    "schema_hash string, schema_json string, created_at timestamp"
)
MONITOR_TABLE = "pipeline_monitor"
MONITOR_SCHEMA = (
    "table_name string, execution_start_time timestamp, execution_end_time timestamp, "
    "processed_records bigint, inserted_records bigint, rejected_records bigint, "
    "validation_failures bigint, schema_version bigint, table_version bigint"
)


def get_or_create_audit_table(
    warehouse: Warehouse, table_name: str, schema_ddl: str
) -> Table:
    """Return the audit table, creating an empty one if it does not exist."""
    table = warehouse.table(table_name)
    table.create_if_absent(StructType.fromDDL(schema_ddl))
    return table


def read_registry(warehouse: Warehouse) -> DataFrame:
    return get_or_create_audit_table(warehouse, REGISTRY_TABLE, REGISTRY_SCHEMA).read()


def read_monitor(warehouse: Warehouse) -> DataFrame:
    return get_or_create_audit_table(warehouse, MONITOR_TABLE, MONITOR_SCHEMA).read()


def register_schemas(warehouse: Warehouse, table_names: Iterable[str]) -> None:
    """Add a registry row for each unregistered schema version of the given tables.

    The registry commit stores a checkpoint per table, which makes registration idempotent.
    """
    registry = get_or_create_audit_table(warehouse, REGISTRY_TABLE, REGISTRY_SCHEMA)
    checkpoints = registry.commit().properties
    changes = [
        commit
        for name in table_names
        for commit in _find_schema_changes(
            warehouse.table(name), *checkpoints.get(name, ())
        )
    ]
    if changes:
        new_checkpoints = {
            commit.table_name: (commit.schema_version, commit.table_version)
            for commit in changes
        }
        append_records(registry, map(_build_registry_record, changes), new_checkpoints)


def current_schema_version(warehouse: Warehouse, table_name: str) -> int:
    """Return the table's current schema version, registering it first if it is new."""
    register_schemas(warehouse, [table_name])
    return warehouse.table(table_name).commit().schema_version


def log_loads(warehouse: Warehouse, table_names: Sequence[str]) -> None:
    """Register the tables' schemas and add a monitor row for each merge that has not been logged yet.

    Each monitor row is derived entirely from its merge commit, and the monitor commit stores a checkpoint per
    table. Every load is therefore logged exactly once, even if the job is interrupted between merging and logging.
    """
    register_schemas(warehouse, table_names)
    monitor = get_or_create_audit_table(warehouse, MONITOR_TABLE, MONITOR_SCHEMA)
    checkpoints = monitor.commit().properties
    merges = [
        commit
        for name in table_names
        for commit in warehouse.table(name).commits_after(checkpoints.get(name, -1))
        if commit.operation == MERGE
    ]
    if merges:
        new_checkpoints = {commit.table_name: commit.table_version for commit in merges}
        append_records(monitor, map(_build_monitor_record, merges), new_checkpoints)


def append_records(
    audit_table: Table, records: Iterable[Values], checkpoint: Values
) -> None:
    """Append a small batch of records to an audit table as one file, committed atomically with ``checkpoint``."""
    df = from_records(audit_table.spark, records, audit_table.commit().schema.toDDL())
    audit_table.append(df.coalesce(1), properties=checkpoint)


def commit_history(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return one row per commit of the given tables."""
    return union_all(warehouse.table(name).history() for name in table_names)


def _find_schema_changes(
    table: Table, last_schema_version: int = -1, last_table_version: int = -1
) -> list[Commit]:
    """Return the first commit of each schema version newer than the last registered one."""
    if table.commit().schema_version == last_schema_version:
        return []
    commits_by_version = groupby(
        table.commits_after(last_table_version),
        key=lambda commit: commit.schema_version,
    )
    return [
        next(commits)
        for version, commits in commits_by_version
        if version > last_schema_version
    ]


def _build_registry_record(commit: Commit) -> Values:
    return {
        "table_name": commit.table_name,
        "schema_version": commit.schema_version,
        "table_version": commit.table_version,
        "column_count": len(commit.schema),
        "schema_hash": hashlib.sha256(commit.schema_json.encode("utf-8")).hexdigest(),
        "schema_json": commit.schema_json,
        "created_at": datetime.now(UTC),
    }


def _build_monitor_record(merge: Commit) -> Values:
    return {
        "table_name": merge.table_name,
        "execution_start_time": datetime.fromisoformat(merge.metrics["started_at"]),
        "execution_end_time": datetime.fromisoformat(merge.committed_at),
        "processed_records": merge.metrics["batch_rows"],
        "inserted_records": merge.rows_added,
        "rejected_records": merge.metrics["batch_rows"] - merge.rows_added,
        "validation_failures": merge.metrics["invalid_rows"],
        "schema_version": merge.schema_version,
        "table_version": merge.table_version,
    }
