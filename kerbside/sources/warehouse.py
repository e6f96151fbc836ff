"""Versioned tables, each stored as a plain Parquet folder that any Spark job can read by path.

Every write goes to a new folder and becomes visible through a single commit log entry. A job that fails before
committing leaves the table unchanged, and a table can be rewritten from a query over itself. Files are never
overwritten or deleted. Each table supports one writer at a time and requires a file system with atomic renames.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kerbside.functions.clock import epoch_week, find_timestamp_column
from kerbside.session import WRITE_SETTINGS, session_settings
from kerbside.sources.files import batched_file_listing, list_files
from kerbside.sources.storage import FileSystem, VersionedFolder, VersionLog

HISTORY_SCHEMA = (
    "table_name string, table_version bigint, operation string, "
    "rows_added bigint, rows_removed bigint, rows_after bigint, committed_at timestamp"
)
# Opening a file per partition takes longer than writing a few rows to it, so even small writes use all cores.
PARTITIONED_WRITE_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
WRITE_ID = "write_id"

Values = Mapping[str, Any]


class TableNotFoundError(LookupError):
    """Raised when a table was never created or has been dropped."""


class SchemaChangeError(ValueError):
    """Raised when a write would cause an unintended schema change."""


@dataclass(frozen=True)
class Commit:
    """An entry in a table's commit log.

    ``folder`` is the table's data folder, and ``appended`` is the subfolder added by this commit. ``properties``
    carry over between commits until the table is replaced, which last happened at ``origin_version``.
    ``metrics`` apply to this commit only. ``schema_version`` is incremented whenever column names, order or types
    change. ``unique`` records a deduplicated subfolder and the key columns on which its rows are unique.
    """

    table_name: str
    table_version: int
    origin_version: int
    schema_version: int
    schema_json: str
    partition_by: str | None = None
    committed_at: str = ""
    operation: str = "create"
    folder: str | None = None
    appended: str | None = None
    rows_added: int = 0
    rows_removed: int = 0
    rows_after: int = 0
    properties: Values = field(default_factory=dict)
    metrics: Values = field(default_factory=dict)
    unique: Values = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))


_EMPTY_COMMIT = Commit(
    table_name="",
    table_version=-1,
    origin_version=-1,
    schema_version=-1,
    schema_json="",
)


class Table:
    """A stateless handle to a stored table that always reads the latest commit."""

    def __init__(
        self, spark: SparkSession, files: FileSystem, location: str, name: str
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        self._files = files
        self._data = f"{location}/data"
        self._staging = f"{self._data}/staging"
        self._log = VersionLog(files, location)

    def exists(self) -> bool:
        return self._latest().folder is not None

    def is_empty(self) -> bool:
        return self.commit().rows_after == 0

    def commit(self) -> Commit:
        """Return the current commit."""
        commit = self._latest()
        if commit.folder is None:
            raise TableNotFoundError(
                f"There is no table {self.name} at {self.location}"
            )
        return commit

    def commits_after(self, version: int) -> Iterator[Commit]:
        return (
            Commit(**self._log.get(later_version))
            for later_version in range(version + 1, len(self._log))
        )

    def path(self) -> str:
        """Return the folder containing exactly the table's current rows. The path changes on every rewrite."""
        return self._settled(self.commit())

    def read(self) -> DataFrame:
        commit = self.commit()
        return self._scan(commit).select(commit.schema.names)

    def unique_and_appended(
        self, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows written as unique on ``keys`` and those appended since, or None without such a write."""
        commit = self.commit()
        if commit.unique.get("keys") != sorted(keys):
            return None
        df = self._scan(commit)
        columns = commit.schema.names
        is_unique = F.col(WRITE_ID) == commit.unique["subfolder"].removeprefix(
            f"{WRITE_ID}="
        )
        return df.filter(is_unique).select(columns), df.filter(~is_unique).select(
            columns
        )

    def history(self) -> DataFrame:
        """Return one row per commit with its operation and row metrics. Dropped tables keep their history."""
        if len(self._log) == 0:
            raise TableNotFoundError(
                f"There has never been a table {self.name} at {self.location}"
            )
        return self.spark.read.schema(HISTORY_SCHEMA).json(self._log.folder)

    def data_files(self) -> DataFrame:
        """List the current data files and their sizes. The result is empty for a dropped table."""
        return list_files(self.spark, [self.path()] if self.exists() else [])

    def retired_files(self) -> DataFrame:
        """List files from superseded versions and incomplete writes, for a retention job to delete."""
        return list_files(self.spark, [self._data]).join(
            self.data_files(), "path", "left_anti"
        )

    def create_if_absent(
        self, schema: StructType, partition_by: str | None = None
    ) -> Commit:
        """Create an empty table if it does not already exist."""
        return (
            self.commit()
            if self.exists()
            else self._publish(self._fresh_start(schema, partition_by))
        )

    def replace(
        self,
        rows: DataFrame,
        operation: str = "replace",
        *,
        partition_by: str | None = None,
        change_schema: bool = False,
        properties: Values | None = None,
        unique_keys: Sequence[str] = (),
    ) -> Commit:
        """Overwrite the table with ``rows``. Schema changes are rejected unless ``change_schema`` is set.

        By passing ``unique_keys``, the caller guarantees that the rows are unique on those columns.
        """
        pending = self._fresh_start(rows.schema, partition_by)
        if (
            not change_schema
            and self.exists()
            and (current := self.commit()).schema_json != pending.schema_json
        ):
            raise SchemaChangeError(
                f"{self.name} holds {current.schema.toDDL()}, not {pending.schema.toDDL()}"
            )
        fields, count = self._new_folder(rows, partition_by, unique_keys)
        return self._publish(
            pending,
            operation=operation,
            rows_added=count,
            rows_after=count,
            properties=properties or {},
            **fields,
        )

    def append(
        self,
        rows: DataFrame,
        operation: str = "append",
        *,
        properties: Values | None = None,
        metrics: Values | None = None,
    ) -> Commit | None:
        """Atomically append ``rows``. Return None without committing if there are no new rows or columns.

        New columns in ``rows`` are merged into the table schema, and columns missing from either side are read as
        null. Existing files are not rewritten.
        """
        base = self.commit()
        self._settled(base)
        schema_json = _schema_json(self._widened(base.schema, rows.schema))
        adds_columns = schema_json != base.schema_json
        subfolder, count = _write(rows, self._staging, base.partition_by)
        if count == 0 and not adds_columns:
            return None
        return self._publish(
            _next_commit(base, operation, base.rows_after + count, properties),
            appended=subfolder,
            schema_json=schema_json,
            schema_version=base.schema_version + adds_columns,
            metrics=metrics or {},
        )

    def rewrite(
        self,
        transform_fn: Callable[[DataFrame], DataFrame],
        operation: str,
        properties: Values | None = None,
    ) -> Commit:
        """Rewrite the table by applying ``transform_fn``, preserving its schema and properties."""
        return self._publish(self._rewritten(transform_fn, operation, properties))

    def retain(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        operation: str,
        unique_keys: Sequence[str] = (),
    ) -> Commit | None:
        """Keep only the rows returned by ``filter_fn``. Nothing is committed if no rows are removed.

        See ``replace`` for ``unique_keys``.
        """
        pending = self._rewritten(filter_fn, operation, unique_keys=unique_keys)
        return self._publish(pending) if pending.rows_removed else None

    def note(self, properties: Values) -> Commit:
        """Update table properties in a metadata-only commit."""
        base = self.commit()
        self._settled(base)
        return self._publish(_next_commit(base, "note", base.rows_after, properties))

    def drop(self) -> None:
        """Mark the table as dropped if it exists. Its history is retained and version numbering continues."""
        if self.exists():
            self._publish(_next_commit(self.commit(), "drop", 0), folder=None)

    def _latest(self) -> Commit:
        record = self._log.latest()
        return Commit(**record) if record else _EMPTY_COMMIT

    def _scan(self, commit: Commit) -> DataFrame:
        with batched_file_listing(self.spark):
            return self.spark.read.schema(commit.schema).parquet(self._settled(commit))

    def _fresh_start(self, schema: StructType, partition_by: str | None) -> Commit:
        """Build a pending commit that resets the table's rows and properties."""
        previous = self._latest()
        schema_json = _schema_json(schema)
        return Commit(
            table_name=self.name,
            table_version=previous.table_version + 1,
            origin_version=previous.table_version + 1,
            schema_version=previous.schema_version
            + (schema_json != previous.schema_json),
            schema_json=schema_json,
            partition_by=partition_by,
            committed_at=previous.committed_at,
            folder=uuid.uuid4().hex,
            rows_removed=previous.rows_after,
        )

    def _rewritten(
        self,
        transform_fn: Callable[[DataFrame], DataFrame],
        operation: str,
        properties: Values | None = None,
        unique_keys: Sequence[str] = (),
    ) -> Commit:
        base = self.commit()
        fields, count = self._new_folder(
            transform_fn(self.read()), base.partition_by, unique_keys
        )
        return dataclasses.replace(
            _next_commit(base, operation, count, properties), **fields
        )

    def _new_folder(
        self, rows: DataFrame, partition_by: str | None, unique_keys: Sequence[str]
    ) -> tuple[Values, int]:
        """Write ``rows`` to a new folder and return the commit fields describing it, plus the row count.

        Spark writes a file even for an empty DataFrame; that file is left unreferenced.
        """
        folder = uuid.uuid4().hex
        subfolder, count = _write(rows, f"{self._data}/{folder}", partition_by)
        unique = (
            {"subfolder": subfolder, "keys": sorted(unique_keys)}
            if count and unique_keys
            else {}
        )
        return {
            "folder": folder if count else uuid.uuid4().hex,
            "unique": unique,
        }, count

    def _publish(self, pending: Commit, **overrides: Any) -> Commit:
        # A pending commit carries the previous commit's timestamp, so clock skew cannot reorder the history.
        now = max(
            datetime.now(UTC).isoformat(timespec="microseconds"), pending.committed_at
        )
        commit = dataclasses.replace(pending, committed_at=now, **overrides)
        self._log.add(commit.table_version, dataclasses.asdict(commit))
        if commit.folder:
            self._settled(commit)
        return commit

    def _settled(self, commit: Commit) -> str:
        """Return the commit's data path, first moving in any append that is still staged (e.g. after a crash)."""
        path = f"{self._data}/{commit.folder}"
        self._files.make_folder(path)
        if commit.appended:
            self._files.rename_if_free(
                f"{self._staging}/{commit.appended}", f"{path}/{commit.appended}"
            )
        return path

    def _widened(self, existing: StructType, incoming: StructType) -> StructType:
        for column in incoming:
            if (
                column.name in existing.names
                and column.dataType != existing[column.name].dataType
            ):
                raise SchemaChangeError(
                    f"{self.name}.{column.name} cannot change its type"
                )
        return StructType(
            [
                *existing,
                *(column for column in incoming if column.name not in existing.names),
            ]
        )


class Warehouse:
    """A collection of tables and versioned folders under one root, which must be accessible to every executor."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)

    def table(self, name: str) -> Table:
        return Table(self.spark, self._files, f"{self.root}/tables/{name}", name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self._files, f"{self.root}/folders/{name}")

    def tables(self, include_dropped: bool = False) -> list[Table]:
        """Return all tables, sorted by name."""
        tables = [
            self.table(name) for name in self._files.subfolders(f"{self.root}/tables")
        ]
        return [table for table in tables if include_dropped or table.exists()]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view, and remove the views of dropped tables."""
        for table in self.tables(include_dropped=True):
            if table.exists():
                table.read().createOrReplaceTempView(table.name)
            else:
                self.spark.catalog.dropTempView(table.name)


def range_partition_by_time(rows: DataFrame) -> DataFrame:
    """Range-partition distinct rows by timestamp so that time filters can skip files."""
    time_col = find_timestamp_column(rows)
    if time_col is None:
        return rows
    # Including the other columns lets a heavily skewed timestamp, such as null, span several partitions.
    return rows.repartitionByRange(
        time_col, *(c for c in rows.columns if c != time_col)
    ).sortWithinPartitions(time_col)


def _write(rows: DataFrame, parent: str, partition_by: str | None) -> tuple[str, int]:
    """Write ``rows`` to a new subfolder and return its name and the row count."""
    # Use a partition-style name so that partition discovery finds every write under the table's folder.
    subfolder = f"{WRITE_ID}=w{uuid.uuid4().hex}"
    if partition_by:
        rows = _rebalance_for_write(rows, partition_by)
    # Observe the count in the write stage, where retried tasks are only counted once.
    observation = Observation()
    with session_settings(
        rows.sparkSession,
        PARTITIONED_WRITE_SETTINGS if partition_by else WRITE_SETTINGS,
    ):
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{parent}/{subfolder}", partitionBy=partition_by, compression="zstd"
        )
    return subfolder, observation.get["rows"]


def _rebalance_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Cluster each week of a partition into one file. Rebalancing splits weeks that are too large for one task."""
    time_col = find_timestamp_column(rows)
    if time_col is None:
        return rows.hint("rebalance", partition_by)
    return (
        rows.withColumn("_week", epoch_week(time_col))
        .hint("rebalance", partition_by, "_week")
        .drop("_week")
    )


def _next_commit(
    base: Commit, operation: str, rows_after: int, properties: Values | None = None
) -> Commit:
    return dataclasses.replace(
        base,
        table_version=base.table_version + 1,
        operation=operation,
        appended=None,
        rows_added=max(rows_after - base.rows_after, 0),
        rows_removed=max(base.rows_after - rows_after, 0),
        rows_after=rows_after,
        properties={**base.properties, **(properties or {})},
        metrics={},
    )


def _schema_json(schema: StructType) -> str:
    """Serialize only column names and types, since Parquet does not preserve nullability."""
    return StructType(
        [StructField(column.name, column.dataType) for column in schema]
    ).json()
