"""Access the archive, a folder with one Parquet table per raw source and one per source's updates."""

import dataclasses
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.config import TableSpec, table_specs, update_specs
from kerbside.operators.conversion import convert, with_pushdown_barrier, read_converted
from kerbside.operators.dedupe import deduplicate_by_key
from kerbside.operators.enrichment import Lookups, enrich, prepare_lookups, with_zones
from kerbside.operators.rules import valid_rows
from kerbside.reports.trips import county_hours
from kerbside.session import run_concurrently, map_concurrently, scratch_folder
from kerbside.sources.files import export_files, read_source
from kerbside.sources.warehouse import Warehouse, range_partition_by_time
from kerbside.tables import AIR_QUALITY, TRIPS, WEATHER, WIDE_TRIPS, ZONES

SOURCES = {
    TRIPS: "raw_trips",
    ZONES: "raw_zones",
    WEATHER: "raw_weather",
    AIR_QUALITY: "raw_air_quality",
}
UPDATES = {
    TRIPS: "trip_updates",
    WEATHER: "weather_updates",
    AIR_QUALITY: "air_quality_updates",
}
TEXT_TABLES = (WEATHER, AIR_QUALITY)
DROP_NO = "drop_no"


class Archive:
    """Exposes archived data as DataFrames at each processing stage, or as files in the original source format.

    Table arguments are warehouse table names, except in ``read``. Archived strings can contain any character,
    so they are exported as multiple CSV files that may have multiline fields.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.specs = table_specs()
        self.update_specs = update_specs()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def raw(self, table: str) -> DataFrame:
        return self.read(SOURCES[table])

    def source(self, table: str) -> DataFrame:
        return read_source(
            self.spark, self._in_place(self.specs[table], SOURCES[table])
        )

    def converted(self, table: str) -> DataFrame:
        return convert(self.source(table), self.specs[table])

    def valid(self, table: str) -> DataFrame:
        df = self.converted(table)
        return valid_rows(
            with_pushdown_barrier(df) if table in TEXT_TABLES else df, self.specs[table]
        )

    def clean(self, table: str) -> DataFrame:
        return deduplicate_by_key(self.valid(table), self.specs[table].primary_keys)

    def converted_updates(self, table: str) -> DataFrame:
        """Return the table's converted update rows, with their batch number in ``drop_no``."""
        spec = self._in_place(self.update_specs[table], UPDATES[table])
        return read_converted(self.spark, spec, keep=[DROP_NO])

    def located_trips(self) -> DataFrame:
        """Return the cleaned trips with their pickup zone and county."""
        return with_zones(self.clean(TRIPS), self.clean(ZONES))

    def county_hours(self) -> DataFrame:
        """Aggregate the cleaned trips by hour and pickup county."""
        return county_hours(self.clean(TRIPS), self.clean(ZONES))

    def lookups(self) -> Lookups:
        return prepare_lookups(
            self.clean(ZONES), self.clean(WEATHER), self.valid(AIR_QUALITY)
        )

    def wide_trips(self) -> DataFrame:
        return enrich(self.clean(TRIPS), self.lookups())

    def deliver(self, table: str) -> TableSpec:
        """Return the table's spec, pointing at its raw data in the original source format."""
        return self._as_delivered(self.specs[table], SOURCES[table])

    def deliver_updates(self, table: str) -> TableSpec:
        """Return the table's update spec, pointing at a single folder that contains all update batches."""
        return self._as_delivered(self.update_specs[table], UPDATES[table])

    def deliver_drops(self, table: str) -> TableSpec:
        """Export the table's updates partitioned by batch, and return an update spec that points at them."""
        spec = self.update_specs[table]
        folder = scratch_folder(self.spark, UPDATES[table])
        export_files(
            self.read(UPDATES[table]), folder, spec.format, partition_by=[DROP_NO]
        )
        return dataclasses.replace(spec, source=folder, line_breaks=True)

    def new_warehouse(self, *clean_tables: str, for_merges: bool = False) -> Warehouse:
        """Create a scratch warehouse with these tables' cleaned rows. Only merges need range partitioning by time."""
        warehouse = Warehouse(self.spark, scratch_folder(self.spark, "warehouse"))

        def load_table(table: str) -> None:
            df = self.clean(table)
            keys = self.specs[table].primary_keys
            warehouse.table(table).replace(
                range_partition_by_time(df) if for_merges else df,
                "load",
                unique_keys=keys,
            )

        map_concurrently(self.spark, load_table, clean_tables)
        return warehouse

    def warehouse_and_updates(
        self, *clean_tables: str
    ) -> tuple[Warehouse, list[TableSpec]]:
        """Return a warehouse from ``new_warehouse`` and the specs of the pending updates to merge into it."""
        staging_tasks = (
            partial(self.deliver_updates, table)
            for table in clean_tables
            if table in UPDATES
        )
        return self._awaiting(staging_tasks, clean_tables)

    def warehouse_and_drops(
        self, *clean_tables: str
    ) -> tuple[Warehouse, list[TableSpec]]:
        """Like ``warehouse_and_updates``, but each update folder has one subfolder per batch."""
        staging_tasks = (
            partial(self.deliver_drops, table)
            for table in clean_tables
            if table in UPDATES
        )
        return self._awaiting(staging_tasks, clean_tables)

    def warehouse_of_wide_trips(self) -> Warehouse:
        """Create a scratch warehouse containing only the wide table."""
        warehouse = self.new_warehouse()
        warehouse.table(WIDE_TRIPS).replace(self.wide_trips(), "enrich")
        return warehouse

    def _awaiting(
        self,
        staging_tasks: Iterable[Callable[[], TableSpec]],
        clean_tables: Iterable[str],
    ) -> tuple[Warehouse, list[TableSpec]]:
        create_warehouse = partial(self.new_warehouse, *clean_tables, for_merges=True)
        warehouse, *specs = run_concurrently(
            self.spark, create_warehouse, *staging_tasks
        )
        return warehouse, specs

    def _as_delivered(self, spec: TableSpec, name: str) -> TableSpec:
        if spec.format == "parquet":
            return self._in_place(spec, name)
        folder = scratch_folder(self.spark, name)
        export_files(self.read(name).drop(DROP_NO), folder, spec.format)
        return dataclasses.replace(spec, source=folder, line_breaks=True)

    def _in_place(self, spec: TableSpec, name: str) -> TableSpec:
        return dataclasses.replace(spec, source=self._path(name), format="parquet")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
