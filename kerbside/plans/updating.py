"""Incremental loads and the audit tables that track them."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs import build, cleaning, cycles, ledgers, products, updates
from kerbside.operators.reshape import union_with_label, with_all_columns
from kerbside.plans.archive import DROP_NO, Archive
from kerbside.session import map_concurrently
from kerbside.sources.warehouse import Warehouse
from kerbside.tables import (
    AIR_QUALITY,
    BASE_TABLES,
    TRIPS,
    UPDATED_TABLES,
    WEATHER,
    WIDE_TRIPS,
)


def run_update_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three update folders into the clean tables, register their schemas and return the load log."""
    warehouse, update_specs = Archive(spark, data_dir).warehouse_and_updates(
        *UPDATED_TABLES
    )
    return updates.run_update_cycle(warehouse, update_specs)


def run_weekly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, load its update batches in order and return each cycle's changes per table."""
    warehouse, specs = Archive(spark, data_dir).warehouse_and_drops(*BASE_TABLES)
    build.build_wide_table(warehouse)
    products.publish_products(warehouse)
    return cycles.run_delivery_cycles(warehouse, specs)


def merge_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips table after an insert-only merge of its updates."""
    return _merge_and_read(Archive(spark, data_dir), TRIPS)


def merge_weather_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather table after an insert-only merge that also adds the ``humidity`` column."""
    return _merge_and_read(Archive(spark, data_dir), WEATHER)


def merge_air_quality_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air quality table after an insert-only merge that also adds the ``aqi`` column."""
    return _merge_and_read(Archive(spark, data_dir), AIR_QUALITY)


def validate_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per update batch for each validation rule inherited from the target table."""
    archive = Archive(spark, data_dir)

    def validate(name: str) -> tuple[str, DataFrame]:
        return name, updates.validate_batch(
            archive.converted_updates(name), archive.update_specs[name], by=[DROP_NO]
        )

    return union_with_label(
        "table_name", dict(map_concurrently(spark, validate, UPDATED_TABLES))
    )


def load_weather_drops_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather batches in order and return the table. The first adds ``humidity``; later ones also match on it."""
    warehouse, (spec,) = Archive(spark, data_dir).warehouse_and_drops(WEATHER)
    updates.load_drops(warehouse, spec)
    return with_all_columns(warehouse.read(WEATHER), spec.column_types)


def resume_trip_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between merging and logging the first trip batch, then resume and return the load log."""
    interrupted_warehouse, (spec,) = Archive(spark, data_dir).warehouse_and_drops(TRIPS)
    if pending_batches := updates.waiting_drops(interrupted_warehouse, spec):
        updates.merge_drop(interrupted_warehouse, spec, pending_batches[0])
    restarted_warehouse = Warehouse(spark, interrupted_warehouse.root)
    return updates.load_drops(restarted_warehouse, spec)


def rebuild_wide_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an update cycle, clean the data again and return the wide table rebuilt with ``aqi`` and ``humidity``."""
    warehouse, update_specs = Archive(spark, data_dir).warehouse_and_updates(
        *BASE_TABLES
    )
    build.build_wide_table(warehouse)
    updates.run_update_cycle(warehouse, update_specs)
    updates.rebuild_wide_table(warehouse, update_specs)
    return warehouse.read(WIDE_TRIPS)


def register_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the updated and wide tables' schemas before and after an update cycle, and return the registry."""
    warehouse, update_specs = Archive(spark, data_dir).warehouse_and_updates(
        *BASE_TABLES
    )
    build.build_wide_table(warehouse)
    table_names = [*UPDATED_TABLES, WIDE_TRIPS]
    ledgers.register_schemas(warehouse, table_names)
    updates.run_update_cycle(warehouse, update_specs)
    ledgers.register_schemas(warehouse, table_names)
    return ledgers.read_registry(warehouse)


def record_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's commit history after ingesting, deleting invalid rows, deduplicating and merging."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse()

    def ingest_clean_and_merge(name: str) -> None:
        table = warehouse.table(name)
        table.replace(archive.converted(name), "ingest")
        cleaning.delete_invalid(warehouse, archive.specs[name])
        cleaning.deduplicate(warehouse, archive.specs[name])
        updates.merge_batch(
            table,
            archive.converted_updates(name).drop(DROP_NO),
            archive.update_specs[name],
        )

    map_concurrently(spark, ingest_clean_and_merge, UPDATED_TABLES)
    return ledgers.commit_history(warehouse, UPDATED_TABLES)


def _merge_and_read(archive: Archive, table: str) -> DataFrame:
    warehouse, (update_spec,) = archive.warehouse_and_updates(table)
    updates.merge_update_folder(warehouse, update_spec)
    return warehouse.read(table)
