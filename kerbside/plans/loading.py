"""Plans that build the wide table from the raw sources: ingestion, validation, cleaning and enrichment."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs import build, cleaning
from kerbside.operators.conversion import conversion_losses, convert_lenient
from kerbside.operators.dedupe import repeated_keys
from kerbside.operators.enrichment import enrich_with_county_air
from kerbside.operators.readings import first_and_last_per_hour
from kerbside.operators.reshape import union_with_label
from kerbside.operators.rules import cleaning_rules, count_violations
from kerbside.operators.validation import check_table
from kerbside.plans.archive import SOURCES, UPDATES, Archive
from kerbside.reports.reconciliation import reconcile
from kerbside.reports.storage import measure_warehouse
from kerbside.session import map_concurrently
from kerbside.tables import AIR_QUALITY, BASE_TABLES, TRIPS, WEATHER, WIDE_TRIPS, ZONES


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate, clean and write the four sources, then build the wide table. Return row counts per table."""
    archive = Archive(spark, data_dir)
    return build.build_warehouse(
        archive.new_warehouse(), map_concurrently(spark, archive.deliver, BASE_TABLES)
    )


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip files into a typed table, keeping duplicates and invalid rows."""
    return _ingest_and_read(Archive(spark, data_dir), TRIPS)


def ingest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the zone lookup CSV into a typed table, leaving string values unchanged."""
    return _ingest_and_read(Archive(spark, data_dir), ZONES)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather CSV into a typed table, combining year, month, day and hour into a timestamp."""
    return _ingest_and_read(Archive(spark, data_dir), WEATHER)


def ingest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the air quality CSV into a typed table, combining local date and time into a timestamp."""
    return _ingest_and_read(Archive(spark, data_dir), AIR_QUALITY)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid rows from the trips table and deduplicate, keeping the lowest fare, then the shortest distance."""
    return _clean_and_read(Archive(spark, data_dir), TRIPS)


def clean_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the zone lookup table so it is safe to join: one row per location ID, with a non-null county."""
    return _clean_and_read(Archive(spark, data_dir), ZONES)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid observations from the weather table and deduplicate to one row per hour."""
    return _clean_and_read(Archive(spark, data_dir), WEATHER)


def clean_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid readings from the air quality table and keep the lowest per county and timestamp."""
    return _clean_and_read(Archive(spark, data_dir), AIR_QUALITY)


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all configured checks on the four converted sources. A missing column fails a check without raising."""
    archive = Archive(spark, data_dir)
    specs = [archive.specs[name] for name in BASE_TABLES]
    checks = {
        spec.name: check_table(convert_lenient(archive.source(spec.name), spec), spec)
        for spec in specs
    }
    return union_with_label("table_name", checks)


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each cleaning rule in each source."""
    archive = Archive(spark, data_dir)
    return union_with_label(
        "table_name",
        {
            name: count_violations(
                archive.converted(name), cleaning_rules(archive.specs[name])
            )
            for name in BASE_TABLES
        },
    )


def unreadable_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable and missing values in the weather and air quality sources and their updates."""
    archive = Archive(spark, data_dir)
    specs = {}
    for table in (WEATHER, AIR_QUALITY):
        specs |= {
            SOURCES[table]: archive.specs[table],
            UPDATES[table]: archive.update_specs[table],
        }
    return union_with_label(
        "table_name",
        {
            name: conversion_losses(archive.read(name), spec)
            for name, spec in specs.items()
        },
    )


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected trips to the quarantine table and return them with the rules they violated."""
    archive = Archive(spark, data_dir)
    return cleaning.write_with_quarantine(
        archive.new_warehouse(), archive.converted(TRIPS), archive.specs[TRIPS]
    )


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys among valid trips. ``variants`` is 1 when all of a key's rows are identical."""
    archive = Archive(spark, data_dir)
    return repeated_keys(archive.valid(TRIPS), archive.specs[TRIPS].primary_keys)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide table: cleaned trips with pickup and drop-off zones, hourly air quality and weather."""
    warehouse = Archive(spark, data_dir).new_warehouse(*BASE_TABLES)
    build.build_wide_table(warehouse)
    return warehouse.read(WIDE_TRIPS)


def enrich_trips_county_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned trip to its pickup county's air quality reading instead of the single nationwide hourly one."""
    archive = Archive(spark, data_dir)
    enriched_df = enrich_with_county_air(
        archive.clean(TRIPS), archive.clean(ZONES), archive.valid(AIR_QUALITY)
    )
    return enriched_df.select(
        *archive.specs[TRIPS].primary_keys, "pu_county", "reading_time", "measurement"
    )


def first_last_air_reading_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's first air quality reading (used by enrichment) and last (used by the standard report)."""
    return first_and_last_per_hour(Archive(spark, data_dir).valid(AIR_QUALITY))


def reconcile_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts before and after enrichment, and count trips with no zone, air quality or weather match."""
    archive = Archive(spark, data_dir)
    return reconcile(archive.clean(TRIPS), archive.wide_trips())


def warehouse_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, file count and size in bytes of the four base tables and the wide table."""
    warehouse = Archive(spark, data_dir).new_warehouse(*BASE_TABLES)
    build.build_wide_table(warehouse)
    return measure_warehouse(warehouse)


def _ingest_and_read(archive: Archive, table: str) -> DataFrame:
    warehouse = archive.new_warehouse()
    build.ingest_table(warehouse, archive.deliver(table))
    return warehouse.read(table)


def _clean_and_read(archive: Archive, table: str) -> DataFrame:
    warehouse = archive.new_warehouse()
    warehouse.table(table).replace(archive.converted(table), "ingest")
    cleaning.clean_table(warehouse, archive.specs[table])
    return warehouse.read(table)
