"""Streaming ingestion of the archive. Each plan processes all available files, then returns the sink table."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.archive import Archive
from kerbside.session import run_concurrently
from kerbside.streaming import air, trips
from kerbside.streaming.runner import MONTH
from kerbside.tables import AIR_QUALITY, TRIPS, ZONES


def stream_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated updates into the clean trips table, inserting only rows not already present."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse(TRIPS, for_merges=True)
    trips.stream_updates(warehouse, archive.deliver_updates(TRIPS)).awaitTermination()
    return warehouse.read(TRIPS)


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the trip stream, quarantining rejected rows."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse()
    trips.stream_clean_trips(warehouse, archive.deliver(TRIPS)).awaitTermination()
    return warehouse.read(trips.CLEAN_TRIPS).drop(MONTH)


def stream_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every valid trip record with zone, air quality and weather data at ingestion time."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse()
    trips.stream_enriched_trips(
        warehouse, archive.deliver(TRIPS), archive.lookups()
    ).awaitTermination()
    return warehouse.read(trips.WIDE_TRIPS)


def stream_hourly_county_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count trips per hour and pickup county, handling late and duplicate records."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse(ZONES)
    trips.stream_hourly_demand(
        warehouse, archive.deliver(TRIPS), warehouse.read(ZONES)
    ).awaitTermination()
    return warehouse.read(trips.HOURLY_DEMAND)


def stream_county_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the first air quality reading per county and hour as source and update CSV files arrive."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse()
    specs = run_concurrently(
        spark,
        lambda: archive.deliver(AIR_QUALITY),
        lambda: archive.deliver_updates(AIR_QUALITY),
    )
    air.stream_county_readings(warehouse, specs).awaitTermination()
    air.compact_county_readings(warehouse)
    return warehouse.read(air.COUNTY_READINGS)
