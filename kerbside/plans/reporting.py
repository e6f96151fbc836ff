"""Demand reports computed directly from the raw sources."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs import layouts
from kerbside.jobs.build import read_base_tables
from kerbside.operators.enrichment import with_air, with_weather
from kerbside.operators.readings import first_reading_per_hour
from kerbside.plans.archive import Archive
from kerbside.reports import demand, flows, suite, trips
from kerbside.tables import AIR_QUALITY, BASE_TABLES, TRIPS, WEATHER, WIDE_TRIPS, ZONES


def trips_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup county, sorted by count in descending order."""
    return trips.trips_per_county(Archive(spark, data_dir).located_trips())


def mean_fare_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare for each pickup county."""
    return trips.mean_fare_per_county(Archive(spark, data_dir).located_trips())


def mean_trip_seconds_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration for each pickup date, in seconds."""
    return trips.mean_trip_seconds_per_day(Archive(spark, data_dir).clean(TRIPS))


def summarize_trips_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fare, distance and duration per pickup county, including quartiles for robustness to outliers."""
    return trips.county_summaries(Archive(spark, data_dir).located_trips())


def zone_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup zone and month."""
    return trips.zone_month_trips(Archive(spark, data_dir).located_trips())


def one_zone_monthly_trips(
    spark: SparkSession, data_dir: str, zone: str = "Tessomere Park"
) -> DataFrame:
    """Count trips per month for the given pickup zone."""
    archive = Archive(spark, data_dir)
    return trips.zone_month_trips(
        trips.filter_by_pickup_zone(archive.clean(TRIPS), archive.clean(ZONES), zone)
    )


def weekday_hour_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per weekday and hour of day to show peak demand."""
    return demand.weekday_hour_trips(
        trips.hourly_totals(Archive(spark, data_dir).clean(TRIPS))
    )


def month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per calendar month."""
    return demand.month_trips(
        trips.hourly_totals(Archive(spark, data_dir).clean(TRIPS))
    )


def wet_dry_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean distance for hours with and without precipitation."""
    archive = Archive(spark, data_dir)
    return demand.wet_dry_trips(
        with_weather(trips.hourly_totals(archive.clean(TRIPS)), archive.clean(WEATHER))
    )


def precipitation_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum precipitation across hours with at least one pickup."""
    archive = Archive(spark, data_dir)
    # Skip deduplication: duplicate trips share a pickup hour, so they cannot affect the range.
    return demand.precipitation_range(
        with_weather(trips.hourly_totals(archive.valid(TRIPS)), archive.clean(WEATHER))
    )


def precipitation_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean distance for each 1 mm precipitation bucket."""
    archive = Archive(spark, data_dir)
    return demand.precipitation_buckets(
        with_weather(trips.hourly_totals(archive.clean(TRIPS)), archive.clean(WEATHER))
    )


def weather_demand_observed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per active hour by county and weather class, excluding hours without a weather observation."""
    archive = Archive(spark, data_dir)
    return suite.weather_demand_observed_hours(
        archive.county_hours(), archive.clean(WEATHER)
    )


def trips_per_air_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per non-null air quality value, using each hour's first reading as the wide table does."""
    archive = Archive(spark, data_dir)
    hourly_df = with_air(
        archive.county_hours(), first_reading_per_hour(archive.valid(AIR_QUALITY))
    )
    return demand.trips_per_known_measurement(hourly_df)


def trips_per_last_air_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per air quality value, including null, using each hour's last reading."""
    archive = Archive(spark, data_dir)
    return suite.trips_per_last_air_reading(
        archive.county_hours(), archive.valid(AIR_QUALITY)
    )


def demand_query_suite(
    spark: SparkSession, data_dir: str, by_date: bool = False
) -> DataFrame:
    """Clean the base tables once and run the six standard queries, partitioning trips by date if ``by_date``."""
    warehouse = Archive(spark, data_dir).new_warehouse(*BASE_TABLES)
    base_tables = read_base_tables(warehouse)
    if by_date:
        layouts.partition_by_date(warehouse, base_tables.trips)
        base_tables = dataclasses.replace(
            base_tables, trips=layouts.read_layout(warehouse, layouts.BY_DATE)
        )
    return suite.build_combined_query(base_tables)


def wide_table_query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six standard analyst queries against the stored wide table, without joins."""
    return suite.answer_from_wide_table(
        Archive(spark, data_dir).warehouse_of_wide_trips().read(WIDE_TRIPS)
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the pickup-to-dropoff graph, weighted by trip count."""
    archive = Archive(spark, data_dir)
    return flows.rank_zones(archive.clean(TRIPS), archive.clean(ZONES))
