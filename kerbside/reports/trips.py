"""Trip counts, durations and fares by pickup time and location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.operators.enrichment import with_zones
from kerbside.operators.profiling import quartile_summary


def hourly_totals(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate trip counts and distances by pickup hour and ``group_cols``.

    Weather and air-quality data are hourly, so their reports join to these totals. Pre-aggregating keeps the
    join size independent of trip volume and prevents skew from busy hours.
    """
    return trips.groupBy(
        clock.hour_start("pu_datetime").alias("hour_start"), *group_cols
    ).agg(
        F.count("*").alias("trips"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_count"),
    )


def county_hours(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ``hourly_totals`` per pickup county."""
    return hourly_totals(with_zones(trips, zones), "pu_county")


def trips_per_county(trips: DataFrame) -> DataFrame:
    """Count trips per non-null pickup county, sorted by count descending."""
    return (
        _filter_known_county(trips)
        .groupBy("county")
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("row_count"))
    )


def mean_fare_per_county(trips: DataFrame) -> DataFrame:
    """Compute the mean fare per non-null pickup county."""
    return (
        _filter_known_county(trips)
        .groupBy("county")
        .agg(F.avg("fare_amount").alias("avg_fare_amount"))
        .orderBy("county")
    )


def mean_trip_seconds_per_day(trips: DataFrame) -> DataFrame:
    """Compute the mean duration of completed trips per pickup date."""
    return (
        trips.filter("do_datetime IS NOT NULL")
        .groupBy(clock.calendar_date("pu_datetime").alias("trip_date"))
        .agg(F.avg(_trip_seconds()).alias("avg_trip_seconds"))
        .orderBy("trip_date")
    )


def daily_county_report(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean fare and mean duration per ``trip_date`` and pickup county, including null counties."""
    return trips.groupBy("trip_date", F.col("pu_county").alias("county")).agg(
        F.count("*").alias("trips"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg(_trip_seconds()).alias("avg_trip_seconds"),
    )


def county_summaries(trips: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, range and quartiles of fare, distance and duration per non-null pickup county."""
    trips_with_duration = _filter_known_county(trips).withColumn(
        "trip_seconds", _trip_seconds()
    )
    return quartile_summary(
        trips_with_duration,
        ["fare_amount", "trip_distance", "trip_seconds"],
        by=["county"],
    )


def zone_month_trips(trips: DataFrame) -> DataFrame:
    """Count trips per pickup zone name and month number across all years."""
    month = F.month(clock.calendar_date("pu_datetime")).alias("month")
    return trips.groupBy("pu_zone", month).agg(F.count("*").alias("row_count"))


def filter_by_pickup_zone(
    trips: DataFrame, zones: DataFrame, zone_name: str
) -> DataFrame:
    """Return trips picked up in the named zone. Several location IDs may share a zone name."""
    # Spark pushes a semi-join below aggregates, so other zones' trips are filtered out before deduplication.
    location_ids = zones.filter(F.col("zone") == zone_name).selectExpr(
        "location_id AS pu_location_id"
    )
    return trips.join(location_ids, "pu_location_id", "left_semi").withColumn(
        "pu_zone", F.lit(zone_name)
    )


def _filter_known_county(trips: DataFrame) -> DataFrame:
    return trips.filter("pu_county IS NOT NULL").withColumnRenamed(
        "pu_county", "county"
    )


def _trip_seconds() -> Column:
    return clock.seconds_between("pu_datetime", "do_datetime")
