"""Trip demand by time, weather and air quality.

Each report aggregates ``hourly_totals``, which must include the county, weather or air-quality columns it uses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.functions.weather import weather_class


def daily_county_demand(hours: DataFrame) -> DataFrame:
    """Count trips per pickup date and non-null pickup county."""
    return (
        hours.filter("pu_county IS NOT NULL")
        .groupBy(clock.calendar_date("hour_start").alias("trip_date"), "pu_county")
        .agg(F.sum("trips").alias("total_trips"))
    )


def weekday_demand(hours: DataFrame) -> DataFrame:
    """Count trips per day of the week."""
    return hours.groupBy(clock.weekday_name("hour_start").alias("day")).agg(
        F.sum("trips").alias("trips")
    )


def weekday_hour_trips(hours: DataFrame) -> DataFrame:
    """Count trips per weekday and hour of day, sorted by day name, then by trip count descending."""
    return (
        hours.groupBy(
            clock.weekday_name("hour_start").alias("day"),
            clock.hour_of_day("hour_start").alias("hour"),
        )
        .agg(F.sum("trips").alias("trips"))
        .orderBy("day", F.desc("trips"))
    )


def month_trips(hours: DataFrame) -> DataFrame:
    """Count trips per month name across all years, sorted alphabetically."""
    month = F.monthname(clock.calendar_date("hour_start")).alias("month")
    return hours.groupBy(month).agg(F.sum("trips").alias("trips")).orderBy("month")


def weather_impact_demand(hours: DataFrame) -> DataFrame:
    """Compute trips, hours with at least one pickup, and their ratio per weather class and non-null pickup county."""
    return (
        hours.filter("pu_county IS NOT NULL")
        .groupBy(weather_class().alias("weather_cond"), "pu_county")
        .agg(
            F.sum("trips").alias("trips"),
            F.count_distinct("hour_start").alias("weather_hours"),
        )
        .withColumn(
            "trips_per_hour", F.round(F.try_divide("trips", "weather_hours"), 2)
        )
    )


def weather_demand_ranking(hours: DataFrame) -> DataFrame:
    """Return each county's weather classes, sorted by trips per hour ascending."""
    return (
        weather_impact_demand(hours)
        .selectExpr(
            "pu_county AS county", "weather_cond", "weather_hours", "trips_per_hour"
        )
        .orderBy("county", "trips_per_hour")
    )


def wet_dry_trips(hours: DataFrame) -> DataFrame:
    """Compute trip count and mean distance for hours with precipitation versus all other hours."""
    group_key = F.expr("IF(prcp > 0, 'greater_than_0', 'zero_or_null') AS column_group")
    return _count_and_distance(hours, group_key)


def precipitation_buckets(hours: DataFrame) -> DataFrame:
    """Compute trip count and mean distance per 1 mm precipitation bucket, sorted with nulls first."""
    return _count_and_distance(hours, F.floor("prcp").alias("prcp_interval")).orderBy(
        "prcp_interval"
    )


def precipitation_range(hours: DataFrame) -> DataFrame:
    """Return the maximum and minimum precipitation across hours with a pickup."""
    return hours.agg(F.max("prcp").alias("max_prcp"), F.min("prcp").alias("min_prcp"))


def trips_per_measurement(hours: DataFrame) -> DataFrame:
    """Count trips with a non-null pickup county per air-quality measurement, sorted with nulls first."""
    return (
        hours.groupBy("measurement")
        .agg(F.expr("sum(IF(pu_county IS NULL, 0, trips)) AS trips"))
        .orderBy("measurement")
    )


def trips_per_known_measurement(hours: DataFrame) -> DataFrame:
    """Return ``trips_per_measurement`` excluding null measurements."""
    return trips_per_measurement(hours.filter("measurement IS NOT NULL"))


def _count_and_distance(hours: DataFrame, group_key: Column) -> DataFrame:
    return hours.groupBy(group_key).agg(
        F.sum("trips").alias("cnt"),
        F.try_divide(F.sum("distance_sum"), F.sum("distance_count")).alias(
            "avg_trip_distance"
        ),
    )
