"""Downsample air quality readings to one per clock hour.

Timestamp ties are broken by county, then by the value columns, in ascending order. Cleaning resolves duplicate
keys with the same value ordering, so valid readings give the same result without being deduplicated first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import hour_start
from kerbside.operators.dedupe import deduplicate_by_key, min_row_struct


def first_reading_per_hour(air: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each hour's earliest reading nationwide, or per county with ``per=["county"]``."""
    return deduplicate_by_key(_with_hour_start(air), ["hour_start", *per])


def last_reading_per_hour(air: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each hour's latest reading nationwide, or per county with ``per=["county"]``."""
    return deduplicate_by_key(
        _with_recency_sort_key(_with_hour_start(air)), ["hour_start", *per]
    ).drop("age")


def first_and_last_per_hour(air: DataFrame) -> DataFrame:
    """Return each hour's earliest and latest readings in one row, using a single scan."""
    hourly_df = (
        _with_recency_sort_key(_with_hour_start(air))
        .groupBy("hour_start")
        .agg(
            min_row_struct(["reading_time", "county", "measurement"]).alias("earliest"),
            min_row_struct(["age", "county", "measurement"]).alias("latest"),
        )
    )
    return hourly_df.selectExpr(
        "hour_start AS datetime",
        "earliest.county AS first_county",
        "earliest.measurement AS first_measurement",
        "latest.county AS last_county",
        "latest.measurement AS last_measurement",
    )


def _with_hour_start(air: DataFrame) -> DataFrame:
    value_columns = [name for name in air.columns if name not in ("county", "datetime")]
    return air.select(
        hour_start("datetime").alias("hour_start"),
        F.col("datetime").alias("reading_time"),
        "county",
        *value_columns
    )


def _with_recency_sort_key(readings: DataFrame) -> DataFrame:
    """Prepend an ``age`` sort key that orders the latest reading first."""
    return readings.selectExpr("-unix_micros(reading_time) AS age", "*")
