"""Reconcile the wide table against its source trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.reshape import cross_join_single_rows

WEATHER_VALUES = ("temp", "rhum", "prcp", "snwd", "wdir", "wspd", "cldc", "coco")


def reconcile(trips: DataFrame, wide: DataFrame) -> DataFrame:
    """Return one row with independent row counts for both tables and the count of wide rows missing each enrichment."""
    return cross_join_single_rows(
        trips.agg(F.count("*").alias("base_rows")),
        wide.agg(
            F.count("*").alias("wide_rows"),
            F.count_if(F.isnull("pu_county")).alias("without_pu_county"),
            F.count_if(F.isnull("do_county")).alias("without_do_county"),
            F.count_if(F.isnull("measurement")).alias("without_measurement"),
            F.count_if(F.isnull(F.coalesce(*WEATHER_VALUES))).alias("without_weather"),
        ),
    )
