"""Feature engineering for demand model training and inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.functions.draws import DEFAULT_SEED
from kerbside.operators.profiling import quartile_summary
from kerbside.operators.sampling import split_train_test

KEYS = ("pu_date", "pu_hour", "pu_county")
LABEL = "demand"
WEATHER_FEATURES = ("temp", "rhum", "prcp", "cldc")
NUMERIC_FEATURES = ("temp", "rhum", "prcp")
CATEGORICAL_FEATURES = ("pu_weekday", "pu_hour", "pu_county", "cldc")
TEST_FRACTION = 0.2


def build_demand_features(hourly_totals_df: DataFrame) -> DataFrame:
    """Build one training row per hour and county from ``hourly_totals`` output that includes the weather columns."""
    return hourly_totals_df.select(
        clock.calendar_date("hour_start").alias("pu_date"),
        *_time_features("hour_start"),
        "pu_county",
        *WEATHER_FEATURES,
        F.col("trips").alias(LABEL),
    )


def summarize_features(features_df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, range and quartiles of the numeric columns."""
    return quartile_summary(features_df, ["pu_hour", *WEATHER_FEATURES, LABEL])


def split_features(features_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Drop unlabelled rows and assign the rest to 'train' or 'test' in an 80/20 split."""
    return split_train_test(
        features_df.filter(F.isnotnull(LABEL)), KEYS, TEST_FRACTION, seed
    )


def build_forecast_features(weather_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Build inference features for each hour in the cleaned ``weather_df`` and each county in ``zones_df``."""
    counties = [row.county for row in zones_df.select("county").distinct().collect()]
    county_col = F.explode(F.lit(counties).cast("array<string>")).alias("pu_county")
    return weather_df.select(
        "datetime", *_time_features("datetime"), county_col, *WEATHER_FEATURES
    )


def _time_features(timestamp_col: str) -> list[Column]:
    return [
        clock.weekday_name(timestamp_col).alias("pu_weekday"),
        clock.hour_of_day(timestamp_col).alias("pu_hour"),
    ]
