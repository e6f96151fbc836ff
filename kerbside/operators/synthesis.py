"""Generate synthetic data from a table's per-column profile."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from kerbside.functions import draws
from kerbside.functions.clock import MICROS_PER_SECOND
from kerbside.functions.draws import DEFAULT_SEED
from kerbside.functions.parsing import ntz_to_utc_timestamp, finite
from kerbside.operators.broadcast import broadcast_if_small
from kerbside.operators.numbering import add_row_index
from kerbside.operators.profiling import numeric_profile, value_counts
from kerbside.session import run_concurrently

ROW_NO = "row_no"

CATEGORY_TYPES = (StringType, IntegralType)
TIME_TYPES = (TimestampType, TimestampNTZType)
SUPPORTED_TYPES = (*CATEGORY_TYPES, *TIME_TYPES, FractionalType)


@dataclass(frozen=True)
class Categories:
    """Distinct values and cardinalities of the categorical columns. ``idx`` indexes the values within each column.

    The values are kept in a DataFrame and joined rather than collected, because cardinality is unbounded.
    """

    values: DataFrame
    counts: Mapping[str, int]


@dataclass(frozen=True)
class TableProfile:
    """Schema and statistics for generating synthetic rows. ``measures`` covers fractional and timestamp columns."""

    schema: StructType
    measures: Mapping[str, Row]
    categories: Categories | None


def profile_table(df: DataFrame) -> TableProfile:
    """Profile each column by data type. Raise ``TypeError`` for types other than string, numeric and timestamp."""
    unsupported = [
        field.simpleString()
        for field in df.schema
        if not isinstance(field.dataType, SUPPORTED_TYPES)
    ]
    if unsupported:
        raise TypeError(f"Cannot profile {', '.join(unsupported)}")
    measures, categories = run_concurrently(
        df.sparkSession, lambda: _profile_measures(df), lambda: _profile_categories(df)
    )
    return TableProfile(df.schema, measures, categories)


def generate_synthetic_rows(
    spark: SparkSession, profile: TableProfile, num_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``num_rows`` rows indexed by ``row_no``, sampling each profiled column independently.

    Integers and strings are sampled uniformly from the distinct values, including null. Fractional values are
    sampled from a normal distribution and clamped to the observed range. Timestamps are sampled uniformly from
    the observed range, in whole seconds.
    """
    df = spark.range(num_rows).toDF(ROW_NO)
    sampled_cols = {}
    for field in profile.schema:
        if isinstance(field.dataType, CATEGORY_TYPES):
            df = _with_random_category(df, field, profile.categories, seed)
        else:
            sampler = (
                _uniform_time
                if isinstance(field.dataType, TIME_TYPES)
                else _clamped_normal
            )
            sampled_cols[field.name] = sampler(
                field, profile.measures[field.name], seed
            ).cast(field.dataType)
    return df.withColumns(sampled_cols).select(ROW_NO, *profile.schema.names)


def join_random_row(
    df: DataFrame, indexed_df: DataFrame, num_choices: int, salt: str, seed: int
) -> DataFrame:
    """Left join each row to a random row of ``indexed_df``, whose ``idx`` must run from 0 to ``num_choices`` - 1."""
    random_idx = draws.uniform_index(max(num_choices, 1), seed, salt, ROW_NO)
    return df.join(indexed_df, random_idx == F.col("idx"), "left").drop("idx")


def _profile_measures(df: DataFrame) -> dict[str, Row]:
    fields = [
        field for field in df.schema if not isinstance(field.dataType, CATEGORY_TYPES)
    ]
    if not fields:
        return {}
    numeric_df = df.select(*(_as_number(field).alias(field.name) for field in fields))
    return {
        profile.column_name: profile
        for profile in numeric_profile(numeric_df).collect()
    }


def _profile_categories(df: DataFrame) -> Categories | None:
    categorical_cols = [
        field.name for field in df.schema if isinstance(field.dataType, CATEGORY_TYPES)
    ]
    if not categorical_cols:
        return None
    distinct_df = value_counts(df.select(*categorical_cols)).drop("row_count")
    values_df = broadcast_if_small(add_row_index(distinct_df, within=["column_name"]))
    return Categories(
        values_df, dict(values_df.groupBy("column_name").count().collect())
    )


def _with_random_category(
    df: DataFrame, field: StructField, categories: Categories, seed: int
) -> DataFrame:
    values_df = categories.values.filter(F.col("column_name") == field.name).select(
        "idx", F.col("value_text").try_cast(field.dataType).alias(field.name)
    )
    return join_random_row(
        df, values_df, categories.counts.get(field.name, 0), field.name, seed
    )


def _as_number(field: StructField) -> Column:
    """Convert a fractional column to a finite double, or a timestamp column to epoch seconds."""
    if isinstance(field.dataType, FractionalType):
        return finite(field.name)
    timestamp = (
        field.name
        if isinstance(field.dataType, TimestampType)
        else ntz_to_utc_timestamp(field.name)
    )
    return F.unix_micros(timestamp) / MICROS_PER_SECOND


def _clamped_normal(field: StructField, profile: Row, seed: int) -> Column:
    if profile.stddev is None or not math.isfinite(profile.mean + profile.stddev):
        return F.lit(None)
    value = _round_statistic(profile.mean) + _round_statistic(
        profile.stddev
    ) * draws.standard_normal(seed, field.name, ROW_NO)
    return draws.clamp(value, profile.min_value, profile.max_value)


def _uniform_time(field: StructField, profile: Row, seed: int) -> Column:
    if profile.value_count == 0:
        return F.lit(None)
    max_seconds = math.floor(profile.max_value)
    min_seconds = min(math.ceil(profile.min_value), max_seconds)
    epoch_seconds = min_seconds + draws.uniform_index(
        max_seconds - min_seconds + 1, seed, field.name, ROW_NO
    )
    if isinstance(field.dataType, TimestampType):
        return F.timestamp_seconds(epoch_seconds)
    return F.timestamp_add("SECOND", epoch_seconds, F.expr("timestamp_ntz'1970-01-01'"))


def _round_statistic(statistic: float) -> float:
    """Round to 9 significant digits, since the trailing digits depend on floating-point summation order."""
    return float(f"{statistic:.9g}")
