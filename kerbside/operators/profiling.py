"""Profile the columns of any table. Each profile scans its input once, regardless of the number of columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from kerbside.functions.clock import calendar_date, hour_start
from kerbside.functions.parsing import (
    integer_from_text,
    is_numeric_string,
    quote_identifier,
    text_or_null,
)
from kerbside.operators.reshape import aggregate_to_rows, union_all

# Relative rank error is at most 1 / QUARTILE_ACCURACY. Each task emits sketches of about this many values.
QUARTILE_ACCURACY = 2_000
# 2**16 HyperLogLog buckets give a standard error of 0.4%.
SKETCH_BITS = 16
# Merge per-task sketches in this many groups first, so no single task has to read them all.
SKETCH_GROUPS = 256
# Dividing by this is exact and lets even the largest double be squared without overflow.
OVERFLOW_SCALE = 2.0**600
TEXT_KINDS = ("empty", "integer", "decimal", "text")


def numeric_profile(numeric_df: DataFrame) -> DataFrame:
    """Compute each column's non-null count, null count, mean, sample standard deviation, min and max."""
    return aggregate_to_rows(
        numeric_df,
        (
            {
                "column_name": name,
                "value_count": F.count(name),
                "skipped_count": F.count("*") - F.count(name),
                **_moments(F.col(name)),
            }
            for name in numeric_df.columns
        ),
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and non-null count, plus mean, sample standard deviation, min and max if numeric."""

    def build_column_stats(field):
        name = quote_identifier(field.name)
        numeric_values = (
            F.col(name) if isinstance(field.dataType, NumericType) else F.lit(None)
        )
        stats = {
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "value_count": F.count(name),
        }
        return {**stats, **_moments(numeric_values.cast("double"))}

    return aggregate_to_rows(df, map(build_column_stats, df.schema))


def quartile_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact count, mean, standard deviation, min and max, plus approximate quartiles, per group and column."""
    numeric_df = df.select(*by, *(F.col(name).cast("double") for name in columns))
    summary_df = aggregate_to_rows(
        numeric_df,
        (
            {
                "column_name": name,
                "value_count": F.count(name),
                **_moments(F.col(name)),
                "quartiles": F.percentile_approx(
                    name, [0.25, 0.5, 0.75], QUARTILE_ACCURACY
                ),
            }
            for name in columns
        ),
        by,
    )
    quartiles = ("quartiles[0] AS p25", "quartiles[1] AS p50", "quartiles[2] AS p75")
    return summary_df.selectExpr(
        *by,
        "column_name",
        "value_count",
        "mean",
        "stddev",
        "min_value",
        *quartiles,
        "max_value",
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count the rows for each distinct value in each column, including null. Values are cast to strings."""
    return (
        _unpivot_as_text(df)
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("row_count"))
    )


def time_coverage(df: DataFrame, column: str) -> DataFrame:
    """Summarize a timestamp column in one row: non-null and null counts, min, max and number of distinct hours."""
    hourly_df = df.groupBy(hour_start(column).alias("hour_start")).agg(
        F.count("*").alias("rows"),
        F.min(column).alias("earliest"),
        F.max(column).alias("latest"),
    )
    has_timestamp = F.isnotnull("hour_start")
    return hourly_df.agg(
        F.lit(column).alias("column_name"),
        F.zeroifnull(F.sum(F.when(has_timestamp, F.col("rows")))).alias("value_count"),
        F.zeroifnull(F.sum(F.when(~has_timestamp, F.col("rows")))).alias("null_count"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        calendar_date(F.max("latest")).alias("latest_date"),
        F.count("hour_start").alias("hours_covered"),
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count. Only HLL sketches are shuffled."""
    columns = [quote_identifier(name) for name in df.columns]
    # Hashing lets one sketch type handle all data types, and normalizes NaNs and signed zeros.
    hashed_df = df.selectExpr(
        *(f"nvl2({column}, xxhash64({column}), NULL) AS {column}" for column in columns)
    )
    agg_template = (
        "struct(count({0}) AS value_count, hll_sketch_agg({0}, {1}) AS sketch) AS {0}"
    )
    sketches_df = hashed_df.groupBy(F.spark_partition_id() % SKETCH_GROUPS).agg(
        *(F.expr(agg_template.format(column, SKETCH_BITS)) for column in columns)
    )
    return aggregate_to_rows(
        sketches_df,
        (
            {
                "column_name": name,
                "value_count": F.expr(f"zeroifnull(sum({column}.value_count))"),
                "distinct_estimate": F.expr(
                    f"hll_sketch_estimate(hll_union_agg({column}.sketch))"
                ),
            }
            for name, column in zip(df.columns, columns, strict=True)
        ),
    )


def infer_column_types(string_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (int, double or string) for each string column and count its values by kind."""
    classified_df = _unpivot_as_text(string_df).select(
        "column_name", _classify_text("value_text").alias("kind")
    )
    # Placeholder rows have a null kind and are not counted, but ensure every column is reported for empty input.
    placeholder_df = string_df.sparkSession.tvf.explode(F.lit(string_df.columns)).toDF(
        "column_name"
    )
    counts = [
        F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in TEXT_KINDS
    ]
    return (
        union_all([classified_df, placeholder_df])
        .groupBy("column_name")
        .agg(*counts)
        .selectExpr(
            "column_name",
            "CASE WHEN text_count > 0 OR integer_count + decimal_count = 0 THEN 'string' "
            "WHEN decimal_count > 0 THEN 'double' ELSE 'int' END AS inferred_type",
            "* EXCEPT (column_name)",
        )
    )


def _unpivot_as_text(df: DataFrame) -> DataFrame:
    string_df = df.selectExpr(
        *(f"CAST({quote_identifier(name)} AS string)" for name in df.columns)
    )
    return string_df.unpivot([], None, "column_name", "value_text")


def _classify_text(name: str) -> Column:
    return (
        F.when(F.isnull(text_or_null(name)), "empty")
        .when(F.isnotnull(integer_from_text(name)), "integer")
        .when(is_numeric_string(name), "decimal")
        .otherwise("text")
    )


def _moments(values: Column) -> dict[str, Column]:
    """Build aggregates for the mean, sample standard deviation, min and max.

    If the standard deviation overflows, it is computed from scaled values. The sum must still fit in a double.
    """
    count = F.count(values)
    mean = F.avg(values)
    stddev = F.stddev_samp(values)
    scaled_sum_squares = F.sum(
        (values / OVERFLOW_SCALE) * (values / OVERFLOW_SCALE)
    ) - count * (mean / OVERFLOW_SCALE) * (mean / OVERFLOW_SCALE)
    stddev = F.when(
        stddev >= math.inf,
        F.sqrt(F.try_divide(scaled_sum_squares, count - 1)) * OVERFLOW_SCALE,
    ).otherwise(stddev)
    return {
        "mean": mean,
        "stddev": stddev,
        "min_value": F.min(values),
        "max_value": F.max(values),
    }
