"""Deduplicate by key deterministically, regardless of input order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import TableSpec
from kerbside.operators.rules import valid_rows


def min_row_struct(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the minimum struct of ``columns``, ordering nulls last.

    Unlike ``row_number`` over a window, an aggregate shuffles only one row per key per task regardless of
    skew, and Spark prunes it from the plan when its columns are unused.
    """
    fields = (f"{name} IS NULL AS {name}_is_null, {name}" for name in columns)
    return F.expr(f"min(struct({', '.join(fields)}))")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the non-key columns from left to right. Null keys compare equal."""
    value_columns = [name for name in df.columns if name not in keys]
    if not keys:
        return df
    if not value_columns:
        return df.distinct()
    # A plain min on the first value column allows hash aggregation. Spark sorts only if the other columns are used.
    deduped_df = df.groupBy(*keys).agg(
        F.min(value_columns[0]).alias(value_columns[0]),
        min_row_struct(value_columns).alias("survivor"),
    )
    return deduped_df.selectExpr(
        *(
            f"survivor.{name}" if name in value_columns[1:] else name
            for name in df.columns
        )
    )


def clean_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop invalid rows before deduplicating by primary key, so an invalid row never displaces a valid one."""
    return deduplicate_by_key(valid_rows(df, spec), spec.primary_keys)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total (``row_count``) and distinct (``variants``) row counts."""
    variants_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return (
        variants_df.groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variants"))
        .filter("row_count > 1")
    )


def has_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    return (
        bool(keys)
        and not df.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .isEmpty()
    )
