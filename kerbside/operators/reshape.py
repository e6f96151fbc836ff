"""Helpers to reshape aggregates into report rows and combine DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Record = Mapping[str, Column | str]


def aggregate_to_rows(
    df: DataFrame, records: Iterable[Record], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record and group, computed in a single aggregation.

    Each record maps output column names to aggregate expressions or string literals. Without ``group_cols``,
    every record produces a row even if the input is empty.
    """
    structs = [
        F.named_struct(*(F.lit(part) for entry in record.items() for part in entry))
        for record in records
    ]
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*structs).alias("records"))
        .select(*group_cols, F.inline("records"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_all_columns(
    df: DataFrame, column_types: Iterable[tuple[str, str]]
) -> DataFrame:
    """Add a typed null column for each entry in ``column_types`` that is missing from ``df``."""
    missing_cols = {
        name: F.lit(None).cast(sql_type)
        for name, sql_type in column_types
        if name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df


def cross_join_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row containing all of their columns."""
    union_df = union_all(single_row_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def union_with_label(
    label_col: str, dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
