"""Broadcast the small side of a join only after checking its actual size."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbside.session import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
WORD_BYTES = 8
JOIN_METHODS = BROADCAST, SHUFFLE = ("broadcast", "shuffle")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize and measure a flat DataFrame in one pass, adding a broadcast hint if it fits in ``max_bytes``.

    Spark estimates an aggregate's size from its input, so it would shuffle all trips to join a few thousand
    hourly readings. DataFrames over the limit get no hint: they use a shuffle join, and adaptive query execution
    splits any skewed partitions.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, _total_bytes(df).alias("bytes"))
    )
    return (
        F.broadcast(materialized_df)
        if observation.get["bytes"] <= max_bytes
        else materialized_df
    )


def with_join_hint(
    lookup_df: DataFrame, method: str | None, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a join hint to a flat DataFrame, checking its size before broadcasting. ``None`` lets Spark choose."""
    if method not in (None, *JOIN_METHODS):
        raise ValueError(f"The join methods are {JOIN_METHODS}, not {method!r}")
    if (
        method == BROADCAST
        and lookup_df.agg(_total_bytes(lookup_df)).first()[0] <= max_bytes
    ):
        return F.broadcast(lookup_df)
    return lookup_df.hint("merge") if method else lookup_df


def _total_bytes(df: DataFrame) -> Column:
    variable_width_columns = [
        name for name, sql_type in df.dtypes if sql_type in ("string", "binary")
    ]
    fixed_width = F.lit(WORD_BYTES * (len(df.columns) + 1))
    return F.zeroifnull(
        F.sum(
            sum(
                (F.zeroifnull(F.octet_length(name)) for name in variable_width_columns),
                fixed_width,
            )
        )
    )
