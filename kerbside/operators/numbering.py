"""Assign consecutive row indices without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import materialize

NUM_BUCKETS = 4_096


def add_row_index(
    distinct_df: DataFrame, within: Sequence[str] = (), buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Add a deterministic ``idx`` column that numbers the k rows of each group from 0 to k-1.

    Rows are hashed into buckets and numbered within each bucket. Only the bucket counts, at most ``buckets``
    per group, are summed in a single task. Because the rows are distinct, they are evenly distributed.
    """
    columns = distinct_df.columns
    bucket_keys = [*within, "bucket"]
    bucketed_df = materialize(
        distinct_df.withColumn("bucket", F.pmod(F.xxhash64(*columns), buckets))
    )
    cumulative_window = Window.partitionBy(*within).orderBy("bucket")
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("size"))
        .select(
            *bucket_keys,
            (F.sum("size").over(cumulative_window) - F.col("size")).alias("offset"),
        )
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(*columns)
    )
    return (
        bucketed_df.withColumn("place", bucket_row_number)
        .join(offsets_df, bucket_keys)
        .select(*columns, F.expr("offset + place - 1 AS idx"))
    )
