"""Find the rows in a batch that are not already in the target table.

The target is much larger than the batch, so it is pruned before the join: first to the weeks present in the
batch, then with a Bloom filter of the batch. Shuffle volume therefore scales with batch size. Both steps may
keep extra rows but never drop a match; the join compares the actual values.
"""

import heapq
from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import SECONDS_PER_WEEK, epoch_week, find_timestamp_column
from kerbside.operators.bloom import bloom_filter_rows
from kerbside.operators.broadcast import MAX_BROADCAST_BYTES
from kerbside.operators.reshape import with_all_columns

# Bad timestamps can spread a batch over many weeks, so cap the number of ranges in the time filter.
MAX_TIME_RANGES = 16


def find_new_rows(
    batch: DataFrame, target: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return batch rows missing from the target, using a null-safe anti join on all target columns.

    Batch-only columns are preserved but not compared; columns missing from the batch are treated as null.
    Duplicates within the batch are kept. The batch is scanned three times, so cache it if that is expensive.
    """
    batch = with_all_columns(batch, target.dtypes)
    target, batch_row_count = _prune_to_batch_weeks(target, batch)
    candidates_df = bloom_filter_rows(
        target, batch, target.columns, batch_row_count, max_broadcast_bytes
    )
    existing_df = candidates_df.distinct().toDF(
        *(f"held_{name}" for name in target.columns)
    )
    join_condition = [F.equal_null(name, f"held_{name}") for name in target.columns]
    # Existing rows are distinct, so adaptive query execution can split skewed batch duplicates across tasks.
    return batch.join(existing_df, join_condition, "left_anti")


def within_weeks(time_column: str, weeks: Collection[int | None]) -> Column:
    """Build a predicate that covers at least these epoch weeks and can use Parquet statistics for data skipping."""
    ranges = [
        f"{time_column} >= timestamp_seconds({first_week * SECONDS_PER_WEEK}) "
        f"AND {time_column} < timestamp_seconds({(last_week + 1) * SECONDS_PER_WEEK})"
        for first_week, last_week in _covering_ranges(
            sorted(week for week in weeks if week is not None)
        )
    ]
    return F.expr(
        " OR ".join([f"{time_column} IS NULL" if None in weeks else "false", *ranges])
    )


def _covering_ranges(sorted_values: Sequence[int]) -> list[tuple[int, int]]:
    """Cover the values with at most ``MAX_TIME_RANGES`` inclusive ranges, splitting at the largest gaps."""
    if not sorted_values:
        return []
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_values)
        if after - before > 1
    ]
    largest_gaps = sorted(
        heapq.nlargest(MAX_TIME_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = [sorted_values[0], *(after for _, after in largest_gaps)]
    ends = [*(before for before, _ in largest_gaps), sorted_values[-1]]
    return list(zip(starts, ends, strict=True))


def _prune_to_batch_weeks(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, int]:
    """Return the target pruned on its first timestamp column (if any), along with the batch row count."""
    time_column = find_timestamp_column(target)
    if time_column is None:
        return target, batch.count()
    rows_per_week = dict(batch.groupBy(epoch_week(time_column)).count().collect())
    return target.filter(within_weeks(time_column, rows_per_week)), sum(
        rows_per_week.values()
    )
