"""Prefilter a large table with a Bloom filter of a smaller one, without shuffling the large table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.broadcast import WORD_BYTES

# Allocating 16 bits per row and setting four of them gives a false positive rate of about 0.5%.
ROWS_PER_WORD = 4
BITS_PER_ROW = 4
WORDS_PER_BLOCK = 64


def bloom_filter_rows(
    probe_df: DataFrame,
    build_df: DataFrame,
    columns: Sequence[str],
    build_count: int,
    max_bytes: int,
) -> DataFrame:
    """Return the rows of ``probe_df`` that match ``build_df`` on ``columns``, plus some false positives.

    ``build_count`` is the number of rows in ``build_df``.
    """
    return split_by_bloom_filter(probe_df, build_df, columns, build_count, max_bytes)[0]


def split_by_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    columns: Sequence[str],
    build_count: int,
    max_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows that may match ``build_df`` and rows that definitely do not.

    A Bloom filter of ``build_df`` is aggregated on the executors and broadcast. It never exceeds ``max_bytes`` by
    more than one block; if that limit is too low, the false positive rate increases.
    """
    num_blocks = (
        min(build_count // ROWS_PER_WORD, max_bytes // WORD_BYTES) // WORDS_PER_BLOCK
        + 1
    )
    digest = F.xxhash64(*columns)
    # Shift amounts are modulo 64, so each bit position comes from a different six bits of the digest.
    shifts = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_ROW)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        ),
    )
    word_index = F.pmod(F.shiftright(digest, 6 * BITS_PER_ROW), WORDS_PER_BLOCK).cast(
        "int"
    )
    block_index = F.pmod(F.shiftright(digest, 6 * BITS_PER_ROW + 6), num_blocks)

    words_df = build_df.groupBy(
        block_index.alias("filter_block"), word_index.alias("word")
    ).agg(F.bit_or(mask).alias("bits"))
    word_map = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    sparse_df = words_df.groupBy("filter_block").agg(word_map.alias("set"))
    dense_words = F.transform(
        F.sequence(F.lit(0), F.lit(WORDS_PER_BLOCK - 1)),
        lambda i: F.zeroifnull(F.col("set")[i]),
    )
    bloom_df = F.broadcast(
        sparse_df.select("filter_block", dense_words.alias("filter_words"))
    )
    all_bits_set = F.col("filter_words")[word_index].bitwiseAND(mask) == mask
    might_contain = (block_index == F.col("filter_block")) & all_bits_set
    return probe_df.join(bloom_df, might_contain, "left_semi"), probe_df.join(
        bloom_df, might_contain, "left_anti"
    )
