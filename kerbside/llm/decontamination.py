"""Find the documents that quote a benchmark item, word for word or with edits.

A window of an item's size starts at every word of a text. Windows are embedded by CGK random walks, sampled keys
of the embedding find the items that they may resemble, and an exact alignment decides. Windows with too few of the
items' word pairs to be within reach of any are not embedded; that loses no match.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    SortedHashIndex,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    gather,
    concat_ranges,
    runs,
    window_hashes,
)
from kerbside.llm.edit_distance import find_best_alignments, calibrated_walks
from kerbside.llm.runtime import filter_by_keys, row_key, store, make_text_udf
from kerbside.llm.words import DROP_PUNCTUATION, TokenizedTexts

# Approximate text size of each benchmark block. Every block requires one scan of the corpus.
BENCHMARK_BLOCK_BYTES = 2 * 2**20
# Each item is indexed under the largest window size that does not exceed its length. Long items are split into parts
# of at most PART_WORDS words, since a copy with a low edit rate also has a low edit rate in at least one part.
WINDOW_SIZES = (4, 6, 8, 10, 12, 15, 19, 24, 30, 38, 48, 60)
PART_WORDS = 74
# Word budget per LSH table. Larger tables hold so many bigrams that unrelated text would pass the prefilter.
TABLE_WORDS = 4000
ALIGNMENT_CELLS = 2**20

MATCHES_TYPE = "array<struct<item_id: long, edits: long, start: long, end: long>>"


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching thresholds. A match may differ in up to ``max_edit_percent`` percent of the item's words.

    ``recall`` is the fraction of copies detected at that many random edits. Recall is higher for closer copies, and
    exact copies are always found. Items shorter than ``min_item_words`` are ignored, as they could occur in any text.
    """

    max_edit_percent: int = 20
    recall: float = 0.95
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_percent <= 30
            and 0 < self.recall < 1
            and self.min_item_words >= WINDOW_SIZES[0]
        ):
            raise ValueError(
                f"Expected at most 30 percent of edits, a recall below 1 and items of 4 words: {self}"
            )

    def edits(self, word_counts: np.ndarray) -> np.ndarray:
        return word_counts * self.max_edit_percent // 100


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for each row, given a benchmark of ``item_id`` and ``text``.

    Matching ignores case and punctuation. ``matches`` holds the best match per item (fewest edits, then earliest
    position), sorted by item. Spans are zero-based word offsets with an exclusive end.

    Null and empty texts are never contaminated. Rows with null or duplicate ids are searched normally, and duplicate
    rows each get a result. Null and empty items match nothing, and benchmark items are deduplicated.
    """
    joined = docs.select("doc_id", row_key(docs).alias("key")).join(
        _find_matches(docs, benchmark, tolerance), "key", "left"
    )
    return joined.select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    return filter_by_keys(docs, _find_matches(docs, benchmark, tolerance), "anti")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    text = F.make_valid_utf8(F.col("text").cast("string"))
    items = benchmark.select(
        F.col("item_id").cast("long"), text.alias("text")
    ).distinct()
    n_blocks = (
        items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
        // BENCHMARK_BLOCK_BYTES
        + 1
    )

    def search_block(block_id):
        block_items = items.filter(
            (F.col("text") != "")
            & (F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id)
        )
        index = _BenchmarkIndex(block_items.toArrow(), tolerance)
        match_udf = make_text_udf(docs.sparkSession, index.find, MATCHES_TYPE)
        return store(
            docs.select(
                row_key(docs).alias("key"), F.explode(match_udf(text)).alias("match")
            )
        )

    matches = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    return matches.groupBy("key").agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    non_ascii_symbol_pattern = r"[^\x00-\x7f\pL\pM\pN]"
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return TokenizedTexts(
        pc.replace_substring_regex(casefolded, non_ascii_symbol_pattern, " "),
        DROP_PUNCTUATION,
    )


class _LshTable:
    """LSH table for a group of items, or item parts, that share a window size."""

    def __init__(
        self,
        size: int,
        items: TokenizedTexts,
        parts: Sequence[tuple[int, int]],
        tolerance: MatchTolerance,
    ) -> None:
        starts, lengths = np.array(parts).T
        max_edits = tolerance.edits(lengths)
        self.walks = calibrated_walks(size, int(max_edits.max()), tolerance.recall)
        # Exclude bigrams of two identical words, or any text repeating that word would pass the prefilter.
        differs_from_next = items.hashes[1:] != items.hashes[:-1]
        bigram_positions = concat_ranges(starts, lengths - 1)
        self.pairs = bigram_positions[differs_from_next[bigram_positions]]
        # A match spans at most `reach` words, and each edit removes at most two bigrams.
        bigram_offsets = lengths_to_offsets(differs_from_next)
        self.least_pairs = (
            bigram_offsets[starts + lengths - 1]
            - bigram_offsets[starts]
            - 2 * max_edits
        ).min()
        self.reach = (lengths + max_edits).max()

        keys = np.concatenate([keys for _, keys in self._embed(items, starts)])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._parts = starts.astype(np.int32)[order // keys.shape[1]]

    def windows(self, hits: np.ndarray, n_words: int) -> np.ndarray:
        """Return window starts with enough ``hits`` (positions of this table's bigrams) within ``reach`` words."""
        if self.least_pairs <= 0:
            return np.arange(n_words)
        last_hits = hits[self.least_pairs - 1 :]
        max_starts = hits[: len(last_hits)] + 1
        min_starts = np.maximum(last_hits - self.reach + 1, 0)
        is_dense = min_starts <= max_starts
        return np.unique(
            concat_ranges(min_starts[is_dense], (max_starts - min_starts + 1)[is_dense])
        )

    def collisions(
        self, words: TokenizedTexts, window_starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (window start, part start) pairs for windows and item parts that share an LSH key."""
        for starts, keys in self._embed(words, window_starts):
            bucket_starts = np.searchsorted(self._keys, keys)
            found = self._keys.take(bucket_starts, mode="clip") == keys
            bucket_sizes = (
                np.searchsorted(self._keys, keys[found], "right") - bucket_starts[found]
            )
            starts = np.repeat(starts[found.nonzero()[0]], bucket_sizes)
            packed_pairs = np.unique(
                starts << 32
                | self._parts[concat_ranges(bucket_starts[found], bucket_sizes)]
            )
            yield np.stack([packed_pairs >> 32, packed_pairs & 0xFFFFFFFF])

    def _embed(
        self, words: TokenizedTexts, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(starts), self.walks.strings_per_call):
            batch = starts[offset : offset + self.walks.strings_per_call]
            positions = batch[:, None] + np.arange(self.walks.length)
            yield batch, self.walks.keys(
                gather(
                    words.hashes,
                    positions,
                    batch,
                    words.bounds[words.owners[batch] + 1],
                )
            )


class _BenchmarkIndex:
    """Search index for one benchmark block, held by every executor."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._items = _tokenize_normalized(items["text"].combine_chunks())
        self._edits = tolerance.edits(self._items.counts)
        parts_by_size = defaultdict(list)
        for start, count in zip(self._items.bounds, self._items.counts):
            if count >= tolerance.min_item_words:
                for part in np.array_split(
                    np.arange(start, start + count), -(-count // PART_WORDS)
                ):
                    parts_by_size[
                        max(size for size in WINDOW_SIZES if size <= len(part))
                    ].append((part[0], len(part)))
        self._tables = [
            _LshTable(
                size,
                self._items,
                parts[offset : offset + TABLE_WORDS // size],
                tolerance,
            )
            for size, parts in parts_by_size.items()
            for offset in range(0, len(parts), TABLE_WORDS // size)
        ]

        unique_bigrams, bigram_ids = np.unique(
            window_hashes(self._items.hashes, 2), return_inverse=True
        )
        self._pairs = SortedHashIndex(unique_bigrams)
        self._pair_in_table = np.zeros((len(self._tables), len(unique_bigrams)), bool)
        for has_bigram, table in zip(self._pair_in_table, self._tables):
            has_bigram[bigram_ids[table.pairs]] = True

    def find(self, texts: pa.Array) -> pa.ListArray:
        words = _tokenize_normalized(texts)
        matches = np.concatenate(
            [np.empty((0, 5), np.int64), *self._verify(words, self._candidates(words))]
        )
        matches = np.unique(matches, axis=0)
        text_indices, item_indices, edits, starts, ends = matches[
            runs(matches[:, 0] << 32 | matches[:, 1])[0]
        ].T
        best_matches = to_struct_array(
            item_id=self._ids.take(item_indices), edits=edits, start=starts, end=ends
        )
        return to_list_array(
            best_matches, np.bincount(text_indices, minlength=len(texts))
        )

    def _candidates(self, words: TokenizedTexts) -> np.ndarray:
        """Return candidate matches as rows of (item index, text index, estimated start position)."""
        bigram_ids = self._pairs.find(window_hashes(words.hashes, 2))
        hits = np.flatnonzero(bigram_ids >= 0)
        collisions = [np.empty((2, 0), np.int64)]
        for table, has_bigram in zip(self._tables, self._pair_in_table):
            collisions += table.collisions(
                words, table.windows(hits[has_bigram[bigram_ids[hits]]], len(words))
            )
        window_starts, part_starts = np.concatenate(collisions, axis=1)
        item_indices = self._items.owners[part_starts]
        starts = window_starts - (part_starts - self._items.bounds[item_indices])
        return np.unique(
            np.column_stack([item_indices, words.owners[window_starts], starts]), axis=0
        )

    def _verify(
        self, words: TokenizedTexts, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Align the full item with the text around each candidate. Yield rows of (text, item, edits, start, end)."""
        for offset, count in zip(*runs(candidates[:, 0])):
            item_index = candidates[offset, 0]
            pattern = self._items.hashes[
                self._items.bounds[item_index] : self._items.bounds[item_index + 1]
            ]
            margin = 2 * self._edits[item_index] + 1
            region = np.arange(-margin, len(pattern) + margin)
            for chunk in np.array_split(
                candidates[offset : offset + count],
                count * len(region) // ALIGNMENT_CELLS + 1,
            ):
                item_indices, text_indices, starts = chunk.T
                low, high = words.bounds[text_indices], words.bounds[text_indices + 1]
                edits, *span = find_best_alignments(
                    pattern, gather(words.hashes, starts[:, None] + region, low, high)
                )
                span = [
                    (starts - margin + bound).clip(low, high) - low for bound in span
                ]
                yield np.column_stack([text_indices, item_indices, edits, *span])[
                    edits <= self._edits[item_index]
                ]
