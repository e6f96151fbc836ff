"""Learn word vectors by random indexing and pool them into one vector per text.

Each word has a sparse random index vector derived from its hash. A word's embedding is the sum of the index
vectors of its context words across the corpus, with a separate index vector for each direction and distance.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.llm.arrays import mix64
from kerbside.llm.runtime import aggregate_counters, select_id_and_text
from kerbside.llm.words import ISOLATE_PUNCTUATION, TokenizedTexts

WORDS_PER_STEP = 2**13


@dataclass(frozen=True)
class WordVectors:
    """Case-sensitive word embeddings with one unit vector per hash bucket. Runs of punctuation count as words."""

    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 2 * self.table.shape[1] + 1

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean vector, mean elementwise product of adjacent vectors, and log word count."""
        words = TokenizedTexts(texts, ISOLATE_PUNCTUATION)
        sums = np.zeros((len(texts), 2, self.table.shape[1]))
        for (vector_sum, product_sum), buckets in zip(
            sums, np.split(_hash_to_buckets(words, len(self.table)), words.bounds[1:-1])
        ):
            for offset in range(0, len(buckets), WORDS_PER_STEP):
                vectors = self.table.take(
                    buckets[offset : offset + WORDS_PER_STEP + 1], axis=0
                )
                vector_sum += np.einsum("wd->d", vectors[:WORDS_PER_STEP])
                product_sum += np.einsum("wd,wd->d", vectors[:-1], vectors[1:])
        means = sums.reshape(len(texts), -1) / np.maximum(words.counts, 1)[:, None]
        return np.column_stack([means, np.log1p(words.counts)]).astype(np.float32)


def learn_word_vectors(
    docs: DataFrame, *, buckets: int = 2**15, dimensions: int = 64, reach: int = 2
) -> WordVectors:
    """Train on all documents. Hashing words into ``buckets`` makes model size independent of vocabulary size."""
    accumulate = partial(
        _accumulate_context_vectors, buckets=buckets, dimensions=dimensions, reach=reach
    )
    sums = aggregate_counters(
        select_id_and_text(docs), accumulate, buckets * dimensions
    ).reshape(buckets, dimensions)
    vectors = _l2_normalize(sums.astype(np.float32))
    # Every word co-occurs with the most frequent words. Mean-center the vectors to remove that shared component.
    seen = sums.any(axis=1)
    vectors[seen] -= vectors.sum(axis=0) / max(seen.sum(), 1)
    return WordVectors(_l2_normalize(vectors))


def _accumulate_context_vectors(
    sums: np.ndarray, texts: pa.Array, buckets: int, dimensions: int, reach: int
) -> None:
    words = TokenizedTexts(texts, ISOLATE_PUNCTUATION)
    row_offsets = _hash_to_buckets(words, buckets) * dimensions
    for distance in range(1, reach + 1):
        left = words.window_starts(distance + 1)
        right = left + distance
        # An index vector is +1 in one dimension and -1 in another. One hash supplies these for both directions.
        index_dims = (
            mix64(words.hashes + np.uint64(distance)).view(np.uint16).reshape(-1, 4)
            % dimensions
        )
        for target, context, (pos_dims, neg_dims) in (
            (left, right, index_dims.T[:2]),
            (right, left, index_dims.T[2:]),
        ):
            target_offsets = row_offsets[target]
            np.add.at(sums, target_offsets + pos_dims[context], 1)
            np.add.at(sums, target_offsets + neg_dims[context], -1)


def _hash_to_buckets(words: TokenizedTexts, buckets: int) -> np.ndarray:
    return ((words.hashes >> 32) * buckets >> 32).view(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
