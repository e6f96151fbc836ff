"""Split texts at pre-tokenization boundaries and process each distinct chunk only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import to_binary_array

CACHE_BYTES = 24 * 2**20


def split_chunks(
    data: np.ndarray, text_offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all chunks and each text's offsets into them. A true ``mask[i]`` splits after byte ``i``."""
    boundaries = np.ones(len(data) + 1, bool)
    boundaries[1:-1] = mask
    boundaries[text_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


class ChunkCache:
    """Memoize ``compute`` per chunk until the cache is full. Frequent chunks appear early, so nothing is evicted."""

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._chunks = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def __call__(self, chunks: pa.BinaryArray) -> pa.Array:
        encoded = chunks.dictionary_encode()
        hits = pc.index_in(self._chunks, encoded.dictionary)
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[hits.drop_null().to_numpy()] = np.arange(
            len(hits) - hits.null_count
        )
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = (
            len(result_indices) - len(misses) + np.arange(len(misses))
        )

        results = self._results.filter(hits.is_valid())
        if len(misses):
            uncached_chunks = encoded.dictionary.take(misses)
            computed = self._compute(uncached_chunks.cast(pa.string()))
            results = pa.concat_arrays([results, computed])
            if self._chunks.nbytes + self._results.nbytes < CACHE_BYTES:
                self._chunks = pa.concat_arrays([self._chunks, uncached_chunks])
                self._results = pa.concat_arrays([self._results, computed])
        return results.take(result_indices[encoded.indices.to_numpy()])
