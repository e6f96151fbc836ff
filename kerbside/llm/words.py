"""Vectorized word tokenization and hashing over UTF-8 bytes."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from kerbside.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    read_integers,
)

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# Lookup tables from byte to character class. A word is a run of bytes in the same nonzero class.
SPLIT_ON_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
DROP_PUNCTUATION = bytes(byte not in WHITESPACE + PUNCTUATION for byte in range(256))
ISOLATE_PUNCTUATION = bytes(
    2 if byte in PUNCTUATION else kind for byte, kind in enumerate(SPLIT_ON_WHITESPACE)
)


class TokenizedTexts:
    """The flattened words of ``texts``. Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, kinds: bytes = SPLIT_ON_WHITESPACE) -> None:
        self.data, self.text_bounds = get_bytes_and_offsets(texts)
        byte_classes = np.frombuffer(self.data.tobytes().translate(kinds), np.uint8)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.text_bounds] = True
        self._in_word = byte_classes != 0
        self.starts = np.flatnonzero(is_boundary[:-1] & self._in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self._in_word) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            read_integers(self.data, self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            chunk_counts = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, chunk_counts)
            offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
            chunks = read_integers(
                self.data,
                self.starts[word_indices] + offsets,
                lengths[word_indices] - offsets,
            )
            hashes[long_words] += np.add.reduceat(
                mix64(chunks + mix64(offsets.view(np.uint64))),
                lengths_to_offsets(chunk_counts)[:-1],
            )
        return hashes

    def dictionary(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words, returning the indices and the distinct words."""
        encoded = to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an array of indices."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))
