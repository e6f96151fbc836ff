"""Approximate matching of word-hash strings by edit distance: CGK embedding, sampling LSH and exact alignment.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step emits the current
symbol, then advances or stays according to a random bit derived from the step and the symbol. Walks over similar
strings resynchronize after an edit, so a small edit distance becomes a small Hamming distance. A few sampled
coordinates of the embedding then form a hash key that similar strings are likely to share.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from kerbside.llm.arrays import mix64

SAMPLES_PER_KEY = 4
KEYS_PER_WALK = 4
CALIBRATION_TRIALS = 500


@dataclass(frozen=True)
class RandomWalkEmbedding:
    """Embed strings of ``length`` symbols with ``count`` random walks. Increasing ``count`` preserves earlier walks."""

    length: int
    count: int

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return a row of LSH keys for each row of symbols."""
        multipliers, sampled_steps, salts = _sample_walk_parameters(
            self.length, self.count
        )
        padded = np.pad(
            sequences, ((0, 0), (0, len(multipliers) - self.length))
        ).ravel()
        positions = np.tile(
            np.arange(len(sequences)) * len(multipliers), (self.count, 1)
        )
        embedded = np.empty((len(multipliers), *positions.shape), np.uint64)
        for step, multiplier in enumerate(multipliers):
            embedded[step] = padded[positions]
            positions += (embedded[step] * multiplier[:, None] >> 63).view(np.int64)
        keys = salts[:, :, None]
        for steps in sampled_steps:
            keys = mix64(keys + embedded[steps, np.arange(self.count)])
        return keys.reshape(KEYS_PER_WALK * self.count, len(sequences)).T

    @property
    def strings_per_call(self) -> int:
        """Batch size that keeps the memory used by embeddings in the megabyte range."""
        return max(2**20 // (self.length * self.count), 1)


@cache
def calibrated_walks(length: int, edits: int, recall: float) -> RandomWalkEmbedding:
    """Return an embedding with enough walks to reach the target ``recall`` on copies with ``edits`` random edits.

    A copy counts as found if it shares a key with its original. Adjacent offsets are also tried, as they would be in
    a sliding-window search.
    """
    if not edits:
        return RandomWalkEmbedding(length, 1)
    rng = np.random.default_rng([length, edits])
    originals = rng.integers(1, 2**64, (CALIBRATION_TRIALS, length), np.uint64)
    copies = np.array(
        [_simulate_edited_sequence(original, edits, rng) for original in originals]
    )
    missed, n_walks = np.arange(CALIBRATION_TRIALS), 0
    while len(missed) > (1 - recall) * CALIBRATION_TRIALS:
        n_walks += max(n_walks // 2, 4)
        walks = RandomWalkEmbedding(length, n_walks)
        original_keys = walks.keys(originals[missed])
        found = [
            (walks.keys(copies[missed, shift : shift + length]) == original_keys).any(
                axis=1
            )
            for shift in range(3)
        ]
        missed = missed[~np.any(found, axis=0)]
    return RandomWalkEmbedding(length, n_walks)


def find_best_alignments(
    pattern: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of the substring that best matches ``pattern`` in each row."""
    columns = np.arange(regions.shape[1] + 1)
    # Each DP cell packs two values: distance * edit_cost + the start column of its alignment.
    edit_cost = len(columns)
    cells = np.tile(columns, (len(regions), 1))
    for symbol in pattern:
        diagonal = cells[:, :-1] + edit_cost * (regions != symbol)
        cells += edit_cost
        np.minimum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = (
            np.minimum.accumulate(cells - edit_cost * columns, axis=1)
            + edit_cost * columns
        )
    distances, starts = np.divmod(cells.min(axis=1), edit_cost)
    return distances, starts, cells.argmin(axis=1)


@cache
def _sample_walk_parameters(length: int, count: int) -> list[np.ndarray]:
    """Sample each walk's per-step hash multipliers, the steps used in its keys, and the key salts.

    A walk advances when the top bit of ``symbol * multiplier`` is set.
    """
    n_steps = 2 * length
    rng = np.random.default_rng(length)
    draws = rng.integers(
        0, 2**64, (count, n_steps + KEYS_PER_WALK * (SAMPLES_PER_KEY + 1)), np.uint64
    ).T
    multipliers, salts, samples = np.split(draws, [n_steps, n_steps + KEYS_PER_WALK])
    return [
        multipliers | 1,
        (samples % n_steps)
        .astype(np.int64)
        .reshape(SAMPLES_PER_KEY, KEYS_PER_WALK, count),
        salts,
    ]


def _simulate_edited_sequence(
    original: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then pad the result with random symbols."""
    leading_symbol, *noise_symbols = rng.integers(1, 2**64, 2 * edits + 2, np.uint64)
    symbols = list(original)
    for n_deleted, n_inserted in rng.choice([(1, 1), (0, 1), (1, 0)], edits):
        position = rng.integers(len(symbols))
        symbols[position : position + n_deleted] = [noise_symbols.pop()][:n_inserted]
    return np.array([leading_symbol, *symbols, *noise_symbols][: len(original) + 2])
