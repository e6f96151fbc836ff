"""Vectorized Viterbi segmentation of words into subword pieces, using NumPy.

Words of equal length are batched into a matrix of code points. Substring hashes are looked up in a sorted index of
the vocabulary, and at each position a vectorized argmax stores the best final piece as a backpointer.

For a unigram model, the highest-scoring path is the model's encoding. That does not hold for BPE, whose scores are
merge ranks, so a transition between two pieces is allowed only if BPE merging would preserve both. Exactly one path
consists entirely of valid transitions, and it is the BPE encoding.

Very long words, such as gene sequences, are processed in overlapping blocks. Best paths converge quickly regardless
of the initial state (Maleki, Musuvathi and Mytkowicz, 2014), so a block's state at the end of the overlap usually
matches the previous block's final state. If not, the block is recomputed from that state to keep the result exact.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashIndex,
    to_list_array,
    lengths_to_offsets,
    gather,
    mix64,
    concat_ranges,
    runs,
    window_hashes,
)
from kerbside.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10
# Longer words are rare, so they are bucketed by the next power of two and padded to share a matrix.
EXACT_LENGTHS = 32
CHARACTERS_PER_MATRIX = 2**17
LONG_WORD = 4096
BLOCK_CHARACTERS = 192
NEIGHBOUR_CACHE_BITS = 21

# The full search state at a position: the relative scores and final pieces of the paths that can still be extended.
Frontier = tuple[tuple[float, ...], tuple[int, ...]]


class Segmenter:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        normal_ids = model.ids_of(NORMAL)
        self._score_of = {
            model.texts[piece]: model.scores[piece] for piece in normal_ids
        }
        self._unknown = model.ids_of(UNKNOWN)[0]
        self._bytes = np.array(sorted(model.ids_of(BYTE), key=model.surface), np.int32)
        self._scores = np.array(model.scores)
        self._scores[self._unknown] = min(self._score_of.values()) - UNKNOWN_PENALTY
        self._longest = max(map(len, self._score_of))
        self._overlap = 4 * self._longest
        self._neighbours = None

        # Also index piece prefixes (with ID -1), so a lookup can stop as soon as no prefix matches.
        pieces = {
            text[:end]: -1 for text in self._score_of for end in range(1, len(text))
        }
        pieces |= {model.texts[piece]: piece for piece in normal_ids}
        hashes = np.zeros(len(pieces), np.uint64)
        codes, offsets = _code_points(pa.array(list(pieces)))
        for depth in range(self._longest):
            active = np.flatnonzero(np.diff(offsets) > depth)
            hashes[active] = _extend_hashes(
                hashes[active], codes[offsets[active] + depth]
            )
        self._keys = SortedHashIndex(hashes)
        self._ids = np.array(list(pieces.values()), np.int32)
        self._inner_pairs = SortedHashIndex(
            np.unique(np.delete(_pair_hashes(codes), offsets[1:-1] - 1))
        )

    def __call__(self, words: pa.StringArray) -> pa.ListArray:
        """Return the piece IDs for each word, using UTF-8 byte fallback for out-of-vocabulary characters."""
        codes, offsets = _code_points(words)
        # Every path splits between two characters that are never adjacent in a piece, so pre-split there.
        # This breaks up most texts that have no spaces.
        splits = np.ones(len(codes) + 1, bool)
        splits[1:-1] = self._inner_pairs.find(_pair_hashes(codes)) < 0
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        starts, lengths = splits[:-1], np.diff(splits)
        is_long = lengths > max(LONG_WORD, self._overlap)
        piece_ending_at = np.full(len(codes), -1, np.int32)
        for search, mask in (
            (self._best_paths, ~is_long),
            (self._best_long_paths, is_long),
        ):
            for positions, pieces in search(codes, starts[mask], lengths[mask]):
                piece_ending_at[positions] = pieces

        is_unknown = piece_ending_at == self._unknown
        token_counts = (piece_ending_at >= 0).astype(np.int64)
        token_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], codes[is_unknown], "right"
        )
        ids = np.repeat(piece_ending_at, token_counts)
        fallback_bytes = codes[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown] = self._bytes[np.frombuffer(fallback_bytes, np.uint8)]
        return to_list_array(ids, np.diff(lengths_to_offsets(token_counts)[offsets]))

    def _best_paths(
        self, codes: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the end positions and IDs of the pieces on each word's best path."""
        widths = np.where(lengths <= EXACT_LENGTHS, lengths, 2 ** np.frexp(lengths)[1])
        order = np.argsort(widths)
        for run_start, count in zip(*runs(widths[order])):
            num_batches = min(
                count * widths[order[run_start]] // CHARACTERS_PER_MATRIX + 1, count
            )
            for batch in np.array_split(
                order[run_start : run_start + count], num_batches
            ):
                rows = np.arange(len(batch))
                starts = word_starts[batch]
                ends = lengths[batch]
                matrix = gather(
                    codes,
                    starts[:, None] + np.arange(ends.max()),
                    starts,
                    starts + ends,
                )
                _, pieces, piece_lengths = self._advance(matrix)
                while len(rows):
                    yield starts[rows] + ends - 1, pieces[ends, rows]
                    ends = ends - piece_lengths[ends, rows]
                    rows, ends = rows[ends > 0], ends[ends > 0]

    def _best_long_paths(
        self, codes: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Blockwise ``_best_paths``. Periodic words never converge, but their few distinct searches are cached."""
        cached_resume = lru_cache(1024)(self._resume)
        last_pieces, last_lengths = np.zeros((2, len(codes)), np.int32)
        blocks = self._advance_blocks(codes, word_starts, lengths)
        for word_start, word_end in zip(
            word_starts.tolist(), (word_starts + lengths).tolist()
        ):
            cursor, frontier = word_start, None
            for start in range(word_start, word_end - self._overlap, BLOCK_CHARACTERS):
                block, scores, pieces, piece_lengths = next(blocks)
                if frontier and frontier != self._frontier(
                    scores, pieces, self._overlap
                ):
                    scores, pieces, piece_lengths = cached_resume(
                        block.tobytes(), frontier
                    )
                stop = min(start + len(block), word_end)
                new_span = slice(cursor - start + 1, stop - start + 1)
                last_pieces[cursor:stop], last_lengths[cursor:stop] = (
                    pieces[new_span],
                    piece_lengths[new_span],
                )
                cursor = stop
                frontier = self._frontier(scores, pieces, len(block))
            positions = [word_end - 1]
            while (
                prev_end := positions[-1] - last_lengths.item(positions[-1])
            ) >= word_start:
                positions.append(prev_end)
            yield positions, last_pieces[positions]

    def _advance_blocks(
        self, codes: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each block of each word with its Viterbi tables, computed as if the word started at that block."""
        counts = -((self._overlap - lengths) // BLOCK_CHARACTERS)
        starts = np.repeat(word_starts, counts) + BLOCK_CHARACTERS * concat_ranges(
            np.zeros_like(counts), counts
        )
        ends = np.repeat(word_starts + lengths, counts)
        width = self._overlap + BLOCK_CHARACTERS
        for offset in range(
            0, len(starts), batch_size := CHARACTERS_PER_MATRIX // width
        ):
            batch = slice(offset, offset + batch_size)
            matrix = gather(
                codes,
                starts[batch, None] + np.arange(width),
                starts[batch],
                ends[batch],
            )
            yield from zip(matrix, *(table.T for table in self._advance(matrix)))

    def _frontier(
        self, scores: np.ndarray, pieces: np.ndarray, position: int
    ) -> Frontier:
        window = slice(position + 1 - self._longest, position + 1)
        return tuple((scores[window] - scores[position]).tolist()), tuple(
            pieces[window].tolist()
        )

    def _resume(self, block: bytes, frontier: Frontier) -> list[np.ndarray]:
        return [
            table[:, 0]
            for table in self._advance(np.frombuffer(block, "<u4")[None], frontier)
        ]

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Return each substring's piece ID (-1 if none), indexed by end position, length and word."""
        num_words, width = words.shape
        codes = words.T.ravel()
        lattice = np.full((min(self._longest, width), len(codes)), -1, np.int32)
        positions = np.arange(len(codes))
        hashes = np.zeros(len(codes), np.uint64)
        for pieces in lattice:
            hashes = _extend_hashes(hashes, codes[positions])
            key_indices = self._keys.find(hashes)
            matched = np.flatnonzero(key_indices >= 0)
            positions = positions[matched]
            hashes = hashes[matched]
            pieces[positions] = self._ids[key_indices[matched]]
            num_active = np.searchsorted(positions, len(codes) - num_words)
            positions = positions[:num_active] + num_words
            hashes = hashes[:num_active]
        lattice[0, lattice[0] < 0] = self._unknown
        return lattice.reshape(-1, width, num_words).swapaxes(0, 1)

    def _advance(
        self, words: np.ndarray, frontier: Frontier | None = None
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass, returning the best score, final piece and piece length by position and word.

        If ``frontier`` is given, resume a single block from that state at the end of its overlap.
        """
        num_words, width = words.shape
        scores = np.zeros((width + 1, num_words))
        pieces = np.full((width + 1, num_words), self._unknown, np.int32)
        piece_lengths = np.zeros((width + 1, num_words), np.int32)
        first = self._overlap + 1 if frontier else 1
        if frontier:
            (
                scores[first - self._longest : first, 0],
                pieces[first - self._longest : first, 0],
            ) = frontier
        for end, candidates in enumerate(
            self._lattice(words)[first - 1 :], start=first
        ):
            depth, word = np.nonzero(candidates[:end] >= 0)
            piece = candidates[depth, word]
            start = (end - 1 - depth) * num_words + word
            totals = scores.ravel()[start] + self._scores[piece]
            if self._model.is_bpe:
                totals[~self._may_follow(pieces.ravel()[start], piece)] = -np.inf
            path_scores = np.full((num_words, depth[-1] + 1), -np.inf)
            path_scores[word, depth] = totals
            best = path_scores.argmax(axis=1)
            rows = np.arange(num_words)
            scores[end], pieces[end], piece_lengths[end] = (
                path_scores[rows, best],
                candidates[best, rows],
                best + 1,
            )
        return scores, pieces, piece_lengths

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Batched, cached ``_stay_apart``. Each cache entry packs a pair ID with its result in the lowest bit."""
        if self._neighbours is None:
            self._neighbours = np.full(2**NEIGHBOUR_CACHE_BITS, -1)
        pair_ids = left.astype(np.int64) * len(self._scores) + right
        slots = (
            pair_ids.view(np.uint64) * GOLDEN_GAMMA >> 64 - NEIGHBOUR_CACHE_BITS
        ).view(np.int64)
        entries = self._neighbours[slots]
        misses = np.flatnonzero(entries >> 1 != pair_ids)
        if len(misses):
            new_ids, inverse = np.unique(pair_ids[misses], return_inverse=True)
            results = [
                self._stay_apart(*divmod(pair_id, len(self._scores)))
                for pair_id in new_ids.tolist()
            ]
            entries[misses] = self._neighbours[slots[misses]] = (
                new_ids << 1 | np.array(results)
            )[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE on two pieces' concatenated text reproduces them. The unknown piece never merges."""
        texts = [
            self._model.texts[piece]
            for piece in (left, right)
            if piece != self._unknown
        ]
        symbols = list("".join(texts))
        while len(symbols) > 1:
            scores = [
                self._score_of.get(first + second, -np.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == texts


def _code_points(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    joined = pc.binary_join(to_list_array(words, [len(words)]), "")[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def _extend_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return mix64(hashes + GOLDEN_GAMMA + codes)


def _pair_hashes(codes: np.ndarray) -> np.ndarray:
    return window_hashes(codes.astype(np.uint64), 2)
