"""A word-level sparse suffix array that stores, sorts and compares only the suffixes starting at minimisers."""

import numpy as np

from kerbside.llm.arrays import gather, runs, window_hashes
from kerbside.llm.words import TokenizedTexts

POSITION_MASK = np.uint64(2**32 - 1)


def find_minimisers(
    words: TokenizedTexts, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Find the minimiser of each window of ``window`` words: its leftmost ``anchor``-gram with the smallest hash.

    The choice depends only on the window's content, so identical windows have the same minimiser at any position.
    Returns each minimiser's hash, start position and context bounds. The context spans the windows that selected it.
    """
    hashes = window_hashes(words.hashes, anchor)
    rolling_min = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span, num_candidates = 1, window - anchor + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    starts = words.window_starts(window)
    positions = (rolling_min[starts] & POSITION_MASK).view(np.int64)
    run_starts, run_lengths = runs(positions)
    return (
        hashes[positions[run_starts]],
        positions[run_starts],
        starts[run_starts],
        starts[run_starts] + run_lengths - 1 + window,
    )


def match_windows(
    contexts: TokenizedTexts, offsets: np.ndarray, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether the window starting at each word also occurs with a lower or a higher document id.

    Each anchor is ``offsets`` words into its context. Sorting the suffixes at the anchors and computing the longest
    common prefix (LCP) of neighbours gives the match lengths to the right. Doing the same for the reversed words
    before the anchors gives those to the left. Two windows are equal if, in both sort orders, every LCP between their
    suffixes covers that side of the window.
    """
    symbols = contexts.dictionary()[0].astype(np.uint32) + 1
    context_starts = contexts.bounds[:-1]
    context_ends = contexts.bounds[1:]
    anchors = context_starts + offsets
    left_lengths = np.arange(offsets.max() + 1)
    right_ranks, right_lcp = _compute_ranks_and_lcp(
        gather(
            symbols, anchors[:, None] + np.arange(window), context_starts, context_ends
        )
    )
    left_ranks, left_lcp = _compute_ranks_and_lcp(
        gather(
            symbols, anchors[:, None] - 1 - left_lengths, context_starts, context_ends
        )
    )

    has_lower_id, has_higher_id = np.zeros((2, len(contexts)), bool)
    for left_length in left_lengths:
        rows = np.flatnonzero(
            (offsets >= left_length) & (anchors - left_length + window <= context_ends)
        )
        right_class = np.cumsum(right_lcp < window - left_length)[right_ranks[rows]]
        left_class = np.cumsum(left_lcp < left_length)[left_ranks[rows]]
        classes = right_class * (len(offsets) + 1) + left_class
        order = np.argsort(classes)
        rows = rows[order]
        class_starts, class_sizes = runs(classes[order])
        starts = anchors[rows] - left_length
        window_doc_ids = doc_ids[rows]
        has_lower_id[starts] = window_doc_ids > np.repeat(
            np.minimum.reduceat(window_doc_ids, class_starts), class_sizes
        )
        has_higher_id[starts] = window_doc_ids < np.repeat(
            np.maximum.reduceat(window_doc_ids, class_starts), class_sizes
        )
    return has_lower_id, has_higher_id


def _compute_ranks_and_lcp(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's sort rank and the LCP array (common prefix length with the previous sorted suffix)."""
    order = np.argsort(suffixes.view(f"S{suffixes.strides[0]}").ravel())
    sorted_suffixes = suffixes[order]
    mismatches = np.ones((len(order), suffixes.shape[1] + 1), bool)
    mismatches[1:, :-1] = sorted_suffixes[1:] != sorted_suffixes[:-1]
    return np.argsort(order), mismatches.argmax(axis=1)
