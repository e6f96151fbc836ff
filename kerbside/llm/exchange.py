"""Exchange clustering (Kneser and Ney, 1993): move each word to the class that maximizes the bigram likelihood."""

import numpy as np


def exchange_classes(bigrams: np.ndarray, n_classes: int, sweeps: int) -> np.ndarray:
    """Assign a class to each row of a square bigram count matrix. Class 0 is reserved for row 0, the text boundary."""
    word_counts = bigrams.sum(axis=1)
    order = 1 + np.argsort(-word_counts[1:], kind="stable")
    labels = np.zeros(len(bigrams), np.int64)
    labels[order] = 1 + np.arange(len(order)) % (n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, labels, n_classes)

    for _ in range(sweeps):
        previous_labels = labels.copy()
        for word in order[word_counts[order] > 0]:
            old_class = labels[word]
            self_count = bigrams[word, word]
            next_counts, prev_counts = (
                np.bincount(labels, counts, n_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            next_counts[old_class] -= self_count
            prev_counts[old_class] -= self_count
            _add_word(class_bigrams, old_class, -next_counts, -prev_counts, -self_count)
            labels[word] = (
                1
                + _log_likelihood_gains(
                    class_bigrams, next_counts, prev_counts, self_count
                )[1:].argmax()
            )
            _add_word(class_bigrams, labels[word], next_counts, prev_counts, self_count)
        if (labels == previous_labels).all():
            break
    return labels


def count_class_bigrams(
    bigrams: np.ndarray, labels: np.ndarray, n_classes: int
) -> np.ndarray:
    rows = (bigrams[labels == class_id].sum(axis=0) for class_id in range(n_classes))
    return np.array([np.bincount(labels, row, n_classes) for row in rows])


def _add_word(
    class_bigrams: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[class_id] += next_counts
    class_bigrams[:, class_id] += prev_counts
    class_bigrams[class_id, class_id] += self_count


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the change in log likelihood from adding an unassigned word to each class."""
    baseline = _n_log_n(class_bigrams)
    row_gains = _n_log_n(class_bigrams + next_counts) - baseline
    column_gains = _n_log_n(class_bigrams + prev_counts[:, None]) - baseline
    np.fill_diagonal(row_gains, 0)
    np.fill_diagonal(column_gains, 0)
    diagonal_gains = (
        _n_log_n(class_bigrams.diagonal() + next_counts + prev_counts + self_count)
        - baseline.diagonal()
    )
    class_counts = class_bigrams.sum(axis=1) + prev_counts
    unigram_deltas = _n_log_n(class_counts + next_counts.sum() + self_count) - _n_log_n(
        class_counts
    )
    return (
        row_gains.sum(axis=1)
        + column_gains.sum(axis=0)
        + diagonal_gains
        - 2 * unigram_deltas
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
