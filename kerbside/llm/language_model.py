"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Every word in the corpus has a class and its own count. Exchange clustering assigns frequent words individually;
rare words have too few bigrams for that, so they are bucketed by suffix and assigned together. Any word's class can
then be read from a small lookup table, while the counts stay in a distributed table that grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    SortedHashIndex,
    to_list_array,
    to_struct_array,
    mix64,
    read_integers,
)
from kerbside.llm.exchange import count_class_bigrams, exchange_classes
from kerbside.llm.runtime import (
    aggregate_counters,
    select_id_and_text,
    map_arrow_slices,
    store,
    make_text_udf,
)
from kerbside.llm.words import TokenizedTexts

# Additive smoothing applied to every count, including one unseen word per class.
SMOOTHING = 0.5
ENDING_BYTES = 3
# Number of top word counts to broadcast with the model, which keeps hot keys out of the vocabulary join.
RESIDENT_WORDS = 2**17

PARTIAL_TYPE = "n_tokens long, n_known long, log_counts double, log_classes double, rare array<long>"


class ClusteringUnits:
    """Map words to clustering unit ids: 0 is the text boundary, followed by suffix buckets, then frequent words."""

    def __init__(self, frequent_hashes: np.ndarray, endings: int) -> None:
        self._frequent = SortedHashIndex(frequent_hashes)
        self._endings = endings
        self.first_word = 1 + endings
        self.count = self.first_word + len(frequent_hashes)

    def sequence(self, words: TokenizedTexts) -> np.ndarray:
        """Return the concatenated unit ids of all texts, with a boundary at the start and after each text."""
        indices = self._frequent.find(words.hashes)
        units = np.where(
            indices >= 0,
            self.first_word + indices,
            1 + _suffix_buckets(words, self._endings),
        )
        return np.insert(units, words.bounds, 0)

    def count_bigrams(self, counts: np.ndarray, texts: pa.Array) -> None:
        units = self.sequence(_tokenize(texts))
        np.add.at(counts, units[:-1] * self.count + units[1:], 1)


@dataclass(frozen=True)
class BroadcastModel:
    """The part of the model that is broadcast to every executor. Its size is bounded by the training parameters."""

    units: ClusteringUnits
    classes: np.ndarray
    # log10(transition probability / smoothed count of the next class), indexed by [previous class, next class].
    log_steps: np.ndarray
    words: SortedHashIndex
    word_counts: np.ndarray
    texts: int

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize(texts)
        classes = self.classes[self.units.sequence(words)]
        indices = self.words.find(words.hashes)
        is_known = indices >= 0
        log_counts = np.log10(self.word_counts + SMOOTHING)[indices[is_known]]
        n_known = words.count_per_text(is_known)
        transition_scores = self.log_steps[classes[:-1], classes[1:]]
        return to_struct_array(
            n_tokens=words.counts + 1,
            n_known=n_known + (self.texts > 0),
            log_counts=np.bincount(words.owners[is_known], log_counts, len(texts))
            + np.log10(self.texts + SMOOTHING),
            log_classes=np.add.reduceat(
                transition_scores, words.bounds[:-1] + np.arange(len(texts))
            ),
            rare=to_list_array(
                words.hashes[~is_known].view(np.int64), words.counts - n_known
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    resident: BroadcastModel
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    *,
    classes: int = 48,
    frequent_words: int = 1000,
    endings: int = 500,
    sweeps: int = 6
) -> LanguageModel:
    """Train a class-based bigram model on each row's words, followed by one end-of-text token.

    Words are split on ASCII whitespace, ASCII-lowercased and identified by 64-bit hashes. Null texts are treated as
    empty, and duplicate rows are counted every time they occur. Ties in word frequency are broken by hash.
    """
    texts = select_id_and_text(docs).select("text")
    counts = map_arrow_slices(
        texts,
        partial(_count_words, endings=endings),
        "word long, ending long, count long",
    )
    vocabulary = store(
        counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    suffix_counts = vocabulary.groupBy("ending").count().toArrow()
    top_words = _get_most_frequent_words(
        vocabulary, max(RESIDENT_WORDS, frequent_words)
    )
    hashes = top_words["word"].to_numpy().view(np.uint64)

    units = ClusteringUnits(hashes[:frequent_words], endings)
    bigrams = aggregate_counters(texts, units.count_bigrams, units.count**2).reshape(
        units.count, units.count
    )
    labels = exchange_classes(bigrams, classes, sweeps)

    distinct_counts = np.zeros(units.count)
    distinct_counts[1 + suffix_counts["ending"].to_numpy()] = suffix_counts[
        "count"
    ].to_numpy()
    np.subtract.at(
        distinct_counts, 1 + top_words["ending"].to_numpy()[:frequent_words], 1
    )
    distinct_counts[units.first_word :] = 1
    class_bigrams = count_class_bigrams(bigrams, labels, classes)
    # The boundary class needs no unseen word; its +1 accounts for the end-of-text token instead.
    class_counts = class_bigrams.sum(axis=0) + SMOOTHING * (
        np.bincount(labels, distinct_counts, classes) + 1
    )
    transition_probs = (class_bigrams + SMOOTHING) / (class_bigrams + SMOOTHING).sum(
        axis=1, keepdims=True
    )

    n_texts = int(bigrams[:, 0].sum())
    transition_scores = np.log10(transition_probs / class_counts)
    broadcast_model = BroadcastModel(
        units,
        labels,
        transition_scores,
        SortedHashIndex(hashes),
        top_words["count"].to_numpy(),
        n_texts,
    )
    return LanguageModel(
        broadcast_model,
        vocabulary.drop("ending"),
        int(bigrams.sum()),
        int(distinct_counts.sum()) + (n_texts > 0),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and three metrics for each row.

    ``score`` is the log10 probability of the text, including its end-of-text token, and ``perplexity`` is the
    per-token inverse probability. ``unigram_score`` is a baseline log10 probability from smoothed word counts alone.

    Null texts are treated as empty and have one token. Rows are scored independently, even with null or duplicate
    ids. Scores are finite for unseen words and for a model trained on an empty corpus.
    """
    score_udf = make_text_udf(docs.sparkSession, model.resident, PARTIAL_TYPE)
    partial_scores = docs.select(
        "doc_id", score_udf(F.col("text").cast("string")).alias("part")
    ).select("doc_id", "part.*")
    rows = store(partial_scores.withColumn("row", F.monotonically_increasing_id()))

    count = F.zeroifnull("count")
    rare_stats = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(model.vocabulary, "word", "left")
        .groupBy("row")
    )
    rare_stats = rare_stats.agg(
        F.count_if(count > 0).alias("rare_known"),
        F.sum(F.log10(count + SMOOTHING)).alias("rare_logs"),
    )

    log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
    log_total = float(np.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1)))
    score = log_counts + F.col("log_classes")
    return rows.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words. Prefilter by count so that tasks do not each emit ``limit`` unneeded rows."""
    histogram = (
        vocabulary.groupBy(F.floor(F.log2("count")).alias("band")).count().collect()
    )
    min_count, n_words = 1, 0
    for band, band_size in sorted(histogram, reverse=True):
        if n_words < limit:
            min_count, n_words = 2**band, n_words + band_size
    return (
        vocabulary.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts))


def _suffix_buckets(words: TokenizedTexts, n_buckets: int) -> np.ndarray:
    starts = np.maximum(words.starts, words.ends - ENDING_BYTES)
    return (
        (mix64(read_integers(words.data, starts, words.ends - starts)) >> 32)
        * n_buckets
        >> 32
    ).view(np.int64)


def _count_words(
    batches: Iterator[pa.RecordBatch], endings: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _tokenize(batch["text"])
        hashes, inverse_indices, counts = np.unique(
            words.hashes, return_inverse=True, return_counts=True
        )
        buckets = np.zeros(len(hashes), np.int64)
        buckets[inverse_indices] = _suffix_buckets(words, endings)
        yield pa.record_batch(
            {"word": hashes.view(np.int64), "ending": buckets, "count": counts}
        )
