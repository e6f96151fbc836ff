"""Filter out documents that do not resemble any language in the corpus.

A language reference consists of two histograms: character classes and the most common words. Each document is
compared with the nearest reference by Jensen-Shannon distance, provided it is long enough for a reliable histogram.

References for the major languages are sent to every executor. The rest stay in a DataFrame and are joined to the
documents by language, so a corpus can contain any number of languages.
"""

import json
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashIndex,
    to_struct_array,
    spans_to_mask,
    runs,
    window_hashes,
)
from kerbside.llm.runtime import map_arrow_slices, store, make_text_udf
from kerbside.llm.words import WHITESPACE, TokenizedTexts
from kerbside.operators.broadcast import broadcast_if_small

SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Characters are classified by their first UTF-8 byte.
CHARACTER_CLASSES = {
    "lower case": string.ascii_lowercase.encode(),
    "upper case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white space": WHITESPACE,
    "prose punctuation": b"\"'(),-.:;?",
    "symbol": SYMBOLS,
    "other punctuation": b"!+/=@[\\]^_`{}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "extended Latin": bytes(range(0xC0, 0xCE)),
    "other alphabets": bytes(range(0xCE, 0xE2)),
    "typographic signs": b"\xe2",
    "East Asian": bytes(range(0xE3, 0xF0)),
    "emoji and rare scripts": bytes(range(0xF0, 0x100)),
}
REPEAT_WINDOW = 5
SHARE_STEPS = 1000
# A word is common if its relative frequency in its language is at least 1 / COMMON_ONE_IN.
COMMON_ONE_IN = 1000
# Number of top languages, by document count, that are treated as major.
MAJOR_LANGUAGES = 256

REPORT_TYPE = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, nearest_lang string, character_distance double, word_distance double
"""


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over ``CHARACTER_CLASSES`` and over its common words.

    The last entry of ``word_shares`` covers all other words.
    """

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.18
    max_word_distance: float = 0.18
    # Texts with fewer words skip the distance checks.
    guard_words: int = 30
    # Tolerance for sampling noise: the extra divergence allowed per bin is this value divided by the word count.
    chance_divergence: float = 0.3

    def allowed(
        self, max_distance: float, n_bins: int, word_counts: np.ndarray
    ) -> np.ndarray:
        return np.sqrt(
            max_distance**2
            + self.chance_divergence * (n_bins - 1) / np.maximum(word_counts, 1)
        )


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, text metrics, distances to the nearest reference and a ``kept`` flag for each row.

    Words are split on ASCII whitespace. ``base_failed`` flags texts with too few words, or with too many words in
    5-grams that repeat within the text. Other texts are kept unless a distance exceeds its length-adjusted threshold.
    Each text is compared with its own language and all major languages. The nearest reference is used, which
    tolerates a wrong or null ``lang``, and ties go to the language with the most documents. Distances are null and
    not checked if the text is shorter than ``guard_words``, if its ``lang`` is set but has no reference, or if there
    are no references at all.

    Null and empty texts have no words and fail. Rows are evaluated independently, including those with null or
    duplicate ids.
    """
    return _build_quality_report(docs, references, limits).select(
        "row.doc_id", "report.*"
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the input rows that pass ``apply_quality_rules``, unchanged."""
    return (
        _build_quality_report(docs, references, limits)
        .filter("report.kept")
        .select("row.*")
    )


def learn_references(
    docs: DataFrame, *, common_words: int = 16, min_documents: int = 5
) -> DataFrame:
    """Learn a reference for each ``lang``, including null, that has at least ``min_documents`` non-blank texts.

    Each row has the ``LanguageReference`` fields and the document count ``texts``. The result can be saved and
    applied to other corpora. References are robust to outliers: character classes use their median proportion, and
    common words are ranked by document frequency. A language may have fewer than ``common_words`` common words, or
    none if it is written without spaces. Counts are exact and cover all non-blank texts.
    """
    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    group_cols = ["lang", "word", "kind", "share"]
    compute_stats = partial(_compute_language_stats, *_find_candidate_words(texts))
    stats = map_arrow_slices(
        texts,
        compute_stats,
        "lang string, word binary, kind long, share long, texts long, uses long",
    )
    stats = store(
        stats.groupBy(*group_cols).agg(
            F.sum("texts").alias("texts"), F.sum("uses").alias("uses")
        )
    )

    medians = (
        stats.filter(F.col("kind").isNotNull())
        .groupBy("lang", "kind")
        .agg(
            F.percentile("share", 0.5, F.col("texts")).alias("median"),
            F.sum("texts").alias("texts"),
            F.sum("uses").alias("all_words"),
        )
    )
    languages = (
        medians.groupBy("lang", "texts", "all_words")
        .agg(
            F.sort_array(F.collect_list(F.struct("kind", "median")))["median"].alias(
                "medians"
            )
        )
        .filter(F.col("texts") >= min_documents)
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("texts"), F.desc("uses"), "word")
    )
    lang_totals = languages.select(F.col("lang").alias("spoken_in"), "all_words")
    top_words = (
        _filter_by_min_frequency(COMMON_ONE_IN, stats, lang_totals)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= common_words)
        .withColumn("word", F.col("word").cast("string"))
        .groupBy(F.col("lang").alias("spoken_in"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "uses"))).alias(
                "common"
            )
        )
    )
    joined = languages.join(
        top_words, F.col("lang").eqNullSafe(F.col("spoken_in")), "left"
    )
    joined = joined.withColumn("common", F.coalesce("common", F.array()))
    median_total, top_word_total = (
        F.aggregate(name, F.lit(0.0), lambda acc, x: acc + x)
        for name in ("medians", "common.uses")
    )
    word_counts = F.array_append(
        F.col("common.uses").cast("array<double>"), F.col("all_words") - top_word_total
    )
    return joined.select(
        "lang",
        F.transform(
            "medians", lambda median: median / F.greatest(median_total, F.lit(1))
        ).alias("class_shares"),
        F.col("common.word").alias("words"),
        F.transform(word_counts, lambda count: count / F.col("all_words")).alias(
            "word_shares"
        ),
        "texts",
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance from each row of counts to the reference distribution: 0 if identical, 1 if disjoint."""

    def entropy(probs):
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    probs = _normalize_counts(counts)
    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _find_candidate_words(texts: DataFrame) -> tuple[set[str | None], np.ndarray]:
    """Return the major languages and a superset of their common word hashes, without shuffling the vocabulary.

    Each batch emits only words whose frequency in that batch is at least half the common-word threshold. The omitted
    occurrences of any word therefore total less than half the threshold, so a common word's emitted count still
    reaches the other half. At most ``2 * COMMON_ONE_IN`` words per language can reach that count.
    """
    word_counts = map_arrow_slices(
        texts, _count_frequent_words, "lang string, word long, texts long, uses long"
    )
    word_counts = store(
        word_counts.groupBy("lang", "word").agg(
            F.sum("texts").alias("texts"), F.sum("uses").alias("uses")
        )
    )
    major_langs = (
        word_counts.filter(F.col("word").isNull())
        .orderBy(F.desc("texts"), "lang")
        .limit(MAJOR_LANGUAGES)
    )
    lang_totals = major_langs.select(
        F.col("lang").alias("spoken_in"), F.col("uses").alias("all_words")
    )
    candidates = (
        _filter_by_min_frequency(
            2 * COMMON_ONE_IN, word_counts, F.broadcast(lang_totals)
        )
        .select("word")
        .toArrow()
    )
    return {row.lang for row in major_langs.collect()}, np.unique(
        candidates["word"].to_numpy().view(np.uint64)
    )


def _filter_by_min_frequency(
    one_in_n: int, counts: DataFrame, lang_totals: DataFrame
) -> DataFrame:
    is_frequent = F.col("lang").eqNullSafe(F.col("spoken_in")) & (
        one_in_n * F.col("uses") >= F.col("all_words")
    )
    return counts.filter(F.col("word").isNotNull()).join(
        lang_totals, is_frequent, "semi"
    )


def _tokenize_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, TokenizedTexts]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            words = TokenizedTexts(
                batch["text"].filter(pc.is_in(batch["lang"], pa.repeat(lang, 1)))
            )
            if len(words):
                yield lang, words


def _count_frequent_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count frequent words per batch and language. A leading row with a null word holds the text and word totals."""
    for lang, words in _tokenize_by_language(batches):
        hashes = np.sort(words.hashes).view(np.int64)
        run_starts, term_counts = runs(hashes)
        is_frequent = 2 * COMMON_ONE_IN * term_counts >= len(words)
        word_col = pa.array(
            [None, *hashes[run_starts[is_frequent]].tolist()], pa.int64()
        )
        count_cols = {
            "texts": np.pad([np.count_nonzero(words.counts)], (0, is_frequent.sum())),
            "uses": np.append(len(words), term_counts[is_frequent]),
        }
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(word_col)), "word": word_col, **count_cols}
        )


def _compute_language_stats(
    major: set[str | None], candidates: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-language document and word counts for each candidate word and character class proportion bin.

    For minor languages, every word is a candidate.
    """
    candidate_index = SortedHashIndex(candidates)
    for lang, words in _tokenize_by_language(batches):
        yield _compute_word_stats(
            lang,
            words,
            (
                candidate_index
                if lang.as_py() in major
                else SortedHashIndex(np.unique(words.hashes))
            ),
        )
        yield _compute_char_class_stats(lang, words)


def _compute_word_stats(
    lang: pa.Scalar, words: TokenizedTexts, candidates: SortedHashIndex
) -> pa.RecordBatch:
    word_ids = candidates.find(words.hashes)
    positions = np.flatnonzero(word_ids >= 0)
    word_ids, positions = np.divmod(
        np.sort(word_ids[positions] * len(words) + positions), len(words)
    )
    run_starts, term_counts = runs(word_ids)
    first_in_doc, _ = runs(word_ids * len(words.counts) + words.owners[positions])
    word_bytes = [
        words.data[words.starts[pos] : words.ends[pos]].tobytes()
        for pos in positions[run_starts]
    ]
    nulls = pa.nulls(len(term_counts), pa.int64())
    key_cols = {
        "lang": pa.repeat(lang, len(term_counts)),
        "word": pa.array(word_bytes, pa.binary()),
        "kind": nulls,
    }
    return pa.record_batch(
        {
            **key_cols,
            "share": nulls,
            "texts": runs(word_ids[first_in_doc])[1],
            "uses": term_counts,
        }
    )


def _compute_char_class_stats(lang: pa.Scalar, words: TokenizedTexts) -> pa.RecordBatch:
    has_words = words.counts > 0
    quantized_shares = np.rint(
        SHARE_STEPS
        * _normalize_counts(_char_class_counts(_byte_counts(words))[has_words])
    ).astype(np.int64)
    doc_indices, class_ids = np.indices(quantized_shares.shape).reshape(2, -1)
    bins, bin_indices, doc_counts = np.unique(
        class_ids * (SHARE_STEPS + 1) + quantized_shares.ravel(),
        return_inverse=True,
        return_counts=True,
    )
    bin_classes, bin_shares = np.divmod(bins, SHARE_STEPS + 1)
    word_counts = np.bincount(bin_indices, words.counts[has_words][doc_indices]).astype(
        np.int64
    )
    key_cols = {
        "lang": pa.repeat(lang, len(bins)),
        "word": pa.nulls(len(bins), pa.binary()),
        "kind": bin_classes,
    }
    return pa.record_batch(
        {**key_cols, "share": bin_shares, "texts": doc_counts, "uses": word_counts}
    )


def _build_quality_report(
    docs: DataFrame, references: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return each input ``row`` with its quality ``report``.

    Documents are shuffled only if the minor language references are too large to broadcast.
    """
    reference_json = F.to_json(
        F.struct(*(field.name for field in fields(LanguageReference))),
        {"ignoreNullFields": "false"},
    )
    serialized = store(
        references.select("lang", "texts", reference_json.alias("reference"))
    )
    major = serialized.orderBy(F.desc("texts"), "lang").limit(MAJOR_LANGUAGES)
    minor = broadcast_if_small(serialized.subtract(major))

    major_references = [_parse_reference(row.reference) for row in major.collect()]
    quality_udf = make_text_udf(
        docs.sparkSession,
        partial(_evaluate_quality, major_references, limits),
        REPORT_TYPE,
    )
    text = F.col("row.text").cast("string")
    lang = F.col("row.lang").cast("string")
    joined = docs.select(F.struct("*").alias("row")).join(
        minor, lang.eqNullSafe(F.col("lang")), "left"
    )
    return joined.select("row", quality_udf(text, lang, "reference").alias("report"))


def _parse_reference(reference: str) -> LanguageReference:
    return LanguageReference(**json.loads(reference))


def _evaluate_quality(
    major: Sequence[LanguageReference],
    limits: QualityThresholds,
    texts: pa.Array,
    langs: pa.Array,
    minor: pa.Array,
) -> pa.StructArray:
    words = TokenizedTexts(texts)
    byte_counts = _byte_counts(words)
    class_counts = _char_class_counts(byte_counts)
    n_repeat_words = _count_repeated_words(words)
    base_failed = (words.counts < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * words.counts
    )

    # Score each reference by the larger of its two distance-to-threshold ratios and keep the lowest score.
    nearest = np.zeros(len(texts), int)
    best_ratio = np.full(len(texts), np.inf)
    distances = np.zeros((2, len(texts)))
    reference_langs = []
    for reference, rows, common_counts in _iter_reference_comparisons(
        major, minor, texts, words
    ):
        char_distance = jensen_shannon_distance(
            class_counts[rows], np.array(reference.class_shares)
        )
        word_distance = jensen_shannon_distance(
            common_counts, np.array(reference.word_shares)
        )
        ratio = np.maximum(
            char_distance
            / limits.allowed(
                limits.max_character_distance, class_counts.shape[1], words.counts[rows]
            ),
            word_distance
            / limits.allowed(
                limits.max_word_distance, common_counts.shape[1], words.counts[rows]
            ),
        )
        is_closer = ratio < best_ratio[rows]
        nearest[rows[is_closer]], best_ratio[rows[is_closer]] = (
            len(reference_langs),
            ratio[is_closer],
        )
        distances[:, rows[is_closer]] = (
            char_distance[is_closer],
            word_distance[is_closer],
        )
        reference_langs.append(reference.lang)

    reference_langs = pa.array(reference_langs, pa.string())
    is_unknown_lang = pc.and_not(
        langs.is_valid(), pc.is_in(langs, reference_langs)
    ).to_numpy(zero_copy_only=False)
    skip_distances = (
        (words.counts < limits.guard_words) | is_unknown_lang | np.isinf(best_ratio)
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.delete(
            byte_counts, list(WHITESPACE + CONTINUATION_BYTES), axis=1
        ).sum(axis=1),
        n_symbols=byte_counts[:, list(SYMBOLS)].sum(axis=1),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (skip_distances | (best_ratio <= 1)),
        nearest_lang=reference_langs.take(pa.array(nearest, mask=skip_distances)),
        character_distance=pa.array(distances[0], mask=skip_distances),
        word_distance=pa.array(distances[1], mask=skip_distances),
    )


def _iter_reference_comparisons(
    major: Sequence[LanguageReference],
    minor: pa.Array,
    texts: pa.Array,
    words: TokenizedTexts,
) -> Iterator[tuple[LanguageReference, np.ndarray, np.ndarray]]:
    """Yield each reference, the row indices of the texts to compare with it, and their common word counts."""
    for reference, counts in zip(major, _common_word_counts(words, major)):
        yield reference, np.arange(len(texts)), counts
    minor = minor.dictionary_encode()
    for index, reference in enumerate(
        map(_parse_reference, minor.dictionary.to_pylist())
    ):
        rows = pc.indices_nonzero(pc.equal(minor.indices, index)).to_numpy()
        yield reference, rows, next(
            _common_word_counts(TokenizedTexts(texts.take(rows)), [reference])
        )


def _common_word_counts(
    words: TokenizedTexts, references: Sequence[LanguageReference]
) -> Iterator[np.ndarray]:
    """Yield a document-term matrix of each reference's common words, with a final column for all other words."""
    reference_hashes = [
        TokenizedTexts(pa.array(reference.words, pa.string())).hashes
        for reference in references
    ]
    vocabulary = np.unique(np.concatenate(reference_hashes))
    word_ids = SortedHashIndex(vocabulary).find(words.hashes)
    is_common = word_ids >= 0
    pairs, term_counts = np.unique(
        words.owners[is_common] * len(vocabulary) + word_ids[is_common],
        return_counts=True,
    )
    doc_indices, word_ids = np.divmod(pairs, max(len(vocabulary), 1))
    for hashes in reference_hashes:
        bins = SortedHashIndex(hashes).find(vocabulary)[word_ids]
        counts = np.zeros((len(words.counts), len(hashes)), np.int64)
        counts[doc_indices[bins >= 0], bins[bins >= 0]] = term_counts[bins >= 0]
        yield _append_other_count(counts, words.counts)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = (
        window_hashes(words.hashes, REPEAT_WINDOW)[starts]
        + words.owners[starts].view(np.uint64) * GOLDEN_GAMMA
    )
    sorted_hashes = np.sort(ngram_hashes)
    run_starts, run_lengths = runs(sorted_hashes)
    starts = starts[
        SortedHashIndex(sorted_hashes[run_starts[run_lengths > 1]]).find(ngram_hashes)
        >= 0
    ]
    return words.count_per_text(
        spans_to_mask(starts, starts + REPEAT_WINDOW, len(words))
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten()
    has_words = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    doc_indices = pc.list_parent_indices(lines_per_doc).to_numpy()
    pairs = np.sort(
        (doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy())[
            has_words
        ]
    )
    return np.bincount(
        pairs[1:][pairs[1:] == pairs[:-1]] // max(len(lines), 1), minlength=len(texts)
    )


def _byte_counts(words: TokenizedTexts) -> np.ndarray:
    return np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(words.data, words.text_bounds[1:-1])
        ]
    )


def _char_class_counts(byte_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            byte_counts[:, list(class_bytes)].sum(axis=1)
            for class_bytes in CHARACTER_CLASSES.values()
        ]
    )


def _append_other_count(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [counts, np.expand_dims(totals - counts.sum(axis=-1), -1)], axis=-1
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
