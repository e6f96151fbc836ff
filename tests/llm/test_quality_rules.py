"""Divergence rules reject low-quality text and keep prose. The low-quality samples are synthetic."""

from collections import Counter

import numpy as np
import pytest

from kerbside.llm import quality_rules
from kerbside.llm.plans import quality_verdicts, read_table
from kerbside.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    jensen_shannon_distance,
    learn_references,
)
from tests.compare import row_multiset
from tests.llm.corpus import collect_by_key, documents, prose, words

GERMAN_COMMON_WORDS = ("der", "die", "und", "von", "den", "zu", "das", "mit")


def make_bilingual_corpus():
    return [(n, prose(300, n), "en") for n in range(20)] + [
        (n, prose(300, n, GERMAN_COMMON_WORDS), "de") for n in range(20, 30)
    ]


@pytest.fixture(scope="module")
def references(spark):
    return learn_references(
        documents(spark, [*make_bilingual_corpus(), (30, "too few texts", "la")]),
        common_words=8,
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 9], [5, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_references_contain_common_word_frequencies(references):
    by_lang = collect_by_key(references, "lang")
    assert {lang: reference.texts for lang, reference in by_lang.items()} == {
        "en": 20,
        "de": 10,
    }
    german = by_lang["de"]
    tokens = " ".join(
        text for _, text, lang in make_bilingual_corpus() if lang == "de"
    ).split()
    assert set(german.words) == set(GERMAN_COMMON_WORDS)
    assert german.word_shares[:-1] == pytest.approx(
        [tokens.count(word) / len(tokens) for word in german.words]
    )
    assert (sum(german.word_shares), sum(german.class_shares)) == pytest.approx((1, 1))


@pytest.mark.parametrize("partitions", [1, 24])
def test_common_word_counts_are_exact_on_skewed_data(spark, partitions):
    rng = np.random.default_rng(0)
    texts = [
        [f"w{rank + n % 3 * 20}" for rank in rng.zipf(1.2, 4000)] for n in range(24)
    ]
    word_counts = Counter(word for text in texts for word in text)
    expected = {
        word: count / word_counts.total()
        for word, count in word_counts.items()
        if 1000 * count >= word_counts.total()
    }
    docs = documents(spark, enumerate(map(" ".join, texts)), partitions)
    (reference,) = learn_references(docs, common_words=1000).collect()
    assert dict(zip(reference.words, reference.word_shares)) == pytest.approx(expected)
    doc_freq = Counter(word for text in texts for word in set(text))
    assert reference.words == sorted(
        expected, key=lambda word: (-doc_freq[word], -word_counts[word], word)
    )


def test_rare_words_are_pruned_before_shuffle(spark, monkeypatch):
    stored_dfs = []
    original_store = quality_rules.store
    monkeypatch.setattr(
        quality_rules,
        "store",
        lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
    )
    learn_references(documents(spark, [(n, prose(5000, n)) for n in range(12)]))
    assert [df.where("word IS NOT NULL").count() for df in stored_dfs] == [8, 8]


def test_language_without_spaces_is_scored_by_character_distribution(spark):
    rng = np.random.default_rng(0)
    code_points = rng.integers(0x4E00, 0x9FFF, (30, 60, 15))
    rows = [
        (n, "\n".join("".join(map(chr, line)) for line in text), "zh")
        for n, text in enumerate(code_points)
    ]
    docs = documents(spark, [*rows, (99, " ".join(map(str, range(1000, 1060))), "zh")])
    references = learn_references(docs)
    assert [
        (reference.lang, reference.words) for reference in references.collect()
    ] == [("zh", [])]
    assert set(collect_by_key(drop_low_quality(docs, references))) == set(range(30))


def test_word_and_character_rules_reject_outliers_but_skip_short_texts(
    spark, references
):
    texts = {
        1: prose(200, "fine"),
        2: prose(200, "labelled as English", GERMAN_COMMON_WORDS),
        3: " ".join(words(200, "no common words")),
        4: prose(200, "digits") + " " + "0123456789" * 100,
        5: " ".join(words(29, "below the guard")).upper(),
        6: prose(9, "too short"),
    }
    rows = collect_by_key(
        apply_quality_rules(documents(spark, texts.items()), references)
    )
    assert [rows[n].kept for n in texts] == [True, True, False, False, True, False]
    assert [rows[n].nearest_lang for n in (1, 2, 5)] == ["en", "de", None]
    assert rows[3].character_distance < 0.1 < 0.4 < rows[3].word_distance
    assert rows[4].word_distance < 0.15 < 0.4 < rows[4].character_distance
    assert rows[5].word_distance is None


def test_language_without_reference_is_exempt_from_other_references(spark, references):
    latin = prose(200, "Latin", ("et", "non", "est", "ad"))
    docs = documents(
        spark, [(1, latin, "la"), (2, latin, None), (3, prose(200, "English"), None)]
    )
    assert set(collect_by_key(drop_low_quality(docs, references))) == {1, 3}


@pytest.mark.parametrize("major", [1, 2])
def test_major_language_limit_does_not_affect_references_or_verdicts(
    spark, monkeypatch, major
):
    null_lang_rows = [
        (n, prose(300, n, ("et", "non", "est", "ad")), None) for n in range(30, 37)
    ]
    low_quality_rows = [
        (100 + n, " ".join(words(200, n)).upper(), lang)
        for n, lang in enumerate(["en", "de", None])
    ]
    docs = documents(spark, make_bilingual_corpus() + null_lang_rows + low_quality_rows)
    expected_references = learn_references(docs)
    expected_rows = row_multiset(
        apply_quality_rules(docs, expected_references).where("doc_id < 100")
    )

    monkeypatch.setattr(quality_rules, "MAJOR_LANGUAGES", major)
    references = learn_references(docs)
    assert collect_by_key(references, "lang") == collect_by_key(
        expected_references, "lang"
    )
    assert (
        row_multiset(apply_quality_rules(docs, references).where("kept"))
        == expected_rows
    )


def test_filter_evaluates_udf_once_without_shuffle(sample_docs, references, plan_of):
    plan = plan_of(drop_low_quality(sample_docs, references))
    assert plan.count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in plan


def test_references_tolerate_one_third_low_quality_duplicates(spark):
    low_quality_text = " ".join(f"{word}###" for word in words(300, "junk"))
    docs = documents(
        spark,
        make_bilingual_corpus()[:20] + [(100 + n, low_quality_text) for n in range(10)],
    )
    assert set(collect_by_key(drop_low_quality(docs, learn_references(docs)))) == set(
        range(20)
    )


def test_verdicts_match_quality_labels(spark, larger_sample_dir):
    labels = read_table(spark, larger_sample_dir, "labels")
    verdicts = (
        quality_verdicts(spark, larger_sample_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert verdicts[verdicts.quality == 1].kept.mean() >= 0.99
    assert verdicts[verdicts.quality == 0].kept.mean() <= 0.1


def test_only_base_rules_apply_without_references(odd_docs, references):
    filtered_df = drop_low_quality(odd_docs, references.limit(0))
    assert filtered_df.columns == odd_docs.columns
    assert row_multiset(filtered_df) == row_multiset(
        odd_docs.where(
            f"coalesce(doc_id, 6) IN (6, 7, 11, 12, {2**63 - 1}) AND text IS NOT NULL"
        )
    )
