"""Tests that the class-based language model is a valid distribution and outperforms a unigram baseline."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from kerbside.llm import language_model
from kerbside.llm.exchange import count_class_bigrams, exchange_classes
from kerbside.llm.language_model import score_texts, train_language_model
from kerbside.llm.plans import language_model_scores
from kerbside.llm.words import TokenizedTexts
from tests.llm.corpus import collect_by_key, documents, to_string_array

END = None


def log_likelihood(bigrams, assignments, n_classes):
    def sum_n_log_n(counts):
        return (counts * np.log(np.maximum(counts, 1))).sum()

    class_bigrams = count_class_bigrams(bigrams, assignments, n_classes)
    return sum_n_log_n(class_bigrams) - 2 * sum_n_log_n(class_bigrams.sum(axis=1))


def count_bigrams(sequence, vocab_size):
    bigrams = np.zeros((vocab_size, vocab_size), np.int64)
    np.add.at(bigrams, (np.append(0, sequence), np.append(sequence, 0)), 1)
    return bigrams


def test_clustering_converges_to_local_optimum():
    bigrams = count_bigrams(np.random.default_rng(0).zipf(1.4, 3000) % 25, 25)
    assignments = exchange_classes(bigrams, 5, sweeps=100)
    final_log_likelihood = log_likelihood(bigrams, assignments, 5)
    for word_id, target_class in itertools.product(range(1, 25), range(1, 5)):
        assert (
            log_likelihood(
                bigrams,
                np.where(np.arange(25) == word_id, target_class, assignments),
                5,
            )
            <= final_log_likelihood + 1e-6
        )


def test_clustering_finds_parts_of_speech():
    sentences = np.random.default_rng(0).integers(1, 7, (500, 3)) + [0, 6, 12]
    assignments = exchange_classes(count_bigrams(sentences.ravel(), 19), 4, sweeps=20)
    assert sorted(map(set, assignments[1:].reshape(3, 6).tolist()), key=min) == [
        {1},
        {2},
        {3},
    ]


@pytest.mark.parametrize("resident_words", [2**17, 60])
def test_scores_match_reference_implementation(
    sample_docs, monkeypatch, resident_words
):
    monkeypatch.setattr(language_model, "RESIDENT_WORDS", resident_words)
    model = train_language_model(
        sample_docs.where("doc_id < 150"), classes=6, frequent_words=50, endings=20
    )
    tokens_by_doc = {
        row.doc_id: [*row.text.encode().lower().split(), END]
        for row in sample_docs.collect()
    }
    vocabulary = sorted(
        {word for tokens in tokens_by_doc.values() for word in tokens[:-1]}
    )
    unit_ids = model.resident.units.sequence(
        TokenizedTexts(to_string_array([b" ".join(vocabulary).decode()]))
    )[1:]
    class_by_word = dict(zip([*vocabulary, END], model.resident.classes[unit_ids]))

    train_tokens = [
        word
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id < 150
        for word in tokens
    ]
    word_counts = Counter(train_tokens)
    class_counts = Counter(map(class_by_word.get, train_tokens))
    class_vocab_sizes = Counter(map(class_by_word.get, word_counts))
    class_bigrams = Counter(
        itertools.pairwise(map(class_by_word.get, [END, *train_tokens]))
    )

    def compute_probability(prev_word, word):
        prev_class = class_by_word[prev_word]
        word_class = class_by_word[word]
        emission = (
            1
            if word is END
            else (word_counts[word] + 0.5)
            / (class_counts[word_class] + 0.5 * (class_vocab_sizes[word_class] + 1))
        )
        return (
            (class_bigrams[prev_class, word_class] + 0.5)
            / (class_counts[prev_class] + 0.5 * 6)
            * emission
        )

    for doc_id, row in collect_by_key(score_texts(sample_docs, model)).items():
        expected = sum(
            math.log10(compute_probability(*bigram))
            for bigram in itertools.pairwise([END, *tokens_by_doc[doc_id]])
        )
        assert row.score == pytest.approx(expected)
        assert row.perplexity == pytest.approx(
            10 ** (-expected / len(tokens_by_doc[doc_id]))
        )
        assert row.n_known == sum(word in word_counts for word in tokens_by_doc[doc_id])


def test_outperforms_unigram_baseline_on_held_out_texts(spark, larger_sample_dir):
    held_out = (
        language_model_scores(spark, larger_sample_dir).where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_score_depends_on_word_order(spark):
    sentences = [
        " ".join(words)
        for words in itertools.product(["the", "a"], ["cat", "dog"], ["sleeps", "eats"])
    ]
    model = train_language_model(
        documents(spark, enumerate(sentences * 5)), classes=5, endings=2
    )
    scores = collect_by_key(
        score_texts(
            documents(spark, [(1, "The dog sleeps"), (2, "sleeps dog the")]), model
        )
    )
    assert scores[1].unigram_score == pytest.approx(scores[2].unigram_score)
    assert scores[1].score > scores[2].score + 3


def test_empty_training_set_yields_finite_scores(spark, odd_docs):
    rows = score_texts(odd_docs, train_language_model(documents(spark, []))).collect()
    assert all(
        math.isfinite(row.score) and row.score < 0 and row.n_known == 0 for row in rows
    )
