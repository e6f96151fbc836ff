"""Tests for quality classifier training, label leakage and probability calibration."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import classifier
from kerbside.llm.classifier import score_quality, train_classifier
from kerbside.llm.network import Network, fit_temperature, compute_gradients
from kerbside.llm.plans import quality_scores, read_table
from kerbside.llm.word_vectors import learn_word_vectors
from tests.llm.corpus import collect_by_key, documents, to_string_array, words


@pytest.fixture(scope="module")
def vectors(sample_docs):
    return learn_word_vectors(sample_docs, buckets=2**12)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    labels_df = read_table(spark, larger_sample_dir, "labels")
    scores = (
        quality_scores(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .toPandas()
    )
    held_out = scores[scores.held_out]
    assert held_out.quality.nunique() == 2
    assert (held_out.predicted == held_out.quality).mean() >= 0.95
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.04

    flipped_label = F.when(
        F.col("doc_id").isin(held_out.doc_id.tolist()), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_table(spark, larger_sample_dir, "documents").select("doc_id", "text")
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = (
        quality_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .toPandas()
    )
    np.testing.assert_allclose(rerun_scores.score, scores.score, atol=1e-9)


def test_words_with_identical_contexts_have_identical_vectors(spark):
    contexts = {"cat": words(40, 1), "dog": words(40, 1), "tax": words(40, 2)}
    texts = [f" {word} ".join(context) for word, context in contexts.items()]
    cat, dog, tax = learn_word_vectors(
        documents(spark, enumerate(texts)), reach=1
    ).pool(to_string_array(contexts))[:, :64]
    assert cat @ dog == pytest.approx(1, abs=1e-5)
    assert abs(cat @ tax) < 0.5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [rng.normal(size=shape) for shape in ((4, 3), 3, 3, 1)]
    features = rng.normal(size=(20, 4))
    labels = rng.integers(2, size=20)

    def compute_loss():
        logits = Network(np.zeros(4), np.ones(4), weights).logits(features)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for weight, gradient in zip(weights, compute_gradients(weights, features, labels)):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_training_filters_invalid_labels_and_respects_max_examples(
    spark, odd_docs, vectors, monkeypatch
):
    captured_labels = []
    monkeypatch.setattr(
        classifier,
        "fit_network",
        lambda features, labels, **kwargs: captured_labels.append(sorted(labels)),
    )
    rows = [
        (4, 1),
        (4, 1),
        (11, 0),
        (12, 1),
        (5, 0),
        (5, 1),
        (6, None),
        (8, 7),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, label int")
    train_classifier(odd_docs, labels_df, vectors)
    train_classifier(odd_docs, labels_df, vectors, max_examples=2)
    assert captured_labels[0] == [0, 1, 1, 1]
    assert len(captured_labels[1]) == 2


def test_edge_case_texts_get_valid_probabilities(
    spark, sample_dir, sample_docs, odd_docs, vectors
):
    labels_df = read_table(spark, sample_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    scores = collect_by_key(
        score_quality(odd_docs, train_classifier(sample_docs, labels_df, vectors))
    )
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert scores[1].score == pytest.approx(scores[2].score)
    untrained_model = train_classifier(sample_docs, labels_df.limit(0), vectors)
    assert {
        row.score for row in score_quality(odd_docs, untrained_model).collect()
    } == {0.5}
