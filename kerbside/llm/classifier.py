"""Score text quality with a small calibrated neural network over pooled random-indexing embeddings."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import to_list_array
from kerbside.llm.network import Network, fit_network
from kerbside.llm.runtime import select_id_and_text, store, make_text_udf
from kerbside.llm.word_vectors import WordVectors


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: Network

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.network.probabilities(self.vectors.pool(texts)))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    *,
    max_examples: int = 20_000,
    hidden: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> QualityClassifier:
    """Train on ``labels`` (doc_id, label 0 or 1), sampling at most ``max_examples`` by lowest hash.

    Other label values, null ids, ids without a document and ids with conflicting labels are ignored. Labels and
    documents are deduplicated. With no training examples, every score is 0.5.
    """
    docs = select_id_and_text(docs)
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    sampled = valid_labels.orderBy(sample_key).limit(max_examples)

    pool_udf = make_text_udf(
        docs.sparkSession, partial(_pool_embeddings, vectors), "array<float>"
    )
    pooled = docs.join(F.broadcast(sampled), "doc_id").select(
        "doc_id", "label", pool_udf("text").alias("features")
    )
    # Reapply the limit because one id can match several texts.
    examples = (
        store(pooled.distinct())
        .orderBy(sample_key, "features")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.pooled_size)
    )
    network = fit_network(
        features, examples["label"].to_numpy(), hidden=hidden, steps=steps, seed=seed
    )
    return QualityClassifier(vectors, network)


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given only its text.

    Null text is treated as empty. Rows are scored independently, including those with a null or duplicate id.
    """
    score_udf = make_text_udf(docs.sparkSession, classifier, "double")
    return docs.select("doc_id", score_udf(F.col("text").cast("string")).alias("score"))


def _pool_embeddings(vectors: WordVectors, texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        vectors.pool(texts).ravel(), np.full(len(texts), vectors.pooled_size)
    )
