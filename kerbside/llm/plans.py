"""End-to-end plans that run each operator with its production settings.

Each plan reads from a corpus directory containing one Parquet table per source.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.chat import format_conversations
from kerbside.llm.classifier import score_quality, train_classifier
from kerbside.llm.decontamination import find_contamination
from kerbside.llm.jaccard import find_near_duplicate_groups
from kerbside.llm.language_model import score_texts, train_language_model
from kerbside.llm.passages import find_repeated_passages
from kerbside.llm.pieces import encode_pieces
from kerbside.llm.quality_rules import apply_quality_rules, learn_references
from kerbside.llm.token_counts import count_tokens
from kerbside.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from kerbside.llm.word_vectors import learn_word_vectors
from kerbside.sources.files import from_records

# Host, path and verdict.
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
FOLDS = 5


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Pages that match no rule are allowed."""
    records = [
        {"host": host, "path": path, "verdict": verdict}
        for host, path, verdict in URL_RULES
    ]
    rules = from_records(spark, records, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, sf_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its connected component of near-duplicates."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag and the count, ids and positions of matched benchmark items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        "matches",
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as ChatML with a valid role order, and report its message spans and repairs."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Fold 0 labels are held out for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~_in_fold(0))
        .select("doc_id", F.col("quality").alias("label"))
    )
    scores = score_quality(
        docs, train_classifier(docs, labels, learn_word_vectors(docs))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", _in_fold(0).alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and class-based models. Fold 1 is held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.filter(~_in_fold(1)))
    return score_texts(docs, model).select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using references learned from the same corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return apply_quality_rules(docs, learn_references(docs))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed spans."""
    return find_repeated_passages(read_table(spark, sf_dir, "documents"))


def encoded_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return encode_pieces(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)
