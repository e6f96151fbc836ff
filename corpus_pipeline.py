"""Preprocessing pipeline that turns raw documents into token IDs for model training.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, and processes the full output of the
previous stage. All stages except the last preserve the input columns, including extra ones. Empty input produces
empty output. See each stage's underlying operator for how nulls, ties and duplicate rows are handled.

    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.jaccard import drop_near_duplicates
from kerbside.llm.passages import remove_repeated_passages
from kerbside.llm.pieces import encode_pieces
from kerbside.llm.plans import PIECE_MODEL, read_table, get_tokenizer_path
from kerbside.llm.quality_rules import drop_low_quality, learn_references
from kerbside.llm.runtime import store, write_table
from kerbside.session import build_session, tune_shuffle_partitions
from kerbside.sources.storage import FileSystem, VersionedFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or matches no language in the corpus."""
    return drop_low_quality(docs, learn_references(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact or near duplicates.

    Duplicate rows collapse to one. Documents with no words are retained.
    """
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document containing them.

    Recomputes ``n_chars``. Documents that lose all their words are dropped. Documents that had no words are
    retained, and null text gets a null ``n_chars``.
    """
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the corpus's benchmark table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs and verify the round trip. Null or empty text yields no tokens."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, str]:
    """Run all stages with durable checkpoints and return each stage's Parquet path under ``output``.

    Stages whose output is fully written are skipped, so an interrupted job resumes where it stopped.
    Each corpus therefore needs its own ``output`` directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_paths = {}
    for name, stage in STAGES:
        checkpoint = VersionedFolder(FileSystem(spark, output), f"{output}/{name}")
        if not checkpoint.exists():
            checkpoint.replace(partial(write_table, stage(spark, docs, sf_dir)))
        stage_paths[name] = checkpoint.path()
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate and encode a text corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' results; those already in it are not run again",
    )
    args = parser.parse_args()

    spark = build_session()
    tune_shuffle_partitions(
        spark,
        lambda: FileSystem(spark, args.corpus).size(f"{args.corpus}/documents.parquet"),
    )
    for name, path in run_with_checkpoints(spark, args.corpus, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
