"""Shared corpus fixtures for the text operator tests."""

import pytest

from kerbside.llm.plans import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

TABLES = ("documents", "pages", "benchmark", "labels", "conversations")


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def odd_corpus(spark, sample_dir, tmp_path_factory):
    """Write edge-case documents, plus the other sample tables with every row duplicated and an all-null row added."""
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    for name in TABLES:
        df = read_table(spark, sample_dir, name)
        null_row_df = spark.createDataFrame([(None,) * len(df.columns)], df.schema)
        df = (
            documents(spark, EDGE_CASE_ROWS)
            if name == "documents"
            else df.union(df).union(null_row_df)
        )
        with_conflicting_columns(df).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_corpus):
    return read_table(spark, odd_corpus, "documents")


@pytest.fixture(scope="session")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)
