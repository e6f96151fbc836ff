"""Tests for the corpus plans against their reference SQL and on edge-case and empty tables."""

import zlib
from pathlib import Path

import duckdb
import pytest

from kerbside.llm import plans, plans_sql
from tests.compare import assert_same_table
from tests.llm.corpus import EDGE_CASE_ROWS

SQL_BY_PLAN = {
    plans.url_verdicts: plans_sql.URL_VERDICTS_SQL,
    plans.near_duplicates: plans_sql.NEAR_DUPLICATES_SQL,
    plans.language_model_scores: plans_sql.UNIGRAM_SCORES_SQL,
    plans.quality_verdicts: plans_sql.TEXT_MEASURES_SQL,
}
PER_DOCUMENT_PLANS = [
    plans.benchmark_contamination,
    plans.quality_scores,
    plans.token_counts,
    plans.repeated_passages,
    plans.encoded_pieces,
]


def run_sql(corpus_dir, query):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name in ("documents", "pages"):
            path = Path(corpus_dir, f"{table_name}.parquet")
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


@pytest.mark.parametrize("corpus", ["larger_sample_dir", "odd_corpus"])
@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, request, plan, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = run_sql(corpus_dir, SQL_BY_PLAN[plan])
    assert_same_table(
        plan(spark, corpus_dir).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("plan", PER_DOCUMENT_PLANS)
def test_returns_one_result_per_edge_case_row(spark, odd_corpus, plan):
    doc_ids = plan(spark, odd_corpus).toArrow()["doc_id"].to_pylist()
    assert sorted(doc_ids, key=str) == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=str
    )


@pytest.mark.parametrize(
    "plan", [*SQL_BY_PLAN, *PER_DOCUMENT_PLANS, plans.formatted_chats]
)
def test_empty_tables_return_no_rows(spark, empty_corpus, plan):
    assert plan(spark, empty_corpus).collect() == []
