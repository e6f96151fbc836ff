"""Tests that every pipeline stage is applied and clean documents pass through unchanged. The corpus is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbside.llm.pieces import decode_pieces
from kerbside.llm.plans import PIECE_MODEL, get_tokenizer_path
from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, words


def test_removes_injected_bad_data_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: prose(250, doc_id) for doc_id in range(20)}
    benchmark_item = prose(30, "benchmark item")
    unique_text = prose(200, "own text")
    passage = " ".join(clean_texts[3].split()[100:160])
    dirty_texts = {
        20: " ".join(f"{word}$$$" for word in words(200, "junk")),
        21: clean_texts[1],
        22: clean_texts[2] + " and one more line",
        23: f"opening {passage} closing {unique_text}",
        24: f"{prose(150, 'before')} {benchmark_item} {prose(150, 'after')}",
        25: None,
    }
    documents(spark, (clean_texts | dirty_texts).items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(
        [(0, benchmark_item)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert dict(
        decode_pieces(encoded_df, get_tokenizer_path(PIECE_MODEL)).collect()
    ) == clean_texts | {23: f"opening closing {unique_text}"}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", 10),
        ("near_duplicates", 3),
        ("repeated_passages", 1),
        ("decontamination", 0),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, odd_corpus, odd_docs, name, dropped
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, odd_corpus)
    assert result_df.dtypes == odd_docs.dtypes
    assert len(result_df.collect()) == len(EDGE_CASE_ROWS) - dropped


def test_passage_removal_recomputes_character_count(spark):
    docs_df = documents(
        spark, [(1, prose(60, "shared")), (2, "déjà " + prose(60, "shared"))]
    )
    assert corpus_pipeline.cut_passages(spark, docs_df, "").filter(
        "doc_id = 2"
    ).first()[1::3] == ("déjà ", 5)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_checkpointed_run_resumes_from_failed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(doc_id, condition="true"):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            return docs.filter(F.col("doc_id") != doc_id).filter(condition)

        return f"without_{doc_id}", stage

    failing_condition = "assert_true(doc_id < 100, 'stopped for the test') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_filter_stage(1),
            make_filter_stage(2, failing_condition),
            make_filter_stage(3),
        ],
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.run_with_checkpoints(spark, sample_dir, str(tmp_path))

    corpus_pipeline.STAGES[1] = make_filter_stage(2)
    checkpoint_dirs = corpus_pipeline.run_with_checkpoints(
        spark, sample_dir, str(tmp_path)
    )
    assert (
        corpus_pipeline.run_with_checkpoints(spark, sample_dir, str(tmp_path))
        == checkpoint_dirs
    )
    assert started_stages == [1, 2, 2, 3]
    assert row_multiset(
        spark.read.parquet(checkpoint_dirs["without_3"])
    ) == row_multiset(corpus_pipeline.run(spark, sample_dir))
