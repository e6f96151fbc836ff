"""Tests that contamination detection meets its recall targets with no false positives. Items and edits are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import decontamination
from kerbside.llm.decontamination import drop_contaminated, find_contamination
from kerbside.llm.edit_distance import find_best_alignments
from kerbside.llm.plans import benchmark_contamination, read_table
from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_key, documents, prose, words


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def compute_edit_distance(pattern, text, anywhere=True):
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(tokens, n_edits, rng):
    edited = list(tokens)
    for i in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        edited[pos : pos + n_deleted] = [f"edit{i}"] * n_inserted
    return edited


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=8),
    st.lists(st.integers(1, 3), max_size=15),
)
def test_alignment_matches_reference_edit_distance(pattern, text):
    (distance,), (start,), (end,) = find_best_alignments(
        np.array(pattern), np.array([text])
    )
    assert (
        distance
        == compute_edit_distance(pattern, text)
        == compute_edit_distance(pattern, text[start:end], anywhere=False)
    )


def test_recall_and_precision_against_brute_force(spark):
    rng = random.Random(3)
    items = [
        prose(length, f"item {length}").split()
        for length in (8, 11, 14, 20, 28, 37, 46, 59, 74, 160)
    ]
    cases = []
    for edit_percent in (0, 10, 20, 20, 20, 40):
        for item_id, item in [*enumerate(items)] * 12:
            context = [prose(rng.randrange(25), rng.random()).split() for _ in range(2)]
            cases.append(
                (
                    edit_percent,
                    item_id,
                    context[0]
                    + apply_random_edits(item, len(item) * edit_percent // 100, rng)
                    + context[1],
                )
            )
    docs_df = documents(
        spark, [(doc_id, " ".join(tokens)) for doc_id, (*_, tokens) in enumerate(cases)]
    )
    rows = collect_by_key(
        find_contamination(docs_df, benchmark(spark, enumerate(map(" ".join, items))))
    )

    detections = {0: [], 10: [], 20: [], 40: []}
    for doc_id, (edit_percent, item_id, tokens) in enumerate(cases):
        distance = compute_edit_distance(items[item_id], tokens)
        expected = [(item_id, distance)] if 5 * distance <= len(items[item_id]) else []
        assert [match[:2] for match in rows[doc_id].matches] in ([], expected)
        detections[edit_percent] += [rows[doc_id].contaminated] * len(expected)
    assert all(detections[0])
    assert np.mean(detections[10]) >= 0.98
    assert np.mean(detections[20]) >= 0.95


def test_searches_large_benchmark_across_multiple_tables(spark):
    items = [(item_id, prose(20 + item_id % 30, item_id)) for item_id in range(3000)]
    docs_df = documents(
        spark,
        [
            (item_id, f"{prose(40, item_id + 0.25)} {text} {prose(40, item_id + 0.5)}")
            for item_id, text in items[::37]
        ],
    )
    rows = find_contamination(docs_df, benchmark(spark, items)).collect()
    assert len(rows) == len(items[::37])
    assert all(
        [match[:2] for match in row.matches] == [(row.doc_id, 0)] for row in rows
    )


def test_finds_all_exact_matches_in_sample(spark, larger_sample_dir):
    items = read_table(spark, larger_sample_dir, "benchmark").collect()
    docs = read_table(spark, larger_sample_dir, "documents").collect()
    exact_matches = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    rows = benchmark_contamination(spark, larger_sample_dir).collect()
    detected_matches = {
        (row.doc_id, match.item_id) for row in rows for match in row.matches
    }
    assert exact_matches and exact_matches <= detected_matches
    assert len(detected_matches) < 1.5 * len(exact_matches)


@pytest.mark.parametrize("block_bytes", [2**20, 100])
def test_handles_casing_punctuation_ties_and_edge_case_items(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    question = "Which Straße is the longest in our little town?"
    other_item = " ".join(words(12, "other"))
    items = [
        (1, question),
        (1, question),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "the"),
        (6, "la " * 10),
    ]
    texts = {
        1: f"He asked: “{question.upper()}” — twice: {question}",
        2: f"{question} {other_item}",
        3: question[:20],
        4: question[20:],
        5: "la " * 30,
    }
    rows = collect_by_key(
        find_contamination(
            documents(spark, texts.items(), partitions=1), benchmark(spark, items)
        )
    )
    assert {doc_id: row.matches for doc_id, row in rows.items()} == {
        1: [(1, 0, 2, 11)],
        2: [(None, 0, 9, 21), (1, 0, 0, 9)],
        3: [],
        4: [],
        5: [(6, 0, 0, 10)],
    }


def test_drop_contaminated_scans_full_text_and_preserves_columns(spark, odd_docs):
    contaminated_texts = [
        text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id in (7, 11, None) and text
    ]
    clean_df = drop_contaminated(
        odd_docs,
        benchmark(
            spark,
            enumerate(" ".join(text.split()[-20:]) for text in contaminated_texts),
        ),
    )
    assert clean_df.columns == odd_docs.columns
    assert row_multiset(clean_df) == {
        row: count
        for row, count in row_multiset(odd_docs).items()
        if row[1] not in contaminated_texts
    }
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
