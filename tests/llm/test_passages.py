"""Tests that the sparse suffix array finds the same repeated passages as a brute-force sliding-window comparison."""

import random
from collections import defaultdict

import pytest

from kerbside.llm import passages
from kerbside.llm.passages import remove_repeated_passages, find_repeated_passages
from kerbside.llm.suffixes import find_minimisers
from kerbside.llm.words import TokenizedTexts
from tests.compare import row_multiset
from tests.llm.corpus import collect_by_key, documents, to_string_array, words


def brute_force_passage_dedup(texts, window):
    """Map each document ID to its remaining words, shared word count and removed word count."""
    tokens_by_doc = {doc_id: text.split() for doc_id, text in texts.items()}
    ngram_index = defaultdict(list)
    for doc_id, tokens in sorted(tokens_by_doc.items()):
        for pos in range(len(tokens) - window + 1):
            ngram_index[tuple(tokens[pos : pos + window])].append((doc_id, pos))
    shared = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in ngram_index.values():
        first_doc_id = occurrences[0][0]
        last_doc_id = occurrences[-1][0]
        for doc_id, pos in occurrences if first_doc_id != last_doc_id else ():
            shared[doc_id].update(range(pos, pos + window))
            removed[doc_id].update(
                range(pos, pos + window) if doc_id != first_doc_id else ()
            )
    return {
        doc_id: (
            [word for pos, word in enumerate(tokens) if pos not in removed[doc_id]],
            len(shared[doc_id]),
            len(removed[doc_id]),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def collect_passage_dedup(docs_df, **options):
    rows = find_repeated_passages(docs_df, **options).collect()
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed_words
        for row in rows
    )
    return {
        row.doc_id: (row.text.split(), row.n_shared_words, row.n_removed_words)
        for row in rows
    }


def test_sample_matches_brute_force(sample_docs):
    expected = brute_force_passage_dedup(
        dict(sample_docs.select("doc_id", "text").collect()), 50
    )
    assert any(n_removed for *_, n_removed in expected.values())
    assert collect_passage_dedup(sample_docs) == expected


@pytest.mark.parametrize(
    ("window", "anchor", "cell"), [(9, 3, 1000), (9, 3, 2), (12, 1, 30), (8, 8, 3)]
)
def test_overlapping_repeats_match_brute_force_across_cell_sizes(
    spark, monkeypatch, window, anchor, cell
):
    monkeypatch.setattr(passages, "SUFFIXES_PER_CELL", cell)
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("abc", [5, 3, 1], k=rng.randrange(70)))
        for doc_id in range(120)
    }
    assert collect_passage_dedup(
        documents(spark, texts.items()), min_words=window, anchor_words=anchor
    ) == brute_force_passage_dedup(texts, window)


def test_high_frequency_passage_is_kept_only_in_first_document(spark):
    passage = words(50, "passage")
    texts = {
        doc_id: " ".join(
            [
                *words(doc_id % 40, f"before {doc_id}"),
                *passage,
                *words(20, f"after {doc_id}"),
            ]
        )
        for doc_id in range(2500)
    }
    result = collect_passage_dedup(documents(spark, texts.items()))
    assert {doc_id: counts for doc_id, (_, *counts) in result.items()} == {
        doc_id: [50, 50 if doc_id else 0] for doc_id in texts
    }


def test_removes_only_full_passages_and_preserves_remaining_whitespace(spark):
    passage = words(50, "passage")
    texts = {
        1: " ".join(passage),
        2: " Größe:\n" + "\t".join(passage) + "\n\nend  \n",
        3: "just short " + " ".join(passage[1:]),
        4: " ".join(words(60, "own") * 3),
        None: " ".join(passage),
    }
    rows = collect_by_key(find_repeated_passages(documents(spark, texts.items())))
    assert {doc_id: row.text for doc_id, row in rows.items()} == texts | {
        2: " Größe:\nend  \n",
        None: "",
    }
    assert rows[2].removed == [(1, 51)]


def test_passage_removal_preserves_columns_and_drops_only_emptied_documents(odd_docs):
    deduplicated_df = remove_repeated_passages(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert row_multiset(deduplicated_df) == row_multiset(
        odd_docs.filter(f"NOT doc_id <=> {2**63 - 1}")
    )


def test_minimisers_select_sparse_subset_of_suffixes():
    tokenized = TokenizedTexts(to_string_array([" ".join(words(20_000, "sparse"))]))
    assert len(find_minimisers(tokenized, 50, 12)[0]) < len(tokenized) / 15
