"""Tests that the Jaccard similarity join finds the same connected components as an all-pairs comparison."""

import itertools
import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from kerbside.llm import jaccard, shingles
from kerbside.llm.components import connected_components
from kerbside.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.compare import row_multiset
from tests.llm.corpus import documents, words


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def get_shingles_and_similar_pairs(texts, width, percent):
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    similar_pairs = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in itertools.combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= percent * len(x | y)
    }
    return shingle_sets, similar_pairs


def brute_force_components(texts, width, percent):
    shingle_sets, edges = get_shingles_and_similar_pairs(texts, width, percent)
    return {
        node: (len(shingle_sets[node]), root)
        for node, root in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    }


def collect_components(spark, texts, **options):
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), **options
    )
    return {
        row.doc_id: (row.n_shingles, row.component_id) for row in groups_df.collect()
    }


def generate_near_duplicates(seed):
    """Repeatedly copy and edit texts using a small vocabulary, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = words(12, seed)
    token_lists = [
        rng.choices(vocabulary, k=length) for length in (0, 2, 7, 20, 45, 45, 90)
    ]
    while len(token_lists) < 350:
        edited = list(rng.choice(token_lists))
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        token_lists.append(edited)
    rng.shuffle(token_lists)
    return [" ".join(tokens) for tokens in token_lists]


@pytest.mark.parametrize(
    ("width", "percent", "fragments"), [(5, 80, 8), (3, 55, 3), (2, 100, 1)]
)
def test_components_match_brute_force(spark, monkeypatch, width, percent, fragments):
    monkeypatch.setattr(jaccard, "HOLDERS_PER_CELL", 4)
    texts = generate_near_duplicates(percent)
    assert collect_components(
        spark, texts, width=width, percent=percent, fragments=fragments
    ) == brute_force_components(texts, width, percent)


def test_hot_shingle_bypass_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(shingles, "BYPASS_SAMPLE", 0.5)
    texts = generate_near_duplicates("common")
    assert (
        len(shingles._find_hot_shingles(documents(spark, enumerate(texts[::2])), 5))
        > 10
    )
    assert collect_components(spark, texts) == brute_force_components(texts, 5, 80)


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark):
    texts = generate_near_duplicates("pairs")
    shingle_sets, similar_pairs = get_shingles_and_similar_pairs(texts, 5, 80)
    canonical_ids = set(map(shingle_sets.index, shingle_sets))
    expected = {
        (a, b): score
        for (a, b), score in similar_pairs.items()
        if a in canonical_ids and (b in canonical_ids or score == 1)
    }
    rows = find_similar_pairs(
        documents(spark, [*enumerate(texts), (None, texts[0]), (1, texts[1])])
    ).collect()
    assert {row[:2]: row.jaccard for row in rows} == expected
    assert len(rows) == len(expected)


def test_similarity_threshold_is_inclusive(spark):
    first = words(104, "first")
    second = words(104, "second")
    texts = [" ".join(tokens) for tokens in (first, first[:84], second, second[:83])]
    assert collect_components(spark, texts) == {
        0: (100, 0),
        1: (80, 0),
        2: (100, 2),
        3: (79, 3),
    }


def test_large_near_duplicate_group_avoids_quadratic_pair_count(spark, monkeypatch):
    original = words(150, "original")
    texts = [
        " ".join([*original[: i % 150], f"edit{i}", *original[i % 150 + 1 :]])
        for i in range(1500)
    ]
    pair_counts, original_links = [], jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_links(pairs, *args),
    )
    assert set(collect_components(spark, texts + texts[:1] * 1500).values()) == {
        (146, 0)
    }
    assert sum(pair_counts) < 15 * len(texts)


def test_task_retries_do_not_change_results(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    texts = generate_near_duplicates("retried")[:60]
    docs_df = documents(spark, enumerate(texts))
    rows = find_near_duplicate_groups(
        docs_df.mapInArrow(fail_at_end_of_first_attempt, docs_df.schema)
    ).collect()
    assert {row.doc_id: row[1:3] for row in rows} == brute_force_components(
        texts, 5, 80
    )


def test_each_long_chain_forms_one_component(spark):
    shuffled_nodes = random.Random(1).sample(range(100, 200), 100)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled_nodes),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = row_multiset(
        odd_docs.filter(F.col("doc_id").isNull() | ~F.col("doc_id").isin(5, 2**63 - 1))
    )
    assert deduplicated_df.columns == odd_docs.columns
    assert row_multiset(deduplicated_df) == dict.fromkeys(expected, 1)


def test_deduplication_prefers_non_null_ids(spark):
    docs_df = documents(
        spark,
        [(None, "one text"), (9, "One text"), (None, "another"), (None, "ANOTHER")],
    )
    assert row_multiset(find_near_duplicate_groups(docs_df)) == {
        (None, 1, 9, 2): 1,
        (9, 1, 9, 2): 1,
        (None, 1, None, 2): 2,
    }
    deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", F.lower("text"))
    assert row_multiset(deduplicated_df) == {(9, "one text"): 1, (None, "another"): 1}
