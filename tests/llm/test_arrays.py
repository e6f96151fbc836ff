"""Tests for the array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import runtime
from kerbside.llm.arrays import SortedHashIndex, pack_integers, unpack_integers
from kerbside.llm.words import ISOLATE_PUNCTUATION, TokenizedTexts
from tests.llm.corpus import documents, to_string_array

UINT64_VALUES = st.integers(0, 2**64 - 1)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é \n\x0b\xa0", max_size=40)))
def test_tokens_and_hashes_map_one_to_one(texts):
    tokenized = TokenizedTexts(to_string_array(["sliced off", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    flat_tokens = [token.encode() for tokens in expected for token in tokens]
    codes, vocabulary = tokenized.dictionary()
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(codes).to_pylist() == flat_tokens
    assert (
        len(set(zip(flat_tokens, tokenized.hashes)))
        == len(set(flat_tokens))
        == len(set(tokenized.hashes))
    )


def test_long_token_hash_depends_on_chunk_order():
    first_hash, second_hash = TokenizedTexts(
        to_string_array(["aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb"])
    ).hashes
    assert first_hash != second_hash


def test_isolate_punctuation_emits_separate_tokens():
    codes, vocabulary = TokenizedTexts(
        to_string_array(["Well, it's##"]), ISOLATE_PUNCTUATION
    ).dictionary()
    assert vocabulary.take(codes).to_pylist() == [
        b"Well",
        b",",
        b"it",
        b"'",
        b"s",
        b"##",
    ]


@settings(deadline=None)
@given(st.lists(st.lists(UINT64_VALUES | st.integers(0, 300)), min_size=1))
def test_unpack_integers_handles_mixed_widths(lists):
    packed = pa.concat_arrays(
        [pack_integers(np.array(values, np.uint64), [len(values)]) for values in lists]
    )
    assert unpack_integers(packed, np.array(list(map(len, lists)))).tolist() == [
        value for values in lists for value in values
    ]


@settings(deadline=None)
@given(st.lists(UINT64_VALUES, unique=True), st.lists(UINT64_VALUES))
def test_sorted_hash_index_returns_key_positions(keys, extra_probes):
    probes = keys + extra_probes
    positions = SortedHashIndex(np.array(keys, np.uint64)).find(
        np.array(probes, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(probe) if probe in keys else -1 for probe in probes
    ]


def test_slice_by_bytes_covers_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(runtime, "SLICE_BYTES", 10)
    texts = to_string_array(["a" * 25, None, "b" * 4, "c" * 4, "d"])
    assert runtime.slice_by_bytes(texts) == [slice(0, 1), slice(1, 4), slice(4, 5)]
    assert runtime.slice_by_bytes(texts[:0]) == []


def test_aggregate_counters_sums_across_tasks(spark):
    def update_counters(counters, texts):
        counters[[0, -1]] += [len(texts), -(2**40) * len(texts)]

    totals = runtime.aggregate_counters(
        documents(spark, [(doc_id, "text") for doc_id in range(20)]),
        update_counters,
        20_000,
    )
    assert (totals[0], totals[-1], np.count_nonzero(totals)) == (20, -20 * 2**40, 2)
