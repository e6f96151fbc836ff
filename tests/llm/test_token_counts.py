"""Token counts match those of the tokenizers library."""

import json
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm import chunks
from kerbside.llm.plans import (
    COUNTING_TOKENIZER,
    read_table,
    token_counts,
    get_tokenizer_path,
)
from kerbside.llm.token_counts import TokenCounter
from tests.compare import row_multiset
from tests.llm.corpus import prose, to_string_array

FRAGMENTS = [
    *"aZé'=1.İΣ \n\t\x85\xa0\u3000\u0301\u0338\x1c",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@cache
def both(name):
    return TokenCounter(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def count_reference_tokens(name, text):
    return len(both(name)[1].encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=400)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=6))
def test_token_counts_match_library_for_arbitrary_text(name, texts):
    assert both(name)[0](to_string_array(["sliced off", *texts])[1:]).to_pylist() == [
        count_reference_tokens(name, t) for t in texts
    ]


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
def test_token_counts_match_library_for_documents(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = {
        (
            doc_id,
            len((text or "").encode()),
            count := count_reference_tokens(COUNTING_TOKENIZER, text),
            count > 2048,
        ): occurrences
        for (doc_id, text), occurrences in row_multiset(
            read_table(spark, corpus_dir, "documents").select("doc_id", "text")
        ).items()
    }
    assert row_multiset(token_counts(spark, corpus_dir)) == expected


def test_full_cache_does_not_affect_counts(monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_BYTES", 500)
    counter = TokenCounter(get_tokenizer_path(COUNTING_TOKENIZER))
    for text in (prose(100, seed) for seed in (1, 2, 3, 1, 3)):
        assert counter(to_string_array([text])).to_pylist() == [
            count_reference_tokens(COUNTING_TOKENIZER, text)
        ]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        TokenCounter(str(tmp_path / "whole.json"))
