"""Count byte-level BPE tokens without materialising token ids."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbside.llm.arrays import lengths_to_offsets, get_bytes_and_offsets, list_lengths
from kerbside.llm.chunks import ChunkCache, split_chunks
from kerbside.llm.runtime import make_text_udf

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# A supported tokenizer must pre-tokenize this text identically with and without chunking.
PROBE_TEXT = "It's  a probe,\n\n\tdéjà vu:  x2 (y_1)... I'll go-on "


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a ``tokenizers`` JSON file.

    Counts match that library's output without special token insertion or truncation. A special token within a text
    counts as one token. The file is read only on the driver. Null text is treated as empty, and invalid UTF-8 as
    replacement characters. Rows are counted independently, including those with null or duplicate ids.
    """
    count_udf = make_text_udf(docs.sparkSession, TokenCounter(tokenizer_path), "long")
    text = F.make_valid_utf8(F.col("text").cast("string"))
    num_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return docs.select(
        "doc_id", num_bytes.alias("n_bytes"), count_udf(text).alias("n_tokens")
    )


class TokenCounter:
    """Count tokens by applying BPE merges to the words produced by the tokenizer's normalizer and pre-tokenizer."""

    def __init__(self, tokenizer_path: str) -> None:
        config_json = Path(tokenizer_path).read_text("utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        config = json.loads(config_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._word_end = model.get("end_of_word_suffix") or ""
        if not self._is_supported(model, added_tokens):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._specials = "|".join(
            map(
                re.escape,
                sorted(
                    (token["content"] for token in added_tokens), key=len, reverse=True
                ),
            )
        )
        self._counts = ChunkCache(self._count_chunks, pa.int32())

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        segment_counts = np.ones(len(texts), np.int64)
        if self._specials:
            segments = pc.split_pattern_regex(texts, self._specials)
            texts = segments.flatten()
            segment_counts = list_lengths(segments)
        chunks, offsets = _chunks(texts)
        cumulative_counts = lengths_to_offsets(self._counts(chunks).to_numpy())
        return pa.array(
            np.diff(cumulative_counts[offsets[lengths_to_offsets(segment_counts)]])
            + segment_counts
            - 1
        )

    def count_word(self, word: str) -> int:
        """Return the word's token count after applying all BPE merges, lowest rank first and leftmost on ties."""
        get_rank = self._ranks.get
        # None is a sentinel for both ends: it follows the last symbol and, at index -1, precedes the first.
        symbols = [*word[:-1], word[-1] + self._word_end, None]
        next_indices = [*range(1, len(symbols) + 1)]
        prev_indices = [*range(-1, len(word))]
        heap = [
            (rank, left)
            for left, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_indices[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            num_merges += 1
            symbols[left] = merged = symbols[left] + symbols[right]
            symbols[right] = None
            next_indices[left] = next_index = next_indices[right]
            prev_indices[next_index], prev_index = left, prev_indices[left]
            if (rank := get_rank((symbols[prev_index], merged))) is not None:
                heappush(heap, (rank, prev_index))
            if (rank := get_rank((merged, symbols[next_index]))) is not None:
                heappush(heap, (rank, left))
        return len(word) - num_merges

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            [
                sum(map(self.count_word, self._words(chunk)))
                for chunk in chunks.to_pylist()
            ],
            pa.int32(),
        )

    def _words(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _is_supported(self, model: dict, added_tokens: list[dict]) -> bool:
        chunks = _chunks(pa.array([PROBE_TEXT]))[0].cast(pa.string()).to_pylist()
        return (
            model["type"] == "BPE"
            and not any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and not any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            and all(
                byte + suffix in model["vocab"]
                for byte in ByteLevel.alphabet()
                for suffix in ("", self._word_end)
            )
            and self._pre_tokenizer is not None
            and self._words(PROBE_TEXT)
            == [word for chunk in chunks for word in self._words(chunk)]
        )


def _chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split after an ASCII letter followed by an ASCII non-letter, and before a space followed by non-whitespace."""
    data, offsets = get_bytes_and_offsets(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_non_space = np.logical_and.reduce(
        [data > ord(" "), *(data != byte for byte in UNICODE_SPACE_LEAD_BYTES)]
    )
    is_boundary[:-1] |= (data[1:-1] == ord(" ")) & is_non_space[2:]
    return split_chunks(data, offsets, is_boundary)
