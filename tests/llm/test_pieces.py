"""Tests that encoding and decoding match the SentencePiece library."""

import base64
import random
import struct
from functools import cache
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kerbside.llm import piece_model, viterbi
from kerbside.llm.piece_model import PieceModel
from kerbside.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from kerbside.llm.plans import PIECE_MODEL, get_tokenizer_path
from tests.compare import row_multiset
from tests.llm.corpus import to_string_array

FRAGMENTS = [
    *"aeé.1-=* ▁\n\r\x00梦🙂",
    "   ",
    " " * 17,
    "the",
    "tion",
    "<s>",
    "<0x41>",
    "-" * 9,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@cache
def both(path):
    return PieceCodec(PieceModel.read(path)), SentencePieceProcessor(model_file=path)


@cache
def segmenter(path):
    return viterbi.Segmenter(PieceModel.read(path))


def encode_protobuf_message(*fields):
    """Encode a protobuf message whose fields are small integers, floats or short byte strings."""
    encoders = {
        int: lambda v: (0, bytes([v])),
        float: lambda v: (5, struct.pack("<f", v)),
    }
    encoded = b""
    for field_number, value in fields:
        wire_type, payload = (
            (2, bytes([len(value)]) + value)
            if isinstance(value, bytes)
            else encoders[type(value)](value)
        )
        tag = field_number << 3 | wire_type
        encoded += bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7]) + payload
    return encoded


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """Write a unigram model with synthetic pieces and random scores, and return its path."""
    rng = random.Random(0)
    vocabulary = {
        *"abc▁",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
            for _ in range(90)
        ),
    }
    pieces = [
        ("<unk>", 0.0, piece_model.UNKNOWN),
        *((f"<0x{byte:02X}>", 0.0, piece_model.BYTE) for byte in range(256)),
    ]
    pieces += [
        (text, -rng.uniform(1, 9), piece_model.NORMAL) for text in sorted(vocabulary)
    ]
    byte_fallback_field = 35
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(
        encode_protobuf_message(
            *(
                (
                    piece_model.PIECES,
                    encode_protobuf_message(
                        (1, text.encode()), (2, score), (3, piece_type)
                    ),
                )
                for text, score, piece_type in pieces
            ),
            (piece_model.TRAINER, encode_protobuf_message((byte_fallback_field, 1))),
            (
                piece_model.NORMALIZER,
                encode_protobuf_message((piece_model.SQUEEZE_SPACES, 0)),
            ),
        )
    )
    return str(path)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=6))
def test_text_encoding_matches_sentencepiece_and_reports_round_trip(texts):
    codec, reference = both(get_tokenizer_path(PIECE_MODEL))
    assert codec.encode_and_check(
        to_string_array(["sliced off", *texts])[1:]
    ).to_pylist() == [
        {
            "token_ids": reference.encode(text or ""),
            "round_trip": "▁" not in (text or ""),
        }
        for text in texts
    ]


@settings(deadline=None)
@given(st.text("abc é", max_size=60))
def test_unigram_segmentation_is_optimal(unigram_file, text):
    codec, reference = both(unigram_file)
    (ids,) = codec.encode(to_string_array([text])).to_pylist()
    assert reference.decode(ids) == text
    assert sum(map(reference.get_score, ids)) == pytest.approx(
        sum(map(reference.get_score, reference.encode(text)))
    )


@pytest.mark.parametrize("docs", ["sample_docs", "odd_docs"])
def test_document_encoding_matches_sentencepiece_and_round_trips(request, docs):
    docs = request.getfixturevalue(docs)
    path = get_tokenizer_path(PIECE_MODEL)
    input_rows = row_multiset(docs.selectExpr("doc_id", "coalesce(text, '')"))
    encoded_df = encode_pieces(docs, path)
    expected = [
        (doc_id, ids := both(path)[1].encode(text), len(ids), True)
        for doc_id, text in input_rows.elements()
    ]
    assert sorted(map(tuple, encoded_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert row_multiset(decode_pieces(encoded_df, path)) == input_rows


def test_long_text_without_spaces_matches_sentencepiece():
    codec, reference = both(get_tokenizer_path(PIECE_MODEL))
    text = base64.b64encode(random.Random(0).randbytes(750_000)).decode()
    assert codec.encode(to_string_array([text])).to_pylist() == [reference.encode(text)]


@pytest.mark.parametrize(
    "unit",
    ["a", " ", "-=", "haha.", "".join(random.Random(0).choices("acgt", k=10**6))],
    ids=len,
)
def test_long_unsplittable_text_is_processed_in_blocks(monkeypatch, unit):
    codec, reference = both(get_tokenizer_path(PIECE_MODEL))
    lattice_widths = []
    original_lattice = viterbi.Segmenter._lattice
    monkeypatch.setattr(
        viterbi.Segmenter,
        "_lattice",
        lambda *args: lattice_widths.append(args[1].shape[1])
        or original_lattice(*args),
    )
    text = unit * (10**6 // len(unit))
    assert codec.encode(to_string_array([text])).to_pylist() == [reference.encode(text)]
    assert sum(lattice_widths) < len(text) / 50


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=12), st.integers(1, 90)),
        min_size=1,
        max_size=4,
    )
)
def test_blockwise_segmentation_preserves_viterbi_path(unigram_file, repeats):
    text = "".join(unit * count for unit, count in repeats)
    words = to_string_array([text, " " + text[3:], "cab"])
    for segment in map(segmenter, (unigram_file, get_tokenizer_path(PIECE_MODEL))):
        with patch.object(viterbi, "LONG_WORD", len(text) + 1):
            expected = segment(words)
        with patch.multiple(viterbi, LONG_WORD=0, BLOCK_CHARACTERS=23):
            assert segment(words) == expected


def test_decode_handles_null_special_and_invalid_ids(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    word_id, lead_byte_id = map(both(path)[1].piece_to_id, ("▁the", "<0xC3>"))
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [lead_byte_id, word_id],
        [word_id, None, 10**12, -1],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(
            list(enumerate(id_lists)), "doc_id long, token_ids array<long>"
        ),
        path,
    )
    assert [row.text for row in sorted(decoded_df.collect())] == [
        "",
        "",
        "the the",
        "\ufffd the",
        "the" + " ⁇ " * 3,
    ]


def test_rejects_lossy_model(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        encode_protobuf_message(
            (piece_model.PIECES, encode_protobuf_message((1, b"a")))
        )
    )
    with pytest.raises(ValueError, match="normalizes text and has no byte fallback"):
        PieceModel.read(str(tmp_path / "lossy.model"))
