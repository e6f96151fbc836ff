"""Encode text to SentencePiece token ids and decode token ids back to text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    list_lengths,
)
from kerbside.llm.chunks import ChunkCache, split_chunks
from kerbside.llm.piece_model import NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from kerbside.llm.runtime import make_text_udf
from kerbside.llm.viterbi import Segmenter


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    Token ids match the ``sentencepiece`` library, without BOS and EOS. ``round_trip`` is true if decoding them
    reproduces the text. It is false only for texts containing the whitespace marker U+2581, which decodes to a space.
    The model file is read only on the driver.

    Null text is treated as empty and has no tokens. Invalid UTF-8 is encoded as replacement characters. Rows are
    encoded independently, including those with null or duplicate ids. Ties between unigram paths are broken in
    favor of the shorter last piece.
    """
    codec = PieceCodec(PieceModel.read(model_file))
    encode_udf = make_text_udf(
        docs.sparkSession,
        codec.encode_and_check,
        "token_ids array<int>, round_trip boolean",
    )
    encoded = docs.select(
        "doc_id",
        encode_udf(F.make_valid_utf8(F.col("text").cast("string"))).alias("encoded"),
    )
    n_tokens = F.size("encoded.token_ids").cast("long")
    return encoded.select(
        "doc_id", "encoded.token_ids", n_tokens.alias("n_tokens"), "encoded.round_trip"
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``token_ids`` of each row and return ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. BOS and EOS ids produce no output, null and out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes become replacement characters.
    """
    decode_udf = make_text_udf(
        encoded.sparkSession, PieceCodec(PieceModel.read(model_file)).decode, "string"
    )
    return encoded.select(
        "doc_id", decode_udf(F.col("token_ids").cast("array<long>")).alias("text")
    )


class PieceCodec:
    def __init__(self, model: PieceModel) -> None:
        self._prefix = " " * model.dummy_prefix
        self._unknown = model.ids_of(UNKNOWN)[0]
        self._is_normal = np.array(model.kinds) == NORMAL
        self._surfaces = pa.array(
            map(model.surface, range(len(model.texts))), pa.binary()
        )
        self._segment = ChunkCache(Segmenter(model), pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts word by word. A word includes its leading spaces, and pieces never cross word boundaries."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(self._prefix, texts, ""),
        )
        data, bounds = get_bytes_and_offsets(prefixed)
        is_space = data == ord(" ")
        words, bounds = split_chunks(data, bounds, ~is_space[:-1] & is_space[1:])
        ids = self._segment(words)
        return to_list_array(ids.flatten(), np.diff(ids.offsets.to_numpy()[bounds]))

    def decode(self, token_ids: pa.Array) -> pa.StringArray:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        bounds = offsets[lengths_to_offsets(list_lengths(token_ids))]
        texts = [
            text.tobytes().decode(errors="replace")
            for text in np.split(data, bounds[1:-1])
        ]
        # A leading space can only be the dummy prefix if it comes from a normal piece.
        first_token_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        return pa.array(
            [
                (
                    text.removeprefix(self._prefix)
                    if text and self._is_normal[ids[token_index]]
                    else text
                )
                for text, token_index in zip(texts, first_token_indices)
            ],
            pa.string(),
        )

    def encode_and_check(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return to_struct_array(
            token_ids=ids, round_trip=pc.equal(self.decode(ids), texts.fill_null(""))
        )
