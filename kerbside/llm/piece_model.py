"""Read the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """Text, score and type of each piece, indexed by id. Whitespace markers are stored as plain spaces."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    dummy_prefix: bool

    @classmethod
    def read(cls, model_file: str) -> "PieceModel":
        """Load a model. Only unigram and BPE models without normalization are supported, so text can round-trip."""
        fields = list(_parse_protobuf_fields(Path(model_file).read_bytes()))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        model = cls(
            texts=[
                piece[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
            ],
            scores=[
                struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ],
            kinds=[piece.get(PIECE_KIND, NORMAL) for piece in pieces],
            is_bpe=trainer.get(MODEL_TYPE) == BPE,
            dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
        )
        checks = {
            "is neither unigram nor BPE": trainer.get(MODEL_TYPE, UNIGRAM)
            not in (UNIGRAM, BPE),
            "normalizes text": normalizer.get(CHARACTER_MAP)
            or normalizer.get(SQUEEZE_SPACES, True),
            "has no byte fallback": model.kinds.count(BYTE) != 256,
            "has user-defined or unused pieces": set(model.kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "has pieces across words": trainer.get(SPACE_AS_SUFFIX)
            or any(" " in t.lstrip(" ") for t in model.texts),
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"{model_file} {' and '.join(errors)}")
        return model

    def ids_of(self, piece_type: int) -> list[int]:
        return [
            piece_id for piece_id, kind in enumerate(self.kinds) if kind == piece_type
        ]

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that the piece decodes to."""
        text = self.texts[piece_id]
        piece_type = self.kinds[piece_id]
        if piece_type == BYTE:
            return bytes([int(text.strip("<>"), 16)])
        return {NORMAL: text, UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}[
            piece_type
        ].encode()


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint():
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
