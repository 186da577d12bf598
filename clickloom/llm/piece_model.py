"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

from clickloom.errors import SettingsError

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Protobuf enum values for piece types and model types.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BYTE_PAIR = 1, 2

_UNKNOWN_TEXT = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``spellings`` and ``scores`` are indexed by piece id. ``spellings`` holds each piece's UTF-8
    bytes, with plain spaces in place of ``SPACE_MARK``.
    """

    spellings: list[bytes]
    scores: list[float]
    normal_ids: list[int]
    byte_ids: list[int]
    unknown_id: int
    merges_pairs: bool
    adds_space: bool

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Read a lossless unigram or BPE model from a local file.

        Lossless models use byte fallback and do not normalize the text. Other models are rejected,
        as are those with user-defined pieces or pieces that cross word boundaries.
        """
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        piece_types = [entry.get(3, _NORMAL) for entry in entries]
        piece_bytes = [
            _piece_to_bytes(entry[1].decode(), entry.get(3, _NORMAL))
            for entry in entries
        ]
        ids_by_type = {
            piece_type: [i for i, t in enumerate(piece_types) if t == piece_type]
            for piece_type in set(piece_types)
        }
        normal_pieces = {
            piece_bytes[piece_id].decode() for piece_id in ids_by_type.get(_NORMAL, [])
        }
        model_type = trainer.get(3, _UNIGRAM)
        checks = {
            "is neither unigram nor byte-pair": model_type
            not in (_UNIGRAM, _BYTE_PAIR),
            "does not fall back to bytes": len(ids_by_type.get(_BYTE, [])) != 256,
            "rewrites the text": normalizer.get(2)
            or normalizer.get(4, True)
            or trainer.get(24),
            "has user-defined or unused pieces": ids_by_type.keys()
            - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "has pieces that span words": any(
                " " in piece.lstrip(" ") for piece in normal_pieces
            ),
            "lacks pieces for its own characters": set(" ".join([*normal_pieces, ""]))
            - normal_pieces,
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise SettingsError(f"the model in {path} {' and '.join(errors)}")
        return cls(
            piece_bytes,
            scores=[entry.get(2, 0.0) for entry in entries],
            normal_ids=ids_by_type[_NORMAL],
            byte_ids=sorted(ids_by_type[_BYTE], key=piece_bytes.__getitem__),
            unknown_id=ids_by_type[_UNKNOWN][0],
            merges_pairs=model_type == _BYTE_PAIR,
            adds_space=bool(normalizer.get(3, True)),
        )


def _piece_to_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return (
        {_UNKNOWN: _UNKNOWN_TEXT, _CONTROL: ""}
        .get(piece_type, piece.replace(SPACE_MARK, " "))
        .encode()
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) for a protobuf's varint, float and length-delimited fields."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        elif wire_type == 2:
            yield field_number, stream.read(_read_varint(stream))
        elif wire_type == 5:
            yield field_number, struct.unpack("<f", stream.read(4))[0]
        else:
            raise SettingsError("this is no SentencePiece model")


def _read_varint(stream: BytesIO) -> int:
    byte = int.from_bytes(stream.read(1))
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
