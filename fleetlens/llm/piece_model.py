"""Read the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]]
    kind: int = UNIGRAM
    byte_fallback: bool = False
    char_map: bytes = b""
    dummy_prefix: bool = True
    remove_extra_spaces: bool = True

    @cached_property
    def ordinary(self) -> dict[str, float]:
        """Scores of the pieces that text can hold."""
        return {p: score for p, score, kind in self.pieces if kind in (NORMAL, USER_DEFINED, UNUSED)}

    @cached_property
    def words_stand_alone(self) -> bool:
        """Whether a text can be cut before each run of space marks, because no
        piece holds a mark after another character."""
        return not any(MARK in p.lstrip(MARK) for p in self.ordinary)


def _number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0
    while at < len(data):
        tag, at = _number(data, at)
        if tag & 7 == 0:
            value, at = _number(data, at)
        else:
            size, at = (8, at) if tag & 7 == 1 else (4, at) if tag & 7 == 5 else _number(data, at)
            value, at = data[at:at + size], at + size
        yield tag >> 3, value


def read_piece_model(path: str) -> PieceModel:
    """Parse a ``.model`` file.  Field numbers are those of the public format."""
    with open(path, "rb") as file:
        return parse_piece_model(file.read())


def parse_piece_model(data: bytes) -> PieceModel:
    model = PieceModel([])
    for field, value in _fields(data):
        if field == 1:
            piece = dict(_fields(value))
            model.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif field == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif field == 3:
            normalizer = dict(_fields(value))
            model.char_map = normalizer.get(2, b"")
            model.dummy_prefix, model.remove_extra_spaces = bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))
    return model
