"""Load a SentencePiece BPE model into flat lookup tables for vectorised merging and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from stintworks.llm.arrays import find_sorted

WORD_START_MARKER = "▁"

# Sentinel rank for pairs that do not merge into a vocabulary piece.
NO_MERGE_RANK = np.iinfo(np.int32).max

# Constants from SentencePiece's protobuf schema: piece types, and field numbers of the model and its specs.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_UNKNOWN_SURFACE_FIELD = 44

# Maps each model requirement to (spec, field number, default value, supported value).
_REQUIRED_SETTINGS = {
    "be of the type BPE": (_TRAINER, 3, 1, 2),
    "mark the starts of words, not their ends": (_TRAINER, 24, 0, 0),
    "fall back to bytes": (_TRAINER, 35, 0, 1),
    "leave characters as they are": (_NORMALIZER, 2, b"", b""),
    "put a space before the text": (_NORMALIZER, 3, 1, 1),
    "keep repeated spaces": (_NORMALIZER, 4, 1, 0),
    "write spaces as word marks": (_NORMALIZER, 5, 1, 1),
    "leave decoded text as it is": (_DENORMALIZER, 2, b"", b""),
}


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary, indexed by piece id, and a merge table of all symbol pairs that form a piece.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the vocabulary size. Pairs are
    ranked by the score of the merged piece in descending order, and ties share a rank.
    """

    surfaces: tuple[bytes, ...]
    kinds: np.ndarray
    byte_ids: np.ndarray
    characters: np.ndarray
    character_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. Raise ``ValueError`` if the vectorised encoder cannot reproduce its output."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        specs = {
            number: dict(_iter_protobuf_fields(payload))
            for number, payload in fields
            if number != _PIECE
        }
        for requirement, (
            spec,
            field,
            default,
            supported,
        ) in _REQUIRED_SETTINGS.items():
            if specs.get(spec, {}).get(field, default) != supported:
                raise ValueError(f"The model must {requirement}")
        pieces = [
            dict(_iter_protobuf_fields(payload))
            for number, payload in fields
            if number == _PIECE
        ]
        return cls.from_pieces(
            [piece[_TEXT].decode() for piece in pieces],
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
            [piece.get(_KIND, NORMAL) for piece in pieces],
            specs[_TRAINER].get(_UNKNOWN_SURFACE_FIELD, " ⁇ ".encode()),
        )

    @classmethod
    def from_pieces(
        cls, texts: list[str], scores: list[float], kinds: list[int], unk_surface: bytes
    ) -> PieceModel:
        """Build the lookup tables from pieces ordered by id. The unknown piece decodes to ``unk_surface``."""
        if not {NORMAL, UNKNOWN, CONTROL, BYTE}.issuperset(kinds):
            raise ValueError("The model must have no user-defined or unused pieces")
        vocab = {
            text.replace(WORD_START_MARKER, " "): idx
            for idx, text in enumerate(texts)
            if kinds[idx] == NORMAL
        }
        if any(" " in text.lstrip(" ") for text in vocab):
            raise ValueError("The model must have no piece that spans two words")

        def to_symbol(text: str) -> int | None:
            return vocab.get(text, len(texts) + ord(text) if len(text) == 1 else None)

        def to_surface(text: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(text[1:-1], 16)])
            return {
                NORMAL: text.replace(WORD_START_MARKER, " ").encode(),
                UNKNOWN: unk_surface,
                CONTROL: b"",
            }[kind]

        splits = (
            (to_symbol(text[:pos]), to_symbol(text[pos:]), idx)
            for text, idx in vocab.items()
            for pos in range(1, len(text))
        )
        left_symbols, right_symbols, merged_ids = (
            np.array([split for split in splits if None not in split], np.int32)
            .reshape(-1, 3)
            .T
        )
        keys = _pack_pair_keys(left_symbols, right_symbols)
        merged_ids = merged_ids[np.argsort(keys)]
        ranks = np.unique(-np.array(scores), return_inverse=True)[1]
        char_pieces = sorted(
            (ord(text), idx) for text, idx in vocab.items() if len(text) == 1
        )
        surfaces = tuple(map(to_surface, texts, kinds))
        return cls(
            surfaces=surfaces,
            kinds=np.array(kinds, np.int8),
            byte_ids=np.array(
                sorted(
                    (idx for idx, kind in enumerate(kinds) if kind == BYTE),
                    key=surfaces.__getitem__,
                )
            ),
            characters=np.array(
                [code_point for code_point, _ in char_pieces], np.int32
            ),
            character_ids=np.array([idx for _, idx in char_pieces], np.int32),
            pair_keys=np.sort(keys),
            pair_ranks=np.append(ranks[merged_ids], NO_MERGE_RANK).astype(np.int64),
            merged_ids=merged_ids,
        )

    def symbol_table(self) -> np.ndarray:
        """Build a lookup table from Unicode code point to symbol."""
        table = np.arange(0x110000, dtype=np.int32) + len(self.surfaces)
        table[self.characters] = self.character_ids
        return table

    def pairs(self, left_symbols: np.ndarray, right_symbols: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in the merge table, or -1 (ranked ``NO_MERGE_RANK``) if it forms no piece."""
        return find_sorted(
            self.pair_keys, _pack_pair_keys(left_symbols, right_symbols)
        ).astype(np.int32)

    def spelling(self, symbol: int) -> str:
        return (
            self.surfaces[symbol].decode()
            if symbol < len(self.surfaces)
            else chr(symbol - len(self.surfaces))
        )


def _pack_pair_keys(left_symbols: np.ndarray, right_symbols: np.ndarray) -> np.ndarray:
    return left_symbols.astype(np.int64) << 32 | right_symbols


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message: ints for varints, raw bytes otherwise."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (1, 2, 5):
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += length
            yield field_number, message[pos - length : pos]
        else:
            raise ValueError("This is no SentencePiece model")
