"""Vectorised SentencePiece BPE encoding and decoding.

The characters of all distinct words in a slice of texts are stored in one flat symbol array. In each merge round, a
segmented minimum finds the best-ranked pair in every word, breaking ties by leftmost position. These pairs are merged
simultaneously and the array is compacted. Words with no mergeable pair are removed from the array.

A merge can create a pair that outranks all others in its word, so a word needs one round per merge. Very long words
are therefore split into windows that are merged in parallel, then re-encoded at the window boundaries. The result is
exact: a piece sequence is the encoding of its text if and only if each adjacent pair is the encoding of its own text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.llm.arrays import to_list_array, counts_to_offsets, run_start_mask
from stintworks.llm.frames import map_texts
from stintworks.llm.piece_model import (
    BYTE,
    CONTROL,
    NO_MERGE_RANK,
    NORMAL,
    UNKNOWN,
    WORD_START_MARKER,
    PieceModel,
)
from stintworks.llm.words import text_bytes

# Window size in characters. Longer words are split into windows before merging.
WINDOW = 128

# Large slices are more efficient because each distinct word is encoded once per slice.
_MAX_SLICE_BYTES = 2 << 20
_DECODE_BATCH_SIZE = 1 << 20
_BOUNDARY_CACHE_SIZE = 1024


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    and_decode: bool = False,
) -> DataFrame:
    """Tokenise each row's text and return the ``keep`` columns, the piece ``ids`` and optionally the ``decoded`` text.

    The ids match the ``sentencepiece`` library, without BOS or EOS ids. Null or empty text produces no ids, long text
    is never truncated, and out-of-vocabulary characters use byte fallback. Duplicate rows are preserved. The ``keep``
    columns may contain nulls and are overwritten if named like an output column. Empty input produces an empty result.
    """

    def init_task():
        encoder = _Encoder(model)
        decoder = _Decoder(model)

        def encode_slice(texts: pa.Array):
            ids = encoder.encode(texts)
            return [ids, decoder.decode(ids)] if and_decode else [ids]

        return encode_slice

    output_schema = "ids array<int>, decoded string" if and_decode else "ids array<int>"
    return map_texts(docs, init_task, output_schema, keep, slice_bytes=_MAX_SLICE_BYTES)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array column of piece ids to text, matching the ``sentencepiece`` library.

    Control pieces are skipped, and each invalid UTF-8 byte is replaced with U+FFFD. A null array is treated as empty.
    Null or out-of-vocabulary ids are treated as the unknown piece.
    """

    @F.arrow_udf("string")
    def join_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for id_lists in batches:
            starts = np.flatnonzero(
                run_start_mask(
                    counts_to_offsets(_list_lengths(id_lists))[1:] // _DECODE_BATCH_SIZE
                )
            )
            for start, size in zip(starts, np.diff(starts, append=len(id_lists))):
                yield decoder.decode(id_lists.slice(start, size))

    return join_pieces(ids)


class _Encoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._symbol_of = model.symbol_table()
        self._merged_seam = lru_cache(_BOUNDARY_CACHE_SIZE)(
            lambda text: self._merge(pa.array([text]))[0].as_py()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = _split_marked_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._with_byte_fallback(
            self._merge_any(dict_encoded.dictionary)
        ).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )

    def _merge_any(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.utf8_length(words).to_numpy() > WINDOW
        merged_short = self._merge(words.filter(~is_long))
        merged_long = pa.array(
            map(self._merge_long, words.filter(is_long).to_pylist()), merged_short.type
        )
        return pa.concat_arrays([merged_short, merged_long]).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, _ = text_bytes(words, terminator="")
        symbols = self._symbol_of[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        word_ids = np.repeat(
            np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy()
        )
        return to_list_array(*apply_merges(symbols, word_ids, self._model), len(words))

    def _merge_long(self, word: str) -> list[int]:
        windows = pa.array(
            [word[start : start + WINDOW] for start in range(0, len(word), WINDOW)]
        )
        symbols, *remaining_windows = self._merge(windows).to_pylist()
        for next_symbols in remaining_windows:
            self._extend(symbols, next_symbols)
        return symbols

    def _extend(self, symbols: list[int], next_symbols: list[int]) -> None:
        """Append a window and re-encode the boundary, widening the context until its outermost pieces are unchanged."""
        lookbehind = lookahead = 2
        while True:
            context = symbols[-lookbehind:] + next_symbols[:lookahead]
            reencoded = self._merged_seam("".join(map(self._model.spelling, context)))
            if reencoded[0] != context[0] and lookbehind < len(symbols):
                lookbehind *= 2
            elif reencoded[-1] != context[-1] and lookahead < len(next_symbols):
                lookahead *= 2
            else:
                symbols[-lookbehind:] = reencoded + next_symbols[lookahead:]
                return

    def _with_byte_fallback(self, merged: pa.ListArray) -> pa.ListArray:
        symbols = merged.flatten().to_numpy()
        vocab_size = len(self._model.surfaces)
        is_unknown = symbols >= vocab_size
        code_points = (symbols[is_unknown] - vocab_size).astype("<u4")
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, id_counts)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= vocab_size] = self._model.byte_ids[utf8_bytes]
        return pa.ListArray.from_arrays(
            counts_to_offsets(id_counts)[
                counts_to_offsets(_list_lengths(merged))
            ].astype(np.int32),
            ids,
        )


def _split_marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and the offset of each text's first word."""
    prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
    prefixed_texts = pc.binary_join_element_wise(
        prefixes, pc.replace_substring(texts, WORD_START_MARKER, " "), ""
    )
    data, text_offsets = text_bytes(prefixed_texts, terminator="")
    is_space = np.append(data == ord(" "), False)
    is_word_start = is_space & ~np.roll(is_space, 1)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def apply_merges(
    symbols: np.ndarray, word_ids: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges until no mergeable pair remains. Return the symbols and their word ids in input order."""

    def lookup_pairs(positions: np.ndarray) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        is_same_word = (next_positions > positions) & (
            word_ids[next_positions] == word_ids[positions]
        )
        return np.where(
            is_same_word,
            model.pairs(symbols[positions], symbols[next_positions]),
            np.int32(-1),
        )

    finished = [(symbols[:0], word_ids[:0])]
    pair_indices = lookup_pairs(np.arange(len(symbols)))
    while len(symbols):
        word_starts = np.flatnonzero(run_start_mask(word_ids))
        best_pairs = np.minimum.reduceat(
            model.pair_ranks[pair_indices] << 32 | np.arange(len(symbols)), word_starts
        )
        has_merge = best_pairs >> 32 != NO_MERGE_RANK
        keep_mask = np.repeat(has_merge, np.diff(word_starts, append=len(symbols)))
        finished.append((symbols[~keep_mask], word_ids[~keep_mask]))

        merge_positions = best_pairs[has_merge] & 0xFFFFFFFF
        symbols[merge_positions] = model.merged_ids[pair_indices[merge_positions]]
        keep_mask[merge_positions + 1] = False
        is_stale = np.zeros(len(symbols), bool)
        is_stale[merge_positions] = is_stale[
            np.maximum(merge_positions - 1, word_starts[has_merge])
        ] = True
        symbols, word_ids, pair_indices = (
            symbols[keep_mask],
            word_ids[keep_mask],
            pair_indices[keep_mask],
        )
        stale_positions = np.flatnonzero(is_stale[keep_mask])
        pair_indices[stale_positions] = lookup_pairs(stale_positions)

    symbols, word_ids = (np.concatenate(chunks) for chunks in zip(*finished))
    order = np.argsort(word_ids, kind="stable")
    return symbols[order], word_ids[order]


class _Decoder:
    """Decode ids using a lookup table of all piece surfaces, followed by their start-of-text variants and U+FFFD."""

    def __init__(self, model: PieceModel):
        pieces = list(zip(model.surfaces, model.kinds.tolist()))
        start_surfaces = [
            text.removeprefix(b" ") if kind == NORMAL else text for text, kind in pieces
        ]
        self._table = pa.array(
            [*model.surfaces, *start_surfaces, "�".encode()], pa.binary()
        )
        self._kinds = model.kinds
        self._unknown_id = int(np.argmax(model.kinds == UNKNOWN))
        self._bytes = np.array(
            [text[0] if kind == BYTE else 0 for text, kind in pieces], np.uint8
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = counts_to_offsets(_list_lengths(id_lists))
        vocab_size = len(self._kinds)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        table_indices = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._unknown_id
        ).astype(np.int32)
        invalid_positions = _find_invalid_utf8_bytes(
            self._bytes[table_indices], offsets
        )
        non_control_positions = np.append(
            np.flatnonzero(self._kinds[table_indices] != CONTROL), len(table_indices)
        )
        text_starts = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        table_indices[text_starts[text_starts < offsets[1:]]] += vocab_size
        table_indices[invalid_positions] = 2 * vocab_size
        surfaces = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._table.take(table_indices)
        )
        return pc.binary_join(surfaces, b"").cast(pa.string())


def _find_invalid_utf8_bytes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of bytes that are not part of a valid UTF-8 sequence within their list."""
    positions = np.flatnonzero(values >= 0x80)
    # A gap or list boundary terminates a sequence, so separate the runs with an ASCII (NUL) byte.
    is_run_start = run_start_mask(
        positions - np.arange(len(positions)),
        np.searchsorted(offsets, positions, "right"),
    )
    padded_positions = np.arange(len(positions)) + np.cumsum(is_run_start)
    padded = np.zeros(len(positions) + is_run_start.sum(), np.uint8)
    padded[padded_positions] = values[positions]
    sanitised = (
        padded.tobytes().decode(errors="surrogateescape").encode(errors="replace")
    )
    return positions[np.frombuffer(sanitised, np.uint8)[padded_positions] == ord("?")]


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
