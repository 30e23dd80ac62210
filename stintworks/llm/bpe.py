"""Vectorised byte-pair encoding (BPE) and decoding for tokenizers that use an end-of-word suffix and drop whitespace.

The symbols of all distinct words in a slice of texts are stored in one flat array. Each round looks up the ranks of
adjacent pairs by binary search in the sorted pair keys, and merges the lowest-ranked pair of every word at once. Fully
merged words are removed from the array.

Token ids and decoded texts match those of the ``tokenizers`` library. Unicode versions differ outside the Latin range,
so such text is normalised and pre-tokenized by that library itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from stintworks.llm.arrays import to_list_array, find_sorted, run_start_mask
from stintworks.llm.frames import map_texts
from stintworks.llm.words import Words, text_bytes

# Large slices are more efficient, because each distinct word is encoded once per slice.
_MAX_SLICE_BYTES = 4 << 20
_DECODE_BATCH_SIZE = 1 << 20
_NO_MERGE_RANK = np.iinfo(np.int32).max

# The supported normalizer and pre-tokenizer steps; only the split pattern may vary between tokenizers.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_CONFIG = {"type": "Split", "behavior": "Removed", "invert": True}
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}

# For these characters, normalisation is equivalent to lower-casing in every Unicode version.
_PLAIN_LATIN = re.compile("[!-~¡-ɏ]*")


@dataclass(frozen=True)
class BpeModel:
    """A BPE vocabulary, its merges sorted by pair key, and its pre-tokenization rules."""

    tokens: tuple[str, ...]
    special_ids: dict[str, int]
    word_end: str
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    word_pattern: str

    @classmethod
    def from_file(cls, path: str) -> BpeModel:
        """Load a ``tokenizer.json``; raise ``ValueError`` if batched merging would not reproduce its output."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | special_ids).items()
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merge_triples = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        left_ids, right_ids, merged_ids = (
            np.array(merge_triples, np.int32).reshape(-1, 3).T
        )
        rank_by_id = np.full(max(id_to_token) + 1, -1)
        rank_by_id[merged_ids] = np.arange(len(merged_ids))
        if (
            np.maximum(rank_by_id[left_ids], rank_by_id[right_ids])
            >= np.arange(len(merged_ids))
        ).any():
            raise ValueError(
                "A merge comes before the merge that makes one of its parts"
            )
        keys = _pack_pair_keys(left_ids, right_ids)
        ranks = np.argsort(keys).astype(np.int32)
        return cls(
            tokens=tuple(
                id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
            ),
            special_ids=special_ids,
            word_end=spec["model"]["end_of_word_suffix"],
            pair_keys=keys[ranks],
            pair_ranks=np.append(ranks, np.int32(_NO_MERGE_RANK)),
            merged_ids=merged_ids.copy(),
            word_pattern=spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        )


def encode(
    docs: DataFrame,
    model: BpeModel,
    keep: Sequence[str] = ("doc_id",),
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each row's text and return the ``keep`` columns, the token ``ids`` and, optionally, the ``decoded`` text.

    Special tokens are not added, but any that appear literally in the text map to their ids. Null or blank texts yield
    no ids, and long texts are never truncated. Identical pairs merge left to right. Duplicate rows are preserved,
    ``keep`` columns may be null, a result column replaces a ``keep`` column of the same name, and empty input gives
    empty output.
    """

    def make_slice_encoder():
        encoder = _Encoder(model)
        token_table = _build_token_table(model.tokens)

        def encode_slice(texts: pa.Array):
            ids = encoder.encode(texts)
            return [ids, _join_tokens(ids, token_table)] if and_decode else [ids]

        return encode_slice

    result_ddl = "ids array<int>, decoded string" if and_decode else "ids array<int>"
    return map_texts(
        docs, make_slice_encoder, result_ddl, keep, slice_bytes=_MAX_SLICE_BYTES
    )


def decode(ids: Column | str, model: BpeModel) -> Column:
    """Decode an array of token ids into space-separated tokens, including special tokens.

    This matches a tokenizer that has no decoder. Null and unknown ids are skipped, and a null array is treated as empty.
    """
    token_list = model.tokens

    @F.arrow_udf("string")
    def join_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_table = _build_token_table(token_list)
        for id_lists in batches:
            end_offsets = np.cumsum(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), dtype=np.int64
            )
            slice_starts = np.flatnonzero(
                run_start_mask(end_offsets // _DECODE_BATCH_SIZE)
            )
            for start, size in zip(
                slice_starts, np.diff(slice_starts, append=len(id_lists))
            ):
                yield _join_tokens(id_lists.slice(start, size), token_table)

    return join_tokens(ids)


def _build_token_table(tokens: Sequence[str | None]) -> pa.Array:
    """Build an id-to-token lookup table with a trailing null entry for unknown ids."""
    return pa.array([*tokens, None], pa.string())


def _join_tokens(id_lists: pa.ListArray, token_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_table) - 1
    tokens = token_table.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    row_indices = pc.list_parent_indices(id_lists).filter(tokens.is_valid()).to_numpy()
    return pc.binary_join(
        to_list_array(tokens.drop_null(), row_indices, len(id_lists)), " "
    )


class _Encoder:
    """Encodes each distinct chunk (text delimited by ASCII whitespace) and each distinct word only once per slice."""

    def __init__(self, model: BpeModel):
        self._model = model
        self._find_words = regex.compile(model.word_pattern).findall
        self._split = _build_splitter(model.word_pattern).pre_tokenize_str
        self._normalize = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        longest_first = sorted(model.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        token_to_id = {token: token_id for token_id, token in enumerate(model.tokens)}
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    token_to_id.get(character + suffix, -1)
                    for character in _bytes_to_unicode()
                ],
                np.int32,
            )
            for suffix in ("", model.word_end)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = Words.between_spaces(texts)
        chunk_dict = chunks.strings().dictionary_encode()
        return _concat_lists(
            self._encode_chunks(chunk_dict.dictionary.to_pylist()).take(
                chunk_dict.indices
            ),
            chunks.offsets,
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        words, offsets, special_ids = [], [0], []
        for chunk in chunks:
            for i, part in enumerate(self._specials.split(chunk)):
                if i % 2:
                    words.append(None)
                    special_ids.append([self._model.special_ids[part]])
                elif _PLAIN_LATIN.fullmatch(part):
                    words += self._find_words(part.lower())
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            offsets.append(len(words))

        word_dict = pa.array(words, pa.string()).dictionary_encode()
        encoded = self._encode_words(word_dict.dictionary)
        indices = word_dict.indices.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(encoded) + np.arange(len(special_ids))
        return _concat_lists(
            pa.concat_arrays([encoded, pa.array(special_ids, encoded.type)]).take(
                indices
            ),
            offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words, terminator="")
        symbols = self._inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        return to_list_array(
            *_apply_merges(symbols[symbols >= 0], word_ids[symbols >= 0], self._model),
            len(words),
        )


def _concat_lists(lists: pa.ListArray, offsets: Sequence[int]) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to successive code points from U+0100."""
    substitutes = map(chr, count(0x100))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _apply_merges(
    symbols: np.ndarray, word_ids: np.ndarray, model: BpeModel
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges until no word has a mergeable pair. Return the remaining symbols and their word ids in input order."""
    finished = [(symbols[:0], word_ids[:0])]
    ranks = _lookup_merge_ranks(np.arange(len(symbols)), symbols, word_ids, model)
    while len(symbols):
        word_starts = np.flatnonzero(run_start_mask(word_ids))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_starts),
            np.diff(word_starts, append=len(word_ids)),
        )
        active = min_ranks != _NO_MERGE_RANK
        finished.append((symbols[~active], word_ids[~active]))

        pair_starts = _drop_overlapping_pairs(
            np.flatnonzero(active & (ranks == min_ranks))
        )
        symbols[pair_starts] = model.merged_ids[ranks[pair_starts]]
        active[pair_starts + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[pair_starts] = True
        symbols = symbols[active]
        word_ids = word_ids[active]
        ranks = ranks[active]
        changed = changed[active]
        stale = np.flatnonzero(changed | np.roll(changed, -1))
        ranks[stale] = _lookup_merge_ranks(stale, symbols, word_ids, model)

    symbols, word_ids = (np.concatenate(parts) for parts in zip(*finished))
    order = np.argsort(word_ids, kind="stable")
    return symbols[order], word_ids[order]


def _lookup_merge_ranks(
    positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray, model: BpeModel
) -> np.ndarray:
    """Return the merge rank of the pair starting at each position."""
    next_positions = np.minimum(positions + 1, len(symbols) - 1)
    key_indices = find_sorted(
        model.pair_keys, _pack_pair_keys(symbols[positions], symbols[next_positions])
    )
    return model.pair_ranks[
        np.where(
            (next_positions > positions)
            & (word_ids[next_positions] == word_ids[positions]),
            key_indices,
            -1,
        )
    ]


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, starting from the left."""
    indices = np.arange(len(pair_starts))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(pair_starts - indices), indices, 0)
    )
    return pair_starts[(indices - run_starts) % 2 == 0]


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _build_splitter(pattern: str) -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(pattern), "removed", invert=True)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec["decoder"]:
        raise ValueError(
            "Expected a BPE tokenizer with a word-end suffix and no decoder"
        )
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {name for name in model_options if model.get(name)}
    unsupported |= {
        name for name in token_options for token in spec["added_tokens"] if token[name]
    }
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer options: {', '.join(sorted(unsupported))}"
        )
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    is_byte_level_split = (
        len(steps) == 2
        and _SPLIT_CONFIG.items() <= steps[0].items()
        and _BYTE_LEVEL_CONFIG.items() <= steps[1].items()
    )
    if (spec["normalizer"] or {}).get(
        "normalizers"
    ) != _NORMALIZERS or not is_byte_level_split:
        raise ValueError(
            "Expected a tokenizer that composes, lower-cases, splits by a pattern and works on bytes"
        )
    words = [
        word
        for word, _ in _build_splitter(steps[0]["pattern"]["Regex"]).pre_tokenize_str(
            "a b\n! 1"
        )
    ]
    if words != ["a", "b", "!", "1"] or any(
        re.search(r"\s", token["content"]) for token in spec["added_tokens"]
    ):
        raise ValueError("Expected a tokenizer that splits at white space and drops it")
