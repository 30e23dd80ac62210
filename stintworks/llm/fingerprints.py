"""Fuzzy text fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last seven bytes splits a text into chunks, and each chunk contributes one signature character.
An edit changes only the chunks it touches, so similar texts have signatures with a small edit distance.

The fingerprint format is ``block size:signature:signature at twice the block size:digest of the text``. The block size
is the mean chunk length and doubles with the text length, so texts whose lengths differ by up to a factor of two always
share a block size.

A repetitive text has few distinct contexts and may trigger no chunk boundary. While its last signature is too short to
be informative, another at half the block size is inserted before the digest, down to a block size of one byte.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.llm.arrays import splitmix64, counts_to_offsets, run_start_mask
from stintworks.llm.frames import map_texts
from stintworks.llm.words import hash_spans, text_bytes

ROLLING_WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3

# The block size targets at most this many chunks. A text with more chunks gets a longer signature.
TARGET_CHUNKS = 64
MIN_CHUNKS = 8

# Similarity cap for non-identical texts, even if their signatures match.
MAX_INEXACT_SIMILARITY = 0.999

# Signatures without a common substring of this length are similar only by chance. For very short signatures,
# such as those of repetitive texts, the minimum is a third of the signature length, but at least two.
MIN_COMMON_SUBSTRING_LENGTH = 4

_BASE64_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8
)
_ROLLING_HASH_BASE = np.uint32(0x9E3779B1)
_FINGERPRINT_PATTERN = re.compile(
    r"[1-9][0-9]{0,17}(?::[A-Za-z0-9+/]*){2,}:[0-9a-f]{16}"
)


def fingerprint(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), against: str | None = None
) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of each row's full text.

    If ``against`` names a fingerprint column, e.g. from earlier versions, add the similarity to it as ``likeness``.

    Only identical texts have equal fingerprints. Most are up to about 120 characters long, but they grow when a frequent
    word triggers a chunk boundary. A null text is treated as empty and has empty signatures. ``keep`` columns may be
    null, a result column replaces a ``keep`` column of the same name, and empty input gives empty output.
    """

    def fingerprint_slice(texts: pa.Array, *references: pa.Array):
        fingerprints = _compute_fingerprints(texts)
        return fingerprints, *(
            _batch_similarity(fingerprints, reference) for reference in references
        )

    result_ddl = (
        "fingerprint string, likeness double" if against else "fingerprint string"
    )
    return map_texts(
        docs,
        lambda: fingerprint_slice,
        result_ddl,
        keep,
        arguments=[against] if against else [],
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null or malformed.

    The score is one minus the normalised indel distance between the signatures, maximised over the two smallest common
    block sizes. Only identical texts score 1, and fingerprints with no common block size score 0.
    """
    return F.arrow_udf(_batch_similarity, "double")(left, right)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    scale_factors = np.maximum(
        pc.utf8_length(texts).to_numpy() / (MIN_BLOCK_SIZE * TARGET_CHUNKS), 1
    )
    block_sizes = MIN_BLOCK_SIZE << np.ceil(np.log2(scale_factors)).astype(np.int64)
    chunker = _ContentDefinedChunker(texts)
    finest_signatures = chunker.signatures(block_sizes)
    fields = [
        [str(size), *signatures]
        for size, *signatures in zip(
            block_sizes, finest_signatures, chunker.signatures(2 * block_sizes)
        )
    ]

    pending_indices = np.arange(len(texts))
    while (
        needs_refinement := np.array(
            [0 < len(signature) < MIN_CHUNKS for signature in finest_signatures]
        )
        & (block_sizes > 1)
    ).any():
        pending_indices, block_sizes = (
            pending_indices[needs_refinement],
            block_sizes[needs_refinement] // 2,
        )
        finest_signatures = _ContentDefinedChunker(
            texts.take(pending_indices)
        ).signatures(block_sizes)
        for text_index, signature in zip(pending_indices, finest_signatures):
            fields[text_index].append(signature)
    digests = (
        hashlib.blake2b(text.as_buffer(), digest_size=8).hexdigest() for text in texts
    )
    return pa.array(
        [
            ":".join([*text_fields, digest])
            for text_fields, digest in zip(fields, digests)
        ],
        pa.string(),
    )


class _ContentDefinedChunker:
    """Splits a slice of texts into chunks using the rolling hash at each byte."""

    def __init__(self, texts: pa.Array):
        # Pad each text so that the rolling hash window never overlaps the previous text.
        self._data, self._offsets = text_bytes(texts, "\0" * ROLLING_WINDOW_BYTES)
        self._rolling = _rolling_hashes(self._data)

    def signatures(self, block_sizes: np.ndarray) -> list[str]:
        """Return each text's signature, with one character per chunk. Repeated chunk sequences are deduplicated.

        Consecutive identical characters are also collapsed, unless the block size is one byte.
        """
        starts = self._offsets[:-1]
        ends = self._offsets[1:] - ROLLING_WINDOW_BYTES
        thresholds = np.repeat(
            (2**32 // block_sizes - 1).astype(np.uint32), np.diff(self._offsets)
        )
        cut_points = np.flatnonzero(self._rolling <= thresholds) + 1
        text_indices = np.searchsorted(starts, cut_points, "right") - 1
        cut_points, non_empty = (
            cut_points[
                (cut_points > starts[text_indices]) & (cut_points < ends[text_indices])
            ],
            ends > starts,
        )
        chunk_starts, chunk_ends = (
            np.sort(np.concatenate([cut_points, bounds[non_empty]]))
            for bounds in (starts, ends)
        )

        hashes = hash_spans(self._data, chunk_starts, chunk_ends)
        text_indices = np.searchsorted(starts, chunk_starts, "right") - 1
        unique_indices = _deduplicate_chunks(text_indices, hashes)
        text_indices = text_indices[unique_indices]
        characters = _BASE64_ALPHABET[hashes[unique_indices] >> np.uint64(58)]
        output_mask = run_start_mask(text_indices, characters) | (
            block_sizes[text_indices] == 1
        )
        offsets = counts_to_offsets(
            np.bincount(text_indices[output_mask], minlength=len(starts))
        ).tolist()
        joined = characters[output_mask].tobytes().decode()
        return [joined[start:end] for start, end in pairwise(offsets)]


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of the window ending at each byte."""
    padded = np.concatenate([np.zeros(ROLLING_WINDOW_BYTES - 1, np.uint8), data])
    hashes = np.ones(len(data), np.uint32)
    for offset in range(ROLLING_WINDOW_BYTES):
        hashes += padded[offset : offset + len(data)]
        hashes *= _ROLLING_HASH_BASE
    return hashes


def _deduplicate_chunks(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each (previous chunk, chunk) pair within each text.

    A repeated line with several chunk boundaries would otherwise dominate the signature.
    """
    bigram_hashes = hashes + np.where(
        run_start_mask(text_indices), np.uint64(0), splitmix64(np.roll(hashes, 1))
    )
    order = np.argsort(bigram_hashes, kind="stable")
    return np.sort(order[run_start_mask(bigram_hashes[order], text_indices[order])])


def _batch_similarity(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    return pa.array(
        map(_fingerprint_similarity, lefts.to_pylist(), rights.to_pylist()),
        pa.float64(),
    )


def _fingerprint_similarity(left: str | None, right: str | None) -> float | None:
    if not (
        _FINGERPRINT_PATTERN.fullmatch(left or "")
        and _FINGERPRINT_PATTERN.fullmatch(right or "")
    ):
        return None
    if left == right:
        return 1.0
    left_signatures = _parse_signatures(left)
    right_signatures = _parse_signatures(right)
    pairs = [
        (left_signatures[size], right_signatures[size])
        for size in sorted(left_signatures.keys() & right_signatures.keys())[:2]
    ]
    scores = (
        1 - edit_distance(a, b) / (len(a) + len(b))
        for a, b in pairs
        if _has_common_substring(a, b)
    )
    return min(max(scores, default=0.0), MAX_INEXACT_SIMILARITY)


def _parse_signatures(value: str) -> dict[int, str]:
    block_size, fine, coarse, *finer, _ = value.split(":")
    return {
        2 * int(block_size) >> level: signature
        for level, signature in enumerate([coarse, fine, *finer])
    }


def _has_common_substring(left: str, right: str) -> bool:
    min_length = max(
        2, min(MIN_COMMON_SUBSTRING_LENGTH, len(left) // 3, len(right) // 3)
    )
    return any(
        left[start : start + min_length] in right
        for start in range(len(left) - min_length + 1)
    )


def edit_distance(left: str, right: str) -> int:
    """Return the indel distance (insertions and deletions only), using bit-parallel LCS with one DP row per step."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()
