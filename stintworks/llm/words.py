"""Vectorized word splitting and word and n-gram hashing, using offsets into one byte array per batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stintworks.llm.arrays import expand_counts, splitmix64, counts_to_offsets

# Average size of a word of prose, including its trailing space. Used only to size tasks.
BYTES_PER_WORD = 6

# Base of the polynomial phrase hash. Any odd number works; this is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def text_bytes(
    texts: pa.Array, terminator: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, each followed by ``terminator``, and their offsets."""
    terminated = pc.binary_join_element_wise(texts, "", terminator)
    _, offset_buffer, data_buffer = terminated.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(terminated) + 1).astype(
        np.int64
    )
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    block_counts = (ends - starts + 7) >> 3
    span_indices, block_indices = expand_counts(block_counts)
    offsets = starts[span_indices] + 8 * block_indices
    excess_bits = 8 * np.maximum(offsets + 8 - ends[span_indices], 0)
    block_hashes = splitmix64(
        (blocks[offsets] << excess_bits.astype(np.uint64))
        + (block_indices + 1).astype(np.uint64) * np.uint64(_HASH_BASE)
    )
    return splitmix64(
        np.diff(_prefix_sums(block_hashes)[counts_to_offsets(block_counts)])
        + (ends - starts).astype(np.uint64)
    )


class Words:
    """The maximal runs of word bytes in the output of :func:`text_bytes`, indexed across the whole batch."""

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_byte: np.ndarray
    ):
        self.data = data
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        return cls(data, offsets, ~is_space(data))

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        edges = np.append(self._edges, len(self.data)).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(self._edges), pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))


class PhraseHasher:
    """Hashes any word n-gram in constant time, using a polynomial rolling hash over the word hashes."""

    def __init__(self, words: Words):
        powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(words), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = _prefix_sums(words.hashes() * powers)

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums
