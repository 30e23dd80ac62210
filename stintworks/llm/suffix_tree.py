"""Repeated-window detection within one subtree of a sparse, word-level suffix tree.

The subtree is stored as its sorted leaves plus the longest common prefix (LCP) length of each leaf with the previous
one, so an internal node is a contiguous range of leaves. Suffixes start only at anchors, so matches are extended to
the left using a second tree built on the reversed words before each anchor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


class WordTree:
    """A compressed trie over the rows of a word id matrix, where 0 marks the end of a row."""

    def __init__(self, rows: np.ndarray):
        self._leaves = np.argsort(
            np.ascontiguousarray(rows).view(f"V{rows.shape[1] * rows.itemsize}").ravel()
        )
        sorted_rows = rows[self._leaves]
        matches_previous = (sorted_rows[1:] == sorted_rows[:-1]) & (
            sorted_rows[1:] != 0
        )
        self._branch_depths = np.append(
            0, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the shallowest node at least ``depth`` deep on each row's path, which may be its leaf."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = np.cumsum(self._branch_depths < depth)
        return node_ids


def find_repeated_windows(
    contexts: pa.Array, anchor_offsets: np.ndarray, window: int
) -> np.ndarray:
    """Flag the windows of each context that also occur in another context with the anchor at the same offset.

    A context is a text in which every window contains the anchor; ``anchor_offsets`` gives the number of words before
    each anchor. Returns a boolean matrix with one row per context and one column per possible window start.
    """
    words = pc.ascii_split_whitespace(contexts)
    word_ids = words.values.dictionary_encode().indices.to_numpy() + 1
    offsets = words.offsets.to_numpy()
    anchors = (offsets[:-1] + anchor_offsets).astype(np.int32)
    steps = np.arange(window, dtype=np.int32)
    suffix_lengths = offsets[1:] - anchors
    forward_tree = WordTree(
        word_ids.take(anchors[:, None] + steps, mode="clip")
        * (steps < suffix_lengths[:, None])
    )
    backward_tree = WordTree(
        word_ids.take(anchors[:, None] - 1 - steps, mode="clip")
        * (steps < anchor_offsets[:, None])
    )

    is_repeated = np.zeros((len(contexts), window), bool)
    for n_before in range(anchor_offsets.max() + 1):
        candidates = np.flatnonzero(
            (anchor_offsets >= n_before) & (suffix_lengths >= window - n_before)
        )
        node_keys = (
            forward_tree.nodes_at(window - n_before)[candidates] << 32
            | backward_tree.nodes_at(n_before)[candidates]
        )
        matches = candidates[pd.Index(node_keys).duplicated(keep=False)]
        is_repeated[matches, anchor_offsets[matches] - n_before] = True
    return is_repeated
