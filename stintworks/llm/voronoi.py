"""Set similarity joins within a single task, using Voronoi partitioning under the Jaccard distance.

Two sets are similar if their distance is at most ``r = 1 - threshold``. A set within ``r`` of any pivot is assigned to
the cell of its nearest pivot, its home cell. The remaining sets form the outer region, which is repartitioned with new
pivots. If ``x`` is similar to a set ``y`` assigned to pivot ``p``, the triangle inequality gives

    d(x, p) <= d(x, y) + d(y, p) <= 2r

so ``x`` lies in the window of ``p``, the ball of radius ``2r``. For a pair that spans cells, only the set in the
higher-indexed cell, or in the outer region, needs to be replicated to the other's cell.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from stintworks.llm.arrays import run_start_mask

_SHINGLES_PER_PRODUCT = 2048


class Voronoi:
    """The assignment of sets to Voronoi cells.

    ``linked`` (similar to the pivot) and ``visits`` (replicated to the pivot's cell) are boolean matrices with one row
    per set and one column per pivot. ``home`` is each set's assigned pivot index, or -1 for the outer region.
    """

    def __init__(self, sets: pa.ListArray, pivots: pa.ListArray, threshold: Fraction):
        intersection, union = _intersection_and_union_sizes(sets, pivots)
        self.linked = _meets_similarity_threshold(intersection, union, threshold)
        self.home = np.where(
            self.linked.any(axis=1), (intersection / union).argmax(axis=1), -1
        )
        is_earlier_cell = (np.arange(len(pivots)) < self.home[:, None]) | (
            self.home[:, None] < 0
        )
        self.visits = is_earlier_cell & _meets_similarity_threshold(
            intersection, union, 2 * threshold - 1
        )


def find_similar_pairs_within(sets: pa.ListArray, threshold: Fraction) -> np.ndarray:
    """Return each similar pair of sets exactly once, as rows of two indices. All sets must be non-empty."""
    pairs = [np.empty((0, 2), np.int64)]
    unassigned = np.arange(len(sets))
    while len(unassigned) > 1:
        cells = Voronoi(
            sets.take(unassigned),
            sets.take(unassigned[: math.isqrt(len(unassigned))]),
            threshold,
        )
        for cell in np.unique(cells.home[cells.home >= 0]):
            members = unassigned[cells.home == cell]
            candidates = np.concatenate([members, unassigned[cells.visits[:, cell]]])
            if len(candidates) > 1:
                matches = find_similar_pairs_between(
                    sets.take(members), sets.take(candidates), threshold
                )
                pairs.append(candidates[matches[matches[:, 0] < matches[:, 1]]])
        unassigned = unassigned[cells.home < 0]
    return np.concatenate(pairs)


def find_similar_pairs_between(
    left: pa.ListArray, right: pa.ListArray, threshold: Fraction
) -> np.ndarray:
    """Return every similar pair of a left and a right set, as rows of (left index, right index)."""
    return np.argwhere(
        _meets_similarity_threshold(
            *_intersection_and_union_sizes(left, right), threshold
        )
    )


def _meets_similarity_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return intersection * threshold.denominator >= union * threshold.numerator


def _intersection_and_union_sizes(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise intersection and union sizes by multiplying indicator matrices."""
    indexes = [_InvertedIndex(sets) for sets in (left, right)]
    shared_shingles = np.intersect1d(
        *(index.distinct for index in indexes), assume_unique=True
    )
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _SHINGLES_PER_PRODUCT):
        left_matrix, right_matrix = (
            index.indicators(shared_shingles[start : start + _SHINGLES_PER_PRODUCT])
            for index in indexes
        )
        intersection += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersection, indexes[0].sizes[:, None] + indexes[1].sizes - intersection


class _InvertedIndex:
    """The sorted shingles of a collection of sets, each paired with the index of the set that contains it."""

    def __init__(self, sets: pa.ListArray):
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        shingles = sets.flatten().to_numpy()
        order = np.argsort(shingles)
        self._shingles, self._holders = (
            shingles[order],
            np.repeat(np.arange(len(sets)), self.sizes)[order],
        )
        self.distinct = self._shingles[run_start_mask(self._shingles)]

    def indicators(self, shingles: np.ndarray) -> np.ndarray:
        """Return an indicator matrix with one row per set and one column per shingle. ``shingles`` must be sorted."""
        span = slice(
            np.searchsorted(self._shingles, shingles[0]),
            np.searchsorted(self._shingles, shingles[-1], "right"),
        )
        column_indices = np.searchsorted(shingles, self._shingles[span])
        is_match = shingles[column_indices] == self._shingles[span]
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        matrix[self._holders[span][is_match], column_indices[is_match]] = 1
        return matrix
