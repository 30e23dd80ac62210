"""Sort keys for vectors, from randomly shifted Hilbert curves over low-dimensional projections."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The grid spans this many standard deviations of the projections; outliers are clipped to its boundary.
_GRID_WIDTH_STD_DEVS = 12.0
_MAX_SHIFT_STD_DEVS = 0.5


@dataclass(frozen=True)
class HilbertCurves:
    """One affine map per curve from the vector space into the unit cube, which has ``2**bits`` cells per axis."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray
    bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_curves: int, dimensions: int, seed: int
    ) -> HilbertCurves:
        """Draw random orthogonal projections biased towards the sample's directions of highest variance."""
        rng = np.random.default_rng(seed)
        dimensions = min(dimensions, sample.shape[1])
        centred = sample - sample.mean(axis=0)
        directions = rng.standard_normal((n_curves, sample.shape[1], dimensions))
        projections, _ = np.linalg.qr(centred.T @ (centred @ directions))
        grid_width = _GRID_WIDTH_STD_DEVS * ((centred @ projections).std() or 1.0)
        shifts = (
            0.5
            + rng.uniform(
                -_MAX_SHIFT_STD_DEVS, _MAX_SHIFT_STD_DEVS, (n_curves, dimensions)
            )
            / _GRID_WIDTH_STD_DEVS
        )
        return cls(
            sample.mean(axis=0),
            projections / grid_width,
            shifts,
            bits=min(62 // dimensions, 20),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        centred = vectors - self.centre
        cells_per_axis = 1 << self.bits
        unit_coords = (
            centred @ projection + shift
            for projection, shift in zip(self.projections, self.shifts)
        )
        grid_coords = (
            np.clip(coords * cells_per_axis, 0, cells_per_axis - 1).astype(np.int64)
            for coords in unit_coords
        )
        return np.column_stack(
            [hilbert_keys(coords, self.bits) for coords in grid_coords]
        )


def hilbert_keys(grid_coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, using Skilling's algorithm (2004)."""
    axes = grid_coords.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(grid_coords), np.int64)
    parity = 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ ((axis >> level) & 1)
            keys = keys << 1 | parity
    return keys
