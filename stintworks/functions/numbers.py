"""Rounding and comparison helpers that are independent of floating-point summation order."""

from __future__ import annotations

# Means of sensor readings that agree to this many decimal places differ only by floating-point noise.
_SIGNIFICANT_DECIMALS = 10


def round_half_up(value: str, places: int) -> str:
    """Round to the given number of decimal places, with ties away from zero.

    A mean that is an exact tie in decimal can fall just below it in binary, depending on the partitioning.
    To compensate, the value is first shifted away from zero by an epsilon slightly larger than that error.
    """
    scale = f"1e{places}"
    return f"(rint(({value}) * {scale} * (1 + 1e-14) + signum({value}) * 1e-8) / {scale} + 0e0)"


def round_float_noise(value: str) -> str:
    """Round off floating-point noise before comparing with a threshold or another value."""
    return f"(rint(({value}) * 1e{_SIGNIFICANT_DECIMALS}) / 1e{_SIGNIFICANT_DECIMALS})"


def clamp_to_unit_interval(value: str) -> str:
    """Clamp a value to [0, 1]. Nulls are preserved explicitly, because ``least`` and ``greatest`` skip them."""
    return f"if(({value}) IS NULL, NULL, least(greatest({value}, 0e0), 1e0))"
