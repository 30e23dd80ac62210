"""Aggregates that handle zero-variance input, and pooled statistics over pre-aggregated groups.

``summary_aggregates`` reduces a column to partial aggregates, so that a table can be aggregated before a join. The
``pooled_`` functions combine them into the same statistic that joining the original rows would produce.
"""

from __future__ import annotations

from stintworks.functions.numbers import round_float_noise


def correlation(x: str, y: str) -> str:
    """Compute Pearson correlation over non-null pairs. Yields null instead of an error if either side is constant."""
    paired_x = f"if({y} IS NULL, NULL, {x})"
    paired_y = f"if({x} IS NULL, NULL, {y})"
    pearson_r = f"try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y}))"
    return f"if({_has_variance(paired_x, paired_x)} AND {_has_variance(paired_y, paired_y)}, {pearson_r}, NULL)"


def z_score(value: str, mean: str, std_dev: str) -> str:
    """Compute the z-score, or null if the standard deviation is effectively zero."""
    return f"if({round_float_noise(std_dev)} > 0, ({value} - {mean}) / {std_dev}, NULL)"


def summary_aggregates(*columns: str) -> dict[str, str]:
    """Build ``<column>_count``, ``_sum``, ``_squares``, ``_min`` and ``_max`` aggregates. Spark prunes unused ones."""
    aggregates = {}
    for column in columns:
        aggregates |= {
            f"{column}_count": f"count({column})",
            f"{column}_sum": f"sum(double({column}))",
            f"{column}_squares": f"sum(double({column}) * {column})",
            f"{column}_min": f"min({column})",
            f"{column}_max": f"max({column})",
        }
    return aggregates


def weighted_summary(column: str, weight: str) -> dict[str, str]:
    """Build the count, sum and sum of squares of ``summary_aggregates`` for one row with a frequency weight."""
    return {
        f"{column}_count": f"if({column} IS NULL, 0, {weight})",
        f"{column}_sum": f"double({column}) * {weight}",
        f"{column}_squares": f"double({column}) * {column} * {weight}",
    }


def pooled_mean(column: str, weight: str = "1") -> str:
    """Compute the mean of a pre-aggregated column, weighting each group by ``weight``."""
    return f"try_divide(sum({column}_sum * {weight}), sum(double({column}_count) * {weight}))"


def variance(count: str, total: str, sum_squares: str) -> str:
    """Compute sample variance from a count, sum and sum of squares. Yields null for fewer than two values."""
    return f"if({count} > 1, greatest({_centred_product_sum(sum_squares, total, total, count)}, 0e0) / ({count} - 1), NULL)"


def pooled_variance(column: str) -> str:
    return variance(
        f"sum({column}_count)", f"sum({column}_sum)", f"sum({column}_squares)"
    )


def pooled_std_dev(column: str) -> str:
    return f"sqrt({pooled_variance(column)})"


def pooled_covariance(column: str, y: str) -> str:
    """Compute the population covariance of a pre-aggregated column with ``y``, which has one value per group."""
    count, x_sum, y_sum = _paired_sums(column, y)
    return f"try_divide({_centred_product_sum(f'sum({column}_sum * {y})', x_sum, y_sum, count)}, {count})"


def pooled_correlation(column: str, y: str) -> str:
    """Compute the ``correlation`` of a pre-aggregated column with ``y``, which has one value per group."""
    count, x_sum, y_sum = _paired_sums(column, y)
    xy = _centred_product_sum(f"sum({column}_sum * {y})", x_sum, y_sum, count)
    xx = _centred_product_sum(
        f"sum(if({y} IS NULL, NULL, {column}_squares))", x_sum, x_sum, count
    )
    yy = _centred_product_sum(
        f"sum(double({y}) * {y} * {column}_count)", y_sum, y_sum, count
    )
    x_varies = _has_variance(
        f"if({y} IS NULL, NULL, {column}_min)", f"if({y} IS NULL, NULL, {column}_max)"
    )
    paired_y = f"if({column}_count > 0, {y}, NULL)"
    y_varies = _has_variance(paired_y, paired_y)
    return f"if({x_varies} AND {y_varies}, try_divide({xy}, sqrt(greatest({xx} * {yy}, 0e0))), NULL)"


def _paired_sums(column: str, y: str) -> tuple[str, str, str]:
    """Return the count, sum of x and sum of y over pairs where both values are non-null."""
    return (
        f"sum(if({y} IS NULL, NULL, {column}_count))",
        f"sum(if({y} IS NULL, NULL, {column}_sum))",
        f"sum(double({y}) * {column}_count)",
    )


def _centred_product_sum(xy_sum: str, x_sum: str, y_sum: str, count: str) -> str:
    return f"({xy_sum} - try_divide({x_sum} * {y_sum}, {count}))"


def _has_variance(min_value: str, max_value: str) -> str:
    # Check the range, because merging partial aggregates can give a constant column a non-zero variance.
    return f"{round_float_noise(f'max({max_value}) - min({min_value})')} > 0"
