"""Approximate aggregates based on small mergeable sketches, for groups as large as a season."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stintworks.functions.expressions import (
    explode_rows,
    identifier,
    literal,
    named_columns,
)
from stintworks.operators.lap_filters import DEFAULT_RULES, LapRules
from stintworks.operators.pit_stops import first_stops
from stintworks.schemas import EVENT_KEY


def pit_terciles(
    laps: DataFrame, rules: LapRules = DEFAULT_RULES, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the terciles of the first pit stop lap per race and per season. Season rows have a null event name."""
    terciles = _approx_quantile_exprs(
        "first_pit_lap", rank_error, pit_lap_p33=1 / 3, pit_lap_p66=2 / 3
    )
    return (
        first_stops(laps, rules)
        .groupingSets([list(EVENT_KEY), ["race_year"]], *EVENT_KEY)
        .agg(*named_columns(stop_count="count(*)", **terciles))
    )


def speed_quantiles(telemetry: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the terciles, median and 99th percentile of speed per driver and season, over all samples."""
    quantiles = _approx_quantile_exprs(
        "speed",
        rank_error,
        speed_p33=1 / 3,
        speed_p50=0.5,
        speed_p66=2 / 3,
        speed_p99=0.99,
    )
    return (
        telemetry.filter("speed IS NOT NULL")
        .groupBy("race_year", "driver")
        .agg(*named_columns(sample_count="count(*)", **quantiles))
    )


def distinct_profile(
    df: DataFrame, group_col: str = "race_year", sketch_bits: int = 14
) -> DataFrame:
    """Compute the exact null count (including NaN) and approximate distinct count of every other column, per group.

    The estimate uses a HyperLogLog sketch with ``2 ** sketch_bits`` registers; 14 bits give a standard error of 0.8%.
    """
    columns = [(name, dtype) for name, dtype in df.dtypes if name != group_col]
    hashes, aggregates = {}, {"row_count": "count(*)"}
    for i, (name, dtype) in enumerate(columns):
        value = (
            f"nanvl({identifier(name)}, NULL)"
            if dtype == "double"
            else identifier(name)
        )
        hashes[f"hash_{i}"] = f"if({value} IS NULL, NULL, xxhash64({value}))"
        aggregates[f"filled_{i}"] = f"count(hash_{i})"
        aggregates[f"distinct_{i}"] = (
            f"hll_sketch_estimate(hll_sketch_agg(hash_{i}, {sketch_bits}))"
        )
    column_stats = explode_rows(
        {
            "column_name": literal(name),
            "row_count": "row_count",
            "null_count": f"row_count - filled_{i}",
            "distinct_estimate": f"distinct_{i}",
        }
        for i, (name, _) in enumerate(columns)
    )
    return (
        df.select(group_col, *named_columns(**hashes))
        .groupBy(group_col)
        .agg(*named_columns(**aggregates))
        .select(group_col, column_stats)
    )


def _approx_quantile_exprs(
    column: str, rank_error: float, **probabilities: float
) -> dict[str, str]:
    """Build named quantile expressions that share one sketch.

    Each result is an actual value from the group, within ``rank_error`` of the requested rank.
    """
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in probabilities.values()
    )
    percentiles_expr = f"percentile_approx({column}, array({probabilities_sql}), {round(1 / rank_error)})"
    return {name: f"{percentiles_expr}[{i}]" for i, name in enumerate(probabilities)}
