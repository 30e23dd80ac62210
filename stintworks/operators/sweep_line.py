"""Split overlapping periods into disjoint segments, each assigned the highest-priority period that covers it.

A sweep line ranks each key's distinct start and end times, which divides time into elementary intervals (steps). As in
a segment tree, a period's range of steps decomposes into at most two aligned blocks of each power-of-two length. One
aggregation picks the highest-priority period per block, and another picks among the blocks that cover each step. No
list of active periods is maintained, and ``n`` periods produce about ``n log n`` rows however they overlap.
Non-overlapping periods take one block each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import named_columns, window_clause

_BLOCKS_EXPR = """
    array_distinct(filter(
        flatten(transform(
            transform(sequence(0, length(bin(end_step - start_step)) - 1), level -> shiftleft(1, level)),
            width -> array(
                struct(start_step + pmod(-start_step, width) AS step, width, winner, NULL AS edge),
                struct(end_step - end_step % width - width AS step, width, winner, NULL AS edge)
            )
        )),
        block -> block.step >= start_step AND block.step + block.width <= end_step
    ))
"""

# Marker blocks that carry no period and only record the start time of their step.
_EDGES_EXPR = """
    array(
        struct(start_step AS step, 1 AS width, NULL AS winner, period_start AS edge),
        struct(end_step AS step, 1 AS width, NULL AS winner, period_end AS edge)
    )
"""


def resolve_overlapping_periods(
    periods: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the maximal ``[period_start, period_end)`` segments over which the selected ``value_cols`` are constant.

    Where periods overlap, the smallest values take priority, compared in column order with nulls last. Periods that
    are empty or have a null bound are ignored, and time not covered by any period produces no segment.
    """
    priority_fields = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in value_cols
    )
    time_window = window_clause(*keys, order_by="edge")
    step_ranges = (
        periods.groupBy(*keys, "period_start", "period_end")
        .agg(*named_columns(winner=f"min(struct({priority_fields}))"))
        .select(
            "*",
            *named_columns(
                edge="explode(if(period_start < period_end, array(period_start, period_end), NULL))"
            ),
        )
        .select("*", *named_columns(step=f"dense_rank() {time_window}"))
        .groupBy(*keys, "period_start", "period_end", "winner")
        .agg(*named_columns(start_step="min(step)", end_step="max(step)"))
    )
    priority_aggs = named_columns(winner="min(winner)", edge="max(edge)")
    steps = (
        step_ranges.select(
            *keys, F.expr(f"inline(concat({_BLOCKS_EXPR}, {_EDGES_EXPR}))")
        )
        .groupBy(*keys, "step", "width")
        .agg(*priority_aggs)
        .select(
            *keys,
            "winner",
            "edge",
            *named_columns(step="explode(sequence(step, step + width - 1))"),
        )
        .groupBy(*keys, "step")
        .agg(*priority_aggs)
    )
    return (
        steps.select(
            "*", *named_columns(is_new=f"NOT winner <=> lag(winner) {time_window}")
        )
        .filter("is_new")
        .select(
            *keys,
            "winner",
            *named_columns(period_start="edge", period_end=f"lead(edge) {time_window}"),
        )
        .filter("winner IS NOT NULL")
        .select(
            *keys,
            "period_start",
            "period_end",
            *(f"winner.{column}" for column in value_cols),
        )
    )
