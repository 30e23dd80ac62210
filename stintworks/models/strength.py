"""Bradley-Terry driver strength ratings from pairwise finishing order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stintworks.functions.expressions import named_columns, window_clause
from stintworks.models import fixed_point
from stintworks.operators.lap_filters import classified_results
from stintworks.schemas import EVENT_KEY
from stintworks.sources.scratch import materialize, scratch_folder, new_scratch_path

# Prior: each driver gets this many wins and as many losses against a virtual opponent of strength 1. This anchors
# the scale and keeps the strength of an unbeaten driver finite.
PRIOR_WINS = 5

# Split each race into blocks of this many drivers so that large races are distributed across tasks.
FIELD_BLOCK_SIZE = 128


def driver_strength_ratings(results: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Estimate each driver's maximum-likelihood ``strength`` to within a relative ``tolerance``.

    Any two drivers with different positions in a race form a pairwise comparison (a contest), which the first wins
    with probability ``s1 / (s1 + s2)``. Pairs are never materialized: a driver's probabilities are summed over each
    block of opponents, so for normal-sized races an iteration processes one row per result.
    """
    spark = results.sparkSession
    with scratch_folder(spark, "strength-passes") as scratch_dir:
        entries = materialize(_build_race_entries(results), f"{scratch_dir}/entries")
        initial_state = entries.groupBy("driver").agg(
            *named_columns(
                contests="sum(contests)",
                contests_won="sum(contests_won)",
                estimate=f"ln((sum(contests_won) + {PRIOR_WINS}) / (sum(contests - contests_won) + {PRIOR_WINS}))",
            )
        )
        positions = entries.select(*EVENT_KEY, "driver", "place", "block", "last_block")
        final_state = fixed_point.solve(
            initial_state,
            lambda state: _update_strengths(state, positions),
            tolerance,
            scratch_dir,
        )
        ratings = final_state.selectExpr(
            "driver", "contests", "contests_won", "exp(estimate) AS strength"
        )
        return materialize(ratings, new_scratch_path(spark, "strength-ratings"))


def _build_race_entries(results: DataFrame) -> DataFrame:
    """Return each driver's best position per race, with the number of pairwise comparisons and wins."""
    field_size = f"count(*) {window_clause(*EVENT_KEY)}"
    return (
        classified_results(results, since=None)
        .groupBy(*EVENT_KEY, "driver")
        .agg(*named_columns(place="min(final_position)"))
        .select(
            "*",
            *named_columns(
                contests=f"{field_size} - count(*) {window_clause(*EVENT_KEY, 'place')}",
                contests_won=f"{field_size} - count(*) {window_clause(*EVENT_KEY, order_by='place')}",
                block=f"(row_number() {window_clause(*EVENT_KEY, order_by='place')} - 1) div {FIELD_BLOCK_SIZE}",
                last_block=f"({field_size} - 1) div {FIELD_BLOCK_SIZE}",
            ),
        )
        .filter("contests > 0")
    )


def _update_strengths(ratings: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the update step and error bound for each driver's log-strength.

    The step balances wins against losses, each weighted by the probability of the opposite outcome.
    This is the iteration from Newman, "Efficient Computation of Rankings from Pairwise Comparisons", 2023.
    """

    def weighted_count_expr(condition: str, log_odds: str) -> str:
        return f"aggregate(rivals, 0e0, (total, rival) -> total + if({condition}, 1 / (1 + exp({log_odds})), 0e0))"

    weighted_counts = named_columns(
        wins=weighted_count_expr("place < rival.place", "estimate - rival.estimate"),
        losses=weighted_count_expr("place > rival.place", "rival.estimate - estimate"),
    )
    rated_entries = positions.join(ratings.select("driver", "estimate"), "driver")
    blocks = rated_entries.groupBy(*EVENT_KEY, "block").agg(
        *named_columns(rivals="collect_list(struct(place, estimate))")
    )
    observed_totals = (
        rated_entries.select(
            *EVENT_KEY,
            "driver",
            "place",
            "estimate",
            *named_columns(block="explode(sequence(0, last_block))"),
        )
        .join(blocks, [*EVENT_KEY, "block"])
        .select("driver", *weighted_counts)
        .groupBy("driver")
        .agg(*named_columns(wins="sum(wins)", losses="sum(losses)"))
    )
    wins = f"(wins + {PRIOR_WINS} / (1 + exp(estimate)))"
    losses = f"(losses + {PRIOR_WINS} / (1 + exp(-estimate)))"
    return ratings.join(observed_totals, "driver").selectExpr(
        "*",
        f"ln({wins} / {losses}) AS step",
        # The prior gives a lower bound on the log-likelihood's curvature, so gradient / prior curvature bounds the error.
        f"abs({wins} - {losses}) * (1 + cosh(estimate)) / {PRIOR_WINS} AS error",
    )
