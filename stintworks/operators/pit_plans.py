"""Find the fastest tyre plans for a race from its measured tyre degradation and pit-lane times.

The search is meet-in-the-middle. Stint order does not affect total time, so a plan of up to four stints splits into two
halves of one or two stints. A half's time is quadratic in its pit lap, which leaves four candidates for the optimum.
Halves are then joined on complementary lap counts, so the cost scales with race length, not with the number of plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.durations import to_fractional_seconds
from stintworks.functions.expressions import named_columns
from stintworks.operators.lap_filters import (
    IS_NON_PIT_LAP,
    DEFAULT_RULES,
    IS_RACE,
    LapRules,
    clean_laps,
)
from stintworks.operators.pit_stops import pit_lane_times
from stintworks.schemas import EVENT_KEY

_RACE_COLUMNS = (*EVENT_KEY, "race_laps", "pit_loss_seconds")


def fit_degradation_lines(
    laps: DataFrame, rules: LapRules = DEFAULT_RULES, min_laps: int = 10
) -> DataFrame:
    """Fit a linear regression of lap seconds on tyre age per event and dry compound, with the observed ``max_life``.

    Opening laps and pit laps are excluded. A fit requires at least ``min_laps`` laps and two distinct tyre ages.
    """
    regression_args = f"{to_fractional_seconds('lap_time')}, tyre_life"
    return (
        clean_laps(laps, rules.on_dry_tyres())
        .filter(f"tyre_life IS NOT NULL AND lap_number > 1 AND {IS_NON_PIT_LAP}")
        .groupBy(*EVENT_KEY, "compound")
        .agg(
            *named_columns(
                base=f"regr_intercept({regression_args})",
                slope=f"regr_slope({regression_args})",
                max_life="max(tyre_life)",
                is_sound=f"count(*) >= {min_laps} AND min(tyre_life) < max(tyre_life)",
            )
        )
        .filter("is_sound")
        .drop("is_sound")
    )


def plan_pit_strategies(laps: DataFrame, rules: LapRules = DEFAULT_RULES) -> DataFrame:
    """Compute ``fastest_plans`` for each race with a timed stop, using its median pit-lane time as the pit loss."""
    race_lengths = (
        laps.filter(IS_RACE)
        .groupBy(*EVENT_KEY)
        .agg(*named_columns(race_laps="count(DISTINCT lap_number)"))
    )
    pit_losses = (
        pit_lane_times(laps)
        .groupBy(*EVENT_KEY)
        .agg(*named_columns(pit_loss_seconds=to_fractional_seconds("median(lane_us)")))
    )
    return fastest_plans(
        race_lengths.join(pit_losses, list(EVENT_KEY)),
        fit_degradation_lines(laps, rules),
    )


def fastest_plans(races: DataFrame, degradation_lines: DataFrame) -> DataFrame:
    """Find the best one-, two- and three-stop plans from ``race_laps``, ``pit_loss_seconds`` and degradation lines.

    A plan uses at least two compounds, and no stint exceeds its compound's ``max_life``. Stop counts with no feasible
    plan are omitted. ``compounds`` and ``stint_laps`` are comma-separated lists with one entry per stint.
    """
    half_plans = _best_half_plans(races, degradation_lines)
    second_halves = half_plans.select(
        *EVENT_KEY,
        *named_columns(laps="race_laps - laps", rest="stints", rest_seconds="seconds"),
    )
    total_seconds = "seconds + rest_seconds + stop_count * pit_loss_seconds"
    return (
        half_plans.join(second_halves, [*EVENT_KEY, "laps"])
        .filter(
            "size(stints) >= size(rest) AND size(array_union(stints.compound, rest.compound)) > 1"
        )
        .select("*", *named_columns(stop_count="bigint(size(stints) + size(rest) - 1)"))
        .groupBy(*_RACE_COLUMNS, "stop_count")
        .agg(
            *named_columns(
                best=f"min(struct({total_seconds} AS seconds, sort_array(concat(stints, rest)) AS stints))"
            )
        )
        .select(
            *EVENT_KEY,
            "stop_count",
            "race_laps",
            "pit_loss_seconds",
            *named_columns(
                predicted_seconds="best.seconds",
                compounds="array_join(best.stints.compound, ',')",
                stint_laps="array_join(CAST(best.stints.laps AS array<string>), ',')",
            ),
        )
    )


def _best_half_plans(races: DataFrame, degradation_lines: DataFrame) -> DataFrame:
    """Find the fastest ``stints`` and their ``seconds`` for each number of ``laps`` and compound or compound pair."""

    def stint_seconds_expr(line: str, lap_count: str) -> str:
        return f"coalesce({line}.base * ({lap_count}) + {line}.slope * ({lap_count}) * ({lap_count} + 1) / 2, 0)"

    lines_by_event = degradation_lines.filter("max_life >= 1").groupBy(*EVENT_KEY)
    lines_by_event = lines_by_event.agg(
        *named_columns(lines="collect_list(struct(compound, base, slope, max_life))")
    )
    second_stint_options = (
        "array_append(filter(lines, line -> line.compound >= one.compound), NULL)"
    )
    max_laps = (
        "least(one.max_life, race_laps) + least(coalesce(other.max_life, 0), race_laps)"
    )
    min_first_stint = "if(other IS NULL, laps, greatest(1, laps - other.max_life))"
    max_first_stint = "if(other IS NULL, laps, least(one.max_life, laps - 1))"
    vertex = "try_divide(other.base - one.base + other.slope * (laps + 0.5) - one.slope / 2, one.slope + other.slope)"
    candidate_pit_laps = "array(shortest, longest, floor(turn), ceil(turn))"
    total_seconds = f"{stint_seconds_expr('one', 'cut')} + {stint_seconds_expr('other', 'laps - cut')}"
    stints = "array(struct(one.compound, best.cut AS laps), struct(other.compound, laps - best.cut AS laps))"
    return (
        races.join(lines_by_event, list(EVENT_KEY))
        .filter("race_laps > 1")
        .withColumn("one", F.explode("lines"))
        .select(
            *_RACE_COLUMNS,
            "one",
            *named_columns(other=f"explode({second_stint_options})"),
        )
        .select(
            "*",
            *named_columns(
                laps=f"explode(sequence(1, least({max_laps}, race_laps - 1)))"
            ),
        )
        .filter("laps > 1 OR other IS NULL")
        .select("*", *named_columns(shortest=min_first_stint, longest=max_first_stint))
        .select(
            "*", *named_columns(turn=f"least(greatest({vertex}, shortest), longest)")
        )
        .select(
            "*",
            *named_columns(
                best=f"array_min(transform({candidate_pit_laps}, cut -> struct({total_seconds} AS seconds, cut AS cut)))"
            ),
        )
        .select(
            *_RACE_COLUMNS,
            "laps",
            "best.seconds",
            *named_columns(stints=f"filter({stints}, stint -> stint.laps > 0)"),
        )
    )
