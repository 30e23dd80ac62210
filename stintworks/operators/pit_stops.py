"""Pit strategy analysis: stop timing, stop counts and the resulting race outcomes.

Laps and results are each aggregated to one row per car and race before they are joined, so every window partition is
bounded by the size of one race's field, and duplicate rows cannot cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stintworks.functions.durations import format_race_time, to_whole_seconds
from stintworks.functions.expressions import case_when, named_columns, window_clause
from stintworks.functions.numbers import round_half_up
from stintworks.functions.statistics import pooled_mean, summary_aggregates
from stintworks.operators.lap_filters import (
    DEFAULT_RULES,
    IS_RACE,
    LapRules,
    classified_results,
    valid_race_laps,
)
from stintworks.schemas import EVENT_KEY

RACE_DRIVER_KEY = [*EVENT_KEY, "driver"]

PODIUM_PLACES = 3
POINTS_PLACES = 10

# The first stop is defined as the first lap on the second set of tyres, not the in-lap.
FIRST_PIT_LAP = "min(if(stint = 2, lap_number, NULL))"

_OUTCOME_MEANS = {
    "avg_final_position": round_half_up(pooled_mean("final_position"), 2),
    "avg_grid_position": round_half_up(pooled_mean("grid_position"), 2),
    "avg_positions_gained": round_half_up(pooled_mean("positions_gained"), 2),
    "avg_points": round_half_up(pooled_mean("points"), 2),
}


def race_entries(
    laps: DataFrame,
    rules: LapRules = DEFAULT_RULES,
    split_by: Sequence[str] = ("team",),
) -> DataFrame:
    """Summarize each driver's strategy per race: first stop, number of stints and first two compounds."""
    return (
        valid_race_laps(laps, rules)
        .filter("stint IS NOT NULL")
        .groupBy(*RACE_DRIVER_KEY, *split_by)
        .agg(
            *named_columns(
                first_pit_lap=FIRST_PIT_LAP,
                total_pit_stops="max(stint) - 1",
                total_stints="max(stint)",
                stint1_compound="max(if(stint = 1, compound, NULL))",
                stint2_compound="max(if(stint = 2, compound, NULL))",
            )
        )
    )


def first_stops(
    laps: DataFrame,
    rules: LapRules = DEFAULT_RULES,
    split_by: Sequence[str] = ("team",),
) -> DataFrame:
    """Return the ``race_entries`` that have a first pit stop."""
    return race_entries(laps, rules, split_by).filter("first_pit_lap IS NOT NULL")


def first_pit_stops(
    laps: DataFrame, results: DataFrame, rules: LapRules = DEFAULT_RULES
) -> DataFrame:
    """Return each driver's first stop, its early, middle or late cohort within the race, and the race result."""
    cohort = case_when(
        {
            "No Pit Stop": "first_pit_lap IS NULL",
            "Early Stop (Undercut)": "first_pit_lap < pit_lap_p33",
            "Optimal Window": "first_pit_lap <= pit_lap_p66",
        },
        otherwise="Late Stop (Overcut)",
    )
    entries = _with_terciles(race_entries(laps, rules, ["team", "country"])).select(
        "*",
        *named_columns(
            strategy_cohort=cohort,
            circuit_avg_pit_lap=f"avg(first_pit_lap) {window_clause(*EVENT_KEY)}",
        ),
    )
    outcomes = _with_positions_gained(classified_results(results, rules.since)).select(
        "*", *named_columns(race_time_seconds=to_whole_seconds("race_time"))
    )
    return entries.join(outcomes, RACE_DRIVER_KEY, "left").select(
        *(
            "event_name",
            "race_year",
            "country",
            "driver",
            "team",
            "first_pit_lap",
            "total_pit_stops",
            "total_stints",
        ),
        *(
            "stint1_compound",
            "stint2_compound",
            "strategy_cohort",
            "circuit_avg_pit_lap",
            "pit_lap_p33",
            "pit_lap_p66",
        ),
        *(
            "grid_position",
            "final_position",
            "positions_gained",
            "points",
            "finish_status",
            "race_time_seconds",
        ),
        *named_columns(race_time_formatted=format_race_time("race_time_seconds")),
    )


def pit_cohort_comparison(
    laps: DataFrame, results: DataFrame, rules: LapRules = DEFAULT_RULES
) -> DataFrame:
    """Compare race outcomes of early, middle and late first stops, bucketed by each race's terciles."""
    return _compare_cohorts(
        _with_terciles(first_stops(laps, rules)),
        "pit_lap_p33",
        "pit_lap_p66",
        results,
        rules,
    )


def fixed_pit_cohorts(
    laps: DataFrame,
    results: DataFrame,
    rules: LapRules = DEFAULT_RULES,
    start_laps: tuple[int, int, int] = (10, 19, 28),
) -> DataFrame:
    """Compare race outcomes of first stops in three fixed pit windows beginning at ``start_laps``."""
    early_start, middle_start, late_start = start_laps
    stops = first_stops(laps, rules).filter(f"first_pit_lap >= {early_start}")
    return _compare_cohorts(
        stops, str(middle_start), str(late_start - 1), results, rules
    )


def undercut_vs_overcut(
    laps: DataFrame, results: DataFrame, rules: LapRules = DEFAULT_RULES
) -> DataFrame:
    """Compare positions gained by classified drivers pitting before vs. on or after the race's median first-stop lap."""
    median_pit_lap = (
        f"percentile(first_pit_lap, 0.5, results) {window_clause(*EVENT_KEY)}"
    )
    strategy = case_when(
        {"Undercut (Early)": f"first_pit_lap < {median_pit_lap}"},
        otherwise="Overcut (Late)",
    )
    return (
        first_stops(laps, rules)
        .join(
            _aggregate_outcomes(classified_results(results, rules.since)),
            RACE_DRIVER_KEY,
        )
        .select("*", *named_columns(strategy_type=strategy))
        .groupBy(*EVENT_KEY, "strategy_type")
        .agg(
            *named_columns(
                sample_size="sum(results)",
                avg_positions_gained=_OUTCOME_MEANS["avg_positions_gained"],
                success_rate_percent=_percentage_expr("gains"),
                max_positions_gained="max(positions_gained_max)",
                max_positions_lost="min(positions_gained_min)",
            )
        )
    )


def stop_count_strategies(
    laps: DataFrame, results: DataFrame, rules: LapRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate race outcomes by number of pit stops."""
    strategy = case_when(
        {
            f"{stop_count}-Stop": f"total_pit_stops = {stop_count}"
            for stop_count in range(3)
        },
        otherwise="3+-Stop",
    )
    return (
        race_entries(laps, rules)
        .join(
            _aggregate_outcomes(classified_results(results, since=None)),
            RACE_DRIVER_KEY,
        )
        .groupBy(*EVENT_KEY, *named_columns(stop_strategy=strategy))
        .agg(
            *named_columns(
                drivers_count="sum(results)",
                **_OUTCOME_MEANS,
                podium_count="sum(podiums)",
                points_finish_count="sum(points_finishes)",
                best_finish="min(final_position_min)",
            )
        )
    )


def optimal_pit_window(
    laps: DataFrame,
    results: DataFrame,
    rules: LapRules = DEFAULT_RULES,
    window_laps: int = 5,
    min_stops: int = 5,
    by_race: bool = False,
) -> DataFrame:
    """Aggregate race outcomes by circuit and first-stop lap window, across all seasons or per season if ``by_race``."""
    return (
        first_stops(laps, rules, split_by=())
        .join(
            _aggregate_outcomes(classified_results(results, rules.since)),
            RACE_DRIVER_KEY,
        )
        .select(
            "*",
            *named_columns(
                pit_window_start=f"first_pit_lap - pmod(first_pit_lap, {window_laps})"
            ),
        )
        .groupBy(*(EVENT_KEY if by_race else ["event_name"]), "pit_window_start")
        .agg(
            *named_columns(
                pit_window=f"concat('Lap ', pit_window_start, '-', pit_window_start + {window_laps - 1})",
                total_instances="sum(results)",
                avg_final_position=_OUTCOME_MEANS["avg_final_position"],
                avg_points=_OUTCOME_MEANS["avg_points"],
                podium_rate_percent=_percentage_expr("podiums"),
                points_rate_percent=_percentage_expr("points_finishes"),
            )
        )
        .filter(f"total_instances >= {min_stops}")
    )


def pit_lane_times(laps: DataFrame) -> DataFrame:
    """Return one row per race pit stop, with its pit-lane time, tyre change and positions lost.

    Rows for the same lap are deduplicated first by taking the minimum of each column.
    """
    value_columns = (
        "pit_in_time",
        "pit_out_time",
        "compound",
        "tyre_life",
        "lap_position",
    )
    lap_window = window_clause(*RACE_DRIVER_KEY, order_by="lap_number")
    next_lap = (
        f"lead(struct(lap_number, pit_out_time, compound, lap_position)) {lap_window}"
    )
    return (
        laps.filter(f"{IS_RACE} AND driver IS NOT NULL AND lap_number IS NOT NULL")
        .groupBy(*RACE_DRIVER_KEY, "lap_number")
        .agg(*named_columns(**{column: f"min({column})" for column in value_columns}))
        .filter("pit_in_time IS NOT NULL OR pit_out_time IS NOT NULL")
        .select("*", *named_columns(out_lap=next_lap))
        .filter(
            "out_lap.lap_number = lap_number + 1 AND out_lap.pit_out_time > pit_in_time"
        )
        .select(
            *RACE_DRIVER_KEY,
            *named_columns(
                in_lap="lap_number",
                lane_us="out_lap.pit_out_time - pit_in_time",
                compound_before="compound",
                tyre_life_before="tyre_life",
                compound_after="out_lap.compound",
                places_lost="out_lap.lap_position - lap_position",
            ),
        )
    )


def _with_terciles(entries: DataFrame) -> DataFrame:
    def tercile_expr(tercile: int) -> str:
        return f"bigint(percentile_disc({tercile}e0 / 3) WITHIN GROUP (ORDER BY first_pit_lap) {window_clause(*EVENT_KEY)})"

    return entries.select(
        "*", *named_columns(pit_lap_p33=tercile_expr(1), pit_lap_p66=tercile_expr(2))
    )


def _with_positions_gained(results: DataFrame) -> DataFrame:
    return results.select(
        "*", *named_columns(positions_gained="grid_position - final_position")
    )


def _aggregate_outcomes(results: DataFrame) -> DataFrame:
    """Aggregate classified results per driver and race; duplicates or penalties can produce multiple input rows."""
    return (
        _with_positions_gained(results)
        .groupBy(*RACE_DRIVER_KEY)
        .agg(
            *named_columns(
                results="count(*)",
                finishes="count_if(finish_status = 'Finished')",
                podiums=f"count_if(final_position <= {PODIUM_PLACES})",
                points_finishes=f"count_if(final_position <= {POINTS_PLACES})",
                gains="count_if(positions_gained > 0)",
                **summary_aggregates(
                    "final_position", "grid_position", "positions_gained", "points"
                ),
            )
        )
    )


def _percentage_expr(count_column: str) -> str:
    return round_half_up(f"100 * sum({count_column}) / sum(results)", 1)


def _compare_cohorts(
    stops: DataFrame,
    window_start: str,
    window_end: str,
    results: DataFrame,
    rules: LapRules,
) -> DataFrame:
    """Compare stops before, within and after the middle window. A driver without a result counts as one non-finisher."""
    cohort = case_when(
        {
            "Early Stop": f"first_pit_lap < {window_start}",
            "Optimal Window": f"first_pit_lap <= {window_end}",
        },
        otherwise="Late Stop",
    )
    return (
        stops.join(
            _aggregate_outcomes(classified_results(results, rules.since)),
            RACE_DRIVER_KEY,
            "left",
        )
        .fillna({"results": 1, "finishes": 0})
        .groupBy(*EVENT_KEY, *named_columns(cohort=cohort))
        .agg(
            *named_columns(
                drivers_count="sum(results)",
                **_OUTCOME_MEANS,
                finish_rate_percent=_percentage_expr("finishes"),
                avg_pit_lap=round_half_up(
                    "sum(first_pit_lap * results) / sum(results)", 1
                ),
            )
        )
    )
