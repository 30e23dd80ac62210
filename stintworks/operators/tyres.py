"""Tyre degradation metrics: how lap time increases with tyre age."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stintworks.functions.durations import format_lap_time
from stintworks.functions.expressions import named_columns, window_clause
from stintworks.functions.numbers import round_half_up
from stintworks.functions.statistics import (
    correlation,
    pooled_mean,
    pooled_std_dev,
    summary_aggregates,
)
from stintworks.operators.enrichment import SECTOR_SPEEDS
from stintworks.operators.lap_filters import (
    IS_NON_PIT_LAP,
    DEFAULT_RULES,
    LapRules,
    clean_laps,
)
from stintworks.schemas import EVENT_KEY, STINT_KEY

# Minimum number of clean laps for a run's trend and variance to be meaningful.
LONG_RUN_LAPS = 10


def long_runs(
    cleaned_laps: DataFrame,
    extra_keys: Sequence[str] = (),
    min_laps: int = LONG_RUN_LAPS,
) -> DataFrame:
    """Compute pace and wear per stint and ``extra_keys``, keeping groups with at least ``min_laps`` clean laps.

    ``wear`` is the correlation between tyre age and lap time: near 1 if the car gets steadily slower.
    """
    return (
        cleaned_laps.groupBy(*STINT_KEY, *extra_keys)
        .agg(
            *named_columns(
                run_laps="count(*)",
                best_seconds="min(lap_seconds)",
                mean_seconds="avg(lap_seconds)",
                std_dev_seconds="stddev_samp(lap_seconds)",
                first_life="min(tyre_life)",
                last_life="max(tyre_life)",
                wear=correlation("tyre_life", "lap_seconds"),
            )
        )
        .filter(f"run_laps >= {min_laps}")
    )


def lap_degradation(
    laps: DataFrame, rules: LapRules = DEFAULT_RULES, min_laps: int = 5
) -> DataFrame:
    """Compare each clean lap with the best lap of its stint.

    A stint recorded with two compounds or teams produces two runs, and each of its laps is joined to both.
    """
    cleaned_laps = clean_laps(laps, rules)
    runs = long_runs(cleaned_laps, ["team", "compound"], min_laps).drop(
        "team", "compound"
    )
    return cleaned_laps.join(runs, list(STINT_KEY)).select(
        *(
            "event_name",
            "event_date",
            "race_year",
            "country",
            "circuit_location",
            "session_name",
        ),
        *(
            "driver",
            "driver_number",
            "team",
            "stint",
            "compound",
            "tyre_life",
            "fresh_tyre",
            "lap_number",
            "lap_time",
        ),
        *named_columns(lap_time_seconds="lap_seconds"),
        *(
            "is_personal_best",
            "deleted",
            "deleted_reason",
            "lap_position",
            *SECTOR_SPEEDS,
            "track_status",
        ),
        *named_columns(
            degradation_percent=round_half_up(
                "100 * (lap_seconds - best_seconds) / best_seconds", 3
            ),
            stint_length="last_life - first_life + 1",
            stint_avg_time="mean_seconds",
            stint_best_time="best_seconds",
            stint_consistency="std_dev_seconds",
            lap_time_formatted=format_lap_time("lap_seconds"),
        ),
    )


def compound_degradation(laps: DataFrame, rules: LapRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate the percentage of lap time lost relative to the stint's best lap, per event and compound.

    The loss is linear in lap time, so laps are pre-aggregated into sums per stint and compound, and the window that
    finds the stint's best lap runs over only those few rows.
    """
    runs = (
        clean_laps(laps, rules)
        .groupBy(*STINT_KEY, "country", "compound")
        .agg(*named_columns(**summary_aggregates("lap_seconds", "tyre_life")))
        .select(
            "*",
            *named_columns(best=f"min(lap_seconds_min) {window_clause(*STINT_KEY)}"),
        )
    )
    loss_cols = named_columns(
        loss_count="lap_seconds_count",
        loss_sum="(lap_seconds_sum - best * lap_seconds_count) * 100 / best",
        loss_squares="(lap_seconds_squares - 2 * best * lap_seconds_sum + best * best * lap_seconds_count)"
        " * pow(100 / best, 2)",
    )
    return (
        runs.select("*", *loss_cols)
        .groupBy("event_name", "country", "race_year", "compound")
        .agg(
            *named_columns(
                total_stints="count_if(driver IS NOT NULL AND stint IS NOT NULL)",
                avg_lap_time_seconds=round_half_up(pooled_mean("lap_seconds"), 3),
                avg_degradation_percent=round_half_up(pooled_mean("loss"), 3),
                avg_tyre_life=round_half_up(pooled_mean("tyre_life"), 1),
                max_tyre_life="max(tyre_life_max)",
                degradation_std_dev=round_half_up(pooled_std_dev("loss"), 3),
            )
        )
    )


def tyre_life_curve(
    laps: DataFrame, rules: LapRules = DEFAULT_RULES, min_laps: int = 3
) -> DataFrame:
    """Aggregate lap times across all drivers per event, compound and tyre age."""
    return (
        clean_laps(laps, rules)
        .filter("tyre_life IS NOT NULL")
        .groupBy("event_name", "country", "race_year", "compound", "tyre_life")
        .agg(
            *named_columns(
                sample_size="count(*)",
                avg_lap_time_seconds=round_half_up("avg(lap_seconds)", 3),
                best_lap_time_seconds="double(min(lap_seconds))",
                lap_time_std_dev=round_half_up("stddev_samp(lap_seconds)", 3),
            )
        )
        .filter(f"sample_size >= {min_laps}")
        .select(
            "*",
            *named_columns(
                avg_lap_time_formatted=format_lap_time("avg_lap_time_seconds")
            ),
        )
    )


def team_tyre_ranking(
    laps: DataFrame, rules: LapRules = DEFAULT_RULES, by_event: bool = True
) -> DataFrame:
    """Compute each team's mean correlation between tyre age and lap time, per event or season; lower is better."""
    runs = long_runs(
        clean_laps(laps, rules).filter("tyre_life IS NOT NULL"), ["team", "compound"]
    )
    keys = ["race_year", "team", "event_name"] if by_event else ["race_year", "team"]
    return runs.groupBy(*keys).agg(
        *named_columns(
            avg_degradation_correlation=round_half_up("avg(wear)", 4),
            avg_stint_duration=round_half_up("avg(last_life)", 1),
            total_long_stints="count(*)",
            overall_avg_lap_time=round_half_up("avg(mean_seconds)", 3),
        )
    )


def tyre_cliff(
    laps: DataFrame,
    rules: LapRules = DEFAULT_RULES,
    min_laps: int = 3,
    loss_percent: int = 1,
) -> DataFrame:
    """Find the tyre age from which a compound stays more than ``loss_percent`` slower than its best pace at an event.

    The pace at each tyre age is the lower median lap time, excluding pit laps.
    """
    curve_keys = (*EVENT_KEY, "compound")
    pace_by_age = (
        clean_laps(laps, rules)
        .filter(f"tyre_life IS NOT NULL AND {IS_NON_PIT_LAP}")
        .groupBy(*curve_keys, "tyre_life")
        .agg(
            *named_columns(
                laps="count(*)",
                pace="bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY lap_time))",
            )
        )
        .filter(f"laps >= {min_laps}")
    )
    best_remaining_pace = (
        f"min(pace) {window_clause(*curve_keys, order_by='tyre_life DESC')}"
    )
    is_past_cliff = f"100 * {best_remaining_pace} > {100 + loss_percent} * min(pace) {window_clause(*curve_keys)}"
    return (
        pace_by_age.select(
            "*", *named_columns(cliff_life=f"if({is_past_cliff}, tyre_life, NULL)")
        )
        .groupBy(*curve_keys)
        .agg(
            *named_columns(
                point_count="count(*)",
                best_tyre_life="min(struct(pace, tyre_life)).tyre_life",
                best_pace_us="min(pace)",
                cliff_tyre_life="min(cliff_life)",
                cliff_pace_us="min_by(pace, cliff_life)",
            )
        )
    )
