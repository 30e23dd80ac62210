"""Wet-weather performance ratings for drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stintworks.functions.expressions import named_columns, window_clause
from stintworks.functions.numbers import round_half_up
from stintworks.functions.statistics import pooled_mean, summary_aggregates
from stintworks.operators.lap_filters import (
    IS_NON_PIT_LAP,
    LapRules,
    classified_results,
    clean_laps,
)
from stintworks.operators.pit_stops import RACE_DRIVER_KEY
from stintworks.operators.weather import with_latest_weather
from stintworks.schemas import EVENT_KEY, LAP_KEY

# Pseudo-counts that shrink ratings towards the mean: each driver gets this many extra average wet laps and wet races.
PRIOR_LAPS = 10
PRIOR_RACES = 2

# Gaining this many places in a wet race is worth as much as lapping 1% faster than the field.
PLACES_PER_PERCENT = 10

_RULES = LapRules(since=None, precise=True)


def wet_weather_rating(
    laps: DataFrame, weather: DataFrame, results: DataFrame, rules: LapRules = _RULES
) -> DataFrame:
    """Rate each driver's wet-weather performance from 0 to 10, where 5 is average, or null if they have no wet laps.

    A lap is wet if the latest weather reading before it shows rain. Its gap is the percentage by which it is slower
    than the median of the cars on the same lap in the same weather, which controls for circuit, fuel load and track
    conditions. The rating combines the mean wet gap with the places gained in wet races; the dry gap is for comparison.
    """
    position_gains = (
        classified_results(results, since=None)
        .filter("grid_position > 0")
        .groupBy(*RACE_DRIVER_KEY)
        # A penalty adds a row with a worse position, which supersedes the original result.
        .agg(*named_columns(gain="min(grid_position - final_position)"))
    )
    wet_gain = "if(wet_gap_count > 0, gain, NULL)"
    pace_score = f"-sum(wet_gap_sum) / (sum(wet_gap_count) + {PRIOR_LAPS})"
    position_score = f"coalesce(sum({wet_gain}), 0) / (count({wet_gain}) + {PRIOR_RACES}) / {PLACES_PER_PERCENT}"
    return (
        _gaps_to_field(laps, weather, rules)
        .groupBy(*RACE_DRIVER_KEY)
        .agg(*named_columns(**summary_aggregates("wet_gap", "dry_gap")))
        .join(position_gains, RACE_DRIVER_KEY, "left")
        .groupBy(*named_columns(driver_code="driver"))
        .agg(
            *named_columns(
                wet_races="count_if(wet_gap_count > 0)",
                wet_laps="sum(wet_gap_count)",
                wet_gap_percent=round_half_up(pooled_mean("wet_gap"), 3),
                dry_gap_percent=round_half_up(pooled_mean("dry_gap"), 3),
                wet_places_gained=round_half_up(f"avg({wet_gain})", 2),
                wet_weather_rating=round_half_up(
                    f"5 + 5 * tanh({pace_score} + {position_score})", 2
                ),
            )
        )
    )


def _gaps_to_field(laps: DataFrame, weather: DataFrame, rules: LapRules) -> DataFrame:
    """Return a ``wet_gap`` or ``dry_gap`` for each flying lap that another car also drove in the same weather."""
    flying_laps = clean_laps(laps, rules).filter(
        f"driver IS NOT NULL AND lap_number > 1 AND {IS_NON_PIT_LAP}"
    )
    peer_window = window_clause(*EVENT_KEY, "lap_number", "rainfall")
    return (
        with_latest_weather(
            flying_laps.select(*LAP_KEY, "lap_start_time", "lap_seconds"), weather
        )
        .filter("rainfall IS NOT NULL")
        .groupBy(*RACE_DRIVER_KEY, "lap_number", "rainfall")
        .agg(*named_columns(seconds="min(lap_seconds)"))
        .select(
            "*",
            *named_columns(
                cars=f"count(*) {peer_window}",
                gap=f"100 * (seconds / median(seconds) {peer_window} - 1)",
            ),
        )
        .filter("cars > 1")
        .select(
            *RACE_DRIVER_KEY,
            *named_columns(
                wet_gap="if(rainfall, gap, NULL)", dry_gap="if(rainfall, NULL, gap)"
            ),
        )
    )
