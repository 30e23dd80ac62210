"""Standard speed and pace reports over the wide lap table.

Each report covers all input laps; use ``operators.lookups`` to filter to one race, driver or country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stintworks.functions.durations import format_clock_time, to_fractional_seconds
from stintworks.functions.expressions import literal_list, named_columns
from stintworks.functions.numbers import round_half_up
from stintworks.functions.statistics import pooled_mean, summary_aggregates
from stintworks.operators.enrichment import SECTOR_SPEEDS
from stintworks.operators.lap_filters import (
    DRY_COMPOUNDS,
    IS_RACE,
    IS_VALID_RACE_LAP,
    LapRules,
    green_laps,
)
from stintworks.operators.ranks import first_per_group
from stintworks.operators.sector_ratings import speed_class
from stintworks.schemas import EVENT_KEY, SECTORS, SESSION_KEY

_MEAN_SPEEDS = {
    sector: round_half_up(f"avg({speed})", 2)
    for sector, speed in zip(SECTORS, SECTOR_SPEEDS)
}
_SPEED_COLUMNS = {f"avg_speed_s{sector}": mean for sector, mean in _MEAN_SPEEDS.items()}
_TIMED_ON_DRY_TYRES = (
    f"compound IN ({literal_list(DRY_COMPOUNDS)}) AND lap_time IS NOT NULL"
)


def driver_race_laps(laps: DataFrame) -> DataFrame:
    """Return the tyres, formatted lap time and sector speeds of each lap, for races on the calendar."""
    return laps.filter(
        f"{IS_RACE} AND driver IS NOT NULL AND event_date IS NOT NULL"
    ).select(
        *("event_date", "event_name", "driver", "lap_number", "compound", "tyre_life"),
        *named_columns(lap_time=format_clock_time("lap_time")),
        *SECTOR_SPEEDS,
    )


def driver_speeds(laps: DataFrame) -> DataFrame:
    """Compute the lap count and mean sector speeds per driver and race."""
    return (
        laps.filter(IS_RACE)
        .groupBy(*EVENT_KEY, "driver", "team")
        .agg(*named_columns(total_laps="count(*)", **_SPEED_COLUMNS))
    )


def top_drivers_by_speed(laps: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` drivers in each race by mean sector 1 speed."""
    order_by = "avg_speed_s1 DESC NULLS LAST, driver NULLS LAST, team NULLS LAST"
    return first_per_group(
        driver_speeds(laps), EVENT_KEY, order_by, limit, "speed_rank"
    ).select(*EVENT_KEY, "speed_rank", "driver", "team", "total_laps", *_SPEED_COLUMNS)


def circuit_history(laps: DataFrame, min_laps: int = 11) -> DataFrame:
    """Compute each driver's best lap and mean sector speeds per circuit and season, excluding early retirements."""
    return (
        laps.filter(IS_RACE)
        .groupBy("country", "event_name", "race_year", "driver")
        .agg(
            *named_columns(
                best_lap=format_clock_time("min(lap_time)"),
                total_laps="count(*)",
                **_SPEED_COLUMNS,
            )
        )
        .filter(f"total_laps >= {min_laps}")
    )


def team_speed_by_country(laps: DataFrame) -> DataFrame:
    """Compute each team's mean sector 1 speed per country and race."""
    return (
        laps.filter(f"{IS_RACE} AND country IS NOT NULL")
        .groupBy("country", *EVENT_KEY, "team")
        .agg(*named_columns(total_laps="count(*)", avg_speed=_MEAN_SPEEDS[1]))
    )


def speed_by_tyre_life(
    laps: DataFrame, max_life: int = 30, min_laps: int = 6
) -> DataFrame:
    """Compute mean sector speeds per race, compound and tyre age."""
    return (
        laps.filter(f"{IS_RACE} AND tyre_life <= {max_life}")
        .groupBy(*EVENT_KEY, "compound", "tyre_life")
        .agg(*named_columns(laps_count="count(*)", **_SPEED_COLUMNS))
        .filter(f"laps_count >= {min_laps}")
    )


def driver_speed_vs_track_temp(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each driver's mean sector 1 speed to the mean track temperature of the race."""
    speeds = (
        laps.filter(IS_RACE)
        .groupBy(*EVENT_KEY, "driver")
        .agg(*named_columns(avg_speed=_MEAN_SPEEDS[1]))
    )
    temperatures = (
        weather.filter(IS_RACE)
        .groupBy(*EVENT_KEY)
        .agg(*named_columns(avg_track_temp=round_half_up("avg(track_temp)", 1)))
    )
    return speeds.join(temperatures, list(EVENT_KEY)).select(
        *EVENT_KEY, "driver", "avg_track_temp", "avg_speed"
    )


def event_speed_vs_track_temp(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each event's mean sector 1 speed and mean track temperature across all its sessions.

    Both are averaged over all (lap, weather reading) pairs within a session, using pre-aggregated sums from each side.
    """
    lap_stats = laps.groupBy(*SESSION_KEY).agg(
        *named_columns(laps="count(*)", **summary_aggregates("sector1_speed_avg"))
    )
    weather_stats = weather.groupBy(*SESSION_KEY).agg(
        *named_columns(readings="count(*)", **summary_aggregates("track_temp"))
    )
    return (
        lap_stats.join(weather_stats, list(SESSION_KEY))
        .groupBy(*EVENT_KEY)
        .agg(
            *named_columns(
                avg_track_temp=round_half_up(
                    pooled_mean("track_temp", weight="laps"), 1
                ),
                avg_speed=round_half_up(
                    pooled_mean("sector1_speed_avg", weight="readings"), 2
                ),
            )
        )
    )


def circuit_sector_classes(laps: DataFrame) -> DataFrame:
    """Compute each race's mean speed per sector and the speed class of sector 1."""
    return (
        laps.filter(IS_RACE)
        .groupBy(*EVENT_KEY, "country")
        .agg(
            *named_columns(
                **{
                    f"sector{sector}_avg_speed": mean
                    for sector, mean in _MEAN_SPEEDS.items()
                },
                sector1_type=speed_class("avg(sector1_speed_avg)", comparison=">"),
            )
        )
    )


def driver_event_speed(laps: DataFrame) -> DataFrame:
    """Compute each driver's unrounded mean sector 1 speed for each event on the calendar."""
    return (
        laps.filter("driver IS NOT NULL AND event_date IS NOT NULL")
        .groupBy(*EVENT_KEY, "event_date", "driver")
        .agg(*named_columns(avg_speed="avg(sector1_speed_avg)"))
    )


def wins_with_speed(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each driver's mean sector 1 speed and ``wins`` per season. ``wins`` counts laps in races won, not races."""
    lap_stats = (
        laps.filter(IS_RACE)
        .groupBy(*EVENT_KEY, "driver")
        .agg(*named_columns(laps="count(*)", **summary_aggregates("sector1_speed_avg")))
    )
    result_stats = (
        results.filter(IS_RACE)
        .groupBy(*EVENT_KEY, "full_name", *named_columns(driver="abbreviation"))
        .agg(*named_columns(results="count(*)", won="count_if(final_position = 1)"))
    )
    return (
        lap_stats.join(result_stats, [*EVENT_KEY, "driver"])
        .groupBy("race_year", "driver", "full_name")
        .agg(
            *named_columns(
                wins="sum(laps * won)",
                avg_speed=round_half_up(
                    pooled_mean("sector1_speed_avg", weight="results"), 2
                ),
            )
        )
    )


def driver_tyre_pace(laps: DataFrame) -> DataFrame:
    """Compute each driver's unrounded mean lap time per race, dry compound and tyre age."""
    return (
        laps.filter(f"{IS_VALID_RACE_LAP} AND {_TIMED_ON_DRY_TYRES}")
        .groupBy(*EVENT_KEY, "driver", "team", "compound", "tyre_life")
        .agg(*named_columns(avg_lap_seconds=to_fractional_seconds("avg(lap_time)")))
    )


def driver_green_pace(laps: DataFrame) -> DataFrame:
    """Compute each driver's unrounded mean lap time on dry tyres per race, excluding safety-car and red-flag laps."""
    return (
        green_laps(laps, LapRules(since=None))
        .filter(_TIMED_ON_DRY_TYRES)
        .groupBy(*EVENT_KEY, "driver")
        .agg(
            *named_columns(
                total_laps="count(*)",
                avg_lap_seconds=to_fractional_seconds("avg(lap_time)"),
            )
        )
    )
