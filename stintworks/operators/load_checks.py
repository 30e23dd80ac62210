"""Sanity checks for a newly loaded lap table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import named_columns
from stintworks.operators.lap_filters import DEFAULT_RULES, IS_RACE
from stintworks.operators.ranks import first_per_group
from stintworks.schemas import EVENT_KEY


def laps_per_season(laps: DataFrame) -> DataFrame:
    """Count the laps in each season."""
    return laps.groupBy("race_year").agg(*named_columns(total_laps="count(*)"))


def laps_per_event(laps: DataFrame) -> DataFrame:
    """Count the laps in each event, across all its sessions."""
    return laps.groupBy(*EVENT_KEY, "event_date").agg(
        *named_columns(total_laps="count(*)")
    )


def lap_counts(laps: DataFrame) -> DataFrame:
    """Return each event's lap count along with its season total."""
    event_counts = laps_per_event(laps)
    season_counts = event_counts.groupBy("race_year").agg(
        *named_columns(season_laps="sum(total_laps)")
    )
    # Safe to broadcast: one row per season.
    return event_counts.join(F.broadcast(season_counts), "race_year")


def event_years(laps: DataFrame) -> DataFrame:
    """List the seasons with laps for each event name, and count its distinct country names."""
    return (
        laps.select(*EVENT_KEY, "country")
        .distinct()
        .groupBy("event_name")
        # The collected sets stay small: each group has one row per season.
        .agg(
            *named_columns(
                seasons="sort_array(collect_set(race_year))",
                countries="collect_set(country)",
            )
        )
        .select(
            "event_name",
            *named_columns(
                years_count="bigint(size(seasons))",
                countries_count="bigint(size(countries))",
                years="array_join(CAST(seasons AS array<string>), ',')",
            ),
        )
    )


def track_status_distribution(
    laps: DataFrame, since: date = DEFAULT_RULES.since
) -> DataFrame:
    """Count race laps by track status, to check what the green-lap filter keeps."""
    return (
        laps.filter(f"{IS_RACE} AND event_date >= DATE '{since.isoformat()}'")
        .groupBy("track_status")
        .agg(*named_columns(lap_count="count(*)"))
    )


def lap_result_matches(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the per-key row count of joining laps to results on event and driver, ignoring the session."""
    lap_row_counts = laps.groupBy(*EVENT_KEY, "driver").agg(
        *named_columns(lap_rows="count(*)")
    )
    result_row_counts = results.groupBy(
        *EVENT_KEY, *named_columns(driver="abbreviation")
    ).agg(*named_columns(result_rows="count(*)"))
    return lap_row_counts.join(result_row_counts, [*EVENT_KEY, "driver"]).select(
        "*", *named_columns(matches="lap_rows * result_rows")
    )


def preview_laps(laps: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` laps per driver and country for manual inspection."""
    sort_columns = (
        "event_date",
        "race_year",
        "event_name",
        "lap_number",
        "lap_time",
        "compound",
        "team",
    )
    first_laps = first_per_group(
        laps.filter("driver IS NOT NULL AND country IS NOT NULL"),
        ["driver", "country"],
        ", ".join(f"{column} NULLS LAST" for column in sort_columns),
        limit,
        "preview_rank",
    )
    return first_laps.select(
        *("driver", "country", "preview_rank", *EVENT_KEY, "circuit_location"),
        *("team", "lap_number", "lap_time", "compound", "event_date"),
    )
