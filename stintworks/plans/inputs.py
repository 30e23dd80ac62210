"""Shared input readers for the queries, including variants of the lap table with only the enrichment each needs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from stintworks.operators.enrichment import with_sector_speeds
from stintworks.operators.events import with_event_facts
from stintworks.operators.lap_filters import LapRules, green_laps
from stintworks.schemas import SPLIT_CLOCKS
from stintworks.sources.csv_files import CsvTexts
from stintworks.sources.tables import InputTables

# The named queries use a fixed as-of date so that their results do not depend on when they run.
AS_OF = date(2025, 7, 1)


def read_laps(tables: InputTables, *duration_columns: str) -> DataFrame:
    """Read laps with ``lap_time`` and any additional ``duration_columns`` parsed to microseconds."""
    return tables.typed("laps", ["lap_time", *duration_columns])


def read_telemetry(tables: InputTables) -> DataFrame:
    """Read telemetry with ``session_time`` parsed to microseconds."""
    return tables.typed("telemetry", ["session_time"])


def read_laps_with_events(tables: InputTables, *duration_columns: str) -> DataFrame:
    """Return ``read_laps`` joined with event attributes."""
    return with_event_facts(
        read_laps(tables, *duration_columns), tables.raw("race_events")
    )


def read_laps_with_speeds(tables: InputTables, *duration_columns: str) -> DataFrame:
    """Return ``read_laps`` enriched with the three sector speeds."""
    return with_sector_speeds(
        read_laps(tables, *SPLIT_CLOCKS, *duration_columns), read_telemetry(tables)
    )


def read_laps_with_events_and_speeds(
    tables: InputTables, *duration_columns: str
) -> DataFrame:
    """Return ``read_laps`` enriched with event attributes and sector speeds."""
    return with_event_facts(
        read_laps_with_speeds(tables, *duration_columns), tables.raw("race_events")
    )


def read_green_laps_with_speeds(
    tables: InputTables, *duration_columns: str
) -> DataFrame:
    """Read green-flag laps with event attributes and sector speeds, filtering first to avoid aggregating other laps' telemetry."""
    green_laps_df = green_laps(
        read_laps(tables, *SPLIT_CLOCKS, *duration_columns), LapRules(since=None)
    )
    return with_event_facts(
        with_sector_speeds(green_laps_df, read_telemetry(tables)),
        tables.raw("race_events"),
    )


def read_results(tables: InputTables) -> DataFrame:
    """Read typed results without the race and qualifying time columns."""
    return tables.typed("race_results", durations=[])


def read_lake_files(tables: InputTables) -> CsvTexts:
    """Read the raw CSV files stored in the ``lake_files`` table."""
    return CsvTexts(tables.raw("lake_files"))
