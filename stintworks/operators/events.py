"""Calendar operators for events, sessions and event folder names."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stintworks.functions.expressions import literal_list, named_columns, window_clause
from stintworks.functions.names import to_folder_name, restore_event_name
from stintworks.operators.frames import union_by_name
from stintworks.partitioning import prepare_for_skew_join, allow_skew_split
from stintworks.schemas import EVENT_KEY, SESSION_KEY, SESSION_SLOTS

EVENT_ATTRIBUTES = (
    "country",
    "circuit_location",
    "official_event_name",
    "event_date",
    "event_format",
)
RACING_SESSIONS = ("Race", "Sprint")


def deduplicate_events(calendar: DataFrame) -> DataFrame:
    """Deduplicate the calendar by event key. Rows with the same key are identical, so an arbitrary one is kept."""
    return prepare_for_skew_join(calendar.dropDuplicates(list(EVENT_KEY)))


def championship_events(calendar: DataFrame) -> DataFrame:
    """Filter out pre-season testing events."""
    return calendar.filter("event_format != 'testing'")


def past_events(calendar: DataFrame, as_of: date) -> DataFrame:
    """Return championship events with a race date before ``as_of``."""
    return championship_events(calendar).filter(
        f"event_date < DATE '{as_of.isoformat()}'"
    )


def filter_to_calendar_sessions(
    rows: DataFrame, calendar: DataFrame, sessions: Sequence[str]
) -> DataFrame:
    """Filter rows to the given sessions of events in the calendar."""
    session_rows = rows.filter(f"session_name IN ({literal_list(sessions)})")
    return session_rows.join(calendar, list(EVENT_KEY), "semi").select(rows.columns)


def with_event_facts(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join ``EVENT_ATTRIBUTES`` from the calendar, with nulls for unmatched events. Preserves the row count."""
    return allow_skew_split(
        rows.join(
            deduplicate_events(calendar.select(*EVENT_KEY, *EVENT_ATTRIBUTES)),
            list(EVENT_KEY),
            "left",
        )
    )


def scheduled_sessions(calendar: DataFrame) -> DataFrame:
    """Unpivot session slots into one row per event and session name, with the first matching slot's UTC start."""
    session_names = (
        "array(" + ", ".join(f"session{slot}" for slot in SESSION_SLOTS) + ")"
    )
    start_times = (
        "array(" + ", ".join(f"session{slot}_date_utc" for slot in SESSION_SLOTS) + ")"
    )
    return (
        deduplicate_events(calendar)
        .select(
            "*",
            *named_columns(
                session_name=f"explode(array_distinct(array_compact({session_names})))"
            ),
        )
        .select(
            *SESSION_KEY,
            *named_columns(
                session_date=f"element_at({start_times}, int(array_position({session_names}, session_name)))"
            ),
            "round_number",
            "event_date",
        )
    )


def session_index(
    calendar: DataFrame, as_of: date, sessions: Sequence[str] = RACING_SESSIONS
) -> DataFrame:
    """Return the given sessions (races and sprints by default) of past events, with their start times."""
    return scheduled_sessions(past_events(calendar, as_of)).filter(
        f"session_name IN ({literal_list(sessions)})"
    )


def event_slugs(*dfs: DataFrame) -> DataFrame:
    """Map distinct event names to folder names and back, flagging round-trip mismatches and collisions."""
    return (
        union_by_name(df.select(*EVENT_KEY) for df in dfs)
        .distinct()
        .select("*", *named_columns(event_dir=to_folder_name("event_name")))
        .select(
            "*",
            *named_columns(
                restored_name=restore_event_name("event_dir"),
                round_trips=f"{restore_event_name('event_dir')} = event_name",
                names_in_dir=f"count(*) {window_clause('race_year', 'event_dir')}",
            ),
        )
    )
