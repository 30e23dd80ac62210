"""Mappings from column names to CSV headers. Timing feed exports use PascalCase: ``LapTime`` for ``lap_time``."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping

# Maps a file kind (or dataset name) and an internal column name to a CSV header.
HeaderMapper = Callable[[str, str], str]

# Headers that cannot be derived from the column name, by file kind.
_HEADER_OVERRIDES = {
    "events": {"circuit_location": "Location", "api_support": "F1ApiSupport"},
    "laps": {
        "lap_end_time": "Time",
        "speed_fl": "SpeedFL",
        "speed_st": "SpeedST",
        "lap_position": "Position",
        "is_filled_in": "FastF1Generated",
    },
    "results": {
        "final_position": "Position",
        "race_time": "Time",
        "finish_status": "Status",
        "laps_done": "Laps",
    },
    "weather": {"session_time": "Time"},
    "race_control": {
        "sent_at": "Time",
        "message_body": "Message",
        "message_status": "Status",
        "flag_kind": "Flag",
        "message_scope": "Scope",
    },
    "telemetry": {
        "sample_date": "Date",
        "lap_elapsed": "Time",
        "rpm": "RPM",
        "n_gear": "nGear",
        "drs": "DRS",
        "sample_source": "Source",
        "car_status": "Status",
    },
}

# The event-time columns of the lap, result, weather and message tables.
_TIME_COLUMNS = ("lap_end_time", "race_time", "session_time", "sent_at")


def own_name(_kind: str, column: str) -> str:
    return column


def camel_case(kind: str, column: str) -> str:
    """Return the timing feed's header for a column. Lap datasets such as ``laps_enriched`` use the ``laps`` mapping."""
    return _HEADER_OVERRIDES.get("laps" if "laps" in kind.split("_") else kind, {}).get(
        column
    ) or _column_to_pascal_case(column)


def pascal_case_header(_kind: str, column: str) -> str:
    """Return a dataset-independent PascalCase header, with ``Year`` for the season and ``Time`` for the event time."""
    return "Time" if column in _TIME_COLUMNS else _column_to_pascal_case(column)


def make_header_mapper(
    overrides: Mapping[str, Mapping[str, str]], fallback: HeaderMapper = own_name
) -> HeaderMapper:
    """Build a mapper from header overrides keyed by file kind and column, such as ``{"laps": {"driver": "Pilot"}}``."""
    return lambda kind, column: overrides.get(kind, {}).get(column) or fallback(
        kind, column
    )


def resolve_headers(
    kind: str, columns: Iterable[str], header_mapper: HeaderMapper
) -> dict[str, str]:
    """Map each column to its header. Raises ``ValueError`` on duplicate headers (case-insensitive)."""
    header_map = {column: header_mapper(kind, column) for column in columns}
    header_counts = Counter(header.lower() for header in header_map.values())
    if duplicates := {
        column: header
        for column, header in header_map.items()
        if header_counts[header.lower()] > 1
    }:
        raise ValueError(f"Columns of {kind} would have the same heading: {duplicates}")
    return header_map


def _column_to_pascal_case(column: str) -> str:
    return (
        "Year"
        if column == "race_year"
        else "".join(word.capitalize() for word in column.split("_"))
    )
