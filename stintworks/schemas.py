"""Schemas and key columns of the input tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

# Event names recur every season, so every key starts with the season.
EVENT_KEY = ("race_year", "event_name")
SESSION_KEY = (*EVENT_KEY, "session_name")
LAP_KEY = (*SESSION_KEY, "driver", "lap_number")
STINT_KEY = (*EVENT_KEY, "driver", "stint")

# Telemetry identifies its event by directory name only.
TELEMETRY_FILE_KEY = ("race_year", "event_dir", "driver")
TELEMETRY_LAP_KEY = (*TELEMETRY_FILE_KEY, "lap_number")

SECTORS = (1, 2, 3)
SESSION_SLOTS = (1, 2, 3, 4, 5)

SECTOR_TIMES = ("sector1_time", "sector2_time", "sector3_time")
SPLIT_CLOCKS = ("sector1_session_time", "sector2_session_time")
PIT_CLOCKS = ("pit_in_time", "pit_out_time")
LAP_CLOCKS = ("lap_start_time", "lap_end_time")

# Logical type for durations: a string in the raw data, integer microseconds after parsing.
DURATION = "duration"


@dataclass(frozen=True)
class TableSchema:
    """An ordered mapping of column names to Spark type names or ``DURATION``."""

    types: Mapping[str, str]

    @classmethod
    def of(cls, columns: str) -> TableSchema:
        """Parse a schema from comma-separated ``name type`` pairs."""
        return cls(dict(column.split() for column in columns.split(",")))

    @property
    def durations(self) -> list[str]:
        return [name for name, dtype in self.types.items() if dtype == DURATION]

    @property
    def raw_ddl(self) -> str:
        """DDL for the raw table, with durations as strings."""
        return self._ddl("string")

    @property
    def typed_ddl(self) -> str:
        """DDL for the typed table, with durations in microseconds."""
        return self._ddl("bigint")

    def without(self, *names: str) -> TableSchema:
        return TableSchema(
            {name: dtype for name, dtype in self.types.items() if name not in names}
        )

    def with_text(self, names: Collection[str]) -> TableSchema:
        """Return a copy of the schema with the given columns typed as strings."""
        return TableSchema(
            {
                name: "string" if name in names else dtype
                for name, dtype in self.types.items()
            }
        )

    def _ddl(self, duration_type: str) -> str:
        return ", ".join(
            f"{name} {duration_type if dtype == DURATION else dtype}"
            for name, dtype in self.types.items()
        )


RACE_EVENTS = TableSchema.of("""
    race_year bigint, round_number bigint, country string, circuit_location string, official_event_name string,
    event_date date, event_name string, event_format string,
    session1 string, session1_date string, session1_date_utc timestamp_ntz,
    session2 string, session2_date string, session2_date_utc timestamp_ntz,
    session3 string, session3_date string, session3_date_utc timestamp_ntz,
    session4 string, session4_date string, session4_date_utc timestamp_ntz,
    session5 string, session5_date string, session5_date_utc timestamp_ntz,
    api_support boolean
    """)

LAPS = TableSchema.of("""
    lap_end_time duration, driver string, driver_number bigint, lap_time duration, lap_number bigint, stint bigint,
    pit_out_time duration, pit_in_time duration, sector1_time duration, sector2_time duration, sector3_time duration,
    sector1_session_time duration, sector2_session_time duration, sector3_session_time duration,
    speed_i1 double, speed_i2 double, speed_fl double, speed_st double, is_personal_best boolean,
    compound string, tyre_life bigint, fresh_tyre boolean, team string,
    lap_start_time duration, lap_start_date timestamp_ntz, track_status bigint, lap_position bigint,
    deleted boolean, deleted_reason string, is_filled_in boolean, is_accurate boolean,
    race_year bigint, event_name string, session_name string
    """)

TELEMETRY = TableSchema.of("""
    driver string, race_year bigint, event_dir string, sample_date timestamp_ntz, session_time duration,
    driver_ahead string, distance_to_driver_ahead double, lap_elapsed duration,
    rpm double, speed double, n_gear bigint, throttle double, brake boolean, drs bigint,
    sample_source string, distance double, relative_distance double, car_status string,
    x double, y double, z double, lap_number bigint
    """)

CAR_FEED = TableSchema.of("""
    race_year bigint, event_name string, session_name string, driver_number bigint,
    sample_date timestamp_ntz, session_time duration,
    rpm double, speed double, n_gear bigint, throttle double, brake boolean, drs bigint
    """)

RACE_RESULTS = TableSchema.of("""
    driver_number bigint, broadcast_name string, abbreviation string, driver_id string,
    team_name string, team_color string, team_id string, first_name string, last_name string, full_name string,
    headshot_url string, country_code string, final_position bigint, classified_position string, grid_position bigint,
    q1 duration, q2 duration, q3 duration, race_time duration, finish_status string, points double, laps_done bigint,
    race_year bigint, event_name string, session_name string
    """)

WEATHER = TableSchema.of("""
    session_time duration, air_temp double, humidity double, pressure double, rainfall boolean, track_temp double,
    wind_direction bigint, wind_speed double, race_year bigint, event_name string, session_name string
    """)

RACE_CONTROL = TableSchema.of("""
    sent_at timestamp_ntz, category string, message_body string, message_status string, flag_kind string,
    message_scope string, sector bigint, racing_number bigint, lap bigint,
    race_year bigint, event_name string, session_name string
    """)

LAKE_FILES = TableSchema.of("file_path string, file_text string")

TABLES = {
    "race_events": RACE_EVENTS,
    "laps": LAPS,
    "telemetry": TELEMETRY,
    "car_feed": CAR_FEED,
    "race_results": RACE_RESULTS,
    "weather": WEATHER,
    "race_control": RACE_CONTROL,
    "lake_files": LAKE_FILES,
}
