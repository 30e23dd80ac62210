"""Data quality checks for telemetry coverage and consistency against lap timing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.functions.durations import MICROS_PER_SECOND
from stintworks.functions.expressions import (
    explode_rows,
    case_when,
    literal,
    named_columns,
)
from stintworks.functions.names import to_folder_name, restore_event_name
from stintworks.functions.numbers import round_float_noise
from stintworks.operators.frames import union_by_name
from stintworks.operators.sectors import (
    IN_SECTOR,
    LAP_VERSION_KEY,
    VERSION_GROUP_KEY,
    join_versions,
    lap_samples,
    lap_versions,
)
from stintworks.partitioning import prepare_for_skew_join
from stintworks.schemas import EVENT_KEY, SECTORS, TELEMETRY_FILE_KEY

_FOLDER_KEY = ["race_year", "event_dir"]
_RACE_LAP_KEY = [*EVENT_KEY, "event_dir", "driver", "lap_number"]
_GAP_LEVELS = {"event": _FOLDER_KEY, "driver": TELEMETRY_FILE_KEY, "lap": _RACE_LAP_KEY}


def circuit_coverage(
    laps: DataFrame, telemetry: DataFrame, season: int | None = None
) -> DataFrame:
    """Classify each event as having laps, telemetry or both, and add the season's event count for that category.

    Covers all seasons unless ``season`` is given.
    """
    lap_events = (
        laps.select(*EVENT_KEY)
        .distinct()
        .select("*", *named_columns(event_dir=to_folder_name("event_name")))
    )
    telemetry_events = (
        telemetry.select(*_FOLDER_KEY)
        .distinct()
        .select("*", *named_columns(sampled="true"))
    )
    coverage = case_when(
        {"telemetry_only": "count(event_name) = 0", "laps_only": "count(sampled) = 0"},
        "both",
    )
    events = (
        union_by_name([lap_events, telemetry_events])
        .groupBy(*_FOLDER_KEY)
        .agg(
            *named_columns(
                event_name=f"coalesce(min(event_name), {restore_event_name('event_dir')})",
                coverage=coverage,
            )
        )
    )
    if season is not None:
        events = events.filter(F.col("race_year") == season)
    totals = events.groupBy("race_year", "coverage").agg(
        *named_columns(season_total="count(event_name)")
    )
    # Safe to broadcast: at most three rows per season.
    return events.join(F.broadcast(totals), ["race_year", "coverage"]).select(
        *events.columns, "season_total"
    )


def telemetry_gaps(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Find race laps with missing telemetry, reporting each gap at the coarsest level that explains it.

    The levels are ``event``, ``driver``, ``lap`` and ``sector``; columns finer than the reported level are null.
    """
    versions = lap_versions(laps)
    split_cols = ["split1_us", "split2_us"]
    has_samples = {
        1: "min(session_time) < coalesce(split1_us, max(session_time))",
        2: "min(if(session_time < split1_us, NULL, session_time)) < coalesce(split2_us, max(session_time))",
        3: "max(session_time) >= coalesce(split2_us, 0)",
    }
    # Keep unmatched samples (with a null event name), since they still show that a driver and event have telemetry.
    sector_coverage = (
        join_versions(telemetry, versions, "left")
        .groupBy(*_RACE_LAP_KEY, *split_cols)
        .agg(
            *named_columns(
                **{
                    f"fills_{sector}": f"({condition}) IS TRUE"
                    for sector, condition in has_samples.items()
                }
            )
        )
    )
    empty_sectors = ", ".join(
        f"if(bool_and(fills_{sector}), NULL, {sector}L)" for sector in SECTORS
    )
    level_coverage = (
        sector_coverage.select("*", _explode_gap_levels())
        .groupBy("level", "place")
        .agg(*named_columns(empty_sectors=f"array_compact(array({empty_sectors}))"))
    )
    is_missing = {
        level: f"bool_or(level = '{level}' AND empty_sectors IS NULL)"
        for level in _GAP_LEVELS
    }
    return (
        versions.select(*_RACE_LAP_KEY)
        .distinct()
        .select("*", _explode_gap_levels())
        .join(prepare_for_skew_join(level_coverage), ["level", "place"], "left")
        .groupBy(*_RACE_LAP_KEY)
        .agg(
            *named_columns(
                gap_level=case_when(is_missing, "sector"),
                sectors="max(if(level = 'lap', empty_sectors, NULL))",
            )
        )
        .filter("gap_level != 'sector' OR size(sectors) > 0")
        .select(
            "gap_level",
            *EVENT_KEY,
            *named_columns(
                driver="if(gap_level = 'event', NULL, driver)",
                lap_number="if(gap_level IN ('event', 'driver'), NULL, lap_number)",
                sector="explode_outer(sectors)",
            ),
        )
        .distinct()
    )


def _explode_gap_levels() -> Column:
    """Explode a lap into one row per ``level``, with that level's join keys in the ``place`` struct."""

    def build_key_struct(keys: Sequence[str]) -> str:
        return (
            "struct("
            + ", ".join(
                f"if({key in keys}, {key}, NULL) AS {key}" for key in _RACE_LAP_KEY
            )
            + ")"
        )

    return explode_rows(
        {"level": literal(level), "place": build_key_struct(keys)}
        for level, keys in _GAP_LEVELS.items()
    )


def validate_sectors(
    laps: DataFrame, telemetry: DataFrame, tolerance_seconds: float = 5
) -> DataFrame:
    """Compare the time span of each sector's samples with its recorded sector time, and reconcile the distances.

    ``distance_excess`` is the sum of the three sector distances minus the lap distance: positive where sectors overlap,
    negative where there are gaps between them.
    """

    def range_expr(value: str) -> str:
        return f"max({value}) - min({value})"

    def distance_expr(condition: str) -> str:
        return f"coalesce({range_expr(f'if({condition}, distance, NULL)')}, 0)"

    expected_times = {
        f"expected_{sector}": f"min(sector{sector}_time)" for sector in SECTORS
    }
    spans = {
        f"span_{sector}": range_expr(f"if({in_sector}, session_time, NULL)")
        for sector, in_sector in IN_SECTOR.items()
    }
    distance_excess = (
        " + ".join(map(distance_expr, IN_SECTOR.values()))
        + " - "
        + distance_expr("session_time IS NOT NULL")
    )
    sector_rows = explode_rows(
        {"sector": f"{n}L", "span_us": f"span_{n}", "expected_us": f"expected_{n}"}
        for n in SECTORS
    )
    status_expr = case_when(
        {
            "no_samples": "span_us IS NULL",
            "untimed": "expected_us IS NULL",
            "mismatch": f"abs(span_us - expected_us) > {round(tolerance_seconds * MICROS_PER_SECOND)}",
        },
        otherwise="ok",
    )
    return (
        lap_samples(telemetry, lap_versions(laps, **expected_times), ["distance"])
        .filter("last_us IS NOT NULL")
        .groupBy(*VERSION_GROUP_KEY, *expected_times)
        .agg(
            *named_columns(**spans, distance_excess=round_float_noise(distance_excess))
        )
        .select("*", sector_rows)
        .select(
            *LAP_VERSION_KEY,
            "sector",
            "span_us",
            "expected_us",
            *named_columns(verdict=status_expr),
            "distance_excess",
        )
    )
