"""Tests for calendar operators, data quality checks and approximate aggregates."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from stintworks.operators import events, quality, telemetry_checks
from stintworks.operators.frames import union_by_name, with_constant_columns
from stintworks.plans import pit_stops, reports
from stintworks.plans.quality import approx_telemetry_profile
from stintworks.schemas import TELEMETRY, WEATHER
from stintworks.sources.tables import normalise_types
from tests.support import RACE_DAY, raw, collect_sorted_rows, run_sql


def test_normalise_types_converts_nan_to_null_and_is_idempotent(spark):
    weather_df = raw(
        spark, "weather", [{"session_time": "00:00:01", "air_temp": float("nan")}]
    )
    normalised_twice_df = normalise_types(normalise_types(weather_df, WEATHER), WEATHER)
    assert collect_sorted_rows(normalised_twice_df, "session_time", "air_temp") == [
        (1_000_000, None)
    ]


def test_unions_sessions_by_column_name(spark):
    race_df = with_constant_columns(
        spark.createDataFrame([(1, 90.0)], "lap int, seconds double"),
        session_name="Race",
    )
    sprint_df = with_constant_columns(
        spark.createDataFrame([("SOFT", 2)], "compound string, lap int"),
        session_name="Sprint",
    )
    union_df = union_by_name(
        [race_df, sprint_df, race_df], lead_columns=["lap", "absent", "compound"]
    )
    assert union_df.columns == ["lap", "compound", "session_name", "seconds"]
    assert collect_sorted_rows(union_df) == [
        (1, None, "Race", 90.0),
        (1, None, "Race", 90.0),
        (2, "SOFT", "Sprint", None),
    ]


def test_duplicate_session_uses_first_slot_even_with_null_start_time(spark):
    start_time = datetime(2023, 5, 7, 13)
    tomorrow = RACE_DAY + timedelta(days=1)
    calendar = [
        {
            "session1": "Sprint Qualifying",
            "session3": "Race",
            "session5_date_utc": start_time,
        },
        {"event_name": "Test Days", "event_format": "testing"},
        {"event_name": "Not Yet", "event_date": tomorrow},
    ]
    index_df = events.session_index(
        raw(spark, "race_events", calendar * 2), as_of=tomorrow
    )
    assert collect_sorted_rows(
        index_df, "event_name", "session_name", "session_date"
    ) == [("Test Grand Prix", "Race", None)]


def test_event_slugs_reports_collisions(spark):
    laps_df = raw(
        spark, "laps", [{"event_name": name} for name in ("São A/B", "São A B")]
    )
    assert collect_sorted_rows(
        events.event_slugs(laps_df),
        "event_name",
        "event_dir",
        "round_trips",
        "names_in_dir",
    ) == [
        ("São A B", "São_A_B", True, 2),
        ("São A/B", "São_A_B", False, 2),
    ]


def test_circuit_coverage_reports_telemetry_only_season(spark):
    laps_df = raw(spark, "laps", [{}])
    telemetry_df = raw(spark, "telemetry", [{"race_year": 2024}])
    coverage_df = telemetry_checks.circuit_coverage(laps_df, telemetry_df, season=2024)
    assert collect_sorted_rows(coverage_df) == [
        (2024, "Test_Grand_Prix", "Test Grand Prix", "telemetry_only", 1)
    ]


def test_profile_columns_handles_numeric_edge_cases_and_empty_tables(spark):
    schema = "big bigint, zero double, endless double, flag boolean, text string"
    rows = [
        (2**53, 0.0, 1.0, True, "a"),
        (2**53 + 1, -0.0, np.inf, None, "b"),
        (None, np.nan, 1.0, False, "c"),
    ]
    tables = {
        "odd": spark.createDataFrame(rows, schema),
        "void": spark.createDataFrame([], "x double"),
    }
    assert collect_sorted_rows(quality.profile_columns(tables).drop("data_type")) == [
        ("odd", "big", 1, 2, [2.0**53] * 2, None),
        ("odd", "endless", 0, 2, [1.0, float("inf")], False),
        ("odd", "flag", 1, 2, [0.0, 1.0], None),
        ("odd", "zero", 1, 1, [0.0], True),
        ("void", "x", 0, 0, [], None),
    ]


def assert_quantiles(estimates, probabilities, values, rank_error):
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        assert estimate in values
        assert (values < estimate).mean() <= probability + rank_error
        assert (values <= estimate).mean() >= probability - rank_error


def test_approx_speed_quantiles_are_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sql = "SELECT (race_year, driver), list(speed) FROM telemetry WHERE NOT isnan(speed) GROUP BY ALL"
    speeds = dict(run_sql(data_dir, sql).fetchall())
    for year, driver, count, *estimates in collect_sorted_rows(
        reports.approx_speed_quantiles(spark, data_dir)
    ):
        values = speeds.pop((year, driver))
        assert count == len(values)
        assert_quantiles(
            estimates, (1 / 3, 1 / 2, 2 / 3, 0.99), values, rank_error=0.002
        )
    assert not speeds


def test_pit_terciles_cover_every_race_and_season(spark, rough_dir):
    sql = """-- uses: race_entries
        SELECT race_year, event_name, list(first_pit_lap) FROM race_entries WHERE first_pit_lap IS NOT NULL
        GROUP BY race_year, ROLLUP (event_name)"""
    first_pit_laps = {
        (year, event): laps for year, event, laps in run_sql(rough_dir, sql).fetchall()
    }
    for year, event, count, *estimates in collect_sorted_rows(
        pit_stops.approx_pit_terciles(spark, rough_dir)
    ):
        values = first_pit_laps.pop((year, event))
        assert count == len(values)
        assert_quantiles(estimates, (1 / 3, 2 / 3), values, rank_error=0.01)
    assert not first_pit_laps


def test_approx_distinct_counts_are_within_five_percent(spark, rough_dir):
    sql = " UNION ALL ".join(
        f"SELECT race_year, '{name}', count(*), count(*) - count({name}), count(DISTINCT {name})"
        " FROM telemetry GROUP BY race_year"
        for name in TELEMETRY.without("race_year").types
    )
    exact_counts = sorted(run_sql(rough_dir, sql).fetchall())
    for actual, expected in zip(
        collect_sorted_rows(approx_telemetry_profile(spark, rough_dir)),
        exact_counts,
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert abs(actual[4] - expected[4]) <= max(2, 0.05 * expected[4])
