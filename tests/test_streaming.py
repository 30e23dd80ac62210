"""Tests that streaming jobs match batch results regardless of micro-batching, arrival order and restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from stintworks.sources.tables import InputTables
from stintworks.streaming import (
    season_totals,
    sector_speeds,
    stint_tracker,
    telemetry_ingest,
)
from stintworks.streaming.runner import run_available_now, checkpoint_path
from tests.support import (
    SECOND,
    assert_matches_sql,
    format_duration,
    raw,
    collect_sorted_rows,
    typed,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run_with_a_stop(spark, rough_dir, tmp_path, out):
    """Run a job on randomly ordered input in two parts, deleting the first checkpoint commit to force a replay."""

    def run(table_names, job):
        input_tables = InputTables(spark, str(tmp_path / "in"))
        for part in (0, 1):
            for name in table_names:
                table = pq.read_table(f"{rough_dir}/{name}.parquet")
                shuffled_indices = np.random.default_rng(11).permutation(len(table))
                folder = tmp_path / "in" / f"{name}.parquet"
                folder.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    table.take(shuffled_indices[part::2]),
                    folder / f"part-{part}.parquet",
                )
            run_available_now(
                job(
                    *(
                        input_tables.stream(name, files_per_batch=1)
                        for name in table_names
                    )
                )
            )
            if part == 0:
                for commit in Path(checkpoint_path(out), "commits").iterdir():
                    commit.unlink()

    return run


def test_stint_tracker(spark, rough_dir, out, run_with_a_stop):
    run_with_a_stop(["laps"], lambda laps: stint_tracker.track_stints(laps, out))
    assert_matches_sql(
        stint_tracker.get_stint_table(spark, out).read(),
        "stream_stint_tracker",
        rough_dir,
    )


def test_season_totals(spark, rough_dir, out, run_with_a_stop):
    run_with_a_stop(
        ["race_results"],
        lambda results: season_totals.track_season_totals(results, out),
    )
    assert_matches_sql(
        season_totals.get_totals_table(spark, out).read(),
        "stream_season_totals",
        rough_dir,
    )


@pytest.mark.parametrize("penalty_first", [False, True])
def test_penalty_replaces_win_regardless_of_arrival_order(
    spark, tmp_path, out, penalty_first
):
    results = [
        {"final_position": 1, "points": 25.0},
        {"final_position": 4, "points": None},
    ]
    input_tables = InputTables(spark, str(tmp_path / "in"))
    for result in reversed(results) if penalty_first else results:
        raw(spark, "race_results", [result] * 2).write.mode("append").parquet(
            f"{input_tables.folder}/race_results.parquet"
        )
        run_available_now(
            season_totals.track_season_totals(input_tables.stream("race_results"), out)
        )
    assert collect_sorted_rows(season_totals.get_totals_table(spark, out).read()) == [
        ("AAA", 2023, 1, 0, 0, 0.0, 4.0)
    ]


@pytest.mark.parametrize("job", ["ingest", "speeds", "stints"])
def test_single_event_batch_skips_files_of_other_events(spark, tmp_path, out, job):
    events = [f"E{number}" for number in range(12)]
    splits = {"sector1_session_time": 10 * SECOND, "sector2_session_time": 20 * SECOND}
    laps = typed(spark, "laps", [{"event_name": event, **splits} for event in events])
    name = "laps" if job == "stints" else "telemetry"
    input_tables = InputTables(spark, str(tmp_path / "in"))

    def append_batch(event_names, number):
        samples = [
            {"event_dir": event, "session_time": format_duration(number)}
            for event in event_names
        ]
        rows = (
            [{"event_name": event, "lap_number": number} for event in event_names]
            if name == "laps"
            else samples
        )
        raw(spark, name, rows).coalesce(1).write.mode("append").parquet(
            f"{input_tables.folder}/{name}.parquet"
        )

    append_batch(events, 1)
    build_writer, read_output = {
        "ingest": (
            telemetry_ingest.ingest_telemetry,
            lambda: telemetry_ingest.summarise_ingest(spark, out),
        ),
        "speeds": (
            lambda df, folder: sector_speeds.track_sector_speeds(df, laps, folder),
            lambda: sector_speeds.read_sector_speeds(spark, out),
        ),
        "stints": (
            stint_tracker.track_stints,
            lambda: stint_tracker.get_stint_table(spark, out).read(),
        ),
    }[job]
    query = build_writer(input_tables.stream(name), out).start()
    try:
        query.processAllAvailable()
        files = Path(out).glob("*/bucket=*/**/*.parquet")
        other_event_files = {
            file: file.read_bytes()
            for file in files
            if "E0" not in str(pq.ParquetFile(file).read())
        }
        for file in other_event_files:
            file.write_text("made up: damaged, so that reading it would fail")
        append_batch(["E0"], 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(other_event_files) >= 11
    for file, content in other_event_files.items():
        assert file.read_text().startswith("made up")
        file.write_bytes(content)
    count_column = {
        "ingest": "stored_samples",
        "speeds": "sample_count",
        "stints": "laps_seen",
    }[job]
    assert collect_sorted_rows(read_output(), count_column) == [(1,)] * 11 + [(2,)]
