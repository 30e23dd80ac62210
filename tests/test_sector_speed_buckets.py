"""Tests that streaming sector speed buckets scale with lap count and that events in a bucket aggregate separately."""

from __future__ import annotations

from pathlib import Path

import pytest
from stintworks.sources.tables import InputTables
from stintworks.streaming import sector_speeds
from stintworks.streaming.runner import run_available_now
from tests.support import SECOND, format_duration, raw, collect_sorted_rows, typed


def test_small_events_share_buckets_and_are_aggregated_separately(spark, tmp_path):
    events = [f"E{n:03d}" for n in range(100)]
    output_dir = str(tmp_path / "out")
    splits = {"sector1_session_time": 10 * SECOND, "sector2_session_time": 20 * SECOND}
    laps_df = typed(
        spark, "laps", [{"event_name": event, **splits} for event in events]
    )
    input_tables = InputTables(spark, str(tmp_path / "in"))
    first_batch = {**dict.fromkeys(events, 100.0), "E002": None, "E003": None}
    for speeds in (
        first_batch,
        {"E000": 200.0, "E001": None, "E002": 50.0, "E003": None},
    ):
        samples = [
            {"event_dir": event, "session_time": format_duration(1), "speed": speed}
            for event, speed in speeds.items()
        ]
        raw(spark, "telemetry", samples).write.mode("append").parquet(
            f"{input_tables.folder}/telemetry.parquet"
        )
        run_available_now(
            sector_speeds.track_sector_speeds(
                input_tables.stream("telemetry"), laps_df, output_dir
            )
        )

    stored_df = sector_speeds.read_sector_speeds(spark, output_dir)
    assert collect_sorted_rows(
        stored_df, "event_name", "sample_count", "speed_avg", "speed_max", "speed_min"
    ) == [
        ("E000", 2, 150.0, 200.0, 100.0),
        ("E001", 2, 100.0, 100.0, 100.0),
        ("E002", 2, 50.0, 50.0, 50.0),
        ("E003", 2, None, None, None),
        *((event, 1, 100.0, 100.0, 100.0) for event in events[4:]),
    ]
    for table in ("lap_versions", "sector_speeds"):
        assert 1 < len(list(Path(output_dir, table).glob("bucket=*"))) <= 32
