"""Tests that jobs pass the wide lap table to its writer without a shuffle after sector metrics are joined."""

from __future__ import annotations

import re

import pytest

from stintworks import partitioning
from stintworks.jobs import extract
from stintworks.jobs.rebuild import Rebuild
from stintworks.operators.events import with_event_facts
from stintworks.sources.csv_datasets import CsvLake
from stintworks.sources.scratch import materialize
from stintworks.sources.stored_table import StoredTable
from stintworks.sources.tables import InputTables
from tests.support import (
    format_duration,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)


@pytest.fixture
def tables(spark, tmp_path):
    """Yield one season with a calendar and one without. Auto-broadcast is disabled to simulate large tables."""
    samples = [
        {"session_time": format_duration(second), "speed": 100.0} for second in range(3)
    ]
    folder = write_tables(
        tmp_path / "in",
        laps=[{}, {"race_year": 2022}],
        telemetry=samples,
        race_events=[{}],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield InputTables(spark, folder)


def has_shuffle_after_aggregation(df):
    downstream_plan, join, _ = get_executed_plan(df).partition(
        "SortMergeJoin [lap_hash"
    )
    return not join or "Exchange" in downstream_plan


def test_wide_lap_export_avoids_shuffle_after_aggregation(
    tables, tmp_path, monkeypatch
):
    shuffle_flags = []
    write_seasons = CsvLake.write_seasons

    def spy_materialize(df, path):
        shuffle_flags.append(has_shuffle_after_aggregation(df))
        return materialize(df, path)

    def spy_write_seasons(lake, datasets, heading):
        shuffle_flags.extend(
            "Exchange" in get_executed_plan(df) for df in datasets.values()
        )
        return write_seasons(lake, datasets, heading)

    monkeypatch.setattr(extract, "materialize", spy_materialize)
    monkeypatch.setattr(CsvLake, "write_seasons", spy_write_seasons)
    export_stats = extract.export_wide_laps(tables, None, str(tmp_path / "lake"))
    assert shuffle_flags == [False] * 3
    assert collect_sorted_rows(
        export_stats, "race_year", "dataset", "row_count", "column_count"
    ) == [
        (2022, "laps_enriched", 1, 85),
        (2023, "laps_enriched", 1, 85),
        (2023, "laps_enriched_final", 1, 90),
    ]


def test_calendar_over_size_limit_is_not_broadcast(tables):
    calendar = partitioning.broadcast_if_small(
        tables.raw("race_events"), limit_bytes=10
    )
    assert "Broadcast" not in get_executed_plan(
        with_event_facts(tables.raw("laps"), calendar)
    )


def test_rebuild_enrich_stage_avoids_shuffle_after_aggregation(
    tables, tmp_path, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        StoredTable, "replace", lambda table, df: captured_dfs.append(df)
    )
    Rebuild(tables, str(tmp_path / "out"), "2026-01-01T00:00:00").run("enrich")
    assert [has_shuffle_after_aggregation(df) for df in captured_dfs] == [False]


def test_rebuild_denormalize_stage_uses_only_broadcast_joins(
    tables, tmp_path, monkeypatch
):
    captured_dfs = []
    rebuild = Rebuild(tables, str(tmp_path / "out"), "2026-01-01T00:00:00")
    rebuild.run("enrich")
    monkeypatch.setattr(
        StoredTable, "replace", lambda table, df: captured_dfs.append(df)
    )
    rebuild.run("denormalize")
    (df,) = captured_dfs
    assert set(re.findall(r"\w+Join\b", get_executed_plan(df))) == {"BroadcastHashJoin"}
    assert collect_sorted_rows(df, "race_year", "country") == [(2023, "Testland")]
