"""Tests for the files written by the extraction jobs."""

from __future__ import annotations

import csv
import logging
import shutil
from datetime import date, datetime

import pytest

from stintworks.jobs import extract
from stintworks.operators.enrichment import SECTOR_SPEEDS
from stintworks.plans import plain_sql
from stintworks.sources import headers
from stintworks.sources.csv_datasets import CsvLake
from stintworks.sources.tables import InputTables
from stintworks.sources.versions import PendingCommit
from tests.support import (
    RACE_DAY,
    assert_same_rows,
    format_duration,
    get_input_files,
    collect_sorted_rows,
    write_tables,
)

AS_OF = date(2025, 1, 1)
NEXT_SEASON = {"race_year": 2024, "event_name": "São d'Or/Sul 100%"}

# Synthetic values that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_TEXTS = [
    " padded ",
    'a, "b"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "#hash",
    "null",
    "Zítö ☂",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    lap = {
        "lap_start_time": format_duration(0),
        "lap_end_time": format_duration(90),
        "lap_start_date": datetime(2023, 3, 12, 2, 30, 0, 1),
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"),
        race_events=[{}, {}, {**NEXT_SEASON, "event_date": date(2024, 5, 5)}],
        laps=[
            *(
                {**lap, "team": text, "lap_time": text, "speed_i1": 0.1 + 0.2}
                for text in EDGE_CASE_TEXTS
            ),
            {**lap, "driver": "BBB", "driver_number": 2},
            {**lap, "session_name": "Qualifying"},
            {**lap, **NEXT_SEASON},
        ],
        car_feed=[
            {**race, "session_time": format_duration(second)}
            for race in ({}, NEXT_SEASON)
            for second in (30, 10, 20, 90)
        ],
    )
    return InputTables(spark, data_dir)


def snapshot_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.csv")}


def test_season_lake_round_trips_and_overwrites_only_selected_seasons(
    spark, tables, tmp_path
):
    extract.extract_season_lake(tables, None, AS_OF, str(tmp_path))
    assert {path.name for path in (tmp_path / "2023").iterdir()} == {
        "events",
        "sessions",
        "laps",
        "telemetry",
    }
    for name, expected_df in extract.build_lake_datasets(tables, AS_OF).items():
        written_df = extract.read_season_lake(spark, str(tmp_path), name, [2023, 2024])
        assert written_df.dtypes == expected_df.dtypes
        assert_same_rows(
            collect_sorted_rows(written_df), collect_sorted_rows(expected_df)
        )

    other_season_mtimes = snapshot_mtimes(tmp_path / "2024")
    report = extract.extract_season_lake(tables, [2023], RACE_DAY, str(tmp_path))
    assert collect_sorted_rows(report) == [(2023, "events", 1, 1)]
    assert extract.read_season_lake(spark, str(tmp_path), "laps", [2023]).isEmpty()
    assert snapshot_mtimes(tmp_path / "2024") == other_season_mtimes


def test_all_seasons_lake_skips_empty_datasets(tables, tmp_path):
    report = extract.extract_all_seasons_lake(tables, [2024], AS_OF, str(tmp_path))
    assert collect_sorted_rows(report) == [
        (*NEXT_SEASON.values(), "Race", True, 1, 0, 0, 0, 3)
    ]
    assert {path.name for path in tmp_path.iterdir()} == {
        "_manifests",
        "events",
        "sessions",
        "laps",
        "telemetry",
    }


def test_master_laps_are_written_only_when_non_empty(spark, tables, tmp_path):
    path = tmp_path / "master"
    extract.export_master_laps(tables, [2019], AS_OF, str(path))
    assert not path.exists()
    extract.export_master_laps(tables, None, AS_OF, str(path))
    master_df = extract.export_master_laps(tables, [2023], AS_OF, str(path))
    written_df = CsvLake(spark, str(path)).read(extract.MASTER_LAPS, master_df.schema)
    assert_same_rows(collect_sorted_rows(written_df), collect_sorted_rows(master_df))
    assert {
        file.read_text().split("\n")[0] for file in get_input_files(written_df)
    } == {",".join(master_df.columns)}


def test_empty_rerun_warns_and_preserves_master_laps(tables, tmp_path, caplog):
    extract.export_master_laps(tables, [2023], AS_OF, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    with caplog.at_level(logging.WARNING):
        extract.export_master_laps(tables, [2019], AS_OF, str(tmp_path))
    assert (
        set(tmp_path.rglob("*")) == paths_before
        and "No race lap qualifies" in caplog.text
    )


def export_wide_laps(tables, seasons, _as_of, lake, heading):
    return extract.export_wide_laps(tables, seasons, lake, heading)


@pytest.mark.parametrize(
    ("export", "dataset"),
    [
        (extract.extract_season_lake, "laps"),
        (extract.extract_all_seasons_lake, "laps"),
        (extract.export_master_laps, extract.MASTER_LAPS),
        (export_wide_laps, extract.ENRICHED_LAPS),
    ],
)
def test_export_uses_custom_headers_and_failed_reruns_preserve_output(
    spark, tables, tmp_path, monkeypatch, export, dataset
):
    lake = CsvLake(spark, str(tmp_path / "lake"))
    ddl = "team string, speed_i1 double, race_year bigint"
    header_mapper = headers.make_header_mapper(
        {dataset: {"team": 'Écurie, "officielle".'}}, headers.camel_case
    )
    export(tables, [2023], AS_OF, lake.path, header_mapper)
    (written_dataset,) = lake.datasets(dataset)
    assert {'Écurie, "officielle".', "Year", "SpeedST"} < set(
        lake.header(written_dataset)
    )
    rows = collect_sorted_rows(lake.read(dataset, ddl))
    mtimes = snapshot_mtimes(tmp_path)
    assert {(text, 0.1 + 0.2, 2023) for text in EDGE_CASE_TEXTS} < set(rows)

    corrupt_dir = shutil.copytree(tables.folder, tmp_path / "damaged")
    (corrupt_dir / "laps.parquet").write_text("made up: not Parquet")
    with pytest.raises(Exception, match="laps.parquet"):
        export(
            InputTables(spark, str(corrupt_dir)),
            [2023],
            AS_OF,
            lake.path,
            header_mapper,
        )

    def interrupt_commit(*_, **__):
        raise KeyboardInterrupt

    monkeypatch.setattr(PendingCommit, "commit", interrupt_commit)
    with pytest.raises(KeyboardInterrupt):
        export(tables, None, AS_OF, lake.path, header_mapper)
    assert (
        collect_sorted_rows(lake.read(dataset, ddl)) == rows
        and snapshot_mtimes(tmp_path) == mtimes
    )


def test_rejects_duplicate_headers(tables, tmp_path):
    conflicting_mapper = headers.make_header_mapper(
        {"laps": {"team": "DRIVER"}, "telemetry": {"rpm": "speed"}}
    )
    for export in (extract.extract_all_seasons_lake, extract.export_race_telemetry):
        with pytest.raises(ValueError, match="same heading"):
            export(tables, None, AS_OF, str(tmp_path), conflicting_mapper)
    assert list(tmp_path.iterdir()) == []


def test_does_not_overwrite_directory_with_unrelated_files(tables):
    with pytest.raises(FileExistsError):
        extract.export_master_laps(tables, None, AS_OF, tables.folder)
    assert tables.exists("laps")
