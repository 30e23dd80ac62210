"""Smoke tests, using minimal inputs, for CLI commands not covered by the warehouse pipeline tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from stintworks import cli
from stintworks.plans.catalogue import get_queries_by_name
from stintworks.streaming.season_totals import get_totals_table
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    return write_tables(
        data_dir, race_events=[{}], laps=[{}], race_results=[{"final_position": 1}]
    )


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        ("query laps_per_season {tables}", "2023"),
        ("check-coverage {tables} --seasons 2023", "laps_only"),
        ("export-laps {tables} {out} --as-of 2024-01-01", "Test Grand Prix"),
        ("master-data {tables} {out}", "loaded"),
        ("check-timing {tables} {out}", "Test Grand Prix,AAA,1,0"),
        ("enrich-files {tables} {tables} {out}", "2023,1"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_command_prints_report(tables, tmp_path, capsys, arguments, shown):
    cli.main(
        [argument.format(tables=tables, out=tmp_path) for argument in arguments.split()]
    )
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    ("commands", "shown"),
    [
        (
            "export-lake {tables} {out}/a --camel-case; load-lake {out}/a {out}/b; laps {out}/b --seasons 2023",
            "AAA",
        ),
        ("store-telemetry {tables} {out} --buckets 2; enrich-stored {out}", "AAA"),
        (
            "store-telemetry {tables} {out}/store --buckets 2; refresh-enriched {out}/store {out}/laps",
            ",new,0,",
        ),
        (
            "export-laps {tables} {out}; export-laps {tables} {out}; superseded {out}",
            "master_laps/v000001-",
        ),
    ],
)
@pytest.mark.usefixtures("spark")
def test_command_reads_upstream_output(tables, tmp_path, capsys, commands, shown):
    for command in commands.split(";"):
        capsys.readouterr()
        cli.main(
            [
                argument.format(tables=tables, out=tmp_path)
                for argument in command.split()
            ]
        )
    assert shown in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_warns_when_output_is_truncated(tables, capsys):
    cli.main(["query", "null_audit", tables, "--rows", "2"])
    captured = capsys.readouterr()
    assert (
        len(captured.out.splitlines()) == 3 and "more than these 2 rows" in captured.err
    )


def test_stream_processes_available_data_and_stops(spark, tables, tmp_path):
    cli.main(["stream", "season-totals", tables, str(tmp_path), "--buckets", "2"])
    assert collect_sorted_rows(
        get_totals_table(spark, str(tmp_path)).read(), "driver_code", "wins"
    ) == [("AAA", 1)]


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "lap_count", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert [
        name for name in get_queries_by_name() if f"| `{name}` |" not in query_docs
    ] == []
