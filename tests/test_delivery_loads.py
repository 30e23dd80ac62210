"""Tests for deliveries that are incomplete, malformed or use custom headers. All input files are synthetic."""

from __future__ import annotations
from statistics import mean

import pyarrow.parquet as pq
import pytest

from stintworks import cli
from stintworks.jobs.delivery_load import load_lake_delivery
from stintworks.plans import warehouse
from stintworks.sources.headers import camel_case, make_header_mapper, own_name
from tests import plain_csv
from tests.support import raw, typed

CUSTOM_HEADER_MAPPER = make_header_mapper(
    {
        "laps": {"driver": "Pilot", "is_filled_in": "Added"},
        "telemetry": {"speed": "km/h"},
    },
    camel_case,
)

COLUMNS = {
    "laps": (
        "event_name",
        "driver",
        "lap_number",
        "session_name",
        "sector1_session_time",
        "is_filled_in",
        "race_year",
    ),
    "events": (
        "event_name",
        "event_date",
        "country",
        "circuit_location",
        "official_event_name",
        "event_format",
    ),
    "weather": ("race_year", "session_time", "track_temp"),
    "telemetry": ("lap_number", "session_time", "speed"),
}
LAP_RECORD = "A GP,AAA,1,Race,00:00:30,True,2023"
EVENT_RECORD = "A GP,2023-05-07"
MALFORMED_FILES = {
    f"site{number}/lake/2023/weather_2023.csv": "" for number in range(15)
}


def make_delivery_files(site, season, header_mapper=own_name, **records):
    paths = {
        dataset: f"{site}/lake/{season}/{dataset}_{season}.csv" for dataset in records
    }
    paths["telemetry"] = f"{site}/telemetry/{season}/A_GP/telemetry_AAA.csv"
    headers = {
        dataset: ",".join(header_mapper(dataset, column) for column in COLUMNS[dataset])
        for dataset in records
    }
    return {
        paths[dataset]: "\n".join([headers[dataset], *lines])
        for dataset, lines in records.items()
    }


@pytest.mark.usefixtures("spark")
def test_verify_delivery_exits_with_error_on_failed_check(tmp_path):
    (tmp_path / "a/lake/2023").mkdir(parents=True)
    (tmp_path / "a/lake/2023/weather_2023.csv").write_text("Clock\n00:00:01\n")
    with pytest.raises(SystemExit, match="1 of 1 checks failed"):
        cli.main(["verify-delivery", str(tmp_path)])
    (tmp_path / "headings.json").write_text('{"weather": {"session_time": "Clock"}}')
    cli.main(
        [
            "verify-delivery",
            str(tmp_path),
            "--headings",
            str(tmp_path / "headings.json"),
        ]
    )


def parse_records(text, schema, required_columns):
    header, _ = plain_csv.parse_csv(text) or ([], [])
    records = (
        plain_csv.parse_typed_records(text, schema)
        if set(required_columns) <= set(header)
        else []
    )
    return [dict(zip(schema.types, record)) for record in records]
