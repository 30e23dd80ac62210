"""Standard-library reference parser for individual delivered CSV files, used to validate the Spark readers."""

from __future__ import annotations

import csv
import re
from datetime import date, datetime

from stintworks.schemas import DURATION, TableSchema

LAKE_FILE_PATTERN = re.compile(
    r"[^/]+/lake/(\d{4})/(events|laps|results|weather|race_control)_\1\.csv"
)
TELEMETRY_FILE_PATTERN = re.compile(
    r"[^/]+/telemetry/(\d{4})/([^/]+)/telemetry_([^/]+)\.csv"
)


def parse_csv(text: str) -> tuple[list[str], list[list[str]]] | None:
    """Return the header and records of a CSV file, or None if it is empty or malformed."""
    try:
        rows = [
            next(csv.reader([line], strict=True))
            for line in re.split(r"\r?\n", text)
            if line
        ]
    except csv.Error:
        return None
    if (
        not rows
        or len(set(rows[0])) < len(rows[0])
        or max(map(len, rows)) > len(rows[0])
    ):
        return None
    return rows[0], rows[1:]


def parse_typed_records(text: str, schema: TableSchema) -> list[tuple]:
    header, records = parse_csv(text) or ([], [])
    rows = (dict(zip(header, record)) for record in records)
    return [
        tuple(
            parse_typed_value(row.get(name), dtype)
            for name, dtype in schema.types.items()
        )
        for row in rows
    ]


def parse_typed_value(text: str | None, dtype: str) -> object:
    parsers = {
        "string": str,
        DURATION: micros,
        "boolean": {"True": True, "False": False}.get,
        "bigint": lambda value: int(value.removesuffix(".0")),
        "double": float,
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
    }
    try:
        return parsers[dtype](text) if text else None
    except ValueError:
        return None


def micros(text: str) -> int | None:
    match = re.fullmatch(
        r" *(?:(\d{1,5}) days )?(\d\d):(\d\d):(\d\d)(?:\.(\d+))? *", text, re.ASCII
    )
    if not match:
        return None
    days, hours, minutes, seconds = (int(part or 0) for part in match.groups()[:4])
    return (((days * 24 + hours) * 60 + minutes) * 60 + seconds) * 10**6 + int(
        (match[5] or "")[:6].ljust(6, "0")
    )


def strip_day_prefix(text: str) -> str:
    match = re.match(r" *0 days (\d\d:\d\d:\d\d(?:\.\d+)?)", text)
    return match[1] if match else text
