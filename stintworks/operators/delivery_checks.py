"""Pre-load validation of delivered files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.csv_fields import field_text, typed_value
from stintworks.functions.expressions import (
    case_when,
    literal,
    literal_list,
    named_columns,
)
from stintworks.schemas import DURATION, LAPS
from stintworks.sources.csv_files import CsvFiles, header_place
from stintworks.sources.deliveries import (
    LAKE_KINDS,
    broken_lake_files,
    lake_pattern,
    skipped_telemetry_files,
)
from stintworks.sources.headers import HeaderMapper, own_name

# Columns required by downstream jobs, for each kind of lake file.
EXPECTED_COLUMNS = {
    "events": {
        "event_name": "text",
        "country": "text",
        "circuit_location": "text",
        "official_event_name": "text",
        "event_format": "text",
        "event_date": "date",
    },
    "laps": {"event_name": "text", **dict.fromkeys(LAPS.durations, DURATION)},
    "results": {"race_time": DURATION},
    "weather": {"session_time": DURATION},
}

# Predicate for the ``verify_lake_schema`` rows that should block a load.
FAILED_CHECK = "finding != 'present' OR bad_values > 0"


def verify_lake_schema(
    delivery: CsvFiles, header_mapper: HeaderMapper = own_name
) -> DataFrame:
    """Report presence, non-null count and unparseable count for each expected column of each lake file."""
    pattern = lake_pattern(EXPECTED_COLUMNS)
    check_template = "struct('{}' AS column_name, '{}' AS expected_type, {} AS heading)"
    checks_by_kind = {
        kind: ", ".join(
            check_template.format(name, dtype, literal(header_mapper(kind, name)))
            for name, dtype in columns.items()
        )
        for kind, columns in EXPECTED_COLUMNS.items()
    }
    expected_columns = _array_for_kind_expr(pattern.group(2), checks_by_kind)
    check_with_index = (
        f"struct(e.column_name, e.expected_type, {header_place('e.heading')} AS place)"
    )
    is_unparseable = (
        f"CASE expected_type WHEN '{DURATION}' THEN {typed_value('text', DURATION)} IS NULL"
        f" WHEN 'date' THEN {typed_value('text', 'date')} IS NULL END"
    )
    counts = (
        delivery.records(
            pattern, checks=f"transform({expected_columns}, e -> {check_with_index})"
        )
        .select("file_path", "fields", F.inline_outer("checks"))
        .select(
            "file_path",
            "column_name",
            "expected_type",
            *named_columns(text=field_text("get(fields, place)")),
        )
        .groupBy("file_path", "column_name")
        .agg(
            *named_columns(
                filled="count(text)",
                bad=f"count_if(text IS NOT NULL AND {is_unparseable})",
            )
        )
    )
    finding_expr = case_when(
        {"broken": "problem IS NOT NULL", "present": "array_contains(header, heading)"},
        otherwise="missing",
    )
    return (
        delivery.files(pattern)
        .select("*", F.expr(f"inline({expected_columns})"))
        .select(
            "file_path",
            "column_name",
            "expected_type",
            *named_columns(finding=finding_expr),
        )
        .join(counts, ["file_path", "column_name"], "left")
        .select(
            *("file_path", "column_name", "expected_type", "finding"),
            *named_columns(
                filled_values="if(finding = 'present', coalesce(filled, 0), NULL)",
                bad_values="if(finding = 'present', coalesce(bad, 0), NULL)",
            ),
        )
    )


def detect_header_drift(
    delivery: CsvFiles,
    kinds: Iterable[str] = LAKE_KINDS,
    seasons: Sequence[int] | None = None,
    header_mapper: HeaderMapper = own_name,
) -> DataFrame:
    """Return lake files that are unreadable or whose header differs from the declared schema, with the differences."""
    pattern = lake_pattern(kinds, seasons)
    headers_by_kind = {
        kind: literal_list(header_mapper(kind, name) for name in schema.types)
        for kind, schema in LAKE_KINDS.items()
    }
    declared_header = _array_for_kind_expr(pattern.group(2), headers_by_kind)
    return (
        delivery.files(pattern)
        .select(
            "file_path",
            "problem",
            *named_columns(
                found="if(problem IS NULL, header, NULL)", declared=declared_header
            ),
        )
        .filter("NOT found <=> declared")
        .select(
            "file_path",
            "problem",
            *named_columns(
                missing_columns="array_join(array_except(declared, found), ',')",
                unknown_columns="array_join(array_except(found, declared), ',')",
                reordered="array_intersect(found, declared) != array_intersect(declared, found)",
            ),
        )
    )


def find_unreadable_files(
    delivery: CsvFiles,
    seasons: Sequence[int] | None = None,
    header_mapper: HeaderMapper = own_name,
) -> DataFrame:
    """Return the lake and telemetry files that the readers skip, with the reason in ``problem``."""
    return broken_lake_files(delivery, seasons).unionByName(
        skipped_telemetry_files(delivery, seasons, header_mapper)
    )


def _array_for_kind_expr(kind_expr: str, elements_by_kind: dict[str, str]) -> str:
    """Build a CASE expression that returns the array of elements for a file's kind."""
    branches = " ".join(
        f"WHEN {literal(kind)} THEN array({elements})"
        for kind, elements in elements_by_kind.items()
    )
    return f"CASE {kind_expr} {branches} END"
