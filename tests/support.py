"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stintworks.plans import plain_sql
from stintworks.schemas import DURATION, TABLES

SECOND = 1_000_000

# All data built by the tests is synthetic, including events, drivers, teams and deliberately corrupted values.
RACE = {"race_year": 2023, "event_name": "Test Grand Prix", "session_name": "Race"}
RACE_DAY = date(2023, 5, 7)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_WIDE_LAP_TYPES = {
    **TABLES["laps"].types,
    **{
        f"sector{n}_{metric}": "double"
        for n in (1, 2, 3)
        for metric in ("speed_avg", "speed_std_dev", "throttle_avg")
    },
    "country": "string",
    "circuit_location": "string",
    "event_date": "date",
}

_DEFAULTS = {
    **RACE,
    "event_dir": "Test_Grand_Prix",
    "event_date": RACE_DAY,
    "event_format": "conventional",
    "round_number": 1,
    "country": "Testland",
    "session5": "Race",
    "driver": "AAA",
    "abbreviation": "AAA",
    "driver_number": 1,
    "team": "Alpha",
    "lap_number": 1,
    "stint": 1,
    "compound": "SOFT",
    "deleted": False,
    "track_status": 1,
}


def make_arrow_table(
    types: Mapping[str, str], rows: Iterable[Mapping], duration_type: str
) -> pa.Table:
    """Build an Arrow table with the given columns. Rows default to the same driver and race."""
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(types)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    fields = [
        (name, _ARROW_TYPES[duration_type if dtype == DURATION else dtype])
        for name, dtype in types.items()
    ]
    return pa.Table.from_pylist(
        [{**_DEFAULTS, **row} for row in rows], pa.schema(fields)
    )


def typed(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input DataFrame with durations in microseconds."""
    return spark.createDataFrame(
        make_arrow_table(TABLES[table].types, rows, "bigint"), TABLES[table].typed_ddl
    )


def raw(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input DataFrame with durations as strings."""
    return spark.createDataFrame(
        make_arrow_table(TABLES[table].types, rows, "string"), TABLES[table].raw_ddl
    )


def wide_laps(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a typed laps DataFrame with the sector metrics and event attributes used by the analyses."""
    ddl = ", ".join(
        f"{name} {'bigint' if dtype == DURATION else dtype}"
        for name, dtype in _WIDE_LAP_TYPES.items()
    )
    return spark.createDataFrame(make_arrow_table(_WIDE_LAP_TYPES, rows, "bigint"), ddl)


def stint(
    lap_seconds: Sequence[float],
    first_lap: int = 1,
    first_life: int = 1,
    **columns: object,
) -> list[dict]:
    """Build rows for consecutive laps on one set of tyres with the given lap times."""
    return [
        {
            "lap_number": first_lap + n,
            "tyre_life": first_life + n,
            "lap_time": round(seconds * SECOND),
            **columns,
        }
        for n, seconds in enumerate(lap_seconds)
    ]


def format_duration(seconds: float) -> str:
    """Convert seconds to a duration string in the timing source's format."""
    return f"0 days {int(seconds // 3600):02d}:{int(seconds // 60 % 60):02d}:{seconds % 60:09.6f}"


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the raw input tables as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema.types, tables.get(name, []), "string"),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_files(folder: Path, contents_by_path: Mapping[str, str]) -> str:
    """Write text files at the given paths relative to the folder."""
    for path, text in contents_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the DataFrame's input files as local paths."""
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples of the given columns (all columns by default)."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL against a directory of input tables, with the shared CTEs available."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.sql(plain_sql.prepend_shared_ctes(sql))


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that the DataFrame's columns and rows match the reference SQL result. Return the row count."""
    expected = run_sql(data_dir, plain_sql.source(query_name))
    rows = collect_sorted_rows(df)
    assert df.columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tasks_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    task_counts.extend(tracker.getStageInfo(stage).numTasks for stage in stages)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]
