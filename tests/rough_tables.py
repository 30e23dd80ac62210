"""Generate a copy of the sample tables with additional synthetic data quality issues."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stintworks.schemas import TABLES

_FILES_PER_TABLE = 3
_NON_NULL_COLUMNS = {"race_year", "event_name", "session_name", "event_dir"}
_NON_NULL_COLUMNS_BY_TABLE = {
    "telemetry": {"driver"},
    "car_feed": {"driver_number"},
    "race_results": {"driver_number"},
}
_EDGE_CASE_DURATIONS = (
    "NaT",
    "",
    "99999 days 00:00:00",
    " 00:01:30 ",
    "0 days 99:99:99.9",
    "-1 days +23:59:59",
    "00:00:00",
)


def write_dirty_copy(source: str, target: Path, seed: int = 7) -> str:
    """Copy the tables, appending a 10% sample of rows with some values nulled, corrupted or taken from other rows.

    No rows are added to race_events or lake_files. Every table is shuffled across several files, so that
    aggregations have to merge groups from multiple tasks.
    """
    rng = random.Random(seed)
    for name, schema in TABLES.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        if name not in ("race_events", "lake_files"):
            rows = table.to_pylist()
            nullable_columns = [
                c
                for c in schema.types
                if c
                not in _NON_NULL_COLUMNS | _NON_NULL_COLUMNS_BY_TABLE.get(name, set())
            ]
            dirty_rows = [dict(row) for row in rng.choices(rows, k=len(rows) // 10)]
            for row in dirty_rows:
                for column in rng.sample(nullable_columns, rng.randrange(4)):
                    edge_case_value = (
                        rng.choice(_EDGE_CASE_DURATIONS)
                        if column in schema.durations
                        else None
                    )
                    row[column] = rng.choice(
                        [None, edge_case_value, rng.choice(rows)[column]]
                    )
            if name == "laps":
                # Add a second event whose name maps to the same directory name.
                dirty_rows += [
                    {**row, "event_name": row["event_name"].replace(" ", "_", 1)}
                    for row in rows[::40]
                ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(dirty_rows, table.schema)]
            )
        order = rng.sample(range(len(table)), len(table))
        (target / f"{name}.parquet").mkdir()
        for part in range(_FILES_PER_TABLE):
            pq.write_table(
                table.take(order[part::_FILES_PER_TABLE]),
                target / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(target)
