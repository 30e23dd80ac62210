"""Track each driver's current lap, tyres, first pit stop and best lap from laps that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stintworks.functions.expressions import named_columns
from stintworks.operators.pit_stops import FIRST_PIT_LAP
from stintworks.schemas import EVENT_KEY, LAPS, SESSION_KEY
from stintworks.sources.buckets import EVENT_BUCKETS
from stintworks.sources.keyed_table import KeyedTable
from stintworks.sources.tables import normalise_types
from stintworks.streaming.runner import upsert_changes

_KEY = (*SESSION_KEY, "driver")
_SCHEMA = """
    race_year bigint, event_name string, session_name string, driver string, laps_seen bigint, last_lap bigint,
    stint bigint, tyre_life bigint, compound string, first_pit_lap bigint, best_lap_us bigint
"""


def track_stints(
    laps: DataFrame, folder: str, buckets: int | None = None
) -> DataStreamWriter:
    """Build a job that upserts the summary row for each driver and session that receives a new lap.

    Per-key state is a few min/max values and the set of lap numbers, so arrival order and duplicates have no effect.
    """
    driver_summaries = (
        normalise_types(laps, LAPS)
        .filter("driver IS NOT NULL AND lap_number IS NOT NULL")
        .groupBy(*_KEY)
        .agg(
            *named_columns(
                laps_seen="bigint(size(collect_set(lap_number)))",
                latest="max(struct(lap_number AS last_lap, stint, tyre_life, compound))",
                first_pit_lap=f"{FIRST_PIT_LAP} FILTER (WHERE NOT deleted)",
                best_lap_us="min(lap_time) FILTER (WHERE NOT deleted)",
            )
        )
        .select(*_KEY, "laps_seen", "latest.*", "first_pit_lap", "best_lap_us")
    )
    return upsert_changes(
        driver_summaries, folder, get_stint_table(laps.sparkSession, folder, buckets)
    )


def get_stint_table(
    spark: SparkSession, folder: str, buckets: int | None = None
) -> KeyedTable:
    """Return the job's output table, with one row per session and driver."""
    return KeyedTable(
        spark,
        f"{folder}/stints",
        _SCHEMA,
        key=_KEY,
        spread_by=EVENT_KEY,
        buckets=buckets or EVENT_BUCKETS,
    )
