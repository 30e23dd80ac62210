"""Streaming season totals per driver, accounting for duplicate results and results revised by penalties."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stintworks.functions.expressions import named_columns
from stintworks.operators.drivers import RESULT_COUNTS
from stintworks.operators.lap_filters import classified_results
from stintworks.schemas import RACE_RESULTS
from stintworks.sources.keyed_table import KeyedTable
from stintworks.sources.tables import normalise_types
from stintworks.streaming.runner import foreach_update_batch

_DRIVER_SEASON_KEY = ("driver_code", "race_year")
_DRIVER_RACE_KEY = (*_DRIVER_SEASON_KEY, "event_name")

_STANDING_SCHEMA = "driver_code string, race_year bigint, event_name string, final_position bigint, points double"
_TOTALS_SCHEMA = """
    driver_code string, race_year bigint, races_entered bigint, wins bigint, podiums bigint, total_points double,
    avg_finish_position double
"""


def track_season_totals(
    results: DataFrame, folder: str, buckets: int | None = None
) -> DataStreamWriter:
    """Build a job that upserts the totals for each driver and season that receives a new result.

    Results are deduplicated per driver and race by worst position, then fewest points, so a penalty supersedes the
    original result in any arrival order. Totals are recomputed from the deduplicated results, never incremented.
    """
    deduplicated_results = (
        classified_results(normalise_types(results, RACE_RESULTS))
        .withColumnRenamed("driver", "driver_code")
        .groupBy(*_DRIVER_RACE_KEY)
        .agg(
            *named_columns(
                worst="max(struct(final_position, -coalesce(points, 0) AS points_lost))"
            )
        )
        .select(
            *_DRIVER_RACE_KEY,
            "worst.final_position",
            *named_columns(points="0 - worst.points_lost"),
        )
    )
    return foreach_update_batch(
        deduplicated_results, folder, partial(_write_batch, folder, buckets)
    )


def get_totals_table(
    spark: SparkSession, folder: str, buckets: int | None = None
) -> KeyedTable:
    """Return the job's output table, with one row per driver and season."""
    return KeyedTable(
        spark,
        f"{folder}/totals",
        _TOTALS_SCHEMA,
        key=_DRIVER_SEASON_KEY,
        spread_by=_DRIVER_SEASON_KEY,
        buckets=buckets,
    )


def _write_batch(folder: str, buckets: int, changed: DataFrame, _number: int) -> None:
    spark = changed.sparkSession
    results_table = KeyedTable(
        spark,
        f"{folder}/standing",
        _STANDING_SCHEMA,
        key=_DRIVER_RACE_KEY,
        spread_by=_DRIVER_SEASON_KEY,
        buckets=buckets,
    )
    # All results for a driver and season share a bucket, so only the affected buckets need to be re-aggregated.
    totals = (
        results_table.upsert(changed)
        .groupBy(*_DRIVER_SEASON_KEY)
        .agg(
            *named_columns(
                **RESULT_COUNTS,
                total_points="sum(points)",
                avg_finish_position="avg(final_position)",
            )
        )
    )
    get_totals_table(spark, folder, buckets).upsert(totals)
