"""Assign samples from the continuous car telemetry feed to laps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stintworks.functions.expressions import named_columns
from stintworks.operators.time_joins import join_first_period
from stintworks.schemas import SESSION_KEY

CAR_KEY = (*SESSION_KEY, "driver_number")


def assign_laps(samples: DataFrame, laps: DataFrame) -> DataFrame:
    """Add the ``driver`` and ``lap_number`` of the lap that contains each sample's timestamp.

    Laps are half-open intervals, ``[start, end)``. Overlaps are resolved by lowest lap number, then by lowest
    driver code. Unmatched samples get nulls; no sample is dropped or duplicated.
    """
    lap_intervals = laps.filter("lap_number IS NOT NULL").select(
        *CAR_KEY,
        "lap_number",
        "driver",
        *named_columns(period_start="lap_start_time", period_end="lap_end_time"),
    )
    joined = join_first_period(
        samples, "session_time", lap_intervals, CAR_KEY, ["lap_number", "driver"]
    )
    return joined.select(*samples.columns, "driver", "lap_number")
