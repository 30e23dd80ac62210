"""Mini-sector timing: align laps by distance and split them into equal segments to locate time gains and losses.

A lap's samples are ordered by time, then distance. The crossing time of each boundary (``mark``) is interpolated between
the first sample at or beyond it and the preceding sample. Two aggregation passes find those few samples, so a full lap
is never sorted and very large laps are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.durations import to_fractional_seconds
from stintworks.functions.expressions import named_columns, window_clause
from stintworks.partitioning import prepare_for_skew_join, allow_skew_split
from stintworks.schemas import TELEMETRY_FILE_KEY, TELEMETRY_LAP_KEY

MINI_SECTORS = 20


def mini_sector_times(
    telemetry: DataFrame, num_sectors: int = MINI_SECTORS
) -> DataFrame:
    """Compute ``seconds`` per lap and 1-based ``mini_sector``, where both boundaries have a crossing time.

    A boundary has no crossing time if the lap's samples never reach it or start beyond it. Samples without a lap
    number, an elapsed time or a finite distance are ignored.
    """
    reached_flags = (
        f"transform(samples, sample -> sample.distance >= mark / {num_sectors})"
    )
    fraction = "((at - before.distance) / (after.distance - before.distance))"
    interpolated_time = f"before.time + (after.time - before.time) * {fraction}"
    return (
        _select_boundary_samples(telemetry, num_sectors)
        .select("*", *named_columns(mark=f"explode(sequence(0L, {num_sectors}L))"))
        .select(
            "*",
            *named_columns(
                at=f"mark / {num_sectors}",
                place=f"int(array_position({reached_flags}, true))",
            ),
        )
        .select(
            "*",
            *named_columns(
                before="get(samples, place - 2)", after="get(samples, place - 1)"
            ),
        )
        .select(
            *TELEMETRY_LAP_KEY,
            "mark",
            *named_columns(
                time=f"if(after.distance = at, after.time, {interpolated_time})"
            ),
        )
        .select(
            "*",
            *named_columns(
                seconds=to_fractional_seconds(
                    f"(time - lag(time) {window_clause(*TELEMETRY_LAP_KEY, order_by='mark')})"
                )
            ),
        )
        .filter("seconds IS NOT NULL")
        .select(*TELEMETRY_LAP_KEY, *named_columns(mini_sector="mark"), "seconds")
    )


def mini_sector_pace(
    telemetry: DataFrame, num_sectors: int = MINI_SECTORS
) -> DataFrame:
    """Compute each driver's best and median time per race and mini-sector, and the ratio to the fastest median."""
    fastest_median = (
        f"min(median_seconds) {window_clause('race_year', 'event_dir', 'mini_sector')}"
    )
    return (
        mini_sector_times(telemetry, num_sectors)
        .groupBy(*TELEMETRY_FILE_KEY, "mini_sector")
        .agg(
            *named_columns(
                lap_count="count(*)",
                best_seconds="min(seconds)",
                median_seconds="median(seconds)",
            )
        )
        .select(
            "*",
            *named_columns(pace_ratio=f"try_divide(median_seconds, {fastest_median})"),
        )
    )


def _select_boundary_samples(telemetry: DataFrame, num_sectors: int) -> DataFrame:
    """Collect each lap's first sample between adjacent boundaries, and its predecessor, into sorted ``samples``."""
    # Drop null times with explode: a filter would be pushed down to the scan and parse each time value twice.
    timed_sample = "explode(if(lap_elapsed IS NULL, NULL, array((lap_elapsed AS time, relative_distance AS distance))))"
    valid_telemetry = telemetry.filter(
        "lap_number IS NOT NULL AND abs(relative_distance) < double('inf')"
    )
    samples = valid_telemetry.select(
        *TELEMETRY_LAP_KEY, *named_columns(sample=timed_sample)
    )
    nearest_boundary = f"rint(least(sample.distance, 1) * {num_sectors})"
    first_samples = (
        samples.filter("sample.distance >= 0")
        .groupBy(
            *TELEMETRY_LAP_KEY,
            *named_columns(
                last_mark=f"{nearest_boundary} - int(sample.distance < {nearest_boundary} / {num_sectors})"
            ),
        )
        .agg(F.min("sample").alias("first"))
        .groupBy(*TELEMETRY_LAP_KEY)
        .agg(F.collect_list("first").alias("firsts"))
    )
    return (
        allow_skew_split(
            samples.join(
                prepare_for_skew_join(first_samples).hint("merge"),
                list(TELEMETRY_LAP_KEY),
            )
        )
        .groupBy(
            *TELEMETRY_LAP_KEY,
            *named_columns(stretch="size(filter(firsts, first -> first <= sample))"),
        )
        .agg(*named_columns(ends="array(min(sample), max(sample))"))
        .groupBy(*TELEMETRY_LAP_KEY)
        .agg(
            *named_columns(
                samples="sort_array(flatten(collect_list(array_distinct(ends))))"
            )
        )
    )
