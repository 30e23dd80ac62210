"""Sector metrics computed from a lap's *trace*: an array of all its samples, sorted by time.

With the trace and the split times in one row, all three sectors are computed without a per-sector shuffle. Each trace
must fit in a single task. Laps that are too large for that are flagged as *crowded* and fall back to the aggregations
in ``sectors``, which produce the same metrics but distribute a lap across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import identifier, named_columns
from stintworks.operators.sectors import (
    IN_SECTOR,
    LAP_HASH,
    SALT_BUCKETS,
    get_required_channels,
    state_duration_expr,
)
from stintworks.schemas import SECTORS, TELEMETRY_LAP_KEY

# Skew threshold: a lap with more (sample, timing row) pairs than this is flagged as crowded.
PAIRS_PER_TRACE = 100_000

_LAP_HASH_BUCKET = f"pmod({LAP_HASH}, {SALT_BUCKETS})"

# Each ``sector`` struct has these fields, plus an array of non-null values per required channel in ``_ARRAY_CHANNELS``.
_TRACE_SUMMARY_EXPRS = (
    "samples AS samples",
    "bigint(size(samples)) AS sample_count",
    "size(samples) - 1L AS gaps",
    "try_element_at(samples, -1).session_time - get(samples, 0).session_time AS span",
)
_ARRAY_CHANNELS = ("rpm", "speed", "n_gear", "throttle", "car_status")


class Workload(NamedTuple):
    """The hash buckets containing a crowded lap, and the total (sample, timing row) pair count of uncrowded laps."""

    crowded_classes: list[int]
    pairs: int

    @property
    def is_crowded(self) -> Column:
        return F.expr(
            f"{_LAP_HASH_BUCKET} IN ({', '.join(map(str, [-1, *self.crowded_classes]))})"
        )


def _mean(values: str) -> str:
    return f"try_divide(aggregate({values}, 0D, (total, value) -> total + value), size({values}))"


def _range(values: str) -> str:
    return f"array_max({values}) - array_min({values})"


def _std_dev(values: str) -> str:
    sum_of_squares = f"aggregate({values}, 0D, (total, value) -> total + (value - mean) * (value - mean))"
    std_dev = f"transform(array({_mean(values)}), mean -> sqrt({sum_of_squares} / (size({values}) - 1)))[0]"
    # Return exactly 0 for constant values, since rounding error in the mean could give a nonzero result.
    return f"CASE WHEN size({values}) < 2 THEN NULL WHEN {_range(values)} = 0 THEN 0D ELSE {std_dev} END"


def _mode(values: str) -> str:
    """Build a SQL expression for the most frequent value in an array, breaking ties by the smallest value."""
    run_length = "if(value = seen.latest, seen.run + 1, 1)"
    initial_state = f"struct(get({values}, 0) AS latest, 0 AS run, get({values}, 0) AS best, 0 AS longest)"
    next_state = (
        f"if({run_length} > seen.longest, struct(value AS latest, {run_length} AS run, value AS best, {run_length} AS longest),"
        f" struct(value AS latest, {run_length} AS run, seen.best AS best, seen.longest AS longest))"
    )
    most_frequent = f"aggregate(sort_array({values}), {initial_state}, (seen, value) -> {next_state}).best"
    return f"if(array_min({values}) = array_max({values}), get({values}, 0), {most_frequent})"


def _duration_where(condition: str) -> str:
    duration = state_duration_expr("hits", "sector.span", "sector.gaps")
    return f"aggregate(sector.samples, 0L, (hits, sample) -> if({condition}, hits + 1, hits), hits -> {duration})"


_SAME_GEAR_COUNT = "size(filter(sector.samples, (sample, i) -> sample.n_gear = get(sector.samples, i - 1).n_gear))"

_METRICS = {
    "rpm_avg": _mean("sector.rpm"),
    "throttle_avg": _mean("sector.throttle"),
    "speed_avg": _mean("sector.speed"),
    "speed_max": "array_max(sector.speed)",
    "speed_min": "array_min(sector.speed)",
    "n_gear_max": "array_max(sector.n_gear)",
    "n_gear_min": "array_min(sector.n_gear)",
    "speed_std_dev": _std_dev("sector.speed"),
    "n_gear_mode": _mode("sector.n_gear"),
    "status_mode": _mode("sector.car_status"),
    "throttle_100_time": _duration_where("sample.throttle = 100"),
    "brake_time": _duration_where("sample.brake"),
    "throttle_time": _duration_where("sample.throttle > 0"),
    "coasting_time": _duration_where("sample.throttle = 0 AND NOT sample.brake"),
    "drs_percentage": "100L * size(filter(sector.samples, sample -> sample.drs > 0)) / sector.sample_count",
    "gear_changes": f"if(sector.sample_count > 1, sector.sample_count - {_SAME_GEAR_COUNT}, NULL)",
    "distance_sector": _range("sector.samples.distance"),
}


def measure_workload(
    laps: DataFrame, telemetry: DataFrame, pairs_per_trace: int = PAIRS_PER_TRACE
) -> Workload:
    """Detect skew by counting samples and timing rows per lap, in one job that reads only the lap key columns."""
    samples = telemetry.dropna(subset=list(TELEMETRY_LAP_KEY)).select(
        *named_columns(lap_hash=LAP_HASH, is_sample="true")
    )
    bucket_totals = (
        samples.union(laps.select(*named_columns(lap_hash=LAP_HASH, is_sample="false")))
        .groupBy("lap_hash")
        .agg(
            *named_columns(
                pairs="double(greatest(count_if(is_sample), 1)) * greatest(count_if(NOT is_sample), 1)"
            )
        )
        .groupBy(
            *named_columns(
                crowded_class=f"if(pairs > {pairs_per_trace}, pmod(lap_hash, {SALT_BUCKETS}), NULL)"
            )
        )
        .sum("pairs")
    )
    pairs_by_bucket = dict(bucket_totals.collect())
    uncrowded_pairs = int(pairs_by_bucket.pop(None, 0))
    return Workload(sorted(pairs_by_bucket), uncrowded_pairs)


def collect_traces(
    samples: DataFrame, keys: Sequence[str], channels: Iterable[str]
) -> DataFrame:
    """Collect each group's samples into a ``lap_trace`` array sorted by time, breaking ties by gear (nulls first)."""
    fields = ", ".join(
        ["session_time", *sorted(channels, key=lambda channel: channel != "n_gear")]
    )
    return samples.groupBy(*keys).agg(
        *named_columns(lap_trace=f"sort_array(collect_list(struct({fields})))")
    )


def compute_trace_metrics(
    df: DataFrame,
    metrics: Sequence[str],
    split_columns: Sequence[str] = ("split1_us", "split2_us"),
) -> DataFrame:
    """Replace ``lap_trace`` with ``sector<N>_<metric>`` columns, which are null for sectors without samples."""

    def sector_samples_expr(sector: int) -> str:
        condition = (
            IN_SECTOR[sector]
            .replace("session_time", "sample.session_time")
            .replace("last_us", "element_at(lap_trace, -1).session_time")
            .replace("split1_us", split_columns[0])
            .replace("split2_us", split_columns[1])
        )
        return f"filter(lap_trace, sample -> {condition})"

    channel_arrays = (
        f"array_compact(samples.{name}) AS {name}"
        for name in get_required_channels(metrics)
        if name in _ARRAY_CHANNELS
    )
    sector_fields = ", ".join([*_TRACE_SUMMARY_EXPRS, *channel_arrays])
    sector_structs = f"transform(array({', '.join(map(sector_samples_expr, SECTORS))}), samples -> struct({sector_fields}))"
    metric_fields = ", ".join(f"{_METRICS[metric]} AS {metric}" for metric in metrics)
    sector_metrics = f"transform({sector_structs}, sector -> if(sector.sample_count > 0, struct({metric_fields}), NULL))"
    passthrough_columns = [
        identifier(column) for column in df.columns if column != "lap_trace"
    ]
    metric_columns = (
        f"by_sector[{sector - 1}].{metric} AS sector{sector}_{metric}"
        for sector in SECTORS
        for metric in metrics
    )
    return df.selectExpr(
        *passthrough_columns,
        f"if(lap_trace IS NULL, NULL, {sector_metrics}) AS by_sector",
    ).selectExpr(*passthrough_columns, *metric_columns)
