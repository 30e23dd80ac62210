"""Aggregate car telemetry into the three sectors of each lap.

The timing feed can report a lap twice with different sector boundaries, so the grain is the *lap version*: a race lap
together with its two split times. A missing split leaves a sector unbounded on that side, so a sample can belong to
several sectors.

Telemetry is scanned and shuffled once, joined to laps with a sort-merge join that can spill, and partially aggregated
in the same stage. Adaptive query execution (AQE) splits a lap with very many samples across tasks, even with Spark's
default settings. A lap with many versions is expensive to process but small in bytes, so AQE cannot detect the skew
and its samples are salted instead. Building the join triggers one small job over the laps to find these keys.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import named_columns, window_clause
from stintworks.functions.names import to_folder_name
from stintworks.operators.lap_filters import IS_RACE
from stintworks.partitioning import (
    prepare_for_skew_join,
    get_shuffle_partition_count,
    allow_skew_split,
)
from stintworks.schemas import DURATION, EVENT_KEY, TELEMETRY_LAP_KEY

LAP_VERSION_KEY = (*EVENT_KEY, "driver", "lap_number", "split1_us", "split2_us")
LAP_SECTOR_KEY = (*LAP_VERSION_KEY, "sector")

VERSION_GROUP_KEY = (*LAP_VERSION_KEY, "event_dir")
_SECTOR_GROUP_KEY = (*VERSION_GROUP_KEY, "sector")

# Spark only compares later sort keys when the first ties, so a hash ahead of the season and event makes sorting cheap.
LAP_HASH = f"xxhash64({', '.join(TELEMETRY_LAP_KEY)})"

# A missing sector end defaults to the lap's last sample (exclusive); a missing start defaults to the start of the lap.
IN_SECTOR = {
    1: "session_time < coalesce(split1_us, last_us)",
    2: "session_time >= coalesce(split1_us, 0) AND session_time < coalesce(split2_us, last_us)",
    3: "session_time >= coalesce(split2_us, 0)",
}

# Assumed sample duration when a sector has only one sample.
SINGLE_SAMPLE_US = 50_000

# Gear readings are collected in time slices. This is the target sample count per slice for a lap of typical duration.
SAMPLES_PER_SLICE = 100_000
_TYPICAL_LAP_US = 100_000_000

# A lap gets at least one salt per VERSIONS_PER_SALT versions, capped at several salts per shuffle partition. Laps are
# hashed into a fixed number of buckets, and every lap in a bucket uses the largest salt count needed in that bucket.
VERSIONS_PER_SALT = 4
SALT_BUCKETS = 1 << 14
_SALTS_PER_PARTITION = 16

CHANNELS = (
    "rpm",
    "speed",
    "n_gear",
    "throttle",
    "brake",
    "drs",
    "distance",
    "car_status",
)


def state_duration_expr(sample_count: str, span_us: str, interval_count: str) -> str:
    """Build SQL for the microseconds spent in a state: sample count times mean sampling interval, rounded down."""
    # Scale the quotient and remainder separately, since sample_count * span_us can overflow.
    duration_expr = f"{sample_count} * ({span_us} div {interval_count}) + {sample_count} * ({span_us} % {interval_count}) div {interval_count}"
    return f"if({interval_count} = 0, {sample_count} * {SINGLE_SAMPLE_US}, {duration_expr})"


def _duration_where(condition: str) -> str:
    return state_duration_expr(
        f"count_if({condition})",
        "(max(session_time) - min(session_time))",
        "(count(*) - 1)",
    )


_AGGREGATES = {
    "sample_count": "count(*)",
    "rpm_avg": "avg(rpm)",
    "throttle_avg": "avg(throttle)",
    "speed_avg": "avg(speed)",
    "speed_max": "max(speed)",
    "speed_min": "min(speed)",
    "n_gear_max": "max(n_gear)",
    "n_gear_min": "min(n_gear)",
    "speed_std_dev": "stddev_samp(speed)",
    "n_gear_mode": "mode(n_gear, true)",
    "status_mode": "mode(car_status, true)",
    "throttle_100_time": _duration_where("throttle = 100"),
    "brake_time": _duration_where("brake"),
    "throttle_time": _duration_where("throttle > 0"),
    "coasting_time": _duration_where("throttle = 0 AND NOT brake"),
    "drs_percentage": "100 * count_if(drs > 0) / count(*)",
    "distance_sector": "max(distance) - min(distance)",
}

BASIC_METRICS = (
    "rpm_avg",
    "throttle_avg",
    "speed_avg",
    "speed_max",
    "speed_min",
    "n_gear_max",
    "n_gear_min",
    "speed_std_dev",
)
MODE_METRICS = ("n_gear_mode", "status_mode")
PEDAL_TIMES = ("throttle_100_time", "brake_time", "throttle_time", "coasting_time")
DERIVED_METRICS = (*PEDAL_TIMES, "drs_percentage", "gear_changes", "distance_sector")
ALL_METRICS = (*BASIC_METRICS, *MODE_METRICS, *DERIVED_METRICS)

METRIC_TYPES = {
    **dict.fromkeys(ALL_METRICS, "double"),
    **dict.fromkeys(
        ("n_gear_max", "n_gear_min", "n_gear_mode", "gear_changes"), "bigint"
    ),
    **dict.fromkeys(PEDAL_TIMES, DURATION),
    "status_mode": "string",
}


def lap_versions(laps: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per race lap version, with its ``event_dir`` and any requested aggregates."""
    race_laps = laps.filter(
        f"{IS_RACE} AND driver IS NOT NULL AND lap_number IS NOT NULL"
    ).withColumnsRenamed(
        {"sector1_session_time": "split1_us", "sector2_session_time": "split2_us"}
    )
    if aggregates:
        versions = race_laps.groupBy(*LAP_VERSION_KEY).agg(*named_columns(**aggregates))
    else:
        versions = race_laps.select(*LAP_VERSION_KEY).distinct()
    return versions.select("*", *named_columns(event_dir=to_folder_name("event_name")))


def join_versions(
    telemetry: DataFrame, versions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each telemetry row to every version of its lap."""
    return _join_salted(
        telemetry, "session_time", versions, _salt_count_expr(versions), how
    )


def lap_samples(
    telemetry: DataFrame, versions: DataFrame, channels: Iterable[str]
) -> DataFrame:
    """Join each sample's session time and the given channels to every version of its lap.

    Adds the lap's sample count and its last sample time, which ``IN_SECTOR`` references. Computing them takes an extra
    pass over the shuffled samples. The values are packed into one column so that both passes plan an identical
    exchange, which Spark reuses. A ``LapStore`` has both values precomputed and returns the same rows without the
    extra pass or the shuffle.
    """
    packed = telemetry.select(
        *TELEMETRY_LAP_KEY,
        F.array(F.struct("session_time", *channels)).alias("reading"),
    )
    salt_count = _salt_count_expr(versions)

    def join_samples(laps: DataFrame) -> DataFrame:
        return (
            _join_salted(packed, "reading", laps, salt_count)
            .select("*", F.inline_outer("reading"))
            .drop("reading")
        )

    lap_aggs = named_columns(last_us="max(session_time)", lap_rows="count(*)")
    return join_samples(
        join_samples(versions).groupBy(*versions.columns).agg(*lap_aggs)
    )


def explode_sectors(samples: DataFrame) -> DataFrame:
    """Explode the output of ``lap_samples`` into one row per sample and ``sector`` that contains it."""
    sector_exprs = ", ".join(
        f"if({condition}, {sector}L, NULL)" for sector, condition in IN_SECTOR.items()
    )
    return samples.select(
        "*", *named_columns(sector=f"explode(array({sector_exprs}))")
    ).filter("sector IS NOT NULL")


def segment_sectors(
    laps: DataFrame, telemetry: DataFrame, channels: Iterable[str] = CHANNELS
) -> DataFrame:
    """Return one row per lap version, sector and sample, dropping samples with no matching lap or no session time."""
    return explode_sectors(lap_samples(telemetry, lap_versions(laps), channels))


def get_required_channels(metrics: Iterable[str]) -> list[str]:
    """Return the telemetry channels needed to compute the given metrics."""
    tokens = {
        token
        for name in metrics
        for token in re.findall(r"\w+", _AGGREGATES.get(name, "n_gear"))
    }
    return [channel for channel in CHANNELS if channel in tokens]


def sector_metrics(
    samples: DataFrame,
    metrics: Sequence[str] = ALL_METRICS,
    samples_per_slice: float = SAMPLES_PER_SLICE,
) -> DataFrame:
    """Compute ``sample_count`` and the given metrics for each sector in the output of ``segment_sectors``.

    Means are per sample, not time-weighted. Each metric ignores nulls in its own channel, and mode ties resolve to
    the smallest value. ``gear_changes`` counts the samples that do not repeat the previous sample's gear, including
    the first sample, and is null for a single-sample sector.
    """
    columns = ["sample_count", *metrics]
    aggregates = {name: _AGGREGATES[name] for name in columns if name != "gear_changes"}
    if "gear_changes" not in metrics:
        return (
            samples.groupBy(*named_columns(sort_key=LAP_HASH), *_SECTOR_GROUP_KEY)
            .agg(*named_columns(**aggregates))
            .drop("sort_key")
        )
    return _with_gear_changes(samples, aggregates, samples_per_slice).select(
        *_SECTOR_GROUP_KEY, *columns
    )


def _with_gear_changes(
    samples: DataFrame, aggregates: Mapping[str, str], samples_per_slice: float
) -> DataFrame:
    """Aggregate each sector and count its gear changes, the only metric that depends on sample order.

    The distinct gear readings in each time slice are collected into a sorted array. Slices are numbered backwards from
    the lap's last sample and get shorter as its sample count grows. Only each array's run count and its first and last
    gear are shuffled to merge the slices. Slice 0 also receives every sample in the sector, for the other aggregates.
    """
    group_keys = ("sort_key", *_SECTOR_GROUP_KEY)
    slice_width = (
        f"greatest({round(samples_per_slice * _TYPICAL_LAP_US)}L div lap_rows, 1)"
    )
    sorted_gears = "sort_array(collect_set(if(time_slice = own_slice, struct(session_time, n_gear), NULL))).n_gear"
    run_count = "size(filter(gears, (gear, i) -> gear IS NOT NULL AND NOT gear <=> get(gears, i - 1)))"
    continues_run = f"int(first_gear = lead(last_gear) {window_clause(*group_keys, order_by='time_slice')})"
    return (
        samples.select(
            "*",
            *named_columns(
                sort_key=LAP_HASH,
                own_slice=f"(last_us - session_time) div {slice_width}",
            ),
        )
        .select(
            "*",
            *named_columns(time_slice="explode(array_distinct(array(0L, own_slice)))"),
        )
        .groupBy(*group_keys, "time_slice")
        .agg(
            *named_columns(
                **aggregates, gears=sorted_gears, no_gear="count_if(n_gear IS NULL)"
            )
        )
        .select(
            "*",
            *named_columns(
                runs=run_count,
                first_gear="get(gears, 0)",
                last_gear="try_element_at(gears, -1)",
            ),
        )
        .repartition(*TELEMETRY_LAP_KEY)
        .select("*", *named_columns(shifts=f"runs - coalesce({continues_run}, 0)"))
        .select(
            "*",
            *named_columns(
                gear_changes=f"if(sample_count > 1, no_gear + sum(shifts) {window_clause(*group_keys)}, NULL)"
            ),
        )
        .filter("time_slice = 0")
    )


def _salt_count_expr(versions: DataFrame) -> str:
    """Build SQL for the salt count of a row's lap, which is always a power of two."""
    bucket_expr = f"pmod(hash({', '.join(TELEMETRY_LAP_KEY)}), {SALT_BUCKETS})"
    required_salts = f"least(max(count) / {VERSIONS_PER_SALT}, {_SALTS_PER_PARTITION * get_shuffle_partition_count(versions)})"
    skewed_buckets = (
        versions.groupBy(*TELEMETRY_LAP_KEY)
        .count()
        .filter(f"count > {VERSIONS_PER_SALT}")
        .groupBy(*named_columns(salt_class=bucket_expr))
        .agg(*named_columns(salts=f"shiftleft(1, int(ceil(log2({required_salts}))))"))
    )
    buckets_by_salt_count = defaultdict(list)
    for row in sorted(skewed_buckets.collect()):
        buckets_by_salt_count[row.salts].append(str(row.salt_class))
    branches = [
        f"if({bucket_expr} IN ({', '.join(buckets)}), {salt_count}, NULL)"
        for salt_count, buckets in buckets_by_salt_count.items()
    ]
    return f"coalesce({', '.join([*branches, '1'])})"


def _join_salted(
    samples: DataFrame,
    salt_col: str,
    laps: DataFrame,
    salt_count: str,
    how: str = "inner",
) -> DataFrame:
    """Join on the lap key, salting each sample by the hash of ``salt_col`` and replicating lap rows for every salt."""
    # A nullable join key would get its own null filter, which would parse each session time a second time.
    samples = samples.select(
        "*",
        *named_columns(
            salted=f"{LAP_HASH} ^ coalesce(pmod(hash({salt_col}), {salt_count}), 0)"
        ),
    )
    laps = laps.select(
        "*",
        *named_columns(
            salted=f"explode(transform(sequence(0, {salt_count} - 1), salt -> {LAP_HASH} ^ salt))"
        ),
    )
    # Force a sort-merge join; based on size estimates, Spark would broadcast the samples of a small table.
    return allow_skew_split(
        samples.join(
            prepare_for_skew_join(laps).hint("merge"),
            ["salted", *TELEMETRY_LAP_KEY],
            how,
        ).drop("salted")
    )
