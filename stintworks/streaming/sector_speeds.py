"""Streaming speed statistics per lap sector.

The job keeps no streaming state. Each micro-batch is joined to its events' laps, aggregated and merged into the table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stintworks.functions.expressions import named_columns
from stintworks.operators.sectors import (
    LAP_SECTOR_KEY,
    explode_sectors,
    join_versions,
    lap_versions,
)
from stintworks.schemas import EVENT_KEY, TELEMETRY, TELEMETRY_LAP_KEY
from stintworks.sources.buckets import BucketFolders, event_buckets_for, touched_buckets
from stintworks.sources.keyed_table import KeyedTable
from stintworks.sources.tables import normalise_types
from stintworks.streaming.runner import foreach_update_batch

# When events share buckets, a batch rewrites the sector rows of about this many laps (a few megabytes) per event.
LAPS_PER_BUCKET = 25_000

_LAP_VERSION_SCHEMA = "race_year bigint, event_name string, driver string, lap_number bigint, split1_us bigint, split2_us bigint"
_AGGREGATES_SCHEMA = "sample_count bigint, speed_count bigint, speed_sum double, speed_max double, speed_min double"
_EVENT_FOLDER_KEY = ("race_year", "event_dir")


def track_sector_speeds(
    telemetry: DataFrame, laps: DataFrame, folder: str, buckets: int | None = None
) -> DataStreamWriter:
    """Build a job that joins incoming samples to static, typed laps and upserts the affected sectors.

    Only laps with both splits are tracked: an open-ended sector ends at the lap's last sample, which a stream cannot
    identify. Laps are read eagerly and bucketed by event. By default, ``buckets`` is derived from the lap count.
    """
    buckets = buckets or event_buckets_for(laps, LAPS_PER_BUCKET)
    version_buckets = _get_lap_version_buckets(laps.sparkSession, folder)
    timed_laps = lap_versions(laps).filter(
        "split1_us IS NOT NULL AND split2_us IS NOT NULL"
    )
    version_buckets.overwrite(
        timed_laps.withColumn(
            "bucket", version_buckets.bucket_of(_EVENT_FOLDER_KEY, buckets)
        ),
        TELEMETRY_LAP_KEY,
    )
    samples = telemetry.select(*TELEMETRY_LAP_KEY, "session_time", "speed")
    return foreach_update_batch(
        samples, folder, partial(_process_batch, folder, buckets)
    )


def read_sector_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored speed statistics, with one row per lap version and sector."""
    avg_exprs = named_columns(speed_avg="try_divide(speed_sum, speed_count)")
    return (
        _get_aggregates_table(spark, folder)
        .read()
        .select(*LAP_SECTOR_KEY, "sample_count", *avg_exprs, "speed_max", "speed_min")
    )


def _process_batch(folder: str, buckets: int, samples: DataFrame, number: int) -> None:
    """Aggregate a micro-batch by lap sector and upsert the result.

    A batch may hold an entire backlog, so it is scanned twice rather than cached. Only the second scan parses times.
    """
    version_buckets = _get_lap_version_buckets(samples.sparkSession, folder)
    events = samples.select(*_EVENT_FOLDER_KEY).distinct()
    affected_buckets = touched_buckets(
        events.withColumn(
            "bucket", version_buckets.bucket_of(_EVENT_FOLDER_KEY, buckets)
        )
    )
    timed_laps = (
        version_buckets.read(affected_buckets)
        .drop("bucket")
        .select("*", *named_columns(last_us="bigint(NULL)"))
    )
    agg_exprs = named_columns(
        sample_count="count(*)",
        speed_count="count(speed)",
        speed_sum="sum(speed)",
        speed_max="max(speed)",
        speed_min="min(speed)",
        last_batch=f"{number}L",
    )
    batch_aggregates = (
        explode_sectors(join_versions(normalise_types(samples, TELEMETRY), timed_laps))
        .groupBy(*LAP_SECTOR_KEY)
        .agg(*agg_exprs)
    )
    _get_aggregates_table(samples.sparkSession, folder, buckets).upsert(
        batch_aggregates, _merge_aggregates_idempotently
    )


def _merge_aggregates_idempotently(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge a batch's aggregates into the stored ones. On replay, rows that already include the batch are unchanged."""
    sum_templates = dict.fromkeys(
        ("sample_count", "speed_count", "speed_sum"), "coalesce({0} + {1}, {0}, {1})"
    )
    min_max_templates = {
        "speed_max": "greatest({}, {})",
        "speed_min": "least({}, {})",
        "last_batch": "greatest({}, {})",
    }
    merge_exprs = {
        name: f"if(old.last_batch >= new.last_batch, old.{name}, {template.format(f'old.{name}', f'new.{name}')})"
        for name, template in (sum_templates | min_max_templates).items()
    }
    # Join keys are never null, since only fully timed laps with a matching sample have aggregates.
    joined_df = stored.alias("old").join(
        added.alias("new"), list(LAP_SECTOR_KEY), "full"
    )
    return joined_df.select(
        *LAP_SECTOR_KEY,
        *named_columns(bucket="coalesce(old.bucket, new.bucket)", **merge_exprs),
    )


def _get_lap_version_buckets(spark: SparkSession, folder: str) -> BucketFolders:
    return BucketFolders(
        spark, f"{folder}/lap_versions", f"{_LAP_VERSION_SCHEMA}, event_dir string"
    )


def _get_aggregates_table(
    spark: SparkSession, folder: str, buckets: int | None = None
) -> KeyedTable:
    schema = (
        f"{_LAP_VERSION_SCHEMA}, sector bigint, {_AGGREGATES_SCHEMA}, last_batch bigint"
    )
    return KeyedTable(
        spark,
        f"{folder}/sector_speeds",
        schema,
        key=LAP_SECTOR_KEY,
        spread_by=EVENT_KEY,
        buckets=buckets,
    )
