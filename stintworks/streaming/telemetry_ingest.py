"""Ingest telemetry into a typed table, deduplicated by lap and session time.

Under the job's folder, ``samples`` holds the typed samples, ``quarantine`` holds invalid raw rows with a ``reason``,
and ``arrivals`` holds input row counts per car. Every micro-batch overwrites its own ``batch=<n>`` partition in
each table, so replays are idempotent.

Samples are deduplicated against the stored table rather than streaming state, which would grow without bound. They
are bucketed by event first, so a batch reads only the buckets for its own events.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stintworks.concurrency import run_concurrently
from stintworks.functions.durations import to_micros
from stintworks.functions.expressions import case_when, named_columns
from stintworks.operators.frames import union_by_name
from stintworks.operators.ranks import first_per_group
from stintworks.partitioning import compute_partition_count
from stintworks.schemas import TELEMETRY, TELEMETRY_FILE_KEY, TELEMETRY_LAP_KEY
from stintworks.sources.buckets import EVENT_BUCKETS, BucketFolders
from stintworks.sources.filesystem import filter_existing_paths
from stintworks.sources.tables import normalise_types
from stintworks.streaming.runner import foreach_update_batch

SAMPLE_KEY = [*TELEMETRY_LAP_KEY, "session_time"]

# Target number of samples for each task to sort and write, regardless of batch size.
SAMPLES_PER_TASK = 1_000_000

# Among duplicates of a key, prefer an already stored row, then the earliest sample.
_DEDUP_ORDER = "batch, sample_date NULLS LAST"

_SCHEMAS = {
    "quarantine": f"{TELEMETRY.raw_ddl}, reason string",
    "arrivals": "race_year bigint, event_dir string, driver string, arrived bigint",
}

_QUARANTINE_REASON = case_when(
    {
        "no_lap_number": "lap_number IS NULL",
        "no_session_time": "session_time IS NULL",
        "unreadable_session_time": f"{to_micros('session_time')} IS NULL",
    }
)


def ingest_telemetry(
    telemetry: DataFrame, folder: str, buckets: int | None = None
) -> DataStreamWriter:
    """Build a job that stores the first valid sample per lap and session time, and quarantines invalid rows."""
    return foreach_update_batch(
        telemetry, folder, partial(_write_batch, folder, buckets or EVENT_BUCKETS)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``samples``, ``quarantine`` or ``arrivals`` table, with each row's batch ID in ``batch``."""
    if name == "samples":
        return _get_sample_buckets(spark, folder).read().drop("bucket")
    return spark.read.schema(f"{_SCHEMAS[name]}, batch bigint").parquet(
        *filter_existing_paths(spark, [f"{folder}/{name}"])
    )


def summarise_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-car counts of stored, quarantined and duplicate rows, and the time range of the stored samples."""
    dfs = [
        read_table(spark, folder, "samples").select(
            *TELEMETRY_FILE_KEY, "session_time"
        ),
        read_table(spark, folder, "quarantine").select(*TELEMETRY_FILE_KEY, "reason"),
        read_table(spark, folder, "arrivals").select(*TELEMETRY_FILE_KEY, "arrived"),
    ]
    agg_exprs = named_columns(
        stored_samples="count(session_time)",
        bad_rows="count(reason)",
        dropped_repeats="sum(arrived) - count(session_time) - count(reason)",
        first_us="min(session_time)",
        last_us="max(session_time)",
    )
    return union_by_name(dfs).groupBy(*TELEMETRY_FILE_KEY).agg(*agg_exprs)


def _write_batch(folder: str, buckets: int, batch: DataFrame, number: int) -> None:
    sample_buckets = _get_sample_buckets(batch.sparkSession, folder)
    batch = batch.withColumn(
        "bucket", sample_buckets.bucket_of(("race_year", "event_dir"), buckets)
    )
    bucket_sizes = _count_rows_per_bucket(batch)
    existing_keys = (
        sample_buckets.read(list(bucket_sizes))
        .filter(f"batch < {number}")
        .select(*SAMPLE_KEY, "bucket", "batch")
    )
    valid_samples = normalise_types(batch, TELEMETRY).filter(
        "lap_number IS NOT NULL AND session_time IS NOT NULL"
    )
    candidates = union_by_name(
        [valid_samples.withColumn("batch", F.lit(number)), existing_keys]
    )
    new_samples = _deduplicate_samples(
        candidates, bucket_sizes + _count_rows_per_bucket(existing_keys)
    ).filter(f"batch >= {number}")
    audit_tables = {
        "quarantine": batch.select(
            *TELEMETRY.types, *named_columns(reason=_QUARANTINE_REASON)
        ).filter("reason IS NOT NULL"),
        "arrivals": batch.groupBy(*TELEMETRY_FILE_KEY).agg(
            *named_columns(arrived="count(*)")
        ),
    }

    def write_table(name: str) -> None:
        if name in audit_tables:
            audit_tables[name].write.mode("overwrite").parquet(
                f"{folder}/{name}/batch={number}"
            )
        else:
            sample_buckets.overwrite_as_spread(new_samples, inner_folders=["batch"])

    run_concurrently(batch.sparkSession, write_table, ["samples", *audit_tables])


def _count_rows_per_bucket(df: DataFrame) -> Counter[str]:
    return Counter(dict(df.groupBy("bucket").count().collect()))


def _deduplicate_samples(samples: DataFrame, bucket_sizes: Counter[str]) -> DataFrame:
    """Deduplicate by key, using a shuffle sized from the bucket row counts that also partitions rows for writing.

    Buckets too large for one task are salted by key hash. They are deduplicated beforehand, starting map-side,
    since a single hot key may be causing the skew.
    """
    partition_columns = ["bucket"]
    skewed_buckets_by_salt_count = defaultdict(list)
    for bucket, size in bucket_sizes.items():
        if size > SAMPLES_PER_TASK:
            skewed_buckets_by_salt_count[math.ceil(size / SAMPLES_PER_TASK)].append(
                bucket
            )
    if skewed_buckets_by_salt_count:
        num_salts = F.coalesce(
            *(
                F.when(F.col("bucket").isin(bucket_ids), count)
                for count, bucket_ids in skewed_buckets_by_salt_count.items()
            )
        )
        deduplicated_df = first_per_group(
            samples.filter(num_salts.isNotNull()), SAMPLE_KEY, _DEDUP_ORDER, 1, "copy"
        ).drop("copy")
        salt = F.coalesce(F.pmod(F.xxhash64(*SAMPLE_KEY), num_salts), F.lit(0))
        samples = (
            samples.filter(num_salts.isNull())
            .unionByName(deduplicated_df)
            .withColumn("share", salt)
        )
        partition_columns.append("share")
    repartitioned_df = samples.repartition(
        compute_partition_count(samples, bucket_sizes.total(), SAMPLES_PER_TASK),
        *partition_columns,
    )
    return first_per_group(
        repartitioned_df, [*partition_columns, *SAMPLE_KEY], _DEDUP_ORDER, 1, "copy"
    ).drop("copy", "share")


def _get_sample_buckets(spark: SparkSession, folder: str) -> BucketFolders:
    return BucketFolders(
        spark, f"{folder}/samples", f"{TELEMETRY.typed_ddl}, batch bigint"
    )
