"""Partitioning and join helpers for cases where adaptive query execution (AQE) does not balance work on its own."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from stintworks.functions.expressions import identifier

_MAX_PARTITIONS = 2**30

# Maximum size to broadcast in order to avoid shuffling a much larger table.
BROADCAST_THRESHOLD_BYTES = 64 << 20


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregated DataFrame for a join on its grouping keys to a large table that may be skewed.

    AQE splits a skewed key across tasks only if both sides of the join read directly from a shuffle, which is not the
    case for an aggregate already partitioned by the join keys. Coalescing to more partitions than exist moves no data
    but clears the plan's output partitioning. A side that turns out to be small is still broadcast.
    """
    return aggregated_df.coalesce(_MAX_PARTITIONS)


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits within ``limit_bytes``; otherwise leave the join strategy to Spark.

    Triggers a job to measure the size. Spark's own threshold ignores the cost of shuffling the other side, which may
    be a thousand times larger.
    """
    string_sizes = (
        f"coalesce(octet_length({identifier(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    # Each field takes an 8-byte slot, and strings add up to 8 bytes of padding.
    row_bytes = " + ".join([f"{16 * len(df.columns)}L", *string_sizes])
    (size_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return df.hint("broadcast") if size_bytes <= limit_bytes else df


def allow_skew_split(joined_df: DataFrame) -> DataFrame:
    """Let AQE split skewed keys in a join that is followed by an aggregation on the same keys.

    By default AQE skips the split, since the aggregation would then need an extra shuffle. This accepts that shuffle
    up front. Only partial aggregates pass through it.
    """
    return joined_df.coalesce(_MAX_PARTITIONS)


def repartition_by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition by the given columns into the session's full number of shuffle partitions.

    The explicit count stops AQE from coalescing small partitions by size, which is the wrong measure when the cost
    depends on the number of files each task writes.
    """
    return df.repartition(get_shuffle_partition_count(df), *columns)


def repartition_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Like ``repartition_by_hash``, but range-partition so a skewed value in the first column is split across tasks."""
    return df.repartitionByRange(get_shuffle_partition_count(df), *columns)


def compute_partition_count(df: DataFrame, total_work: int, work_per_task: int) -> int:
    """Return a partition count that caps each task at ``work_per_task``, rounded up to a multiple of the core count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(total_work / (cores * work_per_task)), 1)


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the number of shuffle partitions before AQE coalesces any."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
