"""Bucketed grouping for entries that are too numerous and too small to be Spark rows, such as one entry per word.

Entries with the same destination are shuffled together, as one compressed Arrow payload in a single row. No task writes
to more than ``FAN_OUT`` destinations, since its payloads would shrink to single entries. Instead, each additional
factor of ``FAN_OUT`` in the bucket count adds a shuffle stage, routed by the leading digits of the bucket number.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintworks.llm.arrays import run_start_mask
from stintworks.llm.frames import iter_text_slices

FAN_OUT = 4096

_SHUFFLE_SCHEMA = "route bigint, settled boolean, payload binary"


@dataclass(frozen=True)
class BucketJob:
    """The map, combine and reduce steps of a bucketed grouping.

    ``emit`` maps a slice of the input to entries, which have an integer ``bucket`` column. ``combine`` runs before
    every shuffle to keep a hot key from skewing its bucket: it returns the results that are already final (settled)
    and the entries that still need to be shuffled. ``finish`` reduces a whole bucket to results. A task holds about
    ``bucket_bytes`` of entries at a time.
    """

    emit: Callable[[pa.RecordBatch | pa.Table], pa.Table]
    combine: Callable[[pa.Table], tuple[pa.Table, pa.Table]]
    finish: Callable[[pa.Table], pa.Table]
    buckets: int
    bucket_bytes: int
    result: str


def estimate_bucket_count(
    docs: DataFrame, total_entry_bytes: float, bucket_bytes: int
) -> int:
    """Return enough buckets for each to fit in memory, and at least as many as there are shuffle partitions."""
    return max(
        math.ceil(total_entry_bytes / bucket_bytes),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def group_by_bucket(
    docs: DataFrame, *jobs: BucketJob, fan_out: int = FAN_OUT
) -> DataFrame:
    """Run a chain of jobs over documents that have a non-null ``text``, and return the last job's results.

    Each subsequent job groups the previous job's results, so intermediate results never become Spark rows either.
    """
    first_stride = _compute_strides(jobs[0], fan_out)[0]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _buffer_tables(
            (
                jobs[0].emit(chunk)
                for batch in batches
                for chunk in iter_text_slices(batch)
            ),
            jobs[0],
        ):
            yield from _build_shuffle_rows(entries, jobs[0], first_stride).to_batches()

    # Payloads depend on row order, so sort to keep task retries deterministic.
    df = docs.sortWithinPartitions(*docs.columns).mapInArrow(
        map_partition, _SHUFFLE_SCHEMA
    )
    for job, next_job in pairwise([*jobs, None]):
        df = _shuffle_and_reduce(df, job, next_job, fan_out)
    return df


def _compute_strides(job: BucketJob, fan_out: int) -> list[int]:
    """Return the number of consecutive buckets per route for each shuffle stage. All stages have the same fan-out."""
    num_stages = next(n for n in count(1) if fan_out**n >= job.buckets)
    return [
        math.ceil(job.buckets ** (1 / num_stages)) ** power
        for power in reversed(range(num_stages))
    ]


def _shuffle_and_reduce(
    shuffle_rows: DataFrame, job: BucketJob, next_job: BucketJob | None, fan_out: int
) -> DataFrame:
    """Shuffle entries by bucket and reduce each bucket. Return the results, or the shuffle rows for ``next_job``."""
    result_schema = to_arrow_schema(StructType.fromDDL(job.result))

    def make_rerouter(stride: int) -> Callable[[pa.Table], pa.Table]:
        def reroute(group):
            rerouted = (
                _build_shuffle_rows(entries, job, stride)
                for entries in _buffer_tables(
                    _deserialize_payloads(group, settled=False), job
                )
            )
            return pa.concat_tables(
                [_forward_finalized_rows(group, job, stride), *rerouted]
            )

        return reroute

    def reduce_bucket(group):
        results = list(_deserialize_payloads(group, settled=True))
        entries = list(_deserialize_payloads(group, settled=False))
        if entries:
            results.append(job.finish(pa.concat_tables(entries)))
        output = pa.concat_tables([table.cast(result_schema) for table in results])
        return (
            _build_shuffle_rows(
                next_job.emit(output), next_job, _compute_strides(next_job, fan_out)[0]
            )
            if next_job
            else output
        )

    for stride, next_stride in pairwise(_compute_strides(job, fan_out)):
        salted = shuffle_rows.withColumn(
            "salt", F.pmod(F.xxhash64("payload"), F.lit(stride))
        )
        shuffle_rows = salted.groupBy("route", "salt").applyInArrow(
            make_rerouter(next_stride), _SHUFFLE_SCHEMA
        )
    return shuffle_rows.groupBy("route").applyInArrow(
        reduce_bucket, _SHUFFLE_SCHEMA if next_job else job.result
    )


def _buffer_tables(tables: Iterable[pa.Table], job: BucketJob) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= 1.5 * job.bucket_bytes:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _build_shuffle_rows(entries: pa.Table, job: BucketJob, stride: int) -> pa.Table:
    finalized, entries = job.combine(entries)
    entries = entries.sort_by("bucket")
    routes = entries["bucket"].to_numpy() // stride
    route_starts = np.flatnonzero(run_start_mask(routes))
    compressor = zstandard.ZstdCompressor(level=3)
    payloads = [
        _serialize_table(entries[start:end], compressor)
        for start, end in pairwise([*route_starts, len(entries)])
    ]
    finalized_payloads = (
        [_serialize_table(finalized, compressor)] if len(finalized) else []
    )
    return pa.concat_tables(
        [
            _build_payload_table(routes[route_starts], False, payloads),
            _build_finalized_rows(finalized_payloads, job, stride),
        ]
    )


def _forward_finalized_rows(
    shuffle_rows: pa.Table, job: BucketJob, stride: int
) -> pa.Table:
    return _build_finalized_rows(
        shuffle_rows["payload"].filter(shuffle_rows["settled"]).to_pylist(), job, stride
    )


def _build_finalized_rows(
    payloads: list[bytes], job: BucketJob, stride: int
) -> pa.Table:
    """Route finalized results by payload checksum. They pass through unchanged, so any route is valid."""
    return _build_payload_table(
        [zlib.crc32(payload) % job.buckets // stride for payload in payloads],
        True,
        payloads,
    )


def _build_payload_table(
    routes: Iterable[int], settled: bool, payloads: list[bytes]
) -> pa.Table:
    schema = pa.schema(
        {"route": pa.int64(), "settled": pa.bool_(), "payload": pa.binary()}
    )
    return pa.table(
        {"route": routes, "settled": [settled] * len(payloads), "payload": payloads},
        schema,
    )


def _serialize_table(table: pa.Table, compressor: zstandard.ZstdCompressor) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return compressor.compress(sink.getvalue())


def _deserialize_payloads(shuffle_rows: pa.Table, settled: bool) -> Iterator[pa.Table]:
    decompressor = zstandard.ZstdDecompressor()
    for payload in sorted(
        shuffle_rows["payload"]
        .filter(shuffle_rows["settled"].to_numpy() == settled)
        .to_pylist()
    ):
        yield pa.ipc.open_stream(decompressor.decompress(payload)).read_all()
