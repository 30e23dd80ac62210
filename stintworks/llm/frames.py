"""DataFrame helpers for the corpus operators: Arrow text mapping, passthrough columns and materialisation."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintworks.functions.expressions import identifier
from stintworks.llm.arrays import run_start_mask
from stintworks.sources.scratch import materialize

# Tasks process texts in slices of about this size to bound their working memory.
SLICE_BYTES = 1 << 20

# An Arrow batch only needs to hold a few slices.
BATCH_BYTES = 4 * SLICE_BYTES

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active ``store`` calls and the original value of the shuffle cleanup setting.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()

SliceFunction = Callable[..., Sequence[pa.Array | np.ndarray | list]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.expr("make_valid_utf8(coalesce(CAST(text AS STRING), ''))").alias("text")


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``BATCH_BYTES``, unless a limit is already configured.

    Each batch is held off-heap in both the executor and its Python worker, and both allocators retain that memory
    afterwards. A text that exceeds the limit is still sent whole.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def iter_text_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of at most ``slice_bytes`` of ``text``, not counting their first row."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    slice_starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes, dtype=np.int64) // slice_bytes)
    )
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    make_slice_fn: Callable[[], SliceFunction],
    result_ddl: str,
    keep: Sequence[str],
    arguments: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each document to one row, without a shuffle: the ``keep`` columns, then those declared in ``result_ddl``.

    ``make_slice_fn`` is called once per task. The function it returns receives a slice of non-null texts and the
    ``arguments`` columns, and returns one array per result column. A result column replaces a ``keep`` column of the
    same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    passthrough_columns = [
        identifier(name) for name in _exclude_columns(keep, result_schema.names)
    ]
    output_schema = StructType(
        [*docs.select(*passthrough_columns).schema, *result_schema]
    )
    n_passthrough = len(passthrough_columns)
    output_names = output_schema.names
    input_df = docs.select(*passthrough_columns, text_or_empty(), *arguments).toDF(
        *map(str, range(n_passthrough)), "text", *arguments
    )

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_fn = make_slice_fn()
        for batch in batches:
            for batch_slice in iter_text_slices(batch, slice_bytes):
                results = slice_fn(
                    batch_slice["text"].cast(pa.string()),
                    *batch_slice.columns[n_passthrough + 1 :],
                )
                arrays = [
                    _to_arrow_array(column, arrow_type)
                    for column, arrow_type in zip(results, arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [*batch_slice.columns[:n_passthrough], *arrays], names=output_names
                )

    return input_df.mapInArrow(compute_slices, output_schema)


def pack_row() -> Column:
    """Pack all columns into a struct named ``row``, so that temporary columns cannot collide with the caller's."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo :func:`pack_row` and add ``new_columns``, replacing existing columns of the same name in place."""
    names = df.schema["row"].dataType.names
    row_columns = [
        new_columns.get(name.lower(), F.col("row").getField(name)).alias(name)
        for name in names
    ]
    return df.select(
        *row_columns,
        *(
            new_columns[name].alias(name)
            for name in _exclude_columns(new_columns, names)
        ),
    )


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, having Spark clean up its shuffle files immediately."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df, path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so only the last concurrent caller to exit restores it."""
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def _exclude_columns(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
