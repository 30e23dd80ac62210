"""Helpers for building and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stintworks.sources.keyed_table import KeyedTable


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def foreach_update_batch(
    df: DataFrame, folder: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a job that calls ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path(folder)
    )
    return writer.foreachBatch(write_batch)


def upsert_changes(df: DataFrame, folder: str, table: KeyedTable) -> DataStreamWriter:
    """Build a job that upserts the changed rows of a streaming aggregate into a keyed table."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replace(table, spark=batch_df.sparkSession).upsert(batch_df)

    return foreach_update_batch(df, folder, upsert_batch)


def checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"
