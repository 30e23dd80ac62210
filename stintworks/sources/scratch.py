"""Scratch directories on shared storage, so that intermediate data survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stintworks.sources.filesystem import OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, for output that outlives the call."""
    root = (
        _SCOPE.get()
        or spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.conf.get("spark.master").partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        root = _get_local_scratch_root().name
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory that is deleted on success and kept for debugging on failure."""
    path = new_scratch_path(spark, purpose)
    folder = OwnedFolder(spark, path)
    yield path
    folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a ``scratch_folder`` and use it as the root of all scratch paths this thread requests within the block.

    Operator results read lazily from intermediate tables that are deleted on exit, so write results elsewhere first.
    """
    with scratch_folder(spark, purpose) as path:
        token = _SCOPE.set(path)
        try:
            yield path
        finally:
            _SCOPE.reset(token)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, truncating its lineage and giving Spark its actual size."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch root for local mode. It is deleted at process exit, so jobs cannot resume from it."""
    return tempfile.TemporaryDirectory(prefix="stintworks-", ignore_cleanup_errors=True)
