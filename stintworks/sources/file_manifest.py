"""File listings, sizes and checksums as DataFrames, computed on the executors and never collected to the driver.

Tasks access files through PyArrow, so any file system supported by both Spark and PyArrow works.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from fnmatch import translate
from itertools import islice, product

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintworks.sources.filesystem import Location

_ROWS_PER_BATCH = 10_000
_READ_BYTES = 8 << 20


def list_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Return the root-relative ``file_path`` and ``size_bytes`` of each file matching a glob, including empty files.

    Each level of the glob is listed in parallel, with the parent directories distributed across tasks.
    """
    *dir_patterns, file_pattern = glob.split("/")
    dirs_df = spark.range(0, 1, numPartitions=1).selectExpr("'' AS file_path")
    for pattern in dir_patterns:
        dirs_df = _repartition_by_path(
            _list_children(dirs_df, root, pattern, FileType.Directory)
        )
    return _list_children(dirs_df, root, file_pattern, FileType.File)


def compute_file_digests(files_df: DataFrame, root: str) -> DataFrame:
    """Compute the SHA-256 ``digest`` of each ``file_path``. Files are streamed, so they can be of any size."""

    def hash_file(
        filesystem: FileSystem, full_path: str, relative_path: str
    ) -> Iterator[tuple]:
        hasher = hashlib.sha256()
        with filesystem.open_input_stream(full_path, compression=None) as stream:
            while chunk := stream.read(_READ_BYTES):
                hasher.update(chunk)
        yield relative_path, hasher.hexdigest()

    return _flat_map_paths(
        _repartition_by_path(files_df),
        root,
        hash_file,
        "file_path string, digest string",
    )


def read_parquet_footers(files_df: DataFrame, root: str) -> DataFrame:
    """Return the ``size_bytes`` and ``row_count`` of the Parquet file at each ``file_path``, reading only metadata."""

    def read_footer(
        filesystem: FileSystem, full_path: str, relative_path: str
    ) -> Iterator[tuple]:
        with filesystem.open_input_file(full_path) as file:
            yield relative_path, file.size(), pq.read_metadata(file).num_rows

    return _flat_map_paths(
        _repartition_by_path(files_df),
        root,
        read_footer,
        "file_path string, size_bytes bigint, row_count bigint",
    )


def _list_children(
    dirs_df: DataFrame, root: str, pattern: str, file_type: FileType
) -> DataFrame:
    alternatives = [
        part.split(",") if i % 2 else [part]
        for i, part in enumerate(re.split("[{}]", pattern))
    ]
    name_regex = re.compile(
        "|".join(translate("".join(parts)) for parts in product(*alternatives))
    )

    def list_directory(
        filesystem: FileSystem, full_path: str, relative_path: str
    ) -> Iterator[tuple]:
        for child in filesystem.get_file_info(
            FileSelector(full_path, allow_not_found=True)
        ):
            if child.type == file_type and name_regex.match(child.base_name):
                yield posixpath.join(relative_path, child.base_name), child.size

    return _flat_map_paths(
        dirs_df, root, list_directory, "file_path string, size_bytes bigint"
    )


def _repartition_by_path(paths_df: DataFrame) -> DataFrame:
    return paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def _flat_map_paths(
    paths_df: DataFrame,
    root: str,
    func: Callable[..., Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Call ``func(filesystem, full_path, relative_path)`` for each ``file_path`` and return the rows it yields."""
    uri = Location(paths_df.sparkSession, root).arrow_uri
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        relative_paths = (
            path for batch in batches for path in batch["file_path"].to_pylist()
        )
        rows = (
            row
            for path in relative_paths
            for row in func(filesystem, posixpath.join(base_path, path), path)
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch_rows)], schema=arrow_schema
            )

    return paths_df.select("file_path").mapInArrow(process_batches, schema)
