"""Write text files with names taken from a column, which Spark's built-in writers do not support."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from stintworks.partitioning import repartition_by_hash
from stintworks.sources.filesystem import Location


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write each ``line``, ordered by ``position``, to its ``output_path`` relative to ``folder``.

    Executors stream the lines rather than holding whole files in memory. Each file is written to a temporary path
    and renamed once complete, overwriting any existing file, so task retries and speculative execution are safe.
    """
    uri = Location(lines.sparkSession, folder).arrow_uri

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        """Yield the path and bytes of each run of consecutive lines with the same output path."""
        for batch in batches:
            runs = pc.run_end_encode(batch["output_path"])
            for path, (start, end) in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                run_lines = pa.ListArray.from_arrays(
                    [start, end], batch["line"].cast(pa.string())
                )
                yield path, pc.binary_join(run_lines, "")[0].as_buffer()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for output_path, chunks in groupby(
            iter_file_chunks(batches), key=itemgetter(0)
        ):
            target_path = posixpath.join(root, output_path)
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid.uuid4().hex}.tmp"
            )
            filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(
                temp_path, buffer_size=1 << 20
            ) as stream:
                for _, content in chunks:
                    stream.write(content)
            filesystem.move(temp_path, target_path)
        return iter(())

    sorted_lines = repartition_by_hash(lines, "output_path").sortWithinPartitions(
        "output_path", "position"
    )
    terminated_lines = sorted_lines.selectExpr(
        "output_path", r"concat(line, '\n') AS line"
    )
    terminated_lines.mapInArrow(write_partition, "output_path string").count()
