"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.RLock()


class Location:
    """A path on local disk, HDFS or an object store, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._jvm = path, spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def arrow_uri(self) -> str:
        """The fully qualified, percent-encoded URI in the form PyArrow expects."""
        return (
            self._fs.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    @property
    def absolute_path(self) -> str:
        """The absolute path, without the scheme or authority."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has_matches(self) -> bool:
        """Treat the path as a glob and return whether anything matches it."""
        return bool(self._fs.globStatus(self._path))

    def last_match(self) -> str | None:
        """Treat the path as a glob and return the name of the last match in sort order, or None."""
        matches = self._fs.globStatus(self._path)
        return matches[-1].getPath().getName() if matches else None

    def matches_below(self, glob: str) -> list[str]:
        """Return the relative paths under this directory that match a glob."""
        matches = self._fs.globStatus(self._path.suffix(f"/{glob}")) or ()
        depth = glob.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def child_names(self) -> set[str]:
        """Return the names of this directory's entries, fetched from the JVM in a single call."""
        if not self.exists():
            return set()
        children = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        # The null character is a safe delimiter because paths cannot contain it.
        joined_paths = self._jvm.scala.Predef.genericWrapArray(children).mkString("\0")
        return {child.rpartition("/")[2] for child in joined_paths.split("\0") if child}

    def size_bytes(self) -> int:
        """Return the total size of the files at or under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, num_bytes: int) -> str:
        """Read up to ``num_bytes`` from the start of the file and decode them as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes)).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file."""
        self._write(text, overwrite=True)

    def write_new_text(self, text: str) -> None:
        """Create a small file, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._write(text, overwrite=False)

    def _write(self, text: str, overwrite: bool) -> None:
        stream = self._fs.create(self._path, overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class OwnedFolder(Location):
    """A directory created by this object, and therefore the only kind of location that can be deleted.

    It is created empty, or by renaming ``moved_from``, a staging directory that the same job has just written.
    """

    def __init__(self, spark: SparkSession, path: str, moved_from: str | None = None):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path.getParent() if moved_from else self._path)
        if moved_from and not self._fs.rename(
            Location(spark, moved_from)._path, self._path
        ):
            raise OSError(f"{moved_from} could not be moved to {path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


@contextmanager
def listing_in_batches(spark: SparkSession) -> Iterator[None]:
    """Limit file listing parallelism to two tasks per core for scans defined in this block.

    By default Spark launches one task per directory, and the task overhead far exceeds the listing time. A value
    set explicitly on the session is not overridden.
    """
    with _LISTING_LOCK:
        is_default = spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
        if is_default:
            spark.conf.set(
                _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
            )
        try:
            yield
        finally:
            if is_default:
                spark.conf.unset(_LISTING_PARALLELISM_KEY)


def filter_existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that exist. With an explicit schema, Spark reads an empty path list as an empty DataFrame."""
    return [path for path in paths if Location(spark, path).exists()]
