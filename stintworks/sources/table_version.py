"""A snapshot of a stored table: its schema, layout, data files and data-skipping index."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintworks.functions.expressions import literal, literal_list, named_columns
from stintworks.functions.names import percent_decode
from stintworks.sources.file_manifest import list_files
from stintworks.sources.filesystem import Location, listing_in_batches
from stintworks.sources.versions import VERSION_NAME_PATTERN, PendingCommit

MAX_ROWS_PER_FILE = 5_000_000

# Index metadata columns: the data file path, and the number of rows in that file with the entry's values.
DATA_FILE, FILE_ROWS = "_file", "_rows"


@dataclass(frozen=True)
class Layout:
    """Physical layout: partition columns become directories, and cluster columns sort rows for Parquet data skipping.

    A small index table records the index column values in each file, so that lookups open only matching files.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    index_by: tuple[str, ...] = ()

    @property
    def indexed(self) -> list[str]:
        return [*self.index_by, *self.partition_by]


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``parts`` maps each data directory to its live file paths, or None if all files are live."""

    spark: SparkSession
    path: str
    schema: StructType
    layout: Layout
    parts: Mapping[str, list[str] | None] = field(default_factory=dict)
    ledger: str | None = None

    @classmethod
    def from_manifest(
        cls, spark: SparkSession, path: str, manifest: dict | None
    ) -> TableVersion:
        if manifest is None:
            raise FileNotFoundError(f"{path} holds no completely loaded table")
        layout = Layout(
            **{
                field_name: tuple(columns)
                for field_name, columns in manifest["layout"].items()
            }
        )
        return cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            layout,
            manifest["parts"],
            manifest["ledger"],
        )

    def commit(self, txn: PendingCommit) -> None:
        metadata = {
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
            "parts": dict(self.parts),
        }
        txn.commit(
            filter(None, [*self.parts, self.ledger]), ledger=self.ledger, **metadata
        )

    def live_paths(self) -> list[str]:
        """Return the live data directories and individual files, relative to the table root."""
        return [
            path for folder, files in self.parts.items() for path in files or [folder]
        ]

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the whole snapshot, or only the given directories or files."""
        paths = self.live_paths() if paths is None else paths
        reader = self.spark.read.schema(self.schema)
        if paths and self.layout.partition_by:
            # These options let Spark read partitions from multiple data directories in a single scan.
            reader = reader.options(
                basePath=self.path, ignoreInvalidPartitionPaths="true"
            )
        with listing_in_batches(self.spark):
            df = reader.parquet(*(f"{self.path}/{path}" for path in paths))
        return df if df.columns == self.schema.names else df.select(self.schema.names)

    def files(self) -> DataFrame:
        """Return the ``file_path`` of each live data file. The listing runs on the executors."""
        files_df = list_files(
            self.spark, self.path, self._file_glob("{" + ",".join(self.parts) + "}")
        )
        return files_df.filter(self._is_live("file_path"))

    def index(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return the indexed column values in each ``DATA_FILE``. Non-indexed ``columns`` require a table scan."""
        indexed_columns = self.layout.indexed
        if not self.layout.index_by or not set(columns) <= set(indexed_columns):
            return _build_index_entries(
                self.read(), list(dict.fromkeys([*indexed_columns, *columns]))
            )
        schema = (
            StructType([self.schema[name] for name in indexed_columns])
            .add(DATA_FILE, "string")
            .add(FILE_ROWS, "long")
        )
        index_df = self.spark.read.schema(schema).parquet(
            *map(self._index_path, self.parts)
        )
        return index_df.filter(self._is_live(DATA_FILE))

    def with_rows(
        self, txn: PendingCommit, df: DataFrame, suffix: str = ""
    ) -> TableVersion:
        """Write ``df``, which must match the table schema, to a new data directory and return the updated snapshot."""
        folder = txn.version + suffix
        _build_writer(df, self.layout).mode("append").parquet(
            txn.new_folder(folder).path
        )
        if self.layout.index_by:
            _build_index_entries(
                self.read([folder]), self.layout.indexed
            ).write.parquet(self._index_path(folder))
        return replace(self, parts={**self.parts, folder: None})

    def with_ledger(
        self, txn: PendingCommit, ledger_df: DataFrame | None
    ) -> TableVersion:
        if ledger_df is None:
            return self
        folder = f"{txn.version}-ledger"
        ledger_df.write.mode("append").parquet(txn.new_folder(folder).path)
        return replace(self, ledger=folder)

    def without_files(self, files: Collection[str]) -> TableVersion:
        parts = dict(self.parts)
        for folder in {file.partition("/")[0] for file in files}:
            live_files = parts.pop(folder) or Location(
                self.spark, self.path
            ).matches_below(self._file_glob(folder))
            if remaining := sorted(set(live_files).difference(files)):
                parts[folder] = remaining
        return replace(self, parts=parts)

    def _file_glob(self, folder: str) -> str:
        return "/".join(
            [folder, *(f"{column}=*" for column in self.layout.partition_by), "part-*"]
        )

    def _is_live(self, path_column: str) -> str:
        live_dirs_sql = literal_list(
            ["", *(folder for folder, files in self.parts.items() if files is None)]
        )
        live_files_sql = literal_list(
            ["", *(path for files in self.parts.values() for path in files or ())]
        )
        return f"substring_index({path_column}, '/', 1) IN ({live_dirs_sql}) OR {path_column} IN ({live_files_sql})"

    def _index_path(self, folder: str) -> str:
        return f"{self.path}/{folder}/_index/entries"


def _build_index_entries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    relative_path_sql = (
        f"regexp_extract({DATA_FILE}, {literal(f'.*/({VERSION_NAME_PATTERN}.*)')})"
    )
    return (
        df.select(*columns, *named_columns(**{DATA_FILE: "_metadata.file_path"}))
        .groupBy(*columns, DATA_FILE)
        .agg(*named_columns(**{FILE_ROWS: "count(*)"}))
        .withColumn(DATA_FILE, F.expr(percent_decode(relative_path_sql)))
    )


def _build_writer(df: DataFrame, layout: Layout) -> DataFrameWriter:
    if layout.partition_by:
        # The rebalance hint assigns each partition to one write task, splitting only oversized partitions.
        df = df.hint("rebalance", *layout.partition_by)
        df = df.sortWithinPartitions(*layout.partition_by, *layout.cluster_by)
    elif layout.cluster_by:
        # Salt the range partitioning with the source partition ID so that a skewed key is spread over several files.
        df = (
            df.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(*layout.cluster_by, "_origin")
            .drop("_origin")
            .sortWithinPartitions(*layout.cluster_by)
        )
    return df.write.partitionBy(*layout.partition_by).option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )
