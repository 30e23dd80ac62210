"""Partitioned, clustered and indexed Parquet tables that stay consistent when a write fails or is interrupted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintworks.functions.expressions import (
    identifier,
    literal,
    named_columns,
    window_clause,
)
from stintworks.sources.file_manifest import read_parquet_footers
from stintworks.sources.filesystem import Location
from stintworks.sources.table_version import (
    DATA_FILE,
    DEFAULT_LAYOUT,
    Layout,
    TableVersion,
)
from stintworks.sources.versions import VersionedFolder


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table in a ``VersionedFolder``. Each transaction writes its rows once and commits atomically.

    A transaction may include a *ledger*, an auxiliary table such as a log of ingested files. It replaces the previous
    ledger in the same commit as the data, so the two are always consistent. Concurrency is optimistic: if two writers
    overlap, the second to commit fails.
    """

    spark: SparkSession
    path: str

    @property
    def folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    @property
    def schema(self) -> StructType:
        return self._current().schema

    @property
    def layout(self) -> Layout:
        return self._current().layout

    def exists(self) -> bool:
        return self.folder.current() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot, unaffected by later commits. Each call lists the files, so reuse the result."""
        return self._current().read()

    def lookup(self, condition: Column) -> DataFrame:
        """Filter on index and partition columns, without listing or opening data files that have no matching rows."""
        snapshot = self._current()
        files = (
            snapshot.index().filter(condition).select(DATA_FILE).distinct().collect()
        )
        return snapshot.read(sorted(file for (file,) in files)).filter(condition)

    def index(self) -> DataFrame:
        """Return the distinct index and partition column values in each data file, with their row counts."""
        return self._current().index()

    def partitions_with(self, condition: Column) -> list:
        """Return the partition values that have rows matching a condition on the index columns."""
        partitions_df = (
            self.index().filter(condition).select(*self.layout.partition_by).distinct()
        )
        return [value for (value,) in partitions_df.collect()]

    def ledger(self, schema_ddl: str) -> DataFrame:
        """Read the last committed ledger, or return an empty DataFrame if the ledger or the table does not exist."""
        folder = (self.folder.current() or {}).get("ledger")
        return self.spark.read.schema(schema_ddl).parquet(
            *([f"{self.path}/{folder}"] if folder else [])
        )

    def create(self, schema: StructType, layout: Layout = DEFAULT_LAYOUT) -> None:
        """Create an empty table if one does not already exist."""
        self.folder.require_own()
        with self.folder.change() as txn:
            if txn.base is None:
                TableVersion(self.spark, self.path, schema, layout).commit(txn)

    def replace(self, df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> None:
        """Overwrite the table with ``df`` and reset the ledger. ``df`` may be derived from this table."""
        self.folder.require_own()
        with self.folder.change() as txn:
            TableVersion(self.spark, self.path, df.schema, layout).with_rows(
                txn, df
            ).commit(txn)

    def replace_groups(
        self,
        df: DataFrame,
        keys: Sequence[str],
        groups_df: DataFrame | None = None,
        ledger_df: DataFrame | None = None,
    ) -> None:
        """Delete existing rows that match ``groups_df`` (by default ``df``) on ``keys``, and insert ``df``.

        Files with only matching rows are dropped, and files that also have other rows are rewritten without the
        matches. Affected files are found through the index if it covers the keys, and by a table scan otherwise.
        """
        with self.folder.change() as txn:
            snapshot = self._version(txn.base)
            updated = snapshot.with_rows(txn, _conform_to_schema(df, snapshot.schema))
            group_key = F.struct(*keys)
            groups_df = (
                (updated.read([txn.version]) if groups_df is None else groups_df)
                .select(group_key.alias("_group"))
                .distinct()
            )
            matched_files = (
                snapshot.index(keys)
                .join(groups_df, group_key == F.col("_group"), "left")
                .groupBy(DATA_FILE)
                .agg(
                    *named_columns(
                        is_hit="count(_group) > 0", is_shared="count(_group) < count(*)"
                    )
                )
                .filter("is_hit")
                .collect()
            )
            if files_to_rewrite := [
                file[DATA_FILE] for file in matched_files if file.is_shared
            ]:
                updated = updated.with_rows(
                    txn,
                    snapshot.read(files_to_rewrite).join(
                        groups_df, group_key == F.col("_group"), "anti"
                    ),
                    "-rest",
                )
            updated.without_files(
                {file[DATA_FILE] for file in matched_files}
            ).with_ledger(txn, ledger_df).commit(txn)

    def append(self, df: DataFrame, ledger_df: DataFrame | None = None) -> None:
        """Append rows using the table's existing schema and layout.

        Columns are resolved by name. Extra columns are dropped; missing columns and values that fail to cast are null.
        """
        with self.folder.change() as txn:
            snapshot = self._version(txn.base)
            snapshot.with_rows(
                txn, _conform_to_schema(df, snapshot.schema)
            ).with_ledger(txn, ledger_df).commit(txn)

    def recluster(self, cluster_by: Sequence[str]) -> None:
        """Rewrite the table into a single data directory, clustered by the given columns. The ledger is preserved."""
        with self.folder.change() as txn:
            snapshot = self._version(txn.base)
            if unknown_columns := set(cluster_by) - set(snapshot.schema.names):
                raise ValueError(
                    f"{self.path} has no columns {sorted(unknown_columns)}"
                )
            empty_version = replace(
                snapshot,
                layout=replace(snapshot.layout, cluster_by=tuple(cluster_by)),
                parts={},
            )
            empty_version.with_rows(txn, snapshot.read()).commit(txn)

    def size_bytes(self) -> int:
        """Return the storage size of the current snapshot."""
        return sum(
            Location(self.spark, f"{self.path}/{path}").size_bytes()
            for path in self._current().live_paths()
        )

    def stats(self) -> DataFrame:
        """Return one row with the table's layout, row count, file count and size, reading only Parquet footers."""
        snapshot = self._current()
        metrics = named_columns(
            partition_columns=literal(",".join(snapshot.layout.partition_by)),
            cluster_columns=literal(",".join(snapshot.layout.cluster_by)),
            row_count="coalesce(sum(row_count), 0)",
            file_count="count(*)",
            size_bytes="coalesce(sum(size_bytes), 0)",
        )
        return (
            read_parquet_footers(snapshot.files(), self.path)
            .filter("row_count > 0")
            .agg(*metrics)
        )

    def check_order(self, cluster_by: Sequence[str]) -> DataFrame:
        """Return sort order metrics; ``rows_out_of_order`` is 0 if every file is sorted by ``cluster_by``."""
        sort_key = f"struct({', '.join(cluster_by)})"
        # Each window partition is a single file, whose row count is capped at write time.
        return (
            self.read()
            .select(
                "_metadata.file_path",
                "_metadata.file_size",
                "_metadata.row_index",
                *named_columns(key=sort_key),
            )
            .select(
                "*",
                *named_columns(
                    key_before=f"lag(key) {window_clause('file_path', order_by='row_index')}"
                ),
            )
            .agg(
                *named_columns(
                    cluster_columns=literal(",".join(cluster_by)),
                    row_count="count(*)",
                    key_count="count(DISTINCT key)",
                    rows_out_of_order="count_if(key < key_before)",
                    file_count="count_if(row_index = 0)",
                    size_bytes="coalesce(sum(if(row_index = 0, file_size, 0)), 0)",
                )
            )
        )

    def _current(self) -> TableVersion:
        return self._version(self.folder.current())

    def _version(self, manifest: dict | None) -> TableVersion:
        return TableVersion.from_manifest(self.spark, self.path, manifest)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({identifier(field.name) if field.name in input_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
            for field in schema
        )
    )
