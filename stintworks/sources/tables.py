"""Input tables, stored in one folder with a ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.functions.durations import to_micros
from stintworks.functions.expressions import identifier
from stintworks.schemas import TABLES, TableSchema
from stintworks.sources.filesystem import Location
from stintworks.sources.stored_table import StoredTable
from stintworks.sources.table_version import Layout

# Imported tables are partitioned by the season that their rows were delivered for.
SEASON_COLUMN = "delivered_season"
_SEASON_LAYOUT = Layout(partition_by=(SEASON_COLUMN,))


def normalise_types(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Convert duration strings to microseconds and NaN to null. Already typed columns are left unchanged."""
    durations = schema.durations

    def normalise_column(name: str, dtype: str) -> str:
        column = identifier(name)
        if dtype == "string" and name in durations:
            return f"{to_micros(column)} AS {column}"
        return f"nanvl({column}, NULL) AS {column}" if dtype == "double" else column

    return df.selectExpr(*(normalise_column(name, dtype) for name, dtype in df.dtypes))


@dataclass(frozen=True)
class InputTables:
    """Reads the tables in a folder using their declared schemas, optionally filtered by season."""

    spark: SparkSession
    folder: str
    seasons: tuple[int, ...] | None = None

    def for_seasons(self, seasons: Iterable[int] | None) -> InputTables:
        """Return a copy filtered to ``seasons``, or this instance if ``seasons`` is None."""
        return (
            self
            if seasons is None
            else InputTables(self.spark, self.folder, tuple(seasons))
        )

    def exists(self, name: str) -> bool:
        return (
            Location(self.spark, self._path(name)).exists()
            or self._stored(name).exists()
        )

    def raw(self, name: str) -> DataFrame:
        """Read a table as delivered, without type normalisation."""
        return self._read(name, TABLES[name])

    def typed(self, name: str, durations: Collection[str] | None = None) -> DataFrame:
        """Read a table with durations in microseconds, as the operators expect.

        If ``durations`` is given, all other duration columns are dropped. Spark would prune them anyway, but they
        add to query planning time.
        """
        schema = TABLES[name]
        unused_columns = (
            []
            if durations is None
            else [column for column in schema.durations if column not in durations]
        )
        return normalise_types(
            self._read(name, schema.without(*unused_columns)), schema
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a stream that picks up files as they arrive.

        Skips files that an import had already superseded when the stream was defined.
        """
        reader = self.spark.readStream.schema(TABLES[name].raw_ddl).option(
            "recursiveFileLookup", "true"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source requires a directory or a glob; using a glob lets the path match a single file too.
        df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        table = self._stored(name)
        if table.exists():
            all_files = (
                self.spark.read.schema(table.schema)
                .parquet(table.path, recursiveFileLookup=True)
                .inputFiles()
            )
            superseded_files = [
                posixpath.join(*file.split("/")[-2:])
                for file in set(all_files) - set(table.read().inputFiles())
            ]
            df = df.filter(
                ~F.substring_index("_metadata.file_path", "/", -2).isin(
                    superseded_files
                )
            )
        return self._in_seasons(df)

    def replace_seasons(self, name: str, df: DataFrame) -> None:
        """Write raw rows, overwriting only the seasons present in their ``SEASON_COLUMN``."""
        table = self._stored(name)
        df = df.select(*TABLES[name].types, SEASON_COLUMN)
        if not self.exists(name):
            table.replace(df, _SEASON_LAYOUT)
        elif table.exists() and table.layout == _SEASON_LAYOUT:
            table.replace_groups(df, [SEASON_COLUMN])
        elif not df.isEmpty():
            existing_df = (
                InputTables(self.spark, self.folder)
                .raw(name)
                .withColumn(SEASON_COLUMN, F.col("race_year"))
            )
            table.replace(
                df.unionByName(
                    existing_df.join(
                        df.select(SEASON_COLUMN).distinct(), SEASON_COLUMN, "anti"
                    )
                ),
                _SEASON_LAYOUT,
            )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _stored(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self._path(name))

    def _read(self, name: str, schema: TableSchema) -> DataFrame:
        table = self._stored(name)
        reader = self.spark.read.schema(schema.raw_ddl)
        df = table.read() if table.exists() else reader.parquet(table.path)
        return self._in_seasons(df.selectExpr(*schema.types))

    def _in_seasons(self, df: DataFrame) -> DataFrame:
        if self.seasons is None or "race_year" not in df.columns:
            return df
        return df.filter(df["race_year"].isin(*self.seasons))
