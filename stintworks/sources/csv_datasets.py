"""CSV datasets written by the export jobs: UTF-8 part files, each with a header row, in a versioned lake."""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from stintworks.concurrency import run_concurrently
from stintworks.functions.expressions import identifier
from stintworks.operators.frames import union_by_name
from stintworks.partitioning import repartition_by_hash
from stintworks.sources.filesystem import Location
from stintworks.sources.headers import HeaderMapper, resolve_headers, own_name
from stintworks.sources.versions import PendingCommit, VersionedFolder

# Escape quotes by doubling them and preserve whitespace, so that every value except the empty string round-trips.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable on read, so cap each file at a size that one task can handle.
ROWS_PER_FILE = 1_000_000

_HEADER_BYTES = 1 << 16
_SEASON_COLUMN = "_season"


class Dataset(NamedTuple):
    """A lake-relative directory of part files and its column-to-header mapping. ``season=None`` means all seasons."""

    name: str
    season: int | None
    folder: str
    headings: dict[str, str]


@dataclass(frozen=True)
class CsvLake:
    """Versioned CSV datasets stored under ``<dataset>/<version>`` or ``<season>/<dataset>/<version>``.

    All datasets in a write are committed atomically once they are complete. A failed write leaves the lake unchanged.
    External tools can find the current directories in the latest file under ``_manifests``.
    """

    spark: SparkSession
    path: str

    @property
    def folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def write(
        self,
        datasets: Mapping[str, DataFrame],
        header_mapper: HeaderMapper = own_name,
        clear: bool = False,
    ) -> list[str]:
        """Overwrite each dataset in full and return the names of the non-empty ones.

        Empty datasets are skipped. Their previous version is retained unless ``clear`` is set.
        """

        def write_unpartitioned(
            txn: PendingCommit, name: str, header_map: dict[str, str]
        ) -> list[Dataset]:
            if datasets[name].isEmpty():
                return []
            folder = f"{name}/{txn.version}"
            _write_parts(
                _build_csv_writer(datasets[name], header_map),
                txn.new_folder(folder).path,
            )
            return [Dataset(name, None, folder, header_map)]

        return [
            dataset.name
            for dataset in self._commit(
                datasets, header_mapper, write_unpartitioned, [None] if clear else []
            )
        ]

    def write_seasons(
        self,
        datasets: Mapping[str, DataFrame],
        header_mapper: HeaderMapper = own_name,
        clear: Collection[int] = (),
    ) -> dict[str, list[int]]:
        """Overwrite the seasons present in each DataFrame in a single pass, and return those seasons by dataset.

        For seasons listed in ``clear``, the previous version is dropped even if there are no new rows.
        """

        def write_by_season(
            txn: PendingCommit, name: str, header_map: dict[str, str]
        ) -> list[Dataset]:
            staging_dir = txn.new_folder(f"_{txn.version}-{name}")
            df = datasets[name]
            _write_parts(
                _build_csv_writer(
                    df.withColumn(_SEASON_COLUMN, df.race_year), header_map
                ).partitionBy(_SEASON_COLUMN),
                staging_dir.path,
            )
            written = []
            for partition in staging_dir.matches_below(f"{_SEASON_COLUMN}=*"):
                season = int(partition.partition("=")[2])
                written.append(
                    Dataset(name, season, f"{season}/{name}/{txn.version}", header_map)
                )
                txn.new_folder(
                    written[-1].folder, moved_from=f"{staging_dir.path}/{partition}"
                )
            staging_dir.remove()
            return written

        written = self._commit(datasets, header_mapper, write_by_season, clear)
        return {
            name: sorted(dataset.season for dataset in written if dataset.name == name)
            for name in datasets
        }

    def datasets(
        self, name: str, seasons: Collection[int] | None = None
    ) -> list[Dataset]:
        """List a dataset's current manifest entries, optionally filtered by season. Skip those with no part files."""
        entries = (
            dataset
            for dataset in _datasets_from_manifest(self.folder.current())
            if dataset.name == name
        )
        selected = (
            dataset
            for dataset in entries
            if seasons is None or dataset.season in seasons
        )
        return [
            dataset for dataset in selected if self._part_files(dataset).has_matches()
        ]

    def header(self, dataset: Dataset) -> list[str]:
        """Read the header row from the dataset's last part file."""
        file = Location(
            self.spark,
            f"{self.path}/{dataset.folder}/{self._part_files(dataset).last_match()}",
        )
        return next(
            csv.reader(io.StringIO(file.read_start(_HEADER_BYTES), newline="")), []
        )

    def read(
        self,
        name: str,
        schema: StructType | str,
        seasons: Collection[int] | None = None,
        header_mapper: HeaderMapper | None = None,
    ) -> DataFrame:
        """Read a dataset into ``schema``, resolving columns with ``header_mapper`` or the mapping saved at write time.

        Extra columns are ignored. Raises ``ValueError`` if a schema column is missing from the files.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths_by_header = defaultdict(list)
        for dataset in self.datasets(name, seasons):
            header_map = (
                resolve_headers(name, schema.names, header_mapper)
                if header_mapper
                else dataset.headings
            )
            header = self.header(dataset)
            if missing := [
                column
                for column in schema.names
                if header_map.get(column) not in header
            ]:
                raise ValueError(
                    f"{self.path}/{dataset.folder} has no headings for the columns {missing}"
                )
            paths_by_header[
                tuple(header), tuple(map(header_map.get, schema.names))
            ].append(f"{self.path}/{dataset.folder}")
        scan_groups = paths_by_header or {(tuple(schema.names),) * 2: []}
        return union_by_name(
            self._scan(paths, schema, *header_spec)
            for header_spec, paths in scan_groups.items()
        )

    def _scan(
        self,
        paths: list[str],
        schema: StructType,
        header: Sequence[str],
        source_columns: Sequence[str],
    ) -> DataFrame:
        types = {
            column: field.dataType for column, field in zip(source_columns, schema)
        }
        file_schema = StructType(
            [StructField(column, types.get(column, StringType())) for column in header]
        )
        df = (
            self.spark.read.schema(file_schema)
            .options(multiLine="true", **_CSV_OPTIONS)
            .csv(paths)
        )
        return df.selectExpr(
            *(
                f"{identifier(old)} AS {identifier(new)}"
                for old, new in zip(source_columns, schema.names)
            )
        )

    def _commit(
        self,
        datasets: Mapping[str, DataFrame],
        header_mapper: HeaderMapper,
        write_fn: Callable[[PendingCommit, str, dict[str, str]], list[Dataset]],
        clear: Collection[int | None],
    ) -> list[Dataset]:
        header_maps = {
            name: resolve_headers(name, df.columns, header_mapper)
            for name, df in datasets.items()
        }
        with self.folder.change() as txn:
            results = run_concurrently(
                self.spark,
                lambda name: write_fn(txn, name, header_maps[name]),
                datasets,
            )
            written = [dataset for result in results.values() for dataset in result]
            previous = _datasets_from_manifest(txn.base)
            replaced = {(name, season) for name in datasets for season in clear}
            replaced |= {(dataset.name, dataset.season) for dataset in written}
            current = [
                dataset
                for dataset in previous
                if (dataset.name, dataset.season) not in replaced
            ] + written
            if current != previous:
                entries = [dataset._asdict() for dataset in current]
                txn.commit((dataset.folder for dataset in current), datasets=entries)
        return written

    def _part_files(self, dataset: Dataset) -> Location:
        return Location(self.spark, f"{self.path}/{dataset.folder}/part-*")


def overwrite_partitions(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: str,
    header_map: Mapping[str, str],
) -> None:
    """Write one sorted file per ``key=value`` partition, leaving partitions absent from ``df`` untouched.

    Spark commits the new files only after all of them are written, so a failure before that point changes nothing.
    """
    writer = _build_csv_writer(
        repartition_by_hash(df, *keys).sortWithinPartitions(*keys, order_by), header_map
    )
    # Dynamic overwrite renames partitions one at a time. For a new path, append can rename whole directory trees.
    mode = "overwrite" if Location(df.sparkSession, path).exists() else "append"
    writer.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(
        *keys
    ).csv(path)


def _datasets_from_manifest(manifest: dict | None) -> list[Dataset]:
    return [Dataset(**entry) for entry in manifest["datasets"]] if manifest else []


def _build_csv_writer(df: DataFrame, header_map: Mapping[str, str]) -> DataFrameWriter:
    def format_column(name: str, dtype: str) -> str:
        value = (
            f"initcap(string({identifier(name)}))"
            if dtype == "boolean"
            else identifier(name)
        )
        return f"{value} AS {identifier(header_map.get(name, name))}"

    return df.selectExpr(
        *(format_column(name, dtype) for name, dtype in df.dtypes)
    ).write.options(**_CSV_OPTIONS)


def _write_parts(writer: DataFrameWriter, output_dir: str) -> None:
    writer.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE).csv(output_dir)
