"""Export the four warehouse tables to CSV by season, and load the warehouse from those files alone."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.concurrency import run_concurrently
from stintworks.functions.durations import format_duration
from stintworks.functions.expressions import (
    explode_rows,
    literal,
    literal_list,
    named_columns,
)
from stintworks.jobs.load import wide_laps
from stintworks.operators.enrichment import WIDE_LAPS
from stintworks.operators.frames import union_by_name
from stintworks.schemas import TABLES
from stintworks.sources.csv_datasets import CsvLake
from stintworks.sources.headers import HeaderMapper, resolve_headers, own_name
from stintworks.sources.table_version import DEFAULT_LAYOUT
from stintworks.sources.tables import InputTables, normalise_types
from stintworks.sources.warehouse import LAP_TABLE, LAYOUTS, SOURCE_TABLES, Warehouse

log = logging.getLogger(__name__)

_SCHEMAS = {
    name: WIDE_LAPS if name == LAP_TABLE else TABLES[source]
    for name, source in SOURCE_TABLES.items()
}

# Expression summed into a column's checksum, by data type. Dates and timestamps have no checksum.
_CHECKSUM_EXPRS = {
    "string": "length({})",
    "boolean": "int({})",
    "bigint": "CAST({} AS DECIMAL(19, 0))",
    "double": "{}",
}


class LakeLoadResult(NamedTuple):
    """Result of a lake load: the missing seasons per dataset, and statistics per loaded table, season and column."""

    skipped_seasons: dict[str, list[int]]
    columns: DataFrame


def export_and_load_lake(
    tables: InputTables,
    seasons: Sequence[int] | None,
    lake: str,
    folder: str,
    heading: HeaderMapper = own_name,
) -> LakeLoadResult:
    """Run ``export_lake`` and then ``load_lake``.

    Use ``headers.make_header_mapper`` to build ``heading`` from per-dataset mappings.
    """
    export_lake(tables, seasons, lake, heading)
    return load_lake(tables.spark, seasons, lake, folder, heading)


def export_lake(
    tables: InputTables,
    seasons: Sequence[int] | None,
    lake: str,
    heading: HeaderMapper = own_name,
) -> dict[str, list[int]]:
    """Write the warehouse tables to the lake with durations as strings, and return the seasons written per table."""
    tables = tables.for_seasons(seasons)

    def build_export_df(name: str) -> DataFrame:
        df = (
            wide_laps(tables)
            if name == LAP_TABLE
            else tables.typed(SOURCE_TABLES[name])
        )
        return df.withColumns(
            {
                column: F.expr(format_duration(column))
                for column in _SCHEMAS[name].durations
            }
        )

    return CsvLake(tables.spark, lake).write_seasons(
        {name: build_export_df(name) for name in _SCHEMAS}, heading
    )


def load_lake(
    spark: SparkSession,
    seasons: Sequence[int] | None,
    lake: str,
    folder: str,
    heading: HeaderMapper | None = None,
) -> LakeLoadResult:
    """Overwrite the given seasons (all in the lake if None) in the warehouse with lake data, parsing durations.

    Columns are matched using ``heading``, or else the headers they were written with. If a dataset is missing for a
    season, its table keeps the existing rows for that season. The statistics give each column's ``heading`` and
    ``column_position`` in the files, and its stored row count, non-null count and checksum.
    """
    csv_lake = CsvLake(spark, lake)
    warehouse = Warehouse(spark, folder)
    available_seasons = {
        name: [
            dataset.season
            for dataset in csv_lake.datasets(name, seasons)
            if dataset.season
        ]
        for name in _SCHEMAS
    }
    requested_seasons = (
        set().union(*available_seasons.values()) if seasons is None else set(seasons)
    )
    skipped_seasons = {
        name: sorted(requested_seasons.difference(available_seasons[name]))
        for name in _SCHEMAS
    }

    def load_table(name: str) -> DataFrame:
        if skipped_seasons[name]:
            log.warning(
                "Skipping the seasons %s, which have no %s in %s",
                skipped_seasons[name],
                name,
                lake,
            )
        df = normalise_types(
            csv_lake.read(
                name, _SCHEMAS[name].raw_ddl, available_seasons[name], heading
            ),
            _SCHEMAS[name],
        )
        table = warehouse.table(name)
        is_loaded = F.col("race_year").isin(available_seasons[name])
        if not table.exists():
            table.replace(df, LAYOUTS[name] if name == LAP_TABLE else DEFAULT_LAYOUT)
        elif table.read().dtypes != df.dtypes:
            # The existing table stores durations as strings, so convert the retained seasons too.
            retained_df = warehouse.typed(name).filter(~is_loaded.eqNullSafe(True))
            table.replace(df.unionByName(retained_df), table.layout)
        elif available_seasons[name]:
            table.replace_groups(df, ["race_year"])
        return _compute_load_stats(
            table.read().filter(is_loaded),
            name,
            _season_header_expr(csv_lake, name, available_seasons[name], heading),
        )

    return LakeLoadResult(
        skipped_seasons,
        union_by_name(run_concurrently(spark, load_table, _SCHEMAS).values()),
    )


def _season_header_expr(
    lake: CsvLake, name: str, seasons: Sequence[int], heading: HeaderMapper | None
) -> str:
    """Build a SQL expression that maps a row's season to its CSV ``headings`` and the corresponding ``columns``."""
    branches = []
    for dataset in lake.datasets(name, seasons):
        header_by_column = (
            resolve_headers(name, _SCHEMAS[name].types, heading)
            if heading
            else dataset.headings
        )
        column_by_header, header_row = {
            header: column for column, header in header_by_column.items()
        }, lake.header(dataset)
        headers_sql = literal_list(header_row)
        columns_sql = literal_list(
            column_by_header.get(header, "") for header in header_row
        )
        branches.append(
            f"WHEN {dataset.season} THEN (array({headers_sql}) AS headings, array({columns_sql}) AS columns)"
        )
    return f"CASE race_year {' '.join(branches)} WHEN NULL THEN (array('') AS headings, array('') AS columns) END"


def _compute_load_stats(df: DataFrame, name: str, header_expr: str) -> DataFrame:
    agg_exprs = {"row_count": "count(*)"}
    for column, dtype in df.dtypes:
        agg_exprs[f"{column}_filled"] = f"count({column})"
        agg_exprs[f"{column}_sum"] = (
            f"double(sum({_CHECKSUM_EXPRS.get(dtype, 'NULL').format(column)}))"
        )
    unpivoted_stats = explode_rows(
        {
            "column_name": literal(column),
            "filled_count": f"{column}_filled",
            "value_sum": f"{column}_sum",
        }
        for column in df.columns
    )
    position_expr = "array_position(header.columns, column_name)"
    return (
        df.groupBy("race_year")
        .agg(*named_columns(**agg_exprs))
        .select(
            "race_year",
            "row_count",
            *named_columns(header=header_expr),
            unpivoted_stats,
        )
        .select(
            *named_columns(table_name=literal(name)),
            "race_year",
            "column_name",
            *named_columns(
                heading=f"element_at(header.headings, int({position_expr}))",
                column_position=position_expr,
            ),
            "row_count",
            "filled_count",
            "value_sum",
        )
    )
