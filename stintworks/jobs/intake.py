"""Import delivered or extracted CSV files into the input tables that all other jobs read.

An import overwrites a table's season only if it has rows for that season. All other data is unchanged. Missing tables
are created, even if empty.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.concurrency import run_concurrently
from stintworks.functions.durations import format_duration
from stintworks.functions.expressions import named_columns
from stintworks.functions.names import to_folder_name
from stintworks.jobs.extract import read_season_lake
from stintworks.jobs.findings import report_findings
from stintworks.operators.delivery_checks import find_unreadable_files
from stintworks.operators.frames import union_by_name, with_constant_columns
from stintworks.operators.lap_filters import IS_RACE
from stintworks.schemas import TABLES, TELEMETRY
from stintworks.sources import deliveries
from stintworks.sources.csv_files import CsvFiles
from stintworks.sources.headers import HeaderMapper, own_name
from stintworks.sources.tables import SEASON_COLUMN, InputTables

# Maps each input table to its source: a lake file kind or an extracted dataset.
_FILE_KIND_BY_TABLE = {
    "race_events": "events",
    "laps": "laps",
    "race_results": "results",
    "weather": "weather",
    "race_control": "race_control",
}
_IMPORTED_TABLES = (*_FILE_KIND_BY_TABLE, "telemetry", "car_feed")


def import_delivery(
    delivery: CsvFiles,
    seasons: Sequence[int] | None,
    folder: str,
    heading: HeaderMapper = own_name,
) -> DataFrame:
    """Import the valid lake and telemetry files of the given seasons (all if None) into a folder of input tables.

    Durations remain strings, matching the input table schemas. Returns stored row counts per table and season, and
    reports files that yielded no rows in the ``unreadable_files`` finding. An empty delivery raises
    ``FileNotFoundError``, unless no tables exist yet.
    """
    patterns = (
        deliveries.lake_pattern(seasons=seasons),
        deliveries.telemetry_pattern(seasons),
    )
    files = union_by_name(
        delivery.files(pattern).select("file_path") for pattern in patterns
    )
    tables = InputTables(files.sparkSession, folder)
    if any(map(tables.exists, TABLES)) and files.isEmpty():
        raise FileNotFoundError(
            "The delivery has no lake file or telemetry file, so the tables stay as they are"
        )

    dfs_by_table = {
        name: deliveries.read_lake_table(
            delivery,
            kind,
            seasons,
            skip_missing=True,
            as_text=TABLES[name].durations,
            heading=heading,
        ).withColumn(SEASON_COLUMN, F.expr(deliveries.SEASON_OF_FILE))
        for name, kind in _FILE_KIND_BY_TABLE.items()
    }
    dfs_by_table["telemetry"] = deliveries.read_telemetry_files(
        delivery,
        seasons,
        TELEMETRY.durations,
        heading,
        **{SEASON_COLUMN: deliveries.SEASON_OF_FILE},
    )
    row_counts = _write_input_tables(dfs_by_table, tables)
    report_findings(
        find_unreadable_files(delivery, seasons, heading), folder, "unreadable_files"
    )
    return row_counts


def import_season_lake(
    spark: SparkSession, lake: str, seasons: Sequence[int] | None, folder: str
) -> DataFrame:
    """Import the given seasons (all if None) of ``extract_season_lake`` output for enrichment and loading.

    The extracted samples populate the car feed table. Race samples also populate the telemetry table, with nulls for
    channels that the car feed lacks. Returns stored row counts per table and season.
    """
    dfs_by_table = {
        name: read_season_lake(spark, lake, dataset, seasons)
        for name, dataset in _FILE_KIND_BY_TABLE.items()
    }
    samples = read_season_lake(spark, lake, "telemetry", seasons).withColumns(
        {
            "session_time": F.expr(format_duration("session_time")),
            "event_dir": F.expr(to_folder_name("event_name")),
        }
    )
    dfs_by_table |= {
        "car_feed": samples,
        "telemetry": samples.filter(f"{IS_RACE} AND driver IS NOT NULL"),
    }
    dfs_with_season = {
        name: df.withColumn(SEASON_COLUMN, F.col("race_year"))
        for name, df in dfs_by_table.items()
    }
    return _write_input_tables(dfs_with_season, InputTables(spark, folder))


def _write_input_tables(
    dfs_by_table: Mapping[str, DataFrame], tables: InputTables
) -> DataFrame:
    def write_table(name: str) -> None:
        empty_df = tables.spark.createDataFrame(
            [], f"{TABLES[name].raw_ddl}, {SEASON_COLUMN} bigint"
        ).limit(0)
        tables.replace_seasons(
            name, union_by_name([empty_df, dfs_by_table.get(name, empty_df)])
        )

    run_concurrently(tables.spark, write_table, _IMPORTED_TABLES)
    return (
        union_by_name(
            with_constant_columns(tables.raw(name).select("race_year"), table_name=name)
            for name in _IMPORTED_TABLES
        )
        .groupBy("table_name", "race_year")
        .agg(*named_columns(row_count="count(*)"))
    )
