"""Queries that load the warehouse and publish from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintworks.concurrency import run_concurrently
from stintworks.functions.expressions import named_columns
from stintworks.jobs import (
    dashboards,
    delivery_load,
    load,
    master_data,
    publish,
    rebuild,
)
from stintworks.jobs.race_reports import store_race_reports
from stintworks.operators.drivers import driver_profile
from stintworks.plans import drivers
from stintworks.plans.inputs import (
    read_laps_with_events_and_speeds,
    read_lake_files,
    read_green_laps_with_speeds,
    read_results,
)
from stintworks.schemas import EVENT_KEY, SECTOR_TIMES, SESSION_KEY
from stintworks.sources.scratch import materialize, scratch_folder, new_scratch_path
from stintworks.sources.stored_table import StoredTable
from stintworks.sources.table_version import FILE_ROWS
from stintworks.sources.tables import InputTables
from stintworks.sources.warehouse import LAP_TABLE, LAYOUTS, SOURCE_TABLES, Warehouse

EARLIER_TIMESTAMP = "2025-01-01T00:00:00"
LATEST_TIMESTAMP = "2026-01-01T00:00:00"

# Cutoff date of the initial lap table that the incremental season loads update.
EARLIER_LOAD_DATE = "2024-07-01"

_WEATHER_AGGREGATES = {
    "event_count": "count(DISTINCT event_name)",
    "avg_track_temp": "avg(track_temp)",
    "max_session_us": "max(session_time)",
}


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seasons into the four warehouse tables and return row counts per partition."""
    return load.load_warehouse(
        InputTables(spark, data_dir), None, new_scratch_path(spark, "warehouse")
    ).partitions


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four warehouse tables and return each table's layout, row count, file count and size in bytes."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    load.store_tables(load.wide_laps(tables), tables, warehouse)
    return load.table_stats(warehouse, list(SOURCE_TABLES))


def reload_typed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lap, result and weather tables with typed durations and profile their 25 time columns."""
    reload_result = load.reload_typed_warehouse(
        InputTables(spark, data_dir), new_scratch_path(spark, "warehouse")
    )
    return reload_result.require_complete()


def recluster_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three auxiliary tables unclustered, rewrite them in clustering order and verify the files."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))

    def write_raw_table(table_name: str) -> None:
        warehouse.table(table_name).replace(tables.raw(SOURCE_TABLES[table_name]))

    run_concurrently(spark, write_raw_table, load.AUXILIARY_TABLES)
    return load.recluster_tables(warehouse)


def append_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather table, append the delivered weather files and report growth per season."""
    tables = InputTables(spark, data_dir)
    weather_table = StoredTable(spark, new_scratch_path(spark, "weather"))
    weather_table.replace(tables.typed("weather"))
    append_result = load.append_season(
        weather_table, read_lake_files(tables), "weather"
    )
    return load.growth_by_season(
        append_result.before, append_result.after, **_WEATHER_AGGREGATES
    )


def append_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the 2024 weather files, then all weather files, tracking loaded files to keep the appends idempotent."""
    tables = InputTables(spark, data_dir)
    weather_table = StoredTable(spark, new_scratch_path(spark, "weather"))
    weather_table.replace(tables.typed("weather"))
    before_df = weather_table.read()
    for seasons in ([2024], None):
        load.append_season(
            weather_table, read_lake_files(tables), "weather", seasons, once=True
        )
    return load.growth_by_season(before_df, weather_table.read(), **_WEATHER_AGGREGATES)


def lap_index_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lap table and count the days, events and laps scanned per country lookup, using only the file index."""
    lap_table = Warehouse(spark, new_scratch_path(spark, "warehouse")).table(LAP_TABLE)
    lap_table.replace(load.wide_laps(InputTables(spark, data_dir)), LAYOUTS[LAP_TABLE])
    agg_exprs = named_columns(
        day_count="count(DISTINCT event_date)",
        event_count="count(DISTINCT race_year, event_name)",
        lap_rows=f"sum({FILE_ROWS})",
    )
    return lap_table.index().groupBy("country").agg(*agg_exprs)


def load_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master tables and return the validation status of each distinct result row."""
    validated_df = master_data.load_master_data(
        InputTables(spark, data_dir), new_scratch_path(spark, "master-tables")
    )
    return validated_df.select(
        *SESSION_KEY,
        "abbreviation",
        "driver_number",
        "final_position",
        "copies",
        "verdict",
    )


def publish_driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish profiles as of 2025-01-01 and 2026-01-01, with both batches covering 2024, and read them back."""
    tables = InputTables(spark, data_dir)
    store_path = new_scratch_path(spark, "profiles")
    with scratch_folder(spark, "profile-rows") as scratch_dir:
        profiles_df = driver_profile(
            read_green_laps_with_speeds(tables), read_results(tables)
        )
        profiles_df = materialize(profiles_df, f"{scratch_dir}/rows")
        publish.publish_profiles(
            profiles_df.filter("race_year <= 2024"), None, EARLIER_TIMESTAMP, store_path
        )
        publish.publish_profiles(
            profiles_df.filter("race_year >= 2024"), None, LATEST_TIMESTAMP, store_path
        )
    return publish.read_profiles(spark, store_path)


def publish_driver_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish driver career cards with their wet-weather ratings and read them back."""
    cards_df = drivers.driver_career_card(spark, data_dir)
    wet_ratings_df = drivers.wet_weather_rating(spark, data_dir)
    store_path = new_scratch_path(spark, "career-cards")
    publish.publish_cards(cards_df, wet_ratings_df, LATEST_TIMESTAMP, store_path)
    return publish.card_store(spark, store_path).read()


def rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw tables to published profiles and return a report per season."""
    return rebuild.rebuild_from_raw(
        spark, data_dir, new_scratch_path(spark, "rebuild"), LATEST_TIMESTAMP
    )


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of all 18 analyses, materializing the enriched laps so that telemetry is scanned only once."""
    tables = InputTables(spark, data_dir)
    with scratch_folder(spark, "dashboard-laps") as scratch_dir:
        laps_df = materialize(
            read_laps_with_events_and_speeds(tables, "lap_start_time", *SECTOR_TIMES),
            f"{scratch_dir}/laps",
        )
        inputs = dashboards.AnalysisInputs(
            laps_df,
            tables.typed("race_results", ["race_time"]),
            tables.typed("weather"),
        )
        return dashboards.refresh_dashboard_tables(
            inputs, new_scratch_path(spark, "dashboards")
        )


def load_season_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a mid-2024 lap table one season at a time, loading 2025 twice, and report row counts per event before and after."""
    tables = InputTables(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    lap_table = Warehouse(spark, warehouse_dir).table(LAP_TABLE)
    lap_table.replace(
        load.wide_laps(tables).filter(
            f"coalesce(event_date < '{EARLIER_LOAD_DATE}', true)"
        ),
        LAYOUTS[LAP_TABLE],
    )
    before_df = (
        lap_table.read().groupBy(*EVENT_KEY).agg(*named_columns(rows_before="count(*)"))
    )
    before_df = materialize(before_df, new_scratch_path(spark, "earlier-laps"))
    for season in (2024, 2025, 2025):
        load.load_season_laps(tables, season, warehouse_dir)
    after_df = (
        lap_table.read()
        .groupBy(*EVENT_KEY, "event_date")
        .agg(*named_columns(rows_after="count(*)", **load.SPEED_FIGURES))
    )
    comparison_df = after_df.join(before_df, list(EVENT_KEY), "left").fillna(
        0, ["rows_before"]
    )
    return comparison_df.select(
        *EVENT_KEY, "event_date", "rows_before", "rows_after", *load.SPEED_FIGURES
    )


def load_lake_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid seasons from each site's delivered files into a wide lap table and report on each."""
    lake_files = read_lake_files(InputTables(spark, data_dir))
    return delivery_load.load_lake_delivery(
        lake_files, new_scratch_path(spark, "warehouse")
    )


def race_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, write the 14 reports for every race and return their row counts."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    load.store_tables(load.wide_laps(tables), tables, warehouse)
    return store_race_reports(warehouse, new_scratch_path(spark, "race-reports"))
