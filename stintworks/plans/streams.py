"""Queries that run a streaming job over all available input and read its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintworks.schemas import SPLIT_CLOCKS
from stintworks.sources.scratch import new_scratch_path
from stintworks.sources.tables import InputTables
from stintworks.streaming import (
    lap_weather,
    season_totals,
    sector_speeds,
    stint_tracker,
    telemetry_ingest,
)
from stintworks.streaming.runner import run_available_now


def stream_telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the telemetry stream and count stored, invalid and duplicate rows per car."""
    tables = InputTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "telemetry-ingest")
    run_available_now(
        telemetry_ingest.ingest_telemetry(tables.stream("telemetry"), output_dir)
    )
    return telemetry_ingest.summarise_ingest(spark, output_dir)


def stream_sector_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute sector speed metrics from the telemetry stream for laps with complete timing."""
    tables = InputTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "sector-speeds")
    run_available_now(
        sector_speeds.track_sector_speeds(
            tables.stream("telemetry"), tables.typed("laps", SPLIT_CLOCKS), output_dir
        )
    )
    return sector_speeds.read_sector_speeds(spark, output_dir)


def stream_lap_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match clean laps to the weather readings from their start minute using a stream-stream join."""
    tables = InputTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "lap-weather")
    run_available_now(
        lap_weather.join_lap_weather(
            tables.stream("laps"), tables.stream("weather"), output_dir
        )
    )
    return lap_weather.read_lap_weather(spark, output_dir)


def stream_stint_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest lap, tyres, first stop and best lap per driver and session from the lap stream."""
    tables = InputTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "stint-tracker")
    run_available_now(stint_tracker.track_stints(tables.stream("laps"), output_dir))
    return stint_tracker.get_stint_table(spark, output_dir).read()


def stream_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each driver's season totals as results and penalties arrive."""
    tables = InputTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "season-totals")
    run_available_now(
        season_totals.track_season_totals(tables.stream("race_results"), output_dir)
    )
    return season_totals.get_totals_table(spark, output_dir).read()
