"""Queries on weather and pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators import weather
from stintworks.plans.inputs import (
    read_laps_with_events,
    read_green_laps_with_speeds,
    read_laps,
)
from stintworks.schemas import SECTOR_TIMES
from stintworks.sources.tables import InputTables


def laps_with_session_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean race lap with its session's aggregated weather."""
    tables = InputTables(spark, data_dir)
    return weather.laps_with_session_weather(
        read_green_laps_with_speeds(tables, *SECTOR_TIMES), tables.typed("weather")
    )


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperatures and humidity with pace for each race."""
    tables = InputTables(spark, data_dir)
    return weather.weather_correlations(
        read_green_laps_with_speeds(tables, "lap_start_time"), tables.typed("weather")
    )


def compound_temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pace by dry compound and two-degree track temperature band."""
    tables = InputTables(spark, data_dir)
    return weather.compound_temperature_bands(
        read_laps_with_events(tables, "lap_start_time"), tables.typed("weather")
    )


def sector_wind_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sector times under low, moderate and high wind for each race."""
    tables = InputTables(spark, data_dir)
    return weather.sector_wind_impact(
        read_laps_with_events(tables, "lap_start_time", *SECTOR_TIMES),
        tables.typed("weather"),
    )


def temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seconds lost per degree of track temperature, by team and dry compound."""
    tables = InputTables(spark, data_dir)
    return weather.temperature_sensitivity(
        read_laps_with_events(tables, "lap_start_time"), tables.typed("weather")
    )


def laps_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lap with the latest weather reading before its start (an as-of join)."""
    tables = InputTables(spark, data_dir)
    return weather.laps_with_latest_weather(
        read_laps(tables, "lap_start_time"), tables.typed("weather")
    )
