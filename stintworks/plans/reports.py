"""Speed and pace reports across all races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators import mini_sectors, reports, sketches
from stintworks.plans.inputs import (
    read_laps_with_events_and_speeds,
    read_results,
    read_laps_with_speeds,
    read_laps,
)
from stintworks.sources.tables import InputTables


def driver_race_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lap-by-lap details per driver and race."""
    return reports.driver_race_laps(
        read_laps_with_events_and_speeds(InputTables(spark, data_dir))
    )


def top_drivers_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drivers by sector 1 speed in each race."""
    return reports.top_drivers_by_speed(
        read_laps_with_speeds(InputTables(spark, data_dir))
    )


def circuit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best lap and sector speeds per driver, circuit and season."""
    return reports.circuit_history(
        read_laps_with_events_and_speeds(InputTables(spark, data_dir))
    )


def team_speed_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sector 1 race speed by team and country."""
    return reports.team_speed_by_country(
        read_laps_with_events_and_speeds(InputTables(spark, data_dir))
    )


def speed_by_tyre_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sector speeds over the first 30 laps of tyre life, per race and compound."""
    return reports.speed_by_tyre_life(
        read_laps_with_speeds(InputTables(spark, data_dir))
    )


def driver_speed_vs_track_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each driver's sector 1 speed in a race with the race's mean track temperature."""
    tables = InputTables(spark, data_dir)
    return reports.driver_speed_vs_track_temp(
        read_laps_with_speeds(tables), tables.typed("weather")
    )


def event_speed_vs_track_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event's sector 1 speed with its track temperature across all sessions."""
    tables = InputTables(spark, data_dir)
    return reports.event_speed_vs_track_temp(
        read_laps_with_speeds(tables), tables.typed("weather")
    )


def circuit_sector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each race's mean speed per sector and classify its first sector."""
    return reports.circuit_sector_classes(
        read_laps_with_events_and_speeds(InputTables(spark, data_dir))
    )


def driver_event_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sector 1 speed per driver and event."""
    return reports.driver_event_speed(
        read_laps_with_events_and_speeds(InputTables(spark, data_dir))
    )


def wins_with_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report laps driven in races won alongside mean speed, per driver and season."""
    tables = InputTables(spark, data_dir)
    return reports.wins_with_speed(read_laps_with_speeds(tables), read_results(tables))


def driver_tyre_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact mean lap time per driver, race, dry compound and tyre age."""
    return reports.driver_tyre_pace(read_laps(InputTables(spark, data_dir)))


def driver_green_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact mean green-flag lap time on dry tyres, per driver and race."""
    return reports.driver_green_pace(read_laps(InputTables(spark, data_dir)))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate terciles, median and upper quantile of speed per driver and season."""
    return sketches.speed_quantiles(
        InputTables(spark, data_dir).typed("telemetry", durations=[])
    )


def mini_sector_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's time in each of 20 mini-sectors with the race's fastest driver in that mini-sector."""
    return mini_sectors.mini_sector_pace(
        InputTables(spark, data_dir).typed("telemetry", ["lap_elapsed"])
    )
