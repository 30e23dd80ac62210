"""Queries for driver ratings and circuit sector classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators import drivers, sector_ratings, standings, wet_weather
from stintworks.plans.inputs import (
    read_laps_with_events,
    read_laps_with_events_and_speeds,
    read_green_laps_with_speeds,
    read_results,
    read_laps_with_speeds,
    read_laps,
)
from stintworks.schemas import PIT_CLOCKS
from stintworks.sources.scratch import materialize, new_scratch_path
from stintworks.sources.tables import InputTables


def tyre_management_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tyre management index per driver and season, relative to the field."""
    return drivers.tyre_management_index(
        read_laps_with_events(InputTables(spark, data_dir))
    )


def consistency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lap time consistency within long stints, per driver and season."""
    return drivers.consistency_score(
        read_laps_with_events(InputTables(spark, data_dir))
    )


def sector_performance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver with the field in fast, medium and slow sectors, scoring each race separately."""
    return sector_ratings.sector_performance_profile(
        read_green_laps_with_speeds(InputTables(spark, data_dir))
    )


def season_sector_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each driver in fast, medium and slow sectors, using speeds pooled over the season."""
    return sector_ratings.season_sector_ratings(
        read_green_laps_with_speeds(InputTables(spark, data_dir))
    )


def sector_tercile_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each circuit sector as slow, medium or fast using its season's speed terciles."""
    speeds_df = sector_ratings.circuit_sector_speeds(
        read_laps_with_speeds(InputTables(spark, data_dir))
    )
    return sector_ratings.sector_tercile_classes(
        materialize(speeds_df, new_scratch_path(spark, "circuit-sector-speeds"))
    )


def driver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per driver and season with tyre management, consistency, sector ratings and results."""
    tables = InputTables(spark, data_dir)
    return drivers.driver_profile(
        read_green_laps_with_speeds(tables), read_results(tables)
    )


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each driver's circuits raced, laps led, speed and fastest circuit."""
    return drivers.career_summary(read_laps_with_speeds(InputTables(spark, data_dir)))


def driver_career_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one career card per driver with name, wins, best track, tyre index and latest result."""
    tables = InputTables(spark, data_dir)
    laps_df = read_laps_with_events_and_speeds(tables)
    results_df = read_results(tables)
    careers_df = drivers.career_summary(laps_df)
    profiles_df = drivers.driver_profile(laps_df, results_df)
    return drivers.career_card(
        results_df, tables.raw("race_events"), careers_df, profiles_df
    )


def wet_weather_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each driver from 0 to 10 on pace and positions gained in the rain."""
    tables = InputTables(spark, data_dir)
    laps_df = read_laps(tables, "lap_start_time", *PIT_CLOCKS)
    return wet_weather.wet_weather_rating(
        laps_df, tables.typed("weather"), read_results(tables)
    )


def championship_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver and team championship standings after each race day."""
    tables = InputTables(spark, data_dir)
    return standings.championship_standings(
        read_results(tables), tables.raw("race_events")
    )


def race_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overtakes made and conceded per driver and race, on track and in the pits."""
    return standings.race_overtakes(
        InputTables(spark, data_dir).typed("laps", PIT_CLOCKS)
    )
