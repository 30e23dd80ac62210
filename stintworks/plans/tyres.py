"""Queries on tyre degradation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators import tyres
from stintworks.operators.lap_filters import LapRules
from stintworks.plans.inputs import read_laps_with_events, read_green_laps_with_speeds
from stintworks.schemas import PIT_CLOCKS
from stintworks.sources.tables import InputTables


def lap_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each clean race lap with the best lap of its stint."""
    return tyres.lap_degradation(
        read_green_laps_with_speeds(InputTables(spark, data_dir))
    )


def compound_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace loss per compound and event."""
    return tyres.compound_degradation(
        read_laps_with_events(InputTables(spark, data_dir))
    )


def tyre_life_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pace across all drivers by event, compound and tyre age."""
    return tyres.tyre_life_curve(read_laps_with_events(InputTables(spark, data_dir)))


def team_tyre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly lap times increase with tyre age, per team and event."""
    return tyres.team_tyre_ranking(read_laps_with_events(InputTables(spark, data_dir)))


def team_tyre_ranking_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure dry-tyre degradation per team and season, using lap times with sub-second precision."""
    tables = InputTables(spark, data_dir)
    return tyres.team_tyre_ranking(
        read_laps_with_events(tables),
        LapRules(precise=True).on_dry_tyres(),
        by_event=False,
    )


def tyre_cliff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tyre age at which a marked, sustained loss of pace begins, per compound and event."""
    return tyres.tyre_cliff(
        read_laps_with_events(InputTables(spark, data_dir), *PIT_CLOCKS)
    )
