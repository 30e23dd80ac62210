"""Queries that fit a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintworks.models import lap_time, pace_effects, podium, strength
from stintworks.models import sector_clusters as clustering
from stintworks.operators.enrichment import enrich_laps
from stintworks.plans.inputs import read_laps_with_events, read_telemetry
from stintworks.schemas import PIT_CLOCKS, SPLIT_CLOCKS
from stintworks.sources.tables import InputTables


def driver_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all drivers on a common strength scale from pairwise finishing order."""
    return strength.driver_strength_ratings(
        InputTables(spark, data_dir).raw("race_results")
    )


def driver_team_pace_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver and team effects on race pace."""
    return pace_effects.driver_team_pace_effects(
        read_laps_with_events(InputTables(spark, data_dir))
    )


def lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out every fifth lap and predict its time with a model trained on the remaining laps."""
    tables = InputTables(spark, data_dir)
    return lap_time.predict_held_out_laps(
        read_laps_with_events(tables, "lap_start_time", *PIT_CLOCKS),
        tables.typed("weather"),
    )


def podium_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict podium probabilities for the latest season with a model trained on earlier seasons."""
    tables = InputTables(spark, data_dir)
    return podium.score_latest_season(tables.raw("race_results"), tables.raw("laps"))


def sector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group circuit sectors into three clusters by speed, speed variability and throttle."""
    tables = InputTables(spark, data_dir)
    laps_df = enrich_laps(
        tables.typed("laps", SPLIT_CLOCKS),
        read_telemetry(tables),
        list(clustering.FEATURES.values()),
    )
    return clustering.sector_clusters(laps_df)
