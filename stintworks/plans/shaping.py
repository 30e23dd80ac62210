"""Queries that transform raw tables into typed laps, sectors and the wide lap table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintworks.jobs import enrich
from stintworks.jobs.load import wide_laps
from stintworks.operators import enrichment, events, lap_assignment, quality, sectors
from stintworks.plans.inputs import AS_OF, read_telemetry
from stintworks.schemas import (
    LAP_KEY,
    LAP_CLOCKS,
    LAPS,
    SPLIT_CLOCKS,
    TELEMETRY_LAP_KEY,
)
from stintworks.sources.scratch import new_scratch_path
from stintworks.sources.tables import InputTables


def past_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past championship events, deduplicated."""
    return events.deduplicate_events(
        events.past_events(InputTables(spark, data_dir).raw("race_events"), AS_OF)
    )


def session_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the race and sprint sessions of past events with their start times."""
    return events.session_index(InputTables(spark, data_dir).raw("race_events"), AS_OF)


def event_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map event names to telemetry directory names and back."""
    tables = InputTables(spark, data_dir)
    return events.event_slugs(tables.raw("race_events"), tables.raw("laps"))


def assign_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw car sample to the lap during which it was recorded."""
    tables = InputTables(spark, data_dir)
    return lap_assignment.assign_laps(
        tables.typed("car_feed"), tables.typed("laps", LAP_CLOCKS)
    )


def strip_day_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the day prefix from the lap duration columns, leaving time-of-day strings."""
    laps_df = InputTables(spark, data_dir).raw("laps").select(*LAP_KEY, *LAPS.durations)
    return quality.strip_day_prefix(laps_df, LAPS.durations)


def parse_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each telemetry sample's ``session_time`` and ``lap_elapsed`` as strings and in microseconds."""
    samples_df = (
        InputTables(spark, data_dir)
        .raw("telemetry")
        .select(*TELEMETRY_LAP_KEY, "session_time", "lap_elapsed")
    )
    return quality.parse_durations(
        samples_df, session_us="session_time", lap_elapsed_us="lap_elapsed"
    )


def segment_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per telemetry sample and lap sector that contains it."""
    samples_df = _sector_samples(
        spark, data_dir, ["speed", "distance"]
    ).withColumnRenamed("session_time", "session_us")
    return samples_df.select(*sectors.LAP_SECTOR_KEY, "session_us", "speed", "distance")


def sector_basic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engine, throttle, speed and gear statistics per lap sector."""
    return _sector_metrics(spark, data_dir, sectors.BASIC_METRICS)


def sector_mode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the most frequent gear and car status per lap sector."""
    return _sector_metrics(spark, data_dir, sectors.MODE_METRICS)


def sector_derived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throttle and brake time, DRS usage, gear changes and distance per lap sector."""
    return _sector_metrics(spark, data_dir, sectors.DERIVED_METRICS)


def enrich_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each lap with 17 telemetry metrics for each of its three sectors."""
    tables = InputTables(spark, data_dir)
    return enrichment.enrich_laps(tables.typed("laps"), read_telemetry(tables))


def enrich_stored_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write laps and telemetry bucketed by lap, then enrich the laps without shuffling the telemetry."""
    store = enrich.store_telemetry(
        InputTables(spark, data_dir), new_scratch_path(spark, "lap-store")
    )
    return enrich.enrich_stored_laps(store)


def denormalize_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 90-column lap table by joining the enriched laps of valid seasons with event attributes."""
    return wide_laps(InputTables(spark, data_dir))


def _sector_samples(
    spark: SparkSession, data_dir: str, channels: list[str]
) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return sectors.segment_sectors(
        tables.typed("laps", SPLIT_CLOCKS), read_telemetry(tables), channels
    )


def _sector_metrics(
    spark: SparkSession, data_dir: str, metrics: tuple[str, ...]
) -> DataFrame:
    samples_df = _sector_samples(
        spark, data_dir, sectors.get_required_channels(metrics)
    )
    return sectors.sector_metrics(samples_df, metrics).drop("event_dir")
