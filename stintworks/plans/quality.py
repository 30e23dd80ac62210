"""Data quality checks on the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintworks.jobs import enrich
from stintworks.operators import (
    lap_filters,
    load_checks,
    quality,
    sketches,
    telemetry_checks,
)
from stintworks.operators.frames import union_by_name, with_constant_columns
from stintworks.plans.inputs import read_laps_with_events, read_laps, read_telemetry
from stintworks.schemas import (
    EVENT_KEY,
    LAP_KEY,
    SECTOR_TIMES,
    SESSION_KEY,
    SPLIT_CLOCKS,
)
from stintworks.sources.scratch import new_scratch_path
from stintworks.sources.tables import InputTables


def check_circuit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each event has laps, telemetry or both."""
    tables = InputTables(spark, data_dir)
    return telemetry_checks.circuit_coverage(
        tables.raw("laps"), tables.raw("telemetry")
    )


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing telemetry at the coarsest granularity that accounts for each gap."""
    tables = InputTables(spark, data_dir)
    return telemetry_checks.telemetry_gaps(
        tables.typed("laps", SPLIT_CLOCKS), read_telemetry(tables)
    )


def validate_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sector's samples against its sector time, and each lap's sector distances against the lap distance."""
    tables = InputTables(spark, data_dir)
    return telemetry_checks.validate_sectors(
        tables.typed("laps", SPLIT_CLOCKS + SECTOR_TIMES), read_telemetry(tables)
    )


def detect_duration_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect string columns in the raw tables that contain durations with the ``0 days`` prefix."""
    tables = InputTables(spark, data_dir)
    table_names = ("laps", "telemetry", "race_results", "weather", "race_control")
    return union_by_name(
        with_constant_columns(
            quality.detect_duration_columns(tables.raw(name)), table_name=name
        )
        for name in table_names
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in events, results and laps, which would cause fan-out in many-to-one joins."""
    tables = InputTables(spark, data_dir)
    key_checks = {
        "race_events": (tables.raw("race_events"), EVENT_KEY),
        "race_results": (
            tables.raw("race_results").withColumnRenamed("abbreviation", "driver"),
            (*SESSION_KEY, "driver"),
        ),
        "laps": (tables.raw("laps"), LAP_KEY),
    }
    duplicate_dfs = (
        with_constant_columns(quality.duplicate_keys(df, key), table_name=name)
        for name, (df, key) in key_checks.items()
    )
    return union_by_name(duplicate_dfs, lead_columns=("table_name", *LAP_KEY))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count laps with a null value and laps with no matching event, per season and event attribute."""
    tables = InputTables(spark, data_dir)
    return quality.null_audit(tables.raw("laps"), tables.raw("race_events"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric and boolean columns of laps, telemetry and weather."""
    tables = InputTables(spark, data_dir)
    return quality.profile_columns(
        {name: tables.raw(name) for name in ("laps", "telemetry", "weather")}
    )


def approx_telemetry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts per telemetry column and season."""
    return sketches.distinct_profile(InputTables(spark, data_dir).raw("telemetry"))


def lap_filter_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the laps retained and the resulting pace under each candidate track status filter and lap time cap."""
    return lap_filters.compare_policies(read_laps(InputTables(spark, data_dir)))


def lap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count laps per event, alongside the season total."""
    return load_checks.lap_counts(read_laps_with_events(InputTables(spark, data_dir)))


def event_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seasons in which each event name appears and whether its country name is inconsistent."""
    return load_checks.event_years(read_laps_with_events(InputTables(spark, data_dir)))


def track_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count race laps by track status."""
    return load_checks.track_status_distribution(
        read_laps_with_events(InputTables(spark, data_dir))
    )


def lap_result_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardinality of the join between laps and results, per event and driver."""
    tables = InputTables(spark, data_dir)
    return load_checks.lap_result_matches(
        tables.raw("laps"), tables.raw("race_results")
    )


def preview_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten laps per driver and country."""
    return load_checks.preview_laps(read_laps_with_events(InputTables(spark, data_dir)))


def laps_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count laps per season."""
    return load_checks.laps_per_season(InputTables(spark, data_dir).raw("laps"))


def cross_check_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order lap timestamps, samples outside their lap and speed trap readings exceeding telemetry, per driver."""
    return enrich.cross_check_timing(
        InputTables(spark, data_dir), new_scratch_path(spark, "timing-checks")
    )
