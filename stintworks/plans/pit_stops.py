"""Queries on pit strategy and the race control messages that affect it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators import pit_plans, pit_stops, race_control, sketches
from stintworks.plans.inputs import read_laps_with_events, read_results
from stintworks.schemas import PIT_CLOCKS
from stintworks.sources.tables import InputTables


def first_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's first pit stop with its cohort within the race and the race result."""
    tables = InputTables(spark, data_dir)
    return pit_stops.first_pit_stops(
        read_laps_with_events(tables), tables.typed("race_results", ["race_time"])
    )


def pit_cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare race outcomes for early, middle and late first stops, bucketed by each race's terciles."""
    tables = InputTables(spark, data_dir)
    return pit_stops.pit_cohort_comparison(
        read_laps_with_events(tables), read_results(tables)
    )


def fixed_pit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare race outcomes for first stops on laps 10-18, 19-27 and 28 onwards."""
    tables = InputTables(spark, data_dir)
    return pit_stops.fixed_pit_cohorts(
        read_laps_with_events(tables), read_results(tables)
    )


def undercut_vs_overcut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare positions gained by pitting before and after the race's median first stop."""
    tables = InputTables(spark, data_dir)
    return pit_stops.undercut_vs_overcut(
        read_laps_with_events(tables), read_results(tables)
    )


def stop_count_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate race outcomes by number of pit stops."""
    tables = InputTables(spark, data_dir)
    return pit_stops.stop_count_strategies(
        read_laps_with_events(tables), read_results(tables)
    )


def optimal_pit_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate race outcomes by circuit and five-lap first-stop window, across all seasons."""
    tables = InputTables(spark, data_dir)
    return pit_stops.optimal_pit_window(
        read_laps_with_events(tables), read_results(tables)
    )


def approx_pit_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate terciles of the first-stop lap per race and per season."""
    return sketches.pit_terciles(read_laps_with_events(InputTables(spark, data_dir)))


def pit_lane_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pit stop with its pit lane time and tyre change."""
    return pit_stops.pit_lane_times(
        InputTables(spark, data_dir).typed("laps", PIT_CLOCKS)
    )


def race_control_lap_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each race control message about a car to that car's lap, tyres and position at the time."""
    tables = InputTables(spark, data_dir)
    return race_control.join_messages_to_laps(
        tables.raw("race_control"), tables.raw("laps")
    )


def safety_car_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return safety car periods with the laps started and pit stops made during each."""
    tables = InputTables(spark, data_dir)
    return race_control.safety_car_periods(
        tables.raw("race_control"), tables.typed("laps", PIT_CLOCKS)
    )


def plan_pit_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each race's fastest one-, two- and three-stop strategies from its measured degradation and pit lane time."""
    return pit_plans.plan_pit_strategies(
        read_laps_with_events(InputTables(spark, data_dir), *PIT_CLOCKS)
    )
