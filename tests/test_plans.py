"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stintworks.operators import sectors
from stintworks.operators.events import EVENT_ATTRIBUTES
from stintworks.operators.lap_assignment import assign_laps
from stintworks.plans.catalogue import get_queries_by_name
from tests.support import get_executed_plan, collect_sorted_rows, settings, typed

SPEED_METRICS = ["speed_avg"]

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}

# With these thresholds, AQE treats a partition of a few thousand rows as skewed. Splitting it is not forced.
LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def plan_of(spark, data_root):
    """Return a function that gets a query's executed plan, with auto-broadcast disabled to simulate large tables."""

    def get_plan(query_name):
        with settings(spark, NO_BROADCAST_CONF):
            return get_executed_plan(
                get_queries_by_name()[query_name](spark, f"{data_root}/sf0.01")
            )

    return get_plan


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = find_file_scans(plan_of("compound_degradation"), "laps")
    assert "EqualTo(session_name,Race)" in scan and "LessThan(track_status,4)" in scan
    assert len(scan.split("ReadSchema:")[1].split(",")) == 10


@pytest.mark.parametrize(
    "name",
    [
        "lap_degradation",
        "season_sector_ratings",
        "driver_profile",
        "driver_career_card",
    ],
)
def test_analyses_scan_telemetry_once_and_read_only_keys_and_speed(plan_of, name):
    plan = plan_of(name)
    (scan,) = find_file_scans(plan, "telemetry")
    scanned_columns = set(re.findall(r"(\w+):", scan.split("ReadSchema:")[1]))
    assert scanned_columns == {
        "race_year",
        "event_dir",
        "driver",
        "lap_number",
        "session_time",
        "speed",
    }
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["enrich_laps", "segment_sectors", "validate_sectors", "telemetry_gaps"]
)
def test_sector_queries_scan_telemetry_once_and_use_spillable_joins(plan_of, name):
    plan = plan_of(name)
    assert len(find_file_scans(plan, "telemetry")) == 1
    assert "SortMergeJoin" in plan and "HashJoin" not in plan
    assert name != "telemetry_gaps" or "Window" not in plan


@pytest.mark.parametrize("name", ["assign_laps", "race_overtakes"])
def test_plan_has_no_collect_aggregates(plan_of, name):
    assert "collect_" not in plan_of(name)


def test_season_filter_is_pushed_down_to_telemetry_scan(plan_of):
    (scan,) = find_file_scans(plan_of("denormalize_laps"), "telemetry")
    assert "In(race_year, [2021,2022,2023,2024,2025])" in scan


def test_salting_distributes_skewed_lap_across_partitions(spark):
    laps_df = typed(spark, "laps", [{"sector1_session_time": n} for n in range(100)])
    telemetry_df = typed(spark, "telemetry", [{"session_time": n} for n in range(1000)])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = sectors.join_versions(telemetry_df, sectors.lap_versions(laps_df))
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 33_000


def test_salting_scales_to_many_skewed_laps(spark):
    lap_key_exprs = [
        "2023L AS race_year",
        "'Test' AS event_dir",
        "'AAA' AS driver",
        "id % 12000 AS lap_number",
    ]
    versions_df = spark.range(5 * 12_000).selectExpr(*lap_key_exprs, "id AS split1_us")
    telemetry_df = spark.range(8 * 12_000).selectExpr(
        *lap_key_exprs, "id div 12000 AS session_time"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lap_partitions_df = (
            sectors.join_versions(telemetry_df, versions_df)
            .select("lap_number", F.spark_partition_id())
            .distinct()
        )
        multi_partition_lap_count = (
            lap_partitions_df.groupBy("lap_number").count().filter("count > 1").count()
        )
    # For about one lap in eight, both salt values hash to the same partition.
    assert multi_partition_lap_count > 0.85 * 12_000


@pytest.mark.parametrize("name", ["preview_laps", "profile_columns"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))
