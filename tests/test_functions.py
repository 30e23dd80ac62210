"""Tests for scalar and aggregate SQL expressions."""

from __future__ import annotations

import csv
import io
import random
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintworks.functions import durations, numbers, statistics
from stintworks.functions.expressions import literal, named_columns
from tests.plain_csv import micros
from tests.support import collect_single_row, collect_sorted_rows


def evaluate(spark, expression, values):
    """Evaluate a SQL expression with ``values`` as column ``x`` and return the results in order."""
    df = spark.createDataFrame(pa.table({"x": values})).selectExpr(
        f"{expression} AS result"
    )
    return df.toArrow()["result"].to_pylist()


def assert_evaluates_to(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_to_micros_parses_valid_durations_and_returns_null_otherwise(spark):
    valid_cases = {
        "0 days 00:01:21.503000": 81_503_000,
        "0 days 00:00:02.666666666": 2_666_666,
        "0 days 01:00:00": 3_600_000_000,
        "  00:01:21.5 ": 81_500_000,
        "1 days 00:00:01": 86_401_000_000,
        "99999 days 99:99:99": (99_999 * 86_400 + 99 * 3_661) * 10**6,
    }
    malformed = [
        "NaT",
        "",
        "0 days 00:01",
        "0 days 00:00:01.",
        "00:00:01\n",
        "\t00:00:01",
        "100000 days 00:00:00",
    ]
    unsupported = ["0:00:01", "٠٠:٠٠:٠١", "-1 days 23:59:59", "0 Days 00:00:01", None]
    assert_evaluates_to(
        spark,
        durations.to_micros("x"),
        {**valid_cases, **dict.fromkeys(malformed + unsupported)},
    )


_DURATION_LIKE_STRINGS = st.from_regex(
    r" ?((0|[0-9]{0,6}) days )?[0-9]{2}:[0-9]{2}:[0-9]{1,2}(\.[0-9]{0,9})?[ x]?",
    fullmatch=True,
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(_DURATION_LIKE_STRINGS, min_size=25, max_size=25))
def test_duration_invariants_hold_for_generated_strings(spark, texts):
    strip_once_expr = durations.without_day_prefix("x")
    strip_twice_expr = durations.without_day_prefix(strip_once_expr)
    results = evaluate(
        spark,
        f"struct({durations.to_micros('x')}, {strip_once_expr}, {strip_twice_expr})",
        texts,
    )
    for text, result in zip(texts, results):
        parsed, stripped, stripped_twice = result.values()
        assert parsed == micros(text)
        assert stripped == stripped_twice
        assert parsed is None or micros(stripped) == parsed


def test_strips_only_zero_day_prefix_followed_by_full_time(spark):
    changed = {
        " 0 days 00:01:37.123456789 ": "00:01:37.123456789",
        "0 days 00:01:37. and\nmore": "00:01:37",
    }
    unchanged = [
        "1 days 00:00:01",
        " 0 days 00:01 ",
        " 00:01:37 ",
        "10 days 00:00:01",
        None,
    ]
    assert_evaluates_to(
        spark,
        durations.without_day_prefix("x"),
        {**changed, **{text: text for text in unchanged}},
    )


def test_formats_times_and_preserves_null(spark):
    lap_times = {97.0: "1:37.000", 65.333: "1:05.333", 120.0: "2:00.000", None: None}
    assert_evaluates_to(spark, durations.format_lap_time("x"), lap_times)
    assert_evaluates_to(
        spark,
        durations.format_race_time("x"),
        {5523: "1:32:03.000", 3: "0:00:03.000", None: None},
    )
    assert_evaluates_to(
        spark,
        durations.format_clock_time("x"),
        {97_284_000: "00:01:37.284000", 432_000_000_001: "120:00:00.000001"},
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        0.125: 0.13,
        1.004999: 1.0,
        np.inf: np.inf,
        None: None,
    }
    assert_evaluates_to(spark, numbers.round_half_up("x", 2), cases)
    assert evaluate(spark, f"string({numbers.round_half_up('x', 2)})", [-0.001]) == [
        "0.0"
    ]


def test_clamp_preserves_null(spark):
    assert_evaluates_to(
        spark,
        numbers.clamp_to_unit_interval("x"),
        {-0.5: 0.0, 0.25: 0.25, 7.0: 1.0, None: None},
    )


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "d'Or \\ \\' \"x\""
    assert evaluate(spark, literal(text), [1]) == [text]


def test_correlation_with_constant_is_null_regardless_of_partitioning(spark):
    df = spark.range(0, 30_000, numPartitions=7).selectExpr(
        "id % 2000 AS run", "id AS x", "90.1e0 AS y"
    )
    correlations_df = df.groupBy("run").agg(
        *named_columns(r=statistics.correlation("x", "y"))
    )
    assert set(collect_sorted_rows(correlations_df, "r")) == {(None,)}


def test_pooled_statistics_match_row_level_join(spark):
    rng = random.Random(3)
    readings = [
        (rng.randrange(8), rng.gauss(30, 2) if n % 6 else None) for n in range(60)
    ]
    laps = [(rng.randrange(10), rng.gauss(90, 2) if n % 6 else None) for n in range(40)]
    summary_df = (
        spark.createDataFrame(readings, "key int, x double")
        .groupBy("key")
        .agg(*named_columns(**statistics.summary_aggregates("x")))
    )
    pooled_aggs = named_columns(
        mean=statistics.pooled_mean("x"),
        spread=statistics.pooled_std_dev("x"),
        r=statistics.pooled_correlation("x", "y"),
    )
    result = collect_single_row(
        spark.createDataFrame(laps, "key int, y double")
        .join(summary_df, "key")
        .agg(*pooled_aggs)
    )

    pairs = [
        (x, y)
        for reading_key, x in readings
        for lap_key, y in laps
        if reading_key == lap_key and x is not None
    ]
    xs = [x for x, _ in pairs]
    complete_pairs = np.array([pair for pair in pairs if pair[1] is not None])
    assert list(result.values()) == pytest.approx(
        [np.mean(xs), np.std(xs, ddof=1), np.corrcoef(complete_pairs.T)[0, 1]]
    )
