"""Tests for sector metrics and the wide lap table, using hand-calculated expected values."""

from __future__ import annotations

import random

import pytest

from stintworks.operators import enrichment, sectors, telemetry_checks
from tests.support import (
    SECOND,
    assert_same_rows,
    collect_single_row,
    raw,
    collect_sorted_rows,
    typed,
)

_CHANNELS = ("speed", "n_gear", "throttle", "brake", "drs", "distance")
SAMPLES = [
    {"session_time": second * SECOND, **dict(zip(_CHANNELS, values))}
    for second, *values in [
        (100, 100, 3, 100, False, 0, 0),
        (101, 200, 3, 100, False, 0, 40),
        (102, 300, 4, 50, False, 12, 110),
        (103, 120, 5, 0, True, 0, 170),
        (104, 120, 2, 0, False, 0, 200),
        (105, 180, 3, 40, False, 0, 240),
        (106, 250, 6, 100, False, 12, 300),
    ]
]


def make_lap(split1, split2, **columns):
    splits = {
        "sector1_session_time": split1 and split1 * SECOND,
        "sector2_session_time": split2 and split2 * SECOND,
    }
    return {**splits, **columns}


def make_random_tables(spark, seed=5):
    """Generate low-cardinality laps and telemetry to cover ties, duplicates, nulls and missing or reversed splits."""
    rng = random.Random(seed)
    splits = [None, 100, 102, 104, 109]
    laps = [
        make_lap(rng.choice(splits), rng.choice(splits), lap_number=rng.randrange(12))
        for _ in range(40)
    ]
    samples = [
        {
            "lap_number": rng.randrange(10),
            "session_time": rng.choice(
                [None, *range(100 * SECOND, 106 * SECOND, 350_000)]
            ),
            "n_gear": rng.choice([None, 1, 1, 2]),
            "speed": rng.choice([None, 99.9, 180.3, 301.7]),
        }
        for _ in range(250)
    ]
    return typed(spark, "laps", laps), typed(spark, "telemetry", samples)


@pytest.fixture(scope="module")
def enriched(spark):
    """Return enriched rows keyed by ``stint``: several variants of one lap, plus laps without samples."""
    laps = [
        make_lap(103, 106, stint=1),
        make_lap(None, 106, stint=2),
        make_lap(103, None, stint=3),
        make_lap(103, 106, stint=4, session_name="Sprint"),
        make_lap(103, 106, stint=5, driver=None),
        make_lap(103, 106, stint=6, lap_number=2),
    ]
    rows = enrichment.enrich_laps(
        typed(spark, "laps", laps), typed(spark, "telemetry", SAMPLES)
    ).collect()
    assert len(rows) == len(laps)
    return {row.stint: row.asDict() for row in rows}


def approx_sector_metrics(row, sector):
    names = ("speed_avg", "speed_std_dev", "n_gear_mode", *sectors.DERIVED_METRICS)
    return pytest.approx([row[f"sector{sector}_{name}"] for name in names], abs=1e-3)


def test_metrics_of_a_fully_timed_lap(enriched):
    assert approx_sector_metrics(enriched[1], 1) == [
        200,
        100,
        3,
        2 * SECOND,
        0,
        3 * SECOND,
        0,
        33.333,
        2,
        110,
    ]
    assert approx_sector_metrics(enriched[1], 2) == [
        140,
        34.641,
        2,
        0,
        SECOND,
        SECOND,
        SECOND,
        0,
        3,
        70,
    ]


def test_single_sample_has_50ms_duration_and_null_stddev(enriched):
    assert approx_sector_metrics(enriched[1], 3) == [
        250,
        None,
        6,
        50_000,
        0,
        50_000,
        0,
        100,
        None,
        0,
    ]


def test_missing_split_makes_sectors_overlap(enriched):
    metrics_without_last_sample = [
        170,
        74.565,
        3,
        2 * SECOND,
        SECOND,
        4 * SECOND,
        SECOND,
        16.667,
        5,
        240,
    ]
    assert approx_sector_metrics(enriched[2], 1) == metrics_without_last_sample
    assert approx_sector_metrics(enriched[2], 2) == metrics_without_last_sample
    assert approx_sector_metrics(enriched[3], 3) == [
        181.429,
        74.482,
        3,
        3 * SECOND,
        SECOND,
        5 * SECOND,
        SECOND,
        28.571,
        6,
        300,
    ]


@pytest.mark.parametrize("stint", [4, 5, 6])
def test_sprint_laps_and_laps_without_samples_have_null_metrics(enriched, stint):
    assert list(enriched[stint].values())[34:] == [None] * 51


@pytest.mark.parametrize("samples_per_slice", [0.01, 0.3])
def test_slicing_gear_traces_does_not_change_the_metrics(spark, samples_per_slice):
    samples = sectors.segment_sectors(*make_random_tables(spark))
    unsliced = sectors.sector_metrics(samples, sectors.DERIVED_METRICS)
    sliced = sectors.sector_metrics(samples, sectors.DERIVED_METRICS, samples_per_slice)
    assert_same_rows(collect_sorted_rows(sliced), collect_sorted_rows(unsliced))


def test_single_pass_speeds_match_full_enrichment(spark):
    laps, telemetry = make_random_tables(spark)
    columns = ["lap_number", *enrichment.SECTOR_SPEEDS]
    single_pass = enrichment.with_sector_speeds(laps, telemetry)
    assert_same_rows(
        collect_sorted_rows(single_pass, *columns),
        collect_sorted_rows(enrichment.enrich_laps(laps, telemetry), *columns),
    )


def test_pedal_times_do_not_overflow_on_extreme_session_time(spark):
    extreme_time = 99_999 * 86_400 * SECOND
    samples = [{"session_time": 0, "brake": True}] * 2_000 + [
        {"session_time": extreme_time, "brake": True}
    ]
    segmented = sectors.segment_sectors(
        typed(spark, "laps", [make_lap(0, 0)]), typed(spark, "telemetry", samples)
    )
    assert (
        collect_single_row(sectors.sector_metrics(segmented, ["brake_time"]))[
            "brake_time"
        ]
        == 2_001 * extreme_time // 2_000
    )


def test_invalid_calendar_excludes_only_its_own_season(spark):
    calendar = raw(spark, "race_events", [{}, {"race_year": 2022}, {"race_year": 2022}])
    laps = typed(
        spark,
        "laps",
        [{}, {"event_name": "Unlisted"}, {"race_year": 2022}, {"race_year": 2021}],
    )
    assert collect_sorted_rows(
        enrichment.denormalize_laps(laps, calendar),
        "race_year",
        "event_name",
        "country",
    ) == [
        (2023, "Test Grand Prix", "Testland"),
        (2023, "Unlisted", None),
    ]
    with pytest.raises(ValueError, match="country should be string and is missing"):
        enrichment.denormalize_laps(laps, calendar.drop("country"))


def test_gaps_are_reported_at_their_coarsest_level(spark):
    laps = [
        make_lap(103, 200),
        make_lap(103, 106, lap_number=2),
        make_lap(103, 106, lap_number=3),
        *(make_lap(103, 106, driver="BBB", lap_number=number) for number in (1, 2)),
        *(
            make_lap(103, 106, event_name="Other", driver=code)
            for code in ("AAA", "BBB")
        ),
    ]
    telemetry = typed(
        spark, "telemetry", [*SAMPLES, {"lap_number": 3, "session_time": None}]
    )
    gaps = telemetry_checks.telemetry_gaps(typed(spark, "laps", laps), telemetry)
    assert collect_sorted_rows(gaps, "gap_level", "driver", "lap_number", "sector") == [
        ("driver", "BBB", None, None),
        ("event", None, None, None),
        ("lap", "AAA", 2, None),
        ("sector", "AAA", 1, 3),
        *(("sector", "AAA", 3, sector) for sector in (1, 2, 3)),
    ]


def test_five_second_sector_tolerance_is_inclusive(spark):
    laps = typed(
        spark,
        "laps",
        [make_lap(103, 106, sector1_time=7 * SECOND, sector2_time=7 * SECOND + 1)],
    )
    verdicts = telemetry_checks.validate_sectors(
        laps, typed(spark, "telemetry", SAMPLES)
    )
    assert collect_sorted_rows(verdicts, "sector", "verdict", "distance_excess") == [
        (1, "ok", -120),
        (2, "mismatch", -120),
        (3, "untimed", -120),
    ]
