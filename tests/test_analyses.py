"""Tests for the strategy analyses, using small race datasets with known results."""

from __future__ import annotations

from datetime import date

import pytest

from stintworks.operators import lap_filters, pit_stops, tyres
from stintworks.operators.lap_filters import LapRules
from stintworks.operators.wet_weather import wet_weather_rating
from tests.support import (
    SECOND,
    collect_single_row,
    collect_sorted_rows,
    stint,
    typed,
    wide_laps,
)

MINUTE = 60 * SECOND


def make_pit_stop_laps(*first_pit_laps):
    """Build lap rows for one driver (D0, D1, ...) per first pit lap. None means the driver never pits."""
    return [
        {"driver": f"D{n}", "stint": stint_number, "lap_number": lap}
        for n, pit_lap in enumerate(first_pit_laps)
        for stint_number, lap in (
            [(1, 1), (2, pit_lap), (2, pit_lap + 1)] if pit_lap else [(1, 1)]
        )
    ]


def make_race_results(count):
    return [
        {"abbreviation": f"D{n}", "final_position": n + 1, "grid_position": 2}
        for n in range(count)
    ]


class TestLapFilters:
    def test_truncates_lap_times_to_seconds_unless_precise(self, spark):
        laps = wide_laps(spark, stint([59.999, 60, 180.9, 181]))
        assert collect_sorted_rows(lap_filters.clean_laps(laps), "lap_seconds") == [
            (60,),
            (180,),
        ]
        assert collect_sorted_rows(
            lap_filters.clean_laps(laps, LapRules(precise=True)), "lap_seconds"
        ) == [(60.0,)]

    def test_green_laps_excludes_null_and_invalid_values(self, spark):
        invalid_rows = [{"track_status": status} for status in (4, 12, 124, None)]
        invalid_rows += [
            {"deleted": True},
            {"deleted": None},
            {"event_date": None},
            {"event_date": date(2020, 12, 31)},
        ]
        laps = wide_laps(
            spark, [{}, {"track_status": 2}, {"session_name": "Sprint"}, *invalid_rows]
        )
        assert collect_sorted_rows(lap_filters.green_laps(laps), "track_status") == [
            (1,),
            (2,),
        ]

    def test_first_matching_keyword_sets_lap_time_cap(self, spark):
        names = ("Highland Harbour", "Highland", "harbour")
        laps = wide_laps(
            spark,
            [lap for name in names for lap in stint([90.9, 91, 125], event_name=name)],
        )
        filtered_df = lap_filters.filter_laps(
            laps, "green_only", lap_filters.CAP_POLICIES["by_circuit"]
        )
        assert collect_sorted_rows(filtered_df.groupBy("event_name").count()) == [
            ("Highland", 3),
            ("Highland Harbour", 1),
            ("harbour", 2),
        ]


class TestTyres:
    def test_lap_degradation_is_relative_to_best_lap_in_stint(self, spark):
        laps = tyres.lap_degradation(
            wide_laps(spark, stint([97.2, 96.9, 96.1, 97.0, 99.8], first_life=4))
        )
        last_lap = collect_single_row(laps.filter("lap_number = 5"))
        assert (
            last_lap["degradation_percent"],
            last_lap["stint_length"],
            last_lap["lap_time_formatted"],
        ) == (3.125, 5, "1:39.000")

    def test_two_compound_stint_duplicates_laps_and_null_stint_is_dropped(self, spark):
        laps = (
            stint([90] * 5)
            + stint([91] * 5, compound="HARD")
            + stint([92] * 5, stint=None)
        )
        assert tyres.lap_degradation(wide_laps(spark, laps)).count() == 20

    def test_compound_degradation_is_relative_to_best_lap_in_whole_stint(self, spark):
        laps = wide_laps(spark, stint([100]) + stint([102, 104], compound="HARD"))
        degradation = collect_sorted_rows(
            tyres.compound_degradation(laps),
            "compound",
            "avg_degradation_percent",
            "degradation_std_dev",
        )
        assert degradation == [("HARD", 3.0, 1.414), ("SOFT", 0.0, None)]

    def test_cliff_starts_after_last_tyre_age_within_one_percent_of_best(self, spark):
        laps = wide_laps(
            spark,
            stint([103, 100, 102, 101, 101.001, 105]) * 3
            + stint([100, 100], compound="HARD") * 3,
        )
        cliffs = collect_sorted_rows(
            tyres.tyre_cliff(laps),
            "compound",
            "best_tyre_life",
            "cliff_tyre_life",
            "cliff_pace_us",
        )
        assert cliffs == [("HARD", 1, None, None), ("SOFT", 2, 5, 101_001_000)]


class TestPitStops:
    def test_cohorts_are_split_at_terciles(self, spark):
        laps = wide_laps(spark, make_pit_stop_laps(10, 12, 14, 16, 18, 20, None))
        results = typed(spark, "race_results", [])
        columns = ("driver", "strategy_cohort", "pit_lap_p33", "pit_lap_p66")
        stops = collect_sorted_rows(pit_stops.first_pit_stops(laps, results), *columns)
        assert {row[2:] for row in stops} == {(12, 16)}
        assert [row[1].split()[0] for row in stops] == [
            "Early",
            "Optimal",
            "Optimal",
            "Optimal",
            "Late",
            "Late",
            "No",
        ]

    def test_driver_without_result_counts_as_non_finisher(self, spark):
        results = typed(
            spark,
            "race_results",
            [{**make_race_results(1)[0], "finish_status": "Finished"}] * 2,
        )
        cohort = collect_single_row(
            pit_stops.fixed_pit_cohorts(
                wide_laps(spark, make_pit_stop_laps(10, 18, 9)), results
            )
        )
        assert (
            cohort["drivers_count"],
            cohort["finish_rate_percent"],
            cohort["avg_pit_lap"],
        ) == (3, 66.7, 12.7)

    @pytest.mark.parametrize(("repeats", "sizes"), [(0, [2, 2]), (1, [3, 2]), (3, [7])])
    def test_duplicate_results_shift_median_pit_lap(self, spark, repeats, sizes):
        results = typed(
            spark, "race_results", make_race_results(4) + make_race_results(1) * repeats
        )
        strategies_df = pit_stops.undercut_vs_overcut(
            wide_laps(spark, make_pit_stop_laps(10, 12, 15, 20)), results
        )
        assert [
            size
            for _, size in collect_sorted_rows(
                strategies_df, "strategy_type", "sample_size"
            )
        ] == sizes

    def test_pit_stop_requires_pit_exit_on_next_lap(self, spark):
        laps = [
            {"lap_number": 1, "pit_in_time": 10, "lap_position": 2},
            {
                "lap_number": 2,
                "pit_out_time": 35,
                "pit_in_time": 90,
                "compound": "HARD",
            },
            {"lap_number": 2, "pit_out_time": 31, "lap_position": 5},
            {"lap_number": 3},
            {"lap_number": 4, "pit_out_time": 200},
        ]
        stops = pit_stops.pit_lane_times(typed(spark, "laps", laps))
        assert collect_sorted_rows(
            stops, "in_lap", "lane_us", "compound_after", "places_lost"
        ) == [(1, 21, "HARD", 3)]


class TestWeather:

    def test_wet_weather_rating_depends_only_on_wet_pace(self, spark):
        lap_seconds_by_driver = {
            "WET": (92, 98),
            "MID": (91, 100),
            "DRY": (90, 102),
            "OUT": (91,),
        }
        laps = [
            {
                "driver": driver,
                "lap_number": 2 + n,
                "lap_time": seconds * SECOND,
                "lap_start_time": n * 10 * MINUTE,
            }
            for driver, lap_seconds in lap_seconds_by_driver.items()
            for n, seconds in enumerate(lap_seconds)
        ]
        readings = [
            {"session_time": 0, "rainfall": False},
            {"session_time": 5 * MINUTE, "rainfall": True},
        ]
        results = typed(spark, "race_results", [])
        ratings_df = wet_weather_rating(
            wide_laps(spark, laps), typed(spark, "weather", readings), results
        )
        ratings = dict(
            collect_sorted_rows(ratings_df, "driver_code", "wet_weather_rating")
        )
        assert 0 < ratings["DRY"] < ratings["MID"] == 5 < ratings["WET"] < 10
        assert ratings["OUT"] is None
