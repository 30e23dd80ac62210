"""End-to-end tests of named queries against hand-computed results, with raw rows on both sides of each threshold."""

from __future__ import annotations

from datetime import date

import pytest

from stintworks.plans.catalogue import get_queries_by_name
from tests.support import (
    RACE,
    RACE_DAY,
    SECOND,
    format_duration,
    collect_sorted_rows,
    write_tables,
)

EVENT = RACE["event_name"]
OTHER_EVENT = {"event_name": "Other"}
SPRINT = {"session_name": "Sprint"}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects the sorted rows.

    Columns identifying the race are dropped unless ``keep_race_columns`` is set.
    A lap's ``speeds`` are expanded into one telemetry sample per sector.
    """

    def run_query(
        query_name, laps=(), race_events=({}, {}), keep_race_columns=False, **tables
    ):
        key_columns = ("race_year", "driver", "lap_number")
        telemetry = [
            {
                **{column: lap[column] for column in key_columns if column in lap},
                "event_dir": lap.get("event_name", EVENT).replace(" ", "_"),
                "session_time": format_duration(5 + 10 * sector),
                "speed": speed,
            }
            for lap in laps
            for sector, speed in enumerate(lap.get("speeds", ()))
        ]
        splits = {
            "sector1_session_time": format_duration(10),
            "sector2_session_time": format_duration(20),
        }
        laps = [
            {**splits, **{column: lap[column] for column in lap if column != "speeds"}}
            for lap in laps
        ]
        data_dir = write_tables(
            tmp_path / query_name,
            laps=laps,
            telemetry=telemetry,
            race_events=race_events,
            **tables,
        )
        result_df = get_queries_by_name()[query_name](spark, data_dir)
        return collect_sorted_rows(
            result_df
            if keep_race_columns
            else result_df.drop("race_year", "event_name", "event_date", "country")
        )

    return run_query


def make_stint_laps(seconds, first_life=1, **overrides):
    """Build consecutive raw lap rows on one set of tyres, one per lap time in ``seconds``."""
    return [
        {
            "lap_number": 1 + n,
            "tyre_life": first_life + n,
            "lap_time": format_duration(lap_time),
            **overrides,
        }
        for n, lap_time in enumerate(seconds)
    ]


def stop(driver, lap_number, **overrides):
    return {"driver": driver, "lap_number": lap_number, "stint": 2, **overrides}


def finish(driver, place, grid_position=None, points=None, **overrides):
    return {
        "abbreviation": driver,
        "final_position": place,
        "grid_position": grid_position,
        "points": points,
        **overrides,
    }


class TestTyres:
    def test_tyre_life_curve_requires_three_clean_laps_per_point(self, answer):
        laps = make_stint_laps(
            [59.9, 60, 61.9, 180.4, 181], tyre_life=1
        ) + make_stint_laps([90, 90], tyre_life=2)
        laps += make_stint_laps(
            [70], compound=None, track_status=3
        ) * 3 + make_stint_laps([90] * 3, tyre_life=None)
        for invalid_fields in (
            {"track_status": 4},
            {"deleted": None},
            {"deleted": True},
            SPRINT,
        ):
            laps += make_stint_laps([90], tyre_life=2, **invalid_fields)
        assert answer("tyre_life_curve", laps) == [
            (None, 1, 3, 70, 70, 0, "1:10.000"),
            ("SOFT", 1, 3, 100.333, 60, 68.995, "1:40.333"),
        ]

    def test_team_ranking_requires_ten_laps_per_stint(self, answer):
        laps = make_stint_laps(range(90, 100)) + make_stint_laps(
            [80.1 + n / 100 for n in range(11)], first_life=5, driver=None
        )
        laps += make_stint_laps(range(99, 90, -1), stint=2) + make_stint_laps(
            [100] * 9 + [180.4], team="Beta"
        )
        laps += make_stint_laps(range(99, 89, -1), team="Rain", compound="WET")
        assert answer("team_tyre_ranking", laps) == [
            ("Alpha", 1, 12.5, 2, 87.25),
            ("Beta", 0.5222, 10, 1, 108),
            ("Rain", -1, 10, 1, 94.5),
        ]
        assert answer("team_tyre_ranking_season", laps) == [
            ("Alpha", 1, 12.5, 2, 87.325)
        ]

    def test_management_index_penalises_degradation_and_long_stints(self, answer):
        laps = make_stint_laps(range(90, 100), first_life=11) + make_stint_laps(
            range(99, 89, -1), first_life=10, driver="BBB"
        )
        laps += make_stint_laps(
            range(90, 100), first_life=21, driver="CCC", compound="HARD"
        )
        laps += make_stint_laps(
            [90] * 5 + [91] * 5, driver="DDD", compound="HARD"
        ) + make_stint_laps(range(90, 99), driver="FEW")
        assert answer("tyre_management_index", laps) == [
            ("AAA", 1, 1, 20, 1, 1, 2.4),
            ("BBB", -1, -1, 19, 0, 1, 7.72),
            ("CCC", 1, 0.0648, 30, 1, 1, 3.49),
            ("DDD", 0.8704, -0.0648, 10, 0, 1, 7.11),
        ]

    def test_pace_queries_keep_fractional_seconds_and_slow_laps(self, answer):
        laps = make_stint_laps(
            [90.25, 200.75], tyre_life=1, track_status=3
        ) + make_stint_laps([30.5], tyre_life=None, track_status=4)
        laps += (
            make_stint_laps([99], compound="WET")
            + make_stint_laps([99], deleted=None)
            + [{"lap_time": "NaT", "tyre_life": 7}]
        )
        assert answer("driver_tyre_pace", laps) == [
            ("AAA", "Alpha", "SOFT", None, 30.5),
            ("AAA", "Alpha", "SOFT", 1, 145.5),
        ]
        assert answer("driver_green_pace", laps) == [("AAA", 2, 145.5)]


class TestPitStops:
    def test_cohort_boundaries_are_second_and_third_of_four_stops(self, answer):
        laps = [
            stop("A", 9),
            stop("B", 10),
            stop("B", 30),
            stop("C", 20),
            stop(None, 21),
            {"driver": "E"},
        ]
        results = [
            finish("A", 1, 4, 25, finish_status="Finished"),
            finish("C", 2, 1, 18, finish_status="Finished"),
        ]
        assert answer(
            "pit_cohort_comparison",
            laps,
            race_results=results + [finish("B", 5, 7)] * 2,
        ) == [
            ("Early Stop", 1, 1, 4, 3, 25, 100, 9),
            ("Late Stop", 1, None, None, None, None, 0, 21),
            ("Optimal Window", 3, 4, 5, 1, 18, 33.3, 13.3),
        ]

    def test_strategies_count_stops_podiums_and_points_finishes(self, answer):
        laps = [
            {"driver": driver, "stint": stint_count}
            for driver, stint_count in zip("ABCDEF", (1, 2, 3, 4, 5, 2))
        ]
        results = [finish("A", 3, 5, 15), finish("B", 4, 4, 12), finish("C", 10)]
        results += [finish("D", 11, 1), finish("E", 1, 2, 25)]
        assert answer(
            "stop_count_strategies", laps, race_results=[*results, finish("F", None)]
        ) == [
            ("0-Stop", 1, 3, 5, 2, 15, 1, 1, 3),
            ("1-Stop", 1, 4, 4, 0, 12, 0, 1, 4),
            ("2-Stop", 1, 10, None, None, None, 0, 1, 10),
            ("3+-Stop", 2, 6, 1.5, -4.5, 25, 1, 1, 1),
        ]

    def test_pit_window_requires_five_stops_across_seasons(self, answer):
        laps = [
            stop(driver, lap) for driver, lap in zip("ABCDE", (10, 12, 14, 15, 9))
        ] + [stop("A", 11, race_year=2024)]
        results = [
            finish("A", 3, points=15),
            finish("B", 10, points=1),
            *[finish("C", 11)] * 2,
            *[finish("D", 1)] * 4,
        ]
        results += [finish("E", 2), finish("A", 4, points=12, race_year=2024)]
        assert answer(
            "optimal_pit_window", laps, [{}, {"race_year": 2024}], race_results=results
        ) == [(10, "Lap 10-14", 5, 7.8, 9.33, 20, 60)]


class TestWeather:
    def test_laps_are_enriched_with_session_level_weather(self, answer):
        laps = make_stint_laps(
            [90.9], sector1_time=format_duration(29.9), sector2_time="NaT", speeds=[200]
        ) + make_stint_laps([181], lap_number=2)
        weather = [
            {"track_temp": 30, "air_temp": 20, "rainfall": False},
            {"track_temp": 30.5},
        ]
        weather += [{"track_temp": 9, **SPRINT}]
        expected_lap = (
            "AAA",
            "Alpha",
            1,
            "SOFT",
            1,
            90,
            29,
            None,
            None,
            200,
            None,
            None,
        )
        assert answer("laps_with_session_weather", laps, weather=weather) == [
            (*expected_lap, 30.3, 20, None, None, None, 30, 30.5, 0)
        ]

    def test_weather_join_fans_out_per_reading_and_drops_unmatched_laps(self, answer):
        lap_inputs = zip(
            make_stint_laps([90, 92, 99]), (59.9, 60, 120), (210, 200, 100)
        )
        laps = [
            {**lap, "lap_start_time": format_duration(start), "speeds": [speed]}
            for lap, start, speed in lap_inputs
        ]
        readings = [(0, 30, 50), (60, 31, None), (119, 35, 40)]
        weather = [
            {
                "session_time": format_duration(seconds),
                "track_temp": temp,
                "humidity": humidity,
                "air_temp": 20,
            }
            for seconds, temp, humidity in readings
        ]
        assert answer("weather_correlations", laps, weather=weather) == [
            (3, 32, 20, 45, 0.6547, -0.6547, None, -1)
        ]

    def test_wind_category_requires_ten_lap_reading_pairs(self, answer):
        sector_times = {
            "sector1_time": format_duration(20.9),
            "sector2_time": format_duration(30),
            "sector3_time": format_duration(40),
        }
        laps = [
            {"lap_start_time": format_duration(0), **sector_times, **overrides}
            for overrides in ({}, OTHER_EVENT, {"sector3_time": None})
        ]
        wind_speeds = [1.9] * 10 + [2] * 9 + [4.9] + [5] * 11 + [None]
        weather = [
            {"session_time": format_duration(1), "wind_speed": speed}
            for speed in wind_speeds
        ]
        weather += [
            {"session_time": format_duration(1), "wind_speed": 1, **OTHER_EVENT}
        ] * 9
        assert answer(
            "sector_wind_impact", laps, [{}, OTHER_EVENT], weather=weather
        ) == [
            ("High Wind (5+ km/h)", 11, 5, 20, 30, 40),
            ("Low Wind (<2 km/h)", 10, 1.9, 20, 30, 40),
            ("Moderate Wind (2-5 km/h)", 10, 2.3, 20, 30, 40),
        ]

    def test_readings_are_weighted_by_session_lap_count(self, answer):
        laps = [
            {"speeds": [200]},
            {"lap_number": 2, "speeds": [203]},
            {"driver": None},
            SPRINT,
            OTHER_EVENT,
        ]
        weather = [
            {"track_temp": 30},
            {"track_temp": 32},
            {},
            {"track_temp": 10, **SPRINT},
        ]
        assert answer("driver_speed_vs_track_temp", laps, weather=weather) == [
            (None, 31, None),
            ("AAA", 31, 201.5),
        ]
        assert answer("event_speed_vs_track_temp", laps, weather=weather) == [
            (28, 201.5)
        ]


class TestSpeeds:
    def test_driver_race_laps_keeps_deleted_and_duplicate_laps(self, answer):
        laps = [
            {"lap_time": "1 days 01:00:01.5", "deleted": True, "speeds": [1, 2, 3]}
        ] * 2
        laps += [
            {"lap_number": 2, "lap_time": "NaT"},
            {"driver": None},
            SPRINT,
            OTHER_EVENT,
        ]
        assert answer("driver_race_laps", laps) == [
            *[("AAA", 1, "SOFT", None, "25:00:01.500000", 1, 2, 3)] * 2,
            ("AAA", 2, "SOFT", None, None, None, None, None),
        ]

    def test_top_five_drivers_are_ordered_by_rounded_speed_then_name(self, answer):
        speeds = {
            "B": 200.004,
            "A": 200.001,
            "C": 200.005,
            "D": 150,
            "E": None,
            "F": None,
        }
        laps = [
            {"driver": driver, "speeds": [speed]} for driver, speed in speeds.items()
        ] + [{"driver": None}]
        assert [
            (rank, driver, speed)
            for rank, driver, _, _, speed, *_ in answer("top_drivers_by_speed", laps)
        ] == [
            (1, "C", 200.01),
            (2, "A", 200),
            (3, "B", 200),
            (4, "D", 150),
            (5, "E", None),
        ]

    def test_circuit_history_requires_eleven_laps(self, answer):
        laps = (
            make_stint_laps([91.5] * 9 + [30.25], speeds=[200, 150])
            + [{"lap_number": 11}]
            + make_stint_laps([90] * 10, driver="TEN")
        )
        assert answer("circuit_history", laps) == [
            ("AAA", "00:00:30.250000", 11, 200, 150, None)
        ]

    def test_team_speed_excludes_events_with_null_country(self, answer):
        laps = [
            {"speeds": [100]},
            *[{"lap_number": 2, "speeds": [200]}] * 2,
            {"lap_number": 3, "team": None},
            OTHER_EVENT,
        ]
        calendar = [{}, {**OTHER_EVENT, "country": None}]
        assert answer("team_speed_by_country", laps, calendar) == [
            (None, 1, None),
            ("Alpha", 3, 166.67),
        ]

    def test_speed_by_tyre_life_requires_six_laps_and_life_at_most_thirty(self, answer):
        lap_counts = {30: 6, 31: 6, 29: 5, None: 6}
        laps = [
            {"tyre_life": tyre_life, "speeds": [200, 150, 100]}
            for tyre_life, count in lap_counts.items()
            for _ in range(count)
        ]
        assert answer("speed_by_tyre_life", laps) == [("SOFT", 30, 6, 200, 150, 100)]

    def test_average_speed_weights_laps_equally(self, answer):
        laps = [
            {"speeds": [100]},
            {"lap_number": 2, "speeds": [100.125]},
            {"driver": "BBB", **SPRINT},
            OTHER_EVENT,
        ]
        assert answer("driver_event_speed", laps) == [("AAA", 100.0625), ("BBB", None)]
        results = [finish("AAA", 1, full_name="Ann"), finish("AAA", 2, full_name="Ann")]
        results += [finish("AAA", 2), finish("BBB", 1)]
        assert answer("wins_with_speed", laps, race_results=results) == [
            ("AAA", None, 0, 100.06),
            ("AAA", "Ann", 2, 100.06),
        ]

    def test_sector_ratings_change_at_thresholds(self, answer):
        # The means are 200, 150 and 149. The first two standard deviations are 10, so their z-scores are offset / 10.
        offsets = {
            "A": (10, 3, 0),
            "B": (-10, -3, 0),
            "C": (0, 2, None),
            "D": (None, -4, None),
            "E": (None, 9, None),
        }
        offsets["F"], offsets["G"] = (
            (None, (-7 + sign * 913**0.5) / 2, None) for sign in (1, -1)
        )
        laps = [
            {
                "driver": driver,
                "speeds": [
                    offset if offset is None else mean + offset
                    for mean, offset in zip((200, 150, 149), driver_offsets)
                ],
            }
            for driver, driver_offsets in offsets.items()
        ]
        assert answer("season_sector_ratings", laps)[:5] == [
            ("A", "Elite", "Above Average", "Below Average"),
            ("B", "Below Average", "Average", "Below Average"),
            ("C", "Average", "Average", None),
            ("D", None, "Below Average", None),
            ("E", None, "Above Average", None),
        ]

    def test_tied_means_are_assigned_the_same_tercile(self, answer):
        laps = [
            {"speeds": [100, 150, 150], "deleted": True},
            {"speeds": [200, 200.000001], **OTHER_EVENT},
        ]
        assert answer("sector_tercile_classes", laps) == [
            (1, 100, 150, 200, "Low Speed"),
            (1, 200, 150, 200, "Medium Speed"),
            (2, 150, 150, 200, "Low Speed"),
            (2, 200.000001, 150, 200, "High Speed"),
            (3, 150, 150, 200, "Low Speed"),
        ]

    def test_career_card_uses_latest_result_and_latest_non_null_name(self, answer):
        laps = make_stint_laps(range(90, 100), speeds=[200]) + [
            {"speeds": [210], **OTHER_EVENT}
        ]
        calendar = [{}, {**OTHER_EVENT, "event_date": date(2023, 6, 4)}]
        results = [
            *[finish("AAA", 1, full_name="Ann")] * 2,
            finish("AAA", 7, **OTHER_EVENT),
            finish("AAA", 4, **OTHER_EVENT),
        ]
        results += [
            finish("AAA", 1, event_name="Unlisted"),
            finish("BBB", 2),
            finish("CCC", None),
        ]
        expected_cards = [
            ("AAA", "Ann", 1, "Other", -5, 4),
            ("BBB", None, 0, None, 5, 2),
        ]
        assert (
            answer("driver_career_card", laps, calendar, race_results=results)
            == expected_cards
        )
        published_cards = answer(
            "publish_driver_cards", laps, calendar, race_results=results
        )
        assert published_cards == [
            (*card, None, "2026-01-01T00:00:00") for card in expected_cards
        ]


class TestChecks:
    LAPS = [
        {},
        {},
        SPRINT,
        {"driver": None, "track_status": None},
        OTHER_EVENT,
        {"race_year": 2021, "track_status": 124},
    ]
    CALENDAR = [
        {},
        {},
        {"race_year": 2021, "event_date": date(2021, 1, 1), "country": None},
        {"race_year": 2022},
    ]

    def test_laps_are_counted_by_event_and_season(self, answer):
        assert answer("laps_per_season", self.LAPS, keep_race_columns=True) == [
            (2021, 1),
            (2023, 5),
        ]
        assert answer(
            "lap_counts", self.LAPS, self.CALENDAR, keep_race_columns=True
        ) == [
            (2021, EVENT, date(2021, 1, 1), 1, 1),
            (2023, "Other", None, 1, 5),
            (2023, EVENT, RACE_DAY, 4, 5),
        ]
        assert answer("event_years", self.LAPS, self.CALENDAR) == [
            (1, 0, "2023"),
            (2, 1, "2021,2023"),
        ]

    def test_track_status_distribution_excludes_events_before_2021(self, answer):
        calendar = [*self.CALENDAR, {**OTHER_EVENT, "event_date": date(2020, 12, 31)}]
        assert answer("track_status_distribution", self.LAPS, calendar) == [
            (None, 1),
            (1, 2),
            (124, 1),
        ]

    def test_lap_result_join_ignores_session(self, answer):
        results = [finish("AAA", 1), finish("AAA", None, **SPRINT), finish(None, 2)]
        assert answer("lap_result_matches", self.LAPS, race_results=results) == [
            ("AAA", 3, 2, 6)
        ]

    def test_null_audit_distinguishes_unmatched_events_from_null_attributes(
        self, answer
    ):
        rows = answer("null_audit", self.LAPS, self.CALENDAR)
        assert len(rows) == 10
        assert [row for row in rows if row[0] in ("circuit_location", "country")] == [
            ("circuit_location", 1, 0, 1),
            ("circuit_location", 5, 1, 5),
            ("country", 1, 0, 1),
            ("country", 5, 1, 1),
        ]

    def test_duplicate_keys_reports_distinct_version_counts(self, answer):
        assert answer(
            "duplicate_keys",
            [*self.LAPS, {"driver": None}],
            race_results=[finish("AAA", 1)],
        ) == [
            ("laps", "Race", None, 1, 2, 2),
            ("laps", "Race", "AAA", 1, 2, 1),
            ("race_events", None, None, None, 2, 1),
        ]

    def test_duration_column_detection_requires_exact_prefix(self, answer):
        laps = [
            {"lap_time": " 0 days x", "team": "0 Days x"},
            {"lap_time": "1 days 00:00:01", "team": "0 days "},
        ]
        column_stats = {
            row[1]: row[2:]
            for row in answer("detect_duration_columns", laps)
            if row[0] == "laps"
        }
        assert (
            column_stats["lap_time"],
            column_stats["team"],
            column_stats["pit_in_time"],
        ) == ((2, 1, True), (2, 0, False), (0, 0, False))

    def test_preview_returns_first_ten_laps_with_nulls_last(self, answer):
        laps = [
            {"lap_number": None},
            *make_stint_laps([91, 92] + [93] * 8),
            *make_stint_laps([90]),
            {"driver": None},
            OTHER_EVENT,
        ]
        assert [
            (row[1], row[4], row[5] / SECOND) for row in answer("preview_laps", laps)
        ] == [
            (1, 1, 90),
            (2, 1, 91),
            (3, 2, 92),
            *((lap_number + 1, lap_number, 93) for lap_number in range(3, 10)),
        ]

    def test_each_filter_policy_keeps_laps_up_to_its_time_cap(self, answer):
        seconds = [59.9, 60, 90.9, 91, 120, 121, 130, 131, 150, 151, 180.4, 181]
        laps = [
            lap
            for name in ("Harbour Highland", "Highland", "harbour")
            for lap in make_stint_laps(seconds, event_name=name)
        ]
        laps += [
            lap
            for status in (1, 2, 3, 4, 5, 8, 16, None)
            for lap in make_stint_laps([100], track_status=status)
        ]
        policy_stats = {
            row[1:4]: row[4:]
            for row in answer("lap_filter_policies", laps, keep_race_columns=True)
        }
        assert len(policy_stats) == 60
        by_status = {
            status: row[1]
            for (event, status, cap), row in policy_stats.items()
            if (event, cap) == (EVENT, "cap_150")
        }
        assert by_status == {
            "green_only": 1,
            "green_or_yellow": 2,
            "below_4": 3,
            "green_bit": 3,
            "no_stop_bits": 4,
        }
        by_circuit = [
            policy_stats[name, "green_only", "by_circuit"]
            for name in ("Harbour Highland", "Highland", "harbour")
        ]
        by_cap = [
            policy_stats["harbour", "green_only", cap] for cap in ("cap_150", "cap_180")
        ]
        assert by_circuit == [(12, 2, 75), (12, 6, 102), (12, 4, 90.25)]
        assert by_cap == [(12, 8, 111.625), (12, 10, 122.4)]
