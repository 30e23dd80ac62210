"""Tests for championship standings and overtakes, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date

from stintworks.operators.standings import championship_standings, race_overtakes
from tests.support import RACE_DAY, raw, collect_sorted_rows, typed


def test_standings_carry_forward_absent_entrants_and_break_ties_by_wins(spark):
    later_date = date(2023, 6, 4)
    calendar = raw(
        spark,
        "race_events",
        [{}, {}, {"event_name": "Later", "event_date": later_date}],
    )
    results = [
        {
            "abbreviation": code,
            "final_position": position,
            "points": points,
            "team_name": team,
            **overrides,
        }
        for code, position, points, team, overrides in [
            ("AAA", 1, 25.0, "Alpha", {}),
            ("AAA", 3, 0.1, None, {}),
            ("AAA", 3, 0.1, "Beta", {}),
            ("AAA", None, 0.0, "Alpha", {}),
            ("BBB", 1, 0.3, None, {}),
            ("AAA", 1, 0.2, "Beta", {"event_name": "Later", "session_name": "Sprint"}),
            ("CCC", 2, 0.3, None, {"event_name": "Later"}),
            ("DDD", 3, None, None, {"event_name": "Later"}),
            ("EEE", 1, 25.0, "Alpha", {"event_name": "Unlisted"}),
            ("EEE", 1, 25.0, "Alpha", {"session_name": "Qualifying"}),
        ]
    ]
    standings = championship_standings(
        typed(spark, "race_results", results * 2), calendar
    )
    assert collect_sorted_rows(standings.drop("race_year")) == [
        (RACE_DAY, "driver", "AAA", 0.1, 0, 2),
        (RACE_DAY, "driver", "BBB", 0.3, 1, 1),
        (RACE_DAY, "team", "Beta", 0.1, 0, 1),
        (later_date, "driver", "AAA", 0.3, 0, 2),
        (later_date, "driver", "BBB", 0.3, 1, 1),
        (later_date, "driver", "CCC", 0.3, 0, 2),
        (later_date, "driver", "DDD", 0.0, 0, 4),
        (later_date, "team", "Beta", 0.3, 0, 1),
    ]


def test_overtakes_require_both_cars_on_both_laps_in_swapped_order(spark):
    # On lap 2 C overtakes both others while A is in the pits. On lap 3 A and B are tied, and C has no row for lap 4.
    positions = {
        "A": {1: 1, 2: 2, 3: 2, 4: 1, 5: 1},
        "B": {1: 2, 2: 3, 3: 2, 4: None},
        "C": {1: 3, 2: 1, 3: 1, 5: 3},
    }
    laps = [
        {"driver": car, "lap_number": n, "lap_position": pos}
        for car in positions
        for n, pos in positions[car].items()
    ]
    laps += [
        {"driver": "A", "lap_number": 2, "lap_position": 9, "pit_in_time": 1},
        {"driver": "D"},
        {"driver": None},
    ]
    assert collect_sorted_rows(
        race_overtakes(typed(spark, "laps", laps * 2)).drop("race_year", "event_name")
    ) == [
        ("A", 0, 0, 0, 1, -1),
        ("B", 0, 1, 0, 0, -1),
        ("C", 1, 0, 1, 0, 2),
        ("D", 0, 0, 0, 0, 0),
    ]
