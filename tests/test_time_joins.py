"""Tests for time-based joins between race control messages and laps."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from stintworks.operators import race_control
from stintworks.operators.lap_assignment import assign_laps
from tests.support import collect_sorted_rows, typed


def timestamp_at(minute):
    """Return a timestamp ``minute`` minutes after 01:50 on the night DST starts in the test session's time zone."""
    return datetime(2023, 3, 12, 1, 50) + timedelta(minutes=minute)


def test_safety_car_periods_follow_state_transitions(spark):
    status_updates = [
        (0, "ENDING"),
        (5, "DEPLOYED"),
        (7, "DEPLOYED"),
        (15, "IN THIS LAP"),
        (15, "DEPLOYED"),
        (20, "ENDING"),
        (21, "ENDING"),
        (30, "ENABLED"),
        (40, "DEPLOYED"),
    ]
    messages = [
        {
            "category": "SafetyCar",
            "sent_at": timestamp_at(minute),
            "message_status": status,
        }
        for minute, status in status_updates
    ]
    laps = [
        {"lap_number": 1, "lap_start_date": timestamp_at(5)},
        {"lap_number": 1, "lap_start_date": timestamp_at(6), "pit_in_time": 1},
        {"lap_number": 2, "lap_start_date": timestamp_at(20)},
        {"lap_number": 3, "lap_start_date": timestamp_at(4_000)},
        {"lap_number": None, "lap_start_date": timestamp_at(41)},
    ]
    periods = race_control.safety_car_periods(
        typed(spark, "race_control", messages * 2), typed(spark, "laps", laps)
    )
    assert collect_sorted_rows(
        periods, "started_at", "ended_at", "laps_started", "pit_laps"
    ) == [
        (timestamp_at(5), timestamp_at(15), 1, 1),
        (timestamp_at(15), timestamp_at(20), 0, 0),
        (timestamp_at(40), None, 1, 0),
    ]


def test_message_joins_to_latest_lap_started_by_its_car(spark):
    laps = [
        {"lap_number": number, "lap_start_date": timestamp_at(minute)}
        for number, minute in [(1, 10), (2, 12), (3, 12)]
    ]
    messages = [
        {"racing_number": 1, "sent_at": sent_at}
        for sent_at in (None, timestamp_at(9), timestamp_at(10), timestamp_at(900))
    ]
    messages.append({"racing_number": None, "sent_at": timestamp_at(11)})
    joined_df = race_control.join_messages_to_laps(
        typed(spark, "race_control", messages), typed(spark, "laps", laps)
    )
    assert collect_sorted_rows(joined_df, "sent_at", "lap_number") == [
        (None, None),
        (timestamp_at(9), None),
        (timestamp_at(10), 1),
        (timestamp_at(900), 3),
    ]
