"""Join race control messages to lap data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stintworks.functions.expressions import named_columns, window_clause
from stintworks.operators.time_joins import join_latest, join_periods
from stintworks.schemas import SESSION_KEY


def join_messages_to_laps(messages: DataFrame, laps: DataFrame) -> DataFrame:
    """As-of join each car-specific message to the driver, lap, tyres and position of the car's last started lap."""
    car_messages = messages.filter("racing_number IS NOT NULL").select(
        *SESSION_KEY,
        "sent_at",
        "category",
        "flag_kind",
        "message_body",
        "racing_number",
    )
    return join_latest(
        car_messages,
        "sent_at",
        laps.withColumnRenamed("driver_number", "racing_number"),
        "lap_start_date",
        keys=[*SESSION_KEY, "racing_number"],
        values=["lap_number", "driver", "compound", "tyre_life", "lap_position"],
    ).select(
        *car_messages.columns,
        "driver",
        "lap_number",
        "compound",
        "tyre_life",
        "lap_position",
    )


def safety_car_periods(messages: DataFrame, laps: DataFrame) -> DataFrame:
    """Return each session's safety-car periods, with counts of the laps started and pit stops made in each.

    A period with no ending message has a null ``ended_at`` and lasts until the end of the session.
    """
    periods = _deployment_periods(messages)
    period_key = [*SESSION_KEY, "period_start"]
    valid_laps = laps.filter("driver IS NOT NULL AND lap_number IS NOT NULL")
    period_counts = (
        join_periods(valid_laps, "lap_start_date", periods, SESSION_KEY, "inner")
        .groupBy(*period_key, "driver", "lap_number")
        .agg(*named_columns(pitted="count(pit_in_time) > 0"))
        .groupBy(*period_key)
        .agg(*named_columns(laps="count(*)", stops="count_if(pitted)"))
    )
    return periods.join(period_counts, period_key, "left").select(
        *SESSION_KEY,
        *named_columns(
            started_at="period_start",
            ended_at="period_end",
            laps_started="coalesce(laps, 0)",
            pit_laps="coalesce(stops, 0)",
        ),
    )


def _deployment_periods(messages: DataFrame) -> DataFrame:
    """Build periods from safety-car state changes. On equal timestamps, ending messages sort before deployments."""
    session_window = window_clause(*SESSION_KEY, order_by="sent_at, deployed")
    return (
        messages.filter("category = 'SafetyCar' AND sent_at IS NOT NULL")
        .filter("message_status IN ('DEPLOYED', 'ENDING', 'IN THIS LAP')")
        .select(
            *SESSION_KEY,
            "sent_at",
            *named_columns(deployed="message_status = 'DEPLOYED'"),
        )
        .distinct()
        .select(
            "*",
            *named_columns(was_deployed=f"lag(deployed, 1, false) {session_window}"),
        )
        .filter("deployed != was_deployed")
        .select(
            *SESSION_KEY,
            "deployed",
            *named_columns(
                period_start="sent_at", period_end=f"lead(sent_at) {session_window}"
            ),
        )
        .filter("deployed")
        .drop("deployed")
    )
