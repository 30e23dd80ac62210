"""Filters that select the laps and results to include in an analysis."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame

from stintworks.functions.durations import to_fractional_seconds, to_whole_seconds
from stintworks.functions.expressions import (
    explode_rows,
    literal,
    literal_list,
    named_columns,
)
from stintworks.schemas import EVENT_KEY

DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")

IS_RACE = "session_name = 'Race'"
IS_VALID_RACE_LAP = f"{IS_RACE} AND NOT deleted"
IS_NON_PIT_LAP = "pit_in_time IS NULL AND pit_out_time IS NULL"
IS_CLASSIFIED = f"{IS_RACE} AND abbreviation IS NOT NULL AND final_position IS NOT NULL"


@dataclass(frozen=True)
class LapRules:
    """Configuration for the lap filters. Rows with a null in a filtered column are excluded.

    Attributes:
        since: Earliest race date to include. If None, laps do not need an ``event_date``.
        status_below: Exclusive upper bound on track status for racing conditions: 1 is clear, 2 is a local yellow flag.
        min_seconds: Minimum lap time; shorter laps are treated as timing errors.
        max_seconds: Maximum lap time; longer laps are treated as stoppages.
        precise: Keep fractional seconds instead of truncating lap times to whole seconds.
        compounds: If set, restrict clean laps to these tyre compounds.
    """

    since: date | None = date(2021, 1, 1)
    status_below: int = 4
    min_seconds: int = 60
    max_seconds: int = 180
    precise: bool = False
    compounds: tuple[str, ...] | None = None

    def on_dry_tyres(self) -> LapRules:
        """Return these rules restricted to dry compounds, unless ``compounds`` is already set."""
        return self if self.compounds else replace(self, compounds=DRY_COMPOUNDS)


DEFAULT_RULES = LapRules()


def valid_race_laps(laps: DataFrame, rules: LapRules = DEFAULT_RULES) -> DataFrame:
    """Return race laps in the analysis period that were not deleted by the stewards."""
    date_filter = (
        f" AND event_date >= DATE '{rules.since.isoformat()}'" if rules.since else ""
    )
    return laps.filter(IS_VALID_RACE_LAP + date_filter)


def green_laps(laps: DataFrame, rules: LapRules = DEFAULT_RULES) -> DataFrame:
    """Return valid race laps driven without a safety car or red flag."""
    return valid_race_laps(laps, rules).filter(f"track_status < {rules.status_below}")


def clean_laps(laps: DataFrame, rules: LapRules = DEFAULT_RULES) -> DataFrame:
    """Return green laps that pass the lap time and compound filters, adding a ``lap_seconds`` column."""
    seconds_expr = (
        to_fractional_seconds("lap_time")
        if rules.precise
        else to_whole_seconds("lap_time")
    )
    compound_filter = (
        f" AND compound IN ({literal_list(rules.compounds)})" if rules.compounds else ""
    )
    return (
        green_laps(laps, rules)
        .select("*", *named_columns(lap_seconds=seconds_expr))
        .filter(
            f"lap_seconds BETWEEN {rules.min_seconds} AND {rules.max_seconds}{compound_filter}"
        )
    )


def classified_results(
    results: DataFrame, since: date | None = DEFAULT_RULES.since
) -> DataFrame:
    """Return race results with a non-null driver and final position, from the season of ``since`` onwards.

    Renames ``abbreviation`` to ``driver`` to match the laps schema.
    """
    season_filter = f" AND race_year >= {since.year}" if since else ""
    return results.filter(IS_CLASSIFIED + season_filter).withColumnRenamed(
        "abbreviation", "driver"
    )


# Candidate track status predicates; the last two treat the status as a bitmask.
STATUS_POLICIES = {
    "green_only": "track_status = 1",
    "green_or_yellow": "track_status IN (1, 2)",
    "below_4": "track_status < 4",
    "green_bit": "track_status & 1 = 1",
    "no_stop_bits": "track_status & (4 | 8) = 0",
}


@dataclass(frozen=True)
class LapTimeCap:
    """Maximum lap time in whole seconds, with overrides keyed by event name substring."""

    seconds: int
    by_name: Mapping[str, int] = field(default_factory=dict)

    def allows(self, lap_seconds: str) -> str:
        cap_expr = str(self.seconds)
        for substring, seconds in reversed(self.by_name.items()):
            cap_expr = (
                f"if(contains(event_name, {literal(substring)}), {seconds}, {cap_expr})"
            )
        return f"{lap_seconds} >= {DEFAULT_RULES.min_seconds} AND {lap_seconds} <= {cap_expr}"


CAP_POLICIES = {
    "cap_180": LapTimeCap(180),
    "cap_150": LapTimeCap(150),
    "by_circuit": LapTimeCap(120, {"Harbour": 90, "Highland": 130}),
}


def filter_laps(laps: DataFrame, status_policy: str, cap: LapTimeCap) -> DataFrame:
    """Return valid race laps that pass the given ``STATUS_POLICIES`` entry and lap time cap."""
    return laps.filter(
        f"{IS_VALID_RACE_LAP} AND {STATUS_POLICIES[status_policy]} AND {cap.allows(to_whole_seconds('lap_time'))}"
    )


def compare_policies(
    laps: DataFrame, caps: Mapping[str, LapTimeCap] = CAP_POLICIES
) -> DataFrame:
    """Compute the retained lap count and average lap time per event, status policy and cap, in a single pass."""
    policy_pairs = list(product(STATUS_POLICIES, caps))
    aggregates = {"candidate_laps": "count(*)"}
    for i, (status, cap) in enumerate(policy_pairs):
        filtered_seconds = f"if({STATUS_POLICIES[status]} AND {caps[cap].allows('lap_seconds')}, lap_seconds, NULL)"
        aggregates |= {
            f"kept_{i}": f"count({filtered_seconds})",
            f"pace_{i}": f"avg({filtered_seconds})",
        }
    policy_rows = (
        {
            "status_policy": literal(status),
            "cap_policy": literal(cap),
            "candidate_laps": "candidate_laps",
            "kept_laps": f"kept_{i}",
            "avg_lap_seconds": f"pace_{i}",
        }
        for i, (status, cap) in enumerate(policy_pairs)
    )
    return (
        laps.filter(IS_VALID_RACE_LAP)
        .select(
            *EVENT_KEY,
            "track_status",
            *named_columns(lap_seconds=to_whole_seconds("lap_time")),
        )
        .groupBy(*EVENT_KEY)
        .agg(*named_columns(**aggregates))
        .select(*EVENT_KEY, explode_rows(policy_rows))
    )
