"""Championship standings after each race day, and overtakes derived from lap-to-lap position changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import (
    explode_rows,
    literal_list,
    named_columns,
    window_clause,
)
from stintworks.operators.events import RACING_SESSIONS, with_event_facts
from stintworks.operators.lap_filters import IS_RACE
from stintworks.partitioning import prepare_for_skew_join
from stintworks.schemas import EVENT_KEY, SESSION_KEY

_ENTRANT_KEY = ("race_year", "kind", "entrant")
_STANDINGS_KEY = ("race_year", "event_date", "kind")
_RANKING_COLUMNS = ("total_points", "wins")


def championship_standings(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute driver and team standings after each race day, covering every entrant in the season to date.

    Duplicate results for a driver in a race or sprint resolve to the worst position, as after a penalty. Ties on points
    are broken by race wins, and entrants still tied share a position. Points are summed as decimals so ties are exact.
    """
    dedup_order = "final_position IS NULL, -final_position, points, team_name IS NULL, team_name, final_position"
    entrants = [
        {"kind": "'driver'", "entrant": "abbreviation"},
        {"kind": "'team'", "entrant": "kept.team_name"},
    ]
    daily_points = (
        results.filter(
            f"session_name IN ({literal_list(RACING_SESSIONS)}) AND abbreviation IS NOT NULL"
        )
        .withColumn(
            "points", F.expr("coalesce(try_cast(points AS decimal(28, 12)), 0)")
        )
        .groupBy(*SESSION_KEY, "abbreviation")
        .agg(*named_columns(kept=f"min(struct({dedup_order}))"))
        .transform(with_event_facts, calendar)
        .select("*", explode_rows(entrants))
        .filter("event_date IS NOT NULL AND entrant IS NOT NULL")
        .groupBy(*_ENTRANT_KEY, "event_date")
        .agg(
            *named_columns(
                points="sum(kept.points)",
                won=f"count_if({IS_RACE} AND kept.final_position = 1)",
            )
        )
    )
    # Safe to broadcast: one row per season, each with at most a year of dates.
    race_days = F.broadcast(
        daily_points.groupBy("race_year").agg(
            *named_columns(race_days="collect_set(event_date)")
        )
    )
    entrant_window = window_clause(*_ENTRANT_KEY, order_by="event_date")
    running_totals = named_columns(
        total_points=f"double(sum(points) {entrant_window})",
        wins=f"sum(won) {entrant_window}",
        next_day=f"lead(event_date) {entrant_window}",
    )
    forward_fill_days = (
        "filter(race_days, day -> day >= event_date AND coalesce(day < next_day, true))"
    )
    snapshots = (
        daily_points.select(*_ENTRANT_KEY, "event_date", *running_totals)
        .join(race_days, "race_year")
        .select(
            *_ENTRANT_KEY,
            *_RANKING_COLUMNS,
            *named_columns(event_date=f"explode({forward_fill_days})"),
        )
    )
    # The standings grow with the number of entrants, so rank only the distinct scores.
    entrants_ahead = f"sum(count) {window_clause(*_STANDINGS_KEY, order_by='total_points DESC, wins DESC')} - count"
    positions = (
        snapshots.groupBy(*_STANDINGS_KEY, *_RANKING_COLUMNS)
        .count()
        .select("*", *named_columns(championship_position=f"1 + {entrants_ahead}"))
    )
    ranked = snapshots.join(
        prepare_for_skew_join(positions), [*_STANDINGS_KEY, *_RANKING_COLUMNS]
    )
    return ranked.select(
        *_STANDINGS_KEY, "entrant", *_RANKING_COLUMNS, "championship_position"
    )


def race_overtakes(laps: DataFrame) -> DataFrame:
    """Count the passes made and suffered per driver and race, split into on-track and pit lane passes.

    A pass is two cars swapping order between the ends of consecutive laps. It is a pit pass if either car was in the
    pit lane on that lap. Duplicate rows for a lap are merged first, taking the minimum of each column.

    Passes are counted as inversions, without enumerating pairs of cars. The order before a lap is split in half
    recursively, as in merge sort, so each pair is separated at exactly one level. Running counts over the order after
    the lap then give the inversions between the two halves.
    """
    previous_lap = f"lag(struct(lap_number, after)) {window_clause(*EVENT_KEY, 'driver', order_by='lap_number')}"
    position_changes = (
        laps.filter(f"{IS_RACE} AND driver IS NOT NULL AND lap_number IS NOT NULL")
        .groupBy(*EVENT_KEY, "driver", "lap_number")
        .agg(
            *named_columns(
                after="min(lap_position)",
                pitted="count(coalesce(pit_in_time, pit_out_time)) > 0",
            )
        )
        .select("*", *named_columns(previous=previous_lap))
        .select(
            "*",
            *named_columns(
                before="if(previous.lap_number = lap_number - 1, previous.after, NULL)"
            ),
        )
    )
    lap_keys = (*EVENT_KEY, "lap_number")
    merge_levels = (
        position_changes.select(
            "*",
            *named_columns(
                place=f"dense_rank() {window_clause(*lap_keys, order_by='before')} - 1"
            ),
        )
        .select(
            "*",
            *named_columns(
                levels=f"length(bin(max(place) {window_clause(*lap_keys)}))"
            ),
        )
        .select("*", *named_columns(level="explode(sequence(0, levels - 1))"))
        .select(
            "*",
            *named_columns(
                was_behind="if(before IS NULL OR after IS NULL, NULL, bit_get(place, level) = 1)"
            ),
        )
    )
    partition_keys = (*lap_keys, "level", "shiftright(place, level + 1)")
    # Per direction: predicates for the car's own half and the other half, and an order that puts unswapped rivals first.
    directions = {
        "made": ("was_behind", "NOT was_behind", "after"),
        "suffered": ("NOT was_behind", "was_behind", "-after"),
    }

    def count_inversions(direction: str, rival_condition: str) -> str:
        in_own_half, in_other_half, sort_order = directions[direction]
        rival_count = f"count_if({in_other_half} AND {rival_condition})"
        return f"if({in_own_half}, {rival_count} {window_clause(*partition_keys)} - {rival_count} {window_clause(*partition_keys, order_by=sort_order)}, 0)"

    track_passes = {
        direction: f"if(pitted, 0, {count_inversions(direction, 'NOT pitted')})"
        for direction in directions
    }
    pass_counts = {
        f"track_passes_{direction}": track_passes[direction] for direction in directions
    }
    pass_counts |= {
        f"pit_passes_{direction}": f"{count_inversions(direction, 'true')} - {track_passes[direction]}"
        for direction in directions
    }
    net_passes = "track_passes_made + pit_passes_made - track_passes_suffered - pit_passes_suffered"
    by_driver = merge_levels.select(
        *EVENT_KEY, "driver", *named_columns(**pass_counts)
    ).groupBy(*EVENT_KEY, "driver")
    return by_driver.agg(
        *named_columns(**{name: f"sum({name})" for name in pass_counts})
    ).select("*", *named_columns(net_overtakes=net_passes))
