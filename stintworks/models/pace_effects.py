"""Two-way ridge regression that decomposes race pace into driver and team effects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stintworks.functions.expressions import named_columns, window_clause
from stintworks.models import fixed_point
from stintworks.operators.lap_filters import DEFAULT_RULES, LapRules, clean_laps
from stintworks.partitioning import prepare_for_skew_join
from stintworks.schemas import EVENT_KEY
from stintworks.sources.scratch import materialize, scratch_folder, new_scratch_path


def driver_team_pace_effects(
    laps: DataFrame,
    rules: LapRules = DEFAULT_RULES,
    min_laps: int = 10,
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate a ``pace_index`` per driver and team to within ``tolerance``; 100 is average and lower is faster.

    An entry is a driver-team pair in one race. Its gap is the percentage by which it is slower than the mean entry
    of that race. Each gap is modelled as a driver effect plus a team effect, minimising the squared residuals plus
    an L2 penalty on all effects. Teammates and team changes make the two effects identifiable.

    Driver effects have a closed form given the team effects, so only the team effects are solved iteratively.
    """
    spark = laps.sparkSession
    with scratch_folder(spark, "pace-passes") as scratch_dir:
        driver_teams = materialize(
            _aggregate_driver_teams(laps, rules, min_laps), f"{scratch_dir}/seats"
        )
        driver_totals = driver_teams.groupBy("driver").agg(
            *named_columns(career="sum(entries)")
        )
        initial_state = (
            driver_teams.join(prepare_for_skew_join(driver_totals), "driver")
            .groupBy("team")
            .agg(
                *named_columns(
                    entry_count="sum(entries)",
                    curvature="1 + sum(entries - pow(entries, 2) / (career + 1))",
                    estimate="0e0",
                )
            )
        )
        team_effects = fixed_point.solve(
            initial_state,
            lambda state: _update_team_effects(state, driver_teams),
            tolerance,
            scratch_dir,
        )
        effects = _driver_effects(team_effects, driver_teams).selectExpr(
            "'driver' AS kind",
            "driver AS entrant",
            "entry_count",
            "100 + driver_effect AS pace_index",
        )
        effects = effects.union(
            team_effects.selectExpr("'team'", "team", "entry_count", "100 + estimate")
        )
        return materialize(effects, new_scratch_path(spark, "pace-effects"))


def _aggregate_driver_teams(
    laps: DataFrame, rules: LapRules, min_laps: int
) -> DataFrame:
    """Return the entry count and the sum of pace gaps for each driver-team pair."""
    return (
        clean_laps(laps, rules)
        .filter("driver IS NOT NULL AND team IS NOT NULL")
        .groupBy(*EVENT_KEY, "driver", "team")
        .agg(*named_columns(laps="count(*)", pace="avg(lap_time)"))
        .filter(f"laps >= {min_laps}")
        .select(
            "*",
            *named_columns(
                gap=f"100 * (pace / avg(pace) {window_clause(*EVENT_KEY)} - 1)"
            ),
        )
        .groupBy("driver", "team")
        .agg(*named_columns(entries="count(*)", gaps="sum(gap)"))
    )


def _driver_effects(team_effects: DataFrame, driver_teams: DataFrame) -> DataFrame:
    return (
        driver_teams.join(team_effects.select("team", "estimate"), "team")
        .groupBy("driver")
        .agg(
            *named_columns(
                entry_count="sum(entries)",
                driver_effect="sum(gaps - entries * estimate) / (sum(entries) + 1)",
            )
        )
    )


def _update_team_effects(team_effects: DataFrame, driver_teams: DataFrame) -> DataFrame:
    """Compute each team's update step and error bound from the residuals after fitting the driver effects."""
    residuals = (
        driver_teams.join(
            prepare_for_skew_join(_driver_effects(team_effects, driver_teams)), "driver"
        )
        .groupBy("team")
        .agg(*named_columns(left_over="sum(gaps - entries * driver_effect)"))
    )
    gradient = "(left_over - (entry_count + 1) * estimate)"
    # The L2 penalty makes the normal equations diagonally dominant by 1, so the max absolute gradient bounds every error.
    return team_effects.join(residuals, "team").selectExpr(
        "*", f"{gradient} / curvature AS step", f"abs({gradient}) AS error"
    )
