"""Podium probability model based on grid position and pit strategy."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import named_columns
from stintworks.operators.lap_filters import IS_RACE, classified_results
from stintworks.operators.pit_stops import FIRST_PIT_LAP, PODIUM_PLACES, RACE_DRIVER_KEY
from stintworks.sources.scratch import materialize, new_scratch_path

# Pit lane starts, recorded as position 0, rank behind a full grid; null positions are imputed as midfield.
_GRID_SLOT_EXPR = "CASE WHEN grid_position > 0 THEN grid_position WHEN grid_position <= 0 THEN 21 ELSE 8 END"

FEATURES = {
    "log_slot": f"ln({_GRID_SLOT_EXPR})",
    "slot": _GRID_SLOT_EXPR,
    "stopped": "int(first_pit_lap IS NOT NULL)",
    "log_first_pit_lap": "ln(greatest(first_pit_lap, 1))",
    "stint_count": "coalesce(stints, 0)",
}


def build_podium_examples(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Return one row per classified driver and race, with the ``podium`` label and ``FEATURES``."""
    outcomes = (
        classified_results(results, since=None)
        .groupBy(*RACE_DRIVER_KEY)
        .agg(
            *named_columns(
                podium=f"min(final_position) <= {PODIUM_PLACES}",
                grid_position="min(grid_position)",
            )
        )
    )
    strategies = (
        laps.filter(IS_RACE)
        .groupBy(*RACE_DRIVER_KEY)
        .agg(*named_columns(first_pit_lap=FIRST_PIT_LAP, stints="max(stint)"))
    )
    return outcomes.join(strategies, RACE_DRIVER_KEY, "left").select(
        *RACE_DRIVER_KEY, "podium", *named_columns(**FEATURES)
    )


def score_latest_season(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Train a logistic regression on earlier seasons and predict podium probabilities for the latest season.

    If the training data does not contain both classes, every example gets the Laplace-smoothed podium rate
    instead, which is 0.5 when there are no earlier seasons.
    """
    examples = materialize(
        build_podium_examples(results, laps),
        new_scratch_path(results.sparkSession, "podium-examples"),
    )
    season_counts = examples.groupBy("race_year").agg(
        *named_columns(examples="count(*)", podiums="count_if(podium)")
    )
    seasons = sorted(season_counts.collect())
    train_count = sum(row.examples for row in seasons[:-1])
    podium_count = sum(row.podiums for row in seasons[:-1])
    is_latest = F.col("race_year").isin([row.race_year for row in seasons[-1:]])

    has_both_classes = 0 < podium_count < train_count
    probability_expr = (
        _fit(examples.filter(~is_latest))
        if has_both_classes
        else f"{(podium_count + 1) / (train_count + 2):.17e}"
    )
    return examples.filter(is_latest).select(
        *RACE_DRIVER_KEY, "podium", *named_columns(podium_probability=probability_expr)
    )


def _fit(examples: DataFrame) -> str:
    """Fit the model and return its predicted probability as a SQL expression over ``FEATURES``."""
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(
        assembled.selectExpr("features", "double(podium) AS label")
    )
    terms = " + ".join(
        f"{weight:.17e} * {name}"
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    )
    return f"1 / (1 + exp(-({model.intercept:.17e} + {terms})))"
