"""Lap time regression on race, driver, tyre and weather features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from stintworks.functions.durations import to_fractional_seconds
from stintworks.functions.expressions import literal_list, named_columns
from stintworks.operators.lap_filters import (
    IS_NON_PIT_LAP,
    DEFAULT_RULES,
    DRY_COMPOUNDS,
    LapRules,
    clean_laps,
)
from stintworks.operators.weather import with_latest_weather
from stintworks.partitioning import prepare_for_skew_join
from stintworks.schemas import EVENT_KEY, LAP_KEY
from stintworks.sources.scratch import materialize, new_scratch_path

# Null feature values are imputed with the race mean.
FEATURES = {
    "fuel_burnt": "lap_number",
    "wear": "tyre_life",
    "late_wear": "pow(tyre_life, 2)",
    "soft": "int(compound = 'SOFT')",
    "soft_wear": "int(compound = 'SOFT') * tyre_life",
    "hard": "int(compound = 'HARD')",
    "hard_wear": "int(compound = 'HARD') * tyre_life",
    "intermediate": "int(compound = 'INTERMEDIATE')",
    "full_wet": "int(compound = 'WET')",
    "new_set": "int(fresh_tyre)",
    "rain": "int(rainfall)",
    "rain_on_slicks": f"int(rainfall AND compound IN ({literal_list(DRY_COMPOUNDS)}))",
    "heat": "track_temp",
}

# Per-race offsets and their grouping columns: the driver, and the five-lap phase, which captures track conditions.
_OFFSETS = {"driver_offset": "driver", "phase_offset": "phase"}

# Shrink each offset toward zero, as if its group had this many extra laps with a zero residual.
_PRIOR_LAPS = 2

# Clip labels to +/- this many seconds: spins and damage are unpredictable outliers that would distort the slopes.
_INCIDENT_SECONDS = 10


@dataclass(frozen=True)
class LapTimeModel:
    """Model lap time as the race median, plus a linear term in ``FEATURES``, plus driver and phase offsets.

    The slopes are shared by all races. Per-race parameters are stored as DataFrames and joined at prediction time.
    """

    overall_seconds: float
    slopes: Mapping[str, float]
    races: DataFrame
    offsets: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, examples: DataFrame) -> LapTimeModel:
        """Fit the model to the output of ``build_lap_examples``."""
        global_mean = (
            examples.agg(*named_columns(seconds="avg(actual_seconds)")).first().seconds
        )
        race_stats = examples.groupBy(*EVENT_KEY).agg(
            *named_columns(
                race_seconds="percentile_approx(actual_seconds, 0.5)",
                **{f"usual_{name}": f"avg({name})" for name in FEATURES},
            )
        )
        race_stats = materialize(
            race_stats, new_scratch_path(examples.sparkSession, "lap-time-races")
        )
        if global_mean is None:
            fallback_seconds = (
                DEFAULT_RULES.min_seconds + DEFAULT_RULES.max_seconds
            ) / 2
            return cls(
                fallback_seconds, dict.fromkeys(FEATURES, 0.0), race_stats, offsets={}
            )

        label_expr = f"greatest(least(actual_seconds - race_seconds, {_INCIDENT_SECONDS}), -{_INCIDENT_SECONDS})"
        centered = _center_features(examples, race_stats).select(
            "*", *named_columns(label=label_expr)
        )
        assembled = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(centered)
        regression = LinearRegression(solver="normal", regParam=1e-3).fit(assembled)
        slopes = dict(zip(FEATURES, regression.coefficients.toArray().tolist()))

        residuals = centered.select(
            "*",
            *named_columns(
                residual=f"actual_seconds - race_seconds - {_linear_term_expr(slopes)}"
            ),
        )
        shrunk_median = (
            f"percentile_approx(residual, 0.5) * count(*) / (count(*) + {_PRIOR_LAPS})"
        )
        offsets = {
            name: residuals.groupBy(*EVENT_KEY, key).agg(
                *named_columns(**{name: shrunk_median})
            )
            for name, key in _OFFSETS.items()
        }
        return cls(global_mean, slopes, race_stats, offsets)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a finite ``predicted_seconds`` to every example, including unseen races and rows with null features."""
        df = _center_features(examples, self.races)
        for name, offsets in self.offsets.items():
            df = df.join(
                prepare_for_skew_join(offsets), [*EVENT_KEY, _OFFSETS[name]], "left"
            )
        terms = [
            f"coalesce(race_seconds, {self.overall_seconds:.17e})",
            _linear_term_expr(self.slopes),
            *(f"coalesce({name}, 0)" for name in self.offsets),
        ]
        passthrough_columns = (
            name for name in examples.columns if name not in (*FEATURES, "phase")
        )
        return df.select(
            *passthrough_columns, *named_columns(predicted_seconds=" + ".join(terms))
        )


def build_lap_examples(
    laps: DataFrame, weather: DataFrame, rules: LapRules = DEFAULT_RULES
) -> DataFrame:
    """Return clean flying laps with ``actual_seconds`` and ``FEATURES``, using the weather as of each lap's start."""
    flying_laps = (
        clean_laps(laps, rules)
        .filter(f"lap_number > 1 AND {IS_NON_PIT_LAP}")
        .select(
            *LAP_KEY,
            "compound",
            "tyre_life",
            "fresh_tyre",
            "lap_start_time",
            "lap_time",
        )
    )
    return with_latest_weather(flying_laps, weather).select(
        *(*EVENT_KEY, "driver", "lap_number", "compound", "tyre_life"),
        *named_columns(
            actual_seconds=to_fractional_seconds("lap_time"),
            phase="(lap_number + 2) div 5",
        ),
        *named_columns(**{name: f"double({expr})" for name, expr in FEATURES.items()}),
    )


def predict_held_out_laps(
    laps: DataFrame, weather: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Hold out laps whose number is a multiple of ``hold_out_every``, train on the rest and predict the holdout set."""
    examples = materialize(
        build_lap_examples(laps, weather),
        new_scratch_path(laps.sparkSession, "lap-time-examples"),
    )
    is_held_out = f"lap_number % {hold_out_every} = 0"
    return LapTimeModel.fit(examples.filter(f"NOT ({is_held_out})")).predict(
        examples.filter(is_held_out)
    )


def _center_features(examples: DataFrame, race_stats: DataFrame) -> DataFrame:
    """Center each feature on its race mean and add the race's median lap time."""
    return examples.join(race_stats, list(EVENT_KEY), "left").select(
        *(name for name in examples.columns if name not in FEATURES),
        "race_seconds",
        *named_columns(
            **{name: f"coalesce({name} - usual_{name}, 0)" for name in FEATURES}
        ),
    )


def _linear_term_expr(slopes: Mapping[str, float]) -> str:
    return (
        "("
        + " + ".join(f"{slope:.17e} * {name}" for name, slope in slopes.items())
        + ")"
    )
