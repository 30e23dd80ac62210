"""Catalogue of strategy analyses, and the job that materializes them as dashboard tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.concurrency import run_concurrently
from stintworks.functions.expressions import literal, literal_list, named_columns
from stintworks.operators import drivers, pit_stops, sector_ratings, tyres, weather
from stintworks.operators.frames import union_by_name
from stintworks.operators.lap_filters import DRY_COMPOUNDS
from stintworks.operators.lookups import select_laps
from stintworks.schemas import EVENT_KEY
from stintworks.sources.warehouse import LAP_TABLE, Warehouse


class RaceChoice(NamedTuple):
    """Optional filter criteria. An event must match every field that is set."""

    day: date | None = None
    event: str | None = None
    seasons: Sequence[int] | None = None


class AnalysisInputs(NamedTuple):
    """Typed input tables. ``laps`` is the wide lap table; it is scanned repeatedly, so it should be materialized."""

    laps: DataFrame
    results: DataFrame
    weather: DataFrame

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, race_filter: RaceChoice = RaceChoice()
    ) -> AnalysisInputs:
        """Read the warehouse rows for the matching events, pruning the lap table to their race dates."""
        laps, results, weather_df = map(
            warehouse.typed, (LAP_TABLE, "results", "weather")
        )
        if race_filter == RaceChoice():
            return cls(laps, results, weather_df)
        apply_filter = partial(
            select_laps, seasons=race_filter.seasons, event=race_filter.event
        )
        laps = apply_filter(
            laps,
            days=race_filter.day
            or warehouse.race_days(race_filter.seasons, race_filter.event),
        )
        event_keys = laps.select(*EVENT_KEY).distinct()
        return cls(
            laps,
            *(
                apply_filter(df).join(event_keys, list(EVENT_KEY), "semi")
                for df in (results, weather_df)
            ),
        )


class Analysis(NamedTuple):
    """An operator, the name of its optional second input besides laps, and the sort expressions for its output."""

    operator: Callable[..., DataFrame]
    second_input: str | None
    order: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.operator.__name__

    def run(self, inputs: AnalysisInputs, **options: object) -> DataFrame:
        extra_inputs = [getattr(inputs, self.second_input)] if self.second_input else []
        return self.operator(inputs.laps, *extra_inputs, **options)

    def run_in_order(self, inputs: AnalysisInputs) -> DataFrame:
        return self.run(inputs).orderBy(*map(F.expr, self.order))


def _order_by_list(column: str, values: Iterable[str]) -> str:
    """Build a sort key from the column's position in ``values``, with unlisted values last."""
    values = list(values)
    return f"coalesce(nullif(array_position(array({literal_list(values)}), {column}), 0), {len(values) + 1})"


_LATEST_RACE_ORDER = ("-race_year", "event_name")
_LATEST_DATE_ORDER = ("-race_year", "-unix_date(event_date)")
_DRIVER_ORDER = ("driver", "-race_year")
_COMPOUND_ORDER = _order_by_list("compound", [*DRY_COMPOUNDS, "INTERMEDIATE", "WET"])
_COHORT_ORDER = _order_by_list("cohort", ["Early Stop", "Optimal Window", "Late Stop"])
_WIND_ORDER = _order_by_list("wind_category", weather.WIND_CATEGORIES)

CATALOGUE = {
    "01.1": Analysis(
        tyres.lap_degradation,
        None,
        (*_LATEST_DATE_ORDER, "driver", "stint", "tyre_life"),
    ),
    "01.2": Analysis(
        tyres.compound_degradation, None, (*_LATEST_RACE_ORDER, _COMPOUND_ORDER)
    ),
    "01.3": Analysis(
        tyres.tyre_life_curve, None, (*_LATEST_RACE_ORDER, "compound", "tyre_life")
    ),
    "01.4": Analysis(
        tyres.team_tyre_ranking,
        None,
        (*_LATEST_RACE_ORDER, "avg_degradation_correlation"),
    ),
    "02.1": Analysis(
        pit_stops.first_pit_stops, "results", (*_LATEST_RACE_ORDER, "final_position")
    ),
    "02.2": Analysis(
        pit_stops.pit_cohort_comparison, "results", (*_LATEST_RACE_ORDER, _COHORT_ORDER)
    ),
    "02.3": Analysis(
        pit_stops.undercut_vs_overcut, "results", (*_LATEST_RACE_ORDER, "strategy_type")
    ),
    "02.4": Analysis(
        pit_stops.stop_count_strategies,
        "results",
        (*_LATEST_RACE_ORDER, "stop_strategy"),
    ),
    "02.5": Analysis(
        pit_stops.optimal_pit_window, "results", ("event_name", "pit_window_start")
    ),
    "03.1": Analysis(
        weather.laps_with_session_weather,
        "weather",
        (*_LATEST_RACE_ORDER, "driver", "lap_number"),
    ),
    "03.2": Analysis(weather.weather_correlations, "weather", _LATEST_RACE_ORDER),
    "03.3": Analysis(
        weather.compound_temperature_bands, "weather", ("compound", "temp_bucket")
    ),
    "03.4": Analysis(
        weather.sector_wind_impact, "weather", (*_LATEST_RACE_ORDER, _WIND_ORDER)
    ),
    "03.5": Analysis(
        weather.temperature_sensitivity,
        "weather",
        (*_LATEST_RACE_ORDER, "team", "compound"),
    ),
    "04.1": Analysis(drivers.tyre_management_index, None, _DRIVER_ORDER),
    "04.2": Analysis(drivers.consistency_score, None, _DRIVER_ORDER),
    "04.3": Analysis(
        sector_ratings.sector_performance_profile, None, (*_DRIVER_ORDER, "sector_type")
    ),
    "04.4": Analysis(drivers.driver_profile, "results", ("-race_year", "driver_code")),
}


def refresh_dashboard_tables(
    inputs: AnalysisInputs, output_dir: str, analysis_ids: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite ``<output_dir>/<analysis name>`` for the given analyses (default: all) and return their row counts.

    Rows within each file are sorted by the analysis's sort expressions.
    """
    analysis_ids = list(dict.fromkeys(analysis_ids or CATALOGUE))
    unknown_ids = [
        analysis_id for analysis_id in analysis_ids if analysis_id not in CATALOGUE
    ]
    if unknown_ids:
        raise ValueError(
            f"Unknown analyses {unknown_ids}; choose from {list(CATALOGUE)}"
        )
    warehouse = Warehouse(inputs.laps.sparkSession, output_dir)

    def refresh_table(analysis_id: str) -> DataFrame:
        analysis = CATALOGUE[analysis_id]
        table = warehouse.table(analysis.name)
        table.replace(
            analysis.run(inputs).sortWithinPartitions(*map(F.expr, analysis.order))
        )
        return table.read().agg(
            *named_columns(
                analysis_id=literal(analysis_id),
                analysis_name=literal(analysis.name),
                row_count="count(*)",
            )
        )

    return union_by_name(
        run_concurrently(warehouse.spark, refresh_table, analysis_ids).values()
    )
