"""Discovery of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stintworks.plans import (
    drivers,
    lake,
    models,
    pit_stops,
    quality,
    reports,
    shaping,
    streams,
    tyres,
    warehouse,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    lake,
    warehouse,
    shaping,
    quality,
    tyres,
    pit_stops,
    weather,
    drivers,
    reports,
    streams,
    models,
)


def get_queries_by_name() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
