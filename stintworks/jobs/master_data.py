"""Build master tables of events, sessions and results, with unique keys and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stintworks.concurrency import run_concurrently
from stintworks.functions.expressions import case_when, named_columns
from stintworks.operators.events import deduplicate_events, scheduled_sessions
from stintworks.operators.frames import nan_as_null
from stintworks.partitioning import prepare_for_skew_join
from stintworks.schemas import EVENT_KEY, SESSION_KEY
from stintworks.sources.scratch import materialize, scratch_folder
from stintworks.sources.tables import InputTables
from stintworks.sources.warehouse import Warehouse

_RESULT_KEY = [*SESSION_KEY, "abbreviation"]

_VERDICT_EXPR = case_when(
    {
        "no_driver": "abbreviation IS NULL",
        "no_event": "has_event IS NULL",
        "no_session": "has_session IS NULL",
        "conflict": "versions > 1",
    },
    otherwise="loaded",
)


def validate_results(
    results: DataFrame, events: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Deduplicate result rows, adding an occurrence count (``copies``) and a validation status (``verdict``).

    Differing rows for the same session and driver are all marked ``conflict``, as there is no way to tell which is
    correct.
    """
    deduplicated = (
        nan_as_null(results)
        .groupBy(results.columns)
        .agg(*named_columns(copies="count(*)"))
    )
    conflicting_keys = (
        deduplicated.groupBy(*_RESULT_KEY)
        .agg(*named_columns(versions="count(*)"))
        .filter("versions > 1")
    )
    return (
        deduplicated.join(prepare_for_skew_join(conflicting_keys), _RESULT_KEY, "left")
        .join(
            sessions.select(*SESSION_KEY, *named_columns(has_session="true")),
            list(SESSION_KEY),
            "left",
        )
        .join(
            events.select(*EVENT_KEY, *named_columns(has_event="true")),
            list(EVENT_KEY),
            "left",
        )
        .select(*deduplicated.columns, *named_columns(verdict=_VERDICT_EXPR))
    )


def load_master_data(tables: InputTables, folder: str) -> DataFrame:
    """Overwrite the ``events``, ``sessions``, ``results`` and ``quarantine`` tables under ``folder``.

    Returns the union of the stored results and quarantined rows, in the format of ``validate_results``.
    """
    warehouse = Warehouse(tables.spark, folder)
    calendar = tables.raw("race_events")
    events = deduplicate_events(calendar)
    sessions = scheduled_sessions(calendar)
    with scratch_folder(tables.spark, "master-data") as scratch_dir:
        validated = materialize(
            validate_results(tables.raw("race_results"), events, sessions),
            f"{scratch_dir}/results",
        )
        outputs = {
            "events": events,
            "sessions": sessions,
            "results": validated.filter("verdict = 'loaded'").drop("verdict"),
            "quarantine": validated.filter("verdict != 'loaded'"),
        }
        run_concurrently(
            tables.spark,
            lambda name: warehouse.table(name).replace(outputs[name]),
            outputs,
        )
    loaded_results = (
        warehouse.table("results")
        .read()
        .select("*", *named_columns(verdict="'loaded'"))
    )
    return loaded_results.unionByName(warehouse.table("quarantine").read())
