"""Extract the racing sessions of past events to CSV for downstream tools.

Every export takes a ``heading`` mapper, which is called with the dataset name. If an export fails, the previously
written rows remain readable.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.functions.durations import format_duration, to_micros
from stintworks.functions.expressions import literal, named_columns, window_clause
from stintworks.functions.names import to_folder_name
from stintworks.jobs.findings import report_findings
from stintworks.jobs.load import TIME_COLUMNS
from stintworks.operators import events
from stintworks.operators.enrichment import (
    denormalize_laps,
    enrich_laps,
    get_valid_seasons,
)
from stintworks.operators.frames import union_by_name
from stintworks.operators.lap_assignment import assign_laps
from stintworks.schemas import (
    CAR_FEED,
    EVENT_KEY,
    LAP_CLOCKS,
    RACE_EVENTS,
    SECTORS,
    SESSION_KEY,
    TABLES,
    TELEMETRY_FILE_KEY,
    TableSchema,
)
from stintworks.sources.csv_datasets import CsvLake, overwrite_partitions
from stintworks.sources.headers import HeaderMapper, resolve_headers, own_name
from stintworks.sources.scratch import materialize, scratch_folder, new_scratch_path
from stintworks.sources.tables import InputTables
from stintworks.sources.warehouse import LAP_TABLE

log = logging.getLogger(__name__)

# Maps each copied dataset to its source input table.
COPIED_DATASETS = {
    "laps": "laps",
    "results": "race_results",
    "weather": "weather",
    "race_control": "race_control",
}

ENRICHED_LAPS = "laps_enriched"
FINAL_LAPS = "laps_enriched_final"
MASTER_LAPS = "master_laps"

# Leading columns of the master lap dataset: the ones analysts look at first.
MASTER_LEAD_COLUMNS = (
    *(
        "race_year",
        "event_name",
        "round_number",
        "driver",
        "team",
        "lap_number",
        "stint",
        "compound",
        "tyre_life",
    ),
    *(
        "lap_time",
        "sector1_time",
        "sector2_time",
        "sector3_time",
        "speed_i1",
        "speed_i2",
        "speed_st",
    ),
)

_LAP_SAMPLES_SCHEMA = TableSchema(
    {**CAR_FEED.types, "driver": "string", "lap_number": "bigint"}
)

DATASET_SCHEMAS = {
    "events": RACE_EVENTS.raw_ddl,
    "sessions": "race_year bigint, event_name string, session_name string, session_date timestamp_ntz,"
    " round_number bigint, event_date date",
    **{dataset: TABLES[table].raw_ddl for dataset, table in COPIED_DATASETS.items()},
    "telemetry": _LAP_SAMPLES_SCHEMA.typed_ddl,
}

_SESSION_COUNTS = {
    "lap_rows": "laps",
    "result_rows": "results",
    "weather_rows": "weather",
    "message_rows": "race_control",
    "telemetry_rows": "telemetry",
}


class TelemetryExport(NamedTuple):
    """Result of a telemetry export: one row per written file, and one per driver with race laps but no samples."""

    files: DataFrame
    drivers_without_samples: DataFrame


def build_lake_datasets(tables: InputTables, as_of: date) -> dict[str, DataFrame]:
    """Build the seven lake datasets. All except the calendar cover only races and sprints before ``as_of``."""
    calendar = tables.raw("race_events")
    past_events = events.past_events(calendar, as_of)
    return {
        "events": events.deduplicate_events(events.championship_events(calendar)),
        "sessions": events.session_index(calendar, as_of),
        **{
            dataset: events.filter_to_calendar_sessions(
                tables.raw(table), past_events, events.RACING_SESSIONS
            )
            for dataset, table in COPIED_DATASETS.items()
        },
        "telemetry": _get_lap_samples(tables, past_events, events.RACING_SESSIONS),
    }


def extract_season_lake(
    tables: InputTables,
    seasons: Sequence[int] | None,
    as_of: date,
    lake: str,
    heading: HeaderMapper = own_name,
) -> DataFrame:
    """Write ``<lake>/<season>/<dataset>`` for the given seasons (all in the calendar if None), overwriting only those.

    Returns row and event counts per season and dataset, computed from the written files.
    """
    spark = tables.spark
    datasets = build_lake_datasets(tables.for_seasons(seasons), as_of)
    seasons = (
        _collect_seasons(tables.raw("race_events"))
        if seasons is None
        else sorted(set(seasons))
    )
    CsvLake(spark, lake).write_seasons(datasets, heading, clear=seasons)

    def read_event_keys(name: str) -> DataFrame:
        return read_season_lake(spark, lake, name, seasons).select(
            *EVENT_KEY, *named_columns(dataset=literal(name))
        )

    return (
        union_by_name(map(read_event_keys, datasets))
        .groupBy("race_year", "dataset")
        .agg(
            *named_columns(
                row_count="count(*)", event_count="count(DISTINCT event_name)"
            )
        )
    )


def read_season_lake(
    spark: SparkSession, lake: str, dataset: str, seasons: Sequence[int] | None
) -> DataFrame:
    """Read an ``extract_season_lake`` dataset for the given seasons (all if None), skipping seasons that lack it."""
    return CsvLake(spark, lake).read(dataset, DATASET_SCHEMAS[dataset], seasons)


def export_wide_laps(
    tables: InputTables,
    seasons: Sequence[int] | None,
    lake: str,
    heading: HeaderMapper = own_name,
) -> DataFrame:
    """Write the enriched laps of the given seasons (all if None) to ``<lake>/<season>/laps_enriched``.

    Seasons with a valid calendar also get ``laps_enriched_final``, which adds the event attributes. Durations are
    written as strings, and the rest of the lake is unchanged. Returns statistics for each dataset, computed from the
    written files.
    """
    spark, tables, csv_lake = (
        tables.spark,
        tables.for_seasons(seasons),
        CsvLake(tables.spark, lake),
    )
    formatted_durations = {
        name: F.expr(format_duration(name)) for name in TIME_COLUMNS[LAP_TABLE]
    }
    laps = tables.typed("laps")
    calendar = tables.raw("race_events")
    # Join the event attributes before enrichment to avoid shuffling wide rows.
    final_laps = denormalize_laps(laps, calendar).withColumn("is_final", F.lit(True))
    laps = union_by_name(
        [
            final_laps,
            laps.join(F.broadcast(get_valid_seasons(calendar)), "race_year", "anti"),
        ]
    )
    with scratch_folder(spark, "wide-laps") as scratch_dir:
        wide_laps = enrich_laps(laps, tables.typed("telemetry", ["session_time"]))
        wide_laps = materialize(
            wide_laps.withColumns(formatted_durations), f"{scratch_dir}/enriched"
        )
        enriched_laps = wide_laps.drop(*events.EVENT_ATTRIBUTES, "is_final")
        final_laps = wide_laps.filter("is_final").select(
            *enriched_laps.columns, *events.EVENT_ATTRIBUTES
        )
        datasets = {ENRICHED_LAPS: enriched_laps, FINAL_LAPS: final_laps}
        written_seasons = csv_lake.write_seasons(datasets, heading)
    invalid_seasons = sorted(
        set(written_seasons[ENRICHED_LAPS]) - set(written_seasons[FINAL_LAPS])
    )
    if invalid_seasons:
        log.warning(
            "The seasons %s have no sound calendar, and so no %s",
            invalid_seasons,
            FINAL_LAPS,
        )
    return union_by_name(
        _summarize_wide_laps(
            csv_lake.read(name, df.schema, written_seasons[name]), name
        )
        for name, df in datasets.items()
    )


def extract_all_seasons_lake(
    tables: InputTables,
    seasons: Sequence[int] | None,
    as_of: date,
    folder: str,
    heading: HeaderMapper = own_name,
) -> DataFrame:
    """Write ``<folder>/<dataset>`` with all seasons combined, overwriting the previous output.

    Returns the row count in each written dataset for every session that was scheduled or has any data.
    """
    lake = CsvLake(tables.spark, folder)
    lake.write(
        build_lake_datasets(tables.for_seasons(seasons), as_of), heading, clear=True
    )

    def read_session_keys(name: str) -> DataFrame:
        return lake.read(name, DATASET_SCHEMAS[name]).select(
            *SESSION_KEY, *named_columns(dataset=literal(name))
        )

    count_exprs = {
        column: f"count_if(dataset = {literal(name)})"
        for column, name in _SESSION_COUNTS.items()
    }
    return (
        union_by_name(map(read_session_keys, ["sessions", *_SESSION_COUNTS.values()]))
        .groupBy(*SESSION_KEY)
        .agg(*named_columns(scheduled="bool_or(dataset = 'sessions')", **count_exprs))
    )


def export_master_laps(
    tables: InputTables,
    seasons: Sequence[int] | None,
    as_of: date,
    path: str,
    heading: HeaderMapper = own_name,
) -> DataFrame:
    """Write the raw laps of all past races, with their round number, as one dataset and return them.

    If there are no such laps, logs a warning and keeps any previous output.
    """
    tables, lake = tables.for_seasons(seasons), CsvLake(tables.spark, path)
    lake.folder.require_own()
    past_events = events.deduplicate_events(
        events.past_events(tables.raw("race_events"), as_of)
    )
    laps = tables.raw("laps").filter("session_name = 'Race'").drop("session_name")
    master_laps = union_by_name(
        [laps.join(past_events.select(*EVENT_KEY, "round_number"), list(EVENT_KEY))],
        MASTER_LEAD_COLUMNS,
    )
    if not lake.write({MASTER_LAPS: master_laps}, heading):
        log.warning("No race lap qualifies, so nothing was written to %s", path)
    return master_laps


def export_race_telemetry(
    tables: InputTables,
    seasons: Sequence[int] | None,
    as_of: date,
    folder: str,
    heading: HeaderMapper = own_name,
) -> TelemetryExport:
    """Assign the car feed samples of races up to and including ``as_of`` to laps, and write them sorted by time.

    Writes one file per car, partitioned as ``race_year=<season>/event_dir=<event folder>/driver=<code>``. Partitions
    of other cars and races are unchanged. Cars with no samples are reported in the ``drivers_without_samples``
    finding. Use ``TelemetryFolder`` to read the files back.
    """
    tables = tables.for_seasons(seasons)
    past_events = events.past_events(
        tables.raw("race_events"), as_of + timedelta(days=1)
    )
    event_dir_columns = named_columns(event_dir=to_folder_name("event_name"))
    samples = (
        _get_lap_samples(tables, past_events, ["Race"])
        .filter("driver IS NOT NULL")
        .select("*", *event_dir_columns)
    )
    samples = samples.drop("event_name", "session_name")
    headers = resolve_headers(
        "telemetry", samples.drop(*TELEMETRY_FILE_KEY).columns, heading
    )
    file_aggs = named_columns(
        sample_count="count(*)",
        lap_count="count(DISTINCT lap_number)",
        first_us="min(session_time)",
        last_us="max(session_time)",
    )
    with scratch_folder(tables.spark, "race-samples") as scratch_dir:
        samples = materialize(samples, f"{scratch_dir}/samples")
        overwrite_partitions(
            samples, folder, TELEMETRY_FILE_KEY, "session_time", headers
        )
        file_stats = materialize(
            samples.groupBy(*TELEMETRY_FILE_KEY).agg(*file_aggs),
            new_scratch_path(tables.spark, "race-files"),
        )
    drivers_without_samples = (
        events.filter_to_calendar_sessions(
            tables.raw("laps").filter("driver IS NOT NULL"), past_events, ["Race"]
        )
        .select("race_year", *event_dir_columns, "driver")
        .distinct()
        .join(file_stats, list(TELEMETRY_FILE_KEY), "anti")
    )
    return TelemetryExport(
        file_stats,
        report_findings(drivers_without_samples, folder, "drivers_without_samples"),
    )


def _get_lap_samples(
    tables: InputTables, calendar: DataFrame, sessions: Sequence[str]
) -> DataFrame:
    """Return the car feed samples from the given calendar sessions that fall within a lap."""
    samples = events.filter_to_calendar_sessions(
        tables.typed("car_feed"), calendar, sessions
    )
    return assign_laps(samples, tables.typed("laps", LAP_CLOCKS)).filter(
        "lap_number IS NOT NULL"
    )


def _collect_seasons(rows: DataFrame) -> list[int]:
    return sorted(season for (season,) in rows.select("race_year").distinct().collect())


def _summarize_wide_laps(written_df: DataFrame, dataset: str) -> DataFrame:
    string_casts = ", ".join(f"string({name})" for name in written_df.columns)
    brake_time_columns = ", ".join(f"sector{sector}_brake_time" for sector in SECTORS)
    row_metrics = named_columns(
        filled=f"size(filter(array({string_casts}), cell -> cell != ''))",
        brake_us=f"aggregate(array_compact(array({brake_time_columns})), bigint(NULL),"
        f" (braked, text) -> coalesce(braked, 0) + {to_micros('text')})",
    )
    by_file_and_event = (
        written_df.select(
            *EVENT_KEY, "_metadata.file_path", "_metadata.file_size", *row_metrics
        )
        .groupBy(*EVENT_KEY, "file_path", "file_size")
        .agg(
            *named_columns(
                laps="count(*)", filled="sum(filled)", brake_us="sum(brake_us)"
            )
        )
        .select(
            "*",
            *named_columns(
                place=f"row_number() {window_clause('file_path', order_by='event_name')}"
            ),
        )
    )
    return by_file_and_event.groupBy("race_year").agg(
        *named_columns(
            dataset=literal(dataset),
            row_count="sum(laps)",
            column_count=f"{len(written_df.columns)}L",
            event_count="count(DISTINCT event_name)",
            filled_cells="sum(filled)",
            brake_us="sum(brake_us)",
            size_bytes="sum(if(place = 1, file_size, 0))",
        )
    )
