"""Run a batch job, a streaming job or a named query from the command line."""

from __future__ import annotations

import argparse
import csv
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.jobs import (
    dashboards,
    delivery_load,
    enrich,
    extract,
    intake,
    lake_load,
    load,
    master_data,
    normalize,
    publish,
    race_reports,
    rebuild,
    refresh,
    sync,
)
from stintworks.operators import (
    delivery_checks,
    drivers,
    load_checks,
    lookups,
    telemetry_checks,
)
from stintworks.plans.catalogue import get_queries_by_name
from stintworks.session import build_session
from stintworks.sources import headers
from stintworks.sources.csv_files import CsvFolder
from stintworks.sources.lap_store import LapStore
from stintworks.sources.scratch import materialize, new_scratch_path
from stintworks.sources.tables import InputTables
from stintworks.sources.versions import VersionedFolder
from stintworks.sources.warehouse import LAP_TABLE, SOURCE_TABLES, Warehouse
from stintworks.streaming import (
    lap_weather,
    season_totals,
    sector_speeds,
    stint_tracker,
    telemetry_ingest,
)
from stintworks.streaming.runner import run_available_now

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame | None]

_ARGUMENTS = {
    "tables": {"help": "folder of input tables"},
    "delivery": {"help": "folder of delivered CSV files"},
    "lake": {"help": "folder that an export wrote"},
    "files": {"help": "folder of exported or delivered telemetry files"},
    "store": {"help": "folder of a lap store"},
    "folder": {"help": "folder of a stored table, a lake or a lap store"},
    "season": {"type": int},
    "warehouse": {"help": "warehouse folder"},
    "output": {"help": "folder to write to"},
    "query": {
        "choices": get_queries_by_name(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "analysis": {"choices": dashboards.CATALOGUE},
    "table": {"choices": load.AUXILIARY_TABLES},
    "job": {
        "choices": (
            "telemetry-ingest",
            "sector-speeds",
            "lap-weather",
            "stint-tracker",
            "season-totals",
        )
    },
    "--seasons": {"type": int, "nargs": "+", "help": "default: all"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day from which events are not yet past; default: today",
    },
    "--camel-case": {
        "action": "store_true",
        "help": "the files head their columns LapTime, not lap_time",
    },
    "--headings": {
        "type": Path,
        "help": 'JSON file of other headings, such as {"laps": {"driver": "Pilot"}}',
    },
    "--day": {"type": date.fromisoformat, "help": "only the races of this day"},
    "--event": {"help": "only the races of this name"},
    "--country": {"help": "only the races in this country"},
    "--driver": {"help": "only the laps of this driver code"},
    "--once": {
        "action": "store_true",
        "help": "pass over files that an earlier run with --once has appended",
    },
    "--changes-only": {
        "action": "store_true",
        "help": "restamp only what differs, and remove withdrawn profiles",
    },
    "--timing-only": {
        "action": "store_true",
        "help": "replace the laps, and leave the stored samples as they are",
    },
    "--stamp": {"help": "the last_updated of published documents; default: now"},
    "--ids": {
        "nargs": "+",
        "choices": dashboards.CATALOGUE,
        "metavar": "ID",
        "help": "default: all of %(choices)s",
    },
    "--buckets": {
        "type": int,
        "help": "buckets of a lap store, or for each season of a new keyed table",
    },
    "--every": {
        "help": "keep running at this interval, such as '30 seconds'; default: catch up and stop"
    },
    "--rows": {
        "type": int,
        "default": 1000,
        "help": "how many rows of the result to print; default: %(default)s",
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result to this new Parquet folder instead of printing it",
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_register_command("query", "query", "tables")
def _query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named query over the input tables."""
    return get_queries_by_name()[args.query](spark, args.tables)


@_register_command(
    "extract-seasons",
    "tables",
    "output",
    "--seasons",
    "--as-of",
    "--camel-case",
    "--headings",
)
def _extract_seasons(spark: SparkSession, args: Args) -> DataFrame:
    """Extract past races and sprints into a CSV lake partitioned by season."""
    tables = InputTables(spark, args.tables)
    return extract.extract_season_lake(
        tables, args.seasons, args.as_of, args.output, _resolve_header_mapping(args)
    )


@_register_command(
    "extract-all",
    "tables",
    "output",
    "--seasons",
    "--as-of",
    "--camel-case",
    "--headings",
)
def _extract_all(spark: SparkSession, args: Args) -> DataFrame:
    """Extract past races and sprints into one CSV dataset per table."""
    tables = InputTables(spark, args.tables)
    return extract.extract_all_seasons_lake(
        tables, args.seasons, args.as_of, args.output, _resolve_header_mapping(args)
    )


@_register_command(
    "export-laps",
    "tables",
    "output",
    "--seasons",
    "--as-of",
    "--camel-case",
    "--headings",
)
def _export_laps(spark: SparkSession, args: Args) -> DataFrame:
    """Write the laps of all past races as one CSV dataset."""
    tables = InputTables(spark, args.tables)
    return extract.export_master_laps(
        tables, args.seasons, args.as_of, args.output, _resolve_header_mapping(args)
    )


@_register_command(
    "export-telemetry",
    "tables",
    "output",
    "--seasons",
    "--as-of",
    "--camel-case",
    "--headings",
)
def _export_telemetry(spark: SparkSession, args: Args) -> DataFrame:
    """Split the car telemetry feed into laps and write one CSV file per car and race."""
    tables = InputTables(spark, args.tables)
    return extract.export_race_telemetry(
        tables, args.seasons, args.as_of, args.output, _resolve_header_mapping(args)
    ).files


@_register_command(
    "export-lake", "tables", "output", "--seasons", "--camel-case", "--headings"
)
def _export_lake(spark: SparkSession, args: Args) -> None:
    """Write each season's wide laps, results, weather and race control data to a CSV lake."""
    lake_load.export_lake(
        InputTables(spark, args.tables),
        args.seasons,
        args.output,
        _resolve_header_mapping(args),
    )


@_register_command("load-lake", "lake", "warehouse", "--seasons")
def _load_lake(spark: SparkSession, args: Args) -> DataFrame:
    """Load the four warehouse tables from the output of export-lake, using the same header mapping."""
    return lake_load.load_lake(spark, args.seasons, args.lake, args.warehouse).columns


@_register_command(
    "enrich-files",
    "tables",
    "files",
    "output",
    "--seasons",
    "--camel-case",
    "--headings",
)
def _enrich_files(spark: SparkSession, args: Args) -> DataFrame:
    """Enrich laps from a directory of per-driver telemetry files and write the result."""
    tables = InputTables(spark, args.tables)
    enriched = enrich.enrich_from_files(
        tables, args.seasons, args.files, args.output, _resolve_header_mapping(args)
    )
    return load_checks.laps_per_season(enriched.laps)


@_register_command(
    "store-telemetry", "tables", "store", "--seasons", "--buckets", "--timing-only"
)
def _store_telemetry(spark: SparkSession, args: Args) -> None:
    """Write laps and telemetry bucketed by lap, for reuse across enrichment runs."""
    tables = InputTables(spark, args.tables).for_seasons(args.seasons)
    if args.timing_only:
        LapStore(spark, args.store).replace_laps(tables.typed("laps"), tables.seasons)
    else:
        enrich.store_telemetry(tables, args.store, args.buckets)


@_register_command("enrich-stored", "store")
def _enrich_stored(spark: SparkSession, args: Args) -> DataFrame:
    """Enrich the laps in a lap store."""
    return enrich.enrich_stored_laps(LapStore(spark, args.store))


@_register_command("refresh-enriched", "store", "output")
def _refresh_enriched(spark: SparkSession, args: Args) -> DataFrame:
    """Incrementally refresh an enriched lap table from a lap store, recomputing only what has changed."""
    return refresh.refresh_enriched_laps(LapStore(spark, args.store), args.output)


@_register_command("check-timing", "tables", "output", "--seasons")
def _check_timing(spark: SparkSession, args: Args) -> DataFrame:
    """Validate each race lap's timing and speed trap values against its telemetry."""
    return enrich.cross_check_timing(
        InputTables(spark, args.tables).for_seasons(args.seasons), args.output
    )


@_register_command("sync", "delivery", "output", "--camel-case", "--headings")
def _sync(spark: SparkSession, args: Args) -> DataFrame:
    """Sync six typed tables with a full delivery, loading only changed files."""
    return sync.sync_lake_files(
        CsvFolder(spark, args.delivery), args.output, _resolve_header_mapping(args)
    )


@_register_command("laps", "warehouse", "--seasons", "--event", "--country", "--driver")
def _lookup_laps(spark: SparkSession, args: Args) -> DataFrame:
    """Look up laps, pruning files by season, event or country."""
    table = Warehouse(spark, args.warehouse).table(LAP_TABLE)
    return lookups.select_laps(
        table,
        seasons=args.seasons,
        event=args.event,
        country=args.country,
        driver=args.driver,
    )


@_register_command("superseded", "folder")
def _list_superseded(spark: SparkSession, args: Args) -> None:
    """List superseded version directories, which can be deleted once no query is reading them."""
    for path in VersionedFolder(spark, args.folder).superseded():
        print(path)


@_register_command("check-coverage", "tables", "--seasons")
def _check_coverage(spark: SparkSession, args: Args) -> DataFrame:
    """List which events have laps, telemetry or both."""
    tables = InputTables(spark, args.tables).for_seasons(args.seasons)
    return telemetry_checks.circuit_coverage(
        tables.raw("laps"), tables.raw("telemetry")
    )


@_register_command(
    "export-wide-laps", "tables", "output", "--seasons", "--camel-case", "--headings"
)
def _export_wide_laps(spark: SparkSession, args: Args) -> DataFrame:
    """Write each season's enriched laps to a CSV lake, with and without event metadata."""
    return extract.export_wide_laps(
        InputTables(spark, args.tables),
        args.seasons,
        args.output,
        _resolve_header_mapping(args),
    )


@_register_command("verify-delivery", "delivery", "--camel-case", "--headings")
def _verify_delivery(spark: SparkSession, args: Args) -> None:
    """Check delivered lake files for missing columns and unparseable values. List failures first and fail on any."""
    checks = delivery_checks.verify_lake_schema(
        CsvFolder(spark, args.delivery), _resolve_header_mapping(args)
    )
    checks = materialize(checks, new_scratch_path(spark, "delivery-checks"))
    _output_result(
        checks.orderBy(
            F.expr(delivery_checks.FAILED_CHECK).desc(), "file_path", "column_name"
        ),
        args,
    )
    if failed_count := checks.filter(delivery_checks.FAILED_CHECK).count():
        raise SystemExit(f"{failed_count} of {checks.count()} checks failed")


@_register_command("normalize", "delivery", "output")
def _normalize(spark: SparkSession, args: Args) -> DataFrame:
    """Copy delivered lake files, stripping the '0 days' prefix from durations."""
    return normalize.normalize_lake_durations(
        CsvFolder(spark, args.delivery), args.output
    )


@_register_command(
    "import-delivery", "delivery", "output", "--seasons", "--camel-case", "--headings"
)
def _import_delivery(spark: SparkSession, args: Args) -> DataFrame:
    """Import delivered CSV files as input tables."""
    return intake.import_delivery(
        CsvFolder(spark, args.delivery),
        args.seasons,
        args.output,
        _resolve_header_mapping(args),
    )


@_register_command("import-lake", "lake", "output", "--seasons")
def _import_lake(spark: SparkSession, args: Args) -> DataFrame:
    """Import extracted seasons as input tables."""
    return intake.import_season_lake(spark, args.lake, args.seasons, args.output)


@_register_command(
    "load-delivery", "delivery", "warehouse", "--camel-case", "--headings"
)
def _load_delivery(spark: SparkSession, args: Args) -> DataFrame:
    """Load each site's valid seasons from delivered CSV files into a wide lap table."""
    return delivery_load.load_lake_delivery(
        CsvFolder(spark, args.delivery), args.warehouse, _resolve_header_mapping(args)
    )


@_register_command("load-season", "tables", "warehouse", "season")
def _load_season(spark: SparkSession, args: Args) -> None:
    """Enrich one season and overwrite its rows in the lap table."""
    status = load.load_season_laps(
        InputTables(spark, args.tables), args.season, args.warehouse
    )
    if status != "loaded":
        raise SystemExit(f"The season {args.season} was not loaded: {status}")


@_register_command("load", "tables", "warehouse", "--seasons")
def _load(spark: SparkSession, args: Args) -> DataFrame:
    """Overwrite the four warehouse tables."""
    return load.load_warehouse(
        InputTables(spark, args.tables), args.seasons, args.warehouse
    ).partitions


@_register_command("reload-typed", "tables", "warehouse")
def _reload_typed(spark: SparkSession, args: Args) -> DataFrame:
    """Rebuild the lap, result and weather tables with typed durations."""
    return load.reload_typed_warehouse(
        InputTables(spark, args.tables), args.warehouse
    ).require_complete()


@_register_command("recluster", "warehouse")
def _recluster(spark: SparkSession, args: Args) -> DataFrame:
    """Rewrite the auxiliary tables in their clustering order."""
    return load.recluster_tables(Warehouse(spark, args.warehouse))


@_register_command(
    "append",
    "delivery",
    "warehouse",
    "table",
    "--seasons",
    "--once",
    "--camel-case",
    "--headings",
)
def _append(spark: SparkSession, args: Args) -> DataFrame:
    """Append delivered lake files to a warehouse table."""
    table = Warehouse(spark, args.warehouse).table(args.table)
    delivery = CsvFolder(spark, args.delivery)
    appended = load.append_season(
        table,
        delivery,
        args.table,
        args.seasons,
        _resolve_header_mapping(args),
        args.once,
    )
    return load.growth_by_season(appended.before, appended.after)


@_register_command("stats", "warehouse")
def _show_stats(spark: SparkSession, args: Args) -> DataFrame:
    """Show the layout, row count, file count and size in bytes of each warehouse table."""
    warehouse = Warehouse(spark, args.warehouse)
    return load.table_stats(
        warehouse, [name for name in SOURCE_TABLES if warehouse.table(name).exists()]
    )


@_register_command("master-data", "tables", "output")
def _load_master_data(spark: SparkSession, args: Args) -> DataFrame:
    """Load the event, session and result master tables, and quarantine invalid results."""
    return master_data.load_master_data(InputTables(spark, args.tables), args.output)


@_register_command("analysis", "analysis", "warehouse", "--day", "--event", "--seasons")
def _run_analysis(spark: SparkSession, args: Args) -> DataFrame:
    """Run one catalogue analysis on the warehouse, optionally filtered by race, and sort the result for display."""
    race_filter = dashboards.RaceChoice(args.day, args.event, args.seasons)
    inputs = dashboards.AnalysisInputs.from_warehouse(
        Warehouse(spark, args.warehouse), race_filter
    )
    return dashboards.CATALOGUE[args.analysis].run_in_order(inputs)


@_register_command(
    "race-reports", "warehouse", "output", "--ids", "--day", "--event", "--seasons"
)
def _write_race_reports(spark: SparkSession, args: Args) -> DataFrame:
    """Write per-race tyre, pit-stop and weather reports."""
    race_filter = dashboards.RaceChoice(args.day, args.event, args.seasons)
    return race_reports.store_race_reports(
        Warehouse(spark, args.warehouse), args.output, args.ids, race_filter
    )


@_register_command("dashboards", "warehouse", "output", "--ids")
def _refresh_dashboards(spark: SparkSession, args: Args) -> DataFrame:
    """Materialize the catalogue analyses as tables."""
    inputs = dashboards.AnalysisInputs.from_warehouse(Warehouse(spark, args.warehouse))
    return dashboards.refresh_dashboard_tables(inputs, args.output, args.ids)


@_register_command(
    "publish",
    "warehouse",
    "output",
    "--seasons",
    "--stamp",
    "--buckets",
    "--changes-only",
)
def _publish(spark: SparkSession, args: Args) -> DataFrame:
    """Upsert driver profiles from the warehouse into a JSON document store."""
    warehouse = Warehouse(spark, args.warehouse)
    profiles = drivers.driver_profile(
        warehouse.typed(LAP_TABLE), warehouse.typed("results")
    )
    if args.changes_only:
        return publish.publish_profile_changes(
            profiles, args.seasons, args.stamp, args.output, args.buckets
        )
    publish.publish_profiles(
        profiles, args.seasons, args.stamp, args.output, args.buckets
    )
    return publish.read_profiles(spark, args.output)


@_register_command("rebuild", "tables", "output", "--stamp")
def _rebuild(spark: SparkSession, args: Args) -> DataFrame:
    """Run or resume the full pipeline from input tables to the warehouse and published profiles."""
    return rebuild.rebuild_from_raw(spark, args.tables, args.output, args.stamp)


@_register_command("stream", "job", "tables", "output", "--every", "--buckets")
def _stream(spark: SparkSession, args: Args) -> None:
    """Run or resume a streaming job over files as they arrive in the input tables."""
    tables = InputTables(spark, args.tables)
    output_dir = args.output
    num_buckets = args.buckets
    match args.job:
        case "telemetry-ingest":
            job = telemetry_ingest.ingest_telemetry(
                tables.stream("telemetry"), output_dir, num_buckets
            )
        case "sector-speeds":
            job = sector_speeds.track_sector_speeds(
                tables.stream("telemetry"),
                tables.typed("laps"),
                output_dir,
                num_buckets,
            )
        case "lap-weather":
            job = lap_weather.join_lap_weather(
                tables.stream("laps"), tables.stream("weather"), output_dir
            )
        case "stint-tracker":
            job = stint_tracker.track_stints(
                tables.stream("laps"), output_dir, num_buckets
            )
        case _:
            job = season_totals.track_season_totals(
                tables.stream("race_results"), output_dir, num_buckets
            )
    if args.every:
        job.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(job)


def build_parser() -> argparse.ArgumentParser:
    now = datetime.now(timezone.utc)
    parser = argparse.ArgumentParser(prog="stintworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in (*arguments, "--rows", "--save"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(
            run=handler, as_of=now.date(), stamp=now.strftime("%Y-%m-%dT%H:%M:%S")
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stintworks").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is not None:
        _output_result(result, args)


def _resolve_header_mapping(args: Args) -> headers.HeaderMapper:
    default_mapper = headers.camel_case if args.camel_case else headers.own_name
    return (
        headers.make_header_mapper(
            json.loads(args.headings.read_text(encoding="utf-8")), default_mapper
        )
        if args.headings
        else default_mapper
    )


def _output_result(result: DataFrame, args: Args) -> None:
    """Write the full result as Parquet, or print its first rows as CSV and warn if the output is truncated."""
    if args.save:
        result.write.parquet(args.save)
        return
    rows = result.take(args.rows + 1)
    csv.writer(sys.stdout, lineterminator="\n").writerows(
        [result.columns, *rows[: args.rows]]
    )
    if len(rows) > args.rows:
        print(
            f"There are more than these {args.rows} rows. Use --rows, or --save for all.",
            file=sys.stderr,
        )
