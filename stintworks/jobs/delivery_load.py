"""Load files delivered by sites directly into a wide lap table, per site and season."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import case_when, named_columns
from stintworks.jobs.findings import report_findings
from stintworks.jobs.load import SPEED_FIGURES
from stintworks.operators.enrichment import enrich_laps
from stintworks.operators.events import EVENT_ATTRIBUTES, with_event_facts
from stintworks.operators.frames import union_by_name
from stintworks.sources import deliveries
from stintworks.sources.csv_files import CsvFiles
from stintworks.sources.headers import HeaderMapper, own_name
from stintworks.sources.scratch import materialize, scratch_folder, new_scratch_path
from stintworks.sources.warehouse import LAP_TABLE, LAYOUTS, Warehouse

# Table with the 90 columns of the lap table, plus the site that delivered each lap.
DELIVERED_LAPS = "delivered_laps"

# Columns that a lake file must have to be usable.
REQUIRED_COLUMNS = {
    "laps": ("event_name", "driver", "lap_number"),
    "events": ("event_name", *EVENT_ATTRIBUTES),
}

_SITE_SEASON_KEY = ["site", "race_year"]
_FILE_SITE_SEASON_EXPR = f"struct({deliveries.SITE_OF_FILE} AS site, {deliveries.SEASON_OF_FILE} AS race_year)"


def load_lake_delivery(
    delivery: CsvFiles, folder: str, heading: HeaderMapper = own_name
) -> DataFrame:
    """Build wide laps for each valid (site, season) pair from its own files, and overwrite that pair's stored laps.

    Other stored laps are unchanged. Returns the ``outcome`` of each delivered pair and statistics for its stored
    laps. The ``refused_seasons`` and ``skipped_telemetry_files`` findings record what was excluded and why.
    """
    validation_df = _validate_site_seasons(delivery, heading)
    spark = validation_df.sparkSession
    validation_df = materialize(
        validation_df, new_scratch_path(spark, "delivery-verdicts")
    )
    valid_keys = validation_df.filter("outcome = 'loaded'").select(_SITE_SEASON_KEY)

    table = Warehouse(spark, folder).table(DELIVERED_LAPS)
    with scratch_folder(spark, "delivered-rows") as scratch_dir:
        laps = _build_wide_laps(delivery, valid_keys, heading, scratch_dir)
        if table.exists():
            table.replace_groups(laps, _SITE_SEASON_KEY)
        else:
            table.replace(
                laps, replace(LAYOUTS[LAP_TABLE], index_by=tuple(_SITE_SEASON_KEY))
            )
    report_findings(
        validation_df.filter("outcome != 'loaded'"), folder, "refused_seasons"
    )
    report_findings(
        deliveries.skipped_telemetry_files(delivery, heading=heading),
        folder,
        "skipped_telemetry_files",
    )

    grouped_laps = (
        table.read()
        .join(valid_keys, _SITE_SEASON_KEY, "semi")
        .groupBy(_SITE_SEASON_KEY)
    )
    stats = grouped_laps.agg(
        *named_columns(
            lap_rows="count(*)",
            undated_laps="count_if(event_date IS NULL)",
            **SPEED_FIGURES,
        )
    )
    count_columns = ["lap_rows", "laps_with_speed", "undated_laps"]
    report = validation_df.join(stats, _SITE_SEASON_KEY, "left").fillna(
        0, count_columns
    )
    return report.select(
        *_SITE_SEASON_KEY, "outcome", *count_columns, "avg_sector1_speed"
    )


def _validate_site_seasons(delivery: CsvFiles, heading: HeaderMapper) -> DataFrame:
    """Return the validation ``outcome`` of each (site, season) pair that has at least one file."""

    def flag_usable_records(kind: str) -> DataFrame:
        has_required_columns = deliveries.has_columns(
            kind, REQUIRED_COLUMNS[kind], heading
        )
        return delivery.records(
            deliveries.lake_pattern([kind]), **{kind: has_required_columns}
        ).select("file_path", kind)

    validation_inputs = [
        delivery.files(deliveries.lake_pattern()).select("file_path"),
        delivery.files(deliveries.telemetry_pattern()).select("file_path"),
        *map(flag_usable_records, REQUIRED_COLUMNS),
        deliveries.read_lake_table(delivery, "events", heading=heading).select(
            "file_path", "event_name"
        ),
    ]
    outcome_expr = case_when(
        {
            "bad_laps": "count_if(laps) = 0",
            "bad_calendar": "count_if(events) = 0 OR count(event_name) > count(DISTINCT event_name)",
        },
        otherwise="loaded",
    )
    by_site_season = union_by_name(validation_inputs).groupBy(
        *named_columns(pair=_FILE_SITE_SEASON_EXPR)
    )
    return by_site_season.agg(*named_columns(outcome=outcome_expr)).select(
        "pair.*", "outcome"
    )


def _build_wide_laps(
    delivery: CsvFiles, valid_keys: DataFrame, heading: HeaderMapper, scratch_dir: str
) -> DataFrame:
    """Build wide laps for the valid (site, season) pairs.

    Every enrichment join key includes ``race_year``, so that column temporarily holds a composite site/season key.
    """
    site_season_expr = (
        f"concat({deliveries.SITE_OF_FILE}, '/', {deliveries.SEASON_OF_FILE})"
    )
    composite_keys = valid_keys.select(
        *named_columns(race_year="concat(site, '/', race_year)")
    )

    def stage_valid_rows(name: str, df: DataFrame) -> DataFrame:
        df = df.withColumn("race_year", F.col("pair")).drop("file_path", "pair")
        return materialize(
            df.join(composite_keys, "race_year", "semi").select(df.columns),
            f"{scratch_dir}/{name}",
        )

    laps, calendar = (
        stage_valid_rows(
            kind,
            deliveries.read_lake_table(delivery, kind, heading=heading).select(
                "*", *named_columns(pair=site_season_expr)
            ),
        )
        for kind in ("laps", "events")
    )
    telemetry = stage_valid_rows(
        "telemetry",
        deliveries.read_telemetry_files(
            delivery, heading=heading, pair=site_season_expr
        ),
    )
    enriched = enrich_laps(laps, telemetry)
    return (
        with_event_facts(enriched, calendar)
        .select(
            *enriched.columns,
            *EVENT_ATTRIBUTES,
            *named_columns(site="split_part(race_year, '/', 1)"),
        )
        .withColumn("race_year", F.expr("bigint(split_part(race_year, '/', 2))"))
    )
