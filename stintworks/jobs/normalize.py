"""Normalize durations in lake files to a plain time-of-day format."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from stintworks.functions.csv_fields import field_text
from stintworks.functions.durations import has_day_prefix, without_day_prefix
from stintworks.functions.expressions import case_when, named_columns
from stintworks.sources.csv_files import CsvFiles
from stintworks.sources.deliveries import lake_pattern
from stintworks.sources.scratch import materialize, scratch_folder, new_scratch_path
from stintworks.sources.text_files import write_text_files

log = logging.getLogger(__name__)

OUTCOMES = ("processed", "skipped", "failed")

_FIELD_TEXT_EXPR = field_text("field")
_NEEDS_REWRITE_EXPR = f"contains(field, '0 days ') AND {without_day_prefix(_FIELD_TEXT_EXPR)} != {_FIELD_TEXT_EXPR}"


def normalize_lake_durations(delivery: CsvFiles, folder: str) -> DataFrame:
    """Copy each lake file that has ``0 days`` durations to ``<folder>/<output_path>``, stripping the prefix.

    Source files are not modified, and stale copies are overwritten. Returns one row per lake file with its outcome,
    row count, duration columns, number of changed values and output path.
    """
    quoted_name_expr = (
        """if(name RLIKE '[,"]', concat('"', replace(name, '"', '""'), '"'), name)"""
    )
    normalized_fields_expr = f"transform(fields, field -> if({_NEEDS_REWRITE_EXPR}, {without_day_prefix(_FIELD_TEXT_EXPR)}, field))"
    line_expr = f"array_join(coalesce({normalized_fields_expr}, transform(header, name -> {quoted_name_expr})), ',')"

    contents = delivery.contents(lake_pattern())
    spark = contents.sparkSession
    with scratch_folder(spark, "lake-contents") as scratch_dir:
        contents = materialize(contents, f"{scratch_dir}/contents")
        report = materialize(
            _build_report(contents), new_scratch_path(spark, "normalization-report")
        )
        # The header row has a null position, so it sorts before the file's records.
        lines = contents.select("file_path", "position", *named_columns(line=line_expr))
        write_text_files(
            lines.join(report.filter("outcome = 'processed'"), "file_path"), folder
        )

    totals = report.agg(
        *named_columns(
            **{outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES}
        )
    ).first()
    log.log(
        logging.WARNING if totals.failed else logging.INFO,
        "Lake files by outcome: %s",
        totals.asDict(),
    )
    return report


def _build_report(contents: DataFrame) -> DataFrame:
    outcome_expr = case_when(
        {"failed": "problem IS NOT NULL", "processed": "size(places) > 0"},
        otherwise="skipped",
    )
    duration_columns_expr = "array_join(filter(header, (name, place) -> array_contains(places, place)), ',')"
    output_path_expr = r"regexp_replace(file_path, r'\.csv\z', '_timestamp.csv')"
    return (
        contents.filter("position IS NULL")
        .join(
            _count_records(contents.filter("position IS NOT NULL")), "file_path", "left"
        )
        .select(
            "file_path",
            *named_columns(
                outcome=outcome_expr,
                row_count="if(problem IS NULL, coalesce(records, 0), NULL)",
                duration_columns=f"if(problem IS NULL, {duration_columns_expr}, NULL)",
                changed_cells="if(problem IS NULL, coalesce(changes, 0), NULL)",
                output_path=f"if({outcome_expr} = 'processed', {output_path_expr}, NULL)",
            ),
        )
    )


def _count_records(records: DataFrame) -> DataFrame:
    """Return the record count, number of values to rewrite and duration column indices for each file with records."""
    duration_indices_expr = f"array_compact(transform(fields, (field, place) -> if({has_day_prefix(_FIELD_TEXT_EXPR)}, place, NULL)))"
    return (
        records.select(
            "file_path",
            "fields",
            *named_columns(
                changes=f"size(filter(fields, field -> {_NEEDS_REWRITE_EXPR}))"
            ),
        )
        # Add a null sentinel index per record, so a single aggregation can count records and collect column indices.
        .select(
            "file_path",
            "changes",
            *named_columns(
                place=f"explode(concat(array(NULL), {duration_indices_expr}))"
            ),
        )
        .groupBy("file_path")
        .agg(
            *named_columns(
                records="count_if(place IS NULL)",
                changes="sum(if(place IS NULL, changes, 0))",
                places="collect_set(place)",
            )
        )
    )
