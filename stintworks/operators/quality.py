"""Table-level data quality checks for duplicate keys, nulls, data types and duration strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.durations import has_day_prefix, to_micros, without_day_prefix
from stintworks.functions.expressions import (
    explode_rows,
    identifier,
    literal,
    named_columns,
)
from stintworks.operators.events import EVENT_ATTRIBUTES, deduplicate_events
from stintworks.operators.frames import union_by_name, nan_as_null
from stintworks.operators.ranks import first_per_group
from stintworks.schemas import EVENT_KEY

_PROFILED_TYPES = ("bigint", "double", "boolean")


def detect_duration_columns(raw_df: DataFrame) -> DataFrame:
    """Count the non-null values and the values prefixed with ``0 days`` in each string column of a raw table."""
    string_columns = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    count_exprs = {}
    for index, name in enumerate(string_columns):
        count_exprs[f"filled_{index}"] = f"count({identifier(name)})"
        count_exprs[f"prefixed_{index}"] = (
            f"count_if({has_day_prefix(identifier(name))})"
        )
    return raw_df.agg(*named_columns(**count_exprs)).select(
        explode_rows(
            {
                "column_name": literal(name),
                "filled_count": f"filled_{index}",
                "prefixed_count": f"prefixed_{index}",
                "is_duration": f"prefixed_{index} > 0",
            }
            for index, name in enumerate(string_columns)
        )
    )


def strip_day_prefix(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``0 days HH:MM:SS[.fraction]`` to a time-of-day string in ``columns``, leaving other values unchanged."""
    return raw_df.withColumns(
        {name: F.expr(without_day_prefix(identifier(name))) for name in columns}
    )


def parse_durations(raw_df: DataFrame, **columns: str) -> DataFrame:
    """For each ``new_column=source_column``, add the duration in microseconds, or null if it cannot be parsed."""
    return raw_df.withColumns(
        {
            name: F.expr(to_micros(identifier(source_column)))
            for name, source_column in columns.items()
        }
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicated keys with their total and distinct row counts, treating NaN as null."""
    return (
        nan_as_null(df)
        .groupBy(df.columns)
        .agg(*named_columns(copies="count(*)"))
        .groupBy(*keys)
        .agg(*named_columns(row_count="sum(copies)", version_count="count(*)"))
        .filter("row_count > 1")
    )


def null_audit(
    laps: DataFrame, calendar: DataFrame, columns: Sequence[str] = EVENT_ATTRIBUTES
) -> DataFrame:
    """For each season and calendar column, count the laps left null by the calendar join and those matching no event."""
    events = deduplicate_events(calendar.select(*EVENT_KEY, *columns)).select(
        "*", *named_columns(listed="true")
    )
    null_count_exprs = {
        f"{name}_nulls": f"sum(if({name} IS NULL, laps, 0))"
        for name in ("listed", *columns)
    }
    audit_rows = explode_rows(
        {
            "column_name": literal(name),
            "lap_count": "lap_count",
            "unmatched_count": "listed_nulls",
            "null_count": f"{name}_nulls",
        }
        for name in columns
    )
    return (
        laps.groupBy(*EVENT_KEY)
        .agg(*named_columns(laps="count(*)"))
        .join(events, list(EVENT_KEY), "left")
        .groupBy("race_year")
        .agg(*named_columns(lap_count="sum(laps)", **null_count_exprs))
        .select("race_year", audit_rows)
    )


def profile_columns(tables: Mapping[str, DataFrame], sample_size: int = 5) -> DataFrame:
    """Profile the numeric and boolean columns of named tables to help choose their warehouse types.

    Reports the null count (including NaN), the exact distinct count, the smallest distinct values and, for doubles,
    whether all values are integral. The values of all columns share one shuffle, partitioned by value.
    """
    summaries = []
    unpivoted_dfs = []
    next_column_id = 0
    for table_name, df in tables.items():
        columns = dict(
            enumerate(
                (column for column in df.dtypes if column[1] in _PROFILED_TYPES),
                next_column_id,
            )
        )
        summaries.append(_summarize_columns(table_name, df, columns))
        unpivoted_dfs.append(_unpivot_values(df, columns))
        next_column_id += len(columns)

    distinct_values = (
        union_by_name(unpivoted_dfs)
        .filter("whole IS NOT NULL AND real IS NOT NULL")
        .distinct()
    )
    distinct_counts = distinct_values.groupBy("column_id").agg(
        *named_columns(found="count(*)")
    )
    smallest_values = (
        first_per_group(
            distinct_values, ["column_id"], "whole, real", sample_size, "place"
        )
        .groupBy("column_id")
        .agg(*named_columns(smallest="sort_array(collect_list(whole + real))"))
    )
    return (
        union_by_name(summaries)
        .join(distinct_counts.join(smallest_values, "column_id"), "column_id", "left")
        .select(
            *("table_name", "column_name", "data_type", "null_count"),
            *named_columns(
                distinct_count="coalesce(found, 0)",
                sample_values="coalesce(smallest, array())",
            ),
            "all_integral",
        )
    )


def _numeric_value_expr(name: str, dtype: str) -> str:
    return (
        f"nanvl({identifier(name)}, NULL)"
        if dtype == "double"
        else f"bigint({identifier(name)})"
    )


def _summarize_columns(
    table_name: str, df: DataFrame, columns: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Return one row per column, even for an empty table, with the statistics that do not require shuffling values."""
    aggregates = {}
    for column_id, (name, dtype) in columns.items():
        value = _numeric_value_expr(name, dtype)
        aggregates[f"nulls_{column_id}"] = f"count(*) - count({value})"
        # The difference is NaN for infinite values, so they do not count as integral.
        aggregates[f"integral_{column_id}"] = f"bool_and({value} - rint({value}) = 0)"
    return df.agg(*named_columns(**aggregates)).select(
        explode_rows(
            {
                "column_id": str(column_id),
                "table_name": literal(table_name),
                "column_name": literal(name),
                "data_type": literal(dtype),
                "null_count": f"nulls_{column_id}",
                "all_integral": (
                    f"integral_{column_id}" if dtype == "double" else "boolean(NULL)"
                ),
            }
            for column_id, (name, dtype) in columns.items()
        )
    )


def _unpivot_values(df: DataFrame, columns: Mapping[int, tuple[str, str]]) -> DataFrame:
    """Unpivot each value into ``whole`` or ``real``, with 0 in the other, since doubles cannot represent all bigints."""
    stack_args = ", ".join(
        (
            f"{column_id}, 0L, {_numeric_value_expr(name, dtype)}"
            if dtype == "double"
            else f"{column_id}, {_numeric_value_expr(name, dtype)}, 0e0"
        )
        for column_id, (name, dtype) in columns.items()
    )
    return df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_id, whole, real)"
    )
