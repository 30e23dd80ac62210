"""Generic DataFrame helpers for unions, constant columns and NaN handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import identifier


def union_by_name(
    dfs: Iterable[DataFrame], lead_columns: Sequence[str] = ()
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null.

    Any ``lead_columns`` present in the result come first, in the given order.
    """
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    if not lead_columns:
        return unioned
    columns = unioned.columns
    first_columns = [name for name in lead_columns if name in columns]
    return unioned.select(
        *first_columns, *(name for name in columns if name not in first_columns)
    )


def with_constant_columns(df: DataFrame, **constants: object) -> DataFrame:
    """Prepend literal columns, such as the source season, event and session, replacing any with the same name."""
    literal_columns = [F.lit(value).alias(name) for name, value in constants.items()]
    return df.drop(*constants).select(*literal_columns, "*")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since the input tables use NaN for missing values."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: F.expr(f"nanvl({identifier(name)}, NULL)") for name in double_columns}
    )
