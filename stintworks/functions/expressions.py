"""Small builders for Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build an aliased column for each ``name=expression``, for use in ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def identifier(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def null_safe_isin(column: str, values: Collection[object]) -> str:
    """Check whether a column, cast to string, is in ``values``. None matches null, and the result is never null."""
    literals = literal_list(str(value) for value in values if value is not None)
    in_predicate = (
        f"string({identifier(column)}) IN ({literals})" if literals else "false"
    )
    return f"if({identifier(column)} IS NULL, {None in values}, {in_predicate})"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression returning the first label whose condition is true. Null conditions count as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"


def window_clause(*partition_by: str, order_by: str | None = None) -> str:
    """Build the OVER clause for a window function."""
    order_clause = f" ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)}{order_clause})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Explode each input row into one output row per mapping of column names to expressions."""
    structs = (
        ", ".join(f"{literal(name)}, {expression}" for name, expression in row.items())
        for row in rows
    )
    return F.expr(
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )
