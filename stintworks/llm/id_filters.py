"""Semi and anti joins that minimise the shuffling of wide rows when the id list is too large to broadcast.

The listed ids are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast. Only rows whose bit
is set are joined with the list itself. A longer list lets more rows through, but the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap is broadcast as at most this many rows of 64 bits.
BITMAP_WORDS = 1 << 21


def semi_join_ids(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``listed``."""
    candidates, _ = screen(rows, listed, key)
    return candidates.join(listed.select(key), key, "left_semi")


def anti_join_ids(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``listed``."""
    candidates, unmatched = screen(rows, listed, key)
    return unmatched.unionByName(candidates.join(listed.select(key), key, "left_anti"))


def screen(rows: DataFrame, listed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches on ``key`` and definite non-matches."""
    hash_expr = f"xxhash64(CAST({key} AS BIGINT))"
    word_expr = f"pmod(shiftright({hash_expr}, 6), {BITMAP_WORDS}) AS word"
    bit_expr = f"shiftleft(1L, CAST({hash_expr} & 63 AS INT))"
    bitmap = listed.groupBy(F.expr(word_expr)).agg(
        F.expr(f"bit_or({bit_expr}) AS bits")
    )
    joined = rows.selectExpr("*", word_expr).join(F.broadcast(bitmap), "word", "left")
    is_bit_set = F.expr(f"coalesce(bits, 0) & {bit_expr} != 0")
    return joined.filter(is_bit_set).select(rows.columns), joined.filter(
        ~is_bit_set
    ).select(rows.columns)
