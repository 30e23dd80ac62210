"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size in the mix divided by its actual size. Each document's copy count is drawn
from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the document. Sampling does not
depend on how the rows are partitioned, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.llm.arrays import run_start_mask
from stintworks.llm.frames import store
from stintworks.llm.id_filters import screen
from stintworks.sources.scratch import materialize, new_scratch_path

# Explode copies in batches of this size, so that no row holds an array of all its copies.
_COPIES_PER_BATCH = 1024


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, ``target_share`` of the mix and required sampling ``rate`` for each ``source``.

    A document's size is its character count plus one for the end-of-document marker. The mix is ``epochs`` times the
    size of the corpus. ``weights`` are normalised to sum to 1 over the sources present, and omitted sources get 0. By
    default, a source's weight is its size to the power ``smoothing``. Null is treated as a regular source.
    """
    if not all(
        0 <= value < math.inf
        for value in (smoothing, epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "Weights, smoothing and epochs must be finite and not negative"
        )
    weight = (
        F.pow("size", smoothing) if weights is None else _source_weight_column(weights)
    )
    sizes = docs.groupBy("source").agg(
        F.expr("sum(coalesce(length(text), 0) + 1) AS size")
    )
    sizes = materialize(
        sizes.withColumn("weight", weight),
        new_scratch_path(docs.sparkSession, "source-sizes"),
    )
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return sizes.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Resample each row at the ``rate`` of its ``source`` and return the result in random order.

    If ``numbered``, adds a zero-based ``copy_number`` and the sort key ``shuffle_key``, replacing any existing columns
    with those names. Rows are sampled the same way regardless of nulls or text length. Duplicate rows are sampled and
    ordered independently. Empty input produces empty output.
    """
    column_aliases = [f"own_{i}" for i in range(len(docs.columns))]
    hashed = docs.select("*", "source", F.xxhash64("doc_id", "text", F.lit(seed))).toDF(
        *column_aliases, "source", "draw"
    )
    rates = rates.select(
        F.col("source").alias("rated_source"), F.col("rate").cast("double")
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / float(2**52)
    mixed = (
        _redraw_duplicates(hashed)
        .join(rates, F.expr("source <=> rated_source"))
        .withColumn("copies", _poisson_quantile_column(uniform, "rate"))
        .withColumn(
            "first",
            F.expr(
                f"explode(IF(copies > 0, sequence(0, copies - 1, {_COPIES_PER_BATCH}), NULL))"
            ),
        )
        .withColumn(
            "number",
            F.expr(
                f"explode(sequence(first, least(first + {_COPIES_PER_BATCH}, copies) - 1))"
            ),
        )
        .withColumn("key", F.xxhash64("draw", "number"))
        .orderBy("key")
    )
    extra_columns = {"copy_number": "number", "shuffle_key": "key"} if numbered else {}
    columns = {
        name: alias
        for name, alias in zip(docs.columns, column_aliases)
        if name.lower() not in extra_columns
    } | extra_columns
    return mixed.select(*columns.values()).toDF(*columns)


def poisson_quantile(probabilities: np.ndarray, mean: float) -> np.ndarray:
    """Return, for each probability, the smallest count at which the Poisson CDF reaches it.

    The PMF is computed in log space over a range around the mean, so large means do not underflow. The probability
    mass outside that range is negligible at double precision.
    """
    if not mean > 0:
        return np.zeros(len(probabilities), np.int64)
    half_width = 10 * math.sqrt(mean) + 30
    counts = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
    )
    log_ratios = np.concatenate([[0], np.cumsum(math.log(mean) - np.log(counts[1:]))])
    cumulative = np.cumsum(np.exp(log_ratios - log_ratios.max()))
    return counts[np.searchsorted(cumulative, probabilities * cumulative[-1])]


def _redraw_duplicates(df: DataFrame) -> DataFrame:
    """Rehash rows that share a ``draw``, which would otherwise be kept or dropped together and skew the sort.

    The new draw is a hash of the whole row and its row number among identical rows. Row numbers are computed per
    partition and then offset, so that no single task has to process all the duplicates.
    """
    scratch_dir = new_scratch_path(df.sparkSession, "shared-draws")
    duplicate_draws = store(
        df.groupBy("draw").count().filter("count > 1"), f"{scratch_dir}/draws"
    )
    duplicates, unique_rows = screen(df, duplicate_draws, "draw")
    row_hash = F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"}))
    duplicates = store(
        duplicates.withColumns({"draw": row_hash, "part": F.spark_partition_id()}),
        f"{scratch_dir}/rows",
    )
    partition_offset = F.expr(
        "sum(count) OVER (PARTITION BY draw ORDER BY part) - count"
    )
    offsets = (
        duplicates.groupBy("draw", "part")
        .count()
        .withColumn("before", partition_offset)
    )
    row_number = F.expr(
        "before + row_number() OVER (PARTITION BY draw, part ORDER BY draw)"
    )
    redrawn = duplicates.join(offsets, ["draw", "part"]).withColumn(
        "draw", F.xxhash64("draw", row_number)
    )
    return unique_rows.union(redrawn.select(df.columns))


def _poisson_quantile_column(probability: Column, mean_col: str) -> Column:
    @F.arrow_udf("bigint")
    def invert_poisson(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            probabilities, means = (column.fill_null(0).to_numpy() for column in batch)
            counts = np.zeros(len(probabilities), np.int64)
            order = np.argsort(means)
            for indices in np.split(
                order, np.flatnonzero(run_start_mask(means[order]))
            )[1:]:
                counts[indices] = poisson_quantile(
                    probabilities[indices], means[indices[0]]
                )
            yield pa.array(counts)

    return invert_poisson(probability, mean_col)


def _source_weight_column(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())),
    )
    weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        F.try_element_at(weight_map, "source")
    )
    return F.coalesce(weight, F.lit(0.0))
