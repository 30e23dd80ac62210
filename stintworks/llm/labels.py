"""Labelled data for the classifiers: holdout fold assignment and size-limited training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.llm.frames import text_or_empty


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents per class by hash: ``doc_id``, ``label``, ``weight`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts resolve to 1. For
    duplicate ids, the minimum text is used. Identical texts are deduplicated within each class, since a model would
    only memorise them. The sample weights are at most 1 and restore the original class ratio.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    downsample_factors = [
        max(class_counts.get(label, 0) / rows_per_class, 1.0) for label in (0, 1)
    ]
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows_per_class)
        .withColumn(
            "weight", F.lit(downsample_factors[label] / max(downsample_factors))
        )
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    deduplicated_by_id = sampled.groupBy("doc_id", "label", "weight").agg(
        F.min("text").alias("text")
    )
    return deduplicated_by_id.groupBy("label", "weight", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
