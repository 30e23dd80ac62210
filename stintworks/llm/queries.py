"""Corpus operators with their production settings. Each query takes a Spark session and a data directory.

The directory contains the ``documents``, ``labels`` and ``embeddings`` Parquet tables. Tokenizer files are loaded from
the directory given by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.llm import (
    bpe,
    collocations,
    jaccard_join,
    mixing,
    neighbours,
    pieces,
    pii,
    quality,
    substring_dedup,
    token_counts,
    toxicity,
)
from stintworks.llm.labels import in_fold
from stintworks.llm.piece_model import PieceModel

BPE_FILE = "word_bpe_49k.json"
SCORED_PIECES_FILE = "piece_bpe_32k.model"

# Minimum score for a positive prediction.
DECISION_THRESHOLD = 0.3

# The label fold that each classifier holds out for evaluation, as (fold, number of folds).
TOXICITY_HELD_OUT = (2, 4)
QUALITY_HELD_OUT = (0, 5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and its offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    )
    return toxicity.score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_HELD_OUT), "offending"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality text."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, fit_quality_model(docs, data_dir)).select(
        *_prediction_columns(QUALITY_HELD_OUT)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard threshold of 0.75 over five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return each document's removed word count and a hash of the remaining text."""
    cleaned = substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the highest-scoring segmentation of each document."""
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(
        tokenizer_path(SCORED_PIECES_FILE)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its entity spans, and all sanitised spans."""
    sanitised = pii.sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    count_exprs = [
        f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        for kind in pii.PATTERNS
    ]
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    entity_spans = f"filter(spans, span -> span.kind != '{pii.TERM_KIND}')"
    digest_expr = f"sha2({format_spans(entity_spans)}, 256) AS base_sha256"
    return sanitised.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{format_spans('spans')} AS spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at the same total size, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_source_rates(docs))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, searching all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and the decoded text."""
    model = bpe.BpeModel.from_file(tokenizer_path(BPE_FILE))
    return bpe.encode(
        read_table(spark, data_dir, "documents"), model, and_decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    model = PieceModel.from_file(tokenizer_path(SCORED_PIECES_FILE))
    return pieces.encode(
        read_table(spark, data_dir, "documents"), model, and_decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most cohesive bigrams and trigrams per language, among those occurring at least ten times."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def fit_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on ``docs`` with the labels in ``data_dir``."""
    return quality.train_quality_model(
        docs,
        _read_training_labels(docs.sparkSession, data_dir, "quality", QUALITY_HELD_OUT),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_reference_sql(name: str) -> str:
    """Return a query's reference implementation in plain DuckDB SQL, which is not optimised for scale."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, held_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~in_fold(*held_out)).select(
        "doc_id", F.col(label_column).alias("label")
    )


def _prediction_columns(held_out: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return [
        "doc_id",
        in_fold(*held_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
