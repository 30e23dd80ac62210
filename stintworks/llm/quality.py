"""A text quality classifier that compares compressed sizes under Zstandard dictionaries of good and bad text.

Texts are compressed in short blocks, because on a long text back-references soon outweigh the dictionary. The bytes
that the good dictionary saves over the bad one, normalised by text length, feed a logistic calibration. Shortness and
compressibility are features too, since either limits how much a dictionary can save.

The training sample is split into two folds. Each fold trains a dictionary pair that is calibrated on the other fold,
so no calibration text leaks into the dictionaries. The final score averages the log-odds of both pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.frames import map_texts, unpack_row, pack_row
from stintworks.llm.labels import sample_training_data
from stintworks.sources.scratch import materialize, scratch_folder

BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 3

# Target number of blocks per training task. A larger class is sharded across tasks, each of which trains part of its
# dictionary.
BLOCKS_PER_TRAINER = 1 << 15

# Minimum sizes that the Zstandard dictionary trainer supports.
_MIN_TRAINING_BLOCKS = 8
_MIN_TRAINING_BLOCK_BYTES = 16
_MIN_DICTIONARY_BYTES = 1024

# A text of this many bytes gets half of its score from the prior, since saving a few bytes is weak evidence.
_PRIOR_BYTES = 200
_NUM_FEATURES = 5
_L2_PENALTY = 0.01
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class DictionaryPair:
    """Zstandard dictionaries trained on bad and on good text."""

    bad: bytes
    good: bytes


@dataclass(frozen=True)
class QualityModel:
    """Dictionary pairs, each with the calibration coefficients that map its compression features to log-odds."""

    pairs: tuple[DictionaryPair, ...]
    calibrations: tuple[np.ndarray, ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 3000,
    dictionary_bytes: int = 1 << 19,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label``: 1 good, 0 bad), using at most ``rows_per_class`` documents per class.

    A class without examples gets no dictionary, and the calibration is then biased towards the other class. With no
    examples at all, every score is 0.5.
    """
    with scratch_folder(docs.sparkSession, "quality") as folder:
        sample = sample_training_data(docs, labels, rows_per_class).withColumn(
            "half", F.expr("pmod(hash(text), 2)")
        )
        sample = materialize(sample, f"{folder}/sample")
        pairs = _train_dictionaries(sample, dictionary_bytes)
        calibrations = [
            _calibrate(sample.filter(F.col("half") != fold), pair)
            for fold, pair in enumerate(pairs)
        ]
    return QualityModel(tuple(pairs), tuple(calibrations))


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the probability that the whole text is good, for every row.

    The score depends only on the text, so duplicates score the same. Null text is treated as empty and scores like the
    shortest texts. Kept columns may be null, and one named ``score`` is overwritten. Empty input gives empty output.
    """

    def make_batch_scorer():
        scorers = [_CompressionScorer(pair) for pair in model.pairs]

        def score_batch(texts: pa.Array):
            log_odds = [
                scorer.features(texts) @ weights
                for scorer, weights in zip(scorers, model.calibrations)
            ]
            return [_sigmoid(np.mean(log_odds, axis=0))]

        return score_batch

    return map_texts(docs, make_batch_scorer, "score double", keep)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, unchanged."""
    scored = score_quality(docs.select(pack_row(), "text"), model, keep=["row"])
    return unpack_row(scored.filter(F.col("score") >= min_score))


class _CompressionScorer:
    """Computes compression features using both dictionaries of a pair."""

    def __init__(self, pair: DictionaryPair):
        self._bad, self._good = (
            zstandard.ZstdCompressor(
                level=COMPRESSION_LEVEL,
                dict_data=(
                    zstandard.ZstdCompressionDict(dictionary) if dictionary else None
                ),
                write_content_size=False,
                write_dict_id=False,
            )
            for dictionary in (pair.bad, pair.good)
        )

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return each text's length-normalised size difference and compressed size, and powers of inverse length."""
        encoded = texts.cast(pa.binary()).to_pylist()
        bad_sizes, good_sizes = (
            np.array([_compressed_size(text, compressor) for text in encoded])
            for compressor in (self._bad, self._good)
        )
        lengths = np.array([len(text) + _PRIOR_BYTES for text in encoded])
        return np.column_stack(
            [
                100 * (bad_sizes - good_sizes) / lengths,
                10 * good_sizes / lengths,
                np.vander(_PRIOR_BYTES / lengths, 3),
            ]
        )


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return sum(
        len(compressor.compress(text[offset : offset + BLOCK_BYTES]))
        for offset in range(0, len(text), BLOCK_BYTES)
    )


def split_training_blocks(sample: DataFrame) -> DataFrame:
    """Split the sample's texts into one row per ``block``, keeping the fold (``half``) and ``label``."""
    blocks_expr = f"transform(sequence(1, length(content), {BLOCK_BYTES}), at -> substring(content, at, {BLOCK_BYTES}))"
    contents = sample.filter("text != ''").selectExpr(
        "half", "label", "CAST(text AS BINARY) AS content"
    )
    return contents.selectExpr("half", "label", f"explode({blocks_expr}) AS block")


def _train_dictionaries(
    sample: DataFrame, dictionary_bytes: int
) -> list[DictionaryPair]:
    """Train one dictionary pair per fold. Only the dictionaries are collected to the driver."""
    blocks = split_training_blocks(sample)
    shard_counts = blocks.groupBy("half", "label").agg(
        F.ceil(F.count("*") / BLOCKS_PER_TRAINER).alias("trainers")
    )

    def train_shard(key, shard):
        fold, label, n_shards, shard_id = (scalar.as_py() for scalar in key)
        shard_blocks = shard.sort_by("draw")["block"].to_pylist()
        dictionary = _train_dictionary(
            shard_blocks, max(dictionary_bytes // n_shards, _MIN_DICTIONARY_BYTES)
        )
        return pa.table(
            {
                "half": [fold],
                "label": [label],
                "trainer": [shard_id],
                "content": [dictionary],
            }
        )

    parts = sorted(
        blocks.join(F.broadcast(shard_counts), ["half", "label"])
        .selectExpr(
            "*", "xxhash64(block) AS draw", "pmod(xxhash64(block), trainers) AS trainer"
        )
        .groupBy("half", "label", "trainers", "trainer")
        .applyInArrow(
            train_shard, "half bigint, label bigint, trainer bigint, content binary"
        )
        .collect()
    )

    def concat_parts(fold: int, label: int) -> bytes:
        # Zstandard treats everything after the first part's entropy tables as dictionary content.
        return b"".join(
            part.content for part in parts if (part.half, part.label) == (fold, label)
        )

    return [
        DictionaryPair(concat_parts(fold, 0), concat_parts(fold, 1)) for fold in (0, 1)
    ]


def _train_dictionary(blocks: list[bytes], size: int) -> bytes:
    """Train a dictionary. Input is padded by repetition: the trainer rejects too few blocks and can crash on tiny ones."""
    padded = [block * ceil(_MIN_TRAINING_BLOCK_BYTES / len(block)) for block in blocks]
    padded *= ceil(_MIN_TRAINING_BLOCKS / len(padded))
    return zstandard.train_dictionary(
        size, padded, k=200, d=6, split_point=1.0, level=COMPRESSION_LEVEL
    ).as_bytes()


def _calibrate(sample: DataFrame, pair: DictionaryPair) -> np.ndarray:
    """Fit Platt scaling coefficients: logistic regression on smoothed labels, solved with Newton's method."""

    def make_feature_extractor():
        scorer = _CompressionScorer(pair)
        return lambda texts: [scorer.features(texts).tolist()]

    rows = sorted(
        map_texts(
            sample,
            make_feature_extractor,
            "features array<double>",
            ["doc_id", "label", "weight"],
        ).collect()
    )
    features = np.array([row.features for row in rows]).reshape(
        len(rows), _NUM_FEATURES
    )
    is_good = np.array([row.label == 1 for row in rows], bool)
    weights = np.array([row.weight for row in rows])
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    coefficients = np.zeros(_NUM_FEATURES)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probs - targets)) + _L2_PENALTY * coefficients
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(_NUM_FEATURES)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
