"""Toxicity classification using multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's toxicity probability is a logistic function of its words and their prefixes and suffixes, which capture
inflections of the same stem. The document score is the noisy-OR of its sentences, ``1 - (1 - leak) * prod(1 - p)``.
Training needs only document-level labels, yet the model can identify the offending sentences. The leak term absorbs
positive labels that no sentence explains; without it they would inflate the score of every long document.

Spark selects the features that are common in toxic documents and reduces each training document to its occurrences of
those features (hits). Only the hits are collected for the optimizer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.arrays import (
    to_list_array,
    find_sorted,
    first_occurrence_mask,
    splitmix64,
    run_start_mask,
)
from stintworks.llm.frames import map_texts
from stintworks.llm.labels import sample_training_data
from stintworks.llm.words import Words, hash_spans, is_space, text_bytes
from stintworks.sources.scratch import materialize, scratch_folder

# Byte lengths of the prefixes (positive) and suffixes (negative) used as features in addition to the whole word.
AFFIX_LENGTHS = (4, 5, 6, 7, 8, 9, -5)

# Feature selection thresholds: the toxic-to-clean document frequency ratio, and the number of toxic documents.
MIN_LIFT = 3.0
MIN_TOXIC_DOCUMENTS = 2

# Fraction of sentences dropped at each training step. Without dropout, an insult that usually co-occurs with others
# would get no weight and be missed when it appears alone.
SENTENCE_DROPOUT = 0.3

_PRIOR_BIAS_AND_LEAK = (-10.0, -7.0)
_PRIOR_STRENGTH = 0.1
_MIN_PENALTY = 0.05
_LEARNING_RATE = 0.3
_WORD_BYTES = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, the bias (log-odds of a sentence with no hits) and the leak log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    sparsity: float = 2.0,
    steps: int = 600,
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``label``: 1 toxic, 0 clean), with at most ``rows_per_class`` documents a class.

    Weights are non-negative, so benign words cannot offset an insult. Each feature has an L1 penalty of ``sparsity``
    divided by its hit count in toxic documents, which concentrates the weight on a few common features. Without toxic
    examples, scores are near 0.
    """
    with scratch_folder(docs.sparkSession, "toxicity") as scratch_dir:
        sample = materialize(
            sample_training_data(docs, labels, rows_per_class), f"{scratch_dir}/sample"
        )
        features = _select_toxic_features(sample)
        bags = _SentenceBags(sample, features)
    weights, bias, leak = _fit(bags, len(features), sparsity, steps)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias, leak)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``score`` and ``offending`` for every row.

    ``offending`` lists the sentences whose probability is at least ``sentence_threshold``, as code point offsets from
    the first word to the last with an exclusive end. Scores depend only on the text, so duplicates score the same.
    Null texts and texts without words have no sentences and score the leak probability. Long texts are not truncated.
    The ``keep`` columns may contain nulls, and any that share a name with an output column are overwritten. Empty input
    gives empty output.
    """

    def score_batch(texts: pa.Array):
        sentences = _Sentences(texts)
        sentence_ids, feature_ids = sentences.hits(model.features)
        hazards = np.logaddexp(
            0,
            model.bias
            + np.bincount(
                sentence_ids, model.weights[feature_ids], len(sentences.owner)
            ),
        )
        probabilities = -np.expm1(-hazards)
        flagged = np.flatnonzero(probabilities >= sentence_threshold)
        spans = pa.StructArray.from_arrays(
            [*sentences.spans(flagged), probabilities[flagged]],
            ["start", "end", "score"],
        )
        scores = -np.expm1(
            -np.logaddexp(0, model.leak)
            - np.bincount(sentences.owner, hazards, len(texts))
        )
        return scores, to_list_array(spans, sentences.owner[flagged], len(texts))

    output_schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    return map_texts(docs, lambda: score_batch, output_schema, keep)


class _Sentences:
    """The sentences of a batch of texts, split at newlines and at ``.``, ``!`` or ``?`` followed by whitespace.

    Non-ASCII characters other than letters, marks and digits are treated as whitespace, so a period before a curly
    closing quote also ends a sentence.
    """

    def __init__(self, texts: pa.Array):
        # Each replacement maps one code point to one code point, so offsets remain valid for the original text.
        normalized = pc.replace_substring_regex(pc.utf8_lower(texts), "[。！？]", "\n")
        normalized = pc.replace_substring_regex(
            normalized, r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        data, self._text_offsets = text_bytes(normalized)
        self._words = words = Words(data, self._text_offsets, _WORD_BYTES[data])
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        boundaries = np.flatnonzero(
            (data == ord("\n")) | (is_terminator & np.roll(is_space(data), -1))
        )
        is_sentence_start = run_start_mask(np.searchsorted(boundaries, words.starts))
        self._first_words = np.append(np.flatnonzero(is_sentence_start), len(words))
        self._sentence_of_word = np.cumsum(is_sentence_start) - 1
        self.owner = words.owners()[is_sentence_start]

        self._form_of_word, hashes = pd.factorize(words.hashes())
        is_first = first_occurrence_mask(self._form_of_word)
        affixes = [
            _affix_hashes(data, words.starts[is_first], words.ends[is_first], length)
            for length in AFFIX_LENGTHS
        ]
        self._form_features = np.column_stack([hashes, *affixes]).view(np.int64)

    def features_by_text(self) -> pa.ListArray:
        """Return the distinct features of each text."""
        codes, features = pd.factorize(self._form_features.ravel())
        codes = codes.reshape(self._form_features.shape)[self._form_of_word]
        pairs = np.sort(self._words.owners()[:, None] << 32 | codes, axis=None)
        pairs = pairs[run_start_mask(pairs)]
        return to_list_array(
            features[pairs & 0xFFFFFFFF], pairs >> 32, len(self._words.counts)
        )

    def hits(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of the sorted ``features``, in text order."""
        form_feature_ids = find_sorted(features, self._form_features)
        matched_words = np.flatnonzero(
            (form_feature_ids >= 0).any(axis=1)[self._form_of_word]
        )
        feature_ids = form_feature_ids[self._form_of_word[matched_words]]
        return (
            self._sentence_of_word[matched_words[np.nonzero(feature_ids >= 0)[0]]],
            feature_ids[feature_ids >= 0],
        )

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given sentences within their texts, in code points."""
        continuation_offsets = np.flatnonzero(self._words.data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self._text_offsets[self.owner[sentence_ids]],
                self._words.starts[self._first_words[sentence_ids]],
                self._words.ends[self._first_words[sentence_ids + 1] - 1],
            )
        )
        return starts - text_starts, ends - text_starts


def _affix_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    span = (
        (starts, np.minimum(starts + length, ends))
        if length > 0
        else (np.maximum(ends + length, starts), ends)
    )
    return splitmix64(hash_spans(data, *span) + np.uint64(length % 2**64))


def _select_toxic_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the features that meet the lift and toxic document count thresholds."""
    class_counts = dict(sample.groupBy("label").count().collect())
    features_df = map_texts(
        sample,
        lambda: lambda texts: [_Sentences(texts).features_by_text()],
        "features array<bigint>",
        ["label"],
    )
    lift = (F.col("toxic") / (class_counts.get(1, 0) + 1)) / (
        (F.col("clean") + 0.5) / (class_counts.get(0, 0) + 1)
    )
    selected_df = (
        features_df.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where((F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (lift >= MIN_LIFT))
    )
    return np.sort(selected_df.select("feature").toArrow()["feature"].to_numpy())


class _SentenceBags:
    """Training documents as bags of sentences. Sentences with no hits are equivalent, so only their count is stored."""

    def __init__(self, sample: DataFrame, features: np.ndarray):
        def extract_hits(texts: pa.Array):
            sentences = _Sentences(texts)
            sentence_ids, feature_ids = sentences.hits(features)
            hits = (
                to_list_array(ids, sentences.owner[sentence_ids], len(texts))
                for ids in (sentence_ids, feature_ids)
            )
            return np.bincount(sentences.owner, minlength=len(texts)), *hits

        output_schema = "n_sentences bigint, sentence array<int>, feature array<int>"
        bags_df = map_texts(
            sample, lambda: extract_hits, output_schema, ["doc_id", "label", "weight"]
        )
        table = bags_df.where("n_sentences > 0").toArrow().sort_by("doc_id")
        self._toxic = table["label"].to_numpy() == 1
        self._weight = table["weight"].to_numpy()
        bag_of_hit = pc.list_parent_indices(table["sentence"]).to_numpy()
        is_sentence_start = run_start_mask(
            bag_of_hit, pc.list_flatten(table["sentence"]).to_numpy()
        )
        self._feature_of_hit = pc.list_flatten(table["feature"]).to_numpy()
        self._sentence_of_hit = np.cumsum(is_sentence_start) - 1
        self._bag_of_sentence = bag_of_hit[is_sentence_start]
        self._plain = table["n_sentences"].to_numpy() - np.bincount(
            self._bag_of_sentence, minlength=len(table)
        )

    def toxic_hits(self, n_features: int) -> np.ndarray:
        return np.bincount(
            self._feature_of_hit,
            self._toxic[self._bag_of_sentence][self._sentence_of_hit],
            n_features,
        )

    def gradient(
        self, params: np.ndarray, dropout: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the gradient of the labels' negative log-likelihood with respect to the weights, bias and leak."""
        weights, (bias, leak) = params[:-2], params[-2:]
        keep_mask = rng.random(len(self._bag_of_sentence)) >= dropout
        weight_sums = keep_mask * np.bincount(
            self._sentence_of_hit, weights[self._feature_of_hit], len(keep_mask)
        )
        hazards, (base_hazard, leak_hazard) = np.logaddexp(
            0, bias + weight_sums
        ), np.logaddexp(0, [bias, leak])
        totals = (
            np.bincount(self._bag_of_sentence, hazards, len(self._plain))
            + self._plain * base_hazard
            + leak_hazard
        )
        grad_totals = self._weight * np.where(
            self._toxic, np.exp(-totals) / np.expm1(-totals), 1.0
        )
        grad_logits = (
            keep_mask * grad_totals[self._bag_of_sentence] * -np.expm1(-hazards)
        )
        grad_weights = np.bincount(
            self._feature_of_hit, grad_logits[self._sentence_of_hit], len(weights)
        )
        grad_bias = grad_logits.sum() - np.expm1(-base_hazard) * (
            grad_totals @ self._plain
        )
        return np.append(
            grad_weights, [grad_bias, -np.expm1(-leak_hazard) * grad_totals.sum()]
        )


def _fit(
    bags: _SentenceBags, n_features: int, sparsity: float, steps: int
) -> tuple[np.ndarray, float, float]:
    """Fit the model and return its weights, bias and leak.

    The L1 penalty is ramped up gradually. The bias and leak are frozen at first, since they would otherwise explain all
    labels before any feature weight had grown. Both are recalibrated at the end without dropout.
    """
    penalties = np.maximum(
        sparsity / np.maximum(bags.toxic_hits(n_features), 1), _MIN_PENALTY
    )
    is_weight = np.arange(n_features + 2) < n_features
    rng = np.random.default_rng(0)

    def regularized_gradient(
        params: np.ndarray, dropout: float, penalty_scale: float
    ) -> np.ndarray:
        grad_penalty = np.append(
            penalty_scale * penalties,
            _PRIOR_STRENGTH * (params[-2:] - _PRIOR_BIAS_AND_LEAK),
        )
        return bags.gradient(params, dropout, rng) + grad_penalty

    def training_gradient(params: np.ndarray, progress: float) -> np.ndarray:
        return regularized_gradient(params, SENTENCE_DROPOUT, min(2 * progress, 1)) * (
            is_weight | (progress > 1 / 3)
        )

    def calibration_gradient(params: np.ndarray, _progress: float) -> np.ndarray:
        return regularized_gradient(params, 0, 0) * ~is_weight

    trained = _minimize_with_adam(
        np.append(np.zeros(n_features), _PRIOR_BIAS_AND_LEAK), training_gradient, steps
    )
    calibrated = _minimize_with_adam(trained, calibration_gradient, steps // 6)
    return calibrated[:-2], *calibrated[-2:].tolist()


def _minimize_with_adam(
    params: np.ndarray, grad_fn: Callable[[np.ndarray, float], np.ndarray], steps: int
) -> np.ndarray:
    """Run Adam with linear learning rate decay to zero, clipping negative weights to zero after each step."""
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        grad = grad_fn(params, step / steps)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = params - _LEARNING_RATE * (1 - step / steps) * direction
        params[:-2] = np.maximum(params[:-2], 0)
    return params
