from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import zstandard

from stintworks.llm import quality
from stintworks.llm.labels import in_fold, sample_training_data
from stintworks.llm.quality import filter_by_quality, score_quality, train_quality_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    random_prose,
    add_conflicting_columns,
    words,
)


def random_spam(rng: random.Random) -> str:
    """Generate synthetic spam: uppercase exclamations or a pipe-delimited menu."""
    tokens = words(rng, rng.randint(60, 300))
    return rng.choice(["!! ".join(tokens).upper(), " | ".join(tokens)])


def make_corpus(seed: int, size: int) -> list[str]:
    rng = random.Random(seed)
    return [
        random_prose(rng, rng.randint(8, 40)) if doc_id % 3 else random_spam(rng)
        for doc_id in range(size)
    ]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(302)] + [
        (None, 0),
        (4, None),
    ]
    return train_quality_model(
        make_documents(spark, make_corpus(1, 300) + EDGE_CASE_TEXTS),
        make_labels(spark, labels),
    )


def test_scores_unseen_documents_accurately(spark, model):
    scores = collect_by_doc_id(
        score_quality(make_documents(spark, make_corpus(2, 90)), model)
    )
    errors = [abs(scores[doc_id].score - (doc_id % 3 > 0)) for doc_id in range(90)]
    assert max(errors) < 0.3 and sum(errors) / 90 < 0.05


def test_long_documents_are_scored_on_full_text(spark, model):
    rng = random.Random(3)
    texts = [
        random_prose(rng, 5000),
        random_prose(rng, 40) + " ".join(random_spam(rng) for _ in range(100)),
    ]
    scores = collect_by_doc_id(score_quality(make_documents(spark, texts), model))
    assert scores[0].score > 0.9 and scores[1].score < 0.1


def test_edge_case_rows_get_valid_scores(spark, model):
    rows = score_quality(
        make_documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        model,
    ).collect()
    scores = [row.score for row in rows]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores == scores[: len(EDGE_CASE_TEXTS)] * 2


def test_filter_preserves_input_columns(spark, model):
    docs = add_conflicting_columns(
        make_documents(spark, make_corpus(4, 6)), "score", "row", "a.b"
    )
    assert (
        filter_by_quality(docs, model, 0.3).collect()
        == docs.filter("doc_id % 3 > 0").collect()
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.5, 1), ([(0, 0)], 0, 0.5)],
)
def test_training_handles_missing_classes(spark, labels, low, high):
    docs = make_documents(spark, make_corpus(5, 3))
    model = train_quality_model(docs, make_labels(spark, labels))
    assert all(low <= row.score <= high for row in score_quality(docs, model).collect())
    assert score_quality(make_documents(spark, []), model).count() == 0


def test_training_handles_single_character_texts(spark):
    docs = make_documents(spark, "abcdefghijklmnopqrstuvwxyz0123456")
    model = train_quality_model(
        docs, make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(33)])
    )
    assert all(0 <= row.score <= 1 for row in score_quality(docs, model).collect())


def test_training_blocks_cover_full_text(spark):
    text = random_prose(random.Random(6), 2000) + "é"
    sample = make_documents(spark, [text, ""]).selectExpr(
        "text", "0 AS half", "1 AS label"
    )
    assert (
        b"".join(row.block for row in quality.split_training_blocks(sample).collect())
        == text.encode()
    )


def test_dictionaries_trained_across_tasks_separate_classes(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCKS_PER_TRAINER", 30)
    labels = make_labels(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    )
    model = train_quality_model(make_documents(spark, make_corpus(1, 300)), labels)
    scores = collect_by_doc_id(
        score_quality(make_documents(spark, make_corpus(2, 90)), model)
    )
    assert all(
        abs(scores[doc_id].score - (doc_id % 3 > 0)) < 0.3 for doc_id in range(90)
    )


def test_scores_match_zstd_reference_implementation(spark, model):
    def compressed_size(data: bytes, dictionary: bytes) -> int:
        options = {"write_content_size": False, "write_dict_id": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **options
        )
        return sum(
            len(compressor.compress(data[offset : offset + 1024]))
            for offset in range(0, len(data), 1024)
        )

    def reference_score(data: bytes) -> float:
        log_odds, length = 0.0, len(data) + 200
        for pair, weights in zip(model.pairs, model.calibrations):
            bad_size = compressed_size(data, pair.bad)
            good_size = compressed_size(data, pair.good)
            features = [
                100 * (bad_size - good_size) / length,
                10 * good_size / length,
                (200 / length) ** 2,
                200 / length,
                1,
            ]
            log_odds += weights @ features
        return 1 / (1 + math.exp(-log_odds / 2))

    texts = make_corpus(7, 9) + EDGE_CASE_TEXTS
    scores = [
        row.score
        for row in score_quality(make_documents(spark, texts), model).collect()
    ]
    assert scores == pytest.approx(
        [reference_score((text or "").encode()) for text in texts]
    )


def test_training_sample_is_capped_and_weights_restore_class_proportions(spark):
    docs = make_documents(
        spark, [f"text {i}" for i in (1, *range(1, 101))], [*range(100), 7]
    )
    sample = sample_training_data(
        docs,
        make_labels(spark, [(doc_id, int(doc_id < 10)) for doc_id in range(120)]),
        30,
    )
    assert Counter((row.label, row.weight) for row in sample.collect()) == {
        (0, 1.0): 30,
        (1, 1 / 3): 9,
    }


def test_folds_are_assigned_by_doc_id_checksum(spark):
    # The CRC-32 of "1" is 2212294583, and that of "2" is 450215437.
    assert [
        row.doc_id
        for row in make_documents(spark, "abc", [1, 2, None])
        .filter(in_fold(3, 4))
        .collect()
    ] == [1]
