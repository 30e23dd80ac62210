"""Tests for the production queries against the sample tables."""

from __future__ import annotations

import hashlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stintworks.llm import queries
from stintworks.llm.labels import in_fold
from tests.llm.corpora import collect_by_doc_id
from tests.llm.test_pii import entity_spans


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str]:
    return dict(
        queries.read_table(spark, tables, "documents")
        .select("doc_id", "text")
        .collect()
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.top_collocations,
    ],
)
def test_query_matches_reference_sql(spark, tables, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.get_reference_sql(query.__name__)).fetchall()
    assert sorted(map(tuple, query(spark, tables).collect())) == sorted(expected)


# Some low-quality sample texts are labelled toxic despite containing no insults, so evaluate toxicity on quality = 1.
@pytest.mark.parametrize(
    ("query", "label", "judged"),
    [
        (queries.toxicity_scores, "toxic", "quality = 1"),
        (queries.quality_scores, "quality", "true"),
    ],
)
def test_predicts_both_classes_accurately_on_held_out_fold(
    spark, data_root, query, label, judged
):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.filter(judged).groupBy(label).avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.95 and positive_rate_by_label[0] < 0.1


@pytest.mark.parametrize(
    ("query", "held_out"),
    [
        (queries.toxicity_scores, queries.TOXICITY_HELD_OUT),
        (queries.quality_scores, queries.QUALITY_HELD_OUT),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tables, tmp_path, query, held_out
):
    flipped = {
        name: F.abs(F.col(name) - in_fold(*held_out).cast("int"))
        for name in ("toxic", "quality")
    }
    queries.read_table(spark, tables, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        Path(tables, "documents.parquet").resolve()
    )
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, tables).collect()
    )


def test_pii_is_summarised_by_entity_type(spark, tables, texts):
    rows = collect_by_doc_id(queries.personal_data(spark, tables))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, row = entity_spans(text), rows[doc_id]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == entity_type for span in spans)
            for entity_type in ("email", "ip", "card", "phone")
        ]
        assert list(row)[1:6] == [*counts, sha256(serialised_spans)]
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)


def test_bpe_digests_match_hugging_face_tokenizer(spark, tables, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BPE_FILE))
    encoded = zip(
        texts,
        (encoding.ids for encoding in tokenizer.encode_batch(list(texts.values()))),
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, tables).collect())
    ) == sorted(expected)


def test_piece_digests_match_sentencepiece(spark, tables, texts):
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SCORED_PIECES_FILE)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]
    assert sorted(
        map(tuple, queries.piece_round_trip(spark, tables).collect())
    ) == sorted(expected)
