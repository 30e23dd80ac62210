from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose, add_conflicting_columns
from tests.llm.test_quality import make_corpus

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, rows, labels) -> str:
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list]:
    """Return each stage's output rows. Every third of the first 150 texts is low quality; the email is synthetic."""
    texts = make_corpus(1, 150)
    texts += [
        texts[1],
        texts[2] + " One more.",
        random_prose(random.Random(2), 20) + " Ask tq@example.org.",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, "en", "web" if doc_id % 5 else None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[4], (None, random_prose(random.Random(3), 3000), None, None, None)]
    folder = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)],
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = add_conflicting_columns(
        docs, "score", "row", "component_id", "spans", "copy_number", "ids"
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results[name] = docs.collect()
    return results


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_quality_filter_drops_low_quality_rows_and_preserves_others(outputs):
    assert set(range(153)) - set(ids(outputs["quality"])) == set(range(0, 150, 3))
    assert set(outputs["quality"]) <= set(outputs["input"])


def test_deduplication_removes_later_duplicates(outputs):
    assert ids(outputs["quality"]) - ids(outputs["near_duplicates"]) == Counter(
        [150, 151]
    )


def test_redaction_only_changes_text_with_pii(outputs):
    original_texts = {row.text for row in outputs["near_duplicates"]}
    [redacted_row] = [
        row for row in outputs["personal_data"] if row.text not in original_texts
    ]
    assert redacted_row.text.endswith(" Ask [EMAIL].") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert ids(outputs["personal_data"]) == ids(outputs["near_duplicates"])


def test_rows_are_upsampled_unchanged_then_encoded(outputs):
    assert set(outputs["source_mix"]) < set(outputs["personal_data"])
    assert max(ids(outputs["source_mix"]).values()) > 2
    assert ids(outputs["bpe"]) == ids(outputs["source_mix"])
    assert all(row.n_tokens == len(row.ids) for row in outputs["bpe"])


def test_pipeline_handles_empty_corpus_and_removes_intermediate_checkpoints(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (result.columns, result.collect()) == (
        ["doc_id", "lang", "source", "ids", "n_tokens"],
        [],
    )
    assert [
        folder.name.partition("-")[0]
        for folder in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["bpe"]
