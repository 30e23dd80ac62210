"""Corpus pipeline from raw documents to shuffled token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes a session, the previous stage's output, and the input table directory. All stages process full texts
of any length and accept empty input. All but the last preserve extra columns, regardless of their names. Stages that
send text to Python workers set a byte limit on the session's Arrow batches, unless one is already configured.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.llm import bpe, jaccard_join, mixing, pii, quality, queries
from stintworks.llm.frames import limit_arrow_batch_size, store
from stintworks.session import build_session
from stintworks.sources.filesystem import OwnedFolder
from stintworks.sources.scratch import scratch_scope, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored like any short text. Duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return quality.filter_by_quality(
        docs, queries.fit_quality_model(docs, sf_dir), queries.DECISION_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Rows with no words or a null id are always kept, as are all rows that share a retained id.
    """
    limit_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, then recompute ``n_chars``.

    All rows are preserved, including duplicates, and null text stays null.
    """
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle rows so that each source's share is proportional to the square root of its size.

    Null counts as a source. The number of copies is sampled independently for each duplicate input row.
    """
    return mixing.mix_sources(docs, mixing.compute_source_rates(docs), numbered=False)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row's text, including duplicates, into ``ids`` and store the token count in ``n_tokens``.

    Null or empty text yields no tokens. Of the input columns, only ``doc_id``, ``lang`` and ``source`` are kept.
    """
    limit_arrow_batch_size(spark)
    model = bpe.BpeModel.from_file(queries.tokenizer_path(queries.BPE_FILE))
    encoded = bpe.encode(docs, model, keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet on shared storage.

    Once a stage's output is written, its scratch tables and the previous stage's output are deleted, so only the final
    output remains. Empty input produces an empty result.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        current_dir = OwnedFolder(spark, new_scratch_path(spark, name))
        with scratch_scope(spark, f"{name}-steps"):
            docs = store(stage(spark, docs, sf_dir), f"{current_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        previous_dir = current_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into shuffled token ids."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
