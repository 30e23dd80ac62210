"""Build word shingle sets, and count how many of each document's shingles occur elsewhere in the corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stintworks.llm.arrays import (
    to_list_array,
    expand_counts,
    first_occurrence_mask,
    splitmix64,
    counts_to_offsets,
    run_start_mask,
)
from stintworks.llm.frames import total_text_bytes
from stintworks.llm.parcels import BucketJob, estimate_bucket_count, group_by_bucket
from stintworks.llm.words import BYTES_PER_WORD, PhraseHasher, Words

_ENTRY_BYTES = 16
_BUCKET_BYTES = 8 << 20
_SHARED_COUNTS_SCHEMA = "doc_id bigint, n_shared bigint"


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, width)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_lengths + 1, 0)
    text_idx, positions = expand_counts(shingle_counts)
    hashes = PhraseHasher(words)(
        words.offsets[text_idx] + positions, shingle_lengths[text_idx]
    ).view(np.int64)
    for text_hashes in np.split(hashes, counts_to_offsets(shingle_counts)[1:-1]):
        text_hashes.sort()
    is_distinct = run_start_mask(text_idx, hashes)
    return to_list_array(hashes[is_distinct], text_idx[is_distinct], len(texts))


def shared_shingle_counts(docs: DataFrame, width: int) -> DataFrame:
    """Return ``n_shared``, an upper bound on how many of each document's shingles occur in another document.

    Documents with a count of 0 are omitted. ``docs`` must have non-null ``doc_id`` and ``text``. Shingles are shuffled
    as a 32-bit key plus a bucket number, so hash collisions cause a few false positives per ten thousand shingles.
    There are no false negatives.
    """
    n_buckets = estimate_bucket_count(
        docs, _ENTRY_BYTES * total_text_bytes(docs) / BYTES_PER_WORD, _BUCKET_BYTES
    )

    def emit_shingles(batch: pa.RecordBatch) -> pa.Table:
        sets = shingle_sets(batch["text"].cast(pa.string()), width)
        hashes = sets.values.to_numpy()
        bucket_ids = ((hashes >> 32) % n_buckets).astype(np.int32)
        doc_ids = batch["doc_id"].take(sets.value_parent_indices())
        return pa.table(
            {"bucket": bucket_ids, "key": hashes.astype(np.uint32), "doc_id": doc_ids}
        )

    def bucket_by_doc_id(credits: pa.Table) -> pa.Table:
        bucket_ids = splitmix64(credits["doc_id"].to_numpy()) % np.uint64(n_buckets)
        return credits.append_column("bucket", [bucket_ids.astype(np.int32)])

    count_job = BucketJob(
        emit_shingles,
        _count_shared_shingles,
        lambda entries: _count_shared_shingles(entries)[0],
        n_buckets,
        _BUCKET_BYTES,
        _SHARED_COUNTS_SCHEMA,
    )
    sum_job = BucketJob(
        bucket_by_doc_id,
        _partial_sum_counts,
        _sum_counts,
        n_buckets,
        _BUCKET_BYTES,
        _SHARED_COUNTS_SCHEMA,
    )
    return group_by_bucket(docs, count_job, sum_job)


def _count_shared_shingles(entries: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return per-document counts of repeated shingles, and the entries deduplicated by shingle.

    Entries that were counted get a null ``doc_id``, so that they are not counted again.
    """
    codes, _ = pd.factorize(
        entries["bucket"].to_numpy().astype(np.int64) << 32 | entries["key"].to_numpy()
    )
    is_repeated = (np.bincount(codes) > 1)[codes]
    shared_counts = pc.value_counts(entries["doc_id"].filter(is_repeated).drop_null())
    masked_entries = entries.set_column(
        2, "doc_id", pc.if_else(is_repeated, None, entries["doc_id"])
    )
    return pa.table(
        shared_counts.flatten(), ["doc_id", "n_shared"]
    ), masked_entries.filter(first_occurrence_mask(codes))


def _partial_sum_counts(credits: pa.Table) -> tuple[pa.Table, pa.Table]:
    sums = credits.group_by(["bucket", "doc_id"], use_threads=False).aggregate(
        [("n_shared", "sum")]
    )
    return credits[:0], sums.rename_columns({"n_shared_sum": "n_shared"})


def _sum_counts(credits: pa.Table) -> pa.Table:
    return _partial_sum_counts(credits)[1].select(["doc_id", "n_shared"])
