"""Substring deduplication using a suffix tree partitioned by variable-length prefixes.

The tree is sparse. Each sliding window of words has an anchor (a minimizer): its n-gram with the smallest hash.
Identical windows have the same anchor at the same offset, and adjacent windows usually share one, so only about one
suffix in sixteen is indexed. Each indexed suffix carries the words of its windows as its context.

Suffixes are grouped by prefix, which defaults to the anchor n-gram. To limit skew, a prefix shared by too many windows
is extended in steps up to the full window; if it would overrun the window, the suffix start is shifted left. Groups
are packed into buckets that fit in memory. Identical contexts are deduplicated before the shuffle, so even a passage
shared by a third of the corpus does not overload its bucket.

Each bucket builds its subtrees from the actual words, so hashes only affect partitioning and never decide a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.arrays import (
    to_list_array,
    expand_counts,
    find_sorted,
    first_occurrence_mask,
    run_start_mask,
)
from stintworks.llm.frames import (
    map_texts,
    store,
    text_or_empty,
    iter_text_slices,
    total_text_bytes,
)
from stintworks.llm.parcels import BucketJob, estimate_bucket_count, group_by_bucket
from stintworks.llm.suffix_tree import find_repeated_windows
from stintworks.llm.words import BYTES_PER_WORD, PhraseHasher, Words
from stintworks.sources.scratch import new_scratch_path

ANCHOR_WORDS = 5

# Frequent prefixes are sent to tasks as hash classes (hash modulo this value). Every prefix in such a class is extended.
PREFIX_CLASSES = 1 << 22

# Group sizes are estimated by sampling evenly spaced windows. A group with about this many samples is oversized.
_PROBES_PER_FULL_GROUP = 256

# The text hash disambiguates rows that share an id.
_ROW_KEY = ["row_id", "row_hash"]


def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs elsewhere, in any document.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first. For each
    row, returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (words joined by single spaces) and ``repeats``,
    the maximal removed spans as word offsets with an exclusive end.

    Null or blank texts have no words, and long texts are not truncated. Duplicate rows count as repeats, and ids may be
    null or duplicated. Other columns are ignored, and empty input gives empty output. ``bucket_bytes`` controls memory
    per task and never affects the result; larger values let a single shuffle partition a larger corpus.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    keyed_df = docs.select("doc_id", text_or_empty()).selectExpr(
        "doc_id",
        "coalesce(CAST(doc_id AS BIGINT), xxhash64(text)) AS row_id",
        "hash(text) AS row_hash",
        "text",
    )
    spans_df = _find_repeated_spans(
        keyed_df.select(*_ROW_KEY, "text"), window, bucket_bytes
    )
    row_spans_df = spans_df.groupBy(*_ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return map_texts(
        keyed_df.join(
            store(row_spans_df, new_scratch_path(docs.sparkSession, "repeats")),
            _ROW_KEY,
            "left",
        ),
        lambda: _remove_spans,
        "n_words bigint, n_removed bigint, kept_text string, repeats array<struct<start: bigint, end: bigint>>",
        keep=["doc_id"],
        arguments=["spans"],
    )


@dataclass(frozen=True)
class _PartitionPlan:
    window: int
    too_frequent: np.ndarray
    buckets: int


def _find_repeated_spans(df: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    # On average, an anchor is shared by half as many windows as it has possible offsets in a window, so each word
    # appears in this many contexts.
    replication_factor = 1 + (window - 1) * 2 / (
        window - _prefix_lengths(window)[0] + 2
    )
    # Limit each group to one eighth of a bucket.
    max_group_windows = max(
        1, int(bucket_bytes / 8 / (BYTES_PER_WORD * replication_factor))
    )
    n_buckets = estimate_bucket_count(
        df, replication_factor * total_text_bytes(df), bucket_bytes
    )
    plan = _PartitionPlan(
        window, _find_frequent_prefixes(df, window, max_group_windows), n_buckets
    )
    job = BucketJob(
        emit=lambda batch: _build_suffix_entries(batch, plan),
        combine=_deduplicate_contexts,
        finish=lambda suffixes: _search_subtrees(suffixes, window),
        buckets=n_buckets,
        bucket_bytes=bucket_bytes,
        result="row_id bigint, row_hash int, start int, end int",
    )
    return group_by_bucket(df, job)


def _prefix_lengths(window: int) -> list[int]:
    anchor_length = min(ANCHOR_WORDS, window)
    return sorted({anchor_length, (anchor_length + window) // 2, window})


class _Windows:
    """The sliding windows of a slice of texts, with methods to locate the suffix that represents each window."""

    def __init__(self, texts: pa.Array, window: int):
        self._window = window
        self.words = Words.between_spaces(texts.cast(pa.string()))
        self.owner, self.place = expand_counts(
            np.maximum(self.words.counts - window + 1, 0)
        )
        self.first = self.words.offsets[self.owner] + self.place
        self.hash = PhraseHasher(self.words)

    def anchors(self, length: int) -> np.ndarray:
        """Return the start of each window's minimum-hash n-gram of ``length`` words. Ties go to the leftmost."""
        if not len(self.first):
            return self.first.copy()
        positions = np.arange(len(self.words) - length + 1)
        min_keys = self.hash(positions, length).view(np.int64) >> 32 << 32 | positions
        covered = 1
        n_candidates = self._window - length + 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        return min_keys[self.first] & 0xFFFFFFFF

    def making_room(
        self, window_indices: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Shift suffix starts left until a prefix of ``length`` words fits in the window.

        Shifts are whole strides, so adjacent windows keep sharing a suffix.
        """
        stride = self._window - length + 1
        return (
            self.first[window_indices] + (starts - self.first[window_indices]) % stride
        )


def _find_frequent_prefixes(
    df: DataFrame, window: int, max_group_windows: int
) -> np.ndarray:
    """Return the sorted hash classes of prefixes estimated to occur in at least ``max_group_windows`` windows."""
    sample_interval = max(1, max_group_windows // _PROBES_PER_FULL_GROUP)
    lengths = _prefix_lengths(window)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_text_slices(batch)):
            windows = _Windows(chunk["text"], window)
            sample_indices = np.arange(0, len(windows.first), sample_interval)
            starts = windows.anchors(lengths[0])[sample_indices]
            for length in lengths[:-1]:
                starts = windows.making_room(sample_indices, starts, length)
                yield pa.record_batch(
                    {"prefix": windows.hash(starts, length).view(np.int64)}
                )

    counts_df = (
        df.select("text")
        .mapInArrow(sample_prefixes, "prefix bigint")
        .groupBy("prefix")
        .count()
    )
    frequent_df = counts_df.where(
        F.col("count") * sample_interval >= max_group_windows
    ).select(F.pmod("prefix", PREFIX_CLASSES))
    return np.sort(frequent_df.distinct().toArrow()[0].to_numpy().view(np.uint64))


def _build_suffix_entries(batch: pa.RecordBatch, plan: _PartitionPlan) -> pa.Table:
    """Build one entry for each run of consecutive windows that share a suffix."""
    windows = _Windows(batch["text"], plan.window)
    anchor_length, *extended_lengths = _prefix_lengths(plan.window)
    starts = windows.anchors(anchor_length)
    prefixes = windows.hash(starts, anchor_length)
    pending = np.arange(len(starts))
    for length in extended_lengths:
        pending = pending[
            find_sorted(
                plan.too_frequent, prefixes[pending] % np.uint64(PREFIX_CLASSES)
            )
            >= 0
        ]
        starts[pending] = windows.making_room(pending, starts[pending], length)
        prefixes[pending] = windows.hash(starts[pending], length)

    run_starts = np.flatnonzero(run_start_mask(starts, prefixes))
    n_words = np.diff(run_starts, append=len(starts)) + plan.window - 1
    first_words = windows.first[run_starts]
    doc_offsets = windows.place[run_starts]
    data = windows.words.data.tobytes()
    byte_ranges = zip(
        windows.words.starts[first_words].tolist(),
        windows.words.ends[first_words + n_words - 1].tolist(),
    )
    return pa.table(
        {
            "bucket": (
                (prefixes[run_starts] >> np.uint64(32)) % np.uint64(plan.buckets)
            ).astype(np.int32),
            "prefix": prefixes[run_starts].astype(np.uint32),
            **{name: batch[name].take(windows.owner[run_starts]) for name in _ROW_KEY},
            "start": doc_offsets.astype(np.int32),
            "n_words": n_words.astype(np.int32),
            "lead": (starts[run_starts] - first_words).astype(np.int32),
            "context": pa.array(
                [data[start:end] for start, end in byte_ranges], pa.binary()
            ).view(pa.string()),
        }
    )


def _deduplicate_contexts(suffixes: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the spans of duplicated contexts, and the suffixes deduplicated by context.

    A duplicated context is a repeat in its entirety, and one copy is enough to find any other matches.
    """
    codes = suffixes["context"].combine_chunks().dictionary_encode().indices.to_numpy()
    duplicates = suffixes.drop_columns("context").filter(
        (np.bincount(codes) > 1)[codes]
    )
    return _to_document_spans(
        duplicates, 0, duplicates["n_words"].to_numpy()
    ), suffixes.filter(first_occurrence_mask(codes))


def _search_subtrees(suffixes: pa.Table, window: int) -> pa.Table:
    # A suffix with a unique prefix is a leaf directly under the root, so it cannot match another.
    suffixes = suffixes.filter(
        pd.Index(suffixes["prefix"].to_numpy()).duplicated(keep=False)
    )
    if not len(suffixes):
        return _to_document_spans(suffixes, 0, 0)
    is_repeated = find_repeated_windows(
        suffixes["context"].combine_chunks(), suffixes["lead"].to_numpy(), window
    )
    suffix_indices, edges = np.nonzero(
        np.diff(is_repeated, axis=1, prepend=False, append=False)
    )
    return _to_document_spans(
        suffixes.drop_columns("context").take(suffix_indices[0::2]),
        edges[0::2],
        edges[1::2] + window - 1,
    )


def _to_document_spans(
    suffixes: pa.Table, starts: np.ndarray | int, ends: np.ndarray | int
) -> pa.Table:
    """Convert context-relative spans to document-relative spans."""
    context_starts = suffixes["start"].to_numpy()
    bounds = {
        "start": (context_starts + starts).astype(np.int32),
        "end": (context_starts + ends).astype(np.int32),
    }
    return pa.table({**{name: suffixes[name] for name in _ROW_KEY}, **bounds})


def _remove_spans(texts: pa.Array, spans: pa.ListArray):
    words = Words.between_spaces(texts)
    text_indices = words.owners()
    span_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    start_counts, end_counts = (
        np.bincount(span_offsets + bound.to_numpy(), minlength=len(words) + 1)
        for bound in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    run_starts = np.flatnonzero(run_start_mask(text_indices, is_removed))
    starts = run_starts[is_removed[run_starts]]
    ends = np.append(run_starts, len(words))[1:][is_removed[run_starts]]
    text_offsets = words.offsets[text_indices[starts]]
    repeats = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return (
        words.counts,
        np.bincount(text_indices[is_removed], minlength=len(texts)),
        pc.binary_join(
            to_list_array(
                words.strings().filter(~is_removed),
                text_indices[~is_removed],
                len(texts),
            ),
            " ",
        ),
        to_list_array(repeats, text_indices[starts], len(texts)),
    )
