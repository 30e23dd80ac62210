"""Find frequent phrases per language using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is partitioned into shards, which are scanned round-robin, one per step. Single words are counted from the
first step. A longer phrase becomes active once the running counts of both its subphrases (dropping the first or the
last word) reach the threshold, so phrases of all lengths are counted concurrently. An active phrase is counted for one
full pass over the shards, after which its count is exact and final. Scanning stops when no counters are active.

Counters are stored in tables keyed by phrase text. Tasks identify active phrases using a fixed-size broadcast filter
that maps the hash of each frequent phrase to the step from which it is known to be frequent. Hash collisions can only
activate a phrase early, which adds work but never changes a count.

Nearly all counts are one or two, so one row per phrase would cost far more than the counting itself. Phrases with the
same count are therefore packed into one row. Spark groups the rows by hash bucket and aggregates each independently.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import named_columns
from stintworks.llm.arrays import splitmix64, run_start_mask
from stintworks.llm.frames import store, text_or_empty, iter_text_slices
from stintworks.llm.parcels import estimate_bucket_count
from stintworks.llm.words import Words, hash_spans, is_space, text_bytes
from stintworks.sources.filesystem import OwnedFolder

log = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_LETTER, _SPACE, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if byte in PHRASE_DELIMITERS else _SPACE if is_space(byte) else _LETTER
    for byte in range(256)
)
_NEVER_ACTIVE = np.iinfo(np.int8).max
_MAX_SLICE_BYTES = 4 << 20

# ``since`` is the step at which the phrases became active, and ``phrases`` is a newline-delimited list.
_COUNTER_SCHEMA = (
    "lang string, n_words int, since int, bucket int, count bigint, phrases string"
)
_BUCKET_KEY = ["lang", "n_words", "since", "bucket"]
_PHRASE_KEY_EXPRS = {
    "lang": "lang",
    "phrase": r"explode(split(phrases, '\n'))",
    "n_words": "n_words",
}

# Cap the row size because Spark reads thousands of rows per batch. Larger groups are split across multiple rows.
_PHRASES_PER_ROW = 256


@dataclass(frozen=True)
class CountingPlan:
    """Phrase selection thresholds and tuning options. The tuning options never affect the result.

    More ``shards`` activate longer phrases sooner, but every step has to merge the active counters. The filter uses
    ``filter_slots`` bytes in every task and prunes well as long as there are several slots per frequent phrase. A task
    aggregates one bucket of counters at a time, and each language gets at least one bucket per ``bucket_bytes`` of text.
    """

    min_count: int = 10
    max_words: int = 3
    shards: int = 3
    filter_slots: int = 1 << 25
    bucket_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.min_count,
                self.max_words,
                self.shards,
                self.filter_slots,
                self.bucket_bytes,
            )
            < 1
        ):
            raise ValueError("All figures of a counting plan must be positive")
        if self.shards * self.max_words >= _NEVER_ACTIVE:
            raise ValueError(f"Shards times words must stay below {_NEVER_ACTIVE}")


def count_frequent_phrases(
    docs: DataFrame, output_dir: str, plan: CountingPlan = CountingPlan()
) -> DataFrame:
    """Write the ``lang``, ``phrase``, ``n_words`` and exact ``count`` of each frequent phrase to a new directory.

    ASCII letters are lowercased, words are split on spaces, tabs and ``PHRASE_DELIMITERS``, and overlapping occurrences
    are all counted. The empty phrase holds the language's total word count and is included regardless of ``min_count``.

    A null ``lang`` defaults to ``und`` and null text is treated as empty. Long texts are not truncated and rows are not
    deduplicated. Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    work_dir = OwnedFolder(spark, f"{output_dir}/working")
    lang_col = F.expr(
        f"make_valid_utf8(coalesce(string(lang), '{UNKNOWN_LANGUAGE}')) AS lang"
    )
    texts_df = docs.select(lang_col, text_or_empty()).withColumn(
        "shard", F.pmod(F.hash("text"), plan.shards)
    )
    texts_df.write.parquet(f"{work_dir.path}/shards", partitionBy="shard")
    shards_df = spark.read.schema(texts_df.schema).parquet(f"{work_dir.path}/shards")
    bucket_counts = _buckets_by_language(shards_df, f"{work_dir.path}/sizes", plan)

    frequent_since = np.full(plan.filter_slots, _NEVER_ACTIVE, np.int8)
    active_df = spark.createDataFrame([], _COUNTER_SCHEMA).limit(0)
    prev_step_dir = None
    step, end_step, finalized_dfs = 0, plan.shards, []
    is_frequent = F.expr(f"count >= {plan.min_count} OR n_words = 0")
    while step < end_step:
        filter_bc = spark.sparkContext.broadcast(frequent_since)
        step_dir = OwnedFolder(spark, f"{work_dir.path}/step-{step}")
        partial_df = _count_shard(
            shards_df.filter(F.col("shard") == step % plan.shards),
            filter_bc,
            step,
            plan,
            bucket_counts,
        )
        merged_df = (
            active_df.union(partial_df)
            .groupBy(*_BUCKET_KEY)
            .applyInArrow(_merge_bucket_counts, _COUNTER_SCHEMA)
        )
        step += 1
        is_active = F.col("since") > step - plan.shards
        counters_df = store(
            merged_df.filter(is_active | is_frequent), f"{step_dir.path}/counters"
        )
        filter_bc.destroy()
        if prev_step_dir:
            prev_step_dir.remove()
        active_df = counters_df.filter(is_active)
        prev_step_dir = step_dir

        frequent_df = counters_df.filter(is_frequent).select(
            *named_columns(**_PHRASE_KEY_EXPRS), "count", is_active.alias("goes_on")
        )
        frequent_df = store(frequent_df, f"{work_dir.path}/frequent-{step}")
        finalized_dfs.append(frequent_df.filter("NOT goes_on").drop("goes_on"))
        slots = _collect_filter_slots(
            frequent_df.filter(F.col("n_words").between(1, plan.max_words - 1)), plan
        )
        new_slots = slots[frequent_since[slots] == _NEVER_ACTIVE]
        if len(new_slots):
            frequent_since[new_slots], end_step = step, step + plan.shards
        log.info(
            "After %d of at least %d steps, about %d more phrases are frequent",
            step,
            end_step,
            len(new_slots),
        )
    phrases_df = store(reduce(DataFrame.union, finalized_dfs), f"{output_dir}/phrases")
    work_dir.remove()
    return phrases_df


def _buckets_by_language(
    texts_df: DataFrame, path: str, plan: CountingPlan
) -> dict[str, int]:
    """Return the bucket count for each language that needs more than one bucket."""
    sizes_df = store(
        texts_df.groupBy("lang").agg(*named_columns(size="sum(octet_length(text))")),
        path,
    )
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 1
    bucket_size = total_bytes / estimate_bucket_count(
        texts_df, total_bytes, plan.bucket_bytes
    )
    return {
        lang: math.ceil(size / bucket_size)
        for lang, size in sizes_df.filter(F.col("size") > bucket_size).collect()
    }


def _count_shard(
    shard_df: DataFrame,
    filter_bc: Broadcast,
    step: int,
    plan: CountingPlan,
    bucket_counts: dict[str, int],
) -> DataFrame:
    """Compute partial counts for the phrases active at this step, which have not yet been counted in this shard."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch, _MAX_SLICE_BYTES)
        ):
            index = _PhraseIndex(chunk["lang"], chunk["text"])
            for n_words, starts, since in index.activations(
                filter_bc.value, plan.max_words
            ):
                is_active = since > step - plan.shards
                if is_active.any():
                    yield from index.counters(
                        starts[is_active], n_words, since[is_active], bucket_counts
                    ).to_batches()

    return shard_df.select("lang", "text").mapInArrow(count_partition, _COUNTER_SCHEMA)


def _merge_bucket_counts(rows: pa.Table) -> pa.Table:
    """Sum the partial counts in one bucket so that each phrase appears once."""
    phrase_lists = pc.split_pattern(rows["phrases"].combine_chunks(), "\n")
    phrases = phrase_lists.flatten().dictionary_encode()
    counts = np.zeros(len(phrases.dictionary), np.int64)
    np.add.at(
        counts,
        phrases.indices.to_numpy(),
        np.repeat(rows["count"].to_numpy(), phrase_lists.value_lengths()),
    )
    group_indices, packed_phrases = _group_phrases(phrases.dictionary, counts)
    key_columns = {
        name: pa.repeat(rows[name][0], len(group_indices)) for name in _BUCKET_KEY
    }
    return pa.table(
        {**key_columns, "count": counts[group_indices], "phrases": packed_phrases}
    )


def _group_phrases(
    phrases: pa.Array, *key_columns: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack phrases with equal keys into rows. Return each row's first phrase index and newline-delimited phrases."""
    # Downcast the keys because NumPy uses a linear-time radix sort for narrow integers.
    key_columns = [
        column.astype(np.min_scalar_type(column.max())) for column in key_columns
    ]
    order = np.lexsort(key_columns[::-1])
    is_row_start = run_start_mask(*(column[order] for column in key_columns))
    is_row_start[::_PHRASES_PER_ROW] = True
    offsets = np.append(np.flatnonzero(is_row_start), len(order)).astype(np.int32)
    return order[is_row_start], pc.binary_join(
        pa.ListArray.from_arrays(offsets, phrases.take(order)), "\n"
    )


def _collect_filter_slots(frequent_df: DataFrame, plan: CountingPlan) -> np.ndarray:
    """Return the filter slots these phrases hash to, collected to the driver as a bitmap bounded by the filter size."""

    def compute_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _PhraseIndex(batch["lang"], batch["phrase"]).whole_hashes(
                plan.max_words
            )
            yield pa.record_batch({"slot": _hash_to_slot(hashes, plan.filter_slots)})

    slots_df = frequent_df.select("lang", "phrase").mapInArrow(
        compute_slots, "slot bigint"
    )
    bitmap_df = slots_df.groupBy(F.expr("slot div 64 AS row")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    )
    rows, bits = (column.to_numpy() for column in bitmap_df.toArrow().columns)
    row_idx, bit_idx = np.divmod(
        np.flatnonzero(
            np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
        ),
        64,
    )
    return 64 * rows[row_idx] + bit_idx


class _PhraseIndex:
    """Dictionary-encoded words of a slice of texts. Phrases are identified by the index of their first word."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        data, offsets = text_bytes(pc.ascii_lower(texts.cast(pa.string())))
        byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        self._words = words = Words(data, offsets, byte_classes == _LETTER)
        encoded_words = words.strings().dictionary_encode()
        encoded_langs = langs.cast(pa.string()).dictionary_encode()
        self._forms = encoded_words.dictionary
        self._codes = encoded_words.indices.to_numpy()
        self._langs = encoded_langs.dictionary
        self._lang_codes = np.repeat(encoded_langs.indices.to_numpy(), words.counts)
        self._form_hashes, self._lang_hashes = _hash_texts(self._forms), _hash_texts(
            self._langs
        )
        # Every text ends with a delimiter, so phrases never continue into the next text.
        self._continued = np.ones(len(words) + 1, bool)
        self._continued[
            np.searchsorted(words.starts, np.flatnonzero(byte_classes == _BREAK)) - 1
        ] = False

    def activations(
        self, frequent_since: np.ndarray, max_words: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the length, start indices and activation steps of the candidate phrases, for each length from 0.

        A phrase is a candidate if the filter marks all of its subphrases as frequent.
        """
        starts = np.arange(len(self._codes))
        since = np.zeros(len(self._codes), np.int8)
        hashes = self._lang_hashes[self._lang_codes]
        yield 0, starts, since
        yield 1, starts, since
        for prefix_len in range(1, max_words):
            hashes = self._extended(hashes, starts + prefix_len - 1)
            subphrase_since = np.maximum(
                since, frequent_since[_hash_to_slot(hashes, len(frequent_since))]
            )
            since = np.maximum(subphrase_since[:-1], subphrase_since[1:])
            candidates = np.flatnonzero(
                (since != _NEVER_ACTIVE)
                & (np.diff(starts) == 1)
                & self._continued[starts[:-1]]
            )
            starts = starts[candidates]
            since = since[candidates]
            hashes = hashes[candidates]
            yield prefix_len + 1, starts, since

    def counters(
        self,
        starts: np.ndarray,
        n_words: int,
        since: np.ndarray,
        bucket_counts: dict[str, int],
    ) -> pa.Table:
        unique_indices, counts = self._distinct(starts, n_words)
        starts = starts[unique_indices]
        since = since[unique_indices]
        lang_codes = self._lang_codes[starts]
        hashes, words = self._lang_hashes[lang_codes], []
        for offset in range(n_words):
            hashes = self._extended(hashes, starts + offset)
            words.append(self._forms.take(self._codes[starts + offset]))
        phrases = (
            pc.binary_join_element_wise(*words, " ")
            if words
            else pa.repeat("", len(unique_indices))
        )
        bucket_ids = _hash_to_slot(
            hashes,
            np.array([bucket_counts.get(lang, 1) for lang in self._langs.to_pylist()])[
                lang_codes
            ],
        )
        group_indices, packed_phrases = _group_phrases(
            phrases, lang_codes, since, bucket_ids, counts
        )
        int_columns = {
            "n_words": np.full(len(group_indices), n_words),
            "since": since[group_indices],
            "bucket": bucket_ids[group_indices],
        }
        int_columns = {
            name: column.astype(np.int32) for name, column in int_columns.items()
        }
        return pa.table(
            {
                "lang": self._langs.take(lang_codes[group_indices]),
                **int_columns,
                "count": counts[group_indices],
                "phrases": packed_phrases,
            }
        )

    def whole_hashes(self, max_words: int) -> np.ndarray:
        """Hash each text as a single phrase."""
        starts = self._words.offsets[:-1]
        lengths = self._words.counts
        hashes = self._lang_hashes[self._lang_codes[starts]]
        for offset in range(max_words):
            hashes[lengths > offset] = self._extended(
                hashes[lengths > offset], starts[lengths > offset] + offset
            )
        return hashes

    def _distinct(
        self, starts: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an index into ``starts`` and the occurrence count for each distinct phrase."""
        keys = self._lang_codes[starts].astype(np.int64)
        for offset in range(n_words):
            # Re-encode the prefixes as dense ids if appending another word would overflow the key.
            if keys.max() >= np.iinfo(np.int64).max // len(self._forms):
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(self._forms) + self._codes[starts + offset]
        order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        return order[run_starts], np.diff(run_starts, append=len(keys))

    def _extended(self, hashes: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        return splitmix64(hashes) + self._form_hashes[self._codes[word_indices]]


def _hash_texts(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _hash_to_slot(hashes: np.ndarray, n_slots: int | np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(n_slots)).view(np.int64)
