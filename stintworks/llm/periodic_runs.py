"""Detect and collapse periodic runs, such as a phrase repeated many times in a row.

When a text is aligned with itself, a run of period ``q`` is a contiguous sequence of matches on the diagonal at lag
``q``. A single pass over the words tracks the length of every active diagonal. Each earlier occurrence of a word adds a
match to the diagonal at its lag. A diagonal that gets no match ends, and is emitted immediately if it is long enough.

The match table is kept sparse without missing any runs. A run repeats its period several times, so for a power of two
``w``, a lag in ``(w / 2, w]`` only needs tracking where ``w`` consecutive words match. In addition, only the nearest
such occurrence can give a *smallest* period. Each word therefore extends at most one diagonal per power of two, and
usually none, so a text consisting of one repeated word is no slower to process than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stintworks.llm.arrays import to_list_array, run_start_mask
from stintworks.llm.frames import map_texts
from stintworks.llm.words import Words

_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least ``min_words`` words and ``min_repeats`` repetitions of its period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("A run must have its period at least three times")

    def shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)


def collapse_runs(
    docs: DataFrame,
    thresholds: RunThresholds = RunThresholds(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, all periodic ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of words, reported with
    its smallest period. Runs may overlap or nest, and are sorted by ``start`` (a zero-based word index), then by
    ``period``. Collapsing drops every word that falls after the first period of any run, and joins the remaining words
    with single spaces.

    A null or blank text has no words and collapses to an empty string. Runtime is roughly linear in text length.
    Duplicate rows are preserved, ``keep`` columns may be null, and a ``keep`` column with the same name as a result
    column is replaced. Empty input produces empty output.
    """
    return map_texts(
        docs,
        lambda: lambda texts: _collapse_batch(texts, thresholds),
        _RESULT_SCHEMA,
        keep,
    )


def _collapse_batch(texts: pa.Array, thresholds: RunThresholds):
    words = Words.between_spaces(texts)
    tokens = words.strings()
    doc_indices = words.owners()
    matches = _find_context_matches(
        tokens.dictionary_encode().indices.to_numpy(),
        doc_indices,
        words.counts,
        thresholds,
    )
    starts, periods, ends = (
        np.array(sorted(_iter_periodic_runs(matches, thresholds)), np.int64)
        .reshape(-1, 3)
        .T
    )

    drop_starts, drop_ends = (
        np.bincount(bounds, minlength=len(words) + 1)
        for bounds in (starts + periods, ends)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    fields = [starts - words.offsets[doc_indices[starts]], ends - starts, periods]
    return (
        words.counts,
        to_list_array(
            pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
            doc_indices[starts],
            len(texts),
        ),
        pc.binary_join(
            to_list_array(tokens.filter(keep_mask), doc_indices[keep_mask], len(texts)),
            " ",
        ),
    )


def _find_context_matches(
    token_ids: np.ndarray,
    doc_indices: np.ndarray,
    word_counts: np.ndarray,
    thresholds: RunThresholds,
) -> np.ndarray:
    """Return rows of (word position, lag to an earlier occurrence, shared context width), sorted by position.

    A word's context is the n-gram that ends with it. As in prefix doubling, each round doubles the width and identifies
    the contexts that repeat within their text by the ids of their two halves, so hash collisions cannot occur.
    """
    match_chunks = [np.zeros((0, 3), np.int64)]
    positions = np.arange(len(token_ids))
    keys = doc_indices << 32 | token_ids
    width = 1
    while len(positions):
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        is_first = run_start_mask(keys[order])
        match_positions = positions[~is_first]
        lags = np.diff(positions, prepend=0)[~is_first]
        in_band = (2 * lags > width) & (lags <= width)
        match_chunks.append(
            np.column_stack(
                [match_positions[in_band], lags[in_band], np.full(in_band.sum(), width)]
            )
        )

        is_repeated = ~(is_first & np.append(is_first[1:], True))
        context_ids = np.zeros(len(token_ids), np.int64)
        context_ids[positions[is_repeated]] = np.cumsum(is_first)[is_repeated]
        positions = width + np.flatnonzero(
            (context_ids[width:] > 0) & (context_ids[:-width] > 0)
        )
        positions = positions[
            (doc_indices[positions] == doc_indices[positions - width])
            & (word_counts[doc_indices[positions]] > thresholds.min_repeats * width)
        ]
        keys = context_ids[positions] << 32 | context_ids[positions - width]
        width = 2 * width
    matches = np.concatenate(match_chunks)
    return matches[np.argsort(matches[:, 0], kind="stable")]


def _iter_periodic_runs(
    matches: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, period and end of each run as soon as the scan passes its end."""
    lengths_by_lag: dict[int, int] = {}
    end = 0
    for position, occurrences in chain(
        groupby(zip(*matches.T.tolist()), itemgetter(0)), [(-1, ())]
    ):
        active = lengths_by_lag if position == end else {}
        extended = {
            lag: active.pop(lag, width - 1) + 1 for _, lag, width in occurrences
        }
        for lag, length in lengths_by_lag.items():
            if length + lag >= thresholds.shortest(lag):
                yield end - length - lag, lag, end
        lengths_by_lag, end = extended, position + 1
