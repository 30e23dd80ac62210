from __future__ import annotations

import random
import re

import pytest

from stintworks.llm.periodic_runs import RunThresholds, collapse_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    add_conflicting_columns,
    words,
)


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def reference_runs(
    sequence: list[str], rule: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by brute force over all starts and periods."""
    runs = []
    for start in range(len(sequence)):
        for period in range(1, (len(sequence) - start) // rule.min_repeats + 1):
            if start and sequence[start - 1] == sequence[start - 1 + period]:
                continue
            end = start + period
            while end < len(sequence) and sequence[end] == sequence[end - period]:
                end += 1
            if end - start >= rule.shortest(period):
                segment = sequence[start:end]
                if not any(
                    segment[shift:] == segment[:-shift] for shift in range(1, period)
                ):
                    runs.append((start, end - start, period))
    return runs


def reference_collapse(sequence: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(sequence) if i not in dropped_indices)


def random_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate a random word sequence of nested repeats, some of them truncated."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in random_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(len(unit), 5 * len(unit))] + rng.choices(
        "abc", k=rng.randint(0, 1)
    )


def collect_runs(spark, texts, rule=RunThresholds()):
    rows = collapse_runs(make_documents(spark, texts), rule).collect()
    return [(row.n_words, list(map(tuple, row.runs)), row.collapsed) for row in rows]


def test_run_collapses_to_first_period(spark):
    texts = [
        "go box now box now box now box now box please",
        "no no no no no",
        "No no no no no no\nno",
    ]
    assert collect_runs(spark, texts) == [
        (11, [(1, 9, 2)], "go box now please"),
        (5, [], "no no no no no"),
        (7, [(1, 6, 1)], "No no"),
    ]


@pytest.mark.parametrize(
    "rule",
    [RunThresholds(), RunThresholds(min_words=1, min_repeats=3), RunThresholds(20, 5)],
)
def test_runs_match_brute_force(spark, rule):
    rng = random.Random(1)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    sequences = [
        *(random_nested_repeats(rng, depth) for depth in (1, 2, 3) for _ in range(80)),
        *(rng.choices("ab", k=rng.randint(0, 90)) for _ in range(150)),
        *(
            (words(rng, period) * 5)[: 4 * period + offset]
            for period in range(1, 70)
            for offset in (-1, 0)
        ),
        *[["same"] * 3] * 4,
        list(fibonacci[-1]),
    ]
    expected = [
        (len(seq), runs := reference_runs(seq, rule), reference_collapse(seq, runs))
        for seq in sequences
    ]
    assert collect_runs(spark, map(" ".join, sequences), rule) == expected
    assert sum(len(runs) > 1 for _, runs, _ in expected) > 3


def test_finds_full_runs_in_very_long_texts(spark):
    unit = [f"w{i}" for i in range(30_000)]
    texts = ["be " * 200_000, " ".join(unit * 4), ("a " * 999 + "b ") * 100]
    single_word, long_period, nested = collect_runs(spark, texts)
    assert single_word == (200_000, [(0, 200_000, 1)], "be")
    assert long_period == (120_000, [(0, 120_000, 30_000)], " ".join(unit))
    assert (
        nested[1][:3] == [(0, 999, 1), (0, 100_000, 1000), (1000, 999, 1)]
        and nested[2] == "a b"
    )


def test_returns_result_for_every_edge_case_row(spark):
    texts = EDGE_CASE_TEXTS * 2
    docs = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "runs", "collapsed", "label"
    )
    rows = collapse_runs(docs, keep=docs.columns).collect()
    expected = [
        reference_collapse(split_words(text), reference_runs(split_words(text)))
        for text in texts
    ]
    assert [(row.text, row.label, row.collapsed) for row in rows] == list(
        zip(texts, ["mine"] * len(texts), expected)
    )
    assert collect_runs(spark, []) == [] and collect_runs(spark, [None]) == [
        (0, [], "")
    ]


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three times"):
        RunThresholds(min_repeats=2)
