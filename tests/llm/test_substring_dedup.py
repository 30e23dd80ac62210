from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from stintworks.llm import substring_dedup
from stintworks.llm.substring_dedup import remove_repeated_substrings
from stintworks.llm.suffix_tree import WordTree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    add_conflicting_columns,
    words,
)


def brute_force_dedup(ids, texts, window: int) -> Counter:
    doc_tokens = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    doc_ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in doc_tokens
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    rows = Counter()
    for doc_id, tokens, ngrams in zip(ids, doc_tokens, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        rows[
            doc_id,
            len(tokens),
            len(removed),
            deduped_text,
            tuple((run[0], run[-1] + 1) for run in runs),
        ] += 1
    return rows


def collect_results(df) -> Counter:
    return Counter((*row[:4], tuple(map(tuple, row.repeats))) for row in df.collect())


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)

    def add_context(passage):
        return [
            *words(rng, rng.randint(0, 60)),
            f"<{rng.random()}",
            *passage,
            f">{rng.random()}",
        ]

    passages = {length: words(rng, length) for length in (8, 34, 35, 36, 120)}
    original = words(rng, 8000)
    repeated = words(rng, 40)
    doc_tokens = [
        *(
            add_context(passage) + words(rng, rng.randint(0, 50))
            for passage in passages.values()
            for _ in range(25)
        ),
        *(
            add_context(passage)
            for passage in (words(rng, length) for length in range(30, 45))
            for _ in range(2)
        ),
        *(rng.choices("ab", weights=(9, 1), k=300) for _ in range(4)),
        *(
            original,
            replace_random_words(rng, original, 150),
            add_context(repeated) + add_context(repeated),
            ["ho"] * 35,
            ["hi"] * 36,
        ),
    ]
    return [
        rng.choice([" ", "\n", " \t "]).join(tokens) for tokens in doc_tokens
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(35, 16 << 20), (35, 3000), (6, 3000), (1, 16 << 20)]
)
def test_dedup_matches_brute_force_regardless_of_partitioning(
    spark, texts, window, bucket_bytes
):
    result = remove_repeated_substrings(
        make_documents(spark, texts), window, bucket_bytes
    )
    assert collect_results(result) == brute_force_dedup(
        range(len(texts)), texts, window
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    ids = [None, None, 1, 1, 2, 2]
    doc_texts = ["a b c d", "x a b c", "p q r", "p q r", "y y a b c", "Z A B C"]
    docs = add_conflicting_columns(
        make_documents(spark, doc_texts, ids), "spans", "n_words", "row_id"
    )
    assert collect_results(remove_repeated_substrings(docs, 3)) == brute_force_dedup(
        ids, doc_texts, 3
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []


def test_longer_prefixes_reduce_skew_from_boilerplate(spark):
    rng = random.Random(2)
    boilerplate = words(rng, 18)
    doc_texts = [
        " ".join(words(rng, 20) + boilerplate + words(rng, 20)) for _ in range(300)
    ]
    batch = pa.record_batch(
        {"row_id": range(300), "row_hash": range(300), "text": doc_texts}
    )

    def max_group_size(frequent_prefixes):
        suffixes = substring_dedup._build_suffix_entries(
            batch, substring_dedup._PartitionPlan(35, frequent_prefixes, 1)
        )
        return max(Counter(suffixes["prefix"].to_pylist()).values())

    assert max_group_size(np.zeros(0, np.uint64)) > 50
    assert (
        max_group_size(
            substring_dedup._find_frequent_prefixes(
                make_documents(spark, doc_texts), 35, 100
            )
        )
        < 20
    )


def test_nodes_group_rows_by_common_prefix_at_each_depth():
    tree = WordTree(
        np.array([[1, 2, 3], [4, 0, 0], [1, 2, 4], [1, 0, 0], [4, 0, 0]], np.int32)
    )
    sizes = [
        np.bincount(nodes)[nodes].tolist() for nodes in map(tree.nodes_at, range(4))
    ]
    assert sizes == [[5, 5, 5, 5, 5], [3, 2, 3, 3, 2], [2, 1, 2, 1, 1], [1, 1, 1, 1, 1]]
