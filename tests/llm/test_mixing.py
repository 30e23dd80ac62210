from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from itertools import accumulate

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stintworks.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.corpora import add_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 9000 THEN 'web' WHEN id < 11000 THEN 'books' WHEN id < 11500 THEN 'spam' END"
    return spark.range(12_000).selectExpr(
        "id AS doc_id", "'nine long' AS text", f"{source_expr} AS source"
    )


def test_mix_meets_target_shares_with_poisson_copy_counts(docs):
    rates_df = compute_source_rates(
        docs, {"web": 2, "books": 1, None: 1, "absent": 5}, epochs=2
    )
    assert {row.source: row.rate for row in rates_df.collect()} == pytest.approx(
        {"web": 4 / 3, "books": 3, None: 12, "spam": 0}
    )
    rows = mix_sources(docs, rates_df).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 12_000, "books": 6000, None: 6000}, rel=0.04
    )
    copy_counts = np.bincount([row.doc_id for row in rows])[9000:11000]
    assert copy_counts.var() == pytest.approx(3, rel=0.12)
    assert len({(row.doc_id, row.copy_number) for row in rows}) == len(rows)
    assert abs(np.corrcoef(range(len(rows)), [row.doc_id for row in rows])[0, 1]) < 0.03


def spark_hash(*values: bytes) -> int:
    """Reproduce Spark's xxhash64, which starts with seed 42 and uses each hash as the seed for the next value."""
    return reduce(lambda seed, value: xxh64_intdigest(value, seed), values, 42)


def test_copies_and_order_match_per_document_reference_sampling(spark, docs):
    rates = {"web": 0.4, "books": 2.5, "spam": 0.0, None: 9.0}
    seed = 7
    expected = []
    for doc_id, text, source in docs.collect():
        doc_hash = spark_hash(
            doc_id.to_bytes(8, "little"), text.encode(), seed.to_bytes(4, "little")
        )
        probability = ((doc_hash >> 12) + 0.5) / 2**52
        copy_number = 0
        while (
            probability := probability
            - math.exp(-rates[source])
            * rates[source] ** copy_number
            / math.factorial(copy_number)
        ) > 0:
            shuffle_key = spark_hash(
                doc_hash.to_bytes(8, "little"), copy_number.to_bytes(8, "little")
            )
            expected.append(
                (
                    doc_id,
                    text,
                    source,
                    copy_number,
                    (shuffle_key + 2**63) % 2**64 - 2**63,
                )
            )
            copy_number += 1
    mixed_df = mix_sources(
        docs,
        spark.createDataFrame(list(rates.items()), "source string, rate double"),
        seed,
    )
    assert list(map(tuple, mixed_df.collect())) == sorted(
        expected, key=lambda row: row[-1]
    )


def test_result_depends_on_seed_but_not_partitioning(docs):
    rates_df = compute_source_rates(docs)
    assert rates_df.filter("source = 'books'").first().target_share == pytest.approx(
        2 / (18**0.5 + 2 + 1 + 1)
    )
    baseline = mix_sources(docs, rates_df).collect()
    assert baseline == mix_sources(docs.repartition(5), rates_df).collect()
    assert baseline != mix_sources(docs, rates_df, seed=1).collect()


def test_samples_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "x" * 1999, "b"),
        (2, "x" * 1999, "b"),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "rate",
        "row",
        "size",
        "copy_number",
    )
    mixed_rows = mix_sources(
        docs, compute_source_rates(docs, {None: 1, "a": 1, "b": 6}, epochs=8)
    ).collect()
    copy_counts = Counter(row.source for row in mixed_rows)
    assert (copy_counts[None], copy_counts["a"]) == pytest.approx(
        (4002, 4002), rel=0.06
    )
    assert sum(row.source == "b" and row.copy_number == 0 for row in mixed_rows) == 2
    assert len({row.shuffle_key for row in mixed_rows}) == len(mixed_rows)
    assert sorted(row.copy_number for row in mixed_rows if row.source == "a") == list(
        range(copy_counts["a"])
    )
    assert {(row.rate, row.row, row.size) for row in mixed_rows} == {
        ("mine", "mine", "mine")
    }


def test_heavily_duplicated_rows_are_sampled_independently(spark):
    columns = (
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "'text' AS text",
        "IF(id % 3 = 0, 'hot', 'rest') AS source",
    )
    docs = spark.range(9000).selectExpr(*columns, "map('tag', 1) AS tags")
    rates_df = compute_source_rates(docs, {"hot": 1, "rest": 1})
    rows = mix_sources(docs, rates_df).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"hot": 4500, "rest": 4500}, rel=0.05
    )
    assert len({row.shuffle_key for row in rows}) == len(rows)
    assert rows == mix_sources(docs.repartition(5), rates_df).collect()


def test_empty_input_or_weights_return_no_rows_and_negative_weights_raise(spark, docs):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert mix_sources(empty_df, compute_source_rates(empty_df)).collect() == []
    assert mix_sources(docs, compute_source_rates(docs, {})).collect() == []
    with pytest.raises(ValueError):
        compute_source_rates(docs, {"web": -1})


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1, 17.5, 5000])
def test_poisson_quantile_inverts_cdf(mean):
    cdf = list(
        accumulate(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(6000)
        )
    )
    probabilities = np.random.default_rng(1).uniform(size=500)
    assert (
        poisson_quantile(probabilities, mean).tolist()
        == np.searchsorted(cdf, probabilities).tolist()
    )
