from __future__ import annotations

import pytest

from stintworks.llm import id_filters


@pytest.mark.parametrize("words", [1, id_filters.BITMAP_WORDS])
def test_semi_and_anti_joins_are_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(id_filters, "BITMAP_WORDS", words)
    df = spark.range(-50, 251).selectExpr("CAST(nullif(id, 250) AS INT) AS id")
    ids_df = spark.range(0, 1000, 2).union(spark.range(1))
    matched_ids = [
        row.id for row in id_filters.semi_join_ids(df, ids_df, "id").collect()
    ]
    unmatched_ids = [
        row.id for row in id_filters.anti_join_ids(df, ids_df, "id").collect()
    ]
    assert sorted(matched_ids) == list(range(0, 250, 2))
    assert sorted(matched_ids + unmatched_ids, key=str) == sorted(
        [None, *range(-50, 250)], key=str
    )
