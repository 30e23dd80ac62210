from __future__ import annotations

import logging
import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stintworks.llm import neighbours
from stintworks.llm.hilbert import hilbert_keys
from stintworks.llm.neighbours import SearchSettings, find_nearest_neighbours
from tests.llm.corpora import add_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def search(spark, points: np.ndarray, **settings):
    vectors_df = table(spark, enumerate(points.tolist()))
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, SearchSettings(**settings)
    ).collect()


def recall(points: np.ndarray, rows) -> float:
    expected = set()
    for query_id in range(0, len(points), 20):
        nearest_ids = np.argsort(
            np.linalg.norm(points - points[query_id], axis=1), kind="stable"
        )
        expected |= {
            (query_id, vec_id) for vec_id in nearest_ids[nearest_ids != query_id][:10]
        }
    assert len(rows) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(expected)


def test_meets_recall_target_for_queries_outside_calibration_sample(spark):
    points = np.random.default_rng(1).standard_normal((3000, 48))
    points[1000:2000] = points[1000]
    rows = search(spark, points, calibration_queries=50, block_values=40 * 48)
    assert recall(points, rows) >= 0.9
    distances = [math.dist(points[row.query_id], points[row.vec_id]) for row in rows]
    assert [row.score for row in rows] == pytest.approx(distances)
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert [row.vec_id for row in sorted(rows) if row.query_id == 1500] == list(
        range(1000, 1010)
    )


def test_low_intrinsic_dimensionality_uses_narrow_windows(spark, caplog):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((4000, 3)) @ rng.standard_normal((3, 32))
    with caplog.at_level(logging.INFO, "stintworks.llm.neighbours"):
        assert recall(points, search(spark, points, calibration_queries=50)) >= 0.9
    assert caplog.records[-1].args[0] < 50


@pytest.mark.parametrize("window", [1, 2, 7, 100])
def test_block_search_covers_exact_window_bounds(monkeypatch, window):
    monkeypatch.setattr(neighbours, "_VECTORS_PER_PRODUCT", 7)
    points = np.random.default_rng(3).integers(0, 4, (81, 2)).astype(float)
    ids = np.arange(81)
    # Vectors have ranks 0 to 39, and there is one query at each rank from 0 to 40.
    ranks = np.where(ids < 40, ids, ids - 40)
    block = pa.table(
        {"is_query": ids >= 40, "id": ids, "vector": points.tolist(), "rank": ranks}
    )
    block = block.take(ids[::-1].copy())
    result = neighbours._search_block(block, 3, window)

    def find_nearest_in_window(query_id):
        candidate_ids = range(
            max(ranks[query_id] - window, 0), min(ranks[query_id] + window, 40)
        )
        return sorted(
            candidate_ids,
            key=lambda vec_id: (
                ((points[query_id] - points[vec_id]) ** 2).sum(),
                vec_id,
            ),
        )[:3]

    expected = [
        (query_id, vec_id)
        for query_id in range(40, 81)
        for vec_id in find_nearest_in_window(query_id)
    ]
    assert (
        list(zip(result["query_id"].to_pylist(), result["vec_id"].to_pylist()))
        == expected
    )


def test_ignores_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (4, [1.0, 0.0]),
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = add_conflicting_columns(
        table(spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(edge_cases, 10)]),
        "rank",
        "id",
    )
    rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    ).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 4, 0.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_df = table(
        spark, [(1, [1.0]), (2, [2.0]), (3, [4.0]), (4, [1.0, 0.0]), (5, [1.0, 3.0])]
    )
    rows = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id IN (1, 4)"),
        settings=SearchSettings(curves=1),
    ).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 2, 1.0), (1, 2, 3, 3.0), (4, 1, 5, 3.0)]


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates_or_queries(spark, n_vectors, n_queries):
    vectors_df, queries_df = (
        table(spark, [(1, [1.0, 2.0])] * count) for count in (n_vectors, n_queries)
    )
    result_df = find_nearest_neighbours(vectors_df, queries_df)
    assert result_df.collect() == []
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}
