"""Approximate nearest neighbour search on shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

Each of several Hilbert curves defines a locality-preserving order of the vectors, which Spark ranks using range
partitioning. A query's candidates are the vectors within a window of ranks around its own key on any curve. They are
reranked by exact distance within their block. The curves are searched sequentially and each one's hits are merged into
a running top k, so the cluster holds only one shuffled copy of the vectors regardless of the number of curves.

The required window size depends on the data, so it is calibrated: a bounded sample of the queries is searched by brute
force, and the window is sized to reach the target recall on that sample. Vectors with low intrinsic dimensionality need
only a small fraction of each curve, while vectors spread evenly over many dimensions need a large one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.arrays import expand_counts
from stintworks.llm.frames import store
from stintworks.llm.hilbert import HilbertCurves
from stintworks.partitioning import allow_skew_split
from stintworks.sources.scratch import scratch_folder, new_scratch_path

log = logging.getLogger(__name__)

_QUERY_BATCH_SIZE = 128
_VECTORS_PER_PRODUCT = 2048
_PAIR_BATCH_SIZE = 4096
_HITS_SCHEMA = "query_id long, vec_id long, score double"
_EMPTY_HITS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
).empty_table()


@dataclass(frozen=True)
class SearchSettings:
    """Index parameters, sample sizes and task size limits for the search.

    The curves are fitted on ``fit_rows`` vectors and the window is calibrated on ``calibration_queries`` queries. All
    vectors are indexed. A task holds at most ``block_values`` vector components, and about as many query components.
    """

    curves: int = 8
    dimensions: int = 10
    target_recall: float = 0.96
    min_window: int = 32
    fit_rows: int = 4096
    calibration_queries: int = 256
    block_values: int = 1 << 22
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The score is the Euclidean distance in
    double precision. Ranks start at 1, and ties are broken by the smaller id. A query never matches the vector with its
    own id, and matches all other vectors if there are at most ``k``.

    Rows are skipped if the id is null, or the vector is null, all zeros or has a null or non-finite component. Vectors
    of different lengths are searched separately. For duplicate ids, the minimum vector is used. Empty input produces
    empty output.
    """
    spark = vectors.sparkSession
    with scratch_folder(spark, "neighbours") as folder:
        indexes = _build_indexes(vectors, queries, settings, folder)
        results = [
            _search_index(index, k, settings, f"{folder}/search-{dim}")
            for dim, index in indexes.items()
        ]
        return (
            store(reduce(DataFrame.union, results), new_scratch_path(spark, "nearest"))
            if results
            else _empty_result(vectors)
        )


def _empty_result(rows: DataFrame) -> DataFrame:
    return rows.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double"
    ).limit(0)


def _search_index(
    index: DataFrame, k: int, settings: SearchSettings, folder: str
) -> DataFrame:
    window = _calibrate_window(index, k, settings)
    block_size = _choose_block_size(index, window, settings.block_values)
    assignments = _assign_blocks(index, window, block_size)
    queries_by_block = assignments.filter("is_query").groupBy("curve", "block")
    copies = store(
        queries_by_block.agg(F.ceil(F.count("*") / block_size).alias("copies")),
        f"{folder}/copies",
    )
    top_k = _empty_result(index)
    for curve in range(settings.curves):
        hits = _search_blocks(
            assignments.filter(F.col("curve") == curve), copies, k, window
        )
        top_k = store(
            _top_k_per_query(hits.union(top_k.drop("rank")), k),
            f"{folder}/best-{curve}",
        )
    return top_k


def _build_indexes(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings, path: str
) -> dict[int, DataFrame]:
    """Store the valid vectors and queries with their curve ``ranks``, one index per vector length in both inputs."""
    with scratch_folder(vectors.sparkSession, "curves") as folder:
        valid_points = store(
            _filter_valid_vectors(vectors, is_query=False).union(
                _filter_valid_vectors(queries, is_query=True)
            ),
            f"{folder}/points",
        )
        dims = valid_points.groupBy(F.size("vector")).agg(
            F.expr("min(is_query) != max(is_query) AS has_both")
        )
        indexes = {}
        for dim, _ in dims.filter("has_both").collect():
            points = valid_points.filter(F.size("vector") == dim)
            sample = _to_matrix(
                _sample_points(points.filter("NOT is_query"), settings.fit_rows)[
                    "vector"
                ]
            )
            curves = HilbertCurves.fit(
                sample, settings.curves, settings.dimensions, settings.seed
            )
            ranked = points.join(
                _compute_curve_ranks(points, curves, f"{folder}/{dim}"),
                ["is_query", "id"],
            )
            indexes[dim] = store(ranked, f"{path}/index-{dim}")
        return indexes


def _filter_valid_vectors(rows: DataFrame, is_query: bool) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        rows.filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy(
            F.lit(is_query).alias("is_query"), F.col("vec_id").cast("long").alias("id")
        )
        .agg(F.min("embedding").alias("vector"))
    )


def _sample_points(points: DataFrame, size: int) -> pa.Table:
    return points.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()


def _compute_curve_ranks(
    points: DataFrame, curves: HilbertCurves, folder: str
) -> DataFrame:
    """Count the vectors that precede each point on each curve. Queries sort before vectors with the same key."""

    @F.arrow_udf("array<bigint>")
    def curve_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            keys = curves.keys(_to_matrix(vectors))
            yield pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
            )

    keyed = points.select(
        "is_query", "id", F.posexplode(curve_keys("vector")).alias("curve", "key")
    )
    running_window = "OVER (PARTITION BY part ORDER BY curve, key, is_query DESC, id ROWS UNBOUNDED PRECEDING)"
    local_ranks = (
        store(keyed, f"{folder}/keys")
        .repartitionByRange("curve", "key", F.desc("is_query"), "id")
        .selectExpr("*", "spark_partition_id() AS part", "IF(is_query, 0, 1) AS counts")
        .selectExpr(
            "is_query",
            "id",
            "curve",
            "part",
            f"sum(counts) {running_window} - counts AS place",
        )
    )
    local_ranks = store(local_ranks, f"{folder}/ranges")
    partition_sizes = dict(
        local_ranks.groupBy("part").agg(F.count_if(~F.col("is_query"))).collect()
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(part, 0) for part in range(max(partition_sizes) + 1)),
            initial=0,
        )
    )
    n_vectors = offsets[-1] // len(curves.shifts)
    rank = (
        F.lit(np.array(offsets))[F.col("part")]
        + F.col("place")
        - F.col("curve").cast("long") * n_vectors
    )
    ranks_by_curve = F.sort_array(F.collect_list(F.struct("curve", rank.alias("rank"))))
    return local_ranks.groupBy("is_query", "id").agg(
        ranks_by_curve["rank"].alias("ranks")
    )


def _calibrate_window(index: DataFrame, k: int, settings: SearchSettings) -> int:
    """Return the number of ranks to search on either side of a query to reach the target recall on a query sample."""
    sample = _sample_points(
        index.filter("is_query"), settings.calibration_queries
    ).select(["id", "vector"])
    vectors = index.filter("NOT is_query")

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(sample, pa.table(batch), k).to_batches()

    ground_truth = _top_k_per_query(
        vectors.select("id", "vector").mapInArrow(brute_force_search, _HITS_SCHEMA), k
    )
    min_window_expr = "array_min(zip_with(origins, ranks, (origin, rank) -> greatest(origin - rank, rank - origin + 1)))"
    min_windows_df = (
        ground_truth.join(vectors.selectExpr("id AS vec_id", "ranks"), "vec_id")
        .join(
            index.filter("is_query").selectExpr("id AS query_id", "ranks AS origins"),
            "query_id",
        )
        .selectExpr(f"{min_window_expr} AS reach")
    )
    min_windows = np.array([row.reach for row in min_windows_df.collect()] or [0])
    window = max(
        int(np.quantile(min_windows, settings.target_recall, method="higher")),
        settings.min_window,
        k + 1,
    )
    log.info(
        "Searching %d ranks either way; recall on the sampled queries is %.3f",
        window,
        np.mean(min_windows <= window),
    )
    return window


def _choose_block_size(index: DataFrame, window: int, block_values: int) -> int:
    """Size blocks to the window, so that a query overlaps about three, subject to the task size limit."""
    dim = index.select(F.size("vector")).first()[0]
    return max(1, min(max(window, _VECTORS_PER_PRODUCT), block_values // dim))


def _assign_blocks(index: DataFrame, window: int, block_size: int) -> DataFrame:
    """Split each curve into blocks by rank. Assign a vector to one block, and a query to all its window overlaps."""
    exploded = index.selectExpr(
        "is_query", "id", "vector", "posexplode(ranks) AS (curve, rank)"
    )
    query_blocks = f"sequence(greatest(rank - {window}, 0) DIV {block_size}, (rank + {window - 1}) DIV {block_size})"
    return exploded.selectExpr(
        "*",
        f"explode(IF(is_query, {query_blocks}, array(rank DIV {block_size}))) AS block",
    )


def _search_blocks(
    assignments: DataFrame, copies: DataFrame, k: int, window: int
) -> DataFrame:
    """Search each block. To limit skew, replicate hot blocks and salt their queries across the replicas."""
    salted = allow_skew_split(assignments.join(copies, ["curve", "block"])).selectExpr(
        "*",
        "explode(IF(is_query, array(pmod(xxhash64(id), copies)), sequence(0, copies - 1))) AS copy",
    )

    def search_block(block):
        return _search_block(block, k, window)

    return salted.groupBy("curve", "block", "copy").applyInArrow(
        search_block, _HITS_SCHEMA
    )


def _search_block(block: pa.Table, k: int, window: int) -> pa.Table:
    """Scan a block in rank order, comparing each chunk of vectors only with the queries whose windows overlap it."""
    block = block.sort_by("rank")
    queries = block.filter(block["is_query"])
    vectors = block.filter(pc.invert(block["is_query"]))
    query_ranks = queries["rank"].to_numpy()
    vector_ranks = vectors["rank"].to_numpy()
    top_k = _EMPTY_HITS
    for start in range(0, len(vectors), _VECTORS_PER_PRODUCT):
        end = min(start + _VECTORS_PER_PRODUCT, len(vectors))
        query_start, query_end = np.searchsorted(
            query_ranks,
            [vector_ranks[start] - window, vector_ranks[end - 1] + window],
            "right",
        )
        top_k = _top_k_arrow(
            pa.concat_tables(
                [
                    top_k,
                    _exact_knn(
                        queries[query_start:query_end], vectors[start:end], k, window
                    ),
                ]
            ),
            k,
        )
    return top_k


def _exact_knn(
    queries: pa.Table, vectors: pa.Table, k: int, window: int | None = None
) -> pa.Table:
    """Return each query's exact ``k`` nearest vectors, considering only ranks within its ``window`` if one is given."""
    if not len(vectors):
        return _EMPTY_HITS
    hits = [_EMPTY_HITS]
    vector_ids = vectors["id"].to_numpy()
    matrix = _to_matrix(vectors["vector"])
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids, points = batch["id"].to_numpy(), _to_matrix(batch["vector"])
        eligible = query_ids[:, None] != vector_ids
        if window is not None:
            rank_offsets = (
                vectors["rank"].to_numpy() - batch["rank"].to_numpy()[:, None]
            )
            eligible &= (rank_offsets >= -window) & (rank_offsets < window)
        query_idx, vector_idx = _select_candidates(points, matrix, eligible, k)
        chunks = np.array_split(
            np.arange(len(query_idx)), len(query_idx) // _PAIR_BATCH_SIZE + 1
        )
        scores = np.concatenate(
            [
                np.linalg.norm(
                    points[query_idx[chunk]] - matrix[vector_idx[chunk]], axis=1
                )
                for chunk in chunks
            ]
        )
        hits.append(
            _top_k_arrow(
                pa.table(
                    [query_ids[query_idx], vector_ids[vector_idx], scores],
                    schema=_EMPTY_HITS.schema,
                ),
                k,
            )
        )
    return pa.concat_tables(hits)


def _top_k_arrow(hits: pa.Table, k: int) -> pa.Table:
    hits = hits.sort_by(
        [(column, "ascending") for column in ("query_id", "score", "vec_id")]
    )
    _, rank = expand_counts(
        np.unique(hits["query_id"].to_numpy(), return_counts=True)[1]
    )
    return hits.filter(rank < k)


def _select_candidates(
    points: np.ndarray, matrix: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that may be in the top ``k``, using a matrix product with a margin for rounding error."""
    squared_norms = (points**2).sum(axis=1)[:, None] + (matrix**2).sum(axis=1)
    approx_sq_dists = np.where(eligible, squared_norms - 2 * points @ matrix.T, np.inf)
    margin = 1e-10 * squared_norms
    kth = min(k, len(matrix)) - 1
    return np.nonzero(
        eligible
        & (
            approx_sq_dists - margin
            <= np.partition(approx_sq_dists + margin, kth, axis=1)[:, kth, None]
        )
    )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    rank = F.expr("dense_rank() OVER (PARTITION BY query_id ORDER BY score, vec_id)")
    return (
        hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
