"""Distributed exact set-similarity join within each region.

A region too large for one task is partitioned around sampled pivots into Voronoi cells, each extended with replicas of
the sets in its boundary window, plus an outer region that is partitioned recursively. A region that fits in one task
runs the same recursion locally. Regions that pivots cannot shrink are split into blocks, and every pair of blocks that
could contain a match is joined as a tile.

A set is a *host* in a region if it could match a set of its own size there. The smaller set of a matching pair is
always a host, so non-hosts only need to be compared with hosts. Pages that share a template but too little else to
match are not hosts in the template's region, so they are never compared with each other, however many there are.

When only connected components are needed, sets that match the same pivot are not compared with each other. A large
cluster of near duplicates then costs a few distance computations per set rather than one per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.components import local_components
from stintworks.llm.frames import store
from stintworks.llm.id_filters import semi_join_ids
from stintworks.llm.voronoi import (
    Voronoi,
    find_similar_pairs_between,
    find_similar_pairs_within,
)
from stintworks.partitioning import prepare_for_skew_join

# A set's weight is its shingle count plus this overhead, so a block's weight bounds both its set count and its bytes.
SET_OVERHEAD = 256

# An outer region is partitioned again only if the previous round left at most this fraction of the host weight in it.
_MAX_REMAINING_FRACTION = 0.9

_OUTER, _LINK = -1, -2
_IS_HOST_EXPR = "weight <= reach"


@dataclass(frozen=True)
class JoinConfig:
    """The similarity threshold, and whether to return every matching pair or just enough to connect the components.

    ``block_weight`` and ``pivots`` only control how the work is partitioned, and never affect the result.
    """

    threshold: Fraction
    every_link: bool
    block_weight: int = 1 << 18
    pivots: int = 32


def join_regions(
    members: DataFrame, sets: DataFrame, rules: JoinConfig, folder: str
) -> DataFrame:
    """Return the edges (``doc_id``, ``other_id``) between similar sets that share a region. May contain duplicates.

    ``members`` has ``region``, ``set_id``, ``weight`` and ``reach``, the maximum weight of a match that must be found
    for the set in this region. ``sets`` has ``set_id``, ``doc_id`` and ``shingles``.
    """
    outer = members.withColumn("parent_load", F.lit(None).cast("bigint"))
    should_split = F.expr(
        f"load > {rules.block_weight} AND coalesce(load <= {_MAX_REMAINING_FRACTION} * parent_load, true)"
    )
    home_expr = f"{_IS_HOST_EXPR} OR total <= {rules.block_weight} AS home"
    leaf_regions, edges = [], []
    for depth in count():
        outer = store(_prune_by_size(outer), f"{folder}/regions-{depth}")
        leaf_regions.append(
            outer.filter(~should_split).selectExpr(
                "region", "set_id", "weight", home_expr, "false AS joined"
            )
        )
        if outer.filter(should_split).isEmpty():
            break
        assignments = store(
            _partition_regions(outer.filter(should_split), sets, rules),
            f"{folder}/cells-{depth}",
        )
        assignments = assignments.withColumn("region", F.xxhash64("region", "cell"))
        edges.append(
            assignments.filter(F.col("cell") == _LINK).select("doc_id", "other_id")
        )
        already_joined = F.lit(not rules.every_link).alias("joined")
        leaf_regions.append(
            assignments.filter("cell >= 0").select(
                "region", "set_id", "weight", "home", already_joined
            )
        )
        outer = assignments.filter(F.col("cell") == _OUTER).selectExpr(
            *members.columns, "load AS parent_load"
        )
    return reduce(
        DataFrame.union,
        edges,
        _join_region_blocks(reduce(DataFrame.union, leaf_regions), sets, rules),
    )


def _prune_by_size(members: DataFrame) -> DataFrame:
    """Drop single-set regions and sets whose size cannot match any host, before any shingles are shuffled.

    Adds ``total``, the weight of the region, and ``load``, the weight of its hosts.
    """
    region_stats = members.groupBy("region").agg(
        F.sum("weight").alias("total"),
        F.expr(f"sum(weight) FILTER (WHERE {_IS_HOST_EXPR}) AS load"),
        F.expr(f"min(weight) FILTER (WHERE {_IS_HOST_EXPR}) AS lightest"),
        F.expr(f"max(reach) FILTER (WHERE {_IS_HOST_EXPR}) AS furthest"),
    )
    size_filter = "total > weight AND lightest <= reach AND weight <= furthest"
    return (
        members.join(prepare_for_skew_join(region_stats), "region")
        .filter(size_filter)
        .drop("lightest", "furthest")
    )


def _partition_regions(
    members: DataFrame, sets: DataFrame, rules: JoinConfig
) -> DataFrame:
    """Replicate a region's pivots to each of its blocks, and assign the sets to cells and boundary windows."""
    members = members.withColumn(
        "blocks", F.expr(f"ceil(total / {rules.block_weight})")
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY region ORDER BY xxhash64(region, set_id), set_id)"
    )
    pivots = (
        members.filter(_IS_HOST_EXPR)
        .withColumn("pivot", rank)
        .filter(F.col("pivot") <= rules.pivots)
    )
    columns = ("region", "load", "set_id", "weight", "reach")
    rows = (
        members.selectExpr(
            *columns, "0 AS pivot", "array(pmod(xxhash64(set_id), blocks)) AS targets"
        )
        .union(
            pivots.selectExpr(*columns, "pivot", "sequence(0, blocks - 1) AS targets")
        )
        .join(semi_join_ids(sets, members, "set_id"), "set_id")
        .selectExpr(
            *columns, "pivot", "doc_id", "shingles", "explode(targets) AS block"
        )
    )

    def assign_block_cells(block):
        return _assign_cells(block, rules)

    output_schema = (
        ", ".join(f"{name} long" for name in (*columns, "doc_id", "cell"))
        + ", home boolean, other_id long"
    )
    return rows.groupBy("region", "block").applyInArrow(
        assign_block_cells, output_schema
    )


def _assign_cells(block: pa.Table, rules: JoinConfig) -> pa.Table:
    """Return a row for each set's home cell, each of its replicas, and each edge that makes replication unnecessary."""
    block = block.sort_by([("pivot", "ascending"), ("set_id", "ascending")])
    n_sets = np.count_nonzero(block["pivot"].to_numpy() == 0)
    shingles = block["shingles"].combine_chunks()
    voronoi = Voronoi(shingles[:n_sets], shingles[n_sets:], rules.threshold)

    components = np.arange(len(block))
    pivot_to_cell = np.arange(len(block) - n_sets)
    if not rules.every_link:
        # Merge connected pivots into one cell, so that a set in several of their windows is replicated only once.
        pivot_to_cell = local_components(
            len(pivot_to_cell),
            *find_similar_pairs_within(shingles[n_sets:], rules.threshold).T,
        )
        member_idx, pivot_idx = np.nonzero(voronoi.linked)
        components = local_components(
            len(block), member_idx, n_sets + pivot_to_cell[pivot_idx]
        )
    home_cells = np.where(voronoi.home >= 0, pivot_to_cell[voronoi.home], _OUTER)
    replica_idx, pivot_idx = np.nonzero(
        voronoi.visits
        & (components[:n_sets, None] != components[n_sets + pivot_to_cell])
    )
    replica_idx, replica_cells = np.unique(
        [replica_idx, pivot_to_cell[pivot_idx]], axis=1
    )
    linked_idx = np.flatnonzero(components != np.arange(len(block)))

    row_idx = np.concatenate([np.arange(n_sets), replica_idx, linked_idx])
    assignments = block.select(
        ["region", "load", "set_id", "weight", "reach", "doc_id"]
    ).take(row_idx)
    return (
        assignments.append_column(
            "cell",
            [
                np.concatenate(
                    [home_cells, replica_cells, np.full(len(linked_idx), _LINK)]
                )
            ],
        )
        .append_column("home", [np.arange(len(row_idx)) < n_sets])
        .append_column("other_id", block["doc_id"].take(components[row_idx]))
    )


def _join_region_blocks(
    members: DataFrame, sets: DataFrame, rules: JoinConfig
) -> DataFrame:
    """Join each region's home sets with its other sets, and with each other unless they are already ``joined``.

    Home blocks are numbered before the other blocks. A region that fits in one task has the single tile (0, 0).
    """
    block_counts = members.groupBy("region").agg(
        F.expr(f"ceil(sum(IF(home, weight, 0)) / {rules.block_weight}) AS homes"),
        F.expr(f"ceil(sum(IF(home, 0, weight)) / {rules.block_weight}) AS guests"),
    )
    block_expr = "IF(home, pmod(xxhash64(set_id), homes), homes + pmod(xxhash64(set_id), guests)) AS block"
    partners_expr = "IF(home, sequence(IF(joined, homes, 0), homes + guests - 1), sequence(0, homes - 1)) AS partners"
    tiles = (
        members.join(prepare_for_skew_join(block_counts), "region")
        .filter("homes > 0 AND (guests > 0 OR NOT joined)")
        .selectExpr("region", "set_id", block_expr, partners_expr)
        .join(sets, "set_id")
        .selectExpr(
            "region",
            "block",
            "set_id",
            "doc_id",
            "shingles",
            "explode(partners) AS partner",
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def join_tile(tile):
        return _join_tile(tile, rules)

    return tiles.groupBy("region", "low", "high").applyInArrow(
        join_tile, "doc_id long, other_id long"
    )


def _join_tile(tile: pa.Table, rules: JoinConfig) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("set_id", "ascending")])
    shingles = tile["shingles"].combine_chunks()
    doc_ids = tile["doc_id"].to_numpy()
    n_low = np.count_nonzero(tile["block"].to_numpy() == tile["low"].to_numpy())
    pairs = np.empty((0, 2), np.int64)
    if tile["low"][0] == tile["high"][0]:
        pairs = find_similar_pairs_within(shingles, rules.threshold)
    elif 0 < n_low < len(tile):
        pairs = find_similar_pairs_between(
            shingles[:n_low], shingles[n_low:], rules.threshold
        ) + [0, n_low]
    if not rules.every_link:
        components = local_components(len(tile), *pairs.T)
        min_ids = doc_ids.copy()
        np.minimum.at(min_ids, components, doc_ids)
        return pa.table({"doc_id": doc_ids, "other_id": min_ids[components]}).filter(
            doc_ids != min_ids[components]
        )
    return pa.table({"doc_id": doc_ids[pairs[:, 0]], "other_id": doc_ids[pairs[:, 1]]})
