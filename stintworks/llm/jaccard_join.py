"""Exact similarity join of documents on their word shingles, implemented as a join in the Jaccard metric space.

Unrelated texts are all at distance 1 from each other and from any pivot, so randomly sampled pivots would not partition
the corpus. The initial pivots are therefore derived from shared shingles, without losing any match:

1. A document can match only if the fraction of its shingles found in other documents reaches the threshold. This prunes
   most documents, and identical sets are deduplicated.
2. Each shingle's pivot is the first set that contains it. Prefix filtering assigns a set to the pivots of its rarest
   shingles, using enough of them that any matching set must contain one and be assigned there too. The number of
   shingles remaining at a pivot bounds the size of the set's matches there.
3. These regions are joined recursively using Voronoi cells and triangle-inequality windows: see ``region_join``.

Words are split on ASCII whitespace, A to Z are lower-cased, and shingles are compared by 64-bit hashes. A text with
fewer words than the shingle width forms one shingle. Null or blank texts and rows with a null ``doc_id`` never match.
Rows that share an id are one document, which can match through any of its texts. Texts are never truncated, the
threshold is inclusive, other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.components import connected_components
from stintworks.llm.frames import map_texts, unpack_row, store, text_or_empty, pack_row
from stintworks.llm.id_filters import anti_join_ids, semi_join_ids
from stintworks.llm.region_join import SET_OVERHEAD, JoinConfig, join_regions
from stintworks.llm.shingles import shared_shingle_counts, shingle_sets
from stintworks.partitioning import prepare_for_skew_join
from stintworks.sources.scratch import scratch_folder, new_scratch_path

_ID_COLUMNS = ["doc_id"]


@dataclass(frozen=True)
class SimilarPairs:
    """``members`` has each input row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same set.

    ``links`` has one row per matching pair of classes: ``class_id`` and the larger ``other_class_id``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.75, **join_options: int
) -> SimilarPairs:
    """Find all matching pairs of distinct shingle sets. The number of pairs can be quadratic in the size of a group.

    ``join_options`` sets the ``block_weight`` and ``pivots`` of :class:`JoinConfig`.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "jaccard") as folder:
        sizes, doc_classes, links = _run_similarity_join(
            docs,
            width,
            JoinConfig(_to_fraction(threshold), True, **join_options),
            folder,
        )
        min_classes = doc_classes.groupBy(_ID_COLUMNS).agg(
            F.min("class_id").alias("class_id")
        )
        members = sizes.join(min_classes, _ID_COLUMNS, "left").withColumn(
            "class_id", F.coalesce("class_id", "doc_id")
        )
        links = links.filter("doc_id != other_id").selectExpr(
            "least(doc_id, other_id) AS class_id",
            "greatest(doc_id, other_id) AS other_class_id",
        )
        return SimilarPairs(
            *(
                store(df, new_scratch_path(spark, "similar-pairs"))
                for df in (members, links.distinct())
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.75, **join_options: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
    with scratch_folder(docs.sparkSession, "jaccard") as folder:
        sizes, doc_classes, links = _run_similarity_join(
            docs,
            width,
            JoinConfig(_to_fraction(threshold), False, **join_options),
            folder,
        )
        roots = connected_components(
            links.union(doc_classes), folder
        ).withColumnRenamed("node", "doc_id")
        groups = sizes.join(roots, _ID_COLUMNS, "left").selectExpr(
            *sizes.columns, "coalesce(root, doc_id) AS component_id"
        )
        return store(groups, new_scratch_path(docs.sparkSession, "near-duplicates"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep, unchanged, the rows with the smallest ``doc_id`` in each near-duplicate group and rows with a null id."""
    duplicates = find_near_duplicate_groups(docs, width, threshold).filter(
        "doc_id != component_id"
    )
    return unpack_row(
        anti_join_ids(docs.select(pack_row(), "doc_id"), duplicates, "doc_id")
    )


def _run_similarity_join(
    docs: DataFrame, width: int, config: JoinConfig, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle count, each candidate document's class, and the matching pairs of classes."""
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    sizes = map_texts(
        docs,
        lambda: lambda texts: [shingle_sets(texts, width).value_lengths()],
        "n_shingles long",
        _ID_COLUMNS,
    )
    sizes = store(sizes, f"{folder}/sizes")
    with scratch_folder(docs.sparkSession, "jaccard-candidates") as candidates_folder:
        candidates = _build_candidate_sets(
            docs, sizes, width, config.threshold, candidates_folder
        )
        sets = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles")
        )
        sets = store(
            sets.withColumn("set_id", F.monotonically_increasing_id()), f"{folder}/sets"
        )
        doc_classes = candidates.join(
            sets.selectExpr("digest", "doc_id AS class_id"), "digest"
        )
        doc_classes = store(
            doc_classes.select("doc_id", "class_id"), f"{folder}/copies"
        )

    regions = store(
        _assign_prefix_regions(sets, config.threshold), f"{folder}/first-regions"
    )
    return (
        sizes,
        doc_classes,
        join_regions(regions, sets.drop("digest"), config, folder),
    )


def _build_candidate_sets(
    docs: DataFrame, sizes: DataFrame, width: int, threshold: Fraction, folder: str
) -> DataFrame:
    """Return the shingle set and its 128-bit digest for each document that shares enough shingles to have a match."""
    shared_counts = shared_shingle_counts(docs.filter("doc_id IS NOT NULL"), width)
    candidate_ids = store(
        sizes.join(shared_counts, _ID_COLUMNS)
        .filter(_meets_threshold("n_shared", threshold))
        .select(_ID_COLUMNS),
        f"{folder}/candidate-ids",
    )
    candidate_docs = semi_join_ids(docs, candidate_ids, "doc_id")
    sets = map_texts(
        candidate_docs,
        lambda: lambda texts: [shingle_sets(texts, width)],
        "shingles array<bigint>",
        _ID_COLUMNS,
    )
    digest = F.expr("struct(xxhash64(shingles), xxhash64(size(shingles), shingles))")
    return store(
        sets.filter("size(shingles) > 0").withColumn("digest", digest),
        f"{folder}/candidates",
    )


def _assign_prefix_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to regions, identified by their pivots, using prefix filtering.

    Shingles are ordered by document frequency, bucketed by powers of two, and then by pivot. Take the first position in
    that order at which two matching sets share a shingle. All their common shingles are at or after that position and
    make up at least a fraction ``t`` (the threshold) of each set, so both pass the filter below for that pivot. The
    overlap is also at least ``t / (1 + t)`` of their combined size, which gives ``reach``, the maximum weight of a match.
    """
    max_combined_size = f"max(remaining) * {threshold.numerator + threshold.denominator} div {threshold.numerator}"
    postings = sets.selectExpr(
        "set_id",
        "CAST(size(shingles) AS BIGINT) AS n_shingles",
        "explode(shingles) AS shingle",
    )
    shingles = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("region")
    )
    shingles = shingles.filter("holders > 1").selectExpr(
        "shingle", "CAST(log2(holders) AS INT) AS spread", "region"
    )
    suffix_count = (
        "sum(count) OVER (PARTITION BY set_id ORDER BY spread DESC, region DESC)"
    )
    return (
        postings.join(prepare_for_skew_join(shingles), "shingle")
        .groupBy("set_id", "n_shingles", "spread", "region")
        .count()
        .withColumn("remaining", F.expr(suffix_count))
        .filter(_meets_threshold("remaining", threshold))
        .groupBy("region", "set_id", "n_shingles")
        .agg(F.expr(f"{max_combined_size} - n_shingles + {SET_OVERHEAD} AS reach"))
        .selectExpr(
            "region", "set_id", f"n_shingles + {SET_OVERHEAD} AS weight", "reach"
        )
    )


def _meets_threshold(column: str, threshold: Fraction) -> str:
    return f"{column} * {threshold.denominator} >= n_shingles * {threshold.numerator}"


def _to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to the fraction its decimal literal represents, so that comparisons are exact."""
    fraction = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < fraction <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return fraction
