from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintworks.llm import region_join
from stintworks.llm.components import connected_components, local_components
from stintworks.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from stintworks.llm.voronoi import Voronoi, find_similar_pairs_within
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    add_conflicting_columns,
    words,
)

SMALL_TASK_SETTINGS = {"block_weight": 4000, "pivots": 3}


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def linked_pairs(sets, threshold: Fraction) -> set[tuple[int, int]]:
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def find_connected_components(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for i, j in edges:
        low, high = sorted((roots[i], roots[j]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    template = words(rng, 120)
    chain = [words(rng, 80)]
    boilerplate = words(rng, 60)
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], rng.randint(1, 2)))
    # Sets of 30 and 40 shingles have a Jaccard similarity of exactly 0.75; 30 and 41 fall just below it.
    at_threshold, below_threshold = (
        [f"{prefix}{i}" for i in range(45)] for prefix in "ab"
    )
    groups = [
        [replace_random_words(rng, template, rng.randint(0, 4)) for _ in range(90)],
        chain,
        [boilerplate + words(rng, rng.randint(0, 40)) for _ in range(50)],
        [words(rng, rng.randint(1, 200)) for _ in range(30)],
        [
            at_threshold[:34],
            at_threshold[:44],
            below_threshold[:34],
            below_threshold[:45],
            words(rng, 20_000),
        ],
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  words",
        "two\nWORDS",
        "É É",
        "é é",
        "be be be be be",
    ]
    corpus = [" ".join(tokens) for group in groups for tokens in group] + edge_cases
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("division", [{}, SMALL_TASK_SETTINGS])
def test_groups_match_brute_force_regardless_of_partitioning(spark, texts, division):
    sets = [shingles(text) for text in texts]
    roots = find_connected_components(len(sets), linked_pairs(sets, Fraction(3, 4)))
    groups_df = find_near_duplicate_groups(make_documents(spark, texts), **division)
    assert sorted(map(tuple, groups_df.collect())) == [
        (i, len(sets[i]), roots[i]) for i in range(len(sets))
    ]


def test_finds_all_similar_pairs_of_equivalence_classes(spark, texts):
    sets = [shingles(text, 3) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    result = find_similar_pairs(
        make_documents(spark, texts), width=3, threshold=0.8, **SMALL_TASK_SETTINGS
    )
    assert {row.doc_id: row.class_id for row in result.members.collect()} == dict(
        enumerate(class_ids)
    )
    expected = [
        (i, j)
        for i, j in linked_pairs(sets, Fraction(4, 5))
        if (class_ids[i], class_ids[j]) == (i, j)
    ]
    assert sorted(map(tuple, result.links.collect())) == sorted(expected)


def test_templated_pages_skip_pairwise_comparison(spark, monkeypatch):
    tile_row_count = spark.sparkContext.accumulator(0)
    join_tile = region_join._join_tile

    def join_tile_spy(tile, rules):
        tile_row_count.add(len(tile))
        return join_tile(tile, rules)

    monkeypatch.setattr(region_join, "_join_tile", join_tile_spy)
    # Jaccard similarity is 80 / 120 between pages that share a template, and 80 / 100 between a page and its template.
    # Only the first template is itself a document.
    template_a, template_b = (
        " ".join(f"{prefix}{i}" for i in range(84)) for prefix in "ab"
    )
    pages = [
        (template_a, template_b)[n % 2] + "".join(f" own{n}x{i}" for i in range(20))
        for n in range(1, 1201)
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, [template_a, *pages]), **SMALL_TASK_SETTINGS
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        n: n % 2 * n for n in range(1201)
    }
    assert 600 < tile_row_count.value < 700


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    ids = [5, 3, 3, None, 8, 9, 9]
    corpus = ["a b c", "A B C", "A B C", "a b c", None, "other", "a b c"]
    docs = add_conflicting_columns(
        make_documents(spark, corpus, ids), "component_id", "n_shingles", "row"
    )
    deduped_df = drop_near_duplicates(docs)
    assert sorted(deduped_df.collect(), key=str) == sorted(
        docs.filter("coalesce(doc_id, 0) IN (0, 3, 8)").collect(), key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "arguments", [{"threshold": 0}, {"threshold": 1.1}, {"width": 0}]
)
def test_rejects_invalid_settings(spark, arguments):
    with pytest.raises(ValueError):
        find_near_duplicate_groups(make_documents(spark, []), **arguments)


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=30),
    st.sampled_from([Fraction(3, 4), Fraction(1, 3), Fraction(1)]),
)
def test_recursive_search_finds_each_pair_exactly_once(sets, threshold):
    pairs = find_similar_pairs_within(
        pa.array([sorted(shingle_set) for shingle_set in sets]), threshold
    )
    assert sorted(map(tuple, np.sort(pairs, axis=1).tolist())) == sorted(
        linked_pairs(sets, threshold)
    )


def test_only_sets_near_a_boundary_are_replicated_to_other_cells():
    pivots = pa.array([list(range(10)), list(range(100, 110))])
    sets = pa.array(
        [list(range(9)), list(range(100, 108)), list(range(5)), list(range(4))]
    )
    cells = Voronoi(sets, pivots, Fraction(3, 4))
    assert cells.home.tolist() == [0, 1, -1, -1]
    assert np.argwhere(cells.visits).tolist() == [[2, 0]]


def test_handles_block_containing_only_pivots():
    pivots = pa.array([[1, 2, 3]])
    assert Voronoi(pivots[:0], pivots, Fraction(3, 4)).home.tolist() == []


def test_connected_components_of_path_and_star_graphs(spark, tmp_path):
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (100, 100),
        (7, path_nodes[0]),
    ]
    roots = find_connected_components(101, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), str(tmp_path)
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in enumerate(roots) if node != root
    }
    assert local_components(101, *np.array(edges).T).tolist() == roots
