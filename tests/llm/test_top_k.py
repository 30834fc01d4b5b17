"""Tests that dual-tree top-k search matches a brute-force pairwise comparison."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taskfolio.llm import queries
from taskfolio.llm.cover_tree import (
    BASE,
    LEAF_POINTS,
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
)
from taskfolio.llm.top_k import quantize, top_inner_products
from tests.llm.corpus import run_reference_sql
from tests.support import to_multiset, make_df, get_physical_plan

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def make_clustered_vectors(rng, num_points, dim, spread):
    centres = rng.integers(-1000, 1000, (12, dim))
    noise = rng.integers(-spread, spread + 1, (num_points, dim))
    return centres[rng.integers(12, size=num_points)] + noise


def brute_force_top_k(query, vectors, k, query_id):
    scores = enumerate((vectors.astype(object) @ query.astype(object)).tolist())
    return sorted(
        ((i, score) for i, score in scores if i != query_id),
        key=lambda hit: (-hit[1], hit[0]),
    )[:k]


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 999),
    points=st.integers(1, 300),
    width=st.integers(1, 8),
    spread=st.sampled_from([0, 1, 30, 2000]),
    scale=st.sampled_from([1, 200_001]),
    k=st.integers(1, 12),
)
def test_search_is_exact_with_ties_duplicates_and_large_scores(
    seed, points, width, spread, scale, k
):
    vectors = (
        make_clustered_vectors(np.random.default_rng(seed), points, width, spread)
        * scale
    )
    search = DualTreeSearch(
        CoverTree(vectors), CoverTree(vectors), k, np.arange(points)
    )
    for query_id, query in enumerate(vectors):
        hits = [
            hit
            for hit in zip(search.found[query_id], search.scores[query_id])
            if hit[1] != NO_SCORE
        ]
        assert hits == brute_force_top_k(query, vectors, k, query_id)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(make_clustered_vectors(np.random.default_rng(1), 2000, 4, 100))
    for node in np.flatnonzero(
        [len(members) > LEAF_POINTS for members in tree.members]
    ):
        children = tree.children(np.array([node]))
        centres = tree.points[tree.centre[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert tree.centre[children[0]] == tree.centre[node]
        assert tree.radius[children].max() <= tree.radius[node] / BASE < distances.min()


def test_most_pairs_of_clustered_points_are_pruned():
    tree = CoverTree(make_clustered_vectors(np.random.default_rng(2), 3000, 16, 20))
    assert DualTreeSearch(tree, tree, 10, np.arange(3000)).pairs_scored < 0.25 * 3000**2


def test_multi_block_search_matches_brute_force(spark):
    vectors = make_clustered_vectors(np.random.default_rng(3), 300, 3, 2)
    vectors[:100] = vectors[0]
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    top_k_df = top_inner_products(
        vectors_df.where("vec_id % 2 = 0"), vectors_df, k=4, block_rows=70
    )
    assert sorted(to_multiset(top_k_df).elements()) == [
        (query_id, rank, *hit)
        for query_id in range(0, 300, 2)
        for rank, hit in enumerate(
            brute_force_top_k(vectors[query_id], vectors, 4, query_id), 1
        )
    ]
    assert "Join" not in get_physical_plan(top_k_df)


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (2, [2.0]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (8, [1e30, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_df(spark, "vec_id long, score array<float>", rows)
    vectors_df = vectors_df.withColumn("vector", quantize("score", 4))
    top_k_df = top_inner_products(
        vectors_df.where("vec_id NOT IN (1, 2, 3)"), vectors_df
    )
    assert sorted(to_multiset(top_k_df).elements()) == [
        (0, 1, 2, 32),
        (0, 2, 1, 4),
        (0, 3, 3, 0),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
    with pytest.raises(ValueError):
        top_inner_products(vectors_df, vectors_df, k=0)


def test_query_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    expected = run_reference_sql(corpus_dir, "nearest_embeddings")
    assert expected.num_rows
    assert to_multiset(
        queries.nearest_embeddings(spark, str(corpus_dir))
    ) == to_multiset(expected)
