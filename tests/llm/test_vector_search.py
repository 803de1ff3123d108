import math

import numpy as np
import pyarrow as pa
import pytest

from sensorframe.llm.approximate_search import build_index
from sensorframe.llm.bit_codes import Codebook, normalize_rows
from sensorframe.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from sensorframe.llm.exact_search import top_inner_products
from sensorframe.llm.queries import search_approximately, search_exactly
from sensorframe.llm.queries_sql import TOP_INNER_PRODUCTS
from tests.llm.corpus import VECTORS_SCHEMA, load_rows, table
from tests.support.tables import assert_same_table, run_sql

INVALID_VECTORS = [
    (20, None),
    (21, [1.0, None]),
    (22, [math.nan, 1.0]),
    (23, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def generate_clustered_vectors(seed, n_points, n_dims):
    rng = np.random.default_rng(seed)
    centers = 100 * rng.standard_normal((20, n_dims))
    return np.round(
        centers[rng.integers(20, size=n_points)]
        + 2 * rng.standard_normal((n_points, n_dims))
    )


def collect_neighbours(results_df):
    return sorted(
        map(tuple, results_df.select("query_id", "rank", "vec_id", "score").collect())
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(generate_clustered_vectors(1, 400, 3), leaf_size=4)
    assert sorted(tree.members(np.flatnonzero(tree.is_leaf))) == list(range(400))
    for node, pivot in enumerate(tree.pivot):
        distances = np.linalg.norm(
            tree.points[tree.members([node])] - tree.points[pivot], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        if len(children := tree.children([node])):
            centers = tree.points[tree.pivot[children]]
            pairwise_distances = np.linalg.norm(centers[:, None] - centers, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert tree.pivot[children[0]] == pivot
            assert (
                tree.radius[children].max()
                <= tree.radius[node] / BASE
                < pairwise_distances.min()
            )


@pytest.mark.parametrize("n_dims", [1, 2, 16])
def test_dual_tree_search_prunes_most_pairs_and_preserves_tie_order(n_dims):
    vectors = generate_clustered_vectors(2, 3000, n_dims)
    query_indices = np.arange(0, 3000, 10)
    search = DualTreeSearch(
        vectors[query_indices], vectors, query_indices, k=5, leaf_size=16
    )
    scores = vectors[query_indices] @ vectors.T
    scores[np.arange(len(query_indices)), query_indices] = -np.inf
    assert np.array_equal(
        search.rows, np.argsort(-scores, axis=1, kind="stable")[:, :5]
    )
    assert search.n_scored < 0.3 * scores.size


def test_exact_search_across_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("sensorframe.llm.vectors.BLOCK_VALUES", 160)
    vectors = np.float32(np.random.default_rng(3).standard_normal((600, 4)))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    quantized = np.floor(4.0 * vectors).astype(int)
    expected = []
    for query_id in range(0, 600, 5):
        top_k = sorted(
            (-int(quantized[query_id] @ quantized[vec_id]), vec_id)
            for vec_id in range(600)
            if vec_id != query_id
        )[:3]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    assert (
        collect_neighbours(
            top_inner_products(
                vectors_df.where("vec_id % 5 = 0"), vectors_df, 3, scale=4
            )
        )
        == expected
    )


def test_exact_search_handles_edge_cases(spark):
    rows = [
        (0, [2.0**30, 1.0]),
        (1, [2.0**30, 1.0]),
        (1, [0.0, 0.0]),
        (2, [2.0**30, 2.0]),
        (3, []),
        (4, [-0.5]),
    ]
    rows += [(5, [1e30, 0.0, 7.0]), *INVALID_VECTORS]
    vectors_df = table(
        spark,
        [(*row, "s", "b") for row in rows],
        f"{VECTORS_SCHEMA}, score string, data_block string",
    )
    actual = collect_neighbours(
        top_inner_products(vectors_df.where("vec_id IN (0, 20, 21, 22)"), vectors_df, 9)
    )
    assert actual == [
        (0, 1, 5, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
        (0, 4, 3, 0),
        (0, 5, 4, -(2**30)),
    ]


def test_exact_search_matches_reference_sql(spark, study_dir):
    assert_same_table(
        search_exactly(spark, study_dir), run_sql(study_dir, TOP_INNER_PRODUCTS)
    )


def test_estimates_are_unbiased_and_bounds_have_expected_coverage():
    rng = np.random.default_rng(4)
    vectors = normalize_rows(rng.standard_normal((2000, 48)) + 0.5)
    query_vectors = normalize_rows(rng.standard_normal((50, 48)))
    codebook = Codebook.fit(vectors, n_centroids=8, n_bits=256, seed=0)
    codes = pa.table(
        codebook.encode(vectors), names=["bits", "centroid", "gain", "shift", "spread"]
    )
    ((_, lower, upper),), exact_scores = (
        codebook.bounds(query_vectors, codes, 1.9),
        query_vectors @ vectors.T,
    )
    assert len(codes["bits"][0].as_py()) == 32
    assert abs(((lower + upper) / 2 - exact_scores).mean()) < 0.002
    assert 0.93 < ((lower <= exact_scores) & (exact_scores <= upper)).mean() < 0.97


def test_approximate_search_handles_edge_cases(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [3e30, 4e30]),
        (2, [1e-30]),
        (2, [1e-30]),
        (3, [0.0, 0.0]),
        (4, []),
        (5, [-2.0, 0.0, 0.0]),
    ]
    rows += [(6, [1.0, 0.0]), *INVALID_VECTORS]
    vectors_df = table(
        spark,
        [(*row, "b", "r") for row in rows],
        f"{VECTORS_SCHEMA}, bits string, rank string",
    )
    actual = collect_neighbours(
        build_index(vectors_df).search(vectors_df.where("vec_id IN (0, 3, 4, 22)"), 9)
    )
    assert actual == [
        (0, 1, 2, 1.0),
        (0, 2, 6, 1.0),
        (0, 3, 1, pytest.approx(0.6)),
        (0, 4, 5, -1.0),
    ]


def test_approximate_search_handles_many_duplicates_and_near_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("sensorframe.llm.vectors.BLOCK_VALUES", 1600)
    monkeypatch.setattr("sensorframe.llm.approximate_search.BLOCK_VALUES", 400)
    vectors = np.random.default_rng(5).standard_normal((1500, 16))
    vectors[::3], vectors[1::3] = vectors[0], vectors[1] + 0.01 * vectors[1::3]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, sample_size=200)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    actual = collect_neighbours(index.search(queries_df, 3))
    assert [vec_id for query_id, _, vec_id, _ in actual if query_id in (0, 30)] == [
        3,
        6,
        9,
        0,
        3,
        6,
    ]
    assert (
        index.measure_recall(queries_df, 3, n_errors=0)
        < 0.95
        <= index.measure_recall(queries_df, 3)
    )


def test_approximate_search_recall_on_study_embeddings(spark, large_study_dir):
    rows = load_rows(large_study_dir, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    unit_vectors = normalize_rows(np.array([row["embedding"] for row in rows]))
    exact_scores = {}
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = np.where(
            ids == ids[query_idx], -np.inf, unit_vectors @ unit_vectors[query_idx]
        )
        exact_scores |= {
            (ids[query_idx], ids[vec_idx]): scores[vec_idx]
            for vec_idx in np.lexsort((ids, -scores))[:5]
        }
    actual = collect_neighbours(search_approximately(spark, large_study_dir))
    hit_score_diffs = [
        score - exact_scores[query_id, vec_id]
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in exact_scores
    ]
    assert len(actual) == len(exact_scores) and len(hit_score_diffs) >= 0.98 * len(
        exact_scores
    )
    assert np.abs(hit_score_diffs).max() < 1e-12
