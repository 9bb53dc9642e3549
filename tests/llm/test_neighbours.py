"""Test nearest neighbour search against brute-force inner product ranking."""

import math

import numpy as np
import pytest

from netloft.llm import queries
from netloft.llm.neighbours import VPTreeIndex, recall
from netloft.llm.vantage_tree import TreeSearch, build_tree
from tests.llm.texts import read_rows, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows, table


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        scores = {
            vec_id: math.sumprod(vectors[query_id], vectors[vec_id])
            for vec_id in candidate_ids
        }
        top_ids = sorted(candidate_ids, key=lambda vec_id: (-scores[vec_id], vec_id))[
            :k
        ]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def test_unrelaxed_search_is_exact_with_ties_unequal_norms_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.integers(1, 5, (900, 3))
        * rng.choice([-1.0, 1.0], (900, 3))
        * rng.integers(1, 4, (900, 1))
    )
    points[::3] = [12, 12, -12]
    valid_vectors = dict(enumerate(points.tolist())) | {
        1000: [1.0, 2.0],
        1001: [-1.0, 0.0],
        1010: [3.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [math.inf, 0.0, 0.0],
    ]
    rows = [
        *valid_vectors.items(),
        (10, valid_vectors[10]),
        *zip(range(2000, 2060, 10), invalid_vectors),
        (None, [1.0] * 3),
    ]
    vectors_df = make_vectors_df(spark, rows)
    index = VPTreeIndex.build(vectors_df, shard_rows=400, leaf_rows=4, spare_copies=5)
    result_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), count=5, relaxation=1, block_rows=50
    )
    assert index.trees.count() == len(valid_vectors)
    assert_rows_equal(
        result_df,
        brute_force_neighbours(
            valid_vectors, [vec_id for vec_id in valid_vectors if vec_id % 10 == 0], 5
        ),
    )


def test_higher_relaxation_prunes_more_candidates():
    points = np.random.default_rng(2).normal(size=(4000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order, radii = build_tree(points, leaf_rows=16)

    def search(relaxation):
        tree_search = TreeSearch(
            order, points[order], radii, np.arange(100), points[:100], 10
        )
        query_ids, vec_ids, _ = tree_search.run(relaxation)
        return set(zip(query_ids.tolist(), vec_ids.tolist())), tree_search.compared

    (exact, exact_comparisons), (relaxed, relaxed_comparisons) = search(1), search(2)
    assert exact == {
        (row[0], row[2])
        for row in brute_force_neighbours(
            dict(enumerate(points.tolist())), range(100), 10
        )
    }
    assert (
        relaxed_comparisons < 0.7 * exact_comparisons < 0.7 * 0.5 * 100 * 4000
        and len(exact & relaxed) >= 0.8 * len(exact)
    )


@pytest.mark.parametrize("norm", [2, 10, 1000])
def test_default_search_recall_is_robust_to_high_norm_outliers(spark, norm):
    points = np.random.default_rng(3).normal(size=(8000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[1:4] *= norm
    scores = points[::40] @ points.T
    scores[np.arange(200), np.arange(0, 8000, 40)] = -np.inf
    exact = {
        (40 * i, vec_id)
        for i, top_ids in enumerate(np.argsort(-scores)[:, :20].tolist())
        for vec_id in top_ids
    }
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    result_df = VPTreeIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 40 = 0"), count=20
    )
    assert len(
        exact & set(collect_rows(result_df.select("query_id", "vec_id")))
    ) >= 0.9 * len(exact)


def test_handles_empty_input(spark):
    empty_df = make_vectors_df(spark, [])
    result_df = VPTreeIndex.build(empty_df).search(
        make_vectors_df(spark, [(1, [1.0])]), 3
    )
    assert result_df.isEmpty() and recall(result_df, result_df) == 1


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, corpus):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(corpus, "embeddings")
    }
    exact = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    result_df = queries.nearest_embeddings(spark, corpus).cache()
    assert (
        result_df.count() == len(exact)
        and recall(result_df, spark.createDataFrame(exact, result_df.schema)) >= 0.9
    )
    for query_id, _, vec_id, score in collect_rows(result_df):
        assert score == pytest.approx(
            math.sumprod(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
