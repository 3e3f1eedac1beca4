"""Tests for dual-tree top-k search, checked against brute-force scoring of all pairs."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import (
    EDGE_CASE_EMBEDDINGS,
    write_embeddings,
    load_quantized_embeddings,
    get_physical_plan,
    run_sql,
    create_vectors_df,
)
from tests.support import assert_same_rows, get_shared_data_dir
from vitalspark.llm import search
from vitalspark.llm.cover_trees import EXPANSION_BASE, CoverTree, DualTreeSearch
from vitalspark.llm.jobs import nearest_embeddings
from vitalspark.llm.search import top_inner_products


def brute_force_top_k(
    queries: dict[int, list], data: dict[int, list], k: int
) -> list[tuple]:
    def rank_neighbors(query_id: int) -> list[tuple]:
        scores = {
            key: sum(a * b for a, b in zip(queries[query_id], data[key]))
            for key in data
            if key != query_id
        }
        return sorted(
            (-max(min(score, 2**63 - 1), 1 - 2**63), key)
            for key, score in scores.items()
        )[:k]

    return [
        (query_id, rank, key, -neg_score)
        for query_id in sorted(queries)
        for rank, (neg_score, key) in enumerate(rank_neighbors(query_id), start=1)
    ]


def generate_clustered_points(
    n_points: int, n_clusters: int, dimension: int = 32
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 1_000 * rng.choice([-1, 1], (n_clusters, dimension))
    return centres[rng.integers(n_clusters, size=n_points)] + rng.integers(
        -40, 40, (n_points, dimension)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation() -> None:
    points = np.vstack(
        [generate_clustered_points(600, 5, dimension=3), np.zeros((50, 3), int)]
    )
    tree = CoverTree(points)
    assert sorted(tree.order) == list(range(len(points)))
    for node, (*centre, _, radius) in enumerate(tree.balls):
        parent = np.array([node])
        children = tree.children(np.array([node]))
        assert (
            np.linalg.norm(points[tree.rows(parent)] - centre, axis=1).max() <= radius
        )
        assert (
            list(tree.rows(children)) == list(tree.rows(parent))
            and list(tree.balls[children[0], :-2]) == centre
        )
        if len(children) > 1:
            centres = tree.balls[children, :-2]
            pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert (
                tree.balls[children, -1].max() - 1e-4
                <= radius / EXPANSION_BASE
                <= pairwise_distances.min() + 1e-4
            )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.integers(1, 4),
    st.sampled_from([1, 9, 2**30, 2**63 - 1]),
    st.integers(1, 7),
)
def test_dual_tree_search_matches_brute_force_at_any_magnitude(
    seed: int, dimension: int, max_magnitude: int, k: int
) -> None:
    rng = np.random.default_rng(seed)
    points = rng.integers(
        -max_magnitude,
        max_magnitude,
        (rng.choice([3, 40, 700]), dimension),
        endpoint=True,
    )
    ids = rng.permutation(len(points))
    actual = DualTreeSearch(
        points[::9], ids[::9], np.full(len(ids[::9]), -np.inf), points, ids, k
    ).run()
    data = dict(zip(ids.tolist(), points.tolist()))
    expected = brute_force_top_k({key: data[key] for key in ids[::9].tolist()}, data, k)
    assert sorted(zip(*(values.tolist() for values in actual))) == sorted(
        (query_id, *match) for query_id, _, *match in expected
    )


def test_prunes_most_pairs_on_clustered_data() -> None:
    points = generate_clustered_points(16_000, 40)
    ids = np.arange(len(points))
    tree_search = DualTreeSearch(
        points[::4], ids[::4], np.full(4_000, -np.inf), points, ids, 5
    )
    _, neighbor_ids, _ = tree_search.run()
    scores = points[:800:4] @ points.T
    scores[np.arange(200), ids[:800:4]] = -(2**62)
    assert (
        neighbor_ids.reshape(-1, 5)[:200]
        == np.argsort(-scores, axis=1, kind="stable")[:, :5]
    ).all()
    assert tree_search.n_scored < 0.1 * 4_000 * 16_000


def test_queries_are_not_routed_to_distant_cells(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    query_counts, original_tiles = [], search._tiles

    def spy_on_tiles(queries_df: DataFrame, *args: object) -> DataFrame:
        query_counts.append(queries_df.count())
        return original_tiles(queries_df, *args)

    monkeypatch.setattr(search, "_tiles", spy_on_tiles)
    data = dict(enumerate(generate_clustered_points(4_000, 8).tolist()))
    queries = {key: data[key] for key in range(0, 4_000, 100)}
    actual_df = top_inner_products(
        create_vectors_df(spark, queries.items()),
        create_vectors_df(spark, data.items()),
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force_top_k(
        queries, data, 5
    )
    assert query_counts == [40, 0]


def test_handles_edge_case_rows_ties_and_duplicate_vectors(
    either: SparkSession,
) -> None:
    random_vectors = np.random.default_rng(0).integers(-3, 4, (300, 4)).tolist()
    vectors = [
        [3, 3, -3, 3] if key % 3 == 0 else vector
        for key, vector in enumerate(random_vectors)
    ]
    data = dict(
        enumerate(
            [[], [0] * 4, [9], [1] * 6, [2**62] * 4, [-(2**62)] * 4, *vectors], start=-6
        )
    )
    edge_case_rows = [
        (None, [99] * 4),
        (7, data[7]),
        (8, [-9]),
        (9, None),
        (400, None),
        (401, [99, None, 99, 99]),
    ]
    queries = {key: data[key] for key in data if key < 40} | {1_000: [1, -1]}
    actual_df = top_inner_products(
        *(
            create_vectors_df(either, [*side.items(), *edge_case_rows])
            for side in (queries, data)
        )
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force_top_k(
        queries, data, 5
    )


def test_oversized_cell_is_split_on_query_and_data_sides(tight: SparkSession) -> None:
    data = dict.fromkeys(range(200), [2, 1])
    vectors_df = create_vectors_df(tight, data.items())
    assert sorted(
        map(tuple, top_inner_products(vectors_df, vectors_df, k=2).collect())
    ) == brute_force_top_k(data, data, 2)


@pytest.mark.parametrize("n_rows", [0, 1, 3, len(EDGE_CASE_EMBEDDINGS)])
def test_nearest_embeddings_handles_small_and_edge_case_inputs(
    spark: SparkSession, tmp_path: Path, n_rows: int
) -> None:
    data_dir = write_embeddings(tmp_path, EDGE_CASE_EMBEDDINGS[:n_rows])
    data = load_quantized_embeddings(data_dir, 256)
    expected = brute_force_top_k(
        {key: data[key] for key in data if key % 50 == 0}, data, 5
    )
    assert sorted(map(tuple, nearest_embeddings(spark, data_dir).collect())) == expected


def test_empty_data_returns_no_rows(spark: SparkSession) -> None:
    assert (
        top_inner_products(
            create_vectors_df(spark, [(1, [1])]), create_vectors_df(spark, [])
        ).collect()
        == []
    )


def test_nearest_embeddings_matches_reference_sql(either: SparkSession) -> None:
    actual_df = nearest_embeddings(either, get_shared_data_dir("sf0.001"))
    assert_same_rows(actual_df, run_sql("nearest_embeddings"))
    assert "NestedLoop" not in get_physical_plan(
        actual_df
    ) and "Cartesian" not in get_physical_plan(actual_df)
