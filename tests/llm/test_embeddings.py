"""Tests for list decoding and vector similarity search against brute-force references."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import run_sql, compute_component_ids, table
from tests.support import assert_same_rows, settings, get_shared_data_dir
from vitalspark.llm import jobs
from vitalspark.llm.cones import design_filters
from vitalspark.llm.embeddings import find_similar_vectors
from vitalspark.llm.product_codes import (
    cap_height,
    design_codes,
    list_decode,
    normalize_rows,
)
from vitalspark.runtime import BROADCAST_ROWS, CHUNK_ROWS


def create_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "vec_id long, embedding array<double>")


def generate_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(1, keepdims=True)
    )


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    component_ids = compute_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            vec_id == component_ids[vec_id],
        )
        for vec_id in component_ids
    ]


def test_list_decode_matches_brute_force() -> None:
    scores = np.random.default_rng(0).normal(size=(3, 20, 7))
    candidates = product(range(20), enumerate(product(range(7), repeat=3)))
    expected = [
        (row, filter_id)
        for row, (filter_id, codewords) in candidates
        if scores[range(3), row, codewords].sum() >= 3.0
    ]
    assert list(zip(*list_decode(scores, 3.0))) == expected


def test_cap_height_covers_requested_fraction_of_sphere() -> None:
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(100_000, 30)))
    assert np.mean(unit_vectors[:, 0] >= cap_height(30, 0.01)) == pytest.approx(
        0.01, rel=0.1
    )


def test_filter_selectivity_grows_with_table_size_and_preserves_recall() -> None:
    small_codes, large_codes = (
        design_codes(66, n_vectors, 0.95, 1e-4, 0.002) for n_vectors in (100, 100_000)
    )
    assert large_codes.height > small_codes.height
    assert min(small_codes.hit_rate(0.95), large_codes.hit_rate(0.95)) > 0.998
    assert large_codes.hit_rate(0.0) == 0


@pytest.mark.parametrize(
    "limits", [{}, {CHUNK_ROWS: 160, BROADCAST_ROWS: 3}], ids=["whole stars", "tiles"]
)
def test_edge_counts_and_components_match_brute_force(
    spark: SparkSession, limits: dict
) -> None:
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(120, 64)))
    cluster = generate_vectors_at_cosine(base_vectors[[0] * 70], 0.972, rng)
    near_threshold = generate_vectors_at_cosine(
        base_vectors[:40], 0.95 + 1e-9, rng
    ), generate_vectors_at_cosine(base_vectors[40:80], 0.95 - 1e-9, rng)
    dense_cluster = generate_vectors_at_cosine(base_vectors[[0] * 50], 0.99, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                dense_cluster,
                *near_threshold,
                cluster[[3] * 30],
                base_vectors[80:83] * 1e200,
            ]
        )
    )
    with settings(spark, limits):
        result_df = find_similar_vectors(
            create_embeddings_df(spark, list(enumerate(vectors.tolist())))
        )
        assert sorted(result_df.collect()) == brute_force_duplicates(vectors)


def generate_cone_vectors(
    n_vectors: int, typical_cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate independent unit vectors concentrated around a common direction."""
    return normalize_rows(
        math.sqrt(typical_cosine)
        + math.sqrt(1 - typical_cosine) * rng.normal(size=(n_vectors, 66))
    )


@pytest.mark.parametrize("typical_cosine", [0.5, 0.75])
def test_cone_filters_have_high_recall_and_few_candidate_pairs(
    typical_cosine: float,
) -> None:
    rng = np.random.default_rng(3)
    base_vectors = generate_cone_vectors(19_000, typical_cosine, rng)
    vectors = np.vstack(
        [base_vectors, generate_vectors_at_cosine(base_vectors[:1_000], 0.9501, rng)]
    )
    filters = design_filters(vectors[::20], len(vectors), 0.95, 1e-4, 0.002)
    batch_matches = [
        (start, *filters.passed(vectors[start : start + 500]))
        for start in range(0, len(vectors), 500)
    ]
    entries = pd.concat(
        pd.DataFrame({"id": start + rows, "bucket": bucket_keys})
        for start, rows, bucket_keys in batch_matches
    )
    entries = entries[entries["bucket"].duplicated(keep=False)]

    star_sizes = entries.groupby(
        entries.groupby("bucket")["id"].transform("min").to_numpy()
    )["id"].nunique()
    assert (star_sizes * (star_sizes - 1)).sum() < 0.01 * len(vectors) ** 2
    base_id_entries = entries.assign(id=entries["id"] % len(base_vectors))
    assert base_id_entries[base_id_entries.duplicated()]["id"].nunique() >= 998


def test_vectors_inside_outside_and_on_cone_axis_match_brute_force(
    spark: SparkSession,
) -> None:
    rng = np.random.default_rng(4)
    base_vectors = np.vstack(
        [
            generate_cone_vectors(300, 0.7, rng),
            *(generate_cone_vectors(3, cosine, rng) for cosine in (0, 0.85, 0.95, 1)),
        ]
    )
    vectors = np.vstack(
        [
            base_vectors,
            generate_cone_vectors(700, 0.7, rng),
            generate_vectors_at_cosine(base_vectors[200:], 0.95 + 1e-9, rng),
            -base_vectors[:2],
            -base_vectors[:2],
        ]
    )
    assert design_filters(vectors, len(vectors), 0.95, 1e-4, 0.002).shells
    assert sorted(
        find_similar_vectors(
            create_embeddings_df(spark, list(enumerate(vectors.tolist())))
        ).collect()
    ) == brute_force_duplicates(vectors)


@pytest.mark.parametrize("dimension", [2, 200])
def test_low_and_high_dimensions_match_brute_force(
    spark: SparkSession, dimension: int
) -> None:
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(15, dimension)))
    vectors = np.vstack(
        [base_vectors, generate_vectors_at_cosine(base_vectors, 0.96, rng)]
    )
    assert sorted(
        find_similar_vectors(
            create_embeddings_df(spark, list(enumerate(vectors.tolist())))
        ).collect()
    ) == brute_force_duplicates(vectors)


def test_invalid_vectors_have_no_matches(spark: SparkSession) -> None:
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [2.0, 0.0]),
        (22, [1.0]),
        (None, [1.0]),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
    assert (
        sorted(find_similar_vectors(create_embeddings_df(spark, rows)).collect())
        == expected
    )
    assert find_similar_vectors(create_embeddings_df(spark, [])).collect() == []


def test_embedding_duplicates_job_matches_reference_sql(spark: SparkSession) -> None:
    assert_same_rows(
        jobs.embedding_duplicates(spark, get_shared_data_dir("sf0.001")),
        run_sql("embedding_duplicates"),
    )
