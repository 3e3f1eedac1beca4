"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.corpus import (
    deduplicate_by_id,
    create_documents_df,
    generate_text,
    run_sql,
    compute_component_ids,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, settings, get_shared_data_dir
from vitalspark.llm import jobs, minhash
from vitalspark.llm.buckets import cut_into_tiles
from vitalspark.llm.minhash import (
    MinHash,
    find_near_duplicates,
    one_permutation_signatures,
    compute_shingle_sets,
)
from vitalspark.llm.prefixes import build_prefix_entries, build_weighted_sets
from vitalspark.runtime import GROUP_ROWS


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    words = {
        doc_id: text.encode().lower().split()
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    shingles = {
        doc_id: {b" ".join(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for doc_id, w in words.items()
    }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap) > 0
    ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in compute_component_ids(shingles, edges).items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "n_words",
    [12, 40, 4_000],
    ids=["nearly all bins empty", "many empty", "all filled"],
)
def test_signature_agreement_estimates_jaccard_similarity(n_words: int) -> None:
    word_lists = [[f"{pair}.{word}" for word in range(n_words)] for pair in range(100)]
    texts = [
        " ".join(part)
        for words in word_lists
        for part in (words[: n_words * 3 // 4], words[n_words // 4 :])
    ]
    signatures = one_permutation_signatures(
        *compute_shingle_sets(pa.array(texts), 1), 200
    )
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)


def test_components_match_brute_force(either: SparkSession) -> None:
    rng = random.Random(1)
    words = generate_text("chain", 200).split()
    long_text = generate_text("long", 30_000)
    threshold_texts = [
        generate_text("tie", 44),
        generate_text("tie", 34),
        generate_text("below", 44),
        generate_text("below", 33),
    ]
    chained_texts = [
        " ".join(words[start : start + 100]) for start in (30, 0, 40, 10, 20)
    ]
    short_texts = [
        "One Two",
        "one\x0btwo ",
        "one two two",
        "É a",
        "é a",
        "a b",
        "a b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    rows = with_edge_case_rows(
        [
            *threshold_texts,
            *chained_texts,
            *short_texts,
            long_text,
            apply_random_edits(long_text, 100, rng),
            *[generate_text("copy", 30)] * 40,
        ]
    )
    assert sorted(
        find_near_duplicates(create_documents_df(either, rows)).collect()
    ) == brute_force_duplicates(rows)


def test_large_cluster_near_threshold_matches_brute_force(spark: SparkSession) -> None:
    rng = random.Random(2)
    base_text = generate_text("base", 120)
    outliers = [apply_random_edits(base_text, 6, rng) for _ in range(15)]
    texts = [
        *outliers,
        *(apply_random_edits(base_text, rng.randint(1, 5), rng) for _ in range(120)),
        *(apply_random_edits(text, 3, rng) for text in outliers),
    ]
    rows = list(enumerate(texts))
    with settings(spark, {GROUP_ROWS: 1_500}):
        assert sorted(
            find_near_duplicates(create_documents_df(spark, rows)).collect()
        ) == brute_force_duplicates(rows)


@pytest.mark.parametrize(
    "block_weight", [600, 100_000], ids=["in tiles", "in one block"]
)
def test_finds_duplicates_dissimilar_to_star_center(
    spark: SparkSession, block_weight: int
) -> None:
    # With one bin, the bucket key is the minimum shingle hash. Every text contains that shingle,
    # so all texts form a single star whose center is not similar to any other member.
    vocabulary = [f"w{i}" for i in range(400)]
    min_hash_word = vocabulary.pop(
        compute_shingle_sets(pa.array(vocabulary), 1)[0].argmin()
    )
    texts = [
        min_hash_word,
        *(
            " ".join([min_hash_word, *vocabulary[pair * 20 :][:n]])
            for n in (20, 18)
            for pair in range(19)
        ),
    ]
    with settings(spark, {GROUP_ROWS: block_weight}):
        result_df = find_near_duplicates(
            create_documents_df(spark, enumerate(texts)),
            MinHash(1, bands=1, band_rows=1),
        )
        assert [row.component_id for row in sorted(result_df.collect())] == [
            0,
            *range(1, 20),
            *range(1, 20),
        ]


def test_texts_sharing_only_boilerplate_are_pruned_before_tiling(
    tight: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    def spy_cut_into_tiles(*args: object) -> DataFrame:
        tiles_df = cut_into_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    tile_row_counts = []
    rows = [
        (n, f"{generate_text('boilerplate', 74)} {generate_text(n, 30)}")
        for n in range(60)
    ]
    monkeypatch.setattr(minhash, "cut_into_tiles", spy_cut_into_tiles)
    assert all(
        row.kept
        for row in find_near_duplicates(create_documents_df(tight, rows)).collect()
    ) and not sum(tile_row_counts)


def generate_product_pages(n_pages: int, n_sentences: int) -> list[tuple]:
    """Generate moderately similar pages, each with shared boilerplate and three variable-length sentences from a pool."""
    rng = random.Random(3)
    sentence_pool = [
        generate_text(f"sentence {n}", rng.randint(10, 20)) for n in range(n_sentences)
    ]
    return [
        (
            n,
            " ".join(
                [generate_text("boilerplate", 100), *rng.sample(sentence_pool, 3)]
            ),
        )
        for n in range(n_pages)
    ]


def create_counting_minhash(spark: SparkSession) -> tuple[MinHash, Accumulator]:
    """Return a default MinHash and an accumulator that counts its pairwise set comparisons."""
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingMinHash(MinHash):
        def overlaps(
            self,
            query_set: np.ndarray,
            candidate_sets: np.ndarray,
            lengths: np.ndarray,
            weights: np.ndarray,
        ) -> np.ndarray:
            comparison_count.add(len(lengths))
            return super().overlaps(query_set, candidate_sets, lengths, weights)

    return CountingMinHash(), comparison_count


def test_templated_pages_match_brute_force_with_few_comparisons(
    spark: SparkSession,
) -> None:
    rows, (counting_minhash, comparison_count) = generate_product_pages(
        1_000, 100
    ), create_counting_minhash(spark)
    with settings(spark, {GROUP_ROWS: 6_000}):
        actual = sorted(
            find_near_duplicates(
                create_documents_df(spark, rows), counting_minhash
            ).collect()
        )
    assert (
        actual == brute_force_duplicates(rows)
        and 100 < sum(row.kept for row in actual) < 900
    )
    assert 0 < comparison_count.value < 150 * len(rows)


def test_templated_pages_in_oversized_stars_match_brute_force(
    spark: SparkSession,
) -> None:
    rows = generate_product_pages(80, 20)
    with settings(spark, {GROUP_ROWS: 100}):
        assert sorted(
            find_near_duplicates(create_documents_df(spark, rows)).collect()
        ) == brute_force_duplicates(rows)


def test_similar_sets_always_share_a_prefix_bucket(either: SparkSession) -> None:
    rng = random.Random(4)
    runs = [range(10 * run, 10 * run + rng.randint(1, 6)) for run in range(9)]
    sets = [
        {element for run in rng.sample(runs, rng.randint(1, 8)) for element in run}
        for _ in range(80)
    ]
    sets = {
        set_id: elements
        | set(range(1_000 + 5 * set_id, 1_000 + 5 * set_id + set_id % 3))
        for set_id, elements in enumerate(sets)
    }
    sets_df = table(
        either,
        [(set_id, list(elements)) for set_id, elements in sets.items()],
        "id long, elements array<long>",
    )
    entries = build_prefix_entries(
        build_weighted_sets(sets_df).withColumn("component_id", F.col("id")), 75
    ).collect()
    overlap_bounds = {
        set_id: {row.bucket: row.most_shared for row in entries if row.id == set_id}
        for set_id in sets
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 50
    for a, b in similar_pairs:
        assert max(
            min(overlap_bounds[a][bucket], overlap_bounds[b].get(bucket, 0))
            for bucket in overlap_bounds[a]
        ) >= len(sets[a] & sets[b])


def test_empty_input_returns_no_rows(spark: SparkSession) -> None:
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_near_duplicates_job_matches_reference_sql(spark: SparkSession) -> None:
    assert_same_rows(
        jobs.near_duplicates(spark, get_shared_data_dir("sf0.01")),
        run_sql("near_duplicates", "sf0.01"),
    )
