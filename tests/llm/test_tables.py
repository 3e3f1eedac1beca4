"""Tests for materialized tables, skewed joins, bucket tiling and connected components."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    get_physical_plan,
    compute_component_ids,
)
from tests.support import assert_same_rows, settings
from vitalspark.llm.buckets import cut_into_tiles, assign_star_centres
from vitalspark.llm.components import connected_components, merge_components
from vitalspark.llm.tables import (
    SHUFFLE_CLEANUP_CONF,
    join_group_aggregates,
    deduplicate_by_id,
    store,
)
from vitalspark.runtime import CHECKPOINT_DIR, run_concurrently


def test_store_writes_to_checkpoint_dir_and_records_size(spark: SparkSession) -> None:
    stored = store(spark.range(5), F.sum("id"))
    assert (stored.size, store(spark.range(0)).size) == (10, 0)
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in file for file in stored.df.inputFiles()
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None


def test_concurrent_stores_preserve_session_config(spark: SparkSession) -> None:
    writes = [partial(store, spark.range(n)) for n in (1, 100_000, 10)]
    assert [stored.size for stored in run_concurrently(spark, *writes)] == [
        1,
        100_000,
        10,
    ]
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
    with settings(spark, {SHUFFLE_CLEANUP_CONF: "false"}):
        run_concurrently(spark, *writes)
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_hot_and_null_join_keys_are_distributed_across_partitions(
    tight: SparkSession,
) -> None:
    skewed_df = tight.range(3_000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )
    key_counts = store(
        skewed_df.dropna().groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    with settings(tight, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_group_aggregates(
            skewed_df, key_counts, ["key"], spread_by="id", how="left"
        )
        assert_same_rows(joined_df, skewed_df.join(key_counts.df, "key", "left"))
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert (
            max(Counter(joined_df.select(F.spark_partition_id()).collect()).values())
            < 600
        )


def test_deduplicate_by_id_keeps_one_row_per_id_with_all_columns(
    either: SparkSession,
) -> None:
    documents_df = create_documents_df(
        either,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    assert_same_rows(
        deduplicate_by_id(documents_df, "doc_id", "text"),
        create_documents_df(either, [(1, "b"), (2, None), (3, "c")]),
    )


def test_bucket_forms_star_graph_instead_of_all_pairs(spark: SparkSession) -> None:
    entries_df = spark.range(5, 505).select(
        "id", F.posexplode(F.array(F.lit(-1), "id")).alias("position", "bucket")
    )
    members_df = assign_star_centres(entries_df)
    assert members_df.groupBy("centre", "position").count().collect() == [(5, 0, 500)]


def test_bounded_tiles_cover_all_pairs_with_an_unresolved_member(
    spark: SparkSession,
) -> None:
    members_df = spark.range(200).withColumn("centre", F.lit(0))
    tiles = cut_into_tiles(members_df, F.lit(1), 10, settled=F.col("id") >= 30)
    tiles = [
        row[2]
        for row in tiles.groupBy("left", "right")
        .agg(F.sort_array(F.collect_list("id")))
        .collect()
    ]
    covered_pairs = {pair for tile in tiles for pair in combinations(tile, 2)}
    assert {
        pair for pair in combinations(range(200), 2) if pair[0] < 30
    } <= covered_pairs
    assert all(tile[0] < 30 and len(tile) < 40 for tile in tiles)


def test_connected_components_on_path_star_and_random_graphs(
    spark: SparkSession,
) -> None:
    rng = random.Random(0)
    path = rng.sample(range(-40, 0), 40)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 700)), (7, 7)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    actual = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    expected = compute_component_ids({node for edge in edges for node in edge}, edges)
    assert sorted(actual.df.collect()) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_new_edges_merge_existing_components(spark: SparkSession) -> None:
    components = store(
        spark.createDataFrame(
            [(4, 3), (6, 5), (7, 5), (9, 8)], "id long, component_id long"
        )
    )
    merged = merge_components(
        components, spark.createDataFrame([(3, 5), (5, 1)], "a long, b long")
    )
    assert sorted(merged.df.collect()) == [
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 1),
        (9, 8),
    ]
