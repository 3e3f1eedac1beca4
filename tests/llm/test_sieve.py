"""Tests that the collision filter keeps exactly the buckets with multiple IDs and spreads hot buckets across shards."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from vitalspark.llm.batches import mix64
from vitalspark.llm.sieve import (
    PACKED_ENTRIES_SCHEMA,
    pack_entries,
    find_colliding_entries,
)


def hash_integers(values: np.ndarray) -> np.ndarray:
    return mix64(values.astype(np.uint64))


def get_bucket_members(entries: Iterable[tuple]) -> list[list[int]]:
    ids_by_bucket = defaultdict(set)
    for bucket, entry_id in entries:
        ids_by_bucket[bucket].add(entry_id)
    return sorted(map(sorted, ids_by_bucket.values()))


def test_finds_all_collisions_within_and_across_batches(spark: SparkSession) -> None:
    ids = np.arange(-1_500, 1_500)
    kinds = ids % 2
    buckets = hash_integers(
        np.where(ids % 3, np.random.default_rng(0).integers(1, 1_500, len(ids)), 0)
    )
    batches = [
        (kind, indices)
        for kind in (0, 1)
        for indices in np.split(np.flatnonzero(kinds == kind), [0, 1, 400, 900])
    ]
    column_names = StructType.fromDDL(PACKED_ENTRIES_SCHEMA).names
    packed_tables = [
        pa.table(
            list(pack_entries(kind, ids[indices], buckets[indices], 7)), column_names
        )
        for kind, indices in batches
    ]
    collisions_df = find_colliding_entries(
        spark.createDataFrame(pa.concat_tables(packed_tables).combine_chunks())
    )
    all_buckets = get_bucket_members(zip(zip(kinds, buckets), ids.tolist()))
    assert (
        get_bucket_members(collisions_df.collect())
        == [members for members in all_buckets if len(members) > 1]
        != all_buckets
    )


def test_hot_bucket_is_distributed_across_shards() -> None:
    shard_sizes = Counter()
    for ids in np.split(np.arange(100_000), 200):
        _, shards, _, _, packed_values = pack_entries(
            0, ids, hash_integers(np.ones_like(ids)), 10
        )
        shard_sizes.update(dict(zip(shards, packed_values.value_lengths().to_pylist())))
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 20_000
