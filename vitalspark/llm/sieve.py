"""Filter singleton buckets out of a similarity join before their entries are exploded into rows.

In a fine-grained index, nearly all buckets contain one id and produce no candidate pairs. Each batch therefore packs
its entries into one row per shard, at a few bytes per entry, and a shard emits rows only for buckets it sees repeatedly.

Each bucket sends one id per batch to its primary shard, which detects collisions across batches. If a bucket has
multiple ids in a batch, they are also sent together to a salted shard that varies by batch. This spreads even very
large buckets across all shards.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitalspark.llm.batches import BatchColumns, to_list_array, mix64
from vitalspark.runtime import get_shuffle_partitions, repartition_fixed

# A bucket is keyed by its primary shard (homes) and a 32-bit fingerprint (marks). Buckets with the same key are merged,
# which only adds candidates.
PACKED_ENTRIES_SCHEMA = (
    "kind int, shard int, homes array<int>, marks array<int>, ids array<long>"
)
ENTRIES_PER_SHARD = 1 << 20


def estimate_num_shards(df: DataFrame, n_entries: int) -> int:
    """Return a shard count high enough to use the whole cluster and limit each shard to a few megabytes."""
    return max(get_shuffle_partitions(df), -(-n_entries // ENTRIES_PER_SHARD))


def pack_entries(
    kind: int, ids: np.ndarray, buckets: np.ndarray, n_shards: int
) -> BatchColumns:
    """Pack (id, 64-bit bucket hash) pairs into ``PACKED_ENTRIES_SCHEMA`` columns. Each kind is grouped separately.

    Entry order is preserved within a row, so runs of the same id compress well.
    """
    buckets = buckets.view(np.uint64)
    modulus = np.uint64(n_shards)
    primary_shards = ((buckets >> np.uint64(32)) % modulus).astype(np.int32)
    fingerprints = buckets.astype(np.int32)
    _, first_indices, bucket_indices, bucket_sizes = np.unique(
        buckets, return_index=True, return_inverse=True, return_counts=True
    )
    representatives = np.sort(first_indices)
    collisions = np.flatnonzero(bucket_sizes[bucket_indices] > 1)
    salted_shards = (
        mix64(
            buckets[collisions]
            + ids[first_indices[bucket_indices[collisions]]].view(np.uint64)
        )
        % modulus
    )

    shards = np.concatenate(
        [primary_shards[representatives], salted_shards.astype(np.int32)]
    )
    entry_indices = np.concatenate([representatives, collisions])[
        np.argsort(shards, kind="stable")
    ]
    shard_ids, shard_sizes = np.unique(shards, return_counts=True)
    return (
        np.full_like(shard_ids, kind),
        shard_ids,
        *(
            to_list_array(values[entry_indices], shard_sizes)
            for values in (primary_shards, fingerprints, ids)
        ),
    )


def _find_shard_collisions(shard: pa.Table) -> pa.Table:
    primary_shards, fingerprints, ids = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("homes", "marks", "ids")
    )
    bucket_keys = primary_shards.astype(np.uint64) << np.uint64(32) | fingerprints.view(
        np.uint32
    )
    sorted_keys = np.sort(bucket_keys)
    is_collision = pc.is_in(
        bucket_keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ).to_numpy(zero_copy_only=False)
    buckets = mix64(
        mix64(bucket_keys[is_collision]) + np.uint64(shard["kind"][0].as_py())
    )
    return pa.table({"bucket": buckets.view(np.int64), "id": ids[is_collision]})


def find_colliding_entries(packed_entries: DataFrame) -> DataFrame:
    """Return the bucket and id of every entry that shares its bucket with another. An entry may appear twice."""
    shards = repartition_fixed(packed_entries, "kind", "shard").groupBy("kind", "shard")
    return shards.applyInArrow(
        lambda shard: _find_shard_collisions(shard), "bucket long, id long"
    )
