"""Compress integer vectors to one byte per subvector by product quantisation (Jégou, Douze and Schmid, 2011).

Squared distance is additive across dimensions, so subvectors with a common prefix share their partial distances to a
codebook's centroids. The distinct subvectors, sorted lexicographically, form the leaves of a trie. A depth-first
traversal passes each node's partial distances to its children, and each leaf selects the nearest centroid.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_parent_indices,
    find_run_starts,
)
from vitalspark.llm.tables import store
from vitalspark.llm.vectors import (
    MAX_LONG,
    as_matrix,
    select_exact_dtype,
    get_max_dimension,
    apply_if_complete,
    to_nullable_longs,
    max_abs_entry,
    sum_batches,
    filter_complete_vectors,
    zero_pad,
)
from vitalspark.models.coefficients import create_small_dataframe
from vitalspark.runtime import get_shuffle_partitions

# Adjacent branches are traversed in batches of at most this many leaves, so that their distances stay in CPU cache.
LEAF_BATCH_SIZE = 512


def _longest_shared_prefix_lengths(subvectors: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each sorted, distinct subvector shares with any other."""
    prefix_lengths = np.logical_and.accumulate(
        subvectors[1:] == subvectors[:-1], axis=1
    ).sum(axis=1)
    return np.maximum(np.append(prefix_lengths, 0), np.append(0, prefix_lengths))


def find_nearest_centroids(
    subvectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid's index and squared distance for each sorted, distinct subvector.

    Ties go to the lowest index. Below its last branching node, a leaf has a single edge for all remaining dimensions,
    so the distances for that suffix are computed with a matrix product.
    """
    dtype = select_exact_dtype(
        4 * subvectors.shape[1] * max_abs_entry(subvectors, centroids) ** 2
    )
    branch_depths = _longest_shared_prefix_lengths(subvectors)
    subvectors = subvectors.astype(dtype)
    centroids = centroids.astype(dtype)
    nearest = np.zeros(len(subvectors), np.uint8)
    min_distances = np.zeros(len(subvectors), dtype)

    # Each stack entry is (depth, leaves, each leaf's ancestor at that depth, the ancestors' partial distances).
    stack = [
        (
            0,
            np.arange(len(subvectors)),
            np.zeros(len(subvectors), int),
            np.zeros((1, len(centroids)), dtype),
        )
    ]
    while stack:
        depth, leaves, nodes, prefix_distances = stack.pop()
        if len(leaves) > LEAF_BATCH_SIZE:
            stack.append(
                (
                    depth,
                    leaves[LEAF_BATCH_SIZE:],
                    nodes[LEAF_BATCH_SIZE:],
                    prefix_distances,
                )
            )
            leaves = leaves[:LEAF_BATCH_SIZE]
            nodes = nodes[:LEAF_BATCH_SIZE]

        is_terminal = branch_depths[leaves] == depth
        suffixes = subvectors[leaves[is_terminal], depth:]
        centroid_suffixes = centroids[:, depth:]
        distances = suffixes @ (-2 * centroid_suffixes.T)
        distances += (
            prefix_distances + (centroid_suffixes * centroid_suffixes).sum(axis=1)
        )[nodes[is_terminal]]
        nearest[leaves[is_terminal]] = distances.argmin(axis=1)
        min_distances[leaves[is_terminal]] = distances.min(axis=1) + (
            suffixes * suffixes
        ).sum(axis=1)

        leaves = leaves[~is_terminal]
        nodes = nodes[~is_terminal]
        if len(leaves):
            starts = find_run_starts(nodes, subvectors[leaves, depth])
            child_distances = (
                prefix_distances[nodes[starts]]
                + (subvectors[leaves[starts], depth, None] - centroids[:, depth]) ** 2
            )
            stack.append(
                (
                    depth + 1,
                    leaves,
                    lengths_to_parent_indices(np.diff(starts, append=len(leaves))),
                    child_distances,
                )
            )
    return nearest, min_distances if dtype is object else min_distances.astype(np.int64)


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks. ``entries`` holds integer centroids, indexed by subspace, code and dimension."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Return a digest of all centroid values, comma-joined in order, for matching codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet directory. Stored codes cannot be decoded without them."""
        row = list(self.entries.shape), self.entries.ravel().tolist()
        create_small_dataframe(
            spark, [row], "shape array<int>, entries array<long>"
        ).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, sha256: str | None = None
    ) -> "Codebooks":
        """Load codebooks written by ``save``. Raise ValueError if ``sha256`` is given and does not match."""
        row = spark.read.parquet(path).first()
        codebooks = cls(np.array(row.entries, np.int64).reshape(row.shape))
        if sha256 not in (None, codebooks.sha256()):
            raise ValueError(
                f"the codebooks in {path} are not those with the digest {sha256}"
            )
        return codebooks

    def _encode_batch(self, vectors: pa.Array) -> pa.Array:
        n_parts, _, width = self.entries.shape
        subvectors = as_matrix(vectors, n_parts * width).reshape(
            len(vectors), n_parts, width
        )
        codes = np.zeros((len(vectors), n_parts), np.uint8)
        errors = np.zeros(len(vectors), object)
        for position, centroids in enumerate(self.entries):
            order = np.lexsort(subvectors[:, position].T[::-1])
            starts = find_run_starts(*subvectors[order, position].T)
            leaf_indices = lengths_to_parent_indices(np.diff(starts, append=len(order)))
            nearest, min_distances = find_nearest_centroids(
                subvectors[order[starts], position], centroids
            )
            codes[order, position] = nearest[leaf_indices]
            errors[order] += min_distances[leaf_indices]
        columns = to_binary_array(
            codes.ravel(), np.full(len(vectors), n_parts)
        ), to_nullable_longs(errors)
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    def encode(self, vector: Column | str) -> Column:
        """Encode a vector as a struct of ``code`` (one byte per subvector) and squared reconstruction ``error``.

        Each subvector maps to its nearest centroid, with ties going to the lowest index. Short or empty vectors are
        zero-padded, and the error is null if it overflows a long. The result is null if the vector is null or contains
        a null, or if the codebooks are empty.
        """

        @F.arrow_udf("code binary, error long")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            return self._encode_batch(vectors)

        if not self.entries.size:
            return F.lit(None).cast(encode_vectors.returnType)
        return apply_if_complete(encode_vectors, vector)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code. Return null for a null code."""
        n_parts, _, width = self.entries.shape

        @F.arrow_udf("array<long>")
        def decode_vectors(codes: pa.Array) -> pa.Array:
            indices, offsets = flatten_bytes(codes.fill_null(b""))
            vectors = self.entries[np.arange(n_parts), indices.reshape(-1, n_parts)]
            return to_list_array(vectors.ravel(), np.diff(offsets) * width)

        return F.when(F.isnotnull(code), decode_vectors(code))


def _count_distinct_subvectors(
    vectors: DataFrame, n_parts: int, width: int
) -> DataFrame:
    """Return each position's distinct subvectors with their ``count``, sorted so that common prefixes are adjacent."""
    padded = vectors.select(zero_pad("vector", n_parts * width).alias("vector"))
    subvectors = F.array(
        *(F.slice("vector", position * width + 1, width) for position in range(n_parts))
    )
    counts = (
        padded.select(F.posexplode(subvectors).alias("position", "part"))
        .groupBy("position", "part")
        .count()
    )
    partitioned = counts.repartitionByRange(
        get_shuffle_partitions(vectors), "position", "part"
    )
    return store(partitioned.sortWithinPartitions("position", "part")).df


def _update_centroids(centroids: np.ndarray, subvector_counts: DataFrame) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm, weighting each distinct subvector by its count."""
    n_parts, n_entries, width = centroids.shape
    shape = (n_parts, n_entries, width + 1)

    def weighted_sums(
        positions: pa.Array, subvectors: pa.Array, counts: pa.Array
    ) -> np.ndarray:
        positions = positions.to_numpy()
        subvectors = as_matrix(subvectors, width)
        counts = counts.to_numpy()
        sums = np.zeros(
            shape,
            (
                np.int64
                if max_abs_entry(subvectors) * int(counts.sum()) <= MAX_LONG
                else object
            ),
        )
        for position in np.unique(positions):
            points = subvectors[positions == position]
            weights = counts[positions == position, None].astype(sums.dtype)
            np.add.at(
                sums[position],
                find_nearest_centroids(points, centroids[position])[0],
                np.hstack([points * weights, weights]),
            )
        return sums

    sums, counts = np.split(
        sum_batches(subvector_counts, weighted_sums, shape, exact=True), [width], axis=2
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def fit_codebooks(
    vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, n_iterations: int = 4
) -> Codebooks:
    """Fit a codebook for each of ``n_parts`` equal, contiguous subspaces on all ``vectors`` (vec_id, vector of longs).

    Centroids are initialised from the ``n_entries`` rows with the smallest ids, or from all rows if there are fewer.
    Each iteration moves every centroid to the mean of its assigned subvectors, rounded down. Centroids of empty
    clusters are left unchanged.

    Vectors that are null or contain a null are skipped. Short or empty vectors are zero-padded to a common length
    divisible by ``n_parts``. Duplicate rows are all counted. During initialisation, rows with the same id are ordered
    by vector, and null ids sort last. Other columns are ignored, and an empty table gives empty codebooks.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("an index has to fit in a byte")
    vectors = filter_complete_vectors(vectors.select("vec_id", "vector"))
    width = max(math.ceil(get_max_dimension(vectors) / n_parts), 1)
    seeds = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(n_entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    centroids = (
        as_matrix(seeds, n_parts * width)
        .reshape(len(seeds), n_parts, width)
        .swapaxes(0, 1)
    )
    subvector_counts = _count_distinct_subvectors(vectors, n_parts, width)
    for _ in range(n_iterations):
        centroids = _update_centroids(centroids, subvector_counts)
    return Codebooks(centroids)
