"""Near-duplicate embedding detection: list-decode vectors to spherical-cap filters, join on them, and verify.

Filter buckets with the same minimum id are merged into a star, which is verified by matrix multiplication, in tiles if
it is large. Pairs are never materialized as rows: a tile returns each vector's link count and one reachable vector id.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.batches import BatchColumns, map_batches
from vitalspark.llm.buckets import (
    FINGERPRINT_COLUMNS,
    TILE_KEYS,
    ExactDuplicates,
    cut_into_tiles,
    mark_largest_component_settled,
    assign_star_centres,
)
from vitalspark.llm.components import connected_components
from vitalspark.llm.cones import CapFilters, design_filters
from vitalspark.llm.expressions import let
from vitalspark.llm.product_codes import NUM_BLOCKS, normalize_rows
from vitalspark.llm.sieve import (
    PACKED_ENTRIES_SCHEMA,
    pack_entries,
    estimate_num_shards,
    find_colliding_entries,
)
from vitalspark.llm.tables import join_group_aggregates, deduplicate_by_id, store
from vitalspark.llm.vectors import as_matrix, is_finite
from vitalspark.operators.groups import named
from vitalspark.runtime import CHUNK_ROWS, get_row_limit, repartition_fixed

# Codes are built for multiples of this dimension. Decode batches are small enough for the scores to stay in cache.
DIMENSION_STEP = 22 * NUM_BLOCKS
DECODE_BATCH_SIZE = 512
# Number of components of a stored mean vector that count as one row towards the broadcast limit.
COMPONENTS_PER_ROW = 8
LINK_STATS_SCHEMA = "id long, n_links long, reached long"
ROUNDING_MARGIN = 1e-9


def _get_block_size(df: DataFrame) -> int:
    """Return the number of vectors on one side of a tile."""
    return get_row_limit(df, CHUNK_ROWS) // 8


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length in double precision. A zero vector yields null components."""

    def normalize(vector: Column) -> Column:
        norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        return let(
            norm, lambda norm: F.transform(vector, lambda x: F.try_divide(x, norm))
        )

    return let(vector, normalize)


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    return normalize_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _sample_unit_vectors(
    vectors: DataFrame, dimension: int, sample_size: int
) -> np.ndarray:
    """Sample and normalize up to ``sample_size`` vectors whose length rounds up to ``dimension``."""
    eligible = vectors.filter(
        F.size("embedding").between(dimension - DIMENSION_STEP + 1, dimension)
    )
    sample = (
        eligible.orderBy(F.xxhash64("id"))
        .limit(sample_size)
        .select(F.col("embedding").cast("array<double>"))
    )
    return normalize_rows(
        as_matrix(sample.toArrow()["embedding"].combine_chunks(), dimension)
    )


def _find_matching_filters(
    embeddings: pa.Array, cap_filters: CapFilters
) -> tuple[np.ndarray, np.ndarray]:
    """Return all matching (row, filter) pairs, sorted by row. The embeddings must have the same length."""
    matches = []
    for start in range(0, len(embeddings), DECODE_BATCH_SIZE):
        rows, filters = cap_filters.passed(
            _to_normalized_matrix(embeddings.slice(start, DECODE_BATCH_SIZE))
        )
        row_order = np.argsort(rows, kind="stable")
        matches.append((start + rows[row_order], filters[row_order]))
    rows, filters = map(np.concatenate, zip(*matches))
    return rows, filters


def _build_candidate_buckets(
    vectors: DataFrame, filters_by_dim: dict[int, CapFilters], n_entries: int
) -> DataFrame:
    """Build a bucket of ids for each filter matched by multiple vectors. ``n_entries`` estimates the total matches."""
    n_shards = estimate_num_shards(vectors, n_entries)

    def decode(ids: pa.Array, embeddings: pa.Array) -> BatchColumns:
        lengths = pc.list_value_length(embeddings).to_numpy()
        packed = []
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            rows, filters = _find_matching_filters(
                embeddings.take(indices),
                filters_by_dim[length + -length % DIMENSION_STEP],
            )
            packed.append(
                pack_entries(length, ids.to_numpy()[indices[rows]], filters, n_shards)
            )
        return [pa.concat_arrays(map(pa.array, column)) for column in zip(*packed)]

    return store(
        find_colliding_entries(
            map_batches(
                vectors.select("id", "embedding"), decode, PACKED_ENTRIES_SCHEMA
            )
        )
    ).df


def _duplicate_pair_mask(earlier_stars: pa.Array) -> np.ndarray:
    """Return a mask of the pairs in a tile that are already counted in a star with a smaller centre."""
    stars, star_indices = np.unique(
        earlier_stars.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(earlier_stars), len(stars)), np.float32)
    membership[pc.list_parent_indices(earlier_stars).to_numpy(), star_indices] = 1
    return membership @ membership.T > 0


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels[new_labels]
    return labels


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    ids, copy_counts, blocks = (
        tile[name].to_numpy() for name in ("id", "copies", "block")
    )
    unit_vectors = _to_normalized_matrix(tile["embedding"].combine_chunks())
    sides = ids if tile["left"][0] == tile["right"][0] else blocks
    cliques = tile["clique"].fill_null(0).to_numpy()
    has_no_clique = tile["clique"].is_null().to_numpy()
    is_candidate = (sides[:, None] != sides) & (
        (cliques[:, None] != cliques) | has_no_clique[:, None] | has_no_clique
    )
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine) & is_candidate
    if adjacency.any():
        adjacency = (adjacency | adjacency.T) & ~_duplicate_pair_mask(
            tile["earlier_stars"].combine_chunks()
        )
    link_stats = {
        "id": ids,
        "n_links": adjacency @ copy_counts,
        "reached": ids[_label_connected_components(adjacency)],
    }
    return pa.table(
        {name: values[link_stats["n_links"] > 0] for name, values in link_stats.items()}
    )


def _find_tight_cliques(
    members: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Find the ids within half the threshold angle of a large star's centroid, with that star as their ``clique``.

    By the triangle inequality all vectors in a clique are linked, so a huge near-duplicate group takes linear time.
    """
    large_stars = store(
        members.groupBy("centre")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > _get_block_size(members))
    )
    if not large_stars.size:
        return members.filter(F.lit(False)).selectExpr(
            "id", "centre AS clique", "1L AS copies"
        )

    star_vectors = join_group_aggregates(
        members, large_stars, ["centre"], spread_by="id"
    ).join(vectors.hint("merge"), "id")
    star_vectors = star_vectors.withColumn(
        "embedding", _l2_normalize(F.col("embedding"))
    )
    coordinates = star_vectors.select("centre", "n_rows", F.posexplode("embedding"))
    sums = (
        coordinates.groupBy("centre", "n_rows", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("centre", "n_rows")
    )
    centroids = sums.agg(
        _l2_normalize(
            F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
        ).alias("mean")
    )
    centroids = store(centroids, F.sum(F.ceil(F.size("mean") / COMPONENTS_PER_ROW)))
    is_near_centroid = (
        _dot(F.col("embedding"), F.col("mean"))
        >= math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN
    )
    clique_members = join_group_aggregates(
        star_vectors.drop("n_rows"), centroids, ["centre"], spread_by="id"
    ).filter(is_near_centroid)
    clique = F.max(F.struct("n_rows", "centre"))["centre"].alias("clique")
    return store(clique_members.groupBy("id", "copies").agg(clique)).df


def _verify_stars(
    members: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Verify candidate pairs, returning id, n_links and one reachable id per vector and tile or clique."""
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("centre")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members = store(
        members.withColumn(
            "earlier_stars", F.collect_list("centre").over(preceding_window)
        )
    )
    vectors = store(vectors.join(members.hinted(), "id", "semi")).df
    cliques = _find_tight_cliques(members.df, vectors, min_cosine)
    clique_stats = cliques.groupBy("clique").agg(
        *named(total=F.sum("copies"), reached=F.min("id"), n_rows=F.count("*"))
    )
    clique_links = join_group_aggregates(
        cliques, store(clique_stats), ["clique"], spread_by="id"
    )

    members = store(
        members.df.join(cliques.select("id", "clique").hint("merge"), "id", "left")
    ).df
    tiles = cut_into_tiles(
        mark_largest_component_settled(members, "clique"),
        F.lit(1),
        _get_block_size(members),
        F.col("settled"),
    )
    tiles = repartition_fixed(
        tiles.join(vectors.hint("merge"), "id"), *TILE_KEYS
    ).groupBy(TILE_KEYS)
    tile_links = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, min_cosine), LINK_STATS_SCHEMA
    )
    return tile_links.unionByName(
        clique_links.selectExpr("id", "total - copies AS n_links", "reached")
    )


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-4,
    collisions_per_filter: float = 0.002,
    sample_size: int = 1_000,
) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding) whose double-precision cosine similarity is at least ``min_cosine``.

    A pair exactly at the threshold is missed with probability about ``miss_rate``, and closer pairs far less often.
    Pairs below it are never linked. Filters become more selective as the table grows, so that each matches about
    ``collisions_per_filter`` unrelated vectors, and are fitted to a sample of ``sample_size`` vectors. Every vector is
    indexed, and the miss rate does not depend on the sample. Returns one row per vector: vec_id, n_links (number of
    directly linked vectors), component_id (smallest vec_id in its component) and kept (vec_id equals component_id).

    Vectors that are null, empty or zero, or have a null or non-finite component, get no links. Exact duplicates are
    compared once and all linked; vectors of different lengths are never linked. Rows with a null vec_id are dropped,
    and duplicate vec_ids keep the greatest vector. Other columns are ignored, and empty input returns no rows.
    """
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    fingerprint = {
        name: F.when(is_valid, F.xxhash64(F.lit(name), "embedding"))
        for name in FINGERPRINT_COLUMNS
    }
    deduplicated = deduplicate_by_id(vectors, "vec_id", "embedding").select(
        F.col("vec_id").cast("long").alias("id"), "embedding"
    )
    exact_duplicates = ExactDuplicates(deduplicated.withColumns(fingerprint))
    unique_vectors = exact_duplicates.originals().select("id", "embedding", "copies")

    dimension_counts = (
        unique_vectors.groupBy(
            F.ceil(F.size("embedding") / DIMENSION_STEP) * DIMENSION_STEP
        )
        .count()
        .collect()
    )
    filters_by_dim = {
        dimension: design_filters(
            _sample_unit_vectors(unique_vectors, dimension, sample_size),
            count,
            min_cosine,
            miss_rate,
            collisions_per_filter,
        )
        for dimension, count in dimension_counts
    }
    n_entries = sum(
        count * filters_by_dim[dimension].per_vector
        for dimension, count in dimension_counts
    )
    members = assign_star_centres(
        _build_candidate_buckets(unique_vectors, filters_by_dim, n_entries)
    ).distinct()
    link_stats = store(_verify_stars(members, unique_vectors, min_cosine)).df

    link_counts = link_stats.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    clustered = exact_duplicates.share(
        link_counts.join(
            connected_components(link_stats.select("id", "reached")).hinted(),
            "id",
            "left",
        )
    )
    clustered = clustered.selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component_id, original) AS component_id",
    )
    return clustered.withColumn("kept", F.col("vec_id") == F.col("component_id"))
