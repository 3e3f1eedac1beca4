"""Exact top-k maximum inner product search for any number of queries and data vectors.

Queries and data share the top level of a cover tree, whose nodes are the *cells* used to partition them. Each query
first searches its own cell. It is then routed to the other cells that could reach its k-th score, given their covering
radius. Cells are split into tiles of bounded size, and each tile builds the subtrees and runs a dual-tree search.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.batches import BatchColumns, to_list_array, map_batches
from vitalspark.llm.cover_trees import (
    DualTreeSearch,
    balls,
    score_upper_bounds,
    squared_distances,
)
from vitalspark.llm.tables import deduplicate_by_id, store
from vitalspark.llm.vectors import as_matrix, filter_complete_vectors
from vitalspark.operators.groups import named
from vitalspark.runtime import (
    CHUNK_ROWS,
    get_row_limit,
    get_shuffle_partitions,
    repartition_fixed,
)

# Cell centres are broadcast, and are selected from SAMPLES_PER_CELL rows per cell. Neither setting affects the results.
MAX_CELLS = 1_024
SAMPLES_PER_CELL = 8
TILE_KEYS = ["cell", "block", "query_block"]
MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def _prepare_search_input(df: DataFrame, is_query: bool) -> DataFrame:
    deduplicated = deduplicate_by_id(
        df.select(F.col("vec_id").cast("long"), "vector"), "vec_id", "vector"
    )
    return filter_complete_vectors(deduplicated).withColumn("is_query", F.lit(is_query))


def _get_block_size(data: DataFrame, n_rows: int) -> int:
    """Return the number of vectors per tile side, small enough to fit in a task and to give every task a tile."""
    chunk_rows = get_row_limit(data, CHUNK_ROWS)
    return min(
        max(
            math.ceil(n_rows / get_shuffle_partitions(data)), math.ceil(chunk_rows / 16)
        ),
        4 * chunk_rows,
    )


def _select_cell_centres(df: DataFrame, n_cells: int, dimension: int) -> np.ndarray:
    """Select centres farthest-first from a sample. As in a cover tree, their separation bounds the covering radius."""
    sample = (
        df.orderBy(F.xxhash64("vec_id"), "is_query")
        .limit(n_cells * SAMPLES_PER_CELL)
        .toArrow()
    )
    points = as_matrix(sample["vector"].combine_chunks(), dimension).astype(float)
    centre_indices = []
    distances = np.full(len(points), np.inf)
    while len(centre_indices) < n_cells and distances.any():
        centre_indices.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(points - points[centre_indices[-1]], axis=1)
        )
    return points[centre_indices]


def _assign_cells(df: DataFrame, centres: Broadcast) -> DataFrame:
    """Add the ``cell`` of each row's nearest centre and the ``distance`` to that centre."""

    def assign_batch(
        ids: pa.Array, vectors: pa.Array, is_query: pa.Array
    ) -> BatchColumns:
        points = as_matrix(vectors, centres.value.shape[1]).astype(float)
        cells = squared_distances(points, centres.value).argmin(axis=1).astype(np.int32)
        return (
            ids,
            vectors,
            is_query,
            cells,
            np.linalg.norm(points - centres.value[cells], axis=1),
        )

    schema = (
        "vec_id long, vector array<long>, is_query boolean, cell int, distance double"
    )
    return store(map_batches(df, assign_batch, schema)).df


def _to_score_lower_bounds(scores: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.cast(scores, pa.float64(), safe=False).fill_null(-np.inf).to_numpy()


def _route_to_candidate_cells(
    queries: DataFrame, centres: Broadcast, radius_by_cell: dict[int, float]
) -> DataFrame:
    """Replicate each query to every other ``cell`` that could reach its score lower bound (``floor``)."""
    cells = np.array(list(radius_by_cell), np.int32)
    radii = np.array(list(radius_by_cell.values()))

    def route_batch(
        ids: pa.Array,
        vectors: pa.Array,
        lower_bounds: pa.Array,
        assigned_cells: pa.Array,
    ) -> BatchColumns:
        points = as_matrix(vectors, centres.value.shape[1]).astype(float)
        is_candidate = (
            score_upper_bounds(balls(points, 0.0), balls(centres.value[cells], radii))
            >= _to_score_lower_bounds(lower_bounds)[:, None]
        )
        is_candidate &= cells != assigned_cells.to_numpy()[:, None]
        return (
            ids,
            vectors,
            lower_bounds,
            to_list_array(cells[np.nonzero(is_candidate)[1]], is_candidate.sum(axis=1)),
        )

    schema = "vec_id long, vector array<long>, floor long, cell array<int>"
    routed = store(
        map_batches(
            queries.select("vec_id", "vector", "floor", "cell"), route_batch, schema
        )
    ).df
    return routed.withColumn("cell", F.explode("cell"))


def _search_tile(tile: pa.Table, dimension: int, k: int) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    data = tile.filter(pc.invert(tile["is_query"]))
    match_columns = [np.zeros(0, np.int64)] * 3
    if len(queries) and len(data):
        query_points, data_points = (
            as_matrix(side["vector"].combine_chunks(), dimension)
            for side in (queries, data)
        )
        query_ids = queries["vec_id"].to_numpy()
        data_ids = data["vec_id"].to_numpy()
        match_columns = DualTreeSearch(
            query_points,
            query_ids,
            _to_score_lower_bounds(queries["floor"]),
            data_points,
            data_ids,
            k,
        ).run()
    return pa.table(list(match_columns), ["query_id", "vec_id", "score"])


def _tiles(queries: DataFrame, data: DataFrame, block_rows: int) -> DataFrame:
    """Replicate rows so that each query-vector pair in a cell lands in exactly one tile, regardless of cell size."""
    is_query = F.col("is_query")
    df = queries.select(
        "cell", "vec_id", "vector", "floor", F.lit(True).alias("is_query")
    )
    df = df.unionByName(
        data.select("cell", "vec_id", "vector", "is_query"), allowMissingColumns=True
    )
    side_filters = {"block": ~is_query, "query_block": is_query}
    n_blocks = (
        F.ceil(F.count_if(side_filter) / block_rows).alias(name)
        for name, side_filter in side_filters.items()
    )
    block_counts = df.groupBy("cell").agg(*n_blocks)
    df = df.join(
        F.broadcast(block_counts.filter("block > 0 AND query_block > 0")), "cell"
    )
    for name, side_filter in side_filters.items():
        hashed_block = F.array(F.pmod(F.xxhash64("vec_id"), F.col(name)))
        all_blocks = F.sequence(F.lit(0), F.col(name) - 1)
        df = df.withColumn(
            name, F.explode(F.when(side_filter, hashed_block).otherwise(all_blocks))
        )
    return repartition_fixed(df, *TILE_KEYS)


def _best(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per query.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def top_inner_products(queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` rows of ``data`` with the largest inner product for each query, or all rows if there are fewer.

    Both inputs need a vec_id and a vector of longs. A query never matches the row with its own id. The output columns
    are query_id, rank (1-based), vec_id and score. Ties go to the smaller vec_id, and scores are clamped to the range
    of a long. The result is exact. Pruning is effective on clustered vectors, but not on uniformly distributed
    high-dimensional ones.

    Vectors that are null or contain nulls are skipped. Shorter vectors, including empty ones, are zero-padded. Rows
    with a null vec_id are dropped, and the rest are deduplicated by vec_id, keeping the greatest vector. Extra columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    combined = _prepare_search_input(queries, is_query=True).union(
        _prepare_search_input(data, is_query=False)
    )
    n_rows, dimension = combined.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    block_rows = _get_block_size(data, n_rows)
    centres = _select_cell_centres(
        combined, min(math.ceil(n_rows / block_rows), MAX_CELLS), dimension
    )
    centres = data.sparkSession.sparkContext.broadcast(centres)
    combined = _assign_cells(combined, centres)
    queries, data = combined.filter("is_query"), combined.filter("NOT is_query")

    def search_cells(cell_queries: DataFrame) -> DataFrame:
        tiles = _tiles(cell_queries, data, block_rows).groupBy(TILE_KEYS)
        return tiles.applyInArrow(
            lambda tile: _search_tile(tile, dimension, k), MATCHES_SCHEMA
        )

    initial_matches = store(
        _best(search_cells(queries.withColumn("floor", F.lit(None).cast("long"))), k)
    ).df
    lower_bounds = initial_matches.filter(F.col("rank") == k).select(
        *named(vec_id=F.col("query_id"), floor=F.col("score"))
    )
    radius_by_cell = dict(data.groupBy("cell").agg(F.max("distance")).collect())
    routed_queries = _route_to_candidate_cells(
        queries.join(lower_bounds.hint("merge"), "vec_id", "left"),
        centres,
        radius_by_cell,
    )
    return _best(
        search_cells(routed_queries).unionByName(initial_matches.drop("rank")), k
    )
