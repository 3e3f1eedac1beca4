"""Correct beat detection errors by splitting intervals with missed beats and merging those with false beats.

A series is segmented into groups of up to three intervals, and each group is replaced by up to three equal intervals
with the same total duration. Finding the minimum-cost segmentation is a shortest-path problem, solved by dynamic
programming vectorized across series.

A group extends at most two intervals into the next chunk, so each chunk of a long series has three possible entry
offsets and three exit offsets. Each chunk is reduced to a 3x3 transition cost matrix, the best path is found from these
matrices alone, and each chunk then reconstructs its own part. The result matches a single pass over the whole series.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.groups import skew_safe_left_join, named, null_safe_join
from vitalspark.operators.ranks import compute_quantiles
from vitalspark.operators.routines import map_series
from vitalspark.operators.series import CHUNK, Series, lead_value
from vitalspark.runtime import (
    limit_arrow_batch_size,
    materialize_large,
    repartition_fixed,
)

GROUP_SIZES = np.arange(1, 4)
BOUNDARY_OFFSETS = range(len(GROUP_SIZES))
# Penalty per inserted or removed beat, added to the squared relative deviation of the new intervals from the median.
EDIT_COST = 0.05
TIE_TOLERANCE = 1e-9
# Cap the cost of extreme intervals so that an infinite cost always means an infeasible path.
MAX_COST = 1e200
CHUNK_BATCH_SIZE = 256

TRANSITIONS_SCHEMA = "costs array<double>, counts array<long>, preferred array<long>"
INTERVALS_SCHEMA = "array<struct<ibi: double, first_seq: long, last_seq: long, n_old: long, n_new: long>>"


def _select_min_cost(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost along the last axis and its ``GROUP_SIZES`` value, breaking ties by smallest size."""
    min_cost = costs.min(axis=-1)
    return (
        min_cost,
        GROUP_SIZES[(costs <= min_cost[..., None] + TIE_TOLERANCE).argmax(axis=-1)],
    )


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


class _Lattice:
    """Shortest-path lattice over concatenated chunks. Each chunk has a node per interval it owns, plus three exit nodes."""

    def __init__(self, stretches: pa.StructArray) -> None:
        beats = stretches.field("beats")
        self.n_own = stretches.field("n_own").to_numpy()
        lengths = beats.value_lengths().to_numpy()
        n_nodes = self.n_own + len(GROUP_SIZES)
        self.first = np.cumsum(n_nodes) - n_nodes
        self.end = self.first + self.n_own
        beat_nodes = np.repeat(
            self.first - np.cumsum(lengths) + lengths, lengths
        ) + np.arange(lengths.sum())
        self.seq = np.zeros(n_nodes.sum(), np.int64)
        ibi = np.full(n_nodes.sum(), np.nan)
        self.seq[beat_nodes], ibi[beat_nodes] = (
            column.to_numpy() for column in beats.flatten().flatten()
        )

        # Costs are indexed by (start node, number of input intervals, number of output intervals).
        with np.errstate(over="ignore"):
            self.totals = np.column_stack(
                [np.roll(ibi, -offset) for offset in BOUNDARY_OFFSETS]
            ).cumsum(axis=1)
            relative_ibi = (
                self.totals[..., None]
                / GROUP_SIZES
                / np.repeat(stretches.field("median"), n_nodes)[:, None, None]
            )
            costs = GROUP_SIZES * (relative_ibi - 1) ** 2 + EDIT_COST * (
                GROUP_SIZES[:, None] + GROUP_SIZES - 2
            )
        self.costs, self.n_new = _select_min_cost(
            np.where(np.isnan(costs), np.inf, np.minimum(costs, MAX_COST))
        )

    def solve(self, exit_offsets: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum cost from each node to its chunk's exit, and the size of the first group on that path."""
        cost_to_go = np.full(len(self.seq), np.inf)
        n_old = np.ones(len(self.seq), np.int64)
        cost_to_go[self.end + exit_offsets] = 0.0
        for step in range(1, self.n_own.max() + 1):
            nodes = self.end[self.n_own >= step] - step
            cost_to_go[nodes], n_old[nodes] = _select_min_cost(
                self.costs[nodes] + cost_to_go[nodes[:, None] + GROUP_SIZES]
            )
        return cost_to_go, n_old

    def follow(self, n_old: np.ndarray, entry_offsets: np.ndarray | int) -> np.ndarray:
        """Trace the path from each entry, returning the output interval count at each group's start node and 0 elsewhere."""
        output_counts = np.zeros(len(self.seq), np.int64)
        nodes = self.first + entry_offsets
        end = self.end
        while (is_active := nodes < end).any():
            nodes, end = nodes[is_active], end[is_active]
            output_counts[nodes] = self.n_new[nodes, n_old[nodes] - 1]
            nodes = nodes + n_old[nodes]
        return output_counts


def _compute_chunk_transitions(stretches: pa.StructArray) -> pa.Array:
    """Compute each chunk's minimum cost and output count per (entry, exit), and the exit tie-break order per entry."""
    lattice = _Lattice(stretches)
    n_offsets = len(GROUP_SIZES)
    costs = np.zeros((len(stretches), n_offsets, n_offsets))
    output_counts = np.zeros((len(lattice.seq), n_offsets, n_offsets), np.int64)
    for exit_offset in BOUNDARY_OFFSETS:
        cost_to_go, n_old = lattice.solve(exit_offset)
        for entry_offset in BOUNDARY_OFFSETS:
            costs[:, entry_offset, exit_offset] = cost_to_go[
                lattice.first + entry_offset
            ]
            output_counts[:, entry_offset, exit_offset] = lattice.follow(
                n_old, entry_offset
            )

    # Prefer the path with the smaller group at the first divergence, i.e. the one whose next group starts earlier.
    preferred_exits = [
        sorted(
            BOUNDARY_OFFSETS,
            key=lambda exit_offset: (
                output_counts[start:end, entry_offset, exit_offset] == 0
            ).tobytes(),
        )
        for start, end in zip(lattice.first, lattice.end, strict=True)
        for entry_offset in BOUNDARY_OFFSETS
    ]
    fields = {
        "costs": costs,
        "counts": np.add.reduceat(output_counts, lattice.first),
        "preferred": np.array(preferred_exits),
    }
    lengths = np.full(len(stretches), n_offsets**2)
    return pa.StructArray.from_arrays(
        [_to_list_array(values.ravel(), lengths) for values in fields.values()],
        list(fields),
    )


def _find_best_path(chunks: pd.DataFrame) -> pd.DataFrame:
    """Find a series' minimum-cost path from the output of ``_compute_chunk_transitions``.

    Returns each chunk's entry and exit offsets and the number of output beats that precede it.
    """
    shape = (len(chunks), len(GROUP_SIZES), len(GROUP_SIZES))
    costs, counts, preferred_exits = (
        np.stack(chunks[name]).reshape(shape)
        for name in ("costs", "counts", "preferred")
    )
    cost_to_go = np.full((len(chunks) + 1, len(GROUP_SIZES)), np.inf)
    cost_to_go[-1, 0] = 0.0
    for i in reversed(range(len(chunks))):
        cost_to_go[i] = (costs[i] + cost_to_go[i + 1]).min(axis=1)
        cost_to_go[i] -= cost_to_go[i].min()

    path, entry_offset, n_before = [], 0, 0
    for i, chunk in enumerate(chunks[CHUNK]):
        path_costs = costs[i, entry_offset] + cost_to_go[i + 1]
        exit_offset = next(
            offset
            for offset in preferred_exits[i, entry_offset]
            if path_costs[offset] <= path_costs.min() + TIE_TOLERANCE
        )
        path.append((chunk, entry_offset, exit_offset, n_before))
        entry_offset, n_before = (
            exit_offset,
            n_before + counts[i, entry_offset, exit_offset],
        )
    return pd.DataFrame(path, columns=[CHUNK, "entry", "exit", "n_before"])


def _compute_realigned_intervals(stretches: pa.StructArray) -> pa.Array:
    lattice = _Lattice(stretches)
    _, n_old = lattice.solve(stretches.field("exit").to_numpy())
    output_counts = lattice.follow(n_old, stretches.field("entry").to_numpy())
    nodes = np.repeat(np.arange(len(output_counts)), output_counts)
    last_offset = n_old[nodes] - 1
    fields = [
        lattice.totals[nodes, last_offset] / output_counts[nodes],
        lattice.seq[nodes],
        lattice.seq[nodes + last_offset],
        n_old[nodes],
        output_counts[nodes],
    ]
    intervals = pa.StructArray.from_arrays(
        fields, ["ibi", "first_seq", "last_seq", "n_old", "n_new"]
    )
    return _to_list_array(intervals, np.add.reduceat(output_counts, lattice.first))


def _apply_chunk_kernel(
    kernel: Callable[[pa.StructArray], pa.Array], schema: str, *extra_cols: str
) -> Column:
    @F.arrow_udf(schema)
    def realign(stretches: pa.Array) -> pa.Array:
        starts = range(0, len(stretches), CHUNK_BATCH_SIZE)
        return pa.concat_arrays(
            [kernel(stretches.slice(start, CHUNK_BATCH_SIZE)) for start in starts]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for the filter it infers below a generator.
    return realign.asNondeterministic()(
        F.struct("beats", "n_own", "median", *extra_cols)
    )


def _build_beat_aggregates() -> list[Column]:
    return named(
        beats=F.sort_array(F.collect_list(F.struct("seq", "ibi"))), n_own=F.count("*")
    )


def _collect_whole_series(beats: DataFrame, series: Series) -> DataFrame:
    collected = (
        repartition_fixed(beats, *series.keys)
        .groupBy(*series.keys)
        .agg(*_build_beat_aggregates(), F.median("ibi").alias("median"))
    )
    return collected.withColumns(
        dict.fromkeys(["entry", "exit", "n_before"], F.lit(0).cast("long"))
    )


def _collect_chunks_with_path(beats: DataFrame, series: Series) -> DataFrame:
    with_lookahead = series.scan(
        series.scan(beats, _next=lead_value(F.struct("seq", "ibi"))),
        _then=lead_value("_next"),
    )
    lookahead_beats = F.array_compact(F.max_by(F.array("_next", "_then"), "seq")).alias(
        "_borrowed"
    )
    chunks = with_lookahead.groupBy(*series.partition).agg(
        *_build_beat_aggregates(), lookahead_beats
    )
    chunks = chunks.withColumn("beats", F.concat("beats", "_borrowed")).drop(
        "_borrowed"
    )
    chunks = materialize_large(
        skew_safe_left_join(
            chunks,
            compute_quantiles(beats, series.keys, "ibi", {"median": 0.5}),
            series.keys,
        )
    )

    transitions = chunks.select(
        *series.partition,
        _apply_chunk_kernel(_compute_chunk_transitions, TRANSITIONS_SCHEMA).alias(
            "_ways"
        ),
    )
    transitions = transitions.select(*series.partition, "_ways.*")
    best_path = f"{CHUNK} long, entry long, exit long, n_before long"
    best_path = map_series(
        transitions, Series(series.keys, (CHUNK,)), _find_best_path, best_path
    )
    return null_safe_join(chunks, best_path.hint("merge"), series.partition, "inner")


def realign_intervals(beats: DataFrame, series: Series) -> DataFrame:
    """Realign each series to the most regular intervals that preserve its total duration.

    Expects positive ``ibi`` values ordered by ``seq``. Returns the keys, a 0-based ``beat_no``, the corrected ``ibi``,
    the ``first_seq`` and ``last_seq`` of its source intervals, and the ``action``: kept, split, merged or retimed.
    Ties go to the segmentation with the smaller group at the first difference.
    """
    limit_arrow_batch_size(beats.sparkSession)
    chunks = (_collect_whole_series if series.whole else _collect_chunks_with_path)(
        beats, series
    )
    realigned = chunks.withColumn(
        "_made",
        _apply_chunk_kernel(
            _compute_realigned_intervals, INTERVALS_SCHEMA, "entry", "exit"
        ),
    )
    intervals = realigned.select(
        *series.keys, "n_before", F.posexplode("_made").alias("_place", "_new")
    )
    intervals = intervals.select(
        *series.keys, (F.col("n_before") + F.col("_place")).alias("beat_no"), "_new.*"
    )
    n_old, n_new = F.col("n_old"), F.col("n_new")
    action = (
        F.when(n_new > n_old, "split")
        .when(n_new < n_old, "merged")
        .when(n_old == 1, "kept")
        .otherwise("retimed")
    )
    return intervals.withColumn("action", action).drop("n_old", "n_new")
