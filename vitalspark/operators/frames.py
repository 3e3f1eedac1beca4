"""Pack raw samples into fixed-size frames to reduce shuffle volume.

Raw sample tables are by far the largest, and keys make up most of each shuffled row. Consecutive
samples are therefore packed into *frames*: rows with one array slot per position. Packing is a regular
aggregation, which Spark applies map-side before the shuffle. Keys are shuffled once per frame, and
duplicate samples collapse into a single slot. Sorts and window functions then also run on frames.

A null slot means there is no sample at that position; NaN means the sample has no valid value.
Slot expressions are SQL strings, which are much faster to build than sixteen Column objects each.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import finite, floor_div
from vitalspark.operators.groups import named
from vitalspark.operators.series import (
    CHUNK,
    Series,
    ChunkedWindowFunction,
    chunk_index,
    last_known,
    running_sum,
)
from vitalspark.runtime import CHUNK_ROWS, get_row_limit, repartition_fixed

FRAME_SLOTS = 16
# Running aggregates are precomputed at every fourth slot of a frame, so each sample adds at most four more values.
STRIDE = 4


def pack_frames(
    samples: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    n_slots: int = FRAME_SLOTS,
) -> DataFrame:
    """Pack samples with consecutive ``seq`` into one row per key and ``frame``, with a slot array per column."""
    indexed = samples.select(
        *keys,
        floor_div("seq", n_slots).alias("frame"),
        F.pmod("seq", F.lit(n_slots)).alias("_slot"),
        *(
            F.coalesce(finite(column), F.lit(math.nan)).alias(column)
            for column in columns
        ),
    )
    arrays = (
        _slot_array(f"max(if(_slot = {{0}}, `{column}`, null))", n_slots).alias(column)
        for column in columns
    )
    return indexed.groupBy(*keys, "frame").agg(*arrays)


def pack_mean_frames(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Pack rows like ``pack_frames``, but average rows that share a ``seq`` instead of deduplicating them."""
    indexed = df.withColumns(
        {
            "frame": floor_div("seq", FRAME_SLOTS),
            "_slot": F.pmod("seq", F.lit(FRAME_SLOTS)),
        }
    )
    means = _slot_array(f"avg(if(_slot = {{0}}, `{column}`, null))", FRAME_SLOTS)
    return indexed.groupBy(*keys, "frame").agg(means.alias(column))


def merge_frames(
    frames: DataFrame, column: str, n_slots: int = FRAME_SLOTS
) -> DataFrame:
    """Merge partial frames into one row per frame. The merge is idempotent."""
    keys = [name for name in frames.columns if name != column]
    return frames.groupBy(*keys).agg(
        _slot_array(f"max(`{column}`[{{0}}])", n_slots).alias(column)
    )


def _slot_array(template: str, n_slots: int) -> Column:
    return F.expr(f"array({', '.join(map(template.format, range(n_slots)))})")


def explode_frames(
    frames: DataFrame, columns: Sequence[str], **extra: Column
) -> DataFrame:
    """Explode frames into one row per sample. Values that were null, NaN or infinite become null."""
    passthrough_columns = [
        name for name in frames.columns if name not in (*columns, "frame")
    ]
    values = {column: F.get(column, "_slot") for column in columns}
    return (
        frames.withColumn(
            "_slot", F.explode(F.sequence(F.lit(0), F.lit(FRAME_SLOTS - 1)))
        )
        .filter(values[columns[0]].isNotNull())
        .select(
            *passthrough_columns,
            (F.col("frame") * FRAME_SLOTS + F.col("_slot")).alias("seq"),
            *(
                F.nanvl(value, F.lit(None)).alias(column)
                for column, value in values.items()
            ),
            *named(**extra),
        )
    )


def frame_chunk(frames: DataFrame) -> Column:
    """Return the chunk index of each ``frame``."""
    return chunk_index(
        "frame", math.ceil(get_row_limit(frames, CHUNK_ROWS) / FRAME_SLOTS)
    )


def pack_chunked_frames(
    samples: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Pack each series into frames with a ``CHUNK`` column, partitioned and sorted for window operations."""
    frames = pack_frames(series.keyed(samples), series.keys, columns).withColumn(
        CHUNK, frame_chunk(samples)
    )
    return partition_and_sort_frames(frames, series)


def partition_and_sort_frames(frames: DataFrame, series: Series) -> DataFrame:
    """Repartition and sort frames for window operations. Expects a ``CHUNK`` column."""
    # Sorting makes floating-point summation order deterministic, so a recomputed task produces identical totals.
    return repartition_fixed(frames, *series.partition).sortWithinPartitions(
        *series.partition, "frame"
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of valid samples, using a window across frames and scalar expressions within each."""

    cell: str  # SQL template for the contribution of slot ``{0}``; evaluates to null if there is none
    fold: Callable[
        [list[str]], str
    ]  # Builds the SQL that combines an ordered list of contributions
    between_frames: Callable[..., ChunkedWindowFunction]
    inclusive: bool

    def before_frame(self) -> ChunkedWindowFunction:
        """Return the aggregate over all preceding frames."""
        return self.between_frames(
            F.expr(self.fold(self._first_cells(FRAME_SLOTS))), inclusive=False
        )

    def before_strides(self, frame_prefix_column: str) -> Column:
        """Return an array of the aggregate's value at the start of each stride in the frame."""
        prefix_exprs = (
            self.fold([frame_prefix_column, *self._first_cells(count)])
            for count in range(0, FRAME_SLOTS, STRIDE)
        )
        return F.expr(f"array({', '.join(prefix_exprs)})")

    def at_sample(self, stride_prefix_column: str) -> Column:
        """Return the aggregate's value at the sample indexed by ``_slot``."""
        offsets = reversed(range(0 if self.inclusive else 1, STRIDE))
        cells = (
            f"if(_slot % {STRIDE} >= {offset}, {self.cell.format(f'_slot - {offset}')}, null)"
            for offset in offsets
        )
        return F.expr(
            self.fold([f"get({stride_prefix_column}, int(_slot div {STRIDE}))", *cells])
        )

    def _first_cells(self, count: int) -> list[str]:
        return [self.cell.format(slot) for slot in range(count)]


def _valid_value_sql(column: str) -> str:
    return f"nanvl(get(`{column}`, {{0}}), null)"


def _sum_sql(cells: list[str]) -> str:
    return " + ".join(f"coalesce({cell}, 0)" for cell in cells)


def _last_non_null_sql(cells: list[str]) -> str:
    return f"coalesce({', '.join(reversed(cells))})"


def total_so_far(column: str, inclusive: bool = True) -> RunningAggregate:
    """Build a running sum of valid values."""
    return RunningAggregate(_valid_value_sql(column), _sum_sql, running_sum, inclusive)


def running_count(column: str) -> RunningAggregate:
    """Build a running count of valid values, including the current sample."""
    return RunningAggregate(
        f"bigint({_valid_value_sql(column)} is not null)",
        _sum_sql,
        running_sum,
        inclusive=True,
    )


def last_valid_value(column: str, inclusive: bool = True) -> RunningAggregate:
    """Build an aggregate that forward-fills the last valid value, with unbounded lookback."""
    return RunningAggregate(
        _valid_value_sql(column), _last_non_null_sql, last_known, inclusive
    )


def scan_frames(
    frames: DataFrame,
    series: Series,
    columns: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Explode the output of ``pack_chunked_frames`` into samples, adding a column per running aggregate."""
    prefix_aggregates = {
        f"_inherited_{name}": aggregate for name, aggregate in aggregates.items()
    }
    frame_prefixes = {
        name: aggregate.before_frame() for name, aggregate in prefix_aggregates.items()
    }
    stride_prefixes = {
        name: aggregate.before_strides(name)
        for name, aggregate in prefix_aggregates.items()
    }
    values = {
        name: aggregate.at_sample(f"_inherited_{name}")
        for name, aggregate in aggregates.items()
    }
    frames = (
        replace(series, order=("frame",))
        .scan(frames, **frame_prefixes)
        .withColumns(stride_prefixes)
    )
    return explode_frames(frames, columns, **values).drop(*prefix_aggregates)


def count_samples(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct positions (``n_samples``) and duplicate rows (``n_repeats``) per key using 64-bit bitmaps."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("seq", F.lit(64)).cast("int")
    )
    bitmaps = samples.groupBy(*keys, floor_div("seq", 64)).agg(
        F.bit_or(bit).alias("_seen"), F.count("*").alias("_rows")
    )
    n_distinct = F.sum(F.bit_count("_seen"))
    return bitmaps.groupBy(*keys).agg(
        n_distinct.alias("n_samples"), (F.sum("_rows") - n_distinct).alias("n_repeats")
    )
