"""Window functions over ordered series of any length.

A window partitioned by recording sorts the entire recording in one task. To avoid that, each series
is split into chunks of consecutive rows. Each chunk is reduced to a partial aggregate (the digest),
a window over those aggregates computes the state carried into each chunk, and the row-level window
resumes from that state. The results match those of an unchunked window.

The chunk index is retained in the ``CHUNK`` column so that consecutive operators share one shuffle.
Drop it, or omit it from the projection, after the last ordered operation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitalspark.functions.numbers import as_column, floor_div
from vitalspark.operators.groups import (
    skew_safe_left_join,
    named,
    null_safe_join,
    split_by_group_size,
)
from vitalspark.runtime import (
    CHUNK_ROWS,
    repartition_by_row_count,
    materialize_large,
    get_row_limit,
)

CHUNK = "_chunk"


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function split into three stages so that it can resume at a chunk boundary."""

    digest: Callable[
        [Column], Column
    ]  # sort key -> partial aggregate over the rows of a chunk
    carry: Callable[
        [Column, WindowSpec], Column
    ]  # digest, window over chunks -> state carried into a chunk
    value: Callable[
        [Column, WindowSpec], Column
    ]  # carry, window over the chunk's rows -> result


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec, inclusive: bool = True) -> WindowSpec:
    return (
        window.rowsBetween(Window.unboundedPreceding, 0)
        if inclusive
        else _preceding_window(window)
    )


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def row_index() -> ChunkedWindowFunction:
    """Return the zero-based index of each row within its series."""
    return ChunkedWindowFunction(
        lambda sort_key: F.count("*"),
        lambda chunk_count, chunk_window: F.sum(chunk_count).over(
            _preceding_window(chunk_window)
        ),
        lambda carry, row_window: _coalesce_zero(carry).cast("long")
        + F.row_number().over(row_window)
        - 1,
    )


def running_sum(value: Column | str, inclusive: bool = True) -> ChunkedWindowFunction:
    """Return the cumulative sum of non-null values, or 0 if there are none."""
    return ChunkedWindowFunction(
        lambda sort_key: F.sum(value),
        lambda chunk_sum, chunk_window: F.sum(chunk_sum).over(
            _preceding_window(chunk_window)
        ),
        lambda carry, row_window: _coalesce_zero(carry)
        + _coalesce_zero(F.sum(value).over(_cumulative_window(row_window, inclusive))),
    )


def running_min(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative minimum, including the current row."""
    return ChunkedWindowFunction(
        lambda sort_key: F.min(value),
        lambda chunk_min, chunk_window: F.min(chunk_min).over(
            _preceding_window(chunk_window)
        ),
        lambda carry, row_window: F.least(
            carry, F.min(value).over(_cumulative_window(row_window))
        ),
    )


def lag_value(value: Column | str) -> ChunkedWindowFunction:
    """Return the previous row's value, or null for the first row."""
    return ChunkedWindowFunction(
        lambda sort_key: F.max_by(value, sort_key),
        lambda chunk_last, chunk_window: F.lag(chunk_last).over(chunk_window),
        lambda carry, row_window: F.call_function(
            "lag", as_column(value), F.lit(1), carry
        ).over(row_window),
    )


def lead_value(value: Column | str) -> ChunkedWindowFunction:
    """Return the next row's value, or null for the last row."""
    return ChunkedWindowFunction(
        lambda sort_key: F.min_by(value, sort_key),
        lambda chunk_first, chunk_window: F.lead(chunk_first).over(chunk_window),
        lambda carry, row_window: F.call_function(
            "lead", as_column(value), F.lit(1), carry
        ).over(row_window),
    )


def last_known(value: Column | str, inclusive: bool = True) -> ChunkedWindowFunction:
    """Return the last non-null value up to the current row, with unbounded lookback."""
    return ChunkedWindowFunction(
        lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        lambda chunk_last, chunk_window: F.last(chunk_last, ignorenulls=True).over(
            _preceding_window(chunk_window)
        ),
        lambda carry, row_window: F.coalesce(
            F.last(value, ignorenulls=True).over(
                _cumulative_window(row_window, inclusive)
            ),
            carry,
        ),
    )


def first_non_null(value: Column | str) -> ChunkedWindowFunction:
    """Return the first non-null value up to and including the current row."""
    return ChunkedWindowFunction(
        lambda sort_key: F.min_by(value, F.when(F.isnotnull(value), sort_key)),
        lambda chunk_first, chunk_window: F.first(chunk_first, ignorenulls=True).over(
            _preceding_window(chunk_window)
        ),
        lambda carry, row_window: F.coalesce(
            carry, F.first(value, ignorenulls=True).over(_cumulative_window(row_window))
        ),
    )


def chunk_index(position: Column | str, chunk_size: int) -> Column:
    """Return the chunk index for an integer position.

    The result is non-nullable. Otherwise, joins would push null filters into some branches of the plan
    and prevent those branches from sharing a shuffle.
    """
    return _coalesce_zero(floor_div(position, chunk_size))


@dataclass(frozen=True)
class Series:
    """The partitioning and ordering that define the series in a DataFrame.

    ``order`` must be unique within a series. Unless the rows already have ``CHUNK``, its first column
    must be an integer position; ``apply_per_series`` removes that requirement. ``whole`` declares that every
    series fits in one task. ``null_keys=False`` declares that no key is null, which saves a shuffle.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = ("seq",)
    whole: bool = False
    null_keys: bool = True

    @property
    def partition(self) -> list[str]:
        """The window partition columns; each partition is sorted in one task."""
        return [*self.keys] if self.whole else [*self.keys, CHUNK]

    @property
    def window(self) -> WindowSpec:
        """The window specification over the ordered rows of each partition."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def sort_key(self) -> Column:
        """The ordering columns as a single sortable expression."""
        return F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)

    def split_by(self, *keys: str) -> "Series":
        """Return a copy with additional partition keys."""
        return replace(self, keys=(*self.keys, *keys))

    def keyed(self, df: DataFrame) -> DataFrame:
        """Filter out null keys if ``null_keys`` is false, so the optimizer knows the keys are non-null."""
        return (
            df
            if self.null_keys
            else df.filter(" and ".join(f"`{key}` is not null" for key in self.keys))
        )

    def chunked(self, df: DataFrame) -> DataFrame:
        """Add the ``CHUNK`` column if it is required and not already present."""
        if self.whole or CHUNK in df.columns:
            return df
        return df.withColumn(
            CHUNK, chunk_index(self.order[0], get_row_limit(df, CHUNK_ROWS))
        )

    def scan(self, df: DataFrame, **steps: ChunkedWindowFunction) -> DataFrame:
        """Add one column per window function in ``steps``, evaluated over each ordered series."""
        window = self.window
        if self.whole:
            return df.withColumns(
                {name: step.value(F.lit(None), window) for name, step in steps.items()}
            )

        df = self.chunked(df)
        chunk_window = Window.partitionBy(*self.keys).orderBy(CHUNK)
        carry_steps = {f"_carry_{name}": step for name, step in steps.items()}
        carry_df = (
            df.groupBy(*self.partition)
            .agg(
                *(
                    step.digest(self.sort_key).alias(name)
                    for name, step in carry_steps.items()
                )
            )
            .withColumns(
                {
                    name: step.carry(F.col(name), chunk_window)
                    for name, step in carry_steps.items()
                }
            )
            .hint("shuffle_hash")
        )
        join_fn = null_safe_join if self.null_keys else type(df).join
        output_columns = {
            name: step.value(F.col(f"_carry_{name}"), window)
            for name, step in steps.items()
        }
        return (
            join_fn(df, carry_df, self.partition, "left")
            .withColumns(output_columns)
            .drop(*carry_steps)
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add series-level aggregates to every row."""
        if not self.whole:
            return skew_safe_left_join(
                df, df.groupBy(*self.keys).agg(*named(**aggregates)), self.keys
            )
        unbounded_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                name: aggregate.over(unbounded_window)
                for name, aggregate in aggregates.items()
            }
        )


def apply_per_series(
    df: DataFrame,
    series: Series,
    transform: Callable[[DataFrame, Series], DataFrame],
    max_rows: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform(df, series)`` using the cheapest safe partitioning for each series.

    Series that fit in one task use regular windows. Oversized series are range-partitioned, sorted and
    split into equal-sized chunks, regardless of the type and distribution of their ordering columns.
    See ``split_by_group_size`` for ``max_rows`` and ``sizes``.
    """
    small_df, large_df = split_by_group_size(df, series.keys, max_rows, sizes)
    result_df = transform(small_df, replace(series, whole=True))
    if large_df is None:
        return result_df
    chunk_id = chunk_index(
        F.monotonically_increasing_id(), get_row_limit(df, CHUNK_ROWS)
    )
    sorted_df = large_df.repartitionByRange(
        *series.keys, *series.order
    ).sortWithinPartitions(*series.keys, *series.order)
    chunked_df = materialize_large(sorted_df.withColumn(CHUNK, chunk_id))
    return result_df.unionByName(
        transform(
            repartition_by_row_count(chunked_df, chunked_df.count(), *series.partition),
            series,
        ).drop(CHUNK)
    )


def fill_forward(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls within each series; leading nulls remain null."""
    return series.scan(df, **{column: last_known(column) for column in columns})
