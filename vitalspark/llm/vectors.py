"""Integer-quantized embeddings. Sums, distances and inner products are exact, so rounding error cannot affect ties."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import as_column
from vitalspark.runtime import limit_arrow_batch_size

MAX_LONG = 2**63 - 1
# Every integer up to this value is exactly representable as a double.
MAX_EXACT_DOUBLE_INT = 2**53


def is_finite(embedding: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return F.forall(embedding, lambda value: F.abs(value) < float("inf"))


def quantize(embedding: Column | str, scale: float, offset: int = 0) -> Column:
    """Quantize each component to ``floor(value * scale) + offset``, saturating on long overflow."""

    def quantize_component(value: Column) -> Column:
        floored = F.floor(value.cast("double") * scale)
        return (
            F.coalesce(F.try_add(floored, F.lit(offset)), floored)
            if offset
            else floored
        )

    return F.transform(embedding, quantize_component)


def filter_complete_vectors(df: DataFrame) -> DataFrame:
    """Drop rows whose ``vector`` is null or contains nulls, and cast the column to ``array<long>``."""
    return df.filter(_is_complete("vector")).withColumn(
        "vector", F.col("vector").cast("array<long>")
    )


def apply_if_complete(func: Callable[[Column], Column], vector: Column | str) -> Column:
    """Apply ``func`` to a vector, returning null if it is null or contains nulls. ``func`` never receives nulls."""
    is_complete = _is_complete(vector)
    return F.when(
        is_complete,
        func(
            F.when(is_complete, as_column(vector))
            .otherwise(F.array())
            .cast("array<long>")
        ),
    )


def _is_complete(vector: Column | str) -> Column:
    # These two functions support codegen, unlike higher-order functions that take a lambda.
    return F.array_contains(F.array_remove(vector, 0), 0).isNotNull()


def get_max_dimension(df: DataFrame) -> int:
    """Return the length of the longest ``vector``, or 0 if there are no vectors."""
    return df.agg(F.max(F.size("vector"))).first()[0] or 0


def zero_pad(vector: Column | str, dimension: int) -> Column:
    """Right-pad a vector of longs with zeros to length ``dimension``."""
    return F.concat(
        vector, F.array_repeat(F.lit(0).cast("long"), dimension - F.size(vector))
    )


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert an Arrow list array without nulls to a matrix with one row per vector, zero-padding short vectors."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if lengths.max(initial=0) > dimension:
        raise ValueError(
            f"a vector has {lengths.max()} components, but at most {dimension} were fitted"
        )
    matrix = np.zeros((len(vectors), dimension), values.dtype)
    matrix[np.arange(dimension) < lengths[:, None]] = values
    return matrix


def max_abs_entry(*matrices: np.ndarray) -> int:
    """Return the largest absolute value across all the matrices."""
    return max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )


def select_exact_dtype(bound: int) -> type:
    """Return the fastest dtype that keeps integer arithmetic exact for results up to ``bound``."""
    return np.float64 if bound <= MAX_EXACT_DOUBLE_INT else object


def to_nullable_longs(values: np.ndarray) -> pa.Array:
    """Convert integers with a dtype from ``select_exact_dtype`` to Arrow longs, returning null on overflow."""
    in_range = np.abs(values) <= MAX_LONG
    return pa.array(np.where(in_range, values, 0).astype(np.int64), mask=~in_range)


def sum_batches(
    df: DataFrame,
    batch_func: Callable[..., np.ndarray],
    shape: tuple[int, ...],
    exact: bool,
) -> np.ndarray:
    """Apply ``batch_func`` to the columns of each Arrow batch and sum the results, as Python integers if ``exact``.

    Each task emits one partial sum and Spark aggregates them element-wise, so the driver collects a single array.
    """
    limit_arrow_batch_size(df.sparkSession)
    dtype, spark_type, arrow_type = (
        (object, "decimal(38)", pa.decimal128(38))
        if exact
        else (float, "double", pa.float64())
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (batch_func(*batch.columns) for batch in batches), np.zeros(shape, dtype)
        ).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            [nonzero_indices, pa.array(partial_sum[nonzero_indices], arrow_type)],
            ["place", "total"],
        )

    element_sums = (
        df.mapInArrow(sum_partition, f"place long, total {spark_type}")
        .groupBy("place")
        .agg(F.sum("total"))
        .toArrow()
    )
    total = np.zeros(shape, dtype)
    total.ravel()[element_sums[0].to_numpy()] = (
        list(map(int, element_sums[1].to_pylist()))
        if exact
        else element_sums[1].to_numpy()
    )
    return total
