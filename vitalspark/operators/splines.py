"""Natural cubic spline interpolation for series of any length.

A knot's influence on the curve at least halves with each intervening knot, regardless of spacing.
Beyond 64 knots it is below double precision, so a chunk extended by that many overlapping knots on
each side yields the same curve as a single spline fitted to the entire series.

Spark groups the chunks and evaluates the grid; NumPy solves for the second derivatives, which SQL cannot express.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.groups import null_safe_join
from vitalspark.operators.series import CHUNK, Series, running_sum
from vitalspark.runtime import limit_arrow_batch_size, materialize_large

OVERLAP_KNOTS = 64


def _evaluate_cubic(x, x0, x1, y0, y1, m0, m1):
    """Evaluate the spline between two knots with second derivatives ``m0`` and ``m1``; accepts arrays or columns."""
    width, dx_left, dx_right = x1 - x0, x - x0, x1 - x
    curvature_term = m0 * (width + dx_right) + m1 * (width + dx_left)
    return y0 + dx_left / width * (y1 - y0 - dx_right * curvature_term / 6)


def _solve_second_derivatives(
    x: np.ndarray, y: np.ndarray, owner: np.ndarray
) -> np.ndarray:
    """Solve for the second derivatives at the knots of concatenated splines using parallel cyclic reduction."""
    interior = np.flatnonzero(owner[:-2] == owner[2:]) + 1
    dx_left = x[interior] - x[interior - 1]
    dx_right = x[interior + 1] - x[interior]
    lower, upper, rhs = np.zeros((3, len(x)))
    lower[interior], upper[interior] = (
        dx_left / (dx_left + dx_right) / 2,
        dx_right / (dx_left + dx_right) / 2,
    )
    rhs[interior] = (
        3
        * (
            (y[interior + 1] - y[interior]) / dx_right
            - (y[interior] - y[interior - 1]) / dx_left
        )
        / (dx_left + dx_right)
    )
    # Zero times NaN is NaN, so a degenerate spline would otherwise propagate NaNs to adjacent splines.
    lower, upper, rhs = np.nan_to_num([lower, upper, rhs], posinf=0.0, neginf=0.0)
    stride = 1
    while stride < OVERLAP_KNOTS:
        scale = 1 - lower * np.roll(upper, stride) - upper * np.roll(lower, -stride)
        rhs = (
            rhs - lower * np.roll(rhs, stride) - upper * np.roll(rhs, -stride)
        ) / scale
        lower = -lower * np.roll(lower, stride) / scale
        upper = -upper * np.roll(upper, -stride) / scale
        stride *= 2
    return rhs


def _interpolate_missing(x: np.ndarray, y: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Fill NaNs in ``y`` by spline interpolation, using the nearest knot's value outside the knot range."""
    knot_idx, missing_idx = np.flatnonzero(~np.isnan(y)), np.flatnonzero(np.isnan(y))
    if not len(knot_idx):
        return y
    second_derivatives = np.zeros(len(x))
    second_derivatives[knot_idx] = _solve_second_derivatives(
        x[knot_idx], y[knot_idx], owner[knot_idx]
    )
    insertion_idx = np.searchsorted(knot_idx, missing_idx)
    left, right = knot_idx.take(insertion_idx - 1, mode="clip"), knot_idx.take(
        insertion_idx, mode="clip"
    )
    has_left = (left < missing_idx) & (owner[left] == owner[missing_idx])
    has_right = (right > missing_idx) & (owner[right] == owner[missing_idx])

    filled = y.copy()
    filled[missing_idx] = np.select([has_left, has_right], [y[left], y[right]], np.nan)
    missing_idx, left, right = (
        indices[has_left & has_right] for indices in (missing_idx, left, right)
    )
    filled[missing_idx] = _evaluate_cubic(
        x[missing_idx],
        x[left],
        x[right],
        y[left],
        y[right],
        second_derivatives[left],
        second_derivatives[right],
    )
    return filled


def _make_list_udf(kernel):
    """Build a UDF that calls ``kernel(x, y, owner)`` once per Arrow batch; ``owner`` is each value's list index."""

    @F.arrow_udf("array<double>")
    def spline(xs: pa.Array, ys: pa.Array) -> pa.Array:
        lengths = xs.value_lengths().to_numpy()
        x, y = (
            list_array.flatten().to_numpy(zero_copy_only=False)
            for list_array in (xs, ys)
        )
        values = kernel(x, y, np.repeat(np.arange(len(lengths)), lengths))
        return pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]),
            pa.array(values, from_pandas=True),
        )

    return spline


def _with_overlap_knots(df: DataFrame, series: Series, y: str) -> DataFrame:
    """Extend each chunk with copies of the overlapping knots on both sides. ``_own`` is false on the copies."""
    if series.whole:
        return df.withColumn("_own", F.lit(True))
    is_knot = F.isnotnull(y).cast("long")
    indexed_df = materialize_large(series.scan(df, _knot=running_sum(is_knot)))
    previous_knot = F.min(F.col("_knot") - is_knot)
    last_knot = F.max("_knot")
    overlap_indices = F.concat(
        F.sequence(previous_knot - OVERLAP_KNOTS, previous_knot),
        F.sequence(last_knot + 1, last_knot + 1 + OVERLAP_KNOTS),
    )
    overlap_keys_df = (
        indexed_df.groupBy(*series.partition)
        .agg(overlap_indices.alias("_knot"))
        .withColumn("_knot", F.explode("_knot"))
    )
    overlap_df = null_safe_join(
        indexed_df.where(F.isnotnull(y)).drop(CHUNK),
        overlap_keys_df,
        [*series.keys, "_knot"],
        "inner",
    )
    return (
        indexed_df.withColumn("_own", F.lit(True))
        .unionByName(overlap_df.withColumn("_own", F.lit(False)))
        .drop("_knot")
    )


def _collect_chunks(df: DataFrame, series: Series, x: str, y: str) -> DataFrame:
    """Return one row per chunk, with its original and overlap rows collected in ``_rows`` and sorted by ``x``."""
    limit_arrow_batch_size(df.sparkSession)
    extended_df = _with_overlap_knots(df, series, y)
    other_columns = [
        name for name in extended_df.columns if name not in (*series.partition, x)
    ]
    grouped = extended_df.groupBy(*series.partition)
    return grouped.agg(
        F.sort_array(F.collect_list(F.struct(x, *other_columns))).alias("_rows")
    )


def fill_by_spline(df: DataFrame, series: Series, x: str, y: str) -> DataFrame:
    """Fill nulls in ``y`` by spline interpolation over ``x`` within each series.

    ``x`` must be increasing within a series. Leading and trailing nulls take the nearest non-null value, and
    an all-null series remains null.
    """
    chunks_df = _collect_chunks(df, series, x, y).withColumn(
        "_filled", _make_list_udf(_interpolate_missing)(f"_rows.{x}", f"_rows.{y}")
    )
    filled_df = chunks_df.select(
        *series.partition, F.inline(F.arrays_zip("_rows", "_filled"))
    ).where("_rows._own")
    return (
        filled_df.select(*series.partition, "_rows.*", "_filled")
        .drop("_own", y)
        .withColumnRenamed("_filled", y)
    )


def resample_by_spline(
    knots_df: DataFrame, series: Series, x: str, y: str, origin: str, step: float
) -> DataFrame:
    """Resample each series by spline interpolation at ``origin``, ``origin + step`` and so on, up to its last knot.

    ``origin`` names a column holding the series' first ``x`` on every row. Returns the keys, the zero-based grid
    index ``point``, ``x`` and ``y``. A series with a single knot produces no rows.
    """
    knots_df = series.chunked(knots_df)
    chunks_df = _collect_chunks(
        knots_df.select(
            *dict.fromkeys([*series.partition, *series.order, x, y, origin])
        ),
        series,
        x,
        y,
    )
    chunks_df = chunks_df.withColumn(
        "_bends", _make_list_udf(_solve_second_derivatives)(f"_rows.{x}", f"_rows.{y}")
    )
    segments = F.arrays_zip(
        F.col("_rows").alias("start"),
        F.slice("_rows", 2, F.size("_rows")).alias("end"),
        F.col("_bends").alias("m0"),
        F.slice("_bends", 2, F.size("_rows")).alias("m1"),
    )
    x0 = F.col("start")[x]
    x1 = F.col("end")[x]
    grid_origin = F.col("start")[origin]
    first_point = F.when(x0 == grid_origin, 0).otherwise(
        F.floor((x0 - grid_origin) / step) + 1
    )
    last_point = F.floor((x1 - grid_origin) / step)
    grid_df = (
        chunks_df.select(*series.keys, F.inline(segments))
        .where(F.col("start._own") & (x0 < x1) & (first_point <= last_point))
        .withColumn("point", F.explode(F.sequence(first_point, last_point)))
    )
    grid_x = grid_origin + F.col("point") * step
    grid_y = _evaluate_cubic(
        grid_x, x0, x1, F.col("start")[y], F.col("end")[y], F.col("m0"), F.col("m1")
    )
    return grid_df.select(*series.keys, "point", grid_x.alias(x), grid_y.alias(y))
