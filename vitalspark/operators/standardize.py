"""Z-score standardisation and outlier detection. All functions use the sample standard deviation."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from vitalspark.functions.numbers import finite, has_multiple_values
from vitalspark.operators.groups import with_group_aggregates


def _compute_mean_and_stddev(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[float | None, float | None]]:
    """Return each column's mean and standard deviation; the latter is None with fewer than two distinct values."""
    stats_exprs = (
        F.struct(
            F.avg(column),
            F.when(has_multiple_values(column), finite(F.stddev_samp(column))),
        )
        for column in columns
    )
    return [tuple(stats) for stats in df.agg(*stats_exprs).first()]


def pooled_zscores(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a z-score expression per column, eagerly computing the statistics in one pass over all of ``df``."""
    return {
        column: (
            (F.col(column) - mean) / stddev if stddev else F.lit(None).cast("double")
        )
        for column, (mean, stddev) in zip(
            columns, _compute_mean_and_stddev(df, columns), strict=True
        )
    }


def _build_scaling_aggregates(column: str) -> dict[str, Column]:
    """Return the aggregates required by ``_score`` in argument order, keyed by column-specific names."""
    aggregates = {"mean": F.avg, "sd": F.stddev_samp, "min": F.min, "max": F.max}
    return {
        f"_{name}_{column}": aggregate(column) for name, aggregate in aggregates.items()
    }


def _score(
    column: str, mean: Column, stddev: Column, min_value: Column, max_value: Column
) -> Column:
    return F.when(min_value < max_value, F.try_divide(F.col(column) - mean, stddev))


def zscore_over(column: str, window: WindowSpec) -> Column:
    """Return the z-score over a window. Each group must fit in one task."""
    return _score(
        column,
        *(
            aggregate.over(window)
            for aggregate in _build_scaling_aggregates(column).values()
        ),
    )


def with_zscores(
    df: DataFrame, columns: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Add per-group z-scores for groups of any size. ``columns`` maps output names to input columns."""
    aggregates = {
        name: aggregate
        for column in columns.values()
        for name, aggregate in _build_scaling_aggregates(column).items()
    }
    zscores = {
        name: _score(column, *map(F.col, _build_scaling_aggregates(column)))
        for name, column in columns.items()
    }
    return (
        with_group_aggregates(df, keys, **aggregates)
        .withColumns(zscores)
        .drop(*aggregates)
    )


def with_zscore(
    df: DataFrame, column: str, output_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the z-score within each group, or over all rows; it is null where the values are constant."""
    return (
        with_zscores(df, {output_column: column}, keys)
        if keys
        else df.withColumn(output_column, pooled_zscores(df, [column])[column])
    )


def filter_outliers(
    df: DataFrame, column: str, threshold: float = 3.0, side: str = "both"
) -> DataFrame:
    """Keep rows whose absolute pooled z-score is below ``threshold``; ``side="upper"`` filters only the upper tail.

    Rows without a z-score are also dropped: those with a null value, and all rows if the column is constant.
    """
    if side not in ("both", "upper"):
        raise ValueError(f"side must be 'both' or 'upper', not {side!r}")
    zscore = pooled_zscores(df, [column])[column]
    return df.filter((F.abs(zscore) if side == "both" else zscore) < threshold)


def flag_outliers_iteratively(
    df: DataFrame, column: str, threshold: float = 3.0
) -> DataFrame:
    """Apply sigma clipping until convergence and add ``removed_in_round``, which is null for inliers.

    After any number of iterations, the inliers are the values between two bounds. Each iteration is therefore
    one aggregation over the same input with tighter bounds, so the query plan does not grow.
    """
    value = F.col(column)
    lower_bound = -math.inf
    upper_bound = math.inf
    previous_count = None
    lower_bounds, upper_bounds = [], []
    while True:
        inliers_df = df.filter((value > lower_bound) & (value < upper_bound))
        count, mean, stddev, has_variance = inliers_df.agg(
            F.count("*"), F.avg(value), F.stddev_samp(value), has_multiple_values(value)
        ).first()
        if count == previous_count or not has_variance or not math.isfinite(stddev):
            break
        lower_bound = max(lower_bound, mean - threshold * stddev)
        upper_bound = min(upper_bound, mean + threshold * stddev)
        previous_count = count
        lower_bounds.append(lower_bound)
        upper_bounds.append(upper_bound)

    bound_arrays = (
        F.lit(bounds).cast("array<double>") for bounds in (lower_bounds, upper_bounds)
    )
    outlier_flags = F.zip_with(
        *bound_arrays, lambda lower, upper: (value <= lower) | (value >= upper)
    )
    removed_in_round = F.when(
        (value <= lower_bound) | (value >= upper_bound),
        F.array_position(outlier_flags, True).cast("int"),
    )
    return df.withColumn("removed_in_round", removed_in_round)
