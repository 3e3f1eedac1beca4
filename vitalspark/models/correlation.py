"""Pairwise correlations, significance tests and false discovery rate control."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.distributions import Z_CRITICAL, t_p_value
from vitalspark.functions.numbers import pearson_corr
from vitalspark.operators.groups import named
from vitalspark.operators.ranks import descending_key, with_average_ranks
from vitalspark.operators.reshape import stack_columns
from vitalspark.operators.series import Series, apply_per_series, row_index, running_min
from vitalspark.runtime import materialize

MIN_TESTED_ROWS = 4
# Correlations this close to 1 or -1 are treated as perfect and are not tested for significance.
PERFECT_CORRELATION_TOLERANCE = 1e-12

# Number of quantiles used to approximate ranks, and each quantile's maximum rank error as a fraction of the rows.
RANK_QUANTILES = 2_000
SKETCH_RELATIVE_ERROR = 1e-4


def correlate(
    df: DataFrame,
    pairs: Iterable[tuple[str, str]],
    names: tuple[str, str],
    keys: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Compute ``n`` and Pearson's ``r`` for each group and column pair, using pairwise-complete rows.

    ``names`` gives the two output columns that identify the pair. ``extra_aggs`` can reference the pair's values as
    ``x`` and ``y``.
    """
    pairs = list(pairs)
    structs_sql = ", ".join(
        f"struct(double(`{x}`) as x, double(`{y}`) as y)" for x, y in pairs
    )
    pair_values = F.expr(f"array({structs_sql})")
    correlations = (
        df.select(*keys, F.posexplode(pair_values).alias("_pair", "_values"))
        .select(*keys, "_pair", "_values.*")
        .groupBy(*keys, "_pair")
        .agg(*named(n=F.regr_count("y", "x"), r=pearson_corr("x", "y"), **extra_aggs))
    )
    label_specs = zip(names, zip(*pairs, strict=True), strict=True)
    label_columns = (
        F.get(F.lit(list(labels)), "_pair").alias(name) for name, labels in label_specs
    )
    return correlations.select(*keys, *label_columns, "n", "r", *extra_aggs)


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str],
    label_prefix: str = "variable",
    **extra_aggs: Column,
) -> DataFrame:
    """Compute Pearson correlations, returning one row per column pair even if the input is empty."""
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    padded_df = df.select(*columns).unionByName(null_row, allowMissingColumns=True)
    return correlate(
        padded_df,
        combinations(columns, 2),
        (f"{label_prefix}_x", f"{label_prefix}_y"),
        **extra_aggs,
    )


def rank_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace each column's non-null values with their average ranks. ``keys`` must uniquely identify a row."""
    unpivoted_df = stack_columns(df, keys, columns, "_column").filter(
        F.isnotnull("value")
    )
    ranked_df = with_average_ranks(unpivoted_df, ["_column"], "value")
    return ranked_df.groupBy(*keys).agg(
        *(F.max(F.when(F.col("_column") == c, F.col("rank"))).alias(c) for c in columns)
    )


def _approx_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each value's percentile rank (0 to 1, ties averaged) from its column's approximate quantiles."""

    def rank_column(column: str, quantiles: list[float]) -> Column:
        @F.arrow_udf("double")
        def to_percentile_ranks(values: pa.Array) -> pa.Array:
            np_values = values.to_numpy(zero_copy_only=False)
            doubled_ranks = np.searchsorted(
                quantiles, np_values, "left"
            ) + np.searchsorted(quantiles, np_values, "right")
            return pa.array(
                doubled_ranks / (2 * RANK_QUANTILES), mask=np.isnan(np_values)
            )

        return to_percentile_ranks(F.col(column).cast("double")).alias(column)

    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / RANK_QUANTILES}d' for i in range(RANK_QUANTILES))})"
    )
    sketches = df.agg(
        *(
            F.percentile_approx(column, probabilities, round(1 / SKETCH_RELATIVE_ERROR))
            for column in columns
        )
    ).first()
    return df.select(
        *(
            rank_column(column, sketch or [])
            for column, sketch in zip(columns, sketches, strict=True)
        )
    )


def approx_rank_correlations(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label_prefix: str = "variable",
    tolerance: float = 0.01,
) -> DataFrame:
    """Approximate the ``correlation_matrix`` of the ranks within ``tolerance``, usually in two scans with no sort.

    An error of ``e`` in ranks with standard deviation ``s`` changes a correlation by at most ``asin(e / s)``. Falls
    back to exact ranks if that bound is too loose for any pair, e.g. when two columns overlap in a narrow rank range.
    """
    rank_error = (
        0.5 / RANK_QUANTILES
        + SKETCH_RELATIVE_ERROR
        + F.try_divide(F.lit(1), F.least(F.count("x"), F.count("y")))
    )
    rank_stddev = F.sqrt(
        F.try_divide(
            F.least(F.regr_sxx("y", "x"), F.regr_syy("y", "x")), F.regr_count("y", "x")
        )
    )
    may_exceed_tolerance = (F.regr_count("y", "x") > 1) & (
        rank_error > rank_stddev * math.sin(tolerance / 2)
    )
    estimates = materialize(
        correlation_matrix(
            _approx_ranks(df, columns),
            columns,
            label_prefix,
            _doubtful=may_exceed_tolerance,
        )
    )
    if estimates.filter("_doubtful").isEmpty():
        return estimates.drop("_doubtful")
    return correlation_matrix(rank_columns(df, keys, columns), columns, label_prefix)


def with_significance(correlations: DataFrame) -> DataFrame:
    """Add ``df``, ``t``, the two-sided ``p_value`` and the Fisher z 95% confidence interval.

    The added columns are null if the correlation is undefined, perfect or based on too few rows.
    """
    n, r, dof = F.col("n"), F.col("_r"), F.col("df")
    is_testable = (n >= MIN_TESTED_ROWS) & (
        1 - F.abs("r") > PERFECT_CORRELATION_TOLERANCE
    )
    margin = F.try_divide(F.lit(Z_CRITICAL), F.sqrt(dof - 1))
    return (
        correlations.withColumns(
            {"_r": F.when(is_testable, F.col("r")), "df": F.when(is_testable, n - 2)}
        )
        .withColumn("t", r * F.sqrt(F.try_divide(dof, 1 - r * r)))
        .withColumn("p_value", t_p_value(F.col("t"), dof))
        .withColumns(
            {
                "ci_low": F.tanh(F.atanh(r) - margin),
                "ci_high": F.tanh(F.atanh(r) + margin),
            }
        )
        .drop("_r")
    )


def fdr_adjust(tests: DataFrame, p_value_column: str = "p_value") -> DataFrame:
    """Add ``p_adjusted`` by applying the Benjamini-Hochberg (1995) correction across all non-null p-values."""

    def adjust_p_values(df: DataFrame, series: Series) -> DataFrame:
        ranked_df = series.scan(
            series.with_totals(df, _tests=F.count(p_value_column)), _larger=row_index()
        )
        scaled_p_value = F.try_divide(
            F.col(p_value_column) * F.col("_tests"), F.col("_tests") - F.col("_larger")
        )
        return (
            replace(series, order=("_larger",))
            .scan(ranked_df, _least=running_min(scaled_p_value))
            .drop("_tests", "_larger")
        )

    tests = materialize(tests).withColumn("_order", descending_key(p_value_column))
    adjusted_df = apply_per_series(tests, Series((), ("_order",)), adjust_p_values)
    capped_p_value = F.when(F.isnotnull(p_value_column), F.least("_least", F.lit(1.0)))
    return adjusted_df.withColumn("p_adjusted", capped_p_value).drop("_order", "_least")
