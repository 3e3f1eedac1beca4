"""Nonlinear variability metrics: Poincare plot descriptors and detrended fluctuation analysis (DFA)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.groups import named, null_safe_join
from vitalspark.operators.series import Series, lag_value, row_index, running_sum

# Box sizes in beats for the short-term exponent (Peng, Havlin, Stanley and Goldberger, 1995).
SHORT_TERM_BOX_SIZES = tuple(range(4, 17))
# Fluctuations below this threshold, in milliseconds, are treated as rounding error.
MIN_FLUCTUATION = 1e-3


def poincare_metrics(
    beats: DataFrame, series: Series, threshold_ms: float = 50.0
) -> DataFrame:
    """Compute ``n_pairs``, ``pnn50``, ``sd1`` and ``sd2`` over pairs of successive beats.

    ``pnn50`` is the percentage of pairs that differ by more than ``threshold_ms``. ``sd1`` and ``sd2`` are the sample
    standard deviations perpendicular to and along the Poincare plot's line of identity.
    """
    pair_diff = F.col("ibi") - F.col("_before")
    pair_sum = F.col("ibi") + F.col("_before")
    metrics = named(
        n_pairs=F.count(pair_diff),
        pnn50=100 * F.avg((F.abs(pair_diff) > threshold_ms).cast("double")),
        sd1=F.stddev_samp(pair_diff) / math.sqrt(2),
        sd2=F.stddev_samp(pair_sum) / math.sqrt(2),
    )
    return (
        series.scan(beats, _before=lag_value("ibi")).groupBy(*series.keys).agg(*metrics)
    )


def dfa_scaling_exponent(
    beats: DataFrame, series: Series, box_sizes: Sequence[int] = SHORT_TERM_BOX_SIZES
) -> DataFrame:
    """Compute the DFA exponent ``alpha1``, the log-log slope of fluctuation against box size.

    The cumulative sum is split into complete boxes of each size and linearly detrended. Each box is aggregated to one
    row of regression sums, so no series has to be collected. White noise gives about 0.6 and a random walk 1.5.
    A series needs at least two box sizes with a fluctuation above ``MIN_FLUCTUATION``.
    """
    profile = series.scan(
        beats.filter(F.isnotnull("ibi")), _x=row_index(), _y=running_sum("ibi")
    )
    profile = profile.select(
        *series.keys, "_x", "_y", F.explode(F.lit(list(box_sizes))).alias("_size")
    )
    residual_ss = F.regr_syy("_y", "_x") - F.try_divide(
        F.regr_sxy("_y", "_x") ** 2, F.regr_sxx("_y", "_x")
    )
    box_fits = profile.groupBy(*series.keys, "_size", F.expr("_x DIV _size")).agg(
        *named(_n=F.count("*"), _scatter=residual_ss)
    )
    fluctuation = F.sqrt(F.greatest(F.sum("_scatter"), F.lit(0.0)) / F.sum("_n")).alias(
        "_fluctuation"
    )
    fluctuation_by_size = (
        box_fits.filter("_n = _size").groupBy(*series.keys, "_size").agg(fluctuation)
    )
    slope = F.regr_slope(F.log("_fluctuation"), F.log("_size")).alias("alpha1")
    return (
        fluctuation_by_size.filter(F.col("_fluctuation") > MIN_FLUCTUATION)
        .groupBy(*series.keys)
        .agg(slope)
    )


def nonlinear_metrics(beats: DataFrame, series: Series) -> DataFrame:
    """Join the results of ``poincare_metrics`` and ``dfa_scaling_exponent`` on the series keys."""
    return null_safe_join(
        poincare_metrics(beats, series),
        dfa_scaling_exponent(beats, series).hint("merge"),
        series.keys,
        "left",
    )
