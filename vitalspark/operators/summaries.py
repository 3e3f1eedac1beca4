"""Summary statistics for bar charts, box plots, histograms and density curves."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import has_multiple_values
from vitalspark.operators.groups import skew_safe_left_join, named, null_safe_join
from vitalspark.operators.ranks import QUARTILES, quantiles_from_counts, value_counts
from vitalspark.runtime import materialize, repartition_fixed

# Whiskers extend up to this many interquartile ranges beyond the box.
WHISKER_IQR_FACTOR = 1.5
# Prevents floating-point rounding from misclassifying a value that lies on a fence or bin edge.
EDGE_TOLERANCE = 1e-9
# Limits the relative rank error of approximate quantiles to 1/10,000.
SKETCH_ACCURACY = 10_000


def count_by(
    df: DataFrame, keys: Sequence[Column | str], output_column: str = "n"
) -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_column))


def mean_se(df: DataFrame, keys: Sequence[Column | str], column: str) -> DataFrame:
    """Compute each group's ``n``, ``mean`` and standard error ``se``, with ``low`` and ``high`` at mean +/- ``se``.

    Any null makes all of these except ``n`` null, so that missing data is visible. ``n_valid``, ``mean_valid`` and
    ``se_valid`` ignore nulls instead.
    """
    mean_valid = F.avg(column)
    se_valid = F.try_divide(F.stddev_samp(column), F.sqrt(F.count(column)))
    is_complete = F.count(column) == F.count("*")
    mean = F.when(is_complete, mean_valid)
    se = F.when(is_complete, se_valid)
    strict_aggregates = named(
        n=F.count("*"), mean=mean, se=se, low=mean - se, high=mean + se
    )
    return df.groupBy(*keys).agg(
        *strict_aggregates,
        *named(n_valid=F.count(column), mean_valid=mean_valid, se_valid=se_valid),
    )


def _within_fences(column: str, tolerance: float) -> Column:
    iqr_margin = WHISKER_IQR_FACTOR * (F.col("q3") - F.col("q1"))
    return F.col(column).between(
        F.col("q1") - iqr_margin - tolerance, F.col("q3") + iqr_margin + tolerance
    )


def boxplot_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute each group's ``n``, exact quartiles, whiskers (min and max within the fences) and ``n_outliers``."""
    counts_df = value_counts(df, keys, column)
    joined_df = skew_safe_left_join(
        counts_df, quantiles_from_counts(counts_df, keys, column, QUARTILES), keys
    )
    is_inlier = _within_fences(column, EDGE_TOLERANCE)
    return joined_df.groupBy(*keys).agg(
        F.sum("copies").alias("n"),
        *(F.max(quartile).alias(quartile) for quartile in QUARTILES),
        F.min(F.when(is_inlier, F.col(column))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col(column))).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias("n_outliers"),
    )


def approx_boxplot_stats(
    df: DataFrame, keys: Sequence[str], column: str, accuracy: int = 1_000
) -> DataFrame:
    """Compute each group's ``n``, min, max, approximate quartiles and the exact ``n_outliers`` for those quartiles."""
    values_df = df.filter(F.isnotnull(column)).select(*keys, column)
    approx_quartiles = F.percentile_approx(column, list(QUARTILES.values()), accuracy)
    stats_df = values_df.groupBy(*keys).agg(
        *named(n=F.count("*"), min_value=F.min(column), max_value=F.max(column)),
        *(
            approx_quartiles[index].alias(quartile)
            for index, quartile in enumerate(QUARTILES)
        ),
    )
    # Approximate quantiles depend on sketch merge order, so materialize them before applying the fences.
    stats_df = materialize(stats_df)
    outliers_df = skew_safe_left_join(
        values_df, stats_df.select(*keys, "q1", "q3"), keys
    ).filter(~_within_fences(column, 0.0))
    return null_safe_join(
        stats_df, count_by(outliers_df, keys, "n_outliers"), keys, "left"
    ).fillna(0, ["n_outliers"])


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``percent``, with the exact count ``n`` and approximate percentile of ``column``."""
    percentiles = F.percentile_approx(
        column, [percent / 100 for percent in percents], SKETCH_ACCURACY
    )
    percentiles_df = df.groupBy(*keys).agg(
        F.count(column).alias("n"), percentiles.alias(column)
    )
    return percentiles_df.select(
        *keys,
        "n",
        F.inline(F.arrays_zip(F.lit(list(percents)).alias("percent"), column)),
    )


def compute_histogram(
    df: DataFrame, keys: Sequence[str], column: str, bins: int = 30, log: bool = False
) -> DataFrame:
    """Compute counts ``n`` in equal-width bins spanning each group's range; the last bin includes its upper edge.

    Empty bins are omitted. With ``log``, the natural logarithms of the positive values are binned.
    """
    value = F.col(column)
    values_df = df.select(*keys, (F.log(value) if log else value).alias(column)).filter(
        value.isNotNull()
    )
    ranges_df = values_df.groupBy(*keys).agg(
        F.min(value).alias("_min"), (F.max(value) - F.min(value)).alias("_range")
    )
    min_value = F.col("_min")
    value_range = F.col("_range")
    bin_index = F.floor(
        F.coalesce(F.try_divide(bins * (value - min_value), value_range), F.lit(0.0))
        + EDGE_TOLERANCE
    )
    binned_df = skew_safe_left_join(values_df, ranges_df, keys).withColumn(
        "bin", F.least(bin_index + 1, F.lit(bins)).cast("int")
    )
    return count_by(binned_df, [*keys, "bin", "_min", "_range"]).select(
        *keys,
        "bin",
        (min_value + (F.col("bin") - 1) * value_range / bins).alias("bin_low"),
        (min_value + F.col("bin") * value_range / bins).alias("bin_high"),
        "n",
    )


def estimate_density(
    df: DataFrame, keys: Sequence[str], column: str, n_points: int = 512
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` at ``n_points`` evenly spaced ``x`` values over each group's range.

    The ``bandwidth`` follows Silverman's rule of thumb. Each distinct value is evaluated once and weighted by
    its count. Groups with constant values are omitted.
    """
    counts_df = value_counts(df, keys, column)
    stats_df = df.groupBy(*keys).agg(
        *named(
            _n=F.count(column),
            _sd=F.stddev_samp(column),
            _min=F.min(column),
            _max=F.max(column),
        ),
        has_multiple_values(column).alias("_varies"),
    )
    quartiles_df = quantiles_from_counts(counts_df, keys, column, QUARTILES)
    kde_params_df = null_safe_join(
        stats_df.filter("_varies"), quartiles_df, keys, "inner"
    )
    robust_sd = F.when(F.col("q3") > F.col("q1"), (F.col("q3") - F.col("q1")) / 1.34)
    bandwidth = 0.9 * F.least("_sd", robust_sd) * F.pow("_n", -0.2)
    kde_params_df = kde_params_df.select(
        *keys, "_n", "_min", "_max", bandwidth.alias("bandwidth")
    )

    kernels_df = (
        skew_safe_left_join(repartition_fixed(counts_df), kde_params_df, keys)
        .filter(F.col("bandwidth") > 0)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn(
            "x",
            F.col("_min")
            + F.col("point") * (F.col("_max") - F.col("_min")) / (n_points - 1),
        )
        .withColumn("_z", (F.col("x") - F.col(column)) / F.col("bandwidth"))
    )
    kernel_sum = F.sum(F.col("copies") * F.exp(-0.5 * F.col("_z") * F.col("_z")))
    return kernels_df.groupBy(*keys, "point").agg(
        F.max("x").alias("x"),
        (
            kernel_sum / (F.max("_n") * F.max("bandwidth") * math.sqrt(2 * math.pi))
        ).alias("density"),
        F.max("bandwidth").alias("bandwidth"),
    )
