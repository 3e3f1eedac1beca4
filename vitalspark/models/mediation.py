"""Single-pass mediation analysis with a Poisson bootstrap confidence interval.

Each row gets a Poisson weight per resample, derived from a hash of its sampling unit (Hanley and MacGibbon, 2006).
Resamples are never materialized: each task computes a few partial sums per resample, and only those are shuffled.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.models.algebra import COLLINEARITY_TOLERANCE
from vitalspark.operators.groups import named
from vitalspark.runtime import repartition_fixed

MIN_ROWS = 5
POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(11))
)
PATH_COLUMNS = ("n", "path_a", "path_b", "direct", "indirect", "total")


def _poisson_weight(uniform_draw: Column) -> Column:
    """Convert a Uniform(0, 1) draw to a Poisson(1) count by inverse transform sampling."""
    return sum((uniform_draw >= threshold).cast("int") for threshold in POISSON_CDF)


def mediation(
    df: DataFrame,
    keys: Sequence[str],
    unit: str,
    cause: str,
    mediator: str,
    outcome: str,
    resamples: int = 4_000,
) -> DataFrame:
    """Decompose the effect of ``cause`` on ``outcome`` into direct and indirect (via ``mediator``) effects per group.

    Returns n, the least-squares estimates path_a (cause to mediator), path_b (mediator to outcome, controlling for the
    cause), direct, indirect and total, and the 95% percentile interval (ci_low, ci_high) of the indirect effect.
    Rows with nulls are dropped, as are groups with fewer than five rows and groups or resamples with collinear terms.
    """
    rows = repartition_fixed(
        df.select(
            *keys, unit, *named(x=F.col(cause), m=F.col(mediator), y=F.col(outcome))
        ),
        unit,
    )
    rows = rows.dropna(subset=["x", "m", "y"]).withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
    )
    is_original = F.col("resample") == 0
    weight = F.col("weight")
    rows = rows.withColumn("draw", F.xxhash64(unit, "resample") / 2.0**64 + 0.5)
    rows = rows.withColumn(
        "weight", F.when(is_original, 1).otherwise(_poisson_weight(F.col("draw")))
    ).filter(weight > 0)

    def sum_products(a: str, b: str) -> Column:
        return F.sum(weight * F.col(a) * F.col(b))

    def sum_centred_products(a: str, b: str) -> Column:
        return sum_products(a, b) - F.sum(weight * F.col(a)) * F.sum(
            weight * F.col(b)
        ) / F.sum(weight)

    xx, xm, mm, xy, my = (
        sum_centred_products(*pair) for pair in ("xx", "xm", "mm", "xy", "my")
    )
    path_a = F.when(xx > COLLINEARITY_TOLERANCE * sum_products("x", "x"), xm / xx)
    mediator_rss = mm - path_a * xm
    path_b = F.when(
        mediator_rss > COLLINEARITY_TOLERANCE * sum_products("m", "m"),
        (my - path_a * xy) / mediator_rss,
    )
    total = F.try_divide(xy, xx)
    indirect = path_a * path_b
    paths = dict(
        zip(
            PATH_COLUMNS,
            (F.sum(weight), path_a, path_b, total - indirect, indirect, total),
            strict=True,
        )
    )
    fits = (
        rows.groupBy(*keys, "resample")
        .agg(*named(**paths))
        .filter(F.isnotnull("indirect"))
    )

    estimates = (
        F.max(F.when(is_original, F.col(name))).alias(name) for name in PATH_COLUMNS
    )
    bootstrap_indirect = F.when(~is_original, F.col("indirect"))
    interval = named(
        ci_low=F.percentile(bootstrap_indirect, 0.025),
        ci_high=F.percentile(bootstrap_indirect, 0.975),
    )
    return fits.groupBy(*keys).agg(*estimates, *interval).filter(F.col("n") >= MIN_ROWS)
