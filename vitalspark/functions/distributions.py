"""Normal, Student's t and F distributions, built on the Commons Math special functions bundled with Spark."""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"
ALPHA = 0.05
Z_CRITICAL = NormalDist().inv_cdf(1 - ALPHA / 2)
# Quantiles become very large below one degree of freedom, so the bisection runs on a log scale.
MAX_LOG_CRITICAL = 256.0
BISECTION_STEPS = 58


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    # A reflective call cannot pass null for a primitive, so nulls are encoded as NaN.
    double_args = [F.coalesce(arg.cast("double"), F.lit(math.nan)) for arg in args]
    result = F.java_method(
        F.lit(f"{SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), F.lit(method), *double_args
    )
    return F.nanvl(result.cast("double"), F.lit(None))


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a standard normal statistic."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) at ``probability``."""
    return math.sqrt(2) * _call_special_function("Erf", "erfInv", 2 * probability - 1)


def t_p_value(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic.

    Near zero it is computed as a complement, because ``df / (df + t**2)`` would round to 1 there.
    """
    half, t_squared = F.lit(0.5), t * t
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", F.try_divide(t_squared, df + t_squared), half, df / 2
    )
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", F.try_divide(df, df + t_squared), df / 2, half
    )
    return F.when(t_squared < 1, 1 - central_prob).otherwise(tail_prob)


def f_p_value(f: Column, df_effect: Column, df_error: Column) -> Column:
    """Return the upper-tail p-value of an F statistic. As in ``t_p_value``, small statistics use the complement."""
    denominator = df_error + df_effect * f
    cdf = _call_special_function(
        "Beta",
        "regularizedBeta",
        F.try_divide(df_effect * f, denominator),
        df_effect / 2,
        df_error / 2,
    )
    tail_prob = _call_special_function(
        "Beta",
        "regularizedBeta",
        F.try_divide(df_error, denominator),
        df_error / 2,
        df_effect / 2,
    )
    return F.when(f < 1, 1 - cdf).otherwise(tail_prob)


def t_critical(df: Column) -> Column:
    """Return the Student's t critical value for a two-sided 95% confidence interval, found by bisection."""

    def update_lower_bound(lower_bound: Column, step: Column) -> Column:
        midpoint = lower_bound + MAX_LOG_CRITICAL / F.pow(2.0, step)
        return F.when(t_p_value(F.exp(midpoint), df) > ALPHA, midpoint).otherwise(
            lower_bound
        )

    return F.when(
        df > 0,
        F.exp(
            F.aggregate(
                F.sequence(F.lit(1), F.lit(BISECTION_STEPS)),
                F.lit(0.0),
                update_lower_bound,
            )
        ),
    )
