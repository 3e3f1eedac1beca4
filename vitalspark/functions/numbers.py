"""Numeric expressions that safely handle null, infinite and constant input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Apply floor division that is exact over the full range of a long."""
    value = as_column(value).cast("long")
    if divisor.bit_count() == 1:
        return F.shiftright(value, divisor.bit_length() - 1)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def round_seconds(seconds: Column | str) -> Column:
    """Round to whole seconds as a long, using half-even rounding."""
    return F.floor(F.rint(seconds))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. Unlike a cast, this rejects ``NaN``, ``1d`` and ``0x1p3``."""
    return finite(F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double"))


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: return whether the group has at least two distinct non-null values."""
    return F.min(value) < F.max(value)


def strict_mean(value: Column | str) -> Column:
    """Aggregate function: return the mean, or null if any value in the group is null."""
    return F.when(F.count(value) == F.count("*"), F.avg(value))


def pearson_corr(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation over complete pairs, or null if either column is constant."""
    x, y = as_column(x), as_column(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = finite(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        r / F.greatest(F.abs(r), F.lit(1.0)),
    )


def heart_rate(mean_ibi: Column | str) -> Column:
    """Convert a mean inter-beat interval in milliseconds to beats per minute. A zero interval returns null."""
    return F.try_divide(F.lit(60_000.0), mean_ibi)
