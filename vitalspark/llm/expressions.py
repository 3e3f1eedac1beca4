"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regular expression, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)
