"""Exact ranks and quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import as_column
from vitalspark.operators.groups import skew_safe_left_join
from vitalspark.operators.series import Series, apply_per_series, row_index, running_sum
from vitalspark.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def ascending_key(value: Column | str) -> Column:
    """Build an ascending, nulls-last sort key for ``with_row_number``."""
    return F.struct(F.isnull(value), as_column(value))


def descending_key(value: Column | str) -> Column:
    """Build a descending, nulls-last sort key for ``with_row_number`` from a numeric column."""
    return ascending_key(-as_column(value))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must be unique within a group."""

    def add_row_index(rows: DataFrame, series: Series) -> DataFrame:
        return series.scan(rows, _index=row_index())

    indexed = apply_per_series(
        df.withColumn("_order", F.struct(*order_by)),
        Series(tuple(keys), ("_order",)),
        add_row_index,
    )
    return indexed.withColumn(output_col, F.col("_index") + 1).drop("_order", "_index")


def distinct_levels(df: DataFrame, column: str, order_by: Sequence[str]) -> DataFrame:
    """Return each distinct value of ``column`` with its ``first`` occurrence in ``order_by`` and a 1-based ``level``."""
    first_occurrences = materialize(
        df.groupBy(column).agg(F.min(F.struct(*order_by)).alias("first"))
    )
    return with_row_number(
        first_occurrences, [], ["first", column], "level"
    ).withColumn("level", F.col("level").cast("int"))


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count each distinct non-null value per group as ``copies`` and materialize the result."""
    return materialize(
        df.filter(F.isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("copies"))
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add the number of smaller values (``below``) and the group size (``n``) to the output of ``value_counts``."""

    def accumulate_counts(rows: DataFrame, series: Series) -> DataFrame:
        return series.scan(
            series.with_totals(rows, n=F.sum("copies")),
            below=running_sum("copies", inclusive=False),
        )

    return apply_per_series(counts, Series(tuple(keys), (column,)), accumulate_counts)


def with_average_ranks(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add each value's 1-based ``rank`` within its group. Ties get their average rank, and nulls get a null rank."""
    cumulative_counts = with_cumulative_counts(
        value_counts(df, keys, column), keys, column
    )
    ranks = cumulative_counts.select(
        *keys, column, (F.col("below") + (F.col("copies") + 1) / 2).alias("rank")
    )
    return skew_safe_left_join(df, ranks, [*keys, column])


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute named quantiles per group from ``value_counts``, interpolating linearly at position ``p * (n - 1)``."""

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= position, F.col(column)))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("n") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + F.max(position - F.floor(position)) * (upper - lower)

    cumulative_counts = with_cumulative_counts(counts, keys, column)
    return cumulative_counts.groupBy(*keys).agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def compute_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact named quantiles per group, ignoring nulls. Groups with only nulls are omitted."""
    return quantiles_from_counts(
        value_counts(df, keys, column), keys, column, probabilities
    )


def with_quantiles(
    df: DataFrame, series: Series, column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Add the exact named quantiles of each series to all of its rows."""
    if not series.whole:
        return skew_safe_left_join(
            df, compute_quantiles(df, series.keys, column, probabilities), series.keys
        )
    df = series.with_totals(
        df, _quantiles=F.percentile(column, list(probabilities.values()))
    )
    quantile_cols = {
        name: F.col("_quantiles")[index] for index, name in enumerate(probabilities)
    }
    return df.withColumns(quantile_cols).drop("_quantiles")
