"""Reshape DataFrames between long, wide and nested formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.series import CHUNK, Series

Cell = tuple[object, ...]


def feature_name(measure: str, cell: Cell) -> str:
    """Build the wide column name for a measure and pivot cell, e.g. ``rmssd_aap_1`` for ``rmssd`` and ``("AAP", 1)``."""
    return "_".join(map(str, (measure, *cell))).lower()


def cell_index(pivot_cols: Sequence[str], cells: Sequence[Cell]) -> Column:
    """Return the index in ``cells`` that matches the row's ``pivot_cols`` values, or null if none matches."""
    index = F.when(F.lit(False), 0)
    for i, cell in enumerate(cells):
        matches = F.lit(True)
        for column, value in zip(pivot_cols, cell, strict=True):
            matches &= F.col(column) == value
        index = index.when(matches, i)
    return index


def pivot_features(
    df: DataFrame,
    keys: Sequence[str],
    pivot_cols: Sequence[str],
    cells: Sequence[Cell],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with a column for each measure and listed cell. Missing cells are null.

    Rows that match no listed cell contribute no values, but their key still appears in the output. Duplicate rows
    for a key and cell fail the query, since choosing between them would be arbitrary.
    """
    feature_exprs = {
        feature_name(measure, cell): f"max(if(_cell = {i}, `{measure}`, null))"
        for measure in measures
        for i, cell in enumerate(cells)
    }
    max_rows_per_cell = F.array_max(
        F.array(
            F.lit(0), *(F.expr(f"count_if(_cell = {i})") for i in range(len(cells)))
        )
    )
    wide_df = (
        df.withColumn("_cell", cell_index(pivot_cols, cells))
        .groupBy(*keys)
        .agg(
            *(F.expr(expr).alias(name) for name, expr in feature_exprs.items()),
            max_rows_per_cell.alias("_fullest"),
        )
    )
    error_message = F.concat_ws(" ", F.lit("more than one row for a cell of"), *keys)
    return wide_df.filter(
        F.isnull(F.assert_true(F.col("_fullest") <= 1, error_message))
    ).drop("_fullest")


def unpivot_features(
    wide_df: DataFrame,
    keys: Sequence[str],
    pivot_cols: Sequence[str],
    cells: Sequence[Cell],
    measures: Sequence[str],
) -> DataFrame:
    """Unpivot the output of ``pivot_features`` to one row per key and cell, including empty cells."""
    cell_structs = [
        F.struct(
            *(
                F.lit(value).alias(column)
                for column, value in zip(pivot_cols, cell, strict=True)
            ),
            *(
                F.col(f"`{feature_name(measure, cell)}`").alias(measure)
                for measure in measures
            ),
        )
        for cell in cells
    ]
    return wide_df.select(*keys, F.inline(F.array(*cell_structs)))


def pivot_metrics(
    long_df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    metrics: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot ``(name_col, value)`` rows to one column per metric, keeping the lowest ``seq`` among duplicates."""
    metric_aggs = (
        F.min_by("value", F.when(F.col(name_col) == metric, F.col("seq"))).alias(metric)
        for metric in metrics
    )
    return long_df.groupBy(*keys).agg(*extra_aggs, *metric_aggs)


def stack_columns(
    df: DataFrame, keys: Sequence[Column | str], columns: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot ``columns`` into ``(name_col, value)`` rows, including nulls."""
    return df.unpivot(list(keys), list(columns), name_col, "value")


def nest_series(
    df: DataFrame, series: Series, columns: Sequence[str], array_col: str
) -> DataFrame:
    """Collect each series into one row, with its records in order in ``array_col``.

    The chunks of a long series are collected in parallel, so only the final concatenation runs in a single task.
    """
    sorted_records = F.sort_array(
        F.collect_list(F.struct(*series.order, *columns))
    ).alias(array_col)
    chunk_arrays = series.chunked(df).groupBy(*series.partition).agg(sorted_records)
    if series.whole:
        return chunk_arrays
    sorted_chunks = F.sort_array(F.collect_list(F.struct(CHUNK, array_col)))[array_col]
    return chunk_arrays.groupBy(*series.keys).agg(
        F.flatten(sorted_chunks).alias(array_col)
    )


def unnest_series(nested_df: DataFrame, array_col: str) -> DataFrame:
    """Explode the output of ``nest_series`` to one row per element, with its 0-based ``position`` in the series."""
    other_cols = nested_df.drop(array_col).columns
    exploded_df = nested_df.select(
        *other_cols, F.posexplode(array_col).alias("position", "_item")
    )
    return exploded_df.select(*other_cols, F.col("position").cast("long"), "_item.*")
