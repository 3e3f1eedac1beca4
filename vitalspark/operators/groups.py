"""Joins and group aggregations that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.runtime import (
    BROADCAST_ROWS,
    GROUP_ROWS,
    repartition_by_row_count,
    materialize,
    get_row_limit,
)


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's keys and its row count as ``_rows``."""
    return df.groupBy(*keys).agg(F.count("*").alias("_rows"))


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a narrow lookup table with one row per key, without sending a hot key's rows to one task.

    A small lookup is broadcast in full. For a large lookup, only the hot keys' entries are broadcast and the
    rest use a sort-merge join. Hot-key rows are salted to spread them across that join's partitions.
    """
    lookup, broadcast_limit = materialize(lookup), get_row_limit(df, BROADCAST_ROWS)
    if not keys:
        return df.withColumn("_found", lookup.select(F.struct("*")).scalar()).select(
            *df.columns, "_found.*"
        )
    if lookup.count() <= broadcast_limit:
        return null_safe_join(df, F.broadcast(lookup), keys, "left")

    values = F.struct(*(name for name in lookup.columns if name not in keys))
    hot_keys = group_sizes(df, keys).filter(
        F.col("_rows") > get_row_limit(df, GROUP_ROWS)
    )
    hot_keys = F.broadcast(
        materialize(hot_keys.orderBy(F.desc("_rows")).limit(broadcast_limit))
    )
    hot_lookup = materialize(
        null_safe_join(lookup, hot_keys, keys, "semi").select(
            *keys, values.alias("_hot")
        )
    )
    cold_lookup = lookup.select(*keys, F.lit(0).alias("_salt"), values.alias("_cold"))

    salt = F.when(F.col("_rows").isNotNull(), F.hash(*df.columns)).otherwise(0)
    salted = null_safe_join(df, hot_keys, keys, "left").withColumn("_salt", salt)
    salted = null_safe_join(salted, F.broadcast(hot_lookup), keys, "left")
    joined = null_safe_join(salted, cold_lookup.hint("merge"), [*keys, "_salt"], "left")
    return joined.withColumn("_found", F.coalesce("_hot", "_cold")).select(
        *df.columns, "_found.*"
    )


def flag_matches(df: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Flag rows that match ``lookup`` on all of its columns. The rows of ``lookup`` must be distinct."""
    return skew_safe_left_join(
        df, lookup.withColumn(name, F.lit(True)), lookup.columns
    ).withColumn(name, F.isnotnull(name))


def filter_matches(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Perform a skew-safe semi join using ``flag_matches``."""
    return flag_matches(df, lookup, "_wanted").filter("_wanted").drop("_wanted")


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int | None = None,
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and larger groups (None if there are none).

    When there are many small groups, they are repartitioned by key into tasks of bounded size. Unless ``sizes`` is
    given, computing ``group_sizes`` takes an extra scan of the key columns, so materialize an expensive input first.
    """
    sizes = group_sizes(df, keys) if sizes is None else sizes
    is_large = F.col("_rows") > (max_rows or get_row_limit(df, GROUP_ROWS))
    n_large_groups, n_small_rows = sizes.agg(
        F.count_if(is_large), F.sum(F.when(~is_large, F.col("_rows")))
    ).first()
    if not n_large_groups:
        return repartition_by_row_count(df, n_small_rows or 0, *keys), None
    if not keys:
        return df.filter(F.lit(False)), df
    flagged = flag_matches(df, sizes.filter(is_large).select(*keys), "_large")
    small = flagged.filter(~F.col("_large")).drop("_large")
    large = flagged.filter("_large").drop("_large")
    return repartition_by_row_count(small, n_small_rows or 0, *keys), large


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, using a window for small groups and partial aggregation for large ones."""
    small, large = split_by_group_size(df, keys)
    group_window = Window.partitionBy(*keys)
    result = small.withColumns(
        {name: aggregate.over(group_window) for name, aggregate in aggregates.items()}
    )
    if large is None:
        return result
    return result.unionByName(
        skew_safe_left_join(large, large.groupBy(*keys).agg(*named(**aggregates)), keys)
    )


def drop_small_groups(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Drop groups with fewer than ``min_rows`` rows. Rows with null values count towards the group size."""
    return (
        with_group_aggregates(df, keys, _size=F.count("*"))
        .filter(F.col("_size") >= min_rows)
        .drop("_size")
    )
