"""General-purpose DataFrame helpers for column selection, filtering, unions and sorting."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitalspark.operators.groups import skew_safe_left_join


def resolve_columns(
    columns: Sequence[str], selectors: Sequence[str | int]
) -> list[str]:
    """Return the columns matched by names, zero-based indices, ``first:last`` ranges and ``prefix*`` patterns."""
    selected_columns: list[str] = []
    for selector in selectors:
        if isinstance(selector, int):
            selected_columns.append(columns[selector])
        elif selector in columns:
            selected_columns.append(selector)
        elif selector.endswith("*"):
            selected_columns += [
                name for name in columns if name.startswith(selector[:-1])
            ]
        else:
            first, _, last = selector.partition(":")
            if first not in columns or last not in columns:
                raise ValueError(
                    f"{selector!r} names no column or range among {list(columns)}"
                )
            start, stop = sorted((columns.index(first), columns.index(last)))
            selected_columns += columns[start : stop + 1]
    return list(dict.fromkeys(selected_columns))


def select_columns(
    df: DataFrame,
    keep: Sequence[str | int] = ("*",),
    drop: Sequence[str | int] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply ``keep``, ``drop`` and ``rename`` (old to new) in order. See ``resolve_columns`` for selector syntax."""
    dropped_columns, rename = resolve_columns(df.columns, drop), rename or {}
    selected_columns = [
        name
        for name in resolve_columns(df.columns, keep)
        if name not in dropped_columns
    ]
    if unknown_columns := set(rename) - set(selected_columns):
        raise ValueError(
            f"cannot rename columns that are not kept: {sorted(unknown_columns)}"
        )
    return df.select(
        *(F.col(name).alias(rename.get(name, name)) for name in selected_columns)
    )


def select_cohort(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows where every named column equals the given value. Filters set to None are ignored."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def drop_missing(
    df: DataFrame, columns: Sequence[str] | None = None, drop_blank: bool = False
) -> DataFrame:
    """Drop rows with a null or NaN in ``columns`` (default: all). ``drop_blank`` treats blank strings as missing."""
    columns = list(columns or df.columns)
    df = df.dropna(subset=columns)
    for column in columns:
        if drop_blank and isinstance(df.schema[column].dataType, StringType):
            df = df.filter(F.col(column).rlike(r"\S"))
    return df


def exclude_ids(df: DataFrame, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Exclude participants from all sessions, given a list of IDs or a DataFrame with an ``id`` column."""
    if isinstance(ids, DataFrame):
        return df.join(ids, "id", "anti").select(*df.columns)
    return df.filter(F.isnull("id") | ~F.col("id").isin(*ids))


def union_sources(source_column: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and recording each row's source in ``source_column``."""
    tagged_dfs = (
        df.select(F.lit(name).alias(source_column), "*") for name, df in sources.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort in ascending order with nulls last, breaking ties by ``seq`` if present."""
    sort_columns = dict.fromkeys(
        [*columns, *(name for name in df.columns if name == "seq")]
    )
    return df.orderBy(*map(F.asc_nulls_last, sort_columns))


def order_by_levels(
    df: DataFrame,
    column: str,
    levels_df: DataFrame,
    within: Sequence[str] = (),
    keep_unmatched: bool = True,
) -> DataFrame:
    """Sort by ``within``, then by each label's ``level`` in ``levels_df``.

    Unmatched labels sort last and are set to null unless ``keep_unmatched`` is true.
    """
    ranked_df = skew_safe_left_join(
        df, levels_df.select(column, F.col("level").alias("_level")), [column]
    )
    if not keep_unmatched:
        ranked_df = ranked_df.withColumn(
            column, F.when(F.isnotnull("_level"), F.col(column))
        )
    return sort_rows(ranked_df, [*within, "_level", column]).drop("_level")
