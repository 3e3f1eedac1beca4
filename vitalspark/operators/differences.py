"""Successive-difference statistics. Pairs containing a null are skipped; differences never span a null."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.operators.groups import named
from vitalspark.operators.ranks import with_quantiles
from vitalspark.operators.series import CHUNK, Series, lead_value, last_known, lag_value
from vitalspark.runtime import materialize_large

Term = Callable[[Column], Column]
Reducer = Callable[[Column], Column] | float

MEDIAN = 0.5


def squared(step: Column) -> Column:
    """Square the difference."""
    return step * step


def rises(step: Column) -> Column:
    """Clip negative differences to 0. Nulls are preserved so that averages ignore them."""
    return F.when(step < 0, 0.0).otherwise(step)


def falls(step: Column) -> Column:
    """Clip positive differences to 0."""
    return F.when(step > 0, 0.0).otherwise(step)


DIRECTIONS: dict[str, Term] = {
    "positive": rises,
    "negative": falls,
    "none": lambda step: step,
}


def with_successive_diff(
    df: DataFrame, series: Series, column: str, name: str = "step"
) -> DataFrame:
    """Add the difference between each value and the previous one in its series; null for the first row."""
    lagged = series.scan(df, _before=lag_value(column))
    return lagged.withColumn(name, F.col(column) - F.col("_before")).drop("_before")


def find_increasing_runs(
    df: DataFrame, series: Series, column: str, tolerance: float = 1e-9
) -> DataFrame:
    """Return the last row of each maximal strictly increasing run, with its first row as ``onset``.

    A run ends at a null, a gap in positions, or a difference of at most ``tolerance``. Only run endpoints go through
    the second scan, which pairs them regardless of how many chunks the run spans.
    """
    (position,) = series.order
    sample = F.struct(position, column)

    def is_increasing(earlier: Column, later: Column) -> Column:
        return (
            (later[position] == earlier[position] + 1)
            & (later[column] - earlier[column] > tolerance)
        ).eqNullSafe(True)

    rows = series.scan(df, _before=lag_value(sample), _after=lead_value(sample))
    rows = rows.withColumn("_is_top", is_increasing(F.col("_before"), sample))
    endpoints = rows.filter(
        F.col("_is_top") != is_increasing(sample, F.col("_after"))
    ).drop("_before", "_after")
    onset = lag_value(
        F.struct(*(name for name in df.columns if name not in series.partition))
    )
    return (
        series.scan(materialize_large(endpoints), onset=onset)
        .filter("_is_top")
        .select(*df.columns, "onset")
    )


def aggregate_directional_diffs(
    df: DataFrame,
    series: Series,
    column: str,
    directions: Sequence[str] = ("positive",),
    reducers: Mapping[str, Reducer] | None = None,
) -> DataFrame:
    """Aggregate successive differences per series, counting those in the opposite direction as 0.

    Returns one row per series and ``direction``, with ``n_diffs`` and a column per reducer (``mean_change`` by
    default). A reducer is either an aggregate function or a probability such as ``MEDIAN``, which computes an
    exact quantile without collecting a long series into one task.
    """
    unknown = [direction for direction in directions if direction not in DIRECTIONS]
    if unknown or not directions:
        raise ValueError(
            f"directions must be among {list(DIRECTIONS)}, not {list(directions)}"
        )
    reducers = reducers or {"mean_change": F.avg}
    probabilities = {
        name: reducer for name, reducer in reducers.items() if not callable(reducer)
    }

    direction_structs = [
        F.struct(
            F.lit(direction).alias("direction"),
            DIRECTIONS[direction](F.col("step")).alias("step"),
        )
        for direction in directions
    ]
    diffs = with_successive_diff(df, series, column).select(
        *series.partition, *series.order, F.inline(F.array(*direction_structs))
    )
    if probabilities:
        diffs = with_quantiles(
            diffs, series.split_by("direction"), "step", probabilities
        )
    aggregates = {
        name: F.max(name) if name in probabilities else reducers[name](F.col("step"))
        for name in reducers
    }
    return diffs.groupBy(*series.keys, "direction").agg(
        *named(n_diffs=F.count("step"), **aggregates)
    )


def summarize_chunk_diffs(
    df: DataFrame, series: Series, column: str, term: Term
) -> DataFrame:
    """Compute partial aggregates for ``merge_diff_summaries``, one row per series and chunk."""
    diff = F.col(column) - F.lag(column).over(series.window)
    diffs = (
        series.chunked(df)
        .withColumn("_step", diff)
        .withColumn("_term", term(F.col("_step")))
    )
    return diffs.groupBy(*series.partition).agg(
        F.min(series.sort_key).alias("first_seq"),
        F.min_by(column, series.sort_key).alias("first_value"),
        F.max_by(column, series.sort_key).alias("last_value"),
        F.count(column).alias("n_values"),
        F.sum(column).alias("value_total"),
        F.count("_term").alias("n_steps"),
        F.coalesce(F.sum("_term"), F.lit(0.0)).alias("term_total"),
    )


def merge_diff_summaries(
    summaries: DataFrame, keys: Sequence[str], term: Term
) -> DataFrame:
    """Merge summaries into ``first_seq``, ``n_values``, ``mean_value``, ``n_steps`` and ``mean_term`` per series."""
    boundary_diff = F.col("first_value") - F.lag("last_value").over(
        Window.partitionBy(*keys).orderBy("first_seq")
    )
    with_boundary_diffs = (
        summaries.drop(CHUNK)
        .withColumn("_step", boundary_diff)
        .withColumn("_term", term(F.col("_step")))
    )
    n_steps = F.sum("n_steps") + F.count("_term")
    return with_boundary_diffs.groupBy(*keys).agg(
        F.min("first_seq").alias("first_seq"),
        F.sum("n_values").alias("n_values"),
        F.try_divide(F.sum("value_total"), F.sum("n_values")).alias("mean_value"),
        n_steps.alias("n_steps"),
        F.try_divide(
            F.sum(F.col("term_total") + F.coalesce("_term", F.lit(0.0))), n_steps
        ).alias("mean_term"),
    )


def mean_successive_diff(
    df: DataFrame, series: Series, column: str, term: Term
) -> DataFrame:
    """Compute the mean of ``term(diff)`` per series in a single pass; see ``merge_diff_summaries``."""
    return merge_diff_summaries(
        summarize_chunk_diffs(df, series, column, term), series.keys, term
    )


def with_baseline_reactivity(
    df: DataFrame, series: Series, is_baseline: Column, **measures: str
) -> DataFrame:
    """Add each measure's change from the latest baseline at or before the row, named by its keyword.

    Also adds ``baseline``, a struct of the baseline row's order columns and measures.
    """
    baseline = F.when(is_baseline, F.struct(*series.order, *measures.values()))
    with_baseline = series.scan(df, baseline=last_known(baseline))
    return with_baseline.withColumns(
        {
            name: F.col(column) - F.col("baseline")[column]
            for name, column in measures.items()
        }
    )
