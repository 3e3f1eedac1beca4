"""As-of joins that label each row of a series with the event active at its timestamp."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.operators.groups import named
from vitalspark.operators.series import CHUNK, Series, chunk_index, fill_forward
from vitalspark.runtime import CHUNK_ROWS, materialize_large, get_row_limit


def _payload_columns(
    events_df: DataFrame, keys: Sequence[str], priority: str
) -> list[str]:
    return [
        priority,
        *(name for name in events_df.columns if name not in (*keys, "time", priority)),
    ]


def _build_timeline(
    events_df: DataFrame,
    keys: Sequence[str],
    payload_cols: Sequence[str],
    period: Column,
) -> DataFrame:
    """Collect sorted ``_events`` per series and period.

    Deduplicating to the highest-priority event per second bounds the array size.
    """
    return (
        events_df.filter(
            " and ".join(f"`{name}` is not null" for name in (*keys, "time"))
        )
        .withColumn("_second", F.col("time").cast("long"))
        .groupBy(*keys, "_second")
        .agg(F.max(F.struct("_second", *payload_cols)).alias("_event"))
        .groupBy(*keys, period)
        .agg(F.sort_array(F.collect_list("_event")).alias("_events"))
    )


def _with_opening_event(
    bounds_df: DataFrame, timeline_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the event active at the start of each period. The window processes one row per period and chunk."""
    last_events_df = timeline_df.select(
        *keys, "_period", F.element_at("_events", -1).alias("_closing")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_period")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        bounds_df.unionByName(last_events_df, allowMissingColumns=True)
        .withColumn(
            "_opening", F.last("_closing", ignorenulls=True).over(preceding_window)
        )
        .filter(F.isnotnull(CHUNK))
    )


def _build_event_schedules(
    bounds_df: DataFrame, timeline_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the ``_events`` active from ``_low`` to ``_high`` and a per-second ``_index`` for each chunk and period."""
    low = F.col("_low")
    high = F.col("_high")
    period_events = F.coalesce("_events", F.array())
    first_event = F.coalesce(
        F.try_element_at(
            F.filter(period_events, lambda event: event["_second"] <= low), F.lit(-1)
        ),
        "_opening",
    )
    later_events = F.filter(
        period_events,
        lambda event: (event["_second"] > low) & (event["_second"] <= high),
    )
    joined_df = _with_opening_event(bounds_df, timeline_df, keys).join(
        timeline_df.hint("merge"), [*keys, "_period"], "left"
    )

    offsets = F.transform("_later", lambda event: event["_second"] - low)
    durations = F.zip_with(
        F.array_prepend(offsets, 0),
        F.array_append(offsets, high - low + 1),
        lambda a, b: b - a,
    )
    index = F.flatten(
        F.transform(
            durations, lambda seconds, i: F.array_repeat(i, seconds.cast("int"))
        )
    )
    events = F.array_prepend("_later", first_event)
    return joined_df.withColumn("_later", later_events).select(
        *keys, CHUNK, low, high, *named(_events=events, _index=index)
    )


def label_as_of(
    df: DataFrame,
    events_df: DataFrame,
    series: Series,
    priority: str,
    dense: bool = False,
) -> DataFrame:
    """Join each row to the latest event in its series at or before the row's ``time``. Unmatched rows get nulls.

    Event ``time`` is in whole seconds, and ties are broken by highest ``priority``. Null keys and times
    never match. Time does not need to be monotonic within a series.

    Each chunk is joined to a lookup table for the seconds it covers. This preserves the rows' partitioning
    and avoids sending a long series or all its events to a single task. Finding each chunk's time range
    requires a scan of the row times. Set ``dense`` if many rows share each second, so that Spark can skip
    the upstream aggregations that produced them.
    """
    keys = series.keys
    payload_cols = _payload_columns(events_df, series.keys, priority)
    period = chunk_index("_second", get_row_limit(df, CHUNK_ROWS)).alias("_period")
    df = replace(series, whole=False).chunked(df)
    timed_df = df.withColumn("_second", F.floor("time"))

    seconds_df = (
        timed_df.select(*keys, CHUNK, "_second").distinct() if dense else timed_df
    )
    bounds_df = seconds_df.groupBy(*keys, CHUNK, period).agg(
        F.min("_second").alias("_low"), F.max("_second").alias("_high")
    )
    schedules_df = _build_event_schedules(
        bounds_df, _build_timeline(events_df, keys, payload_cols, period), keys
    )

    key_aliases = {name: f"_scheduled_{name}" for name in (*keys, CHUNK)}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    ]
    in_range = F.col("_second").between(F.col("_low"), F.col("_high"))
    joined_df = timed_df.join(
        schedules_df.withColumnsRenamed(key_aliases).hint("shuffle_hash"),
        [*key_conditions, in_range],
        "left",
    )
    event = F.get(
        "_events", F.get("_index", (F.col("_second") - F.col("_low")).try_cast("int"))
    )
    return joined_df.select(
        *df.columns, *(event[name].alias(name) for name in payload_cols)
    )


def join_on_second(
    df: DataFrame, events_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join events on ``keys`` and exact ``time``. Multiple events in the same second duplicate the row."""
    return df.join(events_df.hint("merge"), [*keys, "time"], "left")


def label_by_exact_second(
    df: DataFrame, events_df: DataFrame, series: Series, priority: str
) -> DataFrame:
    """Join events on the exact second, then forward-fill the last match over unmatched rows.

    Unlike ``label_as_of``, this drops any event whose second has no matching row, so the previous event
    stays active. ``priority`` orders events within a second and must not be null.
    """
    payload_cols = _payload_columns(events_df, series.keys, priority)
    events_df = events_df.select(
        *series.keys, "time", F.struct(*payload_cols).alias("_event")
    )
    joined_df = join_on_second(series.chunked(df), events_df, series.keys)
    joined_df = materialize_large(
        joined_df.withColumn("_priority", F.col("_event")[priority])
    )
    filled_df = fill_forward(
        joined_df, replace(series, order=(*series.order, "_priority")), ["_event"]
    )
    return filled_df.select(*df.columns, "_event.*")
