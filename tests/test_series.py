"""Test that chunked windows and skew-safe joins match native Spark windows and joins."""

import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tests.support import TIGHT_LIMITS, assert_same_rows, collect_column
from vitalspark.operators import groups, ranks, series
from vitalspark.operators.asof import label_as_of, label_by_exact_second
from vitalspark.operators.series import CHUNK, Series
from vitalspark.runtime import CHUNK_ROWS, GROUP_ROWS

BY_KEY = Series(("key",))
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def create_skewed_df(spark: SparkSession) -> DataFrame:
    """Create data with two hot keys (one null), several small keys, gaps in ``seq`` and long runs of null values."""
    rng = random.Random(3)
    sizes = {"hot": 300, None: 150, **{f"k{size}": size for size in range(1, 9)}}
    rows = [
        (key, seq, None if seq % 400 < 130 else float(rng.randint(-9, 9)))
        for key, size in sizes.items()
        for seq in rng.sample(range(-50, 900), size)
    ]
    return spark.createDataFrame(rows, "key string, seq long, value double")


def all_steps(rows: DataFrame, layout: Series) -> DataFrame:
    return layout.scan(
        rows,
        index=series.row_index(),
        total=series.running_sum("value"),
        total_before=series.running_sum("value", inclusive=False),
        least=series.running_min("value"),
        before=series.lag_value("value"),
        after=series.lead_value("value"),
        last=series.last_known("value"),
        last_before=series.last_known("value", inclusive=False),
        first=series.first_non_null("value"),
    )


def apply_native_windows(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("seq")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        "index": F.row_number().over(window) - 1,
        "total": F.coalesce(F.sum("value").over(window), F.lit(0)),
        "total_before": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        "least": F.min("value").over(window),
        "before": F.lag("value").over(window),
        "after": F.lead("value").over(window),
        "last": F.last("value", True).over(window),
        "last_before": F.last("value", True).over(preceding_window),
        "first": F.first("value", True).over(window),
    }
    return rows.withColumns(columns)


def test_scan_chunked_by_position_matches_native_windows(either: SparkSession) -> None:
    df = create_skewed_df(either)
    assert_same_rows(all_steps(df, BY_KEY).drop(CHUNK), apply_native_windows(df))


def test_scan_chunked_by_row_count_matches_native_windows(either: SparkSession) -> None:
    df = create_skewed_df(either)
    assert_same_rows(
        series.apply_per_series(df, BY_KEY, all_steps), apply_native_windows(df)
    )


def test_window_partition_sizes_respect_row_limits(tight: SparkSession) -> None:
    def count_partition_rows(rows: DataFrame, layout: Series) -> DataFrame:
        return rows.groupBy(*layout.partition).count()

    max_sizes = dict(
        series.apply_per_series(create_skewed_df(tight), BY_KEY, count_partition_rows)
        .groupBy("key")
        .max("count")
        .collect()
    )
    assert max_sizes["hot"] == max_sizes[None] == TIGHT_LIMITS[CHUNK_ROWS]
    assert max(max_sizes.values()) <= TIGHT_LIMITS[GROUP_ROWS]


def test_fill_forward_is_idempotent(tight: SparkSession) -> None:
    filled_df = series.fill_forward(create_skewed_df(tight), BY_KEY, ["value"])
    assert_same_rows(
        filled_df.drop(CHUNK),
        apply_native_windows(create_skewed_df(tight)).select(
            "key", "seq", F.col("last").alias("value")
        ),
    )
    assert_same_rows(series.fill_forward(filled_df, BY_KEY, ["value"]), filled_df)


def test_skew_safe_left_join_matches_null_safe_left_join(either: SparkSession) -> None:
    df = create_skewed_df(either)
    aggregates = groups.named(top=F.max("seq"), none=F.lit(None).cast("int"))
    lookup_df = df.where("key is distinct from 'k3'").groupBy("key").agg(*aggregates)
    assert_same_rows(
        groups.skew_safe_left_join(df, lookup_df, ["key"]),
        groups.null_safe_join(df, lookup_df, ["key"], "left"),
    )


def test_skew_safe_left_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    tight: SparkSession,
) -> None:
    session = tight.newSession()
    for setting, value in {**TIGHT_LIMITS, "spark.sql.adaptive.enabled": False}.items():
        session.conf.set(setting, value)
    df = create_skewed_df(session)
    joined_df = groups.skew_safe_left_join(
        df, df.groupBy("key").count(), ["key"]
    ).withColumn("task", F.spark_partition_id())
    assert len({row.task for row in joined_df.collect() if row.key == "hot"}) == 8


@pytest.mark.parametrize("keys", [["key"], []])
def test_group_aggregates_match_native_window(
    either: SparkSession, keys: list[str]
) -> None:
    df = create_skewed_df(either)
    expected = df.withColumn("mean", F.avg("value").over(Window.partitionBy(*keys)))
    assert_same_rows(
        groups.with_group_aggregates(df, keys, mean=F.avg("value")), expected
    )


def test_drops_groups_below_minimum_size(either: SparkSession) -> None:
    filtered_df = groups.drop_small_groups(create_skewed_df(either), ["key"], 8)
    assert dict(filtered_df.groupBy("key").count().collect()) == {
        "hot": 300,
        None: 150,
        "k8": 8,
    }


def test_ranks_and_quantiles_are_exact(either: SparkSession) -> None:
    df = create_skewed_df(either).fillna("null", ["key"])
    pandas_df = df.toArrow().to_pandas()
    assert_same_rows(
        ranks.with_average_ranks(df, ["key"], "value"),
        pandas_df.assign(rank=pandas_df.groupby("key")["value"].rank()),
    )
    probabilities = {"least": 0.0, "third": 1 / 3, "most": 1.0}
    expected = (
        pandas_df.groupby("key")["seq"].quantile(list(probabilities.values())).unstack()
    )
    actual = ranks.compute_quantiles(df, ["key"], "seq", probabilities)
    assert_same_rows(
        actual, expected.set_axis(list(probabilities), axis=1).reset_index()
    )


def test_row_number_orders_nulls_last(tight: SparkSession) -> None:
    df = create_skewed_df(tight)
    expected = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc_nulls_last("value"), "seq")
    )
    actual = ranks.with_row_number(
        df, ["key"], [ranks.descending_key("value"), "seq"], "place"
    )
    assert_same_rows(actual, df.withColumn("place", expected))


@FAST_HYPOTHESIS_SETTINGS
@given(
    steps=st.lists(
        st.sampled_from([0.0, 0.5, 1.0, 40.0, -25.0]), min_size=40, max_size=90
    ),
    times=st.lists(st.integers(-40, 200), max_size=25),
)
def test_as_of_labels_handle_non_monotonic_time(
    tight: SparkSession, steps: list[float], times: list[int]
) -> None:
    row_times = np.cumsum(steps).tolist()
    df = tight.createDataFrame(
        [("a", seq, time) for seq, time in enumerate(row_times)],
        "key string, seq long, time double",
    )
    events = [("a", time, marker) for marker, time in enumerate(times)] + [
        ("b", -99, 0),
        ("a", None, 99),
    ]
    labelled_df = label_as_of(
        df,
        tight.createDataFrame(events, "key string, time int, marker int"),
        BY_KEY,
        "marker",
    )
    latest_events = [
        max(
            ((time, marker) for marker, time in enumerate(times) if time <= row_time),
            default=(0, None),
        )
        for row_time in row_times
    ]
    assert collect_column(labelled_df, "marker") == [
        marker for _, marker in latest_events
    ]


def test_exact_matching_misses_end_marker_between_beats(spark: SparkSession) -> None:
    df = spark.createDataFrame(
        [("a", seq, time) for seq, time in enumerate([0, 1, 2, 4, 5])],
        "key string, seq long, time long",
    )
    events = spark.createDataFrame(
        [("a", 1, 1), ("a", 3, 2)], "key string, time int, marker int"
    )
    assert collect_column(label_as_of(df, events, BY_KEY, "marker"), "marker") == [
        None,
        1,
        1,
        2,
        2,
    ]
    assert collect_column(
        label_by_exact_second(df, events, BY_KEY, "marker"), "marker"
    ) == [None, 1, 1, 1, 1]
