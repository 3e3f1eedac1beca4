"""Tests for signal and heartbeat operators, using hand-computed cases and non-default sampling rates."""

import math
import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.brute_force import interpolate_spline
from tests.support import assert_same_rows, collect_column
from vitalspark.operators import drift, heartbeats, peaks
from vitalspark.operators.differences import MEDIAN, aggregate_directional_diffs
from vitalspark.operators.rates import SamplingRates, downsample
from vitalspark.operators.routines import map_series
from vitalspark.operators.series import Series
from vitalspark.operators.spectra import Spectrum, compute_band_powers
from vitalspark.operators.splines import fill_by_spline

BY_KEY = Series(("key",))
OTHER_RATES = [
    SamplingRates(2048, 128),
    SamplingRates(2048, 32),
    SamplingRates(250, 100),
    SamplingRates(7, 7),
]


def create_signal_df(
    spark: SparkSession, values: Sequence[float | None], value_col: str = "value"
) -> DataFrame:
    rows = [
        ("a", seq, None if value is None else float(value))
        for seq, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, f"key string, seq long, {value_col} double")


def generate_noisy_values(count: int) -> list[float | None]:
    rng = random.Random(count)
    return [None if rng.random() < 0.1 else rng.gauss(50, 5) for _ in range(count)]


def compute_block_means(values: pd.Series, rates: SamplingRates) -> pd.Series:
    return values.groupby(values.index * rates.to_hz // rates.from_hz).mean()


def detrend(values: pd.Series, window_size: int) -> pd.Series:
    return (
        values
        - values[::-1].rolling(window_size, center=True, min_periods=1).mean()[::-1]
    )


def assert_series_equal(actual_df: DataFrame, column: str, expected: pd.Series) -> None:
    assert_same_rows(
        actual_df.select("seq", column),
        expected.rename(column).rename_axis("seq").reset_index(),
        tolerance=1e-9,
    )


def test_downsample_keeps_partial_last_block(spark: SparkSession) -> None:
    downsampled_df = downsample(
        create_signal_df(spark, range(1, 11)), ["key"], SamplingRates(8, 2)
    )
    assert downsampled_df.orderBy("seq").select(
        "time", "value", "n_samples"
    ).collect() == [
        (0, 2.5, 4),
        (0.5, 6.5, 4),
        (1, 9.5, 2),
    ]


@pytest.mark.parametrize("rates", OTHER_RATES, ids=str)
def test_downsample_and_detrend_match_pandas_in_either_order(
    tight: SparkSession, rates: SamplingRates
) -> None:
    values = generate_noisy_values(3 * rates.from_hz + 37)
    samples_df = create_signal_df(tight, values)
    reference = pd.Series(values)
    samples_df = samples_df.union(samples_df.where("seq < 20"))
    frames_df = drift.build_waveform_frames(samples_df, ["key"], rates)
    assert_series_equal(
        downsample(samples_df, ["key"], rates),
        "value",
        compute_block_means(reference, rates),
    )
    assert_series_equal(
        drift.detrend_then_downsample(frames_df, ["key"], rates),
        "corrected",
        compute_block_means(detrend(reference, rates.from_hz), rates),
    )
    assert_series_equal(
        drift.downsample_then_detrend(frames_df, ["key"], rates),
        "corrected",
        detrend(compute_block_means(reference, rates), rates.to_hz),
    )


def test_rejects_upsampling() -> None:
    with pytest.raises(ValueError, match="cannot downsample"):
        SamplingRates(32, 256)


def test_even_rolling_window_includes_extra_following_sample(
    spark: SparkSession,
) -> None:
    means = collect_column(
        drift.detrend(create_signal_df(spark, [1, 2, 4, 8, 16, 32]), ["key"], 4),
        "rolmean",
    )
    assert means == pytest.approx([7 / 3, 3.75, 7.5, 15, 56 / 3, 24])


def test_large_spike_causes_no_rounding_error_outside_its_window(
    spark: SparkSession,
) -> None:
    corrected = collect_column(
        drift.detrend(
            create_signal_df(spark, [1e15] + [1e6 + 0.1] * 900), ["key"], 256
        ),
        "corrected",
    )
    assert corrected[128:] == [0.0] * 773


def test_directional_diffs_include_zeros_and_exclude_leading_null(
    either: SparkSession,
) -> None:
    signal_df = create_signal_df(either, [10, 11, 9, 8, 16, 7, 8, 9, 10, 5])
    actual_df = aggregate_directional_diffs(
        signal_df,
        BY_KEY,
        "value",
        ["positive", "negative", "none"],
        {"mean": F.avg, "top": F.max, "middle": MEDIAN},
    )
    expected = [
        ("negative", 9, -17 / 9, 0, 0),
        ("none", 9, -5 / 9, 8, 1),
        ("positive", 9, 12 / 9, 8, 1),
    ]
    assert actual_df.drop("key").orderBy("direction").collect() == expected


def test_rejects_unknown_direction(spark: SparkSession) -> None:
    with pytest.raises(ValueError, match="upward"):
        aggregate_directional_diffs(
            create_signal_df(spark, [1]), BY_KEY, "value", ["upward"]
        )


def test_peak_is_first_maximum_of_each_run(spark: SparkSession) -> None:
    signal_df = create_signal_df(
        spark, [0, 2, 3, 0, 0, 4, 4 + 1e-10, 1 + 1e-10, 9, None, 5], "corrected"
    )
    peaks_df = peaks.detect_peaks(signal_df, BY_KEY, 1.0, hz=4)
    assert collect_column(peaks_df, "seq") == [2, 5, 8, 10]
    assert collect_column(peaks.compute_peak_intervals(peaks_df, ["key"]), "ibi") == [
        750,
        750,
        500,
    ]


def test_run_spanning_multiple_chunks_has_one_peak(tight: SparkSession) -> None:
    rising_plateau = [5 + 6e-10 * (seq // 30) for seq in range(90)]
    signal_df = create_signal_df(tight, [*rising_plateau, 0, 7], "corrected")
    assert collect_column(peaks.detect_peaks(signal_df, BY_KEY, 1.0, hz=4), "seq") == [
        30,
        91,
    ]


def test_beat_times_round_half_to_even(spark: SparkSession) -> None:
    frames_df = heartbeats.build_beat_frames(
        create_signal_df(spark, [500, None, *[1000] * 5], "ibi"), BY_KEY
    )
    assert collect_column(heartbeats.compute_beat_times(frames_df, BY_KEY), "time") == [
        0,
        2,
        2,
        4,
        4,
        6,
    ]


def test_time_domain_metrics(spark: SparkSession) -> None:
    metrics = (
        heartbeats.time_domain(
            create_signal_df(spark, [800, 810, 790, 820, 780], "ibi"), BY_KEY
        )
        .drop("key")
        .first()
    )
    assert tuple(metrics) == pytest.approx((5, 27.386128, 75, 15.811388, 4))


def test_flags_only_missed_beat_as_artifact(spark: SparkSession) -> None:
    beats_df = create_signal_df(
        spark, [800, 810, 790, 805, 795, 1600, 800, 810, 790, 805, 795], "ibi"
    )
    artifacts_df = heartbeats.flag_artifacts(beats_df, BY_KEY).where("is_artifact")
    assert artifacts_df.select("ibi", "criterion").collect() == [
        (1600, pytest.approx(151.71875))
    ]


def test_spline_interpolates_interior_gaps_and_fills_edges_with_nearest_value(
    spark: SparkSession,
) -> None:
    filled_df = fill_by_spline(
        create_signal_df(spark, [None, 800, 810, None, 830, 840, None]),
        BY_KEY,
        "seq",
        "value",
    )
    assert collect_column(filled_df, "value") == pytest.approx(
        [800, 800, 810, 820, 830, 840, 840]
    )


def test_chunked_spline_matches_full_series_spline(tight: SparkSession) -> None:
    values = [
        1.0,
        *generate_noisy_values(300),
        *[None] * 200,
        *generate_noisy_values(301),
        2.0,
    ]
    knots = pd.Series(values).dropna()
    expected = interpolate_spline(
        knots.index.to_numpy(float), knots.to_numpy(), np.arange(len(values))
    )
    assert_series_equal(
        fill_by_spline(create_signal_df(tight, values), BY_KEY, "seq", "value"),
        "value",
        pd.Series(expected),
    )


@pytest.mark.parametrize(
    "spectrum", [Spectrum(), Spectrum(hz=2, window_s=60, overlap=0.7)], ids=str
)
def test_band_powers_of_synthetic_sinusoids(
    spark: SparkSession, spectrum: Spectrum
) -> None:
    phase = 2 * math.pi * np.arange(480) / spectrum.hz
    grid_df = create_signal_df(
        spark, 800 + 50 * np.sin(0.3 * phase) + 20 * np.sin(0.1 * phase)
    ).withColumnRenamed("seq", "point")
    powers = compute_band_powers(grid_df, ["key"], "value", spectrum).first()
    assert (powers.lf_abs, powers.hf_abs, powers.hf_percent) == pytest.approx(
        (200, 1250, 86.206897)
    )


def test_rejects_sampling_rate_too_low_for_hf_band() -> None:
    with pytest.raises(ValueError, match="cannot resolve"):
        Spectrum(hz=0.5)


def test_map_series_passes_each_series_complete_and_sorted(spark: SparkSession) -> None:
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = session.range(599, -1, -1).select(
        F.nullif(F.col("id") % 20, F.lit(0)).alias("key"), F.col("id").alias("seq")
    )
    actual_df = map_series(
        df, BY_KEY, lambda pdf: pdf["seq"].tolist(), "seen array<long>"
    )
    assert dict(actual_df.collect()) == {
        key or None: list(range(key, 600, 20)) for key in range(20)
    }
    assert collect_column(
        map_series(df, BY_KEY, lambda pdf: pdf.head(1), "seq long"), "seq"
    ) == list(range(20))


def test_map_series_does_not_split_long_series(either: SparkSession) -> None:
    df = either.range(70_000).selectExpr("'a' AS key", "id AS seq")
    assert map_series(df, BY_KEY, len, "n long").collect() == [("a", 70_000)]
