"""Test ECG beat quality assessment with injected abnormal beats and known peak times.

Includes an in-memory reference implementation. The generated ECGs are synthetic.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from tests.test_ecg import PQRST_WAVES, sum_gaussian_waves
from vitalspark.operators.rates import SamplingRates
from vitalspark.operators.shapes import assess_beat_quality

WIDE, TALL = [12, 40], 25


def run_beat_review(spark: SparkSession, signals: dict[str, np.ndarray]) -> DataFrame:
    tables = [
        pa.table(
            {"key": [key] * len(signal), "seq": range(len(signal)), "value": signal}
        )
        for key, signal in signals.items()
    ]
    return assess_beat_quality(
        spark.createDataFrame(pa.concat_tables(tables)),
        ["key"],
        SamplingRates(256, 128),
    )


def test_flags_abnormal_beats_and_interpolates_normal_peak_times(
    either: SparkSession,
) -> None:
    rng = np.random.default_rng(2)
    times = np.arange(60 * 256) / 256
    peak_times = np.cumsum(rng.uniform(1.05, 1.2, 52)) - 0.5
    abnormal_shapes = dict.fromkeys(WIDE, [(0, 0.07, 1.3)]) | {
        TALL: [
            (offset, width, 4 * height) for offset, width, height in PQRST_WAVES[1:4]
        ]
    }
    waves = [
        (peak + offset, *shape)
        for beat, peak in enumerate(peak_times)
        for offset, *shape in abnormal_shapes.get(beat, PQRST_WAVES)
    ]
    signal = sum_gaussian_waves(times, waves) + rng.normal(0, 0.005, len(times))
    actual = (
        run_beat_review(either, {"long": signal})
        .toPandas()
        .sort_values("seq", ignore_index=True)
    )

    assert actual["reason"].dropna().to_dict() == dict.fromkeys(WIDE, "odd_shape") | {
        TALL: "odd_height"
    }
    true_ibi = 1e3 * pd.Series(peak_times).where(actual["reason"].isna()).diff()
    assert actual["nn_ibi"].to_numpy() == pytest.approx(
        true_ibi.to_numpy(), abs=0.6, nan_ok=True
    )
    assert abs(actual["seq"].diff() * 1e3 / 128 - true_ibi).max() > 5


def test_handles_single_beats_dropouts_and_flat_recordings(spark: SparkSession) -> None:
    times = np.arange(1_024) / 256
    with_dropouts = sum_gaussian_waves(
        times, [(peak, 0.012, 1) for peak in (0.502, 1.502, 2.502, 3.502)]
    )
    with_dropouts[360:382] = with_dropouts[386:410] = np.nan
    signals = {
        "broken": with_dropouts,
        "flat": np.ones(600),
        "lone": sum_gaussian_waves(times, [(1.002, 0.012, 1)]),
    }
    actual = sorted(run_beat_review(spark, signals).collect())
    assert [(row.key, row.seq, row.reason) for row in actual] == [
        ("broken", 64, None),
        ("broken", 192, "not_compared"),
        ("broken", 320, None),
        ("broken", 448, None),
        ("lone", 128, "not_compared"),
    ]
    assert [row.nn_ibi for row in actual] == pytest.approx(
        [None, None, None, 1_000, None], abs=0.01
    )
    assert (
        actual[1].peak_time == 1.5
        and actual[4].likeness is None
        and actual[4].relative_height is None
    )


def compute_expected_review(signal: pd.Series, beat_indices: list[int]) -> pd.DataFrame:
    windows = pd.DataFrame(
        [signal.reindex(range(seq - 12, seq + 13)).to_numpy() for seq in beat_indices],
        beat_indices,
    )
    rows = []
    for seq, window in windows.iterrows():
        template = windows.drop(seq).mean()
        n_compared = (window * template).count()
        relative_height = window[12] / template[12]
        correlation = window.corr(template) if n_compared > 1 else np.nan
        curvature, slope, _ = (
            np.polyfit([-1, 0, 1], window[11:14], 2)
            if window[11:14].count() == 3
            else (1, 0, 0)
        )
        flags = {
            "not_compared": n_compared < 13,
            "odd_shape": correlation < 0.8,
            "odd_height": not 1 / 3 <= relative_height <= 3,
        }
        rows.append(
            (
                seq,
                (seq - slope / curvature / 2) / 128,
                relative_height,
                correlation,
                next(filter(flags.get, flags), None),
            )
        )
    expected = pd.DataFrame(
        rows, columns=["seq", "peak_time", "relative_height", "likeness", "reason"]
    )
    return expected.assign(
        nn_ibi=1e3 * expected["peak_time"].where(expected["reason"].isna()).diff()
    )
