"""Test ECG beat detection across chunk sizes, ambiguous peaks and signal edge cases.

The generated ECGs are synthetic.
"""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support import read_files, settings, write_files
from vitalspark.jobs import pulse
from vitalspark.operators.qrs import detect_beats, find_beat_indices
from vitalspark.operators.rates import SamplingRates
from vitalspark.runtime import CHUNK_ROWS
from vitalspark.sources.results import Results

# The P, Q, R, S and T waves of a beat, as (offset from the R peak in seconds, width in seconds, height).
PQRST_WAVES = [
    (-0.18, 0.025, 0.15),
    (-0.035, 0.01, -0.12),
    (0, 0.012, 1),
    (0.035, 0.01, -0.2),
    (0.3, 0.05, 0.4),
]


def sum_gaussian_waves(times: np.ndarray, waves: list[tuple]) -> np.ndarray:
    return sum(
        height * np.exp(-0.5 * ((times - center) / width) ** 2)
        for center, width, height in waves
    )


def simulate_ecg(seconds: int, hz: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Return an ECG with baseline drift, mains hum, noise, varying gain and some weak beats, plus its R-peak times."""
    rng = np.random.default_rng(0)
    times = np.arange(seconds * hz) / hz
    peak_times = (
        np.cumsum(
            0.75
            + 0.1 * np.sin(np.arange(2 * seconds) / 3)
            + rng.normal(0, 0.02, 2 * seconds)
        )
        - 0.4
    )
    peak_times = peak_times[peak_times < seconds - 0.1]
    scales = np.where(np.arange(len(peak_times)) % 17 == 9, 0.4, 1.0)
    waves = [
        (peak + offset, width, scale * height)
        for peak, scale in zip(peak_times, scales)
        for offset, width, height in PQRST_WAVES
    ]
    signal = sum_gaussian_waves(times, waves)
    signal += 0.02 * np.sin(2 * math.pi * 50 * times) + rng.normal(0, 0.01, len(times))
    return 3 + 0.3 * np.sin(times) + signal * (1.5 + np.cos(times / 20)), peak_times


@pytest.mark.parametrize("chunk_rows", [1, 300, 100_000])
def test_detects_simulated_beats_at_any_chunk_size_and_gain(
    spark: SparkSession, chunk_rows: int
) -> None:
    signal, peak_times = simulate_ecg(120)
    signals = {
        "plain": signal,
        "doubled": 2 * signal,
        "microvolts": 1_000 * signal - 5e4,
        "flat": np.full(len(signal), 47.3),
    }
    samples = pa.table(
        {
            "key": np.repeat(list(signals), len(signal)),
            "seq": np.tile(np.arange(len(signal)), len(signals)),
            "value": np.concatenate(list(signals.values())),
        }
    )
    samples = spark.createDataFrame(
        samples.take(np.random.default_rng(1).permutation(len(samples)))
    )
    with settings(spark, {CHUNK_ROWS: chunk_rows}):
        detected = (
            detect_beats(samples, ["key"], SamplingRates(256, 128))
            .toPandas()
            .sort_values("seq")
        )
    indices_by_key = detected.groupby("key")["seq"].agg(list).to_dict()
    assert indices_by_key == dict.fromkeys(
        ["plain", "doubled", "microvolts"], indices_by_key["plain"]
    )
    assert indices_by_key["plain"] == pytest.approx(peak_times * 128 - 0.25, abs=1)


@pytest.mark.parametrize(
    ("tall", "doubtful", "is_beat"),
    [
        ([1, 2, 3, 4], (2.3, 0.012, 0.55), False),
        ([1, 2, 3, 4], (2.5, 0.06, 0.5), False),
        ([1, 2, 3, 4], (2.5, 0.012, 0.55), True),
        ([1, 2, 3, 4], (2.5, 0.012, 0.3), False),
        ([1, 1.75, 3.25, 4], (2.5, 0.012, 0.3), True),
        ([1, 1.75, 3.25, 4], (2.5, 0.012, 0.2), False),
    ],
    ids=[
        "too soon",
        "late T wave",
        "steep early beat",
        "spike in rhythm",
        "weak beat in a gap",
        "too low",
    ],
)
def test_classifies_ambiguous_peaks_by_slope_and_rhythm(
    tall: list, doubtful: tuple, is_beat: bool
) -> None:
    signal = sum_gaussian_waves(
        np.arange(640) / 128, [*((peak, 0.012, 1) for peak in tall), doubtful]
    )
    assert list(find_beat_indices(signal, 128) / 128) == sorted(
        tall + [doubtful[0]] * is_beat
    )


def test_handles_plateaus_dropouts_and_recording_boundaries() -> None:
    signal = sum_gaussian_waves(
        np.arange(640) / 128, [(peak, 0.03, 1) for peak in (-0.02, 1, 2, 3, 4, 5.01)]
    ).clip(max=0.9)
    signal[300:384] = np.nan
    assert list(find_beat_indices(signal, 128)) == [127, 255, 384, 511]
    assert (
        len(find_beat_indices(np.full(9, np.nan), 128))
        == len(find_beat_indices(np.ones(1), 128))
        == 0
    )


def test_combined_csv_produces_beats_and_one_interval_file_per_recording(
    spark: SparkSession, tmp_path: Path
) -> None:
    signal = sum_gaussian_waves(
        np.arange(1_024) / 256,
        [(peak, 0.012, 1) for peak in (0.502, 1.252, 2.252, 3.127)],
    )
    lines = "".join(
        f"{key},0,{value}\n" for value in signal for key in ("007S,1_AAP", "10,b_emot")
    )
    data_dir = write_files(
        tmp_path / "study", {"ecg_samples.csv": f"id,session,time,value\n{lines}"}
    )
    beats_df = pulse.ecg_to_beats(
        spark,
        "nowhere",
        output_dir=str(tmp_path),
        combined_csv=f"{data_dir}/ecg_samples.csv",
    )
    expected = [
        (0, 64, 0.5, None),
        (1, 160, 1.25, 750),
        (2, 288, 2.25, 1_000),
        (3, 400, 3.125, 875),
    ]
    assert sorted(beats_df.collect()) == [
        (*key, *beat) for key in [("007S", "AAP"), ("10", "emot")] for beat in expected
    ]
    files = read_files(Results(spark, str(tmp_path)).latest("ecg_intervals").path)
    assert files == dict.fromkeys(
        ["IBIs_from_007S_AAP_ECG.txt", "IBIs_from_10_emot_ECG.txt"],
        "750.0\n1000.0\n875.0\n",
    )
    assert pulse.correct_ecg_drift(spark, data_dir).count() == 1_024
