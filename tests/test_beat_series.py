"""Test beat realignment against injected artifacts and brute force, and band powers against least squares."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import find_optimal_groups, group_cost
from tests.support import settings
from vitalspark.models.coefficients import create_small_dataframe
from vitalspark.operators.periodograms import uneven_band_powers
from vitalspark.operators.realignment import realign_intervals
from vitalspark.operators.series import Series, apply_per_series
from vitalspark.runtime import CHUNK_ROWS

SERIES = Series(("key",))


def beats(spark: SparkSession, series: list) -> DataFrame:
    rows = [
        (key, 2 * seq, ibi)
        for key, intervals in enumerate(series)
        for seq, ibi in enumerate(intervals)
    ]
    return create_small_dataframe(spark, rows[::-1], "key int, seq long, ibi double")


def collect_realigned_beats(
    spark: SparkSession, series: list, max_rows: int | None = None
) -> list[pd.DataFrame]:
    realigned = apply_per_series(
        beats(spark, series), SERIES, realign_intervals, max_rows
    ).toPandas()
    assert (
        realigned.sort_values("beat_no").groupby("key").cumcount()
        - realigned["beat_no"]
        == 0
    ).all()
    return [rows for _, rows in realigned.sort_values("beat_no").groupby("key")]


def enumerate_splits(n: int) -> Iterator[list[int]]:
    if n == 0:
        yield []
    for size in range(1, min(n, 3) + 1):
        yield from ([size, *rest] for rest in enumerate_splits(n - size))


def test_realignment_splits_merges_and_retimes_intervals(spark: SparkSession) -> None:
    mixed, early, single = collect_realigned_beats(
        spark, [[800, 1600, 800, 300, 500, 800], [800, 500, 1100, 800], [2_000]]
    )
    assert (
        list(mixed["ibi"]) == [800] * 6
        and list(mixed["action"]) == "kept split split kept merged kept".split()
    )
    assert list(mixed["first_seq"]) == [0, 2, 2, 4, 6, 10] and list(
        mixed["last_seq"]
    ) == [0, 2, 2, 4, 8, 10]
    assert list(early["action"]) == ["kept", "retimed", "retimed", "kept"] and list(
        single["ibi"]
    ) == [2_000]


def test_realignment_minimizes_cost_over_all_splits(spark: SparkSession) -> None:
    series = np.random.default_rng(0).uniform(100, 2_000, (40, 9))
    for ibi, realigned in zip(
        series, collect_realigned_beats(spark, series.tolist()), strict=True
    ):
        splits = [
            np.split(ibi, np.cumsum(sizes)[:-1]) for sizes in enumerate_splits(len(ibi))
        ]
        median = np.median(ibi)
        costs = {
            tuple(group): min(group_cost(group, n, median) for n in (1, 2, 3))
            for split in splits
            for group in split
        }
        group_sizes = realigned.groupby(["first_seq", "last_seq"]).size()
        total_cost = sum(
            group_cost(ibi[first // 2 : last // 2 + 1], n, median)
            for (first, last), n in group_sizes.items()
        )
        assert total_cost == pytest.approx(
            min(sum(costs[tuple(group)] for group in split) for split in splits)
        )


def test_realignment_corrects_injected_artifacts_and_preserves_duration(
    either: SparkSession,
) -> None:
    true_ibi = 800 + 30 * np.sin(np.arange(1_200))
    corrupted_ibi = []
    for a, b, c, d, e, f, *rest in true_ibi.reshape(-1, 20):
        corrupted_ibi += [a + b, 0.4 * c, 0.6 * c, d + e + f, *rest]
    (realigned,) = collect_realigned_beats(either, [corrupted_ibi])
    assert len(realigned) == len(true_ibi) and realigned["ibi"].sum() == pytest.approx(
        true_ibi.sum()
    )
    assert np.abs(realigned["ibi"].cumsum() - true_ibi.cumsum()).max() < 30


@pytest.mark.parametrize("chunk_rows", [1, 2, 7])
def test_chunked_realignment_matches_unchunked_including_ties(
    spark: SparkSession, chunk_rows: int
) -> None:
    # The pairing of an odd-length run of alternating beats depends on the end of the run, and some splits tie on cost.
    alternating = [800.0] * 3 + [500.0, 1_100.0] * 20 + [500.0] + [800.0] * 3
    series = [
        alternating,
        *np.random.default_rng(1).choice([400.0, 800, 1_200, 1_600], (6, 50)).tolist(),
        [5.0, 1e3],
    ]
    with settings(spark, {CHUNK_ROWS: chunk_rows}):
        realigned = collect_realigned_beats(spark, series, max_rows=1)
    for ibi, rows in zip(series, realigned, strict=True):
        expected = [
            (2 * start, 2 * (start + n_in - 1))
            for start, n_in, n_out in find_optimal_groups(ibi)
            for _ in range(n_out)
        ]
        assert list(zip(rows["first_seq"], rows["last_seq"], strict=True)) == expected


def generate_sinusoidal_ibi(
    seconds: float, **components: tuple[float, float]
) -> list[float]:
    """Generate inter-beat intervals modulated by sinusoids, each given as (frequency, amplitude)."""
    series, elapsed = [], 0.0
    while elapsed < seconds:
        series.append(
            800
            + sum(
                amplitude * math.sin(2 * math.pi * hz * elapsed)
                for hz, amplitude in components.values()
            )
        )
        elapsed += series[-1] / 1000
    return series


def least_squares_band_powers(ibi: list) -> tuple:
    ibi = np.array([value for value in ibi if value and value > 0])
    beat_times = ibi.cumsum() / 1000
    freqs_per_bin = math.ceil(beat_times[-1] / 100)
    powers = []
    for hz in (np.arange(40 * freqs_per_bin) + 0.5) / (100 * freqs_per_bin):
        design = np.column_stack(
            [
                np.cos(2 * math.pi * hz * beat_times),
                np.sin(2 * math.pi * hz * beat_times),
            ]
        )
        powers.append(
            np.sum(
                (design @ np.linalg.lstsq(design, ibi - ibi.mean(), rcond=1e-9)[0]) ** 2
            )
        )
    bin_powers = (
        np.reshape(powers, (40, -1)).mean(axis=1) * beat_times[-1] / 100 / len(ibi)
    )
    return (
        len(ibi),
        bin_powers[4:15].sum(),
        bin_powers[15:].sum(),
        100 * bin_powers[15:].sum() / bin_powers.sum(),
    )


def collect_band_powers(spark: SparkSession, series: list) -> list[tuple]:
    return [
        row[1:]
        for row in sorted(
            apply_per_series(beats(spark, series), SERIES, uneven_band_powers).collect()
        )
    ]


def test_band_powers_recover_sinusoids_in_short_and_long_series(
    spark: SparkSession,
) -> None:
    short, full_day = collect_band_powers(
        spark,
        [
            generate_sinusoidal_ibi(24, breath=(0.25, 40)),
            generate_sinusoidal_ibi(86_400, slow=(0.1, 30), breath=(0.25, 20)),
        ],
    )
    assert short[2] == pytest.approx(40**2 / 2, rel=0.1) and short[3] > 95
    assert full_day[0] > 100_000 and full_day[1:3] == pytest.approx(
        (30**2 / 2, 20**2 / 2), rel=0.01
    )


def test_band_powers_match_per_frequency_least_squares(either: SparkSession) -> None:
    rng = np.random.default_rng(2)
    series = [rng.uniform(400, 1_200, n).tolist() for n in (4, 31, 126, 400, 2_500)]
    series += [
        [*series[1], None, 0.0, -5.0, 4e6, *series[2]],
        [4_000.0, 8_000.0, 4_000.0, 4_000.0, 8_000.0],
    ]
    expected = [
        pytest.approx(least_squares_band_powers(ibi), abs=1e-7, rel=1e-11)
        for ibi in series
    ]
    assert collect_band_powers(either, series) == expected


def test_band_powers_handle_constant_and_too_short_series(either: SparkSession) -> None:
    actual = collect_band_powers(
        either, [[812.3] * 70, [700.0, 900.0, 800.0] + [None] * 70, [0.0] * 70]
    )
    assert actual == [
        pytest.approx((70, 0, 0, None), abs=1e-12),
        (3, None, None, None),
        (0, None, None, None),
    ]
