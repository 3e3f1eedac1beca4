"""Compute band powers from unevenly spaced beats with the Lomb-Scargle periodogram (Lomb, 1976; Scargle, 1982).

The number of frequencies grows with series length, so evaluating each one at every beat would take quadratic time.
Instead, the spectrum is split into 0.01 Hz subbands and computed with a non-uniform FFT (Dutt and Rokhlin, 1993). For
each subband, the beats are shifted to baseband and spread onto a grid of 25-second cells, whose FFT gives all of the
subband's sums to about 13 digits. Spreading is additive over any partitioning of the beats, so a long series can be
distributed across many tasks.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.groups import skew_safe_left_join, named, null_safe_join
from vitalspark.operators.series import Series, running_sum
from vitalspark.operators.spectra import HF_FROM, HF_TO, LF_FROM, MIN_POWER
from vitalspark.runtime import materialize, repartition_fixed

# Reciprocal of the subband width. Each subband has ceil(duration in seconds / SUBBANDS_PER_HZ) frequencies.
SUBBANDS_PER_HZ = 100
N_SUBBANDS = round(HF_TO * SUBBANDS_PER_HZ)
CELLS_PER_FREQUENCY = 4
CELL_S = SUBBANDS_PER_HZ / CELLS_PER_FREQUENCY
# Variance and truncation radius of the Gaussian spreading kernel, in cells. Each contributes an error of 3e-15.
SMEAR_VARIANCE, SMEAR_CELLS = 3.4, 16
# Tile length in seconds. The beats in a tile are spread with a single matrix product.
GRID_TILE_S = 1_600
MIN_BEATS = 4
# Below this relative tolerance, the cosine and sine terms are treated as collinear and only one is fitted.
COLLINEARITY_TOLERANCE = 1e-11

GridTile = tuple[int, np.ndarray]


def _spread_to_grid(
    times: np.ndarray, deviations: np.ndarray, duration_s: float
) -> GridTile:
    """Return a tile's first cell index and two grids per subband: one for the signal, one for the spectral window."""
    n_freqs = math.ceil(duration_s / SUBBANDS_PER_HZ)
    positions = times / CELL_S
    cells = np.arange(
        math.floor(positions[0]) - SMEAR_CELLS + 1,
        math.floor(positions[-1]) + SMEAR_CELLS + 1,
    )
    center_freqs = (
        np.arange(N_SUBBANDS) + (n_freqs // 2 + 0.5) / n_freqs
    ) / SUBBANDS_PER_HZ
    phasors = np.exp(2j * math.pi * np.outer(center_freqs, times))
    weights = np.exp((positions[:, None] - cells) ** 2 / (-2 * SMEAR_VARIANCE))
    return int(cells[0]), np.stack(
        [phasors * deviations @ weights, phasors * phasors @ weights], axis=1
    )


def _compute_subband_powers(
    tiles: Iterable[GridTile], n_subbands: int, n_beats: int, duration_s: float
) -> np.ndarray:
    """Return the power in each subband covered by the grid tiles."""
    n_freqs = math.ceil(duration_s / SUBBANDS_PER_HZ)
    n_cells = CELLS_PER_FREQUENCY * n_freqs
    offsets = np.arange(n_freqs) - n_freqs // 2
    grids = np.zeros((n_cells, 2, n_subbands), complex)
    for first_cell, values in tiles:
        np.add.at(grids, (first_cell + np.arange(values.shape[-1])) % n_cells, values.T)
    kernel_response = np.exp(
        -2 * SMEAR_VARIANCE * (math.pi * np.fft.fftfreq(n_cells)) ** 2
    )
    kernel_response *= math.sqrt(2 * math.pi * SMEAR_VARIANCE)
    sums = np.fft.ifft(grids, axis=0, norm="forward") / kernel_response[:, None, None]
    signal_sums = sums[offsets, 0]
    spectral_window = sums[2 * offsets, 1]

    # Rotating by half the spectral window's phase makes cosine and sine orthogonal, so they can be fitted separately.
    rotated = signal_sums * np.exp(-0.5j * np.angle(spectral_window))
    sin_norm_sq = (n_beats - np.abs(spectral_window)) / 2
    periodogram = rotated.real**2 / (n_beats - sin_norm_sq)
    periodogram += rotated.imag**2 / np.where(
        sin_norm_sq > COLLINEARITY_TOLERANCE * n_beats, sin_norm_sq, np.inf
    )
    return periodogram.sum(axis=0) * duration_s / (SUBBANDS_PER_HZ * n_freqs * n_beats)


def _compute_series_powers(ibi: np.ndarray) -> np.ndarray | None:
    if len(ibi) < MIN_BEATS:
        return None
    times = np.cumsum(ibi) / 1000
    segments = np.split(
        np.array([times, ibi - ibi.mean()]),
        np.flatnonzero(np.diff(times // GRID_TILE_S)) + 1,
        axis=1,
    )
    return _compute_subband_powers(
        (_spread_to_grid(*segment, times[-1]) for segment in segments),
        N_SUBBANDS,
        len(ibi),
        times[-1],
    )


def _compute_powers_single_task(beats: DataFrame, series: Series) -> DataFrame:
    @F.arrow_udf("array<double>")
    def series_powers_udf(ibi_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_series_powers(ibi.values.drop_null().to_numpy())
                for ibi in ibi_lists
            ],
            pa.list_(pa.float64()),
        )

    ordered_ibi = F.sort_array(F.collect_list(F.struct(*series.order, "ibi")))["ibi"]
    collected = (
        repartition_fixed(beats, *series.keys)
        .groupBy(*series.keys)
        .agg(*named(n_beats=F.count("ibi"), ibi=ordered_ibi))
    )
    return collected.withColumn("_powers", series_powers_udf("ibi"))


def _compute_powers_distributed(beats: DataFrame, series: Series) -> DataFrame:
    """Spread each chunk onto grid tiles, then aggregate by subband, shuffling grid cells rather than beats."""

    @F.arrow_udf("first_cell long, strips array<binary>")
    def spread_to_grid_udf(
        times: pa.Array, deviations: pa.Array, durations: pa.Array
    ) -> pa.Array:
        rows = zip(times, deviations, durations.to_pylist(), strict=True)
        tiles = (
            _spread_to_grid(t.values.to_numpy(), y.values.to_numpy(), duration_s)
            for t, y, duration_s in rows
        )
        return pa.array(
            [
                {"first_cell": first_cell, "strips": [s.tobytes() for s in subbands]}
                for first_cell, subbands in tiles
            ]
        )

    @F.arrow_udf("double")
    def subband_power_udf(
        tile_lists: pa.Array, n_beats: pa.Array, durations: pa.Array
    ) -> pa.Array:
        def compute_power(tiles: list[dict], *totals: float) -> float:
            grids = (
                (
                    tile["first_cell"],
                    np.frombuffer(tile["cells"], complex).reshape(1, 2, -1),
                )
                for tile in tiles
            )
            return _compute_subband_powers(grids, 1, *totals)[0]

        return pa.array(
            map(
                compute_power,
                tile_lists.to_pylist(),
                n_beats.to_pylist(),
                durations.to_pylist(),
            ),
            pa.float64(),
        )

    aggregates = named(
        n_beats=F.count("ibi"), _seconds=F.sum("ibi") / 1000, _mean=F.avg("ibi")
    )
    totals = materialize(beats.groupBy(*series.keys).agg(*aggregates))
    timed_beats = skew_safe_left_join(
        series.scan(beats.dropna(subset="ibi"), _at=running_sum("ibi")),
        totals,
        series.keys,
    )
    beat = F.struct(
        *named(moment=F.col("_at") / 1000, deviation=F.col("ibi") - F.col("_mean"))
    )
    subband_powers = (
        timed_beats.filter(F.col("n_beats") >= MIN_BEATS)
        .groupBy(
            *series.partition,
            "n_beats",
            "_seconds",
            F.floor(F.col("_at") / 1000 / GRID_TILE_S),
        )
        .agg(F.sort_array(F.collect_list(beat)).alias("_beats"))
        .withColumn(
            "_patch",
            spread_to_grid_udf("_beats.moment", "_beats.deviation", "_seconds"),
        )
        .select(
            "*",
            "_patch.first_cell",
            F.posexplode("_patch.strips").alias("_strip", "cells"),
        )
        .groupBy(*series.keys, "n_beats", "_seconds", "_strip")
        .agg(F.collect_list(F.struct("first_cell", "cells")).alias("_patches"))
        .withColumn("_power", subband_power_udf("_patches", "n_beats", "_seconds"))
        .groupBy(*series.keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("_strip", "_power")))["_power"].alias(
                "_powers"
            )
        )
    )
    return null_safe_join(totals, subband_powers.hint("merge"), series.keys, "left")


def uneven_band_powers(beats: DataFrame, series: Series) -> DataFrame:
    """Compute ``n_beats``, ``lf_abs``, ``hf_abs`` and ``hf_percent`` from the positive ``ibi`` values of each series.

    A sinusoid of amplitude A contributes about A^2 / 2 to its band. Series with fewer than four beats still get a row,
    with all three power metrics null. ``hf_percent`` is also null for a constant series.
    """
    masked_beats = beats.withColumn("ibi", F.when(F.col("ibi") > 0, F.col("ibi")))
    subband_powers = (
        _compute_powers_single_task if series.whole else _compute_powers_distributed
    )(masked_beats, series)

    def sum_band_power(low_hz: float, high_hz: float) -> Column:
        powers = F.slice(
            "_powers",
            round(low_hz * SUBBANDS_PER_HZ) + 1,
            round((high_hz - low_hz) * SUBBANDS_PER_HZ),
        )
        return F.aggregate(powers, F.lit(0.0), lambda acc, power: acc + power)

    bands = named(
        lf_abs=sum_band_power(LF_FROM, HF_FROM),
        hf_abs=sum_band_power(HF_FROM, HF_TO),
        _total=sum_band_power(0, HF_TO),
    )
    hf_percent = F.when(
        F.col("_total") >= MIN_POWER, 100 * F.col("hf_abs") / F.col("_total")
    )
    return (
        subband_powers.select(*series.keys, "n_beats", *bands)
        .withColumn("hf_percent", hf_percent)
        .drop("_total")
    )
