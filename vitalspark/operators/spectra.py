"""Band powers of a uniformly sampled series using Welch's method (Welch, 1967).

Heart-rate variability lies below 0.4 Hz, in the first dozen bins of a 30-second window. Their
Fourier coefficients are plain sums, so Spark aggregates them without collecting a window into an array.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import floor_div

# Band edges in hertz (Task Force of the ESC and NASPE, 1996).
LF_FROM, HF_FROM, HF_TO = 0.04, 0.15, 0.40

# Below this total power, in squared units, a series is considered constant and relative power is undefined.
MIN_POWER = 1e-9


@dataclass(frozen=True)
class Spectrum:
    """The sampling rate, window length and window overlap for spectral analysis."""

    hz: float = 4.0
    window_s: float = 30.0
    overlap: float = 0.5

    def __post_init__(self) -> None:
        if (
            self.hz <= 2 * HF_TO
            or not 0 <= self.overlap < 1
            or self.hop < 1
            or not self.bins
        ):
            raise ValueError(f"{self} cannot resolve frequencies up to {HF_TO} Hz")

    @property
    def size(self) -> int:
        """The number of samples per window."""
        return round(self.hz * self.window_s)

    @property
    def hop(self) -> int:
        """The number of samples between the starts of consecutive windows."""
        return round(self.size * (1 - self.overlap))

    @property
    def bins(self) -> dict[int, float]:
        """A mapping from bin index to frequency, up to the upper edge of the HF band."""
        frequencies = {
            index: index * self.hz / self.size for index in range(1, self.size // 2)
        }
        return {
            index: frequency
            for index, frequency in frequencies.items()
            if frequency <= HF_TO
        }


def _build_trig_lookup(trig_fn: Callable[[float], float], size: int) -> Column:
    """Precompute ``trig_fn`` at ``size`` evenly spaced angles; lookups are several times cheaper than per-row calls."""
    return F.expr(
        f"array({', '.join(f'{trig_fn(2 * math.pi * step / size)!r}d' for step in range(size))})"
    )


def _compute_window_sums(
    grid_df: DataFrame, keys: Sequence[str], column: str, spectrum: Spectrum
) -> DataFrame:
    """Compute each complete window's ``_mean`` and the cosine and sine sums of its Hann-tapered values."""
    size, hop = spectrum.size, spectrum.hop
    window_lag = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(size / hop) - 1)))
    tapered_df = (
        grid_df.select(*keys, "point", column, window_lag.alias("_back"))
        .withColumn("_window", floor_div("point", hop) - F.col("_back"))
        .withColumn("_offset", (F.col("point") - F.col("_window") * hop).cast("int"))
        .filter((F.col("_window") >= 0) & (F.col("_offset") < size))
        .withColumns(
            {
                "_cos": _build_trig_lookup(math.cos, size),
                "_sin": _build_trig_lookup(math.sin, size),
            }
        )
        .withColumn("_tapered", F.col(column) * (0.5 - 0.5 * F.get("_cos", "_offset")))
    )
    fourier_sums = [
        F.expr(f"sum(_tapered * _{trig_name}[{index} * _offset % {size}])").alias(
            f"_{trig_name}{index}"
        )
        for index in spectrum.bins
        for trig_name in ("cos", "sin")
    ]
    windows_df = tapered_df.groupBy(*keys, "_window").agg(
        F.count("*").alias("_points"), F.avg(column).alias("_mean"), *fourier_sums
    )
    return windows_df.filter(F.col("_points") == size)


def compute_band_powers(
    grid_df: DataFrame, keys: Sequence[str], column: str, spectrum: Spectrum
) -> DataFrame:
    """Compute ``n_windows``, ``lf_abs``, ``hf_abs`` and ``hf_percent`` for each series with a complete window.

    ``grid_df`` must have a zero-based sample index per series in ``point``. Each window is mean-centred first.
    """
    scale = 2 / (spectrum.size * 3 / 8 * spectrum.size)

    def compute_bin_power(index: int) -> Column:
        real = F.col(f"_cos{index}")
        imaginary = F.col(f"_sin{index}")
        if index == 1:
            # The Hann taper leaks a window's mean into the first bin only.
            real += F.col("_mean") * (spectrum.size / 4)
        return real * real + imaginary * imaginary

    def integrate_band(low_hz: float, high_hz: float) -> Column:
        bin_powers = (
            compute_bin_power(index)
            for index, frequency in spectrum.bins.items()
            if low_hz <= frequency < high_hz
        )
        return scale * F.avg(sum(bin_powers, F.lit(0.0)))

    hf_power = integrate_band(HF_FROM, math.inf)
    total_power = integrate_band(0, math.inf)
    return (
        _compute_window_sums(grid_df, keys, column, spectrum)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_windows"),
            integrate_band(LF_FROM, HF_FROM).alias("lf_abs"),
            hf_power.alias("hf_abs"),
            F.when(total_power >= MIN_POWER, 100 * hf_power / total_power).alias(
                "hf_percent"
            ),
        )
    )
