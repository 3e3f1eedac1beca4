"""Morphology-based ECG beat quality assessment and sub-sample peak timing.

Ventricular beats and loose-electrode artifacts differ in morphology from the other beats in a recording, and the
intervals on either side of them do not reflect sinus rhythm. Each beat is therefore correlated with a template, the
mean of the other beats (cf. Orphanidou et al., 2015). The template is an aggregate, so no recording must fit in a task.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import pearson_corr
from vitalspark.operators.drift import (
    map_waveform_chunks,
    mean_per_block,
    moving_mean,
    build_waveform_frames,
)
from vitalspark.operators.groups import skew_safe_left_join, named
from vitalspark.operators.qrs import CONTEXT_WINDOW_S, REFRACTORY_S, find_beat_indices
from vitalspark.operators.rates import SamplingRates
from vitalspark.operators.series import Series, apply_per_series, lag_value
from vitalspark.runtime import materialize_large

# Minimum template correlation for a normal beat, and the maximum factor by which its amplitude may differ.
LEAST_LIKENESS, HEIGHT_FACTOR = 0.8, 3.0


def _beat_half_width(hz: int) -> int:
    """Return the largest half-width, in samples, at which adjacent beat windows cannot overlap."""
    return (math.ceil(REFRACTORY_S * hz) - 1) // 2


def extract_beat_windows(
    samples_df: DataFrame, keys: Sequence[str], rates: SamplingRates
) -> DataFrame:
    """Return non-missing baseline-corrected samples around each beat: its ``seq``, ``offset`` and ``corrected``."""
    half_width = _beat_half_width(rates.to_hz)
    context_s = CONTEXT_WINDOW_S + REFRACTORY_S
    offsets = np.arange(-half_width, half_width + 1)

    def label_beat_samples(
        values: np.ndarray, block_ids: np.ndarray
    ) -> list[np.ndarray]:
        block_means = mean_per_block(values, block_ids)
        corrected = block_means - moving_mean(block_means, rates.to_hz)
        padded_offsets = np.full(len(block_means) + 2 * half_width, np.nan)
        padded_offsets[
            find_beat_indices(corrected, rates.to_hz)[:, None] + half_width + offsets
        ] = offsets
        return [
            np.where(
                np.isnan(corrected),
                np.nan,
                padded_offsets[half_width : half_width + len(corrected)],
            ),
            corrected,
        ]

    frames_df = build_waveform_frames(samples_df, keys, rates, reach_s=context_s)
    beat_samples_df = map_waveform_chunks(
        frames_df,
        keys,
        rates,
        label_beat_samples,
        ["offset", "corrected"],
        context_s,
        sparse=True,
    )
    offset = F.col("offset").cast("int")
    return beat_samples_df.select(
        *keys, *named(seq=F.col("seq") - offset, offset=offset), "corrected"
    )


def compare_beat_morphology(
    windows_df: DataFrame, keys: Sequence[str], hz: int
) -> DataFrame:
    """Compare each beat with the mean of the other beats in its recording, returning one row per beat.

    ``windows_df`` is the output of ``extract_beat_windows`` and is read twice. ``likeness`` is the correlation over
    the ``n_compared`` samples present in both the beat and that template. ``peak_time`` is estimated by parabolic
    interpolation of the three central samples, falling back to the peak sample's time if a neighbour is missing.
    """
    value = F.col("corrected")
    template_keys = [*keys, "offset"]
    totals_df = windows_df.groupBy(*template_keys).agg(
        *named(_total=F.sum(value), _beats=F.count("*"))
    )
    template = F.try_divide(F.col("_total") - value, F.col("_beats") - 1)

    def value_at(offset: int, signal: Column = value) -> Column:
        return F.max(F.when(F.col("offset") == offset, signal))

    peak_shift = F.coalesce(
        F.try_divide(
            value_at(1) - value_at(-1),
            2 * (2 * value_at(0) - value_at(1) - value_at(-1)),
        ),
        F.lit(0.0),
    )
    metrics = named(
        peak_time=(
            F.col("seq") + F.least(F.greatest(peak_shift, F.lit(-0.5)), F.lit(0.5))
        )
        / hz,
        relative_height=value_at(0) / value_at(0, template),
        likeness=pearson_corr(value, template),
        n_compared=F.count(template),
    )
    return (
        skew_safe_left_join(windows_df, totals_df, template_keys)
        .groupBy(*keys, "seq")
        .agg(*metrics)
    )


def assess_beat_quality(
    samples_df: DataFrame, keys: Sequence[str], rates: SamplingRates
) -> DataFrame:
    """Return each beat in raw ECGs with ``compare_beat_morphology`` metrics, a rejection ``reason`` and ``nn_ibi``.

    The reason is ``not_compared`` for a recording's only beat or one missing half its samples, otherwise ``odd_shape``,
    ``odd_height`` or null. ``nn_ibi`` is the interval from the previous beat in milliseconds, if neither is flagged.
    """
    morphology_df = compare_beat_morphology(
        materialize_large(extract_beat_windows(samples_df, keys, rates)),
        keys,
        rates.to_hz,
    )
    reason = (
        F.when(
            F.isnull("likeness")
            | (F.col("n_compared") <= _beat_half_width(rates.to_hz)),
            "not_compared",
        )
        .when(F.col("likeness") < LEAST_LIKENESS, "odd_shape")
        .when(
            ~F.col("relative_height").between(1 / HEIGHT_FACTOR, HEIGHT_FACTOR),
            "odd_height",
        )
    )
    assessed_df = morphology_df.withColumns(
        {"reason": reason, "_trusted": F.when(reason.isNull(), F.col("peak_time"))}
    )

    def add_previous_peak_time(df: DataFrame, series: Series) -> DataFrame:
        return series.scan(df, _before=lag_value("_trusted"))

    beats_df = apply_per_series(
        materialize_large(assessed_df), Series(tuple(keys)), add_previous_peak_time
    )
    nn_ibi = (1e3 * (F.col("_trusted") - F.col("_before"))).alias("nn_ibi")
    return beats_df.select(
        *keys, "seq", "peak_time", "relative_height", "likeness", "reason", nn_ibi
    )
