"""Detect heartbeats in an ECG with adaptive thresholds, based on Pan and Tompkins (1985).

Each local maximum is classified by its height and its RMS slope in the QRS frequency band, both normalized by the
maximum within one second. The thresholds therefore adapt to the amplitude and do not depend on the signal's unit.

The filters and decision rules need only a few seconds of context. Each chunk overlaps its neighbours by that much, so
chunked detection finds the same beats as a single pass over the whole recording.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from vitalspark.operators.drift import (
    map_waveform_chunks,
    mean_per_block,
    moving_mean,
    build_waveform_frames,
    window_sums,
)
from vitalspark.operators.peaks import TOLERANCE, number_peaks
from vitalspark.operators.rates import SamplingRates

# A signal that rises no more than this above its baseline is treated as flat.
FLAT_SIGNAL_TOLERANCE = 1e-6
# Window radii in seconds for finding local maxima and for normalizing their height and slope.
CREST_S, COMPARED_S = 0.25, 1.0
# Refractory period and maximum T wave delay after a beat, in seconds.
REFRACTORY_S, T_WAVE_S = 0.2, 0.36
# Window lengths in seconds: two for the band-pass filter (about 5 to 15 Hz) and one to integrate a QRS complex's energy.
LOW_PASS_S = 0.03
HIGH_PASS_S = 0.16
COMPLEX_S = 0.15
# Relative height thresholds: peaks at or above TALL are accepted, and peaks below LOW are rejected.
TALL, LOW = 0.6, 0.25
# Relative slope needed to accept a peak of intermediate height, on the first pass and during search-back.
STEEP, STEEP_IF_MISSED = 0.5, 0.2
# An interval over MISSED_RATIO times an adjacent one implies a missed beat. Beyond LONGEST_MISSED_S it is signal loss.
MISSED_RATIO, LONGEST_MISSED_S = 1.66, 3.0
# Maximum context needed to classify a peak, in seconds.
CONTEXT_WINDOW_S = 8.0


def _sliding_max(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the maximum within ``radius`` samples on either side, computed by repeatedly doubling the window."""
    maxima = np.pad(values, radius, constant_values=np.nan)
    width = 1
    while (step := min(width, 2 * radius + 1 - width)) > 0:
        maxima = np.fmax(maxima[:-step], maxima[step:])
        width = width + step
    return maxima


def _compute_rms_slope(signal: np.ndarray, hz: int) -> np.ndarray:
    """Return the RMS slope of the band-passed signal around each sample. Missing samples contribute zero."""

    def smooth(values: np.ndarray, window_s: float) -> np.ndarray:
        width = round(window_s * hz) | 1
        return window_sums(values, width) / width

    low_passed = smooth(
        smooth(np.nan_to_num(np.diff(signal, prepend=np.nan)), LOW_PASS_S), LOW_PASS_S
    )
    return np.sqrt(
        smooth((low_passed - smooth(low_passed, HIGH_PASS_S)) ** 2, COMPLEX_S)
    )


def _find_local_maxima(signal: np.ndarray, hz: int) -> np.ndarray:
    """Return the indices of local maxima, using the first sample of each plateau and excluding recording endpoints."""
    radius = math.ceil(CREST_S * hz)
    peaks = np.flatnonzero(
        (signal > FLAT_SIGNAL_TOLERANCE)
        & (signal >= _sliding_max(signal, radius) - TOLERANCE)
    )
    peaks = peaks[np.diff(peaks, prepend=-hz) >= REFRACTORY_S * hz]
    valid_indices = np.flatnonzero(~np.isnan(signal))
    is_near_edge = np.minimum(peaks, len(signal) - 1 - peaks) < radius
    return peaks[
        ~(is_near_edge & np.isin(peaks, [*valid_indices[:1], *valid_indices[-1:]]))
    ]


def _search_back(
    beats: np.ndarray, candidates: np.ndarray, slopes: np.ndarray, hz: int
) -> np.ndarray:
    """Return the steepest candidate peak in each interval with a missed beat."""
    intervals = np.diff([-np.inf, *beats, np.inf])
    padded = np.pad(intervals, 1, constant_values=np.inf)
    has_missed_beat = (
        intervals > MISSED_RATIO * np.minimum(padded[:-2], padded[2:])
    ) & (intervals <= LONGEST_MISSED_S * hz)
    candidates = candidates[np.argsort(-slopes, kind="stable")]
    interval_indices, steepest_indices = np.unique(
        np.searchsorted(beats, candidates), return_index=True
    )
    return candidates[steepest_indices[has_missed_beat[interval_indices]]]


def find_beat_indices(signal: np.ndarray, hz: int) -> np.ndarray:
    """Return the sample indices of the heartbeats in a detrended signal. NaN marks a missing sample."""
    peaks = _find_local_maxima(signal, hz)
    norm_radius = round(COMPARED_S * hz)
    rel_height, rel_slope = (
        feature[peaks]
        / np.maximum(_sliding_max(feature, norm_radius)[peaks], np.finfo(float).tiny)
        for feature in (signal, _compute_rms_slope(signal, hz))
    )
    is_tall = rel_height >= TALL - TOLERANCE
    n_tall_before_end, n_tall_before_start = (
        np.searchsorted(peaks[is_tall], peaks + sign * T_WAVE_S * hz)
        for sign in (1, -1)
    )
    is_candidate = (rel_height >= LOW + TOLERANCE) & (
        n_tall_before_end == n_tall_before_start
    )
    is_beat = is_tall | is_candidate & (rel_slope >= STEEP)
    is_recoverable = is_candidate & ~is_beat & (rel_slope >= STEEP_IF_MISSED)
    return np.union1d(
        peaks[is_beat],
        _search_back(
            peaks[is_beat], peaks[is_recoverable], rel_slope[is_recoverable], hz
        ),
    )


def detect_beats(
    samples: DataFrame, keys: Sequence[str], rates: SamplingRates
) -> DataFrame:
    """Detect heartbeats in raw waveforms, returning ``seq`` at the target rate, ``height`` and the ``number_peaks`` columns.

    Downsampling, detrending and detection run in one step per chunk, so the samples are shuffled only once.
    """

    def detect_in_chunk(values: np.ndarray, block: np.ndarray) -> list[np.ndarray]:
        means = mean_per_block(values, block)
        detrended = means - moving_mean(means, rates.to_hz)
        heights = np.full(len(means), np.nan)
        beats = find_beat_indices(detrended, rates.to_hz)
        heights[beats] = detrended[beats]
        return [heights]

    frames = build_waveform_frames(samples, keys, rates, reach_s=CONTEXT_WINDOW_S)
    beats = map_waveform_chunks(
        frames,
        keys,
        rates,
        detect_in_chunk,
        ["height"],
        reach_s=CONTEXT_WINDOW_S,
        sparse=True,
    )
    return number_peaks(beats.select(*keys, "seq", "height"), keys, rates.to_hz)
