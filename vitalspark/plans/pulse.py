"""Detect heartbeats in raw pulse waveforms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import floor_div, round_seconds
from vitalspark.operators.drift import (
    detrend_then_downsample,
    downsample_then_detrend,
    build_waveform_frames,
)
from vitalspark.operators.groups import skew_safe_left_join
from vitalspark.operators.heartbeats import (
    PLAUSIBLE_IBI_MS,
    compute_rmssd_and_heart_rate,
)
from vitalspark.operators.peaks import TOLERANCE, detect_peaks, compute_peak_intervals
from vitalspark.operators.ranks import compute_quantiles
from vitalspark.operators.rates import SamplingRates
from vitalspark.operators.series import CHUNK, Series
from vitalspark.plans.beats import label_beats, build_repaired_summary
from vitalspark.runtime import materialize, materialize_large, repartition_fixed
from vitalspark.study import RECORDING_KEYS, RECORDING_SERIES, Study

# Candidate thresholds as fractions of a recording's typical beat amplitude, in order of preference.
THRESHOLD_FRACTIONS = (0.4, 0.5, 0.3, 0.6, 0.2)
# Every window of this length contains a beat, so its maximum is a beat amplitude unless there is a motion artifact.
AMPLITUDE_WINDOW_S = 2
# Intervals and peak heights outside these multiples of the recording's typical value are flagged for review.
TYPICAL_IBI_RANGE = (0.7, 1.5)
TYPICAL_HEIGHT_RANGE = (0.5, 2.0)


def get_pulse_rates(study: Study) -> SamplingRates:
    """Return the pulse sampling rates before and after downsampling."""
    return SamplingRates(study.pulse_hz, study.pulse_target_hz)


def detrend_and_downsample(samples: DataFrame, study: Study) -> DataFrame:
    """Subtract the one-second moving average from the waveform, then downsample to the target rate."""
    rates = get_pulse_rates(study)
    return detrend_then_downsample(
        build_waveform_frames(samples, RECORDING_KEYS, rates), RECORDING_KEYS, rates
    )


def build_drift_view(samples: DataFrame, rates: SamplingRates) -> DataFrame:
    """Return the downsampled pulse or ECG waveform with its drift and detrended values."""
    return downsample_then_detrend(
        build_waveform_frames(samples, RECORDING_KEYS, rates), RECORDING_KEYS, rates
    ).drop(CHUNK)


def pulse_peaks(samples: DataFrame, study: Study) -> DataFrame:
    """Detect and number the peaks in each recording using the study's threshold."""
    return detect_peaks(
        detrend_and_downsample(samples, study),
        RECORDING_SERIES,
        study.peak_threshold,
        study.pulse_target_hz,
    )


def compute_pulse_intervals(samples: DataFrame, study: Study) -> DataFrame:
    """Compute the intervals between consecutive peaks in each recording."""
    return compute_peak_intervals(pulse_peaks(samples, study), RECORDING_KEYS)


def compute_pulse_variability(
    samples: DataFrame, markers: DataFrame, study: Study
) -> DataFrame:
    """Run peak detection, task segmentation, artifact repair, time- and frequency-domain metrics and outlier removal."""
    # The cumulative sum of intervals equals the time since the first peak, so use that as the beat timestamp.
    beat_time = round_seconds("since_first").alias("time")
    peaks = pulse_peaks(samples, study).filter(F.col("peak_no") > 0)
    beats = peaks.select(
        *RECORDING_KEYS, F.col("peak_no").alias("seq"), beat_time, "ibi"
    )
    return build_repaired_summary(label_beats(beats, markers), study).drop("n_repaired")


def sweep_thresholds(
    samples: DataFrame, study: Study, thresholds: Sequence[int]
) -> DataFrame:
    """Compute ``n_peaks``, ``meanhr`` and ``rmssd`` per recording and threshold in a single pass over the waveform."""
    keys = [*RECORDING_KEYS, "threshold"]
    exploded_thresholds = F.explode(F.lit(list(thresholds)))
    waveform = detrend_and_downsample(samples, study).filter(
        F.col("corrected") > min(thresholds)
    )
    waveform = repartition_fixed(waveform, *RECORDING_KEYS, CHUNK).withColumn(
        "threshold", exploded_thresholds
    )
    peaks = detect_peaks(
        waveform,
        RECORDING_SERIES.split_by("threshold"),
        F.col("threshold"),
        study.pulse_target_hz,
    )
    metrics = compute_rmssd_and_heart_rate(peaks, Series(tuple(keys), ("peak_no",)))
    all_combinations = (
        samples.select(*RECORDING_KEYS)
        .distinct()
        .withColumn("threshold", exploded_thresholds)
    )
    n_peaks = F.coalesce(F.col("n_beats") + 1, F.lit(0)).alias("n_peaks")
    return all_combinations.join(metrics, keys, "left").select(
        *keys, n_peaks, "meanhr", "rmssd"
    )


def _detect_candidate_peaks(samples: DataFrame, study: Study) -> DataFrame:
    """Detect peaks at each ``candidate`` threshold and attach the recording's typical beat ``amplitude``."""
    positive_samples = materialize_large(
        detrend_and_downsample(samples, study)
        .filter(F.col("corrected") > TOLERANCE)
        .drop("time")
    )
    window_index = floor_div("seq", AMPLITUDE_WINDOW_S * study.pulse_target_hz)
    maxima = positive_samples.groupBy(*RECORDING_KEYS, window_index).agg(
        F.max("corrected").alias("corrected")
    )
    amplitudes = materialize(
        compute_quantiles(maxima, RECORDING_KEYS, "corrected", {"amplitude": 0.5})
    )

    threshold = F.get(F.lit(list(THRESHOLD_FRACTIONS)), "candidate") * F.col(
        "amplitude"
    )
    candidates = F.explode(F.sequence(F.lit(0), F.lit(len(THRESHOLD_FRACTIONS) - 1)))
    waveform = repartition_fixed(
        skew_safe_left_join(positive_samples, amplitudes, RECORDING_KEYS),
        *RECORDING_KEYS,
        CHUNK
    ).withColumn("candidate", candidates)
    peaks = detect_peaks(
        waveform,
        RECORDING_SERIES.split_by("candidate"),
        threshold,
        study.pulse_target_hz,
    )
    return materialize(
        skew_safe_left_join(peaks, amplitudes, RECORDING_KEYS).withColumn(
            "threshold", threshold
        )
    )


def detect_peaks_with_tuned_threshold(samples: DataFrame, study: Study) -> DataFrame:
    """Detect each recording's peaks at the threshold with the most regular beats, giving suspect peaks a ``reason``.

    A threshold scores +1 per typical interval and -1 per atypical one, which penalizes both false and missed
    beats. A recording with no peaks produces a single row with the reason ``no_pulse``.
    """
    candidate_keys = [*RECORDING_KEYS, "candidate"]
    ibi = F.col("ibi")
    height = F.col("height")
    peaks = _detect_candidate_peaks(samples, study)
    peaks = skew_safe_left_join(
        peaks,
        compute_quantiles(peaks, candidate_keys, "ibi", {"_usual": 0.5}),
        candidate_keys,
    )
    too_short = ibi < F.greatest(
        TYPICAL_IBI_RANGE[0] * F.col("_usual"), F.lit(PLAUSIBLE_IBI_MS[0])
    )
    too_long = ibi > F.least(
        TYPICAL_IBI_RANGE[1] * F.col("_usual"), F.lit(PLAUSIBLE_IBI_MS[1])
    )

    scores = peaks.groupBy(*candidate_keys).agg(
        (F.count(ibi) - 2 * F.count_if(too_short | too_long)).alias("_score")
    )
    best_candidate = F.min_by(
        "candidate", F.struct(-F.col("_score"), "candidate")
    ).alias("_best")
    selected_peaks = skew_safe_left_join(
        peaks, scores.groupBy(*RECORDING_KEYS).agg(best_candidate), RECORDING_KEYS
    ).filter(F.col("candidate") == F.col("_best"))

    reason = (
        F.when(height > TYPICAL_HEIGHT_RANGE[1] * F.col("amplitude"), "spike")
        .when(too_short, "short_interval")
        .when(too_long, "long_interval")
        .when(height < TYPICAL_HEIGHT_RANGE[0] * F.col("amplitude"), "weak")
    )
    annotated_peaks = selected_peaks.select(
        *RECORDING_KEYS,
        "threshold",
        "peak_no",
        "seq",
        "time",
        height.alias("corrected"),
        "ibi",
        reason.alias("reason")
    )
    no_pulse_recordings = (
        samples.select(*RECORDING_KEYS)
        .distinct()
        .join(scores, list(RECORDING_KEYS), "anti")
    )
    result = annotated_peaks.unionByName(
        no_pulse_recordings.withColumn("reason", F.lit("no_pulse")),
        allowMissingColumns=True,
    )
    return result.withColumn("needs_review", F.isnotnull("reason"))
