"""Jobs that process raw pulse and ECG signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators.peaks import compute_peak_intervals
from vitalspark.operators.qrs import detect_beats
from vitalspark.operators.rates import SamplingRates
from vitalspark.operators.series import CHUNK
from vitalspark.operators.shapes import assess_beat_quality
from vitalspark.operators.tables import select_cohort
from vitalspark.plans import pulse
from vitalspark.runtime import materialize_large
from vitalspark.sources.inputs import read_input
from vitalspark.sources.recorder import read_ecg
from vitalspark.sources.results import Results
from vitalspark.sources.schemas import BEATS_FILE, ECG_BEATS_FILE, ECG_FILE, PULSE_FILE
from vitalspark.study import RECORDING_KEYS, SEGMENT, STUDY, Study

DEFAULT_SWEEP_THRESHOLDS = (1, 2, 4, 6, 8)


def correct_pulse_drift(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Remove baseline drift from each pulse signal with a one-second moving average, then downsample it.

    Saves each recording under ``driftless_pulse`` as one comma-separated line, the format peak editors expect.
    """
    signal = materialize_large(
        pulse.detrend_and_downsample(
            read_input(spark, data_dir, "pulse_samples"), study
        ).drop(CHUNK)
    )
    store = Results(spark, output_dir)
    store.save_files(
        "driftless_pulse",
        signal,
        PULSE_FILE.compose(),
        ["corrected"],
        row_separator=",",
    )
    return signal


def check_pulse_drift(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    participant: str | None = None,
    session: str | None = None,
) -> DataFrame:
    """Return the signal, drift and corrected signal for inspection, optionally filtered by participant and session."""
    samples = select_cohort(
        read_input(spark, data_dir, "pulse_samples"), id=participant, session=session
    )
    return pulse.build_drift_view(samples, pulse.get_pulse_rates(study))


def correct_ecg_drift(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Downsample each ECG in the recorder's exports and remove baseline drift with a one-second moving average.

    Saves each recording under ``driftless_ecg`` as one comma-separated line, the format peak editors expect.
    """
    samples = read_ecg(spark, data_dir)
    signal = materialize_large(
        pulse.build_drift_view(
            samples, SamplingRates(study.ecg_hz, study.ecg_target_hz)
        )
    )
    Results(spark, output_dir).save_files(
        "driftless_ecg", signal, ECG_FILE.compose(), ["corrected"], row_separator=","
    )
    return signal


def ecg_to_beats(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
    combined_csv: str | None = None,
) -> DataFrame:
    """Detect heartbeats in each ECG and compute interbeat intervals, without a manually set threshold.

    Reads the recorder's exports, or a single CSV of id, session, time and value (``combined_csv`` or the study's
    ``ecg_samples.csv``). A flat signal yields no beats. Saves each recording's intervals under ``ecg_intervals``.
    """
    beats = detect_beats(
        read_ecg(spark, data_dir, combined_csv),
        RECORDING_KEYS,
        SamplingRates(study.ecg_hz, study.ecg_target_hz),
    )
    intervals = compute_peak_intervals(beats, RECORDING_KEYS)
    Results(spark, output_dir).save_files(
        "ecg_intervals", intervals, ECG_BEATS_FILE.compose(), ["ibi"]
    )
    return beats.select(
        *RECORDING_KEYS, F.col("peak_no").alias("beat_no"), "seq", "time", "ibi"
    )


def review_ecg_beats(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    combined_csv: str | None = None,
) -> DataFrame:
    """Flag ECG beats with atypical morphology for their recording, and compute normal-to-normal (NN) intervals.

    Returns one row per beat from ``ecg_to_beats``. ``reason`` is null for a normal beat, otherwise ``odd_shape``,
    ``odd_height`` or ``not_compared``. ``peak_time`` and ``nn_ibi`` have sub-sample precision, because rounding to
    the nearest sample would inflate RMSSD.
    """
    return assess_beat_quality(
        read_ecg(spark, data_dir, combined_csv),
        RECORDING_KEYS,
        SamplingRates(study.ecg_hz, study.ecg_target_hz),
    )


def detect_pulse_peaks(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Detect heartbeats as the maximum of each run of drift-corrected samples above the study's threshold."""
    peaks = pulse.pulse_peaks(read_input(spark, data_dir, "pulse_samples"), study)
    return peaks.select(
        *RECORDING_KEYS, "peak_no", "seq", "time", F.col("height").alias("corrected")
    )


def peaks_to_intervals(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert each recording's pulse peaks to interbeat intervals, without filtering implausible values.

    Saves one file per recording under ``beat_intervals``, in the raw input format of the HRV jobs.
    """
    intervals = pulse.compute_pulse_intervals(
        read_input(spark, data_dir, "pulse_samples"), study
    )
    Results(spark, output_dir).save_files(
        "beat_intervals", intervals, BEATS_FILE.compose(), ["ibi"]
    )
    return intervals


def pulse_to_hrv(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline from raw pulse to HRV per task segment, excluding outliers. Saves ``pulse_hrv``."""
    samples = read_input(spark, data_dir, "pulse_samples")
    markers = read_input(spark, data_dir, "task_markers")
    summary = pulse.compute_pulse_variability(samples, markers, study)
    Results(spark, output_dir).save_csv("pulse_hrv", summary, order=SEGMENT)
    return summary


def peak_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    thresholds: Sequence[int] = DEFAULT_SWEEP_THRESHOLDS,
) -> DataFrame:
    """Sweep peak thresholds for each recording to find the range in which beat detection is stable."""
    return pulse.sweep_thresholds(
        read_input(spark, data_dir, "pulse_samples"), study, thresholds
    )


def tune_peak_thresholds(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Tune each recording's peak threshold from its signal, and flag peaks for manual review.

    Returns one row per peak, with the recording's ``threshold``. When ``needs_review`` is true, ``reason`` is
    ``spike``, ``weak``, ``short_interval``, ``long_interval`` or, for a recording without peaks, ``no_pulse``.
    """
    return pulse.detect_peaks_with_tuned_threshold(
        read_input(spark, data_dir, "pulse_samples"), study
    )
