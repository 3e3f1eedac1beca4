"""Jobs that process beat segments corrected in an external tool."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalspark.operators import heartbeats
from vitalspark.operators.fluctuations import nonlinear_metrics
from vitalspark.operators.periodograms import uneven_band_powers
from vitalspark.plans import reports
from vitalspark.plans.beats import SegmentTransform
from vitalspark.plans.corrected import (
    corrected_segments,
    build_corrected_summary,
    apply_per_corrected_segment,
)
from vitalspark.runtime import run_concurrently, materialize
from vitalspark.sources.inputs import read_input
from vitalspark.sources.results import Results
from vitalspark.sources.schemas import PLAIN_SEGMENT_FILE
from vitalspark.study import SEGMENT, STUDY, Study


def _apply_per_segment(
    spark: SparkSession, data_dir: str, study: Study, work: SegmentTransform
) -> DataFrame:
    return apply_per_corrected_segment(
        read_input(spark, data_dir, "corrected_beats"), study, work
    )


def convert_filter_segments(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Filter the corrected segments by minimum length. Writes one text file per segment to ``filtered_segments``."""
    segments = corrected_segments(read_input(spark, data_dir, "corrected_beats"), study)
    Results(spark, output_dir).save_files(
        "filtered_segments", segments, PLAIN_SEGMENT_FILE.compose(), ["ibi"]
    )
    return segments


def compute_segment_metrics(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the RMSSD, heart rate and task label of each corrected segment, excluding outliers.

    Writes ``segment_summary`` and its pivot ``segment_summary_wide``, which has one row per participant.
    """
    corrected_beats = read_input(spark, data_dir, "corrected_beats")
    markers = read_input(spark, data_dir, "task_markers")
    summary = materialize(build_corrected_summary(corrected_beats, markers, study))
    result_store = Results(spark, output_dir)
    run_concurrently(
        spark,
        lambda: result_store.save_csv("segment_summary", summary, order=SEGMENT),
        lambda: result_store.save_csv(
            "segment_summary_wide", reports.build_wide_heart_table(summary, study)
        ),
    )
    return summary


def hrv_time_domain(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute RMSSD, heart rate, SDNN and duration for each corrected segment, including outliers."""
    return _apply_per_segment(spark, data_dir, study, heartbeats.time_domain)


def hrv_nonlinear(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the Poincare plot widths, pNN50 and short-term fractal scaling exponent for each corrected segment.

    These distinguish rhythms with equal RMSSD: beat-to-beat jitter from slow oscillations, and noise from regulation.
    """
    return _apply_per_segment(spark, data_dir, study, nonlinear_metrics)


def resample_beats(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Interpolate each corrected segment's intervals onto a uniform time grid for spectral analysis."""
    return _apply_per_segment(
        spark,
        data_dir,
        study,
        partial(heartbeats.resample_intervals, hz=study.spectrum.hz),
    )


def hrv_frequency_domain(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute low- and high-frequency power for each corrected segment, averaged over overlapping windows."""
    return _apply_per_segment(
        spark,
        data_dir,
        study,
        partial(heartbeats.frequency_domain, spectrum=study.spectrum),
    )


def hrv_uneven_spectra(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute low- and high-frequency power without resampling, including for segments shorter than one window."""
    return _apply_per_segment(spark, data_dir, study, uneven_band_powers)


def write_hrv_reports(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one metric report per corrected segment to ``hrv_reports``, in the input format of the report jobs."""
    report_lines = reports.build_report_lines(
        read_input(spark, data_dir, "corrected_beats"), study
    )
    fields = ["variable", "value", "unit"]
    result_store = Results(spark, output_dir)
    result_store.save_files(
        "hrv_reports",
        report_lines,
        report_lines["file_name"],
        fields,
        delimiter=study.report_delimiter,
    )
    return report_lines.drop("unit")
