"""Test that jobs respect the study configuration and their arguments, and write their documented outputs."""

import math
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.awkward_study import write_tables
from tests.support import assert_same_rows, run_definition_as_pandas, run_definition
from vitalspark.jobs import analysis, beats, pulse, reports, segments, skin
from vitalspark.operators.spectra import Spectrum
from vitalspark.sources.files import read_csv_table
from vitalspark.sources.results import Results
from vitalspark.study import Condition, Study


def read_result_csv(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    return read_csv_table(spark, Results(spark, str(output_dir)).latest(name).path)


def test_recovers_known_hrv_from_low_amplitude_pulse_at_2048_hz(
    spark: SparkSession, tmp_path: Path
) -> None:
    def simulate_pulse(time_s: float) -> float:
        # The mean inter-beat interval is 800 ms, with the rate modulated by 5% at 0.25 Hz.
        phase = (time_s + 0.05 * math.sin(math.pi * time_s / 2) / (math.pi / 2)) / 0.8
        return 50 + time_s / 9 + 3 * max(math.sin(2 * math.pi * phase), 0) ** 5

    tables = {
        "pulse_samples": [
            ("1S", "AAP", seq, None, simulate_pulse(seq / 2048))
            for seq in range(47 * 2048)
        ],
        "task_markers": [
            ("1S", "AAP", 1, 0, "Baseline start"),
            ("1S", "AAP", 2, 23, "Picture one start"),
        ],
    }
    study = Study(
        pulse_hz=2048,
        pulse_target_hz=512,
        peak_threshold=1.0,
        min_beats=20,
        spectrum=Spectrum(window_s=20),
    )
    actual = pulse.pulse_to_hrv(spark, write_tables(tmp_path, tables), study).collect()
    assert len(actual) == 2
    # Averaging over one beat attenuates the 40 ms modulation amplitude.
    amplitude = 40 * math.sin(0.2 * math.pi) / (0.2 * math.pi)
    for segment in actual:
        assert segment.meanhr == pytest.approx(75, abs=0.3)
        assert segment.hf_abs == pytest.approx(amplitude**2 / 2, rel=0.05)
        assert segment.hf_percent > 99


def test_hrv_summary_respects_min_beats_and_outlier_limit(
    spark: SparkSession, awkward: str
) -> None:
    metrics = run_definition_as_pandas("raw_segment_metrics", awkward).query(
        "n_beats >= 43"
    )
    inliers = metrics[
        abs(metrics["rmssd"] - metrics["rmssd"].mean()) < 0.1 * metrics["rmssd"].std()
    ]
    summary = beats.hrv_summary(spark, awkward, Study(min_beats=43, outlier_limit=0.1))
    assert 0 < len(inliers) < len(metrics)
    assert_same_rows(summary, inliers[summary.columns])


def test_first_matching_condition_takes_precedence(
    spark: SparkSession, awkward: str
) -> None:
    conditions = (Condition("rest", ("Baseline",), is_baseline=True), Condition("work"))
    actual = skin.scr_aggregated(spark, awkward, Study(conditions=conditions))
    increases = run_definition_as_pandas("scr_increase", awkward)
    increases["aggregated_marker"] = [
        "rest" if label == "Baseline" else "work" for label in increases["marker_name"]
    ]
    expected = increases.groupby(
        ["id", "session", "aggregated_marker"], as_index=False
    )["scr_increase"].mean()
    assert_same_rows(actual.select(*expected.columns), expected)


def test_participant_features_respect_trial_and_column_selection(
    spark: SparkSession, awkward: str
) -> None:
    column_options = {
        "keep": ["id", "fac1:fac3", "rmssd_*"],
        "drop": ["fac2"],
        "rename": {"rmssd_puzzle_3": "strain"},
    }
    actual = analysis.participant_features(
        spark, awkward, Study(trials=(("PUZZLE", 3),)), **column_options
    )
    expected = run_definition_as_pandas("participant_features", awkward).rename(
        columns=column_options["rename"]
    )
    assert_same_rows(actual, expected[["id", "fac1", "fac3", "strain"]])


def test_packed_segments_are_stored_as_one_row_per_segment(
    spark: SparkSession, tmp_path: Path, awkward: str
) -> None:
    beats.pack_beat_segments(spark, awkward, str(tmp_path))
    stored_df = spark.read.parquet(
        Results(spark, str(tmp_path)).latest("packed_segments").path
    )
    beat_counts = stored_df.select(
        "id", "session", "marker", F.size("beats").alias("n_beats")
    )
    assert_same_rows(
        beat_counts,
        run_definition("raw_segment_metrics", awkward).select(beat_counts.columns),
    )


def test_segment_metrics_are_also_saved_in_wide_format(
    spark: SparkSession, tmp_path: Path, awkward: str
) -> None:
    summary = segments.compute_segment_metrics(spark, awkward, output_dir=str(tmp_path))
    rmssd_df = read_result_csv(spark, tmp_path, "segment_summary_wide").select(
        "id", F.col("rmssd_aap_3").alias("rmssd")
    )
    assert_same_rows(
        rmssd_df.dropna(),
        summary.where("session = 'AAP' and marker = 3").select("id", "rmssd"),
    )


def test_excluded_records_are_saved_with_the_result(
    spark: SparkSession, tmp_path: Path, awkward: str
) -> None:
    reports.hrv_from_reports(spark, awkward, output_dir=str(tmp_path))
    assert_same_rows(
        read_result_csv(spark, tmp_path, "report_problems"),
        run_definition("report_problems", awkward),
    )
    analysis.analysis_table(spark, awkward, output_dir=str(tmp_path))
    unused_df = read_result_csv(spark, tmp_path, "unused_participant_records").select(
        "row_no", "reason"
    )
    assert_same_rows(
        unused_df,
        run_definition("unused_participant_records", awkward).select(unused_df.columns),
    )


def test_every_compared_model_has_saved_coefficients(
    spark: SparkSession, tmp_path: Path, awkward: str
) -> None:
    fits = analysis.model_comparison(spark, awkward, output_dir=str(tmp_path)).select(
        "model", "measure", "task"
    )
    intercepts = read_result_csv(spark, tmp_path, "model_coefficients").where(
        "term = 'intercept'"
    )
    assert_same_rows(intercepts.select(*fits.columns), fits)
