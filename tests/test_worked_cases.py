"""End-to-end job tests on small synthetic datasets with hand-computed expected results."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_study import write_tables
from vitalspark.jobs import (
    analysis,
    beats,
    ingest,
    markers,
    pulse,
    reports,
    segments,
    skin,
)
from vitalspark.sources.files import read_csv_table
from vitalspark.sources.results import Results
from vitalspark.study import SCORES, STUDY

# Sample at 1 Hz so that a sample's index equals its time in seconds, and allow two-beat segments.
LOW_RATE_STUDY = replace(STUDY, skin_hz=1, skin_target_hz=1, min_beats=2)

TableFactory = Callable[..., str]


@pytest.fixture
def study_of(tmp_path: Path) -> TableFactory:
    return lambda **tables: write_tables(tmp_path, tables)


def assert_rows_equal(df: DataFrame, expected: Sequence[tuple]) -> None:
    assert [tuple(row) for row in df.orderBy(df.columns).collect()] == [
        pytest.approx(row) for row in expected
    ]


def make_marker_rows(
    *events: tuple[int | None, str], person: str = "1S", session: str | None = "AAP"
) -> list[tuple]:
    return [
        (person, session, marker, time, name)
        for marker, (time, name) in enumerate(events, start=1)
    ]


def make_skin_rows(*values: float | None) -> list[tuple]:
    return [("1S", "AAP", seq, None, value) for seq, value in enumerate(values)]


def intervals(*values: float | None) -> list[tuple]:
    return [("1S", "AAP", seq, ibi) for seq, ibi in enumerate(values)]


def make_report_rows(
    segment: str, *lines: tuple[str | None, float | None], **metrics: float
) -> list[tuple]:
    return [
        (f"{segment}_hrvResults.txt", seq, *line, None)
        for seq, line in enumerate([*metrics.items(), *lines])
    ]


def test_clock_ratios_rescale_only_puzzle_markers(
    spark: SparkSession, study_of: TableFactory
) -> None:
    durations = [
        ("2S", "10:00", "0:00"),
        (" 2S", "10:00", "08:00"),
        ("2S", "9:00", "9:00"),
        ("3S", "61:00", "1:00"),
    ]
    puzzle_times = [("2S", "0:0:10"), ("2S", "0:0:30"), ("3S", "0:1:0")]
    data_dir = study_of(
        duration_sheet=[(row_no, *row) for row_no, row in enumerate(durations)],
        aap_sheet=[(1, "2S", "aap", "00:00:10", "a start", None)],
        puzzle_sheet=[
            (row_no, person, "puzzle", time, "b start", None)
            for row_no, (person, time) in enumerate(puzzle_times)
        ],
    )
    assert_rows_equal(markers.clock_ratios(spark, data_dir), [("2S", 600, 480, 1.25)])
    times_df = markers.clean_markers(spark, data_dir).select("id", "session", "time")
    assert_rows_equal(
        times_df,
        [
            ("2S", "AAP", 10),
            ("2S", "PUZZLE", 12),
            ("2S", "PUZZLE", 38),
            ("3S", "PUZZLE", 60),
        ],
    )


def test_task_interval_ends_at_next_marker_of_any_type(
    spark: SparkSession, study_of: TableFactory
) -> None:
    marker_rows = make_marker_rows(
        (2, "a start"),
        (7, "a end"),
        (20, "c start"),
        (9, "b start"),
        (None, "b end"),
        (9, "Pause"),
    )
    tasks_df = markers.task_intervals(spark, study_of(task_markers=marker_rows)).drop(
        "id", "session"
    )
    assert_rows_equal(
        tasks_df,
        [
            (1, "a", 2, 7, 5, True),
            (3, "c", 20, None, None, False),
            (4, "b", 9, 9, 0, False),
        ],
    )


def test_reports_markers_without_matching_beat(
    spark: SparkSession, study_of: TableFactory
) -> None:
    # The beats occur at 1.0, 2.5 and 4.6 seconds, which round to 1, 2 and 5.
    marker_rows = make_marker_rows(
        (1, "a"), (2, "b"), (3, "c"), (6, "d"), (None, "e")
    ) + make_marker_rows((3, "f"), person="2S")
    data_dir = study_of(
        beat_intervals=intervals(1000, None, 1500, 2100), task_markers=marker_rows
    )
    assert_rows_equal(
        beats.missed_markers(spark, data_dir).drop("id", "session"),
        [(3, 3, "c", 5), (4, 6, "d", None)],
    )


def test_hrv_reactivity_is_relative_to_latest_baseline(
    spark: SparkSession, study_of: TableFactory
) -> None:
    # The segments have an RMSSD of 400, 200 and 600 at 30, 60 and 20 bpm.
    marker_rows = make_marker_rows(
        (0, "Early start"), (5, "Baseline start"), (7, "Late start")
    )
    data_dir = study_of(
        beat_intervals=intervals(1800, 2200, 900, 1100, 2700, 3300),
        task_markers=marker_rows,
    )
    expected = [
        (1, "Early", None, None, None, 2),
        (2, "Baseline", 2, 0, 0, 1),
        (3, "Late", 2, 400, -40, 3),
    ]
    assert_rows_equal(
        beats.hrv_reactivity(spark, data_dir, LOW_RATE_STUDY).drop("id", "session"),
        expected,
    )


def test_aggregates_scr_by_task_and_condition(
    either: SparkSession, study_of: TableFactory
) -> None:
    # The mean increases are 1, 2, 6 and 7: decreases count as 0, and differences never span a marker.
    tasks = ["Baseline", "Picture two", "Picture four", "Picture three"]
    data_dir = study_of(
        skin_samples=make_skin_rows(0, 2, 1, 50, 52, 54, 0, 12, 0, 9, 16, 23),
        task_markers=make_marker_rows(
            *((3 * index, f"{task} start") for index, task in enumerate(tasks))
        ),
    )
    sd = math.sqrt(26 / 3)
    expected_by_task = [
        (1, 0, -3 / sd, 4),
        (2, 1, -2 / sd, 3),
        (6, 5, 2 / sd, 2),
        (7, 6, 3 / sd, 1),
    ]
    summary_df = skin.scr_summarised(either, data_dir, LOW_RATE_STUDY).drop(
        "id", "session"
    )
    assert_rows_equal(
        summary_df,
        sorted((task, *stats) for task, stats in zip(tasks, expected_by_task)),
    )
    expected_by_condition = [
        ("aap_baseline", 1, -1, 0),
        ("aap_dyadic", 7, 1, 6),
        ("aap_single", 4, 0, 3),
    ]
    assert_rows_equal(
        skin.scr_aggregated(either, data_dir, LOW_RATE_STUDY).drop("id", "session"),
        expected_by_condition,
    )


def test_skin_responses_end_at_nulls_and_plateaus_but_not_markers(
    either: SparkSession, study_of: TableFactory
) -> None:
    samples = make_skin_rows(1, 2, 2, 2.005, None, 3, 3.5, 3.5, *range(4, 60), 0, 1)
    data_dir = study_of(
        skin_samples=samples,
        task_markers=make_marker_rows((2, "a start"), (9, "a end")),
    )
    null_task_fields = (None, None, None)
    in_task_rows = [(5, 5, 1, 0.5, 1, "a", 3), (7, 7, 56, 55.5, 1, "a", 5)]
    expected = [
        (0, 0, 1, 1, *null_task_fields),
        *in_task_rows,
        (64, 64, 1, 1, *null_task_fields),
    ]
    assert_rows_equal(
        skin.detect_skin_responses(either, data_dir, LOW_RATE_STUDY).drop(
            "id", "session"
        ),
        expected,
    )


def test_agreement_of_computed_and_reported_metrics(
    spark: SparkSession, study_of: TableFactory
) -> None:
    # The computed RMSSD values are 10, 20, 30 and 40, all at 60 bpm.
    file_template = "IBI_artifactCorrected_ibi_1S_AAP_{}.txt.csv"
    corrected_rows = [
        (file_template.format(n), seq, 1000 + n * (10 * seq - 5))
        for n in (1, 2, 3, 4)
        for seq in (0, 1)
    ]
    report_rows = [
        row
        for n, rmssd in [(2, 21), (3, 28), (4, 35)]
        for row in make_report_rows(f"1S_AAP_{n}", rmssd=rmssd)
    ]
    data_dir = study_of(
        corrected_beats=corrected_rows,
        hrv_reports=report_rows + make_report_rows("2S_AAP_1", rmssd=9, meanhr=70),
    )
    expected = [
        ("AAP", "meanhr", 0, 4, 1, None, None, None, None),
        ("AAP", "rmssd", 3, 1, 1, 2, 3, 5, 1),
    ]
    assert_rows_equal(
        reports.route_agreement(spark, data_dir, LOW_RATE_STUDY), expected
    )


def test_concordance_uses_only_complete_pairs(
    spark: SparkSession, study_of: TableFactory
) -> None:
    rmssd_by_id = {
        "1S": 1,
        "1M": 10,
        "2S": 2,
        "2M": 30,
        "3S": 3,
        "3M": 20,
        "4S": 9,
        "04M": 9,
    }
    data_dir = study_of(
        hrv_reports=[
            row
            for person, value in rmssd_by_id.items()
            for row in make_report_rows(f"{person}_AAP_1", rmssd=value)
        ],
        task_markers=[
            event
            for person in rmssd_by_id
            for event in make_marker_rows((0, "a start"), person=person)
        ],
    )
    assert_rows_equal(
        reports.pair_concordance(spark, data_dir),
        [("AAP", "a", "rmssd", 3, 2, 20, 0.5)],
    )


def test_baseline_densities_match_gaussian_kde(
    spark: SparkSession, study_of: TableFactory
) -> None:
    values = np.array([10.0, 12, 13, 19, 40])
    data_dir = study_of(
        hrv_reports=[
            row
            for code, rmssd in enumerate(values)
            for row in make_report_rows(f"00{code}S_AAP_1", rmssd=rmssd)
        ],
        participants=[
            (code, str(code), 0, 14, *[1] * len(SCORES)) for code in range(5)
        ],
    )
    grid = np.linspace(10, 40, 512)
    bandwidth = 0.9 * (19 - 12) / 1.34 * 5**-0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    expected = [
        ("rmssd", point, grid[point], kernels[point].mean(), bandwidth)
        for point in range(512)
    ]
    assert_rows_equal(analysis.baseline_densities(spark, data_dir), expected)


def test_preserves_all_report_metrics(
    spark: SparkSession, study_of: TableFactory
) -> None:
    edge_cases = [
        ("NN 50", math.nan),
        ("nn_2", 7),
        ("HF [%]", 30),
        ("ID", 4),
        ("???", 1),
        (None, 1),
    ]
    report_rows = (
        make_report_rows("1S_AAP_1", *edge_cases, RMSSD=20) * 2
        + make_report_rows("1S_AAP_2", rmssd=30)
        + make_report_rows("1S_AAP_3", sdnn=5)
    )
    data_dir = study_of(
        hrv_reports=report_rows, task_markers=make_marker_rows((0, "a start"))
    )
    first_segment_rows = [
        (1, "a", *metric)
        for metric in [("hf_percent", 30), ("id", 4), ("nn", None), ("rmssd", 20)]
    ]
    metrics_df = reports.hrv_all_metrics(spark, data_dir, output_dir=data_dir)
    assert_rows_equal(
        metrics_df.drop("id", "session"), [*first_segment_rows, (2, None, "rmssd", 30)]
    )
    wide_df = read_csv_table(
        spark, Results(spark, data_dir).latest("all_metrics_wide").path
    )
    assert wide_df.columns[4:] == ["hf_percent", "id_", "nn", "rmssd"]
    assert_rows_equal(
        wide_df.drop("id", "session"),
        [(1, "a", 30, 4, None, 20), (2, None, None, None, None, 30)],
    )


def test_protocol_profile_follows_start_marker_order(
    spark: SparkSession, study_of: TableFactory
) -> None:
    marker_rows = make_marker_rows(
        (None, "z start"), (0, "once start"), (0, "a start"), (0, "Pause")
    )
    marker_rows += make_marker_rows(
        (0, "a start"), (0, "z start"), (0, "Pause"), person="2S"
    ) + make_marker_rows((0, "a start"), session=None)
    segments = zip(marker_rows, [10, 1, 20, 1, 40, 14, 1])
    report_rows = [
        row
        for event, rmssd in segments
        for row in make_report_rows("{}_{}_{}".format(*event), rmssd=rmssd)
    ]
    profile_df = reports.hrv_protocol_profile(
        spark, study_of(hrv_reports=report_rows, task_markers=marker_rows)
    )
    actual = [row[2:8] for row in profile_df.collect() if row.measure == "rmssd"]
    assert actual == [
        pytest.approx(("z", 1, 1, 2, 12, 2)),
        pytest.approx(("a", 3, 2, 2, 30, 10)),
    ]


def test_pair_synchrony_peaks_at_partner_lag(
    either: SparkSession, study_of: TableFactory
) -> None:
    # Each pair of intervals sums to two seconds, so there is one beat in every second.
    ibis = [
        1000 + sign * offset
        for offset in np.random.default_rng(0).integers(-200, 200, 40)
        for sign in (1, -1)
    ]
    partner_rows = [("1M", *beat[1:]) for beat in intervals(1000, 1000, *ibis)]
    synchrony_df = beats.pair_synchrony(
        either, study_of(beat_intervals=intervals(*ibis) + partner_rows)
    )
    assert synchrony_df.count() == 11
    assert_rows_equal(synchrony_df.filter("r > 0.6"), [("1", "AAP", 2, 80, 1)])


def test_onset_curves_count_each_participant_once(
    spark: SparkSession, study_of: TableFactory
) -> None:
    # 1S does the task twice, with increases of 1 and 3. 2S does it once, reaching 6 and then 7 above onset.
    samples = make_skin_rows(5, 6, 20, 23) + [
        ("2S", *sample[1:]) for sample in make_skin_rows(1, 7, 8, 99)
    ]
    marker_rows = make_marker_rows((0, "a start"), (2, "a start")) + make_marker_rows(
        (0, "a start"), person="2S"
    )
    curves_df = skin.skin_onset_curves(
        spark,
        study_of(skin_samples=samples, task_markers=marker_rows),
        LOW_RATE_STUDY,
        3.0,
        1.0,
    )
    assert_rows_equal(
        curves_df.drop("session", "marker_name"),
        [(0, 2, 0, 0), (1, 2, 4, 2), (2, 1, 7, None)],
    )


def test_nonlinear_metrics_distinguish_alternation_noise_and_drift(
    spark: SparkSession, study_of: TableFactory
) -> None:
    noise = np.random.default_rng(0).normal(0, 20, 3_000)
    file_template = "IBI_artifactCorrected_ibi_1S_AAP_{}.txt.csv"
    ibi_series = [
        [800, 900] * 40 + [800],
        800 + noise,
        800 + noise.cumsum() / 10,
        [800.1] * 40,
    ]
    rows = [
        (file_template.format(n), seq, ibi)
        for n, ibis in enumerate(ibi_series, start=1)
        for seq, ibi in enumerate(ibis)
    ]
    alternating, white_noise, random_walk, constant = sorted(
        segments.hrv_nonlinear(spark, study_of(corrected_beats=rows)).collect()
    )
    assert (
        alternating[3:7] == pytest.approx((80, 100, 100 * math.sqrt(40 / 79), 0))
        and alternating.alpha1 < 0.2
    )
    assert (
        white_noise.sd1,
        white_noise.sd2,
        white_noise.alpha1,
        random_walk.alpha1,
    ) == pytest.approx((20, 20, 0.58, 1.5), rel=0.05)
    assert constant[3:] == (39, 0, 0, 0, None)


def test_coverage_counts_each_source_once(
    spark: SparkSession, study_of: TableFactory
) -> None:
    data_dir = study_of(
        skin_samples=make_skin_rows(1, None, 3) * 2,
        beat_intervals=intervals(800),
        hrv_reports=make_report_rows("1S_AAP_1", rmssd=1, sdnn=2)
        + make_report_rows("stray", rmssd=1),
        task_markers=make_marker_rows((None, "a"), person="2M")
        + make_marker_rows((0, "b"), session=None),
    )
    expected = [("1S", "AAP", 0, 3, 1, 0, 1, 0), ("2M", "AAP", 0, 0, 0, 0, 0, 1)]
    assert_rows_equal(ingest.recording_coverage(spark, data_dir), expected)


def test_marker_sheet_audit_reports_every_issue_per_row(
    spark: SparkSession, study_of: TableFactory
) -> None:
    sheet_rows = [
        ("1S", "aap", "0:1:0", "a"),
        (" 1S", "AAP", "00:01:00", "a"),
        (" ", None, "", ""),
        ("", "AAP", "1:0", "a"),
    ]
    issues_df = markers.audit_marker_sheets(
        spark, study_of(aap_sheet=[(n, *row, None) for n, row in enumerate(sheet_rows)])
    )
    assert_rows_equal(
        issues_df.drop("sheet"), [(1, "repeated"), (3, "bad_time"), (3, "no_id")]
    )


def test_detects_low_amplitude_peaks_only_at_low_thresholds(
    spark: SparkSession, study_of: TableFactory
) -> None:
    # At 4 Hz, drift correction leaves each spike at three quarters of its amplitude: 9, 3 and 9.
    data_dir = study_of(
        pulse_samples=make_skin_rows(0, 0, 12, 0, 0, 0, 4, 0, 0, 0, 0, 12, 0, 0)
    )
    study = replace(STUDY, pulse_hz=4, pulse_target_hz=4)
    peaks_df = pulse.detect_pulse_peaks(spark, data_dir, study).drop("id", "session")
    assert_rows_equal(peaks_df, [(0, 2, 0.5, 9), (1, 11, 2.75, 9)])
    sweep_df = pulse.peak_threshold_sweep(spark, data_dir, study, [2, 4, 9]).drop(
        "id", "session"
    )
    assert_rows_equal(
        sweep_df, [(2, 3, 60 / 1.125, 250), (4, 2, 60 / 2.25, None), (9, 0, None, None)]
    )


def test_exact_match_duplicates_beat_and_drops_unmatched_marker(
    spark: SparkSession, study_of: TableFactory
) -> None:
    marker_rows = make_marker_rows((2, "a start"), (2, "b start"), (3, "b end"))
    data_dir = study_of(beat_intervals=intervals(2000, 2000), task_markers=marker_rows)
    matched_df = beats.split_beats_exact_match(spark, data_dir)
    assert_rows_equal(
        matched_df.select("marker_name", "time"), [("a", 2), ("b", 2), ("b", 4)]
    )


def test_missed_beat_is_flagged_and_has_large_residual(
    spark: SparkSession, study_of: TableFactory
) -> None:
    # Both quartiles of the successive differences are 10, so the criterion is one sixth of the median interval (840).
    data_dir = study_of(
        beat_intervals=intervals(800, 810, 820, 1530, 840, 850, 860),
        task_markers=make_marker_rows((0, "a start")),
    )
    artifacts_df = beats.flag_beat_artifacts(spark, data_dir).filter("is_artifact")
    assert_rows_equal(artifacts_df.select("seq", "criterion"), [(3, 140)])
    trend_df = beats.map_beat_segments(spark, data_dir).select(
        "position", "slope", "residual"
    )
    assert_rows_equal(
        trend_df,
        [(position, 10, 600 if position == 3 else -100) for position in range(7)],
    )


def test_iterative_trimming_removes_masking_outlier_first(
    spark: SparkSession, study_of: TableFactory
) -> None:
    values = [9, 11] * 10 + [100]
    report_rows = [
        row
        for marker, rmssd in enumerate(values, start=1)
        for row in make_report_rows(f"1S_AAP_{marker}", rmssd=rmssd)
    ]
    data_dir = study_of(
        hrv_reports=report_rows + make_report_rows("2S_AAP_1", rmssd=10_000)
    )
    outliers_df = reports.trim_outliers_until_stable(spark, data_dir).dropna()
    assert_rows_equal(
        outliers_df.select("rmssd", "removed_in_round"), [(100, 2), (10_000, 1)]
    )
    z_all = (10_000 - np.mean([*values, 10_000])) / np.std([*values, 10_000], ddof=1)
    assert_rows_equal(
        reports.hrv_zscores(spark, data_dir).filter("NOT kept").select("z_all", "z_id"),
        [(z_all, None)],
    )
    assert_rows_equal(reports.segment_counts(spark, data_dir), [("AAP", None, 20, 1)])


def test_descriptive_statistics_for_five_subjects(
    spark: SparkSession, study_of: TableFactory
) -> None:
    # The mean RMSSD is 20. The scores decrease linearly with RMSSD.
    rmssd_by_id = {
        f"00{code}S": value for code, value in enumerate([10, 14, 15, 21, 40])
    }
    se = math.sqrt((100 + 36 + 25 + 1 + 400) / 4 / 5)
    data_dir = study_of(
        hrv_reports=[
            row
            for person, value in rmssd_by_id.items()
            for row in make_report_rows(f"{person}_AAP_1", rmssd=value)
        ],
        task_markers=[
            event
            for person in rmssd_by_id
            for event in make_marker_rows((0, "a start"), person=person)
        ],
        participants=[
            (n, str(n), 0, 14, *[50 - value] * len(SCORES))
            for n, value in enumerate(rmssd_by_id.values())
        ],
    )
    assert_rows_equal(
        reports.hrv_boxplots(spark, data_dir), [("rmssd", 5, 14, 15, 21, 10, 21, 1)]
    )
    expected_bins = [
        ("rmssd", bin_number, bin_number + 9, bin_number + 10, 1)
        for bin_number in (1, 5, 6, 12, 30)
    ]
    assert_rows_equal(reports.hrv_histograms(spark, data_dir), expected_bins)
    profile_df = reports.hrv_label_profile(spark, data_dir).select(
        "measure", "n", "mean", "se", "n_valid"
    )
    assert_rows_equal(
        profile_df, [("meanhr", 5, None, None, 0), ("rmssd", 5, 20, se, 5)]
    )
    assert_rows_equal(
        analysis.trial_profile(spark, data_dir),
        [("rmssd", "AAP", 1, 5, 20, se, 20 - se, 20 + se)],
    )
    assert_rows_equal(
        analysis.participant_measures(spark, data_dir).select("id", "value"),
        list(rmssd_by_id.items()),
    )
    correlations_df = analysis.baseline_correlations(spark, data_dir).filter(
        "variable_x = 'incong_acc'"
    )
    assert_rows_equal(
        correlations_df.drop("variable_x"), [("meanhr", 0, None), ("rmssd", 5, -1)]
    )


def test_skin_tables_for_single_recording(
    spark: SparkSession, study_of: TableFactory
) -> None:
    # Successive differences are 4 and -2 in the baseline and 5 in the picture task. Samples between tasks are excluded.
    data_dir = study_of(
        skin_samples=make_skin_rows(1, 5, 3, 99, 0, 5),
        task_markers=make_marker_rows(
            (0, "Baseline start"), (3, "Baseline end"), (4, "Picture two start")
        ),
        hrv_reports=make_report_rows("1S_AAP_1", rmssd=30)
        + make_report_rows("1S_AAP_9", rmssd=40),
    )
    labelled_df = skin.label_skin_samples(spark, data_dir, LOW_RATE_STUDY).select(
        "seq", "marker"
    )
    assert_rows_equal(labelled_df, [(0, 1), (1, 1), (2, 1), (4, 3), (5, 3)])
    changes_df = (
        skin.skin_change(spark, data_dir, LOW_RATE_STUDY)
        .filter("marker = 1")
        .select("direction", "mean_change", "sum_change")
    )
    assert_rows_equal(
        changes_df, [("negative", -1, -2), ("none", 1, 2), ("positive", 2, 4)]
    )
    by_role_df = skin.scr_role_profile(spark, data_dir, LOW_RATE_STUDY).select(
        "role", "marker_name", "mean", "se"
    )
    assert_rows_equal(
        by_role_df, [("S", "Baseline", 2, None), ("S", "Picture two", 5, None)]
    )
    by_condition_df = skin.scr_condition_profile(
        spark, data_dir, LOW_RATE_STUDY
    ).select("aggregated_marker", "mean")
    assert_rows_equal(
        by_condition_df,
        [("aap_baseline", -math.sqrt(0.5)), ("aap_single", math.sqrt(0.5))],
    )
    assert_rows_equal(
        skin.scr_largest_counts(spark, data_dir, LOW_RATE_STUDY),
        [("S", "AAP", "Picture two", 1)],
    )
    joined_df = reports.heart_skin_table(spark, data_dir, LOW_RATE_STUDY).drop(
        "id", "session", "meanhr"
    )
    assert_rows_equal(
        joined_df,
        [("Baseline", "both", 1, 30, 2, 0), ("Picture two", "skin", 0, None, 5, 3)],
    )
