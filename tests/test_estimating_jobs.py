"""Test that jobs with approximate results meet their error bounds or accuracy targets."""

import math
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tests.awkward_study import write_tables
from tests.support import (
    assert_same_rows,
    run_definition_as_pandas,
    run_definition,
    get_shared_data_dir,
)
from vitalspark.jobs import analysis, beats, ingest, pulse, reports


def compute_rank_error(values: pd.Series, estimate: float, quantile: float) -> float:
    """Return the distance from the target rank of ``quantile`` to the nearest rank of ``estimate`` in ``values``."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    target_rank = quantile * len(values)
    assert min_rank <= max_rank, "the estimate is not one of the values"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    return float(
        np.mean(
            np.sign(
                np.subtract.outer(scores[labels].to_numpy(), scores[~labels].to_numpy())
            )
            + 1
        )
        / 2
    )


def compute_mediation_paths(
    x: np.ndarray, m: np.ndarray, y: np.ndarray
) -> tuple[float, ...]:
    _, direct, path_b = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x, m]), y)[0]
    path_a = np.polyfit(x, m, 1)[0]
    return len(x), path_a, path_b, direct, path_a * path_b, direct + path_a * path_b


def test_mediation_paths_are_exact_and_ci_matches_reference_bootstrap(
    spark: SparkSession, empty: str
) -> None:
    data_dir = get_shared_data_dir("sf0.01")
    rng = np.random.default_rng(0)
    actual = sorted(analysis.trauma_mediation(spark, data_dir).collect())
    assert [row[:2] for row in actual] == list(
        product(["AAP", "PUZZLE"], ["meanhr", "rmssd"])
    )
    for row in actual:
        scores = run_definition_as_pandas("analysis_table", data_dir).query(
            "trial == 1 and task == @row.task"
        )
        scores = scores[["fac1", row.measure, "orienting"]]
        scores = ((scores - scores.mean()) / scores.std()).dropna().to_numpy()
        assert row[2:8] == pytest.approx(compute_mediation_paths(*scores.T), abs=1e-9)
        indirect_effects = np.array(
            [
                compute_mediation_paths(*rng.choice(scores, len(scores)).T)[4]
                for _ in range(4_000)
            ]
        )
        assert (
            0.01 < np.mean(indirect_effects < row.ci_low) < 0.045
            and 0.955 < np.mean(indirect_effects < row.ci_high) < 0.99
        )
    assert analysis.trauma_mediation(spark, empty).collect() == []


def test_approx_ibi_quantiles_meet_rank_error_bound(spark: SparkSession) -> None:
    data_dir = get_shared_data_dir("sf0.01")
    groups = run_definition_as_pandas("split_beats_by_marker", data_dir).groupby(
        ["session", "marker_name"]
    )["ibi"]
    actual = beats.approx_ibi_quantiles(spark, data_dir).collect()
    assert len(actual) == 7 * groups.ngroups
    for row in actual:
        values = groups.get_group((row.session, row.marker_name))
        assert row.n_beats == len(values)
        assert (
            compute_rank_error(values, row.ibi, row.percent / 100)
            <= 0.001 * len(values) + 1
        )


def test_boxplot_quartiles_meet_error_bound_and_other_stats_are_exact(
    either: SparkSession, awkward: str
) -> None:
    valid_samples = run_definition_as_pandas("distinct_samples", awkward).dropna(
        subset=["value"]
    )
    groups = valid_samples.groupby(["channel", "id", "session"])["value"]
    actual = ingest.approx_signal_boxplots(either, awkward).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        values = groups.get_group(row[:3])
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (
            row.n_outliers
            == (~values.between(row.q1 - fence_offset, row.q3 + fence_offset)).sum()
        )
        for estimate, quantile in [(row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)]:
            assert (
                compute_rank_error(values, estimate, quantile)
                <= 0.005 * len(values) + 1
            )


def test_approx_rank_correlations_are_within_tolerance(
    either: SparkSession, awkward: str, empty: str
) -> None:
    for data_dir in (awkward, empty, get_shared_data_dir("sf0.01")):
        actual_df = reports.approx_metric_rank_correlations(either, data_dir)
        assert_same_rows(
            actual_df,
            run_definition("exact_metric_rank_correlations", data_dir),
            tolerance=0.01,
        )


def test_approx_rank_correlations_handle_metrics_with_little_overlap(
    spark: SparkSession, tmp_path: Path
) -> None:
    lines = [
        (f"{number}S_AAP_1_hrvResults.txt", 0, "RMSSD", float(number), "ms")
        for number in range(20_000)
    ]
    lines += [
        (f"{9_000 + offset}S_AAP_1_hrvResults.txt", 1, "SDNN", value, "ms")
        for offset, value in enumerate([2.0, 1.0, 4.0, 3.0, 5.0])
    ]
    data_dir = write_tables(tmp_path, {"hrv_reports": lines})
    actual_df = reports.approx_metric_rank_correlations(spark, data_dir)
    assert_same_rows(
        actual_df,
        run_definition("exact_metric_rank_correlations", data_dir),
        tolerance=0.01,
    )


def test_classifier_matches_relative_heart_rate_baseline_on_held_out_pairs(
    spark: SparkSession, tmp_path: Path
) -> None:
    data_dir = get_shared_data_dir("sf0.01")
    segments = run_definition_as_pandas("hrv_from_reports", data_dir).dropna(
        subset=["marker_name", "meanhr"]
    )
    predictions = (
        analysis.classify_task_segments(spark, data_dir, output_dir=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    joined = predictions.merge(segments, validate="1:1")
    assert len(joined) == len(predictions) == len(segments)
    assert (joined["is_task"] == (joined["marker_name"] != "Baseline")).all()
    assert (joined["fold"] == joined["id"].str[-2].astype(int) % 5).all()
    assert joined["probability"].between(0, 1).all()

    relative_hr = joined["meanhr"] - joined.groupby(["id", "session"])[
        "meanhr"
    ].transform("mean")
    assert (
        compute_auc(joined["is_task"], joined["probability"])
        > compute_auc(joined["is_task"], relative_hr) - 0.01
    )
    reported_auc = pd.concat(
        map(pd.read_csv, tmp_path.glob("classifier_auc/*/*.csv"))
    ).set_index("fold")["auc"]
    expected_auc = {
        fold: compute_auc(group["is_task"], group["probability"])
        for fold, group in joined.groupby("fold")
    }
    assert reported_auc.to_dict() == pytest.approx(expected_auc)


def test_classifier_auc_exceeds_chance_on_edge_case_data(
    tight: SparkSession, awkward: str
) -> None:
    assert all(
        0.5 < row.auc <= 1 for row in analysis.classifier_auc(tight, awkward).collect()
    )


def test_tuned_thresholds_detect_simulated_beats_at_any_gain(
    either: SparkSession, tmp_path: Path
) -> None:
    def simulate_recording(
        participant_id: str, gain: float, heights: dict[int, float]
    ) -> list[tuple]:
        signal = (
            heights.get(seq // 200, 1) * max(math.sin(seq * math.pi / 100), 0) ** 7
            for seq in range(8_000)
        )
        return [
            (participant_id, "AAP", seq, seq / 256, 50 + gain * value)
            for seq, value in enumerate(signal)
        ]

    samples = simulate_recording("1S", 0.5, {}) + simulate_recording("2S", 400, {})
    samples += simulate_recording("3S", 14, {10: 0, 25: 3}) + simulate_recording(
        "4S", 0, {}
    )
    peaks = (
        pulse.tune_peak_thresholds(
            either, write_tables(tmp_path, {"pulse_samples": samples})
        )
        .toArrow()
        .to_pandas()
    )
    assert peaks.groupby("id")["seq"].count().to_dict() == {
        "1S": 40,
        "2S": 40,
        "3S": 39,
        "4S": 0,
    }
    assert peaks["seq"].dropna().mod(100).between(24, 25).all()
    flagged = peaks[peaks["needs_review"]].sort_values(["id", "seq"])
    assert flagged[["id", "reason"]].values.tolist() == [
        ["3S", "long_interval"],
        ["3S", "spike"],
        ["4S", "no_pulse"],
    ]
