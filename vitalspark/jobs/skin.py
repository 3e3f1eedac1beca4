"""Jobs that process skin conductance recordings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.text import first_non_digit, participant_role
from vitalspark.operators.differences import (
    DIRECTIONS,
    MEDIAN,
    Reducer,
    aggregate_directional_diffs,
)
from vitalspark.operators.frames import (
    pack_chunked_frames,
    last_valid_value,
    scan_frames,
)
from vitalspark.operators.series import apply_per_series
from vitalspark.operators.summaries import count_by, mean_se
from vitalspark.operators.tables import sort_rows
from vitalspark.plans import skin
from vitalspark.runtime import materialize, materialize_large
from vitalspark.sources.inputs import fingerprint_input, read_input
from vitalspark.sources.results import Results
from vitalspark.study import (
    RECORDING_KEYS,
    RECORDING_SERIES,
    SEGMENT,
    SEGMENT_SERIES,
    STUDY,
    Study,
)

DOWNSAMPLED_SCHEMA = (
    "id string not null, session string not null, seq long, time double, value double"
)
CHANGE_AGGREGATIONS = {
    "mean_change": F.avg,
    "sum_change": F.sum,
    "median_change": MEDIAN,
}


def _load_downsampled_skin(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    return skin.reduced_skin(read_input(spark, data_dir, "skin_samples"), study)


def _load_inputs(
    spark: SparkSession, data_dir: str, study: Study
) -> tuple[DataFrame, DataFrame]:
    return _load_downsampled_skin(spark, data_dir, study), read_input(
        spark, data_dir, "task_markers"
    )


def _largest(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return skin.select_largest_responses(
        skin.compute_increases_with_levels(*_load_inputs(spark, data_dir, study))
    )


def _load_condition_responses(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    return skin.condition_responses(
        scr_increase(spark, data_dir, study), study.conditions
    )


def downsample_skin(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Downsample each skin recording to the target rate. Writes ``reduced_skin_csv`` and returns the re-read data."""
    downsampled_df = _load_downsampled_skin(spark, data_dir, study)
    return Results(spark, output_dir).save_csv_and_read(
        "reduced_skin_csv", downsampled_df, DOWNSAMPLED_SCHEMA
    )


def fill_skin_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing samples in the raw recordings with the last valid value."""
    frames = pack_chunked_frames(
        read_input(spark, data_dir, "skin_samples"), RECORDING_SERIES, ["value"]
    )
    filled_df = scan_frames(
        frames, RECORDING_SERIES, ["value"], _latest=last_valid_value("value")
    )
    was_filled = F.isnull("value") & F.isnotnull("_latest")
    return filled_df.select(
        *RECORDING_KEYS,
        "seq",
        F.col("_latest").alias("value"),
        was_filled.alias("was_filled")
    )


def label_skin_samples(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Label the downsampled skin samples by task and drop those outside any task."""
    labelled_df = skin.select_task_samples(*_load_inputs(spark, data_dir, study))
    return labelled_df.select(
        *RECORDING_KEYS, "seq", "time", "value", "marker", "marker_name"
    )


def detect_skin_responses(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Detect individual skin conductance responses in each recording, with their amplitude, timing and task."""
    return skin.single_responses(
        *_load_inputs(spark, data_dir, study), study.min_response
    )


def skin_onset_curves(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    window_s: float = 10.0,
    step_s: float = 0.25,
) -> DataFrame:
    """Compute the cohort's mean conductance curve from each task's onset to show response latency."""
    return skin.compute_onset_curves(
        *_load_inputs(spark, data_dir, study), window_s, step_s
    )


def skin_tonic_phasic(
    spark: SparkSession, data_dir: str, study: Study = STUDY, reach_s: float = 4.0
) -> DataFrame:
    """Decompose conductance into tonic and phasic components and summarise both per task occurrence.

    The tonic level is a rolling median over ``reach_s`` seconds on either side, ignoring task boundaries.
    """
    samples = read_input(spark, data_dir, "skin_samples")
    markers = read_input(spark, data_dir, "task_markers")
    return skin.decompose_tonic_phasic(samples, markers, study, reach_s)


def scr_increase(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Measure arousal in each task as the mean conductance increase per sample, with decreases clipped to zero."""
    return skin.compute_task_increases(*_load_inputs(spark, data_dir, study)).drop(
        "first_seq"
    )


def skin_change(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    directions: Sequence[str] = tuple(DIRECTIONS),
    reducers: Mapping[str, Reducer] = CHANGE_AGGREGATIONS,
) -> DataFrame:
    """Aggregate the positive, negative or all successive conductance differences per task occurrence with ``reducers``."""
    labelled_df = materialize_large(
        label_skin_samples(spark, data_dir, study).select(*SEGMENT, "seq", "value")
    )
    return apply_per_series(
        labelled_df,
        SEGMENT_SERIES,
        lambda df, series: aggregate_directional_diffs(
            df, series, "value", directions, reducers
        ),
    )


def marker_levels(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Rank task labels by first appearance. This order is used for baseline selection, tie-breaking and sorting."""
    return skin.compute_label_levels(
        skin.compute_task_increases(*_load_inputs(spark, data_dir, study))
    )


def scr_summarised(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each task's conductance increase, reactivity relative to baseline, z-score and rank.

    Writes ``skin_summary``. The downsampled data is saved as ``reduced_skin`` and reused by later runs with the same
    samples and sampling rates, so changing the markers does not trigger another scan of the raw data.
    """
    result_store = Results(spark, output_dir)
    cache_key = skin.get_skin_rates(study), fingerprint_input(
        spark, data_dir, "skin_samples"
    )
    downsampled_df = result_store.reuse_or_build(
        "reduced_skin",
        cache_key,
        lambda: _load_downsampled_skin(spark, data_dir, study),
    )
    increases = skin.compute_increases_with_levels(
        downsampled_df, read_input(spark, data_dir, "task_markers")
    )
    responses = materialize(skin.compute_task_responses(increases))
    result_store.save_csv(
        "skin_summary", sort_rows(responses, [*RECORDING_KEYS, "level"]).drop("level")
    )
    return responses.drop("level")


def scr_largest(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the task with the largest conductance increase in each recording. Writes ``skin_largest``."""
    largest_responses = materialize(_largest(spark, data_dir, study))
    Results(spark, output_dir).save_csv(
        "skin_largest", largest_responses, order=RECORDING_KEYS
    )
    return largest_responses


def scr_aggregated(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate conductance increases by condition, with z-score and reactivity. Writes ``skin_conditions``."""
    condition_responses = _load_condition_responses(spark, data_dir, study)
    Results(spark, output_dir).save_csv(
        "skin_conditions",
        condition_responses,
        order=[*RECORDING_KEYS, "aggregated_marker"],
    )
    return condition_responses


def scr_role_profile(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compare the mean conductance increase per task between subjects and their partners."""
    group_keys = ["session", participant_role("id").alias("role"), "marker_name"]
    return mean_se(scr_increase(spark, data_dir, study), group_keys, "scr_increase")


def scr_condition_profile(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the mean and standard error of the standardised conductance increase per session and condition."""
    return mean_se(
        _load_condition_responses(spark, data_dir, study),
        ["session", "aggregated_marker"],
        "scr_increase_std",
    )


def scr_largest_counts(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Count the recordings in which each task had the largest conductance increase, by role and session."""
    group_keys = [
        first_non_digit("id").alias("role"),
        "session",
        "largest_scr_increase",
    ]
    return count_by(_largest(spark, data_dir, study), group_keys, "n_recordings")
