"""Jobs that process the per-segment HRV metric reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.models.correlation import approx_rank_correlations
from vitalspark.operators.ranks import with_row_number
from vitalspark.operators.reshape import stack_columns
from vitalspark.operators.standardize import flag_outliers_iteratively, with_zscore
from vitalspark.operators.summaries import boxplot_stats, compute_histogram, mean_se
from vitalspark.operators.tables import drop_missing, order_by_levels
from vitalspark.plans import descriptives, reports, skin
from vitalspark.plans.corrected import compute_corrected_metrics
from vitalspark.plans.markers import attach_marker_names, compute_protocol_levels
from vitalspark.runtime import run_concurrently, materialize
from vitalspark.sources.inputs import read_input
from vitalspark.sources.results import Results
from vitalspark.study import (
    HEART_MEASURES,
    HRV_METRICS,
    NAMED_SEGMENT_KEYS,
    RECORDING_KEYS,
    SEGMENT,
    STUDY,
    Study,
)

BOXPLOT_METRICS = ("rmssd", "hf_abs", "hf_percent")
METRIC_BINS = 30
LOG_POWER_BINS = 60


def _read_reports(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return read_input(spark, data_dir, "hrv_reports", study)


def _load_summary(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return reports.report_summary(_read_reports(spark, data_dir, study), study)


def _load_named_summary(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    markers = read_input(spark, data_dir, "task_markers")
    return reports.named_report_summary(
        _read_reports(spark, data_dir, study), markers, study
    )


def _load_analysed_segments(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    return reports.analysed_segments(_read_reports(spark, data_dir, study), study)


def _load_named_analysed_segments(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    return attach_marker_names(
        _load_analysed_segments(spark, data_dir, study),
        read_input(spark, data_dir, "task_markers"),
    )


def _load_unfiltered_rmssd(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    return materialize(
        reports.extract_reported_metrics(_read_reports(spark, data_dir, study)).select(
            *SEGMENT, "rmssd"
        )
    )


def hrv_from_reports(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the per-segment reports into one table with normalised metric names and task labels, excluding outliers.

    Writes ``report_summary`` and ``report_problems``.
    """
    result_store = Results(spark, output_dir)
    file_summaries = materialize(
        reports.summarize_report_files(_read_reports(spark, data_dir, study))
    )

    def build_and_save_summary() -> DataFrame:
        named_summary = reports.build_summary_from_files(
            file_summaries, read_input(spark, data_dir, "task_markers"), study
        )
        summary = materialize(named_summary.select(*NAMED_SEGMENT_KEYS, *HRV_METRICS))
        result_store.save_csv("report_summary", summary, order=SEGMENT)
        return summary

    summary, _ = run_concurrently(
        spark,
        build_and_save_summary,
        lambda: result_store.save_csv(
            "report_problems", reports.report_problems(file_summaries)
        ),
    )
    return summary


def report_problems(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """List report files skipped because of their file name, and metrics duplicated within a file."""
    return reports.report_problems(
        reports.summarize_report_files(_read_reports(spark, data_dir, study))
    )


def hrv_all_metrics(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract every reported metric, regardless of name, into a long-format table, excluding outlier segments.

    Writes ``all_metrics`` and its pivot ``all_metrics_wide``, which has one column per metric.
    """
    result_store = Results(spark, output_dir)
    markers = read_input(spark, data_dir, "task_markers")
    metrics = reports.all_metrics(_read_reports(spark, data_dir, study), markers, study)
    run_concurrently(
        spark,
        lambda: result_store.save_csv(
            "all_metrics", metrics, order=[*SEGMENT, "metric"]
        ),
        lambda: result_store.save_csv(
            "all_metrics_wide", reports.pivot_all_metrics(metrics)
        ),
    )
    return metrics


def hrv_wide_table(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Trim high RMSSD values a second time and pivot the trials to one row per participant. Writes ``hrv_wide``."""
    wide_df = materialize(
        reports.build_wide_heart_table(
            _load_analysed_segments(spark, data_dir, study), study
        )
    )
    Results(spark, output_dir).save_csv("hrv_wide", wide_df)
    return wide_df


def hrv_zscores(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Compute RMSSD z-scores overall, per participant and per recording, and flag segments that pass the outlier filter."""
    zscores = _load_unfiltered_rmssd(spark, data_dir, study)
    for output_col, group_keys in {
        "z_all": (),
        "z_id": ["id"],
        "z_recording": RECORDING_KEYS,
    }.items():
        zscores = with_zscore(zscores, "rmssd", output_col, group_keys)
    return zscores.withColumn(
        "kept", F.coalesce(F.abs("z_all") < study.outlier_limit, F.lit(False))
    )


def trim_outliers_until_stable(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Apply the RMSSD outlier filter until convergence to show its sensitivity to the number of iterations."""
    return flag_outliers_iteratively(
        drop_missing(_load_unfiltered_rmssd(spark, data_dir, study), ["rmssd"]),
        "rmssd",
        study.outlier_limit,
    )


def segment_counts(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Count the usable heart segments and distinct participants per session and task."""
    grouped = _load_named_analysed_segments(spark, data_dir, study).groupBy(
        "session", "marker_name"
    )
    return grouped.agg(
        F.count("*").alias("n_segments"), F.count_distinct("id").alias("n_ids")
    )


def hrv_label_profile(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the mean and standard error of RMSSD and heart rate per session and task."""
    named_segments = drop_missing(
        _load_named_analysed_segments(spark, data_dir, study), ["marker_name"]
    )
    long_df = stack_columns(
        named_segments, ["session", "marker_name"], HEART_MEASURES, "measure"
    )
    return mean_se(long_df, ["measure", "session", "marker_name"], "value")


def hrv_protocol_profile(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return mean RMSSD and heart rate per session and task, ordered by task start in the protocol.

    ``level`` is the task's rank in the full protocol and ``position`` is its rank within the chart. Tasks with a single
    segment have no standard error and are excluded.
    """
    levels = materialize(
        compute_protocol_levels(read_input(spark, data_dir, "task_markers"))
    )
    profile = hrv_label_profile(spark, data_dir, study).filter(F.col("n") >= 2)
    chart_keys = ["measure", "session"]
    ranked_df = with_row_number(
        materialize(profile.join(levels, "marker_name")),
        chart_keys,
        ["level"],
        "position",
    )
    stat_cols = profile.drop(*chart_keys, "marker_name").columns
    ranked_df = ranked_df.select(
        *chart_keys, "marker_name", "level", F.col("position").cast("int"), *stat_cols
    )
    return order_by_levels(ranked_df, "marker_name", levels, within=chart_keys)


def hrv_boxplots(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Compute exact box plot statistics for RMSSD and high-frequency power across all segments."""
    long_df = stack_columns(
        _load_summary(spark, data_dir, study), [], BOXPLOT_METRICS, "metric"
    )
    return boxplot_stats(long_df, ["metric"], "value")


def hrv_histograms(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute histograms of all segment metrics and of log high-frequency power, which is approximately normal."""
    summary = _load_summary(spark, data_dir, study)
    metrics = stack_columns(
        reports.trim_high_rmssd(summary, study), [], HRV_METRICS, "metric"
    )
    hf_power = summary.withColumn("metric", F.lit("log_hf_abs"))
    linear_histograms = compute_histogram(metrics, ["metric"], "value", METRIC_BINS)
    return linear_histograms.unionByName(
        compute_histogram(hf_power, ["metric"], "hf_abs", LOG_POWER_BINS, log=True)
    )


def approx_metric_rank_correlations(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate pairwise rank correlations of all segment metrics to within 0.01, without a global sort."""
    return approx_rank_correlations(
        _load_summary(spark, data_dir, study), SEGMENT, HRV_METRICS, "metric"
    )


def route_agreement(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Reconcile the metrics computed from corrected beats with those in the external reports."""
    corrected_beats = read_input(spark, data_dir, "corrected_beats")
    summary_builders = [
        lambda: compute_corrected_metrics(corrected_beats, study),
        lambda: _load_summary(spark, data_dir, study),
    ]
    return descriptives.compare_heart_summaries(
        *run_concurrently(spark, *summary_builders)
    )


def heart_skin_table(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Join each participant's heart and skin conductance responses to the same task."""

    def compute_skin_responses() -> DataFrame:
        downsampled_df = skin.reduced_skin(
            read_input(spark, data_dir, "skin_samples"), study
        )
        return skin.compute_task_responses(
            skin.compute_increases_with_levels(
                downsampled_df, read_input(spark, data_dir, "task_markers")
            )
        )

    join_inputs = run_concurrently(
        spark,
        lambda: _load_named_summary(spark, data_dir, study),
        compute_skin_responses,
    )
    return descriptives.join_heart_and_skin(*join_inputs)


def pair_concordance(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the concordance of heart metrics between paired participants for each task."""
    return descriptives.compute_pair_concordance(
        _load_named_summary(spark, data_dir, study)
    )
