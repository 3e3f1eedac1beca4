"""Jobs that relate heart metrics to trauma and attention scores."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalspark.models.coefficients import create_small_dataframe
from vitalspark.models.discriminant import roc_auc
from vitalspark.models.mixed import MixedModels
from vitalspark.operators.tables import select_columns
from vitalspark.plans import cohort, descriptives, inference, reports
from vitalspark.plans.markers import attach_marker_names
from vitalspark.runtime import run_concurrently, materialize
from vitalspark.sources.inputs import read_input
from vitalspark.sources.results import Results
from vitalspark.study import STUDY, Study


def _load_segments(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return reports.analysed_segments(
        read_input(spark, data_dir, "hrv_reports", study), study
    )


def _build_analysis_table(
    segments: DataFrame, data_dir: str, study: Study
) -> DataFrame:
    participants = read_input(segments.sparkSession, data_dir, "participants")
    return cohort.build_analysis_table(
        participants, cohort.trials_from_segments(segments, study)
    )


def _load_analysis_table(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return _build_analysis_table(
        _load_segments(spark, data_dir, study), data_dir, study
    )


def _fit_label_model(segments: DataFrame, data_dir: str) -> MixedModels:
    markers = read_input(segments.sparkSession, data_dir, "task_markers")
    return inference.fit_label_model(attach_marker_names(segments, markers))


def _fit_mixed_models(
    segments: DataFrame, analysis: DataFrame, data_dir: str
) -> dict[str, MixedModels]:
    fit_tasks = {
        "mixed_trial_effects": partial(inference.trial_models, analysis),
        "mixed_task_trauma": partial(inference.trauma_models, analysis),
        "mixed_label_session": partial(_fit_label_model, segments, data_dir),
    }
    return dict(
        zip(
            fit_tasks,
            run_concurrently(segments.sparkSession, *fit_tasks.values()),
            strict=True,
        )
    )


def _fit_study_mixed_models(
    spark: SparkSession, data_dir: str, study: Study
) -> dict[str, MixedModels]:
    segments = _load_segments(spark, data_dir, study)
    return _fit_mixed_models(
        segments,
        materialize(_build_analysis_table(segments, data_dir, study)),
        data_dir,
    )


def _fit_all_models(
    spark: SparkSession, data_dir: str, study: Study
) -> inference.ModelComparison:
    segments = _load_segments(spark, data_dir, study)
    analysis = materialize(_build_analysis_table(segments, data_dir, study))
    fit_tasks = partial(_fit_mixed_models, segments, analysis, data_dir), partial(
        inference.Moderation, analysis
    )
    return inference.ModelComparison(spark, *run_concurrently(spark, *fit_tasks))


def _load_named_summary(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    lines = read_input(spark, data_dir, "hrv_reports", study)
    markers = read_input(spark, data_dir, "task_markers")
    return reports.named_report_summary(lines, markers, study)


def _predict_task_probabilities(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    return inference.predict_task_probabilities(
        _load_named_summary(spark, data_dir, study)
    )


def analysis_table(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the model input: covariates and heart measures, one row per subject, task and trial.

    The table is derived from the saved ``hrv_wide`` CSV delivered to analysts, so the two stay consistent.
    Excluded questionnaire records are saved as ``unused_participant_records``.
    """
    store = Results(spark, output_dir)
    participants = read_input(spark, data_dir, "participants")
    store.save_csv(
        "unused_participant_records", cohort.find_unused_records(participants)
    )
    wide_df = reports.build_wide_heart_table(
        _load_segments(spark, data_dir, study), study
    )
    wide_df = store.save_csv_and_read("hrv_wide", wide_df, wide_df.schema)
    return cohort.build_analysis_table(
        participants, cohort.trials_from_wide(wide_df, study)
    )


def unused_participant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List questionnaire records excluded from the analysis because of a blank or duplicate participant code."""
    return cohort.find_unused_records(read_input(spark, data_dir, "participants"))


def participant_features(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    keep: Sequence[str] = ("*",),
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one wide row of covariates and heart metrics per subject, including subjects without recordings.

    ``keep`` and ``drop`` accept column names, ranges such as ``min_rt:incong_acc`` and prefixes such as ``rmssd_*``.
    """
    wide_df = reports.build_wide_heart_table(
        _load_segments(spark, data_dir, study), study
    )
    features = cohort.participant_features(
        read_input(spark, data_dir, "participants"), wide_df
    )
    return select_columns(features, keep, drop, rename)


def participant_measures(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Unpivot heart measures for plotting: one row per subject, measure, task and trial, with covariates."""
    return cohort.unpivot_heart_measures(participant_features(spark, data_dir, study))


def trial_profile(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the mean and standard error of each heart measure for each trial of both tasks."""
    return descriptives.compute_trial_profile(
        _load_analysis_table(spark, data_dir, study)
    )


def subject_task_means(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Average RMSSD and heart rate across trials by subject and task, retaining the covariates."""
    return descriptives.subject_task_means(_load_analysis_table(spark, data_dir, study))


def trauma_trend(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Fit linear regressions of mean RMSSD and heart rate on trauma score per task, with 95% confidence bands."""
    return descriptives.fit_trauma_trend(_load_analysis_table(spark, data_dir, study))


def baseline_densities(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate the densities of trauma scores, attention scores and resting heart measures across subjects."""
    return descriptives.estimate_baseline_densities(
        _load_analysis_table(spark, data_dir, study)
    )


def baseline_correlations(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Correlate resting heart measures, trauma and attention scores using pairwise-complete observations."""
    return descriptives.compute_baseline_correlations(
        _load_analysis_table(spark, data_dir, study)
    )


def baseline_correlation_tests(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Test the rank correlations among the baseline variables, controlling the false discovery rate."""
    return descriptives.baseline_correlation_tests(
        _load_analysis_table(spark, data_dir, study)
    )


def baseline_kendall_tests(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Test associations among the baseline variables with Kendall's tau, which is robust to outliers and ties."""
    return descriptives.run_baseline_kendall_tests(
        _load_analysis_table(spark, data_dir, study)
    )


def screen_trial_correlations(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Correlate each trial's heart measures with every score, applying one FDR correction across all tests."""
    return descriptives.trial_correlation_screen(
        _load_analysis_table(spark, data_dir, study)
    )


def moderated_regression(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Test whether the first trauma factor moderates the association between resting heart measures and orienting."""
    return inference.Moderation(
        _load_analysis_table(spark, data_dir, study)
    ).coefficients()


def moderated_regression_robust(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return the moderation model coefficients with heteroskedasticity-robust standard errors."""
    return inference.Moderation(
        _load_analysis_table(spark, data_dir, study)
    ).robust_coefficients()


def regression_diagnostics(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute each subject's residual, leverage and influence in the heart-rate moderation model."""
    return inference.Moderation(
        _load_analysis_table(spark, data_dir, study)
    ).diagnostics()


def residual_smooth_curves(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute smoothed residual curves to check the heart-rate moderation model for linearity and homoskedasticity.

    Both curves are flat if the model assumptions hold.
    """
    return inference.Moderation(
        _load_analysis_table(spark, data_dir, study)
    ).smooth_curves()


def regression_collinearity(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Check the terms of the heart-rate moderation model for collinearity."""
    return inference.Moderation(
        _load_analysis_table(spark, data_dir, study)
    ).collinearity()


def trauma_mediation(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Test whether resting heart measures mediate the effect of the first trauma factor on orienting attention."""
    return inference.fit_trauma_mediation(_load_analysis_table(spark, data_dir, study))


def mixed_trial_effects(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate trial effects on RMSSD and heart rate relative to baseline, with a random intercept per subject."""
    return inference.trial_models(
        materialize(_load_analysis_table(spark, data_dir, study))
    ).coefficients()


def participant_intercepts(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate per-subject intercepts for RMSSD and heart rate from the trial models."""
    models = inference.trial_models(
        materialize(_load_analysis_table(spark, data_dir, study))
    )
    return models.group_intercepts().withColumnRenamed("n_rows", "n_trials")


def mixed_task_trauma(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Test the task-by-trauma interaction, with random intercepts for subject and trial."""
    return inference.trauma_models(
        materialize(_load_analysis_table(spark, data_dir, study))
    ).coefficients()


def mixed_label_session(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Model the subjects' standardised RMSSD by task label, session and their interaction."""
    return (
        _fit_label_model(_load_segments(spark, data_dir, study), data_dir)
        .coefficients()
        .drop("measure")
    )


def mixed_satterthwaite_tests(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Test all mixed-model coefficients with Satterthwaite degrees of freedom to account for few subjects or trials."""
    return inference.small_sample_tests(
        spark, _fit_study_mixed_models(spark, data_dir, study)
    )


def mixed_term_tests(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Run a small-sample omnibus F-test for each term of every mixed model, such as the overall trial effect."""
    return inference.term_tests(spark, _fit_study_mixed_models(spark, data_dir, study))


def mixed_marginal_means(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate the marginal mean of each trial and task label, with small-sample confidence intervals.

    Raw means are biased when dropouts differ from the remaining subjects. Sex and age are held at their means.
    """
    return inference.marginal_means(
        spark, _fit_study_mixed_models(spark, data_dir, study)
    )


def trial_contrasts(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute pairwise trial contrasts of RMSSD and heart rate within each task, adjusted for multiple comparisons."""
    return inference.trial_contrasts(
        materialize(_load_analysis_table(spark, data_dir, study))
    )


def pair_variance_components(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Decompose the variance of the heart measures into pair, participant and shared-task components."""
    return inference.estimate_pair_variances(
        _load_named_summary(spark, data_dir, study)
    )


def crossed_task_effects(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate crossed participant and task effects on the heart measures in an unbalanced design.

    A task is a label within a session. Both factors may have high cardinality, as when stimuli come from a large pool.
    """
    return inference.estimate_crossed_effects(
        _load_named_summary(spark, data_dir, study)
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare all fitted models by size, variance components and explained variance.

    Saves the comparison as ``model_comparison`` and all coefficients as ``model_coefficients``.
    """
    comparison = _fit_all_models(spark, data_dir, study)
    store = Results(spark, output_dir)
    comparison_df = comparison.table()
    store.save_csv("model_coefficients", comparison.coefficients())
    store.save_csv("model_comparison", comparison_df)
    return comparison_df


def model_coefficients(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return the coefficients, tests and confidence intervals of all fitted models in one table."""
    return _fit_all_models(spark, data_dir, study).coefficients()


def classify_task_segments(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify held-out pairs' segments as task or rest from heart metrics alone. Saves per-fold ``classifier_auc``."""
    predictions = _predict_task_probabilities(spark, data_dir, study)
    Results(spark, output_dir).save_csv(
        "classifier_auc", roc_auc(predictions, ["fold"], "is_task", "probability")
    )
    return predictions


def classifier_auc(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the task classifier's held-out ROC AUC for each cross-validation fold."""
    return roc_auc(
        _predict_task_probabilities(spark, data_dir, study),
        ["fold"],
        "is_task",
        "probability",
    )


def build_report_tables(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save all statistical report tables from one analysis table, and return their row counts.

    A model that cannot be fitted produces an empty table.
    """
    analysis = materialize(_load_analysis_table(spark, data_dir, study))
    moderation = inference.Moderation(analysis)
    table_builders = {
        "baseline_correlation_tests": lambda: descriptives.baseline_correlation_tests(
            analysis
        ),
        "baseline_densities": lambda: descriptives.estimate_baseline_densities(
            analysis
        ),
        "mixed_task_trauma": lambda: inference.trauma_models(analysis).coefficients(),
        "mixed_trial_effects": lambda: inference.trial_models(analysis).coefficients(),
        "moderated_regression_robust": moderation.robust_coefficients,
        "regression_diagnostics": moderation.diagnostics,
        "regression_collinearity": moderation.collinearity,
        "baseline_correlations": lambda: descriptives.compute_baseline_correlations(
            analysis
        ),
        "trauma_trend": lambda: descriptives.fit_trauma_trend(analysis),
        "subject_task_means": lambda: descriptives.subject_task_means(analysis),
        "trial_profile": lambda: descriptives.compute_trial_profile(analysis),
        "analysis_table": lambda: analysis,
    }
    store = Results(spark, output_dir)

    def save_and_count(table_name: str) -> tuple[str, int]:
        return (
            table_name,
            store.save_table(table_name, table_builders[table_name]()).count(),
        )

    row_counts = run_concurrently(
        spark, *(partial(save_and_count, table_name) for table_name in table_builders)
    )
    return create_small_dataframe(spark, row_counts, "table_name string, n_rows long")
