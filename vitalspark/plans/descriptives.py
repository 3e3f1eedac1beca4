"""Descriptive statistics, distributions and correlations for the analysis and segment tables."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import pearson_corr, strict_mean
from vitalspark.functions.text import pair_number, participant_role
from vitalspark.models.concordance import kendall_matrix
from vitalspark.models.correlation import (
    correlate,
    correlation_matrix,
    fdr_adjust,
    rank_columns,
    with_significance,
)
from vitalspark.models.linear import linear_trend
from vitalspark.operators.groups import named
from vitalspark.operators.reshape import stack_columns
from vitalspark.operators.summaries import estimate_density, mean_se
from vitalspark.operators.tables import drop_missing, select_cohort
from vitalspark.plans.skin import TASK_KEYS
from vitalspark.runtime import materialize
from vitalspark.study import ATTENTION_SCORES, HEART_MEASURES, SCORES, SEGMENT

BASELINE_VARIABLES = ("trauma_sum", *ATTENTION_SCORES, *HEART_MEASURES)
MIN_CORRELATED_PAIRS = 3


def select_baseline_rows(analysis: DataFrame) -> DataFrame:
    """Select and materialize each subject's baseline row: the initial rest period of the picture session (AAP)."""
    return materialize(select_cohort(analysis, task="AAP", trial=1))


def compute_trial_profile(analysis: DataFrame) -> DataFrame:
    """Compute the mean and standard error of each heart measure per task and trial."""
    group_keys = ["measure", "task", "trial"]
    long_df = drop_missing(
        stack_columns(analysis, ["task", "trial"], HEART_MEASURES, "measure"), ["value"]
    )
    return mean_se(long_df, group_keys, "value").select(
        *group_keys, "n", "mean", "se", "low", "high"
    )


def subject_task_means(analysis: DataFrame) -> DataFrame:
    """Average heart measures per task for each subject with a trauma score; any missing trial value yields null."""
    return (
        drop_missing(analysis, ["trauma_sum"])
        .groupBy("id", "task", "trauma_sum", "age", "sex")
        .agg(
            *named(
                n_trials=F.count("*"),
                avg_rmssd=strict_mean("rmssd"),
                avg_hr=strict_mean("meanhr"),
            )
        )
    )


def fit_trauma_trend(analysis: DataFrame) -> DataFrame:
    """Regress each mean heart measure on the trauma score per task, returning the line and its confidence band."""
    means = stack_columns(
        subject_task_means(analysis),
        ["task", "trauma_sum"],
        ["avg_rmssd", "avg_hr"],
        "measure",
    )
    return linear_trend(means, ["task", "measure"], "trauma_sum", "value")


def estimate_baseline_densities(analysis: DataFrame) -> DataFrame:
    """Estimate the density of each baseline variable across subjects."""
    return estimate_density(
        stack_columns(
            select_baseline_rows(analysis), [], BASELINE_VARIABLES, "variable"
        ),
        ["variable"],
        "value",
    )


def compute_baseline_correlations(analysis: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations between the baseline variables."""
    return correlation_matrix(select_baseline_rows(analysis), BASELINE_VARIABLES)


def baseline_correlation_tests(analysis: DataFrame) -> DataFrame:
    """Test rank correlations between the baseline variables, with FDR correction across all tests."""
    ranks = rank_columns(select_baseline_rows(analysis), ["id"], BASELINE_VARIABLES)
    return fdr_adjust(with_significance(correlation_matrix(ranks, BASELINE_VARIABLES)))


def run_baseline_kendall_tests(analysis: DataFrame) -> DataFrame:
    """Test Kendall's tau between the baseline variables, with FDR correction across all tests."""
    return fdr_adjust(
        kendall_matrix(select_baseline_rows(analysis), BASELINE_VARIABLES)
    )


def trial_correlation_screen(analysis: DataFrame) -> DataFrame:
    """Correlate each heart measure with each score per trial, with FDR correction across all tests."""
    correlations = correlate(
        analysis,
        product(HEART_MEASURES, SCORES),
        ("measure", "score"),
        ["task", "trial"],
    )
    return fdr_adjust(
        with_significance(correlations).select(*correlations.columns, "p_value")
    )


def compare_heart_summaries(computed: DataFrame, reported: DataFrame) -> DataFrame:
    """Reconcile two heart summaries, reporting segment overlap and value differences per session and measure."""

    def unpivot_summary(summary: DataFrame, value_column: str) -> DataFrame:
        long_df = stack_columns(summary, SEGMENT, HEART_MEASURES, "measure")
        return long_df.withColumnRenamed("value", value_column)

    computed_value = F.col("computed")
    reported_value = F.col("reported")
    difference = computed_value - reported_value
    joined = unpivot_summary(computed, "computed").join(
        unpivot_summary(reported, "reported"), [*SEGMENT, "measure"], "full"
    )
    aggregates = named(
        n_both=F.count(difference),
        n_only_computed=F.count(computed_value) - F.count(difference),
        n_only_reported=F.count(reported_value) - F.count(difference),
        mean_diff=F.avg(difference),
        sd_diff=F.stddev_samp(difference),
        max_abs_diff=F.max(F.abs(difference)),
        r=pearson_corr(computed_value, reported_value),
    )
    return joined.groupBy("session", "measure").agg(*aggregates)


def _compute_task_means(summary: DataFrame) -> DataFrame:
    means = (F.avg(measure).alias(measure) for measure in HEART_MEASURES)
    return (
        drop_missing(summary, ["marker_name"])
        .groupBy(*TASK_KEYS)
        .agg(F.count("*").alias("n_segments"), *means)
    )


def join_heart_and_skin(summary: DataFrame, skin: DataFrame) -> DataFrame:
    """Full outer join heart and skin responses per participant and task; ``source`` indicates which are present."""
    skin = skin.select(
        *TASK_KEYS, "scr_increase", "scr_reactivity", F.lit(True).alias("_skin")
    )
    source = (
        F.when(F.isnull("_skin"), "heart")
        .when(F.isnull("n_segments"), "skin")
        .otherwise("both")
    )
    joined = _compute_task_means(summary).join(skin, list(TASK_KEYS), "full")
    columns = [
        source.alias("source"),
        "n_segments",
        *HEART_MEASURES,
        "scr_increase",
        "scr_reactivity",
    ]
    return joined.select(*TASK_KEYS, *columns).fillna(0, ["n_segments"])


def compute_pair_concordance(summary: DataFrame) -> DataFrame:
    """Correlate subject and partner values across pairs for each task and measure."""
    group_keys = ["session", "marker_name", "measure"]
    subject = F.col("S")
    partner = F.col("M")
    role_columns = (
        F.max(F.when(participant_role("id") == role, F.col("value"))).alias(role)
        for role in "SM"
    )
    means = stack_columns(
        _compute_task_means(summary), TASK_KEYS, HEART_MEASURES, "measure"
    )
    pairs = drop_missing(
        means.groupBy(pair_number("id"), *group_keys).agg(*role_columns), ["S", "M"]
    )
    r = F.when(F.count("*") >= MIN_CORRELATED_PAIRS, pearson_corr(subject, partner))
    return pairs.groupBy(*group_keys).agg(
        *named(n_pairs=F.count("*"), mean_s=F.avg(subject), mean_m=F.avg(partner), r=r)
    )
