"""Compute skin conductance increases per task and condition from raw samples."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.operators.asof import label_as_of
from vitalspark.operators.differences import (
    with_baseline_reactivity,
    mean_successive_diff,
    rises,
    find_increasing_runs,
)
from vitalspark.operators.drift import downsample_with_median
from vitalspark.operators.groups import skew_safe_left_join, named, split_by_group_size
from vitalspark.operators.ranks import descending_key, distinct_levels, with_row_number
from vitalspark.operators.rates import SamplingRates, downsample
from vitalspark.operators.series import Series, apply_per_series
from vitalspark.operators.standardize import with_zscore, zscore_over
from vitalspark.plans.markers import is_task_end, build_task_events
from vitalspark.runtime import materialize, materialize_large
from vitalspark.study import (
    BASELINE,
    NAMED_SEGMENT_KEYS,
    NAMED_SEGMENT_SERIES,
    RECORDING_KEYS,
    RECORDING_SERIES,
    Condition,
    Study,
)

TASK_KEYS = (*RECORDING_KEYS, "marker_name")
SUMMARY_COLUMNS = (
    *TASK_KEYS,
    "scr_increase",
    "scr_reactivity",
    "scr_increase_std",
    "order_scr_increase",
)


def get_skin_rates(study: Study) -> SamplingRates:
    """Return the skin conductance sampling rates before and after downsampling."""
    return SamplingRates(study.skin_hz, study.skin_target_hz)


def reduced_skin(samples: DataFrame, study: Study) -> DataFrame:
    """Downsample each recording to the target rate."""
    return downsample(samples, RECORDING_KEYS, get_skin_rates(study)).drop("n_samples")


def select_task_samples(downsampled: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the samples whose latest marker is not a task end, labelled with its ``marker`` and ``marker_name``."""
    events = build_task_events(markers, ~is_task_end())
    return (
        label_as_of(downsampled, events, RECORDING_SERIES, "marker", dense=True)
        .filter("in_task")
        .drop("in_task")
    )


def _with_latency(df: DataFrame, markers: DataFrame, dense: bool = False) -> DataFrame:
    """As-of join every row to its latest marker, adding ``latency_s`` since that marker and an ``in_task`` flag."""
    events = build_task_events(markers, ~is_task_end()).withColumn(
        "_began", F.col("time")
    )
    return label_as_of(df, events, RECORDING_SERIES, "marker", dense).withColumn(
        "latency_s", F.expr("time - _began")
    )


def compute_onset_curves(
    downsampled: DataFrame, markers: DataFrame, window_s: float, step_s: float
) -> DataFrame:
    """Compute the mean change from a task's first time bin per session, task and bin, weighting participants equally.

    A curve ends with its task or after ``window_s``. Task occurrences with no value in the first bin are excluded.
    """
    onset_samples = _with_latency(downsampled, markers, dense=True).filter(
        F.col("in_task") & (F.col("latency_s") < window_s)
    )
    offset = (F.floor(F.col("latency_s") / step_s) * step_s).alias("offset_s")
    bin_means = onset_samples.groupBy(*NAMED_SEGMENT_KEYS, offset).agg(
        F.avg("value").alias("level")
    )
    onset_level = F.max(F.when(F.col("offset_s") == 0, F.col("level"))).over(
        Window.partitionBy(*NAMED_SEGMENT_KEYS)
    )
    changes = bin_means.withColumn("change", F.col("level") - onset_level).filter(
        F.isnotnull("change")
    )
    participant_means = changes.groupBy(*TASK_KEYS, "offset_s").agg(
        F.avg("change").alias("change")
    )
    return participant_means.groupBy("session", "marker_name", "offset_s").agg(
        *named(
            n_ids=F.count("*"),
            mean_change=F.avg("change"),
            se=F.stddev_samp("change") / F.sqrt(F.count("*")),
        )
    )


def single_responses(
    downsampled: DataFrame, markers: DataFrame, min_amplitude: float
) -> DataFrame:
    """Detect monotonic increases of at least ``min_amplitude``, each with its task and latency at onset."""
    responses = find_increasing_runs(downsampled, RECORDING_SERIES, "value").selectExpr(
        *RECORDING_KEYS,
        "onset.seq",
        "onset.time",
        "time - onset.time AS rise_s",
        "value - onset.value AS amplitude",
    )
    responses = materialize_large(responses.filter(F.col("amplitude") >= min_amplitude))
    return _with_latency(responses, markers).select(
        *RECORDING_KEYS,
        F.col("seq").alias("onset_seq"),
        F.col("time").alias("onset_time"),
        "rise_s",
        "amplitude",
        *(
            F.when(F.col("in_task"), F.col(name)).alias(name)
            for name in ("marker", "marker_name", "latency_s")
        ),
    )


def decompose_tonic_phasic(
    samples: DataFrame, markers: DataFrame, study: Study, half_window_s: float
) -> DataFrame:
    """Compute the mean and slope of the tonic level (moving median) and the phasic area above it per task occurrence."""
    components = materialize_large(
        downsample_with_median(
            samples, RECORDING_KEYS, get_skin_rates(study), half_window_s
        )
    )
    time = F.when(F.isnotnull("level"), F.col("time"))
    aggregations = named(
        n_samples=F.count("value"),
        tonic_level=F.avg("level"),
        tonic_slope=F.try_divide(F.covar_pop("level", time), F.var_pop(time)),
        phasic_area=F.sum(rises(F.col("value") - F.col("level")))
        / study.skin_target_hz,
    )
    return (
        select_task_samples(components, markers)
        .groupBy(*NAMED_SEGMENT_KEYS)
        .agg(*aggregations)
    )


def compute_task_increases(downsampled: DataFrame, markers: DataFrame) -> DataFrame:
    """Compute the mean increase per sample for each task, weighting repeated occurrences equally."""
    occurrences = mean_successive_diff(
        select_task_samples(downsampled, markers), NAMED_SEGMENT_SERIES, "value", rises
    )
    return occurrences.groupBy(*TASK_KEYS).agg(
        F.count("*").alias("n_markers"),
        F.avg("mean_term").alias("scr_increase"),
        F.min("first_seq").alias("first_seq"),
    )


def compute_label_levels(increases: DataFrame) -> DataFrame:
    """Number the task labels by first appearance, which matches the protocol order."""
    return distinct_levels(
        increases, "marker_name", [*RECORDING_KEYS, "first_seq"]
    ).select(
        "marker_name",
        "level",
        F.col("first.id").alias("first_id"),
        F.col("first.session").alias("first_session"),
        "first.first_seq",
    )


def compute_increases_with_levels(
    downsampled: DataFrame, markers: DataFrame
) -> DataFrame:
    """Add each label's ``level`` to ``compute_task_increases`` output, materialized once for all downstream tables."""
    increases = materialize(compute_task_increases(downsampled, markers))
    return skew_safe_left_join(
        increases,
        compute_label_levels(increases).select("marker_name", "level"),
        ["marker_name"],
    )


def compute_task_responses(increases_with_levels: DataFrame) -> DataFrame:
    """Add each task's increase over baseline, its z-score within the participant and its rank within the recording."""

    def with_reactivity(df: DataFrame, series: Series) -> DataFrame:
        return with_baseline_reactivity(
            df, series, F.col("marker_name") == BASELINE, scr_reactivity="scr_increase"
        )

    level_series = Series(RECORDING_KEYS, ("level",))
    rank_order = [descending_key("scr_increase_std"), "level"]

    def rank_in_single_shuffle(df: DataFrame) -> DataFrame:
        standardized = df.withColumn(
            "scr_increase_std", zscore_over("scr_increase", Window.partitionBy("id"))
        )
        rank = F.row_number().over(
            Window.partitionBy(*RECORDING_KEYS).orderBy(rank_order)
        )
        return with_reactivity(
            standardized, replace(level_series, whole=True)
        ).withColumn("_rank", rank)

    def rank_in_chunks(df: DataFrame) -> DataFrame:
        standardized = with_zscore(df, "scr_increase", "scr_increase_std", ["id"])
        return with_row_number(
            apply_per_series(standardized, level_series, with_reactivity),
            RECORDING_KEYS,
            rank_order,
            "_rank",
        )

    regular, oversized = split_by_group_size(increases_with_levels, ["id"])
    ranked = (
        rank_in_single_shuffle(regular)
        if oversized is None
        else rank_in_single_shuffle(regular).unionByName(rank_in_chunks(oversized))
    )
    return ranked.withColumn("order_scr_increase", F.col("_rank").cast("int")).select(
        *SUMMARY_COLUMNS, "level"
    )


def select_largest_responses(increases_with_levels: DataFrame) -> DataFrame:
    """Return the task with the largest increase in each recording, breaking ties by the lowest ``level``."""
    top_task = F.min_by(
        "marker_name", F.struct(descending_key("scr_increase"), "level")
    )
    return increases_with_levels.groupBy(*RECORDING_KEYS).agg(
        top_task.alias("largest_scr_increase")
    )


def classify_tasks(conditions: Sequence[Condition]) -> Column:
    """Return the name of the first condition matching a row's session and label, or null if none matches."""
    label = F.col("marker_name")
    condition_name = F.when(F.lit(False), "")
    for condition in conditions:
        is_match = label.isin(*condition.labels) if condition.labels else F.lit(True)
        if condition.contains:
            is_match &= label.contains(condition.contains)
        if condition.session:
            is_match &= F.col("session") == condition.session
        condition_name = condition_name.when(is_match, condition.name)
    return condition_name


def condition_responses(
    increases: DataFrame, conditions: Sequence[Condition]
) -> DataFrame:
    """Compute the mean increase per condition, with its z-score within the recording and its increase over baseline.

    Each condition is compared with the last non-null baseline that sorts at or before it by name.
    """
    condition = F.col("aggregated_marker")
    means = materialize(
        increases.withColumn("aggregated_marker", classify_tasks(conditions))
        .filter(condition.isNotNull())
        .groupBy(*RECORDING_KEYS, condition)
        .agg(F.avg("scr_increase").alias("scr_increase"))
    )
    # No chunking is needed: a recording has at most one row per condition.
    condition_series = Series(RECORDING_KEYS, ("aggregated_marker",), whole=True)
    is_baseline = condition.isin(
        *(c.name for c in conditions if c.is_baseline)
    ) & F.isnotnull("scr_increase")
    standardized = with_zscore(
        means, "scr_increase", "scr_increase_std", RECORDING_KEYS
    )
    return with_baseline_reactivity(
        standardized, condition_series, is_baseline, scr_reactivity="scr_increase"
    ).drop("baseline")
