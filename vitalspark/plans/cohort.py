"""Join questionnaire scores to heart metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import finite
from vitalspark.functions.text import normalize_id, recode_binary, split_fields
from vitalspark.operators.reshape import cell_index, stack_columns, unpivot_features
from vitalspark.operators.tables import drop_missing, resolve_columns
from vitalspark.study import HEART_MEASURES, SCORES, Study

COVARIATES = ("sex", "age", *SCORES)


def extract_covariates(participants: DataFrame) -> DataFrame:
    """Clean the covariates and deduplicate by subject ID, keeping the first questionnaire record."""
    sex = recode_binary(finite("sex_0_1"), 0, "female", "male").alias("sex")
    record = F.struct(sex, *(finite(name).alias(name) for name in COVARIATES[1:]))
    keyed_records = participants.withColumn("id", normalize_id("code")).filter(
        F.isnotnull("id")
    )
    return (
        keyed_records.groupBy("id")
        .agg(F.min_by(record, "row_no").alias("_record"))
        .select("id", "_record.*")
    )


def find_unused_records(participants: DataFrame) -> DataFrame:
    """Return the questionnaire records dropped by ``extract_covariates``, each with a ``reason``."""
    keyed_records = participants.select(
        "row_no", "code", normalize_id("code").alias("id")
    )
    first_records = (
        keyed_records.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.min("row_no").alias("row_no"))
    )
    reason = F.when(F.isnull("id"), "blank_code").otherwise("repeated_code")
    return keyed_records.join(first_records, "row_no", "anti").withColumn(
        "reason", reason
    )


def participant_features(participants: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Left join subject covariates to the wide heart metrics, leaving unrecorded metrics null."""
    return extract_covariates(participants).join(wide_df, "id", "left")


def unpivot_heart_measures(features: DataFrame) -> DataFrame:
    """Unpivot non-missing heart measures from ``participant_features``, inferring trials from column names."""
    measure_columns = resolve_columns(
        features.columns, [f"{measure}_*" for measure in HEART_MEASURES]
    )
    long_df = drop_missing(
        stack_columns(features, ["id", *COVARIATES], measure_columns, "_feature"),
        ["value"],
    )
    parsed = long_df.withColumns(
        split_fields(
            "_feature", {"measure": "string", "task": "string", "trial": "long"}
        )
    )
    return parsed.select(
        "id", *COVARIATES, "measure", F.upper("task").alias("task"), "trial", "value"
    )


def trials_from_wide(wide_df: DataFrame, study: Study) -> DataFrame:
    """Unpivot the wide heart table to one row per ID, task and trial, dropping trials with no measures."""
    trials = unpivot_features(
        wide_df, ["id"], ["task", "trial"], study.trials, HEART_MEASURES
    )
    return trials.dropna(how="all", subset=list(HEART_MEASURES))


def trials_from_segments(segments: DataFrame, study: Study) -> DataFrame:
    """Build the same rows as ``trials_from_wide`` directly from segments, avoiding the pivot and unpivot."""
    trial_segments = segments.filter(
        cell_index(["session", "marker"], study.trials).isNotNull()
    )
    return trial_segments.select(
        "id",
        F.col("session").alias("task"),
        F.col("marker").alias("trial"),
        *HEART_MEASURES,
    )


def build_analysis_table(participants: DataFrame, trials: DataFrame) -> DataFrame:
    """Build the model input: one row per subject, task and trial, with covariates and heart measures."""
    joined = trials.join(extract_covariates(participants), "id")
    return joined.select(
        "id", "task", F.col("trial").cast("long"), *COVARIATES, "meanhr", "rmssd"
    )
