"""Convert between per-segment metric reports and segment tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import finite
from vitalspark.functions.text import clean_metric_name
from vitalspark.operators.groups import skew_safe_left_join, named
from vitalspark.operators.heartbeats import both_domains
from vitalspark.operators.reshape import pivot_features, pivot_metrics
from vitalspark.operators.standardize import filter_outliers
from vitalspark.plans.beats import remove_rmssd_outliers
from vitalspark.plans.corrected import apply_per_corrected_segment
from vitalspark.plans.markers import attach_marker_names
from vitalspark.runtime import materialize
from vitalspark.sources.schemas import REPORT_FILE
from vitalspark.study import HEART_MEASURES, HRV_METRICS, NAMED_SEGMENT_KEYS, Study

UNITS = dict(
    zip(HRV_METRICS, ("ms", "bpm", "ms", "s", "ms^2", "ms^2", "%"), strict=True)
)


def _parse_metric_lines(reports: DataFrame) -> DataFrame:
    return reports.select(
        "file_name",
        "seq",
        *named(metric=clean_metric_name("variable"), value=finite("value")),
    )


def extract_reported_metrics(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per validly named report, with a column per metric and any ``extra_aggs`` over its lines."""
    files = pivot_metrics(
        _parse_metric_lines(reports), ["file_name"], "metric", HRV_METRICS, *extra_aggs
    )
    return REPORT_FILE.parse(files).drop("file_name")


def summarize_report_files(reports: DataFrame) -> DataFrame:
    """Return one row per file, validly named or not, with each metric's value and first and last line, in one pass."""

    def build_line_range_sql(metric: str) -> str:
        seq = f"if(metric = '{metric}', seq, NULL)"
        return f"struct('{metric}' AS metric, min({seq}) AS first_seq, max({seq}) AS last_seq)"

    line_ranges = F.expr(
        f"array({', '.join(map(build_line_range_sql, HRV_METRICS))}) AS _places"
    )
    return pivot_metrics(
        _parse_metric_lines(reports), ["file_name"], "metric", HRV_METRICS, line_ranges
    )


def report_problems(files: DataFrame) -> DataFrame:
    """Find files ignored for invalid names and metrics duplicated within a file in ``summarize_report_files`` output."""
    is_used = F.col("_used")
    duplicate_metrics = F.filter(
        "_places",
        lambda line_range: is_used & (line_range.first_seq < line_range.last_seq),
    )
    exploded = files.withColumn("_used", REPORT_FILE.matches()).select(
        "file_name", "_used", F.inline_outer(duplicate_metrics)
    )
    problem = F.when(~is_used, "ignored_file").when(
        F.isnotnull("metric"), "repeated_metric"
    )
    return (
        exploded.withColumn("problem", problem)
        .filter(F.isnotnull("problem"))
        .drop("_used")
    )


def report_summary(reports: DataFrame, study: Study) -> DataFrame:
    """Return the reported metrics with RMSSD outliers removed."""
    return remove_rmssd_outliers(extract_reported_metrics(reports), study)


def named_report_summary(
    reports: DataFrame, markers: DataFrame, study: Study
) -> DataFrame:
    """Return the output of ``report_summary`` with task names attached."""
    return attach_marker_names(report_summary(reports, study), markers).select(
        *NAMED_SEGMENT_KEYS, *HRV_METRICS
    )


def build_summary_from_files(
    files: DataFrame, markers: DataFrame, study: Study
) -> DataFrame:
    """Add segment keys and task names to materialized ``files``, dropping invalid file names and ``rmssd`` outliers."""
    return attach_marker_names(
        filter_outliers(REPORT_FILE.parse(files), "rmssd", study.outlier_limit), markers
    )


def all_metrics(reports: DataFrame, markers: DataFrame, study: Study) -> DataFrame:
    """Return the first ``value`` of every reported ``metric`` per ``named_report_summary`` segment, in long format."""
    first_values = (
        _parse_metric_lines(reports)
        .groupBy("file_name", "metric")
        .agg(F.min_by("value", "seq").alias("value"))
    )
    first_values = materialize(first_values).filter(F.col("metric") != "")
    rmssd = first_values.filter(F.col("metric") == "rmssd").select(
        "file_name", F.col("value").alias("rmssd")
    )
    labelled = skew_safe_left_join(
        first_values, build_summary_from_files(rmssd, markers, study), ["file_name"]
    )
    return labelled.filter(F.isnotnull("id")).select(
        *NAMED_SEGMENT_KEYS, "metric", "value"
    )


def pivot_all_metrics(metrics: DataFrame) -> DataFrame:
    """Pivot ``all_metrics`` output to a column per metric. Names that collide with a key get a ``_`` suffix."""
    column_name = F.concat(
        "metric", F.when(F.col("metric").isin(*NAMED_SEGMENT_KEYS), "_").otherwise("")
    )
    metrics = metrics.withColumn("metric", column_name)
    metric_names = sorted(
        row.metric for row in metrics.select("metric").distinct().collect()
    )
    return (
        metrics.groupBy(*NAMED_SEGMENT_KEYS)
        .pivot("metric", metric_names)
        .agg(F.max("value"))
    )


def trim_high_rmssd(summary: DataFrame, study: Study) -> DataFrame:
    """Apply a second, upper-tail outlier filter to remove high values masked by more extreme ones in the first pass."""
    return filter_outliers(summary, "rmssd", study.outlier_limit, side="upper")


def analysed_segments(reports: DataFrame, study: Study) -> DataFrame:
    """Return the segments that pass both outlier filters, for use in statistical analysis."""
    return trim_high_rmssd(report_summary(reports, study), study)


def build_wide_heart_table(segments: DataFrame, study: Study) -> DataFrame:
    """Pivot to one row per participant, with RMSSD and heart rate columns for each of the study's trials."""
    return pivot_features(
        segments, ["id"], ["session", "marker"], study.trials, HEART_MEASURES
    )


def build_report_lines(corrected: DataFrame, study: Study) -> DataFrame:
    """Build report lines (``file_name``, ``seq``, ``variable``, ``value``, ``unit``) for each repaired segment."""
    metrics = materialize(
        apply_per_corrected_segment(
            corrected, study, partial(both_domains, spectrum=study.spectrum)
        )
    )
    lines = (
        F.struct(
            F.lit(seq).cast("long").alias("seq"),
            F.lit(metric).alias("variable"),
            F.col(metric).alias("value"),
            F.lit(unit).alias("unit"),
        )
        for seq, (metric, unit) in enumerate(UNITS.items())
    )
    return metrics.select(
        REPORT_FILE.compose().alias("file_name"), F.inline(F.array(*lines))
    )
