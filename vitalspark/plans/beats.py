"""Split inter-beat intervals into task segments and compute heart rate variability (HRV) metrics."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import floor_div, heart_rate, pearson_corr
from vitalspark.functions.text import pair_number
from vitalspark.operators import heartbeats
from vitalspark.operators.asof import label_as_of, label_by_exact_second
from vitalspark.operators.differences import with_baseline_reactivity
from vitalspark.operators.frames import FRAME_SLOTS, frame_chunk, pack_mean_frames
from vitalspark.operators.ranks import descending_key, with_row_number
from vitalspark.operators.realignment import realign_intervals
from vitalspark.operators.series import (
    CHUNK,
    Series,
    last_known,
    apply_per_series,
    lag_value,
)
from vitalspark.operators.standardize import filter_outliers
from vitalspark.plans.markers import is_task_start, build_task_events
from vitalspark.runtime import CHUNK_ROWS, materialize, materialize_large, get_row_limit
from vitalspark.study import (
    BASELINE,
    HRV_METRICS,
    NAMED_SEGMENT_KEYS,
    NAMED_SEGMENT_SERIES,
    RECORDING_KEYS,
    RECORDING_SERIES,
    SEGMENT,
    Study,
)

SUMMARY_COLUMNS = (*SEGMENT, "rmssd", "meanhr", "marker_name")
TASK_BEAT_COLUMNS = (*RECORDING_KEYS, "seq", "marker", "marker_name", "time", "ibi")

SegmentTransform = Callable[[DataFrame, Series], DataFrame]


def compute_timed_beats(beats: DataFrame) -> DataFrame:
    """Return the valid beats with ``time`` in whole seconds since the start of the recording."""
    return heartbeats.compute_beat_times(
        heartbeats.build_beat_frames(beats, RECORDING_SERIES), RECORDING_SERIES
    )


def with_markers(timed_beats: DataFrame, markers: DataFrame) -> DataFrame:
    """As-of join timed beats to markers, adding ``marker``, ``marker_name`` and the ``in_task`` flag."""
    return label_as_of(
        timed_beats,
        build_task_events(markers, is_task_start()),
        RECORDING_SERIES,
        "marker",
    )


def label_beats(timed_beats: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the timed beats that fall within a task, labelled with its ``marker`` and ``marker_name``."""
    return with_markers(timed_beats, markers).filter("in_task").drop("in_task")


def segment_beats(beats: DataFrame, markers: DataFrame) -> DataFrame:
    """Assign raw beats to task segments using the latest marker at or before each beat's second."""
    return label_beats(compute_timed_beats(beats), markers)


def segment_beats_by_exact_second(beats: DataFrame, markers: DataFrame) -> DataFrame:
    """Segment beats like ``segment_beats``, but ignore markers with no beat in the same second."""
    labelled = label_by_exact_second(
        compute_timed_beats(beats),
        build_task_events(markers, is_task_start()),
        RECORDING_SERIES,
        "marker",
    )
    return labelled.filter("in_task").select(
        *SEGMENT, "seq", "marker_name", "time", "ibi"
    )


def find_unmatched_markers(beats: DataFrame, markers: DataFrame) -> DataFrame:
    """Return markers with no beat in the same second, adding ``next_beat_s``. Skip recordings without beats."""
    # Negate the minute to reverse the sort order, so a forward fill finds the first beat of a later minute.
    negated_minute = (-floor_div("time", 60)).alias("_minute")
    timed_markers = markers.dropna(subset=["session", "time"]).select(
        "*", negated_minute
    )
    beat_seconds = compute_timed_beats(beats).select(
        *RECORDING_KEYS, negated_minute, "time"
    )
    minute_buckets = materialize(
        beat_seconds.unionByName(
            timed_markers.select(*RECORDING_KEYS, "_minute"), allowMissingColumns=True
        )
        .groupBy(*RECORDING_KEYS, "_minute")
        .agg(F.collect_set("time").alias("_seconds"))
    )
    reversed_series = Series(RECORDING_KEYS, ("_minute",), null_keys=False)
    minute_buckets = reversed_series.with_totals(
        minute_buckets, _most=F.max(F.size("_seconds"))
    ).filter(F.col("_most") > 0)
    minute_buckets = reversed_series.scan(
        minute_buckets, _later=last_known(F.array_min("_seconds"), inclusive=False)
    )

    next_beat = F.coalesce(
        F.array_min(F.filter("_seconds", lambda second: second > F.col("time"))),
        "_later",
    )
    unmatched = timed_markers.join(
        minute_buckets.hint("merge"), [*RECORDING_KEYS, "_minute"]
    )
    unmatched = unmatched.filter(~F.array_contains("_seconds", F.col("time")))
    return unmatched.select(
        *SEGMENT, "time", "marker_name", next_beat.alias("next_beat_s")
    )


def segment_metrics(beats: DataFrame, markers: DataFrame, study: Study) -> DataFrame:
    """Compute RMSSD and heart rate per raw segment with at least ``study.min_beats`` beats, keeping outliers."""
    metrics = heartbeats.compute_rmssd_and_heart_rate(
        segment_beats(beats, markers), NAMED_SEGMENT_SERIES
    )
    return metrics.filter(F.col("n_beats") >= study.min_beats).select(*SUMMARY_COLUMNS)


def remove_rmssd_outliers(metrics: DataFrame, study: Study) -> DataFrame:
    """Drop segments whose RMSSD is an outlier, pooling all participants and sessions."""
    return filter_outliers(materialize(metrics), "rmssd", study.outlier_limit)


def hrv_summary(beats: DataFrame, markers: DataFrame, study: Study) -> DataFrame:
    """Compute RMSSD and heart rate per task segment from raw beats, excluding outliers."""
    return remove_rmssd_outliers(segment_metrics(beats, markers, study), study)


def compute_heart_reactivity(summary: DataFrame) -> DataFrame:
    """Subtract the latest preceding baseline from each segment's metrics and rank segments by heart rate."""

    def subtract_baseline(rows: DataFrame, series: Series) -> DataFrame:
        is_baseline = F.col("marker_name") == BASELINE
        return with_baseline_reactivity(
            rows, series, is_baseline, rmssd_reactivity="rmssd", hr_reactivity="meanhr"
        )

    reactivity = apply_per_series(
        summary, Series(RECORDING_KEYS, ("marker",)), subtract_baseline
    )
    return with_row_number(
        reactivity, RECORDING_KEYS, [descending_key("meanhr"), "marker"], "hr_rank"
    ).select(
        *NAMED_SEGMENT_KEYS,
        F.col("baseline.marker").alias("baseline_marker"),
        "rmssd_reactivity",
        "hr_reactivity",
        F.col("hr_rank").cast("int"),
    )


def compute_pair_synchrony(beats: DataFrame, max_lag_s: int) -> DataFrame:
    """Cross-correlate subject and partner heart rates per pair, session and lag.

    The correlation ``r`` is computed over the ``n_seconds`` in which both have a plausible beat.

    Per-second values are packed into frames, and each subject frame is replicated to every partner frame within the
    lag range. Lags are exploded only after frames are matched, and each chunk is aggregated before the next shuffle.
    """
    is_subject, is_partner = (F.col("id").rlike(rf"^[0-9]+{role}\z") for role in "SM")
    max_abs_lag = abs(max_lag_s)
    plausible_beats = compute_timed_beats(beats).filter(
        F.col("ibi").between(*heartbeats.PLAUSIBLE_IBI_MS)
    )
    # Shift the subject's times back by the maximum lag so that all offsets to the partner are non-negative.
    shifted_beats = plausible_beats.withColumn(
        "seq",
        F.col("time") - F.when(F.col("id").endswith("S"), max_abs_lag).otherwise(0),
    )
    frame_offsets = F.sequence(
        F.lit(0),
        F.when(is_subject, math.ceil(2 * max_abs_lag / FRAME_SLOTS)).when(
            is_partner, 0
        ),
    )
    frames = pack_mean_frames(shifted_beats, RECORDING_KEYS, "ibi").withColumn(
        "_ahead", F.explode(frame_offsets)
    )
    frames = frames.withColumns(
        {"pair": pair_number("id"), "frame": F.col("frame") + F.col("_ahead")}
    )

    partition_keys = ["pair", "session", CHUNK]
    ibi = F.col("ibi")
    frames = frames.withColumn(CHUNK, frame_chunk(frames)).repartition(*partition_keys)
    paired_frames = frames.groupBy(*partition_keys, "frame").agg(
        F.collect_list(F.when(is_subject, F.struct("_ahead", ibi))).alias("_subject"),
        F.first(F.when(is_partner, ibi), ignorenulls=True).alias("_partner"),
    )
    lagged = paired_frames.select("pair", "session", "_partner", F.inline("_subject"))
    lagged = lagged.select("*", F.posexplode(ibi).alias("_slot", "_own")).filter(
        F.isnotnull("_own")
    )
    lagged = lagged.withColumn(
        "lag_s", F.explode(F.sequence(F.lit(-max_abs_lag), F.lit(max_abs_lag)))
    )
    partner_ibi = F.get(
        "_partner",
        F.col("_slot") + F.col("lag_s") + max_abs_lag - FRAME_SLOTS * F.col("_ahead"),
    )
    paired_rates = lagged.filter(partner_ibi.isNotNull()).withColumns(
        {"S": heart_rate("_own"), "M": heart_rate(partner_ibi)}
    )
    return paired_rates.groupBy("pair", "session", "lag_s").agg(
        F.count("*").alias("n_seconds"), pearson_corr("S", "M").alias("r")
    )


def apply_per_task_segment(
    segments: DataFrame, transform: SegmentTransform
) -> DataFrame:
    """Apply ``transform`` to each segment returned by ``segment_beats``."""
    return apply_per_series(
        materialize_large(segments.drop(CHUNK, "time")), NAMED_SEGMENT_SERIES, transform
    )


def _flag_and_repair(rows: DataFrame, series: Series) -> DataFrame:
    return heartbeats.repair_artifacts(
        heartbeats.flag_artifacts(rows, series).drop("criterion"), series
    )


def repair_segment_beats(segments: DataFrame) -> DataFrame:
    """Flag and repair artifacts in each task segment, adding ``is_artifact`` and ``ibi_repaired``."""
    return apply_per_task_segment(segments, _flag_and_repair)


def realign_segment_beats(segments: DataFrame) -> DataFrame:
    """Split and merge each segment's positive intervals to maximise beat regularity, preserving total duration."""
    positive_intervals = materialize_large(
        segments.filter(F.col("ibi") > 0).select(*SEGMENT, "seq", "ibi")
    )
    series = Series(SEGMENT, null_keys=False)
    return apply_per_series(
        positive_intervals,
        series,
        realign_intervals,
        max_rows=4 * get_row_limit(segments, CHUNK_ROWS),
    )


def build_repaired_summary(segments: DataFrame, study: Study) -> DataFrame:
    """Compute time- and frequency-domain HRV metrics after repair, excluding short segments and outliers."""

    def compute_repaired_metrics(rows: DataFrame, series: Series) -> DataFrame:
        rows = (
            series.with_totals(rows, _beats=F.count("*"))
            .filter(F.col("_beats") >= study.min_beats)
            .drop("_beats")
        )
        repaired = materialize_large(
            _flag_and_repair(rows, series)
            .drop("ibi")
            .withColumnRenamed("ibi_repaired", "ibi")
        )
        return heartbeats.both_domains(
            repaired, series, study.spectrum, n_repaired=F.count_if("is_artifact")
        )

    metrics = apply_per_task_segment(segments, compute_repaired_metrics).filter(
        F.col("n_beats") >= study.min_beats
    )
    return remove_rmssd_outliers(
        metrics.select(*NAMED_SEGMENT_KEYS, "n_beats", "n_repaired", *HRV_METRICS),
        study,
    )


def summarize_repair_effects(segments: DataFrame) -> DataFrame:
    """Count artifacts per recording and compute RMSSD across its task segments before and after repair."""

    def repair_and_lag(rows: DataFrame, series: Series) -> DataFrame:
        return series.scan(
            _flag_and_repair(rows, series),
            _raw=lag_value("ibi"),
            _repaired=lag_value("ibi_repaired"),
        )

    n_beats = F.count("*")
    n_artifacts = F.count_if("is_artifact")
    return (
        apply_per_task_segment(segments, repair_and_lag)
        .groupBy(*RECORDING_KEYS)
        .agg(
            F.count_if(F.isnull("_raw")).alias("n_segments"),
            n_beats.alias("n_beats"),
            n_artifacts.alias("n_artifacts"),
            (n_artifacts / n_beats).alias("artifact_share"),
            heartbeats.root_mean_square(F.col("ibi") - F.col("_raw")).alias(
                "rmssd_raw"
            ),
            heartbeats.root_mean_square(
                F.col("ibi_repaired") - F.col("_repaired")
            ).alias("rmssd_repaired"),
        )
    )
