"""Jobs that process raw interbeat intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import heartbeats, routines
from vitalspark.operators.groups import filter_matches
from vitalspark.operators.reshape import nest_series, unnest_series
from vitalspark.operators.summaries import approx_percentiles
from vitalspark.plans import beats
from vitalspark.plans.markers import clean_markers, flag_recordings
from vitalspark.runtime import run_concurrently, materialize, materialize_large
from vitalspark.sources.inputs import read_input, read_inputs
from vitalspark.sources.keyed import KeyedTable
from vitalspark.sources.results import Results
from vitalspark.sources.schemas import RAW_SEGMENT_FILE, SHEETS
from vitalspark.study import (
    NAMED_SEGMENT_SERIES,
    RECORDING_KEYS,
    RECORDING_SERIES,
    SEGMENT,
    SEGMENT_SERIES,
    STUDY,
    Study,
)

SUMMARY_SCHEMA = "id string, session string, marker long, rmssd double, meanhr double, marker_name string"
IBI_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "beat_intervals"), read_input(
        spark, data_dir, "task_markers"
    )


def _load_task_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    return beats.segment_beats(*_read_inputs(spark, data_dir)).select(
        *beats.TASK_BEAT_COLUMNS
    )


def hrv_summary(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute RMSSD and heart rate per participant and task segment from the raw beats.

    Short segments and RMSSD outliers are excluded, and artifacts are not repaired. Saves ``hrv_summary``.
    """
    summary = beats.hrv_summary(*_read_inputs(spark, data_dir), study)
    Results(spark, output_dir).save_csv("hrv_summary", summary, order=SEGMENT)
    return summary


def split_beats_by_marker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each recording's beats into task segments. Saves one file per segment under ``beat_segments``."""
    segments = materialize_large(_load_task_beats(spark, data_dir))
    Results(spark, output_dir).save_files(
        "beat_segments", segments, RAW_SEGMENT_FILE.compose(), ["ibi"]
    )
    return segments


def split_beats_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment beats by matching markers on the exact second, to reproduce results that used this method."""
    return beats.segment_beats_by_exact_second(*_read_inputs(spark, data_dir))


def missed_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markers with no matching beat, which exact-second matching silently drops."""
    return beats.find_unmatched_markers(*_read_inputs(spark, data_dir))


def flag_beat_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missed, spurious and premature beats using a threshold derived from each segment's interval differences."""
    flagged = beats.apply_per_task_segment(
        _load_task_beats(spark, data_dir), heartbeats.flag_artifacts
    )
    return flagged.select(
        *RECORDING_KEYS, "seq", "marker", "ibi", "criterion", "is_artifact"
    )


def repair_beat_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace flagged beats using spline interpolation so that artifacts do not inflate variability.

    Saves the intervals and their flags as the table ``repaired_beats``, sorted by segment within each partition.
    """
    repaired = beats.repair_segment_beats(
        _load_task_beats(spark, data_dir)
    ).sortWithinPartitions(*SEGMENT, "seq")
    repaired = repaired.select(
        *RECORDING_KEYS, "seq", "marker", "ibi", "is_artifact", "ibi_repaired"
    )
    return Results(spark, output_dir).save_table("repaired_beats", repaired)


def realign_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each segment's beat count by splitting intervals with missed beats and merging those with spurious beats.

    Unlike spline repair, this preserves the segment's duration, so subsequent beat times do not shift.
    """
    return beats.realign_segment_beats(_load_task_beats(spark, data_dir))


def repaired_hrv_summary(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Segment raw beats, repair artifacts and summarise time- and frequency-domain HRV, excluding outliers."""
    return beats.build_repaired_summary(_load_task_beats(spark, data_dir), study)


def artifact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of repaired beats and the resulting change in RMSSD for each recording."""
    return beats.summarize_repair_effects(_load_task_beats(spark, data_dir))


def rolling_hrv(
    spark: SparkSession, data_dir: str, window_s: int = 30, hop_s: int = 15
) -> DataFrame:
    """Compute RMSSD and heart rate over sliding windows of each recording, ignoring task boundaries."""
    frames = heartbeats.build_beat_frames(
        read_input(spark, data_dir, "beat_intervals"), RECORDING_SERIES
    )
    return heartbeats.compute_rolling_hrv(frames, RECORDING_SERIES, window_s, hop_s)


def hrv_reactivity(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute each segment's heart metrics relative to the recording's baseline, and rank the tasks by heart rate."""
    return beats.compute_heart_reactivity(
        beats.hrv_summary(*_read_inputs(spark, data_dir), study)
    )


def pair_synchrony(spark: SparkSession, data_dir: str, max_lag_s: int = 5) -> DataFrame:
    """Cross-correlate each pair's per-second heart rates to identify lead-lag relationships.

    A positive ``lag_s`` compares the subject's rate at time ``t`` with the partner's at ``t + lag_s``.
    """
    return beats.compute_pair_synchrony(
        read_input(spark, data_dir, "beat_intervals"), max_lag_s
    )


def approx_ibi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort reference ranges as approximate percentiles of the beat intervals per session and task."""
    quantiles = approx_percentiles(
        _load_task_beats(spark, data_dir),
        ["session", "marker_name"],
        "ibi",
        IBI_PERCENTILES,
    )
    return quantiles.select(
        "session", "marker_name", "percent", F.col("n").alias("n_beats"), "ibi"
    )


def pack_beat_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each segment's beats as an ordered array in ``packed_segments``, and return the exploded rows."""
    packed = nest_series(
        beats.segment_beats(*_read_inputs(spark, data_dir)),
        NAMED_SEGMENT_SERIES,
        ["ibi"],
        "beats",
    )
    packed = packed.withColumn("n_beats", F.size("beats").cast("long"))
    stored = Results(spark, output_dir).save_table("packed_segments", packed)
    return unnest_series(stored, "beats").select(
        *SEGMENT, "position", "marker_name", "n_beats", "seq", "ibi"
    )


def map_beat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each segment's linear trend, as an example of applying a custom function with ``map_series``."""
    segments = _load_task_beats(spark, data_dir).select(*SEGMENT, "seq", "ibi")
    trends = routines.map_series(
        segments, SEGMENT_SERIES, routines.linear_trend_routine, routines.TREND_COLUMNS
    )
    return trends.select(
        *RECORDING_KEYS, "seq", "marker", "position", "slope", "residual"
    )


def refresh_hrv_after_recoding(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the HRV summary from newly coded sheets, recomputing only the recoded recordings.

    The ``segment_metrics`` table retains outliers because new segments change the outlier bounds for all segments.
    """
    raw_beats, markers = _read_inputs(spark, data_dir)
    table = KeyedTable(
        Results(spark, output_dir), "segment_metrics", SUMMARY_SCHEMA, RECORDING_KEYS
    )

    def recompute_metrics() -> tuple[DataFrame, DataFrame]:
        new_markers = materialize(
            clean_markers(*read_inputs(spark, data_dir, SHEETS), study.excluded_ids)
        )
        affected_beats = filter_matches(
            raw_beats, new_markers.select(*RECORDING_KEYS).distinct()
        )
        return new_markers, materialize(
            beats.segment_metrics(affected_beats, new_markers, study)
        )

    (new_markers, new_metrics), _ = run_concurrently(
        spark,
        recompute_metrics,
        lambda: table.start_with(
            lambda: materialize(beats.segment_metrics(raw_beats, markers, study))
        ),
    )
    table.replace(new_metrics, units=new_markers)
    return flag_recordings(
        beats.remove_rmssd_outliers(table.read(), study), new_markers, "recoded"
    )
