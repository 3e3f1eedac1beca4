"""Beat timing, artifact correction and heart rate variability for inter-beat intervals (``ibi``, in milliseconds)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import finite, heart_rate, round_seconds
from vitalspark.operators.differences import (
    merge_diff_summaries,
    squared,
    summarize_chunk_diffs,
    with_successive_diff,
)
from vitalspark.operators.frames import (
    pack_chunked_frames,
    last_valid_value,
    scan_frames,
    total_so_far,
)
from vitalspark.operators.groups import named, null_safe_join
from vitalspark.operators.ranks import with_quantiles
from vitalspark.operators.series import (
    Series,
    first_non_null,
    lead_value,
    lag_value,
    running_sum,
)
from vitalspark.operators.spectra import Spectrum, compute_band_powers
from vitalspark.operators.splines import fill_by_spline, resample_by_spline
from vitalspark.runtime import materialize_large

# From Berntson, Quigley, Jang and Boysen (1990), in quartile deviations of the beat-to-beat differences:
# the maximum expected difference between true beats, and how far the shortest true beat falls below the median.
MAX_EXPECTED_DIFF_FACTOR = 3.32
MIN_ARTIFACT_DIFF_FACTOR = 2.9
# Physiologically plausible interval range: 200 down to 30 beats per minute.
PLAUSIBLE_IBI_MS = (300, 2_000)


def root_mean_square(diff: Column) -> Column:
    """Return the root mean square aggregate, which is RMSSD when applied to successive differences."""
    return F.sqrt(F.avg(squared(diff)))


def build_beat_frames(beats: DataFrame, series: Series) -> DataFrame:
    """Pack beats into frames, dropping duplicates and non-finite intervals."""
    return pack_chunked_frames(beats.filter(finite("ibi").isNotNull()), series, ["ibi"])


def compute_beat_times(frames: DataFrame, series: Series) -> DataFrame:
    """Explode ``build_beat_frames`` output and add ``time``, the inclusive running interval sum in whole seconds."""
    elapsed = scan_frames(frames, series, ["ibi"], time=total_so_far("ibi"))
    return elapsed.withColumn("time", round_seconds(F.col("time") / 1000))


def compute_partial_beat_stats(beats: DataFrame, series: Series) -> DataFrame:
    """Compute partial aggregates for ``merge_partial_beat_stats``, one row per series and chunk."""
    return summarize_chunk_diffs(beats, series, "ibi", squared)


def merge_partial_beat_stats(
    partial_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates into ``n_beats``, ``rmssd`` and ``meanhr`` per series."""
    return merge_diff_summaries(partial_stats, keys, squared).select(
        *keys,
        F.col("n_values").alias("n_beats"),
        F.sqrt("mean_term").alias("rmssd"),
        heart_rate("mean_value").alias("meanhr"),
    )


def compute_rmssd_and_heart_rate(beats: DataFrame, series: Series) -> DataFrame:
    """Compute ``n_beats``, ``rmssd`` and ``meanhr`` per series in a single pass over the beats."""
    return merge_partial_beat_stats(
        compute_partial_beat_stats(beats, series), series.keys
    )


def time_domain(beats: DataFrame, series: Series, **extra: Column) -> DataFrame:
    """Compute ``n_beats``, ``rmssd``, ``meanhr``, ``sdnn``, ``recordingtime_s`` and any extra aggregates per series.

    ``meanhr`` is the rate at the mean interval, not the mean of the beat-by-beat rates.
    """
    metrics = named(
        n_beats=F.count("ibi"),
        **extra,
        rmssd=root_mean_square(F.col("step")),
        meanhr=heart_rate(F.avg("ibi")),
        sdnn=F.stddev_samp("ibi"),
        recordingtime_s=F.sum("ibi") / 1000,
    )
    return (
        with_successive_diff(beats, series, "ibi").groupBy(*series.keys).agg(*metrics)
    )


def resample_intervals(beats: DataFrame, series: Series, hz: float) -> DataFrame:
    """Resample positive intervals uniformly from the first beat to the last, as ``point``, ``time`` and ``ibi``."""
    timed_beats = series.scan(
        beats.filter(F.col("ibi") > 0),
        moment=running_sum("ibi"),
        origin=first_non_null("ibi"),
    )
    grid = resample_by_spline(timed_beats, series, "moment", "ibi", "origin", 1000 / hz)
    return grid.select(
        *series.keys, "point", (F.col("moment") / 1000).alias("time"), "ibi"
    )


def _with_band_powers(
    summary: DataFrame, beats: DataFrame, series: Series, spectrum: Spectrum
) -> DataFrame:
    powers = compute_band_powers(
        resample_intervals(beats, series, spectrum.hz), series.keys, "ibi", spectrum
    )
    return null_safe_join(summary, powers.hint("merge"), series.keys, "left").fillna(
        0, ["n_windows"]
    )


def frequency_domain(beats: DataFrame, series: Series, spectrum: Spectrum) -> DataFrame:
    """Compute ``n_windows`` and band powers per series. Powers are null for series with no complete window."""
    return _with_band_powers(
        beats.select(*series.keys).distinct(), beats, series, spectrum
    )


def both_domains(
    beats: DataFrame, series: Series, spectrum: Spectrum, **extra: Column
) -> DataFrame:
    """Compute the ``time_domain`` and ``frequency_domain`` metrics as one row per series."""
    return _with_band_powers(
        time_domain(beats, series, **extra), beats, series, spectrum
    )


def flag_artifacts(beats: DataFrame, series: Series) -> DataFrame:
    """Flag missed, spurious and premature beats, adding ``is_artifact`` and the per-series ``criterion``.

    The criterion is the midpoint of the maximum expected difference between true beats and the minimum artifact
    difference. A beat is flagged if it differs from both the median and an adjacent beat by more than the criterion.
    """
    ibi = F.col("ibi")
    rows = series.scan(beats, _before=lag_value("ibi"), _after=lead_value("ibi"))
    rows = rows.withColumn("_step", ibi - F.col("_before"))
    if not series.whole:
        rows = materialize_large(rows)
    rows = with_quantiles(rows, series, "_step", {"_q1": 0.25, "_q3": 0.75})
    rows = with_quantiles(rows, series, "ibi", {"_median": 0.5})

    quartile_deviation = (F.col("_q3") - F.col("_q1")) / 2
    min_artifact_diff = (
        F.col("_median") - MIN_ARTIFACT_DIFF_FACTOR * quartile_deviation
    ) / 3
    criterion = (MAX_EXPECTED_DIFF_FACTOR * quartile_deviation + min_artifact_diff) / 2
    max_adjacent_diff = F.greatest(F.abs("_step"), F.abs(ibi - F.col("_after")))
    is_outlier = (F.abs(ibi - F.col("_median")) > criterion) & (
        max_adjacent_diff > criterion
    )
    flagged = rows.withColumns(
        {"criterion": criterion, "is_artifact": F.coalesce(is_outlier, F.lit(False))}
    )
    return flagged.drop("_before", "_after", "_step", "_q1", "_q3", "_median")


def repair_artifacts(flagged: DataFrame, series: Series) -> DataFrame:
    """Add ``ibi_repaired``, which keeps valid intervals and replaces flagged ones by spline interpolation."""
    valid_ibi = F.when(~F.col("is_artifact"), F.col("ibi"))
    return fill_by_spline(
        flagged.withColumn("ibi_repaired", valid_ibi), series, "seq", "ibi_repaired"
    )


def compute_rolling_hrv(
    frames: DataFrame, series: Series, window_s: int = 30, hop_s: int = 15
) -> DataFrame:
    """Compute ``n_beats``, ``meanhr`` and ``rmssd`` over sliding windows starting every ``hop_s`` seconds from 0.

    Expects frames from ``build_beat_frames``. A difference is included only if both of its beats are in the window.
    """
    preceding_aggregates = {
        "_before_at": total_so_far("ibi", inclusive=False),
        "_before": last_valid_value("ibi", inclusive=False),
    }
    timed_beats = scan_frames(
        frames, series, ["ibi"], **preceding_aggregates
    ).withColumn("_at", F.col("_before_at") + F.col("ibi"))
    hop_offset = F.explode(F.sequence(F.lit(0), F.lit((window_s - 1) // hop_s)))
    start = F.col("window_start_s")

    def is_in_window(time_column: str) -> Column:
        return (F.col(time_column) / 1000 >= start) & (
            F.col(time_column) / 1000 < start + window_s
        )

    window_index = F.floor(F.col("_at") / 1000 / hop_s) - F.col("_back")
    windowed = (
        timed_beats.withColumn("_back", hop_offset)
        .withColumn("window_start_s", F.try_multiply(window_index, F.lit(hop_s)))
        .filter((start >= 0) & is_in_window("_at"))
    )
    return windowed.groupBy(*series.keys, "window_start_s").agg(
        F.count("*").alias("n_beats"),
        heart_rate(F.avg("ibi")).alias("meanhr"),
        root_mean_square(
            F.when(is_in_window("_before_at"), F.col("ibi") - F.col("_before"))
        ).alias("rmssd"),
    )
