"""Detect heartbeats in a drift-corrected pulse waveform.

A *run* is a maximal sequence of consecutive samples above the threshold, and its peak is the first
occurrence of its maximum. Runs are detected per chunk; only those at a chunk boundary are
compared with runs in adjacent chunks.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.operators.groups import named
from vitalspark.operators.series import (
    CHUNK,
    Series,
    first_non_null,
    apply_per_series,
    lag_value,
    row_index,
)
from vitalspark.runtime import materialize

# Heights within this tolerance are treated as equal, so rounding error in the moving mean cannot shift or add a peak.
TOLERANCE = 1e-9

PEAK_CANDIDATES_SCHEMA = "array<struct<seq: long, height: double>>"


def find_runs_above_threshold(
    waveform: DataFrame,
    series: Series,
    threshold: Column | float,
    column: str = "corrected",
) -> DataFrame:
    """Return one row per run and chunk, with ``first_seq``, ``last_seq`` and the peak candidates in ``top``."""
    seq = F.col("seq")
    height = F.col(column)
    window = series.window
    # Only a local maximum can be a peak, so the run's other samples need not be collected.
    is_not_rising = (F.lag(seq).over(window) == seq - 1) & (
        F.lag(height).over(window) >= height
    )
    next_is_higher = (F.lead(seq).over(window) == seq + 1) & (
        F.lead(height).over(window) - height >= TOLERANCE
    )
    candidate = F.when(is_not_rising | next_is_higher, None).otherwise(
        F.struct(seq, height.alias("height"))
    )
    return (
        series.chunked(waveform)
        .filter(height - threshold >= TOLERANCE)
        .withColumns({"_run": seq - F.row_number().over(window), "_crest": candidate})
        .groupBy(*series.partition, "_run")
        .agg(
            *named(
                first_seq=F.min(seq),
                last_seq=F.max(seq),
                top=F.collect_list("_crest"),
                _highest=F.max(height),
            )
        )
        .withColumn("top", _filter_peak_candidates("top", "_highest"))
        .drop("_run", "_highest")
    )


def _filter_peak_candidates(candidates_column: str, max_height_column: str) -> Column:
    """Keep candidates within tolerance of the maximum, dropping any that are no higher than an earlier one.

    Ties resolve to the earliest sample, so the dropped candidates can never be the peak.
    """

    def append_if_higher(acc: Column, candidate: Column) -> Column:
        is_dominated = candidate.height <= F.try_element_at(acc, F.lit(-1)).height
        is_below_max = F.col(max_height_column) - candidate.height >= TOLERANCE
        return F.when(is_dominated | is_below_max, acc).otherwise(
            F.array_append(acc, candidate)
        )

    filtered = F.aggregate(
        F.sort_array(candidates_column),
        F.array().cast(PEAK_CANDIDATES_SCHEMA),
        append_if_higher,
    )
    return F.when(F.size(candidates_column) > 1, filtered).otherwise(
        F.col(candidates_column)
    )


def find_run_peaks(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs that span chunk boundaries and return one row per run with its peak's ``seq`` and ``height``."""
    chunk_window = Window.partitionBy(*keys, CHUNK).orderBy("first_seq")
    is_interior = (
        F.lag("first_seq").over(chunk_window).isNotNull()
        & F.lead("first_seq").over(chunk_window).isNotNull()
    )
    # Interior runs are complete and stay partitioned by chunk. First and last runs share a partition for merging.
    bucketed_runs = runs.withColumn("_lane", F.when(is_interior, F.col(CHUNK)))

    bucket_window = Window.partitionBy(*keys, "_lane").orderBy("first_seq")
    is_continuation = (
        F.lag("last_seq").over(bucket_window).eqNullSafe(F.col("first_seq") - 1)
    )
    run_start = F.max("_start").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged_runs = (
        bucketed_runs.withColumn("_start", F.when(~is_continuation, F.col("first_seq")))
        .withColumn("_start", run_start)
        .groupBy(*keys, "_lane", "_start")
        .agg(F.flatten(F.collect_list("top")).alias("top"))
        .withColumn("_highest", F.array_max("top.height"))
    )
    peak = F.array_min(
        F.filter("top", lambda sample: F.col("_highest") - sample.height < TOLERANCE)
    )
    return merged_runs.select(*keys, peak.alias("_peak")).select(*keys, "_peak.*")


def number_peaks(peaks: DataFrame, keys: Sequence[str], hz: int) -> DataFrame:
    """Add a zero-based ``peak_no``, ``time`` and ``since_first`` in seconds, and the ``ibi`` from the previous peak."""

    def add_window_columns(df: DataFrame, series: Series) -> DataFrame:
        return series.scan(
            df,
            peak_no=row_index(),
            _before=lag_value("seq"),
            _first=first_non_null("seq"),
        )

    seq = F.col("seq")
    time_columns = {
        "time": seq / hz,
        "since_first": (seq - F.col("_first")) / hz,
        "ibi": (seq - F.col("_before")) * 1e3 / hz,
    }
    return (
        apply_per_series(materialize(peaks), Series(tuple(keys)), add_window_columns)
        .withColumns(time_columns)
        .drop("_before", "_first")
    )


def detect_peaks(
    waveform: DataFrame,
    series: Series,
    threshold: Column | float,
    hz: int,
    column: str = "corrected",
) -> DataFrame:
    """Return one peak per run above ``threshold``, with ``seq``, ``height`` and the columns of ``number_peaks``."""
    runs = find_runs_above_threshold(
        waveform, replace(series, whole=False), threshold, column
    )
    return number_peaks(find_run_peaks(runs, series.keys), series.keys, hz)


def compute_peak_intervals(peaks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert numbered peaks to intervals with a zero-based ``seq``, the end peak's ``peak_time``, and ``ibi``."""
    end_peaks = peaks.filter(F.col("peak_no") > 0)
    return end_peaks.select(
        *keys,
        (F.col("peak_no") - 1).alias("seq"),
        F.col("time").alias("peak_time"),
        "ibi"
    )


def split_boundary_runs(
    runs: DataFrame, keys: Sequence[str], hz: int
) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``find_runs_above_threshold`` into interior intervals and boundary runs.

    The first result holds each ``ibi`` between a chunk's interior peaks, with the end peak's ``seq``. The second
    holds each chunk's first two and last two runs, whose intervals depend on other chunks.
    """
    chunk_window = Window.partitionBy(*keys, CHUNK)
    ordered_window = chunk_window.orderBy("first_seq")
    peak_seq = F.array_min("top.seq")
    numbered_runs = runs.withColumns(
        {
            "_place": F.row_number().over(ordered_window),
            "_runs": F.count("*").over(chunk_window),
        }
    )
    intervals = numbered_runs.withColumns(
        {
            "seq": peak_seq,
            "ibi": (peak_seq - F.lag(peak_seq).over(ordered_window)) * 1e3 / hz,
        }
    )
    boundary_runs = numbered_runs.filter("_place <= 2 OR _place >= _runs - 1").select(
        runs.columns
    )
    return (
        intervals.filter("_place > 2 AND _place < _runs").select(
            *keys, CHUNK, "seq", "ibi"
        ),
        boundary_runs,
    )


def merge_boundary_runs(
    interior_intervals: DataFrame,
    boundary_runs: DataFrame,
    keys: Sequence[str],
    hz: int,
) -> DataFrame:
    """Merge both outputs of ``split_boundary_runs`` into the ``compute_peak_intervals`` result for each recording."""
    boundary_intervals = (
        number_peaks(find_run_peaks(boundary_runs, keys), keys, hz)
        .filter("peak_no > 0")
        .select(*keys, "seq", "ibi")
    )
    # In the boundary runs, a chunk's first and last interior peaks appear adjacent. The shorter, stored ibi is correct.
    intervals = (
        boundary_intervals.unionByName(interior_intervals.drop(CHUNK))
        .groupBy(*keys, "seq")
        .agg(F.min("ibi").alias("ibi"))
    )
    numbered = Series(tuple(keys)).scan(intervals, _number=row_index())
    return numbered.select(
        *keys,
        F.col("_number").alias("seq"),
        (F.col("seq") / hz).alias("peak_time"),
        "ibi"
    )
