"""Data quality checks to run on raw recordings before processing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.frames import (
    pack_chunked_frames,
    count_samples,
    running_count,
    last_valid_value,
    scan_frames,
)
from vitalspark.operators.groups import named
from vitalspark.operators.summaries import count_by
from vitalspark.operators.tables import union_sources
from vitalspark.sources.schemas import FileNameTemplate
from vitalspark.study import RECORDING_KEYS, RECORDING_SERIES


def summarize_signal_faults(samples: DataFrame) -> DataFrame:
    """Summarize duplicates, missing values, the longest dropout, clock faults and the value range per recording."""
    is_missing = F.isnull("value")
    columns = ["time", "value"]
    running_aggs = {
        "_good_so_far": running_count("value"),
        "_time_before": last_valid_value("time", inclusive=False),
    }
    scanned = scan_frames(
        pack_chunked_frames(samples, RECORDING_SERIES, columns),
        RECORDING_SERIES,
        columns,
        **running_aggs,
    )
    # Gaps and islands: missing samples in the same dropout share the same running count of non-null samples.
    run_stats = scanned.groupBy(
        *RECORDING_KEYS, F.when(is_missing, F.col("_good_so_far"))
    ).agg(
        *named(
            _missing=F.count_if(is_missing),
            _faults=F.count_if(F.col("time") <= F.col("_time_before")),
        ),
        *named(_min=F.min("value"), _max=F.max("value")),
    )
    faults = run_stats.groupBy(*RECORDING_KEYS).agg(
        *named(
            n_missing=F.sum("_missing"),
            longest_dropout=F.max("_missing"),
            n_clock_faults=F.sum("_faults"),
        ),
        *named(min_value=F.min("_min"), max_value=F.max("_max")),
    )
    return count_samples(samples, RECORDING_KEYS).join(faults, list(RECORDING_KEYS))


def count_samples_per_recording(samples: DataFrame) -> DataFrame:
    """Count the distinct sample positions per recording as ``n``."""
    return count_samples(samples, RECORDING_KEYS).select(
        *RECORDING_KEYS, F.col("n_samples").alias("n")
    )


def count_files_per_recording(
    lines: DataFrame, template: FileNameTemplate
) -> DataFrame:
    """Count the files whose names match ``template`` per recording as ``n``."""
    return count_by(
        template.parse(lines.select("file_name").distinct()), RECORDING_KEYS
    )


def join_recording_counts(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Combine counts into one row per recording found in any source, with a column per source; missing counts are 0."""
    totals = (
        F.sum(F.when(F.col("_source") == name, F.col("n")).otherwise(0)).alias(name)
        for name in counts
    )
    return union_sources("_source", counts).groupBy(*RECORDING_KEYS).agg(*totals)
