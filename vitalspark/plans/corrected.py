"""Process beat segments corrected by an external tool and delivered as one file per segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import finite
from vitalspark.operators import heartbeats
from vitalspark.operators.groups import skew_safe_left_join, group_sizes, named
from vitalspark.operators.ranks import with_row_number
from vitalspark.operators.series import apply_per_series
from vitalspark.plans.beats import SegmentTransform, remove_rmssd_outliers
from vitalspark.plans.markers import attach_marker_names
from vitalspark.runtime import materialize
from vitalspark.sources.schemas import CORRECTED_FILE
from vitalspark.study import SEGMENT, SEGMENT_SERIES, Study


def _filter_files_by_min_rows(corrected: DataFrame, study: Study) -> DataFrame:
    """Return keys and row counts of validly named files with at least ``study.min_beats`` rows, including nulls."""
    row_counts = group_sizes(CORRECTED_FILE.candidates(corrected), ["file_name"])
    return materialize(
        CORRECTED_FILE.parse(row_counts.filter(F.col("_rows") >= study.min_beats))
    )


def _rows_of(files: DataFrame, corrected: DataFrame) -> DataFrame:
    joined = skew_safe_left_join(
        CORRECTED_FILE.candidates(corrected), files, ["file_name"]
    ).filter(F.isnotnull("id"))
    return joined.select(*SEGMENT, "seq", finite("ibi").alias("ibi"))


def corrected_segments(corrected: DataFrame, study: Study) -> DataFrame:
    """Return the rows of corrected segments that meet ``study.min_beats``, with keys parsed from their file names."""
    return _rows_of(_filter_files_by_min_rows(corrected, study), corrected)


def apply_per_corrected_segment(
    corrected: DataFrame, study: Study, transform: SegmentTransform
) -> DataFrame:
    """Apply ``transform`` to each segment in ``corrected_segments``."""
    files = _filter_files_by_min_rows(corrected, study)
    return apply_per_series(
        _rows_of(files, corrected), SEGMENT_SERIES, transform, sizes=files
    )


def to_corrected_file_format(repaired: DataFrame) -> DataFrame:
    """Convert ``repair_segment_beats`` output to the external tool's schema: ``file_name``, ``seq``, ``ibi``."""
    numbered_beats = with_row_number(repaired, SEGMENT, ["seq"], "_line")
    return numbered_beats.select(
        *named(
            file_name=CORRECTED_FILE.compose(),
            seq=F.col("_line") - 1,
            ibi=F.col("ibi_repaired"),
        )
    )


def compute_corrected_metrics(corrected: DataFrame, study: Study) -> DataFrame:
    """Compute RMSSD and heart rate per externally corrected segment, excluding outliers."""
    metrics = apply_per_corrected_segment(corrected, study, heartbeats.time_domain)
    return remove_rmssd_outliers(metrics.select(*SEGMENT, "rmssd", "meanhr"), study)


def build_corrected_summary(
    corrected: DataFrame, markers: DataFrame, study: Study
) -> DataFrame:
    """Add task names to the output of ``compute_corrected_metrics``."""
    return attach_marker_names(compute_corrected_metrics(corrected, study), markers)
