"""Jobs that backfill an incremental table by replaying a study's stored input as a stream.

To consume a live stream afterwards, open the same table on the same ``output_dir`` and call its ``follow`` method.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.numbers import floor_div
from vitalspark.plans.exports import CHANNEL, last_time
from vitalspark.sources.inputs import read_input
from vitalspark.sources.results import Results
from vitalspark.streaming import tables
from vitalspark.streaming.feeds import IncrementalTable, replay_as_stream
from vitalspark.study import RECORDING_KEYS, STUDY, Study

# Number of consecutive rows that a replay keeps together in the same micro-batch.
SAMPLES_PER_GROUP = 10_001
BEATS_PER_GROUP = 401
LINES_PER_GROUP = 5


def _replay_series(
    df: DataFrame, rows_per_group: int, table: IncrementalTable
) -> DataFrame:
    return replay_as_stream(
        df.drop("time"), [*RECORDING_KEYS, floor_div("seq", rows_per_group)], table
    )


def stream_ingest_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest export files incrementally and return sample counts, end time and mean value per recording channel."""
    table = tables.IncrementalRecordings(Results(spark, output_dir))
    signals = replay_as_stream(
        read_input(spark, data_dir, "device_exports"), ["path"], table
    )
    return signals.groupBy(*CHANNEL).agg(
        F.count("*").alias("n_samples"),
        F.count_if(F.isnull("value")).alias("n_missing"),
        last_time().alias("last_time"),
        F.avg("value").alias("mean_value"),
    )


def stream_downsample_skin(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the downsampled skin conductance table from a stream of raw samples."""
    table = tables.IncrementalSkinBlocks(Results(spark, output_dir), study)
    return _replay_series(
        read_input(spark, data_dir, "skin_samples"), SAMPLES_PER_GROUP, table
    )


def stream_skin_increase(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the mean skin conductance increase of each task occurrence from a stream of raw samples."""
    table = tables.IncrementalSkinRises(
        Results(spark, output_dir), read_input(spark, data_dir, "task_markers"), study
    )
    return _replay_series(
        read_input(spark, data_dir, "skin_samples"), SAMPLES_PER_GROUP, table
    )


def stream_segment_hrv(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each task segment's RMSSD and heart rate from a stream of beat intervals."""
    table = tables.IncrementalSegmentHrv(
        Results(spark, output_dir), read_input(spark, data_dir, "task_markers"), study
    )
    return _replay_series(
        read_input(spark, data_dir, "beat_intervals"), BEATS_PER_GROUP, table
    )


def stream_pulse_intervals(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Detrend a stream of pulse samples, detect peaks and store the beat intervals."""
    table = tables.IncrementalPulseIntervals(Results(spark, output_dir), study)
    return _replay_series(
        read_input(spark, data_dir, "pulse_samples"), SAMPLES_PER_GROUP, table
    )


def stream_report_upsert(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert metrics into the stored segment table from a stream of report lines."""
    table = tables.IncrementalReportMetrics(
        Results(spark, output_dir), read_input(spark, data_dir, "task_markers")
    )
    lines = read_input(spark, data_dir, "hrv_reports", study)
    return replay_as_stream(
        lines, ["file_name", floor_div("seq", LINES_PER_GROUP)], table
    )
