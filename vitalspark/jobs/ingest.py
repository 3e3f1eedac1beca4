"""Jobs that ingest recorder exports and run data quality checks on the raw recordings."""

from pyspark.sql import DataFrame, SparkSession

from vitalspark.operators.frames import pack_chunked_frames, explode_frames
from vitalspark.operators.summaries import approx_boxplot_stats, count_by
from vitalspark.operators.tables import drop_missing, union_sources
from vitalspark.plans import exports, quality
from vitalspark.runtime import run_concurrently, materialize_large
from vitalspark.sources.files import name_matches
from vitalspark.sources.inputs import read_input
from vitalspark.sources.recorder import list_exports, read_exports
from vitalspark.sources.results import Results
from vitalspark.sources.schemas import CHANNEL_FILE, CORRECTED_FILE, REPORT_FILE
from vitalspark.study import RECORDING_KEYS, RECORDING_SERIES, STUDY, Study

CHANNEL_TABLES = {"pulse": "pulse_samples", "skin": "skin_samples"}


def export_manifest(spark: SparkSession, data_dir: str, pattern: str = "") -> DataFrame:
    """List the recorder's export files with their ingestion status and the keys parsed from their names.

    The source may be a table or the ``device_exports`` directory tree. ``pattern`` filters to file names that
    contain a match. It does not affect status, because files are ranked before the filter is applied.
    """
    manifest = exports.classify_exports(list_exports(spark, data_dir)).filter(
        name_matches(pattern)
    )
    return manifest.select(
        "path", *exports.PATH_KEYS, "status", "n_bytes", "modified_at"
    )


def ingest_recordings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the recorder's CSV and TSV exports into a common schema, concatenating multi-part recordings.

    Saves each recording as a headerless file under ``recordings``, and lists rejected files and lines in
    ``export_rejects``.
    """
    samples, manifest = read_exports(spark, data_dir)
    recordings = exports.concatenate_pieces(samples, manifest)
    store = Results(spark, output_dir)
    run_concurrently(
        spark,
        lambda: store.save_files(
            "recordings", recordings, CHANNEL_FILE.compose(), ["time", "value"], na=""
        ),
        lambda: store.save_csv(
            "export_rejects", exports.export_rejects(samples, manifest), na=""
        ),
    )
    return recordings


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export files and malformed lines rejected during ingestion, with the reason for each."""
    return exports.export_rejects(*read_exports(spark, data_dir))


def signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every raw recording for duplicate rows, dropouts, clock faults and sensor failure."""
    faults = {
        channel: quality.summarize_signal_faults(read_input(spark, data_dir, name))
        for channel, name in CHANNEL_TABLES.items()
    }
    return union_sources("channel", faults)


def approx_signal_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box plot statistics for each raw recording using a bounded-size quantile sketch."""
    raw_samples = {
        channel: read_input(spark, data_dir, name)
        for channel, name in CHANNEL_TABLES.items()
    }
    # Co-locate frames by chunk to reduce the number of partial sketches per recording.
    frames = {
        channel: pack_chunked_frames(df, RECORDING_SERIES, ["value"])
        for channel, df in raw_samples.items()
    }
    samples = explode_frames(
        materialize_large(union_sources("channel", frames)), ["value"]
    )
    return approx_boxplot_stats(samples, ["channel", *RECORDING_KEYS], "value")


def recording_coverage(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Report which inputs contain each recording, to find signals without markers and markers without data."""

    def load_input(name: str) -> DataFrame:
        return read_input(spark, data_dir, name, study)

    counts = {
        "n_pulse": quality.count_samples_per_recording(load_input("pulse_samples")),
        "n_skin": quality.count_samples_per_recording(load_input("skin_samples")),
        "n_beats": quality.count_samples_per_recording(load_input("beat_intervals")),
        "n_corrected_files": quality.count_files_per_recording(
            load_input("corrected_beats"), CORRECTED_FILE
        ),
        "n_report_files": quality.count_files_per_recording(
            load_input("hrv_reports"), REPORT_FILE
        ),
        "n_markers": count_by(
            drop_missing(load_input("task_markers"), ["session"]), RECORDING_KEYS
        ),
    }
    return quality.join_recording_counts(counts)
