"""Read recorder exports from the ``device_exports`` folder tree or the archive table of the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark import filesystem
from vitalspark.operators.groups import flag_matches
from vitalspark.operators.tables import union_sources
from vitalspark.plans.exports import (
    EXPORT_PATH_PATTERN,
    FORMATS,
    classify_exports,
    parse_contents,
    parse_lines,
    concatenate_pieces,
)
from vitalspark.runtime import (
    run_concurrently,
    materialize,
    materialize_large,
    new_scratch_folder,
    get_shuffle_partitions,
)
from vitalspark.sources.files import list_files, with_file_order
from vitalspark.sources.inputs import has_table, read_combined_signal, read_input
from vitalspark.sources.schemas import SCHEMAS
from vitalspark.sources.sinks import copy_folder, write_text_blocks

EXPORTS = "device_exports"
# Optional second archive with the same schema, containing whole-session exports.
SESSION_EXPORTS = "session_exports"
COMBINED_ECG = "ecg_samples.csv"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
MAX_WHOLE_FILE_BYTES = 2 * 1024 * 1024


def list_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all export files with their ``path``, ``n_bytes`` and ``modified_at``."""
    if not has_table(spark, data_dir, EXPORTS):
        return list_files(spark, f"{data_dir}/{EXPORTS}")
    archive_df = read_input(spark, data_dir, EXPORTS)
    return archive_df.select(
        "path", F.octet_length("content").cast("long").alias("n_bytes"), "modified_at"
    )


def _resolve_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the folder of ``csv`` and ``tsv`` exports, extracting the archive table to a scratch folder if present."""
    if not has_table(spark, data_dir, EXPORTS):
        return f"{data_dir}/{EXPORTS}"
    archive_df = read_input(spark, data_dir, EXPORTS).filter(
        F.col("path").rlike(EXPORT_PATH_PATTERN)
    )
    folder = new_scratch_folder(spark, "exports")
    write_text_blocks(
        archive_df.withColumns(
            {"name": F.col("path"), "block": F.lit(0), "text": F.col("content")}
        ),
        folder,
    )
    return folder


def _decode_contents(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.substring_index("path", "/", -2).alias("path"),
        F.col("content").cast("string"),
    )


def _read_samples(
    spark: SparkSession, root: str, max_whole_file_bytes: int, glob: str = "*.txt"
) -> DataFrame:
    folders = [
        f"{root}/{name}"
        for name in FORMATS
        if filesystem.exists(spark, f"{root}/{name}")
    ]
    files_df = (
        spark.read.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .load(folders, pathGlobFilter=glob)
    )
    is_small = F.col("length") <= max_whole_file_bytes
    # Coalesce, or Spark's multi-megabyte file open cost would create a task and an output file per few dozen inputs.
    n_tasks = get_shuffle_partitions(files_df)
    samples_df = parse_contents(
        _decode_contents(files_df.filter(is_small)).coalesce(n_tasks), all_small=True
    )
    if not files_df.filter(~is_small).select("length").coalesce(n_tasks).isEmpty():
        text_df = spark.read.schema("line string").text(folders, pathGlobFilter=glob)
        lines_df = with_file_order(
            text_df.filter(F.col("_metadata.file_size") > max_whole_file_bytes), depth=2
        )
        numbered_df = lines_df.select(
            F.col("file_name").alias("path"),
            (F.col("seq") + 1).alias("line_no"),
            "line",
        )
        samples_df = samples_df.unionByName(parse_lines(numbered_df))
    return materialize_large(samples_df)


def read_exports(
    spark: SparkSession, data_dir: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Read all export files and return their samples and the file manifest.

    Files up to ``max_whole_file_bytes`` are read whole. Larger files are read line by line in parallel splits.
    """
    samples_df, manifest_df = run_concurrently(
        spark,
        lambda: _read_samples(
            spark, _resolve_export_folder(spark, data_dir), max_whole_file_bytes
        ),
        lambda: materialize(
            classify_exports(list_exports(spark, data_dir).select("path"))
        ),
    )
    return samples_df, manifest_df


def read_channel(spark: SparkSession, data_dir: str, measurement: str) -> DataFrame:
    """Read the standardized recordings of one measurement, such as ``ECG``, without parsing the other files."""
    if has_table(spark, data_dir, EXPORTS):
        files_df = read_input(spark, data_dir, EXPORTS).filter(
            F.col("path").contains(f"_{measurement}")
        )
        samples_df = materialize_large(parse_contents(files_df))
    else:
        samples_df = _read_samples(
            spark,
            f"{data_dir}/{EXPORTS}",
            MAX_WHOLE_FILE_BYTES,
            glob=f"*_{measurement}*.txt",
        )
    manifest_df = classify_exports(list_exports(spark, data_dir).select("path"))
    return concatenate_pieces(
        samples_df, manifest_df.filter(F.col("measurement") == measurement)
    ).drop("measurement")


def read_ecg(
    spark: SparkSession, data_dir: str, combined_csv: str | None = None
) -> DataFrame:
    """Read ECG samples from a combined CSV if one is given or exists in ``data_dir``, otherwise from the exports."""
    path = combined_csv or f"{data_dir}/{COMBINED_ECG}"
    if combined_csv or filesystem.exists(spark, path):
        return read_combined_signal(spark, path).dropna(subset=["id", "session"])
    return read_channel(spark, data_dir, "ECG")


def _merge_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the device archive and the optional session archive, keeping the newer file when a path is in both."""
    names = [
        name for name in (EXPORTS, SESSION_EXPORTS) if has_table(spark, data_dir, name)
    ]
    reader = spark.read.schema(SCHEMAS[EXPORTS])
    files_df = union_sources(
        "_archive",
        {name: reader.parquet(f"{data_dir}/{name}.parquet") for name in names},
    )
    older_source = F.min(F.struct("modified_at", "_archive"))["_archive"].alias(
        "_archive"
    )
    superseded_df = (
        files_df.groupBy("path")
        .agg(older_source, F.count("*").alias("_files"))
        .filter("_files > 1")
        .drop("_files")
    )
    return (
        flag_matches(files_df, superseded_df, "_replaced")
        .filter(~F.col("_replaced"))
        .drop("_archive", "_replaced")
    )


def read_all_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the samples and manifest as in ``read_exports``, including the session exports."""
    if not has_table(spark, data_dir, EXPORTS):
        return read_exports(spark, data_dir)
    files_df = _merge_archives(spark, data_dir).filter(
        F.col("path").rlike(EXPORT_PATH_PATTERN)
    )
    return materialize_large(parse_contents(files_df)), classify_exports(
        files_df.select("path")
    )


def copy_exports(spark: SparkSession, data_dir: str, target_dir: str) -> None:
    """Copy all recorder exports from ``data_dir`` to a new study in ``target_dir``, keeping their storage format."""
    if has_table(spark, data_dir, EXPORTS):
        _merge_archives(spark, data_dir).write.parquet(
            f"{target_dir}/{EXPORTS}.parquet"
        )
    else:
        copy_folder(spark, f"{data_dir}/{EXPORTS}", f"{target_dir}/{EXPORTS}")


def stream_exports(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ``path`` and ``content`` of non-empty files as they arrive in the format subfolders of ``root``."""
    return _decode_contents(
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .load(f"{root}/*/*.txt")
    )
