"""Read and validate a study's inputs, stored either as Parquet tables or in the lab's raw formats."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark import filesystem
from vitalspark.functions.text import bare_session
from vitalspark.operators.groups import skew_safe_left_join
from vitalspark.operators.series import CHUNK, Series, row_index
from vitalspark.runtime import run_concurrently
from vitalspark.sources.files import (
    CSV_DIALECT,
    OPTIONAL_SHEET_COLUMNS,
    read_series_files,
    read_sheet,
    fingerprint_files,
    with_file_order,
)
from vitalspark.sources.schemas import (
    BEATS_FILE,
    PULSE_FILE,
    SCHEMAS,
    SKIN_FILE,
    FileNameTemplate,
)
from vitalspark.study import RECORDING_KEYS, STUDY, Study

SIGNAL_FILES = {"pulse_samples": PULSE_FILE, "skin_samples": SKIN_FILE}


def read_keyed_files(
    spark: SparkSession, folder: str, name_template: FileNameTemplate, schema: str
) -> DataFrame:
    """Read headerless files matching the template, deriving keys from file names and ``seq`` from line order."""
    lines_df = read_series_files(
        spark, folder, schema, glob=name_template.template.replace("{}", "*")
    )
    keys_df = name_template.parse(lines_df.select("file_name").distinct())
    return (
        skew_safe_left_join(lines_df, keys_df, ["file_name"])
        .filter(F.isnotnull("id"))
        .drop("file_name")
    )


def read_combined_signal(spark: SparkSession, path: str) -> DataFrame:
    """Samples from one CSV of id, session, time and value under a header, each recording in file order."""
    scan_df = spark.read.csv(
        path,
        "id string, session string, time double, value double",
        header=True,
        nullValue="NA",
    )
    lines_df = with_file_order(scan_df, across_files=True).withColumnRenamed(
        "seq", "_line"
    )
    lines_df = lines_df.withColumn("session", bare_session("session"))
    return (
        Series(RECORDING_KEYS, ("_line",))
        .scan(lines_df, seq=row_index())
        .drop(CHUNK, "_line", "file_name")
    )


def _read_raw(spark: SparkSession, data_dir: str, name: str, study: Study) -> DataFrame:
    csv_path = f"{data_dir}/{name}.csv"
    folder = f"{data_dir}/{name}"
    if filesystem.exists(spark, csv_path):
        return (
            read_combined_signal(spark, csv_path)
            if name in SIGNAL_FILES
            else read_sheet(spark, csv_path, SCHEMAS[name])
        )
    if filesystem.exists(spark, folder):
        if name in SIGNAL_FILES:
            return read_keyed_files(
                spark, folder, SIGNAL_FILES[name], "time double, value double"
            )
        if name == "beat_intervals":
            return read_keyed_files(spark, folder, BEATS_FILE, "ibi double")
        if name == "corrected_beats":
            return read_series_files(
                spark, folder, "ibi double", glob="IBI_artifactCorrected_*", header=True
            )
        if name == "hrv_reports":
            report_schema = "variable string, value double, unit string"
            return read_series_files(
                spark, folder, report_schema, delimiter=study.report_delimiter
            )
    raise FileNotFoundError(
        f"{data_dir} has neither {name}.parquet nor a raw form of it"
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input is stored as a Parquet table."""
    return filesystem.exists(spark, f"{data_dir}/{name}.parquet")


def read_input(
    spark: SparkSession, data_dir: str, name: str, study: Study = STUDY
) -> DataFrame:
    """Read an input with its declared schema, trying ``name.parquet``, ``name.csv``, then the folder ``name``."""
    if has_table(spark, data_dir, name):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return _read_raw(spark, data_dir, name, study).select(
        *StructType.fromDDL(SCHEMAS[name]).names
    )


def read_inputs(
    spark: SparkSession, data_dir: str, names: Iterable[str], study: Study = STUDY
) -> list[DataFrame]:
    """Read multiple inputs and return them in the order of ``names``."""
    return [read_input(spark, data_dir, name, study) for name in names]


def fingerprint_input(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Return a fingerprint of an input's files, used to detect stale results."""
    return fingerprint_files(spark, filesystem.glob_paths(spark, f"{data_dir}/{name}*"))


def _find_input_problems(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    csv_path = f"{data_dir}/{name}.csv"
    if has_table(spark, data_dir, name):
        actual_types = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
    elif name not in SIGNAL_FILES and filesystem.exists(spark, csv_path):
        header = [
            *spark.read.options(**CSV_DIALECT, multiLine=True).csv(csv_path).columns,
            *OPTIONAL_SHEET_COLUMNS,
        ]
        actual_types = {
            column: dtype
            for column, dtype in expected_types.items()
            if column in header
        }
    else:
        # The other raw formats are read by column position, so there is no header to validate.
        input_exists = filesystem.exists(spark, csv_path) or filesystem.exists(
            spark, f"{data_dir}/{name}"
        )
        return [] if input_exists else [f"{name} is missing"]
    return [
        f"{name}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]


def check_inputs(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise a single error listing any missing inputs, missing columns and type mismatches. No rows are read."""
    results = run_concurrently(
        spark, *(partial(_find_input_problems, spark, data_dir, name) for name in names)
    )
    if problems := [
        problem for input_problems in results for problem in input_problems
    ]:
        raise ValueError(f"unusable inputs in {data_dir}: " + "; ".join(problems))
