"""Parse the recorder's export files into recordings with a common schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.numbers import parse_decimal
from vitalspark.functions.text import extract_keys
from vitalspark.operators.groups import skew_safe_left_join, filter_matches
from vitalspark.operators.series import CHUNK, Series, row_index
from vitalspark.runtime import repartition_fixed
from vitalspark.study import RECORDING_KEYS

CHANNEL = (*RECORDING_KEYS, "measurement")
PREAMBLE_LINES = 8
FORMATS = ("csv", "tsv")

# Complete recordings can be CSV or TSV. Only the csv folder contains numbered pieces.
EXPORT_PATH_PATTERN = r"^(?:csv/|tsv/(?!.*_[0-9]\.txt))([0-9]+[A-Z])_([A-Z]+)_([A-Z]+)(?:_([0-9]))?\.txt\z"
PATH_KEYS = {
    "id": "string",
    "session": "string",
    "measurement": "string",
    "piece": "int",
}


def with_export_keys(files: DataFrame) -> DataFrame:
    """Add the keys and ``piece`` number parsed from ``path``; all are null if it does not match the export pattern."""
    return files.withColumns(extract_keys("path", EXPORT_PATH_PATTERN, PATH_KEYS))


def classify_exports(files: DataFrame) -> DataFrame:
    """Add each file's keys and its ``status``: used, superseded or ignored.

    For each recording, the order of precedence is the TSV file, the complete CSV file, then the CSV pieces.
    """
    is_ignored = F.isnull("id")
    priority = (
        F.when(F.col("path").startswith("tsv/"), 0)
        .when(F.isnull("piece"), 1)
        .otherwise(2)
    )
    # A recording has at most twelve files. Ignored files share null keys, so partition them by path to avoid skew.
    channel_window = Window.partitionBy(*CHANNEL, F.when(is_ignored, F.col("path")))
    status = (
        F.when(is_ignored, "ignored")
        .when(priority > F.min(priority).over(channel_window), "superseded")
        .otherwise("used")
    )
    return with_export_keys(files).withColumn("status", status)


def has_unreadable_field() -> Column:
    """Return a predicate matching parsed lines with a null ``time`` or ``value``."""
    return F.isnull("time") | F.isnull("value")


def _is_sample_line(line: Column, line_no: Column) -> Column:
    return (line_no > PREAMBLE_LINES) & (line != "")


def _parse_sample_fields(lines: DataFrame) -> DataFrame:
    """Parse each line as CSV or TSV based on its ``path``, keeping the raw text only for malformed lines."""
    normalized_line = F.when(
        F.col("path").startswith("tsv/"), F.translate("line", ",\t", ".,")
    ).otherwise(F.col("line"))
    fields = {
        name: parse_decimal(F.get("_fields", index))
        for index, name in enumerate(("time", "value"))
    }
    parsed = lines.withColumn("_fields", F.split(normalized_line, ",", 3)).withColumns(
        fields
    )
    return parsed.select(
        "path",
        "line_no",
        "seq",
        *fields,
        F.when(has_unreadable_field(), F.col("line")).alias("line"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(path, line_no, line)`` rows into samples with a per-file ``seq``, skipping preamble and empty lines."""
    sample_lines = lines.filter(_is_sample_line(F.col("line"), F.col("line_no")))
    return _parse_sample_fields(
        Series(("path",), ("line_no",), null_keys=False).scan(
            sample_lines, seq=row_index()
        )
    )


def parse_contents(files: DataFrame, all_small: bool = False) -> DataFrame:
    """Parse whole-file text in the ``content`` column into the same samples as ``parse_lines``.

    Unless ``all_small`` is set, lines are repartitioned so that large files are parsed in parallel.
    """
    lines = F.transform(
        F.split("content", r"\r\n?|\n"),
        lambda line, index: F.struct(
            line.alias("line"), (index + 1).cast("long").alias("line_no")
        ),
    )
    sample_lines = F.filter(
        lines, lambda record: _is_sample_line(record.line, record.line_no)
    )
    df = files.select("path", F.posexplode(sample_lines).alias("seq", "_line"))
    if not all_small:
        df = repartition_fixed(Series(("path",)).chunked(df), "path", CHUNK)
    return _parse_sample_fields(df.select("path", F.col("seq").cast("long"), "_line.*"))


def last_time() -> Column:
    """Return an aggregate expression for the last non-null ``time``, ordered by ``seq``."""
    return F.max_by("time", F.when(F.isnotnull("time"), F.col("seq")))


def concatenate_pieces(samples: DataFrame, manifest: DataFrame) -> DataFrame:
    """Concatenate samples from the files marked as used in ``manifest`` into one series per recording.

    Times restart at 0 in each piece, so they are offset by the cumulative end times of the preceding pieces.
    No gap is inserted, so duplicate times can occur at piece boundaries.
    """
    preceding_window = (
        Window.partitionBy(*CHANNEL)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        samples.groupBy("path")
        .agg(F.count("*").alias("_rows"), last_time().alias("_end"))
        .join(manifest.filter(F.col("status") == "used"), "path")
        .select(
            "path",
            *CHANNEL,
            F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)).alias(
                "_rows_before"
            ),
            F.coalesce(F.sum("_end").over(preceding_window), F.lit(0.0)).alias(
                "_time_before"
            ),
        )
    )
    return (
        skew_safe_left_join(samples, offsets, ["path"])
        .filter(F.isnotnull("id"))
        .withColumns(
            {
                "seq": F.col("seq") + F.col("_rows_before"),
                "time": F.col("time") + F.col("_time_before"),
            }
        )
        .select(*CHANNEL, "seq", "time", "value")
    )


def export_rejects(samples: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return ``path``, ``line_no``, ``line`` and ``reason`` for skipped files and for malformed lines in used files."""
    status = F.col("status")
    file_reason = F.when(status == "ignored", "unrecognised path").otherwise(
        "superseded by a better file"
    )
    rejected_files = manifest.filter(status != "used").select(
        "path", file_reason.alias("reason")
    )
    null_fields = F.concat_ws(
        " and ", *(F.when(F.isnull(name), name) for name in ("time", "value"))
    )
    malformed = filter_matches(
        samples.filter(has_unreadable_field()),
        manifest.filter(status == "used").select("path"),
    )
    rejected_lines = malformed.select(
        "path",
        "line_no",
        "line",
        F.concat(F.lit("unreadable "), null_fields).alias("reason"),
    )
    return rejected_lines.unionByName(rejected_files, allowMissingColumns=True)
