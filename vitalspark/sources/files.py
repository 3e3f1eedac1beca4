"""Readers for text files whose names encode keys and whose line order must be preserved."""

import os
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from vitalspark import filesystem
from vitalspark.operators.groups import skew_safe_left_join
from vitalspark.runtime import materialize, materialize_large, repartition_fixed

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

OPTIONAL_SHEET_COLUMNS = ("row_no", "note")

LISTING_SCHEMA = "path string, is_folder boolean, n_bytes long, modified_at timestamp"
LISTING_BATCH_SIZE = 4_096


def _iter_children(fs: arrow_fs.FileSystem, folder: str) -> Iterator[arrow_fs.FileInfo]:
    """Yield a folder's direct children. Local or mounted folders are listed lazily, so they can be any size."""
    if isinstance(fs, arrow_fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (fs.get_file_info(entry.path) for entry in entries)
    else:
        yield from fs.get_file_info(arrow_fs.FileSelector(folder))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root`` with their relative ``path``, ``n_bytes`` and ``modified_at``.

    The tree is traversed breadth-first, with each level's folders distributed across tasks. Unlike Spark's file
    index, the listing includes empty files.
    """
    root, schema = filesystem.qualify_path(spark, root), to_arrow_schema(
        StructType.fromDDL(LISTING_SCHEMA)
    )

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem.task_filesystem(root)
        folders = (
            f"{base}/{path}".rstrip("/")
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        entries = (
            (info.path[len(base) + 1 :], not info.is_file, info.size, info.mtime)
            for folder in folders
            for info in _iter_children(fs, folder)
            if info.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
        )
        while batch_rows := list(islice(entries, LISTING_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)

    level_dfs = []
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while not level_dfs or not folders_df.isEmpty():
        level_dfs.append(
            materialize(folders_df.mapInArrow(list_children, LISTING_SCHEMA))
        )
        folders_df = repartition_fixed(
            level_dfs[-1].where("is_folder").select("path"), "path"
        )
    return (
        reduce(DataFrame.union, level_dfs).where(~F.col("is_folder")).drop("is_folder")
    )


def name_matches(pattern: str) -> Column:
    """Return a predicate for whether the basename of ``path`` contains a match for the regex."""
    return F.substring_index("path", "/", -1).rlike(pattern)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """Hash the path, length and modification time of every file at or under ``paths``, without reading content."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    digest = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return digest, [(path, filesystem.count_files(spark, path)) for path in paths]


def with_file_order(
    scan_df: DataFrame, depth: int = 1, across_files: bool = False
) -> DataFrame:
    """Add ``file_name`` and ``seq``, the zero-based row index within the file, to a file scan.

    ``file_name`` keeps the last ``depth`` path components. With ``across_files``, numbering continues from
    one file to the next in name order.

    Large files are read in parallel splits. Rows are numbered within each split, and a window over the
    splits computes the offsets. The scan is materialized first because a second scan might be split differently.
    """
    split_keys = ["_path", "_split"]
    rows_df = materialize_large(
        scan_df.select(
            "*",
            F.substring_index("_metadata.file_path", "/", -depth).alias("_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    file_name = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    split_window = Window.partitionBy(*([] if across_files else ["file_name"])).orderBy(
        *split_keys
    )
    rows_before = F.sum("_rows").over(
        split_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_rows")
    offsets_df = (
        rows_df.groupBy(*split_keys)
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
        .withColumn("file_name", file_name)
        .select(
            *split_keys, "file_name", (rows_before - F.col("_first")).alias("_shift")
        )
    )
    seq = (F.col("_row") + F.col("_shift")).alias("seq")
    return skew_safe_left_join(rows_df, offsets_df, split_keys).select(
        "file_name", seq, *(f"`{column}`" for column in scan_df.columns)
    )


def read_series_files(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str = "*",
    header: bool = False,
    delimiter: str = ",",
) -> DataFrame:
    """Read a folder's delimited files into one table with ``file_name`` and ``seq``. Malformed fields become null."""
    options = {
        "header": header,
        "sep": delimiter,
        "nullValue": "NA",
        "pathGlobFilter": glob,
    }
    return with_file_order(spark.read.schema(schema).options(**options).csv(folder))


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    na: str = "NA",
    line_breaks: bool = False,
) -> DataFrame:
    """Read a CSV table with a header, treating ``na`` as null. Types are inferred if no schema is given.

    A header that does not match the schema raises an error. In a string column declared ``not null``, ``na`` is
    kept as a literal value. Large files are read in parallel splits unless ``line_breaks`` enables multiline fields.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=line_breaks, nullValue=na)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    not_null_cols = [
        field.name
        for field in schema
        if isinstance(field.dataType, StringType) and not field.nullable
    ]
    df = reader.csv(path, schema=schema, enforceSchema=False)
    return df.fillna(na, not_null_cols) if not_null_cols else df


def read_sheet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a spreadsheet's CSV export as strings, then select the ``schema`` columns by name and cast them.

    If the schema includes ``row_no`` but the export does not, rows are numbered from 1 in file order. Any
    other missing column raises an error, except the free-text ``note``.
    """
    target_schema = StructType.fromDDL(schema)
    raw_df = spark.read.options(**CSV_DIALECT, multiLine=True).csv(path)
    if "row_no" in target_schema.names and "row_no" not in raw_df.columns:
        raw_df = with_file_order(raw_df, across_files=True).withColumn(
            "row_no", F.col("seq") + 1
        )
    if "note" not in raw_df.columns:
        raw_df = raw_df.withColumn("note", F.lit(None))
    return raw_df.select(
        *(F.col(field.name).try_cast(field.dataType) for field in target_schema)
    )
