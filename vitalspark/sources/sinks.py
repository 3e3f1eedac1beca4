"""Writers for CSV tables and for one named text file per recording or segment.

Desktop tools expect keys in file names, which Spark's writers cannot control. Spark therefore formats,
groups and sorts the text, and its tasks write the files directly.
"""

import itertools
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark import filesystem
from vitalspark.functions.numbers import as_column, floor_div
from vitalspark.operators.tables import sort_rows
from vitalspark.runtime import limit_arrow_batch_size, repartition_fixed
from vitalspark.sources.files import CSV_DIALECT, list_files

BLOCK_ROWS = 1_024


def write_csv_table(
    df: DataFrame, path: str, order_by: Sequence[str] = (), na: str = "NA"
) -> None:
    """Write CSV files with headers to a new folder. With ``order_by``, the file names sort in row order."""
    (sort_rows(df, order_by) if order_by else df).write.options(
        **CSV_DIALECT, nullValue=na
    ).csv(path)


def write_text_blocks(
    blocks: DataFrame, folder: str, separator: str = "", terminator: str = ""
) -> None:
    """Write one file per ``name``, concatenating its ``text`` values in ``block`` order.

    Each task streams one file at a time to a temporary path and renames it on completion, so a failed or
    re-executed task never leaves a partial file at the final path.
    """
    folder = filesystem.qualify_path(blocks.sparkSession, folder)
    filesystem.make_dir(blocks.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = filesystem.task_filesystem(folder)
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["text"], strict=True)
        )
        for name, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
            if {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"{name!r} does not name a file inside {folder}")
            parent_dir = posixpath.dirname(f"{base_dir}/{name}")
            if "/" in name:
                fs.create_dir(parent_dir)
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                for index, (_, text) in enumerate(file_rows):
                    stream.write(separator.encode() if index else b"")
                    stream.write(text.as_buffer())
                stream.write(terminator.encode())
            fs.move(temp_path, f"{base_dir}/{name}")
        yield from ()

    limit_arrow_batch_size(blocks.sparkSession)
    sorted_blocks = (
        blocks.repartition("name")
        .sortWithinPartitions("name", "block")
        .select("name", "text")
    )
    sorted_blocks.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Recursively copy the files in ``source`` to a new folder, using parallel Spark tasks."""
    roots = [filesystem.qualify_path(spark, root) for root in (source, target)]
    filesystem.make_dir(spark, target)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_dir), (target_fs, target_dir) = map(
            filesystem.task_filesystem, roots
        )
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            target_fs.create_dir(posixpath.dirname(f"{target_dir}/{path}"))
            with source_fs.open_input_file(f"{source_dir}/{path}") as source_file:
                with target_fs.open_output_stream(
                    f"{target_dir}/{path}", compression=None
                ) as target_file:
                    shutil.copyfileobj(source_file, target_file)
        yield from ()

    repartition_fixed(list_files(spark, source), "path").mapInArrow(
        copy_partition, "path string"
    ).write.format("noop").mode("append").save()


def _escape_file_name(name: str) -> Column:
    """Percent-encode the characters that are invalid in file names (``/`` and NUL), as well as ``%`` itself."""
    escaped = F.col(name)
    for character in "%/\0":
        escaped = F.replace(escaped, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return escaped


def write_series_files(
    df: DataFrame,
    folder: str,
    name: Column,
    columns: Sequence[Column | str],
    na: str = "NA",
    delimiter: str = ",",
    row_separator: str = "\n",
) -> None:
    """Write each series, regardless of length, to one headerless file called ``name``, ordered by ``seq``.

    Values are not quoted. A ``row_separator`` of ``","`` puts a series on one line. Blocks of rows are formatted in
    parallel, so the task that writes a file only has to stream their bytes.
    """
    line = F.concat_ws(
        delimiter,
        *(
            F.coalesce(as_column(column).cast("string"), F.lit(na))
            for column in columns
        ),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("seq", "_line")))["_line"]
    blocks = (
        df.select(name.alias("name"), "seq", line.alias("_line"))
        .groupBy("name", floor_div("seq", BLOCK_ROWS).alias("block"))
        .agg(F.array_join(sorted_lines, row_separator).alias("text"))
    )
    write_text_blocks(
        blocks.withColumn("name", _escape_file_name("name")),
        folder,
        row_separator,
        "\n",
    )
