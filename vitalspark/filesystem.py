"""File and directory utilities for whichever file system Spark is configured to use."""

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on JVM exit. Fail if it exists, to avoid deleting someone else's data."""
    fs, hadoop_path = _open(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = _open(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target exists."""
    fs, source_path = _open(spark, source)
    if exists(spark, target) or not fs.rename(source_path, _open(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def glob_paths(spark: SparkSession, glob: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _open(spark, glob)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count the files at ``path``, including empty files."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def task_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path for Python tasks, which cannot use Hadoop clients."""
    if path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
