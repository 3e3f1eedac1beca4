"""Shared scratch storage, checkpointing and the size limits used to tune physical plans."""

import math
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vitalspark import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
CHUNK_ROWS = "spark.vitalspark.chunkRows"
GROUP_ROWS = "spark.vitalspark.groupRows"
BROADCAST_ROWS = "spark.vitalspark.broadcastRows"
BUCKET_ROWS = "spark.vitalspark.bucketRows"
TASK_ROWS = "spark.vitalspark.taskRows"

# These limits only affect physical execution. They do not change returned tables or output files.
DEFAULT_LIMITS = {
    CHUNK_ROWS: 4_096,  # rows per sorted chunk of a long series
    GROUP_ROWS: 65_536,  # max group size for a plain window; larger groups are chunked
    BROADCAST_ROWS: 200_000,  # max rows in a broadcast lookup table
    BUCKET_ROWS: 131_072,  # rows per partition of a merge target table
    TASK_ROWS: 262_144,  # rows per task when sorting and aggregating many groups
}

MAX_CONCURRENT_ACTIONS = 16
# Compressed input bytes per partition of a large shuffle (about five million samples).
SPREAD_BYTES = 16 << 20

T = TypeVar("T")
_checkpoint_setup_lock = threading.Lock()
_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_row_limit(df: DataFrame, config_key: str) -> int:
    """Return a row limit from the session config of ``df``, falling back to its default."""
    return int(df.sparkSession.conf.get(config_key, str(DEFAULT_LIMITS[config_key])))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            filesystem.qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalspark-"))
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_scratch_table_path(spark: SparkSession) -> str:
    """Return a new path for an intermediate table that is deleted when the application exits."""
    path = new_scratch_folder(spark, "table")
    filesystem.make_temp_dir(spark, path)
    return f"{path}/rows"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` once to the shared folder so that it survives executor loss."""
    if df not in _materialized:
        get_shared_folder(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def materialize_large(df: DataFrame) -> DataFrame:
    """Materialize a large table, such as samples or beats, as Parquet.

    Parquet has more setup overhead than a checkpoint, but is smaller and supports column pruning.
    """
    path = new_scratch_table_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured shuffle partition count (default: one per core), scaled up for large input files."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    n_bytes = sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    min_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return max(int(min_partitions), n_bytes // SPREAD_BYTES)


def repartition_fixed(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *columns)


def repartition_by_row_count(df: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """Repartition a table of about ``n_rows`` rows by ``columns`` to keep the rows per task bounded.

    Spark sizes tasks by compressed bytes, but a beat that takes one byte on disk takes a hundred during a sort.
    """
    n_tasks = math.ceil(n_rows / get_row_limit(df, TASK_ROWS))
    return (
        df.repartition(max(n_tasks, get_shuffle_partitions(df)), *columns)
        if n_tasks > 1
        else df
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 4 MB, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions to a thread pool in call order. Wait for all of them on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with background(spark) as submit:
        return [future.result() for future in list(map(submit, actions))]
