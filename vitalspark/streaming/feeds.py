"""Connect a stream to an incremental table, and replay a stored table as a stream.

Part of a recording may arrive weeks late, so no watermark could safely evict rows from a state store.
State is persisted in tables instead, and each micro-batch rewrites only the affected parts.
Applying a batch is idempotent, so Spark's replay after a failure gives exactly-once results.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark import filesystem
from vitalspark.runtime import (
    CHUNK_ROWS,
    run_concurrently,
    get_row_limit,
    new_scratch_folder,
)
from vitalspark.sources.results import Results, fingerprint
from vitalspark.study import STUDY, Study

NUM_MICRO_BATCHES = 3


class IncrementalTable(ABC):
    """A persisted result that is updated from micro-batches of raw rows. Requires a dedicated results folder."""

    def __init__(self, results: Results, study: Study = STUDY) -> None:
        self.results, self.study = results, study

    @abstractmethod
    def absorb(self, batch: DataFrame) -> None:
        """Merge a batch of raw rows into the stored tables. Rows may be out of order or duplicated."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all rows processed so far."""

    def follow(
        self, stream: DataFrame, checkpoint: str | None = None, **trigger
    ) -> StreamingQuery:
        """Start a query that updates the table, resuming from its checkpoint. The default trigger is ``availableNow``."""
        self._pin_settings(stream)
        return (
            stream.writeStream.foreachBatch(lambda batch, _: self.absorb(batch))
            .option(
                "checkpointLocation", checkpoint or f"{self.results.folder}/checkpoint"
            )
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _pin_settings(self, stream: DataFrame) -> None:
        settings_fingerprint = fingerprint(
            (type(self).__name__, self.study, get_row_limit(stream, CHUNK_ROWS))
        )
        stored_settings = self.results.latest("settings")
        if stored_settings is None:
            self.results.publish(
                "settings",
                lambda path: filesystem.make_dir(stream.sparkSession, path),
                settings_fingerprint,
            )
        elif stored_settings.note != settings_fingerprint:
            raise ValueError(
                f"{self.results.folder} holds the state of another table, study or {CHUNK_ROWS}"
            )


def replay_as_stream(
    df: DataFrame,
    group_by: Sequence[Column | str],
    table: IncrementalTable,
    num_batches: int = NUM_MICRO_BATCHES,
) -> DataFrame:
    """Backfill an incremental table by replaying stored rows through a file stream, and return its result.

    Rows with the same ``group_by`` values arrive together. Groups are assigned to micro-batches by hash, so they
    arrive in arbitrary order. The query stops after each micro-batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "replay")
    batch_id_col = F.pmod(F.xxhash64(*group_by), F.lit(num_batches))
    staging_paths = {
        batch_id: f"{folder}/waiting/{batch_id}" for batch_id in range(num_batches)
    }
    # One scan per micro-batch is cheaper than a single partitioned write, which sorts all rows and spills to disk.
    run_concurrently(
        spark,
        *(
            partial(df.filter(batch_id_col == n).write.parquet, path)
            for n, path in staging_paths.items()
        ),
    )

    filesystem.make_dir(spark, f"{folder}/inbox")
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{folder}/inbox")
    )
    for batch_id, path in staging_paths.items():
        if not spark.read.schema(df.schema).parquet(path).isEmpty():
            filesystem.move(spark, path, f"{folder}/inbox/{batch_id}")
            table.follow(stream, f"{folder}/checkpoint").awaitTermination()
    return table.read()
