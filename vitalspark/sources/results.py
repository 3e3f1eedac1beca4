"""Versioned result storage with atomic commits.

Each write goes to a new version folder and is committed by adding a marker file. Readers see only
committed versions and treat the latest as current. An interrupted run therefore leaves the
previous result in place on any file system, and nothing needs to be deleted.
"""

import hashlib
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark import filesystem
from vitalspark.runtime import new_scratch_folder
from vitalspark.sources.files import read_csv_table
from vitalspark.sources.sinks import write_csv_table, write_series_files

COMPLETION_MARKER = "_COMPLETE"

log = logging.getLogger(__name__)


def fingerprint(cache_key: object) -> str:
    """Return a short hash of a result's settings and inputs, suitable for use as a version note."""
    return hashlib.sha256(repr(cache_key).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Version:
    """A committed version of a result, with the short note attached by its writer."""

    number: int
    path: str
    note: str


class Results:
    """A store of named, versioned results under one folder, which defaults to a new shared scratch folder.

    Concurrent writes to the same name are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            filesystem.qualify_path(spark, folder)
            if folder
            else new_scratch_folder(spark, "results")
        )

    def history(self, name: str) -> Iterator[Version]:
        """Yield the committed versions of a result, newest first. Version folders are opened lazily."""
        for path in reversed(
            filesystem.glob_paths(self.spark, f"{self.folder}/{name}/v[0-9]*")
        ):
            number = int(posixpath.basename(path)[1:].partition("-")[0])
            for marker in filesystem.glob_paths(
                self.spark, f"{path}/{COMPLETION_MARKER}*"
            ):
                yield Version(
                    number, path, posixpath.basename(marker).partition(".")[2]
                )

    def latest(self, name: str) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.history(name), None)

    def next_number(self, name: str) -> int:
        """Return the next version number."""
        latest = self.latest(name)
        return latest.number + 1 if latest else 1

    def publish(self, name: str, write: Callable[[str], None], note: str = "") -> str:
        """Call ``write`` with a new version folder, commit the version and return its path."""
        path = (
            f"{self.folder}/{name}/v{self.next_number(name):09d}-{uuid.uuid4().hex[:8]}"
        )
        write(path)
        filesystem.touch(
            self.spark,
            (
                f"{path}/{COMPLETION_MARKER}.{note}"
                if note
                else f"{path}/{COMPLETION_MARKER}"
            ),
        )
        log.info("saved %s in %s", name, path)
        return path

    def save_table(self, name: str, df: DataFrame, note: str = "") -> DataFrame:
        """Save a table as Parquet and return a DataFrame backed by the saved files."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet, note)
        )

    def reuse_or_build(
        self, name: str, cache_key: object, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the saved table if its latest version matches ``cache_key``; otherwise build and save it."""
        latest = self.latest(name)
        digest = fingerprint(cache_key)
        if latest and latest.note == digest:
            log.info("%s is up to date in %s", name, latest.path)
            return self.spark.read.parquet(latest.path)
        return self.save_table(name, build(), digest)

    def save_csv(
        self, name: str, df: DataFrame, order: Sequence[str] = (), na: str = "NA"
    ) -> str:
        """Save a table as CSV with a header and return its path."""
        return self.publish(name, lambda path: write_csv_table(df, path, order, na))

    def save_csv_and_read(
        self, name: str, df: DataFrame, schema: str | StructType, na: str = "NA"
    ) -> DataFrame:
        """Save a table as CSV and read it back, using parallel splits unless a field contains a line break."""
        row_text = F.concat_ws(
            "", *(column for column, dtype in df.dtypes if dtype == "string")
        )
        observation = Observation()
        multiline_count = F.count_if(
            row_text.contains("\n") | row_text.contains("\r")
        ).alias("breaks")
        path = self.save_csv(name, df.observe(observation, multiline_count), na=na)
        return read_csv_table(
            self.spark, path, schema, na, line_breaks=observation.get["breaks"] > 0
        )

    def save_files(
        self,
        name: str,
        df: DataFrame,
        file_name: Column,
        columns: Sequence[str],
        **options,
    ) -> str:
        """Save one text file per series and return their folder. ``options`` are passed to ``write_series_files``."""
        return self.publish(
            name,
            lambda path: write_series_files(df, path, file_name, columns, **options),
        )
