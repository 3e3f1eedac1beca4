"""A versioned table that upserts whole units, such as recordings, without reading or rewriting the other rows."""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from vitalspark.operators.groups import skew_safe_left_join, null_safe_join
from vitalspark.runtime import BUCKET_ROWS, run_concurrently, materialize, get_row_limit
from vitalspark.sources.results import Results, Version

ROWS, INDEX = "rows", "index"
SNAPSHOT = "snapshot"
# Lookups with up to this many distinct values of the first key are also pushed down to the sorted Parquet files.
MAX_PUSHDOWN_KEYS = 32
# A bucket ID encodes the version, the age tier and the bucket's index within that tier.
AGES, PLACES = 64, 1 << 26


class KeyedTable:
    """A merge-on-read Parquet table in which each version stores the rows and an index of the units it replaces.

    A *unit* is the set of rows sharing a key. It is read from the latest version that indexes it, so replacements
    are atomic. The index maps each unit to a *bucket*, a partition of bounded size, and a lookup scans only the
    index and the matching buckets. A full index snapshot is written every ``snapshot_every`` versions.

    If the last key is an integer, such as a chunk number, units are first bucketed by age tier: the newest unit of
    every series, then the next two, the next four and so on. Streaming updates touch the newest units and
    therefore scan little older data.
    """

    def __init__(
        self,
        results: Results,
        name: str,
        schema: str,
        key_cols: Sequence[str],
        snapshot_every: int = 64,
    ) -> None:
        self.results = results
        self.name = name
        self.unit = list(key_cols)
        self.snapshot_every = snapshot_every
        self.schema = StructType.fromDDL(schema)

    def start_with(self, build: Callable[[], DataFrame]) -> None:
        """Initialize the table with the result of ``build`` if it does not exist yet."""
        if self.results.latest(self.name) is None:
            self.replace(build())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only for units matching ``keys_df``, whose columns are a key prefix."""
        versions = self._live_versions()
        if not versions:
            return self._empty()
        if keys_df is None:
            return self._rows_of(self._current(self._index(versions)))
        key_filter = self._first_key_filter(keys_df)
        matched_index_df = null_safe_join(
            self._index(versions).filter(key_filter), keys_df, keys_df.columns, "semi"
        )
        return self._rows_of(self._current(matched_index_df)).filter(key_filter)

    def replace(self, df: DataFrame, units: DataFrame | None = None) -> None:
        """Overwrite ``units`` with the rows in ``df``. A listed unit with no rows in ``df`` becomes empty.

        ``units`` defaults to the units in ``df``. If given, it must include all of them.
        """
        df, index_df = self._bucketed(self._typed(df, self.schema.names), units)
        df = df.hint("rebalance", "_bucket")

        def write_version(path: str) -> None:
            version = F.lit(posixpath.basename(path))
            sorted_df = df.withColumn("_version", version).sortWithinPartitions(
                "_bucket", *self.unit
            )
            sorted_index_df = index_df.withColumn(
                "_version", version
            ).sortWithinPartitions(self.unit)
            run_concurrently(
                self.results.spark,
                lambda: sorted_df.write.partitionBy("_bucket").parquet(
                    f"{path}/{ROWS}"
                ),
                lambda: sorted_index_df.write.parquet(f"{path}/{INDEX}"),
            )

        self.results.publish(self.name, write_version)
        if len(versions := self._live_versions()) > self.snapshot_every:
            index_df = self._current(self._index(versions)).orderBy(self.unit)
            self.results.publish(
                self.name,
                lambda path: index_df.write.parquet(f"{path}/{INDEX}"),
                SNAPSHOT,
            )

    def _bucketed(
        self, df: DataFrame, units: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the next version's rows and index, each with a ``_bucket`` column.

        The number of buckets in an age tier scales with its row count. A row's bucket is derived from its keys
        and age tier, so only units older than the newest tier need a lookup.
        """
        counts_df = df.select(*self.unit, F.lit(1).alias("_rows"))
        if units is not None:
            counts_df = counts_df.union(
                self._typed(units, self.unit).withColumn("_rows", F.lit(0))
            )
        *series_keys, last_key = self.unit
        age = F.lit(0)
        if isinstance(self.schema[last_key].dataType, IntegralType):
            # The window runs after aggregation, so each series has only one row per unit.
            age = (
                F.length(
                    F.bin(
                        F.max(last_key).over(Window.partitionBy(*series_keys))
                        - F.col(last_key)
                        + 1
                    )
                )
                - 1
            )
        ages_df = (
            counts_df.groupBy(self.unit)
            .agg(F.sum("_rows").alias("_rows"))
            .withColumn("_age", F.coalesce(age, F.lit(0)))
        )
        ages_df = materialize(ages_df)
        rows_by_age = dict(ages_df.groupBy("_age").agg(F.sum("_rows")).collect())
        row_limit = get_row_limit(df, BUCKET_ROWS)
        n_buckets = F.lit(
            [
                rows_by_age.get(age, 0) // row_limit + 1
                for age in range(max(rows_by_age, default=0) + 1)
            ]
        )
        bucket_prefix = F.lit(self.results.next_number(self.name)).cast(
            "long"
        ) * AGES + F.col("_age")
        bucket = (
            bucket_prefix * PLACES
            + F.pmod(F.xxhash64(*self.unit), F.get(n_buckets, "_age"))
        ).alias("_bucket")
        if any(rows_by_age):
            df = skew_safe_left_join(
                df, ages_df.filter("_age > 0").drop("_rows"), self.unit
            ).fillna(0, ["_age"])
        else:
            df = df.withColumn("_age", F.lit(0))
        return df.select(*self.schema.names, bucket), ages_df.select(*self.unit, bucket)

    def _live_versions(self) -> list[Version]:
        """Return the versions from the newest back to and including the latest index snapshot."""
        versions = []
        for version in self.results.history(self.name):
            versions.append(version)
            if version.note == SNAPSHOT:
                break
        return versions

    def _typed(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.select(
            *(F.col(name).cast(self.schema[name].dataType) for name in columns)
        )

    def _stored(self, columns: Sequence[str]) -> StructType:
        return (
            StructType([self.schema[name] for name in columns])
            .add("_version", "string")
            .add("_bucket", "long")
        )

    def _empty(self) -> DataFrame:
        empty_df = self.results.spark.range(0).withColumns(
            dict.fromkeys(self.schema.names, F.lit(None))
        )
        return self._typed(empty_df, self.schema.names)

    def _first_key_filter(self, keys_df: DataFrame) -> Column:
        key = F.col(self.unit[0])
        values = [
            row[0] for row in keys_df.select(key).distinct().take(MAX_PUSHDOWN_KEYS + 1)
        ]
        return (
            key.isin(values)
            if len(values) <= MAX_PUSHDOWN_KEYS and None not in values
            else F.lit(True)
        )

    def _index(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.results.spark.read.schema(self._stored(self.unit))
        return reader.parquet(*(f"{version.path}/{INDEX}" for version in versions))

    def _current(self, index_df: DataFrame) -> DataFrame:
        """Return the latest ``_version`` and the corresponding ``_bucket`` for each unit."""
        latest_df = index_df.groupBy(self.unit).agg(
            F.max(F.struct("_version", "_bucket")).alias("_last")
        )
        return latest_df.select(*self.unit, "_last.*")

    def _rows_of(self, index_df: DataFrame) -> DataFrame:
        index_df = materialize(index_df.withColumnRenamed("_version", "_current"))
        versions, buckets = index_df.agg(
            F.collect_set("_current"), F.collect_set("_bucket")
        ).first()
        if not versions:
            return self._empty()
        reader = self.results.spark.read.schema(self._stored(self.schema.names))
        folders = (
            f"{self.results.folder}/{self.name}/{version}/{ROWS}"
            for version in versions
        )
        df = reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)
        df = skew_safe_left_join(
            df.filter(F.col("_bucket").isin(buckets)).drop("_bucket"),
            index_df,
            self.unit,
        )
        return df.filter(F.col("_version") == F.col("_current")).select(
            self.schema.names
        )
