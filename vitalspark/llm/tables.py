"""Materialized intermediate tables, and joins that choose their strategy from the observed table sizes."""

import operator
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.runtime import (
    BROADCAST_ROWS,
    CHUNK_ROWS,
    get_row_limit,
    new_scratch_table_path,
)

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
}

_conf_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()


class MaterializedTable(NamedTuple):
    """A DataFrame that is cheap to re-read, with its observed size or a bound on that size."""

    df: DataFrame
    size: int

    @property
    def is_small(self) -> bool:
        return self.size <= get_row_limit(self.df, BROADCAST_ROWS)

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a join hint: broadcast if it is small, sort-merge otherwise."""
        return self.df.hint("broadcast" if self.is_small else "merge")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it.

    The setting is reference-counted across concurrent writes, and the last writer to finish unsets it.
    """
    with _conf_lock:
        owns_conf = (
            bool(_active_writers[spark])
            or spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_conf:
            _active_writers[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _conf_lock:
            if owns_conf:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def store(df: DataFrame, size: Column | None = None) -> MaterializedTable:
    """Materialize ``df`` in the shared scratch directory so that it survives executor loss.

    ``size`` is an aggregate expression observed during the write. It defaults to the row count.
    """
    spark = df.sparkSession
    observation = Observation()
    path = new_scratch_table_path(spark)
    observed_df = df.observe(
        observation, (F.count("*") if size is None else size).alias("size")
    )
    with _shuffle_cleanup_enabled(spark):
        observed_df.write.options(**TABLE_OPTIONS).parquet(path)
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(path), observation.get["size"] or 0
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that mitigates skew by salting hot and null keys with a hash of the ``spread_by`` column.

    ``key_counts`` holds the row count of each key in ``n_rows``. The hottest keys are broadcast, up to the
    broadcast limit, and the lookup row for each hot key is replicated once per salt bucket.
    """
    hot_keys = key_counts.select(
        *keys, F.ceil(F.col("n_rows") / get_row_limit(df, CHUNK_ROWS)).alias("_salts")
    )
    hot_keys = (
        hot_keys.filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(get_row_limit(df, BROADCAST_ROWS))
    )
    has_null_key = reduce(operator.or_, map(F.isnull, keys))
    n_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(spread_by)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(F.broadcast(hot_keys), list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    df = add_salt(
        df, F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, n_salts))
    )
    lookup_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return df.join(lookup_df.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_group_aggregates(
    df: DataFrame,
    aggregates: MaterializedTable,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join per-key aggregates to ``df``, using a broadcast join if they are small and a salted join otherwise.

    ``aggregates`` must have one row per key, with that key's row count in ``n_rows``.
    """
    if aggregates.is_small:
        return df.join(aggregates.hinted(), list(keys), how)
    return salted_join(df, aggregates.df, aggregates.df, keys, spread_by, how)


def first_row_per_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first row per key. Spark also applies the limit before the shuffle, so duplicates do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.select(F.struct("*").alias("row"), row_number.alias("position"))
        .filter("position = 1")
        .select("row.*")
    )


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Drop rows with a null ID and deduplicate the rest, keeping one row with the greatest ``order_column`` per ID.

    Only the ID column and the rows with duplicate IDs are shuffled.
    """
    valid_df = df.filter(F.isnotnull(id_column))
    duplicate_ids = store(
        valid_df.groupBy(id_column)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(id_column)
    )
    if not duplicate_ids.size:
        return valid_df
    deduplicated_df = first_row_per_key(
        valid_df.join(duplicate_ids.hinted(), id_column, "semi"),
        id_column,
        F.desc(order_column),
    )
    return (
        valid_df.join(duplicate_ids.hinted(), id_column, "anti")
        .union(deduplicated_df)
        .to(df.schema.toNullable())
    )
