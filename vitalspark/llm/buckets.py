"""Shared similarity join helpers: exact deduplication, converting buckets to star graphs, and tiling large stars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.tables import join_group_aggregates, store
from vitalspark.operators.groups import named

FINGERPRINT_COLUMNS = ["fingerprint_a", "fingerprint_b"]
TILE_KEYS = ["centre", "left", "right"]


class ExactDuplicates:
    """Groups of rows with the same 128-bit fingerprint. Only the canonical row (minimum id) needs to be compared."""

    def __init__(self, df: DataFrame) -> None:
        """Group ``df`` by fingerprint. Requires ``id`` and ``FINGERPRINT_COLUMNS``; null fingerprints never match."""
        grouped = df.dropna(subset=FINGERPRINT_COLUMNS).groupBy(FINGERPRINT_COLUMNS)
        self.groups = store(
            grouped.agg(
                F.min("id").alias("original"), F.count("*").alias("n_rows")
            ).filter("n_rows > 1")
        )
        df = join_group_aggregates(
            df, self.groups, FINGERPRINT_COLUMNS, spread_by="id", how="left"
        )
        df = df.withColumns(
            {
                "original": F.coalesce("original", "id"),
                "copies": F.coalesce("n_rows", F.lit(1)),
            }
        )
        self.rows = df.drop("n_rows")

    def originals(self) -> DataFrame:
        """Return the canonical row for each fingerprint. ``copies`` is the group size, including that row."""
        return self.rows.dropna(subset=FINGERPRINT_COLUMNS).filter("id = original")

    def share(self, results: DataFrame) -> DataFrame:
        """Left-join all rows to ``results`` on the id of their canonical row."""
        group_sizes = self.groups.df.select("original", "n_rows")
        results = store(
            results.withColumnRenamed("id", "original").join(
                group_sizes, "original", "full"
            )
        )
        return join_group_aggregates(
            self.rows, results, ["original"], spread_by="id", how="left"
        ).drop("n_rows")


def assign_star_centres(entries: DataFrame) -> DataFrame:
    """Assign each (bucket, id) entry the minimum id in its bucket as its star centre, dropping singleton buckets.

    Returns the entries with ``centre`` in place of ``bucket``. A bucket of n rows yields n rows, including the centre.
    """
    centres = entries.groupBy("bucket").agg(
        F.min("id").alias("centre"), F.count("*").alias("n_rows")
    )
    return join_group_aggregates(
        entries, store(centres.filter("n_rows > 1")), ["bucket"], spread_by="id"
    ).drop("bucket", "n_rows")


def count_required_blocks(weight: Column, block_weight: Column | int) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold a group's total weight."""
    return F.coalesce(F.ceil(F.sum(weight) / block_weight), F.lit(0))


def mark_largest_component_settled(members: DataFrame, component_col: str) -> DataFrame:
    """Flag the members of each star's largest component as ``settled``; they need not be compared with each other.

    ``n_open`` is the number of unsettled members in the star.
    """
    component_sizes = members.groupBy("centre", component_col).count()
    n_rows = F.sum("count")
    largest_component = F.max(
        F.when(F.isnotnull(component_col), F.struct("count", component_col))
    )
    n_unsettled = n_rows - F.coalesce(largest_component["count"], F.lit(0))
    star_stats = store(
        component_sizes.groupBy("centre").agg(
            *named(
                _largest=largest_component[component_col],
                n_rows=n_rows,
                n_open=n_unsettled,
            )
        )
    )
    members = join_group_aggregates(members, star_stats, ["centre"], spread_by="id")
    return members.withColumn(
        "settled", (F.col(component_col) == F.col("_largest")).eqNullSafe(True)
    ).drop("_largest", "n_rows")


def cut_into_tiles(
    members: DataFrame, weight: Column, block_weight: int, settled: Column
) -> DataFrame:
    """Replicate each star's members so that every candidate pair shares a tile (centre, left, right) of bounded weight.

    Each member is hashed to a ``block``, and a tile holds two blocks, or one on the diagonal. ``settled`` members
    go into separate blocks, which are never paired with each other. When few members are unsettled, replicating them is
    cheap, so the settled blocks are made smaller to increase parallelism.
    """
    unsettled_blocks_agg = count_required_blocks(
        F.when(~settled, weight), block_weight
    ).alias("_open")
    settled_block_weight = F.least(
        F.greatest(F.sum(F.when(~settled, weight)), F.lit(block_weight / 16)),
        F.lit(block_weight),
    )
    settled_blocks_agg = count_required_blocks(
        F.when(settled, weight), settled_block_weight
    ).alias("_settled")
    star_stats = store(
        members.groupBy("centre").agg(
            unsettled_blocks_agg, settled_blocks_agg, F.count("*").alias("n_rows")
        )
    )
    members = join_group_aggregates(
        members, star_stats, ["centre"], spread_by="id"
    ).filter("_open > 0")

    n_unsettled_blocks = F.col("_open")
    n_settled_blocks = F.col("_settled")
    id_hash = F.xxhash64("id")
    block = F.when(
        settled, n_unsettled_blocks + F.pmod(id_hash, n_settled_blocks)
    ).otherwise(F.pmod(id_hash, n_unsettled_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(settled, n_unsettled_blocks).otherwise(
            n_unsettled_blocks + n_settled_blocks
        )
        - 1,
    )
    tiles = members.select(
        "*", block.alias("block"), F.explode(partner_blocks).alias("_partner")
    )
    tiles = tiles.withColumns(
        {"left": F.least("block", "_partner"), "right": F.greatest("block", "_partner")}
    )
    return tiles.drop("_open", "_settled", "_partner", "n_rows")
