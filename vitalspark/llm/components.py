"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.tables import MaterializedTable, join_group_aggregates, store
from vitalspark.operators.groups import skew_safe_left_join, named


def _compute_node_stats(links: DataFrame) -> MaterializedTable:
    """Compute each node's degree, the minimum id among it and its neighbours, and whether it is a star centre or leaf."""
    adjacency = links.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    node = F.col("node")
    lowest = F.min("neighbour")
    highest = F.max("neighbour")
    aggregates = named(
        n_rows=F.count("*"),
        least=F.least(node, lowest),
        in_star=(node < lowest) | (lowest == highest),
    )
    return store(adjacency.groupBy(node).agg(*aggregates))


def _large_star(links: DataFrame, nodes: MaterializedTable) -> DataFrame:
    """Link each node's larger neighbours to the minimum id among the node and its neighbours."""
    joined = join_group_aggregates(
        links.withColumnRenamed("low", "node"), nodes, ["node"], spread_by="high"
    )
    return joined.select("high", F.col("least").alias("low"))


def _small_star(links: DataFrame, nodes: MaterializedTable) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    joined = join_group_aggregates(
        links.withColumnRenamed("high", "node"), nodes, ["node"], spread_by="low"
    )
    return joined.selectExpr("if(low = least, node, low) AS high", "least AS low")


def connected_components(links: DataFrame) -> MaterializedTable:
    """Given pairs of ids, map each id to its component_id, the smallest id in its component. Root ids are omitted.

    The steps repeat until the links form stars. A step never increases the number of links or collects a node's
    neighbours, so high-degree nodes are safe. ``links`` is read twice.
    """
    id_columns = links.columns
    links = links.select(
        F.greatest(*id_columns).alias("high"), F.least(*id_columns).alias("low")
    ).filter("high > low")
    for step in cycle((_small_star, _large_star)):
        nodes = _compute_node_stats(links)
        if nodes.df.filter("NOT in_star").isEmpty():
            return MaterializedTable(
                nodes.df.filter("least < node").selectExpr(
                    "node AS id", "least AS component_id"
                ),
                nodes.size,
            )
        links = store(step(links, nodes)).df


def merge_components(
    components: MaterializedTable, links: DataFrame
) -> MaterializedTable:
    """Update ``connected_components`` output with new ``links`` between component ids, iterating only on those links."""
    merged = connected_components(links).df
    relabelled = skew_safe_left_join(
        components.df,
        merged.selectExpr("id AS component_id", "component_id AS _new"),
        ["component_id"],
    )
    return store(
        merged.union(relabelled.selectExpr("id", "coalesce(_new, component_id)"))
    )
