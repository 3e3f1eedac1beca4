"""Exact prefix and positional filtering for Jaccard similarity (Xiao, Wang, Lin and Yu, 2008).

The elements of every set follow one global order, rarest first. Two sets have no overlap before their first common
element, so they can be similar only if it appears early in both. Boilerplate sorts last and generates no candidates.

Elements that occur in exactly the same sets are merged into one equivalence *class*, weighted by its element count.
A page made of a few boilerplate passages thus reduces to a few classes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.tables import join_group_aggregates, store
from vitalspark.operators.groups import named


def build_weighted_sets(sets: DataFrame) -> DataFrame:
    """Convert ``sets`` (id, distinct elements) to id, size and ``classes`` sorted by name. The input is scanned twice.

    Each class has a name, a weight and ``most_shared``, the cumulative weight of that class and all more frequent ones.
    Elements unique to one set count only towards its size, and sets with no shared elements are dropped.
    """
    elements = sets.select(
        "id", F.size("elements").cast("long").alias("size"), "elements"
    )
    elements = elements.select("id", "size", F.explode("elements").alias("element"))
    aggregates = named(n_rows=F.count("*"), name=F.bit_xor(F.xxhash64("id")))
    shared_elements = store(
        elements.groupBy("element").agg(*aggregates).filter("n_rows > 1")
    )
    classes = (
        join_group_aggregates(elements, shared_elements, ["element"], spread_by="id")
        .drop("element")
        .repartition("id")
    )
    classes = classes.groupBy("id", "size", "n_rows", "name").agg(
        F.count("*").alias("weight")
    )

    cumulative_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("n_rows"), "name")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    classes = classes.withColumn("most_shared", F.sum("weight").over(cumulative_window))
    sorted_classes = F.sort_array(
        F.collect_list(F.struct("name", "weight", "most_shared"))
    ).alias("classes")
    return store(classes.groupBy("id", "size").agg(sorted_classes)).df


def build_prefix_entries(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign candidate buckets so that any two similar sets in different components share a bucket.

    Expects the output of ``build_weighted_sets`` plus a component_id column. Returns bucket (a class), centre (the
    bucket's smallest id before positional filtering), id, n_classes and ``most_shared`` (the overlap upper bound when
    this is a pair's first common class).

    The smaller set of a pair needs a greater fraction of its elements remaining than the larger one. A bucket is kept
    only if some set meets that stricter bound, and the smallest such set determines the minimum overlap for the others.
    """
    size = F.col("size")
    max_overlap = F.col("most_shared")
    entries = sets.select(
        "id", "size", "component_id", F.size("classes").alias("n_classes"), "classes"
    )
    entries = entries.select(
        "id", "size", "component_id", "n_classes", F.inline("classes")
    )
    entries = entries.filter(100 * max_overlap >= min_percent * size).withColumnRenamed(
        "name", "bucket"
    )

    min_size = F.min(
        F.when((100 + min_percent) * max_overlap >= 2 * min_percent * size, size)
    )
    is_split = F.min("component_id") < F.max("component_id")
    aggregates = named(
        centre=F.min("id"), n_rows=F.count("*"), smallest=min_size, is_split=is_split
    )
    buckets = store(
        entries.groupBy("bucket")
        .agg(*aggregates)
        .filter("is_split AND smallest IS NOT NULL")
    )
    entries = join_group_aggregates(entries, buckets, ["bucket"], spread_by="id")
    entries = entries.filter(
        (100 + min_percent) * max_overlap >= min_percent * (size + F.col("smallest"))
    )
    return entries.select("bucket", "centre", "id", "n_classes", "most_shared")
