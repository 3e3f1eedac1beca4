"""Find benchmark items inside documents by size-partitioned MinHash containment search (after Zhu et al., 2016).

A short item in a long document has a tiny Jaccard similarity, so fixed-size sketches would miss it. Items and
documents are therefore partitioned by shingle count, and each pair of partitions has its own sketch size.
The sketches are bottom-k MinHash: a set's k smallest hashes. A pair is a candidate when its smallest shared hash
appears in both sketches, and candidates are verified on the shingles themselves.

Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.expressions import let, find_all_matches, null_to_empty
from vitalspark.llm.tables import MaterializedTable, deduplicate_by_id, store

# Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so each of their letters counts as a word.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD_CHARS = r"\p{L}\p{M}\p{N}"
WORD_PATTERN = f"[{WORD_CHARS}&&[^{UNSPACED_SCRIPT_RANGES}]]+|[{WORD_CHARS}]"
# Ratio between the largest and smallest set sizes in a size partition.
PARTITION_RATIO = 1.25
NUM_SALTS = 32


def _tokenize(text: Column) -> Column:
    return find_all_matches(F.lower(null_to_empty(text)), WORD_PATTERN)


def _map_ngrams(text: Column, width: int, map_fn: Callable[..., Column]) -> Column:
    """Return the distinct ``map_fn`` results over n-grams of ``width`` words. Short texts give one null-padded n-gram."""

    def map_windows(words: Column) -> Column:
        # Access words individually, because a slice within a lambda copies the whole array.
        def map_window(start: Column) -> Column:
            return map_fn(*(F.get(words, start + offset) for offset in range(width)))

        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.when(F.size(words) > 0, F.transform(starts, map_window))

    return F.array_distinct(let(_tokenize(text), map_windows))


def shingles(text: Column, width: int) -> Column:
    """Return a text's distinct shingles, ignoring case and punctuation, or null if it has no words."""
    return _map_ngrams(text, width, partial(F.concat_ws, " "))


def sorted_shingle_hashes(text: Column, width: int) -> Column:
    """Return the hashes of ``shingles`` in ascending order, so that the first k are the bottom-k sketch."""
    return F.sort_array(_map_ngrams(text, width, F.xxhash64))


def size_partition(size: Column) -> Column:
    """Return the partition p for which ``PARTITION_RATIO**p <= size < PARTITION_RATIO**(p + 1)``."""
    return F.floor(F.log(size) / math.log(PARTITION_RATIO))


def item_sketch_size(partition: Column, threshold: float) -> Column:
    """Return one more than the number of shingles a contained item in this partition may lack, ensuring an overlap."""
    return (
        F.floor(F.pow(F.lit(PARTITION_RATIO), partition + 1) * (1 - threshold)) + 1
    ).cast("int")


def document_sketch_size(
    partition: Column, item_partition: Column, threshold: float, miss_rate: float
) -> Column:
    """Return the document sketch size that misses a contained item with probability at most ``miss_rate``.

    The k smallest of u hashes exclude s given hashes with probability below (1 - k/u)^s. The worst case is the
    largest document and the smallest item of the two partitions.
    """
    min_shared = F.ceil(F.pow(F.lit(PARTITION_RATIO), item_partition) * threshold)
    sketch_fraction = 1 - F.pow(F.lit(miss_rate), 1 / min_shared)
    return F.ceil(F.pow(F.lit(PARTITION_RATIO), partition + 1) * sketch_fraction).cast(
        "int"
    )


def _build_sketch(
    text: Column, width: int, sketch_size: Callable[[Column], Column]
) -> Column:
    """Return two columns: the text's size partition and its ``sketch_size(partition)`` smallest shingle hashes."""

    def take_bottom_k(hashes: Column) -> Column:
        partition = size_partition(F.array_size(hashes))
        return F.struct(
            partition.alias("partition"),
            F.slice(hashes, 1, sketch_size(partition)).alias("hashes"),
        )

    return F.inline(
        F.transform(F.array(sorted_shingle_hashes(text, width)), take_bottom_k)
    )


def _probe_index(
    entries: DataFrame, index: MaterializedTable, key: str, max_broadcast: int
) -> DataFrame:
    """Join document entries to an item index, using a salted join if the index is too large to broadcast."""
    if index.size <= max_broadcast:
        return entries.join(F.broadcast(index.df), key)
    salted_index = index.df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return entries.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(NUM_SALTS))).join(
        salted_index.hint("merge"), [key, "salt"]
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int,
    threshold: float,
    miss_rate: float,
    max_broadcast: int,
) -> DataFrame:
    """Generate candidate pairs from sketches and verify their containment, for a single shingle width."""
    text = F.col("text")
    index = items.select(
        "item",
        _build_sketch(
            text,
            shingle_words,
            lambda partition: item_sketch_size(partition, threshold),
        ),
    )
    index = store(
        index.select(
            "item",
            F.col("partition").alias("item_partition"),
            F.explode("hashes").alias("hash"),
        )
    )
    min_item_partition = F.lit(index.df.agg(F.min("item_partition")).first()[0] or 0)

    def sketch_size(
        partition: Column, item_partition: Column = min_item_partition
    ) -> Column:
        return document_sketch_size(partition, item_partition, threshold, miss_rate)

    sketches = docs.select("doc_id", _build_sketch(text, shingle_words, sketch_size))
    sketches = sketches.select(
        "doc_id", "partition", F.posexplode("hashes").alias("rank", "hash")
    )
    hits = _probe_index(sketches, index, "hash", max_broadcast)
    hits = hits.filter(
        F.col("rank") < sketch_size(F.col("partition"), F.col("item_partition"))
    )
    candidates = store(hits.select("doc_id", "item").distinct())

    item_shingles = items.select(
        "item",
        "item_id",
        F.explode(F.array(shingles(text, shingle_words))).alias("shingles"),
    )
    n_item_shingles = F.size("shingles").cast("long").alias("n_item_shingles")
    item_shingles = store(
        item_shingles.select(
            "item", "item_id", n_item_shingles, F.explode("shingles").alias("shingle")
        )
    )
    candidate_docs = docs.join(candidates.hinted(), "doc_id", "semi")
    shared = candidate_docs.select(
        "doc_id", F.explode(shingles(text, shingle_words)).alias("shingle")
    )
    shared = _probe_index(
        shared, item_shingles, "shingle", max_broadcast // shingle_words
    )
    counts = shared.groupBy("doc_id", "item", "item_id", "n_item_shingles").agg(
        F.count("*").alias("n_shared")
    )
    containment = F.col("n_shared") / F.col("n_item_shingles")
    verified = counts.join(candidates.hinted(), ["doc_id", "item"], "semi").filter(
        containment >= threshold
    )
    return verified.select(
        "doc_id",
        "item_id",
        "n_shared",
        "n_item_shingles",
        containment.alias("containment"),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    miss_rate: float = 1e-6,
    max_broadcast: int = 4_000_000,
    min_words: int = 3,
) -> DataFrame:
    """Find pairs of ``docs`` (doc_id, text) and ``items`` (item_id, text) where the document contains the item.

    A document contains an item if it has at least a ``threshold`` fraction of the item's distinct shingles. Each such
    pair is missed with probability at most ``miss_rate``, and there are no false positives. Item sketches are broadcast
    up to ``max_broadcast`` entries, and shuffled beyond that. Returns doc_id, item_id, n_shared, n_item_shingles and
    containment.

    Items shorter than a shingle are matched whole, which takes an extra pass for each such length. Items shorter than
    ``min_words`` would match by chance, so they only match documents consisting of exactly those words.

    Null texts and texts without words match nothing, and texts are never truncated. Documents with a null doc_id are
    dropped, and the rest are deduplicated by doc_id, keeping the greatest text. Each distinct (item_id, text) pair is
    an item, even with a null id. Other columns are ignored, and an empty table gives no pairs.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    n_words = F.size(_tokenize(F.col("text")))
    width = F.when(n_words.between(min_words, shingle_words), n_words).otherwise(
        shingle_words
    )
    items = items.select(
        "item_id",
        "text",
        F.xxhash64("item_id", "text").alias("item"),
        width.alias("width"),
    )

    def search(width: int) -> DataFrame:
        items_for_width = items.filter(F.col("width") == width).distinct()
        return _find_matches(
            docs, items_for_width, width, threshold, miss_rate, max_broadcast
        )

    widths = items.agg(F.collect_set("width")).first()[0] or [shingle_words]
    return reduce(DataFrame.union, map(search, widths))
