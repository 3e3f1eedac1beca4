"""Pack tokenized documents into fixed-capacity training sequences while limiting splits and padding."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.llm.batches import (
    BatchColumns,
    to_binary_array,
    map_batches,
    lengths_to_parent_indices,
    concat_ranges,
)
from vitalspark.llm.cutting_stock import Pattern, plan_cutting_patterns
from vitalspark.llm.expressions import null_to_empty
from vitalspark.llm.tables import deduplicate_by_id, store
from vitalspark.llm.vocabularies import build_text_encoder
from vitalspark.runtime import get_shuffle_partitions

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
]


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, separator: int
) -> DataFrame:
    """Tokenize each text, append ``separator``, and split the token ids into full sequences plus any remainder."""
    encode = build_text_encoder(docs.sparkSession, tokenizer_path)
    separator_ids = np.array([separator], ID_TYPE)

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> BatchColumns:
        encoded = [np.append(encode(text), separator_ids) for text in texts.to_pylist()]
        token_ids = np.concatenate(encoded, dtype=ID_TYPE)
        doc_tokens = np.array([len(ids) for ids in encoded])
        n_pieces = -(-doc_tokens // capacity)
        doc_idx = lengths_to_parent_indices(n_pieces)
        starts = concat_ranges(0, n_pieces) * capacity
        lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
        return (
            doc_ids.take(doc_idx),
            starts,
            lengths,
            doc_tokens[doc_idx],
            to_binary_array(token_ids, lengths),
        )

    return map_batches(
        docs.select("doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")),
        tokenize_batch,
        PIECES_SCHEMA,
    )


def _build_placements(
    spark: SparkSession, plan: list[tuple[Pattern, int]]
) -> DataFrame:
    """Build a lookup table from piece rank ranges to sequences and offsets, with one row per pattern and length."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, repeats in plan:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += copies * repeats
            placements.append(
                (length, first_rank, next_rank[length], first_sequence, copies, offset)
            )
            offset += length * copies
        first_sequence += repeats
    return spark.createDataFrame(
        pa.table(
            list(np.array(placements, np.int64).reshape(-1, len(PLACEMENT_COLUMNS)).T),
            PLACEMENT_COLUMNS,
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign zero-based ranks to the pieces of each length. Ranking is sharded to avoid skew on common lengths."""
    pieces = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(pieces)))
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shards = (
        pieces.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("before"))
    )
    ranked = pieces.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id")),
    )
    return ranked.join(shards.hint("merge"), ["length", "shard"]).withColumn(
        "rank", F.expr("before + rank - 1")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, separator: int = 0
) -> DataFrame:
    """Assign every token in ``docs`` (doc_id, text) to one position in a sequence of at most ``capacity`` tokens.

    A document is split only if it exceeds ``capacity``. The histogram of remainder lengths, which has at most
    ``capacity`` entries, is solved as a cutting-stock problem. Remainders are then ranked within each length, and
    each rank maps to a slot in one of the cutting patterns.

    Returns one row per piece: doc_id, start (token offset in the document), length, doc_tokens, ids (little-endian
    unsigned 32-bit integers), sequence_id and offset. Sequence ids are unique but not consecutive.

    A null or empty text yields only the separator, and texts are never truncated. Rows with a null doc_id are dropped,
    and duplicate doc_ids resolve to the maximum text. Pieces of equal length are ranked by doc_id within their shard.
    Other columns are ignored, and empty input returns no rows.
    """
    pieces = tokenize_and_split(
        deduplicate_by_id(docs, "doc_id", "text"), tokenizer_path, capacity, separator
    )
    pieces = store(pieces.withColumn("piece_id", F.monotonically_increasing_id())).df
    remainders = pieces.filter(F.col("length") < capacity)
    plan = plan_cutting_patterns(
        dict(remainders.groupBy("length").count().collect()), capacity
    )

    # Safe to broadcast: the plan has only a few patterns per possible length, regardless of corpus size.
    packed = _rank_within_length(remainders).join(
        F.broadcast(_build_placements(docs.sparkSession, plan)), "length"
    )
    packed = packed.filter("rank >= first_rank AND rank < end_rank").withColumns(
        {
            "sequence_id": F.expr("first_sequence + (rank - first_rank) DIV copies"),
            "offset": F.expr("first_offset + (rank - first_rank) % copies * length"),
        }
    )
    full_pieces = pieces.filter(F.col("length") == capacity).withColumns(
        {
            "sequence_id": F.col("piece_id") + sum(repeats for _, repeats in plan),
            "offset": F.lit(0).cast("long"),
        }
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "sequence_id",
        "offset",
    ]
    return packed.select(columns).unionByName(full_pieces.select(columns))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, padding: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into rows of sequence_id, n_tokens, doc_ids, offsets and ids.

    The ids are right-padded to ``capacity`` with ``padding``, unless the token count is a power of two. Packing has
    already handled nulls, duplicate rows and long texts, so each piece is assumed to appear once. Other columns are
    ignored, and empty input returns no rows.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = F.rpad(
        token_ids,
        padded_length * ID_TYPE.itemsize,
        F.lit(np.array(padding, ID_TYPE).tobytes()),
    )
    boundaries = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    return sequences.select(
        "sequence_id", "n_tokens", *boundaries, padded_ids.alias("ids")
    )
