"""Exact substring deduplication: remove long byte strings seen earlier in the corpus, using prefix-free parsing.

Phrase metadata is shuffled without the text. Phrases with a unique closing trigger cannot start a repeat and are
filtered out. The rest are sharded by trigger, and each shard sorts its dictionary and parse (``phrases.SuffixSorter``).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import (
    BatchColumns,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_batches,
    concat_ranges,
)
from vitalspark.llm.expressions import null_to_empty
from vitalspark.llm.phrases import PhraseParser, SuffixSorter
from vitalspark.llm.tables import (
    MaterializedTable,
    join_group_aggregates,
    deduplicate_by_id,
    store,
)
from vitalspark.operators.groups import flag_matches
from vitalspark.runtime import (
    CHUNK_ROWS,
    GROUP_ROWS,
    get_row_limit,
    get_shuffle_partitions,
    repartition_fixed,
)

PHRASES_SCHEMA = "doc_id long, start int, lead byte, n_positions byte, trigger long"
FIRST_OCCURRENCES_SCHEMA = "doc_id long, start int, fresh long"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
# Shards are hash-partitioned across tasks, so each task needs several to keep the load balanced.
SHARDS_PER_TASK = 6


def _parse_phrases(docs: DataFrame, parser: PhraseParser) -> DataFrame:
    def parse_batch(doc_ids: pa.Array, texts: pa.Array) -> BatchColumns:
        text_idx, *phrase_columns = parser.phrases(*flatten_bytes(texts))
        return doc_ids.take(text_idx), *phrase_columns

    return map_batches(docs, parse_batch, PHRASES_SCHEMA)


def _find_frequent_triggers(df: DataFrame, threshold: int) -> MaterializedTable:
    return store(
        df.groupBy("trigger")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > threshold)
    )


def _keep_earliest(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the smallest (doc_id, start)."""
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct("doc_id", "start")).alias("place"))
        .select(*keys, "place.*")
    )


def _find_first_occurrences(
    excerpts: DataFrame, n_excerpts: int, parser: PhraseParser
) -> DataFrame:
    """Return rows whose ``fresh`` bitmask marks the offsets from ``start`` at which a substring first occurs."""

    def process_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        excerpt_ids = (
            shard["excerpt"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        shard = shard.take(np.unique(excerpt_ids, return_index=True)[1])
        sorter = SuffixSorter(
            shard["excerpt"].combine_chunks(),
            shard["lead"].to_numpy().astype(np.int64),
            parser,
        )
        bitmasks = sorter.first_occurrences()
        return (
            shard.select(["doc_id", "start"])
            .append_column("fresh", pa.array(bitmasks))
            .filter(bitmasks != 0)
        )

    n_shards = SHARDS_PER_TASK * max(
        n_excerpts // get_row_limit(excerpts, GROUP_ROWS),
        get_shuffle_partitions(excerpts),
    )
    sharded = excerpts.select(
        F.pmod("trigger", F.lit(n_shards)).alias("shard"),
        "doc_id",
        "start",
        "lead",
        "excerpt",
    )
    return (
        repartition_fixed(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, FIRST_OCCURRENCES_SCHEMA)
    )


def _split_into_runs(excerpts: DataFrame, run_length: int, depth: int) -> DataFrame:
    """Split excerpts into runs of up to ``run_length`` positions, grouped by distance to the trigger.

    All substrings in a run share nearly ``depth`` bytes, whose hash replaces the trigger as the shard key.
    """
    min_distance = F.col("lead") - (F.length("excerpt") - depth)
    lower_bounds = F.explode(
        F.sequence(
            min_distance - min_distance % run_length,
            F.col("lead").cast("int"),
            F.lit(run_length),
        )
    )
    low = F.col("low")
    high = F.least(F.col("low") + run_length - 1, "lead")
    run_offset = F.col("lead") - high
    return (
        repartition_fixed(excerpts, "doc_id", "start")
        .withColumn("low", lower_bounds)
        .withColumns(
            {
                "start": F.col("start") + run_offset,
                "lead": high.cast("byte"),
                "excerpt": F.substring(
                    "excerpt",
                    run_offset + 1,
                    high - F.greatest(low, min_distance) + depth,
                ),
                "trigger": F.xxhash64(
                    F.substring(
                        "excerpt", F.col("lead") - low + 1, depth - run_length + 1
                    )
                ),
            }
        )
    )


def _rebalance_excerpts(excerpts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Assign a ``trigger`` shard key that co-locates equal substrings, with at most one chunk of excerpts per key.

    Most frequent triggers lie inside a heavily duplicated passage and deduplicate to one excerpt before any shuffle.
    Triggers at the passage boundaries appear in many different contexts and remain skewed, so their excerpts are split
    until the surrounding bytes distinguish them.
    """
    excerpts = excerpts.withColumn(
        "trigger", F.xxhash64(F.substring("excerpt", F.col("lead") + 1, parser.width))
    )
    balanced = excerpts.filter("NOT is_frequent").drop("is_frequent")
    frequent = excerpts.filter("is_frequent")
    for run_length in (8, 1):
        deduplicated = store(_keep_earliest(frequent, "trigger", "lead", "excerpt")).df
        skewed_keys = _find_frequent_triggers(
            deduplicated, get_row_limit(deduplicated, CHUNK_ROWS)
        )
        if not skewed_keys.size:
            return balanced.unionByName(deduplicated)
        deduplicated = flag_matches(
            deduplicated, skewed_keys.df.select("trigger"), "is_crowded"
        )
        balanced = balanced.unionByName(
            deduplicated.filter("NOT is_crowded").drop("is_crowded")
        )
        frequent = _split_into_runs(
            deduplicated.filter("is_crowded"), run_length, parser.depth
        )
    return balanced.unionByName(_keep_earliest(frequent, "trigger", "lead", "excerpt"))


def _find_repeat_starts(
    offsets: np.ndarray, phrases: pa.Array, first_occurrences: pa.Array
) -> np.ndarray:
    """Return the batch positions that belong to a candidate phrase and are not first occurrences."""

    def unpack(lists: pa.Array, field: str) -> tuple[np.ndarray, np.ndarray]:
        text_starts = np.repeat(offsets[:-1], pc.list_value_length(lists).fill_null(0))
        entries = lists.flatten()
        return (
            text_starts + entries.field("start").to_numpy(),
            entries.field(field).to_numpy(),
        )

    is_repeat = np.zeros(offsets[-1], bool)
    is_repeat[concat_ranges(*unpack(phrases, "n_positions"))] = True
    starts, bitmasks = unpack(first_occurrences, "fresh")
    entry_idx, bit_idx = np.divmod(
        np.flatnonzero(np.unpackbits(bitmasks.view(np.uint8), bitorder="little")), 64
    )
    is_repeat[starts[entry_idx] + bit_idx] = False
    return np.flatnonzero(is_repeat)


def _remove_repeated_spans(annotated_docs: DataFrame, depth: int) -> DataFrame:
    def remove_spans(
        doc_ids: pa.Array,
        texts: pa.Array,
        phrases: pa.Array,
        first_occurrences: pa.Array,
    ) -> BatchColumns:
        data, offsets = flatten_bytes(texts)
        repeats = _find_repeat_starts(offsets, phrases, first_occurrences)
        text_idx = np.searchsorted(offsets, repeats, side="right") - 1
        is_span_start = (np.diff(repeats, prepend=0) > depth) | (
            np.diff(text_idx, prepend=-1) > 0
        )
        starts = repeats[is_span_start]
        ends = repeats[np.roll(is_span_start, -1)] + depth
        text_idx = text_idx[is_span_start]

        segment_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        retained_lengths = np.diff(offsets) - np.bincount(
            text_idx, ends - starts, len(texts)
        ).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
        )
        spans = to_list_array(spans, np.bincount(text_idx, minlength=len(texts)))
        return (
            doc_ids,
            np.diff(offsets),
            spans,
            to_binary_array(retained_bytes, retained_lengths),
        )

    return map_batches(
        annotated_docs.select("doc_id", "text", "phrases", "firsts"),
        remove_spans,
        RESULT_SCHEMA,
    )


def _collect_per_document(df: DataFrame, output_col: str, *columns: str) -> DataFrame:
    return store(
        df.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias(output_col))
    ).df.hint("merge")


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every substring of ``min_bytes`` bytes that has an earlier occurrence.

    Occurrences are ordered by doc_id, then by start offset. Substrings are matched against the original input, may
    overlap, and never span documents. Matching is byte-exact: hashes are used only for partitioning. Returns doc_id,
    n_bytes, spans (the maximal removed UTF-8 byte ranges, end-exclusive) and kept, which is binary because a span
    boundary can split a multi-byte character.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Among identical texts, the
    smallest doc_id keeps its bytes. Rows with a null doc_id are dropped, and duplicate doc_ids resolve to the maximum
    text. Texts of any length are read in full, other columns are ignored, and empty input returns no rows.
    """
    parser = PhraseParser(min_bytes)
    docs = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", null_to_empty("text").cast("binary").alias("text")
    )
    all_phrases = _parse_phrases(docs, parser)
    repeated_triggers = _find_frequent_triggers(all_phrases, 1)
    candidates = join_group_aggregates(
        all_phrases, repeated_triggers, ["trigger"], spread_by="doc_id"
    )
    candidates = candidates.withColumn(
        "is_frequent", F.col("n_rows") > get_row_limit(docs, CHUNK_ROWS) // 8
    )
    phrases = _collect_per_document(
        candidates, "phrases", "start", "lead", "n_positions", "is_frequent"
    )

    excerpt = F.substring(
        "text", F.col("start") + 1, F.col("n_positions") + (min_bytes - 1)
    ).alias("excerpt")
    excerpts = docs.join(phrases, "doc_id").select(
        "doc_id", "text", F.inline("phrases")
    )
    excerpts = store(excerpts.select("doc_id", "start", "lead", "is_frequent", excerpt))
    first_occurrences = _find_first_occurrences(
        _rebalance_excerpts(excerpts.df, parser), excerpts.size, parser
    )
    first_occurrences = _collect_per_document(
        first_occurrences, "firsts", "start", "fresh"
    )
    return _remove_repeated_spans(
        docs.join(phrases, "doc_id", "left").join(first_occurrences, "doc_id", "left"),
        min_bytes,
    )
