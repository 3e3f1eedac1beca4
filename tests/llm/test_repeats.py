"""Tests for prefix-free parsing, suffix sorting and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from tests.llm.corpus import (
    deduplicate_by_id,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import get_shared_data_dir
from vitalspark.llm import jobs
from vitalspark.llm.batches import flatten_bytes
from vitalspark.llm.phrases import PhraseParser, SuffixSorter
from vitalspark.llm.repeats import remove_repeats

TEXT_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"\0" * 9, b"abcabcabc", b"the quick brown", b"fox jumps over"]
)
REPETITIVE_TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=25).map(b"".join), max_size=6
)


def brute_force_remove_repeats(texts: dict[int, str], min_length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                repeat_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
                ),
            )
        )
    return rows


def extract_excerpts(
    texts: list[bytes], parser: PhraseParser
) -> tuple[list[bytes], np.ndarray]:
    text_indices, starts, trigger_offsets, counts, _ = parser.phrases(
        *flatten_bytes(pa.array(texts, pa.binary()))
    )
    ends = starts + counts + parser.depth - 1
    return [
        texts[index][start:end] for index, start, end in zip(text_indices, starts, ends)
    ], trigger_offsets


@settings(deadline=None)
@given(REPETITIVE_TEXTS, st.sampled_from([9, 20, 31, 100, 150]))
def test_parse_covers_every_position_and_is_prefix_free(
    texts: list[bytes], depth: int
) -> None:
    def extract_ngrams(parts: list[bytes]) -> list[bytes]:
        return [
            part[start : start + depth]
            for part in parts
            for start in range(len(part) - depth + 1)
        ]

    parser = PhraseParser(depth)
    excerpts, trigger_offsets = extract_excerpts(texts, parser)
    assert extract_ngrams(excerpts) == extract_ngrams(texts) and all(
        trigger_offsets < parser.max_gap
    )
    phrases = [
        excerpt[: offset + parser.width]
        for excerpt, offset in zip(excerpts, trigger_offsets)
    ]
    suffixes = sorted(
        {
            phrase[start:]
            for phrase in phrases
            for start in range(len(phrase) - parser.width + 1)
        }
    )
    assert not any(
        next_suffix.startswith(suffix)
        for suffix, next_suffix in zip(suffixes, suffixes[1:])
    )


@settings(deadline=None)
@given(REPETITIVE_TEXTS, st.sampled_from([9, 20, 31]))
def test_dictionary_and_parse_suffixes_sort_lexicographically(
    texts: list[bytes], depth: int
) -> None:
    parser = PhraseParser(depth)
    excerpts, trigger_offsets = extract_excerpts([*texts, b"z" * depth], parser)
    sorter = SuffixSorter(pa.array(excerpts), trigger_offsets, parser)
    parse_suffixes = [
        excerpts[row][trigger_offsets[row] :] for row in sorter.parse_suffix_array()[0]
    ]
    assert parse_suffixes == sorted(parse_suffixes)
    for distance, ranks in enumerate(sorter.dictionary_suffix_ranks()):
        rows = [row for row in np.argsort(ranks) if trigger_offsets[row] >= distance]
        suffixes = [
            excerpts[row][
                trigger_offsets[row] - distance : trigger_offsets[row] + parser.width
            ]
            for row in rows
        ]
        assert suffixes == sorted(suffixes)

    seen = set()
    for excerpt, first_occurrence_mask in zip(excerpts, sorter.first_occurrences()):
        for start in range(len(excerpt) - depth + 1):
            assert (
                excerpt[start : start + depth] not in seen
            ) == first_occurrence_mask >> start & 1
            seen.add(excerpt[start : start + depth])


def test_remove_repeats_matches_brute_force(either: SparkSession) -> None:
    rng = random.Random(3)
    passage = generate_text("passage", 150)
    line = generate_text("line", 18)
    threshold_texts = [
        passage,
        f"<{passage[:99]}>",
        f"[{passage[200:300]}]",
        passage[:100] + passage[400:500],
    ]
    cross_document_texts = [
        generate_text("halves", 40)[:60],
        generate_text("halves", 40)[60:120],
        generate_text("halves", 40),
    ]
    periodic_texts = ["a" * 100, "a" * 101, "a" * 900, "é😀" * 200, "\0" * 300]
    shared_line_texts = [
        generate_text(n, 8, "ab") + line + generate_text(-n, 8, "ab")
        for n in range(1, 60)
    ]
    spliced_texts = [
        "".join(
            passage[rng.randrange(600) :][: rng.randrange(60, 200)] for _ in range(4)
        )
        for _ in range(30)
    ]
    texts = [
        *threshold_texts,
        *cross_document_texts,
        *periodic_texts,
        *shared_line_texts,
        *spliced_texts,
        *[passage] * 20,
    ]
    rows = with_edge_case_rows([*texts, generate_text("long", 20_000) * 2])
    assert sorted(
        remove_repeats(create_documents_df(either, rows)).collect()
    ) == brute_force_remove_repeats(deduplicate_by_id(rows), 100)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, generate_text(1, 90))]],
    ids=["no rows", "no bytes", "no repeats"],
)
def test_input_without_repeats_is_unchanged(
    spark: SparkSession, rows: list[tuple]
) -> None:
    assert remove_repeats(
        create_documents_df(spark, rows), 30
    ).collect() == brute_force_remove_repeats(deduplicate_by_id(rows), 30)


def test_repeated_passages_job_matches_brute_force(spark: SparkSession) -> None:
    texts = deduplicate_by_id(
        jobs.read_table(spark, get_shared_data_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_remove_repeats(
            texts, 100
        )
    ]
    assert (
        sorted(jobs.repeated_passages(spark, get_shared_data_dir("sf0.001")).collect())
        == expected
    )
