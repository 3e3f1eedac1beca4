"""Tests for cutting-stock plans against known optima and for lossless round trips of packed sequences."""

import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import get_shared_data_dir
from vitalspark.llm import cutting_stock, jobs
from vitalspark.llm.packing import assemble_sequences, pack_documents
from vitalspark.llm.vocabularies import build_text_encoder, resolve_vocabulary_path

TOKENIZER_PATH = resolve_vocabulary_path(jobs.TOKENIZER_FILE)


def count_sequences(plan: list[tuple[Counter, int]]) -> int:
    return sum(repeats for _, repeats in plan)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)))
def test_patterns_fit_capacity_and_meet_demand_exactly(demand: dict[int, int]) -> None:
    packed_counts = Counter()
    for pattern, repeats in cutting_stock.plan_cutting_patterns(demand, 40):
        assert 0 < sum(pattern.elements()) <= 40
        packed_counts.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    assert packed_counts == demand


def test_column_generation_solves_first_fit_worst_case() -> None:
    demand = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert count_sequences(cutting_stock.first_fit_decreasing(demand, 100)) == 11_000
    assert count_sequences(cutting_stock.plan_cutting_patterns(demand, 100)) == 9_000


def brute_force_min_sequences(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of sequences, using bitmask dynamic programming to cover every piece order.

    For each subset of pieces, minimize the sequence count and then the space used in the last sequence.
    """
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = [
            (*best[subset ^ 2**last], length)
            for last, length in enumerate(lengths)
            if subset >> last & 1
        ]
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in transitions
            )
        )
    return best[-1][0]


def test_small_histograms_pack_within_one_sequence_of_optimum() -> None:
    rng = random.Random(0)
    cases = [rng.choices(rng.sample(range(5, 30), 5), k=11) for _ in range(100)]
    optimality_gaps = [
        count_sequences(cutting_stock.plan_cutting_patterns(Counter(lengths), 40))
        - brute_force_min_sequences(lengths, 40)
        for lengths in cases
    ]
    assert set(optimality_gaps) <= {0, 1} and optimality_gaps.count(0) >= 95


def test_knapsack_finds_highest_value_pattern() -> None:
    prices = np.append(
        0, np.random.default_rng(1).uniform(-0.02, 0.12, 14) * np.arange(1, 15)
    )

    def compute_max_value(capacity: int) -> float:
        return max(
            [
                0,
                *(
                    prices[length] + compute_max_value(capacity - length)
                    for length in range(1, capacity + 1)
                ),
            ]
        )

    value, pattern = next(cutting_stock.price_patterns(prices))
    assert (
        value
        == pytest.approx(compute_max_value(14))
        == prices[list(pattern.elements())].sum()
    )


@pytest.mark.parametrize("file_name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(
    spark: SparkSession, file_name: str
) -> None:
    path = resolve_vocabulary_path(file_name)
    rng = random.Random(0)
    added_token = json.loads(Path(path).read_text())["added_tokens"][-1]["content"]
    alphabet = [*map(chr, range(0x3000)), *" \n's1" * 2_000]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        f"a{added_token}b",
        "\n" * 1_100_000 + "x",
        "".join(rng.choices(alphabet, k=50_000)),
    ]
    encode = build_text_encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)
    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_pieces_reconstruct_documents_and_fill_sequences_contiguously(
    spark: SparkSession,
) -> None:
    full_sequence_text = " a" * 63
    equal_length_texts = [" b" * 20] * 40
    rows = with_edge_case_rows(
        [
            *(generate_text(n, n % 37) for n in range(1, 150)),
            generate_text(0, 20_000),
            full_sequence_text,
            *equal_length_texts,
        ]
    )
    pieces_df = pack_documents(
        create_documents_df(spark, rows), TOKENIZER_PATH, capacity=64
    )
    tokens_by_doc = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and piece.length == min(
            piece.doc_tokens - piece.start, 64
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        pieces_by_sequence[piece.sequence_id].append(
            (piece.offset, piece.length, piece.ids)
        )
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in deduplicate_by_id(rows).items()
    }

    for sequence in assemble_sequences(pieces_df, capacity=64, padding=9).collect():
        offsets, lengths, token_ids = zip(
            *sorted(pieces_by_sequence.pop(sequence.sequence_id))
        )
        assert [*offsets, sequence.n_tokens] == [
            0,
            *accumulate(lengths),
        ] and sequence.n_tokens <= 64
        n_padding_tokens = (
            0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        )
        assert sequence.ids == b"".join(token_ids) + b"\x09\0\0\0" * n_padding_tokens
    assert not pieces_by_sequence


def test_handles_empty_input_and_only_full_sequences(spark: SparkSession) -> None:
    assert (
        pack_documents(create_documents_df(spark, []), TOKENIZER_PATH).collect() == []
    )
    assert pack_documents(
        create_documents_df(spark, [(1, " a" * 7)]), TOKENIZER_PATH, 4
    ).select("offset").collect() == [(0,), (0,)]


def test_packed_pieces_job_has_low_padding_overhead(spark: SparkSession) -> None:
    pieces_pdf = jobs.packed_pieces(spark, get_shared_data_dir("sf0.01")).toPandas()
    assert (
        pieces_pdf["length"].sum() > 0.99 * 1024 * pieces_pdf["sequence_id"].nunique()
    )
    first_doc = jobs.read_table(
        spark, get_shared_data_dir("sf0.01"), "documents"
    ).first()
    token_ids = np.array(
        [*Tokenizer.from_file(TOKENIZER_PATH).encode(first_doc.text).ids, 0], "<u4"
    )
    assert pieces_pdf.set_index(["doc_id", "start"])["ids_crc32"][
        first_doc.doc_id, 0
    ] == zlib.crc32(token_ids[:1024])
