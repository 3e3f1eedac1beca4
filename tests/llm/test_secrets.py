"""Tests for pattern-based and token-efficiency secret detection. All credentials are fake."""

import hashlib
import random
import re
import string
from pathlib import Path

import pytest
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    evaluate_expression,
    generate_text,
)
from tests.support import get_shared_data_dir
from vitalspark.llm import jobs
from vitalspark.llm.secrets import SecretScanner, build_secret_scanner
from vitalspark.llm.vocabularies import resolve_vocabulary_path

FAKE_API_KEY = "q7Zp2LxV9mK4tRb8Wn3YcJ6h"
FAKE_DIGEST = hashlib.sha1(b"made up").hexdigest()


@pytest.fixture(scope="module")
def scanner(spark: SparkSession) -> SecretScanner:
    return build_secret_scanner(spark, resolve_vocabulary_path(jobs.RANKS_FILE))


def findings(
    spark: SparkSession, scanner: SecretScanner, texts: list[str]
) -> list[list[Row]]:
    return evaluate_expression(spark, scanner.findings("text"), texts)


def compute_expected_report(doc_id: int | None, text: str | None) -> tuple:
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = {
        kind: [
            m.span()
            for m in re.finditer(pattern, text or "")
            if len(m[1]) >= min_length
        ]
        for kind, pattern, min_length in rules
    }
    sorted_spans = sorted(
        ((kind, *span) for kind in spans for span in spans[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in sorted_spans)
    return (
        doc_id,
        *map(len, spans.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_known_secret_formats_match_reference_regexes(
    spark: SparkSession, tmp_path: Path
) -> None:
    rng = random.Random(0)
    fragments = [
        "Token",
        "PASSWD",
        "api_key",
        "ApiKey",
        "ſecret",
        "toKen",
        "=",
        " : ",
        "'",
        '"',
        "😀",
        "\n",
        "abc",
        "x",
    ]
    fragments += ["token=", "secret:", "AKIA", "AKIA" + "7" * 15, "0" * 23, FAKE_DIGEST]
    texts = [
        *("".join(rng.choices(fragments, k=12)) for _ in range(500)),
        *EDGE_CASE_TEXTS,
        f"{generate_text(0, 50_000)} token={FAKE_API_KEY}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, FAKE_DIGEST)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = [row[:5] for row in jobs.secret_report(spark, str(tmp_path)).collect()]
    assert sorted(actual, key=str) == sorted(
        (compute_expected_report(*row) for row in rows), key=str
    )


def test_assignment_span_covers_keyword_and_value(
    spark: SparkSession, tmp_path: Path
) -> None:
    create_documents_df(
        spark, [(1, f'😀 my_Token = "{FAKE_DIGEST}" password=short')]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected_spans = "assign:5:54,hex:14:54"
    report_df = jobs.secret_report(spark, str(tmp_path))
    assert report_df.collect() == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )
    ]


@pytest.mark.parametrize(
    "extra", [string.ascii_letters, string.ascii_letters + "+/", string.ascii_lowercase]
)
def test_detects_random_keys_by_token_efficiency(
    spark: SparkSession, scanner: SecretScanner, extra: str
) -> None:
    rng = random.Random(1)
    texts = [
        f"é😀 {''.join(rng.choices(extra + string.digits, k=32))}, then"
        for _ in range(300)
    ]
    spans = [
        [finding[:3] for finding in row] for row in findings(spark, scanner, texts)
    ]
    assert spans.count([("random", 3, 35)]) >= 0.97 * len(texts)


def test_random_spans_match_reference_tokenizer(
    spark: SparkSession, scanner: SecretScanner
) -> None:
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(jobs.TOKENIZER_FILE))
    # Candidates range from random characters to mostly words. Their prefix matches no known identifier format,
    # so detection depends only on token efficiency.
    fragments = [*string.ascii_letters, *["house", "Window", "table"] * 6]
    texts = [
        " ".join(
            "7Q7q7" + "".join(rng.choices(fragments, k=n)) for n in range(4, 21, 2)
        )
        for _ in range(60)
    ]

    def compute_expected_findings(text: str) -> list[tuple]:
        candidates = [
            (match, len(match[0]) / len(tokenizer.encode(match[0])))
            for match in re.finditer(r"\S{20,}", text)
        ]
        return [
            ("random", *match.span(), efficiency)
            for match, efficiency in candidates
            if efficiency <= 2
        ]

    assert findings(spark, scanner, texts) == list(
        map(compute_expected_findings, texts)
    )
    assert 50 < sum(len(compute_expected_findings(text)) for text in texts) < 300


def test_ignores_words_digests_and_identifiers(
    spark: SparkSession, scanner: SecretScanner
) -> None:
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean getHTTPResponse2ForCurrentUser",
        "MAX_CONNECTION_POOL_SIZE_V2 /usr/lib/x86_64-linux-gnu/libssl3 impl/blake2b-load-sse41",
        "2024-01-31T120000Z-000042 123e4567-e89b-12d3-a456-426614174000 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        f"{FAKE_DIGEST.upper()} sha384-{FAKE_API_KEY}{FAKE_API_KEY} checksum: {FAKE_API_KEY} data:image/png;base64,{FAKE_API_KEY}",
        string.ascii_letters + string.digits,
        "-" * 100_000 + " " + "mn" * 100_000,
    ]
    assert findings(spark, scanner, benign_texts) == [[]] * len(benign_texts)
    assert findings(spark, scanner, []) == []


def test_redaction_replaces_only_secret_values(
    spark: SparkSession, scanner: SecretScanner
) -> None:
    texts = [
        f'😀 token = "{FAKE_DIGEST}" and {FAKE_API_KEY}.',
        f"password:{FAKE_API_KEY}.{FAKE_DIGEST} end",
        *EDGE_CASE_TEXTS,
    ]
    redacted = evaluate_expression(spark, scanner.redacted("text"), texts)
    assert redacted == [
        '😀 token = "[SECRET]" and [SECRET].',
        "password:[SECRET] end",
        *EDGE_CASE_TEXTS,
    ]


def test_shared_dataset_has_no_random_key_false_positives(spark: SparkSession) -> None:
    report_pdf = jobs.secret_report(spark, get_shared_data_dir("sf0.01")).toPandas()
    assert (
        report_pdf["n_assign"].sum() > 0
        and not report_pdf["spans"].str.contains("random").any()
    )


def test_invalid_utf8_byte_counts_as_one_character(
    spark: SparkSession, scanner: SecretScanner
) -> None:
    malformed_text = F.concat(F.lit(b"\xff ").cast("string"), "text")
    assert [
        finding[:3]
        for finding in evaluate_expression(
            spark, scanner.findings(malformed_text), [FAKE_DIGEST]
        )[0]
    ] == [("hex", 2, 42)]
