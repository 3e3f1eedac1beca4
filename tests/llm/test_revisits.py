"""Tests for revisit resolution: example cases and a brute-force check of the as-of join. Crawl data is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import Row, SparkSession

from tests.llm.corpus import table
from vitalspark.llm.__main__ import main
from vitalspark.llm.revisits import (
    NOT_MODIFIED_PROFILE,
    RECORDS_SCHEMA,
    canonicalize_url,
    resolve_revisits,
)

URL_NORMALIZATION_CASES = {
    "HTTP://user:pw@WWW.Example.COM.:80": "example.com/",
    " <https://example.com:443/#top> ": "example.com/",
    "http://example.com:443/A": "example.com:443/A",
    "http://example.com/a/./b/../../../c/.d/..": "example.com/c/",
    "http://example.com/%7euser/%2f%c3%a9%": "example.com/~user/%2F%C3%A9%",
    "http://example.com?b=2&utm_source=feed&&a=%31": "example.com/?a=1&b=2",
    "http://example.com/?UTM_medium=x": "example.com/",
    "http://[::1]:8080/": "[::1]:8080/",
    "dns:example.com": None,
    "": None,
    None: None,
}


def make_timestamp(seconds: int | None) -> datetime | None:
    return (
        None
        if seconds is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
    )


def parse_headers(headers: str | None) -> list[tuple] | None:
    return headers and [tuple(line.split(": ")) for line in headers.split("|")]


def response(
    name: str | None,
    path: str,
    seconds: int | None,
    headers: str | None = "ETag: 1",
    **overrides: object,
) -> tuple:
    status = overrides.get("status", 200)
    payload = overrides.get("payload", str(name).encode())
    url = f"http://a.test/{path}"
    return (
        name,
        "response",
        None,
        overrides.get("truncated"),
        url,
        make_timestamp(seconds),
        status,
        parse_headers(headers),
        payload,
    )


def make_revisit_record(
    name: str | None,
    path: str | None,
    seconds: int | None,
    headers: str | None = "etag: 1",
) -> tuple:
    url = path and f"https://WWW.A.test/{path}#again"
    return (
        name,
        "revisit",
        f"warc/1.1{NOT_MODIFIED_PROFILE}",
        None,
        url,
        make_timestamp(seconds),
        None,
        parse_headers(headers),
        None,
    )


def collect_resolved_revisits(spark: SparkSession, records: list[tuple]) -> list[Row]:
    return sorted(resolve_revisits(table(spark, records, RECORDS_SCHEMA)).collect())


def test_canonicalizes_url_variants(spark: SparkSession) -> None:
    urls_df = table(spark, zip(URL_NORMALIZATION_CASES), "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url("url")).collect())
        == URL_NORMALIZATION_CASES
    )


def test_cache_validators_determine_outcome(spark: SparkSession) -> None:
    cases = [
        ("ETag: 1", "etag: 1", "resolved"),
        ("ETag: 1", "ETAG: W/1", "resolved"),
        ("ETag: W/1", "ETag: W/1", "resolved"),
        ("ETag: W/1", "ETag: 1", "changed"),
        ("ETag: 1|Last-Modified: Mon", "ETag: 2|Last-Modified: Mon", "changed"),
        ("ETag: 1|Last-Modified: Mon", "Last-Modified: Mon", "resolved"),
        ("Last-Modified: Mon", "Last-Modified: Tue", "changed"),
        ("ETag: 1", "Last-Modified: Mon", "unverified"),
        (None, None, "unverified"),
    ]
    records = [
        response(f"r{i}", str(i), 0, stored_headers)
        for i, (stored_headers, _, _) in enumerate(cases)
    ]
    records += [
        make_revisit_record(f"v{i}", str(i), 1, revisit_headers)
        for i, (_, revisit_headers, _) in enumerate(cases)
    ]
    expected = [
        (case[2], f"r{i}".encode() if case[2] == "resolved" else None)
        for i, case in enumerate(cases)
    ]
    assert [
        (row.outcome, row.payload) for row in collect_resolved_revisits(spark, records)
    ] == expected


def test_only_permitted_headers_are_merged(spark: SparkSession) -> None:
    stored_headers = "Content-Length: 9|Content-Type: text/html|Link: a|Link: b|Server: old|ETag: 1|Transfer-Encoding: chunked"
    revisit_headers = "content-length: 0|link: c|link: d|etag: 1|Connection: close, X-Hop|X-Hop: 1|Keep-Alive: 5|Age: 3"
    payload = bytes(range(256)) * 20_000
    (row,) = collect_resolved_revisits(
        spark,
        [
            response("r", "x", 0, stored_headers, payload=payload),
            make_revisit_record("v", "x", 1, revisit_headers),
        ],
    )
    assert row.headers == parse_headers(
        "Content-Length: 9|Content-Type: text/html|Server: old|link: c|link: d|etag: 1|Age: 3"
    )
    assert row.payload == payload


def test_matches_only_earlier_complete_responses(either: SparkSession) -> None:
    incomplete_overrides = {"status": 206}, {"truncated": "length"}, {"payload": None}
    records = [
        *(response(name, "x", 10) for name in ("tie 1", "tie 2", "tie 2", None)),
        *(
            response(f"partial {i}", "x", 20, **overrides)
            for i, overrides in enumerate(incomplete_overrides)
        ),
        response("undated", "x", None),
        response("same instant", "x", 30, payload=b""),
        *[make_revisit_record("a", "x", 30)] * 2,
        *(
            make_revisit_record(*fields)
            for fields in [
                ("b", "x", 10**8),
                ("c", "x", 10),
                ("d", "x", None),
                ("e", None, 30),
            ]
        ),
        make_revisit_record(None, "x", 30),
        (
            "other profile",
            "revisit",
            "warc/1.1/revisit/identical-payload-digest",
            *response("", "x", 40)[3:],
        ),
        ("all null", *[None] * 8),
    ]
    actual = [
        (row.record_id, row.outcome, row.response_id)
        for row in collect_resolved_revisits(either, records)
    ]
    assert actual[:2] == [("a", "resolved", "tie 2"), ("b", "resolved", "same instant")]
    assert actual[2:] == [(name, "no_response", None) for name in "cde"]


def test_as_of_join_matches_brute_force(either: SparkSession) -> None:
    rng = random.Random(0)
    fetches = [
        (rng.choice(["hot", str(rng.randrange(20))]), rng.randrange(100) * 900)
        for _ in range(600)
    ]
    responses = dict(enumerate(fetches[:80], start=100))
    revisits = dict(enumerate(fetches[80:], start=200))
    records = [
        response(str(record_id), *fetch) for record_id, fetch in responses.items()
    ]
    records += [
        make_revisit_record(str(record_id), *fetch)
        for record_id, fetch in revisits.items()
    ]

    def find_latest_response_id(revisit_path: str, revisit_time: int) -> str | None:
        candidates = [
            (seconds, str(record_id))
            for record_id, (path, seconds) in responses.items()
            if path == revisit_path and seconds < revisit_time
        ]
        return max(candidates)[1] if candidates else None

    assert [row.response_id for row in collect_resolved_revisits(either, records)] == [
        find_latest_response_id(*fetch) for fetch in revisits.values()
    ]


def test_breaks_id_and_timestamp_ties_by_content(spark: SparkSession) -> None:
    tied_responses = [
        response("r", "x", 0, etag, payload=body)
        for etag in ("ETag: 0", "ETag: 1")
        for body in (b"a", b"z", b"m")
    ]
    for records in (tied_responses, tied_responses[::-1]):
        assert [
            row.payload
            for row in collect_resolved_revisits(
                spark, [*records, make_revisit_record("v", "x", 1)]
            )
        ] == [b"z"]


def test_empty_input_returns_no_rows(spark: SparkSession) -> None:
    assert collect_resolved_revisits(spark, []) == []


def test_cli_resolves_revisits_from_parquet(
    spark: SparkSession, tmp_path: Path
) -> None:
    crawl_df = table(
        spark, [response("r", "x", 0), make_revisit_record("v", "x", 1)], RECORDS_SCHEMA
    )
    crawl_df.write.parquet(f"{tmp_path}/crawl_records.parquet")
    main(["revisited_content", str(tmp_path), f"{tmp_path}/content"])
    assert spark.read.parquet(f"{tmp_path}/content").select(
        "record_id", "payload"
    ).collect() == [("v", b"r")]
