"""Resolve a crawl's "304 Not Modified" revisit records to the content of their original responses.

Each revisit is joined to the latest prior full response for its canonical URL. If their validators match, it inherits
that response's payload and headers, with the headers updated as a cache would (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.llm.expressions import let
from vitalspark.llm.tables import (
    join_group_aggregates,
    deduplicate_by_id,
    salted_join,
    store,
)
from vitalspark.operators.series import Series, last_known, apply_per_series
from vitalspark.runtime import CHUNK_ROWS, get_row_limit

RECORDS_SCHEMA = (
    "record_id string, warc_type string, profile string, truncated string, target_uri string, warc_date timestamp, "
    "http_status int, headers array<struct<name: string, value: string>>, payload binary"
)
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Hop-by-hop headers describe one connection and payload headers describe the stored bytes. A revisit updates neither.
HOP_BY_HOP_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]
PAYLOAD_HEADERS = [
    f"content-{name}"
    for name in ("digest", "encoding", "length", "md5", "range", "type")
]

URL_PATTERN = r"(?is)^(https?)://(?:[^/?#]*@)?(\[[^\]]+\]|[^/?#:]+)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
TRACKING_PARAMETER_PATTERN = (
    r"(?i)^(?:utm_\w+|gclid|fbclid|msclkid|jsessionid|phpsessid)="
)


def _normalize_percent_encoding(part: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_token(token: Column) -> Column:
        is_unreserved = token.rlike(
            "(?i)^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"
        )
        decoded = F.when(
            is_unreserved, F.unhex(F.substring(token, 2, 2)).cast("string")
        )
        return decoded.when(token.startswith("%"), F.upper(token)).otherwise(token)

    tokens = F.regexp_extract_all(part, F.lit(r"%\p{XDigit}{2}|%|[^%]+"), 0)
    return F.when(
        part.contains("%"), F.array_join(F.transform(tokens, normalize_token), "")
    ).otherwise(part)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.when(
            segment.isin("..", "../"), F.regexp_replace(acc, r"(?<=/)[^/]*/$", "")
        )
        return parent.when(segment.isin(".", "./"), acc).otherwise(
            F.concat(acc, segment)
        )

    return F.when(
        path.contains("/."),
        F.aggregate(F.split(path, "(?<=/)"), F.lit(""), apply_segment),
    ).otherwise(path)


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of an HTTP(S) URL, or null for any other value.

    Strips the scheme, credentials, ``www.``, default port, fragment and tracking parameters. Lowercases the host,
    normalizes percent-encoding and dot segments, and sorts the query parameters.
    """

    def build_canonical_url(url: Column) -> Column:
        scheme, host, port, path, query = (
            F.regexp_extract(url, URL_PATTERN, group) for group in range(1, 6)
        )
        is_default_port = F.concat(F.lower(scheme), port).isin(
            "http", "https", "http80", "https443"
        )
        parameters = F.split(let(query, _normalize_percent_encoding), "&")
        parameters = F.filter(
            parameters,
            lambda parameter: (parameter != "")
            & ~parameter.rlike(TRACKING_PARAMETER_PATTERN),
        )
        return F.concat(
            F.nullif(F.regexp_replace(F.lower(host), r"^www\d*\.|\.$", ""), F.lit("")),
            F.when(is_default_port, "").otherwise(F.concat(F.lit(":"), port)),
            F.regexp_replace(
                let(let(path, _normalize_percent_encoding), _remove_dot_segments),
                "^$",
                "/",
            ),
            F.regexp_replace(
                F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?"
            ),
        )

    return let(F.btrim(url, F.lit("<> ")), build_canonical_url)


def _header_name(header: Column) -> Column:
    return F.lower(F.trim(header["name"]))


def _header_values(headers: Column, name: str) -> Column:
    return F.transform(
        F.filter(headers, lambda header: _header_name(header) == name),
        lambda header: F.trim(header["value"]),
    )


def _drop_hop_by_hop_headers(headers: Column) -> Column:
    """Remove hop-by-hop headers, including those listed in the ``Connection`` header."""
    connection_options = F.split(
        F.lower(F.array_join(_header_values(headers, "connection"), ",")), r"\s*,\s*"
    )
    hop_by_hop = F.concat(connection_options, F.lit(HOP_BY_HOP_HEADERS))
    end_to_end = let(
        hop_by_hop,
        lambda names: F.filter(
            headers, lambda header: ~F.array_contains(names, _header_name(header))
        ),
    )
    return F.coalesce(end_to_end, F.array())


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Merge the permitted new headers into the stored ones, replacing all with the same name (case-insensitive)."""
    updates = F.filter(
        _drop_hop_by_hop_headers(new_headers),
        lambda header: ~_header_name(header).isin(PAYLOAD_HEADERS),
    )

    def apply_updates(updates: Column) -> Column:
        def has_no_update(header: Column) -> Column:
            return ~F.exists(
                updates, lambda update: _header_name(update) == _header_name(header)
            )

        return F.concat(
            F.filter(_drop_hop_by_hop_headers(stored_headers), has_no_update), updates
        )

    return let(updates, apply_updates)


def validators_match(stored_headers: Column, new_headers: Column) -> Column:
    """Return whether the ETags match, falling back to Last-Modified, or null if neither can be compared.

    A weak new ETag matches the same stored tag, weak or strong. A strong new ETag requires an exact match.
    """
    stored_etag, new_etag = (
        F.get(_header_values(headers, "etag"), 0)
        for headers in (stored_headers, new_headers)
    )
    stored_date, new_date = (
        F.get(_header_values(headers, "last-modified"), 0)
        for headers in (stored_headers, new_headers)
    )
    return F.coalesce(
        new_etag.isin(stored_etag, F.concat(F.lit("W/"), stored_etag)),
        stored_date == new_date,
    )


def _find_latest_prior_response(events: DataFrame) -> DataFrame:
    """Return the latest prior full response id and the revisit count (``n_rows``) per revisited url and warc_date.

    Records with the same timestamp are aggregated first. A long history is sorted across the cluster and scanned in
    chunks, so no task holds all records of a URL, regardless of their distribution over time.
    """

    def forward_fill_response_id(df: DataFrame, series: Series) -> DataFrame:
        return series.scan(df, response_id=last_known("response_id", inclusive=False))

    events_by_timestamp = events.groupBy("url", "warc_date").agg(
        F.max(F.when(~F.col("is_revisit"), F.col("record_id"))).alias("response_id"),
        F.count_if("is_revisit").alias("n_rows"),
    )
    url_series = Series(("url",), ("warc_date",), null_keys=False)
    return apply_per_series(
        store(events_by_timestamp).df,
        url_series,
        forward_fill_response_id,
        get_row_limit(events, CHUNK_ROWS),
    ).filter("n_rows > 0")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the columns of ``RECORDS_SCHEMA``.

    A full response has status 200, a payload and no truncation. The output columns are record_id, url (canonical),
    warc_date, outcome, response_id, response_date, headers and payload. The last two are null unless the outcome is
    ``resolved``. Other outcomes are ``no_response``, ``changed`` (the validators differ) and ``unverified`` (no
    validators can be compared).

    Revisits without a valid URL or date get ``no_response``, and responses without one are never matched. A response
    must be strictly earlier than the revisit, and timestamp ties between responses go to the greatest record_id.
    Records with a null record_id are dropped. The rest are deduplicated by record_id, keeping the latest and breaking
    ties by the greatest payload, then by the other columns. Null headers are treated as empty, payloads are never
    truncated, extra columns are ignored, and empty input returns no rows.
    """
    is_full_response = F.expr(
        "warc_type = 'response' AND http_status = 200 AND truncated IS NULL AND payload IS NOT NULL"
    )
    is_not_modified = F.col("profile").endswith(NOT_MODIFIED_PROFILE) | (
        F.col("http_status") == 304
    )
    is_revisit = F.coalesce(
        (F.col("warc_type") == "revisit") & is_not_modified, F.lit(False)
    )
    columns = StructType.fromDDL(RECORDS_SCHEMA).names
    precedence = F.struct(*dict.fromkeys(["warc_date", "payload", *columns])).alias(
        "precedence"
    )
    records = deduplicate_by_id(
        records.select(*columns, precedence), "record_id", "precedence"
    )
    events = records.filter(is_full_response | is_revisit).select(
        "record_id",
        canonicalize_url("target_uri").alias("url"),
        "warc_date",
        "headers",
        is_revisit.alias("is_revisit"),
    )
    events = store(events).df

    # Weight rows by URL length so that a long URL counts as multiple rows against the broadcast limit.
    prior_responses = store(
        _find_latest_prior_response(events.dropna(subset=["url", "warc_date"])),
        F.expr("sum(1 + length(url) DIV 32)"),
    )
    revisits = join_group_aggregates(
        events.filter("is_revisit"),
        prior_responses,
        ["url", "warc_date"],
        spread_by="record_id",
        how="left",
    )

    # Filter to the referenced responses first to avoid shuffling unused payloads.
    revisit_counts = store(
        prior_responses.df.dropna(subset="response_id")
        .groupBy("response_id")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    responses = records.filter(is_full_response).selectExpr(
        "record_id AS response_id",
        "warc_date AS response_date",
        "headers AS stored",
        "payload",
    )
    responses = responses.join(revisit_counts.hinted(), "response_id", "semi")
    joined = salted_join(
        revisits,
        responses,
        revisit_counts.df,
        ["response_id"],
        spread_by="record_id",
        how="left",
    )

    is_match = F.col("agree")
    outcome = (
        F.when(F.isnull("response_id"), "no_response")
        .when(is_match, "resolved")
        .when(~is_match, "changed")
    )
    return joined.withColumn(
        "agree", validators_match(F.col("stored"), F.col("headers"))
    ).select(
        "record_id",
        "url",
        "warc_date",
        outcome.otherwise("unverified").alias("outcome"),
        "response_id",
        "response_date",
        F.when(is_match, merge_headers(F.col("stored"), F.col("headers"))).alias(
            "headers"
        ),
        F.when(is_match, F.col("payload")).alias("payload"),
    )
