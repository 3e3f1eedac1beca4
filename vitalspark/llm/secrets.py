"""Detect credentials by known formats, and high-entropy strings by how poorly a tokenizer compresses them.

A tokenizer's vocabulary contains common substrings, so words, names and paths average three or more characters per
token. A generated key lacks those substrings and averages fewer than two.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vitalspark.llm.vocabularies import load_tiktoken_encoding
from vitalspark.runtime import limit_arrow_batch_size

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, chars_per_token: double>>"
)

# Formats reported regardless of characters per token, as (pattern capturing the secret, minimum secret length).
SECRET_FORMATS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
WHOLE_MATCH, VALUE = 0, 1
HIGH_ENTROPY_KIND = "random"
SECRET_KINDS = [*SECRET_FORMATS, HIGH_ENTROPY_KIND]
KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# Allowlist of public identifiers and checksums, which look random but grant no access.
KNOWN_IDENTIFIERS = {
    "UUID": r".*[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}.*",
    "MD5, SHA-1 or SHA-2 digest": r"(?:.*[/_-]|0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|(?:[0-9a-f]{32}){2,4})",
    "subresource integrity digest": r"(?:md5|sha1|sha256|sha384|sha512)-.+",
    "content identifier": r"Qm[1-9A-HJ-NP-Za-km-z]{44}|baf[a-z2-7]{56}",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "number or time stamp": r"[0-9+/_TZ-]+",
    "alphabet": r".*(?i:abcdefgh|01234567).*",
    "words, a name or a path": r"(?:[A-Z]?[a-z]{3,}+|(?:[A-Z]?[a-z]*+|[A-Z]++)[0-9]*+[a-z]?(?:[+/_-]++|$))++",
}
IDENTIFIER_PATTERN = re.compile(
    "|".join(f"(?:{pattern})" for pattern in KNOWN_IDENTIFIERS.values())
)
# Labels that immediately precede a digest or a base64-embedded file.
DIGEST_LABEL_PATTERN = re.compile(
    r"(?:md5|sha-?\d+|checksum|digest|integrity|etag|commit|fingerprint|;base64)\W{1,4}$",
    re.I,
)
LABEL_LOOKBEHIND_CHARS = 20


@dataclass(frozen=True)
class SecretScanner:
    """Column functions that find and redact secrets. Rows are scanned independently, so duplicates are preserved."""

    encoding: Broadcast
    min_length: int
    max_chars_per_token: float

    def _chars_per_token(self, value: str) -> float:
        return len(value) / len(self.encoding.value.encode_ordinary(value))

    def _find_forms(self, text: str) -> Iterator[tuple[str, re.Match]]:
        for kind, (pattern, min_length) in SECRET_FORMATS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[VALUE]) >= min_length:
                    yield kind, match

    def _find_random(
        self, text: str, reported_spans: set[tuple[int, int]]
    ) -> Iterator[tuple]:
        for match in re.finditer(
            f"({KEY_CHAR_PATTERN}{{{self.min_length},}})={{0,2}}", text
        ):
            start, end = match.span()
            is_allowlisted = IDENTIFIER_PATTERN.fullmatch(
                match[1]
            ) or DIGEST_LABEL_PATTERN.search(
                text[max(start - LABEL_LOOKBEHIND_CHARS, 0) : start]
            )
            if not is_allowlisted and (start, end) not in reported_spans:
                if (
                    chars_per_token := self._chars_per_token(match[1])
                ) <= self.max_chars_per_token:
                    yield HIGH_ENTROPY_KIND, start, end, chars_per_token

    def _scan_batch(
        self, texts: pa.Array, span_group: int
    ) -> Iterator[tuple[int, str, list[tuple]]]:
        """Yield the row index, text and findings for each text that matches a single-pass regex prefilter.

        ``span_group`` selects the regex group that a known format's span covers: ``WHOLE_MATCH`` or ``VALUE``.
        """
        prefilter = "|".join(
            [
                *(pattern for pattern, _ in SECRET_FORMATS.values()),
                f"{KEY_CHAR_PATTERN}{{{self.min_length}}}",
            ]
        )
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, prefilter).fill_null(False)
        ).tolist():
            text = texts[row].as_py()
            format_matches = list(self._find_forms(text))
            findings = [
                (kind, *match.span(span_group), self._chars_per_token(match[VALUE]))
                for kind, match in format_matches
            ]
            findings += self._find_random(
                text, {match.span(VALUE) for _, match in format_matches}
            )
            yield row, text, sorted(
                findings,
                key=lambda finding: (finding[1], SECRET_KINDS.index(finding[0])),
            )

    def findings(self, text: Column | str) -> Column:
        """Return an array of (kind, start, end, chars_per_token), sorted by start and then in ``SECRET_KINDS`` order.

        Offsets are 0-based code point positions with exclusive ends. An assignment spans from its keyword to the end of
        its value, and chars_per_token is computed on the value. Findings of different kinds may overlap, but the exact
        value of a known format is not reported again as high-entropy. Null and empty texts have no findings, texts of
        any length are scanned in full, other columns are ignored, and empty input returns no rows.
        """
        arrow_type = to_arrow_type(DataType.fromDDL(FINDINGS_SCHEMA))

        @F.arrow_udf(FINDINGS_SCHEMA)
        def find_secrets(texts: pa.Array) -> pa.Array:
            findings_by_row = {
                row: findings
                for row, _, findings in self._scan_batch(texts, WHOLE_MATCH)
            }
            return pa.array(
                [findings_by_row.get(row, []) for row in range(len(texts))], arrow_type
            )

        return find_secrets(F.make_valid_utf8(text))

    def redacted(self, text: Column | str, placeholder: str = "[SECRET]") -> Column:
        """Replace each secret value, or each group of overlapping values, with a single placeholder.

        Null and empty texts are returned unchanged, texts of any length are scanned in full, other columns are ignored,
        and empty input returns no rows.
        """

        def redact(text: str, findings: list[tuple]) -> str:
            parts, position = [], 0
            for _, start, end, _ in findings:
                if start >= position:
                    parts += text[position:start], placeholder
                position = max(position, end)
            return "".join(parts) + text[position:]

        @F.arrow_udf("string")
        def redact_secrets(texts: pa.Array) -> pa.Array:
            scan_results = self._scan_batch(texts, VALUE)
            redacted_by_row = {
                row: redact(text, findings)
                for row, text, findings in scan_results
                if findings
            }
            is_redacted = np.isin(np.arange(len(texts)), list(redacted_by_row))
            return pc.replace_with_mask(
                texts, is_redacted, pa.array(redacted_by_row.values(), texts.type)
            )

        return redact_secrets(F.make_valid_utf8(text))


def build_secret_scanner(
    spark: SparkSession,
    ranks_path: str,
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
) -> SecretScanner:
    """Build a scanner from a ``tiktoken`` rank file. It checks every run of at least ``min_length`` key characters."""
    limit_arrow_batch_size(spark)
    return SecretScanner(
        spark.sparkContext.broadcast(load_tiktoken_encoding(ranks_path)),
        min_length,
        max_chars_per_token,
    )
