"""Detect licenses and rights statements with ordered signature rules, using only built-in Spark functions.

Rules are prefiltered by keyword for each text. A detection nested in another is suppressed, and for partially
overlapping or identical spans the earlier rule takes precedence. All work is per row, so there is no shuffle.
"""

import json
import re
from collections.abc import Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.llm.expressions import let, null_to_empty

# Word separators: all ASCII characters except digits and lowercase letters.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULES_SCHEMA = "array<struct<label: string, keywords: array<string>, pattern: string, confidence: double, priority: int>>"
RULES_FILE = Path(__file__).with_name("license_rules.txt")


class Rule(NamedTuple):
    """A detection rule. ``pattern`` matches whole, single-spaced lowercase words; every match must contain a keyword."""

    label: str
    keywords: Sequence[str]
    pattern: str
    confidence: float


# Generic fallback rules. They have the lowest priority, so a more specific rule on the same words overrides them.
BASE_RULES = (
    Rule("cc-by", ["cc"], "cc by", 0.6),
    Rule("gpl", ["general"], "general public license", 0.8),
    Rule("reserved", ["reserved"], "all rights reserved", 0.9),
)


def read_rules(path: Path = RULES_FILE) -> list[Rule]:
    """Parse a rules file in the format described in ``license_rules.txt`` and append ``BASE_RULES``."""
    rules, macros, confidence = [], {}, 1.0
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            confidence = float(line.strip("[]"))
        elif line and not line.startswith("#"):
            name, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub(r"\$[A-Z]+", lambda match: macros[match[0]], pattern)
            if keywords == "=":
                macros[name] = pattern
            else:
                rules.append(Rule(name, keywords.split(","), pattern, confidence))
    return [*rules, *BASE_RULES]


def _split_words(lowercase_text: Column) -> Column:
    return F.array_remove(F.split(lowercase_text, WORD_SEPARATOR_PATTERN), "")


def _build_rules_literal(rules: Sequence[Rule]) -> Column:
    entries = [
        rule._asdict() | {"pattern": f" ({rule.pattern})(?= )", "priority": priority}
        for priority, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(entries)), RULES_SCHEMA)


def _find_rule_matches(normalized_text: Column, rule: Column) -> Column:
    """Return the word spans a rule matches. Matches are marked with brackets, which normalized text never contains."""

    def extract_spans(words: Column) -> Column:
        starts = F.array_compact(
            F.transform(words, lambda word, index: F.when(word.startswith("["), index))
        )
        ends = F.array_compact(
            F.transform(
                words, lambda word, index: F.when(word.endswith("]"), index + 1)
            )
        )
        rule_fields = [
            rule[name].alias(name) for name in ("priority", "label", "confidence")
        ]
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("start"), end.alias("end"), *rule_fields
            ),
        )

    return let(
        F.split(
            F.trim(F.regexp_replace(normalized_text, rule.pattern, F.lit(" [$1]"))), " "
        ),
        extract_spans,
    )


def _suppresses(detection: Column, other: Column) -> Column:
    def contains(outer: Column, inner: Column) -> Column:
        return (outer.start <= inner.start) & (inner.end <= outer.end)

    overlaps = (detection.start < other.end) & (other.start < detection.end)
    is_nested = contains(detection, other) != contains(other, detection)
    return overlaps & F.when(is_nested, contains(detection, other)).otherwise(
        detection.priority < other.priority
    )


def _resolve_overlaps(by_rule: Column) -> Column:
    """Flatten the per-rule detections, sort them by start, and add a ``suppressed`` flag to each.

    A single rule's matches never overlap, so conflicting detections are at most (matching rules * longest match in
    words) positions apart. Checking only that window keeps the work linear in the number of detections.
    """

    def flag_suppressed(detections: Column, radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            window = F.sequence(
                F.greatest(index - radius, F.lit(0)),
                F.least(index + radius, F.size(detections) - 1),
            )
            return detection.withField(
                "suppressed",
                F.exists(window, lambda i: _suppresses(detections[i], detection)),
            )

        return F.transform(detections, flag_detection)

    def resolve_sorted(detections: Column) -> Column:
        max_length = F.array_max(
            F.transform(detections, lambda detection: detection.end - detection.start)
        )
        return let(
            F.size(by_rule) * max_length,
            lambda radius: flag_suppressed(detections, radius),
        )

    return let(F.sort_array(F.flatten(by_rule)), resolve_sorted)


def scan_licenses(text: Column | str, rules: Sequence[Rule]) -> Column:
    """Scan a full text into a struct of n_words and detections (start, end, priority, label, confidence, suppressed).

    Positions are zero-based word offsets with exclusive ends, and priority is the rule's index in ``rules``. Only A-Z
    are lowercased. Null or empty text has no words and no detections. The result depends only on the text, so
    duplicate rows get identical results, other columns are ignored, and empty input returns no rows.
    """
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def detect(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            _build_rules_literal(rules),
            lambda rule: F.arrays_overlap(rule.keywords, matched_keywords),
        )

        def match_rules(normalized_text: Column) -> Column:
            matching_rules = F.filter(
                candidate_rules,
                lambda rule: F.regexp_like(normalized_text, rule.pattern),
            )
            return F.transform(
                matching_rules, lambda rule: _find_rule_matches(normalized_text, rule)
            )

        words = _split_words(F.translate(text, ascii_uppercase, ascii_lowercase))
        normalized_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return F.when(
            F.size(matched_keywords) > 0,
            let(let(normalized_text, match_rules), _resolve_overlaps),
        ).otherwise(F.array())

    def scan(words: Column) -> Column:
        detections = let(F.array_intersect(words, F.lit(keywords)), detect)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    # Lowercasing all letters is much cheaper than only A-Z. It gives the same word count and misses no keywords.
    return let(_split_words(F.lower(null_to_empty(text))), scan)
