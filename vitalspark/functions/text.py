"""Parsing and normalization of manually entered cells, labels, participant ids and file names."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.functions.numbers import as_column

MINUTES_OR_SECONDS_PATTERN = "([0-5]?[0-9])"
WHITESPACE = " \t\r\n"


def trim_to_null(column: Column | str, trim_chars: str = " ") -> Column:
    """Strip leading and trailing ``trim_chars``, returning null if the result is empty."""
    trimmed = F.btrim(column, F.lit(trim_chars))
    return F.when(trimmed != "", trimmed)


def duration_seconds(text: Column | str, hours: bool = True) -> Column:
    """Parse ``H:M:S`` (or ``M:S`` if ``hours`` is false) into seconds. Any other format returns null."""
    field_patterns = ["([0-9]{1,2})"] * hours + [MINUTES_OR_SECONDS_PATTERN] * 2
    pattern = "^" + ":".join(field_patterns) + r"\z"
    valid_text = F.when(as_column(text).rlike(pattern), as_column(text))
    seconds = F.lit(0)
    for group in range(1, len(field_patterns) + 1):
        seconds = seconds * 60 + F.regexp_extract(valid_text, pattern, group).cast(
            "int"
        )
    return seconds


def remove_first(text: Column | str, substring: str) -> Column:
    """Remove the first occurrence of ``substring`` from the text."""
    position = F.instr(text, substring)
    return F.when(
        position > 0, F.overlay(text, F.lit(""), position, len(substring))
    ).otherwise(as_column(text))


def task_label(marker_name: Column | str) -> Column:
    """The task that a marker opens: ``Baseline start`` gives ``Baseline``."""
    return remove_first(marker_name, " start")


def bare_session(session: Column | str) -> Column:
    """Strip the run-order prefix from a session name: ``1_AAP`` becomes ``AAP``."""
    return F.regexp_replace(session, "^(?:[0-9]+|.)_", "")


def clean_metric_name(label: Column | str) -> Column:
    """Normalize a metric name: ``HF [%]`` becomes ``hf_percent`` and ``SDNN_1`` becomes ``sdnn``."""
    expanded = F.replace(label, F.lit("%"), F.lit("_percent_"))
    sanitized = F.btrim(F.regexp_replace(expanded, "[^A-Za-z0-9]+", "_"), F.lit("_"))
    return F.translate(
        F.regexp_replace(sanitized, r"_[0-9]+\z", ""), ascii_uppercase, ascii_lowercase
    )


def normalize_id(code: Column | str, width: int = 3, role: str = "S") -> Column:
    """Convert a questionnaire code to a participant id: `` 7 `` becomes ``007S``. A blank code returns null."""
    trimmed_code = trim_to_null(code, WHITESPACE)
    return F.concat(
        F.lpad(trimmed_code, F.greatest(F.length(trimmed_code), F.lit(width)), "0"),
        F.lit(role),
    )


def participant_role(participant: Column | str) -> Column:
    """Extract the role from the last character of an id: ``S`` for the subject, ``M`` for the partner."""
    return F.substring(participant, -1, 1)


def first_non_digit(participant: Column | str) -> Column:
    """Extract the role as the first non-digit character of an id, or null if the id is all digits."""
    return F.regexp_substr(participant, F.lit("[^0-9]"))


def pair_number(participant: Column | str) -> Column:
    """Extract the leading digits of an id, which both members of a pair share."""
    return F.regexp_extract(participant, "^[0-9]*", 0)


def split_fields(
    text: Column | str, fields: Mapping[str, str], separator: str = "_"
) -> dict[str, Column]:
    """Split a delimited string into typed columns. ``fields`` maps each output column to its data type, in order."""
    parts = F.split(text, rf"\Q{separator}\E")
    return {
        name: F.get(parts, index).try_cast(data_type)
        for index, (name, data_type) in enumerate(fields.items())
    }


def extract_keys(
    text: Column | str, pattern: str, fields: Mapping[str, str]
) -> dict[str, Column]:
    """Extract regex capture groups as typed columns. Empty or unmatched groups return null."""
    return {
        name: F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).try_cast(
            data_type
        )
        for group, (name, data_type) in enumerate(fields.items(), start=1)
    }


def format_name(template: str, *keys: Column | str) -> Column:
    """Build a file or feature name by substituting one key for each ``{}`` in the template."""
    prefix, *literals = template.split("{}")
    parts = [F.lit(prefix)]
    for key, literal in zip(keys, literals, strict=True):
        parts += [as_column(key).cast("string"), F.lit(literal)]
    return F.concat(*parts)


def recode_binary(
    code: Column | str, value: float, match_label: str, other_label: str
) -> Column:
    """Return ``match_label`` where the code equals ``value`` and ``other_label`` otherwise, preserving nulls."""
    code = as_column(code)
    return F.when(code == value, match_label).when(code.isNotNull(), other_label)
