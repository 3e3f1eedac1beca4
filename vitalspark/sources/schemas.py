"""Schemas for a study's input tables, and templates for the raw file names that encode keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.text import format_name, extract_keys
from vitalspark.study import RECORDING_KEYS, SCORES, SEGMENT

SAMPLES_SCHEMA = "id string, session string, seq long, time double, value double"
MARKER_SHEET_SCHEMA = (
    "row_no long, id string, session string, time string, marker string, note string"
)

SCHEMAS = {
    "device_exports": "path string, modified_at timestamp, content string",
    "pulse_samples": SAMPLES_SCHEMA,
    "skin_samples": SAMPLES_SCHEMA,
    "beat_intervals": "id string, session string, seq long, ibi double",
    "corrected_beats": "file_name string, seq long, ibi double",
    "hrv_reports": "file_name string, seq long, variable string, value double, unit string",
    "task_markers": "id string, session string, marker long, time int, marker_name string",
    "aap_sheet": MARKER_SHEET_SCHEMA,
    "puzzle_sheet": MARKER_SHEET_SCHEMA,
    "duration_sheet": "row_no long, id string, device_length string, sound_file_length string",
    "participants": ", ".join(
        [
            "row_no long, code string, sex_0_1 double, age double",
            *(f"{score} double" for score in SCORES),
        ]
    ),
}

SHEETS = ("aap_sheet", "puzzle_sheet", "duration_sheet")

# Regex and Spark data type for each key parsed from a file name.
KEY_FORMATS = {
    "id": ("[0-9]+[A-Z]", "string"),
    "session": ("[A-Z]+", "string"),
    "measurement": ("[A-Z]+", "string"),
    "marker": ("[1-9][0-9]{0,8}", "long"),
}


@dataclass(frozen=True)
class FileNameTemplate:
    """A file name template with one ``{}`` placeholder per key."""

    template: str
    keys: tuple[str, ...]

    @property
    def pattern(self) -> str:
        """An anchored regex for the template, with one capture group per key."""
        groups = (f"({KEY_FORMATS[key][0]})" for key in self.keys)
        return "^" + self.template.replace(".", r"\.").format(*groups) + r"\z"

    def compose(self) -> Column:
        """Build the file name from a row's key columns."""
        return format_name(self.template, *self.keys)

    def matches(self) -> Column:
        """Return a predicate for whether ``file_name`` matches the template."""
        return F.col("file_name").rlike(self.pattern)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter rows by ``file_name`` prefix and suffix, a cheap predicate that is pushed down to the scan."""
        prefix, *_, suffix = self.template.split("{}")
        return df.filter(
            F.col("file_name").startswith(prefix) & F.col("file_name").endswith(suffix)
        )

    def parse(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``file_name`` matches the template, with the parsed key columns prepended.

        Pass one row per file. Non-matching names are dropped with a generator because Spark would push a filter
        down to the scan and evaluate the regex on every line.
        """
        key_exprs = extract_keys(
            "file_name", self.pattern, {key: KEY_FORMATS[key][1] for key in self.keys}
        )
        key_struct = F.struct(*(expr.alias(key) for key, expr in key_exprs.items()))
        return df.select(F.inline(F.when(self.matches(), F.array(key_struct))), "*")


CHANNEL_FILE = FileNameTemplate("{}_{}_{}.txt", (*RECORDING_KEYS, "measurement"))
PULSE_FILE = FileNameTemplate("{}_{}_BVP.txt", RECORDING_KEYS)
ECG_FILE = FileNameTemplate("{}_{}_ECG.txt", RECORDING_KEYS)
SKIN_FILE = FileNameTemplate("{}_{}_SCR.txt", RECORDING_KEYS)
BEATS_FILE = FileNameTemplate("IBIs_from_{}_{}_BVP.txt", RECORDING_KEYS)
ECG_BEATS_FILE = FileNameTemplate("IBIs_from_{}_{}_ECG.txt", RECORDING_KEYS)
RAW_SEGMENT_FILE = FileNameTemplate("ibi_{}_{}_{}.txt", SEGMENT)
CORRECTED_FILE = FileNameTemplate("IBI_artifactCorrected_ibi_{}_{}_{}.txt.csv", SEGMENT)
PLAIN_SEGMENT_FILE = FileNameTemplate("{}_{}_{}.txt", SEGMENT)
REPORT_FILE = FileNameTemplate("{}_{}_{}_hrvResults.txt", SEGMENT)
