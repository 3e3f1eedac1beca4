"""Study configuration. Jobs take it as a single argument; the defaults describe the two-session protocol."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from vitalspark.operators.series import Series
from vitalspark.operators.spectra import Spectrum

RECORDING_KEYS = ("id", "session")
SEGMENT = (*RECORDING_KEYS, "marker")
NAMED_SEGMENT_KEYS = (*SEGMENT, "marker_name")

RECORDING_SERIES = Series(RECORDING_KEYS, null_keys=False)
SEGMENT_SERIES = Series(SEGMENT, null_keys=False)
NAMED_SEGMENT_SERIES = Series(NAMED_SEGMENT_KEYS, null_keys=False)

BASELINE = "Baseline"
HEART_MEASURES = ("rmssd", "meanhr")
HRV_METRICS = (
    "rmssd",
    "meanhr",
    "sdnn",
    "recordingtime_s",
    "lf_abs",
    "hf_abs",
    "hf_percent",
)
ATTENTION_SCORES = (
    "min_rt",
    "mean_rt",
    "alerting",
    "orienting",
    "executive",
    "incong_acc",
)
TRAUMA_FACTORS = ("fac1", "fac2", "fac3")
SCORES = ("trauma_sum", *ATTENTION_SCORES, *TRAUMA_FACTORS)


@dataclass(frozen=True)
class Condition:
    """An experimental condition, defined as the tasks that match all specified criteria."""

    name: str
    labels: tuple[str, ...] = ()
    contains: str | None = None
    session: str | None = None
    is_baseline: bool = False


# Dyadic (two-person) pictures, single-person pictures, the puzzles, and each session's resting baseline.
CONDITIONS = (
    Condition("aap_dyadic", ("Picture three", "Picture five", "Picture six")),
    Condition(
        "aap_single", ("Picture two", "Picture four", "Picture seven", "Picture eight")
    ),
    Condition("aap_baseline", (BASELINE,), session="AAP", is_baseline=True),
    Condition("puzzle_task", contains="Puzzle"),
    Condition("puzzle_baseline", (BASELINE,), session="PUZZLE", is_baseline=True),
)

# Expected start markers for a session that follows the protocol: the baseline, then eight pictures or four puzzles.
TRIALS = (
    *(("AAP", marker) for marker in range(1, 18, 2)),
    *(("PUZZLE", marker) for marker in range(1, 10, 2)),
)

# Participants whose manually coded times do not align with their interrupted recordings.
EXCLUDED_IDS = ("001S", "017M", "021M", "047M")


@dataclass(frozen=True)
class Study:
    """Sampling rates, thresholds and experimental design of a study."""

    pulse_hz: int = 256
    pulse_target_hz: int = 128
    ecg_hz: int = 256
    ecg_target_hz: int = 128
    skin_hz: int = 256
    skin_target_hz: int = 32
    peak_threshold: float = 4.0
    min_response: float = 0.01
    min_beats: int = 30
    outlier_limit: float = 3.0
    spectrum: Spectrum = Spectrum()
    report_delimiter: str = ","
    excluded_ids: tuple[str, ...] = EXCLUDED_IDS
    trials: tuple[tuple[str, int], ...] = TRIALS
    conditions: tuple[Condition, ...] = CONDITIONS

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "Study":
        """Build a study from a mapping, such as parsed TOML. ``spectrum`` and each ``conditions`` entry are nested dicts."""
        fields = _lists_to_tuples(dict(settings))
        if "spectrum" in fields:
            fields["spectrum"] = Spectrum(**fields["spectrum"])
        if "conditions" in fields:
            fields["conditions"] = tuple(
                Condition(**condition) for condition in fields["conditions"]
            )
        return cls(**fields)


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


STUDY = Study()
