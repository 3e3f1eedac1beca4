"""Test recovery of the time lost in interrupted recordings, using synthetic participants and signals."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tests.awkward_study import EXPORT_HEADER, write_tables
from tests.support import get_shared_data_dir
from vitalspark.jobs.markers import recover_interrupted_markers
from vitalspark.sources.results import Results
from vitalspark.study import Study

HZ, SECONDS = 64, 480
STUDY = Study(pulse_hz=HZ, pulse_target_hz=HZ, ecg_hz=HZ, ecg_target_hz=HZ, skin_hz=HZ)
# For each channel, map the piece number to the (start, end) range it covers, in session seconds.
RECORDING_FRAGMENTS = {
    ("001S", "AAP", "SCR"): {1: (0, 100), 2: (123, SECONDS)},
    ("020S", "AAP", "SCR"): {
        1: (0, 60),
        2: (67, 250),
        3: (290, 380),
        4: (380, SECONDS),
    },
    ("021S", "AAP", "BVP"): {1: (0, 50), 2: (81, SECONDS)},
    ("022S", "AAP", "SCR"): {2: (45, SECONDS)},
    ("023S", "AAP", "BVP"): {1: (0, 200), 2: (200, SECONDS)},
    ("023S", "AAP", "SCR"): {1: (0, 200), 2: (260, 263)},
    ("024S", "PUZZLE", "ECG"): {1: (0, 150), 2: (187, SECONDS)},
}
UNINTERRUPTED_RECORDINGS = [
    (f"{number:03d}S", "AAP", measurement)
    for number in range(2, 6)
    for measurement in ("BVP", "SCR")
]


def generate_task_schedule(participant_id: str) -> np.ndarray:
    """Return the start and end time of each task, in seconds."""
    rng = np.random.default_rng(int(participant_id[:3]))
    return (
        np.column_stack([rng.integers(8, 16, 12), rng.integers(15, 35, 12)])
        .cumsum()
        .reshape(-1, 2)
    )


def simulate_signal(participant_id: str, measurement: str) -> np.ndarray:
    """Simulate skin conductance responses to task starts and random events, or a pulse that speeds up during tasks."""
    rng = np.random.default_rng(int(participant_id[:3]) + 99)
    times = np.arange(SECONDS * HZ) / HZ
    tasks = generate_task_schedule(participant_id)
    if measurement == "SCR":
        elapsed = np.maximum(
            times[:, None] - [*tasks[:, 0] + 1.5, *rng.uniform(0, SECONDS, 6)], 0
        )
        responses = (np.exp(-elapsed / 5) - np.exp(-elapsed / 0.7)) @ rng.uniform(
            0.2, 0.5, elapsed.shape[1]
        )
        return 5 + times / 300 + responses + rng.normal(0, 0.001, len(times))
    heart_rate = (
        65 + 9 * (np.searchsorted(tasks.ravel(), times) % 2) + 3 * np.sin(1.5 * times)
    )
    return (
        50
        + times / 9
        + 14 * np.sin(np.pi * np.cumsum(heart_rate) / 60 / HZ) ** 8
        + rng.normal(0, 0.03, len(times))
    )


def export(
    channel: tuple, piece: int | None = None, seconds: tuple = (0, SECONDS)
) -> tuple:
    values = simulate_signal(channel[0], channel[2])[seconds[0] * HZ : seconds[1] * HZ]
    lines = "".join(f"{seq / HZ:.4f},{value:.4f}\n" for seq, value in enumerate(values))
    name = "_".join([*channel, str(piece)] if piece else channel)
    return f"csv/{name}.txt", datetime(2024, 1, 1, tzinfo=UTC), EXPORT_HEADER + lines


def generate_marker_sheet(session: str) -> list[tuple]:
    rows = [
        (
            participant_id,
            session,
            "0:{}:{}".format(*divmod(time, 60)),
            f"Task {task} {('start', 'end')[boundary]}",
            None,
        )
        for participant_id in sorted(
            {
                participant_id
                for participant_id, channel_session, _ in [
                    *RECORDING_FRAGMENTS,
                    *UNINTERRUPTED_RECORDINGS,
                ]
                if channel_session == session
            }
        )
        for (task, boundary), time in np.ndenumerate(
            generate_task_schedule(participant_id)
        )
    ]
    return [
        (row_no, *row)
        for row_no, row in enumerate(
            [*rows, (rows[0][0], session, "unreadable", "Extra", None)]
        )
    ]


@pytest.fixture(scope="module")
def recovered(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[tuple, pd.DataFrame]:
    piece_exports = [
        export(channel, piece, seconds)
        for channel, pieces in RECORDING_FRAGMENTS.items()
        for piece, seconds in pieces.items()
    ]
    tables = {
        "device_exports": [*piece_exports, *map(export, UNINTERRUPTED_RECORDINGS)],
        "aap_sheet": generate_marker_sheet("AAP"),
        "puzzle_sheet": generate_marker_sheet("PUZZLE"),
        "duration_sheet": [(1, " 024S", "07:23", "08:00")],
    }
    markers = recover_interrupted_markers(
        spark, write_tables(tmp_path_factory.mktemp("cut"), tables), STUDY
    )
    return dict(
        iter(
            markers.toPandas()
            .sort_values("marker")
            .groupby(["id", "session", "measurement"])
        )
    )


@pytest.mark.parametrize(
    ("channel", "evidence"),
    [
        (("001S", "AAP", "SCR"), ["start", "responses"]),
        (("020S", "AAP", "SCR"), ["start", "responses", "responses", "seam"]),
        (("021S", "AAP", "BVP"), ["start", "responses"]),
        (("022S", "AAP", "SCR"), ["responses"]),
        (("023S", "AAP", "BVP"), ["start", "seam"]),
        (("024S", "PUZZLE", "ECG"), ["start", "session_length"]),
    ],
)
def test_recovered_marker_times_are_accurate_to_one_second(
    recovered: dict, channel: tuple, evidence: list[str]
) -> None:
    markers = recovered[channel].query("status != 'untimed'")
    assert list(markers["coded_time"]) == list(
        generate_task_schedule(channel[0]).ravel()
    )
    expected_times = sum(
        markers["coded_time"].clip(start, end) - start
        for start, end in RECORDING_FRAGMENTS[channel].values()
    )
    assert (markers["time"] - expected_times).abs().max() <= 1
    assert (
        list(markers.groupby("piece")["evidence"].first()) == evidence
        and markers["confidence"].min() >= 0.9
    )


def test_returns_only_interrupted_recordings_and_keeps_all_markers(
    recovered: dict,
) -> None:
    assert set(recovered) == set(RECORDING_FRAGMENTS)
    markers = recovered["024S", "PUZZLE", "ECG"]
    expected = np.where(markers["coded_time"].between(150, 186), "in_gap", "recorded")
    assert (
        list(markers["status"]) == [*expected[:-1], "untimed"] and "in_gap" in expected
    )


def test_piece_without_evidence_is_flagged_with_low_confidence(recovered: dict) -> None:
    late_markers = recovered["023S", "AAP", "SCR"].query("coded_time > 203")
    assert set(
        zip(late_markers["evidence"], late_markers["lost_s"], late_markers["status"])
    ) == {("none", 0, "after_end")}
    assert late_markers["confidence"].max() < 0.1


def test_continuous_signals_in_shared_data_have_no_lost_time(
    spark: SparkSession, tmp_path: Path
) -> None:
    markers = (
        recover_interrupted_markers(
            spark, get_shared_data_dir("sf0.001"), output_dir=str(tmp_path)
        )
        .toPandas()
        .dropna()
    )
    assert (
        "seam" in set(markers["evidence"])
        and (markers["time"] == markers["coded_time"]).all()
    )
    offsets = spark.read.csv(
        Results(spark, str(tmp_path)).latest("piece_offsets").path, header=True
    ).toPandas()
    assert set(markers["id"]) <= set(offsets["id"]) and set(offsets["lost_s"]) == {"0"}
