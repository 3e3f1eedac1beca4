"""Test data generators for a small study covering the edge cases that the jobs must handle.

All participants, measurements and malformed files are synthetic.
"""

import math
import random
from collections.abc import Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from vitalspark.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
INVALID_VALUES = (None, math.nan, math.inf, -math.inf)
TASKS = {
    "AAP": [
        "Baseline",
        *(
            f"Picture {number}"
            for number in "one two three four five six seven eight".split()
        ),
    ],
    "PUZZLE": [
        "Baseline",
        *(f"Puzzle {number}" for number in "one two three four".split()),
    ],
}
EXPORT_HEADER = "Export\nClient\nSession\nChannel\nUnit,µS\n256,1\n\nTime,Value\n"
RECORDING_KEYS = [
    ("002S", "AAP"),
    ("002S", "PUZZLE"),
    ("002M", "AAP"),
    ("1000S", "AAP"),
    ("101S", "PUZZLE"),
    ("NA", ' x,"y'),
]
COHORT_IDS = [
    f"{number:03d}{role}"
    for number in range(2, 26)
    for role in "SM"
    if role == "S" or number < 10
]


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every input table as Parquet and return the directory path. Tables not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (field.split()[0], ARROW_TYPES[field.split()[1]])
            for field in ddl.split(", ")
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _corrupt_rows(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Randomly drop rows, replace the last field with an invalid value, and add duplicates."""
    sampled = [
        (*row[:-1], rng.choice(INVALID_VALUES)) if rng.random() < 0.02 else row
        for row in rows
        if rng.random() > 0.01
    ]
    return sampled + rng.sample(sampled, len(sampled) // 20) + sampled[:1] * 200


def _generate_pulse_samples(rng: random.Random) -> list[tuple]:
    def simulate_pulse(seq: int, period: int) -> float:
        phase = 2 * math.pi * seq / period + 0.6 * math.sin(seq / 150)
        return (
            50
            + seq / 900
            + 14 * max(math.sin(phase), 0) ** 3 * (1 if seq // period != 20 else 0.1)
        )

    signals = {
        RECORDING_KEYS[0]: [
            round(simulate_pulse(seq, 200) * 64) / 64 for seq in range(21_000)
        ],
        RECORDING_KEYS[1]: [simulate_pulse(seq, 170) + 1e4 for seq in range(11_000)],
        RECORDING_KEYS[2]: [47.3] * 700,
        RECORDING_KEYS[3]: [-((seq - 700) ** 2) / 256 for seq in range(1_400)],
        RECORDING_KEYS[4]: [20.0 * (seq % 256 > 127) for seq in range(64, 1_500)],
        RECORDING_KEYS[5]: [3.0],
    }
    rows = {
        key: [(*key, seq, seq % 900 / 256, value) for seq, value in enumerate(values)]
        for key, values in signals.items()
    }
    first = rows.pop(RECORDING_KEYS[0])
    dropout = [
        (*row[:3], rng.choice(INVALID_VALUES), None) for row in first[19_000:19_400]
    ]
    return (
        first[:18_000]
        + _corrupt_rows(rng, first[18_000:19_000] + first[20_000:])
        + dropout
        + sum(rows.values(), [])
    )


def _generate_skin_samples(rng: random.Random) -> list[tuple]:
    rows = []
    for key in [*RECORDING_KEYS, ("77", "AAP")]:
        # Short runs of samples separated by long gaps cover many tasks while keeping the row count low.
        positions = [
            start + offset
            for start in range(0, 90_000, 2_999)
            for offset in range(rng.randint(1, 160))
        ]
        rows += [
            (*key, seq, seq / 256, 5 + math.sin(seq / 40) + rng.random() / 9)
            for seq in positions
        ]
    constant_rows = [("003S", "AAP", seq, None, 2.5) for seq in range(0, 40_000, 50)]
    null_rows = [("003S", "PUZZLE", seq, 0.0, None) for seq in range(0, 40_000, 50)]
    return _corrupt_rows(rng, rows) + constant_rows + null_rows


def _generate_ibi_values(rng: random.Random, count: int) -> list[float]:
    def sample_artifact_factor() -> float:
        return rng.choice((0.4, 2.0)) if rng.random() < 0.04 else 1.0

    return [
        7.8125
        * round(sample_artifact_factor() * (100 + 6 * math.sin(beat) + rng.gauss(0, 2)))
        for beat in range(count)
    ]


def _beats(rng: random.Random) -> list[tuple]:
    series = {key: _generate_ibi_values(rng, 600) for key in RECORDING_KEYS}
    series["003S", "AAP"] = [800.0] * 300
    series["003S", "PUZZLE"] = [3000.0] + [0.0] * 90
    series["004S", "AAP"] = (
        _generate_ibi_values(rng, 150) + [-70_000.0] + _generate_ibi_values(rng, 200)
    )
    series["004S", "PUZZLE"] = (
        _generate_ibi_values(rng, 500)
        + [300.0, 1500.0] * 45
        + _generate_ibi_values(rng, 400)
    )
    series["999S", "AAP"] = _generate_ibi_values(rng, 40)
    return _corrupt_rows(
        rng,
        [
            (*key, seq, ibi)
            for key, values in series.items()
            for seq, ibi in enumerate(values)
        ],
    )


def _generate_task_markers(rng: random.Random) -> list[tuple]:
    rows = []
    recordings = dict.fromkeys(
        [
            *RECORDING_KEYS,
            ("77", "AAP"),
            *(
                (participant, session)
                for participant in COHORT_IDS
                for session in TASKS
            ),
        ]
    )
    for participant, session in recordings:
        names = [
            f"{task} {boundary}"
            for task in TASKS.get(session, TASKS["AAP"])
            for boundary in ("start", "end")
        ]
        time = rng.randint(0, 2)
        for marker, name in enumerate(names[:-1], start=1):
            anomalous_names = [
                "Interruption",
                "Recorder restart",
                name.title(),
                "Baseline start",
                "Extra start start",
                " start",
            ]
            is_anomalous = marker > 4 and rng.random() < 0.12
            rows.append(
                (
                    participant,
                    session,
                    marker,
                    None if is_anomalous and rng.random() < 0.3 else time,
                    rng.choice(anomalous_names) if is_anomalous else name,
                )
            )
            time += (
                rng.choice((0, 1, -9))
                if is_anomalous
                else rng.randint(32, 38) if marker % 2 else rng.randint(0, 2)
            )
    extreme_rows = [
        ("002M", "AAP", 90, 2_000_000_000, "Late start"),
        ("002M", "AAP", 91, -2_000_000_000, "Early start"),
    ]
    dense_rows = [
        (
            "000S",
            "PUZZLE",
            marker,
            marker // 3,
            rng.choice(["Baseline start", "Baseline end"]),
        )
        for marker in range(1, 200)
    ]
    return [
        *rows,
        *extreme_rows,
        *dense_rows,
        ("002S", None, 1, 3, "Baseline start"),
        ("030S", None, 1, 3, "Baseline start"),
    ]


def _generate_corrected_beats(rng: random.Random) -> list[tuple]:
    files = {
        f"{participant}_AAP_{marker}.txt.csv": _generate_ibi_values(
            rng, rng.randint(27, 70)
        )
        for participant in COHORT_IDS[:9]
        for marker in (1, 3)
    }
    files |= {
        "002S_PUZZLE_1.txt.csv": _generate_ibi_values(rng, 700),
        "002S_PUZZLE_3.txt.csv": [812.3] * 80,
        "002S_PUZZLE_5.txt.csv": [None] * 30,
        "002S_PUZZLE_7.txt.csv": [0.0] * 30,
        "002S_PUZZLE_9.txt.csv": [700.0, *[math.nan] * 90, -5.0, 900.0],
        "002S_PUZZLE_11.txt.csv": [None] * 29 + [750.0],
        "002S_PUZZLE_13.txt.csv": _generate_ibi_values(rng, 29),
        "002S_OTHER_999999999.txt.csv": [
            rng.choice(INVALID_VALUES) if beat % 9 == 0 else rng.uniform(600, 900)
            for beat in range(200)
        ],
    }
    for invalid_name in (
        "002S_AAP_01.txt.csv",
        "002s_AAP_1.txt.csv",
        "002S_AAP_1.txt.csv.bak",
        "002S_AAP_1.txt.csv\n",
    ):
        files[invalid_name] = _generate_ibi_values(rng, 40)
    return [
        (f"IBI_artifactCorrected_ibi_{name}", 3 * seq // 2, ibi)
        for name, values in files.items()
        for seq, ibi in enumerate(values)
    ]


def _generate_hrv_reports(rng: random.Random) -> list[tuple]:
    segments = [
        (participant, session, 2 * task + 1)
        for participant in COHORT_IDS
        for session in TASKS
        for task in range(len(TASKS[session]))
    ]
    segments += [("000S", "PUZZLE", marker) for marker in range(1, 150)] + [
        ("050S", "OTHER", 2),
        ("002S", "AAP", "07"),
    ]
    intercepts = {participant: rng.gauss(0, 7) for participant, _, _ in segments}
    rows = []
    for participant, session, marker in segments:
        task_effect = 0 if marker == 1 else 4 + int(marker) % 3
        outlier_factor = rng.choice((2, 3, 5, 9)) if rng.random() < 0.03 else 1
        lines = [
            (
                rng.choice(["RMSSD", " Rmssd (2)", "rmssd_10"]),
                round(
                    outlier_factor
                    * (45 + intercepts[participant] - task_effect + rng.gauss(0, 5)),
                    1,
                ),
            ),
            ("Meanhr:", 75 - intercepts[participant] + task_effect + rng.gauss(0, 3)),
            (rng.choice(["SDNN_1", "sdnn_1_2", "ſdnn", None]), rng.uniform(20, 90)),
            ("Recordingtime [s]", 60.0),
            ("LF  abs.", rng.lognormvariate(6, 1)),
            (
                "HF [abs]",
                rng.choice([0.0, rng.lognormvariate(6, 1), rng.lognormvariate(6, 1)]),
            ),
            ("HF%", float(rng.randint(10, 20))),
            ("RMSSD" if rng.random() < 0.05 else "NN 50", 1.0),
        ]
        if rng.random() > 0.08:
            rows += [
                (f"{participant}_{session}_{marker}_hrvResults.txt", seq, *line)
                for seq, line in enumerate(lines)
            ]
    return [
        (*row, "ms")
        for row in _corrupt_rows(
            rng, [*rows, ("notes.txt", 0, "RMSSD", 4.0), ("notes.txt", 1, "", 4.0)]
        )
    ]


def _generate_marker_sheet(rng: random.Random, session: str) -> list[tuple]:
    def maybe_corrupt(value: str, *variants: str | None) -> str | None:
        return rng.choice(variants) if rng.random() < 0.07 else value

    rows = []
    for participant in ["001S", "002S", "003S", "004M", "002s", "040S", *["041S"] * 9]:
        for index, name in enumerate(
            f"{task} {boundary}"
            for task in TASKS[session]
            for boundary in ("start", "end")
        ):
            time = "0:{}:{:02d}".format(*divmod(index // 2 * 42 + index % 2 * 40, 60))
            rows.append(
                (
                    maybe_corrupt(
                        participant, None, " ", f" {participant} ", f"\t{participant}"
                    ),
                    maybe_corrupt(session, None, "", session.lower(), "aap ", "Puzzle"),
                    maybe_corrupt(
                        time,
                        None,
                        "0:60:00",
                        "1:2",
                        f" {time} ",
                        f"{time}\n",
                        "99:59:59",
                        "0:0:٣",
                        "100:00:00",
                    ),
                    maybe_corrupt(
                        name,
                        None,
                        "  ",
                        f"{name} ",
                        'say "start", then\r\nwait\\',
                        "NA",
                        "#\rstart",
                    ),
                    maybe_corrupt("", None, 'one, "two"\nthree', "再確認"),
                )
            )
    rows += [
        (None,) * 5,
        (" ", "", None, " ", "note"),
        *rows[20:24],
        ("002S", None, "0:0:1", "Baseline start", None),
    ]
    return [(3 * index - 7, *row) for index, row in enumerate(rows)]


def _generate_durations() -> list[tuple]:
    rows = [
        ("002S", "10:00", "00:00"),
        (" 002S", "10:00 ", "8:0"),
        ("002S", "09:00", "08:00"),
        ("003S", "60:00", "08:00"),
        ("004M", "00:00", "08:00"),
        ("040S", "07:13", "07:09"),
        ("041S", "0:07:13", "07:09"),
        ("", "07:13", "07:09"),
        (None, None, None),
    ]
    return [(index, *row) for index, row in enumerate(rows)]


def _generate_participants(rng: random.Random) -> list[tuple]:
    def sample_score(mean: float, stddev: float) -> float | None:
        return (
            rng.choice(INVALID_VALUES)
            if rng.random() < 0.06
            else round(rng.gauss(mean, stddev), 1)
        )

    codes = [
        rng.choice(["{}", " {:03d}", "\t{}\r\n"]).format(number)
        for number in range(2, 25)
    ]
    codes += [None, "", " \t", "2", "002", "1234", "x", "50"]
    return [
        (
            index,
            code,
            rng.choice([0.0, 1.0] * 9 + [2.0, math.nan]),
            sample_score(15, 2),
            sample_score(8, 4),
            *(sample_score(100, 30) for _ in range(5)),
            0.9,
            *(sample_score(0, 1) for _ in range(3)),
        )
        for index, code in enumerate(codes)
    ]


def _generate_device_exports(rng: random.Random) -> list[tuple]:
    def generate_lines(count: int) -> str:
        return "".join(
            f"{seq / 256:.4f},{rng.uniform(1, 9):.3f}\n" for seq in range(count)
        )

    def to_tsv(text: str) -> str:
        return text.replace(",", "\t").replace(".", ",")

    malformed = '\n \n1\n,\n+.5, 1e-3 ,9\nNaN,Infinity\n1d,0x10\n1e999,1.\n1.2.3,.\n\t1,٣\n"1","2\nsensor off\n'
    files = {
        "csv/002S_AAP_BVP.txt": "\ufeff"
        + EXPORT_HEADER
        + generate_lines(900)
        + malformed,
        "csv/002S_AAP_SCR.txt": (
            EXPORT_HEADER + generate_lines(20) + malformed
        ).replace("\n", "\r"),
        "csv/002S_AAP_SCR_1.txt": EXPORT_HEADER + generate_lines(5) + malformed,
        "tsv/002M_AAP_ECG.txt": to_tsv(
            EXPORT_HEADER + generate_lines(30) + malformed
        ).replace("\n", "\r\n")
        + "7.5\t8,5",
        "csv/002M_AAP_ECG.txt": EXPORT_HEADER + generate_lines(9),
        "tsv/003S_AAP_ECG.txt": "",
        "csv/003S_AAP_ECG.txt": EXPORT_HEADER + generate_lines(9),
        "csv/004S_PUZZLE_BVP_0.txt": EXPORT_HEADER + generate_lines(70) + "cut,1\n",
        "csv/004S_PUZZLE_BVP_2.txt": EXPORT_HEADER + "no,time\n",
        "csv/004S_PUZZLE_BVP_3.txt": "too\nshort\n",
        "csv/004S_PUZZLE_BVP_5.txt": EXPORT_HEADER + generate_lines(40) * 2,
        "csv/004S_PUZZLE_BVP_9.txt": EXPORT_HEADER + generate_lines(3),
    }
    invalid_paths = [
        "tsv/005S_AAP_BVP_1.txt",
        "csv/005S_AAP_BVP_10.txt",
        "csv/005S_AAP_BVP.txt\n",
        "../csv/005S_AAP_BVP.txt",
        "",
    ]
    files |= dict.fromkeys(invalid_paths, EXPORT_HEADER + generate_lines(4))
    return [
        (path, datetime(2024, 1, day, tzinfo=UTC), text)
        for day, (path, text) in enumerate(files.items(), start=1)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return shuffled rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "device_exports": _generate_device_exports(rng),
        "pulse_samples": _generate_pulse_samples(rng),
        "skin_samples": _generate_skin_samples(rng),
        "beat_intervals": _beats(rng),
        "corrected_beats": _generate_corrected_beats(rng),
        "hrv_reports": _generate_hrv_reports(rng),
        "task_markers": _generate_task_markers(rng),
        "aap_sheet": _generate_marker_sheet(rng, "AAP"),
        "puzzle_sheet": _generate_marker_sheet(rng, "PUZZLE"),
        "duration_sheet": _generate_durations(),
        "participants": _generate_participants(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
