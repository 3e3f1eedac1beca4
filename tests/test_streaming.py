"""Tests that incremental tables are correct after each micro-batch and recover from mid-batch failures."""

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_study import EXPORT_HEADER, generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    collect_column,
    run_definition,
    settings,
    write_files,
)
from vitalspark.runtime import CHUNK_ROWS
from vitalspark.sources.inputs import read_input
from vitalspark.sources.recorder import stream_exports
from vitalspark.sources.results import Results
from vitalspark.sources.schemas import SCHEMAS
from vitalspark.streaming import tables
from vitalspark.streaming.feeds import IncrementalTable

# Result name -> (source table, stored table to inject a write failure into, incremental table factory).
STREAMING_CASES: dict[
    str, tuple[str, str, Callable[[Results, DataFrame], IncrementalTable]]
] = {
    "ingest_recordings": (
        "device_exports",
        "signals",
        lambda store, _: tables.IncrementalRecordings(store),
    ),
    "stream_downsample_skin": (
        "skin_samples",
        "blocks",
        lambda store, _: tables.IncrementalSkinBlocks(store),
    ),
    "stream_skin_increase": ("skin_samples", "rises", tables.IncrementalSkinRises),
    "stream_segment_hrv": ("beat_intervals", "beats", tables.IncrementalSegmentHrv),
    "stream_pulse_intervals": (
        "pulse_samples",
        "runs",
        lambda store, _: tables.IncrementalPulseIntervals(store),
    ),
    "stream_report_upsert": (
        "hrv_reports",
        "segments",
        tables.IncrementalReportMetrics,
    ),
}


class FailingResults(Results):
    """Result store that simulates a crash after one table is written but before it is committed."""

    def __init__(self, spark: SparkSession, folder: str, failing_table: str) -> None:
        super().__init__(spark, folder)
        self.failing = failing_table

    def publish(self, name: str, write: Callable[[str], None], note: str = "") -> str:
        def write_then_fail(path: str) -> None:
            write(path)
            raise OSError("stopped on purpose")

        return super().publish(
            name, write_then_fail if name == self.failing else write, note
        )


@pytest.mark.parametrize("name", STREAMING_CASES)
def test_incremental_table_is_correct_after_each_batch_and_recovers_from_failure(
    spark: SparkSession, tmp_path: Path, awkward: str, name: str
) -> None:
    source, failing_table, table_factory = STREAMING_CASES[name]
    input_tables = generate_edge_case_tables()
    rng = random.Random(4)
    # The early batch contains a complete prefix of every series plus a random sample of the later rows.
    early_rows = [
        row
        for row in input_tables[source]
        if rng.random() < 0.6 or isinstance(row[2], int) and row[2] < 200
    ]
    early_row_ids = set(map(id, early_rows))
    late_rows = [
        row for row in input_tables[source] if id(row) not in early_row_ids
    ] + early_rows[:3]
    for batch_name, rows in {"early": early_rows, "late": late_rows}.items():
        (tmp_path / batch_name).mkdir()
        write_tables(
            tmp_path / batch_name,
            {source: rows, "task_markers": input_tables["task_markers"]},
        )

    source_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")
    markers_df = read_input(spark, awkward, "task_markers")

    def run_stream(store: Results) -> DataFrame:
        table = table_factory(store, markers_df)
        table.follow(
            spark.readStream.schema(SCHEMAS[source]).parquet(source_dir)
        ).awaitTermination()
        return table.read()

    with settings(spark, {CHUNK_ROWS: 64}):
        read_input(spark, str(tmp_path / "early"), source).write.parquet(source_dir)
        assert_same_rows(
            run_stream(Results(spark, state_dir)),
            run_definition(name, str(tmp_path / "early")),
        )

        read_input(spark, str(tmp_path / "late"), source).write.mode("append").parquet(
            source_dir
        )
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_stream(FailingResults(spark, state_dir, failing_table))
        assert_same_rows(
            run_stream(Results(spark, state_dir)), run_definition(name, awkward)
        )


def test_late_arriving_first_part_shifts_second_part_timestamps(
    spark: SparkSession, tmp_path: Path
) -> None:
    table = tables.IncrementalRecordings(Results(spark, str(tmp_path / "state")))
    for part, expected_times in [(2, [0, 0.5]), (1, [0, 0.5, 0.5, 1])]:
        exports_dir = write_files(
            tmp_path / "exports",
            {f"csv/1S_AAP_BVP_{part}.txt": EXPORT_HEADER + "0,1\n0.5,2\n"},
        )
        table.follow(stream_exports(spark, exports_dir)).awaitTermination()
        assert collect_column(table.read(), "time") == expected_times


def test_quarantines_and_deduplicates_report_lines_with_invalid_filename(
    spark: SparkSession, tmp_path: Path, awkward: str
) -> None:
    table = tables.IncrementalReportMetrics(
        Results(spark, str(tmp_path)), read_input(spark, awkward, "task_markers")
    )
    lines = [("notes.txt", seq, "RMSSD", 4.0, "ms") for seq in range(3)]
    table.absorb(spark.createDataFrame(lines[:2] * 2, SCHEMAS["hrv_reports"]))
    table.absorb(spark.createDataFrame(lines[1:], SCHEMAS["hrv_reports"]))
    assert sorted(table.ignored_lines.read().collect()) == lines
    assert table.read().collect() == []


def test_rejects_resuming_state_with_different_chunk_size(
    spark: SparkSession, tmp_path: Path
) -> None:
    (tmp_path / "inbox").mkdir()
    table = tables.IncrementalSkinBlocks(Results(spark, str(tmp_path / "state")))
    stream_df = spark.readStream.schema(SCHEMAS["skin_samples"]).parquet(
        str(tmp_path / "inbox")
    )
    table.follow(stream_df).awaitTermination()
    with settings(spark, {CHUNK_ROWS: 64}), pytest.raises(
        ValueError, match="holds the state of another"
    ):
        table.follow(stream_df)
