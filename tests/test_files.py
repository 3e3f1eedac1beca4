"""Test raw file readers, named file writers and lossless round trips between them. All test files are synthetic."""

from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.awkward_study import EXPORT_HEADER, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_column,
    run_definition_as_pandas,
    read_files,
    run_definition,
    settings,
    get_shared_data_dir,
    write_files,
)
from vitalspark import filesystem
from vitalspark.jobs import beats, ingest, pulse, reports, segments, skin
from vitalspark.plans import exports
from vitalspark.plans.reports import extract_reported_metrics
from vitalspark.sources import files, sinks
from vitalspark.sources.inputs import read_input
from vitalspark.sources.recorder import read_exports
from vitalspark.sources.results import Results
from vitalspark.study import STUDY


@pytest.fixture
def splitting(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the Spark session with input splits small enough that test files are read by several tasks."""
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 400,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        yield spark


def get_result_path(spark: SparkSession, output_dir: Path, name: str) -> Path:
    return Path(Results(spark, str(output_dir)).latest(name).path.removeprefix("file:"))


def read_result_csv(spark: SparkSession, output_dir: Path, name: str) -> pd.DataFrame:
    part_files = sorted(get_result_path(spark, output_dir, name).glob("*.csv"))
    return pd.concat(
        (
            pd.read_csv(path, keep_default_na=False, na_values=["NA"])
            for path in part_files
        ),
        ignore_index=True,
    )


def test_headerless_files_preserve_line_order_across_splits(
    splitting: SparkSession, tmp_path: Path
) -> None:
    data_dir = write_files(
        tmp_path,
        {
            "beat_intervals/IBIs_from_007S_AAP_BVP.txt": "".join(
                f"{ibi}\r\n" for ibi in range(900, 400, -1)
            ),
            "beat_intervals/IBIs_from_007M_AAP_BVP.txt": "\ufeff800\nNA\n810",
            "beat_intervals/IBIs_from_007M_AAP_BVP.txt.bak": "1\n",
            "skin_samples/007S_AAP_SCR.txt": "0,1.5\n,\n0.5,\n",
            "skin_samples/007S_AAP_BVP.txt": "0,99\n",
        },
    )
    intervals_df = read_input(splitting, data_dir, "beat_intervals")
    assert collect_column(intervals_df, "ibi", "id", "seq") == [
        800,
        None,
        810,
        *range(900, 400, -1),
    ]
    assert collect_column(intervals_df, "seq", "id", "seq") == [0, 1, 2, *range(500)]
    samples_df = read_input(splitting, data_dir, "skin_samples").orderBy("seq")
    assert samples_df.collect() == [
        ("007S", "AAP", 0, 0.0, 1.5),
        ("007S", "AAP", 1, None, None),
        ("007S", "AAP", 2, 0.5, None),
    ]


def test_strips_header_from_corrected_segment_files(
    splitting: SparkSession, tmp_path: Path
) -> None:
    lengths = {
        "artifactCorrected_ibi_007S_AAP_1": 200,
        "artifactCorrected_ibi_007S_AAP_3": 29,
        "artifacts_ibi_007S_AAP_1": 40,
    }
    contents = {
        f"corrected_beats/IBI_{name}.txt.csv": "IBI\n" + "\n".join(map(str, range(n)))
        for name, n in lengths.items()
    }
    filtered_df = segments.convert_filter_segments(
        splitting, write_files(tmp_path, contents), output_dir=str(tmp_path)
    )
    assert filtered_df.orderBy("seq").collect() == [
        ("007S", "AAP", 1, seq, seq) for seq in range(200)
    ]
    expected_text = "".join(f"{seq}.0\n" for seq in range(200))
    assert read_files(get_result_path(splitting, tmp_path, "filtered_segments")) == {
        "007S_AAP_1.txt": expected_text
    }


def test_strips_session_prefix_in_combined_signal_file(
    splitting: SparkSession, tmp_path: Path
) -> None:
    lines = [
        f"{participant_id},1_AAP,0,{seq * gain}"
        for seq in range(60)
        for participant_id, gain in [("010", 1), ("011", 2)]
    ]
    data_dir = write_files(
        tmp_path, {"pulse_samples.csv": "\n".join(["id,session,time,ecg", *lines])}
    )
    recording_df = pulse.check_pulse_drift(
        splitting, data_dir, participant="010", session="AAP"
    )
    assert collect_column(recording_df, "value") == [
        seq + 0.5 for seq in range(0, 60, 2)
    ]


def test_reads_sheet_exports_as_strings_in_row_order(
    spark: SparkSession, tmp_path: Path
) -> None:
    sheet = "\ufeffsession,id,time,marker,note\r\n"
    sheet += 'AAP,007,0:0:1, a ,"two\r\n""lines"", one cell"\r\n,,,,\r\naap,NA,x,b,\r\n'
    data_dir = write_files(tmp_path, {"aap_sheet.csv": sheet})
    df = read_input(spark, data_dir, "aap_sheet").drop("note").orderBy("row_no")
    assert df.collect() == [
        (1, "007", "AAP", "0:0:1", " a "),
        (2, None, None, None, None),
        (3, "NA", "aap", "x", "b"),
    ]


def test_missing_input_error_includes_input_name(
    spark: SparkSession, tmp_path: Path
) -> None:
    with pytest.raises(FileNotFoundError, match="task_markers"):
        read_input(spark, str(tmp_path), "task_markers")


@pytest.mark.parametrize("na", ["NA", ""])
def test_csv_table_round_trip(spark: SparkSession, tmp_path: Path, na: str) -> None:
    labels = [
        "007",
        "",
        "NA",
        " a ",
        '"',
        "\\",
        'a\\"',
        "a,b",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "#a",
        "\t",
        "再確認",
        "a\0b",
    ]
    schema = "label string not null, value double, note string"
    df = spark.createDataFrame(
        [(label, 0.1 + 0.2 if label else None, None) for label in labels], schema
    ).coalesce(2)
    sinks.write_csv_table(df, str(tmp_path / "table"), na=na)
    assert_same_rows(
        files.read_csv_table(
            spark, str(tmp_path / "table"), schema, na, line_breaks=True
        ),
        df,
    )


def test_infers_csv_schema(spark: SparkSession, tmp_path: Path) -> None:
    df = files.read_csv_table(
        spark, write_files(tmp_path, {"t.csv": "id,n,x\n1S,2,NA\n2S,3,0.5\n"})
    )
    assert df.collect() == [("1S", 2, None), ("2S", 3, 0.5)]


def test_large_csv_is_read_in_splits_unless_multiline(splitting: SparkSession) -> None:
    for label, is_split in [("one line", True), ("two\nlines", False)]:
        df = splitting.range(500, numPartitions=1).withColumn("label", F.lit(label))
        reloaded_df = Results(splitting).save_csv_and_read("table", df, df.schema)
        assert_same_rows(reloaded_df, df)
        assert (
            reloaded_df.select(F.spark_partition_id()).distinct().count() > 1
        ) == is_split


def test_long_series_round_trips_through_single_file(
    either: SparkSession, tmp_path: Path
) -> None:
    df = either.range(5_000).select(
        F.col("id").alias("seq"), F.nullif(F.col("id") / 7, F.lit(1.0)).alias("ibi")
    )
    sinks.write_series_files(
        df.repartition(5), str(tmp_path / "a b"), F.lit("a+b.txt"), ["ibi"]
    )
    assert read_files(tmp_path / "a b") == {
        "a+b.txt": "".join(f"{'NA' if n == 7 else n / 7}\n" for n in range(5_000))
    }
    reloaded_df = files.read_series_files(
        either, str(tmp_path / "a b"), "ibi double", glob="*.txt"
    )
    assert_same_rows(reloaded_df, df.select(F.lit("a+b.txt").alias("file_name"), "*"))


def test_writes_million_sample_recording_as_single_line(
    spark: SparkSession, tmp_path: Path
) -> None:
    samples_df = spark.range(1_100_000).selectExpr(
        "'1S' id", "'AAP' session", "id seq", "0D time", "id % 7 / 1 value"
    )
    samples_df.write.parquet(f"{tmp_path}/pulse_samples.parquet")
    signal = (
        pulse.correct_pulse_drift(spark, str(tmp_path), output_dir=str(tmp_path))
        .toArrow()
        .sort_by("seq")
    )
    ((name, text),) = read_files(
        get_result_path(spark, tmp_path, "driftless_pulse")
    ).items()
    assert (name, text.count("\n"), len(signal)) == ("1S_AAP_BVP.txt", 1, 550_000)
    assert list(map(float, text.split(","))) == signal["corrected"].to_pylist()


def test_write_task_retry_is_idempotent(
    spark: SparkSession, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> None:
    def create_failing_filesystem(path: str) -> tuple[SimpleNamespace, str]:
        local_fs, completed_moves = LocalFileSystem(), []

        def move(src: str, dest: str) -> None:
            if completed_moves and TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped on purpose")
            completed_moves.append(local_fs.move(src, dest))

        return SimpleNamespace(
            open_output_stream=local_fs.open_output_stream, move=move
        ), path.removeprefix("file:")

    monkeypatch.setattr(filesystem, "task_filesystem", create_failing_filesystem)
    df = spark.range(40).withColumnRenamed("id", "seq")
    sinks.write_series_files(
        df, str(tmp_path), (F.col("seq") % 20).cast("string"), ["seq"]
    )
    assert read_files(tmp_path) == {
        str(name): f"{name}\n{name + 20}\n" for name in range(20)
    }
    assert list(tmp_path.glob(".*.tmp")), "no task died"


def test_writers_prevent_path_traversal(spark: SparkSession, tmp_path: Path) -> None:
    df = spark.createDataFrame(
        [("../x", 0, "1"), ("a/b", 0, "2")], "name string, block long, text string"
    )
    sinks.write_series_files(
        df.withColumnRenamed("block", "seq"),
        str(tmp_path / "series"),
        F.col("name"),
        ["text"],
    )
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "..%2Fx",
        "a%2Fb",
        "series",
    ]
    with pytest.raises(PythonException, match="does not name a file inside"):
        sinks.write_text_blocks(df, str(tmp_path / "blocks"))


@pytest.mark.parametrize("whole_file_bytes", [0, 1_000])
def test_recordings_are_independent_of_export_read_strategy(
    splitting: SparkSession, tmp_path: Path, awkward: str, whole_file_bytes: int
) -> None:
    contents = {
        path: text
        for path, _, text in generate_edge_case_tables()["device_exports"]
        if path.endswith(".txt") and ".." not in path
    }
    write_files(tmp_path / "device_exports", contents)
    recordings_df = exports.concatenate_pieces(
        *read_exports(splitting, str(tmp_path), whole_file_bytes)
    )
    assert_same_rows(recordings_df, run_definition("ingest_recordings", awkward))


def test_manifest_includes_nested_and_empty_files(
    spark: SparkSession, tmp_path: Path
) -> None:
    contents = {
        "tsv/1S_AAP_SCR.txt": "",
        "csv/1S_AAP_SCR.txt": "µ",
        "old/deep/1S_AAP_SCR.txt": "x",
        "notes.md": "x",
    }
    write_files(tmp_path / "device_exports", contents)
    manifest_df = ingest.export_manifest(spark, str(tmp_path), pattern="_SCR").select(
        "path", "status", "n_bytes"
    )
    expected = [
        ("csv/1S_AAP_SCR.txt", "superseded", 2),
        ("old/deep/1S_AAP_SCR.txt", "ignored", 1),
        ("tsv/1S_AAP_SCR.txt", "used", 0),
    ]
    assert sorted(manifest_df.collect()) == expected


def test_manifest_pattern_filter_does_not_affect_status(
    spark: SparkSession, tmp_path: Path
) -> None:
    write_files(
        tmp_path / "device_exports",
        dict.fromkeys(["csv/1S_AAP_BVP.txt", "csv/1S_AAP_BVP_1.txt"], ""),
    )
    manifest_df = ingest.export_manifest(
        spark, str(tmp_path), pattern=r"_[0-9]\.txt"
    ).select("path", "status")
    assert manifest_df.collect() == [("csv/1S_AAP_BVP_1.txt", "superseded")]


def test_ecg_is_concatenated_downsampled_detrended_and_saved(
    spark: SparkSession, tmp_path: Path
) -> None:
    contents = {
        "1S_AAP_ECG_1": "0,1\n0,3\n0,4\n",
        "1S_AAP_ECG_2": "0,8\n0,x\n0,\n0,16\n",
        "1S_ECG_BVP": "0,9\n",
    }
    write_files(
        tmp_path,
        {
            f"device_exports/csv/{name}.txt": EXPORT_HEADER + text
            for name, text in contents.items()
        },
    )
    corrected_df = pulse.correct_ecg_drift(
        spark, str(tmp_path), replace(STUDY, ecg_hz=8, ecg_target_hz=4), str(tmp_path)
    )
    expected = [
        (0, 0, 2, 4, -2),
        (1, 0.25, 6, 8, -2),
        (2, 0.5, None, 11, None),
        (3, 0.75, 16, 16, 0),
    ]
    assert sorted(corrected_df.collect()) == [("1S", "AAP", *row) for row in expected]
    assert read_files(get_result_path(spark, tmp_path, "driftless_ecg")) == {
        "1S_AAP_ECG.txt": "-2.0,-2.0,NA,0.0\n"
    }


def test_reingestion_replaces_previous_output(
    spark: SparkSession, tmp_path: Path
) -> None:
    export_files = {
        "csv/1S_AAP_BVP_1.txt": EXPORT_HEADER + "0,1\n0.5,x\n",
        "csv/1S_AAP_BVP_2.txt": EXPORT_HEADER + "0,3\n0.5,4\n",
        "x.txt": "",
    }
    write_files(
        tmp_path / "first" / "device_exports",
        export_files | {"tsv/2S_AAP_BVP.txt": EXPORT_HEADER + "0,5\t1,25\n"},
    )
    write_files(tmp_path / "second" / "device_exports", export_files)
    concatenated = {"1S_AAP_BVP.txt": "0.0,1.0\n0.5,\n0.5,3.0\n1.0,4.0\n"}

    ingest.ingest_recordings(spark, str(tmp_path / "first"), str(tmp_path))
    assert read_files(
        get_result_path(spark, tmp_path, "recordings")
    ) == concatenated | {"2S_AAP_BVP.txt": "0.5,1.25\n"}
    ingest.ingest_recordings(spark, str(tmp_path / "second"), str(tmp_path))
    assert read_files(get_result_path(spark, tmp_path, "recordings")) == concatenated
    rejects = read_result_csv(spark, tmp_path, "export_rejects").set_index("path")[
        "reason"
    ]
    assert rejects.to_dict() == {
        "csv/1S_AAP_BVP_1.txt": "unreadable value",
        "x.txt": "unrecognised path",
    }


def test_writes_corrected_pulse_as_single_line(
    spark: SparkSession, tmp_path: Path
) -> None:
    data_dir = write_files(
        tmp_path, {"pulse_samples/1S_AAP_BVP.txt": "0,1\n0,1\n0,\n0,\n0,5\n0,5\n"}
    )
    pulse.correct_pulse_drift(spark, data_dir, output_dir=data_dir)
    assert read_files(get_result_path(spark, tmp_path, "driftless_pulse")) == {
        "1S_AAP_BVP.txt": "-2.0,NA,2.0\n"
    }


def test_saved_intervals_can_be_read_as_input(
    spark: SparkSession, tmp_path: Path
) -> None:
    intervals_df = pulse.peaks_to_intervals(
        spark, get_shared_data_dir("sf0.001"), output_dir=str(tmp_path / "out")
    )
    (tmp_path / "beat_intervals").symlink_to(
        get_result_path(spark, tmp_path / "out", "beat_intervals")
    )
    assert_same_rows(
        read_input(spark, str(tmp_path), "beat_intervals"),
        intervals_df.drop("peak_time"),
    )


def test_writes_one_file_per_task_segment(tight: SparkSession, tmp_path: Path) -> None:
    data_dir = get_shared_data_dir("sf0.001")
    beats.split_beats_by_marker(tight, data_dir, str(tmp_path))
    groups = (
        run_definition_as_pandas("split_beats_by_marker", data_dir)
        .sort_values("seq")
        .groupby(["id", "session", "marker"])["ibi"]
    )
    expected = {
        "ibi_{}_{}_{}.txt".format(*key): "".join(f"{ibi}\n" for ibi in values)
        for key, values in groups
    }
    assert read_files(get_result_path(tight, tmp_path, "beat_segments")) == expected


def test_hrv_report_round_trip_preserves_metrics(
    spark: SparkSession, tmp_path: Path, awkward: str
) -> None:
    study = replace(STUDY, report_delimiter="\t")
    lines_df = segments.write_hrv_reports(spark, awkward, study, str(tmp_path / "out"))
    (tmp_path / "hrv_reports").symlink_to(
        get_result_path(spark, tmp_path / "out", "hrv_reports")
    )
    reloaded_df = read_input(spark, str(tmp_path), "hrv_reports", study)
    assert_same_rows(reloaded_df.drop("unit"), lines_df, tolerance=0)
    expected = run_definition("hrv_time_domain", awkward).drop_columns("n_beats")
    assert_same_rows(
        extract_reported_metrics(reloaded_df).select(*expected.column_names), expected
    )


@pytest.mark.parametrize(
    ("job", "name", "order"),
    [
        (beats.hrv_summary, "hrv_summary", ["id", "session", "marker"]),
        (
            segments.compute_segment_metrics,
            "segment_summary",
            ["id", "session", "marker"],
        ),
        (reports.hrv_from_reports, "report_summary", ["id", "session", "marker"]),
        (reports.hrv_all_metrics, "all_metrics", ["id", "session", "marker", "metric"]),
        (reports.hrv_wide_table, "hrv_wide", []),
        (skin.scr_largest, "skin_largest", ["id", "session"]),
        (
            skin.scr_aggregated,
            "skin_conditions",
            ["id", "session", "aggregated_marker"],
        ),
    ],
)
def test_writes_summaries_in_sorted_order(
    spark: SparkSession, tmp_path: Path, job, name: str, order: list[str]
) -> None:
    result_df = job(spark, get_shared_data_dir("sf0.001"), output_dir=str(tmp_path))
    written = read_result_csv(spark, tmp_path, name)
    assert_same_rows(result_df, written)
    assert written.sort_values(order).index.is_monotonic_increasing


def test_skin_summary_is_sorted_by_marker_level_and_reuses_downsampled_data(
    spark: SparkSession, tmp_path: Path
) -> None:
    data_dir = get_shared_data_dir("sf0.001")
    store = Results(spark, str(tmp_path))
    for study, expected_version in [
        (replace(STUDY, skin_target_hz=16), 1),
        (STUDY, 2),
        (STUDY, 2),
    ]:
        summary_df = skin.scr_summarised(spark, data_dir, study, str(tmp_path))
        assert store.latest("reduced_skin").number == expected_version
    assert_same_rows(summary_df, run_definition("scr_summarised", data_dir))
    written = read_result_csv(spark, tmp_path, "skin_summary").merge(
        run_definition_as_pandas("marker_levels", data_dir), how="left"
    )
    assert written.sort_values(["id", "session", "level"]).index.is_monotonic_increasing
