"""Tests that persisted results stay consistent across failures, reruns and restarts."""

import math
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward_study import EXPORT_HEADER
from tests.support import (
    assert_same_rows,
    run_definition,
    get_shared_data_dir,
    write_files,
)
from vitalspark import cli, definitions, runtime
from vitalspark.jobs import (
    analysis,
    beats,
    ingest,
    markers,
    pulse,
    reports,
    skin,
    workflow,
)
from vitalspark.operators.spectra import Spectrum
from vitalspark.sources.keyed import KeyedTable
from vitalspark.sources.results import Results
from vitalspark.sources.schemas import SCHEMAS
from vitalspark.study import SCORES, STUDY, Condition, Study

KEY_VALUE_SCHEMA = "key string, value int"


def create_key_value_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA)


def test_replace_overwrites_all_rows_per_key_and_compaction_preserves_data(
    either: SparkSession, tmp_path: Path
) -> None:
    table = KeyedTable(
        Results(either, str(tmp_path)), "t", KEY_VALUE_SCHEMA, ["key"], snapshot_every=2
    )
    assert table.read().collect() == []
    table.replace(
        create_key_value_df(either, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5))
    )
    table.replace(create_key_value_df(either, ("a", 6), (None, 7)))
    assert_same_rows(
        table.read(),
        create_key_value_df(either, ("a", 6), ("b", 3), (None, 7), ("c", 5)),
    )
    table.replace(
        create_key_value_df(either), units=create_key_value_df(either, ("b", 0))
    )
    table.replace(create_key_value_df(either, ("d", 8)))
    assert_same_rows(
        table.read(),
        create_key_value_df(either, ("a", 6), (None, 7), ("c", 5), ("d", 8)),
    )

    recent_df = table.read(
        create_key_value_df(either, ("d", 0), ("b", 0)).select("key")
    )
    assert recent_df.collect() == [("d", 8)]
    assert len({Path(file).parents[2] for file in recent_df.inputFiles()}) == 1

    for keys in (["a", None], ["c", "d"]):
        table.replace(
            table.read(
                create_key_value_df(either, *((key, 0) for key in keys)).select("key")
            )
        )
        assert_same_rows(
            table.read(),
            create_key_value_df(either, ("a", 6), (None, 7), ("c", 5), ("d", 8)),
        )
    compacted_dirs = tuple(
        version.path.rpartition("/")[2]
        for version in table.results.history("t")
        if not version.note
    )[:2]
    assert {Path(file).parents[2].name for file in table.read().inputFiles()} <= set(
        compacted_dirs
    )


def test_failed_replace_leaves_table_unchanged(
    spark: SparkSession, tmp_path: Path
) -> None:
    table = KeyedTable(Results(spark, str(tmp_path)), "t", KEY_VALUE_SCHEMA, ["key"])
    table.replace(create_key_value_df(spark, ("a", 1)))
    failing_df = create_key_value_df(spark, ("a", 2), ("a", 3)).filter(
        F.assert_true(F.col("value") < 3).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert table.read().collect() == [("a", 1)]
    table.replace(create_key_value_df(spark, ("a", 4)))
    assert table.read().collect() == [("a", 4)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (markers.upsert_markers, "marker_table"),
        (beats.refresh_hrv_after_recoding, "segment_metrics"),
    ],
)
def test_upsert_is_idempotent_and_rewrites_only_recoded_ids(
    spark: SparkSession, tmp_path: Path, awkward: str, job, table: str
) -> None:
    job(spark, awkward, output_dir=str(tmp_path))
    assert_same_rows(
        job(spark, awkward, output_dir=str(tmp_path)),
        run_definition(job.__name__, awkward),
    )
    latest_version, _, _ = Results(spark, str(tmp_path)).history(table)
    rewritten_ids = {
        row.id
        for row in spark.read.parquet(latest_version.path, recursiveFileLookup=True)
        .select("id")
        .collect()
    }
    assert rewritten_ids == set(
        run_definition("clean_markers", awkward)["id"].to_pylist()
    )


def test_interrupted_study_resumes_and_reruns_partially_written_stage(
    spark: SparkSession, tmp_path: Path, awkward: str
) -> None:
    store = Results(spark, str(tmp_path))
    partial_run_df = workflow.run_study(
        spark, awkward, output_dir=str(tmp_path), stop_after=["hrv_wide_table"]
    )
    assert {row.stage for row in partial_run_df.collect()} == {
        "hrv_from_reports",
        "hrv_wide_table",
    }

    def write_then_interrupt(path: str) -> None:
        spark.range(3).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        store.publish("downsample_skin", write_then_interrupt)

    row_counts = dict(
        workflow.run_study_in_two_sittings(
            spark, awkward, output_dir=str(tmp_path)
        ).collect()
    )
    assert len(row_counts) == 13
    for stage, n_rows in row_counts.items():
        (version,) = store.history(stage)
        assert n_rows == run_definition(stage, awkward).num_rows
        assert_same_rows(
            spark.read.parquet(version.path), run_definition(stage, awkward)
        )


def test_input_or_config_change_rebuilds_stage_and_downstream_stages(
    spark: SparkSession, tmp_path: Path, awkward: str
) -> None:
    data_dir = shutil.copytree(awkward, tmp_path / "data")
    output_dir = str(tmp_path / "out")

    def run_and_get_versions(study: Study) -> list[int]:
        workflow.run_study(
            spark,
            str(data_dir),
            study,
            output_dir,
            stop_after=["hrv_wide_table", "downsample_skin"],
        )
        return [
            Results(spark, output_dir).latest(stage).number
            for stage in ("hrv_wide_table", "downsample_skin")
        ]

    assert run_and_get_versions(STUDY) == [1, 1]
    shutil.copyfile(
        f"{get_shared_data_dir('sf0.001')}/hrv_reports.parquet",
        data_dir / "hrv_reports.parquet",
    )
    assert run_and_get_versions(STUDY) == [2, 1]
    assert run_and_get_versions(replace(STUDY, skin_target_hz=16))[1] == 2


def test_raw_file_modified_in_place_rebuilds_derived_tables(
    spark: SparkSession, tmp_path: Path
) -> None:
    marker_files = {
        "task_markers.csv": "id,session,marker,time,marker_name\n1S,AAP,1,0,Baseline start"
    }
    data_dir = write_files(tmp_path / "data", marker_files)
    output_dir = str(tmp_path / "out")

    def run_pipeline() -> tuple:
        workflow.run_study(
            spark, data_dir, output_dir=output_dir, stop_after=["downsample_skin"]
        )
        increase = (
            skin.scr_summarised(spark, data_dir, output_dir=output_dir)
            .first()
            .scr_increase
        )
        return increase, *(
            Results(spark, output_dir).latest(name).number
            for name in ("reduced_skin", "downsample_skin")
        )

    for level, version in [(3, 1), (7, 2)]:
        write_files(
            tmp_path / "data",
            {"skin_samples/1S_AAP_SCR.txt": "0,0\n" * 8 + f"0,{level}\n" * 8},
        )
        assert run_pipeline() == run_pipeline() == (level, version, version)


def test_invalid_inputs_fail_validation_before_any_stage_runs(
    spark: SparkSession, tmp_path: Path, awkward: str
) -> None:
    data_dir = shutil.copytree(
        awkward,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("participants*", "beat_*"),
    )
    spark.createDataFrame(
        [(7, "AAP", 0)], "id int, session string, seq long"
    ).write.parquet(f"{data_dir}/beat_intervals.parquet")
    expected_error = "id should be string but is int.*ibi should be double but is missing.*participants is missing"
    with pytest.raises(ValueError, match=expected_error):
        workflow.run_study(spark, str(data_dir), output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_validates_csv_sheet_header_against_schema(
    spark: SparkSession, tmp_path: Path
) -> None:
    data_dir = write_files(
        tmp_path,
        {
            "aap_sheet.csv": "id,session,time,marker",
            "puzzle_sheet.csv": "id,session,time",
        },
    )
    with pytest.raises(
        ValueError,
        match=": puzzle_sheet.marker should be string but is missing; duration_sheet is",
    ):
        workflow.run_study(spark, data_dir, stop_after=["clean_markers"])


def test_inputs_derived_from_raw_files_give_consistent_hrv(
    spark: SparkSession, tmp_path: Path
) -> None:
    def build_export_text(start: int, stop: int) -> str:
        waveform = (
            14 * max(math.sin(seq / 32 + math.sin(seq / 170) / 2), 0) ** 3
            for seq in range(start, stop)
        )
        return EXPORT_HEADER + "".join(
            f"{seq / 256},{value:.4f}\n" for seq, value in enumerate(waveform)
        )

    events = ["0:0:1,Baseline start", "0:0:36,Baseline end", "0:0:38,Picture one start"]
    raw_files = {
        "device_exports/csv/002S_AAP_BVP_1.txt": build_export_text(0, 7_000),
        "device_exports/csv/002S_AAP_BVP_2.txt": build_export_text(7_000, 20_000),
        "device_exports/csv/002S_AAP_SCR.txt": build_export_text(0, 500),
        "aap_sheet.csv": "\n".join(
            ["id,session,time,marker", *(f"002S,aap,{event}" for event in events)]
        ),
        "puzzle_sheet.csv": "id,session,time,marker",
        "duration_sheet.csv": "id,device_length,sound_file_length",
        "participants.csv": ",".join(["code", "sex_0_1", "age", *SCORES]) + "\n2,0,14",
    }
    row_counts = dict(
        workflow.derive_study_inputs(
            spark, write_files(tmp_path, raw_files), output_dir=str(tmp_path)
        ).collect()
    )
    assert (
        row_counts["pulse_samples"],
        row_counts["skin_samples"],
        row_counts["hrv_reports"],
    ) == (20_000, 500, 14)

    derived_dir = Results(spark, str(tmp_path)).latest("study").path
    assert_same_rows(
        reports.hrv_from_reports(spark, derived_dir),
        pulse.pulse_to_hrv(spark, derived_dir).drop("n_beats"),
    )
    trials_df = analysis.analysis_table(spark, derived_dir).select(
        "id", "trial", "sex", "age"
    )
    assert sorted(trials_df.collect()) == [
        ("002S", 1, "female", 14),
        ("002S", 3, "female", 14),
    ]
    assert ingest.ingest_recordings(spark, derived_dir).count() == 20_500


def test_downstream_jobs_run_on_inputs_derived_from_archived_sessions(
    spark: SparkSession, tmp_path: Path
) -> None:
    row_counts = dict(
        workflow.derive_study_inputs(
            spark, get_shared_data_dir("sf0.001"), output_dir=str(tmp_path)
        ).collect()
    )
    assert row_counts.keys() == SCHEMAS.keys() and all(row_counts.values())
    derived_dir = (
        Results(spark, str(tmp_path)).latest("study").path.removeprefix("file:")
    )
    assert (
        ingest.export_manifest(spark, derived_dir).select("path").distinct().count()
        == row_counts["device_exports"]
    )
    for stage, n_rows in workflow.run_study(spark, derived_dir).collect():
        assert n_rows == run_definition(stage, derived_dir).num_rows
    for job in (markers.upsert_markers, beats.refresh_hrv_after_recoding):
        assert_same_rows(
            job(spark, derived_dir), run_definition(job.__name__, derived_dir)
        )


def test_report_tables_match_reference_and_supersede_previous_versions(
    spark: SparkSession, tmp_path: Path, awkward: str, empty: str
) -> None:
    empty_input_counts = dict(
        analysis.build_report_tables(spark, empty, output_dir=str(tmp_path)).collect()
    )
    assert sorted(empty_input_counts.values()) == [0] * 10 + [36] * 2
    for name, n_rows in analysis.build_report_tables(
        spark, awkward, output_dir=str(tmp_path)
    ).collect():
        expected = (
            run_definition(name, awkward)
            if name in definitions.names()
            else getattr(brute_force, name)(awkward)
        )
        actual_df = spark.read.parquet(Results(spark, str(tmp_path)).latest(name).path)
        assert n_rows == len(expected)
        assert_same_rows(
            actual_df, expected, tolerance=1e-4 if name.startswith("mixed") else 1e-9
        )


def test_scratch_dir_is_under_configured_checkpoint_dir(spark: SparkSession) -> None:
    assert runtime.new_scratch_folder(spark, "x").startswith(
        f"file:{spark.conf.get(runtime.CHECKPOINT_DIR)}/"
    )


def test_cluster_requires_checkpoint_dir() -> None:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_builds_study_config_from_settings_dict() -> None:
    settings = {
        "trials": [["AAP", 1]],
        "spectrum": {"hz": 2},
        "conditions": [{"name": "rest", "labels": ["Baseline"]}],
    }
    expected = Study(
        trials=(("AAP", 1),),
        spectrum=Spectrum(hz=2),
        conditions=(Condition("rest", ("Baseline",)),),
    )
    assert Study.from_settings(settings) == expected


def test_cli_runs_job_with_study_config_file(
    spark: SparkSession, tmp_path: Path, awkward: str, capsys: pytest.CaptureFixture
) -> None:
    (tmp_path / "study.toml").write_text('excluded_ids = ["002S"]')
    cli.main(
        [
            "clean_markers",
            awkward,
            str(tmp_path),
            "--study",
            str(tmp_path / "study.toml"),
        ]
    )
    ids = {
        row.id for row in spark.read.parquet(capsys.readouterr().out.strip()).collect()
    }
    assert "001S" in ids and "002S" not in ids
