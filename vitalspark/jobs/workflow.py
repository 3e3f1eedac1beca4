"""Jobs that orchestrate multi-stage pipelines."""

import threading
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalspark.models.coefficients import create_small_dataframe
from vitalspark.operators.heartbeats import compute_rmssd_and_heart_rate
from vitalspark.operators.series import CHUNK
from vitalspark.operators.tables import select_cohort
from vitalspark.plans import beats, cohort, exports, markers, pulse, reports, skin
from vitalspark.plans.corrected import to_corrected_file_format, corrected_segments
from vitalspark.runtime import background, run_concurrently, materialize_large
from vitalspark.sources.inputs import check_inputs, fingerprint_input, read_input
from vitalspark.sources.recorder import (
    EXPORTS,
    copy_exports,
    list_exports,
    read_exports,
)
from vitalspark.sources.results import Results
from vitalspark.sources.schemas import SCHEMAS, SHEETS
from vitalspark.study import SEGMENT_SERIES, STUDY, Study


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. ``needs`` lists its inputs and upstream stages in the order they are passed to ``build``."""

    needs: Sequence[str]
    build: Callable[..., DataFrame]


def _build_stages(study: Study) -> dict[str, Stage]:
    """Return the stages keyed by name, in topological order."""
    increases_lock = threading.Lock()
    increases_cache = []

    def build_recordings(parsed_exports: tuple[DataFrame, DataFrame]) -> DataFrame:
        return exports.concatenate_pieces(*parsed_exports)

    def detrend_pulse(samples: DataFrame) -> DataFrame:
        return pulse.detrend_and_downsample(samples, study).drop(CHUNK)

    def segment_beats_by_task(
        intervals: DataFrame, task_markers: DataFrame
    ) -> DataFrame:
        return beats.segment_beats(intervals, task_markers).select(
            *beats.TASK_BEAT_COLUMNS
        )

    def build_segment_summary(
        segments: DataFrame, task_markers: DataFrame
    ) -> DataFrame:
        metrics = compute_rmssd_and_heart_rate(segments, SEGMENT_SERIES).drop("n_beats")
        return markers.attach_marker_names(
            beats.remove_rmssd_outliers(metrics, study), task_markers
        )

    def build_wide_table(summary: DataFrame) -> DataFrame:
        return reports.build_wide_heart_table(
            reports.trim_high_rmssd(summary, study), study
        )

    def build_analysis_table(participants: DataFrame, wide_df: DataFrame) -> DataFrame:
        return cohort.build_analysis_table(
            participants, cohort.trials_from_wide(wide_df, study)
        )

    def get_or_compute_skin_increases(
        downsampled_df: DataFrame, task_markers: DataFrame
    ) -> DataFrame:
        """Compute the increases on first use and cache them, so two stages share one scan of the skin samples."""
        with increases_lock:
            if not increases_cache:
                increases_cache.append(
                    skin.compute_increases_with_levels(downsampled_df, task_markers)
                )
            return increases_cache[0]

    def build_skin_summary(
        downsampled_df: DataFrame, task_markers: DataFrame
    ) -> DataFrame:
        return skin.compute_task_responses(
            get_or_compute_skin_increases(downsampled_df, task_markers)
        ).drop("level")

    def select_largest_skin_responses(
        downsampled_df: DataFrame, task_markers: DataFrame
    ) -> DataFrame:
        return skin.select_largest_responses(
            get_or_compute_skin_increases(downsampled_df, task_markers)
        )

    build_named_report_summary = partial(reports.named_report_summary, study=study)
    return {
        "ingest_recordings": Stage([EXPORTS], build_recordings),
        "clean_markers": Stage(
            SHEETS, partial(markers.clean_markers, excluded_ids=study.excluded_ids)
        ),
        "correct_pulse_drift": Stage(["pulse_samples"], detrend_pulse),
        "split_beats_by_marker": Stage(
            ["beat_intervals", "task_markers"], segment_beats_by_task
        ),
        "convert_filter_segments": Stage(
            ["corrected_beats"], partial(corrected_segments, study=study)
        ),
        "compute_segment_metrics": Stage(
            ["convert_filter_segments", "task_markers"], build_segment_summary
        ),
        "hrv_from_reports": Stage(
            ["hrv_reports", "task_markers"], build_named_report_summary
        ),
        "hrv_wide_table": Stage(["hrv_from_reports"], build_wide_table),
        "analysis_table": Stage(
            ["participants", "hrv_wide_table"], build_analysis_table
        ),
        "downsample_skin": Stage(
            ["skin_samples"], partial(skin.reduced_skin, study=study)
        ),
        "scr_summarised": Stage(
            ["downsample_skin", "task_markers"], build_skin_summary
        ),
        "scr_largest": Stage(
            ["downsample_skin", "task_markers"], select_largest_skin_responses
        ),
        "scr_aggregated": Stage(
            ["scr_summarised"],
            partial(skin.condition_responses, conditions=study.conditions),
        ),
    }


def run_study(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
    stop_after: Collection[str] = (),
) -> DataFrame:
    """Run the pipeline from the raw inputs, write each stage to its own directory and return the row counts.

    Stages already completed with the same inputs and study configuration are skipped. Partially written or stale
    stages are rebuilt, so an interrupted run can be resumed by rerunning it. ``stop_after`` limits the run to
    the given stages and their upstream dependencies.
    """
    stages = _build_stages(study)
    if unknown_stages := set(stop_after) - set(stages):
        raise ValueError(f"no such stages: {sorted(unknown_stages)}")
    required_names = set(stop_after or stages)
    for name in reversed(stages):
        if name in required_names:
            required_names.update(stages[name].needs)
    check_inputs(spark, data_dir, [name for name in SCHEMAS if name in required_names])

    result_store = Results(spark, output_dir)
    stage_futures: dict[str, Future[DataFrame]] = {}

    def load_dependency(name: str) -> DataFrame | tuple[DataFrame, DataFrame]:
        if name in stages:
            return stage_futures[name].result()
        return (
            read_exports(spark, data_dir)
            if name == EXPORTS
            else read_input(spark, data_dir, name, study)
        )

    def get_dependency_version(name: str) -> object:
        if name not in stages:
            return fingerprint_input(spark, data_dir, name)
        stage_futures[name].result()
        return result_store.latest(name)

    def run_stage(name: str) -> DataFrame:
        stage = stages[name]
        cache_key = study, [
            get_dependency_version(dependency) for dependency in stage.needs
        ]
        return result_store.reuse_or_build(
            name, cache_key, lambda: stage.build(*map(load_dependency, stage.needs))
        )

    with background(spark) as submit:
        for name in stages:
            if name in required_names:
                stage_futures[name] = submit(run_stage, name)
        count_futures = {
            name: submit(lambda future: future.result().count(), future)
            for name, future in stage_futures.items()
        }
    return create_small_dataframe(
        spark,
        [(name, count_future.result()) for name, count_future in count_futures.items()],
        "stage string, n_rows long",
    )


def run_study_in_two_sittings(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline in two phases, cheap stages first, to fail fast on invalid sheets or reports."""
    check_inputs(spark, data_dir, SCHEMAS)
    results_dir = Results(spark, output_dir).folder
    run_study(
        spark,
        data_dir,
        study,
        results_dir,
        stop_after=["clean_markers", "hrv_from_reports"],
    )
    return run_study(spark, data_dir, study, results_dir)


def derive_study_inputs(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Derive the remaining inputs from the recorder exports, sheets and questionnaires, and return the row counts.

    This is the entry point for an unprocessed study: peak detection, artifact correction and metric reporting
    run without a desktop tool. The ``study`` output contains all inputs, both provided and derived, so it can be the
    ``data_dir`` of any other job. A ``session_exports`` table is treated as part of the recorder exports.
    """
    saved_tables: dict[str, DataFrame] = {}

    def write_inputs(target_dir: str) -> None:
        def save_input(name: str, df: DataFrame) -> DataFrame:
            df.select(*StructType.fromDDL(SCHEMAS[name]).names).write.parquet(
                f"{target_dir}/{name}.parquet"
            )
            return saved_tables.setdefault(name, read_input(spark, target_dir, name))

        def ingest_recordings() -> DataFrame:
            copy_exports(spark, data_dir, target_dir)
            saved_tables[EXPORTS] = list_exports(spark, target_dir)
            return exports.concatenate_pieces(*read_exports(spark, target_dir))

        def ingest_markers() -> DataFrame:
            sheets = [
                save_input(name, read_input(spark, data_dir, name)) for name in SHEETS
            ]
            return save_input(
                "task_markers", markers.clean_markers(*sheets, study.excluded_ids)
            )

        signals, task_markers, _ = run_concurrently(
            spark,
            ingest_recordings,
            ingest_markers,
            lambda: save_input(
                "participants", read_input(spark, data_dir, "participants")
            ),
        )
        save_input("skin_samples", select_cohort(signals, measurement="SCR"))
        pulse_samples = save_input(
            "pulse_samples", select_cohort(signals, measurement="BVP")
        )
        intervals = save_input(
            "beat_intervals", pulse.compute_pulse_intervals(pulse_samples, study)
        )
        repaired_beats = materialize_large(
            beats.repair_segment_beats(beats.segment_beats(intervals, task_markers))
        )
        corrected_beats = save_input(
            "corrected_beats", to_corrected_file_format(repaired_beats)
        )
        save_input("hrv_reports", reports.build_report_lines(corrected_beats, study))

    Results(spark, output_dir).publish("study", write_inputs)
    row_counts = run_concurrently(
        spark, *(table.count for table in saved_tables.values())
    )
    return create_small_dataframe(
        spark,
        list(zip(saved_tables, row_counts, strict=True)),
        "input string, n_rows long",
    )
