"""Jobs that clean, validate and store the manually coded event markers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.plans import interruptions, markers
from vitalspark.runtime import run_concurrently, materialize
from vitalspark.sources.files import read_sheet
from vitalspark.sources.inputs import has_table, read_input, read_inputs
from vitalspark.sources.keyed import KeyedTable
from vitalspark.sources.recorder import read_all_exports
from vitalspark.sources.results import Results
from vitalspark.sources.schemas import SCHEMAS, SHEETS
from vitalspark.study import RECORDING_KEYS, STUDY, Study


def clean_markers(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Combine the manually coded sheets into one numbered marker table, converting puzzle times to the device clock.

    Markers are built from CSV exports of the sheets. A sheet stored as a table is exported first, so annotators
    can inspect the exact rows that were used. Saves ``markers`` and returns the data read back from that output.
    """
    store = Results(spark, output_dir)

    def load_sheet_via_csv(name: str) -> DataFrame:
        sheet = read_input(spark, data_dir, name)
        if not has_table(spark, data_dir, name):
            return sheet
        return read_sheet(spark, store.save_csv(name, sheet, na=""), SCHEMAS[name])

    sheets = run_concurrently(
        spark, *(partial(load_sheet_via_csv, name) for name in SHEETS)
    )
    cleaned = markers.clean_markers(*sheets, study.excluded_ids)
    return store.save_csv_and_read("markers", cleaned, SCHEMAS["task_markers"], na="")


def upsert_markers(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert newly coded sheets into the stored marker table, replacing the markers of recoded recordings.

    ``marker_table`` is initialised from the input markers. Each upsert is atomic and writes only the recoded
    recordings. ``origin`` labels each row as kept, replaced or added relative to the input markers.
    """
    input_markers = read_input(spark, data_dir, "task_markers")
    table = KeyedTable(
        Results(spark, output_dir),
        "marker_table",
        SCHEMAS["task_markers"],
        RECORDING_KEYS,
    )
    new_markers, _ = run_concurrently(
        spark,
        lambda: materialize(
            markers.clean_markers(
                *read_inputs(spark, data_dir, SHEETS), study.excluded_ids
            )
        ),
        lambda: table.start_with(lambda: input_markers),
    )
    table.replace(new_markers)

    merged = markers.flag_recordings(
        markers.flag_recordings(table.read(), new_markers, "_coded"),
        input_markers,
        "_known",
    )
    origin = (
        F.when(~F.col("_coded"), "kept")
        .when(F.col("_known"), "replaced")
        .otherwise("added")
    )
    return merged.select(*markers.MARKER_COLUMNS, origin.alias("origin"))


def recover_interrupted_markers(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output_dir: str | None = None,
    max_lost_s: int = 600,
) -> DataFrame:
    """Estimate the gaps in multi-part recordings and align their markers to the concatenated timeline.

    Returns one row per marker and multi-part measurement, even for excluded participants. ``lost_s`` is subtracted
    from ``coded_time``, and ``evidence`` names the basis of the estimate: start, seam, session_length, responses or
    none. Use a marker only if its ``confidence`` is high. Saves the result as ``recovered_markers`` and the offset
    of each part as ``piece_offsets``.
    """
    exports = read_all_exports(spark, data_dir)
    sheets = read_inputs(spark, data_dir, SHEETS)
    offsets, coded_markers = interruptions.piece_offsets(
        *exports, *sheets, study, max_lost_s
    )
    recovered = materialize(
        interruptions.align_markers_to_joined_clock(coded_markers, offsets)
    )
    store = Results(spark, output_dir)
    run_concurrently(
        spark,
        lambda: store.save_csv(
            "piece_offsets", offsets, order=interruptions.PIECE_KEYS
        ),
        lambda: store.save_csv(
            "recovered_markers",
            recovered,
            order=[*RECORDING_KEYS, "measurement", "marker"],
            na="",
        ),
    )
    return recovered


def clock_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's device-to-audio clock ratio, used to rescale puzzle marker times."""
    return markers.compute_clock_ratios(read_input(spark, data_dir, "duration_sheet"))


def audit_marker_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheet rows that cleaning would drop or double-count, for annotators to review."""
    return markers.find_sheet_problems(
        read_input(spark, data_dir, "aap_sheet"),
        read_input(spark, data_dir, "puzzle_sheet"),
    )


def task_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert point markers to task intervals, and flag tasks without an explicit end marker."""
    return markers.build_task_intervals(read_input(spark, data_dir, "task_markers"))
