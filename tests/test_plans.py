"""Test the scans, shuffles and sorts in the physical plans of the expensive stages."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.jobs import beats, ingest, pulse, reports, segments, skin
from vitalspark.operators.series import CHUNK
from vitalspark.plans.beats import segment_metrics
from vitalspark.plans.skin import reduced_skin
from vitalspark.runtime import BUCKET_ROWS, DEFAULT_LIMITS
from vitalspark.sources.inputs import read_inputs
from vitalspark.sources.keyed import KeyedTable
from vitalspark.sources.results import Results
from vitalspark.streaming.tables import IncrementalPulseIntervals, IncrementalSkinBlocks
from vitalspark.study import STUDY

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_beats_are_read_once_and_sorted_only_within_chunks(
    spark: SparkSession, awkward: str
) -> None:
    plan = get_final_plan(
        segment_metrics(
            *read_inputs(spark, awkward, ["beat_intervals", "task_markers"]), STUDY
        )
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*ibi#", plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)
    windows_over_beats = re.findall(
        r"Window .*\[(?:seq|frame)#\d+L ASC NULLS FIRST\]", plan
    )
    assert windows_over_beats and all(CHUNK in window for window in windows_over_beats)


def test_downsampling_uses_a_single_shuffle_on_blocks(
    spark: SparkSession, awkward: str
) -> None:
    plan = get_final_plan(
        reduced_skin(*read_inputs(spark, awkward, ["skin_samples"]), STUDY)
    )
    (shuffle,) = re.findall(r"Exchange hashpartitioning.*", plan)
    assert "block#" in shuffle and "seq#" not in shuffle
    assert (
        "ReadSchema: struct<id:string,session:string,seq:bigint,value:double>" in plan
    )


def test_gap_filling_scans_input_once(spark: SparkSession, awkward: str) -> None:
    assert get_final_plan(skin.fill_skin_gaps(spark, awkward)).count("FileScan") == 1


def test_drift_check_pushes_down_participant_filter(
    spark: SparkSession, awkward: str
) -> None:
    assert "EqualTo(id,002M)" in get_final_plan(
        pulse.check_pulse_drift(spark, awkward, participant="002M")
    )


def test_reports_are_read_once_for_summary_and_problems(
    spark: SparkSession, awkward: str, monkeypatch: pytest.MonkeyPatch
) -> None:
    (lines,), rows_read = read_inputs(
        spark, awkward, ["hrv_reports"]
    ), spark.sparkContext.accumulator(0)
    instrumented_df = lines.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        lines.schema,
    )
    original_read_input = reports.read_input
    monkeypatch.setattr(
        reports,
        "read_input",
        lambda *args: (
            instrumented_df if "hrv_reports" in args else original_read_input(*args)
        ),
    )
    reports.hrv_from_reports(spark, awkward).collect()
    assert rows_read.value == lines.count()


def samples(spark: SparkSession, start: int, stop: int) -> DataFrame:
    return spark.range(start, stop).selectExpr(
        "'1S' id", "'AAP' session", "id seq", "10 * sin(id / 32) value"
    )


def test_state_read_prunes_partitions_by_chunk(
    spark: SparkSession, tmp_path: Path
) -> None:
    table = IncrementalSkinBlocks(Results(spark, str(tmp_path)))
    table.absorb(samples(spark, 0, 500_000))
    state_df = table.blocks.read(
        samples(spark, 0, 1).select("id", "session", F.lit(3).alias(CHUNK))
    )
    plan = get_final_plan(state_df)
    assert (
        re.search(r"PartitionFilters: \[[^]]*\(_bucket#\d+L = \d+\)", plan)
        and "EqualTo(id,1S)" in plan
    )
    assert len(state_df.inputFiles()) > 4 and state_df.count() == 4_096


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the total rows output by its Parquet scans, according to Spark's SQL metrics."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def test_multi_participant_batch_has_bounded_read_amplification(
    spark: SparkSession, tmp_path: Path
) -> None:
    table = KeyedTable(
        Results(spark, str(tmp_path)),
        "state",
        f"id string, {CHUNK} long, value long",
        ["id", CHUNK],
    )
    df = spark.range(4_000_000).selectExpr(
        "id AS value", "string(id % 200) AS id", f"id DIV 20000 AS {CHUNK}"
    )
    # Participant n has chunks 0 through n, with 100 rows per chunk.
    table.replace(df.filter(f"{CHUNK} <= int(id)"))

    latest_df = table.read(
        spark.range(200).selectExpr("string(id) AS id", f"id AS {CHUNK}")
    )
    assert latest_df.count() == count_scanned_rows(latest_df) == 20_000
    late_df = table.read(
        spark.range(100, 140).selectExpr("string(id) AS id", f"id - 2 AS {CHUNK}")
    )
    assert late_df.count() == 4_000 and count_scanned_rows(late_df) <= 40_000
    oldest_df = table.read(spark.range(1).selectExpr("'199' AS id", f"id AS {CHUNK}"))
    assert (
        oldest_df.count() == 100
        and count_scanned_rows(oldest_df) <= 1.2 * DEFAULT_LIMITS[BUCKET_ROWS]
    )


def test_appending_pulse_samples_does_not_rewrite_earlier_intervals(
    spark: SparkSession, tmp_path: Path
) -> None:
    table = IncrementalPulseIntervals(Results(spark, str(tmp_path)))
    table.absorb(samples(spark, 0, 200_000))
    table.absorb(samples(spark, 200_000, 201_000))
    appended_df, initial_df = (
        spark.read.parquet(f"{version.path}/rows")
        for version in table.results.history("intervals")
    )
    assert initial_df.count() > 900 and 0 < appended_df.count() < 50
    assert table.read().count() == 999


@pytest.mark.parametrize(
    "job", [beats.rolling_hrv, ingest.signal_quality, segments.hrv_frequency_domain]
)
def test_unrolled_expressions_stay_within_jit_method_size_limit(
    spark: SparkSession, awkward: str, capsys: pytest.CaptureFixture, job
) -> None:
    result = job(spark, awkward)
    result.collect()
    result.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= MAX_COMPILED_METHOD_BYTES
    )
