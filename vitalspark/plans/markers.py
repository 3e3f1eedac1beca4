"""Build the numbered marker table and its derived views from manually coded event sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import round_seconds
from vitalspark.functions.text import duration_seconds, task_label, trim_to_null
from vitalspark.operators.groups import skew_safe_left_join, flag_matches, named
from vitalspark.operators.ranks import ascending_key, distinct_levels, with_row_number
from vitalspark.operators.series import Series, lead_value, apply_per_series
from vitalspark.operators.tables import drop_missing, exclude_ids, union_sources
from vitalspark.runtime import repartition_by_row_count, materialize
from vitalspark.study import RECORDING_KEYS, SEGMENT

MARKER_COLUMNS = (*SEGMENT, "time", "marker_name")


def is_task_start() -> Column:
    """Return whether a marker starts a segment used in heartbeat analysis."""
    return F.col("marker_name").contains("start")


def is_task_end() -> Column:
    """Return whether a marker ends a task. Any other marker starts a segment used in skin conductance analysis."""
    return F.col("marker_name").contains(" end")


def build_task_events(markers: DataFrame, in_task: Column) -> DataFrame:
    """Build events for labelling a signal, with the task label and an ``in_task`` flag for the samples that follow."""
    return markers.select(
        *SEGMENT,
        "time",
        task_label("marker_name").alias("marker_name"),
        in_task.alias("in_task"),
    )


def attach_marker_names(segments: DataFrame, markers: DataFrame) -> DataFrame:
    """Add each segment's task label as ``marker_name``, or null if the segment is not in the marker table."""
    # Force a sort-merge join: markers compress so well that Spark would broadcast millions of rows based on file size.
    names = markers.select(
        *SEGMENT, task_label("marker_name").alias("marker_name")
    ).hint("merge")
    return segments.join(names, list(SEGMENT), "left")


def compute_protocol_levels(markers: DataFrame) -> DataFrame:
    """Assign a ``level`` to each task with a start marker, by first appearance ordered by session, id and marker."""
    starts = markers.filter(is_task_start())
    starts = starts.withColumns(
        {"marker_name": task_label("marker_name"), "session": ascending_key("session")}
    )
    return distinct_levels(starts, "marker_name", ["session", "id", "marker"]).drop(
        "first"
    )


def compute_clock_ratios(durations: DataFrame) -> DataFrame:
    """Return the device and audio session lengths and their ``ratio``, using the first valid row for each id."""
    lengths = durations.select(
        "row_no",
        trim_to_null("id").alias("id"),
        duration_seconds(trim_to_null("device_length"), hours=False).alias("device_s"),
        duration_seconds(trim_to_null("sound_file_length"), hours=False).alias(
            "sound_s"
        ),
    )
    valid_lengths = drop_missing(lengths).filter(F.col("sound_s") > 0)
    first_per_id = valid_lengths.groupBy("id").agg(
        *(F.min_by(name, "row_no").alias(name) for name in ("device_s", "sound_s"))
    )
    return first_per_id.withColumn("ratio", F.col("device_s") / F.col("sound_s"))


def _normalize_sheet_rows(aap: DataFrame, puzzle: DataFrame) -> DataFrame:
    """Union both sheets and normalize their values, keeping the time both as entered and in seconds."""
    normalized_cols = named(
        id=trim_to_null("id"),
        session=F.upper(trim_to_null("session")),
        typed_time=trim_to_null("time"),
        marker_name=trim_to_null("marker"),
    )
    sheet_rows = union_sources(
        "sheet", {"aap_sheet": aap, "puzzle_sheet": puzzle}
    ).select("sheet", "row_no", *normalized_cols)
    return sheet_rows.withColumn("time", duration_seconds("typed_time"))


def clean_markers(
    aap: DataFrame, puzzle: DataFrame, durations: DataFrame, excluded_ids: Sequence[str]
) -> DataFrame:
    """Combine both sheets into one marker table, converting puzzle times from the audio clock to the device clock.

    Markers are numbered per recording: picture (AAP) rows by time, then puzzle rows in sheet order. Unlabelled
    rows are dropped after numbering so that later markers keep their position in the protocol.
    """
    time = F.col("time")
    is_puzzle = F.col("sheet") == "puzzle_sheet"
    sheet_rows = materialize(
        exclude_ids(
            drop_missing(_normalize_sheet_rows(aap, puzzle), ["id"]), excluded_ids
        ).drop("typed_time")
    )
    numbered = with_row_number(
        sheet_rows,
        RECORDING_KEYS,
        [is_puzzle, ascending_key(F.when(~is_puzzle, time)), "row_no"],
        "marker",
    )
    markers = skew_safe_left_join(
        drop_missing(numbered, ["marker_name"]),
        compute_clock_ratios(durations).select("id", "ratio"),
        ["id"],
    )
    ratio = F.coalesce(F.when(is_puzzle, F.col("ratio")), F.lit(1.0))
    return markers.withColumn("time", round_seconds(time * ratio).cast("int")).select(
        *MARKER_COLUMNS
    )


def find_sheet_problems(aap: DataFrame, puzzle: DataFrame) -> DataFrame:
    """Validate both sheets and return one row per ``sheet``, ``row_no`` and ``problem``. Blank rows are ignored."""
    required = {
        "no_id": "id",
        "no_session": "session",
        "no_label": "marker_name",
        "bad_time": "time",
    }
    input_cols = ["id", "session", "typed_time", "marker_name"]
    sheet_rows = materialize(
        _normalize_sheet_rows(aap, puzzle).dropna(how="all", subset=input_cols)
    )
    null_problems = F.array_compact(
        F.array(
            *(F.when(F.isnull(column), problem) for problem, column in required.items())
        )
    )

    complete_rows, n_rows = (
        drop_missing(sheet_rows, list(required.values())),
        sheet_rows.count(),
    )
    dedup_series = Series(("sheet", *required.values()), ("row_no",))
    row_keys = ["sheet", "row_no"]
    deduplicated = dedup_series.chunked(complete_rows)
    # Deduplicate within each chunk first so that a heavily duplicated row does not skew a single task.
    for keys in (dedup_series.partition, dedup_series.keys):
        deduplicated = (
            repartition_by_row_count(deduplicated, n_rows, *keys)
            .groupBy(*keys)
            .agg(F.min("row_no").alias("row_no"))
        )
    complete_rows, deduplicated = (
        repartition_by_row_count(df.select(row_keys), n_rows, *row_keys)
        for df in (complete_rows, deduplicated)
    )
    # Force a sort-merge join: nearly every row is unique, and sheets compress so well that Spark would broadcast them all.
    duplicates = complete_rows.join(
        deduplicated.hint("merge"), row_keys, "anti"
    ).select(*row_keys, F.lit("repeated"))
    return sheet_rows.select(
        "sheet", "row_no", F.explode(null_problems).alias("problem")
    ).union(duplicates)


def build_task_intervals(markers: DataFrame) -> DataFrame:
    """Return each task's interval from its start marker to the next marker; ``closed`` flags a matching end marker."""

    def with_next_marker(df: DataFrame, series: Series) -> DataFrame:
        return series.scan(
            df, end_s=lead_value("time"), _next_name=lead_value("marker_name")
        )

    timed_markers = drop_missing(markers, ["session", "time"])
    paired = apply_per_series(
        timed_markers, Series(RECORDING_KEYS, ("time", "marker")), with_next_marker
    )
    tasks = paired.filter(is_task_start()).withColumn(
        "marker_name", task_label("marker_name")
    )
    return tasks.select(
        *SEGMENT,
        "marker_name",
        F.col("time").alias("start_s"),
        "end_s",
        (F.col("end_s").cast("long") - F.col("time")).alias("duration_s"),
        F.col("_next_name")
        .eqNullSafe(F.concat("marker_name", F.lit(" end")))
        .alias("closed"),
    )


def flag_recordings(df: DataFrame, reference_df: DataFrame, flag_col: str) -> DataFrame:
    """Flag rows whose recording appears in ``reference_df``. The session comparison is null-safe."""
    return flag_matches(df, reference_df.select(*RECORDING_KEYS).distinct(), flag_col)
