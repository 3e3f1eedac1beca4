"""Incremental table implementations. Signals are stored by chunk, and a batch rewrites only the affected chunks.

Reading those chunks scans an index with one row per chunk, plus the buckets that contain them. Per-task results also
read one summary per chunk of the affected recordings.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators import heartbeats, peaks
from vitalspark.operators.differences import (
    merge_diff_summaries,
    rises,
    summarize_chunk_diffs,
)
from vitalspark.operators.drift import detrend_then_downsample, build_waveform_frames
from vitalspark.operators.frames import merge_frames, partition_and_sort_frames
from vitalspark.operators.groups import filter_matches
from vitalspark.operators.rates import build_block_frames, compute_block_means
from vitalspark.operators.series import CHUNK, Series, chunk_index
from vitalspark.plans import beats, exports, pulse, reports, skin
from vitalspark.plans.markers import attach_marker_names
from vitalspark.runtime import (
    CHUNK_ROWS,
    run_concurrently,
    materialize,
    materialize_large,
    get_row_limit,
    repartition_fixed,
)
from vitalspark.sources.keyed import KeyedTable
from vitalspark.sources.results import Results
from vitalspark.sources.schemas import REPORT_FILE, SCHEMAS
from vitalspark.streaming.feeds import IncrementalTable
from vitalspark.study import (
    HRV_METRICS,
    NAMED_SEGMENT_KEYS,
    NAMED_SEGMENT_SERIES,
    RECORDING_KEYS,
    RECORDING_SERIES,
    SEGMENT,
    STUDY,
    Study,
)

RECORDING_CHUNK_KEYS = (*RECORDING_KEYS, CHUNK)
FILE_SERIES = Series(("file_name",))

CHANNEL_KEY_SCHEMA = "id string, session string, measurement string"
CHUNK_KEY_SCHEMA = f"id string, session string, {CHUNK} long"
SEGMENT_KEY_SCHEMA = "id string, session string, marker long, marker_name string"
CHUNK_SUMMARY_SCHEMA = (
    f"{SEGMENT_KEY_SCHEMA}, {CHUNK} long, first_seq long, first_value double, last_value double, "
    "n_values long, value_total double, n_steps long, term_total double"
)


def _distinct_recording_keys(df: DataFrame) -> DataFrame:
    return df.select(*RECORDING_KEYS).distinct()


def _distinct_chunk_keys(df: DataFrame) -> DataFrame:
    return df.select(*RECORDING_CHUNK_KEYS).distinct()


class IncrementalRecordings(IncrementalTable):
    """Normalized recordings. A late part or a superseding file triggers a rebuild from the recording's stored files."""

    def __init__(self, results: Results) -> None:
        super().__init__(results)
        self.files = KeyedTable(
            results,
            "files",
            f"{CHANNEL_KEY_SCHEMA}, path string, content string",
            exports.CHANNEL,
        )
        signal_schema = f"{CHANNEL_KEY_SCHEMA}, seq long, time double, value double"
        self.signals = KeyedTable(results, "signals", signal_schema, exports.CHANNEL)

    def absorb(self, batch: DataFrame) -> None:
        new_files = exports.with_export_keys(batch).filter(F.isnotnull("id"))
        new_files = materialize(new_files.select(*exports.CHANNEL, "path", "content"))
        affected_keys = new_files.select(*exports.CHANNEL).distinct()
        files = new_files.unionByName(
            self.files.read(affected_keys).join(
                new_files.select("path"), "path", "anti"
            )
        )
        files = materialize(repartition_fixed(files, "path"))

        def rebuild_signals() -> None:
            parsed = materialize(exports.parse_contents(files))
            self.signals.replace(
                exports.concatenate_pieces(
                    parsed, exports.classify_exports(files.select("path"))
                ),
                affected_keys,
            )

        run_concurrently(
            self.results.spark,
            rebuild_signals,
            lambda: self.files.replace(files, affected_keys),
        )

    def read(self) -> DataFrame:
        return self.signals.read()


class IncrementalSkinBlocks(IncrementalTable):
    """Downsampled skin conductance. Each block stores its raw samples at fixed array positions, which deduplicates them."""

    def __init__(self, results: Results, study: Study = STUDY) -> None:
        super().__init__(results, study)
        self.rates = skin.get_skin_rates(study)
        frame_schema = (
            f"{CHUNK_KEY_SCHEMA}, block long, frame long, value array<double>"
        )
        self.blocks = KeyedTable(results, "blocks", frame_schema, RECORDING_CHUNK_KEYS)

    def completed(self, batch: DataFrame) -> DataFrame:
        """Return the blocks of every chunk affected by the batch, merged with the stored samples."""
        new_frames = build_block_frames(batch, RECORDING_KEYS, self.rates)
        new_frames = materialize(
            new_frames.withColumn(
                CHUNK, chunk_index("block", get_row_limit(batch, CHUNK_ROWS))
            )
        )
        return materialize(
            merge_frames(
                new_frames.unionByName(
                    self.blocks.read(_distinct_chunk_keys(new_frames))
                ),
                "value",
                self.rates.slots,
            )
        )

    def absorb(self, batch: DataFrame) -> None:
        self.blocks.replace(self.completed(batch))

    def read(self) -> DataFrame:
        return compute_block_means(self.blocks.read(), RECORDING_KEYS, self.rates)


class IncrementalSkinRises(IncrementalTable):
    """Mean skin conductance increase per task occurrence, aggregated from stored per-chunk summaries."""

    def __init__(
        self, results: Results, markers: DataFrame, study: Study = STUDY
    ) -> None:
        super().__init__(results, study)
        self.markers = markers
        self.samples = IncrementalSkinBlocks(results, study)
        self.digests = KeyedTable(
            results, "digests", CHUNK_SUMMARY_SCHEMA, RECORDING_CHUNK_KEYS
        )
        self.rises = KeyedTable(
            results,
            "rises",
            f"{SEGMENT_KEY_SCHEMA}, n_diffs long, pos_change double",
            RECORDING_KEYS,
        )

    def absorb(self, batch: DataFrame) -> None:
        blocks = self.samples.completed(batch)
        affected_keys = materialize(_distinct_chunk_keys(blocks))

        def summarize_chunks() -> DataFrame:
            markers = filter_matches(
                self.markers, _distinct_recording_keys(affected_keys)
            )
            task_samples = skin.select_task_samples(
                compute_block_means(blocks, RECORDING_CHUNK_KEYS, self.samples.rates),
                markers,
            )
            return materialize(
                summarize_chunk_diffs(
                    task_samples, NAMED_SEGMENT_SERIES, "value", rises
                )
            )

        def update_aggregates() -> None:
            new_summaries, stored_summaries = run_concurrently(
                self.results.spark,
                summarize_chunks,
                lambda: self.digests.read(_distinct_recording_keys(affected_keys)),
            )
            summaries = new_summaries.unionByName(
                stored_summaries.join(affected_keys, list(RECORDING_CHUNK_KEYS), "anti")
            )
            metrics = merge_diff_summaries(summaries, NAMED_SEGMENT_KEYS, rises)
            metrics = metrics.withColumnsRenamed(
                {"n_steps": "n_diffs", "mean_term": "pos_change"}
            )
            writes = partial(
                self.digests.replace, new_summaries, affected_keys
            ), partial(self.rises.replace, metrics, affected_keys)
            run_concurrently(self.results.spark, *writes)

        run_concurrently(
            self.results.spark,
            update_aggregates,
            lambda: self.samples.blocks.replace(blocks, affected_keys),
        )

    def read(self) -> DataFrame:
        return self.rises.read()


class IncrementalSegmentHrv(IncrementalTable):
    """RMSSD and heart rate of each task segment.

    A late-arriving beat shifts the times of all subsequent beats, so a recording is relabelled from the first
    chunk affected by the batch. Earlier chunks contribute only their stored summaries.
    """

    def __init__(
        self, results: Results, markers: DataFrame, study: Study = STUDY
    ) -> None:
        super().__init__(results, study)
        self.markers = markers
        self.beats = KeyedTable(
            results,
            "beats",
            f"{CHUNK_KEY_SCHEMA}, frame long, ibi array<double>",
            RECORDING_CHUNK_KEYS,
        )
        self.digests = KeyedTable(
            results, "digests", CHUNK_SUMMARY_SCHEMA, RECORDING_CHUNK_KEYS
        )
        metrics_schema = (
            "n_beats long, rmssd double, meanhr double, long_enough boolean"
        )
        self.segments = KeyedTable(
            results,
            "segments",
            f"{SEGMENT_KEY_SCHEMA}, {metrics_schema}",
            RECORDING_KEYS,
        )

    def absorb(self, batch: DataFrame) -> None:
        new_frames = materialize(heartbeats.build_beat_frames(batch, RECORDING_SERIES))
        first_changed_chunks = new_frames.groupBy(*RECORDING_KEYS).agg(
            F.min(CHUNK).alias("_changed_from")
        )
        stored_summaries = materialize(
            self.digests.read(_distinct_recording_keys(new_frames)).join(
                first_changed_chunks, list(RECORDING_KEYS)
            )
        )
        is_unchanged = F.col(CHUNK) < F.col("_changed_from")
        stale_keys = _distinct_chunk_keys(new_frames).union(
            _distinct_chunk_keys(stored_summaries.filter(~is_unchanged))
        )
        frames = materialize(
            merge_frames(new_frames.unionByName(self.beats.read(stale_keys)), "ibi")
        )

        unchanged_summaries = stored_summaries.filter(is_unchanged).drop(
            "_changed_from"
        )
        new_summaries = materialize(self._digests(frames, unchanged_summaries))
        task_summaries = unchanged_summaries.unionByName(new_summaries).filter(
            F.isnotnull("marker")
        )
        metrics = heartbeats.merge_partial_beat_stats(
            task_summaries, NAMED_SEGMENT_KEYS
        )
        metrics = metrics.withColumn(
            "long_enough", F.col("n_beats") >= self.study.min_beats
        )
        run_concurrently(
            self.results.spark,
            lambda: self.beats.replace(
                frames.join(
                    _distinct_chunk_keys(new_frames), list(RECORDING_CHUNK_KEYS), "semi"
                ),
                new_frames,
            ),
            lambda: self.digests.replace(new_summaries),
            lambda: self.segments.replace(metrics, new_frames),
        )

    def _digests(self, frames: DataFrame, unchanged_summaries: DataFrame) -> DataFrame:
        """Summarize the stale chunks, including beats outside tasks because they also count towards elapsed time."""
        # One synthetic beat with the total duration of the unchanged chunks provides each recording's time offset.
        offset_frames = unchanged_summaries.groupBy(*RECORDING_KEYS).agg(
            F.max(CHUNK).alias(CHUNK), F.array(F.sum("value_total")).alias("ibi")
        )
        all_frames = materialize_large(
            frames.unionByName(offset_frames, allowMissingColumns=True)
        )
        # Beat times, labels and summaries share the frames' partitioning, so per-beat rows are never stored or shuffled.
        sorted_frames = partition_and_sort_frames(
            RECORDING_SERIES.keyed(all_frames).filter(F.isnotnull(CHUNK)),
            RECORDING_SERIES,
        )
        timed_beats = heartbeats.compute_beat_times(
            sorted_frames, RECORDING_SERIES
        ).filter(F.isnotnull("seq"))
        markers = filter_matches(self.markers, _distinct_recording_keys(frames))
        task_columns = {
            name: F.when(F.col("in_task"), F.col(name))
            for name in ("marker", "marker_name")
        }
        return heartbeats.compute_partial_beat_stats(
            beats.with_markers(timed_beats, markers).withColumns(task_columns),
            NAMED_SEGMENT_SERIES,
        )

    def read(self) -> DataFrame:
        return self.segments.read()


class IncrementalPulseIntervals(IncrementalTable):
    """Beat intervals derived from the pulse waveform.

    Each chunk is stored with the overlap that its moving average requires, so it is detrended again exactly when a
    sample arrives in the chunk or its overlap. Intervals within a chunk and above-threshold runs at its boundaries are
    stored per chunk. Reading adds the few intervals that cross a chunk boundary and numbers all intervals.
    """

    def __init__(self, results: Results, study: Study = STUDY) -> None:
        super().__init__(results, study)
        self.rates = pulse.get_pulse_rates(study)
        run_schema = (
            f"first_seq long, last_seq long, top {peaks.PEAK_CANDIDATES_SCHEMA}"
        )
        self.frames = KeyedTable(
            results,
            "frames",
            f"{CHUNK_KEY_SCHEMA}, frame long, value array<double>",
            RECORDING_CHUNK_KEYS,
        )
        self.runs = KeyedTable(
            results, "runs", f"{CHUNK_KEY_SCHEMA}, {run_schema}", RECORDING_CHUNK_KEYS
        )
        self.intervals = KeyedTable(
            results,
            "intervals",
            f"{CHUNK_KEY_SCHEMA}, seq long, ibi double",
            RECORDING_CHUNK_KEYS,
        )

    def absorb(self, batch: DataFrame) -> None:
        new_frames = materialize(
            build_waveform_frames(batch, RECORDING_KEYS, self.rates)
        )
        affected_keys = materialize(_distinct_chunk_keys(new_frames))
        frames = materialize(
            merge_frames(
                new_frames.unionByName(self.frames.read(affected_keys)), "value"
            )
        )

        def update_intervals() -> None:
            waveform = detrend_then_downsample(frames, RECORDING_KEYS, self.rates)
            runs = materialize(
                peaks.find_runs_above_threshold(
                    waveform, RECORDING_SERIES, self.study.peak_threshold
                )
            )
            inner_intervals, boundary_runs = peaks.split_boundary_runs(
                runs, RECORDING_KEYS, self.rates.to_hz
            )
            writes = partial(
                self.intervals.replace, inner_intervals, affected_keys
            ), partial(self.runs.replace, boundary_runs, affected_keys)
            run_concurrently(self.results.spark, *writes)

        run_concurrently(
            self.results.spark,
            update_intervals,
            lambda: self.frames.replace(frames, affected_keys),
        )

    def read(self) -> DataFrame:
        inner_intervals, boundary_runs = run_concurrently(
            self.results.spark, self.intervals.read, self.runs.read
        )
        return peaks.merge_boundary_runs(
            inner_intervals, boundary_runs, RECORDING_KEYS, self.rates.to_hz
        )


class IncrementalReportMetrics(IncrementalTable):
    """One row of metrics per report file. Lines from files with invalid names are quarantined in ``ignored_lines``."""

    def __init__(self, results: Results, markers: DataFrame) -> None:
        super().__init__(results)
        self.markers = markers
        self.lines = KeyedTable(results, "lines", SCHEMAS["hrv_reports"], ["file_name"])
        self.ignored_lines = KeyedTable(
            results, "ignored_lines", SCHEMAS["hrv_reports"], ["file_name", "seq"]
        )
        metrics_schema = ", ".join(f"{metric} double" for metric in HRV_METRICS)
        self.segments = KeyedTable(
            results,
            "segments",
            f"{SEGMENT_KEY_SCHEMA}, n_lines long, {metrics_schema}",
            SEGMENT,
        )

    def absorb(self, batch: DataFrame) -> None:
        batch = materialize_large(batch.withColumn("_used", REPORT_FILE.matches()))
        new_lines = batch.filter("_used").drop("_used")
        lines = new_lines.unionByName(
            self.lines.read(materialize(new_lines.select("file_name").distinct()))
        )
        # Co-locate each file's lines so that they compress well and downstream aggregations shuffle one row for them all.
        lines = materialize_large(
            repartition_fixed(FILE_SERIES.chunked(lines), *FILE_SERIES.partition)
            .distinct()
            .drop(CHUNK)
        )

        def upsert_metrics() -> None:
            metrics = reports.extract_reported_metrics(
                lines, F.count("*").alias("n_lines")
            )
            self.segments.replace(
                materialize_large(attach_marker_names(metrics, self.markers))
            )

        ignored_lines = batch.filter(~F.col("_used")).distinct()
        run_concurrently(
            self.results.spark,
            upsert_metrics,
            lambda: self.lines.replace(lines),
            lambda: self.ignored_lines.replace(ignored_lines),
        )

    def read(self) -> DataFrame:
        return self.segments.read()
