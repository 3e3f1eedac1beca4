"""Align markers with recordings that were split across multiple files (pieces).

Markers use the session clock, which kept running while the recorder was off. The concatenated pieces omit those gaps,
so each piece needs its own offset. Offsets are estimated from three sources of evidence:

- *Continuity*: if the waveform is continuous across a piece boundary (a seam), no time was lost there.
- *Session length*: the audio duration minus the duration of the concatenated pieces is the total lost time.
- *Responses*: skin conductance and heart rate change when tasks start and end. The size and latency of these responses
  are estimated from the cohort, and candidate offsets are scored by how well a piece's change points match the markers.
"""

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.numbers import heart_rate, round_seconds
from vitalspark.functions.text import trim_to_null
from vitalspark.operators.groups import skew_safe_left_join, filter_matches, named
from vitalspark.operators.heartbeats import PLAUSIBLE_IBI_MS
from vitalspark.operators.qrs import detect_beats
from vitalspark.operators.rates import SamplingRates
from vitalspark.operators.routines import map_series
from vitalspark.operators.series import Series
from vitalspark.operators.standardize import with_zscore
from vitalspark.plans.exports import CHANNEL
from vitalspark.plans.markers import clean_markers, compute_clock_ratios, is_task_start
from vitalspark.runtime import run_concurrently, materialize, materialize_large
from vitalspark.study import RECORDING_KEYS, Study

SKIN_CHANNEL = "SCR"
# The session covered by the duration sheet, and the measurement error of its durations in seconds.
TIMED_SESSION, LENGTH_ERROR_S = "PUZZLE", 2.0
# A boundary is continuous if its curvature is under SEAM_BEND times that of the SEAM_SAMPLES samples on either side.
SEAM_BEND, SEAM_SAMPLES = 5.0, 32
# Seconds compared on each side of a change point: short for fast skin responses, a full breath for heart rate.
SKIN_SPAN_S, HEART_SPAN_S = 2, 5
MAX_LATENCY_S = 6
# Clip changes to this many standard deviations so that a single spontaneous response cannot dominate.
MAX_STANDARDIZED_CHANGE = 3.0
# Minimum marker count and minimum distance from zero, in standard errors, for a cohort mean response to be used.
MIN_RESPONSES, CLEAR_RESPONSE = 5, 4.0
# Accept an offset if it is within one second of the true offset with at least this probability.
CONFIDENCE_THRESHOLD = 0.9

PIECE_KEYS = (*CHANNEL, "piece")
OFFSETS_SCHEMA = "piece int, start_s double, end_s double, lost_s int, evidence string, confidence double"


def _get_channel_rates(study: Study) -> dict[str, SamplingRates]:
    return {
        "BVP": SamplingRates(study.pulse_hz, study.pulse_target_hz),
        "ECG": SamplingRates(study.ecg_hz, study.ecg_target_hz),
        SKIN_CHANNEL: SamplingRates(study.skin_hz, study.skin_target_hz),
    }


def _compute_file_spans(
    samples: DataFrame, manifest: DataFrame, study: Study
) -> DataFrame:
    """Return the start and end time on the joined clock of each used, non-empty file."""
    rates = _get_channel_rates(study)
    hz = F.create_map(
        *(F.lit(item) for name in rates for item in (name, rates[name].from_hz))
    )[F.col("measurement")]
    used_files = manifest.where(
        (F.col("status") == "used") & F.col("measurement").isin(*rates)
    )
    # Window partitions are small: a recording has at most ten pieces.
    cumulative_samples = F.sum("n_samples").over(
        Window.partitionBy(*CHANNEL).orderBy("piece")
    )
    sample_counts = (
        samples.groupBy("path")
        .agg(F.count("*").alias("n_samples"))
        .join(used_files.hint("merge"), "path")
    )
    span_cols = named(
        start_s=(cumulative_samples - F.col("n_samples")) / hz,
        end_s=cumulative_samples / hz,
    )
    is_start = (F.col("start_s") == 0) & (F.coalesce("piece", F.lit(0)) <= 1)
    return materialize(
        sample_counts.select("path", *PIECE_KEYS, "n_samples", *span_cols).withColumn(
            "is_start", is_start
        )
    )


def _with_continuity_flag(pieces: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``is_seamless``: whether a piece is continuous with the previous one. A flat signal is inconclusive (false)."""
    piece_samples = skew_safe_left_join(
        samples.dropna(subset="value"), pieces.select("path", "n_samples"), ["path"]
    ).where("n_samples > 0")
    in_head = F.col("seq") < SEAM_SAMPLES
    in_tail = F.col("seq") >= F.col("n_samples") - SEAM_SAMPLES
    sample = F.struct("seq", "value")
    head, tail = (
        F.sort_array(F.collect_list(F.when(in_edge, sample)))["value"]
        for in_edge in (in_head, in_tail)
    )
    edges = (
        piece_samples.where(in_head | in_tail)
        .groupBy("path")
        .agg(*named(_head=head, _tail=tail))
    )

    piece_window = Window.partitionBy(*CHANNEL).orderBy("piece")
    previous_tail = F.when(
        F.lag("piece").over(piece_window) == F.col("piece") - 1,
        F.lag("_tail").over(piece_window),
    )
    joined = pieces.join(edges.hint("merge"), "path", "left").withColumn(
        "_tail", previous_tail
    )
    joined = joined.withColumn("_wave", F.concat("_tail", "_head"))
    squared_second_diffs = "transform(_wave, (value, at) -> pow(get(_wave, at - 1) - 2 * value + get(_wave, at + 1), 2))"
    boundary_sum = F.expr("get(_bends, size(_tail) - 1) + get(_bends, size(_tail))")
    surrounding_sum = (
        F.aggregate(F.array_compact("_bends"), F.lit(0.0), lambda acc, x: acc + x)
        - boundary_sum
    )
    is_smooth = boundary_sum / 2 < SEAM_BEND**2 * F.try_divide(
        surrounding_sum, F.size("_wave") - 4
    )
    is_seamless = F.coalesce(is_smooth, F.lit(False)).alias("is_seamless")
    return joined.withColumn("_bends", F.expr(squared_second_diffs)).select(
        *pieces.columns, is_seamless
    )


def _with_total_lost_time(pieces: DataFrame, durations: DataFrame) -> DataFrame:
    """Add ``total_lost_s`` to an interrupted recording's last piece if the pieces sum to the sheet's device length."""
    lengths = compute_clock_ratios(durations).select(
        "id", F.lit(TIMED_SESSION).alias("session"), "device_s", "sound_s"
    )
    channel_window = Window.partitionBy(*CHANNEL)
    is_interrupted = F.bool_or(~F.col("is_start") & ~F.col("is_seamless")).over(
        channel_window
    )
    is_last = F.col("end_s") == F.max("end_s").over(channel_window)
    is_consistent = (F.abs(F.col("device_s") - F.col("end_s")) <= LENGTH_ERROR_S) & (
        F.col("sound_s") >= F.col("device_s")
    )
    total_lost_s = F.when(
        is_interrupted & is_last & is_consistent, F.col("sound_s") - F.col("device_s")
    ).alias("total_lost_s")
    return pieces.join(lengths.hint("merge"), list(RECORDING_KEYS), "left").select(
        *pieces.columns, total_lost_s
    )


def _compute_arousal_levels(
    samples: DataFrame, files: DataFrame, study: Study
) -> DataFrame:
    """Compute the mean arousal ``level`` (conductance or heart rate) per file and ``second`` of the joined clock."""
    rates = _get_channel_rates(study)
    lookup = materialize(files.select("path", "measurement", "start_s"))
    samples = skew_safe_left_join(
        samples.select("path", "seq", "value"), lookup, ["path"]
    )
    readings = [
        samples.where(F.col("measurement") == SKIN_CHANNEL).withColumn(
            "time", F.col("seq") / rates.pop(SKIN_CHANNEL).from_hz
        )
    ]
    for shared_rates in dict.fromkeys(rates.values()):
        waveforms = samples.where(
            F.col("measurement").isin(
                [name for name in rates if rates[name] == shared_rates]
            )
        )
        beats = detect_beats(waveforms, ["path"], shared_rates).where(
            F.col("ibi").between(*PLAUSIBLE_IBI_MS)
        )
        readings.append(
            skew_safe_left_join(beats, lookup, ["path"]).withColumn(
                "value", heart_rate("ibi")
            )
        )
    second = F.floor(F.col("start_s") + F.col("time")).alias("second")
    readings = reduce(
        DataFrame.union,
        (df.select("path", "measurement", second, "value") for df in readings),
    )
    return readings.groupBy("path", "measurement", "second").agg(
        F.avg("value").alias("level")
    )


def _compute_level_changes(
    samples: DataFrame, files: DataFrame, study: Study
) -> DataFrame:
    """Compute the ``change`` in mean level from before to after each second of a piece, as a clipped z-score."""
    span = F.when(F.col("measurement") == SKIN_CHANNEL, SKIN_SPAN_S).otherwise(
        HEART_SPAN_S
    )
    windowed_levels = _compute_arousal_levels(samples, files, study).withColumn(
        "_ahead", F.explode(F.sequence(-span, span - 1))
    )
    change = F.expr(
        "avg(if(_ahead >= 0, level, NULL)) - avg(if(_ahead < 0, level, NULL)) AS change"
    )
    changes = (
        windowed_levels.groupBy(
            "path", (F.col("second") - F.col("_ahead")).alias("second")
        )
        .agg(change)
        .dropna()
    )
    changes = materialize_large(
        skew_safe_left_join(
            changes, files.select("path", *PIECE_KEYS, "is_start"), ["path"]
        ).drop("path")
    )
    standardized = with_zscore(changes, "change", "change", CHANNEL).dropna(
        subset="change"
    )
    clipped = F.greatest(
        F.least("change", F.lit(MAX_STANDARDIZED_CHANGE)),
        F.lit(-MAX_STANDARDIZED_CHANGE),
    )
    return materialize_large(standardized.withColumn("change", clipped))


def _estimate_typical_responses(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Return the strongest significant mean ``response`` and its ``latency`` per measurement and marker type.

    Only files that start a recording are used, because their offset is known to be zero.
    """
    lagged_events = events.withColumn(
        "latency", F.explode(F.sequence(F.lit(0), F.lit(MAX_LATENCY_S)))
    )
    lagged_events = lagged_events.withColumn("second", F.col("time") + F.col("latency"))
    observed = changes.where("is_start").join(
        lagged_events.hint("merge"), [*RECORDING_KEYS, "second"]
    )
    means = observed.groupBy("measurement", "opens", "latency").agg(
        *named(response=F.avg("change"), n=F.count("*"))
    )
    significant = means.where(
        (F.col("n") >= MIN_RESPONSES)
        & (F.abs("response") * F.sqrt("n") >= CLEAR_RESPONSE)
    )
    strongest = F.max_by(
        F.struct("latency", "response"), F.struct(F.abs("response"), -F.col("latency"))
    ).alias("_best")
    return (
        significant.groupBy("measurement", "opens")
        .agg(strongest)
        .select("measurement", "opens", "_best.*")
    )


def _score_offsets(
    changes: DataFrame, markers: DataFrame, pieces: DataFrame, max_lost_s: int
) -> DataFrame:
    """Return ``scores`` per piece: the log-likelihood ratio of responses at the markers for each candidate offset."""
    events = markers.dropna(subset="time").select(
        *RECORDING_KEYS, F.col("time").cast("long"), is_task_start().alias("opens")
    )
    # Small enough to broadcast: two marker types for each of three measurements.
    responses = F.broadcast(_estimate_typical_responses(changes, events))
    expected = filter_matches(events, pieces.select(*RECORDING_KEYS).distinct()).join(
        responses, "opens"
    )
    expected = expected.withColumn(
        "lost_s", F.explode(F.sequence(F.lit(0), F.lit(max_lost_s)))
    )
    expected = expected.withColumn("second", F.expr("time + latency - lost_s"))
    matched = changes.where("NOT is_start").join(
        expected.hint("merge"), [*CHANNEL, "second"]
    )
    scores = matched.groupBy(*PIECE_KEYS, "lost_s").agg(
        F.expr("sum(response * (change - response / 2)) AS score")
    )
    return scores.groupBy(*PIECE_KEYS).agg(
        F.collect_list(F.struct("lost_s", "score")).alias("scores")
    )


def _select_best_offsets(pieces: pd.DataFrame, max_lost_s: int) -> pd.DataFrame:
    """Select the offsets for one recording, combining all evidence with the forward-backward algorithm.

    Cumulative lost time is constant across a continuous boundary and cannot decrease at an interruption.
    A piece with a low-confidence offset falls back to the smallest offset that the preceding pieces allow.
    """
    total_lost_s = pieces["total_lost_s"].iloc[-1]
    has_no_gap = (pieces["is_start"] | pieces["is_seamless"]).to_numpy()
    candidate_offsets = np.arange(
        int(np.fmax(max_lost_s, total_lost_s + LENGTH_ERROR_S)) + 1
    )
    scores = np.zeros((len(pieces), len(candidate_offsets)))
    for i, piece_scores in enumerate(pieces["scores"]):
        for entry in piece_scores if piece_scores is not None else ():
            scores[i, entry["lost_s"]] = entry["score"]
    if pd.notna(total_lost_s):
        scores[-1] -= (
            0.5 * (3 * (candidate_offsets - total_lost_s) / LENGTH_ERROR_S) ** 2
        )

    forward = np.zeros_like(scores)
    backward = np.zeros_like(scores)
    log_alpha = np.where(candidate_offsets == 0, 0.0, -np.inf)
    for i in range(len(pieces)):
        log_alpha = forward[i] = scores[i] + (
            log_alpha if has_no_gap[i] else np.logaddexp.accumulate(log_alpha)
        )
    for i in reversed(range(1, len(pieces))):
        suffix_scores = scores[i] + backward[i]
        backward[i - 1] = (
            suffix_scores
            if has_no_gap[i]
            else np.logaddexp.accumulate(suffix_scores[::-1])[::-1]
        )
    posteriors = np.exp(forward + backward - np.logaddexp.reduce(forward[-1]))
    confidence = np.array(
        [np.convolve(posterior, np.ones(3))[1:-1] for posterior in posteriors]
    )

    indices = np.arange(len(pieces))
    best_offsets = posteriors.argmax(axis=1)
    is_confident = confidence[indices, best_offsets] >= CONFIDENCE_THRESHOLD
    lost_s = np.maximum.accumulate(np.where(is_confident, best_offsets, 0))
    uses_session_length = pd.notna(total_lost_s) & (
        indices == indices[~has_no_gap].max(initial=-1)
    )
    evidence_masks = {
        "start": pieces["is_start"],
        "seam": pieces["is_seamless"],
        "none": ~is_confident,
        "session_length": uses_session_length,
    }
    evidence = np.select(
        list(evidence_masks.values()), list(evidence_masks), "responses"
    )
    return pieces.assign(
        lost_s=lost_s,
        evidence=evidence,
        confidence=confidence[indices, lost_s].round(6),
    )


def piece_offsets(
    samples: DataFrame,
    manifest: DataFrame,
    aap: DataFrame,
    puzzle: DataFrame,
    durations: DataFrame,
    study: Study,
    max_lost_s: int,
) -> tuple[DataFrame, DataFrame]:
    """Return one row per piece with the ``OFFSETS_SCHEMA`` columns, and all participants' markers on the session clock.

    ``lost_s`` is the cumulative time lost before the piece, and ``confidence`` is the probability that it is accurate
    to within one second. Responses are scored for offsets up to ``max_lost_s``. If a difference in session length is
    attributed to lost time, it does not indicate clock drift, so that participant's markers are not rescaled.
    """
    files = _compute_file_spans(samples, manifest, study)

    def build_pieces_and_markers() -> tuple[DataFrame, DataFrame]:
        pieces = materialize(
            _with_total_lost_time(
                _with_continuity_flag(files.dropna(subset="piece"), samples), durations
            )
        )
        ids_with_lost_time = (
            pieces.dropna(subset="total_lost_s").select("id").hint("merge")
        )
        drift_durations = durations.withColumn("id", trim_to_null("id")).join(
            ids_with_lost_time, "id", "anti"
        )
        return pieces, materialize(
            clean_markers(aap, puzzle, drift_durations, excluded_ids=())
        )

    compute_changes = partial(_compute_level_changes, samples, files, study)
    (pieces, markers), changes = run_concurrently(
        samples.sparkSession, build_pieces_and_markers, compute_changes
    )
    scored = pieces.join(
        _score_offsets(changes, markers, pieces, max_lost_s).hint("merge"),
        list(PIECE_KEYS),
        "left",
    )
    offsets = map_series(
        scored,
        Series(CHANNEL, ("piece",)),
        partial(_select_best_offsets, max_lost_s=max_lost_s),
        OFFSETS_SCHEMA,
    )
    return materialize(offsets), markers


def align_markers_to_joined_clock(markers: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the markers for each measurement recorded in pieces, with ``time`` converted to its joined clock.

    ``status`` is ``recorded``, ``after_end``, ``untimed`` or ``in_gap``. A marker in a gap moves to the piece boundary.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct(offsets.drop(*CHANNEL).columns))
    ).alias("_pieces")
    channels = offsets.groupBy(*CHANNEL).agg(pieces).groupBy(*RECORDING_KEYS)
    channels = channels.agg(
        F.collect_list(F.struct("measurement", "_pieces")).alias("_channels")
    )
    channel_markers = skew_safe_left_join(
        markers.withColumnRenamed("time", "coded_time"), channels, RECORDING_KEYS
    )
    channel_markers = channel_markers.select("*", F.inline("_channels"))

    coded_time = F.col("coded_time")
    matched_piece = F.col("_own")
    first_candidate = F.get(
        F.filter("_pieces", lambda piece: coded_time - piece.lost_s < piece.end_s), 0
    )
    channel_markers = channel_markers.withColumn(
        "_own",
        F.when(
            coded_time.isNotNull(),
            F.coalesce(first_candidate, F.element_at("_pieces", -1)),
        ),
    )
    shifted_time = coded_time - matched_piece.lost_s
    status = F.when(coded_time.isNull(), "untimed").when(
        shifted_time < matched_piece.start_s, "in_gap"
    )
    status = status.when(shifted_time < matched_piece.end_s, "recorded").otherwise(
        "after_end"
    )
    time = round_seconds(F.greatest(shifted_time, matched_piece.start_s)).cast("int")
    aligned_cols = named(time=time, status=status)
    offset_cols = (
        matched_piece[name].alias(name)
        for name in ("piece", "lost_s", "evidence", "confidence")
    )
    return channel_markers.select(
        *CHANNEL, "marker", "marker_name", "coded_time", *aligned_cols, *offset_cols
    )
