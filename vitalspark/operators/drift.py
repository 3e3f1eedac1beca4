"""Remove baseline drift from a waveform with a centred moving mean or median.

Spark re-aggregates a sliding window for every row, which costs 2,048 additions per sample at
2,048 Hz. Instead, each chunk of a recording is collected into one array, with overlapping samples
from adjacent chunks, and its moving sums are computed in linear time.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.frames import FRAME_SLOTS, pack_frames
from vitalspark.operators.rates import SamplingRates
from vitalspark.operators.series import CHUNK, chunk_index
from vitalspark.runtime import (
    CHUNK_ROWS,
    limit_arrow_batch_size,
    get_row_limit,
    repartition_fixed,
)

WaveformKernel = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]

# Half-width of the one-second moving mean window.
MEAN_HALF_WINDOW_S = 0.5
SORT_BATCH_SIZE = 1_024


def window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Compute centred moving sums by adding a suffix sum of one tile to a prefix sum of the next.

    Unlike differencing cumulative sums, this keeps a spike's rounding error from propagating to later windows.
    """
    left_pad = (width - 1) // 2
    tiles = np.zeros((len(values) // width + 3, width))
    tiles.ravel()[left_pad : left_pad + len(values)] = values
    sums = np.cumsum(tiles[:-1, ::-1], axis=1)[:, ::-1]
    sums[:, 1:] += np.cumsum(tiles[1:, :-1], axis=1)
    return sums.ravel()[: len(values)]


def _mean(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.divide(totals, counts, out=np.full(len(totals), np.nan), where=counts > 0)


def moving_mean(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a centred moving mean, ignoring NaN."""
    is_valid = ~np.isnan(values)
    offset = np.median(values[is_valid]) if is_valid.any() else 0.0
    return offset + _mean(
        window_sums(np.where(is_valid, values - offset, 0.0), width),
        window_sums(is_valid, width),
    )


def _moving_median(values: np.ndarray, half_width: int) -> np.ndarray:
    """Compute the median within ``half_width`` positions of each non-NaN value. Relies on NaN sorting last."""
    valid_indices = np.flatnonzero(~np.isnan(values))
    medians = np.full(len(values), np.nan)
    counts = window_sums(~np.isnan(values), 2 * half_width + 1).astype(int)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(values, half_width, constant_values=np.nan), 2 * half_width + 1
    )
    for batch in np.split(
        valid_indices, range(SORT_BATCH_SIZE, len(valid_indices), SORT_BATCH_SIZE)
    ):
        middle = np.column_stack([counts[batch] - 1, counts[batch]]) // 2
        medians[batch] = np.take_along_axis(
            np.sort(windows[batch]), middle, axis=1
        ).mean(axis=1)
    return medians


def mean_per_block(values: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Return the mean of each block's non-NaN values, or NaN if it has none."""
    is_valid = ~np.isnan(values)
    return _mean(
        np.bincount(block_ids, np.where(is_valid, values, 0.0)),
        np.bincount(block_ids, is_valid),
    )


def _blocks_per_chunk(df: DataFrame, rates: SamplingRates, reach_s: float) -> int:
    """Return the chunk size in blocks, scaled with the overlap so that few samples are shuffled twice."""
    return max(get_row_limit(df, CHUNK_ROWS), rates.to_hz) * math.ceil(reach_s / 2)


def build_waveform_frames(
    samples: DataFrame,
    keys: Sequence[str],
    rates: SamplingRates,
    column: str = "value",
    reach_s: float = MEAN_HALF_WINDOW_S,
) -> DataFrame:
    """Pack samples into frames and replicate each frame to every ``CHUNK`` within ``reach_s`` seconds.

    The default overlap gives each chunk all the samples needed for its one-second moving means.
    """
    overlap = math.ceil(rates.from_hz * reach_s) + rates.block_size
    chunk_size = _blocks_per_chunk(samples, rates, reach_s)
    first_seq = F.col("frame") * FRAME_SLOTS
    chunk_bounds = [
        chunk_index(rates.block(seq), chunk_size)
        for seq in (first_seq - overlap, first_seq + FRAME_SLOTS + overlap)
    ]
    frames = pack_frames(samples, keys, [column]).withColumnRenamed(column, "value")
    return frames.withColumn(CHUNK, F.explode(F.sequence(*chunk_bounds)))


def map_waveform_chunks(
    frames: DataFrame,
    keys: Sequence[str],
    rates: SamplingRates,
    kernel: WaveformKernel,
    outputs: Sequence[str],
    reach_s: float = MEAN_HALF_WINDOW_S,
    sparse: bool = False,
) -> DataFrame:
    """Apply ``kernel(values, block_ids)`` to each chunk, dropping empty blocks and those in the overlap.

    ``frames`` must come from ``build_waveform_frames`` with the same ``reach_s``. The kernel receives a dense array
    with NaN for missing values. If ``sparse`` is set, blocks whose first output is NaN are also dropped.
    """
    chunk_size = _blocks_per_chunk(frames, rates, reach_s)
    field_names = ["seq", *outputs]

    def process_chunk(
        chunk: int, frame_ids: np.ndarray, slots: pa.Array
    ) -> list[np.ndarray]:
        positions = (
            (frame_ids - frame_ids.min())[:, None] * FRAME_SLOTS
            + np.arange(FRAME_SLOTS)
        ).ravel()
        values = np.full(positions.max() + 1, np.nan)
        values[positions] = slots.to_numpy(zero_copy_only=False)
        first_block, phase = divmod(
            int(frame_ids.min()) * FRAME_SLOTS * rates.to_hz, rates.from_hz
        )
        block_ids = (phase + np.arange(len(values)) * rates.to_hz) // rates.from_hz
        non_empty_blocks = np.flatnonzero(
            np.bincount(
                block_ids[positions], slots.is_valid().to_numpy(zero_copy_only=False)
            )
        )
        output_blocks, results = non_empty_blocks[
            (first_block + non_empty_blocks) // chunk_size == chunk
        ], kernel(values, block_ids)
        if sparse:
            output_blocks = output_blocks[~np.isnan(results[0][output_blocks])]
        return [
            first_block + output_blocks,
            *(result[output_blocks] for result in results),
        ]

    @F.arrow_udf(
        "seq array<long>, " + ", ".join(f"{name} array<double>" for name in outputs)
    )
    def process_batch(
        chunks: pa.Array, frame_lists: pa.Array, slot_lists: pa.Array
    ) -> pa.Array:
        results = [
            process_chunk(
                chunk.as_py(), frame_ids.values.to_numpy(), slots.values.flatten()
            )
            for chunk, frame_ids, slots in zip(
                chunks, frame_lists, slot_lists, strict=True
            )
        ]
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in zip(*results, strict=True)], field_names
        )

    # Each row holds an entire chunk, so Spark's row limit per batch does not bound memory usage.
    limit_arrow_batch_size(frames.sparkSession)
    grouped = repartition_fixed(frames, *keys, CHUNK).groupBy(*keys, CHUNK)
    grouped = grouped.agg(F.collect_list(F.struct("frame", "value")).alias("_frames"))
    waveforms = grouped.select(
        *keys,
        CHUNK,
        process_batch(CHUNK, "_frames.frame", "_frames.value").alias("_wave"),
    )
    rows = waveforms.select(*keys, CHUNK, "_wave.*").select(
        *keys, CHUNK, F.inline(F.arrays_zip(*field_names))
    )
    output_columns = (F.nanvl(name, F.lit(None)).alias(name) for name in outputs)
    return rows.select(
        *keys, CHUNK, "seq", rates.clock("seq").alias("time"), *output_columns
    )


def detrend_then_downsample(
    frames: DataFrame, keys: Sequence[str], rates: SamplingRates
) -> DataFrame:
    """Subtract the one-second moving mean from each sample and return the block means as ``corrected``.

    Expects frames from ``build_waveform_frames``.
    """

    def kernel(values: np.ndarray, block_ids: np.ndarray) -> list[np.ndarray]:
        return [mean_per_block(values - moving_mean(values, rates.from_hz), block_ids)]

    return map_waveform_chunks(frames, keys, rates, kernel, ["corrected"])


def downsample_then_detrend(
    frames: DataFrame, keys: Sequence[str], rates: SamplingRates
) -> DataFrame:
    """Return each block's mean ``value``, its one-second ``rolmean`` and their difference, ``corrected``.

    Expects frames from ``build_waveform_frames``.
    """

    def kernel(values: np.ndarray, block_ids: np.ndarray) -> list[np.ndarray]:
        means = mean_per_block(values, block_ids)
        return [means, moving_mean(means, rates.to_hz)]

    waveform = map_waveform_chunks(frames, keys, rates, kernel, ["value", "rolmean"])
    return waveform.withColumn("corrected", F.col("value") - F.col("rolmean"))


def downsample_with_median(
    samples: DataFrame, keys: Sequence[str], rates: SamplingRates, reach_s: float
) -> DataFrame:
    """Return each block's mean ``value`` and, where non-null, the median within ``reach_s`` seconds as ``level``.

    Unlike a mean, the median is robust to transient responses superimposed on the baseline.
    """

    def kernel(values: np.ndarray, block_ids: np.ndarray) -> list[np.ndarray]:
        means = mean_per_block(values, block_ids)
        return [means, _moving_median(means, math.floor(reach_s * rates.to_hz))]

    frames = build_waveform_frames(samples, keys, rates, reach_s=reach_s)
    return map_waveform_chunks(frames, keys, rates, kernel, ["value", "level"], reach_s)


def detrend(
    samples: DataFrame, keys: Sequence[str], width: int, column: str = "value"
) -> DataFrame:
    """Return each sample's ``value``, its centred ``rolmean`` over ``width`` positions, and ``corrected``.

    An even-width window includes one extra following position. Windows are truncated at the ends of the series and
    ignore missing values.
    """
    rates = SamplingRates(width, width)
    return downsample_then_detrend(
        build_waveform_frames(samples, keys, rates, column), keys, rates
    ).drop(CHUNK, "time")
