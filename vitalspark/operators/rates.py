"""Downsample signals by block averaging."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import as_column, floor_div
from vitalspark.operators.frames import FRAME_SLOTS, pack_frames


@dataclass(frozen=True)
class SamplingRates:
    """Source and target sampling rates. Samples are assigned to blocks by position, not by timestamp."""

    from_hz: int
    to_hz: int

    def __post_init__(self) -> None:
        if not 0 < self.to_hz <= self.from_hz:
            raise ValueError(
                f"cannot downsample from {self.from_hz} Hz to {self.to_hz} Hz"
            )

    @property
    def block_size(self) -> int:
        """The maximum number of samples per block."""
        return math.ceil(self.from_hz / self.to_hz)

    @property
    def slots(self) -> int:
        """The frame size: the block size capped at ``FRAME_SLOTS``, so a small block is exactly one frame."""
        return min(self.block_size, FRAME_SLOTS)

    def block(self, seq: Column | str) -> Column:
        """Return a sample's block index, which is its position at the target rate."""
        divisor = math.gcd(self.from_hz, self.to_hz)
        return floor_div(
            as_column(seq) * (self.to_hz // divisor), self.from_hz // divisor
        )

    def clock(self, block: Column | str) -> Column:
        """Return the start time of a block in seconds."""
        return as_column(block) / self.to_hz


def build_block_frames(
    samples: DataFrame, keys: Sequence[str], rates: SamplingRates, column: str = "value"
) -> DataFrame:
    """Pack samples into frames of size ``rates.slots``, grouped by ``keys`` and ``block``."""
    return pack_frames(
        samples.withColumn("block", rates.block("seq")),
        [*keys, "block"],
        [column],
        rates.slots,
    )


def compute_block_means(
    frames: DataFrame, keys: Sequence[str], rates: SamplingRates, column: str = "value"
) -> DataFrame:
    """Average the output of ``build_block_frames`` per block, as the final step of ``downsample``."""
    elements = [f"`{column}`[{slot}]" for slot in range(rates.slots)]
    sum_exprs = {
        "n_samples": " + ".join(f"int({element} is not null)" for element in elements),
        "_usable": " + ".join(
            f"int({element} is not null and not isnan({element}))"
            for element in elements
        ),
        "_total": " + ".join(
            f"coalesce(nanvl({element}, 0d), 0d)" for element in elements
        ),
    }
    blocks = frames.select(
        *keys, "block", *(F.expr(expr).alias(name) for name, expr in sum_exprs.items())
    )
    if rates.slots * rates.to_hz != rates.from_hz:
        blocks = blocks.groupBy(*keys, "block").agg(
            *(F.sum(name).alias(name) for name in sum_exprs)
        )
    return blocks.select(
        *keys,
        F.col("block").alias("seq"),
        rates.clock("block").alias("time"),
        F.try_divide("_total", "_usable").alias(column),
        F.col("n_samples").cast("int"),
    )


def downsample(
    samples: DataFrame, keys: Sequence[str], rates: SamplingRates, column: str = "value"
) -> DataFrame:
    """Average each non-empty block, returning ``keys``, ``seq``, ``time``, ``column`` and ``n_samples``.

    Samples are deduplicated, and null and NaN values are ignored. A block with no valid values is kept with a null
    mean. A partial final block is also kept. If the rates are equal, only ``time`` is recomputed.
    """
    return compute_block_means(
        build_block_frames(samples, keys, rates, column), keys, rates, column
    )
