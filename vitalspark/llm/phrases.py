"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on the resulting dictionary and parse.

A rolling hash selects fixed-width trigger strings, and a phrase spans from one trigger to the end of the next. Phrase
suffixes that contain their closing trigger form a prefix-free set. Corpus suffixes can therefore be sorted by the
remainder of their phrase (using the dictionary's suffix array), with ties broken by the following phrases (using the
parse's suffix array). Suffixes are compared only up to the target repeat length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from vitalspark.llm.batches import (
    to_binary_array,
    flatten_bytes,
    mix64,
    find_run_starts,
)

HASHED_BYTES = 8


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one ``width``-byte window per start offset, zero-padded past the end of the data."""
    return sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]


def extract_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping slices of ``data`` as a binary array."""
    width = int(lengths.max(initial=1))
    return to_binary_array(
        _extract_byte_windows(data, starts, width)[np.arange(width) < lengths[:, None]],
        lengths,
    )


def _dense_ranks(values: pa.Array) -> np.ndarray:
    encoded = values.dictionary_encode()
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )


def _rolling_uint64(data: np.ndarray) -> np.ndarray:
    """View each eight-byte sliding window of ``data`` as a uint64, with a stride of one byte."""
    return np.ndarray(max(len(data) - HASHED_BYTES + 1, 0), "<u8", data, strides=(1,))


@dataclass(frozen=True)
class PhraseParser:
    """Prefix-free parser for finding repeats of ``depth`` bytes.

    A string is a trigger if its first or last rolling hash is its minimum (a closed syncmer; Edgar, 2021). Like a
    hash-modulo test, this depends only on the string itself, but it also bounds the gap between triggers, so every
    repeat contains a complete trigger.
    """

    depth: int = 100

    def __post_init__(self) -> None:
        if self.depth <= HASHED_BYTES:
            raise ValueError(f"repeats must be longer than {HASHED_BYTES} bytes")

    @property
    def max_gap(self) -> int:
        """Maximum number of positions per phrase, capped so that their bitmask fits in a signed long."""
        return min((self.depth + 1 - HASHED_BYTES) // 2, 63)

    @property
    def width(self) -> int:
        return self.max_gap + HASHED_BYTES

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each trigger."""
        if len(data) < self.width:
            return np.zeros(0, np.int64)
        hashes = (
            (_rolling_uint64(data) * np.uint64(0x9E3779B97F4A7C15))
            .view("<u4")[1::2]
            .copy()
        )
        window_min, window_size = hashes, 1
        while step := min(window_size, self.max_gap + 1 - window_size):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (window_min == hashes[: len(window_min)])
            | (window_min == hashes[self.max_gap :])
        )

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Parse the texts delimited by ``offsets``. Each position with ``depth`` bytes remaining is in one phrase.

        Returns, for each phrase: the text index, the start offset in that text, the lead (distance from the start to
        the closing trigger), the number of positions, and the closing trigger's fingerprint.
        """
        triggers = self.triggers(data)
        text_idx = np.searchsorted(offsets, triggers, side="right") - 1
        starts = np.maximum(np.append(0, triggers + 1)[:-1], offsets[text_idx])
        counts = np.minimum(triggers, offsets[text_idx + 1] - self.depth) - starts + 1
        triggers, text_idx, starts, counts = (
            values[counts > 0] for values in (triggers, text_idx, starts, counts)
        )

        words = _rolling_uint64(data)
        fingerprints = np.zeros(len(triggers), np.uint64)
        for shift in [*range(0, self.max_gap, HASHED_BYTES), self.max_gap]:
            fingerprints = mix64(fingerprints + words[triggers + shift])
        return (
            text_idx,
            starts - offsets[text_idx],
            triggers - starts,
            counts,
            fingerprints.view(np.int64),
        )


class SuffixSorter:
    """Sorts the suffixes that start in a batch of excerpts. An excerpt is a phrase's positions plus lookahead bytes.

    Suffixes can be equal only if they have the same trigger at the same distance, so each trigger and each distance
    can be sorted independently.
    """

    def __init__(
        self, excerpts: pa.Array, leads: np.ndarray, parser: PhraseParser
    ) -> None:
        self.data, offsets = flatten_bytes(excerpts)
        self.parsing = parser
        self.leads = leads
        self.ends = offsets[1:]
        self.closing = offsets[:-1] + leads
        self.reach = self.ends - self.closing

    def dictionary_suffix_ranks(self) -> Iterator[np.ndarray]:
        """Yield the rank of each excerpt's phrase suffix starting 0, 1, ... bytes before the closing trigger.

        The dictionary contains the distinct phrases. Its suffix array is induced from shorter suffixes to longer ones
        by sorting on the first byte, then on the rank of the remaining suffix.
        """
        width = self.parsing.width
        phrase_ids = (
            _dense_ranks(
                extract_slices(self.data, self.closing - self.leads, self.leads + width)
            )
            - 1
        )
        unique_idx = np.unique(phrase_ids, return_index=True)[1]
        trigger_starts = self.closing[unique_idx]
        leads = self.leads[unique_idx]
        ranks = _dense_ranks(
            extract_slices(self.data, trigger_starts, np.full(len(unique_idx), width))
        )
        for distance in range(1, leads.max() + 2):
            yield ranks[phrase_ids]
            active_idx = np.flatnonzero(leads >= distance)
            first_bytes = self.data[trigger_starts[active_idx] - distance].astype(
                np.int64
            )
            ranks[active_idx] = np.unique(
                first_bytes << 32 | ranks[active_idx], return_inverse=True
            )[1]

    def parse_suffix_array(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the excerpt indices sorted by the ranks of their following phrases, and the LCP array.

        Each LCP value is the longest common prefix with the previous excerpt, in bytes from the closing trigger. An
        excerpt's last phrase is truncated at the end of the excerpt.
        """
        width = self.parsing.width
        triggers = self.parsing.triggers(self.data)
        excerpt_idx = np.searchsorted(self.ends, triggers, side="right")
        in_lookahead = (triggers >= self.closing[excerpt_idx]) & (
            triggers + width <= self.ends[excerpt_idx]
        )
        starts = triggers[in_lookahead]
        excerpt_idx = excerpt_idx[in_lookahead]
        is_last = np.append(excerpt_idx[1:] != excerpt_idx[:-1], True)
        ends = np.where(is_last, self.ends[excerpt_idx], np.roll(starts, -1) + width)
        phrase_ranks = _dense_ranks(extract_slices(self.data, starts, ends - starts))
        order = (
            pc.sort_indices(
                to_binary_array(phrase_ranks.astype(">u4"), np.bincount(excerpt_idx))
            )
            .to_numpy()
            .astype(np.int64)
        )

        lookahead = _extract_byte_windows(
            self.data, self.closing[order], self.parsing.depth
        )
        lookahead_lengths = self.reach[order]
        mismatches = lookahead[1:] != lookahead[:-1]
        lcp = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), self.parsing.depth
        )
        return order, np.append(
            0,
            np.minimum(lcp, np.minimum(lookahead_lengths[1:], lookahead_lengths[:-1])),
        )

    def first_occurrences(self) -> np.ndarray:
        """Return a bitmask per excerpt marking positions whose ``depth``-byte substring is in no earlier excerpt."""
        parse_order, lcp = self.parse_suffix_array()
        leads = self.leads[parse_order]
        lookahead_lengths = self.reach[parse_order]
        bitmasks = np.zeros(len(parse_order), np.int64)
        for distance, suffix_ranks in enumerate(self.dictionary_suffix_ranks()):
            required_bytes = self.parsing.depth - distance
            parse_ranks = np.flatnonzero(
                (leads >= distance) & (lookahead_lengths >= required_bytes)
            )
            sorted_keys = np.sort(
                suffix_ranks[parse_order[parse_ranks]] << 32 | parse_ranks
            )
            parse_ranks = sorted_keys & 0xFFFFFFFF
            run_starts = find_run_starts(
                sorted_keys >> 32, np.cumsum(lcp < required_bytes)[parse_ranks]
            )
            earliest = np.minimum.reduceat(parse_order[parse_ranks], run_starts)
            bitmasks[earliest] |= 1 << (self.leads[earliest] - distance)
        return bitmasks
