"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches the unit vectors whose inner product with it is at least the cap height. In a
product code, each direction concatenates one random codeword per block of coordinates. A few thousand codewords thus
define billions of filters, and a vector's matching filters can be list-decoded without evaluating the rest.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from vitalspark.llm.batches import mix64

NUM_BLOCKS = 3
FILTERS_PER_CODE = 2
# Minimum probability that a pair at the similarity threshold shares a filter in one code. This limits the code size.
MIN_HIT_RATE = 0.05
NUM_TRIAL_PAIRS = 2_000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors, avoiding overflow at any magnitude."""
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def cap_height(dimension: int, area_fraction: float) -> float:
    """Return the inner-product threshold at which a spherical cap covers ``area_fraction`` of the sphere."""
    heights = np.linspace(1, -1, 100_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )


def list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return all (vector index, filter id) pairs whose total score is at least ``threshold``.

    ``scores`` is indexed by block, vector and codeword. A filter id encodes its codeword indices as base-``n_words``
    digits. Partial filters are pruned if the best codewords of the remaining blocks cannot reach the threshold, so the
    cost is proportional to the output size.
    """
    n_blocks, _, n_words = scores.shape
    max_scores = scores.max(axis=2)
    vector_idx = np.flatnonzero(max_scores.sum(axis=0) >= threshold)
    filter_ids = np.zeros(len(vector_idx), np.int64)
    partial_scores = np.zeros(len(vector_idx), scores.dtype)
    for block in range(n_blocks):
        required_scores = (
            threshold - partial_scores - max_scores[block + 1 :].sum(axis=0)[vector_idx]
        )
        candidate_idx, word_idx = np.divmod(
            np.flatnonzero(scores[block][vector_idx] >= required_scores[:, None]),
            n_words,
        )
        vector_idx = vector_idx[candidate_idx]
        filter_ids = filter_ids[candidate_idx] * n_words + word_idx
        partial_scores = (
            partial_scores[candidate_idx] + scores[block][vector_idx, word_idx]
        )
    return vector_idx, filter_ids


@dataclass(frozen=True)
class ProductCodes:
    """Independent product codes for a ``dimension`` that is a multiple of ``NUM_BLOCKS``.

    Every task generates the same codewords from the seed.
    """

    dimension: int
    n_words: int
    n_codes: int = 1
    seed: int = 0

    @cached_property
    def height(self) -> float:
        return cap_height(self.dimension, FILTERS_PER_CODE / self.n_words**NUM_BLOCKS)

    @cached_property
    def _rotation(self) -> np.ndarray:
        return np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(self.dimension,) * 2)
        ).Q.astype(np.float32)

    @cached_property
    def _codes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per-block coordinate indices (in the rotated space) and codewords for each code."""
        rng = np.random.default_rng([self.seed, 1])

        def sample_code() -> tuple[np.ndarray, np.ndarray]:
            codewords = normalize_rows(
                rng.normal(
                    size=(NUM_BLOCKS, self.n_words, self.dimension // NUM_BLOCKS)
                )
            ) / math.sqrt(NUM_BLOCKS)
            return rng.permutation(self.dimension).reshape(
                NUM_BLOCKS, -1
            ), codewords.astype(np.float32)

        return [sample_code() for _ in range(self.n_codes)]

    def filters(
        self, unit_vectors: np.ndarray, n_codes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row index, filter key) pairs for each vector's matching filters. Short vectors are zero-padded.

        Vector ``i`` is decoded with the first ``n_codes[i]`` codes, or with all codes if ``n_codes`` is None.
        """
        n_codes = (
            np.full(len(unit_vectors), self.n_codes) if n_codes is None else n_codes
        )
        order = np.argsort(-n_codes, kind="stable")
        matches = []
        rotated = (
            unit_vectors[order].astype(np.float32)
            @ self._rotation[: unit_vectors.shape[1]]
        )
        score_buffer = np.empty(
            (NUM_BLOCKS, len(unit_vectors), self.n_words), np.float32
        )
        for code_idx, (coordinates, codewords) in enumerate(
            self._codes[: n_codes.max()]
        ):
            scores = score_buffer[:, : np.count_nonzero(n_codes > code_idx)]
            for block in range(NUM_BLOCKS):
                np.matmul(
                    rotated[: scores.shape[1], coordinates[block]],
                    codewords[block].T,
                    out=scores[block],
                )
            rows, filter_ids = list_decode(scores, self.height)
            matches.append(
                (
                    order[rows],
                    mix64(
                        mix64(filter_ids.astype(np.uint64))
                        + np.uint64(self.seed << 32 | code_idx)
                    ),
                )
            )
        rows, keys = map(np.concatenate, zip(*matches))
        return rows, keys.view(np.int64)

    def hit_rate(self, cosine: float) -> float:
        """Estimate the probability that two vectors with this cosine similarity share a filter.

        The codes are random, so synthetic pairs are representative.
        """
        base, orthogonal = np.random.default_rng([self.seed, 2]).normal(
            size=(2, NUM_TRIAL_PAIRS, self.dimension)
        )
        base = normalize_rows(base)
        orthogonal = normalize_rows(
            orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
        )
        matches = [
            set(zip(*self.filters(vectors)))
            for vectors in (base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal)
        ]
        return len({row for row, _ in matches[0] & matches[1]}) / NUM_TRIAL_PAIRS


def design_codes(
    dimension: int,
    n_vectors: int,
    cosine: float,
    miss_rate: float,
    target_collisions: float,
    min_hit_rate: float = MIN_HIT_RATE,
) -> ProductCodes:
    """Size codes for about ``target_collisions`` unrelated vectors per filter, with enough codes for ``miss_rate``."""
    n_words = max(
        math.ceil(
            (FILTERS_PER_CODE * n_vectors / target_collisions) ** (1 / NUM_BLOCKS)
        ),
        2,
    )
    while (
        hit_rate := ProductCodes(dimension, n_words).hit_rate(cosine)
    ) < min_hit_rate and n_words > 2:
        n_words = max(n_words * 3 // 4, 2)
    return ProductCodes(
        dimension,
        n_words,
        math.ceil(math.log(miss_rate) / math.log1p(-min(hit_rate, 0.9))),
    )
