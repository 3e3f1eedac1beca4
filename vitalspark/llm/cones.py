"""Spherical cap filters for anisotropic embeddings, such as text embeddings, which cluster around one direction.

Without centring, such vectors all pass the same few filters. Subtracting the mean before decoding spreads them out.
This preserves distances but widens angles: for a vector at distance r from the mean, a neighbour at distance d is up
to arcsin(d / r) away. Vectors closer to the mean are therefore decoded with more codes, and a pair always shares the
codes that its outer vector needs. The innermost vectors also use uncentred codes so that they can match each other.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from vitalspark.llm.product_codes import FILTERS_PER_CODE, ProductCodes, design_codes

# Vectors are centred if their median pairwise cosine reaches this threshold, unless the typical cosine between centred
# neighbours would fall below MIN_CENTRED_COSINE. The cone is then barely wider than a cluster of near-duplicates.
ANISOTROPY_COSINE_THRESHOLD = 0.1
MIN_CENTRED_COSINE = 0.6
# Quantiles of distance from the mean that define the shells. All vectors in a shell use the same number of codes.
SHELL_QUANTILES = (0.02, 0.1, 0.3, 0.5, 0.7, 0.9)
# Fine-grained codes rarely match at wide angles. These are the minimum hit rates for the median shell and any shell.
TYPICAL_HIT_RATE = 0.025
INNER_HIT_RATE = 0.005
NUM_TRIAL_CODES = 8


def _min_centred_cosines(distances: np.ndarray, cosine: float) -> np.ndarray:
    """Return the minimum cosine to a neighbour after centring, for unit vectors at ``distances`` from the centre."""
    max_sq_distance = 2 * (1 - cosine)
    return np.sqrt(
        1
        - max_sq_distance
        / np.maximum(distances**2, max(max_sq_distance, np.finfo(float).tiny))
    )


@dataclass(frozen=True)
class Shells:
    """Codes for vectors centred on ``mean``, with the number needed per shell. ``radii`` are ascending inner bounds."""

    codes: ProductCodes
    mean: np.ndarray
    radii: np.ndarray
    n_codes: np.ndarray


@dataclass(frozen=True)
class CapFilters:
    """Uncentred ``plain`` codes for a given dimension, and the ``shells`` used instead for anisotropic vectors."""

    plain: ProductCodes
    shells: Shells | None = None

    @property
    def per_vector(self) -> int:
        """The approximate number of filters that a vector passes."""
        return FILTERS_PER_CODE * math.ceil(
            self.shells.n_codes.mean() if self.shells else self.plain.n_codes
        )

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter key for every filter a unit vector passes. Short vectors are zero-padded."""
        if not self.shells:
            return self.plain.filters(unit_vectors)
        centred = (
            np.pad(
                unit_vectors,
                ((0, 0), (0, self.plain.dimension - unit_vectors.shape[1])),
            )
            - self.shells.mean
        )
        distances = np.linalg.norm(centred, axis=1)
        shell_indices = np.searchsorted(self.shells.radii, distances, "right") - 1
        directions = centred / np.where(distances > 0, distances, 1)[:, None]
        rows, keys = self.shells.codes.filters(
            directions, self.shells.n_codes[np.maximum(shell_indices, 0)]
        )
        if not len(innermost := np.flatnonzero(shell_indices < 0)):
            return rows, keys
        inner_rows, inner_keys = self.plain.filters(unit_vectors[innermost])
        return np.append(rows, innermost[inner_rows]), np.append(keys, inner_keys)


def design_filters(
    sample: np.ndarray,
    n_vectors: int,
    cosine: float,
    miss_rate: float,
    false_positives: float,
) -> CapFilters:
    """Design filters for ``n_vectors`` unit vectors distributed like ``sample``.

    The sample only affects performance. Any two vectors at ``cosine`` fail to share a filter with probability at most
    ``miss_rate``, even if the sample is not representative of them.
    """
    dimension = sample.shape[1]
    mean = sample.mean(axis=0)
    plain = design_codes(dimension, n_vectors, cosine, miss_rate, false_positives)
    distances = np.linalg.norm(sample - mean, axis=1)
    median_centred_cosine = float(np.median(_min_centred_cosines(distances, cosine)))
    if (
        np.median(sample @ sample.T) < ANISOTROPY_COSINE_THRESHOLD
        or median_centred_cosine < MIN_CENTRED_COSINE
    ):
        return CapFilters(plain)

    codes = design_codes(
        dimension,
        n_vectors,
        median_centred_cosine,
        miss_rate,
        false_positives,
        TYPICAL_HIT_RATE,
    )
    trial = replace(codes, n_codes=NUM_TRIAL_CODES, seed=plain.seed + 1)
    radii = np.quantile(distances, SHELL_QUANTILES)
    shell_miss_rates = np.array(
        [
            max(1 - trial.hit_rate(min_cosine), 0.01)
            for min_cosine in _min_centred_cosines(radii, cosine)
        ]
    )
    # Enforce monotonicity so that sampling noise never gives an inner shell fewer codes than an outer one.
    shell_miss_rates = np.maximum.accumulate(shell_miss_rates[::-1])[::-1] ** (
        1 / NUM_TRIAL_CODES
    )
    is_usable = (1 - shell_miss_rates >= INNER_HIT_RATE) & (
        _min_centred_cosines(radii, cosine) > 0
    )
    if not is_usable.any():
        return CapFilters(plain)
    n_codes = np.ceil(math.log(miss_rate) / np.log(shell_miss_rates[is_usable])).astype(
        int
    )
    return CapFilters(
        plain,
        Shells(
            replace(trial, n_codes=int(n_codes[0])), mean, radii[is_usable], n_codes
        ),
    )
