"""Restricted maximum likelihood (REML) estimation of a random-intercept model from its cross-products.

Let ``ratio`` be the intercept variance divided by the residual variance. A group of ``n`` rows whose columns
sum to ``s`` reduces the cross-product matrix by ``ratio / (1 + ratio * n) * s s'``. Groups of equal size
share that weight, so the likelihood depends on the data only through one matrix per group size
(compare Bates et al., 2015).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Variance ratios for the coarse grid search. An optimum at the upper bound means there is no residual variance.
VARIANCE_RATIO_GRID = np.logspace(-9, 9, 37)
INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
# In log-ratio units: the bracket width at which the search switches to interpolation, and the interpolation offsets.
SEARCH_TOLERANCE = 5e-3
STENCIL = np.linspace(-0.04, 0.04, 5)


@dataclass(frozen=True)
class Scatter:
    """Sparse upper-triangular cross-product matrices, indexed by ``size``.

    Size 0 holds the cross-products of the rows. Any other size holds those of the column sums of groups of that
    size. Column 0 is the intercept.
    """

    size: np.ndarray
    row: np.ndarray
    col: np.ndarray
    total: np.ndarray
    width: int

    def group_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct group sizes and the number of groups of each size."""
        is_intercept = (self.col == 0) & (self.size > 0)
        return self.size[is_intercept], np.rint(
            self.total[is_intercept] / self.size[is_intercept] ** 2.0
        )

    def restricted(self, columns: list[int]) -> "Scatter":
        """Return the cross-products of only the given columns, in the given order."""
        index_map = np.full(self.width, -1)
        index_map[columns] = range(len(columns))
        row, col = np.sort([index_map[self.row], index_map[self.col]], axis=0)
        return Scatter(
            *(values[row >= 0] for values in (self.size, row, col, self.total)),
            len(columns)
        )

    def matrix(self, ratio: float, derivative: int = 0) -> np.ndarray:
        """Return the cross-products with group intercepts absorbed, or their first or second ``ratio`` derivative."""
        group_weight = (-ratio, -1, 2 * self.size)[derivative] / (
            1 + ratio * self.size
        ) ** (derivative + 1)
        weight = np.where(self.size == 0, derivative == 0, group_weight)
        upper = np.bincount(
            self.row * self.width + self.col, weight * self.total, self.width**2
        )
        upper = upper.reshape(self.width, self.width)
        return upper + np.triu(upper, 1).T


@dataclass(frozen=True)
class Optimum:
    """The fixed effects, their covariance and the variance components at the optimum."""

    estimates: np.ndarray
    covariance: np.ndarray
    var_group: float
    var_crossed: float | None
    var_residual: float


def _refine_ratio(deviance: Callable[[float], float], log_ratio: float) -> float:
    """Return the ratio that minimises a quartic interpolated through nearby deviances.

    With millions of rows, rounding error masks the small differences a search compares, but not the curve's shape.
    """
    deviances = np.array([deviance(math.exp(log_ratio + offset)) for offset in STENCIL])
    if not np.isfinite(deviances).all():
        return math.exp(log_ratio)
    stationary_points = np.roots(
        np.polyder(np.polyfit(STENCIL, deviances - deviances.min(), 4))
    )
    offset = min(
        stationary_points[abs(stationary_points) < STENCIL[-1]].real,
        key=abs,
        default=0.0,
    )
    return math.exp(log_ratio + offset)


def _find_best_ratio(deviance: Callable[[float], float]) -> float:
    """Find the minimum-deviance ratio, possibly 0, by grid search, golden-section search and interpolation."""
    best_index = int(np.argmin([deviance(ratio) for ratio in VARIANCE_RATIO_GRID]))
    if best_index in (0, len(VARIANCE_RATIO_GRID) - 1):
        return VARIANCE_RATIO_GRID[-1] if best_index else 0.0
    start = math.log(VARIANCE_RATIO_GRID[best_index - 1])
    end = math.log(VARIANCE_RATIO_GRID[best_index + 1])
    inner = start + INVERSE_GOLDEN_RATIO * (end - start)
    min_value = deviance(math.exp(inner))
    while abs(end - start) > SEARCH_TOLERANCE:
        probe = start + INVERSE_GOLDEN_RATIO * (inner - start)
        value = deviance(math.exp(probe))
        start, end, inner, min_value = (
            (start, inner, probe, value)
            if value < min_value
            else (end, probe, inner, min_value)
        )
    return _refine_ratio(deviance, inner) if min_value < deviance(0.0) else 0.0


def maximise_likelihood(
    scatter: Scatter, crossed: list[int], fixed: list[int], response: int
) -> Optimum | None:
    """Fit the ``fixed`` columns, with a second random intercept over the indicator columns ``crossed``, if any."""
    columns = [*crossed, *fixed, response]
    n_crossed = len(crossed)
    sizes, counts = scatter.group_sizes()
    dof = sizes @ counts - len(fixed)
    model_scatter = scatter.restricted(columns)
    total_ss = model_scatter.matrix(0.0)[-1, -1]
    is_crossed = np.arange(len(columns)) < n_crossed

    def factorise(absorbed: np.ndarray, crossed_ratio: float) -> np.ndarray:
        if not crossed:
            return np.linalg.cholesky(absorbed)
        scale = np.where(is_crossed, math.sqrt(crossed_ratio), 1.0)
        return np.linalg.cholesky(
            absorbed * np.outer(scale, scale) + np.diag(is_crossed)
        )

    def compute_partial_deviance(absorbed: np.ndarray, crossed_ratio: float) -> float:
        try:
            pivots = np.diag(factorise(absorbed, crossed_ratio)) ** 2
        except np.linalg.LinAlgError:
            return math.inf
        # Dividing by the total sum of squares keeps the log small, limiting the rounding error that ``dof`` amplifies.
        return np.log(pivots[:-1]).sum() + dof * math.log(pivots[-1] / total_ss)

    def profile_crossed_ratio(ratio: float) -> tuple[np.ndarray, float]:
        absorbed = model_scatter.matrix(ratio)
        return absorbed, (
            _find_best_ratio(lambda r: compute_partial_deviance(absorbed, r))
            if crossed
            else 0.0
        )

    ratio = _find_best_ratio(
        lambda r: counts @ np.log1p(r * sizes)
        + compute_partial_deviance(*profile_crossed_ratio(r))
    )
    absorbed, crossed_ratio = profile_crossed_ratio(ratio)
    if max(ratio, crossed_ratio) >= VARIANCE_RATIO_GRID[-1]:
        return None
    cholesky = factorise(absorbed, crossed_ratio)[n_crossed:, n_crossed:]
    inverse = np.linalg.inv(cholesky[:-1, :-1])
    variance = float(cholesky[-1, -1] ** 2 / dof)
    return Optimum(
        estimates=inverse.T @ cholesky[-1, :-1],
        covariance=variance * inverse.T @ inverse,
        var_group=ratio * variance,
        var_crossed=crossed_ratio * variance if crossed else None,
        var_residual=variance,
    )
