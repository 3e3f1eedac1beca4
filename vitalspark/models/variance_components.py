"""Variance components of nested and crossed random intercepts, with any number of levels in each.

Rows are grouped into independent *blocks*, such as families, within which the factors may be crossed. The restricted
likelihood and its derivatives are sums over blocks, so each Newton step is one Spark pass in which tasks solve their
blocks at the current variances. Only matrices over the fixed means are collected to the driver, never the levels of a
random factor.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from vitalspark.models.coefficients import create_small_dataframe
from vitalspark.operators.groups import skew_safe_left_join, named
from vitalspark.operators.reshape import cell_index
from vitalspark.runtime import materialize, materialize_large, repartition_fixed

MAX_ITERATIONS = 60
# Equal-sized blocks are solved in batches of up to this many matrix entries.
MAX_BATCH_ENTRIES = 1 << 17
# Relative step size thresholds for switching from Fisher scoring to Newton's method, and for convergence.
NEAR, ARRIVED = 0.1, 2e-5
# The minimum fraction of residual variance a step retains, and the fraction of total variance below which it is zero.
LEAST_KEPT, NO_RESIDUAL = 0.01, 1e-7
# The variances are not identifiable if less than this fraction of their information remains after fitting the means.
CONFOUNDING_TOLERANCE = 1e-11
# A standard deviation below this fraction of the values' magnitude is treated as rounding error.
ZERO_VARIANCE_TOLERANCE = 1e-12

log = logging.getLogger(__name__)


def _variance_index_pairs(n_variances: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_variances), 2))


def _block_terms(
    variances: np.ndarray, cells: pa.StructArray, size: int
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield (scalar, matrix) terms of the likelihood and its first and second derivatives for blocks of ``size`` cells.

    Let W be the inverse covariance, K and L the covariance patterns of two components, and A the cells' indicators and
    response. The terms are log det and A'WA, then tr(WK) and A'WKWA, then tr(WKWL) and A'WKWLWA.
    """
    counts, response = (
        cells.field(name).to_numpy().reshape(-1, size, 1)
        for name in ("_n", "_response")
    )
    levels = (
        cells.field("_levels")
        .flatten()
        .to_numpy()
        .reshape(len(counts), size, -1)
        .transpose(2, 0, 1)
    )
    identity = np.broadcast_to(np.eye(size), (len(counts), size, size))
    patterns = np.concatenate(
        [levels[..., None] == levels[..., None, :], [identity / counts]]
    )
    covariance = np.tensordot(variances, patterns, 1)
    augmented = np.concatenate([identity, response], axis=2)
    inverse = np.linalg.inv(covariance)
    solution = inverse @ augmented
    inverse_products = inverse @ patterns
    left = (patterns @ solution).swapaxes(-1, -2)
    right = inverse_products @ solution

    yield np.linalg.slogdet(covariance).logabsdet.sum(), augmented.swapaxes(
        -1, -2
    ) @ solution
    for k in range(len(variances)):
        yield (inverse * patterns[k]).sum(), left[k] @ solution
    for k, m in _variance_index_pairs(len(variances)):
        yield (inverse_products[k] * inverse_products[m].swapaxes(-1, -2)).sum(), left[
            k
        ] @ right[m]


@dataclass(frozen=True)
class _DevianceEvaluation:
    """The deviance at the given variances, with its gradient and its expected and observed Hessians."""

    variances: np.ndarray
    deviance: float
    gradient: np.ndarray
    expected: np.ndarray
    observed: np.ndarray

    def step(self, hessian: np.ndarray) -> np.ndarray:
        """Return the step that minimises the quadratic approximation, subject to the variances' lower bounds."""
        lower_bounds = -np.append(
            self.variances[:-1], (1 - LEAST_KEPT) * self.variances[-1]
        )
        feasible_steps = []
        for is_free in map(np.array, product([True, False], repeat=len(lower_bounds))):
            step = np.where(is_free, 0.0, lower_bounds)
            gradient = self.gradient + hessian @ step
            step[is_free] = -np.linalg.solve(
                hessian[is_free][:, is_free], gradient[is_free]
            )
            if (step >= lower_bounds).all():
                feasible_steps.append(step)
        return min(
            feasible_steps, key=lambda step: step @ (self.gradient + hessian @ step / 2)
        )

    def reach(self, step: np.ndarray) -> float:
        return np.abs(step / (self.variances + self.variances[-1])).max()

    def best_step(self) -> np.ndarray:
        """Return a Newton step if near the optimum with a positive definite Hessian, else a Fisher scoring step.

        Fisher scoring is more stable far from the optimum, while Newton's method converges faster near it.
        """
        is_free = (self.variances > 0) | (self.gradient < 0)
        observed = np.where(
            np.outer(is_free, is_free), self.observed, np.diag(np.diag(self.expected))
        )
        step = self.step(self.expected)
        return (
            self.step(observed)
            if self.reach(step) < NEAR and np.linalg.eigvalsh(observed).min() > 0
            else step
        )


class _VarianceOptimizer:
    """Optimiser state for one fit. ``variances`` holds the next candidate, the final estimate, or None on failure."""

    def __init__(self, totals: Row, n_factors: int) -> None:
        self.totals = totals
        self.width = totals.n_means + 1
        self.best = None
        self.variances = np.append(
            np.zeros(n_factors), totals.squares / max(totals.n_rows - totals.n_means, 1)
        )
        self.is_open = True
        if self.variances[-1] <= (ZERO_VARIANCE_TOLERANCE * totals.size) ** 2:
            self.variances, self.is_open = None, False

    def _point(self, scalars: np.ndarray, matrices: np.ndarray) -> _DevianceEvaluation:
        """Evaluate the deviance from summed ``_block_terms``, profiling out the means and adding within-cell terms."""
        n = len(self.variances)
        inverse = np.linalg.inv(matrices[0, :-1, :-1])
        residual = np.append(-inverse @ matrices[0, :-1, -1], 1)
        quadratic_forms = matrices @ residual @ residual
        traces = (matrices[:, :-1, :-1] * inverse).sum(axis=(1, 2))
        inverse_products = inverse @ matrices[1 : n + 1, :-1, :-1]
        residual_products = matrices[1 : n + 1, :-1] @ residual
        deviance = (
            scalars[0] - np.linalg.slogdet(inverse).logabsdet + quadratic_forms[0]
        )
        gradient = (scalars - traces - quadratic_forms)[1 : n + 1]
        expected, average = np.zeros((2, n, n))
        for term, (k, m) in enumerate(_variance_index_pairs(n), start=n + 1):
            expected[k, m] = expected[m, k] = (
                scalars[term]
                - 2 * traces[term]
                + (inverse_products[k] * inverse_products[m].T).sum()
            )
            average[k, m] = average[m, k] = (
                quadratic_forms[term]
                - residual_products[k] @ inverse @ residual_products[m]
            )

        var_residual = self.variances[-1]
        within_dof = self.totals.n_rows - self.totals.n_cells
        within_ss = self.totals.within
        deviance += within_dof * np.log(var_residual) + within_ss / var_residual
        gradient[-1] += within_dof / var_residual - within_ss / var_residual**2
        expected[-1, -1] += within_dof / var_residual**2
        average[-1, -1] += within_ss / var_residual**3
        return _DevianceEvaluation(
            self.variances, deviance, gradient, expected, 2 * average - expected
        )

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration using the block sums computed at the current variances."""
        evaluation = self._point(
            sums[:, -1], sums[:, :-1].reshape(-1, self.width, self.width)
        )
        if self.best is None:
            raw_information = sums[len(self.variances) + 1 :, -1][
                [k == m for k, m in _variance_index_pairs(len(self.variances))]
            ]
            raw_information[-1] = self.totals.n_rows / self.variances[-1] ** 2
            if (
                np.linalg.eigvalsh(
                    evaluation.expected
                    / np.sqrt(np.outer(raw_information, raw_information))
                ).min()
                < CONFOUNDING_TOLERANCE
            ):
                self.variances, self.is_open = None, False
                return
        if self.best is None or evaluation.deviance <= self.best.deviance:
            self.best, step = evaluation, evaluation.best_step()
        else:
            step = (self.variances - self.best.variances) / 2
        self.variances, self.is_open = (
            self.best.variances + step,
            self.best.reach(step) > ARRIVED,
        )
        if self.variances[-1] < NO_RESIDUAL * self.variances.sum():
            self.variances, self.is_open = None, False


def _sum_over_blocks(
    blocks_df: DataFrame, candidates: Mapping[int, tuple[np.ndarray, int]]
) -> dict[int, np.ndarray]:
    """Sum ``_block_terms`` over all blocks, given each fit's candidate variances and matrix width.

    Each fit's result has one row per term: the flattened matrix over the means, followed by the scalar.
    """
    (n_terms,) = {
        1 + len(variances) + len(_variance_index_pairs(len(variances)))
        for variances, _ in candidates.values()
    }
    term_cols = [f"_term{term}" for term in range(n_terms)]

    def init_sums() -> dict[int, np.ndarray]:
        return {
            fit_id: np.zeros((n_terms, width**2 + 1))
            for fit_id, (_, width) in candidates.items()
        }

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = init_sums()
        for batch in batches:
            fit_ids = batch["_fit"].to_numpy()
            sizes = batch["_cells"].value_lengths().to_numpy()
            for fit_id, size in sorted(
                {*zip(fit_ids.tolist(), sizes.tolist(), strict=True)}
            ):
                (variances, width), block_indices = candidates[fit_id], np.flatnonzero(
                    (fit_ids == fit_id) & (sizes == size)
                )
                batch_size = max(MAX_BATCH_ENTRIES // size**2, 1)
                for batch_indices in np.split(
                    block_indices, range(batch_size, len(block_indices), batch_size)
                ):
                    cells = batch["_cells"].take(batch_indices).flatten()
                    slots = np.insert(
                        cells.field("_slot").to_numpy().reshape(-1, size),
                        size,
                        width - 1,
                        axis=1,
                    )
                    indices = (slots[:, :, None] * width + slots[:, None, :]).ravel()
                    for total, (scalar, matrix) in zip(
                        sums[fit_id], _block_terms(variances, cells, size), strict=True
                    ):
                        total += np.append(
                            np.bincount(indices, matrix.ravel(), width**2), scalar
                        )
        for fit_id, total in sums.items():
            indices = np.flatnonzero(total.any(axis=0))
            yield pa.record_batch(
                [np.full(len(indices), fit_id), indices, *total[:, indices]],
                ["_fit", "_place", *term_cols],
            )

    schema = ", ".join(
        ["_fit long", "_place long", *(f"{term} double" for term in term_cols)]
    )
    partial_sums_df = blocks_df.filter(F.col("_fit").isin(*candidates)).mapInArrow(
        sum_partition, schema
    )
    sums_table = partial_sums_df.groupBy("_fit", "_place").sum(*term_cols).toArrow()
    (fit_ids, indices, *totals), sums = (
        column.to_numpy() for column in sums_table.columns
    ), init_sums()
    for fit_id, total in sums.items():
        total[:, indices[fit_ids == fit_id]] = np.array(totals)[:, fit_ids == fit_id]
    return sums


def _centred_cells(
    df: DataFrame, response: str, means: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate rows differing only in the response into cells, subtract their fixed mean and attach its ``_slot``."""
    within_ss = F.var_pop(response) * F.count("*")
    cells = df.groupBy(df.drop(response).columns)
    cells = materialize_large(
        cells.agg(*named(_n=F.count("*"), _mean=F.avg(response), _within=within_ss))
    )
    slot = (
        F.row_number()
        .over(Window.partitionBy(*by).orderBy(F.lit(0), *means))
        .cast("long")
        - 1
    )
    means_df = (
        cells.groupBy(*by, *means)
        .agg(F.expr("sum(_n * _mean) / sum(_n) AS _centre"))
        .withColumn("_slot", slot)
    )
    return skew_safe_left_join(cells, means_df, [*by, *means]).withColumn(
        "_response", F.expr("_mean - _centre")
    )


def fit_variance_components(
    df: DataFrame,
    response: str,
    factors: Mapping[str, Sequence[str]],
    block: str,
    means: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit a random intercept per factor by restricted maximum likelihood, once per value of the string columns ``by``.

    A factor's levels are the values of its columns within each ``block``, or the blocks themselves if it has no
    columns. Each combination of ``means`` has a fixed mean. Returns n_rows, n_cells (groups of rows that differ only
    in the response), ``n_<factor>s``, ``var_<factor>``, which may be 0, and var_residual.

    Rows with nulls are dropped. A fit is omitted if it has no residual variance or its variances are not identifiable.
    A block may have any number of rows, but memory grows quadratically with the number of cells per block and with
    the number of fixed means per fit.
    """
    columns = dict.fromkeys(
        [
            *by,
            block,
            *means,
            *(name for names in factors.values() for name in names),
            response,
        ]
    )
    cells_df = _centred_cells(df.select(*columns).dropna(), response, means, by)
    level_hashes = F.array(*(F.xxhash64(block, *names) for names in factors.values()))
    cell = F.struct("_slot", "_n", "_response", level_hashes.alias("_levels"))
    agg_exprs = named(
        _cells=F.collect_list(cell),
        _within=F.sum("_within"),
        _size=F.max(F.abs("_mean")),
    )
    blocks_df = materialize(
        repartition_fixed(cells_df, *by, block).groupBy(*by, block).agg(*agg_exprs)
    )

    level_count_exprs = (
        f"sum(size(array_distinct(transform(_cells, c -> c._levels[{k}]))))"
        for k in range(len(factors))
    )
    totals_df = blocks_df.groupBy(*by).agg(
        F.expr("sum(aggregate(_cells, 0L, (n, c) -> n + c._n)) AS n_rows"),
        F.expr("sum(size(_cells)) AS n_cells"),
        F.expr(f"array({', '.join(level_count_exprs)}) AS n_levels"),
        F.expr("max(array_max(_cells._slot)) + 1 AS n_means"),
        F.expr(
            "sum(aggregate(_cells, _within, (s, c) -> s + c._n * c._response * c._response)) AS squares"
        ),
        *named(within=F.sum("_within"), size=F.max("_size")),
    )
    optimizers = {
        row[: len(by)]: _VarianceOptimizer(row, len(factors))
        for row in totals_df.filter("n_rows > 0").collect()
    }
    blocks_df = blocks_df.select(
        cell_index(by, list(optimizers)).alias("_fit"), "_cells"
    )
    for _ in range(MAX_ITERATIONS):
        if not (
            active := {
                fit_id: opt
                for fit_id, opt in enumerate(optimizers.values())
                if opt.is_open
            }
        ):
            break
        sums = _sum_over_blocks(
            blocks_df,
            {fit_id: (opt.variances, opt.width) for fit_id, opt in active.items()},
        )
        for fit_id, opt in active.items():
            opt.advance(sums[fit_id])
    else:
        log.warning(
            "the variances of %s may not have settled in %d passes",
            response,
            MAX_ITERATIONS,
        )

    rows = [
        (
            *key,
            opt.totals.n_rows,
            opt.totals.n_cells,
            *opt.totals.n_levels,
            *opt.variances.tolist(),
        )
        for key, opt in optimizers.items()
        if opt.variances is not None
    ]
    fields = [f"{name} string" for name in by] + [
        f"n_{name}s long" for name in ("row", "cell", *factors)
    ]
    fields += [f"var_{name} double" for name in (*factors, "residual")]
    return create_small_dataframe(df.sparkSession, rows, ", ".join(fields))
