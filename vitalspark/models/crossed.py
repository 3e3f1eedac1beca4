"""Linear mixed model with two crossed random intercepts, each with an arbitrary number of levels.

Per-level data stays in Spark; the driver only collects matrices over the fixed-effect terms. Variance components are
estimated by Fisher scoring on the restricted likelihood. Its gradient needs the trace of an inverse, which is estimated
from random-sign probe vectors solved along with the terms (Bekas, Kokiopoulou and Saad, 2007).
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vitalspark.functions.numbers import finite
from vitalspark.models.algebra import cross_products, dot, select_independent_columns
from vitalspark.models.coefficients import Coefficients
from vitalspark.models.crossed_system import CrossedSystem, Factor, totals
from vitalspark.operators.groups import named
from vitalspark.runtime import run_concurrently, materialize_large

MAX_ITERATIONS = 60
# A variance ratio above NO_RESIDUAL means the residual variance is effectively zero. A factor that retains less than
# the CONFOUNDED fraction of its trace is confounded with the fixed effects.
NO_RESIDUAL, CONFOUNDED = 1e7, 1e-9

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrossedFit:
    """A fitted model with crossed random intercepts.

    ``variances`` has one entry per factor. ``intercepts`` has columns factor, level, n_rows, intercept and var_factor.
    """

    coefficients: Coefficients
    variances: dict[str, float]
    var_residual: float
    intercepts: DataFrame


def _probe_sums(cells: DataFrame, level_col: str, probes: int) -> Column:
    """Return the per-cell sums of the probe vectors.

    Each level is assigned a sign and one probe. The first ``probes`` levels get distinct probes; the rest are hashed.
    """
    first_levels = [
        name
        for (name,) in cells.select(level_col)
        .distinct()
        .orderBy(level_col)
        .limit(probes)
        .collect()
    ]
    position = F.nullif(
        F.array_position(F.lit(first_levels), F.col(level_col)), F.lit(0)
    )
    probe_index = F.pmod(F.coalesce(position, F.xxhash64(level_col)), F.lit(probes))
    signed_count = F.col("n") * (1.0 - 2 * F.pmod(F.hash(level_col), F.lit(2)))
    return F.array_insert(
        F.array_repeat(F.lit(0.0), probes - 1),
        (probe_index + 1).cast("int"),
        signed_count,
    )


def _summarize(solved: DataFrame, width: int, probes: int) -> Row:
    """Aggregate one factor's contribution to the likelihood gradient.

    Returns the cross-products of the first ``width`` columns and the inner products of the probe columns.
    """

    def sum_outer_products(left: str, right: str) -> Column:
        return F.array(
            *(totals(f"{left}[{row}] * {right}[{{k}}]", width) for row in range(width))
        )

    def probe_dot(other: str) -> Column:
        products = (
            f"slice(zip_with(x, {other}, (a, b) -> a * b), {width + 1}, {probes})"
        )
        return F.expr(f"aggregate({products}, 0d, (a, b) -> a + b)")

    weight = F.col("n") / F.col("diagonal")
    aggregates = named(
        explained=sum_outer_products("sums", "x"),
        unsolved=sum_outer_products("x", "residual"),
        squares=sum_outer_products("x", "x"),
        probe_squares=F.sum(probe_dot("x")),
        own_trace=F.sum(probe_dot("sums") / F.col("n")),
        shared_trace=F.sum(probe_dot("sums") / F.col("diagonal")),
        weights=F.sum(weight),
        squared_weights=F.sum(weight * weight),
    )
    return solved.agg(*aggregates).first()


class _IterationState:
    """Fixed-effect estimates and Fisher scoring statistics at one pair of variance ratios."""

    def __init__(
        self, gram: np.ndarray, ratios: np.ndarray, absorbed: Row, iterated: Row
    ) -> None:
        self.ratios = ratios
        self.dof = gram[0, 0] - (len(gram) - 1)
        # Including the solver residual makes the error in these products quadratic in the solver error.
        explained = np.array(
            [
                np.add(summary.explained, summary.unsolved)
                for summary in (absorbed, iterated)
            ]
        )
        products = gram - np.tensordot(ratios, explained, 1)
        self.inverse = np.linalg.inv(products[:-1, :-1])
        self.residual_weights = np.append(-self.inverse @ products[:-1, -1], 1)
        self.var_residual = float(
            self.residual_weights @ products @ self.residual_weights / self.dof
        )

        squares = np.array([absorbed.squares, iterated.squares])
        self.squares = squares @ self.residual_weights @ self.residual_weights
        traces = np.array(
            [absorbed.weights - ratios[1] * absorbed.shared_trace, iterated.own_trace]
        )
        self.traces = traces - (squares[:, :-1, :-1] * self.inverse).sum(axis=(1, 2))
        self.shares = self.traces / [absorbed.weights, iterated.own_trace]
        # The Fisher information is approximate, which affects the convergence rate but not the optimum.
        diagonal = self.shares * [absorbed.squared_weights, iterated.probe_squares]
        self.information = np.where(
            np.eye(2), diagonal, self.shares.prod() * absorbed.probe_squares
        )

    def step(self) -> np.ndarray:
        """Return the Fisher scoring step. A ratio at 0 stays fixed unless increasing it improves the likelihood."""
        is_free = np.append(
            (self.ratios > 0) | (self.squares > self.var_residual * self.traces), True
        )
        information = np.block(
            [[self.information, self.traces[:, None]], [self.traces, self.dof]]
        )
        observed = np.append(self.squares, self.dof * self.var_residual)
        solution = np.zeros(3)
        solution[is_free] = np.linalg.lstsq(
            information[is_free][:, is_free], observed[is_free], rcond=0
        )[0]
        return np.maximum(
            solution[:2] / max(solution[2], self.var_residual / 20), -self.ratios
        )


def _maximise_likelihood(
    factors: Sequence[Factor],
    gram: np.ndarray,
    rows_per_level: np.ndarray,
    tolerance: float,
) -> tuple[_IterationState, Sequence[DataFrame]] | None:
    """Return the state and per-factor solutions at the optimum, or None if the variances are not identifiable."""
    spark = factors[0].levels.sparkSession
    probes = factors[0].width - len(gram)
    ratios, last_step, solved = np.zeros(2), np.zeros(2), (None, None)
    for _ in range(MAX_ITERATIONS):
        solved = CrossedSystem(*factors, ratios).solve(solved[1])
        summaries = run_concurrently(
            spark,
            *(partial(_summarize, levels, len(gram), probes) for levels in solved),
        )
        point = _IterationState(gram, ratios, *summaries)
        if (
            ratios.max() > NO_RESIDUAL
            or point.var_residual <= 0
            or point.shares.min() < CONFOUNDED
        ):
            return None
        step = point.step()
        log.debug("variance ratios %s, step %s", ratios, step)
        if (abs(step) <= tolerance * (ratios + 1 / rows_per_level)).all():
            break
        overshot = step * last_step < 0
        step[overshot] *= last_step[overshot] / (last_step - step)[overshot]
        ratios, last_step = ratios + step, step
    else:
        log.warning(
            "the crossed variances may not have settled in %d steps", MAX_ITERATIONS
        )
    return point, solved


def _uncentre_coefficients(
    point: _IterationState, terms: Sequence[str], centres: np.ndarray
) -> Coefficients:
    """Return the fixed effects for the original columns, before ``centres`` were subtracted."""
    uncentre = np.eye(len(terms))
    uncentre[0] -= centres[:-1]
    estimates = uncentre @ -point.residual_weights[:-1]
    estimates[0] += centres[-1]
    return Coefficients(
        terms,
        estimates,
        np.sqrt(point.var_residual * np.diag(uncentre @ point.inverse @ uncentre.T)),
    )


def _build_intercepts_table(
    point: _IterationState, name: str, ratio: float, solved: DataFrame
) -> DataFrame:
    columns = [F.col("x")[i] for i in range(len(point.residual_weights))]
    output_cols = named(
        n_rows=F.col("n"),
        intercept=dot(columns, ratio * point.residual_weights),
        var_factor=F.lit(ratio * point.var_residual),
    )
    return solved.select(F.lit(name).alias("factor"), "level", *output_cols)


def fit_crossed(
    df: DataFrame,
    response: str,
    factors: tuple[str, str],
    covariates: Sequence[str] = (),
    probes: int = 24,
    tolerance: float = 1e-4,
) -> CrossedFit | None:
    """Fit the response on an intercept, the numeric covariates and a random intercept for each of the two factors.

    The result matches restricted maximum likelihood (REML) to a relative ``tolerance`` if either factor has at most
    ``probes`` levels. Otherwise levels share probes, and the traces are unbiased estimates whose relative error
    decreases with more levels or probes. Rows are not sampled, and the result is deterministic.

    Rows with null or non-finite values are dropped, as are covariates that are collinear with earlier ones.
    Returns None if a factor has a single level or one level per row, both factors define the same grouping, a factor is
    confounded with the covariates, or the residual variance is zero. Skewed levels are salted across several tasks.
    """
    names = ["intercept", *covariates, response]
    values = [F.lit(1.0), *(finite(F.col(name).cast("double")) for name in names[1:])]
    level_cols = {
        f"level{i}": F.col(name).cast("string") for i, name in enumerate(factors)
    }
    value_cols = {f"value{i}": value for i, value in enumerate(values)}
    valid_df = materialize_large(df.select(*named(**level_cols, **value_cols)).dropna())
    n_rows, *means = valid_df.agg(F.count("*"), *map(F.avg, value_cols)).first()
    if not n_rows:
        return None

    centres = np.array([0.0, *means[1:]])
    centred = [
        F.col(name) - centre
        for name, centre in zip(value_cols, centres.tolist(), strict=True)
    ]
    gram = cross_products(valid_df, centred)[()]
    basis = select_independent_columns(gram, range(len(names)))
    sums = F.array(*(F.sum(centred[i]) for i in basis))
    cells = materialize_large(
        valid_df.groupBy(*level_cols).agg(*named(n=F.count("*"), sums=sums))
    )
    n_cells, *n_levels = cells.agg(
        F.count("*"), *map(F.count_distinct, level_cols)
    ).first()
    if (
        basis[-1] != len(names) - 1
        or min(n_levels) in (1, n_cells)
        or n_rows <= max(*n_levels, len(basis))
    ):
        return None

    order = [0, 1] if n_levels[0] >= n_levels[1] else [1, 0]
    cells = cells.withColumn(
        "sums", F.concat("sums", _probe_sums(cells, f"level{order[1]}", probes))
    )
    tables = [
        Factor.of(cells, f"level{i}", f"level{1 - i}", n_levels[i], len(basis) + probes)
        for i in order
    ]
    optimum = _maximise_likelihood(
        tables, gram[np.ix_(basis, basis)], n_rows / np.take(n_levels, order), tolerance
    )
    if optimum is None:
        return None

    point, solved = optimum
    ratios = {
        factors[i]: ratio for i, ratio in zip(order, point.ratios.tolist(), strict=True)
    }
    absorbed, iterated = map(
        partial(_build_intercepts_table, point), ratios, ratios.values(), solved
    )
    return CrossedFit(
        coefficients=_uncentre_coefficients(
            point, [names[i] for i in basis[:-1]], centres[basis]
        ),
        variances={name: ratios[name] * point.var_residual for name in factors},
        var_residual=point.var_residual,
        intercepts=absorbed.union(iterated),
    )
