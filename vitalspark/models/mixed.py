"""Linear mixed models with a random intercept per participant, for any number of participants.

A single aggregation reduces the rows of all fits to cross-product sums per group size. The number of sums
depends on the design matrix width and the number of distinct group sizes, not on the participant count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.models import reml
from vitalspark.models.algebra import select_independent_columns
from vitalspark.models.coefficients import (
    Coefficients,
    build_coefficient_table,
    create_small_dataframe,
)
from vitalspark.models.design import INTERCEPT, Design, Term
from vitalspark.models.hypotheses import FixedEffects
from vitalspark.operators.reshape import cell_index


@dataclass(frozen=True)
class MixedFit:
    """A fitted mixed model. ``residual_weights`` maps a design row to its fixed-effect residual."""

    coefficients: Coefficients
    residual_weights: np.ndarray
    n_rows: int
    n_groups: int
    var_fixed: float
    var_group: float
    var_crossed: float | None
    var_residual: float
    fixed_effects: FixedEffects
    degrees_of_freedom: Callable[[], np.ndarray]

    def small_sample_coefficients(self) -> Coefficients:
        """Return the coefficients with Satterthwaite degrees of freedom, which are computed on demand."""
        return replace(self.coefficients, dof=self.degrees_of_freedom())

    def variance_shares(self) -> tuple[float, float, float]:
        """Return the intraclass correlation and marginal and conditional R-squared (Nakagawa and Schielzeth, 2013)."""
        var_random = self.var_group + (self.var_crossed or 0.0)
        total = self.var_fixed + var_random + self.var_residual
        return (
            var_random / (var_random + self.var_residual),
            self.var_fixed / total,
            (self.var_fixed + var_random) / total,
        )


@dataclass(frozen=True)
class MixedModels:
    """Fits of one model specification, keyed by the values of the string columns ``by``."""

    by: Sequence[str]
    group: str
    group_sums: DataFrame
    fits: dict[tuple, MixedFit]

    def coefficients(self) -> DataFrame:
        """Return one row per fit and term, with Wald tests."""
        coefficients_by_key = {key: fit.coefficients for key, fit in self.fits.items()}
        return build_coefficient_table(
            self.group_sums.sparkSession, self.by, coefficients_by_key
        )

    def group_intercepts(self) -> DataFrame:
        """Return each group's ``n_rows``, ``mean_residual`` and predicted ``intercept`` (that mean after shrinkage)."""
        rows = [
            (index, fit.residual_weights.tolist(), fit.var_group / fit.var_residual)
            for index, fit in enumerate(self.fits.values())
        ]
        fits_df = create_small_dataframe(
            self.group_sums.sparkSession,
            rows,
            "_fit int, _weights array<double>, _ratio double",
        )
        residual_sum = F.aggregate(
            "_entries",
            F.lit(0.0),
            lambda acc, e: acc + e.value * F.get("_weights", e.slot),
        )
        size, ratio = F.col("size"), F.col("_ratio")
        sums_df = self.group_sums.withColumn(
            "_fit", cell_index(self.by, list(self.fits))
        )
        return sums_df.join(F.broadcast(fits_df), "_fit").select(
            *self.by,
            self.group,
            size.alias("n_rows"),
            (residual_sum / size).alias("mean_residual"),
            (residual_sum * ratio / (1 + size * ratio)).alias("intercept"),
        )


def _group_sums(design_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``size`` and the sum of its design rows, with at most one entry per slot."""
    sums_df = (
        design_df.select(*keys, F.inline("_entries"))
        .groupBy(*keys, "slot")
        .agg(F.sum("value").alias("value"))
    )
    size = F.max(F.when(F.col("slot") == 0, F.col("value"))).cast("long")
    return sums_df.groupBy(*keys).agg(
        F.collect_list(F.struct("slot", "value")).alias("_entries"), size.alias("size")
    )


def _compute_scatter_matrices(
    vectors_df: DataFrame, by: Sequence[str], width: int
) -> dict[tuple, reml.Scatter]:
    """Sum the outer products of sparse vectors per fit and ``size``."""
    products_df = (
        vectors_df.select(*by, "size", "_entries", F.explode("_entries").alias("a"))
        .select(*by, "size", "a", F.explode("_entries").alias("b"))
        .where(F.col("a.slot") <= F.col("b.slot"))
        .groupBy(
            *by, "size", F.col("a.slot").alias("row"), F.col("b.slot").alias("col")
        )
        .agg(F.sum(F.col("a.value") * F.col("b.value")).alias("total"))
    )
    products_pdf = products_df.toArrow().to_pandas()
    return {
        key: reml.Scatter(
            *(fit_pdf[name].to_numpy() for name in ("size", "row", "col", "total")),
            width,
        )
        for key, fit_pdf in (
            products_pdf.groupby(list(by)) if by else [((), products_pdf)]
        )
        if len(fit_pdf)
    }


def _build_contrasts(
    design: Design, terms: Sequence[Term], gram: np.ndarray
) -> dict[int, str]:
    """Map slots to term names, dropping each factor's first observed level as the reference level."""
    observed = [
        (slot, term, dict(zip(term.factors, levels, strict=True)))
        for term in terms
        for slot, levels in design.slots(term).items()
        if gram[slot, slot] > 0
    ]
    factors = {factor for term in terms for factor in term.factors}
    reference_levels = {
        f: min((levels[f] for _, _, levels in observed if f in levels), default=None)
        for f in factors
    }
    return {
        slot: term.name.format(*levels.values())
        for slot, term, levels in observed
        if all(level != reference_levels[factor] for factor, level in levels.items())
    }


def _fit_from_scatter(
    scatter: reml.Scatter,
    design: Design,
    terms: Sequence[Term],
    random_terms: Sequence[Term],
) -> MixedFit | None:
    gram = scatter.matrix(0.0)
    response = design.width - 1
    names = _build_contrasts(design, terms, gram)
    *fixed, last_independent = select_independent_columns(gram, [*names, response])
    crossed = [
        slot
        for term in random_terms
        for slot in design.slots(term)
        if gram[slot, slot] > 0
    ]
    n_rows = round(gram[0, 0])
    n_groups = round(scatter.group_sizes()[1].sum())
    if (
        last_independent != response
        or n_groups < 2
        or len(crossed) == 1
        or n_rows <= max(n_groups, len(fixed))
    ):
        return None
    optimum = reml.maximise_likelihood(scatter, crossed, fixed, response)
    if optimum is None:
        return None

    centres = np.zeros(design.width)
    for term in design.terms:
        centres[design.offset(term)] = design.centres.get(term.value, 0.0)
    back_transform = np.eye(len(fixed))
    back_transform[0] -= centres[fixed]
    estimates = back_transform @ optimum.estimates
    estimates[0] += centres[response]
    std_errors = np.sqrt(
        np.diag(back_transform @ optimum.covariance @ back_transform.T)
    )

    effects = np.zeros(design.width)
    effects[fixed] = optimum.estimates
    explained_ss = max(
        float(effects @ gram @ effects - (gram[0] @ effects) ** 2 / n_rows), 0.0
    )
    slots = {term: design.slots(term) for term in terms}
    fixed_effects = FixedEffects(
        scatter, optimum, slots, fixed, crossed, centres[response]
    )
    return MixedFit(
        coefficients=Coefficients(
            [names[slot] for slot in fixed], estimates, std_errors
        ),
        residual_weights=(np.arange(design.width) == response) - effects,
        n_rows=n_rows,
        n_groups=n_groups,
        var_fixed=explained_ss / (n_rows - 1),
        var_group=optimum.var_group,
        var_crossed=optimum.var_crossed,
        var_residual=optimum.var_residual,
        fixed_effects=fixed_effects,
        degrees_of_freedom=partial(fixed_effects.degrees_of_freedom, back_transform),
    )


def fit_mixed(
    df: DataFrame,
    response: str,
    terms: Sequence[Term],
    group: str,
    crossed: str | None = None,
    by: Sequence[str] = (),
) -> MixedModels:
    """Fit the response on an intercept and the terms by restricted maximum likelihood, once per value of ``by``.

    Each ``group`` has a random intercept, as does each level of the optional low-cardinality ``crossed`` column.
    Rows with nulls are dropped, as are terms collinear with earlier ones. A fit is skipped if it has only one
    group or crossed level, no residual variance, or no more rows than groups or terms. ``df`` is scanned
    several times. The number of levels is not capped, but solver memory grows quadratically with it.
    """
    fixed_terms = [INTERCEPT, *terms]
    random_terms = [Term("random {}", factors=(crossed,))] if crossed else []
    all_terms = [*fixed_terms, *random_terms, Term(response, value=response)]
    valid_df = df.dropna(
        subset=[
            name for term in all_terms for name in (term.value, *term.factors) if name
        ]
    )
    design = Design.of(valid_df, all_terms)

    design_df = valid_df.select(*by, group, design.row().alias("_entries"))
    group_sums_df = _group_sums(design_df, [*by, group])
    scatters = _compute_scatter_matrices(
        design_df.withColumn("size", F.lit(0)).unionByName(group_sums_df),
        by,
        design.width,
    )
    fits = {
        key: _fit_from_scatter(scatter, design, fixed_terms, random_terms)
        for key, scatter in scatters.items()
    }
    return MixedModels(
        by, group, group_sums_df, {key: fit for key, fit in fits.items() if fit}
    )
