"""Ordinary least squares: coefficients, robust standard errors, diagnostics and trend lines."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.distributions import normal_quantile, t_critical
from vitalspark.functions.numbers import has_multiple_values
from vitalspark.models.algebra import cross_products, dot, select_independent_columns
from vitalspark.models.coefficients import Coefficients
from vitalspark.operators.groups import named, with_group_aggregates
from vitalspark.operators.ranks import ascending_key, with_row_number
from vitalspark.runtime import materialize

# A row with leverage within this tolerance of 1 is fitted exactly, so its residual is uninformative.
FULL_LEVERAGE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. ``gram`` is the Gram matrix of the terms followed by the response."""

    rows: DataFrame
    response: Column
    terms: Mapping[str, Column]
    gram: np.ndarray

    @property
    def n(self) -> int:
        """The number of rows used."""
        return round(self.gram[0, 0])

    @property
    def dof(self) -> int:
        """The residual degrees of freedom."""
        return self.n - len(self.terms)

    @property
    def bread(self) -> np.ndarray:
        """The inverse of ``X'X``, used as the bread matrix of the sandwich estimator."""
        return np.linalg.inv(self.gram[:-1, :-1])

    @property
    def estimates(self) -> np.ndarray:
        """The coefficients, in the order of the terms."""
        return np.linalg.solve(self.gram[:-1, :-1], self.gram[:-1, -1])

    @property
    def residual_variance(self) -> float:
        """The residual sum of squares divided by the residual degrees of freedom."""
        return float(self.gram[-1, -1] - self.estimates @ self.gram[:-1, -1]) / self.dof

    @property
    def r2(self) -> float:
        """R-squared, the proportion of response variance explained by the terms."""
        return 1 - self.residual_variance * self.dof / float(
            self._centred_squares()[-1]
        )

    @property
    def adj_r2(self) -> float:
        """R-squared adjusted for the number of terms."""
        return 1 - (1 - self.r2) * (self.n - 1) / self.dof

    def coefficients(self) -> Coefficients:
        """Return the estimates with classical standard errors."""
        std_errors = np.sqrt(self.residual_variance * np.diag(self.bread))
        return Coefficients(list(self.terms), self.estimates, std_errors, self.dof)

    def robust_coefficients(self) -> Coefficients:
        """Return the estimates with HC3 standard errors (MacKinnon and White, 1985).

        The standard errors are NaN if any row has full leverage.
        """
        variance_factor = 1 - F.col("leverage")
        weight = F.when(
            variance_factor > FULL_LEVERAGE_TOLERANCE,
            F.col("residual") / variance_factor,
        )
        scores = [
            *(term * weight for term in self.terms.values()),
            variance_factor <= FULL_LEVERAGE_TOLERANCE,
        ]
        products = cross_products(self._with_residuals(), scores)[()]
        meat = (
            np.full_like(self.bread, np.nan) if products[-1, -1] else products[:-1, :-1]
        )
        return replace(
            self.coefficients(),
            std_errors=np.sqrt(np.diag(self.bread @ meat @ self.bread)),
        )

    def variance_inflation(self) -> dict[str, float]:
        """Return the variance inflation factor (VIF) of each term except the intercept."""
        vifs = np.maximum(np.diag(self.bread) * self._centred_squares()[:-1], 1.0)
        return dict(list(zip(self.terms, vifs.tolist(), strict=True))[1:])

    def diagnostics(self, keys: Sequence[str]) -> DataFrame:
        """Return each row's fitted value, residuals, leverage, Cook's distance and normal Q-Q plot quantile."""
        leverage = F.col("leverage")
        studentised = F.col("std_residual")
        variance_factor = F.when(1 - leverage > FULL_LEVERAGE_TOLERANCE, 1 - leverage)
        residuals_df = materialize(
            self._with_residuals()
            .select(*keys, "fitted", "residual", "leverage")
            .withColumn(
                "std_residual",
                F.col("residual") / F.sqrt(self.residual_variance * variance_factor),
            )
            .withColumn(
                "cooks_distance",
                studentised
                * studentised
                * leverage
                / (len(self.terms) * variance_factor),
            )
        )
        with_count = with_group_aggregates(
            residuals_df, [], _ranked=F.count(studentised)
        )
        ranked = with_row_number(
            with_count, [], [ascending_key(studentised), *keys], "_rank"
        )
        plotting_position = F.when(
            studentised.isNotNull(), F.try_divide(F.col("_rank") - 0.5, "_ranked")
        )
        return ranked.withColumn(
            "normal_quantile", normal_quantile(plotting_position)
        ).drop("_rank", "_ranked")

    def _centred_squares(self) -> np.ndarray:
        return np.diag(self.gram) - self.gram[0] ** 2 / self.n

    def _with_residuals(self) -> DataFrame:
        terms = list(self.terms.values())
        fitted = dot(terms, self.estimates)
        whitened = (
            dot(terms, weights)
            for weights in np.linalg.inv(np.linalg.cholesky(self.gram[:-1, :-1]))
        )
        leverage = sum((F.pow(component, 2) for component in whitened), F.lit(0.0))
        return self.rows.withColumns(
            {"fitted": fitted, "residual": self.response - fitted, "leverage": leverage}
        )


def fit_linear(
    df: DataFrame, response: Column, terms: Mapping[str, Column]
) -> LinearFit | None:
    """Regress the response on an intercept and the terms, dropping rows where any of them is null.

    Returns None if there are too few rows, the terms are collinear, or the residual variance is zero.
    """
    terms = {"intercept": F.lit(1.0), **terms}
    columns = [*terms.values(), response]
    valid_df = df.filter(F.isnotnull(sum(columns, F.lit(0.0))))
    fit = LinearFit(valid_df, response, terms, cross_products(valid_df, columns)[()])
    is_full_rank = len(
        select_independent_columns(fit.gram, range(len(columns)))
    ) == len(columns)
    return fit if fit.dof > 0 and is_full_rank else None


def linear_trend(
    df: DataFrame, keys: Sequence[str], x: str, y: str, n_points: int = 80
) -> DataFrame:
    """Evaluate each group's least-squares line at ``n_points`` evenly spaced values of ``x``.

    Includes the 95% confidence band for the mean. Groups with fewer than three rows or a constant ``x`` are omitted.
    """
    n = F.col("n")
    slope = F.col("slope")
    grid_x = F.col(x)
    moments = named(
        n=F.count("*"),
        intercept=F.regr_intercept(y, x),
        slope=F.regr_slope(y, x),
        _varies=has_multiple_values(x),
        _min=F.min(x),
        _max=F.max(x),
        _mean=F.avg(x),
        _sxx=F.regr_sxx(y, x),
        _syy=F.regr_syy(y, x),
    )
    rss = F.greatest(F.col("_syy") - slope * slope * F.col("_sxx"), F.lit(0.0))
    grid = (
        df.dropna(subset=[x, y])
        .groupBy(*keys)
        .agg(*moments)
        .filter((n > 2) & F.col("_varies"))
        .withColumn("_scale", t_critical(n - 2) * F.sqrt(rss / (n - 2)))
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn(
            x,
            F.col("_min")
            + F.col("point") * (F.col("_max") - F.col("_min")) / (n_points - 1),
        )
    )
    fitted = F.col("intercept") + slope * grid_x
    margin = F.col("_scale") * F.sqrt(
        1 / n + F.try_divide(F.pow(grid_x - F.col("_mean"), 2), "_sxx")
    )
    band = named(fitted=fitted, ci_low=fitted - margin, ci_high=fitted + margin)
    return grid.select(*keys, "point", "n", "intercept", "slope", x, *band)
