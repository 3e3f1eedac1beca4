"""Small-sample degrees of freedom for the coefficients of a mixed model (Satterthwaite, 1946).

A squared standard error ``v`` is a function of the estimated variance components. With ``g`` its gradient and ``A`` the
inverse of their observed information, it is approximately scaled chi-square with ``2 v^2 / g'Ag`` degrees of freedom.

All derivatives are exact and use the fit's cross-product sums, so the data is not rescanned. They are taken with
respect to relative changes in the variance ratios and the residual variance. At the optimum, the result does not
depend on the parameterisation.
"""

from dataclasses import dataclass

import numpy as np

from vitalspark.models.reml import Optimum, Scatter

# A variance below this fraction of the residual variance is on the boundary and is treated as fixed at 0.
ZERO_RATIO_THRESHOLD = 1e-8
# Curvature below this fraction of its cancelling terms is rounding error: the likelihood is flat in that direction.
CURVATURE_TOLERANCE = 1e-12
# Refine the fitted ratios with Newton steps, since degrees of freedom in the thousands amplify small errors in them.
NEWTON_STEPS = 2
MAX_STEP_SIZE = 0.1


@dataclass(frozen=True)
class _DevianceDerivatives:
    """Derivatives of the deviance and of each coefficient's ``log v`` at one point. The residual variance is last."""

    gradient: np.ndarray
    hessian: np.ndarray
    log_variance_gradients: np.ndarray
    cancelled: np.ndarray

    def is_bowl(self) -> bool:
        return (
            np.linalg.eigvalsh(
                self.hessian / np.sqrt(np.outer(self.cancelled, self.cancelled))
            ).min()
            > CURVATURE_TOLERANCE
        )


def _differentiate_deviance(
    scatter: Scatter, columns: list[int], ratios: np.ndarray, contrasts: np.ndarray
) -> _DevianceDerivatives:
    """Differentiate with respect to the non-zero ``ratios``. Column order is crossed levels, fixed terms, response."""
    (sizes, counts), scatter = scatter.group_sizes(), scatter.restricted(columns)
    n_fixed = contrasts.shape[1]
    n_crossed = scatter.width - n_fixed - 1
    is_crossed = np.arange(scatter.width) < n_crossed
    power = np.add.outer(is_crossed / 2, is_crossed / 2)

    def differentiate_scatter(*axes: int) -> np.ndarray:
        """Differentiate the group-absorbed cross-products, scaling crossed columns by their ratio's square root."""
        factor = (1, power, power * (power - 1))[axes.count(1)]
        return (
            ratios[0] ** axes.count(0)
            * scatter.matrix(ratios[0], axes.count(0))
            * ratios[1] ** power
            * factor
        )

    matrix = differentiate_scatter() + np.diag(is_crossed)
    inverse = np.linalg.inv(matrix[:-1, :-1])
    residual = np.append(-inverse @ matrix[:-1, -1], 1)
    dof = sizes @ counts - n_fixed
    shrinkage = ratios[0] * sizes / (1 + ratios[0] * sizes)
    precision = dof / (residual @ matrix @ residual)
    solution = inverse[:, n_crossed:] @ contrasts.T

    free_axes = np.flatnonzero(ratios).tolist()
    derivatives = [differentiate_scatter(axis) for axis in free_axes]
    inverse_products = [inverse @ d[:-1, :-1] for d in derivatives]
    residual_products = [d @ residual for d in derivatives]
    gradient = np.zeros(len(free_axes) + 1)
    cancellation_scale = np.full(len(free_axes) + 1, dof)
    hessian = np.diag(cancellation_scale)
    log_var_gradients = np.ones((len(free_axes) + 1, len(contrasts)))
    for i, axis in enumerate(free_axes):
        hessian[i, -1] = hessian[-1, i] = -precision * residual @ residual_products[i]
        gradient[i] = (
            (axis == 0) * counts @ shrinkage
            + np.trace(inverse_products[i])
            - hessian[i, -1]
        )
        cancellation_scale[i] = (axis == 0) * counts @ shrinkage + np.abs(
            inverse * derivatives[i][:-1, :-1]
        ).sum()
        log_var_gradients[i] = -(solution * (derivatives[i][:-1, :-1] @ solution)).sum(
            0
        ) / (contrasts.T * solution[n_crossed:]).sum(0)
        for j, other_axis in enumerate(free_axes):
            second_derivative = differentiate_scatter(axis, other_axis)
            logdet_term = (inverse * second_derivative[:-1, :-1]).sum() - (
                inverse_products[i] * inverse_products[j].T
            ).sum()
            rss_term = (
                residual @ second_derivative @ residual
                - 2 * residual_products[i][:-1] @ inverse @ residual_products[j][:-1]
            )
            hessian[i, j] = (
                logdet_term
                + precision * rss_term
                - (axis == other_axis == 0) * counts @ shrinkage**2
            )
    return _DevianceDerivatives(
        gradient, hessian, log_var_gradients, cancellation_scale
    )


def degrees_of_freedom(
    scatter: Scatter,
    crossed: list[int],
    fixed: list[int],
    response: int,
    optimum: Optimum,
    contrasts: np.ndarray,
) -> np.ndarray:
    """Return the Satterthwaite degrees of freedom for each row of ``contrasts``.

    Each contrast is a linear combination of the fixed effects from ``reml.maximise_likelihood``. If only the residual
    variance is non-zero, the result is the row count minus the number of terms. It is NaN if the likelihood has no
    strict maximum, for example when two variances are not separately identifiable.
    """
    ratios = (
        np.array([optimum.var_group, optimum.var_crossed or 0.0]) / optimum.var_residual
    )
    ratios[ratios < ZERO_RATIO_THRESHOLD] = 0.0
    columns = [*(crossed if ratios[1] else []), *fixed, response]
    derivs = _differentiate_deviance(scatter, columns, ratios, contrasts)
    for _ in range(NEWTON_STEPS):
        if (
            derivs.is_bowl()
            and np.abs(step := np.linalg.solve(derivs.hessian, derivs.gradient)).max()
            < MAX_STEP_SIZE
        ):
            ratios[ratios > 0] *= 1 - step[:-1]
            derivs = _differentiate_deviance(scatter, columns, ratios, contrasts)
    if not derivs.is_bowl():
        return np.full(len(contrasts), np.nan)
    return 1 / (
        derivs.log_variance_gradients
        * np.linalg.solve(derivs.hessian, derivs.log_variance_gradients)
    ).sum(axis=0)
