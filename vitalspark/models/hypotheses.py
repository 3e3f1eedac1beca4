"""F tests and contrasts for the fixed effects of a mixed model, with Satterthwaite degrees of freedom.

A coefficient compares one level with the first (reference) level, so it depends on how the levels are named. Term F
statistics, marginal means and pairwise differences do not. All are computed from the fit's cross-products, without
rescanning the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from typing import NamedTuple

import numpy as np

from vitalspark.models.algebra import select_independent_columns
from vitalspark.models.coefficients import Coefficients
from vitalspark.models.design import INTERCEPT, Term
from vitalspark.models.reml import Optimum, Scatter
from vitalspark.models.satterthwaite import degrees_of_freedom


class TermTest(NamedTuple):
    """The F test result for one term. ``df_error`` is NaN if the likelihood has no strict maximum."""

    effect: str
    df_effect: int
    df_error: float
    statistic: float


def joint_degrees_of_freedom(dofs: np.ndarray) -> float:
    """Return the denominator degrees of freedom for an F test of independent t statistics (Fai and Cornelius, 1996).

    Matches the expectation of F to that of the mean squared t. If any t has two degrees of freedom or fewer, that
    expectation is not finite and the minimum of ``dofs`` is returned.
    """
    return float(
        2 + len(dofs) / (1 / (dofs - 2)).sum() if dofs.min() > 2 else dofs.min()
    )


@dataclass(frozen=True)
class FixedEffects:
    """The fixed effects of a fit. ``slots`` are the leading design columns, and ``kept`` lists the estimated ones."""

    scatter: Scatter
    optimum: Optimum
    slots: Mapping[Term, dict[int, tuple]]
    kept: list[int]
    crossed: list[int]
    response_centre: float

    @cached_property
    def _gram(self) -> np.ndarray:
        return self.scatter.restricted(
            [slot for slots in self.slots.values() for slot in slots]
        ).matrix(0.0)

    def _in_terms_of(self, columns: list[int]) -> np.ndarray:
        """Return the least-squares coefficients from regressing every slot on ``columns``."""
        return np.linalg.solve(
            self._gram[np.ix_(columns, columns)], self._gram[columns]
        )

    def degrees_of_freedom(self, contrasts: np.ndarray) -> np.ndarray:
        """Return the Satterthwaite degrees of freedom for each contrast (a row of weights on the ``kept`` slots)."""
        response_slot = self.scatter.width - 1
        return degrees_of_freedom(
            self.scatter,
            self.crossed,
            self.kept,
            response_slot,
            self.optimum,
            contrasts,
        )

    def _hypothesis(self, term: Term) -> np.ndarray:
        """Build orthonormal contrasts for testing ``term``, adjusted for all terms that do not contain it."""
        other_slots = [
            slot
            for other, slots in self.slots.items()
            if not other.contains(term)
            for slot in slots
        ]
        basis = select_independent_columns(
            self._gram, [*other_slots, *self.slots[term]]
        )
        term_slots = [slot for slot in basis if slot in self.slots[term]]
        base_slots = basis[: len(basis) - len(term_slots)]
        residual_gram = self._gram[term_slots] - self._gram[term_slots][
            :, base_slots
        ] @ self._in_terms_of(base_slots)
        return np.linalg.qr(residual_gram[:, self.kept].T).Q.T

    def term_tests(self) -> list[TermTest]:
        """Run a type II F test for each term, skipping the intercept and fully aliased terms."""
        tests = []
        for term in self.slots:
            if term != INTERCEPT and len(hypothesis := self._hypothesis(term)):
                variances, eigenvectors = np.linalg.eigh(
                    hypothesis @ self.optimum.covariance @ hypothesis.T
                )
                independent_contrasts = eigenvectors.T @ hypothesis
                statistic = float(
                    np.mean(
                        (independent_contrasts @ self.optimum.estimates) ** 2
                        / variances
                    )
                )
                df_error = joint_degrees_of_freedom(
                    self.degrees_of_freedom(independent_contrasts)
                )
                tests.append(
                    TermTest(term.effect, len(hypothesis), df_error, statistic)
                )
        return tests

    def _cell_rows(self, term: Term) -> tuple[list[str], np.ndarray]:
        """Return the name and design row of each observed cell, holding columns outside the term at their means."""
        cells = [
            levels
            for slot, levels in self.slots[term].items()
            if self._gram[slot, slot] > 0
        ]
        rows = np.tile(self._gram[0] / self._gram[0, 0], (len(cells), 1))
        for subterm in filter(term.contains, self.slots):
            slot_map = {levels: slot for slot, levels in self.slots[subterm].items()}
            slots = [
                slot_map[
                    tuple(
                        cell[term.factors.index(factor)] for factor in subterm.factors
                    )
                ]
                for cell in cells
            ]
            rows[:, list(self.slots[subterm])] = 0
            rows[range(len(cells)), slots] = 1
        return [term.name.format(*cell) for cell in cells], rows

    def _estimates(self, names: Sequence[str], rows: np.ndarray) -> Coefficients:
        """Return estimates for the design rows, omitting non-estimable ones that depend on the aliased slots kept."""
        is_estimable = np.isclose(
            rows[:, self.kept] @ self._in_terms_of(self.kept), rows, atol=1e-6
        ).all(axis=1)
        contrasts = rows[is_estimable][:, self.kept]
        return Coefficients(
            terms=list(compress(names, is_estimable)),
            estimates=contrasts @ self.optimum.estimates
            + contrasts[:, 0] * self.response_centre,
            std_errors=np.sqrt(
                (contrasts @ self.optimum.covariance * contrasts).sum(axis=1)
            ),
            dof=self.degrees_of_freedom(contrasts),
        )

    def marginal_means(self, term: Term) -> Coefficients:
        """Estimate the marginal mean of each cell of a categorical term, at a common group mix and mean covariates.

        Cells that are confounded with another term are omitted (Searle, Speed and Milliken, 1980).
        """
        return self._estimates(*self._cell_rows(term))

    def differences(self, term: Term) -> Coefficients:
        """Return pairwise differences of ``marginal_means`` (later minus earlier), up to n(n - 1)/2 for n cells."""
        names, rows = self._cell_rows(term)
        earlier, later = np.triu_indices(len(names), 1)
        pair_names = [
            f"{names[second]} - {names[first]}"
            for first, second in zip(earlier, later, strict=True)
        ]
        return self._estimates(pair_names, rows[later] - rows[earlier])
