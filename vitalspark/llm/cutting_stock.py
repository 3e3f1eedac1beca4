"""Solve the cutting-stock problem over a length histogram by column generation (Gilmore and Gomory, 1961).

A pattern is a multiset of lengths that fits in one sequence. The linear program chooses how often to use each
pattern to pack every piece into the fewest sequences. It has one row per distinct length, so its size depends
only on the capacity, not on the number of documents.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = Counter[int]
EPSILON = 1e-7


def _fill_longest_first(
    lengths: list[int], available: Mapping[int, float], capacity: int
) -> Pattern:
    """Fill one sequence greedily from the ascending ``lengths``, with no more copies of each than are available."""
    pattern = Pattern()
    free_space = capacity
    end = len(lengths)
    while end := bisect_right(lengths, free_space, hi=end):
        end -= 1
        length = lengths[end]
        pattern[length] = int(min(free_space // length, available[length]))
        free_space -= pattern[length] * length
    return pattern


def first_fit_decreasing(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return patterns and repeat counts equivalent to packing every piece individually by first-fit decreasing."""
    remaining, plan = +Counter(demand), []
    while remaining:
        pattern = _fill_longest_first(sorted(remaining), remaining, capacity)
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        remaining -= {length: copies * repeats for length, copies in pattern.items()}
        plan.append((pattern, repeats))
    return plan


def price_patterns(prices: np.ndarray) -> Iterator[tuple[float, Pattern]]:
    """Yield (value, pattern) for the best pattern containing each length, if its value exceeds 1, highest value first.

    ``prices[n]`` is the value of a piece of length n, up to the capacity. This is an unbounded knapsack problem.
    """
    capacity = len(prices) - 1
    gains = np.maximum(prices, 0)
    best_values = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        candidates = gains[1 : free_space + 1] + best_values[free_space - 1 :: -1]
        last_piece[free_space] = int(candidates.argmax()) + 1
        best_values[free_space] = candidates[last_piece[free_space] - 1]

    values = np.where(gains > 0, gains + best_values[::-1], 0)
    for length in np.argsort(-values, kind="stable")[
        : np.count_nonzero(values > 1 + EPSILON)
    ].tolist():
        pattern = Pattern([length])
        free_space = capacity - length
        while best_values[free_space] > 0:
            if gains[last_piece[free_space]] > 0:
                pattern[last_piece[free_space]] += 1
            free_space -= last_piece[free_space]
        yield values[length], pattern


class MasterProblem:
    """A basic solution of the linear program for the revised simplex method, with one pattern per distinct length."""

    def __init__(self, demand: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.lengths = sorted(demand)
        self.rows = {length: row for row, length in enumerate(self.lengths)}
        # Perturb the demands to avoid ties in the ratio test, so that the simplex method cannot cycle.
        perturbation = np.random.default_rng(0).random(len(demand)) / 100
        perturbed_demand = perturbation + [demand[length] for length in self.lengths]
        self.patterns = self._greedy_basis(dict(zip(self.lengths, perturbed_demand)))
        basis = np.zeros((len(demand), len(demand)))
        for position, pattern in enumerate(self.patterns):
            basis[[self.rows[length] for length in pattern], position] = list(
                pattern.values()
            )
        self.inverse = np.linalg.inv(basis)
        self.repeats, self.duals = self.inverse @ perturbed_demand, self.inverse.sum(
            axis=0
        )

    def _greedy_basis(self, remaining: dict[int, float]) -> list[Pattern]:
        """Build a greedy basis. Each pattern exhausts a length that later ones omit, ensuring linear independence."""
        lengths = list(self.lengths)
        unlimited_supply = dict.fromkeys(self.lengths, self.capacity)
        patterns = []
        while lengths:
            pattern = _fill_longest_first(lengths, unlimited_supply, self.capacity)
            repeats, exhausted = min(
                (remaining[length] / copies, length)
                for length, copies in pattern.items()
            )
            for length, copies in pattern.items():
                remaining[length] -= repeats * copies
            lengths.remove(exhausted)
            patterns.append(pattern)
        return patterns

    def prices(self) -> np.ndarray:
        """Return the dual value of every length from 0 to the capacity."""
        prices = np.zeros(self.capacity + 1)
        prices[self.lengths] = self.duals
        return prices

    def offer(self, pattern: Pattern) -> None:
        """Pivot the pattern into the basis if it reduces the number of sequences at the current dual prices."""
        rows = [self.rows[length] for length in pattern]
        copies = list(pattern.values())
        saving = self.duals[rows] @ copies - 1
        if saving <= EPSILON:
            return
        direction = self.inverse[:, rows] @ copies
        candidate_rows = np.flatnonzero(direction > EPSILON)
        leaving = candidate_rows[
            np.argmin(self.repeats[candidate_rows] / direction[candidate_rows])
        ]
        step = self.repeats[leaving] / direction[leaving]
        pivot_row = self.inverse[leaving] / direction[leaving]

        changed_rows = np.flatnonzero(np.abs(direction) > EPSILON**2)
        self.inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        self.repeats -= step * direction
        self.duals -= saving * pivot_row
        self.inverse[leaving], self.repeats[leaving], self.patterns[leaving] = (
            pivot_row,
            step,
            pattern,
        )


def generate_columns(
    demand: Mapping[int, int], capacity: int, gap: float, max_iterations: int
) -> MasterProblem:
    """Run column generation until provably within a relative ``gap`` of the optimum, for at most ``max_iterations``."""
    master = MasterProblem(demand, capacity)
    lower_bound = sum(length * count for length, count in demand.items()) / capacity
    for _ in range(max_iterations):
        candidates = list(price_patterns(master.prices()))
        n_sequences = master.repeats.sum()
        # Dividing the prices by the maximum pattern value makes them dual feasible (Farley, 1990).
        lower_bound = max(
            lower_bound, n_sequences / candidates[0][0] if candidates else n_sequences
        )
        if n_sequences <= lower_bound * (1 + gap):
            break
        for _, pattern in candidates:
            master.offer(pattern)
    return master


def plan_cutting_patterns(
    demand: Mapping[int, int],
    capacity: int,
    gap: float = 1e-3,
    max_iterations: int = 200,
) -> list[tuple[Pattern, int]]:
    """Return patterns and integer repeat counts that exactly satisfy ``demand``, a piece count for each length.

    The linear program's repeat counts are rounded down. The remaining pieces, less than one sequence for each
    distinct length, are packed by first-fit decreasing.
    """
    if not demand:
        return []
    master = generate_columns(demand, capacity, gap, max_iterations)
    remaining, plan = Counter(demand), []
    for pattern, lp_repeats in zip(master.patterns, master.repeats):
        repeats = min(
            int(lp_repeats + 0.1),
            *(remaining[length] // copies for length, copies in pattern.items()),
        )
        if repeats > 0:
            remaining.subtract(
                {length: copies * repeats for length, copies in pattern.items()}
            )
            plan.append((pattern, repeats))
    return plan + first_fit_decreasing(remaining, capacity)
