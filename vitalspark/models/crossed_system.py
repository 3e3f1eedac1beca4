"""Conjugate gradient solver for two crossed random intercepts, operating on per-level DataFrames.

Let H be the row covariance matrix divided by the residual variance, and N the matrix of row counts per pair of levels.
For a column with per-level sums s and t, the per-level sums x and y of inv(H) times that column satisfy

    (1 + a*n) x + b*N y = s        a*N'x + (1 + b*n) y = t

where a and b are the factors' variance ratios and n is a level's row count. The first equation is solved directly for
x, and the second iteratively with one reduction per iteration (Chronopoulos and Gear, 1989). Multiplying by N takes a
join and an aggregation. All right-hand sides are solved together, stored as elements of array columns.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vitalspark.operators.groups import skew_safe_left_join, named
from vitalspark.runtime import (
    BROADCAST_ROWS,
    GROUP_ROWS,
    materialize,
    materialize_large,
    get_row_limit,
)

MAX_ITERATIONS = 500
# The solver converges when each squared residual norm is at most REDUCTION times its initial value, or ROUNDING times
# the squared norm of its right-hand side.
REDUCTION, ROUNDING = 1e-4, 1e-16
# Number of array elements that count as one row towards the broadcast limit.
BROADCAST_VALUES_PER_ROW = 8


def totals(template: str, width: int) -> Column:
    """Return an array of sums of a SQL expression, substituting each index in ``range(width)`` for ``{k}``."""
    sums = ", ".join(f"sum({template.format(k=k)})" for k in range(width))
    return F.expr(f"array({sums})")


def _add_scaled(base: Column | str, weights: np.ndarray, other: str) -> Column:
    scaled = F.zip_with(F.lit(weights), other, lambda weight, value: weight * value)
    return F.zip_with(base, scaled, lambda left, right: left + right)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


@dataclass(frozen=True)
class Factor:
    """A factor's ``levels`` (level, n, sums, salts), and its ``links`` (level, other, n) to the other factor."""

    levels: DataFrame
    links: DataFrame
    width: int
    is_small: bool

    @classmethod
    def of(
        cls, cells: DataFrame, level_col: str, other_col: str, n_levels: int, width: int
    ) -> "Factor":
        """Build a factor from ``cells``, which has one row per pair of levels with its row count ``n`` and ``sums``."""
        cells = cells.select(
            F.col(level_col).alias("level"),
            F.col(other_col).alias("other"),
            "n",
            "sums",
        )
        n_salts = F.ceil(F.count("*") / get_row_limit(cells, GROUP_ROWS))
        levels = cells.groupBy("level").agg(
            *named(n=F.sum("n"), sums=totals("sums[{k}]", width), salts=n_salts)
        )
        levels = materialize(levels)
        links = cells.drop("sums")
        if (
            n_levels * width
            > get_row_limit(cells, BROADCAST_ROWS) * BROADCAST_VALUES_PER_ROW
        ):
            links = skew_safe_left_join(
                links, levels.filter("salts > 1").select("level", "salts"), ["level"]
            )
            links = links.withColumn(
                "salt", F.expr("pmod(xxhash64(other), coalesce(salts, 1))")
            ).drop("salts")
            return cls(levels, materialize_large(links), width, False)
        # Sort links by destination level so each iteration shuffles one vector per destination instead of one per link.
        return cls(
            levels, materialize_large(links.orderBy("other", "level")), width, True
        )

    def send(self, state: DataFrame, vector: Column) -> DataFrame:
        """Sum this factor's vectors, weighted by row count, into ``received`` for each level of the other factor."""
        vectors = state.select("level", "salts", vector.alias("sent"))
        if self.is_small:
            joined = self.links.join(F.broadcast(vectors), "level")
        else:
            salted = vectors.withColumn(
                "salt", F.expr("explode(sequence(0L, salts - 1))")
            )
            joined = self.links.join(salted.hint("merge"), ["level", "salt"])
        return joined.groupBy(F.col("other").alias("level")).agg(
            totals("n * sent[{k}]", self.width).alias("received")
        )

    def receive(self, state: DataFrame, received: DataFrame) -> DataFrame:
        """Join this factor's per-level state with the sums from the other factor's ``send``."""
        return received.join(
            state.hint("broadcast" if self.is_small else "merge"), "level"
        )


@dataclass(frozen=True)
class CrossedSystem:
    """The linear system for one pair of variance ``ratios``, ordered as (``absorbed``, ``iterated``)."""

    absorbed: Factor
    iterated: Factor
    ratios: np.ndarray

    def _diagonal(self, factor_index: int) -> Column:
        return 1 + float(self.ratios[factor_index]) * F.col("n")

    def _all(self, value: float) -> np.ndarray:
        return np.full(self.iterated.width, float(value))

    def _absorb(self, state: DataFrame, vector: Column, rhs: Column) -> DataFrame:
        """Solve the first equation for ``x``, given a vector for each level of the iterated factor."""
        levels = self.absorbed.receive(
            self.absorbed.levels, self.iterated.send(state, vector)
        )
        adjusted_rhs = _add_scaled(rhs, self._all(-self.ratios[1]), "received")
        return levels.withColumn(
            "x", F.transform(adjusted_rhs, lambda value: value / self._diagonal(0))
        )

    def _round_trip(self, state: DataFrame, vector: Column, rhs: Column) -> DataFrame:
        absorbed = self._absorb(state, vector, rhs)
        return self.iterated.receive(state, self.absorbed.send(absorbed, F.col("x")))

    def _start(self, previous: DataFrame) -> DataFrame:
        """Warm-start from a previous solution by rescaling it to the current diagonal and computing its residual."""
        rescaled = F.transform(
            "x", lambda value: value * F.col("diagonal") / self._diagonal(1)
        )
        state = previous.select(
            *self.iterated.levels.columns,
            *named(x=rescaled, diagonal=self._diagonal(1)),
        )
        diagonal_residual = F.expr(
            "zip_with(sums, x, (total, value) -> total - diagonal * value)"
        )
        residual = _add_scaled(
            diagonal_residual, self._all(-self.ratios[0]), "received"
        )
        state = self._round_trip(state, F.col("x"), F.col("sums"))
        return materialize(state.withColumn("residual", residual).drop("received"))

    def _iterate(self, state: DataFrame) -> DataFrame:
        width, zeros = self.iterated.width, self._all(0)
        # With system matrix A, residual r, Jacobi-preconditioned residual z and search direction p:
        # "image" is Az, "pull" is Ap, "size" is r'z (gamma) and "bend" is z'Az (delta).
        z = F.expr("transform(residual, value -> value / diagonal)")
        matvec = _add_scaled("residual", self._all(self.ratios[0]), "received")
        inner_products = named(
            size=totals("residual[{k}] * residual[{k}] / diagonal", width),
            bend=totals("residual[{k}] * image[{k}] / diagonal", width),
            scale=totals("sums[{k}] * sums[{k}] / diagonal", width),
        )
        state = state.withColumns({"direction": F.lit(zeros), "pull": F.lit(zeros)})
        threshold, last_gamma, alpha = None, zeros, zeros
        for _ in range(MAX_ITERATIONS):
            observation = Observation()
            state = (
                self._round_trip(state, z, F.lit(zeros))
                .withColumn("image", matvec)
                .drop("received")
            )
            state = materialize(state.observe(observation, *inner_products))
            gamma, delta, rhs_norm_sq = (
                np.array(observation.get[name]) for name in ("size", "bend", "scale")
            )
            threshold = (
                np.maximum(REDUCTION * gamma, ROUNDING * rhs_norm_sq)
                if threshold is None
                else threshold
            )
            beta = _safe_divide(gamma, last_gamma)
            last_gamma = gamma
            alpha = _safe_divide(gamma, delta - beta * _safe_divide(gamma, alpha))
            directions = {
                "direction": _add_scaled(z, beta, "direction"),
                "pull": _add_scaled("image", beta, "pull"),
            }
            updates = {
                "x": _add_scaled("x", alpha, "direction"),
                "residual": _add_scaled("residual", -alpha, "pull"),
            }
            state = state.withColumns(directions).withColumns(updates).drop("image")
            if (gamma <= threshold).all() or not self.ratios.all():
                return state
        raise ArithmeticError(
            f"the crossed equations did not settle in {MAX_ITERATIONS} passes"
        )

    def solve(self, previous: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """Return the levels of both factors with their solution ``x``, ``diagonal`` and remaining ``residual``.

        Warm-starts from the iterated factor's ``previous`` solution, which may be None when both ratios are 0.
        """
        zeros = F.lit(self._all(0))
        if self.ratios.any():
            state = self._iterate(self._start(previous))
        else:
            state = self.iterated.levels.withColumns(
                {"x": F.col("sums"), "diagonal": F.lit(1.0), "residual": zeros}
            )
        absorbed = self._absorb(state, F.col("x"), F.col("sums"))
        return (
            absorbed.withColumns({"diagonal": self._diagonal(0), "residual": zeros}),
            state,
        )
