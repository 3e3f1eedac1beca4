"""Local polynomial regression with nearest-neighbour bandwidths (Cleveland, 1979), exact for any number of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import finite
from vitalspark.operators.groups import skew_safe_left_join, named
from vitalspark.operators.series import Series, apply_per_series, row_index
from vitalspark.runtime import materialize

# Only x values weighted above this count towards the distinct values needed to determine a polynomial.
MIN_WEIGHT = 1e-9


def _explode_grid_points(df: DataFrame, points: int) -> DataFrame:
    return df.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))


def _build_grid(
    df: DataFrame, keys: Sequence[str], span: float, points: int, min_rows: int
) -> DataFrame:
    """Build evenly spaced points ``x`` per group, each with a ``bandwidth`` covering the fraction ``span`` of its rows.

    A point's k nearest rows are consecutive in sorted order, so the bandwidth is the minimum distance to the farther
    end of any run of k rows. A single sort therefore serves all grid points.
    """

    def add_index_and_stats(df: DataFrame, series: Series) -> DataFrame:
        df = series.with_totals(
            df, _n=F.count("*"), _low=F.min("_x"), _high=F.max("_x")
        )
        return series.scan(df, _place=row_index())

    indexed_df = apply_per_series(
        df.drop("_y"), Series(tuple(keys), ("_x", "_row")), add_index_and_stats
    ).filter(F.col("_n") >= min_rows)
    n_neighbours = F.greatest(F.floor(span * F.col("_n")), F.lit(1))
    endpoints_df = indexed_df.withColumn(
        "_run", F.explode(F.array("_place", F.col("_place") - n_neighbours + 1))
    )
    runs = endpoints_df.filter(
        F.col("_run").between(0, F.col("_n") - n_neighbours)
    ).groupBy(*keys, "_low", "_high", "_run")
    runs = _explode_grid_points(
        runs.agg(*named(_first=F.min("_x"), _last=F.max("_x"))), points
    )
    runs_by_point = runs.withColumn(
        "x", F.expr(f"_low + point * (_high - _low) / {points - 1}")
    ).groupBy(*keys, "point", "x")
    return runs_by_point.agg(
        F.expr("min(greatest(x - _first, _last - x)) AS bandwidth")
    )


def _evaluate_orthogonal_fit(offset: Column, n_terms: int) -> tuple[Column, Column]:
    """Return the fit from the first ``n_terms`` orthogonal polynomials, and the next one, by three-term recurrence."""
    fit = F.lit(0.0)
    prev_term = F.lit(0.0)
    term = F.lit(1.0)
    for degree in range(n_terms):
        norm, centre, coef = (
            F.col(f"_{name}{degree}") for name in ("norm", "centre", "effect")
        )
        fit, prev_term, term = (
            fit + coef * term,
            F.try_divide(term, norm),
            (offset - centre) * term - norm * prev_term,
        )
    return fit, term


def local_regression(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    span: float = 0.75,
    degree: int = 2,
    points: int = 80,
    min_rows: int = 10,
) -> DataFrame:
    """Smooth ``y`` at ``points`` evenly spaced ``x`` values per group, returning ``smooth`` and ``bandwidth``.

    At each grid point, a polynomial is fitted to the nearest ``span`` fraction of the rows using tricube weights. The
    result is null if too few distinct x values have weight. Rows with missing values are dropped, as are groups with
    fewer than ``min_rows`` rows.

    The polynomials are orthogonalised with one aggregation pass per degree. Unlike solving the normal equations, this
    is numerically stable even when a grid point is far from all rows, such as next to an outlier.
    """
    if not 0 < span <= 1 or points < 2:
        raise ValueError(
            "the span must be a share of the rows, and a curve needs two points"
        )
    samples_df = df.select(
        *keys, *named(_x=finite(x), _y=finite(y), _row=F.monotonically_increasing_id())
    )
    samples_df = materialize(samples_df.dropna(subset=["_x", "_y"]))
    grid_df = _build_grid(samples_df, keys, span, points, min_rows).withColumn(
        "_support", F.lit(float("-inf"))
    )

    offset = F.col("_offset")
    weight = F.col("_weight")
    term = F.col("_term")
    for n_terms in range(degree + 1):
        fit, next_term = _evaluate_orthogonal_fit(offset, n_terms)
        weighted_df = (
            skew_safe_left_join(
                _explode_grid_points(samples_df, points), grid_df, [*keys, "point"]
            )
            .filter(F.isnotnull("x"))
            .withColumn("_offset", F.try_divide(F.col("_x") - F.col("x"), "bandwidth"))
            .withColumn(
                "_weight", F.when(F.abs(offset) < 1, (1 - F.abs(offset) ** 3) ** 3)
            )
            .withColumns({"_term": next_term, "_y": F.col("_y") - fit})
        )
        norm = F.sum(weight * term * term)
        grid_df = weighted_df.groupBy(grid_df.drop("_support").columns).agg(
            norm.alias(f"_norm{n_terms}"),
            F.try_divide(F.sum(weight * term * term * offset), norm).alias(
                f"_centre{n_terms}"
            ),
            F.try_divide(F.sum(weight * term * F.col("_y")), norm).alias(
                f"_effect{n_terms}"
            ),
            # Each degree needs one more distinct weighted x value, so each pass finds the next larger one.
            F.min(
                F.when(
                    (weight > MIN_WEIGHT) & (F.col("_x") > F.col("_support")),
                    F.col("_x"),
                )
            ).alias("_support"),
        )
    smooth = F.when(
        F.isnotnull("_support"), _evaluate_orthogonal_fit(F.lit(0.0), degree + 1)[0]
    )
    return grid_df.select(*keys, "point", "x", "bandwidth", smooth.alias("smooth"))
