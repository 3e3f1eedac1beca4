"""Cross-product (Gram) matrices, the sufficient statistics for linear models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A column is collinear with others if they leave less than this fraction of its sum of squares unexplained.
COLLINEARITY_TOLERANCE = 1e-11


def cross_products(
    df: DataFrame, columns: Sequence[Column], group_by: Sequence[str] = ()
) -> dict[tuple, np.ndarray]:
    """Compute the Gram matrix ``X'X`` of ``columns`` per group in one pass. ``group_by`` must have low cardinality."""
    upper_indices = np.triu_indices(len(columns))
    design_df = df.select(
        *group_by,
        *(
            column.cast("double").alias(f"_x{index}")
            for index, column in enumerate(columns)
        ),
    )
    sums_sql = ", ".join(
        f"coalesce(sum(_x{row} * _x{col}), 0d)"
        for row, col in zip(*upper_indices, strict=True)
    )
    matrices = {}
    for *key, upper_values in (
        design_df.groupBy(*group_by)
        .agg(F.expr(f"array({sums_sql})").alias("_cells"))
        .collect()
    ):
        matrix = matrices[tuple(key)] = np.zeros((len(columns), len(columns)))
        matrix[upper_indices] = matrix.T[upper_indices] = upper_values
    return matrices


def select_independent_columns(
    gram: np.ndarray, candidates: Sequence[int]
) -> list[int]:
    """Select candidate columns left to right, skipping any that are zero or collinear with those already selected."""
    submatrix = gram[np.ix_(candidates, candidates)]
    selected = []
    cholesky = np.zeros_like(submatrix)
    for index, column in enumerate(candidates):
        residual = (
            submatrix[index, index:]
            - cholesky[: len(selected), index] @ cholesky[: len(selected), index:]
        )
        if residual[0] > COLLINEARITY_TOLERANCE * submatrix[index, index]:
            cholesky[len(selected), index:] = residual / np.sqrt(residual[0])
            selected.append(column)
    return selected


def dot(columns: Sequence[Column], weights: np.ndarray) -> Column:
    """Return the weighted sum of the columns."""
    return sum(
        (
            column * float(weight)
            for column, weight in zip(columns, weights, strict=True)
        ),
        F.lit(0.0),
    )
