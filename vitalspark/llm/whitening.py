"""PCA whitening: transform integer vectors into uncorrelated components with unit variance.

Spark deduplicates the vectors and computes their exact sums and their covariance matrix. The driver eigendecomposes
that matrix and broadcasts the projection. Both matrices scale with the vector dimension only, not with the row count.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.batches import to_list_array
from vitalspark.llm.spectral import compute_eigenpairs
from vitalspark.llm.tables import store
from vitalspark.llm.vectors import (
    MAX_LONG,
    as_matrix,
    select_exact_dtype,
    get_max_dimension,
    apply_if_complete,
    to_nullable_longs,
    max_abs_entry,
    sum_batches,
    filter_complete_vectors,
    zero_pad,
)
from vitalspark.models.coefficients import create_small_dataframe

# Components below this explained variance ratio are too close to rounding error to be scaled reliably.
MIN_VARIANCE_SHARE = 1e-11
SAVED_MODEL_SCHEMA = (
    "n long, identity_error double, sums array<decimal(38)>, variances array<double>, explained array<double>, "
    "projection array<double>"
)


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of ``n`` vectors, stored as per-component ``sums`` of Python integers."""

    n: int
    sums: np.ndarray

    def _from_floor(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's exact offset from the floored mean, and the remainders of ``sums`` divided by ``n``."""
        matrix = as_matrix(vectors, len(self.sums))
        floored_mean = self.sums // max(self.n, 1)
        dtype = select_exact_dtype(2 * max_abs_entry(matrix, floored_mean))
        return matrix.astype(dtype) - floored_mean.astype(dtype), (
            self.sums - floored_mean * self.n
        ).astype(np.int64)

    def taken_from(self, vectors: pa.Array) -> np.ndarray:
        """Subtract the mean from the vectors without losing precision when the mean is far from the origin."""
        offsets, remainders = self._from_floor(vectors)
        return offsets.astype(float) - remainders / max(self.n, 1)

    def deviations(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's squared distance from the mean, scaled by ``n ** 2`` so that it is an integer."""
        offsets, remainders = self._from_floor(vectors)
        fits_int64 = (
            float(self.n) ** 2
            * ((np.abs(offsets.astype(float)) + 1) ** 2).sum(axis=1).max(initial=0)
            < MAX_LONG / 2
        )
        if offsets.dtype != object:
            offsets = offsets.astype(np.int64).astype(
                np.int64 if fits_int64 else object
            )
        return ((self.n * offsets - remainders) ** 2).sum(axis=1)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model.

    ``variances`` are in descending order, and ``explained`` holds the explained variance ratios. ``identity_error``
    is the measured maximum absolute difference between the whitened training data's covariance and the identity matrix.
    """

    centre: ExactMean
    variances: np.ndarray
    explained: np.ndarray
    projection: Broadcast
    identity_error: float

    def apply(self, vector: Column | str) -> Column:
        """Whiten a vector, returning a struct of its ``whitened`` components and its ``deviation``.

        The deviation is ``n ** 2`` times the squared distance from the mean. It is exact, or null if it overflows a
        long. Short or empty vectors are zero-padded. Returns null if the vector is null or contains nulls.
        """

        @F.arrow_udf("whitened array<double>, deviation long")
        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = self.centre.taken_from(vectors) @ self.projection.value
            whitened_lists = to_list_array(
                whitened.ravel(), np.full(len(vectors), whitened.shape[1])
            )
            deviations = to_nullable_longs(self.centre.deviations(vectors))
            return pa.StructArray.from_arrays(
                [whitened_lists, deviations], ["whitened", "deviation"]
            )

        return apply_if_complete(whiten, vector)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new Parquet directory so that future vectors can be projected into the same space."""
        arrays = (
            self.centre.sums,
            self.variances,
            self.explained,
            self.projection.value.ravel(),
        )
        row = self.centre.n, self.identity_error, *(array.tolist() for array in arrays)
        create_small_dataframe(spark, [row], SAVED_MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save`` and broadcast its projection matrix."""
        row = spark.read.parquet(path).first()
        mean = ExactMean(row.n, np.array(list(map(int, row.sums)), object))
        projection = spark.sparkContext.broadcast(
            np.reshape(row.projection, (len(row.sums), len(row.variances)))
        )
        return cls(
            mean,
            np.array(row.variances),
            np.array(row.explained),
            projection,
            row.identity_error,
        )


def _compute_exact_mean(distinct_df: DataFrame, dimension: int) -> ExactMean:
    def compute_count_and_sums(vectors: pa.Array) -> np.ndarray:
        matrix = as_matrix(vectors, dimension)
        dtype = np.int64 if len(matrix) * max_abs_entry(matrix) <= MAX_LONG else object
        return np.append(len(matrix), matrix.sum(axis=0, dtype=dtype))

    totals = sum_batches(
        distinct_df, compute_count_and_sums, (1 + dimension,), exact=True
    )
    return ExactMean(totals[0], totals[1:])


def _compute_covariance(
    distinct_df: DataFrame,
    centre_func: Callable[[pa.Array], np.ndarray],
    n: int,
    dimension: int,
) -> np.ndarray:
    def compute_gram_matrix(vectors: pa.Array) -> np.ndarray:
        centred = centre_func(vectors)
        return centred.T @ centred

    return sum_batches(
        distinct_df, compute_gram_matrix, (dimension, dimension), exact=False
    ) / max(n, 1)


def fit_whitening(df: DataFrame, n_components: int | None = None) -> Whitening:
    """Fit a whitening model to the ``vector`` column of longs, keeping the top ``n_components`` (all by default).

    Vectors are deduplicated so that duplicates cannot bias the fit, and the covariance is divided by the distinct
    count. Zero-variance components cannot be scaled and are dropped: rank-deficient data produces fewer components,
    and a single vector or empty input produces none. Components with equal variance use an arbitrary orthonormal basis.

    Vectors that are null or contain nulls are skipped. Shorter vectors, including empty ones, are zero-padded to the
    maximum length. Other columns are ignored.
    """
    df = filter_complete_vectors(df.select("vector"))
    dimension = get_max_dimension(df)
    distinct_df = store(
        df.select(zero_pad("vector", dimension).alias("vector")).distinct()
    ).df
    mean = _compute_exact_mean(distinct_df, dimension)
    covariance = _compute_covariance(distinct_df, mean.taken_from, mean.n, dimension)

    variances, eigenvectors = compute_eigenpairs(covariance, n_components)
    variances = variances[variances > MIN_VARIANCE_SHARE * np.trace(covariance)]
    projection = df.sparkSession.sparkContext.broadcast(
        eigenvectors[:, : len(variances)] / np.sqrt(variances)
    )
    identity = np.eye(len(variances))
    whitened_covariance = _compute_covariance(
        distinct_df,
        lambda vectors: mean.taken_from(vectors) @ projection.value,
        mean.n,
        len(identity),
    )
    identity_error = float(np.abs(whitened_covariance - identity).max(initial=0))
    return Whitening(
        mean, variances, variances / np.trace(covariance), projection, identity_error
    )
