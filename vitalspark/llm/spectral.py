"""Eigendecomposition of a symmetric matrix by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of ``A - shift`` has eigenvalue 1 for each eigenvalue of A above the shift and -1 for each one below,
so it yields the projector onto an invariant subspace. A is split recursively into that subspace and its complement.
"""

import math
from collections.abc import Iterator

import numpy as np

EPSILON = float(np.finfo(float).eps)
# Up to this weight a Halley step is well conditioned and needs no QR factorisation.
MAX_CHOLESKY_WEIGHT = 100
# Maximum off-diagonal residual of a split, in multiples of machine epsilon times the norm of the full matrix.
ROUNDING_TOLERANCE_FACTOR = 20
MAX_SHIFT_ATTEMPTS = 50


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights a, b and c for which ``x (a + b x^2) / (1 + c x^2)`` maps ``[lower_bound, 1]`` closest to 1."""
    gamma = math.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = math.sqrt(1 + gamma)
    a = root + math.sqrt(2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    All singular values converge to 1 within six iterations, except those lost to rounding error.
    """
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    identity = np.eye(len(matrix))
    while 1 - lower_bound > 4 * EPSILON:
        a, b, c = _halley_weights(lower_bound)
        if c > MAX_CHOLESKY_WEIGHT:
            q_upper, q_lower = np.split(
                np.linalg.qr(np.vstack([math.sqrt(c) * factor, identity])).Q, 2
            )
            damped = q_upper @ q_lower.T / math.sqrt(c)
        else:
            damped = np.linalg.solve(identity + c * factor.T @ factor, factor.T).T
        factor = b / c * factor + (a - b / c) * damped
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _eigenvalue_mean_and_std(matrix: np.ndarray) -> tuple[float, float]:
    """Return the mean and standard deviation of the eigenvalues."""
    mean = np.trace(matrix) / len(matrix)
    return mean, np.linalg.norm(matrix - mean * np.eye(len(matrix))) / math.sqrt(
        len(matrix)
    )


def _iter_candidate_shifts(
    matrix: np.ndarray, rng: np.random.Generator
) -> Iterator[float]:
    """Yield the diagonal's median, which tends to bisect the spectrum, then random shifts in case it is an eigenvalue."""
    mean, std = _eigenvalue_mean_and_std(matrix)
    yield np.median(np.diag(matrix))
    yield from mean + std / math.sqrt(len(matrix)) * rng.uniform(
        -0.5, 0.5, MAX_SHIFT_ATTEMPTS
    )


def _split_invariant_subspaces(
    matrix: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift that splits the spectrum."""
    identity = np.eye(len(matrix))
    for shift in _iter_candidate_shifts(matrix, rng):
        sign = polar_factor(matrix - shift * identity)
        projector = (sign + sign.T) / 4 + identity / 2
        rank = round(np.trace(projector))
        if 0 < rank < len(matrix):
            initial_basis = np.linalg.qr(
                projector @ rng.normal(size=(len(matrix), rank))
            ).Q
            upper_basis, lower_basis = np.split(
                np.linalg.qr(projector @ initial_basis, "complete").Q, [rank], axis=1
            )
            if (
                np.linalg.norm(
                    lower_basis.T @ (matrix - shift * identity) @ upper_basis
                )
                <= tolerance
            ):
                return [upper_basis, lower_basis]
    raise np.linalg.LinAlgError("no shift divides the spectrum")


def compute_eigenpairs(
    matrix: np.ndarray, count: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues (default all) in descending order, and unit eigenvectors as columns.

    Subspaces of smaller eigenvalues are never split. Each eigenvector's largest-magnitude entry is positive, and
    repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    count = len(matrix) if count is None else min(count, len(matrix))
    tolerance = ROUNDING_TOLERANCE_FACTOR * EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    eigenvalues = []
    eigenvectors = []
    stack = [(matrix, np.eye(len(matrix)))]
    while len(eigenvalues) < count:
        block, basis = stack.pop()
        mean, std = _eigenvalue_mean_and_std(block := (block + block.T) / 2)
        if std <= tolerance:
            eigenvalues += [mean] * len(block)
            eigenvectors += [
                vector * np.sign(vector[np.abs(vector).argmax()]) for vector in basis.T
            ]
        else:
            subspaces = reversed(_split_invariant_subspaces(block, tolerance, rng))
            stack += [
                (subspace.T @ block @ subspace, basis @ subspace)
                for subspace in subspaces
            ]
    return (
        np.array(eigenvalues[:count]),
        np.reshape(eigenvectors[:count], (count, len(matrix))).T,
    )
