"""Tests for local regression (LOESS) and Kendall's tau against brute-force reference implementations."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import fit_loess
from tests.support import assert_same_rows
from vitalspark.models.concordance import kendall_matrix
from vitalspark.models.smoothing import local_regression


def table(spark: SparkSession, **columns: np.ndarray | list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def test_loess_matches_reference_with_ties_outlier_and_missing_values(
    either: SparkSession,
) -> None:
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.normal(size=200).round(1), np.zeros(100), [40.0]])
    y = np.sin(x) + rng.normal(size=len(x))
    df = table(either, a=[*x, np.nan, None, 1.0], b=[*y, 1.0, 1.0, np.inf])
    assert_same_rows(
        local_regression(df, [], "a", "b"), fit_loess(x, y), tolerance=1e-7
    )


def test_loess_recovers_quadratic_and_gives_no_fit_for_insufficient_data(
    spark: SparkSession,
) -> None:
    groups = {
        "parabola": range(40),
        "two places": [0, 1] * 10,
        "one place": [1.0] * 12,
        "few": range(9),
    }
    x = np.concatenate(list(groups.values()))
    df = table(
        spark,
        group=[name for name in groups for _ in groups[name]],
        a=x,
        b=3 - 2 * x + x * x / 2,
    )
    curves = dict(
        iter(local_regression(df, ["group"], "a", "b").toPandas().groupby("group"))
    )
    x_grid = curves["parabola"]["x"]
    assert (
        np.allclose(curves["parabola"]["smooth"], 3 - 2 * x_grid + x_grid * x_grid / 2)
        and "few" not in curves
    )
    assert [
        curves[name]["smooth"].isna().sum() for name in ("two places", "one place")
    ] == [80, 80]


def compute_concordance_signs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.triu(np.sign(np.subtract.outer(x, x)) * np.sign(np.subtract.outer(y, y)))


def test_kendall_pair_counts_match_brute_force(either: SparkSession) -> None:
    rng = np.random.default_rng(1)
    continuous = rng.normal(size=700)
    tied = np.where(
        np.arange(700) % 3, (continuous + rng.normal(size=700)).round(1), -0.0
    )
    columns = {
        "fine": continuous,
        "coarse": tied,
        "gaps": np.where(continuous > 1, np.nan, -np.exp(continuous)),
        "flat": np.ones(700),
    }
    results = {
        row[:2]: row
        for row in kendall_matrix(table(either, **columns), list(columns)).collect()
    }
    for (x, y), result in results.items():
        signs = compute_concordance_signs(columns[x], columns[y])
        assert result[2:5] == (
            np.isfinite(columns[x] + columns[y]).sum(),
            (signs > 0).sum(),
            (signs < 0).sum(),
        )
    assert (
        len(results) == 6
        and results["fine", "gaps"].tau == -1
        and results["fine", "flat"][5:] == (None, None, None)
    )


def test_kendall_variance_matches_permutation_distribution(spark: SparkSession) -> None:
    x = np.array([1.0, 1, 1, 2, 3, 3, 4])
    y = np.array([1.0, 2, 2, 2, 2, 5, 5])
    scores = [
        compute_concordance_signs(x, np.array(permutation)).sum()
        for permutation in permutations(y)
    ]
    df = table(spark, x=x, y=y, two=[1.0, *[None] * 5, 0.0])
    results = {row[:2]: row for row in kendall_matrix(df, df.columns).collect()}
    assert results["x", "y"].z == pytest.approx(scores[0] / np.std(scores))
    assert results["x", "two"][2:] == pytest.approx((2, 0, 1, -1, -1, 0.3173105))
