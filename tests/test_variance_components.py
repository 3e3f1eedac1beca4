"""Tests for variance components: closed forms (up to 50,000 levels), parity with fit_mixed, and degenerate designs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitalspark.models.mixed import fit_mixed
from vitalspark.models.variance_components import fit_variance_components
from vitalspark.plans.inference import estimate_pair_variances

FACTORS = {"pair": [], "id": ["role"], "occasion": ["task"]}


def simulate_nested_data(
    n_pairs: int, n_tasks: int, std_devs: tuple = (3, 2, 1.5, 1)
) -> np.ndarray:
    """Return an array of simulated values indexed by (pair, role, task)."""
    rng = np.random.default_rng(1)
    shapes = [(1, 1), (2, 1), (1, n_tasks), (2, n_tasks)]
    return np.arange(n_tasks) + sum(
        rng.normal(0, sd, (n_pairs, *shape)) for sd, shape in zip(std_devs, shapes)
    )


def table(spark: SparkSession, values: np.ndarray) -> DataFrame:
    columns = [*np.indices(values.shape).reshape(3, -1), values.ravel()]
    return spark.createDataFrame(pa.table(columns, ["pair", "role", "task", "y"]))


def fits(df: DataFrame) -> list[Row]:
    return fit_variance_components(df, "y", FACTORS, "pair", means=["task"]).collect()


@pytest.mark.parametrize("n_pairs", [12, 25_000])
def test_balanced_design_matches_closed_form(spark: SparkSession, n_pairs: int) -> None:
    values = 1e6 + simulate_nested_data(n_pairs, 3)
    centred = values - values.mean(axis=(0, 1))
    pair_means, subject_means, occasion_means = (
        centred.mean(axis=axes, keepdims=True) for axes in [(1, 2), 2, 1]
    )
    var_residual = np.sum(
        (centred - subject_means - occasion_means + pair_means) ** 2
    ) / (2 * n_pairs)
    var_subject = np.sum((subject_means - pair_means) ** 2) / n_pairs - var_residual / 3
    var_occasion = (
        np.sum((occasion_means - pair_means) ** 2) / (2 * n_pairs - 2)
        - var_residual / 2
    )
    var_pair = (
        np.sum(pair_means**2) / (n_pairs - 1)
        - var_subject / 2
        - var_occasion / 3
        - var_residual / 6
    )
    (fit,) = fits(table(spark, values))
    assert fit[:5] == (6 * n_pairs, 6 * n_pairs, n_pairs, 2 * n_pairs, 3 * n_pairs)
    assert fit[5:] == pytest.approx(
        (var_pair, var_subject, var_occasion, var_residual), rel=1e-6
    )


def test_single_unbalanced_block_with_replicates_matches_crossed_mixed_model(
    either: SparkSession,
) -> None:
    df = table(either, simulate_nested_data(5, 6)).selectExpr(
        "2 * pair + role AS id", "task", "y"
    )
    df = df.filter("hash(id, task) % 4 <> 0")
    hot_key_df = either.range(300).selectExpr(
        "0 AS person", "1 AS task", "sin(id) AS y"
    )
    df = df.union(hot_key_df).withColumn("study", F.lit(1))
    (fit,) = fit_variance_components(
        df, "y", {"id": ["id"], "task": ["task"]}, "study"
    ).collect()
    mixed_fit = fit_mixed(df, "y", [], "id", crossed="task").fits[()]
    assert fit[-3:] == pytest.approx(
        (mixed_fit.var_group, mixed_fit.var_crossed, mixed_fit.var_residual), rel=1e-5
    )


def test_variance_estimate_can_be_exactly_zero(spark: SparkSession) -> None:
    values = simulate_nested_data(30, 4)
    (fit,) = fits(table(spark, values - values.mean(axis=(1, 2), keepdims=True)))
    assert fit.var_pair == 0 and min(fit.var_id, fit.var_occasion, fit.var_residual) > 0


@pytest.mark.parametrize(
    ("deviations", "kept"),
    [
        ((3, 2, 1, 1), "false"),
        ((3, 2, 1, 1), "pair = 0"),
        ((3, 2, 1, 1), "role = 0"),
        ((3, 2, 1, 1), "task = 0"),
    ]
    + [((3, 2, 1, 0), "true"), ((0, 0, 0, 0), "true")],
    ids=["no rows", "one pair", "no partners", "one task", "no residual", "constant"],
)
def test_unidentifiable_variances_return_no_fit(
    spark: SparkSession, deviations: tuple, kept: str
) -> None:
    assert fits(table(spark, simulate_nested_data(8, 4, deviations)).filter(kept)) == []


def test_pairs_without_shared_occasions_return_no_rows(spark: SparkSession) -> None:
    summary_df = table(spark, simulate_nested_data(8, 4)).selectExpr(
        "concat(pair, if(role = 0, 'S', 'M')) AS id",
        "string(role) AS session",
        "string(task % 2) AS marker_name",
        "y AS rmssd",
        "y AS meanhr",
    )
    assert estimate_pair_variances(summary_df).collect() == []
