"""Test crossed random effects against direct and dense solutions, at 50,000 levels per factor, and on degenerate data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import run_definition_as_pandas, settings, get_shared_data_dir
from vitalspark.jobs.analysis import crossed_task_effects
from vitalspark.models.crossed import fit_crossed
from vitalspark.models.design import Term
from vitalspark.models.mixed import fit_mixed
from vitalspark.runtime import BROADCAST_ROWS, GROUP_ROWS

FACTORS = ("item", "person")


def simulate_crossed_data(n_people: int, n_items: int, n_rows: int) -> pd.DataFrame:
    """Simulate data with person, item and residual variances of 4, 2.25 and 1, and a dose slope of 0.5.

    Every level occurs, and the data is skewed so that one person has a third of the rows.
    """
    rng = np.random.default_rng(3)
    n_balanced = 2 * n_rows // 3
    person = np.append(
        np.arange(n_balanced) % n_people, np.zeros(n_rows - n_balanced, int)
    )
    item = rng.permutation(n_rows) % n_items
    dose = rng.normal(30, 2, n_rows)
    effects = (
        rng.normal(0, 2, n_people)[person]
        + rng.normal(0, 1.5, n_items)[item]
        + rng.normal(0, 1, n_rows)
    )
    return pd.DataFrame(
        {"person": person, "item": item, "dose": dose, "y": 1000 + 0.5 * dose + effects}
    )


def table(spark: SparkSession, frame: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(frame, preserve_index=False))


def test_salted_joins_with_invalid_rows_match_direct_fit(spark: SparkSession) -> None:
    df = table(spark, simulate_crossed_data(30, 6, 240))
    direct_fit = fit_mixed(
        df, "y", [Term("dose", "dose")], "person", crossed="item"
    ).fits[()]
    invalid_df = spark.sql(
        "VALUES (NULL, 1, 1d, 1d), (1, 1, NULL, 1d), (1, 1, 1d, double('NaN'))"
    )
    df = df.union(invalid_df).selectExpr(
        "*", "2 * dose AS twice", "0 AS level", "0 AS sums"
    )
    with settings(
        spark, {BROADCAST_ROWS: 10, GROUP_ROWS: 8, "spark.sql.shuffle.partitions": 2}
    ):
        fit = fit_crossed(df, "y", FACTORS, ["dose", "twice"], probes=6)
    assert fit.variances == pytest.approx(
        {"person": direct_fit.var_group, "item": direct_fit.var_crossed}, rel=5e-4
    )
    assert fit.var_residual == pytest.approx(direct_fit.var_residual, rel=1e-4)
    assert fit.coefficients.terms == ["intercept", "dose"]
    assert fit.coefficients.estimates == pytest.approx(
        direct_fit.coefficients.estimates, rel=1e-5
    )
    assert fit.coefficients.std_errors == pytest.approx(
        direct_fit.coefficients.std_errors, rel=2e-4
    )


def test_recovers_simulated_effects_with_50_000_levels_per_factor(
    spark: SparkSession,
) -> None:
    fit = fit_crossed(
        table(spark, simulate_crossed_data(50_000, 50_000, 450_000)),
        "y",
        FACTORS,
        ["dose"],
        probes=2,
        tolerance=5e-3,
    )
    assert fit.variances == pytest.approx({"person": 4, "item": 2.25}, rel=0.03)
    assert fit.var_residual == pytest.approx(1, rel=0.01)
    assert fit.coefficients.estimates[1] == pytest.approx(
        0.5, abs=4 * fit.coefficients.std_errors[1]
    )
    assert fit.intercepts.count() == 100_000


def test_job_converges_to_dense_reml_optimum(spark: SparkSession) -> None:
    result = crossed_task_effects(spark, get_shared_data_dir("sf0.001")).toPandas()
    segments = run_definition_as_pandas(
        "hrv_from_reports", get_shared_data_dir("sf0.001")
    ).dropna(subset="marker_name")
    segments["task"] = segments.session + ": " + segments.marker_name
    for measure in ("rmssd", "meanhr"):
        rows, fit = segments.dropna(subset=measure), result[result.measure == measure]
        factors = [
            (fit[fit.factor == name], rows[name].to_numpy()) for name in ("id", "task")
        ]
        factors = [
            (levels, 1.0 * (labels[:, None] == levels.level.to_numpy()))
            for levels, labels in factors
        ]
        random_effects_cov = sum(
            levels.var_factor.iloc[0] * design @ design.T for levels, design in factors
        )
        precision = np.linalg.inv(
            random_effects_cov + fit.var_residual.iloc[0] * np.eye(len(rows))
        )
        projection = (
            precision - np.outer(precision.sum(0), precision.sum(0)) / precision.sum()
        )
        weighted_residuals = projection @ rows[measure].to_numpy()
        assert weighted_residuals @ weighted_residuals == pytest.approx(
            np.trace(projection), rel=1e-3
        )
        for levels, design in factors:
            variance = levels.var_factor.iloc[0]
            residual_sums = weighted_residuals @ design
            gradient = (
                residual_sums @ residual_sums / np.trace(design.T @ projection @ design)
                - 1
            )
            assert abs(gradient) < 1e-3 if variance else gradient < 0
            assert levels.n_rows.tolist() == design.sum(
                0
            ).tolist() and levels.n_rows.sum() == len(rows)
            assert levels.intercept.to_numpy() == pytest.approx(
                variance * residual_sums, abs=1e-3
            )


def test_variance_estimate_can_be_exactly_zero(spark: SparkSession) -> None:
    frame = (
        simulate_crossed_data(20, 5, 600)
        .groupby(["person", "item"], as_index=False)
        .first()
    )
    frame = frame[frame.groupby("person").y.transform("size") == 5]
    frame = frame.assign(y=frame.y - frame.groupby("item").y.transform("mean"))
    fit = fit_crossed(table(spark, frame), "y", FACTORS, probes=5, tolerance=1e-2)
    assert fit.variances["item"] == 0 and fit.variances["person"] > 0


@pytest.mark.parametrize(
    ("person", "y", "kept"),
    [
        ("person", "y", "false"),
        ("person", "y", "item = 0"),
        ("item", "y", "true"),
        ("person", "7", "true"),
    ],
    ids=["no rows", "one item", "factors alike", "constant"],
)
def test_returns_none_when_variances_are_unidentifiable(
    spark: SparkSession, person: str, y: str, kept: str
) -> None:
    df = (
        table(spark, simulate_crossed_data(8, 4, 60))
        .where(kept)
        .selectExpr(f"{person} AS person", "item", f"{y} AS y")
    )
    assert fit_crossed(df, "y", FACTORS) is None
