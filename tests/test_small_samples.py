"""Tests for Satterthwaite degrees of freedom, using designs with exact ANOVA solutions."""

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.brute_force import t_critical_value, t_tail
from vitalspark.functions.distributions import t_critical, t_p_value
from vitalspark.models import reml
from vitalspark.models.coefficients import (
    Coefficients,
    build_coefficient_table,
    create_small_dataframe,
)
from vitalspark.models.design import Term
from vitalspark.models.mixed import fit_mixed
from vitalspark.models.satterthwaite import degrees_of_freedom

RNG = np.random.default_rng(5)
# Nine subjects (rows) by five trials (columns).
BALANCED_DATA = (
    70 + RNG.normal(0, 4, (9, 1)) + RNG.normal(0, 3, (1, 5)) + RNG.normal(0, 1, (9, 5))
)


def trials(spark: SparkSession, values: np.ndarray) -> DataFrame:
    rows = [
        (str(subject), trial, subject % 4 * 1.5, float(y))
        for (subject, trial), y in np.ndenumerate(values)
    ]
    return create_small_dataframe(
        spark, rows, "id string, trial int, age double, y double"
    )


def test_between_and_within_subject_effects_use_separate_error_strata(
    spark: SparkSession,
) -> None:
    terms = [Term("age", "age"), Term("trial_{}", factors=("trial",))]
    fit = fit_mixed(trials(spark, BALANCED_DATA), "y", terms, "id").fits[()]
    assert fit.degrees_of_freedom()[1:] == pytest.approx(
        [9 - 2, *[8 * 4] * 4], abs=1e-9
    )


def test_two_trial_design_matches_paired_t_test(spark: SparkSession) -> None:
    fit = fit_mixed(
        trials(spark, BALANCED_DATA[:, :2]),
        "y",
        [Term("trial_{}", factors=("trial",))],
        "id",
    ).fits[()]
    trial_effect = build_coefficient_table(
        spark, [], {(): fit.small_sample_coefficients()}, with_df=True
    ).collect()[1]
    diffs = BALANCED_DATA[:, 1] - BALANCED_DATA[:, 0]
    std_error = diffs.std(ddof=1) / 3
    expected = (
        8,
        t_tail(diffs.mean() / std_error, 8),
        diffs.mean() + t_critical_value(8) * std_error,
    )
    assert (
        trial_effect.df,
        trial_effect.p_value,
        trial_effect.ci_high,
    ) == pytest.approx(expected, abs=1e-6)


def test_crossed_model_intercept_dof_combines_three_mean_squares(
    spark: SparkSession,
) -> None:
    ms_residual = (
        np.sum(
            (
                BALANCED_DATA
                - BALANCED_DATA.mean(0)
                - BALANCED_DATA.mean(1, keepdims=True)
                + BALANCED_DATA.mean()
            )
            ** 2
        )
        / 32
    )
    ms_subject = 5 * BALANCED_DATA.mean(1).var(ddof=1)
    ms_trial = 9 * BALANCED_DATA.mean(0).var(ddof=1)
    expected = (ms_subject + ms_trial - ms_residual) ** 2 / (
        ms_subject**2 / 8 + ms_trial**2 / 4 + ms_residual**2 / 32
    )
    fit = fit_mixed(trials(spark, BALANCED_DATA), "y", [], "id", crossed="trial").fits[
        ()
    ]
    assert fit.degrees_of_freedom() == pytest.approx([expected], abs=1e-9)


def test_zero_group_variance_gives_ols_residual_dof(spark: SparkSession) -> None:
    fit = fit_mixed(
        trials(spark, np.array([(1, 9), (2, 8), (4, 6)])), "y", [], "id"
    ).fits[()]
    assert fit.degrees_of_freedom() == pytest.approx([5])


def test_flat_likelihood_gives_null_dof_p_value_and_interval(
    spark: SparkSession,
) -> None:
    # With two subjects (three rows each) and a fixed effect confounded with subject, their variance is unidentifiable.
    data = np.column_stack([np.ones(6), np.repeat([0, 1], 3), [1, 2, 4, 7, 7, 9]])
    group_sums, (row, col) = data.reshape(2, 3, 3).sum(axis=1), np.triu_indices(3)
    cross_products = np.concatenate(
        [(data.T @ data)[row, col], (group_sums.T @ group_sums)[row, col]]
    )
    scatter = reml.Scatter(
        np.repeat([0, 3], len(row)), np.tile(row, 2), np.tile(col, 2), cross_products, 3
    )
    arbitrary_optimum = reml.Optimum(
        np.ones(2), np.eye(2), var_group=2.0, var_crossed=None, var_residual=1.0
    )
    dof = degrees_of_freedom(scatter, [], [0, 1], 2, arbitrary_optimum, np.eye(2))
    coefficients = Coefficients("ab", np.ones(2), np.ones(2), dof)
    assert build_coefficient_table(
        spark, [], {(): coefficients}, with_df=True
    ).first() == ("a", 1, 1, 1, None, None, None, None)


def test_t_critical_is_accurate_below_one_dof(spark: SparkSession) -> None:
    dof = F.col("df")
    p_values_df = create_small_dataframe(
        spark, [(0.1,), (0.6,), (1.5,)], "df double"
    ).select(t_p_value(t_critical(dof), dof))
    assert [row[0] for row in p_values_df.collect()] == pytest.approx([0.05] * 3)
