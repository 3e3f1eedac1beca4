"""Test term F-tests, marginal means and pairwise differences on designs with an exact ANOVA solution."""

import math

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.brute_force import f_tail
from vitalspark.functions.distributions import f_p_value
from vitalspark.models.coefficients import holm_adjust, create_small_dataframe
from vitalspark.models.design import Term
from vitalspark.models.hypotheses import FixedEffects, joint_degrees_of_freedom
from vitalspark.models.mixed import fit_mixed

ARM = Term("arm_{}", factors=("arm",))
TRIAL = Term("trial_{}", factors=("trial",))
INTERACTION_TERM = Term("arm_{}:trial_{}", factors=("arm", "trial"))

RNG = np.random.default_rng(8)
# Three arms of six participants, each measured in four trials.
SPLIT_PLOT_DATA = (
    60
    + RNG.normal(0, 1, (3, 1, 4))
    + RNG.normal(0, 5, (3, 6, 1))
    + RNG.normal(0, 1, (3, 6, 4))
)


def fit_fixed_effects(
    spark: SparkSession, data: np.ndarray, terms: list[Term], row_filter: str = "true"
) -> FixedEffects:
    rows = [
        (f"{arm}/{person}", arm, person, trial, float(y))
        for (arm, person, trial), y in np.ndenumerate(data)
    ]
    df = create_small_dataframe(
        spark, rows, "id string, arm int, person int, trial int, y double"
    ).filter(row_filter)
    return (
        fit_mixed(
            df.withColumn("is_last", F.expr("double(trial = 3)")), "y", terms, "id"
        )
        .fits[()]
        .fixed_effects
    )


@pytest.fixture(scope="module")
def split_plot(spark: SparkSession) -> FixedEffects:
    return fit_fixed_effects(spark, SPLIT_PLOT_DATA, [ARM, TRIAL, INTERACTION_TERM])


def compute_mean_squares() -> dict[str, float]:
    axes = [None, (1, 2), 2, (0, 1), 1]
    grand, arm, person, trial, cell = (
        SPLIT_PLOT_DATA.mean(axis, keepdims=True) + 0 * SPLIT_PLOT_DATA for axis in axes
    )
    strata = {
        "arm": (arm - grand, 2),
        "person": (person - arm, 15),
        "trial": (trial - grand, 3),
        "both": (cell - arm - trial + grand, 6),
        "noise": (SPLIT_PLOT_DATA - cell - person + arm, 45),
    }
    return {
        name: (deviations**2).sum() / dof for name, (deviations, dof) in strata.items()
    }


def test_term_tests_match_split_plot_anova(split_plot: FixedEffects) -> None:
    mean_squares = compute_mean_squares()
    assert {test.effect: test[1:] for test in split_plot.term_tests()} == {
        "arm": pytest.approx((2, 15, mean_squares["arm"] / mean_squares["person"])),
        "trial": pytest.approx((3, 45, mean_squares["trial"] / mean_squares["noise"])),
        "arm:trial": pytest.approx(
            (6, 45, mean_squares["both"] / mean_squares["noise"])
        ),
    }


def test_balanced_cell_means_pool_variance_from_both_strata(
    split_plot: FixedEffects,
) -> None:
    means = split_plot.marginal_means(INTERACTION_TERM)
    mean_squares = compute_mean_squares()
    pooled = mean_squares["person"] + 3 * mean_squares["noise"]
    assert means.terms == [
        f"arm_{arm}:trial_{trial}" for trial in range(4) for arm in range(3)
    ]
    assert means.estimates == pytest.approx(SPLIT_PLOT_DATA.mean(axis=1).T.ravel())
    assert means.std_errors == pytest.approx(math.sqrt(pooled / 24))
    assert means.dof == pytest.approx(
        pooled**2
        / (mean_squares["person"] ** 2 / 15 + (3 * mean_squares["noise"]) ** 2 / 45)
    )


def test_within_subject_difference_uses_only_residual_variance(
    split_plot: FixedEffects,
) -> None:
    actual = split_plot.differences(INTERACTION_TERM)
    index = actual.terms.index("arm_1:trial_3 - arm_1:trial_2")
    expected = (
        np.mean(SPLIT_PLOT_DATA[1, :, 3] - SPLIT_PLOT_DATA[1, :, 2]),
        math.sqrt(compute_mean_squares()["noise"] / 3),
        45,
    )
    assert len(actual.terms) == 66
    assert (
        actual.estimates[index],
        actual.std_errors[index],
        actual.dof[index],
    ) == pytest.approx(expected)


def test_statistics_with_empty_cell_are_invariant_to_reference_level(
    spark: SparkSession,
) -> None:
    forward = fit_fixed_effects(
        spark,
        SPLIT_PLOT_DATA,
        [ARM, TRIAL, INTERACTION_TERM],
        "arm + trial > 0 AND person + trial < 7",
    )
    backward = fit_fixed_effects(
        spark,
        SPLIT_PLOT_DATA[::-1, :, ::-1],
        [TRIAL, ARM, INTERACTION_TERM],
        "arm + trial < 5 AND person - trial < 4",
    )
    for left, right in zip(
        sorted(forward.term_tests()), sorted(backward.term_tests()), strict=True
    ):
        assert (
            left.df_effect
            == right.df_effect
            == {"arm": 2, "trial": 3, "arm:trial": 5}[left.effect]
        )
        assert left.statistic == pytest.approx(right.statistic, rel=1e-5)


def test_marginal_means_are_not_biased_by_dropout(spark: SparkSession) -> None:
    # There is no trial effect, but the three highest-scoring participants in each arm drop out after two trials.
    no_effect_data = (
        50
        + 10 * np.arange(6)[:, None]
        + np.random.default_rng(0).normal(0, 0.1, (3, 6, 4))
    )
    means = fit_fixed_effects(
        spark, no_effect_data, [TRIAL], "person < 3 OR trial < 2"
    ).marginal_means(TRIAL)
    assert means.estimates == pytest.approx([75] * 4, abs=0.2)


def test_effects_confounded_with_covariate_are_excluded(spark: SparkSession) -> None:
    effects = fit_fixed_effects(
        spark, SPLIT_PLOT_DATA, [TRIAL, Term("is_last", "is_last")]
    )
    assert [test[:2] for test in effects.term_tests()] == [("trial", 2)]
    assert effects.marginal_means(TRIAL).terms == []
    assert effects.differences(TRIAL).terms == [
        "trial_1 - trial_0",
        "trial_2 - trial_0",
        "trial_2 - trial_1",
    ]


@pytest.mark.parametrize(
    ("dofs", "joint"),
    [
        ([7.5], 7.5),
        ([9, 9], 9),
        ([3, 6], 3.6),
        ([1.5, 40], 1.5),
        ([math.nan, 4], math.nan),
    ],
)
def test_joint_degrees_of_freedom(dofs: list[float], joint: float) -> None:
    assert joint_degrees_of_freedom(np.array(dofs)) == pytest.approx(joint, nan_ok=True)


def test_f_p_value_matches_brute_force(spark: SparkSession) -> None:
    cases = [
        (0.0, 3, 9.0),
        (1e-9, 1, 4e5),
        (0.7, 8, 12.5),
        (4.2, 2, 30.0),
        (25.0, 5, 7.0),
    ]
    df = create_small_dataframe(
        spark, [*cases, (2.0, 2, None)], "f double, df_effect int, df_error double"
    )
    *p_values, null_dof_p_value = (
        row[0] for row in df.select(f_p_value(*map(F.col, df.columns))).collect()
    )
    assert (
        p_values == pytest.approx([f_tail(*case) for case in cases], abs=1e-10)
        and null_dof_p_value is None
    )


def test_holm_adjustment_is_applied_per_fit(spark: SparkSession) -> None:
    p_values = {"a": [0.04, 0.01, None, 0.01, 0.03], "b": [0.6, 0.7], "c": [None]}
    rows = [
        (fit, str(term), p)
        for fit, fit_p_values in p_values.items()
        for term, p in enumerate(fit_p_values)
    ]
    adjusted_df = holm_adjust(
        create_small_dataframe(spark, rows, "fit string, term string, p_value double"),
        ["fit"],
    )
    actual = [row.p_adjusted for row in adjusted_df.orderBy("fit", "term").collect()]
    assert actual == pytest.approx([0.06, 0.04, None, 0.04, 0.06, 1, 1, None])
