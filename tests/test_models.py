"""Test models against closed-form solutions and on degenerate data that cannot be fitted."""

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_column
from vitalspark.models import correlation, reml
from vitalspark.models.design import Term
from vitalspark.models.discriminant import held_out_probability, roc_auc
from vitalspark.models.linear import fit_linear, linear_trend
from vitalspark.models.mediation import mediation
from vitalspark.models.mixed import fit_mixed

REGRESSION_POINTS = [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5)]


def points(spark: SparkSession, pairs: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        [(seq, float(x), float(y)) for seq, (x, y) in enumerate(pairs)],
        "seq int, x double, y double",
    )


def create_repeated_measures_df(spark: SparkSession, people: list[tuple]) -> DataFrame:
    rows = [
        (str(person), trial, 15.3, float(y))
        for person, ys in enumerate(people)
        for trial, y in enumerate(ys)
    ]
    return spark.createDataFrame(rows, "id string, trial int, age double, y double")


def test_correlation_and_significance(spark: SparkSession) -> None:
    df = points(spark, REGRESSION_POINTS)
    result = correlation.with_significance(
        correlation.correlation_matrix(df, ["x", "y"])
    ).first()
    assert (result.r, result.t, result.p_value) == pytest.approx(
        (0.774597, 2.121320, 0.124027), abs=1e-6
    )
    ranked_df = correlation.rank_columns(df, ["seq"], ["x", "y"])
    assert correlation.correlation_matrix(
        ranked_df, ["x", "y"]
    ).first().r == pytest.approx(0.737865)


@pytest.mark.parametrize(
    "pairs",
    [
        [(x, 0.1 * x) for x in range(9)],
        [(x, 0.1) for x in range(9)],
        REGRESSION_POINTS[:3],
    ],
)
def test_significance_is_null_for_collinear_constant_or_tiny_samples(
    spark: SparkSession, pairs: list[tuple]
) -> None:
    result = correlation.with_significance(
        correlation.correlation_matrix(points(spark, pairs), ["x", "y"])
    )
    assert (
        result.select("df", "t", "p_value", "ci_low", "ci_high").first() == (None,) * 5
    )


def test_false_discovery_adjustment(spark: SparkSession) -> None:
    df = spark.createDataFrame(
        list(enumerate([0.01, 0.04, None, 0.03, 0.005, 0.2])), "seq int, p_value double"
    )
    assert collect_column(correlation.fdr_adjust(df), "p_adjusted") == pytest.approx(
        [0.025, 0.05, None, 0.05, 0.025, 0.2]
    )


def test_least_squares_with_classical_and_robust_errors(spark: SparkSession) -> None:
    fit = fit_linear(points(spark, REGRESSION_POINTS), F.col("y"), {"x": F.col("x")})
    assert fit.estimates == pytest.approx([2.2, 0.6])
    assert fit.coefficients().std_errors == pytest.approx(
        [0.938083, 0.282843], abs=1e-6
    )
    assert fit.robust_coefficients().std_errors == pytest.approx(
        [1.689237, 0.429760], abs=1e-6
    )
    diagnostics = fit.diagnostics(["seq"])
    assert collect_column(diagnostics, "leverage") == pytest.approx(
        [0.6, 0.3, 0.2, 0.3, 0.6]
    )
    assert collect_column(diagnostics, "cooks_distance") == pytest.approx(
        [1.5, 0.137755, 0.195313, 0.137755, 0.09375], abs=1e-6
    )


def test_leverage_of_one_makes_robust_errors_and_row_quantile_undefined(
    spark: SparkSession,
) -> None:
    fit = fit_linear(
        points(spark, [(0, 1), (0, 2), (0, 4), (1, 9)]), F.col("y"), {"x": F.col("x")}
    )
    assert np.isnan(fit.robust_coefficients().std_errors).all()
    assert collect_column(fit.diagnostics(["seq"]), "normal_quantile") == pytest.approx(
        [-0.967422, 0, 0.967422, None], abs=1e-6
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        REGRESSION_POINTS[:2],
        [(0.1, y) for y in range(6)],
        [(x, 0.3 * x) for x in range(6)],
    ],
)
def test_least_squares_returns_no_fit_for_degenerate_data(
    spark: SparkSession, pairs: list[tuple]
) -> None:
    assert fit_linear(points(spark, pairs), F.col("y"), {"x": F.col("x")}) is None


@pytest.mark.parametrize("pairs", [REGRESSION_POINTS[:2], [(0.1, y) for y in range(6)]])
def test_linear_trend_requires_three_rows_and_two_distinct_x_values(
    spark: SparkSession, pairs: list[tuple]
) -> None:
    assert linear_trend(points(spark, pairs), [], "x", "y").collect() == []


def test_balanced_mixed_model_matches_closed_form(spark: SparkSession) -> None:
    models = fit_mixed(
        create_repeated_measures_df(spark, [(1, 3), (4, 6), (8, 10)]),
        "y",
        [Term("age", "age")],
        "id",
    )
    fit = models.fits[()]
    assert fit.coefficients.terms == ["intercept"]
    assert (*fit.coefficients.estimates, *fit.coefficients.std_errors) == pytest.approx(
        (16 / 3, 2.027588)
    )
    assert (fit.var_group, fit.var_residual, fit.variance_shares()[0]) == pytest.approx(
        (34 / 3, 2, 0.85)
    )
    shrunken_intercepts = [(mean - 16 / 3) * 34 / 37 for mean in (2, 5, 9)]
    assert collect_column(
        models.group_intercepts(), "intercept", "id"
    ) == pytest.approx(shrunken_intercepts)


def test_balanced_crossed_intercepts_match_closed_form(spark: SparkSession) -> None:
    rng = np.random.default_rng(5)
    data = (
        1e6
        + rng.normal(0, 4, (9, 1))
        + rng.normal(0, 3, (1, 5))
        + rng.normal(0, 1, (9, 5))
    )
    var_residual = (
        np.sum((data - data.mean(0) - data.mean(1, keepdims=True) + data.mean()) ** 2)
        / 32
    )
    expected = (
        data.mean(1).var(ddof=1) - var_residual / 5,
        data.mean(0).var(ddof=1) - var_residual / 9,
        var_residual,
    )
    fit = fit_mixed(
        create_repeated_measures_df(spark, data.tolist()),
        "y",
        [],
        "id",
        crossed="trial",
    ).fits[()]
    assert (fit.var_group, fit.var_crossed, fit.var_residual) == pytest.approx(
        expected, rel=1e-5
    )


def test_reml_is_numerically_stable_for_a_billion_participants() -> None:
    n_participants = 1e9
    n_trials = 4
    var_residual = 40.0
    var_group = 140.0
    effects = np.array([-3.0, -1.0, 1.5, 2.5])
    # Expected cross-products of [intercept, trial indicators, response] in a balanced design.
    design = np.column_stack([np.ones(n_trials), np.eye(n_trials), effects])
    row_products = n_participants * design.T @ design
    sum_products = n_participants * np.outer(design.sum(0), design.sum(0))
    row_products[-1, -1] += n_participants * n_trials * (var_group + var_residual)
    sum_products[-1, -1] += (
        n_participants * n_trials * (n_trials * var_group + var_residual)
    )
    row, col = np.triu_indices(6)
    totals = np.concatenate([row_products[row, col], sum_products[row, col]])
    scatter = reml.Scatter(
        np.repeat([0, n_trials], len(row)), np.tile(row, 2), np.tile(col, 2), totals, 6
    )
    optimum = reml.maximise_likelihood(
        scatter, crossed=[1, 2, 3, 4], fixed=[0], response=5
    )
    actual = optimum.var_group, optimum.var_crossed, optimum.var_residual
    assert actual == pytest.approx(
        (var_group, effects.var(ddof=1), var_residual), abs=1e-3
    )


def test_intercept_variance_can_be_exactly_zero(spark: SparkSession) -> None:
    fit = fit_mixed(
        create_repeated_measures_df(spark, [(1, 9), (2, 8), (4, 6)]), "y", [], "id"
    ).fits[()]
    assert (fit.var_group, fit.var_residual) == (0, pytest.approx(10.4))


@pytest.mark.parametrize(
    "people",
    [[], [(1, 2, 4)], [(1,), (2,), (4,)], [(3, 3), (3, 3)], [(1, 1), (2, 2), (5, 5)]],
    ids=["no rows", "one person", "one row each", "constant", "constant within people"],
)
def test_mixed_model_returns_no_fit_for_degenerate_data(
    spark: SparkSession, people: list[tuple]
) -> None:
    assert (
        fit_mixed(create_repeated_measures_df(spark, people), "y", [], "id")
        .coefficients()
        .collect()
        == []
    )


def test_mixed_model_with_1500_labels_reproduces_cell_means(
    spark: SparkSession,
) -> None:
    # Three participants each have every label in one session and a few in the other, so the design is balanced.
    cells = [
        (f"{label:04d}", session)
        for label in range(1_500)
        for session in "AB"[: 1 + (label < 5)]
    ]
    values = np.random.default_rng(0).normal(size=(len(cells), 3)) + [0, 1, 3]
    rows = [
        (*cell, person, float(y))
        for cell, cell_values in zip(cells, values)
        for person, y in enumerate(cell_values)
    ]
    terms = [
        Term("{}" * len(factors), factors=factors)
        for factors in [("label",), ("session",), ("label", "session")]
    ]
    fit = fit_mixed(
        spark.createDataFrame(rows, "label string, session string, id int, y double"),
        "y",
        terms,
        "id",
    )
    estimates = dict(fit.coefficients().select("term", "estimate").collect())
    means = dict(zip(cells, values.mean(axis=1)))
    assert len(estimates) == len(cells)
    assert estimates["intercept"] + estimates["1499"] == pytest.approx(
        means["1499", "A"]
    )
    assert estimates["intercept"] + estimates["0004"] + estimates["B"] + estimates[
        "0004B"
    ] == pytest.approx(means["0004", "B"])


def test_mediation_requires_five_rows_and_linearly_independent_terms(
    spark: SparkSession,
) -> None:
    def run_mediation(n_rows: int, cause: str, mediator: str) -> list[tuple]:
        df = spark.range(n_rows).selectExpr(
            "id", f"{cause} / 1 AS a", f"{mediator} / 1 AS b", "a + 2 * b AS c"
        )
        return [
            fit[:6]
            for fit in mediation(df, [], "id", "a", "b", "c", resamples=50).collect()
        ]

    assert run_mediation(5, "id", "id % 3") == [pytest.approx((5, 0.1, 2, 1, 0.2, 1.2))]
    assert (
        run_mediation(4, "id", "id % 3")
        == run_mediation(9, "2", "id")
        == run_mediation(9, "id", "3 * id")
        == []
    )


def test_held_out_fold_is_scored_without_label_leakage(spark: SparkSession) -> None:
    rows = [
        (0, 0, True, 2.0),
        (1, 0, False, -1.0),
        (2, 1, True, 3.0),
        (3, 1, True, -4.0),
    ]
    examples = spark.createDataFrame(rows, "seq int, fold int, label boolean, x double")
    scored_df = examples.withColumn(
        "p", held_out_probability(examples, "label", "fold", [F.col("x")])
    )
    assert collect_column(scored_df, "p") == pytest.approx([0.5, 0.5, 1, 0], abs=1e-6)


def test_roc_auc_counts_tied_scores_as_half(spark: SparkSession) -> None:
    scores = spark.createDataFrame(
        [(True, 0.9), (True, 0.4), (False, 0.4), (False, 0.1)],
        "label boolean, p double",
    )
    assert roc_auc(scores, [], "label", "p").first() == (4, 0.875)
