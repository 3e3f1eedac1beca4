"""The study's regression, mixed and classification models. Inputs are read several times, so persist them first."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.distributions import f_p_value
from vitalspark.functions.numbers import finite
from vitalspark.functions.text import pair_number, participant_role
from vitalspark.models.coefficients import (
    build_coefficient_table,
    holm_adjust,
    create_small_dataframe,
)
from vitalspark.models.crossed import fit_crossed
from vitalspark.models.design import Term
from vitalspark.models.discriminant import held_out_probability
from vitalspark.models.linear import LinearFit, fit_linear
from vitalspark.models.mediation import mediation
from vitalspark.models.mixed import MixedFit, MixedModels, fit_mixed
from vitalspark.models.smoothing import local_regression
from vitalspark.models.variance_components import fit_variance_components
from vitalspark.operators.groups import with_group_aggregates
from vitalspark.operators.reshape import stack_columns
from vitalspark.operators.standardize import pooled_zscores, with_zscore, with_zscores
from vitalspark.operators.tables import drop_missing, select_cohort
from vitalspark.plans.descriptives import select_baseline_rows
from vitalspark.runtime import run_concurrently, materialize
from vitalspark.study import BASELINE, HEART_MEASURES, RECORDING_KEYS, SEGMENT

N_FOLDS = 5
# Heart rate and power share differences are divided by this scale before the asinh transform.
LINEAR_RANGE = 10.0

DIAGNOSTICS = (
    "fitted",
    "residual",
    "leverage",
    "std_residual",
    "cooks_distance",
    "normal_quantile",
)
FIT_LABELS = ("model", "measure", "task")
COMPARISON_SCHEMA = (
    "model string, measure string, task string, n_rows long, n_ids long, var_id double, var_trial double, "
    "var_residual double, icc double, r2_marginal double, r2_conditional double"
)
CROSSED_EFFECTS_SCHEMA = (
    "measure string, factor string, level string, n_rows long, intercept double, var_factor double, "
    "var_residual double, mean double"
)
TERM_TESTS_SCHEMA = "model string, measure string, task string, effect string, df_effect int, df_error double, statistic double"

TRIAL_TERM = Term("trial_{}", factors=("trial",))
LABEL_SESSION_INTERACTION = Term(
    "label={}:session={}", factors=("marker_name", "session")
)


class Moderation:
    """Moderated regression of orienting attention, fitted on standardised variables.

    The predictors are a baseline heart measure, the first trauma factor and their interaction.
    """

    def __init__(self, analysis: DataFrame) -> None:
        self.spark = analysis.sparkSession
        baseline = select_baseline_rows(analysis)
        baseline = baseline.withColumns(
            pooled_zscores(baseline, ["orienting", "fac1", *HEART_MEASURES])
        )
        self.fits: dict[str, LinearFit] = {}
        for measure in HEART_MEASURES:
            heart, trauma = F.col(measure), F.col("fac1")
            terms = {"heart": heart, "fac1": trauma, "heart:fac1": heart * trauma}
            if fit := fit_linear(baseline, F.col("orienting"), terms):
                self.fits[measure] = fit

    def coefficients(self) -> DataFrame:
        """Return coefficients with classical standard errors, plus each fit's sample size and R-squared."""
        table = build_coefficient_table(
            self.spark,
            ["measure"],
            {(m,): fit.coefficients() for m, fit in self.fits.items()},
        )
        rows = [
            (measure, fit.n, fit.r2, fit.adj_r2) for measure, fit in self.fits.items()
        ]
        return table.join(
            create_small_dataframe(
                self.spark, rows, "measure string, n long, r2 double, adj_r2 double"
            ),
            "measure",
        )

    def robust_coefficients(self) -> DataFrame:
        """Return coefficients with heteroscedasticity-robust standard errors."""
        coefficients = {
            (measure,): fit.robust_coefficients() for measure, fit in self.fits.items()
        }
        return build_coefficient_table(self.spark, ["measure"], coefficients)

    def diagnostics(self, measure: str = "meanhr") -> DataFrame:
        """Return each subject's residual, leverage and influence in the fit for ``measure``."""
        if measure in self.fits:
            return self.fits[measure].diagnostics(["id"])
        return create_small_dataframe(
            self.spark,
            [],
            ", ".join(["id string", *(f"{name} double" for name in DIAGNOSTICS)]),
        )

    def smooth_curves(self, measure: str = "meanhr") -> DataFrame:
        """Return smoothed residuals-vs-fitted (``linearity``) and scale-location (``spread``) curves for one fit."""
        curves = {
            "linearity": F.col("residual"),
            "spread": F.sqrt(F.abs("std_residual")),
        }
        residuals = drop_missing(
            self.diagnostics(measure), ["std_residual"]
        ).withColumns(curves)
        return local_regression(
            stack_columns(residuals, ["fitted"], list(curves), "curve"),
            ["curve"],
            "fitted",
            "value",
        )

    def collinearity(self, measure: str = "meanhr") -> DataFrame:
        """Return each term's R-squared on the other terms, variance inflation factor and standard error multiplier."""
        vifs = self.fits[measure].variance_inflation() if measure in self.fits else {}
        rows = [(term, 1 - 1 / vif, vif, math.sqrt(vif)) for term, vif in vifs.items()]
        return create_small_dataframe(
            self.spark,
            rows,
            "term string, r2_others double, vif double, se_factor double",
        )


def fit_trauma_mediation(analysis: DataFrame) -> DataFrame:
    """Fit mediation models from trauma to orienting via each first-trial heart measure, standardised per task."""
    first_trials = materialize(select_cohort(analysis, trial=1))
    first_trials = with_zscores(
        first_trials,
        {name: name for name in ("orienting", "fac1", *HEART_MEASURES)},
        ["task"],
    )
    long_df = stack_columns(
        first_trials, ["task", "id", "orienting", "fac1"], HEART_MEASURES, "measure"
    )
    return mediation(
        long_df,
        ["task", "measure"],
        "id",
        cause="fac1",
        mediator="value",
        outcome="orienting",
    )


def _build_measure_rows(analysis: DataFrame) -> DataFrame:
    """Dummy-encode sex and task, then unpivot to one row per trial and heart measure."""
    is_male = F.col("sex") == "male"
    is_puzzle = F.col("task") == "PUZZLE"
    encoded = analysis.withColumns(
        {"sex_male": is_male.cast("double"), "task_puzzle": is_puzzle.cast("double")}
    )
    return stack_columns(
        encoded, encoded.drop(*HEART_MEASURES).columns, HEART_MEASURES, "measure"
    )


def trial_models(analysis: DataFrame) -> MixedModels:
    """Fit a mixed model of trial effects per measure and task, with the first trial as the reference level.

    Each model adjusts for sex and age and has random intercepts for participants.
    """
    terms = [TRIAL_TERM, Term("sex_male", "sex_male"), Term("age", "age")]
    return fit_mixed(
        _build_measure_rows(analysis), "value", terms, "id", by=["measure", "task"]
    )


def trauma_models(analysis: DataFrame) -> MixedModels:
    """Fit a mixed model of each measure on task, trauma and their interaction.

    Each model adjusts for sex and age and has crossed random intercepts for participants and trials.
    """
    long_df = _build_measure_rows(with_zscore(analysis, "trauma_sum", "trauma_z"))
    long_df = long_df.withColumn(
        "puzzle_trauma", F.col("task_puzzle") * F.col("trauma_z")
    )
    terms = [
        Term(name, name) for name in ("task_puzzle", "trauma_z", "sex_male", "age")
    ]
    terms.append(Term("task_puzzle:trauma_z", "puzzle_trauma"))
    return fit_mixed(long_df, "value", terms, "id", crossed="trial", by=["measure"])


def fit_label_model(segments: DataFrame) -> MixedModels:
    """Model subjects' standardised RMSSD on task label, session and their interaction, with random intercepts by ID."""
    subjects = materialize(
        segments.filter(participant_role("id") == "S").select(
            *RECORDING_KEYS, "marker_name", "rmssd"
        )
    )
    model_input = with_zscore(subjects, "rmssd", "value").withColumn(
        "measure", F.lit("rmssd")
    )
    terms = [
        Term("label={}", factors=("marker_name",)),
        Term("session={}", factors=("session",)),
        LABEL_SESSION_INTERACTION,
    ]
    return fit_mixed(model_input, "value", terms, "id", by=["measure"])


def estimate_pair_variances(summary: DataFrame) -> DataFrame:
    """Estimate pair, participant and pair-occasion variance components per heart measure, adjusting for task means.

    An occasion with one participant carries no information on shared variance, so a fit requires at least one
    occasion with both participants.
    """
    long_df = stack_columns(
        summary, [*RECORDING_KEYS, "marker_name"], HEART_MEASURES, "measure"
    )
    long_df = long_df.withColumn("pair", pair_number("id"))
    task_keys = ["session", "marker_name"]
    factors = {"pair": [], "id": ["id"], "occasion": task_keys}
    fits = fit_variance_components(
        long_df, "value", factors, block="pair", means=task_keys, by=["measure"]
    )
    return fits.filter("n_cells > n_occasions").drop("n_cells")


def estimate_crossed_effects(summary: DataFrame) -> DataFrame:
    """Predict participant and task random intercepts per heart measure, relative to the grand ``mean``."""
    spark = summary.sparkSession
    task = F.concat("session", F.lit(": "), "marker_name")
    model_input = materialize(summary.select("id", task.alias("task"), *HEART_MEASURES))
    fits = run_concurrently(
        spark,
        *(
            partial(fit_crossed, model_input, measure, ("id", "task"))
            for measure in HEART_MEASURES
        ),
    )
    effects = create_small_dataframe(spark, [], CROSSED_EFFECTS_SCHEMA)
    for measure, fit in zip(HEART_MEASURES, fits, strict=True):
        if fit:
            fit_summary = {
                "measure": measure,
                "var_residual": fit.var_residual,
                "mean": fit.coefficients.estimates.item(0),
            }
            effects = effects.unionByName(
                fit.intercepts.withColumns(
                    {k: F.lit(v) for k, v in fit_summary.items()}
                )
            )
    return effects


def _index_fits_by_label(
    mixed_models: Mapping[str, MixedModels],
) -> dict[tuple, MixedFit]:
    return {
        (model_name, measure, task[0] if task else "ALL"): fit
        for model_name, models in mixed_models.items()
        for (measure, *task), fit in models.fits.items()
    }


def small_sample_tests(
    spark: SparkSession, mixed_models: Mapping[str, MixedModels]
) -> DataFrame:
    """Run t-tests on the mixed model coefficients using Satterthwaite degrees of freedom (``df``)."""
    coefficients = {
        key: fit.small_sample_coefficients()
        for key, fit in _index_fits_by_label(mixed_models).items()
    }
    return build_coefficient_table(spark, FIT_LABELS, coefficients, with_df=True)


def term_tests(
    spark: SparkSession, mixed_models: Mapping[str, MixedModels]
) -> DataFrame:
    """Run an F-test for each mixed model term and derive partial eta squared from its statistic."""
    rows = [
        (*key, *test)
        for key, fit in _index_fits_by_label(mixed_models).items()
        for test in fit.fixed_effects.term_tests()
    ]
    statistic = F.col("statistic")
    df_effect = F.col("df_effect")
    df_error = F.col("df_error")
    derived_columns = {
        "p_value": f_p_value(statistic, df_effect, df_error),
        "partial_eta_squared": statistic
        * df_effect
        / (statistic * df_effect + df_error),
    }
    return (
        create_small_dataframe(spark, rows, TERM_TESTS_SCHEMA)
        .withColumn("df_error", finite("df_error"))
        .withColumns(derived_columns)
    )


def marginal_means(
    spark: SparkSession, mixed_models: Mapping[str, MixedModels]
) -> DataFrame:
    """Estimate marginal means and 95% CIs per trial or label-session combination, for models with those terms."""
    means = {
        key: fit.fixed_effects.marginal_means(term)
        for key, fit in _index_fits_by_label(mixed_models).items()
        for term in (TRIAL_TERM, LABEL_SESSION_INTERACTION)
        if term in fit.fixed_effects.slots
    }
    return build_coefficient_table(spark, FIT_LABELS, means, with_df=True).drop(
        "statistic", "p_value"
    )


def trial_contrasts(analysis: DataFrame) -> DataFrame:
    """Compute pairwise trial contrasts from ``trial_models``, with ``p_adjusted`` Holm-corrected within each fit."""
    models = trial_models(analysis)
    contrasts = {
        key: fit.fixed_effects.differences(TRIAL_TERM)
        for key, fit in models.fits.items()
    }
    return holm_adjust(
        build_coefficient_table(
            analysis.sparkSession, models.by, contrasts, with_df=True
        ),
        models.by,
    )


class ModelComparison:
    """Comparison of the mixed and linear fits, keyed by model, measure and task."""

    def __init__(
        self,
        spark: SparkSession,
        mixed_models: Mapping[str, MixedModels],
        moderation: Moderation,
    ) -> None:
        self.spark = spark
        self.mixed = _index_fits_by_label(mixed_models)
        self.linear = {
            ("moderated_regression", measure, "AAP"): fit
            for measure, fit in moderation.fits.items()
        }

    def coefficients(self) -> DataFrame:
        """Return the coefficients of all fits in one table."""
        mixed_coefficients = {key: fit.coefficients for key, fit in self.mixed.items()}
        linear_coefficients = {
            key: fit.coefficients() for key, fit in self.linear.items()
        }
        return build_coefficient_table(
            self.spark, FIT_LABELS, mixed_coefficients | linear_coefficients
        )

    def table(self) -> DataFrame:
        """Return the sample size, variance components and explained variance of each fit."""
        mixed_rows = [
            (
                *key,
                fit.n_rows,
                fit.n_groups,
                fit.var_group,
                fit.var_crossed,
                fit.var_residual,
                *fit.variance_shares(),
            )
            for key, fit in self.mixed.items()
        ]
        linear_rows = [
            (*key, fit.n, fit.n, None, None, fit.residual_variance, None, fit.r2, None)
            for key, fit in self.linear.items()
        ]
        return create_small_dataframe(
            self.spark, mixed_rows + linear_rows, COMPARISON_SCHEMA
        )


def predict_task_probabilities(summary: DataFrame) -> DataFrame:
    """Predict each segment's out-of-fold probability of being a task rather than rest, with folds grouped by pair.

    Differences between participants exceed those between task and rest, so each feature is mean-centred within
    its recording. An inverse hyperbolic sine (asinh) transform then limits the influence of outliers.
    """
    features = {
        **{name: F.col(name) / LINEAR_RANGE for name in ("meanhr", "hf_percent")},
        **{name: F.asinh(name) for name in ("rmssd", "sdnn", "lf_abs", "hf_abs")},
    }
    df = materialize(
        drop_missing(summary, ["marker_name", "meanhr"]).withColumns(features)
    )
    df = with_group_aggregates(
        df, RECORDING_KEYS, **{f"_usual_{name}": F.avg(name) for name in features}
    )
    centred_features = {
        name: finite(F.asinh(F.col(name) - F.col(f"_usual_{name}")))
        for name in features
    }
    examples = materialize(
        df.select(
            *SEGMENT,
            (F.col("marker_name") != BASELINE).alias("is_task"),
            (F.substring(pair_number("id"), -1, 1).cast("int") % N_FOLDS).alias("fold"),
            *(
                F.coalesce(value, F.lit(0.0)).alias(name)
                for name, value in centred_features.items()
            ),
        )
    )
    probability = held_out_probability(
        examples, "is_task", "fold", [F.col(name) for name in features]
    )
    return examples.select(
        *SEGMENT, "is_task", "fold", probability.alias("probability")
    )
