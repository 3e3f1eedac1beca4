"""Test column functions against known inputs and outputs."""

import math
from collections.abc import Callable
from statistics import NormalDist

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tests.brute_force import t_critical_value, t_tail
from vitalspark.functions import distributions, numbers, text


def apply(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


TEXT_CASES = {
    "hours, minutes, seconds": (
        text.duration_seconds,
        {
            "01:02:03": 3723,
            "99:5:9": 356_709,
            "0:60:0": None,
            "1:2": None,
            "0:0:1\n": None,
            None: None,
        },
    ),
    "minutes, seconds": (
        lambda x: text.duration_seconds(x, hours=False),
        {"10:00": 600, "60:00": None, "0:1:2": None},
    ),
    "id": (
        text.normalize_id,
        {" 7 ": "007S", "1234": "1234S", "\t12\r\n": "012S", " ": None},
    ),
    "metric": (
        text.clean_metric_name,
        {
            "HF [%]": "hf_percent",
            "SDNN_1": "sdnn",
            " Rmssd (2)": "rmssd",
            "a_1_2": "a_1",
            "Δ NN 50": "nn",
            "7": "7",
        },
    ),
    "task": (
        text.task_label,
        {
            "Baseline start": "Baseline",
            "a\n start start": "a\n start",
            "restart": "restart",
        },
    ),
    "session": (text.bare_session, {"1_AAP": "AAP", "12_AAP": "AAP", "AAP": "AAP"}),
    "role": (text.participant_role, {"007S": "S", "77": "7"}),
    "role from the left": (
        text.first_non_digit,
        {"007M": "M", "7a7S": "a", "77": None},
    ),
    "pair": (text.pair_number, {"007S": "007"}),
    "name": (
        lambda x: text.format_name("ibi_{}_{}.txt", x, F.lit(3)),
        {"007S": "ibi_007S_3.txt"},
    ),
    "decimal": (
        numbers.parse_decimal,
        {
            " 1.5 ": 1.5,
            "-.5e-3": -0.0005,
            "2.": 2.0,
            "1d": None,
            "NaN": None,
            "1e999": None,
            ".": None,
            "": None,
        },
    ),
}


@pytest.mark.parametrize("case", TEXT_CASES)
def test_text_functions(spark: SparkSession, case: str) -> None:
    function, expected = TEXT_CASES[case]
    assert apply(spark, function, list(expected)) == list(expected.values())


def test_parses_names_into_typed_columns(spark: SparkSession) -> None:
    names_df = spark.createDataFrame([("rmssd_AAP_3",), ("rmssd",)], "name string")
    fields = {"measure": "string", "task": "string", "trial": "int"}
    split_df = names_df.select(*text.split_fields("name", fields).values())
    extracted_df = names_df.select(
        *text.extract_keys("name", "^(.+)_(.+)_(.+)$", fields).values()
    )
    assert split_df.collect() == [("rmssd", "AAP", 3), ("rmssd", None, None)]
    assert extracted_df.collect() == [("rmssd", "AAP", 3), (None, None, None)]


def test_recode_binary_preserves_nulls(spark: SparkSession) -> None:
    recoded = apply(
        spark,
        lambda x: text.recode_binary(x, 0, "female", "male"),
        [0.0, 1.0, 2.0, None],
        "double",
    )
    assert recoded == ["female", "male", "male", None]


def test_round_seconds_rounds_half_to_even(spark: SparkSession) -> None:
    assert apply(
        spark, numbers.round_seconds, [0.5, 1.5, 12.5, 37.5, -2.5], "double"
    ) == [0, 2, 12, 38, -2]


@pytest.mark.parametrize("divisor", [1, 3, 8])
def test_floor_div_rounds_toward_negative_infinity(
    spark: SparkSession, divisor: int
) -> None:
    values = [-9, -1, 0, 7, 8, 2**62 + 1]
    assert apply(spark, lambda x: numbers.floor_div(x, divisor), values, "long") == [
        value // divisor for value in values
    ]


def test_finite_replaces_nan_and_infinity_with_null(spark: SparkSession) -> None:
    assert apply(
        spark, numbers.finite, [1.0, math.nan, math.inf, -math.inf, None], "double"
    ) == [1.0, *[None] * 4]


@pytest.mark.parametrize("dof", [1, 3, 40, 2_000])
def test_t_distribution_matches_numerical_integration(
    spark: SparkSession, dof: int
) -> None:
    t_statistics = [0.0, 1e-7, -0.4, 1.0, 2.12132, -6.0]
    p_values = apply(
        spark,
        lambda t: distributions.t_p_value(t, F.lit(dof)),
        [*t_statistics, None],
        "double",
    )
    assert p_values == pytest.approx(
        [*(t_tail(t, dof) for t in t_statistics), None], abs=1e-11
    )
    assert apply(spark, distributions.t_critical, [dof, 0], "long") == pytest.approx(
        [t_critical_value(dof), None], abs=1e-10
    )


def test_normal_quantiles_and_p_values(spark: SparkSession) -> None:
    probabilities = [1e-6, 0.025, 0.5, 0.9]
    quantiles = [NormalDist().inv_cdf(p) for p in probabilities]
    assert apply(
        spark, distributions.normal_quantile, probabilities, "double"
    ) == pytest.approx(quantiles, abs=1e-10)
    assert apply(
        spark, distributions.normal_p_value, quantiles, "double"
    ) == pytest.approx([2e-6, 0.05, 1.0, 0.2])
