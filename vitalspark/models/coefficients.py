"""Build tables of fitted coefficients with significance tests and confidence intervals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalspark.functions.distributions import (
    Z_CRITICAL,
    normal_p_value,
    t_critical,
    t_p_value,
)
from vitalspark.functions.numbers import finite


@dataclass(frozen=True)
class Coefficients:
    """Coefficient estimates and standard errors, NaN where unknown.

    ``dof`` is the degrees of freedom, either shared or per term. If it is None, z-tests are used instead of t-tests.
    """

    terms: Sequence[str]
    estimates: np.ndarray
    std_errors: np.ndarray
    dof: int | np.ndarray | None = None


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid launching a Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def build_coefficient_table(
    spark: SparkSession,
    key_columns: Sequence[str],
    fits: Mapping[tuple, Coefficients],
    with_df: bool = False,
) -> DataFrame:
    """Return one row per fit and term, with a two-sided test and a 95% confidence interval.

    ``key_columns`` names the output columns that hold the keys of ``fits``.
    """
    rows = [
        (
            *key,
            term,
            float(estimate),
            float(std_error) if np.isfinite(std_error) else None,
            dof,
        )
        for key, fit in fits.items()
        for term, estimate, std_error, dof in zip(
            fit.terms,
            fit.estimates,
            fit.std_errors,
            np.broadcast_to(fit.dof, len(fit.terms)).tolist(),
            strict=True,
        )
    ]
    keys_ddl = "".join(f"{column} string, " for column in key_columns)
    schema = f"{keys_ddl}term string, estimate double, std_error double, dof double"
    is_z_test = F.isnull("dof")
    dof_column = F.col("df")
    statistic = F.col("statistic")
    margin = F.col("_critical") * F.col("std_error")
    table = (
        create_small_dataframe(spark, rows, schema)
        .withColumns(
            {"statistic": F.try_divide("estimate", "std_error"), "df": finite("dof")}
        )
        .withColumn(
            "p_value",
            F.when(is_z_test, normal_p_value(statistic)).otherwise(
                t_p_value(statistic, dof_column)
            ),
        )
        .withColumn(
            "_critical", F.when(is_z_test, Z_CRITICAL).otherwise(t_critical(dof_column))
        )
        .withColumns(
            {
                "ci_low": F.col("estimate") - margin,
                "ci_high": F.col("estimate") + margin,
            }
        )
        .drop("dof", "_critical")
    )
    return table if with_df else table.drop("df")


def holm_adjust(tests: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``p_adjusted``, which controls the family-wise error rate within each fit (Holm, 1979).

    A null ``p_value`` stays null and does not count as a test.
    """
    window = Window.partitionBy(*key_columns).orderBy(
        F.asc_nulls_first("p_value"), "term"
    )
    n_remaining = F.count("p_value").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    running_max = F.max("_scaled").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    scaled_df = tests.withColumn("_scaled", F.col("p_value") * n_remaining)
    return scaled_df.withColumn(
        "p_adjusted", F.when(running_max > 1, 1.0).otherwise(running_max)
    ).drop("_scaled")
