"""Kendall's tau-b and its significance test (Kendall, 1945), from exact pair counts without materializing the pairs.

With rows sorted by x, a discordant pair is an inversion in y. Two y ranks are ordered by their most significant
differing digit, so within each digit prefix, running sums count the preceding rows with a higher digit. A few digit
positions are enough to count every inversion exactly once.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.distributions import normal_p_value
from vitalspark.functions.numbers import finite
from vitalspark.models.coefficients import create_small_dataframe
from vitalspark.operators.groups import skew_safe_left_join, named
from vitalspark.operators.ranks import with_cumulative_counts
from vitalspark.operators.series import Series, apply_per_series, running_sum
from vitalspark.operators.tables import union_sources
from vitalspark.runtime import materialize_large

DIGIT_BITS = 3
MAX_DIGIT = 2**DIGIT_BITS - 1


def _marginal_counts(
    joint_counts: DataFrame, keys: Sequence[str], axis: str
) -> DataFrame:
    return joint_counts.groupBy(*keys, axis).agg(F.sum("copies").alias("copies"))


def count_inversions(joint_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``discordant`` pairs per group, given distinct (x, y) rows with their frequencies in ``copies``."""
    ranked_df = skew_safe_left_join(
        joint_counts,
        with_cumulative_counts(
            _marginal_counts(joint_counts, keys, "y"), keys, "y"
        ).drop("copies"),
        [*keys, "y"],
    )
    shifts_df = ranked_df.withColumn(
        "_shift", F.expr(f"explode(sequence(0, length(bin(n)) - 1, {DIGIT_BITS}))")
    )
    prefix_sql = f"shiftright(below, _shift + {DIGIT_BITS})"
    digit_sql = f"int(shiftright(below, _shift) & {MAX_DIGIT})"
    digits_df = shifts_df.selectExpr(
        *keys,
        "x",
        "y",
        "copies",
        "_shift",
        f"{prefix_sql} AS _prefix",
        f"{digit_sql} AS _digit",
    )
    higher_digit_counts = {
        f"_above{digit}": running_sum(F.expr(f"if(_digit > {digit}, copies, 0)"))
        for digit in range(MAX_DIGIT)
    }

    def count_row_inversions(df: DataFrame, series: Series) -> DataFrame:
        n_inversions = F.col("copies") * F.get(F.array(*higher_digit_counts), "_digit")
        return series.scan(df, **higher_digit_counts).select(
            *keys, n_inversions.alias("discordant")
        )

    inversion_counts = apply_per_series(
        digits_df,
        Series((*keys, "_shift", "_prefix"), ("x", "y")),
        count_row_inversions,
    )
    return inversion_counts.groupBy(*keys).agg(
        F.coalesce(F.sum("discordant"), F.lit(0)).alias("discordant")
    )


def _count_pairs(n: Column) -> Column:
    return F.shiftright(n * (n - 1), 1)


def _count_triples(n: Column) -> Column:
    return n.cast("double") * (n - 1) * (n - 2) / 6


def kendall_matrix(
    df: DataFrame, columns: Sequence[str], label_prefix: str = "variable"
) -> DataFrame:
    """Return concordant, discordant, tau, z and p_value for each column pair, over its ``n`` pairwise-complete rows.

    Row pairs tied in either column are neither concordant nor discordant. ``z`` uses the tie-corrected permutation
    variance. If a column is constant or the input is empty, tau, z and p_value are null.
    """
    column_pairs = list(combinations(columns, 2))
    pair_values = F.array(
        *(F.struct(*named(x=F.col(x), y=F.col(y))) for x, y in column_pairs)
    )
    numeric_df = df.select(
        *(finite(F.col(column).cast("double")).alias(column) for column in columns)
    )
    pairs_df = (
        numeric_df.select(F.posexplode(pair_values).alias("_pair", "_values"))
        .select("_pair", "_values.*")
        .dropna()
    )
    joint_counts = materialize_large(
        pairs_df.groupBy(pairs_df.columns).agg(F.count("*").alias("copies"))
    )

    parts = {axis: _marginal_counts(joint_counts, ["_pair"], axis) for axis in "xy"}
    parts |= {
        "both": joint_counts,
        "inversions": count_inversions(joint_counts, ["_pair"]),
    }
    label_columns = [f"{label_prefix}_x", f"{label_prefix}_y"]
    indexed_pairs = [(index, *pair) for index, pair in enumerate(column_pairs)]
    parts["labels"] = create_small_dataframe(
        df.sparkSession,
        indexed_pairs,
        f"_pair int, {label_columns[0]} string, {label_columns[1]} string",
    )

    def sum_part(part: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_part") == part, value)), F.lit(0))

    frequency = F.col("copies")
    n = F.col("n")
    discordant = F.col("discordant")
    counts = (
        union_sources("_part", parts)
        .groupBy("_pair")
        .agg(
            *(F.max(column).alias(column) for column in label_columns),
            *named(
                n=sum_part("both", frequency),
                discordant=sum_part("inversions", discordant),
            ),
            *(
                sum_part(part, _count_pairs(frequency)).alias(f"_pairs_{part}")
                for part in ("x", "y", "both")
            ),
            *(
                sum_part(axis, _count_triples(frequency)).alias(f"_triples_{axis}")
                for axis in "xy"
            ),
        )
    )

    concordant = (
        _count_pairs(n)
        - F.col("_pairs_x")
        - F.col("_pairs_y")
        + F.col("_pairs_both")
        - discordant
    )
    untied_pairs = (_count_pairs(n) - F.col("_pairs_x")).cast("double") * (
        _count_pairs(n) - F.col("_pairs_y")
    )
    untied_triples = (_count_triples(n) - F.col("_triples_x")) * (
        _count_triples(n) - F.col("_triples_y")
    )
    triples_variance_term = F.coalesce(
        F.try_divide(2 / 3 * untied_triples, _count_triples(n)), F.lit(0.0)
    )
    z = F.try_divide(
        concordant - discordant,
        F.sqrt(F.try_divide(untied_pairs, _count_pairs(n)) + triples_variance_term),
    )
    tau = F.try_divide(concordant - discordant, F.sqrt(untied_pairs))
    stats_df = counts.select(
        *label_columns,
        n,
        *named(concordant=concordant, discordant=discordant, tau=tau, z=z),
    )
    return stats_df.withColumn("p_value", normal_p_value(F.col("z")))
