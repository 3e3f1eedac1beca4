"""Cross-validated linear discriminant analysis, and the area under the ROC curve."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.models.algebra import cross_products, dot
from vitalspark.operators.ranks import with_average_ranks

# Fraction of each feature's total variance added to its within-class variance, to regularise fits on small samples.
SHRINKAGE = 0.01


def _log_odds_weights(neg_gram: np.ndarray, pos_gram: np.ndarray) -> np.ndarray:
    """Return the intercept and slopes from per-class Gram matrices of ``[1, features]``; zeros if a class is absent."""
    if not neg_gram[0, 0] or not pos_gram[0, 0]:
        return np.zeros(len(neg_gram))

    def scatter(gram: np.ndarray) -> np.ndarray:
        return gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:]) / gram[0, 0]

    total = neg_gram + pos_gram
    covariance = (
        scatter(neg_gram)
        + scatter(pos_gram)
        + SHRINKAGE * np.diag(np.diag(scatter(total)))
    ) / total[0, 0]
    neg_mean = neg_gram[0, 1:] / neg_gram[0, 0]
    pos_mean = pos_gram[0, 1:] / pos_gram[0, 0]
    slopes = np.linalg.pinv(covariance, hermitian=True) @ (pos_mean - neg_mean)
    return np.concatenate(
        [
            [
                math.log(pos_gram[0, 0] / neg_gram[0, 0])
                - slopes @ (neg_mean + pos_mean) / 2
            ],
            slopes,
        ]
    )


def held_out_probability(
    df: DataFrame, label: str, fold: str, features: Sequence[Column]
) -> Column:
    """Return each row's out-of-fold probability that ``label`` is true, or 0.5 if the training folds lack a class.

    Features must not be null. Gram matrices are computed per fold and class in one pass, then summed over each
    model's training folds.
    """
    columns = [F.lit(1.0), *features]
    grams = cross_products(df, columns, [fold, label])
    log_odds = F.when(F.lit(False), 0.0)
    for held_out in {key[0] for key in grams}:
        class_grams = np.zeros((2, len(columns), len(columns)))
        for (fold_id, outcome), gram in grams.items():
            class_grams[int(outcome)] += gram if fold_id != held_out else 0.0
        log_odds = log_odds.when(
            F.col(fold) == held_out, dot(columns, _log_odds_weights(*class_grams))
        )
    return 1 / (1 + F.exp(-log_odds))


def roc_auc(df: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    """Compute the area under the ROC curve per group. ``auc`` is null unless both classes are present."""
    ranked = with_average_ranks(df.select(*keys, label, score), keys, score)
    n_pos = F.count_if(label).cast("double")
    n_neg = F.count_if(~F.col(label))
    u_statistic = F.sum(F.when(F.col(label), F.col("rank"))) - n_pos * (n_pos + 1) / 2
    return ranked.groupBy(*keys).agg(
        F.count("*").alias("n"), F.try_divide(u_statistic, n_pos * n_neg).alias("auc")
    )
