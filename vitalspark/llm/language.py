"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary (OOV) word is scored
by the mean over its longest known n-grams, backing off to shorter ones as needed. A text's score is the mean over words.

The model stores every training word and n-gram in tables. The most frequent entries are broadcast, so most of a text
is aggregated map-side and only its rare words are shuffled. All sums use integers, so this split does not affect the
scores.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.buckets import FINGERPRINT_COLUMNS
from vitalspark.llm.expressions import find_all_matches, null_to_empty
from vitalspark.llm.tables import join_group_aggregates, store
from vitalspark.runtime import BROADCAST_ROWS, run_concurrently, get_row_limit

UNDETERMINED = "und"
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
WHOLE_WORD_ORDER = 0
# The log10 frequency assigned to a feature unseen in a language. In very large corpora, the frequency of half an
# occurrence is used instead if it is lower.
UNSEEN_LOG_FREQUENCY = -7.0
# Scale factor for storing vocabulary coverage and log frequencies as fixed-point integers.
FIXED_POINT_SCALE = 1 << 24
# Maximum characters in a broadcast feature, and the number of values that count as one row towards the broadcast limit.
MAX_BROADCAST_FEATURE_LENGTH = 32
BROADCAST_VALUES_PER_ROW = 8
# More labels than there are languages means the wrong column was passed.
MAX_LABELS = 10_000


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters."""
    return find_all_matches(F.lower(null_to_empty(text)), WORD_PATTERN)


def _pad_word(word_col: str, order: int) -> Column:
    """Pad a word with spaces to mark its boundaries, except for unigrams, where a space carries no information."""
    return F.concat(F.lit(" "), word_col, F.lit(" ")) if order > 1 else F.col(word_col)


def _extract_ngrams(word_col: str, max_order: int) -> Column:
    """Extract all n-grams of a word. Unlike repeated substring calls, a lookahead stays linear on very long words."""
    orders = range(1, max_order + 1)
    return F.concat(
        *(
            F.regexp_extract_all(_pad_word(word_col, n), F.lit(f"(?=(.{{{n}}}))."), 1)
            for n in orders
        )
    )


@dataclass(frozen=True)
class FeatureTable:
    """Lookup table of each learned ``feature`` and its ``evidence``, with a ``frequent`` subset for broadcasting.

    Evidence is an array of ``width`` values: the feature's vocabulary coverage, then its gain in each language (its
    log frequency minus that of an unseen feature).
    """

    every: DataFrame
    frequent: DataFrame
    all_frequent: bool
    width: int

    def _summed(self, weight: Column | int = 1) -> Column:
        sums = (F.sum(F.col("evidence")[i] * weight) for i in range(self.width))
        return F.array(*(F.coalesce(total, F.lit(0)) for total in sums)).alias(
            "evidence"
        )

    def totals(
        self,
        occurrences: DataFrame,
        keys: list[str],
        back_off: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Count the ``feature`` occurrences (``n``) and sum their evidence for each key.

        ``back_off`` computes evidence for the distinct features missing from the table. Without it they have none.
        """
        n_features = F.count("feature").alias("n")
        joined = occurrences.join(F.broadcast(self.frequent), "feature", "left")
        if self.all_frequent and not back_off:
            return joined.groupBy(keys).agg(n_features, self._summed())

        unmatched_feature = F.when(F.isnull("evidence"), F.col("feature")).alias("rare")
        partial_sums = store(
            joined.groupBy(*keys, unmatched_feature).agg(n_features, self._summed())
        ).df
        rare_counts = partial_sums.dropna(subset="rare").select(
            *keys, F.xxhash64(*keys).alias("owner"), "rare", "n"
        )
        rare_features = rare_counts.groupBy(F.col("rare").alias("feature")).agg(
            F.count("*").alias("n_rows")
        )
        size_estimate = (
            F.count("*") * math.ceil(self.width / BROADCAST_VALUES_PER_ROW)
            + F.sum(F.length("feature")) / MAX_BROADCAST_FEATURE_LENGTH
        )
        rare_evidence = store(
            rare_features.join(self.every.hint("merge"), "feature", "left"),
            size_estimate,
        )
        if back_off:
            oov_evidence = back_off(
                rare_evidence.df.filter("evidence IS NULL").drop("evidence")
            )
            rare_evidence = rare_evidence._replace(
                df=rare_evidence.df.dropna(subset="evidence").unionByName(
                    store(oov_evidence).df
                )
            )

        rare_counts = join_group_aggregates(
            rare_counts.withColumnRenamed("rare", "feature"),
            rare_evidence,
            ["feature"],
            spread_by="owner",
        )
        contributions = partial_sums.filter("rare IS NULL").select(
            *keys, "n", "evidence", F.lit(1).alias("times")
        )
        contributions = contributions.union(
            rare_counts.select(*keys, "n", "evidence", "n")
        )
        return contributions.groupBy(keys).agg(
            F.sum("n").alias("n"), self._summed(F.col("times"))
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted word and n-gram feature tables, with languages in descending order of training word count."""

    languages: list[str]
    words: FeatureTable
    ngrams: FeatureTable
    longest_ngram: int

    def _by_ngrams(self, oov_words: DataFrame) -> DataFrame:
        """Score OOV words by the mean evidence of their longest known n-grams.

        An OOV word's coverage is the fraction of its highest-order n-grams that are in the vocabulary.
        """
        oov_words = oov_words.withColumns(
            {name: F.xxhash64(F.lit(name), "feature") for name in FINGERPRINT_COLUMNS}
        )
        ngrams = oov_words.select(
            *FINGERPRINT_COLUMNS,
            F.explode(_extract_ngrams("feature", self.longest_ngram)).alias("feature"),
        )
        totals_by_order = self.ngrams.totals(
            ngrams.withColumn("order", F.length("feature")),
            [*FINGERPRINT_COLUMNS, "order"],
        )
        coverage_sum = F.col("evidence")[0]
        coverage = F.max_by(F.floor(coverage_sum / F.col("n")), "order")
        means = (
            F.floor(
                F.try_divide(F.col("evidence")[i], coverage_sum / FIXED_POINT_SCALE)
            )
            for i in range(1, self.ngrams.width)
        )
        gains = (
            F.coalesce(
                F.max_by(mean, F.when(coverage_sum > 0, F.col("order"))), F.lit(0)
            )
            for mean in means
        )
        evidence = totals_by_order.groupBy(FINGERPRINT_COLUMNS).agg(
            F.array(coverage, *gains).alias("evidence")
        )
        return oov_words.join(evidence.hint("merge"), FINGERPRINT_COLUMNS).drop(
            *FINGERPRINT_COLUMNS
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict ``lang`` from the full text of each row of ``docs`` (doc_id, text), with a ``score`` from 0 to 1.

        The score is the language's probability for the text's average word, times the mean vocabulary coverage. It is
        low for mixed-language text, random letters and unknown scripts. Ties go to the language with more training
        words. Null text, text without letters, and any text scored by an empty model return ``und`` and 0.

        Returns one row per distinct (doc_id, text) pair, including null doc_ids, with a ``text_hash`` to distinguish
        rows that share a doc_id. Other columns are ignored, and empty input returns no rows.
        """
        keys = ["doc_id", "text_hash"]
        docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        if not self.languages:
            return docs.select(
                *keys, F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            ).distinct()

        occurrences = docs.select(
            *keys, F.explode_outer(words("text")).alias("feature")
        )
        gains = F.slice("evidence", 2, len(self.languages))
        scale = F.greatest("n", F.lit(1)) * FIXED_POINT_SCALE
        totals = self.words.totals(occurrences, keys, self._by_ngrams).withColumn(
            "most", F.array_max(gains)
        )
        best_lang = F.get(
            F.lit(self.languages), F.array_position(gains, F.col("most")) - 1
        )
        normalizer = F.aggregate(
            gains,
            F.lit(0.0),
            lambda acc, gain: acc + F.pow(10.0, (gain - F.col("most")) / scale),
        )
        lang = F.when(F.col("n") > 0, best_lang).otherwise(UNDETERMINED)
        return totals.select(
            *keys,
            lang.alias("lang"),
            (F.col("evidence")[0] / scale / normalizer).alias("score"),
        )


def _count_features_by_language(
    word_counts: DataFrame, max_order: int
) -> dict[str, list[int]]:
    """Count the words and the n-grams of each order per language, sorted by descending word count."""
    ngrams_per_word = [
        F.greatest(F.length(_pad_word("feature", n)) - n + 1, F.lit(0))
        for n in range(1, max_order + 1)
    ]
    sums = F.array(
        *(F.sum(F.col("count") * n_features) for n_features in [1, *ngrams_per_word])
    )
    totals = (
        word_counts.groupBy("lang")
        .agg(sums)
        .orderBy("lang")
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(totals) > MAX_LABELS:
        raise ValueError(
            f"lang has over {MAX_LABELS:,} distinct values, which cannot be languages"
        )
    return dict(sorted(totals, key=lambda row: -row[1][WHOLE_WORD_ORDER]))


def _build_feature_table(
    counts: DataFrame, order: Column, totals: dict[str, list[int]]
) -> FeatureTable:
    """Convert the ``count`` per lang and feature into evidence, and select the features that fit in a broadcast."""
    width = 1 + len(totals)
    max_total = max(map(max, totals.values()), default=1)
    unseen_log_frequency = min(UNSEEN_LOG_FREQUENCY, math.log10(0.5 / max_total))

    def compute_gain(lang: str) -> Column:
        total = F.get(F.lit(totals[lang]), order)
        frequency = F.try_divide(
            F.sum(F.when(F.col("lang") == lang, F.col("count"))), total
        )
        return F.coalesce(
            F.floor((F.log10(frequency) - unseen_log_frequency) * FIXED_POINT_SCALE),
            F.lit(0),
        )

    evidence = F.array(
        F.lit(FIXED_POINT_SCALE).cast("long"), *map(compute_gain, totals)
    ).alias("evidence")
    level = F.when(
        F.length("feature") <= MAX_BROADCAST_FEATURE_LENGTH,
        F.floor(F.log2(F.sum("count"))),
    ).alias("level")
    features = store(counts.groupBy("feature").agg(evidence, level))

    level_sizes = dict(
        sorted(
            features.df.dropna(subset="level").groupBy("level").count().collect(),
            reverse=True,
        )
    )
    broadcast_limit = get_row_limit(counts, BROADCAST_ROWS) // math.ceil(
        width / BROADCAST_VALUES_PER_ROW
    )
    broadcast_levels = [
        level
        for level, size in zip(level_sizes, accumulate(level_sizes.values()))
        if size <= broadcast_limit
    ]
    frequent = features.df.filter(F.col("level").isin(broadcast_levels)).drop("level")
    return FeatureTable(
        features.df.drop("level"),
        frequent,
        sum(map(level_sizes.get, broadcast_levels)) == features.size,
        width,
    )


def fit_language_model(training_docs: DataFrame, max_order: int = 4) -> LanguageModel:
    """Fit a model by counting every word and n-gram in ``training_docs`` (text, lang), without truncating the texts.

    Rows with a null lang or no letters contribute nothing, and duplicate rows are counted each time. Other columns are
    ignored. Empty input returns a model with no languages.
    """
    occurrences = training_docs.filter(F.isnotnull("lang")).select(
        "lang", F.explode(words("text")).alias("feature")
    )
    word_counts = store(occurrences.groupBy("lang", "feature").count()).df
    ngrams = word_counts.select(
        "lang",
        "count",
        F.explode(_extract_ngrams("feature", max_order)).alias("feature"),
    )
    ngram_counts = ngrams.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    totals = _count_features_by_language(word_counts, max_order)
    tables = run_concurrently(
        training_docs.sparkSession,
        lambda: _build_feature_table(word_counts, F.lit(WHOLE_WORD_ORDER), totals),
        lambda: _build_feature_table(ngram_counts, F.length("feature"), totals),
    )
    return LanguageModel(list(totals), *tables, max_order)
