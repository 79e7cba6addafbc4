"""Quality rules with cutoffs calibrated to bound the rate at which good documents are rejected.

Each rule has a range of cutoffs, and a level selects the same relative position in every range. For each stratum, such
as a language, an exact binomial test on labelled documents certifies the levels with a low enough false rejection rate,
as in Angelopoulos et al., "Learn then test" (2021). Only built-in Spark operations are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm.columns import column, unique_column_name
from tallyhouse.llm.labels import get_consistent_labels
from tallyhouse.sources.scratch import materialize


class QualityRule(NamedTuple):
    """A check of `statistic`, a SQL expression over text counts, against a cutoff between `strictest` and `laxest`."""

    name: str
    statistic: str
    strictest: float
    laxest: float

    def cutoff(self, level: Column) -> Column:
        """Interpolate the cutoff for a level from 0 (strictest) to 1 (most lenient)."""
        return self.strictest + level * (self.laxest - self.strictest)

    def fails(self, cutoff: Column) -> Column:
        """Return whether the statistic violates the cutoff. False if they are equal or either is null."""
        statistic = expr(self.statistic)
        return coalesce(
            statistic > cutoff if self.laxest > self.strictest else statistic < cutoff,
            lit(False),
        )


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.1, 2.0),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.2, 0.9),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.15, 0.9),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 10.0, 40.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 3.0, 1.0),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_words)", 0.05, 0.5),
)

# Documents that match this predicate are rejected regardless of calibration.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_NUM_CUTOFF_LEVELS = 40


def compute_allowed_failures(
    trials_df: DataFrame, risk: float, significance: float
) -> DataFrame:
    """For each distinct `trials` value, compute the most failures (`allowed`) that certify a failure rate below `risk`.

    This is the largest k with P(Binomial(trials, risk) <= k) <= `significance`. If there is none, the row is omitted.
    Probabilities are computed from the ratios of consecutive terms. The truncated tails sum to less than 1e-25.
    """
    n, k = col("trials"), col("allowed")
    half_width = 12 * sqrt(n * risk) + 40
    k_range = sequence(
        greatest(floor(n * risk - half_width), lit(0)),
        least(ceil(n * risk + half_width), n),
    )
    total_window = Window.partitionBy("trials")
    cumulative_window = total_window.orderBy("allowed")
    log_ratio = coalesce(log(try_divide((n - k + 1) * risk, k * (1 - risk))), lit(0.0))
    terms = trials_df.select(n).distinct().withColumn("allowed", explode(k_range))
    terms = terms.withColumn("log_weight", F.sum(log_ratio).over(cumulative_window))
    terms = terms.withColumn(
        "weight", exp(col("log_weight") - F.max("log_weight").over(total_window))
    )
    cdf = terms.withColumn(
        "tail",
        F.sum("weight").over(cumulative_window) / F.sum("weight").over(total_window),
    )
    return (
        cdf.filter(col("tail") <= significance)
        .groupBy("trials")
        .agg(F.max(k).alias("allowed"))
    )


def _count_rejections(holdout: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Count rejected good and bad documents per stratum and level, with each rule `waived` in turn and with none."""
    levels = lit([step / _NUM_CUTOFF_LEVELS for step in range(_NUM_CUTOFF_LEVELS + 1)])

    def count_failed_levels(rule: QualityRule) -> Column:
        failed_levels = F.filter(levels, lambda level: rule.fails(rule.cutoff(level)))
        return when(rule.fails(lit(rule.strictest)), size(failed_levels))

    failure_profile = array(*map(count_failed_levels, rules)).alias("profile")
    profile_counts = holdout.groupBy("stratum", "is_good", failure_profile).count()
    rule_names = lit([rule.name for rule in rules])
    variants = profile_counts.withColumn(
        "waived", explode(array_append(rule_names, lit(None).cast("string")))
    )
    active_failures = F.filter(
        "profile", lambda _, index: ~rule_names[index].eqNullSafe(col("waived"))
    )
    by_max_failed = variants.groupBy(
        "stratum", "is_good", "waived", array_max(active_failures).alias("failed")
    )
    level_counts = by_max_failed.agg(F.sum("count").alias("n")).select(
        "*", posexplode(levels).alias("step", "level")
    )
    return level_counts.groupBy("stratum", "waived", "level").agg(
        expr("sum(if(is_good, n, 0)) AS trials"),
        expr("sum(if(is_good AND failed > step, n, 0)) AS good_rejected"),
        expr("sum(if(NOT is_good AND failed > step, n, 0)) AS bad_rejected"),
    )


def calibrate_cutoffs(
    counts_df: DataFrame,
    labels: DataFrame,
    stratum_col: str,
    risk: float = 0.05,
    significance: float = 0.05,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    key_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """Select `cutoffs` per stratum from all labelled rows in the output of `with_text_counts`. Label 1 means good.

    With probability 1 - `significance`, jointly across strata, the cutoffs reject at most a `risk` fraction of the good
    documents that pass the base rule. Levels are nested, so fixed-sequence testing from the most lenient one needs no
    correction. A Bonferroni correction covers the strata and the option of waiving one rule per stratum. Certified
    settings are ranked by most bad documents rejected, then fewest good documents rejected, then strictness.

    Strata with too few good documents to certify any setting are omitted. Null is treated as its own stratum. Duplicate
    keys count once, and null or conflicting labels are ignored.
    """
    statistics = [
        expr(rule.statistic).alias(f"statistic{index}")
        for index, rule in enumerate(rules)
    ]
    row = struct(column(stratum_col).alias("stratum"), *statistics)
    documents = (
        counts_df.filter(f"NOT ({BASE_RULE})")
        .groupBy(column(key_col).alias("id"))
        .agg(F.min(row).alias("row"))
    )
    holdout = documents.join(
        get_consistent_labels(labels, key_col, label_col), "id"
    ).selectExpr("row.*", "label = 1 AS is_good")
    holdout_rules = [
        rule._replace(statistic=f"statistic{index}") for index, rule in enumerate(rules)
    ]
    rejection_counts = materialize(_count_rejections(holdout, holdout_rules))

    num_tests = max(rejection_counts.filter("level = 0").count(), 1)
    allowed_failures = compute_allowed_failures(
        rejection_counts, risk, significance / num_tests
    )
    certified = rejection_counts.join(allowed_failures, "trials").filter(
        "good_rejected <= allowed"
    )
    sort_keys = "-bad_rejected, good_rejected, waived, level, trials, bad_rejected"
    best_settings = (
        certified.groupBy("stratum")
        .agg(expr(f"min(struct({sort_keys})) AS best"))
        .select("stratum", "best.*")
    )
    cutoffs = [
        when(~col("waived").eqNullSafe(rule.name), rule.cutoff(col("level")))
        for rule in rules
    ]
    cutoffs_by_rule = map_from_arrays(
        lit([rule.name for rule in rules]), array(*cutoffs)
    ).alias("cutoffs")
    return materialize(
        best_settings.select(
            "stratum",
            cutoffs_by_rule,
            expr("trials AS good"),
            "good_rejected",
            "bad_rejected",
        )
    )


def apply_rules(
    counts_df: DataFrame,
    calibration: DataFrame,
    stratum_col: str,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add `base_failed`, the calibrated `failed_rules`, and `kept` to the output of `with_text_counts`.

    Null and empty texts fail the base rule. Only the base rule applies in strata without cutoffs, and a value equal to
    its cutoff passes. Duplicate rows get the same result. Existing columns with these three names are overwritten.
    Empty input produces empty output.

    The calibration is materialized, so Spark can broadcast it if it is small enough, or else split skewed partitions.
    """
    join_key = unique_column_name(counts_df, "stratum")
    cutoffs_col = unique_column_name(counts_df, "cutoffs")
    cutoffs_df = calibration.select("stratum", "cutoffs").toDF(join_key, cutoffs_col)
    joined = counts_df.join(
        cutoffs_df, column(stratum_col).eqNullSafe(col(join_key)), "left"
    )
    failed_rules = array_compact(
        array(
            *(
                when(rule.fails(col(cutoffs_col)[rule.name]), rule.name)
                for rule in rules
            )
        )
    )
    evaluated = joined.withColumns(
        {"base_failed": expr(BASE_RULE), "failed_rules": failed_rules}
    )
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    ).drop(join_key, cutoffs_col)
