"""Estimate the effect of raising a pledge using coarsened exact matching (Iacus, King and Porro, 2012).

Each goal's lifetime is split into fixed windows so that covariates precede the treatment and outcomes follow it.
Only goals still open at the end of the treatment window are eligible. This avoids immortal time bias, where treated
goals look better just for surviving long enough to be treated. Comparisons use stratum aggregates rather than pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bool_or,
    col,
    count,
    date_add,
    expr,
    floor,
    isnull,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.functions.numbers import bitset_agg
from tallyhouse.functions.times import to_utc_date, days_between
from tallyhouse.operators.columns import without_nulls
from tallyhouse.plans.ledger import is_derailment
from tallyhouse.reports.facts import REPORT_YEAR, FactTables, goal_type, tracking_method
from tallyhouse.schema.staging import (
    GOAL_KEY,
    ONGOING,
    STG_DATAPOINTS,
    STG_GOALS,
    STG_PLEDGES,
    WON,
)
from tallyhouse.sources.literals import create_literal_table

# Inclusive window bounds, in days since goal creation.
BASELINE_WINDOW = (0, 13)
TREATMENT_WINDOW = (14, 41)
FOLLOW_UP_WINDOW = (42, 69)
RETENTION_WINDOW = (70, 97)

# Bin width used to coarsen baseline active days for matching.
ACTIVITY_BIN_WIDTH = 3
# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def _select_eligible_goals(facts: FactTables, year: int) -> DataFrame:
    """Return treated goals (pledge voluntarily `raised`) and control goals (pledge unchanged) with their history."""
    age_days = days_between("created_at", "logged_at")
    pledge_delta = col("amount_after") - col("amount_before")

    def count_active_days(first_day: int, last_day: int) -> Column:
        return bit_count(
            bitset_agg(
                when(age_days.between(first_day, last_day), age_days - first_day)
            )
        )

    activity_stats = (
        facts.entries_with(*GOAL_KEY, "logged_at")
        .groupBy(*GOAL_KEY)
        .agg(
            count_active_days(*BASELINE_WINDOW).alias("baseline_days"),
            count_active_days(*FOLLOW_UP_WINDOW).alias("follow_up_days"),
            count_active_days(*RETENTION_WINDOW).alias("retention_days"),
        )
    )

    in_baseline = age_days <= BASELINE_WINDOW[1]
    in_treatment_window = age_days.between(*TREATMENT_WINDOW)
    pledge_flags = facts.ledger.groupBy(*GOAL_KEY).agg(
        (F.sum(when(in_baseline, pledge_delta)) > 0).alias("had_stake"),
        bool_or(in_baseline & is_derailment()).alias("had_derailed"),
        bool_or(in_treatment_window & (pledge_delta > 0) & ~is_derailment()).alias(
            "raised"
        ),
        bool_or(in_treatment_window & (pledge_delta != 0)).alias("moved"),
    )

    is_observed = (F.year("created_at") == year) & (
        F.year(date_add(to_utc_date("created_at"), RETENTION_WINDOW[1])) == year
    )
    is_open_after_treatment = isnull("end_date") | (
        days_between("created_at", "end_date") > TREATMENT_WINDOW[1]
    )
    goals = facts.goals.filter(is_observed & is_open_after_treatment).select(
        *GOAL_KEY, goal_type(), tracking_method(), "completion_status"
    )
    histories = (
        goals.join(activity_stats, GOAL_KEY, "left")
        .join(pledge_flags, GOAL_KEY, "left")
        .fillna(0)
        .fillna(False)
    )
    return histories.filter("raised OR NOT moved")


def _estimate_stratified_effects(observations: DataFrame) -> DataFrame:
    """Estimate the average treatment effect on the treated for each outcome, weighting strata by treated count."""

    def build_arm_stats(name: str, in_arm: Column) -> list[Column]:
        value = when(in_arm, col("value"))
        sum_squares = var_pop(value) * count(value)
        return [
            count(value).alias(f"n_{name}"),
            avg(value).alias(f"mean_{name}"),
            sum_squares.alias(f"scatter_{name}"),
        ]

    strata = observations.groupBy("outcome", "stratum").agg(
        *build_arm_stats("up", col("raised")), *build_arm_stats("same", ~col("raised"))
    )

    def sum_matched(expression: str) -> Column:
        return expr(f"sum(CASE WHEN n_up > 0 AND n_same > 0 THEN {expression} END)")

    num_matched = sum_matched("n_up")
    pooled_variance = try_divide(
        sum_matched("scatter_up + scatter_same"), sum_matched("n_up + n_same - 2")
    )
    return strata.groupBy("outcome").agg(
        F.sum("n_up").alias("raised_goals"),
        num_matched.alias("matched_goals"),
        sum_matched("n_same").alias("control_goals"),
        (sum_matched("n_up * mean_up") / num_matched).alias("raised_mean"),
        (sum_matched("n_up * mean_same") / num_matched).alias("control_mean"),
        (sum_matched("n_up * (mean_up - mean_same)") / num_matched).alias("effect"),
        (
            sqrt(pooled_variance * sum_matched("n_up * (1 + n_up / n_same)"))
            / num_matched
        ).alias("std_error"),
        expr(
            "try_divide(sum(n_up * mean_up), sum(n_up)) - try_divide(sum(n_same * mean_same), sum(n_same))"
        ).alias("unadjusted_difference"),
    )


def estimate_pledge_effect(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate the effect of raising a pledge in weeks 3 to 6 on a goal's later activity, retention and success.

    Treated goals are matched to controls on goal type, tracking method, and their activity level, stake status and
    derailment status in the first two weeks. The `baseline_active_days` row is a balance check: it is measured before
    treatment, so its effect should be near zero. Unobserved confounders, such as motivation, are not controlled for.
    The 95% confidence interval assumes independent goals, so it is somewhat too narrow when one user owns many.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS, STG_PLEDGES)
    outcomes = {
        "baseline_active_days": col("baseline_days"),
        "active_days": col("follow_up_days"),
        "retained": col("retention_days") > 0,
        "won": when(
            col("completion_status") != ONGOING, col("completion_status") == WON
        ),
    }
    activity_bin = floor(col("baseline_days") / ACTIVITY_BIN_WIDTH)
    goals = _select_eligible_goals(facts, year).select(
        struct(
            "goal_type", "tracking", "had_stake", "had_derailed", activity_bin
        ).alias("stratum"),
        "raised",
        *(outcome.cast("double").alias(name) for name, outcome in outcomes.items()),
    )
    observations = without_nulls(
        goals.unpivot(["stratum", "raised"], list(outcomes), "outcome", "value"),
        ["value"],
    )
    margin = Z_95 * col("std_error")
    return (
        create_literal_table(spark, [(name,) for name in outcomes], "outcome string")
        .join(_estimate_stratified_effects(observations), "outcome", "left")
        .fillna(0, ["raised_goals", "matched_goals", "control_goals"])
        .withColumns(
            {
                "effect_low": col("effect") - margin,
                "effect_high": col("effect") + margin,
            }
        )
    )
