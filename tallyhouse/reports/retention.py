"""User retention, churn and reactivation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    when,
)

from tallyhouse.functions.numbers import sum_or_zero, sum_if
from tallyhouse.functions.times import to_utc_date, start_of_month
from tallyhouse.plans.ledger import is_derailment
from tallyhouse.reports.facts import REPORT_YEAR, FactTables
from tallyhouse.reports.months import (
    expand_by_month,
    mask_contains_month,
    month_index,
    months_before_mask,
    single_month_mask,
)
from tallyhouse.schema.staging import STG_DATAPOINTS, STG_GOALS, STG_PLEDGES
from tallyhouse.sources.literals import build_calendar

# Inclusive ranges of days since a user's first goal, used to measure early activity, later charges and retention.
EARLY_DAY_RANGE = (0, 29)
LATER_DAY_RANGE = (30, 89)
RETENTION_DAY_RANGE = (60, 89)
# Minimum number of days with entries in the early period for each activity level.
ACTIVITY_LEVEL_THRESHOLDS = {"high": 20, "medium": 10, "low": 1, "none": 0}


def _build_active_month_masks(facts: FactTables, year: int) -> DataFrame:
    month_mask = bit_or(single_month_mask(month_index("logged_at", year)))
    return (
        facts.entries_with("user_id", "logged_at")
        .groupBy("user_id")
        .agg(month_mask.alias("months"))
    )


def cohort_retention(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each cohort's retention rate for each month of a year. A user's cohort is the month of their first goal.

    Every cohort has a row for each month from its cohort month onward, even with no active users. Cohorts from earlier
    years are included, and `months_since` aligns cohorts by age.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS)
    users_by_mask = (
        facts.signups.join(_build_active_month_masks(facts, year), "user_id", "left")
        .groupBy(start_of_month("first_day").alias("cohort_month"), "months")
        .agg(count("*").alias("users"))
    )
    months_since = col("number") - month_index("cohort_month", year)
    return (
        expand_by_month(users_by_mask, year)
        .filter(months_since >= 0)
        .groupBy(
            "cohort_month",
            col("month").alias("activity_month"),
            months_since.alias("months_since"),
        )
        .agg(
            F.sum("users").alias("cohort_users"),
            sum_if(mask_contains_month("months", col("number")), "users").alias(
                "active_users"
            ),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def monthly_user_flows(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count active, new, retained, returned and churned users for each month.

    A user is active in a month if they log an entry in it. Active users are new if never active before, retained if
    also active in the previous month, and otherwise returned. Churned users were active last month but not this month.
    """
    users_by_mask = (
        _build_active_month_masks(FactTables(spark, source), year)
        .groupBy("months")
        .agg(count("*").alias("users"))
    )
    month_number = col("number")
    is_active = mask_contains_month("months", month_number)
    was_active = mask_contains_month("months", month_number - 1)
    has_history = col("months").bitwiseAND(months_before_mask(month_number)) != 0
    flow_conditions = {
        "active_users": is_active,
        "new_users": is_active & ~has_history,
        "retained_users": is_active & was_active,
        "returned_users": is_active & has_history & ~was_active,
        "churned_users": was_active & ~is_active,
    }
    by_month = expand_by_month(users_by_mask, year).groupBy("month")
    monthly_counts = by_month.agg(
        *(
            sum_if(condition, "users").alias(name)
            for name, condition in flow_conditions.items()
        )
    )
    return (
        build_calendar(spark, year, "month")
        .join(monthly_counts, "month", "left")
        .fillna(0)
    )


def retention_by_early_behavior(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute retention in days 60 to 89 and later charges by activity and derailment in a user's first 30 days.

    Only users whose first 90 days all fall within the year are included, so recent signups aren't counted as churned.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS, STG_PLEDGES)
    observation_end = date_add("first_day", LATER_DAY_RANGE[1])
    eligible_users = facts.signups.filter(
        (F.year("first_day") == year) & (F.year(observation_end) == year)
    )
    derailments = facts.ledger.filter(is_derailment())
    charges = derailments.groupBy("user_id", to_utc_date("logged_at").alias("day")).agg(
        F.sum("charge").alias("charge")
    )
    daily_activity = facts.daily_entries("user_id").unionByName(
        charges, allowMissingColumns=True
    )

    tenure_days = datediff("day", "first_day")
    has_entries = isnotnull("entries")
    user_metrics = (
        eligible_users.join(daily_activity, "user_id", "left")
        .groupBy("user_id")
        .agg(
            count_if(has_entries & tenure_days.between(*EARLY_DAY_RANGE)).alias(
                "early_days"
            ),
            (
                count_if(isnotnull("charge") & tenure_days.between(*EARLY_DAY_RANGE))
                > 0
            ).alias("derailed_early"),
            bool_or(has_entries & tenure_days.between(*RETENTION_DAY_RANGE)).alias(
                "is_retained"
            ),
            sum_if(tenure_days.between(*LATER_DAY_RANGE), "charge").alias(
                "later_charged"
            ),
        )
    )
    activity_level = coalesce(
        *(
            when(col("early_days") >= min_days, name)
            for name, min_days in ACTIVITY_LEVEL_THRESHOLDS.items()
        )
    )
    return user_metrics.groupBy(
        activity_level.alias("early_activity"), "derailed_early"
    ).agg(
        count("*").alias("users"),
        count_if("is_retained").alias("retained_users"),
        (count_if("is_retained") / count("*")).alias("retention"),
        sum_or_zero("later_charged").alias("later_charged"),
    )
