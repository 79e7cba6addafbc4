"""User conversion funnel from first goal to payment and continued activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, posexplode, try_divide, when

from tallyhouse.functions.times import start_of_month, seconds_between
from tallyhouse.operators.loading import union_sources
from tallyhouse.operators.quantiles import (
    WEIGHT_COLUMN,
    build_histogram,
    median_agg,
    rank_values,
)
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.ledger import is_derailment
from tallyhouse.reports.facts import FactTables
from tallyhouse.schema.staging import STG_DATAPOINTS, STG_GOALS, STG_PLEDGES
from tallyhouse.sources.scratch import materialize


def _advance_funnel_step(
    users: DataFrame, events: DataFrame, time_condition: Column
) -> DataFrame:
    """Find each user's first event matching `time_condition` and the elapsed `seconds`. Users without one are dropped.

    Only `user_id` and `logged_at` are read from the events, and no sort is needed. The result is materialized so the
    next step can tell whether it is small enough to broadcast.
    """
    candidates = skew_join(
        events.select("user_id", "logged_at"), users, ["user_id"]
    ).filter(time_condition)
    first_events = candidates.groupBy("user_id", "cohort_month").agg(
        F.min("logged_at").alias("reached_at"),
        F.min(seconds_between("reached_at", "logged_at")).alias("seconds"),
    )
    return materialize(first_events)


def _get_users_by_step(facts: FactTables) -> dict[str, DataFrame]:
    """Return the users who reach each step, keyed by step name in funnel order."""
    derailments = materialize(
        facts.ledger.filter(is_derailment()).select("user_id", "logged_at", "charge")
    )
    at_or_after = expr("logged_at >= reached_at")
    after = expr("logged_at > reached_at")
    signups = facts.signups.select(
        "user_id",
        start_of_month("first_day").alias("cohort_month"),
        col("signed_up_at").alias("reached_at"),
        lit(0).cast("bigint").alias("seconds"),
    )
    steps = {"created_goal": materialize(signups)}
    steps["logged_entry"] = _advance_funnel_step(
        steps["created_goal"], facts.entries_with("logged_at"), at_or_after
    )
    steps["derailed"] = _advance_funnel_step(
        steps["logged_entry"], derailments, at_or_after
    )
    steps["paid"] = _advance_funnel_step(
        steps["derailed"], derailments.filter("charge > 0"), at_or_after
    )
    steps["logged_again"] = _advance_funnel_step(
        steps["paid"], facts.entries_with("logged_at"), after
    )
    return steps


def user_conversion_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute each monthly cohort's funnel: creating a first goal, logging, derailing, paying and logging again.

    A user reaches a step at their first matching event, on any goal, at or after their previous step; logging again
    must come strictly after paying. Steps can't be skipped. `conversion` is the fraction of the previous step's users
    who convert, and `median_seconds` is their exact median time to convert. Every cohort includes all five steps.
    """
    steps = _get_users_by_step(
        FactTables(spark, source, STG_GOALS, STG_DATAPOINTS, STG_PLEDGES)
    )
    group_keys = ["cohort_month", "step_name"]
    ranked_durations = rank_values(
        build_histogram(union_sources(steps, "step_name"), group_keys, "seconds"),
        group_keys,
        "seconds",
    )
    step_stats = ranked_durations.groupBy(*group_keys).agg(
        F.sum(WEIGHT_COLUMN).alias("users"), median_agg("seconds").alias("median")
    )

    cohorts = steps["created_goal"].select("cohort_month").distinct()
    cohort_steps = cohorts.select(
        "*", posexplode(lit(list(steps))).alias("earlier_steps", "step_name")
    )
    previous_users = lag("users").over(
        Window.partitionBy("cohort_month").orderBy("earlier_steps")
    )
    return (
        cohort_steps.join(step_stats, group_keys, "left")
        .fillna({"users": 0})
        .select(
            "cohort_month",
            (col("earlier_steps") + 1).alias("step"),
            "step_name",
            "users",
            try_divide("users", previous_users).alias("conversion"),
            when(col("earlier_steps") > 0, col("median")).alias("median_seconds"),
        )
    )
