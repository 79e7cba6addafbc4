"""Goal success and survival reports by goal type, plan and tracking method."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    product,
    when,
)

from tallyhouse.functions.labels import canonicalize_label, status_label
from tallyhouse.functions.numbers import is_finite, sum_or_zero
from tallyhouse.functions.times import (
    SECONDS_PER_DAY,
    days_between,
    start_of_day,
    start_of_month,
)
from tallyhouse.operators.columns import filled_rows
from tallyhouse.operators.quantiles import (
    WEIGHT_COLUMN,
    build_histogram,
    median_agg,
    rank_values,
)
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.repairs import goal_version_history
from tallyhouse.reports.facts import (
    FactTables,
    count_status,
    goal_type,
    plan_label,
    success_rate,
    tracking_method,
    count_won_and_lost,
)
from tallyhouse.schema.lookups import FITBIT_METRICS, STRAVA_METRICS
from tallyhouse.schema.staging import (
    GOAL_KEY,
    ONGOING,
    STG_DATAPOINTS,
    STG_FITBIT,
    STG_GOALS,
    STG_PLEDGES,
    STG_STRAVA,
)


def goal_success_cube(spark: SparkSession, source: str) -> DataFrame:
    """Compute success rates by goal type, tracking method and user plan, with subtotals labeled `all`.

    Each goal version counts once. `success_rate` is the fraction of finished goals that were won, so ongoing goals
    don't lower it.
    """
    facts = FactTables(spark, source)
    dimensions = ["goal_type", "tracking", "plan"]
    # Pre-aggregate so the join sees only a few rows per user, regardless of how many goals a user owns.
    user_goal_counts = facts.goals.groupBy(
        "user_id", goal_type(), tracking_method()
    ).agg(
        count("*").alias("goals"),
        *count_won_and_lost(),
        count_status(ONGOING, "ongoing"),
    )
    return (
        user_goal_counts.join(facts.users.select("user_id", plan_label()), "user_id")
        .cube(*dimensions)
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("goals", "won", "lost", "ongoing")
            )
        )
        .fillna("all", dimensions)
        .select("*", success_rate())
    )


def goal_survival_curve(
    spark: SparkSession, source: str, as_of: date = date(2020, 1, 1)
) -> DataFrame:
    """Estimate the survival curve of each goal type by duration in days (Kaplan and Meier, 1958).

    Goals still running at `as_of` are right-censored. Each window partition has only one row per duration.
    """
    cutoff = start_of_day(as_of)
    has_ended = (col("completion_status") != ONGOING) & (col("end_date") < cutoff)
    duration = days_between(
        "created_at", when(has_ended, col("end_date")).otherwise(cutoff)
    )
    duration_counts = (
        FactTables(spark, source)
        .goals.filter((col("created_at") < cutoff) & (duration >= 0))
        .groupBy(goal_type(), duration.alias("duration_days"))
        .agg(count("*").alias("goals"), count_if(has_ended).alias("ended"))
    )
    type_window = Window.partitionBy("goal_type")
    survival = product(1 - col("ended") / col("at_risk")).over(
        type_window.orderBy("duration_days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("goals").over(type_window.orderBy(desc("duration_days")))
        )
        .filter("ended > 0")
        .select(
            "goal_type", "duration_days", "at_risk", "ended", survival.alias("survival")
        )
    )


def goal_restart_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Compute the success rate of goal versions, grouped by the outcome of the previous version.

    First attempts are labeled `none`. `mean_pause_days` is measured from the previous version's end to the restart.
    """
    return (
        goal_version_history(spark, source)
        .groupBy(
            coalesce(status_label("previous_status"), lit("none")).alias(
                "previous_outcome"
            )
        )
        .agg(
            count("*").alias("goals"),
            *count_won_and_lost(),
            (avg("gap_seconds") / SECONDS_PER_DAY).alias("mean_pause_days"),
        )
        .select("*", success_rate())
    )


def tracking_method_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare manual logging and each integration by goals, users, entries per goal, derailments and success rate.

    A goal's `method` is its integration, or `manual`. `median_entries` is exact and counts goals without entries as 0,
    so that a few high-volume automated goals can't inflate a method's apparent activity.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS, STG_PLEDGES)
    goals = facts.goals.withColumn(
        "method", coalesce(lower("autodata_source"), lit("manual"))
    )
    derailment_counts = facts.derailments.groupBy(*GOAL_KEY).agg(
        count("*").alias("derailments")
    )
    volume_histogram = (
        goals.join(facts.goal_logging, GOAL_KEY, "left")
        .join(derailment_counts, GOAL_KEY, "left")
        .groupBy("method", coalesce("entries", lit(0)).alias("volume"))
        .agg(
            count("*").alias(WEIGHT_COLUMN),
            sum_or_zero("derailments").alias("derailments"),
            *count_won_and_lost(),
        )
    )
    method_stats = (
        rank_values(volume_histogram, ["method"], "volume")
        .groupBy("method")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("goals"),
            F.sum(col("volume") * col(WEIGHT_COLUMN)).alias("entries"),
            median_agg("volume").alias("median_entries"),
            *(
                F.sum(measure).alias(measure)
                for measure in ("derailments", "won", "lost")
            ),
        )
    )
    user_counts = goals.groupBy("method").agg(count_distinct("user_id").alias("users"))
    return method_stats.join(user_counts, "method").select(
        "method",
        "goals",
        "users",
        "entries",
        "median_entries",
        "derailments",
        success_rate(),
    )


def strava_group_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate goals, outcomes and entries by Strava activity group and metric. A goal counts once per pair."""
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS, STG_STRAVA)
    memberships = filled_rows(facts.staging[STG_STRAVA], GOAL_KEY).select(
        *GOAL_KEY,
        coalesce("activity_group", lit("ungrouped")).alias("activity_group"),
        canonicalize_label(STRAVA_METRICS, "metrics", "unknown").alias("metric"),
    )
    return (
        memberships.distinct()
        .join(facts.goals, GOAL_KEY)
        .join(facts.goal_logging, GOAL_KEY, "left")
        .groupBy("activity_group", "metric")
        .agg(
            count("*").alias("goals"),
            count_distinct("user_id").alias("users"),
            *count_won_and_lost(),
            sum_or_zero("entries").alias("entries"),
        )
    )


def fitbit_metric_trends(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and exact median of logged values by Fitbit metric and month.

    Entries from any source are joined to their goal's metrics and assigned to a month by `entry_date`. A goal with
    two metrics counts under both. A mean far from the median suggests data entry errors.
    """
    facts = FactTables(spark, source, STG_DATAPOINTS, STG_FITBIT)
    group_keys = ["metric", "month"]
    metrics = facts.staging[STG_FITBIT].select(
        *GOAL_KEY, canonicalize_label(FITBIT_METRICS, "metrics").alias("metric")
    )
    entries = facts.entries.filter(is_finite("value")).select(
        *GOAL_KEY, start_of_month("entry_date").alias("month"), "value"
    )
    metric_entries = skew_join(
        entries, filled_rows(metrics, metrics.columns).distinct(), GOAL_KEY
    )
    dated_entries = prepare_for_reuse(filled_rows(metric_entries, ["month"]))
    means = dated_entries.groupBy(*group_keys).agg(
        count_distinct(*GOAL_KEY).alias("goals"),
        count("*").alias("entries"),
        avg("value").alias("mean_value"),
    )
    ranked = rank_values(
        build_histogram(dated_entries, group_keys, "value"), group_keys, "value"
    )
    return means.join(
        ranked.groupBy(*group_keys).agg(median_agg("value").alias("median_value")),
        group_keys,
    )
