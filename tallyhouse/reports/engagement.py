"""Engagement reports on the volume, consistency and timing of user logging."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    day,
    explode,
    hour,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    weekday,
)

from tallyhouse.functions.numbers import bitset_agg, sum_if
from tallyhouse.functions.parsing import parse_utc_offset
from tallyhouse.functions.times import days_between, start_of_day, start_of_month
from tallyhouse.operators.columns import filled_rows
from tallyhouse.operators.quantiles import (
    WEIGHT_COLUMN,
    build_histogram,
    percentile_agg,
    rank_values,
)
from tallyhouse.operators.sizing import estimate_num_partitions
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.cleaning import standardize
from tallyhouse.plans.ledger import latest_pledge_amount
from tallyhouse.reports.facts import (
    REPORT_YEAR,
    FactTables,
    tracking_method,
    count_won_and_lost,
)
from tallyhouse.schema.staging import (
    GOAL_KEY,
    ONGOING,
    STG_DATAPOINTS,
    STG_GOALS,
    STG_PLEDGES,
)
from tallyhouse.sources.exports import load_merged_exports
from tallyhouse.sources.literals import build_calendar

# Lookback window in days for each metric in `rolling_active_users`.
ACTIVITY_WINDOW_DAYS = {"active_users": 1, "active_7d": 7, "active_28d": 28}


def rolling_active_users(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count entries and exact 1-day, 7-day and 28-day active users for each day of a year.

    Each user is attributed only to their most recent active day, so the counts are additive and need no distinct count.
    A user's window partition has one row per active day, regardless of entry volume.
    """
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days_as_latest = least(
        datediff(next_active_day, "day"), lit(max(ACTIVITY_WINDOW_DAYS.values()))
    )
    activity = (
        FactTables(spark, source)
        .daily_entries("user_id")
        .withColumn("days_as_latest", days_as_latest)
        .groupBy("day", "days_as_latest")
        .agg(count("*").alias("users"), F.sum("entries").alias("entries"))
    )
    days_since_active = col("age")
    daily_metrics = (
        activity.withColumn("age", explode(sequence(lit(0), col("days_as_latest") - 1)))
        .groupBy(date_add("day", days_since_active).alias("day"))
        .agg(
            sum_if(days_since_active == 0, "entries").alias("entries"),
            *(
                sum_if(days_since_active < days, "users").alias(name)
                for name, days in ACTIVITY_WINDOW_DAYS.items()
            ),
        )
    )
    return (
        build_calendar(spark, year, "day").join(daily_metrics, "day", "left").fillna(0)
    )


def summarize_user_engagement(facts: FactTables) -> DataFrame:
    """Return the `user_engagement_summary` columns plus `has_credit_card`."""
    goal_counts = facts.goals.groupBy("user_id").agg(
        count("*").alias("goals"), *count_won_and_lost()
    )
    entry_stats = (
        facts.entries_with("user_id")
        .groupBy("user_id", start_of_month("logged_at"))
        .agg(
            count("*").alias("entries"),
            bit_count(bitset_agg(day("logged_at"))).alias("days"),
            F.min("logged_at").alias("first"),
            F.max("logged_at").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("days").alias("active_days"),
            F.min("first").alias("first_logged_at"),
            F.max("last").alias("last_logged_at"),
        )
    )
    return (
        facts.users.join(goal_counts, "user_id", "left")
        .join(entry_stats, "user_id", "left")
        .join(facts.charges_by("user_id"), "user_id", "left")
        .fillna(
            0,
            [
                "goals",
                "won",
                "lost",
                "entries",
                "active_days",
                "derailments",
                "charged",
            ],
        )
    )


def user_engagement_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per user with their plan, goals, outcomes, logging activity, derailments and charges.

    The only join key is `user_id`, so `entries` includes duplicates and entries for unknown goals. `active_days`
    counts the UTC days with at least one entry. This summary feeds user segmentation and the revenue regression.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS, STG_PLEDGES)
    return summarize_user_engagement(facts).drop("has_credit_card")


def _find_monthly_streaks(entries: DataFrame) -> DataFrame:
    """Return each goal's runs of consecutive entry dates as `start` and `days`, split at month boundaries.

    Each month's dates are shuffled as a single bitset. A run starts at a set bit that follows an unset bit. Adding 1 at
    that position flips every bit in the run plus the next one, which gives the run length.
    """
    by_month = entries.groupBy(*GOAL_KEY, start_of_month("entry_date").alias("month"))
    return (
        by_month.agg(bitset_agg(day("entry_date")).alias("dates"))
        .selectExpr("*", "explode(sequence(1, 31)) AS day")
        .filter("bit_get(dates, day) > bit_get(dates, day - 1)")
        .selectExpr(
            *GOAL_KEY,
            "date_add(month, day - 1) AS start",
            "bit_count(dates ^ (dates + shiftleft(1L, day))) - 1 AS days",
        )
    )


def goal_logging_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find each goal's streaks of consecutive entry dates, its longest streak and its longest gap.

    A goal's window partition has at most one row for every two days, regardless of entry volume.
    """
    goal_window = Window.partitionBy(*GOAL_KEY).orderBy("start")
    runs = _find_monthly_streaks(
        FactTables(spark, source).entries_with(*GOAL_KEY, "entry_date")
    ).withColumns(
        {
            # Gaps and islands: runs in the same streak are preceded by the same number of inactive days.
            "streak": unix_date("start")
            + col("days")
            - F.sum("days").over(goal_window),
            "gap": datediff("start", lag(date_add("start", "days")).over(goal_window)),
        }
    )
    streaks = runs.groupBy(*GOAL_KEY, "streak").agg(
        F.sum("days").alias("days"),
        F.min("start").alias("start"),
        F.max("gap").alias("gap"),
    )
    return streaks.groupBy(*GOAL_KEY).agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_streak"),
        F.min(struct(-col("days"), "start"))["start"].alias("longest_start"),
        coalesce(F.max("gap"), lit(0)).cast("bigint").alias("longest_gap"),
    )


def dormant_goals(
    spark: SparkSession,
    source: str,
    as_of: date = date(2020, 1, 1),
    min_idle_days: int = 30,
) -> DataFrame:
    """List the ongoing, unarchived goals idle for at least `min_idle_days`, with the amount still at stake on each.

    `idle_days` is measured from the last entry before `as_of`, or from the goal's creation if it has none. Entries and
    pledge events on or after `as_of` are ignored.
    """
    facts = FactTables(
        spark,
        source,
        STG_GOALS,
        STG_DATAPOINTS,
        STG_PLEDGES,
        logged=(date.min, as_of - timedelta(days=1)),
    )
    cutoff = start_of_day(as_of)
    is_before_cutoff = col("logged_at") < cutoff
    entries = facts.entries_with(*GOAL_KEY, "logged_at").filter(is_before_cutoff)
    last_logged = entries.groupBy(*GOAL_KEY).agg(
        F.max("logged_at").alias("last_logged_at")
    )
    stakes = (
        facts.pledge_events.filter(is_before_cutoff)
        .groupBy(*GOAL_KEY)
        .agg(latest_pledge_amount().alias("stake"))
    )
    return (
        facts.goals.filter((col("completion_status") == ONGOING) & ~col("is_archived"))
        .join(last_logged, GOAL_KEY, "left")
        .withColumn(
            "idle_days", days_between(coalesce("last_logged_at", "created_at"), cutoff)
        )
        .filter(col("idle_days") >= min_idle_days)
        .join(stakes, GOAL_KEY, "left")
        .select(
            *GOAL_KEY,
            "last_logged_at",
            "idle_days",
            coalesce("stake", lit(0)).alias("amount_at_stake"),
        )
    )


def build_heatmap_cells(raw_df: DataFrame, goals: DataFrame) -> DataFrame:
    """Build the `entry_time_heatmap` rows from raw datapoints and deduplicated goals."""
    entries = standardize(
        STG_DATAPOINTS, raw_df.withColumn("offset", parse_utc_offset("created_at"))
    )
    local_times = entries.select(
        *GOAL_KEY, (col("logged_at") + col("offset")).alias("local_time")
    )
    hour_of_week = weekday("local_time") * 24 + hour("local_time")
    entry_hours = filled_rows(local_times, ["local_time"]).select(
        *GOAL_KEY, hour_of_week.alias("cell")
    )
    cells = (
        skew_join(
            entry_hours,
            goals.select(*GOAL_KEY, tracking_method()),
            GOAL_KEY,
            tasks=estimate_num_partitions(raw_df),
        )
        .groupBy("tracking", "cell")
        .agg(count("*").alias("entries"), count_distinct("user_id").alias("users"))
        .selectExpr(
            "tracking",
            "int(cell DIV 24) + 1 AS weekday",
            "cell % 24 AS hour",
            "entries",
            "users",
        )
    )
    return cells.withColumn(
        "share", col("entries") / F.sum("entries").over(Window.partitionBy("tracking"))
    )


def entry_time_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Count manual and automatic entries by local weekday (Monday is 1) and hour.

    The UTC offset in a datapoint's raw goal key is the only time zone data, so `source` must contain raw exports.
    """
    return build_heatmap_cells(
        load_merged_exports(spark, source)[STG_DATAPOINTS],
        FactTables(spark, source).goals,
    )


def entry_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the delay in days from `entry_date` to `logged_at`, per feed and month.

    A one-day difference in either direction can be due to time zones, so it counts as neither early nor late.
    """
    group_keys = ["data_source", "month"]
    delay = col("delay")
    entries = FactTables(spark, source).entries_with("logged_at", "entry_date")
    delays = entries.withColumns(
        {
            "month": start_of_month("logged_at"),
            "delay": days_between("entry_date", "logged_at"),
        }
    )
    ranked = rank_values(
        build_histogram(delays, group_keys, "delay"), group_keys, "delay"
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum(WEIGHT_COLUMN).alias("entries"),
        sum_if(delay < -1, WEIGHT_COLUMN).alias("early_entries"),
        sum_if(delay > 1, WEIGHT_COLUMN).alias("late_entries"),
        percentile_agg("delay", 50).alias("median_delay"),
        percentile_agg("delay", 99).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )
