"""Data quality audits for duplicate and conflicting rows. They produce reports for manual review and delete nothing.

The duplicate reports use the raw exported text, so that each finding can be traced back to its feed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, lower, trim, when

from tallyhouse.functions.times import days_between
from tallyhouse.operators.columns import drop_columns, filled_rows
from tallyhouse.operators.duplicates import (
    find_conflicting_pairs,
    build_duplicate_report,
    sort_report,
)
from tallyhouse.operators.loading import union_reports, union_sources
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.cleaning import load_staging_tables
from tallyhouse.schema.exports import FEED_COLUMN, FEEDS
from tallyhouse.schema.staging import (
    DEDUPLICATION_KEYS,
    GOAL_KEY,
    GOAL_NAME_KEY,
    STAGING_TABLES,
    STG_DATAPOINTS,
    STG_FITBIT,
    STG_GOALS,
    STG_PLEDGES,
    STG_SLOPE_HISTORY,
    STG_STRAVA,
)
from tallyhouse.sources.exports import load_merged_exports
from tallyhouse.sources.literals import create_literal_table

# Dependencies that normalization assumes: name -> (table, determinant columns, dependent column).
FUNCTIONAL_DEPENDENCIES = {
    "user_plan": (STG_GOALS, ["user_id"], "premium_plan"),
    "user_card": (STG_GOALS, ["user_id"], "has_credit_card"),
    "goal_type": (STG_GOALS, GOAL_NAME_KEY, "goal_type"),
    "goal_feed": (STG_GOALS, GOAL_KEY, FEED_COLUMN),
    "strava_metric": (STG_STRAVA, GOAL_KEY, "metrics"),
    "fitbit_metric": (STG_FITBIT, GOAL_KEY, "metrics"),
}

# Date and timestamp columns in each table that must not precede the creation of the row's goal.
POST_CREATION_TIME_COLUMNS = {
    STG_GOALS: ["end_date", "target_date", "updated_at"],
    STG_DATAPOINTS: ["logged_at", "entry_date"],
    STG_PLEDGES: ["logged_at"],
    STG_SLOPE_HISTORY: ["end_date"],
}


def report_staging_duplicates(table: str, raw_df: DataFrame) -> DataFrame:
    """Build the duplicate report for a staging table's raw rows, sorted by goal with the latest version first."""
    report_df = build_duplicate_report(raw_df, DEDUPLICATION_KEYS[table])
    if table == STG_DATAPOINTS:
        report_df = drop_columns(report_df, [FEED_COLUMN])
    return sort_report(report_df, [*GOAL_KEY, "row_num"], descending=["created_at"])


def plan_conflicts(raw_goals_df: DataFrame) -> DataFrame:
    """Return the pairs of conflicting premium plans in each user's goal rows. Blank counts as a plan; null doesn't."""
    return find_conflicting_pairs(raw_goals_df, "user_id", "premium_plan").toDF(
        "user_id", "left_plan", "right_plan", "pair_count"
    )


def _audit_duplicates(spark: SparkSession, source: str, table: str) -> DataFrame:
    return report_staging_duplicates(table, load_merged_exports(spark, source)[table])


def audit_goal_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate goal rows by raw goal key, across all feeds."""
    return _audit_duplicates(spark, source, STG_GOALS)


def audit_datapoint_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate datapoints within each feed. A matching timestamp alone doesn't make a duplicate."""
    return _audit_duplicates(spark, source, STG_DATAPOINTS)


def audit_pledge_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate pledge events within each feed."""
    return _audit_duplicates(spark, source, STG_PLEDGES)


def audit_slope_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate slope history rows within each feed."""
    return _audit_duplicates(spark, source, STG_SLOPE_HISTORY)


def audit_fitbit_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate rows for the same goal in the Fitbit export."""
    return _audit_duplicates(spark, source, STG_FITBIT)


def audit_strava_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate activities for the same goal in the Strava export."""
    return _audit_duplicates(spark, source, STG_STRAVA)


def audit_plan_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report users whose goal rows have conflicting premium plans, with the number of conflicting row pairs.

    The model stores one plan per user, so it discards these users' other plans.
    """
    return plan_conflicts(load_merged_exports(spark, source)[STG_GOALS])


def audit_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of the functional dependencies that normalization relies on.

    `rows_to_change` is the minimum number of rows that would have to be updated for the dependency to hold.
    """
    staging = load_staging_tables(spark, source)
    staging.load(STG_GOALS, STG_STRAVA, STG_FITBIT)

    def select_dependency_columns(
        table: str, determinants: list[str], dependent: str
    ) -> DataFrame:
        padded_keys = [
            key if key in determinants else lit(None).alias(key) for key in GOAL_KEY
        ]
        value = lower(col(dependent).cast("string")).alias("value")
        return filled_rows(staging[table], determinants).select(*padded_keys, value)

    values_df = union_reports(
        {
            name: select_dependency_columns(*spec)
            for name, spec in FUNCTIONAL_DEPENDENCIES.items()
        },
        "dependency",
    )
    groups_df = (
        values_df.groupBy("dependency", *GOAL_KEY, "value")
        .count()
        .groupBy("dependency", *GOAL_KEY)
        .agg((F.sum("count") - F.max("count")).alias("dissenting_rows"))
    )
    metrics_df = groups_df.groupBy("dependency").agg(
        count("*").alias("group_count"),
        count_if(col("dissenting_rows") > 0).alias("violating_groups"),
        F.sum("dissenting_rows").alias("rows_to_change"),
    )
    dependencies_df = create_literal_table(
        spark, [(name,) for name in FUNCTIONAL_DEPENDENCIES], "dependency string"
    )
    return dependencies_df.join(metrics_df, "dependency", "left").fillna(0)


def audit_feed_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the records in each combination of feeds. Overlapping records become duplicates when feeds are merged.

    Records are identified by the goal key in the goals table and by the full cleaned row elsewhere. The child tables'
    duplicate reports compare rows within one feed, so they miss cross-feed duplicates.
    """
    tables = [STG_DATAPOINTS, STG_GOALS, STG_PLEDGES, STG_SLOPE_HISTORY]
    flag_columns = [f"in_{feed}" for feed in FEEDS]
    flag_aggs = [
        bool_or(col(FEED_COLUMN).eqNullSafe(feed)).alias(f"in_{feed}") for feed in FEEDS
    ]

    def get_feed_membership(table: str, df: DataFrame) -> DataFrame:
        record_key = (
            GOAL_KEY
            if table == STG_GOALS
            else [column for column in df.columns if column != FEED_COLUMN]
        )
        return (
            df.groupBy(*record_key)
            .agg(*flag_aggs, count("*").alias("n"))
            .select(*flag_columns, "n")
        )

    staged_tables = zip(
        tables, load_staging_tables(spark, source).load(*tables), strict=True
    )
    return (
        union_reports(
            {table: get_feed_membership(table, df) for table, df in staged_tables},
            "table_name",
        )
        .groupBy("table_name", *flag_columns)
        .agg(count("*").alias("records"), F.sum("n").alias("row_count"))
    )


def audit_timelines(
    spark: SparkSession, source: str, tolerance_days: int = 1
) -> DataFrame:
    """Count dates and timestamps that parse successfully but are invalid because they precede their goal's creation.

    The default tolerance allows for dates recorded in the user's local time zone.
    """
    staging = load_staging_tables(spark, source)
    staging.load(*POST_CREATION_TIME_COLUMNS)

    def compute_days_early(table: str, columns: list[str]) -> DataFrame:
        days_df = staging[table].select(
            *(days_between(column, "created_at").alias(column) for column in columns)
        )
        return days_df.unpivot([], columns, "column_name", "days_early")

    violating_days_early = when(col("days_early") > tolerance_days, col("days_early"))
    return (
        union_reports(
            {
                table: compute_days_early(table, columns)
                for table, columns in POST_CREATION_TIME_COLUMNS.items()
            },
            "table_name",
        )
        .groupBy("table_name", "column_name")
        .agg(
            count("days_early").alias("compared_rows"),
            count(violating_days_early).alias("early_rows"),
            F.max(violating_days_early).alias("most_days_early"),
        )
    )


def audit_lookalike_users(spark: SparkSession, source: str) -> DataFrame:
    """Report user ids that differ only in case or leading and trailing spaces, with row counts for each.

    The model treats them as distinct, but a case-insensitive database or dashboard would merge them. An id without
    goal rows is probably a misspelling of its near-duplicate.
    """
    staged_tables = zip(
        STAGING_TABLES, load_staging_tables(spark, source).load(), strict=True
    )
    user_ids_df = union_sources(
        {
            table: filled_rows(df, ["user_id"]).select("user_id")
            for table, df in staged_tables
        },
        "table_name",
    )
    is_goal = col("table_name") == STG_GOALS
    users_df = prepare_for_reuse(
        user_ids_df.groupBy("user_id")
        .agg(
            count_if(is_goal).alias("goal_rows"), count_if(~is_goal).alias("child_rows")
        )
        .select(lower(trim("user_id")).alias("plain_id"), "*")
    )
    collisions_df = (
        users_df.groupBy("plain_id")
        .agg(count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return skew_join(users_df, collisions_df, ["plain_id"])
