"""Extracts for downstream tools that can't consume the full model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    lit,
    lower,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.labels import status_label
from tallyhouse.operators.columns import filled_rows
from tallyhouse.operators.loading import union_sources
from tallyhouse.operators.skew import semi_join, skew_join
from tallyhouse.reports.facts import FactTables, goal_type, plan_label
from tallyhouse.schema.staging import (
    GOAL_KEY,
    STAGING_TABLES,
    STG_DATAPOINTS,
    STG_FITBIT,
    STG_GOALS,
    STG_PLEDGES,
    STG_SLOPE_HISTORY,
    STG_STRAVA,
)
from tallyhouse.sources.delimited import MALFORMED_RECORD_COLUMN, read_csv, write_csv
from tallyhouse.sources.tables import TableStore

# Maps each staging table to its row count column in `sample_users_extract`.
SAMPLE_COUNT_COLUMNS = {
    STG_GOALS: "goal_rows",
    STG_DATAPOINTS: "datapoint_rows",
    STG_PLEDGES: "pledge_rows",
    STG_SLOPE_HISTORY: "slope_rows",
    STG_FITBIT: "fitbit_rows",
    STG_STRAVA: "strava_rows",
}


def _concat_labels_per_goal(rows: DataFrame, label: Column, name: str) -> DataFrame:
    labels = (
        filled_rows(rows, GOAL_KEY)
        .select(*GOAL_KEY, label.alias("label"))
        .filter("label != ''")
    )
    return labels.groupBy(*GOAL_KEY).agg(
        array_join(sort_array(collect_set("label")), "|").alias(name)
    )


def goal_reporting_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one denormalized, labelled row per goal as CSV files in `extracts/goals`, for spreadsheets and dashboards.

    Each child table is aggregated to one row per goal before the join, so fan-out can't inflate the counts.
    """
    facts = FactTables(spark, source, *STAGING_TABLES)
    goals = facts.goals.select(
        *GOAL_KEY, "completion_status", "goal_type", "autodata_source"
    )
    extract = skew_join(
        goals, facts.users.select("user_id", plan_label(None)), ["user_id"], "left"
    ).select(
        *GOAL_KEY,
        status_label("completion_status").alias("status"),
        goal_type(None),
        "plan",
        lower("autodata_source").alias("integration"),
    )
    for child_summary in (
        facts.goal_logging,
        facts.charges_by(*GOAL_KEY),
        facts.staging[STG_SLOPE_HISTORY]
        .groupBy(*GOAL_KEY)
        .agg(count("*").alias("slope_rows")),
        _concat_labels_per_goal(
            facts.staging[STG_STRAVA], col("activity_type"), "activities"
        ),
        _concat_labels_per_goal(
            facts.staging[STG_FITBIT], lower("metrics"), "fitbit_metrics"
        ),
    ):
        extract = extract.join(child_summary, GOAL_KEY, "left")
    extract = extract.fillna(0)

    path = TableStore(spark, target).path("extracts/goals")
    write_csv(extract, path)
    return read_csv(spark, path, extract.schema).drop(MALFORMED_RECORD_COLUMN)


def sample_users_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all staging rows for a random `fraction` of users, and return row counts per sampled user.

    Sampling uses a hash of the user id, so each table is filtered during the scan, reruns are deterministic, and
    join keys still match. The extract uses the warehouse staging layout, so reports can run on it.
    """
    staging = FactTables(spark, source).staging
    store = TableStore(spark, target)
    is_sampled = (
        shiftrightunsigned(xxhash64(lit(seed), "user_id"), 32) < fraction * 2**32
    )

    def write_sample(table: str) -> DataFrame:
        sampled = semi_join(
            staging[table].filter(is_sampled),
            staging[STG_GOALS].filter(is_sampled),
            ["user_id"],
        )
        return store.write(f"staging/{table}", sampled).select("user_id")

    all_samples = union_sources(
        map_concurrently(spark, write_sample, SAMPLE_COUNT_COLUMNS), "table_name"
    )
    count_exprs = (
        count_if(col("table_name") == table).alias(name)
        for table, name in SAMPLE_COUNT_COLUMNS.items()
    )
    return all_samples.groupBy("user_id").agg(*count_exprs)
