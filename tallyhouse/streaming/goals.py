"""Streaming jobs that process goal changes. See `runner` for the common options."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit

from tallyhouse.functions.labels import feed_rank
from tallyhouse.functions.times import SECONDS_PER_DAY, start_of_day, seconds_between
from tallyhouse.operators.columns import filled_rows
from tallyhouse.operators.duplicates import deduplicate_by_key
from tallyhouse.plans.cleaning import load_staging_tables, standardize
from tallyhouse.plans.model import latest_first_sort_key, unique_goals
from tallyhouse.schema.staging import GOAL_KEY, STG_DATAPOINTS, STG_GOALS
from tallyhouse.streaming.runner import StreamJob, write_batch

# Number of days after goal creation during which entries count toward activation.
ACTIVATION_DAYS = 7


def stream_goal_upserts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert goal rows from `delivery` into a snapshot of the goals in `source`, keeping the latest record per key.

    Streamed rows are ranked against each other as in `dedupe_goals`, but must be strictly newer to replace a row from
    the initial snapshot. The snapshot is loaded into the query's keyed state in the first micro-batch, so later
    micro-batches look up only their own keys and never read the table.
    """
    job = StreamJob(
        "goal_upserts", spark, delivery or source, target, files_per_batch, every
    )
    schema = job.store.ensure(
        "starting_goals",
        lambda: unique_goals(load_staging_tables(spark, source)[STG_GOALS]),
    ).schema
    snapshot_df = spark.readStream.schema(schema).parquet(
        job.store.path("starting_goals")
    )
    changes_df = standardize(STG_GOALS, job.read("next_goals"))
    combined_df = snapshot_df.withColumn("is_streamed", lit(False)).union(
        changes_df.withColumn("is_streamed", lit(True))
    )
    latest_df = deduplicate_by_key(
        filled_rows(combined_df, GOAL_KEY),
        GOAL_KEY,
        [latest_first_sort_key(), "is_streamed", feed_rank()],
    )
    table = job.table("goals", schema, key=GOAL_KEY)
    job.for_each_batch(
        latest_df.drop("is_streamed"), partial(write_batch, table), large_state=True
    )
    return table.read()


def stream_new_goal_activation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    since: date = date(2020, 1, 1),
) -> DataFrame:
    """Count first-week entries for each goal created on or after `since`. Goals and entries may arrive in any order.

    Each entry includes its goal's creation time, so it can be filtered without a join. A single aggregation over both
    streams then replaces a stream-stream join, with one state row per goal instead of one per entry.
    """
    job = StreamJob(
        "new_goal_activation", spark, source, target, files_per_batch, every
    )
    goals_df = standardize(STG_GOALS, job.read("next_goals")).select(*GOAL_KEY)
    entries_df = standardize(STG_DATAPOINTS, job.read("next_datapoints")).select(
        *GOAL_KEY, "logged_at"
    )
    in_activation_window = seconds_between("created_at", "logged_at").between(
        0, ACTIVATION_DAYS * SECONDS_PER_DAY - 1
    )
    activation_df = (
        filled_rows(entries_df, entries_df.columns)
        .filter(in_activation_window)
        .unionByName(filled_rows(goals_df, GOAL_KEY), allowMissingColumns=True)
        .filter(col("created_at") >= start_of_day(since))
        .groupBy(*GOAL_KEY)
        .agg(
            count("logged_at").alias("entries"),
            F.min("logged_at").alias("first_logged_at"),
            bool_or(isnull("logged_at")).alias("goal_has_arrived"),
        )
        .filter("goal_has_arrived")
        .drop("goal_has_arrived")
        .withColumn(
            "seconds_to_first", seconds_between("created_at", "first_logged_at")
        )
    )
    table = job.table("activation", activation_df.schema, key=GOAL_KEY)
    job.for_each_batch(activation_df, partial(write_batch, table), large_state=True)
    return table.read()
