"""Streaming job that sessionizes each user's entries by inactivity gap. See `runner` for the common options.

Spark's session windows either drop late rows or rewrite all sessions in every micro-batch. This job uses the sessions
table as its state: each micro-batch is merged with its users' stored sessions, and only changed sessions are written.

Sessions are partitioned by month, and a micro-batch reads only the months it affects. The few sessions that cross a
month boundary go to the default partition, which is always read. Sessions only grow, so they never move back out of it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from tallyhouse.functions.times import floor_time, start_of_month, seconds_between
from tallyhouse.operators.columns import filled_rows
from tallyhouse.operators.loading import union_sources
from tallyhouse.operators.sizing import prepare_for_reuse, repartition_by_keys
from tallyhouse.sources.periods import DEFAULT_PARTITION, collect_partition_values
from tallyhouse.sources.versioned import DELETED_COLUMN
from tallyhouse.streaming.runner import StreamJob

# Maximum gap between consecutive entries in a session, in seconds.
SESSION_GAP_SECONDS = 1_800


def _build_partial_sessions(entries: DataFrame) -> DataFrame:
    """Pre-aggregate entries into partial sessions using gap-sized time buckets, giving at most 48 per user per day."""
    buckets = entries.groupBy(
        "user_id", floor_time("logged_at", SESSION_GAP_SECONDS).alias("slot")
    )
    return buckets.agg(
        F.min("logged_at").alias("session_start"),
        F.max("logged_at").alias("session_end"),
        count("*").alias("entries"),
    ).drop("slot")


def compute_session_changes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return upserts for new or extended sessions, and tombstones for stored sessions that were merged into others."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "origin")
    max_prior_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = coalesce(
        seconds_between(max_prior_end, "session_start") <= SESSION_GAP_SECONDS,
        lit(False),
    )
    intervals_df = (
        repartition_by_keys(
            union_sources({"stored": stored, "arrived": arrived}, "origin"), "user_id"
        )
        .withColumn("own_start", when(~is_continuation, col("session_start")))
        .withColumn(
            "joint_start",
            F.max("own_start").over(
                user_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    # Every interval contributes to its merged session. A stored one whose key changes also emits a tombstone for the old key.
    needs_tombstone = expr("origin = 'stored' AND session_start != joint_start")
    changes_df = intervals_df.withColumn(
        DELETED_COLUMN,
        explode(when(needs_tombstone, lit([False, True])).otherwise(lit([False]))),
    )
    session_start = when(col(DELETED_COLUMN), col("session_start")).otherwise(
        col("joint_start")
    )
    merged_df = changes_df.groupBy(
        "user_id", session_start.alias("session_start"), DELETED_COLUMN
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("entries").alias("entries"),
        bool_or(col("origin") == "arrived").alias("has_changed"),
    )
    return merged_df.filter(col("has_changed") | col(DELETED_COLUMN)).select(
        *stored.columns, DELETED_COLUMN
    )


def _find_merge_candidates(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return stored sessions that overlap, or are within the session gap of, their user's incoming time range."""
    ranges_df = arrived.groupBy(col("user_id").alias("owner")).agg(
        F.min("session_start").alias("earliest"), F.max("session_end").alias("latest")
    )
    gap_seconds = greatest(
        seconds_between("session_end", "earliest"),
        seconds_between("latest", "session_start"),
    )
    return stored.join(
        ranges_df,
        (col("user_id") == col("owner")) & (gap_seconds <= SESSION_GAP_SECONDS),
        "left_semi",
    )


def stream_logging_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each user's incoming entries into sessions. A late entry can extend a session or merge two sessions."""
    job = StreamJob("logging_sessions", spark, source, target, files_per_batch, every)
    entries = filled_rows(job.datapoints(), ["user_id", "logged_at"]).select(
        "user_id", "logged_at"
    )
    partition_month = when(
        start_of_month("session_start") == start_of_month("session_end"),
        start_of_month("session_start"),
    )
    table = job.table(
        "sessions",
        _build_partial_sessions(entries).schema,
        key=["user_id", "session_start"],
        period=partition_month,
    )
    gap = lit(SESSION_GAP_SECONDS).cast("interval second")
    boundary_months = start_of_month(col("session_start") - gap), start_of_month(
        col("session_end") + gap
    )

    def upsert_sessions(df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            incoming_df = prepare_for_reuse(_build_partial_sessions(df))
            stored_df = table.read(
                collect_partition_values(incoming_df, *boundary_months)
                | {DEFAULT_PARTITION}
            )
            table.upsert(
                compute_session_changes(
                    _find_merge_candidates(stored_df, incoming_df), incoming_df
                ),
                batch_id,
            )

    job.for_each_batch(entries, upsert_sessions)
    return table.read()
