"""Repair jobs for audit findings: duplicate rows, orphaned keys and overlapping versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.labels import feed_rank, translate
from tallyhouse.functions.times import SECONDS_PER_HOUR, seconds_between
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.columns import filled_rows, without_nulls
from tallyhouse.operators.integrity import check_composite_foreign_key
from tallyhouse.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    sum_preceding,
)
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.cleaning import find_hot_goal_keys, load_staging_tables
from tallyhouse.plans.model import encode_plan_id, unique_goals, build_users
from tallyhouse.schema.exports import FEED_COLUMN, FEEDS
from tallyhouse.schema.staging import (
    ENTRY_COLUMNS,
    GOAL_KEY,
    GOAL_NAME_KEY,
    STG_DATAPOINTS,
    STG_GOALS,
)
from tallyhouse.sources.tables import TableStore
from tallyhouse.sources.versioned import VersionedTable


def dedupe_goals(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate goals to the most recently updated row per complete key, with the key's row count in `copies`.

    This enforces the primary key so that joins to goals don't fan out. Ties are broken by feed priority, then by the
    smallest values. Values from different rows are never combined.
    """
    return unique_goals(
        load_staging_tables(spark, source)[STG_GOALS], count_as="copies"
    )


def dedupe_datapoints(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated entries, each with its highest-priority source feed and its row count in `copies`.

    Entries are compared after cleaning, which also catches duplicates that format the same timestamp differently.
    """
    preferred_feed = translate(F.min(feed_rank()), dict(enumerate(FEEDS)))
    grouped_entries = load_staging_tables(spark, source)[STG_DATAPOINTS].groupBy(
        *ENTRY_COLUMNS
    )
    deduplicated = grouped_entries.agg(
        preferred_feed.alias(FEED_COLUMN), count("*").alias("copies")
    )
    return TableStore(spark, target).write("repaired/distinct_datapoints", deduplicated)


def delete_surplus_user_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate a stored table with one row per goal to each user's first row, and report the deleted rows.

    `differs` flags deleted rows that conflict with the retained row, showing what information the deletion loses.
    """
    goals = load_staging_tables(spark, source)[STG_GOALS]
    table = VersionedTable(spark, TableStore(spark, target).path("current/user_rows"))
    user_goals = without_nulls(goals, ["user_id"])
    stored = table.read_or_start(
        lambda: user_goals.select("user_id", "has_credit_card", encode_plan_id())
    )

    attributes = struct("has_credit_card", "premium_plan_id")
    first_per_user = build_users(goals).select(
        col("id").alias("user_id"), attributes.alias("first")
    )
    counts = stored.groupBy(*stored.columns).count().join(first_per_user, "user_id")
    counts = counts.withColumn("differs", attributes != col("first"))
    table.replace(counts.filter("NOT differs").select(*stored.columns))

    deleted_count = expr("count - if(differs, 0, 1) AS deleted_rows")
    return counts.select(*stored.columns, deleted_count, "differs").filter(
        "deleted_rows > 0"
    )


def reattach_orphan_datapoints(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_shift_hours: int = 24,
) -> DataFrame:
    """Reassign datapoints whose `created_at` matches no version of their goal to the nearest within `max_shift_hours`.

    Writes the repaired datapoints and returns each orphan key with its match. Ties resolve to the earlier version.
    """
    goals, entries = load_staging_tables(spark, source).load(STG_GOALS, STG_DATAPOINTS)
    orphans = check_composite_foreign_key(entries, goals, GOAL_KEY)
    versions = filled_rows(goals.select(*GOAL_KEY), GOAL_KEY).distinct()
    candidates = asof_join(
        orphans,
        versions,
        GOAL_NAME_KEY,
        "created_at",
        "created_at",
        before="earlier",
        after="later",
    )

    backward_gap = seconds_between("earlier", "created_at")
    forward_gap = seconds_between("created_at", "later")
    min_gap = least(backward_gap, forward_gap)
    nearest_created_at = when(backward_gap == min_gap, col("earlier")).otherwise(
        col("later")
    )
    match = when(min_gap <= max_shift_hours * SECONDS_PER_HOUR, nearest_created_at)
    matches = candidates.select(
        *orphans.columns,
        match.alias("matched_created_at"),
        seconds_between("created_at", match).alias("shift_seconds"),
    )

    store = TableStore(spark, target)
    matches = store.write("repaired/orphan_keys", matches)
    key_mapping = without_nulls(matches, ["matched_created_at"]).select(
        *GOAL_KEY, "matched_created_at"
    )
    joined = skew_join(entries, key_mapping, GOAL_KEY, "left")
    repaired = joined.withColumn(
        "created_at", coalesce("matched_created_at", "created_at")
    )
    store.write("repaired/reattached_datapoints", repaired.select(*entries.columns))
    return matches


def goal_version_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of each goal, with version numbers, validity periods and gaps between versions.

    A version is valid from its `created_at` until `valid_to`, the next version's creation time; `is_current` flags the
    latest. `gap_seconds` is measured from the previous version's end date and is negative when the two overlap.
    """
    goals = load_staging_tables(spark, source)[STG_GOALS]
    versions = OrderedGroups.of(
        goals,
        GOAL_NAME_KEY,
        ["created_at"],
        find_hot_goal_keys(goals),
        reduce=unique_goals,
    ).scan(
        earlier_versions=sum_preceding(lit(1)),
        previous=last_before(struct("completion_status", "end_date")),
        valid_to=first_after(col("created_at")),
    )
    return versions.rows().select(
        *GOAL_KEY,
        (col("earlier_versions") + 1).cast("int").alias("version"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "completion_status",
        col("previous.completion_status").alias("previous_status"),
        seconds_between("previous.end_date", "created_at").alias("gap_seconds"),
    )
