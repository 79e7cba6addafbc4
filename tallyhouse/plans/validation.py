"""Key constraint validation: violation counts for builds, and detailed reports for repairing the data."""

import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from tallyhouse.concurrency import map_concurrently
from tallyhouse.errors import IntegrityError
from tallyhouse.operators.integrity import (
    KeyCounts,
    check_composite_foreign_key,
    check_primary_key,
    count_key_violations,
    flag_missing_references,
    get_distinct_keys,
)
from tallyhouse.operators.loading import union_reports
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.cleaning import (
    RAW_ROW_COLUMN,
    load_staging_tables,
    standardize_with_raw_row,
)
from tallyhouse.schema.keys import CHILD_TABLES, PRIMARY_KEYS, KeyConstraint
from tallyhouse.schema.staging import GOAL_KEY, GOAL_NAME_KEY, STG_GOALS
from tallyhouse.sources.exports import load_merged_exports
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import LazyTables

log = logging.getLogger(__name__)


class KeyCheckResult(NamedTuple):
    """Violation counts per constraint, and row counts for each table whose primary key was scanned."""

    violations: dict[KeyConstraint, int]
    row_counts: dict[str, int]


def check_keys(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    keys: Collection[KeyConstraint],
    strict: bool = False,
) -> KeyCheckResult:
    """Count the rows that violate each key constraint. Log violations, or raise `IntegrityError` if `strict`."""
    foreign_keys = {key.parent or key.table: [] for key in keys}
    for key in keys:
        if key.parent:
            foreign_keys[key.parent].append(key)

    def count_violations(parent: str) -> KeyCounts:
        parent_keys = tables[parent].select(*PRIMARY_KEYS[parent].columns)
        return count_key_violations(
            parent_keys,
            [tables[key.table].select(*key.columns) for key in foreign_keys[parent]],
        )

    counts_by_table = map_concurrently(spark, count_violations, foreign_keys)
    violations = {}
    for parent, (_, pk_violations, fk_violations) in counts_by_table.items():
        violations |= {
            PRIMARY_KEYS[parent]: pk_violations,
            **dict(zip(foreign_keys[parent], fk_violations, strict=True)),
        }

    if summary := "; ".join(
        f"{key} by {violations[key]} rows" for key in keys if violations[key]
    ):
        if strict:
            raise IntegrityError(f"keys are violated: {summary}")
        log.warning("keys are violated: %s", summary)
    return KeyCheckResult(
        {key: violations[key] for key in keys},
        {table: counts.rows for table, counts in counts_by_table.items()},
    )


def build_key_violation_report(spark: SparkSession, check: KeyCheckResult) -> DataFrame:
    """Return one row per constraint with its violation count. `parent_table` is null for a primary key."""
    rows = [
        (key.table, ",".join(key.columns), key.parent, count)
        for key, count in check.violations.items()
    ]
    schema = "table_name string, key_columns string, parent_table string, violating_rows bigint"
    return create_literal_table(spark, rows, schema)


def materialize_parent_keys(staged_goals: DataFrame) -> dict[str, DataFrame]:
    """Materialize the distinct user ids and goal keys that child rows may reference, keyed by rejection reason."""
    keys_by_reason = {"unknown_user": ["user_id"], "unknown_goal": GOAL_KEY}
    return map_concurrently(
        staged_goals.sparkSession,
        lambda reason: materialize(
            get_distinct_keys(staged_goals, keys_by_reason[reason])
        ),
        keys_by_reason,
    )


def split_orphan_rows(
    child_df: DataFrame, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split `child_df` into valid rows and orphan rows, tagging each orphan with the first `reason` that applies.

    `parents` comes from `materialize_parent_keys`. Both results read from the same materialized DataFrame.
    """
    reason = coalesce(*(when(col(name), name) for name in parents))
    flagged = materialize(
        flag_missing_references(child_df, parents).select(
            *child_df.columns, reason.alias("reason")
        )
    )
    return flagged.filter("reason IS NULL").drop("reason"), flagged.filter(
        "reason IS NOT NULL"
    )


def check_goal_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """List the goal keys that contain nulls or are duplicated after timestamps are normalized to UTC.

    `spellings` > 1 means the same instant was exported with different UTC offsets, which the duplicate report
    on the raw text can't detect.
    """
    goals = standardize_with_raw_row(
        STG_GOALS, load_merged_exports(spark, source)[STG_GOALS]
    )
    return check_primary_key(
        goals,
        GOAL_KEY,
        count_distinct(f"{RAW_ROW_COLUMN}.created_at").alias("spellings"),
    )


def _find_orphan_keys(staging: LazyTables, keys: list[str]) -> DataFrame:
    staging.load()
    child_keys = union_reports(
        {child: staging[f"stg_{child}"].select(*keys) for child in CHILD_TABLES},
        "table_name",
    )
    return check_composite_foreign_key(
        child_keys, staging[STG_GOALS], keys, per=["table_name"]
    )


def check_user_references(spark: SparkSession, source: str) -> DataFrame:
    """List the users that are referenced by the five child tables but have no goal row.

    The referencing rows violate the foreign key to `users`. A null `user_id` is not a violation.
    """
    return _find_orphan_keys(load_staging_tables(spark, source), ["user_id"])


def check_goal_references(spark: SparkSession, source: str) -> DataFrame:
    """List the goal keys that are referenced by the five child tables but missing from every goal feed.

    `other_version` is true if the goal exists with a different creation time, so the rows can probably be repaired.
    """
    staging = load_staging_tables(spark, source)
    orphan_keys = prepare_for_reuse(_find_orphan_keys(staging, GOAL_KEY))
    goal_names = (
        staging[STG_GOALS]
        .select(*GOAL_NAME_KEY)
        .distinct()
        .withColumn("other_version", lit(True))
    )
    return skew_join(orphan_keys, goal_names, GOAL_NAME_KEY, "left").fillna(
        {"other_version": False}
    )
