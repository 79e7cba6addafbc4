"""Erase users from a warehouse.

Nearly every file contains rows for an erased user, so an erasure rewrites the entire warehouse. The output goes to a
new directory, so it has no old table versions, audits or lists that identify those users. As elsewhere in this
library, the source directory is read-only: its owner deletes it once consumers have migrated to the new warehouse.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit

from tallyhouse.concurrency import map_concurrently
from tallyhouse.errors import IntegrityError, TableExistsError
from tallyhouse.functions.times import start_of_day
from tallyhouse.operators.columns import without_nulls
from tallyhouse.operators.loading import union_sources
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.cleaning import load_staging_tables
from tallyhouse.plans.current import (
    MUTABLE_TABLE_KEYS,
    get_current_table,
    load_model_tables,
)
from tallyhouse.plans.summaries import SUMMARY_TABLE_PATH, get_summary_table
from tallyhouse.plans.validation import (
    KeyCheckResult,
    check_keys,
    build_key_violation_report,
)
from tallyhouse.plans.warehouse import WarehouseBuild, get_staging_partition_expr
from tallyhouse.schema.keys import ALL_KEYS, CHILD_TABLES
from tallyhouse.schema.staging import (
    STAGING_TABLES,
    STG_DATAPOINTS,
    STG_GOALS,
    STG_PLEDGES,
)
from tallyhouse.sources.exports import export_fingerprint
from tallyhouse.sources.files import compute_files_fingerprint, list_folder
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import TableStore
from tallyhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Timestamp columns that indicate user activity, by table path.
ACTIVITY_TIMESTAMP_COLUMNS = {
    f"staging/{STG_GOALS}": ["created_at", "updated_at"],
    f"staging/{STG_DATAPOINTS}": ["logged_at"],
    f"staging/{STG_PLEDGES}": ["logged_at"],
    "current/goals": ["created_at", "updated_at"],
    "current/users": ["updated_at"],
    "current/datapoints": ["logged_at"],
}

_BUILD_FOLDERS = ["staging", "model", "audits", "reporting"]
_REPORTED_TABLES = [
    *(f"staging/{table}" for table in STAGING_TABLES),
    *(f"model/{table}" for table in ["users", "goals", *CHILD_TABLES]),
]
_SETTINGS_PATH = "build/erasure"


def _get_table_name(path: str) -> str:
    return path.rpartition("/")[2]


def _get_user_id_column(path: str) -> str:
    return "id" if _get_table_name(path) == "users" else "user_id"


def _get_mutable_tables(warehouse: TableStore) -> dict[str, VersionedTable]:
    current_tables = {
        f"current/{name}": get_current_table(warehouse, name)
        for name in MUTABLE_TABLE_KEYS
    }
    return current_tables | {SUMMARY_TABLE_PATH: get_summary_table(warehouse)}


def _load_stored_tables(warehouse: TableStore) -> dict[str, DataFrame]:
    """Load the build's tables and the current version of each mutable table, keyed by path."""
    build_paths = [
        f"{folder}/{name}"
        for folder in _BUILD_FOLDERS
        for name in list_folder(warehouse.spark, warehouse.path(folder))
        if not name.startswith(("_", "."))
    ]
    mutable_dfs = {
        path: table.read()
        for path, table in _get_mutable_tables(warehouse).items()
        if table.exists()
    }
    return map_concurrently(warehouse.spark, warehouse.read, build_paths) | mutable_dfs


def _count_inactive_user_rows(
    tables: Mapping[str, DataFrame], cutoff: date
) -> DataFrame:
    """Count the `rows` per table `path` for each user with no activity on or after the cutoff.

    Rows are aggregated before the shuffle, so each user's window partition holds only one row per table.
    """

    def select_user_activity(path: str) -> DataFrame:
        conditions = [
            col(column) >= start_of_day(cutoff)
            for column in ACTIVITY_TIMESTAMP_COLUMNS.get(path, [])
        ]
        is_recent = greatest(lit(False), *conditions) if conditions else lit(False)
        return (
            tables[path]
            .select(_get_user_id_column(path), is_recent)
            .toDF("user_id", "is_recent")
        )

    activity_dfs = {
        path: select_user_activity(path)
        for path, df in tables.items()
        if _get_user_id_column(path) in df.columns
    }
    return (
        without_nulls(union_sources(activity_dfs, "path"), ["user_id"])
        .groupBy("path", "user_id")
        .agg(F.count("*").alias("rows"), bool_or("is_recent").alias("is_recent"))
        .withColumn(
            "is_active", bool_or("is_recent").over(Window.partitionBy("user_id"))
        )
        .filter("NOT is_active")
        .select("path", "user_id", "rows")
    )


def _write_excluding_users(
    target_store: TableStore, tables: Mapping[str, DataFrame], users: DataFrame
) -> dict[str, int]:
    """Write each table without the given users' rows, skipping completed tables, and return the row counts by path."""
    mutable_tables = _get_mutable_tables(target_store)

    def exclude_users(path: str) -> DataFrame:
        df = tables[path]
        join_key = _get_user_id_column(path)
        return (
            skew_join(df, users.toDF(join_key), [join_key], "left_anti")
            if join_key in df.columns
            else df
        )

    def write_table(path: str) -> DataFrame:
        if path in mutable_tables:
            return mutable_tables[path].read_or_start(lambda: exclude_users(path))
        return target_store.ensure(
            path,
            lambda: exclude_users(path),
            get_staging_partition_expr(_get_table_name(path)),
        )

    return map_concurrently(
        target_store.spark, lambda path: write_table(path).count(), tables
    )


def _check_model_keys(warehouse: TableStore) -> KeyCheckResult:
    staging = load_staging_tables(warehouse.spark, warehouse.location)
    return check_keys(warehouse.spark, load_model_tables(warehouse, staging), ALL_KEYS)


def _start_or_resume_erasure(
    target_store: TableStore, source: TableStore, cutoff: date
) -> None:
    """Start an erasure in an unused directory, or resume one with the same source fingerprint and cutoff."""
    spark = target_store.spark
    if source.has("staging"):
        fingerprint = compute_files_fingerprint(
            spark, source.path("{" + ",".join([*_BUILD_FOLDERS, "current"]) + "}")
        )
    else:
        fingerprint = export_fingerprint(spark, source.location)
    if target_store.has(_SETTINGS_PATH):
        if target_store.read(_SETTINGS_PATH).first() != (fingerprint, cutoff):
            raise TableExistsError(
                f"{target_store.location} holds an erasure of other data or with another cutoff"
            )
    elif any(map(target_store.has, [*_BUILD_FOLDERS, "current"])):
        raise TableExistsError(
            f"{target_store.location} already holds a warehouse; an erasure needs a new folder"
        )
    else:
        target_store.write(
            _SETTINGS_PATH,
            create_literal_table(
                spark, [(fingerprint, cutoff)], "fingerprint bigint, cutoff date"
            ),
        )


def _prepare_source_warehouse(source: TableStore) -> tuple[TableStore, KeyCheckResult]:
    """Return the source warehouse and its key violations. Raw exports are first built into a temporary warehouse."""
    if not source.has("staging"):
        scratch_store = TableStore(source.spark)
        return scratch_store, WarehouseBuild(scratch_store, source.location).run()
    return source, _check_model_keys(source)


def erase_inactive_users(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2019, 7, 1),
) -> DataFrame:
    """Copy a warehouse, excluding users with no activity on or after `cutoff`, and return erasure counts per table.

    Activity means creating or updating a goal, logging a datapoint or having a pledge event, including in merged
    deliveries. All rows for inactive users are dropped, even if the user is missing from `users`. Rows with no user id,
    lookup tables and ids are unchanged. Extracts, quarantine tables and other job outputs aren't copied. An interrupted
    run skips completed tables on restart. `checks/model` is written last, and only if no key's violation count grew.
    """
    source_store = TableStore(spark, source)
    target_store = TableStore(spark, target)
    if source_store.has("staging") and not source_store.has("checks/model"):
        raise FileNotFoundError(f"the warehouse in {source} isn't finished")
    _start_or_resume_erasure(target_store, source_store, cutoff)
    with scratch_scope(spark):
        warehouse, source_checks = _prepare_source_warehouse(source_store)
        tables = _load_stored_tables(warehouse)
        inactive_df = materialize(_count_inactive_user_rows(tables, cutoff))
        remaining_counts = _write_excluding_users(
            target_store, tables, materialize(inactive_df.select("user_id").distinct())
        )
        totals = inactive_df.groupBy("path").agg(F.sum("rows"), F.count("*")).collect()

    target_checks = _check_model_keys(target_store)
    if regressed_keys := [
        str(key)
        for key, count in target_checks.violations.items()
        if count > source_checks.violations[key]
    ]:
        raise IntegrityError(f"the erasure broke keys: {'; '.join(regressed_keys)}")
    target_store.ensure(
        "checks/model", lambda: build_key_violation_report(spark, target_checks)
    )
    log.warning(
        "%s is free of the erased users; %s keeps them until you remove it",
        target_store.location,
        source,
    )

    erased_counts = {path: counts for path, *counts in totals}
    report_rows = [
        (
            _get_table_name(path),
            *erased_counts.get(path, (0, 0)),
            remaining_counts[path],
        )
        for path in _REPORTED_TABLES
    ]
    counts_schema = "erased_rows bigint, erased_users bigint, remaining_rows bigint"
    return create_literal_table(
        spark, report_rows, f"table_name string, {counts_schema}"
    )
