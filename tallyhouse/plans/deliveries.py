"""Merge an incremental delivery into stored tables.

The tables are stored in `current/` under `target`, and a missing table is initialized from `source`. `delivery` is
the directory containing the `next_` exports and defaults to `source`. Only changed rows are written, and each write
is atomic, so every job is restartable and idempotent. If `target` is a built warehouse, its reports, checks and SQL
views include the merged rows from then on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct, when

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.times import is_later, start_of_month
from tallyhouse.operators.columns import add_constant, rename_columns
from tallyhouse.operators.dimensions import count_labels, assign_ids_by_frequency
from tallyhouse.operators.duplicates import find_new_rows
from tallyhouse.operators.integrity import has_null_key
from tallyhouse.operators.loading import union_reports, union_all, union_sources
from tallyhouse.operators.numbering import add_surrogate_key
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.plans.cleaning import (
    RAW_ROW_COLUMN,
    load_staging_tables,
    standardize,
    standardize_with_raw_row,
)
from tallyhouse.plans.current import (
    MUTABLE_TABLE_KEYS,
    DELIVERED_BY_COLUMN,
    get_current_table,
    read_merged_table,
    load_model_tables,
)
from tallyhouse.plans.model import build_lookup_table, unique_goals, build_users
from tallyhouse.plans.validation import check_keys
from tallyhouse.schema.exports import FEED_COLUMN, FEEDS
from tallyhouse.schema.keys import ALL_KEYS
from tallyhouse.schema.lookups import PREMIUM_PLANS
from tallyhouse.schema.staging import ENTRY_COLUMNS, GOAL_KEY, STG_DATAPOINTS, STG_GOALS
from tallyhouse.sources.exports import read_raw_export
from tallyhouse.sources.periods import collect_partition_values
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import TableStore, LazyTables
from tallyhouse.sources.versioned import VersionedTable


def stored_rows(source: TableStore, name: str) -> DataFrame:
    """Return a mutable table's current rows, read from a warehouse or derived from raw exports."""
    if merged_df := read_merged_table(source, name):
        return merged_df
    staging = load_staging_tables(
        source.spark, source.location, reread=[STG_DATAPOINTS], as_built=True
    )
    if name == "goals":
        return unique_goals(staging[STG_GOALS])
    model_df = load_model_tables(source, staging)[name]
    if name == "users":
        goals_by_user = staging[STG_GOALS].groupBy(col("user_id").alias("id"))
        return model_df.join(
            goals_by_user.agg(F.max("updated_at").alias("updated_at")), "id"
        )
    return (
        add_constant(model_df, DELIVERED_BY_COLUMN, None, "string")
        if name == "datapoints"
        else model_df
    )


def _get_or_create_table(
    store: TableStore, source: str, name: str
) -> tuple[VersionedTable, DataFrame]:
    """Return the merge target and its rows, initializing it from `source` if it doesn't exist."""
    table = get_current_table(store, name)
    with scratch_scope(store.spark):
        return table, table.read_or_start(
            lambda: stored_rows(TableStore(store.spark, source), name)
        )


def _filter_new_or_updated(
    delivered_df: DataFrame, stored: DataFrame, key: list[str]
) -> DataFrame:
    """Keep rows with a new key or a strictly later `updated_at`, adding the existing row as the `stored` struct."""
    joined_df = delivered_df.join(
        stored.select(*key, struct(*stored.columns).alias("stored")), key, "left"
    )
    return joined_df.filter(
        isnull("stored") | is_later(col("updated_at"), col("stored.updated_at"))
    )


def _upsert_changes(table: VersionedTable, changes_df: DataFrame) -> DataFrame:
    """Upsert the changes and return the full table with each row's `action`, which defaults to `kept`."""
    changes_df = materialize(changes_df)
    table.upsert(changes_df.drop("action"))
    merged_df = table.read().join(
        changes_df.select(*table.key, "action"), table.key, "left"
    )
    return merged_df.select(*changes_df.columns).fillna({"action": "kept"})


def upsert_goals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert a delivery's new and updated goals, and return all stored goals with the `action` taken.

    Delivered rows with a null key column are written to `quarantine/delivered_goals` in their raw form.
    """
    store = TableStore(spark, target)
    table, stored_df = _get_or_create_table(store, source, "goals")
    delivered_df = standardize_with_raw_row(
        STG_GOALS, read_raw_export(spark, delivery or source, "next_goals")
    )

    null_key_df = delivered_df.filter(has_null_key(GOAL_KEY)).select(
        f"{RAW_ROW_COLUMN}.*"
    )
    quarantine = VersionedTable(spark, store.path("quarantine/delivered_goals"))
    quarantine.append(
        find_new_rows(null_key_df, quarantine.read())
        if quarantine.exists()
        else null_key_df
    )

    action = when(isnull("stored"), "inserted").otherwise("updated")
    changes_df = _filter_new_or_updated(
        unique_goals(delivered_df.drop(RAW_ROW_COLUMN)), stored_df, GOAL_KEY
    )
    return _upsert_changes(
        table, changes_df.select(*stored_df.columns, action.alias("action"))
    )


def get_user_updates(users: DataFrame, delivery: str) -> DataFrame:
    """Return delivered users that are new or newer than in `users` (from `stored_rows`), with the old row as `stored`."""
    delivered_df = standardize(
        STG_GOALS, read_raw_export(users.sparkSession, delivery, "next_goals")
    )
    return _filter_new_or_updated(
        build_users(delivered_df, prefer_latest=True), users, ["id"]
    )


def upsert_users(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert a delivery's new users and plan or credit card changes, and return all users with the `action` taken.

    The table also tracks each user's latest `updated_at`, so that a replayed stale row can't overwrite newer data.
    """
    table, stored_df = _get_or_create_table(TableStore(spark, target), source, "users")

    is_unchanged = expr(
        "has_credit_card = stored.has_credit_card AND premium_plan_id <=> stored.premium_plan_id"
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    users_df = _upsert_changes(
        table,
        get_user_updates(stored_df, delivery or source).select(
            *stored_df.columns, action.alias("action")
        ),
    )

    tables = {
        "users": table.read(),
        "premium_plans": build_lookup_table(spark, PREMIUM_PLANS),
    }
    check_keys(
        spark, tables, [key for key in ALL_KEYS if key.table == "users"], strict=True
    )
    return users_df.drop("updated_at")


def extend_integrations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Append a delivery's new integrations with the next ids. Existing ids never change, since goals reference them."""
    table, stored_df = _get_or_create_table(
        TableStore(spark, target), source, "autodata_integrations"
    )
    goals_df = standardize(
        STG_GOALS, read_raw_export(spark, delivery or source, "next_goals")
    )
    label_counts_df = count_labels(goals_df, "autodata_source")

    first_new_id = (stored_df.agg(F.max("id")).first()[0] or 0) + 1
    table.append(
        assign_ids_by_frequency(
            label_counts_df.join(stored_df, "name", "left_anti"), first_new_id
        ).select("id", "name")
    )
    return (
        table.read()
        .join(label_counts_df, "name", "left")
        .select(
            "id",
            "name",
            (col("id") >= first_new_id).alias("is_new"),
            coalesce("row_count", lit(0)).alias("delivered_rows"),
        )
    )


def _get_max_id(rows: DataFrame) -> int:
    """Return the maximum id. Unless an erasure left gaps, it equals the row count and only Parquet footers are read."""
    row_count = rows.count()
    return rows.filter(col("id") > row_count).agg(F.max("id")).first()[0] or row_count


def append_datapoints(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Append a delivery's new datapoints, continuing the id sequence, and return the appended rows.

    A row is skipped only if it matches a stored row on all six columns. Late-arriving rows, rows for unknown goals and
    duplicates within the delivery are all appended. Only the monthly partitions present in the delivery are compared.
    """
    table, stored_df = _get_or_create_table(
        TableStore(spark, target), source, "datapoints"
    )
    delivered_df = standardize(
        STG_DATAPOINTS, read_raw_export(spark, delivery or source, "next_datapoints")
    )
    with scratch_scope(spark):
        incoming_df = prepare_for_reuse(
            rename_columns(delivered_df, {FEED_COLUMN: DELIVERED_BY_COLUMN})
        )
        new_df = find_new_rows(
            incoming_df,
            table.read(collect_partition_values(incoming_df, table.period)),
            ENTRY_COLUMNS,
        )
        return table.append(
            add_surrogate_key(new_df, start=_get_max_id(stored_df) + 1)
        ).drop(DELIVERED_BY_COLUMN)


def _validate_merged_goals(store: TableStore) -> None:
    """Fail unless the merged goals have unique keys and valid foreign keys to users and lookup tables."""
    staging = LazyTables(
        store.spark,
        [STG_GOALS],
        lambda _: prepare_for_reuse(read_merged_table(store, "goals")),
    )
    keys = [key for key in ALL_KEYS if key.table in ("goals", "autodata_integrations")]
    with scratch_scope(store.spark):
        check_keys(store.spark, load_model_tables(store, staging), keys, strict=True)


def merge_delivery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge a full delivery and return the inserted and updated row counts per table.

    Parent tables are merged before their children, so an interrupted run doesn't orphan new rows. Key constraints
    are validated for integrations, users and goals. As in a build, datapoints for unknown goals are kept.
    """
    store = TableStore(spark, target)
    map_concurrently(
        spark,
        lambda name: _get_or_create_table(store, source, name),
        MUTABLE_TABLE_KEYS,
    )
    job_args = spark, source, store.location, delivery
    insert_action = lit("inserted").alias("action")
    actions_by_table = {
        "autodata_integrations": extend_integrations(*job_args)
        .filter("is_new")
        .select(insert_action),
        "users": upsert_users(*job_args).select("action"),
        "goals": upsert_goals(*job_args).select("action"),
        "datapoints": append_datapoints(*job_args).select(insert_action),
    }
    _validate_merged_goals(store)
    changes_df = union_reports(actions_by_table, "table_name").filter(
        "action != 'kept'"
    )
    return changes_df.groupBy("table_name", "action").agg(count("*").alias("row_count"))


def replace_feed(
    source: str, feed: str, export_df: DataFrame, target: str | None = None
) -> DataFrame:
    """Overwrite one staged datapoint feed with a raw export, and return before/after row counts per feed and month.

    Each feed is stored as a separate table, so the other feeds aren't rewritten.
    """
    if feed not in FEEDS:
        raise ValueError(f"the feed must be one of {FEEDS}, not {feed!r}")
    spark = export_df.sparkSession
    store = TableStore(spark, target)
    staging = load_staging_tables(spark, source)
    tables = {
        name: VersionedTable(spark, store.path(f"current/{STG_DATAPOINTS}/{name}"))
        for name in FEEDS
    }

    def read_or_init_feed(name: str) -> DataFrame:
        return tables[name].read_or_start(
            lambda: staging[STG_DATAPOINTS].filter(col(FEED_COLUMN) == name)
        )

    feed_dfs = map_concurrently(spark, read_or_init_feed, FEEDS)
    new_df = tables[feed].replace(
        standardize(
            STG_DATAPOINTS, add_constant(export_df, FEED_COLUMN, feed, "string")
        )
    )

    old_df = feed_dfs.pop(feed)
    combined_df = union_sources(
        {"old": old_df, "fresh": new_df, "untouched": union_all(feed_dfs.values())},
        "state",
    )
    return (
        combined_df.groupBy(
            FEED_COLUMN, start_of_month("entry_date").alias("entry_month")
        )
        .agg(
            expr("count_if(state != 'fresh') AS rows_before"),
            expr("count_if(state != 'old') AS rows_after"),
        )
        .filter("rows_after > 0")
    )


def reload_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str | None = None,
    feed: str = "fitbit",
) -> DataFrame:
    """Overwrite one staged datapoint feed with the full `<feed>_datapoints` export in the delivery directory."""
    return replace_feed(
        source,
        feed,
        read_raw_export(spark, delivery or source, f"{feed}_datapoints"),
        target,
    )
