"""A materialized monthly summary of each goal's entries, updated incrementally from deliveries.

A summary row holds only mergeable aggregates: counts, sums, a bitmask of active days, and the latest entry.
A refresh therefore never rereads entries that are already aggregated, even for the months it updates.

Each row also stores the min and max arrival of its entries: the ID for a delivered entry, or 0 for one from the initial
build. IDs increase monotonically, so the summary carries its own high-water mark and the two can't get out of sync.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.numbers import is_finite
from tallyhouse.functions.times import start_of_month
from tallyhouse.operators.columns import without_nulls
from tallyhouse.operators.sizing import repartition_by_keys
from tallyhouse.plans.current import DELIVERED_BY_COLUMN, get_current_table
from tallyhouse.plans.deliveries import append_datapoints
from tallyhouse.schema.staging import GOAL_KEY
from tallyhouse.sources.periods import collect_partition_values
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import TableStore
from tallyhouse.sources.versioned import VersionedTable

SUMMARY_TABLE_PATH = "current/goal_summaries"
SUMMARY_KEY = [*GOAL_KEY, "month"]

# Maps each stored summary column to the aggregate function that merges it.
_MERGE_AGGREGATIONS = {
    "entries": F.sum,
    "days": bit_or,
    "total_value": F.sum,
    "latest": F.max,
    "first_arrival": F.min,
    "last_arrival": F.max,
}


def get_summary_table(warehouse: TableStore) -> VersionedTable:
    """Return the summary table, partitioned by month."""
    return VersionedTable(
        warehouse.spark,
        warehouse.path(SUMMARY_TABLE_PATH),
        SUMMARY_KEY,
        period=col("month"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*SUMMARY_KEY).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATIONS.items())
    )


def _summarize_entries(entries: DataFrame) -> DataFrame:
    arrival = when(isnull(DELIVERED_BY_COLUMN), 0).otherwise(col("id"))
    valid_entries = without_nulls(entries, [*GOAL_KEY, "entry_date"]).withColumns(
        {
            "month": start_of_month("entry_date"),
            "arrival": arrival,
            "origin": spark_partition_id(),
        }
    )
    # Finding the latest entries sorts all rows in a task, so repartition first. `origin` salts hot goal keys.
    entry_summaries = repartition_by_keys(valid_entries, *SUMMARY_KEY, "origin").select(
        *SUMMARY_KEY,
        lit(1).alias("entries"),
        expr("shiftleft(1L, day(entry_date)) AS days"),
        when(is_finite("value"), col("value")).alias("total_value"),
        when(is_finite("value"), struct("entry_date", "logged_at", "value")).alias(
            "latest"
        ),
        col("arrival").alias("first_arrival"),
        col("arrival").alias("last_arrival"),
    )
    return _merge_summaries(entry_summaries)


def _upsert_summaries(table: VersionedTable, entries: DataFrame) -> None:
    """Upsert new entries into their goals' monthly summaries in one commit, reading only the affected partitions."""
    with scratch_scope(table.spark):
        new_summaries = materialize(_summarize_entries(entries))
        if months := collect_partition_values(new_summaries, table.period):
            affected_summaries = table.read(months).join(
                new_summaries, SUMMARY_KEY, "left_semi"
            )
            table.upsert(
                _merge_summaries(affected_summaries.unionByName(new_summaries))
            )


def refresh_goal_summaries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Append a delivery's datapoints, update each goal's monthly summary, and return it with the `action` taken.

    Entries need an `entry_date` and a complete goal key, and count toward that date's month however late they arrive.
    Duplicate and orphaned entries are included. `total_value` and `latest_value` use only finite values; the latest is
    chosen by `entry_date`, then `logged_at`, then `value`. Entries appended by another job or an interrupted refresh
    are also processed, exactly once.
    """
    store = TableStore(spark, target)
    append_datapoints(spark, source, store.location, delivery)
    entries = get_current_table(store, "datapoints").read()
    table = get_summary_table(store)
    stored = table.read_or_start(
        lambda: _summarize_entries(entries.filter(isnull(DELIVERED_BY_COLUMN)))
    )

    # Both filters can be pushed down, so Parquet statistics skip the rows from the initial build.
    high_water_mark = (
        stored.filter("last_arrival > 0").agg(F.max("last_arrival")).first()[0] or 0
    )
    _upsert_summaries(
        table,
        entries.filter(isnotnull(DELIVERED_BY_COLUMN) & (col("id") > high_water_mark)),
    )

    action = when(col("first_arrival") > high_water_mark, "inserted").when(
        col("last_arrival") > high_water_mark, "updated"
    )
    return table.read().select(
        *SUMMARY_KEY,
        "entries",
        bit_count("days").cast("bigint").alias("active_days"),
        "total_value",
        col("latest.value").alias("latest_value"),
        action.otherwise("kept").alias("action"),
    )
