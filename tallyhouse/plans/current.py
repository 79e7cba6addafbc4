"""Read the current state of a warehouse: the initial build plus any deliveries merged since.

Deliveries modify four tables in `current/`. Each replaces or extends its counterparts in `staging/` and `model/`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.functions.times import start_of_month
from tallyhouse.operators.columns import mark_as_stored, rename_columns
from tallyhouse.plans.model import derive_model
from tallyhouse.schema.exports import FEED_COLUMN
from tallyhouse.schema.staging import GOAL_KEY, STG_DATAPOINTS, STG_GOALS
from tallyhouse.sources.tables import TableStore, LazyTables
from tallyhouse.sources.versioned import VersionedTable

# Source feed of a delivered datapoint. Null for rows from the initial build, whose feed is recorded in staging.
DELIVERED_BY_COLUMN = "delivered_by"

# Upsert key for each table that deliveries modify. An empty key means the table is append-only.
MUTABLE_TABLE_KEYS = {
    "autodata_integrations": [],
    "users": ["id"],
    "goals": GOAL_KEY,
    "datapoints": [],
}


def get_current_table(warehouse: TableStore, name: str) -> VersionedTable:
    """Return a versioned table in `current/`. Datapoints are partitioned by the month of `logged_at`."""
    partition_expr = start_of_month("logged_at") if name == "datapoints" else None
    return VersionedTable(
        warehouse.spark,
        warehouse.path(f"current/{name}"),
        MUTABLE_TABLE_KEYS[name],
        period=partition_expr,
    )


def read_merged_table(warehouse: TableStore, name: str) -> DataFrame | None:
    """Read a merged table from `current/`, or return None if it doesn't exist there."""
    if (
        name in MUTABLE_TABLE_KEYS
        and (table := get_current_table(warehouse, name)).exists()
    ):
        return mark_as_stored(table.read())
    return None


def apply_deliveries(
    warehouse: TableStore, table: str, staging_df: DataFrame
) -> DataFrame:
    """Apply merged deliveries to a staging table. Merged goals have one row per goal key."""
    if table == STG_GOALS:
        return read_merged_table(warehouse, "goals") or staging_df
    if table == STG_DATAPOINTS and (
        merged_df := read_merged_table(warehouse, "datapoints")
    ):
        delivered_df = merged_df.filter(f"{DELIVERED_BY_COLUMN} IS NOT NULL").drop("id")
        return staging_df.unionByName(
            rename_columns(delivered_df, {DELIVERED_BY_COLUMN: FEED_COLUMN})
        )
    return staging_df


def load_model_tables(
    warehouse: TableStore, staging: LazyTables, with_ids: bool = True
) -> LazyTables:
    """Load each model table from `current/`, falling back to `model/` and then to deriving it from `staging`.

    Merged goals store labels rather than ids, so they are encoded on read using the extended integrations lookup.
    """

    def read_or_derive(name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        if merged_df := read_merged_table(warehouse, name):
            return (
                derive()
                if name == "goals"
                else merged_df.drop("updated_at", DELIVERED_BY_COLUMN)
            )
        return (
            mark_as_stored(warehouse.read(f"model/{name}"))
            if warehouse.has(f"model/{name}")
            else derive()
        )

    return derive_model(staging, read_or_derive, with_ids=with_ids)
