"""Jobs that build individual model tables.

Each job writes its table to `model/` under `target` and its key constraint check results to `checks/`. Referenced
tables are read from `target` if they exist, and otherwise derived on the fly. With `strict`, parse errors and key
violations fail the job.
"""

from collections import ChainMap
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.conversions import MONEY_TYPE
from tallyhouse.operators.loading import union_reports
from tallyhouse.plans.cleaning import load_staging_tables
from tallyhouse.plans.model import derive_model, integration_rows
from tallyhouse.plans.validation import check_keys, build_key_violation_report
from tallyhouse.schema.keys import ALL_KEYS, CHILD_TABLES, FOREIGN_KEYS, PRIMARY_KEYS
from tallyhouse.schema.lookups import LOOKUPS
from tallyhouse.schema.staging import STG_GOALS
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import TableStore


def _make_table_writer(
    store: TableStore, tables_to_write: Collection[str]
) -> Callable[[str, Callable[[], DataFrame]], DataFrame]:
    def write_or_load(name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        if name in tables_to_write:
            return store.write(f"model/{name}", derive())
        return store.read(f"model/{name}") if store.has(f"model/{name}") else derive()

    return write_or_load


def _build_table(
    spark: SparkSession, source: str, name: str, target: str | None, strict: bool
) -> DataFrame:
    store = TableStore(spark, target)
    staging = load_staging_tables(
        spark, source, strict, reread=[f"stg_{name}"] if name in CHILD_TABLES else []
    )
    tables = derive_model(staging, _make_table_writer(store, [name]), strict=strict)
    if name in CHILD_TABLES and not store.has("model/goals"):
        # The checks need only the goal keys, which staging already has.
        tables = ChainMap({"goals": staging[STG_GOALS]}, tables)
    with scratch_scope(spark):
        check_result = check_keys(
            spark, tables, [key for key in ALL_KEYS if key.table == name], strict
        )
    store.write(f"checks/{name}", build_key_violation_report(spark, check_result))
    return tables[name]


def build_lookups(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the eight static lookup tables and return their entries with the number of model rows referencing each."""
    store = TableStore(spark, target)
    model = derive_model(
        load_staging_tables(spark, source, strict),
        _make_table_writer(store, LOOKUPS),
        with_ids=False,
        strict=strict,
    )
    foreign_keys = [key for key in FOREIGN_KEYS if key.parent in LOOKUPS]
    check_result = check_keys(
        spark, model, [*foreign_keys, *(PRIMARY_KEYS[name] for name in LOOKUPS)], strict
    )
    store.write("checks/lookups", build_key_violation_report(spark, check_result))

    def select_lookup_entries(name: str) -> DataFrame:
        fee = (
            col("monthly_fee")
            if "monthly_fee" in model[name].columns
            else lit(None).cast(MONEY_TYPE)
        )
        return model[name].select(
            "id",
            col(LOOKUPS[name].label_column).alias("label"),
            fee.alias("monthly_fee"),
        )

    referenced_ids = {
        key.parent: model[key.table].select(*key.columns).toDF("id")
        for key in foreign_keys
    }
    usage_df = (
        union_reports(referenced_ids, "lookup_name")
        .groupBy("lookup_name", "id")
        .agg(count("*").alias("uses"))
    )
    entries_df = union_reports(
        {name: select_lookup_entries(name) for name in LOOKUPS}, "lookup_name"
    )
    return entries_df.join(usage_df, ["lookup_name", "id"], "left").fillna({"uses": 0})


def build_integrations(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the `autodata_integrations` lookup, with ids in descending order of usage, and return the usage counts."""
    integrations_df = integration_rows(
        load_staging_tables(spark, source, strict)[STG_GOALS], strict
    )
    TableStore(spark, target).write(
        "model/autodata_integrations", integrations_df.select("id", "name")
    )
    return integrations_df


def build_users(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `users`: one row per user, with the credit card flag and plan id extracted from the goal rows."""
    return _build_table(spark, source, "users", target, strict)


def build_goals(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `goals`: all goal rows, without user attributes and with foreign keys for status, type, integration and feed."""
    return _build_table(spark, source, "goals", target, strict)


def build_activities(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `activities`: the distinct Strava activity types in the data, each mapped to its group."""
    return _build_table(spark, source, "activities", target, strict)


def build_datapoints(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `datapoints`: all entries with a gapless surrogate key, clustered by goal and time."""
    return _build_table(spark, source, "datapoints", target, strict)


def build_pledges(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `pledges`: all pledge events with a gapless surrogate key, a monetary amount and an event id."""
    return _build_table(spark, source, "pledges", target, strict)


def build_slope_history(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `slope_history`: all segments of each goal's planned path, with a gapless surrogate key."""
    return _build_table(spark, source, "slope_history", target, strict)


def build_strava(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the model's `strava_autodata`: all rows with a gapless surrogate key, an activity id and a metric id."""
    return _build_table(spark, source, "strava_autodata", target, strict)


def build_fitbit(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the model's `fitbit_autodata`: all rows with a gapless surrogate key and a metric id."""
    return _build_table(spark, source, "fitbit_autodata", target, strict)
