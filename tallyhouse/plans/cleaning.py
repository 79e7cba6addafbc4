"""Clean raw exports into the six typed staging tables.

Cleaning preserves every row and is a single projection per table, with no shuffle. Unparseable values become null
by default. In `strict` mode, the job fails on the first value that is unparseable or exceeds its maximum length.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.operators import conversions, values
from tallyhouse.operators.columns import mark_as_stored, rename_columns
from tallyhouse.operators.conversions import OnError
from tallyhouse.operators.loading import enforce_max_lengths, union_all
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.current import apply_deliveries
from tallyhouse.schema.lookups import ACTIVITIES_BY_GROUP
from tallyhouse.schema.staging import (
    GOAL_NAME_KEY,
    LOST,
    ONGOING,
    STAGING_TABLES,
    STG_DATAPOINTS,
    STG_FITBIT,
    STG_GOALS,
    STG_PLEDGES,
    STG_SLOPE_HISTORY,
    STG_STRAVA,
    WON,
    get_text_column_widths,
)
from tallyhouse.sources.exports import load_merged_exports
from tallyhouse.sources.tables import TableStore, LazyTables

GOAL_FLAG_COLUMNS = ["has_credit_card", "is_archived", "has_no_excuses"]
END_STATE_CODES = {"lost": LOST, "won": WON}
# Metrics that the Strava integration has renamed: old name -> new name.
RENAMED_METRICS = {"weighted_duration2": "weighted_duration"}

# Null placeholders in pledges and slope history. Slope history also uses a sentinel epoch for a missing end date.
NULL_PLACEHOLDERS = ["-"]
END_DATE_NULL_PLACEHOLDERS = ["-", "61200"]

# Struct column that holds the original row in the output of `standardize_with_raw_row`.
RAW_ROW_COLUMN = "_raw"


def _goals(raw: DataFrame, on_error: OnError) -> DataFrame:
    return (
        raw.transform(values.parse_flags, GOAL_FLAG_COLUMNS)
        .transform(values.encode_enum, "end_state", END_STATE_CODES, default=ONGOING)
        .transform(rename_columns, {"end_state": "completion_status"})
        .transform(conversions.offset_to_utc, ["target_date", "updated_at"], on_error)
        .transform(conversions.fractional_offset_to_utc, ["end_date"], on_error)
        .transform(values.blank_to_null, ["premium_plan", "autodata_source"])
    )


def _datapoints(raw: DataFrame, on_error: OnError) -> DataFrame:
    parsed_df = conversions.zulu_to_timestamp(raw, ["logged_at"], on_error)
    return conversions.parse_date(parsed_df, ["entry_date"], on_error)


def _pledges(raw: DataFrame, on_error: OnError) -> DataFrame:
    return (
        raw.transform(
            conversions.epoch_to_timestamp, "logged_at", NULL_PLACEHOLDERS, on_error
        )
        .transform(
            conversions.to_money, "new_amount", NULL_PLACEHOLDERS, on_error, dtype="int"
        )
        .transform(values.sentinel_to_null, {"event": NULL_PLACEHOLDERS})
    )


def _standardize_slope_history(raw: DataFrame, on_error: OnError) -> DataFrame:
    parsed_df = conversions.epoch_to_timestamp(
        raw, "end_date", END_DATE_NULL_PLACEHOLDERS, on_error
    )
    return conversions.parse_numbers(
        parsed_df, ["value", "rate"], NULL_PLACEHOLDERS, on_error
    )


def _standardize_strava(raw: DataFrame, _: OnError) -> DataFrame:
    return (
        raw.transform(values.recode_values, "metrics", RENAMED_METRICS)
        .transform(values.camel_to_snake, ["activity_type"])
        .transform(
            values.classify_values,
            "activity_type",
            ACTIVITIES_BY_GROUP,
            "activity_group",
        )
    )


_TABLE_TRANSFORMS = {
    STG_GOALS: _goals,
    STG_DATAPOINTS: _datapoints,
    STG_PLEDGES: _pledges,
    STG_SLOPE_HISTORY: _standardize_slope_history,
    STG_FITBIT: lambda raw, _: raw,
    STG_STRAVA: _standardize_strava,
}


def standardize(table: str, raw: DataFrame, on_error: OnError = "null") -> DataFrame:
    """Convert a raw batch or streaming DataFrame to a staging table's types. Extra columns pass through.

    `created_at` is part of the join key, so it is converted the same way for every table.
    """
    return _TABLE_TRANSFORMS[table](
        conversions.offset_to_utc(raw, ["created_at"], on_error), on_error
    )


def standardize_with_raw_row(
    table: str, raw: DataFrame, on_error: OnError = "null"
) -> DataFrame:
    """Apply `standardize`, keeping each original row in `RAW_ROW_COLUMN` so that it can be quarantined unmodified."""
    return standardize(
        table, raw.withColumn(RAW_ROW_COLUMN, struct(*raw.columns)), on_error
    )


def clean_table(table: str, raw: DataFrame, strict: bool = False) -> DataFrame:
    """Clean raw rows for a staging table. With `strict`, fail on unparseable or overlong values."""
    if strict:
        return standardize(
            table,
            enforce_max_lengths(raw, get_text_column_widths(table, raw.schema)),
            "fail",
        )
    return standardize(table, raw)


def load_staging_tables(
    spark: SparkSession,
    source: str,
    strict: bool = False,
    reread: Collection[str] = (),
    as_built: bool = False,
    logged: tuple[date, date] | None = None,
) -> LazyTables:
    """Load the staging tables from a built warehouse, or clean them on the fly if `source` holds raw exports.

    Warehouse tables include merged deliveries unless `as_built` is set. `reread` lists the tables that the caller
    scans more than once, so that they are parsed only once. `logged` is the first and last log date that the caller
    needs, and is used to prune the warehouse's monthly partitions.
    """
    warehouse = TableStore(spark, source)
    exports = load_merged_exports(spark, source)

    def load_table(table: str) -> DataFrame:
        if warehouse.has(f"staging/{table}"):
            stored_df = mark_as_stored(warehouse.read(f"staging/{table}", logged))
            return (
                stored_df if as_built else apply_deliveries(warehouse, table, stored_df)
            )
        cleaned_df = clean_table(table, exports[table], strict)
        return prepare_for_reuse(cleaned_df) if table in reread else cleaned_df

    return LazyTables(spark, STAGING_TABLES, load_table)


def find_hot_goal_keys(*staging_dfs: DataFrame) -> HotKeys:
    """Find goals with too many rows in the given tables for one task. Goals are keyed by name to avoid parsing."""
    return HotKeys.find(
        union_all(df.select(*GOAL_NAME_KEY) for df in staging_dfs), GOAL_NAME_KEY
    )


def _write_staging(
    spark: SparkSession, source: str, table: str, target: str | None, strict: bool
) -> DataFrame:
    return TableStore(spark, target).write(
        f"staging/{table}",
        clean_table(table, load_merged_exports(spark, source)[table], strict),
    )


def clean_goals(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the goal feeds into `stg_goals`, with boolean flags, a status code, UTC timestamps and no blank labels."""
    return _write_staging(spark, source, STG_GOALS, target, strict)


def clean_datapoints(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the datapoint feeds into `stg_datapoints`, with UTC timestamps and parsed dates."""
    return _write_staging(spark, source, STG_DATAPOINTS, target, strict)


def clean_pledges(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `stg_pledges`, with UTC timestamps, integer amounts and dashes replaced by null."""
    return _write_staging(spark, source, STG_PLEDGES, target, strict)


def clean_slope_history(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `stg_slope_history`, with UTC end dates, numeric values and rates, and placeholders replaced by null."""
    return _write_staging(spark, source, STG_SLOPE_HISTORY, target, strict)


def clean_fitbit(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `stg_fitbit_autodata`: the metric of each fitbit goal, under the common goal key."""
    return _write_staging(spark, source, STG_FITBIT, target, strict)


def clean_strava(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `stg_strava_autodata`: each strava goal's metric and its activities, in snake case and grouped."""
    return _write_staging(spark, source, STG_STRAVA, target, strict)
