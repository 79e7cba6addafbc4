"""Individual build steps, each run in isolation on the table it was designed for.

They show the effect of one step on real data, which helps trace an unexpected value through the build, and they
serve as usage examples for the operators. Unparseable strings become null in every step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.labels import feed_rank
from tallyhouse.operators import (
    columns,
    conversions,
    dimensions,
    duplicates,
    integrity,
    loading,
    numbering,
    values,
)
from tallyhouse.operators.skew import anti_join
from tallyhouse.plans.cleaning import (
    END_STATE_CODES,
    GOAL_FLAG_COLUMNS,
    END_DATE_NULL_PLACEHOLDERS,
    NULL_PLACEHOLDERS,
    RENAMED_METRICS,
    load_staging_tables,
)
from tallyhouse.plans.model import build_lookup_table, build_users
from tallyhouse.schema.exports import FEED_COLUMN, FEEDS, INTEGRATION_COLUMN_MAPPINGS
from tallyhouse.schema.lookups import ACTIVITIES_BY_GROUP, GOAL_TYPES, PREMIUM_PLANS
from tallyhouse.schema.staging import (
    GOAL_KEY,
    GOAL_NAME_KEY,
    ONGOING,
    STG_DATAPOINTS,
    STG_FITBIT,
    STG_GOALS,
    STG_PLEDGES,
    STG_SLOPE_HISTORY,
    STG_STRAVA,
    get_text_column_widths,
)
from tallyhouse.sources.exports import (
    get_export_path,
    load_merged_exports,
    read_raw_export,
)
from tallyhouse.sources.tables import TableStore, clone_table, create_table_as


def _raw(spark: SparkSession, source: str, table: str, *shown: str) -> DataFrame:
    return load_merged_exports(spark, source)[table].select(*GOAL_KEY, *shown)


def _select_staging_columns(
    spark: SparkSession, source: str, table: str, *shown: str
) -> DataFrame:
    return load_staging_tables(spark, source)[table].select(*GOAL_KEY, *shown)


# Reading and writing


def read_export(
    spark: SparkSession, source: str, name: str = "main_goals"
) -> DataFrame:
    """Read one raw export with its declared schema."""
    return read_raw_export(spark, source, name)


def load_strava_export(spark: SparkSession, source: str) -> DataFrame:
    """Map the Strava export to its staging columns by position, and flag rows that exceed a column's max length."""
    schema = StructType(
        [
            StructField(name, StringType())
            for name in INTEGRATION_COLUMN_MAPPINGS["strava_autodata"]
        ]
    )
    strava = loading.apply_schema(
        read_raw_export(spark, source, "strava_autodata"), schema
    )
    return strava.withColumn(
        "is_overlong",
        loading.exceeds_max_length(get_text_column_widths(STG_STRAVA, schema)),
    )


def merge_datapoint_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Union the three datapoint feeds, tagging each row with its feed."""
    return loading.union_sources(
        {feed: read_raw_export(spark, source, f"{feed}_datapoints") for feed in FEEDS},
        FEED_COLUMN,
    )


def list_plans_with_use(spark: SparkSession, source: str) -> DataFrame:
    """Return the static premium plan lookup with the number of goal rows per plan."""
    plan_counts = dimensions.count_labels(
        _raw(spark, source, STG_GOALS, "premium_plan"), "premium_plan"
    )
    plans = build_lookup_table(spark, PREMIUM_PLANS)
    return (
        plans.join(plan_counts.toDF("type", "goal_rows"), "type", "left")
        .select(*plans.columns, "goal_rows")
        .fillna(0)
    )


def copy_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = "raw_pledges",
) -> DataFrame:
    """Make a verified copy of one raw export."""
    return clone_table(
        spark,
        get_export_path(source, name),
        get_export_path(TableStore(spark, target).location, name),
    )


def store_user_attributes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the user attributes of every goal row to a separate table."""
    attributes = load_staging_tables(spark, source)[STG_GOALS].select(
        "user_id", "has_credit_card", "premium_plan"
    )
    return create_table_as(
        attributes, TableStore(spark, target).path("user_attributes")
    )


# Schema changes and filters


def name_fitbit_columns(spark: SparkSession, source: str) -> DataFrame:
    """Rename the Fitbit export's columns to their staging names."""
    return columns.project_columns(
        read_raw_export(spark, source, "fitbit_autodata"),
        INTEGRATION_COLUMN_MAPPINGS["fitbit_autodata"],
    )


def tag_goal_feed(spark: SparkSession, source: str, feed: str = "main") -> DataFrame:
    """Tag the rows of one goal feed with the feed name."""
    return columns.add_constant(
        read_raw_export(spark, source, f"{feed}_goals"), FEED_COLUMN, feed, "string"
    )


def keep_automatic_goals(spark: SparkSession, source: str) -> DataFrame:
    """Filter to goal rows that reference an integration."""
    return columns.filter_rows(
        _select_staging_columns(spark, source, STG_GOALS, "autodata_source"),
        isnotnull("autodata_source"),
    )


def cast_slope_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Cast the slope history's value and rate to double. Unlike the build, Spark's native cast accepts `NaN`."""
    history = _raw(spark, source, STG_SLOPE_HISTORY, "value", "rate")
    return conversions.cast_columns(
        history, {"value": "double", "rate": "double"}, "null"
    )


def rename_end_state(spark: SparkSession, source: str) -> DataFrame:
    """Rename the goals' `end_state` column to its staging name."""
    return columns.rename_columns(
        _raw(spark, source, STG_GOALS, "end_state"), {"end_state": "completion_status"}
    )


def retype_pledge_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Cast the staged integer pledge amounts to the money type and rename the column to `amount`."""
    pledges = _select_staging_columns(spark, source, STG_PLEDGES, "new_amount", "event")
    return columns.change_column(
        pledges, "new_amount", "amount", conversions.MONEY_TYPE
    )


def drop_user_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Drop the user-level columns from the staged goals."""
    return columns.drop_columns(
        load_staging_tables(spark, source)[STG_GOALS],
        ["has_credit_card", "premium_plan"],
    )


def move_strava_metric(spark: SparkSession, source: str) -> DataFrame:
    """Reorder the staged Strava columns to match the model, with the metric last."""
    return columns.move_column(
        load_staging_tables(spark, source)[STG_STRAVA],
        "metrics",
        after="activity_group",
    )


# Flags, labels and placeholders


def parse_goal_flags(spark: SparkSession, source: str) -> DataFrame:
    """Parse the three goal flag columns as booleans."""
    return values.parse_flags(
        _raw(spark, source, STG_GOALS, *GOAL_FLAG_COLUMNS), GOAL_FLAG_COLUMNS
    )


def encode_end_states(spark: SparkSession, source: str) -> DataFrame:
    """Encode each goal's end state as lost (0), won (1) or ongoing (2)."""
    return values.encode_enum(
        _raw(spark, source, STG_GOALS, "end_state"),
        "end_state",
        END_STATE_CODES,
        ONGOING,
    )


def shift_status_codes(spark: SparkSession, source: str) -> DataFrame:
    """Convert the staged status codes to their lookup IDs."""
    return values.shift_code(
        _select_staging_columns(spark, source, STG_GOALS, "completion_status"),
        "completion_status",
        by=1,
    )


def clear_blank_goal_text(spark: SparkSession, source: str) -> DataFrame:
    """Replace blank end dates, plans and integrations with null."""
    optional_columns = ["end_date", "premium_plan", "autodata_source"]
    return values.blank_to_null(
        _raw(spark, source, STG_GOALS, *optional_columns), optional_columns
    )


def clear_slope_placeholders(spark: SparkSession, source: str) -> DataFrame:
    """Replace the slope history's placeholders with null."""
    placeholders = {
        "end_date": END_DATE_NULL_PLACEHOLDERS,
        "value": NULL_PLACEHOLDERS,
        "rate": NULL_PLACEHOLDERS,
    }
    return values.sentinel_to_null(
        _raw(spark, source, STG_SLOPE_HISTORY, *placeholders), placeholders
    )


def merge_renamed_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Map legacy Strava metric names to their current names."""
    return values.recode_values(
        _raw(spark, source, STG_STRAVA, "metrics"), "metrics", RENAMED_METRICS
    )


def snake_case_activities(spark: SparkSession, source: str) -> DataFrame:
    """Convert Strava activity types to snake case."""
    return values.camel_to_snake(
        _raw(spark, source, STG_STRAVA, "activity_type"), ["activity_type"]
    )


def group_activities(spark: SparkSession, source: str) -> DataFrame:
    """Map each Strava activity type to its activity group."""
    activities = snake_case_activities(spark, source)
    return values.classify_values(
        activities, "activity_type", ACTIVITIES_BY_GROUP, "activity_group"
    )


# Dates, timestamps and amounts


def convert_goal_times(spark: SparkSession, source: str) -> DataFrame:
    """Convert the goals' creation, target and update times to UTC."""
    goals = _raw(spark, source, STG_GOALS, "target_date", "updated_at")
    return conversions.offset_to_utc(
        goals, ["created_at", "target_date", "updated_at"], "null"
    )


def convert_goal_end_dates(spark: SparkSession, source: str) -> DataFrame:
    """Convert the goals' end dates to UTC with second precision."""
    return conversions.fractional_offset_to_utc(
        _raw(spark, source, STG_GOALS, "end_date"), ["end_date"], "null"
    )


def convert_logging_times(spark: SparkSession, source: str) -> DataFrame:
    """Parse the datapoints' `logged_at` strings as timestamps."""
    return conversions.zulu_to_timestamp(
        _raw(spark, source, STG_DATAPOINTS, "logged_at"), ["logged_at"], "null"
    )


def convert_entry_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse the datapoints' `entry_date` strings as dates."""
    return conversions.parse_date(
        _raw(spark, source, STG_DATAPOINTS, "entry_date"), ["entry_date"], "null"
    )


def convert_pledge_times(spark: SparkSession, source: str) -> DataFrame:
    """Convert the epoch times of pledge events to timestamps."""
    return conversions.epoch_to_timestamp(
        _raw(spark, source, STG_PLEDGES, "logged_at"),
        "logged_at",
        NULL_PLACEHOLDERS,
        "null",
    )


def convert_pledge_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Convert the amounts of pledge events to the money type."""
    return conversions.to_money(
        _raw(spark, source, STG_PLEDGES, "new_amount"),
        "new_amount",
        NULL_PLACEHOLDERS,
        "null",
    )


# Duplicates and conflicts


def list_reused_goal_names(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate rows by user and goal name. Most are later versions, which is why the key has three columns."""
    return duplicates.build_duplicate_report(
        _raw(spark, source, STG_GOALS), GOAL_NAME_KEY
    )


def sort_goal_keys(spark: SparkSession, source: str) -> DataFrame:
    """Sort the raw goal keys in audit report order: by user and goal, latest version first."""
    return duplicates.sort_report(
        _raw(spark, source, STG_GOALS, FEED_COLUMN), GOAL_KEY, descending=["created_at"]
    )


def list_card_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List users whose raw goal rows have conflicting `has_credit_card` values."""
    return duplicates.find_conflicting_pairs(
        _raw(spark, source, STG_GOALS, "has_credit_card"), "user_id", "has_credit_card"
    )


def keep_first_goal_per_user(spark: SparkSession, source: str) -> DataFrame:
    """Keep each user's oldest goal in their highest-priority feed, which is the source of their user attributes."""
    goals = _select_staging_columns(spark, source, STG_GOALS, FEED_COLUMN)
    return duplicates.deduplicate_by_key(
        goals, ["user_id"], [feed_rank(), "created_at"]
    )


def delete_archived_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return the datapoints, excluding those of archived goals."""
    goals, entries = load_staging_tables(spark, source).load(STG_GOALS, STG_DATAPOINTS)
    return anti_join(entries, goals.filter("is_archived"), GOAL_KEY)


# Lookups and keys


def rank_integrations(spark: SparkSession, source: str) -> DataFrame:
    """Rank integrations by the number of goal rows that reference them."""
    return dimensions.sort_by_frequency(
        load_staging_tables(spark, source)[STG_GOALS], "autodata_source"
    )


def derive_goal_type_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Derive a lookup of the observed goal types, most frequent first, for comparison with the static lookup."""
    return dimensions.build_frequency_dimension(
        load_staging_tables(spark, source)[STG_GOALS], "goal_type"
    )


def derive_fitbit_metric_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Derive a lookup of the observed Fitbit metrics, including null, for comparison with the static lookup."""
    return dimensions.build_distinct_dimension(
        load_staging_tables(spark, source)[STG_FITBIT], "metrics"
    )


def encode_goal_types(spark: SparkSession, source: str) -> DataFrame:
    """Replace each goal's type with its ID by joining the lookup table."""
    goals = _select_staging_columns(spark, source, STG_GOALS, "goal_type")
    return dimensions.lookup_encode(
        goals,
        "goal_type",
        build_lookup_table(spark, GOAL_TYPES),
        "name",
        "goal_type_id",
    )


def number_pledge_events(spark: SparkSession, source: str) -> DataFrame:
    """Assign gapless surrogate keys to all pledge events in chronological order."""
    pledges = load_staging_tables(spark, source, reread=[STG_PLEDGES])[STG_PLEDGES]
    return numbering.add_surrogate_key(pledges, order_by=["logged_at"])


def check_fitbit_goal_keys(spark: SparkSession, source: str) -> DataFrame:
    """Check the goal key as a candidate primary key of the Fitbit table and list the violations."""
    return integrity.check_primary_key(
        load_staging_tables(spark, source)[STG_FITBIT], GOAL_KEY
    )


def check_pledge_users(spark: SparkSession, source: str) -> DataFrame:
    """List user IDs referenced by pledge events but missing from the users table."""
    goals, pledges = load_staging_tables(spark, source).load(STG_GOALS, STG_PLEDGES)
    return integrity.check_foreign_key(pledges, "user_id", build_users(goals), "id")


def check_pledge_goals(spark: SparkSession, source: str) -> DataFrame:
    """List goal keys referenced by pledge events but missing from the goals table."""
    goals, pledges = load_staging_tables(spark, source).load(STG_GOALS, STG_PLEDGES)
    return integrity.check_composite_foreign_key(pledges, goals, GOAL_KEY)
