"""Declared schemas of the app's raw exports."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Source feeds, in the order of precedence used to resolve conflicting rows.
FEEDS = ["main", "strava", "fitbit"]
FEED_COLUMN = "data_source"


def _build_schema(column_names: str, **column_types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


def _add_feed_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(FEED_COLUMN, StringType())])


GOALS_SCHEMA = _build_schema(
    "user_id has_credit_card premium_plan goal_id created_at end_state end_date is_archived goal_type slope "
    "target_date respite_days has_no_excuses autodata_source updated_at",
    slope=DoubleType(),
    respite_days=IntegerType(),
)
DATAPOINTS_SCHEMA = _build_schema(
    "user_id goal_id created_at logged_at value entry_date", value=DoubleType()
)
PLEDGES_SCHEMA = _build_schema("user_id goal_id created_at logged_at new_amount event")
SLOPE_HISTORY_SCHEMA = _build_schema("user_id goal_id created_at end_date value rate")

FEED_ENTITY_SCHEMAS = {
    "goals": GOALS_SCHEMA,
    "datapoints": DATAPOINTS_SCHEMA,
    "pledges": PLEDGES_SCHEMA,
    "slope_history": SLOPE_HISTORY_SCHEMA,
}

# An entity is exported either as one table per feed (main_goals) or as a single table with a feed column (raw_pledges).
# Incremental exports (next_goals) use the second format.
EXPORT_SCHEMAS = {
    **{
        f"{feed}_{entity}": schema
        for entity, schema in FEED_ENTITY_SCHEMAS.items()
        for feed in FEEDS
    },
    **{
        f"raw_{entity}": _add_feed_field(schema)
        for entity, schema in FEED_ENTITY_SCHEMAS.items()
    },
    "fitbit_autodata": _build_schema("username slug createdat fitbit_field"),
    "strava_autodata": _build_schema("username slug createdat metric activitytypes"),
    "next_goals": _add_feed_field(GOALS_SCHEMA),
    "next_datapoints": _add_feed_field(DATAPOINTS_SCHEMA),
}

# Integration export columns are resolved by name: staging column -> export column.
_INTEGRATION_KEY_MAPPING = {
    "user_id": "username",
    "goal_id": "slug",
    "created_at": "createdat",
}
INTEGRATION_COLUMN_MAPPINGS = {
    "fitbit_autodata": {**_INTEGRATION_KEY_MAPPING, "metrics": "fitbit_field"},
    "strava_autodata": {
        **_INTEGRATION_KEY_MAPPING,
        "metrics": "metric",
        "activity_type": "activitytypes",
    },
}
