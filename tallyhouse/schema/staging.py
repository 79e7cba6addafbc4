"""Names, text column widths and deduplication keys of the six staging tables."""

from pyspark.sql.types import StringType, StructType

# A goal's name is unique only per user, and is reused by later versions of the goal.
GOAL_KEY = ["user_id", "goal_id", "created_at"]
GOAL_NAME_KEY = ["user_id", "goal_id"]
ENTRY_COLUMNS = [*GOAL_KEY, "logged_at", "value", "entry_date"]

STG_GOALS = "stg_goals"
STG_DATAPOINTS = "stg_datapoints"
STG_PLEDGES = "stg_pledges"
STG_SLOPE_HISTORY = "stg_slope_history"
STG_FITBIT = "stg_fitbit_autodata"
STG_STRAVA = "stg_strava_autodata"
STAGING_TABLES = [
    STG_DATAPOINTS,
    STG_GOALS,
    STG_PLEDGES,
    STG_SLOPE_HISTORY,
    STG_FITBIT,
    STG_STRAVA,
]

# Values of completion_status.
LOST = 0
WON = 1
ONGOING = 2

# Raw rows that match on these columns are duplicates.
DEDUPLICATION_KEYS = {
    STG_GOALS: GOAL_KEY,
    STG_DATAPOINTS: [*ENTRY_COLUMNS, "data_source"],
    STG_PLEDGES: [*GOAL_KEY, "logged_at", "new_amount", "event", "data_source"],
    STG_SLOPE_HISTORY: [*GOAL_KEY, "end_date", "value", "rate", "data_source"],
    STG_FITBIT: GOAL_KEY,
    STG_STRAVA: [*GOAL_KEY, "activity_type"],
}

# Declared text column widths in characters, as (default width, per-column overrides).
_GOAL_WIDTHS = 255, {
    "end_state": 50,
    "is_archived": 50,
    "goal_type": 50,
    "has_no_excuses": 50,
    "data_source": 50,
}
_CHILD_WIDTHS = 50, {"user_id": 64, "goal_id": 64}
# Label width of the model's two derived lookups. For integrations, this is narrower than the staging column.
MAX_LABEL_WIDTH = 50


def get_text_column_widths(table: str, schema: StructType) -> dict[str, int]:
    """Return the maximum width that the staging table allows for each string column in `schema`."""
    default, overrides = _GOAL_WIDTHS if table == STG_GOALS else _CHILD_WIDTHS
    return {
        field.name: overrides.get(field.name, default)
        for field in schema
        if isinstance(field.dataType, StringType)
    }


def get_entity_name(table: str) -> str:
    """Return a staging table's entity name, as used in the exports and the model."""
    return table.removeprefix("stg_")
