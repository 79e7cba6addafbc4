"""The 17 tables of the normalized model, with their 17 primary and 21 foreign keys."""

from dataclasses import dataclass

from tallyhouse.schema.lookups import LOOKUPS
from tallyhouse.schema.staging import GOAL_KEY

CHILD_TABLES = [
    "datapoints",
    "pledges",
    "slope_history",
    "strava_autodata",
    "fitbit_autodata",
]
MODEL_TABLES = [
    *CHILD_TABLES,
    "goals",
    "users",
    "autodata_integrations",
    "activities",
    *LOOKUPS,
]


@dataclass(frozen=True)
class KeyConstraint:
    """A primary key or, if `parent` is set, a foreign key referencing the parent table's primary key."""

    table: str
    columns: tuple[str, ...]
    parent: str | None = None

    def __str__(self) -> str:
        return f"{self.table}({', '.join(self.columns)})" + (
            f" -> {self.parent}" if self.parent else ""
        )


PRIMARY_KEYS = {
    table: KeyConstraint(table, tuple(GOAL_KEY) if table == "goals" else ("id",))
    for table in MODEL_TABLES
}

FOREIGN_KEYS = [
    *(KeyConstraint(child, tuple(GOAL_KEY), "goals") for child in CHILD_TABLES),
    *(KeyConstraint(child, ("user_id",), "users") for child in CHILD_TABLES),
    KeyConstraint("users", ("premium_plan_id",), "premium_plans"),
    KeyConstraint("goals", ("user_id",), "users"),
    KeyConstraint("goals", ("status_id",), "completion_status"),
    KeyConstraint("goals", ("goal_type_id",), "goal_types"),
    KeyConstraint("goals", ("autodata_id",), "autodata_integrations"),
    KeyConstraint("goals", ("data_source_id",), "data_sources"),
    KeyConstraint("pledges", ("event_id",), "events"),
    KeyConstraint("strava_autodata", ("metric_id",), "strava_metrics"),
    KeyConstraint("strava_autodata", ("activity_id",), "activities"),
    KeyConstraint("activities", ("group_id",), "activity_groups"),
    KeyConstraint("fitbit_autodata", ("metric_id",), "fitbit_metrics"),
]

ALL_KEYS = [*PRIMARY_KEYS.values(), *FOREIGN_KEYS]
