"""Derive the 17 tables of the normalized model from the staging tables.

Static lookups are encoded inline in the projection. The two data-derived lookups are joined.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tallyhouse.functions.labels import feed_rank, label_to_id
from tallyhouse.functions.times import epoch_seconds
from tallyhouse.operators.columns import (
    change_column,
    drop_columns,
    filled_rows,
    move_column,
    rename_columns,
)
from tallyhouse.operators.conversions import MONEY_TYPE
from tallyhouse.operators.dimensions import (
    build_distinct_dimension,
    build_frequency_dimension,
    lookup_encode,
)
from tallyhouse.operators.duplicates import deduplicate_by_key
from tallyhouse.operators.loading import enforce_max_lengths
from tallyhouse.operators.numbering import add_surrogate_key
from tallyhouse.operators.values import classify_values, shift_code
from tallyhouse.schema import lookups
from tallyhouse.schema.keys import CHILD_TABLES, MODEL_TABLES
from tallyhouse.schema.lookups import LOOKUPS, Lookup
from tallyhouse.schema.staging import GOAL_KEY, MAX_LABEL_WIDTH, STG_GOALS, STG_STRAVA
from tallyhouse.sources.literals import seed_dimension
from tallyhouse.sources.tables import LazyTables

Tables = Mapping[str, DataFrame]


def build_lookup_table(spark: SparkSession, lookup: Lookup) -> DataFrame:
    """Build the dimension table for a static lookup."""
    label_ddl = f"{lookup.label_column} string"
    if lookup is lookups.PREMIUM_PLANS:
        return seed_dimension(
            spark, lookups.PLAN_FEES.items(), f"{label_ddl}, monthly_fee {MONEY_TYPE}"
        )
    return seed_dimension(spark, [(label,) for label in lookup.labels], label_ddl)


def latest_first_sort_key() -> Column:
    """Return an ascending sort key that puts the most recently updated goal row first."""
    return -epoch_seconds("updated_at")


def unique_goals(staged_goals: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate goals to the most recently updated row per complete key, breaking ties by feed priority."""
    return deduplicate_by_key(
        filled_rows(staged_goals, GOAL_KEY),
        GOAL_KEY,
        [latest_first_sort_key(), feed_rank()],
        count_as,
    )


def build_users(staged_goals: DataFrame, prefer_latest: bool = False) -> DataFrame:
    """Return one row per user with `id`, `has_credit_card` and `premium_plan_id`.

    User attributes are denormalized onto every goal row and can conflict. By default they come from the user's oldest
    goal in the highest-priority feed. With `prefer_latest` they come from the most recently updated row, and the
    result also includes its `updated_at`.
    """
    sort_keys = [
        feed_rank(),
        "created_at",
        "goal_id",
        "has_credit_card",
        lower("premium_plan"),
    ]
    recency_columns = ["updated_at"] if prefer_latest else []
    user_goals = filled_rows(staged_goals, ["user_id"]).select(
        *GOAL_KEY, "has_credit_card", "premium_plan", "data_source", *recency_columns
    )
    deduplicated = deduplicate_by_key(
        user_goals,
        ["user_id"],
        [latest_first_sort_key(), *sort_keys] if prefer_latest else sort_keys,
    )
    return deduplicated.select(
        col("user_id").alias("id"),
        "has_credit_card",
        encode_plan_id(),
        *recency_columns,
    )


def encode_plan_id() -> Column:
    """Encode a staged goal row's `premium_plan` as `premium_plan_id`."""
    return label_to_id(lookups.PREMIUM_PLANS, "premium_plan").alias("premium_plan_id")


def _normalize_and_validate_labels(staged: DataFrame, column: str) -> DataFrame:
    """Lowercase a column's labels, which can lengthen them, and fail the job if any exceeds the lookup's max length."""
    return enforce_max_lengths(
        staged.select(lower(column).alias(column)), {column: MAX_LABEL_WIDTH}
    )


def integration_rows(staged_goals: DataFrame, strict: bool = False) -> DataFrame:
    """Build the integrations dimension (`id`, `name`, `goal_rows`), most frequent first.

    With `strict`, a name that exceeds the max length fails the job.
    """
    goals = (
        _normalize_and_validate_labels(staged_goals, "autodata_source")
        if strict
        else staged_goals
    )
    return rename_columns(
        build_frequency_dimension(goals, "autodata_source"), {"row_count": "goal_rows"}
    )


def _encode_column(
    df: DataFrame, column: str, lookup: Lookup, output: str
) -> DataFrame:
    return rename_columns(
        df.withColumn(column, label_to_id(lookup, column)), {column: output}
    )


def build_activities(staged_strava: DataFrame, strict: bool = False) -> DataFrame:
    """Build the activities dimension (`id`, `type`, `group_id`).

    With `strict`, a type that exceeds the max length fails the job.
    """
    strava = (
        _normalize_and_validate_labels(staged_strava, "activity_type")
        if strict
        else staged_strava
    )
    activity_types = build_distinct_dimension(strava, "activity_type")
    classified = classify_values(
        activity_types, "type", lookups.ACTIVITIES_BY_GROUP, "group"
    )
    return _encode_column(classified, "group", lookups.ACTIVITY_GROUPS, "group_id")


def _goals(staged: DataFrame, model: Tables) -> DataFrame:
    return (
        staged.transform(drop_columns, ["has_credit_card", "premium_plan"])
        .transform(shift_code, "completion_status", by=1)
        .transform(rename_columns, {"completion_status": "status_id"})
        .transform(_encode_column, "goal_type", lookups.GOAL_TYPES, "goal_type_id")
        .transform(
            _encode_column, "data_source", lookups.DATA_SOURCES, "data_source_id"
        )
        .transform(
            lookup_encode,
            "autodata_source",
            model["autodata_integrations"],
            "name",
            "autodata_id",
        )
    )


def _drop_feed_column(staged: DataFrame, _: Tables) -> DataFrame:
    return drop_columns(staged, ["data_source"])


def _pledges(staged: DataFrame, model: Tables) -> DataFrame:
    pledges = change_column(
        _drop_feed_column(staged, model), "new_amount", "new_amount", MONEY_TYPE
    )
    return _encode_column(pledges, "event", lookups.EVENTS, "event_id")


def _encode_strava(staged: DataFrame, model: Tables) -> DataFrame:
    return (
        staged.transform(drop_columns, ["activity_group"])
        .transform(_encode_column, "metrics", lookups.STRAVA_METRICS, "metric_id")
        .transform(
            lookup_encode, "activity_type", model["activities"], "type", "activity_id"
        )
        .transform(move_column, "metric_id", after="activity_id")
    )


def _encode_fitbit(staged: DataFrame, _: Tables) -> DataFrame:
    return _encode_column(staged, "metrics", lookups.FITBIT_METRICS, "metric_id")


# Encoders for the model tables that map row for row to the staging table of the same name.
_ENCODERS = {
    "goals": _goals,
    "datapoints": _drop_feed_column,
    "pledges": _pledges,
    "slope_history": _drop_feed_column,
    "strava_autodata": _encode_strava,
    "fitbit_autodata": _encode_fitbit,
}


def derive_model(
    staging: LazyTables,
    materialize_table: Callable[
        [str, Callable[[], DataFrame]], DataFrame
    ] = lambda _, build: build(),
    filter_staged: Callable[[str, DataFrame], DataFrame] = lambda _, df: df,
    with_ids: bool = True,
    strict: bool = False,
) -> LazyTables:
    """Return the model tables, each built lazily on first access.

    `materialize_table` receives a table's name and build function, and can persist the result or return a stored one.
    `filter_staged` selects the staged rows to load into goals and its child tables. `with_ids=False` omits the child
    tables' surrogate keys, which avoids a sort. `strict` enforces the max label length of the derived lookups.
    """

    def build_table(name: str) -> DataFrame:
        if name in LOOKUPS:
            return build_lookup_table(staging.spark, LOOKUPS[name])
        if name == "users":
            return build_users(staging[STG_GOALS])
        if name == "autodata_integrations":
            return integration_rows(staging[STG_GOALS], strict).select("id", "name")
        if name == "activities":
            return build_activities(staging[STG_STRAVA], strict)
        encoded = _ENCODERS[name](filter_staged(name, staging[f"stg_{name}"]), model)
        return (
            add_surrogate_key(encoded) if with_ids and name in CHILD_TABLES else encoded
        )

    model = LazyTables(
        staging.spark,
        MODEL_TABLES,
        lambda name: materialize_table(name, lambda: build_table(name)),
    )
    return model
