"""Predict whether a goal will be won from its settings and first two weeks of activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    log2,
    lower,
    shiftright,
    signum,
    when,
)

from tallyhouse.functions.numbers import bitset_agg, is_finite
from tallyhouse.functions.times import SECONDS_PER_DAY, start_of_day, seconds_between
from tallyhouse.learning.fitting import (
    evaluate_classifier,
    fit_classifier,
    predict_probability,
    save_model,
)
from tallyhouse.operators.skew import skew_join
from tallyhouse.reports.facts import FactTables
from tallyhouse.schema.exports import FEED_COLUMN, FEEDS
from tallyhouse.schema.lookups import GOAL_TYPES
from tallyhouse.schema.staging import GOAL_KEY, ONGOING, STG_DATAPOINTS, STG_GOALS, WON
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableStore

OBSERVATION_DAYS = 14


def _aggregate_early_activity(facts: FactTables) -> DataFrame:
    """Return each goal's entry count (`entries`) and active-day bitset (`days`) over the observation window."""
    age_days = floor(seconds_between("created_at", "logged_at") / SECONDS_PER_DAY)
    early_entries = facts.entries_with(*GOAL_KEY, "logged_at").filter(
        age_days.between(0, OBSERVATION_DAYS - 1)
    )
    return early_entries.groupBy(*GOAL_KEY).agg(
        count("*").alias("entries"), bitset_agg(age_days).alias("days")
    )


def _build_features() -> dict[str, Column]:
    slope = when(is_finite("slope"), col("slope"))
    features = {
        "has_card": col("has_credit_card"),
        "has_plan": isnotnull("premium_plan_id"),
        **{f"is_{label}": lower("goal_type") == label for label in GOAL_TYPES.labels},
        **{f"from_{feed}": col(FEED_COLUMN) == feed for feed in FEEDS},
        "is_automatic": isnotnull("autodata_source"),
        "no_excuses": col("has_no_excuses"),
        "slope_sign": signum(slope),
        "log_slope_size": log1p(F.abs(slope)),
        "log_respite": log1p(greatest("respite_days", lit(0))),
        # Goals that predate the export also have no early entries, so missingness gets its own indicator feature.
        "has_entries": isnotnull("entries"),
        "log_entries": log1p("entries"),
        "active_days": bit_count("days"),
        "active_days_in_second_week": bit_count(shiftright("days", 7)),
        "last_active_day": floor(log2("days")),
    }
    return {
        name: coalesce(feature.cast("double"), lit(0.0))
        for name, feature in features.items()
    }


def predict_goal_success(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    test_from: date = date(2019, 7, 1),
) -> DataFrame:
    """Predict each goal's probability of being won, and save the model with its evaluation metrics.

    Finished goals created before `test_from` form the training set, the rest the test set. Ongoing goals are only scored.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS)
    features = _build_features()
    is_finished = col("completion_status") != ONGOING
    split = (
        when(~is_finished, "score")
        .when(col("created_at") < start_of_day(test_from), "train")
        .otherwise("test")
    )
    goals = materialize(
        skew_join(facts.goals.drop("has_credit_card"), facts.users, ["user_id"], "left")
        .join(_aggregate_early_activity(facts), GOAL_KEY, "left")
        .select(
            *GOAL_KEY,
            split.alias("role"),
            when(is_finished, col("completion_status") == WON).alias("won"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    model = fit_classifier(goals.filter("role = 'train'"), "won", list(features))
    predictions = goals.select(
        *GOAL_KEY, "role", "won", predict_probability(model).alias("p_won")
    )
    test_df = predictions.filter("role = 'test'")
    save_model(
        TableStore(spark, target),
        "goal_success",
        model,
        lambda: evaluate_classifier(test_df, "won", "p_won"),
    )
    return predictions
