"""Predict user churn and forecast entry counts.

Both models train on point-in-time snapshots: each user's features at earlier cutoffs, labeled with their subsequent
activity. Every training label window ends by the prediction cutoff, so no future data leaks into the model.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
)

from tallyhouse.functions.numbers import sum_if
from tallyhouse.functions.times import to_utc_date
from tallyhouse.learning.fitting import (
    evaluate_classifier,
    fit_classifier,
    fit_regression,
    linear_predictor,
    predict_probability,
    save_model,
)
from tallyhouse.plans.ledger import is_derailment
from tallyhouse.reports.facts import FactTables
from tallyhouse.schema.staging import STG_DATAPOINTS, STG_GOALS, STG_PLEDGES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableStore

# A user is active if they logged within this many days before a cutoff, and churns if they don't in as many after.
CHURN_DAYS = 60
FORECAST_DAYS = 28

# Lookback windows for the activity features, in days before a cutoff.
LOOKBACK_DAYS = [3, 7, 14, 28, 56]
# The number of training cutoffs, and the days between them.
NUM_TRAINING_CUTOFFS = 6
CUTOFF_INTERVAL_DAYS = 28

_SNAPSHOT_KEY = ["user_id", "cutoff"]


def _get_cutoff_dates(cutoff: date, horizon_days: int) -> list[date]:
    training_cutoffs = (
        cutoff - timedelta(days=horizon_days + CUTOFF_INTERVAL_DAYS * i)
        for i in range(NUM_TRAINING_CUTOFFS)
    )
    return [cutoff, *training_cutoffs]


def _explode_by_cutoff(
    df: DataFrame, time_col: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Explode to one row per `cutoff` and add `age` in days: 1 on the day before, 0 or less from the cutoff on."""
    exploded = df.withColumn("cutoff", explode(lit(list(cutoffs))))
    return exploded.withColumn("age", datediff("cutoff", to_utc_date(time_col)))


def _build_snapshots(facts: FactTables, cutoff: date, horizon_days: int) -> DataFrame:
    """Return one row per cutoff and user with a prior entry. Only `entries_ahead` looks past the cutoff."""
    cutoffs = _get_cutoff_dates(cutoff, horizon_days)
    age = col("age")
    entry_stats = (
        _explode_by_cutoff(facts.daily_entries("user_id"), "day", cutoffs)
        .filter(age > -horizon_days)
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            sum_if(age <= 0, "entries").alias("entries_ahead"),
            F.min(when(age > 0, age)).alias("idle_days"),
            *(
                sum_if(age.between(1, days), "entries").alias(f"entries_{days}")
                for days in LOOKBACK_DAYS
            ),
            *(
                count_if(age.between(1, days)).alias(f"days_{days}")
                for days in LOOKBACK_DAYS
            ),
        )
    )
    goal_stats = (
        _explode_by_cutoff(facts.goal_keys, "created_at", cutoffs)
        .filter(age > 0)
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            count("*").alias("goals"),
            *(count_if(age <= days).alias(f"goals_{days}") for days in (14, 56)),
        )
    )
    users_with_history = entry_stats.filter("idle_days IS NOT NULL")
    return users_with_history.join(goal_stats, _SNAPSHOT_KEY, "left").join(
        facts.users, "user_id", "left"
    )


def _build_features(*extra_count_cols: str) -> dict[str, Column]:
    lookback_cols = [
        f"{metric}_{days}" for metric in ("entries", "days") for days in LOOKBACK_DAYS
    ]
    count_cols = [
        "idle_days",
        *lookback_cols,
        "goals",
        "goals_14",
        "goals_56",
        *extra_count_cols,
    ]
    return {
        "has_card": col("has_credit_card").eqNullSafe(True).cast("double"),
        "has_plan": isnotnull("premium_plan_id").cast("double"),
        **{f"log_{name}": log1p(coalesce(name, lit(0))) for name in count_cols},
    }


def predict_user_churn(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2019, 11, 1),
) -> DataFrame:
    """Predict the probability that each user active at the cutoff logs no entries in the next 60 days.

    `churned` is the observed label, based on the data available. The model and its evaluation metrics for these users
    are saved in `models/user_churn`.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS, STG_PLEDGES)
    features = _build_features("pledge_events", "derailments")
    pledge_stats = (
        _explode_by_cutoff(
            facts.pledge_events.distinct(),
            "logged_at",
            _get_cutoff_dates(cutoff, CHURN_DAYS),
        )
        .filter(col("age").between(1, CHURN_DAYS))
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            count("*").alias("pledge_events"),
            count_if(is_derailment()).alias("derailments"),
        )
    )
    snapshots = materialize(
        _build_snapshots(facts, cutoff, CHURN_DAYS)
        .filter(col("idle_days") <= CHURN_DAYS)
        .join(pledge_stats, _SNAPSHOT_KEY, "left")
        .withColumns({"churned": col("entries_ahead") == 0, **features})
        .select(*_SNAPSHOT_KEY, "churned", *features)
    )
    model = fit_classifier(
        snapshots.filter(col("cutoff") < cutoff), "churned", list(features)
    )
    scored = snapshots.filter(col("cutoff") == cutoff).select(
        "user_id", "churned", predict_probability(model).alias("p_churn")
    )
    save_model(
        TableStore(spark, target),
        "user_churn",
        model,
        lambda: evaluate_classifier(scored, "churned", "p_churn"),
    )
    return scored


def forecast_user_entries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2019, 12, 1),
) -> DataFrame:
    """Forecast each user's entry count for the four weeks from the cutoff, alongside the previous four weeks' count.

    Counts are modelled on a log scale so that a few automated accounts don't dominate the fit. The saved metrics
    compare the forecast with a naive baseline that repeats the previous count.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS)
    features = _build_features()
    count_cols = {
        "previous_entries": col(f"entries_{FORECAST_DAYS}"),
        "actual_entries": col("entries_ahead"),
    }
    snapshots = materialize(
        _build_snapshots(facts, cutoff, FORECAST_DAYS)
        .withColumns({**count_cols, "log_actual": log1p("entries_ahead"), **features})
        .select(*_SNAPSHOT_KEY, *count_cols, "log_actual", *features)
    )
    model = fit_regression(
        snapshots.filter(col("cutoff") < cutoff), "log_actual", list(features)
    )
    forecast_col = expm1(greatest(linear_predictor(model), lit(0.0))).alias(
        "forecast_entries"
    )
    forecasts = snapshots.filter(col("cutoff") == cutoff).select(
        "user_id", *count_cols, forecast_col
    )

    def mean_squared_log_error(prediction_col: str) -> Column:
        return avg(F.pow(log1p(prediction_col) - log1p("actual_entries"), 2))

    metrics = forecasts.agg(
        count("*").alias("rows"),
        mean_squared_log_error("forecast_entries").alias("forecast_error"),
        mean_squared_log_error("previous_entries").alias("previous_entries_error"),
    )
    save_model(TableStore(spark, target), "entry_forecast", model, lambda: metrics)
    return forecasts
