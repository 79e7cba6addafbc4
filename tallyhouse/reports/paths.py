"""Reports on goal target paths and logged progress against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lower, struct, trunc, when

from tallyhouse.functions.times import SECONDS_PER_DAY, seconds_between
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.columns import filled_rows
from tallyhouse.operators.ordered import OrderedGroups, last_before, sum_preceding
from tallyhouse.plans.cleaning import find_hot_goal_keys
from tallyhouse.reports.facts import FactTables
from tallyhouse.schema.staging import (
    GOAL_KEY,
    STG_DATAPOINTS,
    STG_GOALS,
    STG_SLOPE_HISTORY,
)


def _deduplicate_by_end_date(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*GOAL_KEY, "end_date")
        .agg(F.max(struct("value", "rate")).alias("given"))
        .select(*GOAL_KEY, "end_date", "given.*")
        .filter("value IS NOT NULL OR rate IS NOT NULL")
    )


def build_path_segments(slope_history: DataFrame) -> DataFrame:
    """Build the segments for `goal_target_path` from the slope history.

    A missing end value depends on the previous segment's end value. This recurrence is computed as a running sum
    that resets at each explicit value (the anchor).
    """
    dated_history = filled_rows(slope_history, [*GOAL_KEY, "end_date"])
    explicit_anchor = when(isnotnull("value"), col("end_date"))
    segment_days = seconds_between("start_date", "end_date") / SECONDS_PER_DAY
    segments = (
        OrderedGroups.of(
            dated_history,
            GOAL_KEY,
            ["end_date"],
            find_hot_goal_keys(slope_history),
            reduce=_deduplicate_by_end_date,
        )
        .scan(
            start_date=last_before(col("end_date")), anchor=last_before(explicit_anchor)
        )
        .with_columns(
            anchor=coalesce(explicit_anchor, "anchor"),
            step=coalesce("value", col("rate") * segment_days),
        )
        .scan(within=["anchor"], earlier_steps=sum_preceding(col("step")))
        .with_columns(
            end_value=when(isnotnull("anchor"), col("earlier_steps") + col("step"))
        )
        .scan(start_value=last_before(col("end_value")))
    )
    daily_rate = coalesce(
        "rate", (col("end_value") - col("start_value")) / segment_days
    )
    return segments.rows().select(
        *GOAL_KEY, "end_date", "start_date", "end_value", daily_rate.alias("daily_rate")
    )


def goal_target_path(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct each goal's target path as segments, deriving missing end values and daily rates.

    Rows are deduplicated by goal and end date, keeping the greatest value and breaking ties by the greatest rate.
    """
    return build_path_segments(FactTables(spark, source).staging[STG_SLOPE_HISTORY])


def weekly_progress_vs_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compare each week's logged total with seven days at the planned rate, for cumulative `hustler` goals.

    The rate comes from the path segment in effect on Monday, falling back to the goal's slope if no segment remains.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS, STG_SLOPE_HISTORY)
    goals = facts.goals.filter(lower("goal_type") == "hustler").select(
        *GOAL_KEY, "slope"
    )
    weekly_totals = (
        facts.dated_values.groupBy(
            *GOAL_KEY, trunc("entry_date", "week").alias("week_start")
        )
        .agg(F.sum("value").alias("logged_total"))
        .join(goals, GOAL_KEY)
        .withColumn("time", col("week_start").cast("timestamp_ntz"))
    )
    history = facts.staging[STG_SLOPE_HISTORY]
    segments = filled_rows(history, [*GOAL_KEY, "end_date", "rate"])
    rates = segments.groupBy(*GOAL_KEY, col("end_date").alias("time")).agg(
        F.max("rate").alias("rate")
    )
    planned_total = 7 * coalesce("rate", "slope")
    return asof_join(
        weekly_totals,
        rates,
        GOAL_KEY,
        "time",
        "rate",
        after="rate",
        hot=find_hot_goal_keys(history),
    ).select(
        *GOAL_KEY,
        "week_start",
        "logged_total",
        planned_total.alias("planned_total"),
        when(planned_total > 0, col("logged_total") / planned_total).alias(
            "attainment"
        ),
    )
