"""Build the pledge ledger: each goal's pledge amount over time and its derailment charges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    upper,
    when,
)

from tallyhouse.operators.columns import filled_rows
from tallyhouse.operators.ordered import OrderedGroups, last_before, sum_preceding
from tallyhouse.plans.cleaning import find_hot_goal_keys, load_staging_tables
from tallyhouse.schema.lookups import DERAILMENT_EVENT
from tallyhouse.schema.staging import GOAL_KEY, STG_PLEDGES

# The exports don't order events within the same second, so event code and amount are used as tiebreakers.
EVENT_SORT_COLUMNS = ["logged_at", "event", "new_amount"]


def is_derailment() -> Column:
    """Return whether a ledger row is a derailment."""
    return col("event").eqNullSafe(DERAILMENT_EVENT)


def pledge_events(staged_pledges: DataFrame) -> DataFrame:
    """Return events with a complete goal key and a timestamp, uppercasing their codes. Duplicates are kept."""
    valid_df = filled_rows(
        staged_pledges.select(*GOAL_KEY, *EVENT_SORT_COLUMNS), [*GOAL_KEY, "logged_at"]
    )
    return valid_df.withColumn("event", upper("event"))


def latest_pledge_amount() -> Column:
    """Aggregate `pledge_events` to the latest non-null amount, or null if there is none, without building the ledger."""
    return F.max(when(isnotnull("new_amount"), struct(*EVENT_SORT_COLUMNS)))[
        "new_amount"
    ]


def ledger_rows(staged_pledges: DataFrame) -> DataFrame:
    """Order each goal's events and forward-fill the pledge amount.

    Events are deduplicated, so one that was sent twice or by two feeds is charged only once.
    """
    events_df = pledge_events(staged_pledges)
    hot_keys = find_hot_goal_keys(staged_pledges)
    ordered_events = OrderedGroups.of(
        events_df, GOAL_KEY, EVENT_SORT_COLUMNS, hot_keys, reduce=DataFrame.distinct
    ).scan(
        earlier_events=sum_preceding(lit(1)),
        earlier_derailments=sum_preceding(is_derailment().cast("int")),
        last_amount=last_before(col("new_amount")),
        previous_logged_at=last_before(col("logged_at")),
    )
    amount_before = coalesce("last_amount", lit(0))
    return ordered_events.rows().select(
        *GOAL_KEY,
        (col("earlier_events") + 1).alias("seq"),
        *EVENT_SORT_COLUMNS,
        amount_before.alias("amount_before"),
        coalesce("new_amount", amount_before).alias("amount_after"),
        greatest(when(is_derailment(), amount_before), lit(0)).alias("charge"),
        "previous_logged_at",
        "earlier_derailments",
    )


def pledge_ledger(spark: SparkSession, source: str) -> DataFrame:
    """List each goal's pledge events in order, with the pledge amount before and after each and the amount charged.

    `seq` numbers a goal's distinct events from 1. `amount_before` is the last non-null amount before the event, or 0,
    and `amount_after` is the amount in effect after it. A derailment's `charge` is its `amount_before`, if positive.
    Events with an incomplete goal key or no timestamp are excluded. All revenue reports build on this ledger.
    """
    return ledger_rows(load_staging_tables(spark, source)[STG_PLEDGES]).drop(
        "previous_logged_at", "earlier_derailments"
    )
