"""Streaming job that maintains each goal's current pledge from pledge events. See `runner` for the common options.

A late event can change the charge for a later derailment, but the only state carried between months is the last pledge
amount. Each goal's row therefore stores monthly summaries, and a micro-batch rereads only the months it affects.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    last,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import sum_if
from tallyhouse.functions.times import start_of_month
from tallyhouse.operators.ordered import OrderedGroups, last_before
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import anti_join, semi_join
from tallyhouse.plans.cleaning import standardize
from tallyhouse.plans.ledger import (
    EVENT_SORT_COLUMNS,
    is_derailment,
    latest_pledge_amount,
    pledge_events,
)
from tallyhouse.schema.staging import GOAL_KEY, STG_PLEDGES
from tallyhouse.sources.periods import collect_partition_values
from tallyhouse.streaming.runner import StreamJob, write_batch

_GOAL_MONTH_KEY = [*GOAL_KEY, "month"]
_POSITION_SCHEMA = (
    "user_id string, goal_id string, created_at timestamp_ntz, events bigint, last_event_at timestamp_ntz, "
    "current_amount int, derailments bigint, charged bigint, months array<struct<month: date, events: bigint, "
    "last_event_at: timestamp_ntz, last_amount: int, derailments: bigint, at_old_stake: bigint, charged: bigint>>"
)


def _summarize_months(events_df: DataFrame) -> DataFrame:
    """Aggregate events by goal and month. `at_old_stake` counts derailments before the month's first pledge amount."""
    groups = OrderedGroups.of(
        events_df, _GOAL_MONTH_KEY, EVENT_SORT_COLUMNS, reduce=DataFrame.distinct
    )
    stake = col("stake")
    return (
        groups.scan(stake=last_before(col("new_amount")))
        .rows()
        .groupBy(*_GOAL_MONTH_KEY)
        .agg(
            count("*").alias("events"),
            F.max("logged_at").alias("last_event_at"),
            latest_pledge_amount().alias("last_amount"),
            count_if(is_derailment()).alias("derailments"),
            count_if(is_derailment() & stake.isNull()).alias("at_old_stake"),
            sum_if(is_derailment() & (stake > 0), "stake").alias("charged"),
        )
    )


def _compute_positions(monthly_df: DataFrame) -> DataFrame:
    """Roll up monthly summaries into each goal's current position. Each window partition has one row per month."""
    prior_months_window = (
        Window.partitionBy(*GOAL_KEY)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_stake = greatest(
        last("last_amount", ignorenulls=True).over(prior_months_window), lit(0)
    )
    return (
        monthly_df.withColumn("old_stake", opening_stake)
        .groupBy(*GOAL_KEY)
        .agg(
            F.sum("events").alias("events"),
            F.max("last_event_at").alias("last_event_at"),
            expr(
                "coalesce(max_by(last_amount, if(last_amount IS NULL, NULL, month)), 0) AS current_amount"
            ),
            F.sum("derailments").alias("derailments"),
            expr("sum(charged + at_old_stake * old_stake) AS charged"),
            collect_list(struct(*monthly_df.drop(*GOAL_KEY).columns)).alias("months"),
        )
    )


def stream_current_pledge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each goal's current pledge amount and total charges from events that may arrive out of order."""
    job = StreamJob("current_pledge", spark, source, target, files_per_batch, every)
    events_df = pledge_events(
        standardize(STG_PLEDGES, job.read("raw_pledges"))
    ).withColumn("month", start_of_month("logged_at"))
    events_table = job.table("events", events_df.schema, period=col("month"))
    positions_table = job.table(
        "positions",
        StructType.fromDDL(_POSITION_SCHEMA),
        GOAL_KEY,
        start_of_month("created_at"),
    )

    def update_positions(df: DataFrame, batch_id: int) -> None:
        batch_df = prepare_for_reuse(df)
        write_batch(events_table, batch_df, batch_id)
        affected_events_df = semi_join(
            events_table.read(collect_partition_values(batch_df, events_table.period)),
            batch_df,
            _GOAL_MONTH_KEY,
        )
        positions_df = semi_join(
            positions_table.read(
                collect_partition_values(batch_df, positions_table.period)
            ),
            batch_df,
            GOAL_KEY,
        )
        unchanged_months_df = anti_join(
            positions_df.select(*GOAL_KEY, inline("months")), batch_df, _GOAL_MONTH_KEY
        )
        write_batch(
            positions_table,
            _compute_positions(
                _summarize_months(affected_events_df).unionByName(unchanged_months_df)
            ),
            batch_id,
        )

    job.for_each_batch(events_df, update_positions)
    return positions_table.read().drop("months")
