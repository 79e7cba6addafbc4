"""Reports on pledge changes, derailments and their relationship to logging activity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    day,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    unix_date,
)

from tallyhouse.functions.numbers import bitset_agg, sum_if
from tallyhouse.functions.times import (
    to_utc_date,
    days_between,
    start_of_month,
    in_date_range,
    seconds_between,
)
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.cleaning import find_hot_goal_keys
from tallyhouse.plans.ledger import is_derailment, latest_pledge_amount
from tallyhouse.reports.facts import REPORT_YEAR, FactTables, goal_type
from tallyhouse.schema.staging import (
    GOAL_KEY,
    LOST,
    STG_DATAPOINTS,
    STG_GOALS,
    STG_PLEDGES,
)
from tallyhouse.sources.literals import create_literal_table


def monthly_derailments(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate derailments, affected goals and users, and charges by month and goal type.

    A derailment is paid if there was money at stake. Derailments with an unmatched goal or type are grouped under
    `unknown`, so the charges reconcile with the ledger.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_PLEDGES)
    monthly_goal_totals = (
        facts.ledger.filter(is_derailment())
        .groupBy(*GOAL_KEY, start_of_month("logged_at").alias("month"))
        .agg(
            count("*").alias("derailments"),
            count_if(col("charge") > 0).alias("paid"),
            F.sum("charge").alias("charged"),
        )
    )
    return (
        monthly_goal_totals.join(
            facts.goals.select(*GOAL_KEY, "goal_type"), GOAL_KEY, "left"
        )
        .groupBy("month", goal_type())
        .agg(
            F.sum("derailments").alias("derailments"),
            F.sum("paid").alias("paid_derailments"),
            count("*").alias("goals"),
            count_distinct("user_id").alias("users"),
            F.sum("charged").alias("charged"),
        )
    )


def derailment_ladder(
    spark: SparkSession, source: str, last_step: int = 10, quit_days: int = 14
) -> DataFrame:
    """Compute charges and quit rates by derailment number within a goal (first, second and so on).

    A quit means that the goal ends as lost within `quit_days`. Derailment numbers are capped at `last_step`.
    Derailments with no matching goal are excluded because their outcome is unknown.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_PLEDGES)
    step = least(col("earlier_derailments") + 1, lit(last_step)).cast("int")
    daily_derailments = (
        facts.ledger.filter(is_derailment())
        .groupBy(*GOAL_KEY, step.alias("step"), to_utc_date("logged_at").alias("day"))
        .agg(count("*").alias("derailments"), F.sum("charge").alias("charged"))
    )
    has_quit = (col("completion_status") == LOST) & days_between(
        "day", "end_date"
    ).between(0, quit_days)
    return (
        daily_derailments.join(facts.goals, GOAL_KEY)
        .groupBy("step")
        .agg(
            F.sum("derailments").alias("derailments"),
            F.sum("charged").alias("charged"),
            sum_if(has_quit, "derailments").alias("followed_by_quit"),
        )
        .selectExpr(
            "*",
            "charged / derailments AS mean_charge",
            "followed_by_quit / derailments AS quit_rate",
        )
    )


def pledge_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count pledge amount transitions by event code, with their share and mean time since the previous event.

    `share` is relative to all transitions from the same amount. Each goal's first event is excluded, and a missing
    code is shown as `-`. These transitions are the best evidence in the exports for what the codes mean.
    """
    transitions = prepare_for_reuse(
        FactTables(spark, source)
        .ledger.filter("seq > 1")
        .groupBy(
            "amount_before", coalesce("event", lit("-")).alias("event"), "amount_after"
        )
        .agg(
            count("*").alias("transitions"),
            avg(seconds_between("previous_logged_at", "logged_at")).alias("gap"),
        )
    )
    totals = transitions.groupBy("amount_before").agg(
        F.sum("transitions").alias("from_amount")
    )
    return skew_join(transitions, totals, ["amount_before"]).selectExpr(
        *transitions.columns[:-1],
        "transitions / from_amount AS share",
        "gap AS mean_gap_seconds"
    )


def entries_by_pledge_level(spark: SparkSession, source: str) -> DataFrame:
    """Count entries, goals and logged goal-days by month and the pledge amount in effect at logging time.

    An as-of join assigns each entry the latest pledge amount at or before `logged_at`, defaulting to 0. `entries` per
    goal or per goal-day shows whether users log more at higher pledge amounts.
    """
    facts = FactTables(spark, source, STG_DATAPOINTS, STG_PLEDGES)
    join_columns = [*GOAL_KEY, "logged_at"]
    pledge_amounts = facts.pledge_events.groupBy(*join_columns).agg(
        latest_pledge_amount().alias("stake")
    )
    entries = facts.entries_with(*join_columns).select(*join_columns)
    hot_keys = find_hot_goal_keys(facts.entries, facts.staging[STG_PLEDGES])
    enriched_entries = asof_join(
        entries,
        pledge_amounts,
        GOAL_KEY,
        "logged_at",
        "stake",
        before="stake",
        hot=hot_keys,
    )
    goal_activity = enriched_entries.groupBy(
        *GOAL_KEY,
        start_of_month("logged_at").alias("month"),
        coalesce("stake", lit(0)).alias("amount_at_stake")
    ).agg(
        count("*").alias("entries"),
        bit_count(bitset_agg(day("logged_at"))).alias("days"),
    )
    return goal_activity.groupBy("month", "amount_at_stake").agg(
        F.sum("entries").alias("entries"),
        count("*").alias("goals"),
        F.sum("days").alias("goal_days"),
    )


def entries_around_derailments(
    spark: SparkSession, source: str, year: int = REPORT_YEAR, days: int = 14
) -> DataFrame:
    """Aggregate entry counts by day offset from a goal's derailment, from `-days` to `days`.

    Both sides are pre-aggregated by goal and day. The range join is binned into blocks of `2 * days + 1` days.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    logged_range = year_start - timedelta(days), year_end + timedelta(days)
    facts = FactTables(spark, source, STG_DATAPOINTS, STG_PLEDGES, logged=logged_range)
    block_size = 2 * days + 1
    daily_derailments = prepare_for_reuse(
        facts.derailments.filter(in_date_range("logged_at", year_start, year_end))
        .groupBy(*GOAL_KEY, unix_date(to_utc_date("logged_at")).alias("derailed_on"))
        .agg(count("*").alias("derailments"))
    )
    overlapping_blocks = sequence(
        *(floor((col("derailed_on") + bound) / block_size) for bound in (-days, days))
    )
    offset_totals = (
        facts.daily_entries(*GOAL_KEY, only=in_date_range("logged_at", *logged_range))
        .withColumn("block", floor(unix_date("day") / block_size))
        .join(
            daily_derailments.withColumn("block", explode(overlapping_blocks)),
            [*GOAL_KEY, "block"],
        )
        .groupBy((unix_date("day") - col("derailed_on")).alias("day_offset"))
        .agg(
            expr("sum(entries * derailments) AS entries"),
            F.sum("derailments").alias("derailments_with_entry"),
        )
    )
    offsets = create_literal_table(
        spark, [(offset,) for offset in range(-days, days + 1)], "day_offset int"
    )
    mean_entries = col("entries") / daily_derailments.agg(F.sum("derailments")).scalar()
    return (
        offsets.join(offset_totals, "day_offset", "left")
        .fillna(0)
        .withColumn("mean_entries", mean_entries)
    )
