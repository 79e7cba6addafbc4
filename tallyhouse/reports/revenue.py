"""Revenue reports for subscriptions and derailment charges."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.labels import id_to_label, translate
from tallyhouse.functions.times import to_utc_date, start_of_month
from tallyhouse.operators.columns import without_nulls
from tallyhouse.operators.numbering import add_surrogate_key
from tallyhouse.plans.deliveries import get_user_updates, stored_rows
from tallyhouse.plans.model import build_lookup_table
from tallyhouse.reports.facts import REPORT_YEAR, FactTables, count_status
from tallyhouse.reports.months import (
    expand_by_month,
    mask_contains_month,
    month_index,
    month_range_mask,
)
from tallyhouse.schema.lookups import PLAN_FEES, PREMIUM_PLANS
from tallyhouse.schema.staging import GOAL_KEY, ONGOING, STG_GOALS, STG_PLEDGES
from tallyhouse.sources.literals import build_calendar, create_literal_table
from tallyhouse.sources.tables import TableStore

REVENUE_TYPE = "decimal(20,2)"


def _monthly_fee(plan_id: Column) -> Column:
    return coalesce(
        translate(plan_id, dict(enumerate(PLAN_FEES.values(), start=1))), lit(0)
    )


def plan_subscription_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate users, users with a credit card, ongoing goals and monthly subscription revenue by plan.

    Users with no plan, or with a plan that isn't on the price list, are grouped under `none` so that every user is
    counted.
    """
    facts = FactTables(spark, source)
    plans = build_lookup_table(spark, PREMIUM_PLANS)
    ongoing_counts = facts.goals.groupBy("user_id").agg(
        count_status(ONGOING, "ongoing_goals")
    )
    subscribers = (
        facts.users.join(ongoing_counts, "user_id", "left")
        .groupBy(coalesce("premium_plan_id", lit(0)).alias("id"))
        .agg(
            count("*").alias("users"),
            count_if("has_credit_card").alias("users_with_card"),
            F.sum("ongoing_goals").alias("ongoing_goals"),
        )
    )
    revenue = (
        (col("users") * col("monthly_fee")).cast(REVENUE_TYPE).alias("monthly_revenue")
    )
    return (
        plans.union(create_literal_table(spark, [(0, "none", 0)], plans.schema))
        .join(subscribers, "id", "left")
        .fillna(0)
        .select(
            col("type").alias("plan"),
            "users",
            "users_with_card",
            "ongoing_goals",
            revenue,
        )
    )


def plan_changes(
    spark: SparkSession, source: str, delivery: str | None = None
) -> DataFrame:
    """Count the signups, upgrades and cancellations in a delivery, with their impact on monthly revenue.

    New users have `from_plan` set to `new`. Nothing is merged or written.
    """
    user_updates = get_user_updates(
        stored_rows(TableStore(spark, source), "users"), delivery or source
    )
    old_id = col("stored.premium_plan_id")
    new_id = col("premium_plan_id")
    old_plan = when(isnull("stored"), "new").otherwise(
        id_to_label(PREMIUM_PLANS, old_id, "none")
    )
    revenue_change = F.sum(_monthly_fee(new_id) - _monthly_fee(old_id)).cast(
        REVENUE_TYPE
    )
    return (
        user_updates.groupBy(
            old_plan.alias("from_plan"),
            id_to_label(PREMIUM_PLANS, new_id, "none").alias("to_plan"),
        )
        .agg(count("*").alias("users"), revenue_change.alias("monthly_revenue_change"))
        .filter("from_plan != to_plan")
    )


def monthly_revenue(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate each month's revenue from subscriptions and derailment charges.

    The exports have no billing dates, so a user with a plan is assumed to pay for each month in which they have an
    open goal.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_PLEDGES)
    open_month_mask = bit_or(
        month_range_mask(month_index("created_at", year), month_index("end_date", year))
    )
    fee = _monthly_fee(col("premium_plan_id"))
    subscribers_by_mask = (
        without_nulls(facts.users, ["premium_plan_id"])
        .join(
            facts.goals.groupBy("user_id").agg(open_month_mask.alias("months")),
            "user_id",
        )
        .groupBy("months")
        .agg(count("*").alias("subscribers"), F.sum(fee).alias("fees"))
    )
    subscriptions = (
        expand_by_month(subscribers_by_mask, year)
        .filter(mask_contains_month("months", col("number")))
        .groupBy("month")
        .agg(F.sum("subscribers").alias("subscribers"), F.sum("fees").alias("fees"))
    )
    charges = facts.ledger.groupBy(start_of_month("logged_at").alias("month")).agg(
        F.sum("charge").alias("charges")
    )
    monthly_totals = (
        build_calendar(spark, year, "month")
        .join(subscriptions, "month", "left")
        .join(charges, "month", "left")
    )

    total_revenue = col("fees") + col("charges")
    amounts = {
        "subscription_revenue": col("fees"),
        "pledge_revenue": col("charges"),
        "total_revenue": total_revenue,
        "cumulative_revenue": F.sum(total_revenue).over(
            Window.partitionBy(F.year("month")).orderBy("month")
        ),
    }
    revenue_columns = [
        amount.cast(REVENUE_TYPE).alias(name) for name, amount in amounts.items()
    ]
    return monthly_totals.fillna(0).select("month", "subscribers", *revenue_columns)


def cohort_revenue(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute cumulative charges per user for each of a year's monthly cohorts, by month through year end.

    A user's cohort is the month of their first goal. A cohort's final value is its charges to date per acquired user.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_PLEDGES)
    new_users = facts.signups.filter(F.year("first_day") == year).withColumn(
        "cohort_month", start_of_month("first_day")
    )
    charges = (
        facts.ledger.filter("charge > 0")
        .groupBy("user_id", start_of_month("logged_at").alias("month"))
        .agg(F.sum("charge").alias("charged"))
        .join(new_users, "user_id")
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("paying_users"), F.sum("charged").alias("charged"))
    )
    cohort_sizes = new_users.groupBy("cohort_month").agg(
        count("*").alias("cohort_users")
    )
    cumulative_charges = F.sum("charged").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return (
        expand_by_month(cohort_sizes, year)
        .filter("month >= cohort_month")
        .drop("number")
        .join(charges, ["cohort_month", "month"], "left")
        .fillna(0)
        .withColumn("charged_per_user_so_far", cumulative_charges / col("cohort_users"))
    )


def revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Group paying users into deciles by total charges, highest first, and compute the cumulative share of charges.

    `cumulative_share` covers a decile and all higher-paying deciles, which shows how concentrated revenue is.
    """
    user_totals = FactTables(spark, source).charges_by("user_id").filter("charged > 0")
    ranked = add_surrogate_key(
        user_totals.selectExpr("charged AS total", "-charged AS descending"),
        ["descending"],
        "rank",
    )
    deciles = (
        ranked.withColumn("payers", ranked.agg(count("*")).scalar())
        .groupBy("payers", expr("int((10 * rank + payers - 1) DIV payers) AS decile"))
        .agg(
            count("*").alias("users"),
            F.sum("total").alias("charged"),
            F.min("total").alias("smallest_total"),
            F.max("total").alias("largest_total"),
        )
    )
    decile_window = Window.partitionBy("payers")
    cumulative_share = F.sum("charged").over(decile_window.orderBy("decile")) / F.sum(
        "charged"
    ).over(decile_window)
    return deciles.withColumn("cumulative_share", cumulative_share).drop("payers")


def daily_money_at_stake(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the number of open goals and their total pledged amount at the end of each day of a year.

    To avoid exploding goals into days, goal creation and pledge changes are modeled as deltas that are reversed when
    the goal ends. The deltas are summed per day and then accumulated over the calendar.
    """
    facts = FactTables(spark, source, STG_GOALS, STG_PLEDGES)
    year_start = lit(date(year, 1, 1))
    measures = ["open_goals", "staked_goals", "amount_at_stake"]
    pledge_deltas = facts.ledger.groupBy(
        *GOAL_KEY, to_utc_date("logged_at").alias("day")
    ).agg(
        expr("sum(int(amount_after > 0) - int(amount_before > 0)) AS staked_goals"),
        expr(
            "sum(greatest(amount_after, 0) - greatest(amount_before, 0)) AS amount_at_stake"
        ),
    )
    goals = facts.goals.select(*GOAL_KEY, to_utc_date("end_date").alias("end_day"))
    creation_deltas = goals.withColumn("open_goals", lit(1))
    deltas = pledge_deltas.join(goals, GOAL_KEY).unionByName(
        creation_deltas, allowMissingColumns=True
    )

    daily_deltas = (
        deltas.withColumn(
            "start_day", greatest("day", to_utc_date("created_at"), year_start)
        )
        .filter("end_day IS NULL OR end_day > start_day")
        .selectExpr(*measures, "stack(2, start_day, 1, end_day, -1) AS (day, sign)")
        .groupBy("day")
        .agg(
            *(F.sum(col(measure) * col("sign")).alias(measure) for measure in measures)
        )
    )
    running_window = Window.partitionBy(F.year("day")).orderBy("day")
    calendar_deltas = (
        build_calendar(spark, year, "day").join(daily_deltas, "day", "left").fillna(0)
    )
    return calendar_deltas.select(
        "day",
        *(F.sum(measure).over(running_window).alias(measure) for measure in measures)
    )
