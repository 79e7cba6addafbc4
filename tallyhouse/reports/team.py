"""Publish a year's team reports and monthly scorecard as one set of CSV files."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.concurrency import map_concurrently
from tallyhouse.errors import IntegrityError
from tallyhouse.functions.times import start_of_month
from tallyhouse.plans.warehouse import WarehouseBuild
from tallyhouse.reports import engagement, outcomes, pledges, retention, revenue
from tallyhouse.reports.facts import REPORT_YEAR, FactTables
from tallyhouse.schema.staging import STG_DATAPOINTS
from tallyhouse.sources.delimited import MALFORMED_RECORD_COLUMN, read_csv, write_csv
from tallyhouse.sources.tables import TableStore, pending_folder

_SCORECARD_SCHEMA = f"""
    month date, entries bigint, active_users bigint, new_users bigint, churned_users bigint, derailments bigint,
    subscribers bigint, subscription_revenue {revenue.REVENUE_TYPE}, pledge_revenue {revenue.REVENUE_TYPE},
    amount_at_stake bigint, revenue_per_active_user double
"""


def _get_report_builders(
    build: WarehouseBuild, year: int
) -> dict[str, Callable[[], DataFrame]]:
    """Map report names to builders that read the warehouse. Only the heatmap also needs the exports, for time zones."""
    warehouse_args = build.spark, build.store.location
    return {
        "rolling_active_users": lambda: engagement.rolling_active_users(
            *warehouse_args, year
        ),
        "monthly_user_flows": lambda: retention.monthly_user_flows(
            *warehouse_args, year
        ),
        "cohort_retention": lambda: retention.cohort_retention(*warehouse_args, year),
        "entry_time_heatmap": lambda: engagement.build_heatmap_cells(
            build.exports[STG_DATAPOINTS], FactTables(*warehouse_args).goals
        ),
        "tracking_method_comparison": lambda: outcomes.tracking_method_comparison(
            *warehouse_args
        ),
        "goal_success_cube": lambda: outcomes.goal_success_cube(*warehouse_args),
        "plan_subscription_revenue": lambda: revenue.plan_subscription_revenue(
            *warehouse_args
        ),
        "monthly_derailments": lambda: pledges.monthly_derailments(*warehouse_args),
        "monthly_revenue": lambda: revenue.monthly_revenue(*warehouse_args, year),
        "daily_money_at_stake": lambda: revenue.daily_money_at_stake(
            *warehouse_args, year
        ),
    }


def _read_report(store: TableStore, name: str, schema: StructType) -> DataFrame:
    return read_csv(store.spark, store.path(name), schema).drop(MALFORMED_RECORD_COLUMN)


def _write_report(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Write a report as CSV, sorted by all columns, and return a DataFrame that reads the written files."""
    write_csv(rows.orderBy(*rows.columns), store.path(name))
    return _read_report(store, name, rows.schema)


def _build_scorecard(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Build the monthly KPIs. Raise `IntegrityError` if the revenue and derailment reports' charges differ."""
    entries_by_month = reports["rolling_active_users"].groupBy(
        start_of_month("day").alias("month")
    )
    derailments_by_month = reports["monthly_derailments"].groupBy("month")
    month_end_pledges = reports["daily_money_at_stake"].filter("day = last_day(day)")
    monthly_metrics = (
        reports["monthly_user_flows"]
        .join(reports["monthly_revenue"], "month")
        .join(entries_by_month.agg(F.sum("entries").alias("entries")), "month")
        .join(
            month_end_pledges.select(
                start_of_month("day").alias("month"), "amount_at_stake"
            ),
            "month",
        )
        .join(
            derailments_by_month.agg(
                *(F.sum(name).alias(name) for name in ("derailments", "charged"))
            ),
            "month",
            "left",
        )
        .fillna(0, ["derailments", "charged"])
        .withColumn(
            "revenue_per_active_user",
            expr("try_divide(double(total_revenue), active_users)"),
        )
    )
    if mismatch := monthly_metrics.filter("pledge_revenue != charged").first():
        raise IntegrityError(
            f"the reports disagree on the charges of {mismatch.month:%Y-%m}"
        )
    return monthly_metrics.select(*StructType.fromDDL(_SCORECARD_SCHEMA).names)


def publish_team_reports(
    spark: SparkSession, source: str, target: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the warehouse, publish ten reports and a monthly scorecard as CSV files, and return the scorecard.

    The reports cover engagement, retention, success and revenue, and the scorecard is derived from their files. All
    are published to `reports/<year>` in a single rename, and only if they reflect the same data: the exports must be
    unchanged since the build, with no delivery merged. A rerun reuses completed tables and published reports.
    """
    build = WarehouseBuild(TableStore(spark, target), source)
    published_store = TableStore(spark, build.store.path(f"reports/{year}"))
    if not published_store.has("scorecard"):
        build.require_same_data()
        build.run()
        with pending_folder(spark, published_store.location) as temp_path:
            temp_store = TableStore(spark, temp_path)
            builders = _get_report_builders(build, year)
            reports = map_concurrently(
                spark,
                lambda name: _write_report(temp_store, name, builders[name]()),
                builders,
            )
            _write_report(temp_store, "scorecard", _build_scorecard(reports))
            build.require_same_data()
    return _read_report(
        published_store, "scorecard", StructType.fromDDL(_SCORECARD_SCHEMA)
    )
