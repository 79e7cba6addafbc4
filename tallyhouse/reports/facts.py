"""Shared tables and metric definitions that keep the reports consistent."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from tallyhouse.functions.labels import canonicalize_label, id_to_label
from tallyhouse.functions.numbers import is_finite
from tallyhouse.functions.times import to_utc_date
from tallyhouse.operators.columns import mark_as_stored, filled_rows, rename_columns
from tallyhouse.plans.cleaning import load_staging_tables
from tallyhouse.plans.current import read_merged_table, load_model_tables
from tallyhouse.plans.ledger import is_derailment, pledge_events
from tallyhouse.plans.warehouse import REPORTING_TABLES
from tallyhouse.schema.lookups import GOAL_TYPES, PREMIUM_PLANS
from tallyhouse.schema.staging import (
    GOAL_KEY,
    LOST,
    STG_DATAPOINTS,
    STG_GOALS,
    STG_PLEDGES,
    WON,
)
from tallyhouse.sources.tables import TableStore

# Default reporting year.
REPORT_YEAR = 2019


class FactTables:
    """Views over a directory of exports, or over a built warehouse including its merged deliveries.

    Staging tables are loaded lazily. Loading triggers a file listing, so pass the required `tables` to list them
    concurrently. `logged` is an inclusive date range used as a pruning hint: entries outside it may be skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        *tables: str,
        logged: tuple[date, date] | None = None,
    ):
        self._warehouse = TableStore(spark, source)
        self.staging = load_staging_tables(spark, source, logged=logged)
        if tables:
            self.staging.load(*tables)

    def _prepared(self, name: str) -> DataFrame:
        if self._warehouse.has(f"reporting/{name}"):
            return mark_as_stored(self._warehouse.read(f"reporting/{name}"))
        staging_table, transform = REPORTING_TABLES[name]
        return transform(self.staging[staging_table])

    @cached_property
    def goals(self) -> DataFrame:
        """Goals deduplicated by goal key, so joins to them never fan out."""
        return read_merged_table(self._warehouse, "goals") or self._prepared("goals")

    @cached_property
    def goal_keys(self) -> DataFrame:
        """The distinct keys of `goals`, computed without resolving which duplicate row to keep."""
        return filled_rows(
            self.staging[STG_GOALS].select(*GOAL_KEY), GOAL_KEY
        ).distinct()

    @cached_property
    def users(self) -> DataFrame:
        """One row per `user_id`, with the credit card flag and plan id."""
        return rename_columns(
            load_model_tables(self._warehouse, self.staging)["users"], {"id": "user_id"}
        )

    @cached_property
    def signups(self) -> DataFrame:
        """The creation time of each user's first goal, as a timestamp (`signed_up_at`) and UTC date (`first_day`)."""
        valid_goals = filled_rows(self.staging[STG_GOALS], GOAL_KEY)
        signed_up_at = F.min("created_at")
        return valid_goals.groupBy("user_id").agg(
            signed_up_at.alias("signed_up_at"),
            to_utc_date(signed_up_at).alias("first_day"),
        )

    @property
    def entries(self) -> DataFrame:
        """All datapoints, including duplicates and those referencing unknown goals."""
        return self.staging[STG_DATAPOINTS]

    def entries_with(self, *columns: str) -> DataFrame:
        """Return the entries where all of the given columns are non-null."""
        return filled_rows(self.entries, columns)

    @cached_property
    def dated_values(self) -> DataFrame:
        """The entries with a complete goal key, a finite value and a non-null `entry_date`."""
        return self.entries_with(*GOAL_KEY, "entry_date").filter(is_finite("value"))

    def daily_entries(self, *keys: str, only: Column | str = "true") -> DataFrame:
        """Count `entries` per key and UTC logging `day`, optionally filtered by the `only` predicate."""
        by_day = (
            self.entries_with(*keys, "logged_at")
            .filter(only)
            .groupBy(*keys, to_utc_date("logged_at").alias("day"))
        )
        return by_day.agg(count("*").alias("entries"))

    @cached_property
    def goal_logging(self) -> DataFrame:
        """The number of `entries` and the `last_logged_at` per goal key."""
        by_goal = self.entries_with(*GOAL_KEY).groupBy(*GOAL_KEY)
        return by_goal.agg(
            count("*").alias("entries"), F.max("logged_at").alias("last_logged_at")
        )

    @cached_property
    def pledge_events(self) -> DataFrame:
        """The pledge events with a goal key and a timestamp, unordered and including duplicates."""
        return pledge_events(self.staging[STG_PLEDGES])

    @cached_property
    def derailments(self) -> DataFrame:
        """Deduplicated derailment events, without charges."""
        return self.pledge_events.filter(is_derailment()).distinct()

    @cached_property
    def ledger(self) -> DataFrame:
        """The distinct pledge events with their order, stakes and charges."""
        return self._prepared("ledger")

    def charges_by(self, *keys: str) -> DataFrame:
        """Return the number of `derailments` and the total `charged` for each key with at least one derailment."""
        derailments = self.ledger.filter(is_derailment()).groupBy(*keys)
        return derailments.agg(
            count("*").alias("derailments"), F.sum("charge").alias("charged")
        )


def goal_type(default: str | None = "unknown") -> Column:
    """Return the canonical goal type, or `default` if it is not one of the eight `GOAL_TYPES`."""
    return canonicalize_label(GOAL_TYPES, "goal_type", default).alias("goal_type")


def plan_label(default: str | None = "none") -> Column:
    """Map `premium_plan_id` to its plan name, falling back to `default`."""
    return id_to_label(PREMIUM_PLANS, col("premium_plan_id"), default).alias("plan")


def tracking_method() -> Column:
    """Label a goal as `automatic` if an integration logs its entries, otherwise `manual`."""
    return (
        when(isnull("autodata_source"), "manual")
        .otherwise("automatic")
        .alias("tracking")
    )


def count_status(status: int, alias: str) -> Column:
    """Return an aggregate expression that counts goals with the given completion status."""
    return count_if(col("completion_status") == status).alias(alias)


def count_won_and_lost() -> list[Column]:
    """Return aggregate expressions that count `won` and `lost` goals."""
    return [count_status(WON, "won"), count_status(LOST, "lost")]


def success_rate() -> Column:
    """Return the fraction of completed goals that were won, or null if none are completed."""
    return expr("try_divide(won, won + lost) AS success_rate")
