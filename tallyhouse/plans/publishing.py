"""Publish a model that satisfies all of its key constraints."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit, when

from tallyhouse.operators.duplicates import subtract_rows
from tallyhouse.operators.integrity import has_null_key
from tallyhouse.operators.loading import union_reports
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.plans.cleaning import load_staging_tables
from tallyhouse.plans.model import derive_model, unique_goals
from tallyhouse.plans.validation import (
    check_keys,
    materialize_parent_keys,
    split_orphan_rows,
)
from tallyhouse.schema.keys import ALL_KEYS, CHILD_TABLES
from tallyhouse.schema.staging import GOAL_KEY, STG_GOALS
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import TableStore, pending_folder


def _split_valid_goals(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = prepare_for_reuse(unique_goals(staged))
    reason = when(has_null_key(GOAL_KEY), "incomplete_key").otherwise("repeated_key")
    return valid, subtract_rows(staged, valid).withColumn("reason", reason)


def publish_valid_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the model without rows that violate a key constraint, and return row counts by table and outcome.

    The `published` directory contains `model/` and `quarantine/`, which holds each rejected staged row with its
    `reason`. It is committed with a single rename, only after all 38 keys have been validated on the written tables.
    """
    staging = load_staging_tables(spark, source, reread=[STG_GOALS])
    publish_path = TableStore(spark, target).path("published")
    with scratch_scope(spark), pending_folder(spark, publish_path) as pending_path:
        pending_store = TableStore(spark, pending_path)
        parent_keys = materialize_parent_keys(staging[STG_GOALS])

        def quarantine_invalid_rows(name: str, staged: DataFrame) -> DataFrame:
            valid, invalid = (
                _split_valid_goals(staged)
                if name == "goals"
                else split_orphan_rows(staged, parent_keys)
            )
            pending_store.write(f"quarantine/{name}", invalid)
            return valid

        def write_model_table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
            with scratch_scope(spark):
                return pending_store.write(f"model/{name}", build())

        model = derive_model(staging, write_model_table, quarantine_invalid_rows)
        model.load()
        check_keys(spark, model, ALL_KEYS, strict=True)

    published_store = TableStore(spark, publish_path)

    def read_outcomes(name: str) -> DataFrame:
        reasons = spark.read.schema("reason string").parquet(
            published_store.path(f"model/{name}"),
            published_store.path(f"quarantine/{name}"),
        )
        return reasons.select(coalesce("reason", lit("published")).alias("outcome"))

    outcomes = union_reports(
        {name: read_outcomes(name) for name in ["goals", *CHILD_TABLES]}, "table_name"
    )
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("row_count"))
