"""Streaming jobs that clean, deduplicate, count and validate datapoints. See `runner` for the common options."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    nanvl,
    spark_partition_id,
)

from tallyhouse.functions.times import SECONDS_PER_HOUR, floor_time
from tallyhouse.operators.columns import add_constant, filled_rows
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import semi_join
from tallyhouse.plans.cleaning import load_staging_tables, standardize
from tallyhouse.plans.validation import materialize_parent_keys, split_orphan_rows
from tallyhouse.schema.exports import FEED_COLUMN
from tallyhouse.schema.staging import ENTRY_COLUMNS, STG_DATAPOINTS, STG_GOALS
from tallyhouse.streaming.runner import StreamJob, write_batch


def stream_clean_datapoints(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming datapoint files and append them to a staging table with exactly-once semantics."""
    job = StreamJob("clean_datapoints", spark, source, target, files_per_batch, every)
    datapoints_df = job.datapoints()
    path = job.store.path(STG_DATAPOINTS)
    job.run(datapoints_df.writeStream.format("parquet").option("path", path))
    return spark.read.schema(datapoints_df.schema).parquet(path)


def stream_dedupe_datapoints(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and append entries from the feeds and later deliveries, no matter how late duplicates arrive.

    Rows are first deduplicated within each input partition to avoid skew from heavily duplicated entries.
    """
    job = StreamJob("dedupe_datapoints", spark, source, target, files_per_batch, every)
    entries_df = job.datapoints().union(
        standardize(STG_DATAPOINTS, job.read("next_datapoints"))
    )
    # The state store compares doubles bitwise, so normalize signed zeros and NaNs.
    normalized_value = nanvl(col("value") + 0.0, lit(float("nan")))
    deduplicated_df = (
        entries_df.select(*ENTRY_COLUMNS)
        .withColumns({"value": normalized_value, "reader": spark_partition_id()})
        .dropDuplicates()
        .drop("reader")
        .dropDuplicates()
    )
    table = job.table("entries", deduplicated_df.schema)
    job.for_each_batch(deduplicated_df, partial(write_batch, table), large_state=True)
    return table.read()


def stream_hourly_entry_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain entry counts per feed and UTC hour, so that a stalled integration shows up as a gap."""
    job = StreamJob(
        "hourly_entry_counts", spark, source, target, files_per_batch, every
    )
    counts_df = (
        filled_rows(job.datapoints(), ["logged_at"])
        .groupBy(
            FEED_COLUMN, floor_time("logged_at", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("entries"),
            count_if(isnull("value")).alias("missing_values"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    table = job.table("counts", counts_df.schema, key=[FEED_COLUMN, "hour_start"])
    job.for_each_batch(counts_df, partial(write_batch, table))
    return table.read()


def stream_validate_datapoints(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Route incoming datapoints to `accepted`, or to `quarantine` if they reference an unknown user or goal.

    Datapoints are read from the `delivery` directory, which defaults to `source`, and validated against the goals in
    `source`. Returns cumulative row counts by feed and outcome.
    """
    job = StreamJob(
        "validate_datapoints", spark, delivery or source, target, files_per_batch, every
    )
    parent_keys = materialize_parent_keys(load_staging_tables(spark, source)[STG_GOALS])
    entries_df = standardize(STG_DATAPOINTS, job.read("next_datapoints"))
    accepted_table = job.table("accepted", entries_df.schema)
    quarantine_table = job.table(
        "quarantine", add_constant(entries_df, "reason", None, "string").schema
    )

    def validate_batch(df: DataFrame, batch_id: int) -> None:
        batch_df = prepare_for_reuse(df)
        # Small micro-batches are broadcast to avoid shuffling the stored parent keys.
        matched_keys = {
            reason: semi_join(keys_df, batch_df, keys_df.columns)
            for reason, keys_df in parent_keys.items()
        }
        valid_df, orphans_df = split_orphan_rows(batch_df, matched_keys)
        write_batch(accepted_table, valid_df, batch_id)
        write_batch(quarantine_table, orphans_df, batch_id)

    job.for_each_batch(entries_df, validate_batch)
    outcomes_df = add_constant(
        accepted_table.read(), "reason", "accepted", "string"
    ).union(quarantine_table.read())
    return outcomes_df.groupBy(FEED_COLUMN, col("reason").alias("outcome")).agg(
        count("*").alias("row_count")
    )
