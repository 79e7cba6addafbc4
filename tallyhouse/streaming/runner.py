"""Shared infrastructure for streaming jobs: file sources, checkpoints and exactly-once writes.

Every job takes the same options. `target` holds its tables and checkpoint; rerunning a job with the same target resumes
from the checkpoint. By default a job processes the available files and returns. Setting `every` to a trigger interval,
such as `"5 minutes"`, keeps it running. `files_per_batch` limits the files read from each export per micro-batch.

No job sets a watermark: exports are resent and backfilled months late, and those rows must not be dropped. Unbounded
state is therefore kept either in a table or in RocksDB (unless the session configures its own state store provider).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators.loading import union_sources
from tallyhouse.plans.cleaning import standardize
from tallyhouse.schema.exports import FEED_COLUMN, FEEDS
from tallyhouse.schema.staging import STG_DATAPOINTS
from tallyhouse.session import changed_settings
from tallyhouse.sources.exports import stream_raw_export
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import TableStore
from tallyhouse.sources.versioned import VersionedTable

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_batch(table: VersionedTable, rows: DataFrame, batch: int) -> None:
    """Upsert or append a micro-batch idempotently, skipping committed batches that are replayed after a restart."""
    if table.has_batch(batch):
        # Stateful operators commit their state only if their output is consumed.
        rows.write.format("noop").mode("append").save()
    elif table.key:
        table.upsert(rows, batch)
    else:
        table.append(rows, batch)


class StreamJob:
    """A streaming query with its sources, tables and checkpoint."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source: str,
        target: str | None,
        files_per_batch: int | None,
        every: str | None,
    ):
        self.spark = spark
        self.source = source
        self.store = TableStore(
            spark, TableStore(spark, target).path(f"streams/{name}")
        )
        self._files_per_batch = files_per_batch
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def read(self, export_name: str) -> DataFrame:
        """Read an export as a stream of raw rows."""
        return stream_raw_export(
            self.spark, self.source, export_name, self._files_per_batch
        )

    def datapoints(self) -> DataFrame:
        """Union the three datapoint feeds into one stream of cleaned rows."""
        feed_dfs = map_concurrently(
            self.spark, lambda feed: self.read(f"{feed}_datapoints"), FEEDS
        )
        return standardize(STG_DATAPOINTS, union_sources(feed_dfs, FEED_COLUMN))

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        period: Column | None = None,
    ) -> VersionedTable:
        """Return the job's versioned table with the given name."""
        return VersionedTable(self.spark, self.store.path(name), key, schema, period)

    def run(self, writer: DataStreamWriter, large_state: bool = False) -> None:
        """Start the query and await termination. Set `large_state` if its state may exceed executor memory."""
        state_config = _ROCKSDB_STATE_CONFIG if large_state else {}
        missing_config = {
            name: value
            for name, value in state_config.items()
            if self.spark.conf.get(name, None) is None
        }
        # A query copies the session config when it starts.
        with changed_settings(self.spark, missing_config):
            query = (
                writer.option("checkpointLocation", self.store.path("checkpoint"))
                .trigger(**self._trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        large_state: bool = False,
    ) -> None:
        """Run the query, passing each micro-batch's new or updated rows and its batch ID to `handler`."""

        def handle_with_cleanup(rows: DataFrame, batch: int) -> None:
            with scratch_scope(self.spark):
                handler(rows, batch)

        self.run(
            stream_df.writeStream.outputMode("update").foreachBatch(
                handle_with_cleanup
            ),
            large_state,
        )
