"""Write-once Parquet tables.

Each table is written to a hidden folder next to its target and committed by a rename. Any table that exists is
therefore complete, so a restarted job needs no other state, and an interrupted write never exposes partial data.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from tallyhouse.concurrency import map_concurrently
from tallyhouse.errors import IntegrityError, TableExistsError
from tallyhouse.sources.files import PendingFolder, exists, join_path
from tallyhouse.sources.periods import PARTITION_COLUMN, write_partitioned
from tallyhouse.sources.scratch import scratch_path

log = logging.getLogger(__name__)


@contextmanager
def pending_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden path to write to, and rename it to `target` if the block succeeds."""
    if exists(spark, target):
        raise TableExistsError(f"{target} already exists")
    pending = PendingFolder(spark, target)
    yield pending.path
    pending.commit()
    log.info("wrote %s", target)


def create_table_as(
    df: DataFrame, target: str, period: Column | None = None
) -> DataFrame:
    """Write `df` as a new table, partitioned by `period` if given, and read it back."""
    with pending_folder(df.sparkSession, target) as pending_path:
        write_partitioned(df, pending_path, period)
    return df.sparkSession.read.schema(df.schema).parquet(
        target, recursiveFileLookup=True
    )


def compute_fingerprint(df: DataFrame) -> Row:
    """Compute the row count and an order-independent checksum in a single scan, without shuffling the rows."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*df.columns, *(isnull(column) for column in df.columns))
    return df.agg(
        count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
    ).first()


def clone_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a table's schema and rows to a new location, verify the copy and return it."""
    source_df = spark.read.parquet(source).drop(PARTITION_COLUMN)
    create_table_as(source_df, target)
    target_df = spark.read.parquet(target)
    if target_df.schema != source_df.schema or compute_fingerprint(
        target_df
    ) != compute_fingerprint(source_df):
        raise IntegrityError(f"{target} differs from {source}")
    return target_df


class TableStore:
    """The root folder for a job's output tables. Defaults to a temporary scratch location."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the path of a table such as `model/users`."""
        return join_path(self.location, name)

    def has(self, name: str) -> bool:
        """Return whether the table has been committed."""
        return exists(self.spark, self.path(name))

    def read(self, name: str, date_range: tuple[date, date] | None = None) -> DataFrame:
        """Read a committed table. If it is partitioned by month, prune months outside the inclusive `date_range`."""
        df = self.spark.read.parquet(self.path(name))
        if date_range and PARTITION_COLUMN in df.columns:
            df = df.filter(
                col(PARTITION_COLUMN)
                .cast("string")
                .between(*(str(day.replace(day=1)) for day in date_range))
            )
        return df.drop(PARTITION_COLUMN)

    def write(
        self, name: str, df: DataFrame, period: Column | None = None
    ) -> DataFrame:
        """Write a new table and read it back."""
        return create_table_as(df, self.path(name), period)

    def ensure(
        self, name: str, build_fn: Callable[[], DataFrame], period: Column | None = None
    ) -> DataFrame:
        """Return the table, building and writing it first if it doesn't exist."""
        if not self.has(name):
            return self.write(name, build_fn(), period)
        # Reading and then dropping the partition column would lower Spark's size estimate, resulting in too few tasks.
        return self.spark.read.parquet(self.path(name), recursiveFileLookup=True)


class LazyTables(Mapping[str, DataFrame]):
    """A thread-safe mapping of table names to DataFrames, each built once on first access."""

    def __init__(
        self,
        spark: SparkSession,
        names: Sequence[str],
        build_fn: Callable[[str], DataFrame],
    ):
        self.spark = spark
        self._make = build_fn
        self._locks = {name: Lock() for name in names}
        self._made: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._made:
                self._made[name] = self._make(name)
            return self._made[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)

    def load(self, *names: str) -> list[DataFrame]:
        """Load the named tables concurrently, or all tables if no names are given."""
        return list(
            map_concurrently(self.spark, self.__getitem__, names or self).values()
        )
