"""Versioned tables, stored as a sequence of numbered, immutable folders.

Parquet can't be updated in place, so each change is committed as a new version folder in a single rename. Readers
never see a partial change, and an interrupted write is safe to retry. Only one job may write to a table at a time.
"""

import re
from collections.abc import Callable, Collection, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tallyhouse.errors import IntegrityError
from tallyhouse.sources.files import get_size_bytes, join_path, list_folder
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.periods import list_partition_paths, write_partitioned
from tallyhouse.sources.tables import pending_folder

# Tombstone flag: marks a row passed to `upsert` as a delete for its key.
DELETED_COLUMN = "_deleted"

# Maximum number of version folders that a reader opens. Exceeding it triggers compaction of the newest versions.
MAX_OPEN_CHANGES = 16

_VERSION_FOLDER_PATTERN = re.compile(
    r"(\d+)-(full|delta)(?:-from(\d+))?(?:-batch(\d+))?"
)


class _Version(NamedTuple):
    """A folder covering versions `first` through `number`. For a full snapshot, `first` is 0."""

    number: int
    first: int
    batch: int
    path: str


class VersionedTable:
    """A table that supports overwrites, appends (without a `key`) and upserts (with a `key`).

    Appends and upserts write only the given rows. `schema` allows reading the table before its first write. With a
    `period`, such as the month of a timestamp, rows are partitioned so that updates can read only relevant partitions.
    The version listing is cached, so an instance doesn't see later writes by other instances.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        period: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.period = period
        self._schema = schema

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._live)

    def has_batch(self, batch: int) -> bool:
        """Return whether a micro-batch is already committed. Only the latest batch can be replayed."""
        last_batch = self._live[-1].batch if self._live else -1
        if batch < last_batch:
            raise IntegrityError(
                f"{self.path} holds micro-batch {last_batch}, but its stream's checkpoint is at {batch}"
            )
        return batch == last_batch

    def read_or_start(self, build_initial_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, initializing it from `build_initial_df` if it doesn't exist yet."""
        return self.read() if self.exists() else self.replace(build_initial_df())

    def read(self, partition_values: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions. Later writes don't affect it."""
        if self._schema is None:
            if not self._live:
                raise FileNotFoundError(f"no table at {self.path}")
            self._schema = (
                self.spark.read.parquet(self._live[0].path, recursiveFileLookup=True)
                .drop(DELETED_COLUMN)
                .schema
            )
        deltas = [version for version in self._live if version.first]
        if not (self.key and deltas):
            return self._scan(self._live, self._schema, partition_values)

        changes_df = self._latest_changes(deltas, partition_values)
        current_df = changes_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        if not self._live[0].first:
            current_df = current_df.unionByName(
                self._scan(self._live[:1], self._schema, partition_values).join(
                    changes_df, self.key, "anti"
                )
            )
        return current_df

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and read them back."""
        self._schema = rows.schema
        return self._commit(rows, first=0)

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append `rows` and read them back."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        return self._change(rows, batch)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Upsert rows by key, deleting those flagged in `DELETED_COLUMN`. Keys must be unique and non-null."""
        if not self.key:
            raise ValueError("upserts need a table with a key")
        self._change(
            (
                rows
                if DELETED_COLUMN in rows.columns
                else rows.withColumn(DELETED_COLUMN, lit(False))
            ),
            batch,
        )

    def superseded(self) -> list[str]:
        """Return the version paths that new readers no longer need. Cleanup is left to the owner's retention policy."""
        return [
            version.path
            for version in self._listed()
            if version not in self._live and version < self._live[-1]
        ]

    def _listed(self) -> list[_Version]:
        versions, batch = [], -1
        for match in filter(
            None,
            map(_VERSION_FOLDER_PATTERN.fullmatch, list_folder(self.spark, self.path)),
        ):
            first = 0 if match[2] == "full" else int(match[3] or match[1])
            batch = int(match[4] or batch)
            versions.append(
                _Version(int(match[1]), first, batch, join_path(self.path, match[0]))
            )
        return versions

    @cached_property
    def _live(self) -> list[_Version]:
        return reduce(_replace_superseded_versions, self._listed(), [])

    def _scan(
        self,
        versions: list[_Version],
        schema: StructType,
        partition_values: Collection[str] | None = None,
    ) -> DataFrame:
        paths = [version.path for version in versions]
        if partition_values is not None:
            paths = [
                folder
                for path in paths
                for folder in list_partition_paths(self.spark, path, partition_values)
            ]
        if not paths:
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _latest_changes(
        self, deltas: list[_Version], partition_values: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType(list(self._schema)).add(DELETED_COLUMN, "boolean")
        if len(deltas) == 1:
            return self._scan(deltas, schema, partition_values)
        delta_dfs = (
            self._scan([delta], schema, partition_values).withColumn(
                "_version", lit(delta.number)
            )
            for delta in deltas
        )
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return (
            reduce(DataFrame.union, delta_dfs)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_version", "_age")
        )

    def _change(self, rows: DataFrame, batch: int | None) -> DataFrame:
        self._schema = self._schema or rows.drop(DELETED_COLUMN).schema
        committed_df = self._commit(rows, batch=batch)
        if len(self._live) > MAX_OPEN_CHANGES:
            self._fold()
        return committed_df

    def _fold(self) -> None:
        """Compact the newest versions into one.

        To avoid rewriting a large table, start at the oldest version that is no larger than all newer versions
        combined. If there is none, compact the last two.
        """
        sizes = [get_size_bytes(self.spark, version.path) for version in self._live]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        versions_to_compact = self._live[start:]
        if start == 0:
            self.replace(self.read())
        else:
            changes_df = (
                self._latest_changes(versions_to_compact)
                if self.key
                else self._scan(versions_to_compact, self._schema)
            )
            self._commit(changes_df, versions_to_compact[0].first)

    def _commit(
        self, rows: DataFrame, first: int | None = None, batch: int | None = None
    ) -> DataFrame:
        previous = self._live[-1] if self._live else _Version(0, 0, -1, "")
        number = previous.number + 1
        version_type = (
            "delta" if first is None else f"delta-from{first}" if first else "full"
        )
        path = join_path(
            self.path,
            f"{number:08d}-{version_type}"
            + ("" if batch is None else f"-batch{batch}"),
        )
        with pending_folder(self.spark, path) as pending_path:
            write_partitioned(rows, pending_path, self.period, gather=first != 0)
        version = _Version(
            number,
            number if first is None else first,
            previous.batch if batch is None else batch,
            path,
        )
        self._live = _replace_superseded_versions(self._live, version)
        return self._scan([version], rows.schema)


def _replace_superseded_versions(
    live: list[_Version], newer: _Version
) -> list[_Version]:
    return [*(version for version in live if version.number < newer.first), newer]
