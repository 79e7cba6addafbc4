"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits skewed joins only if both sides come directly from a shuffle. A dimension that was just
aggregated on the join key doesn't, so these joins handle skew explicitly.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.names import quoted
from tallyhouse.operators.columns import filled_rows, get_parsed_columns
from tallyhouse.operators.sizing import (
    can_broadcast,
    is_tiny,
    estimate_size_bytes,
    estimate_num_partitions,
)
from tallyhouse.session import MIN_HOT_KEY_ROWS, get_shuffle_partitions

# Salt buckets per task's share of rows. Small buckets balance more evenly across tasks.
_PIECES_PER_SHARE = 16
# Sampling this many bytes per task is enough to detect the keys that exceed a task's share of rows.
_COUNTED_BYTES_PER_TASK = 1 << 20


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *map(quoted, columns)])})"


@dataclass(frozen=True)
class HotKeys:
    """Key values whose row count exceeds the average number of rows per task.

    Hot keys can't outnumber tasks, so they are inlined in the query plan. Each is stored as a hash with its number of
    salt buckets. They only affect partitioning, so false positives and false negatives don't change results.
    """

    columns: Sequence[str]
    pieces_by_hash: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Detect hot keys in a single pass that reads only the key columns."""
        if is_tiny(df):
            return cls(columns, {})
        shuffle_partitions = get_shuffle_partitions(df.sparkSession)
        tasks = max(shuffle_partitions, estimate_num_partitions(df) or 0)
        fraction = min(
            shuffle_partitions
            * _COUNTED_BYTES_PER_TASK
            / max(estimate_size_bytes(df), 1),
            1.0,
        )
        hashes_df = df.selectExpr(f"{_hash_sql(columns)} AS hash")
        sample_df = hashes_df if fraction == 1 else hashes_df.sample(fraction, seed=0)
        top_counts = dict(
            sample_df.rollup("hash").count().orderBy(desc("count")).take(tasks + 1)
        )
        # The rollup's grand total has a null key.
        threshold = max(
            top_counts.pop(None, 0) / tasks,
            MIN_HOT_KEY_ROWS.of(df.sparkSession) * fraction,
        )
        buckets_by_hash = {
            key: math.ceil(_PIECES_PER_SHARE * count / threshold)
            for key, count in top_counts.items()
            if count > threshold
        }
        return cls(columns, buckets_by_hash)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def is_hot(self) -> Column:
        """Return a predicate for rows with a hot key. As a filter, it is pushed down to the scan, ahead of any parsing."""
        return expr(
            f"{_hash_sql(self.columns)} IN ({', '.join(f'{key}L' for key in self.pieces_by_hash)})"
        )

    def pieces(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key isn't hot."""
        entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self.pieces_by_hash.items()
        )
        return when(
            self.is_hot(), expr(f"map({entries})[{_hash_sql(self.columns)}]")
        ).otherwise(1)


def _find_hot_join_keys(fact_df: DataFrame, join_keys: Sequence[str]) -> HotKeys:
    """Find hot join keys, parsing only candidate rows: a composite key can be hot only if its unparsed part is."""
    unparsed_keys = [
        key for key in join_keys if key not in get_parsed_columns(fact_df, join_keys)
    ]
    if len(unparsed_keys) in (0, len(join_keys)):
        return HotKeys.find(fact_df, join_keys)
    candidates = HotKeys.find(fact_df, unparsed_keys)
    return (
        HotKeys.find(fact_df.filter(candidates.is_hot()), join_keys)
        if candidates
        else candidates
    )


def skew_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with few rows per key. Fact columns come first.

    If Spark broadcasts the dimension, the fact table isn't shuffled and skew is harmless. Otherwise hot keys are
    salted, and only their dimension rows are replicated. `tasks` sets the partition count for that shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join can't be spread, as it would return the repeated dimension rows"
        )
    join_keys = list(join_keys)
    filtered_df = (
        filled_rows(fact_df, join_keys) if how in ("inner", "left_semi") else fact_df
    )
    needs_shuffle = not can_broadcast(dim_df)

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if needs_shuffle and tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    if needs_shuffle and (hot_keys := _find_hot_join_keys(fact_df, join_keys)):
        # Hashing the partition id spreads identical rows and, unlike a random salt, is stable across task retries.
        salt = pmod(
            xxhash64(*fact_df.columns, spark_partition_id()), hot_keys.pieces()
        ).cast("int")
        replicated_df = dim_df.withColumn(
            "_salt", explode(sequence(lit(0), hot_keys.pieces() - 1))
        )
        joined_df = join(
            filtered_df.withColumn("_salt", salt), replicated_df, [*join_keys, "_salt"]
        ).drop("_salt")
    else:
        joined_df = join(filtered_df, dim_df, join_keys)
    return joined_df.select(
        *fact_df.columns,
        *(column for column in joined_df.columns if column not in fact_df.columns),
    )


def semi_join(
    df: DataFrame, include_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key appears in `include_df`. Null keys never match."""
    return skew_join(
        df, include_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def anti_join(
    df: DataFrame, exclude_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key doesn't appear in `exclude_df`. Null keys never match."""
    return skew_join(
        df, exclude_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
