"""Choose execution strategies from estimated table sizes. These choices affect performance, never results."""

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tallyhouse.session import TASK_BYTES, TINY_TABLE_BYTES, get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Spark's default size estimate for a table without statistics is far larger than this.
_MAX_KNOWN_SIZE_BYTES = 1 << 50


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(plan.stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark will broadcast the table in a join, as its size is within `autoBroadcastJoinThreshold`."""
    return (
        _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan())
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size on disk, capped at the total size of its source tables."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    return min(
        _estimate_plan_bytes(plan),
        sum(
            _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
        ),
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether the DataFrame is too small for skew or recomputation to matter."""
    return estimate_size_bytes(df) < TINY_TABLE_BYTES.of(df.sparkSession)


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return the partition count for at most `TASK_BYTES` each, or None if the defaults suffice or the size is unknown."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_partitions = math.ceil(size_bytes / TASK_BYTES.of(spark))
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return (
        num_partitions
        if num_partitions > min_partitions and size_bytes < _MAX_KNOWN_SIZE_BYTES
        else None
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys`, scaling the partition count with the estimated size.

    Adaptive query execution sizes partitions by compressed bytes, which can put millions of compressible rows in each.
    """
    num_partitions = estimate_num_partitions(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def prepare_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame for repeated reads, unless it is small enough to recompute."""
    return df if is_tiny(df) else materialize(df)
