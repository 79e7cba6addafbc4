"""Generate gapless surrogate keys and sequence numbers in parallel."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    sqrt,
)

from tallyhouse.functions.names import quoted
from tallyhouse.operators.sizing import estimate_num_partitions
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.periods import TABLE_CODEC
from tallyhouse.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# The lower 33 bits of `monotonically_increasing_id` hold the row's index within its partition.
_POSITION_MASK = (1 << 33) - 1


def partition_in_order(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by `sort_keys` into evenly sized partitions.

    Ties are broken by source partition id, so no task receives more tied rows than one upstream task read.
    Range boundaries are resampled on each evaluation, so materialize anything that depends on them.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    sort_keys = [*sort_keys, "_origin"]
    num_partitions = estimate_num_partitions(df)
    return (
        tagged_df.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else tagged_df.repartitionByRange(*sort_keys)
    ).drop("_origin")


def add_surrogate_key(
    df: DataFrame, order_by: Sequence[str] = (), name: str = "id", start: int = 1
) -> DataFrame:
    """Prepend a gapless id column starting at `start`, ordered by `order_by` and then all other columns, nulls last.

    Ids are deterministic regardless of input partitioning. Each task numbers its own range of the sorted rows, and
    only per-partition counts are collected. The result is clustered in sort order, so it compresses well.
    """
    sort_keys = [
        asc_nulls_last(column) for column in dict.fromkeys([*order_by, *df.columns])
    ]
    position_columns = {
        SLICE_COLUMN: spark_partition_id(),
        "_position": monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    indexed_df = materialize(
        partition_in_order(df, sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(position_columns),
        TABLE_CODEC,
    )
    partition_sizes = dict(indexed_df.groupBy(SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset_sql = f"array({', '.join(map(str, offsets))})[{SLICE_COLUMN}]"
    return indexed_df.selectExpr(
        f"{offset_sql} + _position AS {quoted(name)}", *map(quoted, df.columns)
    )


def explode_with_index(
    df: DataFrame, count_column: str, name: str, first: int = 1
) -> DataFrame:
    """Explode each row into one row per index from `first` through its count, replacing `count_column` with `name`.

    Large counts are first split into chunks so that they can be exploded in parallel.
    """
    columns = [column for column in df.columns if column != count_column]
    last = col(count_column)
    chunk_size = greatest(ceil(sqrt(last)), lit(1024))
    chunks_df = df.filter(last >= first).withColumn(
        "_from", explode(sequence(lit(first), last, chunk_size))
    )
    # An explicit partition count stops adaptive query execution from coalescing the few chunk rows into one task.
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *columns, "_from"
    )
    indices = sequence("_from", least(col("_from") + chunk_size - 1, last))
    return repartitioned_df.select(*columns, explode(indices).alias(name))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in `count_column`, and drop that column."""
    return explode_with_index(df, count_column, "_copy").drop("_copy")
