"""Table partitioning by calendar period, such as month, so that readers can prune partitions."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, explode, lit

from tallyhouse.session import default_setting
from tallyhouse.sources.files import join_path, list_folder
from tallyhouse.sources.literals import create_literal_table

# The partition column, and the default partition for rows with a null period. The default sorts after any date.
PARTITION_COLUMN = "filed_under"
DEFAULT_PARTITION = "none"

# Stored tables are mostly timestamps and ids, which Spark's default codec compresses poorly.
TABLE_CODEC = "zstd"

# Maximum concurrent file writers per task. With more partitions, a task falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 32


def _to_partition_value(period: Column) -> Column:
    return coalesce(period.cast("string"), lit(DEFAULT_PARTITION))


def collect_partition_values(df: DataFrame, *periods: Column) -> set[str]:
    """Collect the distinct partition values in `df`. The result is bounded by the number of calendar periods."""
    return {
        value
        for (value,) in df.select(explode(array(*map(_to_partition_value, periods))))
        .distinct()
        .collect()
    }


def list_partition_paths(
    spark: SparkSession, path: str, partition_values: Collection[str]
) -> list[str]:
    """Return the paths of a table's existing partitions for the given partition values."""
    partition_names = {f"{PARTITION_COLUMN}={period}" for period in partition_values}
    return [
        join_path(path, name)
        for name in list_folder(spark, path)
        if name in partition_names
    ]


def write_partitioned(
    df: DataFrame, path: str, period: Column | None, gather: bool = False
) -> None:
    """Write Parquet, partitioned by `period` if given. `gather` rebalances by partition first to avoid small files."""
    if period is None:
        df.write.parquet(path, compression=TABLE_CODEC)
        return
    output_df = df.withColumn(PARTITION_COLUMN, _to_partition_value(period))
    with default_setting(
        df.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        writer = (
            output_df.hint("rebalance", PARTITION_COLUMN) if gather else output_df
        ).write
        writer.partitionBy(PARTITION_COLUMN).parquet(path, compression=TABLE_CODEC)
    if not any(
        name.startswith(PARTITION_COLUMN) for name in list_folder(df.sparkSession, path)
    ):
        # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
        create_literal_table(df.sparkSession, [], df.schema).write.parquet(
            join_path(path, f"{PARTITION_COLUMN}={DEFAULT_PARTITION}")
        )
