"""Helpers for reading a folder of Parquet files whose schemas may differ.

Spark infers the schema from one file and resolves columns by name, so files with other column names would read as null.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.names import quoted

# Per-type sentinels that never occur in an export. As column defaults, they distinguish a missing column from a null.
_MISSING_COLUMN_SENTINELS = {
    "string": r"'\u0000absent\u0000'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "float": "-3.4028233E38F",
    "double": "-1.7976931348623155E308D",
}


def _infer_merged_schema(spark: SparkSession, paths: list[str]) -> StructType | None:
    """Infer the files' merged schema on the executors. Return None if a column has conflicting types."""
    try:
        return spark.read.parquet(*paths, mergeSchema=True).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return a sorted list of the data files that Spark finds at a path."""
    return sorted(
        map(unquote, spark.read.schema("unread string").parquet(path).inputFiles())
    )


def group_paths_by_schema(
    spark: SparkSession, path: str, is_compatible: Callable[[StructType], bool]
) -> dict[StructType, list[str]]:
    """Map each schema found at `path` to the paths to read with it.

    Usually the merged schema of all files satisfies `is_compatible`. Otherwise the file list is bisected until each
    group is compatible or contains a single file, so an incompatible schema maps only to the files that have it.
    """

    def bisect_files(files: list[str]) -> Iterator[tuple[StructType, list[str]]]:
        group_schema = _infer_merged_schema(spark, files)
        if len(files) == 1 or (group_schema and is_compatible(group_schema)):
            yield group_schema, files
        else:
            yield from bisect_files(files[: len(files) // 2])
            yield from bisect_files(files[len(files) // 2 :])

    if (merged_schema := _infer_merged_schema(spark, [path])) and is_compatible(
        merged_schema
    ):
        return {merged_schema: [path]}
    paths_by_schema = defaultdict(list)
    for schema, group_paths in bisect_files(list_data_files(spark, path)):
        paths_by_schema[schema] += group_paths
    return paths_by_schema


def read_with_required_columns(
    read_fn: Callable[[StructType], DataFrame], schema: StructType
) -> DataFrame:
    """Read a batch or stream of files. Accessing a column that is missing from a file raises an error naming it."""
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
        for field in schema
    }

    def add_sentinel_default(field: StructField) -> StructField:
        metadata = (
            {"EXISTS_DEFAULT": sentinels[field.name]} if sentinels[field.name] else {}
        )
        return StructField(field.name, field.dataType, metadata=metadata)

    def require_column(name: str) -> Column:
        error = raise_error(
            concat(
                "_metadata.file_path",
                lit(f" lacks the column {name} of the other files"),
            )
        )
        column = col(quoted(name))
        return (
            when(column == expr(sentinels[name]), error).otherwise(column).alias(name)
            if sentinels[name]
            else column
        )

    return read_fn(StructType(list(map(add_sentinel_default, schema)))).select(
        *map(require_column, schema.names)
    )
