"""Apply declared schemas to raw tables and union data from multiple feeds."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length, raise_error, when
from pyspark.sql.types import StructType

from tallyhouse.errors import SchemaError
from tallyhouse.functions.names import quoted
from tallyhouse.operators.columns import add_constant, move_column
from tallyhouse.operators.conversions import cast_columns


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match `schema`. Fails on a column count mismatch or an invalid number."""
    if len(df.columns) != len(schema):
        raise SchemaError(
            f"expected the {len(schema)} columns {schema.names}, found {len(df.columns)}: {df.columns}"
        )
    casts = {
        expected.name: expected.dataType
        for expected, actual in zip(schema, df.schema, strict=True)
        if expected.dataType != actual.dataType
    }
    return cast_columns(
        df if df.columns == schema.names else df.toDF(*schema.names), casts
    )


def exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Return a predicate that is true when any column exceeds its maximum length in characters."""
    predicate = " OR ".join(
        f"length({quoted(column)}) > {max_length}"
        for column, max_length in max_lengths.items()
    )
    return expr(f"({predicate}) IS TRUE")


def enforce_max_lengths(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Add lazy length checks that fail the job when a value longer than its column's limit is evaluated."""

    def check_length(column: str, max_length: int) -> Column:
        error = raise_error(f"text in {column} is longer than {max_length} characters")
        return when(length(column) > max_length, error).otherwise(col(column))

    return df.withColumns(
        {
            column: check_length(column, max_length)
            for column, max_length in max_lengths.items()
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates."""
    return reduce(DataFrame.union, dfs)


def union_sources(dfs_by_tag: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames by column position and append a column that tags each row with its source."""
    return union_all(
        add_constant(df, tag_column, tag, "string") for tag, df in dfs_by_tag.items()
    )


def union_reports(dfs_by_tag: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Like `union_sources`, with the tag as the first column."""
    return move_column(union_sources(dfs_by_tag, tag_column), tag_column)
