"""Build dimension tables and use them to encode labels. A dimension can be as large as its source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lower

from tallyhouse.operators.columns import change_column, rename_columns, without_nulls
from tallyhouse.operators.numbering import add_surrogate_key
from tallyhouse.operators.skew import skew_join


def count_labels(df: DataFrame, column: str) -> DataFrame:
    """Return each lowercased, non-null label as `name`, with its `row_count`."""
    return (
        without_nulls(df, [column])
        .groupBy(lower(column).alias("name"))
        .agg(count("*").alias("row_count"))
    )


def sort_by_frequency(df: DataFrame, column: str) -> DataFrame:
    """Return the `count_labels` output sorted by descending frequency, then by name."""
    return count_labels(df, column).orderBy(desc("row_count"), "name")


def _with_ids(
    members_df: DataFrame, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    return change_column(
        add_surrogate_key(members_df, order_by, start=start), "id", "id", "int"
    )


def assign_ids_by_frequency(counts_df: DataFrame, start: int = 1) -> DataFrame:
    """Prepend a gapless `id` to the `count_labels` output, assigned by descending frequency, then by name."""
    return _with_ids(
        counts_df.withColumn("_rarity", -col("row_count")), ["_rarity", "name"], start
    ).drop("_rarity")


def build_frequency_dimension(df: DataFrame, column: str) -> DataFrame:
    """Build a dimension (`id`, `name`, `row_count`) of a column's labels, numbered by descending frequency."""
    return assign_ids_by_frequency(count_labels(df, column))


def build_distinct_dimension(df: DataFrame, column: str) -> DataFrame:
    """Build a dimension (`id`, `type`) of distinct lowercased labels in lexicographic order, including null last."""
    return _with_ids(df.select(lower(column).alias("type")).distinct(), ["type"])


def lookup_encode(
    df: DataFrame, column: str, lookup: DataFrame, label: str, output: str
) -> DataFrame:
    """Replace a label column with the matching `id` from `lookup`, whose labels must be unique ignoring case.

    Preserves all rows and the column order. Null and unmatched labels become null.
    """
    ids_df = lookup.select(lower(label).alias(column), col("id").alias(output))
    joined_df = skew_join(
        df.withColumn(column, lower(column)), ids_df, [column], "left"
    )
    return joined_df.select(*rename_columns(df, {column: output}).columns)
