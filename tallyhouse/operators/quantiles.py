"""Exact medians and percentiles for groups of any size.

Spark's `median` collects a group's distinct values in one task. These functions instead use a histogram, with one row
per group and value and its frequency in `WEIGHT_COLUMN`, and compute the range of ranks that each row covers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallyhouse.operators.ordered import (
    OrderedGroups,
    group_max,
    sum_preceding,
    sum_excluding_current,
)
from tallyhouse.operators.skew import HotKeys

WEIGHT_COLUMN = "weight"


def build_histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Count the occurrences of each value in each group."""
    return df.groupBy(*keys, value_column).agg(count("*").alias(WEIGHT_COLUMN))


def build_ordered_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, hot_keys: HotKeys
) -> OrderedGroups:
    """Build a histogram ordered by value. Groups not covered by `hot_keys` are assumed to be small."""
    return OrderedGroups.of(
        df,
        keys,
        [value_column],
        hot_keys,
        reduce=lambda subset_df: build_histogram(subset_df, keys, value_column),
    )


def _with_ranks(groups: OrderedGroups) -> OrderedGroups:
    ranked = groups.scan(
        _below=sum_preceding(col(WEIGHT_COLUMN)),
        _total=sum_excluding_current(col(WEIGHT_COLUMN)),
    )
    return ranked.with_columns(_total=col("_total") + col(WEIGHT_COLUMN))


def _value_at_rank(value_column: str, rank_sql: str) -> Column:
    return when(
        expr(f"{rank_sql} BETWEEN _below + 1 AND _below + {WEIGHT_COLUMN}"),
        col(value_column),
    )


def _middle_values(value_column: str) -> tuple[Column, Column]:
    return _value_at_rank(value_column, "(_total + 1) DIV 2"), _value_at_rank(
        value_column, "_total DIV 2 + 1"
    )


def rank_values(
    histogram_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add the rank columns required by `median_agg` and `percentile_agg` to a histogram of non-null values."""
    return _with_ranks(OrderedGroups.of(histogram_df, keys, [value_column])).rows()


def median_agg(value_column: str) -> Column:
    """Aggregate ranked values to their median, averaging the two middle values when the count is even."""
    lower, upper = _middle_values(value_column)
    return F.max(lower) / 2 + F.max(upper) / 2


def percentile_agg(value_column: str, percent: int) -> Column:
    """Aggregate ranked values to the nearest-rank percentile: the smallest with at least `percent`% at or below it."""
    return F.max(
        _value_at_rank(value_column, f"greatest((_total * {percent} + 99) DIV 100, 1)")
    )


def with_median(groups: OrderedGroups, output_column: str) -> OrderedGroups:
    """Add the group's median of the first sort column to every row of a histogram."""
    lower, upper = _middle_values(groups.order[0])
    with_middle_values = _with_ranks(groups).scan(
        _lower=group_max(lower), _upper=group_max(upper)
    )
    return with_middle_values.with_columns(
        **{output_column: col("_lower") / 2 + col("_upper") / 2}
    )
