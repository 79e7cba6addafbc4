"""Compute value frequencies for multiple columns in a single pass."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    isnull,
    lit,
    when,
)


def value_counts(
    df: DataFrame, columns: Sequence[str] = (), **extra_outputs: Callable[[str], Column]
) -> DataFrame:
    """Return one row per column and distinct value, with `column_name`, `is_null`, any extra outputs and a `rows` count.

    All columns share one scan and one shuffle. Values keep their types, so numbers are compared numerically.
    """
    columns = list(columns or df.columns)
    counts_df = df.groupingSets([[column] for column in columns], *columns).agg(
        grouping_id().alias("_set"), count("*").alias("_rows")
    )
    # `grouping_id` sets a bit for each column excluded from the grouping set. The first column is the highest bit.
    all_excluded_mask = (1 << len(columns)) - 1
    is_grouped_by = {
        column: expr(f"_set = {all_excluded_mask - (1 << bit)}")
        for bit, column in enumerate(reversed(columns))
    }

    def apply_to_grouped_column(func: Callable[[str], Column]) -> Column:
        return coalesce(
            *(when(is_grouped_by[column], func(column)) for column in columns)
        )

    outputs = {"column_name": lit, "is_null": isnull, **extra_outputs}
    return counts_df.select(
        *(apply_to_grouped_column(func).alias(name) for name, func in outputs.items()),
        col("_rows").alias("rows"),
    )
