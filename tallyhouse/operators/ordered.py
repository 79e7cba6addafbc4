"""Skew-tolerant window aggregates over ordered groups.

A Spark window processes each group in a single task. Here, groups without a hot key use a regular window, while hot
groups are range-partitioned into consecutive slices. Each slice is aggregated to one summary row, and a window over
those summaries gives every slice a seed row that represents the rest of its group. Both paths give exact results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.numbering import SLICE_COLUMN, partition_in_order
from tallyhouse.operators.sizing import prepare_for_reuse, repartition_by_keys
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sources.scratch import materialize


class _WindowFrames(NamedTuple):
    before: WindowSpec
    after: WindowSpec
    whole: WindowSpec


class WindowAggregate(NamedTuple):
    """An input expression, with functions to aggregate it per slice and to evaluate it over a row's window frames."""

    value: Column
    summarize: Callable[[Column, Column], Column]
    evaluate: Callable[[Column, _WindowFrames], Column]


def sum_preceding(value: Column) -> WindowAggregate:
    """Sum `value` over the preceding rows in the group. The first row gets 0."""
    return WindowAggregate(
        value,
        lambda v, _: F.sum(v),
        lambda v, frames: coalesce(F.sum(v).over(frames.before), lit(0)),
    )


def sum_excluding_current(value: Column) -> WindowAggregate:
    """Sum a non-null integer over the group, excluding the current row."""
    return WindowAggregate(
        value, lambda v, _: F.sum(v), lambda v, frames: F.sum(v).over(frames.whole) - v
    )


def group_max(value: Column) -> WindowAggregate:
    """Compute the maximum value in the group."""
    return WindowAggregate(
        value, lambda v, _: F.max(v), lambda v, frames: F.max(v).over(frames.whole)
    )


def last_before(value: Column) -> WindowAggregate:
    """Get the last non-null value before the current row. Wrap it in a struct to get the previous value even if null."""
    return WindowAggregate(
        value,
        lambda v, position: max_by(v, when(v.isNotNull(), position)),
        lambda v, frames: last(v, ignorenulls=True).over(frames.before),
    )


def first_after(value: Column) -> WindowAggregate:
    """Get the first non-null value after the current row."""
    return WindowAggregate(
        value,
        lambda v, position: min_by(v, when(v.isNotNull(), position)),
        lambda v, frames: last(v, ignorenulls=True).over(frames.after),
    )


def _apply_window_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, WindowAggregate],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    first: Sequence[str] = (),
) -> DataFrame:
    """Replace the column named after each aggregate with its result. `first` sorts ahead of `order_by` in both directions."""
    asc_window = Window.partitionBy(*partition_by).orderBy(*first, *order_by)
    # Spark evaluates a shrinking frame that ends at unboundedFollowing in quadratic time, so reverse the sort instead.
    desc_window = Window.partitionBy(*partition_by).orderBy(
        *first, *map(desc, order_by)
    )
    frames = _WindowFrames(
        before=asc_window.rowsBetween(Window.unboundedPreceding, -1),
        after=desc_window.rowsBetween(Window.unboundedPreceding, -1),
        whole=asc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    )
    return df.withColumns(
        {name: agg.evaluate(col(name), frames) for name, agg in aggregates.items()}
    )


def _materialize_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return materialize(
        partition_in_order(df, [*keys, *order_by]).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first. The order of ties is undefined."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None
    is_scanned: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys | None = None,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Self:
        """Split a DataFrame into ordinary groups and sliced hot groups.

        Detecting hot keys takes an extra pass, for which the input is materialized first. To skip this, pass
        `hot_keys` computed on a subset of the keys in an upstream table that is cheaper to read.

        `reduce` is an optional pre-aggregation by the keys and additional columns. For ordinary groups it shares
        the window's shuffle.
        """
        is_materialized = hot_keys is None
        if is_materialized:
            df = prepare_for_reuse(df)
            hot_keys = HotKeys.find(df, keys)
        ordinary_df = df.filter(~hot_keys.is_hot()) if hot_keys else df
        if reduce:
            ordinary_df = reduce(repartition_by_keys(ordinary_df, *keys))
        if not hot_keys:
            return cls(keys, order_by, ordinary_df, None)

        # Range partitioning reads its input more than once, so the input should come from a shuffle or from storage.
        hot_df = df.filter(hot_keys.is_hot())
        if reduce:
            hot_df = reduce(hot_df)
        elif not is_materialized:
            hot_df = materialize(hot_df)
        return cls(
            keys, order_by, ordinary_df, _materialize_slices(hot_df, keys, order_by)
        )

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns. Each expression must depend only on the current row."""
        sliced_df = None if self.sliced is None else self.sliced.withColumns(columns)
        return replace(
            self, ordinary=self.ordinary.withColumns(columns), sliced=sliced_df
        )

    def reorder(self, order_by: Sequence[str]) -> Self:
        """Change the sort order within groups. Ordinary groups aren't reshuffled."""
        sliced_df = (
            None
            if self.sliced is None
            else _materialize_slices(self.sliced, self.keys, order_by)
        )
        return replace(self, order=order_by, sliced=sliced_df, is_scanned=False)

    def scan(self, within: Sequence[str] = (), **aggregates: WindowAggregate) -> Self:
        """Add one column per window aggregate, partitioning by the group keys and the `within` columns."""
        inputs = self.with_columns(
            **{name: agg.value for name, agg in aggregates.items()}
        )
        partition_by = [*self.keys, *within]
        ordinary_df = _apply_window_aggregates(
            inputs.ordinary, aggregates, partition_by, self.order
        )
        if inputs.sliced is None:
            return replace(self, ordinary=ordinary_df)

        # Each call reads the slices twice, so materialize between chained calls to keep the plan from doubling.
        slices_df = materialize(inputs.sliced) if self.is_scanned else inputs.sliced
        position = struct(*self.order)
        summaries_df = slices_df.groupBy(*partition_by, SLICE_COLUMN).agg(
            *(
                agg.summarize(col(name), position).alias(name)
                for name, agg in aggregates.items()
            )
        )
        seeds_df = _apply_window_aggregates(
            summaries_df, aggregates, partition_by, [SLICE_COLUMN]
        ).withColumn("_follows_seed", lit(False))
        seeded_df = slices_df.withColumn("_follows_seed", lit(True)).unionByName(
            seeds_df, allowMissingColumns=True
        )
        sliced_df = _apply_window_aggregates(
            seeded_df,
            aggregates,
            [*partition_by, SLICE_COLUMN],
            self.order,
            first=["_follows_seed"],
        )
        sliced_df = sliced_df.filter("_follows_seed").drop("_follows_seed")
        return replace(self, ordinary=ordinary_df, sliced=sliced_df, is_scanned=True)

    def rows(self) -> DataFrame:
        """Return all groups as one DataFrame, including the columns added so far."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(SLICE_COLUMN))
        )
