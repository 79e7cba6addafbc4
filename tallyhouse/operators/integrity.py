"""Primary and foreign key checks. Parquet enforces no constraints, so each check queries for violations."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from tallyhouse.functions.names import quoted
from tallyhouse.functions.numbers import bitset_agg, sum_or_zero, sum_if
from tallyhouse.operators.columns import filled_rows
from tallyhouse.operators.loading import union_all
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import materialize


class KeyCounts(NamedTuple):
    """Counts of a table's total rows, rows that violate its primary key, and orphaned rows in each child table."""

    rows: int
    not_unique: int
    dangling: list[int]


def has_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true if any key column is null."""
    return expr(" OR ".join(f"{quoted(key)} IS NULL" for key in keys))


def get_distinct_keys(parent_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys with no null fields, which are the valid foreign key targets."""
    return filled_rows(parent_df.select(*keys), keys).distinct()


def check_primary_key(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return keys that are duplicated or contain nulls, with their `problem`, `row_count` and any extra aggregates."""
    counts_df = df.groupBy(*keys).agg(count("*").alias("row_count"), *extra_aggs)
    problem = when(has_null_key(keys), "incomplete_key").when(
        col("row_count") > 1, "repeated_key"
    )
    return counts_df.select(
        *keys, problem.alias("problem"), *counts_df.columns[len(keys) :]
    ).filter("problem IS NOT NULL")


def check_composite_foreign_key(
    child_df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return child keys that are missing from the parent, with their `row_count` for each value of `per`.

    Keys with a null field are ignored. Both sides are aggregated before the join, so hot keys cause no skew.
    """
    child_keys_df = (
        filled_rows(child_df, keys)
        .groupBy(*per, *keys)
        .agg(count("*").alias("row_count"))
    )
    parent_keys_df = get_distinct_keys(parent_df, keys).withColumn("_known", lit(True))
    # Catalyst would push an anti join below the aggregation, where it would process every child row.
    return (
        child_keys_df.join(parent_keys_df, list(keys), "left")
        .filter("_known IS NULL")
        .select(*child_keys_df.columns)
    )


def check_foreign_key(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return non-null values of the child column that are missing from the parent column, with their `row_count`."""
    return check_composite_foreign_key(
        child_df, parent_df.select(col(parent_column).alias(column)), [column]
    )


def _count_ids(ids_df: DataFrame) -> tuple[int, int]:
    """Return the row count and distinct count of an ID column. Each block of 64 IDs is shuffled as one bitset."""
    id_column = col(ids_df.columns[0])
    blocks_df = ids_df.groupBy(shiftright(id_column, 6)).agg(
        count("*").alias("rows"),
        bit_count(bitset_agg(id_column.bitwiseAND(63))).alias("ids"),
    )
    return blocks_df.agg(sum_or_zero("rows"), sum_or_zero("ids")).first()


def count_key_violations(
    parent_df: DataFrame, child_dfs: Sequence[DataFrame] = ()
) -> KeyCounts:
    """Count violations of a primary key and its foreign keys in one shuffle. Inputs must have only the key columns.

    The tables are unioned and counted per key instead of joined, so size and skew need no special handling.
    """
    if not child_dfs and [dtype for _, dtype in parent_df.dtypes] == ["bigint"]:
        row_count, distinct_count = _count_ids(parent_df)
        if row_count == distinct_count:
            return KeyCounts(row_count, 0, [])

    keys = parent_df.columns
    sides = range(1 + len(child_dfs))
    tagged_df = union_all(
        df.selectExpr("*", f"{side} AS _side")
        for side, df in enumerate([parent_df, *child_dfs])
    )
    counts_df = tagged_df.groupBy(*keys).agg(
        *(expr(f"count_if(_side = {side}) AS _rows{side}") for side in sides)
    )
    is_orphan = ~has_null_key(keys) & (col("_rows0") == 0)
    row_count, pk_violation_count, *orphan_counts = counts_df.agg(
        sum_or_zero("_rows0"),
        sum_if(has_null_key(keys) | (col("_rows0") > 1), "_rows0"),
        *(sum_if(is_orphan, f"_rows{side}") for side in sides[1:]),
    ).first()
    return KeyCounts(row_count, pk_violation_count, orphan_counts)


def flag_missing_references(
    child_df: DataFrame, parent_keys_by_flag: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a boolean column per `get_distinct_keys` result that flags rows referencing a key missing from it.

    All checks run on the child's distinct keys. Usually only a few fail, in which case the child isn't shuffled.
    """
    columns = list(
        dict.fromkeys(
            column
            for parent_keys_df in parent_keys_by_flag.values()
            for column in parent_keys_df.columns
        )
    )
    child_keys_df = prepare_for_reuse(child_df.select(*columns).distinct())
    for flag, parent_keys_df in parent_keys_by_flag.items():
        joined_df = skew_join(
            child_keys_df,
            parent_keys_df.withColumn(flag, lit(True)),
            parent_keys_df.columns,
            "left",
        )
        child_keys_df = joined_df.withColumn(
            flag, ~has_null_key(parent_keys_df.columns) & isnull(flag)
        )
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = struct(*columns).alias("_key")
    violations_df = materialize(
        child_keys_df.filter(" OR ".join(map(quoted, parent_keys_by_flag))).select(
            join_key, *parent_keys_by_flag
        )
    )
    flagged_df = skew_join(
        child_df.select("*", join_key), violations_df, ["_key"], "left"
    )
    return flagged_df.drop("_key").fillna(False, list(parent_keys_by_flag))
