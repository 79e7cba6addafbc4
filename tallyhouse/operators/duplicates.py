"""Duplicate reporting, deduplication and row subtraction.

Large groups use aggregations instead of windows, so map-side partial aggregation reduces each group to one row per task
before the shuffle. All comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    count,
    desc,
    expr,
    lit,
    lower,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyhouse.functions.names import as_column, quoted
from tallyhouse.operators.columns import without_nulls
from tallyhouse.operators.numbering import explode_with_index, repeat_rows
from tallyhouse.operators.sizing import repartition_by_keys
from tallyhouse.operators.skew import HotKeys, skew_join
from tallyhouse.sources.scratch import materialize


def _find_duplicate_candidates(
    partitioned_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows that have the same hash and `_route` as another row.

    Sorting by hash buffers a task's rows once. Grouping would buffer them twice, for the partial and final aggregates.
    """
    hash_count = count("*").over(Window.partitionBy(xxhash64(*columns), "_route"))
    return (
        partitioned_df.withColumn("_alike", hash_count)
        .filter("_alike > 1")
        .drop("_alike")
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct duplicate candidate with its exact count in `_copies`. Optimized for mostly unique rows.

    Pre-aggregating unique rows would hold a task's whole input in memory without shrinking the shuffle, so only hot rows
    are pre-aggregated. The rest are partitioned by the first column, keeping similar rows adjacent for compression.
    """
    columns = df.columns
    row_count = count("*").alias("_copies")
    hot_keys = HotKeys.find(df, columns[:1])
    hot_rows = (
        HotKeys.find(df.filter(hot_keys.is_hot()), columns) if hot_keys else hot_keys
    )
    salt = pmod(xxhash64(*columns), hot_keys.pieces()) if hot_keys else lit(0)
    cold_df = (df.filter(~hot_rows.is_hot()) if hot_rows else df).withColumn(
        "_route", F.hash(columns[0]).cast("long") + salt
    )
    candidates_df = _find_duplicate_candidates(
        repartition_by_keys(cold_df, "_route"), columns
    )
    counts_df = candidates_df.groupBy("_route", *columns).agg(row_count).drop("_route")
    return (
        counts_df.union(df.filter(hot_rows.is_hot()).groupBy(*columns).agg(row_count))
        if hot_rows
        else counts_df
    )


def build_duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per duplicate: a key that occurs n times is listed with `row_num` 2 to n."""
    return explode_with_index(
        _count_duplicates(df.select(*keys)), "_copies", "row_num", first=2
    )


def sort_report(
    df: DataFrame, keys: Sequence[str], descending: Sequence[str] = ()
) -> DataFrame:
    """Sort by `keys`, breaking ties on the remaining columns for a deterministic order.

    The source partition ID is the final sort key, so identical rows aren't all sent to one task.
    """
    sort_order = [
        desc(name) if name in descending else asc(name)
        for name in dict.fromkeys([*keys, *df.columns])
    ]
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*sort_order, "_origin")
        .drop("_origin")
    )


def find_conflicting_pairs(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Find keys with conflicting values of `attribute`, ignoring case and nulls.

    Returns each ordered pair of distinct values per key as `left_value` and `right_value`, with the number of row pairs
    in `pair_count`. This is computed by multiplying counts, which avoids a row-level self-join.
    """
    counts_df = (
        without_nulls(df, [key, attribute]).groupBy(key, lower(attribute)).count()
    )
    left_df, right_df = (
        counts_df.toDF(key, f"{side}_value", f"{side}_rows")
        for side in ("left", "right")
    )
    pairs_df = left_df.join(right_df, key).filter("left_value != right_value")
    return pairs_df.select(
        key, "left_value", "right_value", expr("left_rows * right_rows AS pair_count")
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (),
    count_column: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by` and then by all other columns, ascending with nulls last.

    If `count_column` is given, add a column of that name with the number of input rows per key.
    """
    sort_exprs = {
        f"_order_{index}": as_column(item) for index, item in enumerate(order_by)
    }
    sort_columns = [
        quoted(column) for column in (*sort_exprs, *df.columns) if column not in keys
    ]
    first_row = expr(
        f"min(struct({', '.join(f'{column} IS NULL, {column}' for column in sort_columns)})) AS _first"
    )
    deduplicated_df = (
        df.withColumns(sort_exprs)
        .groupBy(*keys)
        .agg(first_row, count("*").alias("_rows"))
    )
    outputs = [
        quoted(column) if column in keys else f"_first.{quoted(column)}"
        for column in df.columns
    ]
    return deduplicated_df.selectExpr(
        *outputs, *([f"_rows AS {quoted(count_column)}"] if count_column else [])
    )


def _count_in_both(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in `df` (as `_here`) and in `other_df` (as `_there`)."""
    combined_df = df.withColumn("_is_here", lit(True)).union(
        other_df.select(*df.columns, lit(False))
    )
    return combined_df.groupBy(*df.columns).agg(
        expr("count_if(_is_here) AS _here"), expr("count_if(!_is_here) AS _there")
    )


def subtract_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Remove one copy of a row for each copy in `other_df`. Unlike `exceptAll`, no single task expands a large group."""
    return repeat_rows(
        _count_in_both(df, other_df).select(
            *df.columns, expr("_here - _there AS _left")
        ),
        "_left",
    )


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return incoming rows, including duplicates, that match no existing row on `columns` (all columns by default).

    The tables are first compared by 8-byte row hash. Only existing rows whose hash occurs in both are compared in full.
    """
    columns = columns or incoming_df.columns
    row_hash = xxhash64(*columns).alias("_hash")
    row_struct = struct(*columns).alias("_row")
    common_hashes_df = _count_in_both(
        incoming_df.select(row_hash), existing_df.select(row_hash)
    ).filter("_here > 0 AND _there > 0")
    candidates_df = skew_join(
        existing_df.select(*columns, row_hash),
        materialize(common_hashes_df.select("_hash")),
        ["_hash"],
        "inner",
    )
    distinct_candidates_df = materialize(candidates_df.distinct().select(row_struct))
    return skew_join(
        incoming_df.select("*", row_struct),
        distinct_candidates_df,
        ["_row"],
        "left_anti",
    ).drop("_row")
