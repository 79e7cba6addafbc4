"""Tests for duplicate reporting, deduplication and row subtraction."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit

from tallyhouse.operators import duplicates
from tallyhouse.plans.audits import audit_goal_duplicates
from tests.support import assert_same_rows, get_partition_sizes, table


def test_duplicate_report_skips_first_occurrence_and_groups_nulls(spark):
    df = table(spark, "key string", [("a",)] * 3 + [(None,)] * 2 + [("A",), ("",)])
    assert_same_rows(
        duplicates.build_duplicate_report(df, ["key"]), [("a", 2), ("a", 3), (None, 2)]
    )


def test_duplicates_are_matched_by_value_not_hash(spark, either_scale):
    same_hash = [("a", 1.0, None), ("a", None, 1.0)]
    same_values = [
        ("b", 0.0, None),
        ("b", -0.0, None),
        ("c", float("nan"), None),
        ("c", -float("nan"), None),
    ]
    df = table(spark, "user string, value double, rate double", same_hash + same_values)
    expected = [("b", 0.0, None, 2), ("c", float("nan"), None, 2)]
    assert_same_rows(duplicates.build_duplicate_report(df, df.columns), expected)


def test_large_duplicate_group_is_spread_across_partitions(spark):
    report_df = duplicates.build_duplicate_report(
        spark.range(100_000).select(lit("same").alias("key")), ["key"]
    )
    assert report_df.agg(
        F.min("row_num"), F.max("row_num"), count_distinct("row_num")
    ).first() == (2, 100_000, 99_999)
    assert max(get_partition_sizes(report_df)) < 25_000


def test_duplicate_report_lists_latest_version_first(spark, realistic):
    report_rows = [
        row
        for row in audit_goal_duplicates(spark, realistic).collect()
        if None not in row
    ]
    expected = sorted(report_rows, key=lambda row: row.row_num)
    expected.sort(key=lambda row: row.created_at, reverse=True)
    expected.sort(key=lambda row: (row.user_id, row.goal_id))
    assert report_rows and report_rows == expected


def test_sort_report_supports_mixed_sort_directions(spark):
    expected = [("a", "2019", 2), ("a", "2019", 3), ("a", "2018", 2), ("b", "2020", 2)]
    df = table(spark, "user string, created string, row_num int", reversed(expected))
    assert (
        duplicates.sort_report(
            df, ["user", "created"], descending=["created"]
        ).collect()
        == expected
    )


def test_sort_report_spreads_identical_rows_across_partitions(spark, at_scale):
    df = spark.range(8_000, numPartitions=16).select(expr("id DIV 8000 AS key"))
    assert (
        max(duplicates.sort_report(df, ["key"]).rdd.glom().map(len).collect()) <= 2_000
    )


def test_conflicts_ignore_case_and_nulls(spark):
    plans = [
        ("ann", "lite"),
        ("ann", "LITE"),
        ("ann", ""),
        ("ann", None),
        ("bo", "lite"),
        (None, "a"),
        (None, "b"),
    ]
    conflicts_df = duplicates.find_conflicting_pairs(
        table(spark, "user string, plan string", plans), "user", "plan"
    )
    assert_same_rows(conflicts_df, [("ann", "lite", "", 2), ("ann", "", "lite", 2)])


def test_deduplicate_keeps_entire_first_row_with_nulls_last(spark):
    rows = [
        ("a", None, "x"),
        ("a", 2, "y"),
        ("a", 1, None),
        ("a", 1, "z"),
        (None, None, None),
        (None, None, None),
    ]
    deduplicated_df = duplicates.deduplicate_by_key(
        table(spark, "key string, rank int, note string", rows),
        ["key"],
        ["rank"],
        "copies",
    )
    assert_same_rows(deduplicated_df, [("a", 1, "z", 4), (None, None, None, 2)])


def test_subtract_rows_returns_multiset_difference(spark):
    left_df = table(spark, "x string", [("a",)] * 3 + [(None,)] * 2 + [("b",)])
    right_df = table(spark, "x string", [("a",), (None,), ("b",), ("b",), ("c",)])
    assert_same_rows(
        duplicates.subtract_rows(left_df, right_df), [("a",), ("a",), (None,)]
    )


def test_find_new_rows_keeps_duplicates_and_compares_numbers_by_value(
    spark, either_scale
):
    existing_df = table(
        spark,
        "key string, value double",
        [("a", 0.0), (None, float("nan")), ("b", None)],
    )
    matching_rows = [("a", -0.0), (None, float("nan")), ("b", None)]
    new_rows = [("a", 1.0), ("a", 1.0), (None, None)]
    assert_same_rows(
        duplicates.find_new_rows(
            table(spark, "key string, value double", matching_rows + new_rows),
            existing_df,
        ),
        new_rows,
    )
