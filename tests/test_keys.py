"""Tests for surrogate key generation, label encoding and key integrity checks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tallyhouse.operators import dimensions, integrity
from tallyhouse.operators.numbering import partition_in_order, add_surrogate_key
from tallyhouse.session import changed_settings
from tests.support import assert_same_rows, get_partition_sizes, table


def _create_labels_df(spark, *labels):
    return table(spark, "label string", [(label,) for label in labels])


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_surrogate_keys_follow_sort_order_regardless_of_partitioning(
    spark, at_scale, partitions
):
    sorted_rows = (
        [("a", 1)] * 40
        + [("a", None)]
        + [("b", value) for value in range(60)]
        + [(None, 1)] * 2
    )
    df = table(spark, "key string, value int", reversed(sorted_rows), partitions)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": str(partitions + 1)}):
        keyed_df = add_surrogate_key(df, start=11)
    assert_same_rows(
        keyed_df, [(row_id, *row) for row_id, row in enumerate(sorted_rows, start=11)]
    )


def test_surrogate_keys_do_not_overflow_int32(spark, at_scale):
    keyed_df = add_surrogate_key(spark.range(100).toDF("value"), start=2**31 - 50)
    assert_same_rows(keyed_df, [(2**31 - 50 + value, value) for value in range(100)])


def test_duplicate_rows_are_spread_across_partitions_and_get_unique_keys(
    spark, at_scale
):
    df = spark.range(30_000, numPartitions=16).select(
        expr("if(id % 3 = 0, 0, id) AS value")
    )
    assert max(get_partition_sizes(partition_in_order(df, ["value"]))) < 6_000
    assert add_surrogate_key(df).agg(
        F.min("id"), F.max("id"), count_distinct("id")
    ).first() == (1, 30_000, 30_000)


def test_frequency_dimension_sorts_by_descending_count_then_label(spark, either_scale):
    labels_df = _create_labels_df(spark, "b", "B", "a", "a", " ", None)
    assert_same_rows(
        dimensions.build_frequency_dimension(labels_df, "label"),
        [(1, "a", 2), (2, "b", 2), (3, " ", 1)],
    )
    assert dimensions.sort_by_frequency(labels_df, "label").collect() == [
        ("a", 2),
        ("b", 2),
        (" ", 1),
    ]


def test_null_sorts_last_in_distinct_dimension_and_never_matches_in_lookup(
    spark, either_scale
):
    labels_df = _create_labels_df(spark, "run", "RUN", "hike", "", None)
    lookup_df = dimensions.build_distinct_dimension(labels_df, "label")
    assert_same_rows(lookup_df, [(1, ""), (2, "hike"), (3, "run"), (4, None)])
    encoded_df = dimensions.lookup_encode(
        labels_df.union(_create_labels_df(spark, "swim")),
        "label",
        lookup_df,
        "type",
        "type_id",
    )
    assert_same_rows(encoded_df, [(3,), (3,), (2,), (1,), (None,), (None,)])


def test_primary_key_check_reports_duplicate_and_null_keys(spark):
    df = table(
        spark,
        "user string, goal string",
        [("a", "x"), ("a", "x"), ("a", ""), ("a", None)],
    )
    expected = [("a", "x", "repeated_key", 2), ("a", None, "incomplete_key", 1)]
    assert_same_rows(integrity.check_primary_key(df, df.columns), expected)


def test_foreign_key_check_ignores_null_keys(spark):
    child_df = table(spark, "plan int", [(1,), (99,), (99,), (None,)])
    parent_df = table(spark, "id int", [(1,), (None,)])
    assert_same_rows(
        integrity.check_foreign_key(child_df, "plan", parent_df, "id"), [(99, 2)]
    )


def test_composite_key_violations_are_listed_counted_and_flagged_consistently(
    spark, either_scale
):
    schema = "user string, goal int"
    keys = ["user", "goal"]
    parent_df = table(spark, schema, [("a", 1), ("a", 1), ("b", None), ("c", 3)])
    child_df = table(
        spark, schema, [("a", 1), ("a", 2), ("a", 2), ("b", None), ("z", None)]
    )

    assert_same_rows(
        integrity.check_composite_foreign_key(child_df, parent_df, keys), [("a", 2, 2)]
    )
    assert integrity.count_key_violations(parent_df, [child_df, parent_df]) == (
        4,
        3,
        [2, 0],
    )
    parent_keys_by_flag = {
        "no_user": integrity.get_distinct_keys(parent_df, ["user"]),
        "no_goal": integrity.get_distinct_keys(parent_df, keys),
    }
    flagged_df = integrity.flag_missing_references(child_df, parent_keys_by_flag).drop(
        "goal"
    )
    assert_same_rows(
        flagged_df,
        [
            ("a", False, False),
            *[("a", False, True)] * 2,
            ("b", False, False),
            ("z", True, False),
        ],
    )


@pytest.mark.parametrize(
    ("extra", "violations"), [([], 0), ([63], 2), ([None], 1), ([-1, -1], 3)]
)
def test_surrogate_key_violation_counts_are_exact(spark, extra, violations):
    ids_df = table(
        spark, "id bigint", [(value,) for value in [*range(-70, 200), 2**62, *extra]]
    )
    assert integrity.count_key_violations(ids_df) == (271 + len(extra), violations, [])
