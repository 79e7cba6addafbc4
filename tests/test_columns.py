"""Tests for column operations, schema application and feed unions."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from tallyhouse.errors import SchemaError
from tallyhouse.operators import columns, loading
from tests.support import assert_same_rows, collect_sorted_rows, table


@pytest.fixture
def pledges(spark):
    return table(
        spark,
        "user string, amount int, event string",
        [("ann", 5, "RCM"), ("bo", None, None)],
    )


def test_column_operations_preserve_order_of_other_columns(pledges):
    assert columns.project_columns(
        pledges, {"code": "event", "id": "user"}
    ).columns == ["code", "id"]
    assert columns.rename_columns(
        pledges, {"user": "event", "event": "user"}
    ).columns == ["event", "amount", "user"]
    assert columns.drop_columns(pledges, ["amount"]).columns == ["user", "event"]
    assert columns.move_column(pledges, "event").columns == ["event", "user", "amount"]
    assert columns.move_column(pledges, "user", after="amount").columns == [
        "amount",
        "user",
        "event",
    ]
    assert columns.add_constant(pledges, "group", None, "string").dtypes[-1] == (
        "group",
        "string",
    )


def test_change_column_renames_and_casts(pledges):
    result_df = columns.change_column(pledges, "amount", "money", "decimal(10,2)")
    assert result_df.dtypes[1] == ("money", "decimal(10,2)")
    assert_same_rows(result_df, [("ann", Decimal(5), "RCM"), ("bo", None, None)])


@pytest.mark.parametrize(
    "step",
    [
        lambda df: columns.drop_columns(df, ["typo"]),
        lambda df: columns.rename_columns(df, {"typo": "x"}),
        lambda df: columns.rename_columns(df, {"user": "event"}),
        lambda df: columns.project_columns(df, {"x": "typo"}),
        lambda df: columns.move_column(df, "user", after="typo"),
        lambda df: columns.add_constant(df, "user", "x", "string"),
        lambda df: loading.apply_schema(df, StructType.fromDDL("only string, two int")),
    ],
)
def test_invalid_columns_raise_schema_error(pledges, step):
    with pytest.raises(SchemaError):
        step(pledges)


def test_filter_drops_rows_where_predicate_is_null(pledges):
    assert collect_sorted_rows(columns.filter_rows(pledges, "amount != 7")) == [
        ("ann", 5, "RCM")
    ]


@pytest.mark.parametrize("keep", [columns.without_nulls, columns.filled_rows])
def test_null_filters_keep_nan_and_empty_strings(spark, keep):
    expected = [("", float("nan"), None), ("a", 1.0, 1), ("a", 1.0, 1)]
    df = table(
        spark,
        "`the name` string, value double, other int",
        [*expected, (None, 1.0, 1), ("a", None, 1)],
    )
    assert_same_rows(keep(df, ["the name", "value"]), expected)


def test_apply_schema_maps_columns_by_position(pledges):
    result_df = loading.apply_schema(
        pledges, StructType.fromDDL("event string, stake double, user string")
    )
    assert_same_rows(
        result_df.select("user", "stake", "event"),
        [("RCM", 5.0, "ann"), (None, None, "bo")],
    )


def test_max_length_counts_characters_not_bytes(spark):
    df = table(spark, "x string", [("é🏃",), (None,)])
    assert_same_rows(loading.enforce_max_lengths(df, {"x": 2}), df)
    assert df.filter(loading.exceeds_max_length({"x": 1})).count() == 1
    with pytest.raises(SparkRuntimeException, match="text in x is longer than 1"):
        loading.enforce_max_lengths(df, {"x": 1}).collect()


def test_union_keeps_duplicates_across_feeds(pledges):
    single_row_df = pledges.filter("amount = 5")
    union_df = loading.union_sources(
        {
            "main": single_row_df,
            "strava": single_row_df.toDF("a", "b", "c"),
            "fitbit": single_row_df.limit(0),
        },
        "feed",
    )
    assert collect_sorted_rows(union_df) == [
        ("ann", 5, "RCM", "main"),
        ("ann", 5, "RCM", "strava"),
    ]
