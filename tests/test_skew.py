"""Tests that joins, windows and medians stay correct and balanced when one key holds a third of the rows."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators import ordered, quantiles, skew
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.skew import HotKeys
from tests.support import (
    assert_same_rows,
    get_partition_sizes,
    get_physical_plan,
    table,
)


def _create_skewed_df(spark, num_rows=30_000):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id AS time"
    )


def _generate_time_series(seed: int) -> list[tuple]:
    """Generate (key, time, value) rows with unique times. The hot key has a long run of null values."""
    rng = random.Random(seed)
    keys = ["hot"] * 4 + [None, "", *"abcdef"]
    values = [
        None if 80 < time < 220 else rng.choice([None, -2, 0, 7]) for time in range(300)
    ]
    return [(rng.choice(keys), time, value) for time, value in enumerate(values)]


def _groups(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


@pytest.mark.parametrize("rows", [30_000, 3_000_000])
def test_detects_only_the_hot_key(spark, at_scale, rows):
    hot_keys = HotKeys.find(_create_skewed_df(spark, rows), ["key"])
    assert _create_skewed_df(spark).filter(hot_keys.is_hot()).select(
        "key"
    ).distinct().collect() == [(-1,)]


def test_detects_hot_key_after_join(spark, at_scale):
    joined_df = _create_skewed_df(spark).join(
        spark.range(100_000).selectExpr("id AS time"), "time"
    )
    assert len(HotKeys.find(joined_df, ["key"]).pieces_by_hash) == 1


def test_small_or_uniform_table_has_no_hot_keys(spark):
    assert not HotKeys.find(_create_skewed_df(spark), ["key"])
    assert not HotKeys.find(
        _create_skewed_df(spark, 1_000_000).filter("key >= 0"), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, either_scale, how):
    fact_df = table(
        spark, "key string, time int, value int", _generate_time_series(0) * 2
    )
    dim_df = table(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    assert_same_rows(
        skew.skew_join(fact_df, dim_df, ["key"], how), fact_df.join(dim_df, "key", how)
    )


def test_skew_join_balances_partitions_without_broadcasting_large_dimension(
    spark, at_scale
):
    dim_df = spark.range(-1, 1000).selectExpr("id AS key").groupBy("key").count()
    joined_df = skew.skew_join(_create_skewed_df(spark), dim_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        sum(get_partition_sizes(joined_df)) == 30_000
        and max(get_partition_sizes(joined_df)) < 6_000
    )


def test_salted_join_and_ordered_scan_are_deterministic_after_shuffle_file_loss(
    spark, at_scale
):
    joined_df = skew.skew_join(
        _create_skewed_df(spark), spark.range(-1, 500).selectExpr("id AS key"), ["key"]
    )
    hot_keys = HotKeys.find(_create_skewed_df(spark), ["key"])
    ranked_df = (
        OrderedGroups.of(joined_df, ["key"], ["time"], hot_keys)
        .scan(rank=ordered.sum_preceding(lit(1)))
        .rows()
    )
    expected = ranked_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(ranked_df, expected)


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="can't be spread"):
        skew.skew_join(
            _create_skewed_df(spark), _create_skewed_df(spark), ["key"], "full"
        )


def test_anti_and_semi_joins_do_not_match_null_keys(spark, either_scale):
    df = table(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    delete_keys_df = table(spark, "key string", [("a",), ("a",), (None,)])
    assert_same_rows(skew.anti_join(df, delete_keys_df, ["key"]), [("b",), (None,)])
    assert_same_rows(skew.semi_join(df, delete_keys_df, ["key"]), [("a",), ("a",)])


def test_ordered_scans_match_reference_implementation(spark, either_scale):
    rows = _generate_time_series(1)
    value_col = col("value")
    scanned_groups = OrderedGroups.of(
        table(spark, "key string, time int, value int", rows), ["key"], ["time"]
    ).scan(
        earlier=ordered.sum_preceding(value_col),
        others=ordered.sum_excluding_current(col("time")),
        greatest=ordered.group_max(value_col),
        last=ordered.last_before(value_col),
        next=ordered.first_after(value_col),
    )
    expected = []
    for key, group in _groups(rows).items():
        for time, current_value in group:
            preceding = [
                value
                for other_time, value in group
                if other_time < time and value is not None
            ]
            following = [
                value
                for other_time, value in group
                if other_time > time and value is not None
            ]
            max_value = max(
                (value for _, value in group if value is not None), default=None
            )
            other_times_sum = sum(other_time for other_time, _ in group) - time
            neighbors = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            expected.append(
                (
                    key,
                    time,
                    current_value,
                    sum(preceding),
                    other_times_sum,
                    max_value,
                    *neighbors,
                )
            )
    assert_same_rows(scanned_groups.rows(), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_group_is_split_across_partitions(spark, at_scale, keys):
    ranked_df = (
        OrderedGroups.of(_create_skewed_df(spark), keys, ["time"])
        .scan(rank=ordered.sum_preceding(lit(1)))
        .rows()
    )
    partition_sizes = get_partition_sizes(ranked_df.filter("key = -1 AND rank >= 0"))
    assert sum(partition_sizes) == 10_000 and len(partition_sizes) > 2


@pytest.mark.parametrize("direction", ["before", "after"])
def test_asof_join_returns_nearest_value_including_exact_matches(
    spark, either_scale, direction
):
    history = _generate_time_series(2)
    rows = [(key, time) for key, time, _ in _generate_time_series(3)] * 2
    joined_df = asof_join(
        table(spark, "key string, time int", rows),
        table(spark, "key string, time int, value int", history),
        ["key"],
        "time",
        "value",
        **{direction: "found"},
    )

    def find_nearest_value(key, time):
        sign = 1 if direction == "after" else -1
        candidates = [
            (history_time, value)
            for history_key, history_time, value in history
            if history_key == key and None not in (key, value)
        ]
        value_by_distance = {
            sign * (history_time - time): value for history_time, value in candidates
        }
        return value_by_distance.get(
            min(
                (distance for distance in value_by_distance if distance >= 0),
                default=None,
            )
        )

    assert_same_rows(
        joined_df, [(key, time, find_nearest_value(key, time)) for key, time in rows]
    )


def test_medians_and_percentiles_are_exact(spark, either_scale):
    rows = [(key, time * time % 37) for key, time, _ in _generate_time_series(4)] + [
        ("single", 5)
    ]
    histogram_df = quantiles.build_histogram(
        table(spark, "key string, value int", rows), ["key"], "value"
    )
    ranked_df = quantiles.rank_values(histogram_df, ["key"], "value")
    expected = []
    for key, group in _groups(rows).items():
        values = sorted(value for (value,) in group)
        p90 = min(
            value
            for value in values
            if 10 * sum(other <= value for other in values) >= 9 * len(values)
        )
        expected.append((key, float(statistics.median(values)), p90))
    result_df = ranked_df.groupBy("key").agg(
        quantiles.median_agg("value"), quantiles.percentile_agg("value", 90)
    )
    assert_same_rows(result_df, expected)
