"""Cluster similar goal names and mine frequent itemsets of integrations."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    try_divide,
)

from tallyhouse.operators.columns import without_nulls
from tallyhouse.operators.dimensions import lookup_encode
from tallyhouse.operators.linking import connected_components, find_single_edit_links
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import semi_join, skew_join
from tallyhouse.plans.model import integration_rows
from tallyhouse.reports.facts import FactTables
from tallyhouse.schema.staging import STG_GOALS
from tallyhouse.sources.scratch import materialize


def cluster_goal_names(
    spark: SparkSession, source: str, min_length: int = 5
) -> DataFrame:
    """Cluster goal names transitively linked by single edits, labeling each cluster with its most frequent name.

    Names shorter than `min_length` remain singletons, since one edit turns a short word into a different word.
    """
    name_counts = (
        FactTables(spark, source)
        .goal_keys.groupBy(lower("goal_id").alias("name"))
        .agg(count("*").alias("goals"))
    )
    names = materialize(name_counts.withColumn("node", monotonically_increasing_id()))
    components = connected_components(
        find_single_edit_links(
            names.filter(length("name") >= min_length), "node", "name"
        )
    )
    assignments = names.join(components, "node", "left")
    members = prepare_for_reuse(
        assignments.select(
            "name", "goals", coalesce("component", "node").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min(struct(-col("goals"), "name"))["name"].alias("family"),
        count("*").alias("family_names"),
        F.sum("goals").alias("family_goals"),
    )
    return skew_join(members, clusters, ["component"]).drop("component")


def find_frequent_integration_sets(
    spark: SparkSession, source: str, min_percent: float = 1, min_users: int = 3
) -> DataFrame:
    """Find frequent integration sets with FP-Growth, measuring support among users with at least one integration.

    Infrequent integrations can't appear in a frequent itemset, so they are filtered out first to keep baskets small.
    """
    facts = FactTables(spark, source)
    autodata_goals = without_nulls(facts.goals, ["autodata_source"]).select(
        "user_id", "autodata_source"
    )
    encoded = lookup_encode(
        autodata_goals,
        "autodata_source",
        integration_rows(facts.staging[STG_GOALS]),
        "name",
        "item",
    )
    user_items = materialize(encoded.distinct())
    num_users = user_items.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(num_users * min_percent / 100))

    frequent_items = prepare_for_reuse(
        user_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    by_user = semi_join(user_items, frequent_items, ["item"]).groupBy("user_id")
    baskets = materialize(
        by_user.agg(collect_list("item").alias("items")).drop("user_id")
    )
    # Subtract 0.5 so that floating-point error can't shift the count threshold.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    return (
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.select(
            array_join(sort_array("items").cast("array<string>"), ",").alias(
                "integration_ids"
            ),
            size("items").alias("set_size"),
            col("freq").alias("users"),
            try_divide("freq", lit(num_users)).alias("support"),
        )
    )
