"""Low-cost approximate aggregations over datapoints, the largest table, with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    substring_index,
    try_divide,
    xxhash64,
)

from tallyhouse.functions.numbers import is_finite
from tallyhouse.functions.times import to_utc_date
from tallyhouse.operators.skew import skew_join
from tallyhouse.reports.facts import FactTables, goal_type
from tallyhouse.schema.staging import GOAL_KEY, STG_DATAPOINTS, STG_GOALS
from tallyhouse.sources.tables import TableStore

# 2^14 HyperLogLog registers: at most 16 kB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

PERCENTILES = [1, 25, 50, 75, 99]
# The reciprocal of the relative error in a percentile's rank.
QUANTILE_ACCURACY = 2_000


def approx_active_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate monthly, yearly and all-time active users per feed by merging persisted daily HyperLogLog sketches.

    The sketches in `sketches/daily_users` can be rolled up to any other period without rescanning the entries.
    """
    # Hash the user id because HLL sketches ignore empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("user_id"), HLL_LG_CONFIG_K)
    daily_sketches = (
        FactTables(spark, source)
        .entries_with("user_id", "logged_at")
        .groupBy("data_source", to_utc_date("logged_at").alias("day"))
        .agg(count("*").alias("entries"), sketch.alias("users"))
    )
    stored_sketches = TableStore(spark, target).write(
        "sketches/daily_users", daily_sketches
    )

    day_str = col("day").cast("string")
    all_label = lit("all")
    periods = array(
        substring_index(day_str, "-", 2), substring_index(day_str, "-", 1), all_label
    )
    return (
        stored_sketches.withColumn(
            "data_source", explode(array("data_source", all_label))
        )
        .withColumn("period", explode(periods))
        .groupBy("data_source", "period")
        .agg(
            F.sum("entries").alias("entries"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate five percentiles of entry values per goal type, with a relative rank error of at most 0.05%."""
    facts = FactTables(spark, source, STG_GOALS, STG_DATAPOINTS)
    values = facts.entries.filter(is_finite("value")).select(*GOAL_KEY, "value")
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        skew_join(values, facts.goals.select(*GOAL_KEY, goal_type()), GOAL_KEY)
        .groupBy("goal_type")
        .agg(
            count("*").alias("entries"),
            map_from_arrays(lit(PERCENTILES), estimates).alias("estimates"),
        )
        .select(
            "goal_type",
            "entries",
            explode("estimates").alias("percentile", "approx_value"),
        )
        .select("goal_type", "percentile", "entries", "approx_value")
    )


def approx_heavy_loggers(
    spark: SparkSession, source: str, min_share: float = 0.001
) -> DataFrame:
    """List the heavy hitters: users, often scripts, who log at least `min_share` of all datapoints.

    Despite the name, the counts are exact. Partial aggregation before the shuffle costs no more than a sketch
    would, and avoids merging all sketches in a single task.
    """
    entries = FactTables(spark, source).entries_with("user_id")
    total_entries = entries.count()
    entries_per_user = entries.groupBy("user_id").agg(
        count("*").alias("approx_entries")
    )
    heavy_hitters = entries_per_user.filter(
        try_divide("approx_entries", lit(total_entries)) >= min_share
    )
    return heavy_hitters.withColumn("total_entries", lit(total_entries).cast("bigint"))
