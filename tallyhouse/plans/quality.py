"""Data quality reports on anomalous values and values that cleaning or encoding would lose."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.labels import label_to_id
from tallyhouse.functions.numbers import is_finite, sum_if
from tallyhouse.operators.columns import filled_rows, without_nulls
from tallyhouse.operators.conversions import get_error_columns
from tallyhouse.operators.loading import (
    exceeds_max_length,
    union_reports,
    union_sources,
)
from tallyhouse.operators.profiling import value_counts
from tallyhouse.operators.quantiles import (
    WEIGHT_COLUMN,
    build_ordered_histogram,
    with_median,
)
from tallyhouse.plans.cleaning import (
    RAW_ROW_COLUMN,
    find_hot_goal_keys,
    load_staging_tables,
    standardize,
    standardize_with_raw_row,
)
from tallyhouse.schema import lookups
from tallyhouse.schema.staging import (
    GOAL_KEY,
    STAGING_TABLES,
    STG_DATAPOINTS,
    STG_FITBIT,
    STG_GOALS,
    STG_PLEDGES,
    STG_STRAVA,
    get_entity_name,
    get_text_column_widths,
)
from tallyhouse.sources.exports import load_merged_exports, read_raw_export
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import TableStore

# Lookup-encoded columns, as (lookup, staging table, label column to report, column to look up).
LOOKUP_LABEL_COLUMNS = [
    (lookups.PREMIUM_PLANS, STG_GOALS, "premium_plan", "premium_plan"),
    (lookups.GOAL_TYPES, STG_GOALS, "goal_type", "goal_type"),
    (lookups.EVENTS, STG_PLEDGES, "event", "event"),
    (lookups.STRAVA_METRICS, STG_STRAVA, "metrics", "metrics"),
    (lookups.FITBIT_METRICS, STG_FITBIT, "metrics", "metrics"),
    (lookups.ACTIVITY_GROUPS, STG_STRAVA, "activity_type", "activity_group"),
]

# The median absolute deviation (MAD) of a standard normal distribution, used to scale deviations to robust z-scores.
MAD_SCALE_FACTOR = 0.6745


def check_staging_widths(spark: SparkSession, source: str) -> DataFrame:
    """Report columns whose raw strings exceed the staging width, with the violation count and maximum length.

    Spark stores strings of any length, but a database loaded from these tables would reject or truncate them.
    """
    exports = load_merged_exports(spark, source)

    def get_value_lengths(table: str) -> DataFrame:
        widths = get_text_column_widths(table, exports[table].schema)
        stack_args = ", ".join(
            f"'{column}', {width}, length({column})" for column, width in widths.items()
        )
        violations = exports[table].filter(exceeds_max_length(widths))
        return violations.selectExpr(
            f"stack({len(widths)}, {stack_args}) AS (column_name, allowed_width, length)"
        )

    return (
        union_reports(
            map_concurrently(spark, get_value_lengths, STAGING_TABLES), "table_name"
        )
        .filter("length > allowed_width")
        .groupBy("table_name", "column_name", "allowed_width")
        .agg(count("*").alias("overlong_rows"), F.max("length").alias("longest"))
    )


def unreadable_rows(table: str, raw: DataFrame) -> DataFrame:
    """Return raw rows with unparseable values. `unreadable` maps each failing column to its raw string."""
    flagged = standardize_with_raw_row(table, raw, "flag")
    error_columns = get_error_columns(flagged)
    error_map = map_from_arrays(
        lit(list(error_columns)), array(*error_columns.values())
    )
    return flagged.filter(coalesce(*error_columns.values()).isNotNull()).select(
        f"{RAW_ROW_COLUMN}.*",
        map_filter(error_map, lambda _, raw_value: raw_value.isNotNull()).alias(
            "unreadable"
        ),
    )


def report_unreadable_values(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the unparseable values that would fail a strict run, and copy their rows to `quarantine/unreadable`."""
    exports = load_merged_exports(spark, source)
    store = TableStore(spark, target)

    def quarantine_parse_errors(table: str) -> DataFrame:
        quarantined = store.write(
            f"quarantine/unreadable/{table}", unreadable_rows(table, exports[table])
        )
        return quarantined.select(
            explode("unreadable").alias("column_name", "raw_value")
        )

    parse_errors = union_reports(
        map_concurrently(spark, quarantine_parse_errors, STAGING_TABLES), "table_name"
    )
    return parse_errors.groupBy(*parse_errors.columns).agg(
        count("*").alias("row_count")
    )


def report_unmatched_labels(spark: SparkSession, source: str) -> DataFrame:
    """Report labels missing from their lookup. They are encoded as null, so foreign key checks don't catch them."""
    staging = load_staging_tables(spark, source)
    staging.load(STG_GOALS, STG_PLEDGES, STG_STRAVA, STG_FITBIT)
    unmatched = {
        lookup.name: without_nulls(staging[table], [label_column])
        .filter(label_to_id(lookup, lookup_column).isNull())
        .select(lower(label_column).alias("label"), "user_id")
        for lookup, table, label_column, lookup_column in LOOKUP_LABEL_COLUMNS
    }
    return (
        union_reports(unmatched, "lookup_name")
        .groupBy("lookup_name", "label")
        .agg(count("*").alias("row_count"), count_distinct("user_id").alias("users"))
    )


def profile_staging_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile each staging column: null count, exact distinct count and row count of its most frequent value.

    A large `top_count` indicates skew in a key column. In other columns it often indicates a placeholder that cleaning
    doesn't handle.
    """
    staging = load_staging_tables(spark, source)
    counts = union_reports(
        map_concurrently(spark, lambda table: value_counts(staging[table]), staging),
        "table_name",
    )
    is_not_null = ~col("is_null")
    column_stats = counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_if(col("is_null"), "rows").alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.max(when(is_not_null, col("rows"))).alias("top_count"),
    )
    table_column_pairs = [
        (table, column) for table, df in staging.items() for column in df.columns
    ]
    all_columns = create_literal_table(
        spark, table_column_pairs, "table_name string, column_name string"
    )
    return all_columns.join(column_stats, all_columns.columns, "left").fillna(0)


def audit_delivery_drift(
    spark: SparkSession, source: str, delivery: str | None = None
) -> DataFrame:
    """Compare each column's null rate after cleaning between a delivery and the existing data.

    An export format change shows up only as extra nulls, so run this before a merge. `z_score` is the difference
    between the two rates in standard errors; it is null if either side is empty or the column is always or never null.
    Optional columns also drift with the mix of goals: a delivery has fewer end dates because its goals are newer.
    """
    staging = load_staging_tables(spark, source)

    def count_nulls(table: str) -> DataFrame:
        delivered = standardize(
            table,
            read_raw_export(
                spark, delivery or source, f"next_{get_entity_name(table)}"
            ),
        )
        by_side = union_sources(
            {"stored": staging[table], "delivered": delivered}, "side"
        ).groupBy("side")
        null_counts = [
            count_if(isnull(column)).alias(column) for column in delivered.columns
        ]
        return by_side.agg(count("*").alias("rows"), *null_counts).unpivot(
            ["side", "rows"], None, "column_name", "nulls"
        )

    counts = (
        union_reports(
            map_concurrently(spark, count_nulls, [STG_GOALS, STG_DATAPOINTS]),
            "table_name",
        )
        .groupBy("table_name", "column_name")
        .pivot("side", ["stored", "delivered"])
        .agg(F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"))
        .fillna(0)
    )
    null_rate_diff = expr(
        "try_divide(delivered_nulls, delivered_rows) - try_divide(stored_nulls, stored_rows)"
    )
    pooled_rate = expr(
        "(stored_nulls + delivered_nulls) / (stored_rows + delivered_rows)"
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * expr("try_divide(1, stored_rows) + try_divide(1, delivered_rows)")
    )
    return counts.withColumn("z_score", try_divide(null_rate_diff, sqrt(variance)))


def report_value_outliers(
    spark: SparkSession, source: str, max_score: float = 3.5, min_entries: int = 10
) -> DataFrame:
    """Find goals with likely data entry errors: values whose robust z-score within the goal exceeds `max_score`.

    The median and MAD are both exact. Goals whose values are mostly identical have a MAD of zero and are excluded.
    """
    staged = load_staging_tables(spark, source)[STG_DATAPOINTS]
    entries = filled_rows(staged, GOAL_KEY).filter(is_finite("value"))
    histogram = with_median(
        build_ordered_histogram(entries, GOAL_KEY, "value", find_hot_goal_keys(staged)),
        "median_value",
    )
    deviations = histogram.with_columns(
        distance=F.abs(col("value") - col("median_value"))
    ).reorder(["distance"])
    is_outlier = MAD_SCALE_FACTOR * col("distance") > max_score * col(
        "median_deviation"
    )
    return (
        with_median(deviations, "median_deviation")
        .rows()
        .groupBy(*GOAL_KEY)
        .agg(
            F.sum(WEIGHT_COLUMN).alias("entries"),
            F.max("median_value").alias("median_value"),
            F.max("median_deviation").alias("median_deviation"),
            sum_if(is_outlier, WEIGHT_COLUMN).alias("outliers"),
            F.max("distance").alias("largest_distance"),
        )
        .filter(col("entries") >= min_entries)
        .filter("median_deviation > 0 AND outliers > 0")
    )
