"""Read-only queries and checks on the model.

Given a built warehouse, these jobs read its tables, including any merged deliveries. Given raw exports, they preview
what a build would produce.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, length, lit, lower

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.labels import status_label
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.loading import union_reports
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.cleaning import load_staging_tables
from tallyhouse.plans.current import load_model_tables
from tallyhouse.plans.validation import (
    KeyCheckResult,
    check_keys,
    build_key_violation_report,
)
from tallyhouse.schema.keys import ALL_KEYS, CHILD_TABLES, FOREIGN_KEYS, PRIMARY_KEYS
from tallyhouse.schema.staging import MAX_LABEL_WIDTH, STG_GOALS
from tallyhouse.sources.tables import TableStore, LazyTables


class MovedColumn(NamedTuple):
    """A staging `column` normalized into the `label` column of the last table on the foreign key path `via`."""

    table: str
    column: str
    via: tuple[str, ...]
    label: str


MOVED_COLUMNS = [
    MovedColumn("goals", "has_credit_card", ("users",), "has_credit_card"),
    MovedColumn("goals", "premium_plan", ("users", "premium_plans"), "type"),
    MovedColumn("goals", "completion_status", ("completion_status",), "type"),
    MovedColumn("goals", "goal_type", ("goal_types",), "name"),
    MovedColumn("goals", "autodata_source", ("autodata_integrations",), "name"),
    MovedColumn("goals", "data_source", ("data_sources",), "name"),
    MovedColumn("pledges", "event", ("events",), "type"),
    MovedColumn("strava_autodata", "metrics", ("strava_metrics",), "type"),
    MovedColumn("strava_autodata", "activity_type", ("activities",), "type"),
    MovedColumn(
        "strava_autodata", "activity_group", ("activities", "activity_groups"), "name"
    ),
    MovedColumn("fitbit_autodata", "metrics", ("fitbit_metrics",), "type"),
]

# Label column of each lookup table that is derived from the data.
DERIVED_LOOKUP_COLUMNS = {"autodata_integrations": "name", "activities": "type"}


def query_warehouse(
    spark: SparkSession, source: str, sql: str = "SHOW VIEWS"
) -> DataFrame:
    """Run Spark SQL on a built warehouse, registering each staging and model table as a temp view of the same name."""
    warehouse = TableStore(spark, source)
    if not (warehouse.has("staging") or warehouse.has("model")):
        raise FileNotFoundError(f"no warehouse in {source}")
    staging = load_staging_tables(spark, source)
    for folder, tables in (
        ("staging", staging),
        ("model", load_model_tables(warehouse, staging)),
    ):
        stored_names = [name for name in tables if warehouse.has(f"{folder}/{name}")]
        for name, df in map_concurrently(
            spark, tables.__getitem__, stored_names
        ).items():
            df.createOrReplaceTempView(name)
    return spark.sql(sql)


def check_model_keys(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Count the rows that violate each of the model's 38 key constraints. With `strict`, any violation is an error.

    A child table that isn't built yet would get ids 1 to n, so its primary key check is skipped to avoid a sort.
    """
    warehouse = TableStore(spark, source)
    model = load_model_tables(
        warehouse,
        load_staging_tables(spark, source, reread=[STG_GOALS]),
        with_ids=False,
    )
    model.load()
    skipped_keys = {
        PRIMARY_KEYS[table]
        for table in CHILD_TABLES
        if "id" not in model[table].columns
    }
    result = check_keys(
        spark, model, [key for key in ALL_KEYS if key not in skipped_keys], strict
    )
    return build_key_violation_report(
        spark,
        KeyCheckResult(
            dict.fromkeys(ALL_KEYS, 0) | result.violations, result.row_counts
        ),
    )


def check_model_widths(spark: SparkSession, source: str) -> DataFrame:
    """List integration and activity labels that exceed the model's length limit, with their referencing row counts.

    The model allows 50 characters. Values that fit staging can still fail here: staging allows 255 for integration
    names, and snake_case lengthens activity types. A default build keeps such labels untruncated; a strict build fails.
    """
    model = load_model_tables(
        TableStore(spark, source), load_staging_tables(spark, source), with_ids=False
    )

    def find_overlong_labels(lookup: str) -> DataFrame:
        (foreign_key,) = (key for key in FOREIGN_KEYS if key.parent == lookup)
        label_column = DERIVED_LOOKUP_COLUMNS[lookup]
        labels_df = (
            model[lookup]
            .select("id", label_column, length(label_column))
            .toDF("id", "label", "label_length")
        )
        reference_counts_df = (
            model[foreign_key.table]
            .groupBy(*foreign_key.columns)
            .count()
            .toDF("id", "referring_rows")
        )
        return labels_df.filter(col("label_length") > MAX_LABEL_WIDTH).join(
            reference_counts_df, "id", "left"
        )

    return union_reports(
        map_concurrently(spark, find_overlong_labels, DERIVED_LOOKUP_COLUMNS),
        "table_name",
    ).fillna({"referring_rows": 0})


def _count_reconstructed_values(model: LazyTables, mapping: MovedColumn) -> DataFrame:
    """Reconstruct a staging column by joining along its foreign keys, and return `rows` counts by user and `value`."""
    fk_columns = {(key.table, key.parent): key.columns[0] for key in FOREIGN_KEYS}
    first_fk, *remaining_fks = (
        fk_columns[table_pair]
        for table_pair in zip([mapping.table, *mapping.via], mapping.via, strict=False)
    )
    counts_df = (
        model[mapping.table]
        .groupBy("user_id", col(first_fk).alias("value"))
        .agg(count("*").alias("rows"))
    )
    for parent, parent_column in zip(
        mapping.via, [*remaining_fks, mapping.label], strict=True
    ):
        joined_df = skew_join(
            counts_df,
            model[parent].select("id", parent_column).toDF("value", "found"),
            ["value"],
            "left",
        )
        counts_df = joined_df.selectExpr("user_id", "found AS value", "rows")
    return counts_df


def _count_lost_column_values(
    staging: LazyTables, model: LazyTables, mapping: MovedColumn
) -> DataFrame:
    """Return one row with the staging `row_count` and the number of values with no reconstructed match for their user."""
    original_value = (
        status_label(mapping.column)
        if mapping.column == "completion_status"
        else col(mapping.column)
    )
    staging_df = staging[f"stg_{mapping.table}"].select(
        "user_id", original_value.cast("string"), lit(1)
    )
    combined_df = (
        _count_reconstructed_values(model, mapping)
        .selectExpr("user_id", "string(value) AS value", "-rows AS rows")
        .union(staging_df)
    )
    agg_exprs = expr("count_if(rows > 0) AS rows"), F.sum("rows").alias("excess")
    diff_df = combined_df.groupBy("user_id", lower("value")).agg(*agg_exprs)
    return diff_df.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(greatest("excess", lit(0))).alias("lost_values"),
    )


def count_lost_values(
    staging: LazyTables,
    model: LazyTables,
    columns: Sequence[MovedColumn] = MOVED_COLUMNS,
) -> DataFrame:
    """Count the values lost in normalization for each column, as reported by `audit_normalization_loss`."""
    counts_by_column = map_concurrently(
        staging.spark,
        lambda mapping: _count_lost_column_values(staging, model, mapping),
        columns,
    )
    return union_reports(
        {
            f"stg_{mapping.table}.{mapping.column}": df
            for mapping, df in counts_by_column.items()
        },
        "column_name",
    )


def audit_normalization_loss(spark: SparkSession, source: str) -> DataFrame:
    """Denormalize the model's tables and count the staging values that can't be reconstructed, ignoring case.

    Values are lost when a label is missing from its lookup table, when a user's goal rows conflict and only one value
    is kept, or when a stored id or lookup table is corrupt.
    """
    staging = load_staging_tables(spark, source)
    return count_lost_values(
        staging, load_model_tables(TableStore(spark, source), staging, with_ids=False)
    )
