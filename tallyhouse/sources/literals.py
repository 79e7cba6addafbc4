"""Small DataFrames built from literals: lookups, calendars and run summaries."""

import json
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, from_json, inline, lit, sequence
from pyspark.sql.types import ArrayType, StructType


def _select_from_single_row(spark: SparkSession, generator_expr: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(generator_expr)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Embed a few rows as a literal in the query plan. Unlike `createDataFrame`, this needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return _select_from_single_row(
        spark,
        inline(from_json(lit(records_json), ArrayType(schema), {"mode": "FAILFAST"})),
    )


def seed_dimension(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a static lookup table from `rows`, prepending a sequential `id` that starts at 1."""
    return create_literal_table(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows, start=1)],
        f"id int, {schema}",
    )


def build_calendar(spark: SparkSession, year: int, unit: str) -> DataFrame:
    """Return one row per `day` or `month` of a year, in a date column named after `unit`."""
    dates = sequence(
        lit(date(year, 1, 1)), lit(date(year, 12, 31)), expr(f"INTERVAL 1 {unit}")
    )
    return _select_from_single_row(spark, explode(dates).alias(unit))
