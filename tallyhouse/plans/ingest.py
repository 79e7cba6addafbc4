"""Ingest CSV exports into the Parquet format that all other jobs read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, length

from tallyhouse.concurrency import map_concurrently
from tallyhouse.errors import SchemaError
from tallyhouse.functions.numbers import sum_or_zero, sum_if
from tallyhouse.operators.loading import union_reports
from tallyhouse.operators.profiling import value_counts
from tallyhouse.schema.exports import EXPORT_SCHEMAS
from tallyhouse.sources.delimited import (
    MALFORMED_RECORD_COLUMN,
    detect_line_separator,
    read_csv,
)
from tallyhouse.sources.exports import get_export_path
from tallyhouse.sources.files import join_path, list_folder
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import TableStore, pending_folder


def _profile_text_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    text_columns = {
        name: [column for column, dtype in df.dtypes if dtype == "string"]
        for name, df in tables.items()
    }
    counts_by_table = map_concurrently(
        spark,
        lambda name: value_counts(tables[name], text_columns[name], length=length),
        tables,
    )
    profile_df = (
        union_reports(counts_by_table, "table_name")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(col("is_null"), "rows").alias("null_count"),
            sum_if(col("length") == 0, "rows").alias("blank_count"),
            count("length").alias("distinct_count"),
            sum_or_zero(col("length") * col("rows")).alias("total_chars"),
        )
    )
    columns = [(name, column) for name in tables for column in text_columns[name]]
    columns_df = create_literal_table(
        spark, columns, "table_name string, column_name string"
    )
    return columns_df.join(profile_df, columns_df.columns, "left").fillna(0)


def ingest_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Ingest each `<export>.csv` file or directory in `source`, and profile text columns for upstream reconciliation.

    The Parquet exports are written to `target`. Records with the wrong field count or an unparseable number go to
    `quarantine/malformed`. With `strict`, they raise an error instead and their table isn't written.

    Fields may contain line breaks, so each file is read by a single task and large exports should be delivered as
    multiple files. If there are no multiline fields, set `single_line` to let Spark split large files.
    """
    store = TableStore(spark, target)
    source_files = list_folder(spark, source)
    export_names = [name for name in EXPORT_SCHEMAS if f"{name}.csv" in source_files]
    if not export_names:
        raise FileNotFoundError(f"no CSV exports in {source}")

    def ingest_export(name: str) -> DataFrame:
        schema = EXPORT_SCHEMAS[name]
        output_path = get_export_path(store.location, name)
        csv_path = join_path(source, f"{name}.csv")
        raw_df = read_csv(
            spark,
            csv_path,
            schema,
            detect_line_separator(spark, csv_path),
            multi_line=not single_line,
        )
        with pending_folder(spark, output_path) as pending_path:
            observation = Observation()
            observed_df = raw_df.observe(
                observation, count(MALFORMED_RECORD_COLUMN).alias("malformed")
            )
            observed_df.filter(isnull(MALFORMED_RECORD_COLUMN)).drop(
                MALFORMED_RECORD_COLUMN
            ).write.parquet(pending_path)
            if observation.get["malformed"] and strict:
                raise SchemaError(
                    f"{name}.csv has {observation.get['malformed']} malformed records"
                )
            if observation.get["malformed"]:
                store.ensure(
                    f"quarantine/malformed/{name}",
                    lambda: raw_df.filter(isnotnull(MALFORMED_RECORD_COLUMN)),
                )
        return spark.read.schema(schema).parquet(output_path)

    return _profile_text_columns(
        spark, map_concurrently(spark, ingest_export, export_names)
    )
