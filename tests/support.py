"""Test helpers for comparing results and forcing large-scale code paths."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.crosscheck import get_crosscheck_sql
from tallyhouse.schema.exports import EXPORT_SCHEMAS
from tallyhouse.sources.versioned import VersionedTable

# Disable broadcast joins and small-table shortcuts, and split any key with more rows than an average task.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.tallyhouse.tinyTableBytes": "0",
    "spark.tallyhouse.minHotKeyRows": "2",
}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
}


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a multi-partition DataFrame from rows and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).repartition(num_partitions)


def assert_transforms_values(
    spark: SparkSession, transform: Callable[[DataFrame], DataFrame], expected: Mapping
) -> None:
    """Assert that a transform maps each input string in column `x` to its expected value."""
    input_df = table(
        spark, "given string, x string", [(text, text) for text in expected]
    )
    assert dict(transform(input_df).select("given", "x").collect()) == expected


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        row["count"]
        for row in df.select(spark_partition_id().alias("id"))
        .groupBy("id")
        .count()
        .collect()
    ]


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _collect_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return list(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted deterministically by value."""
    return sorted(_collect_tuples(rows), key=_sort_key)


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two tables have the same rows in any order, including duplicates, within floating-point tolerance."""
    actual = _collect_tuples(actual)
    expected = _collect_tuples(expected)
    if Counter(actual) == Counter(expected):
        return
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=False
    ):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            pytest.fail(
                f"found {actual_row}\nwanted {expected_row}\n({len(actual)} rows found, {len(expected)} wanted)"
            )
    assert len(actual) == len(expected)


def query_exports(source: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB, with a view for each referenced export in the source directory."""
    connection = duckdb.connect(config={"threads": 1})
    for path in Path(source).glob("*.parquet"):
        if path.stem in EXPORT_SCHEMAS and path.stem in sql:
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(sql)


def get_expected_rows(job: Callable, source: Path | str) -> list[Row]:
    """Return a job's expected rows by running its cross-check SQL."""
    relation = query_exports(source, get_crosscheck_sql(job))
    row_factory = Row(*relation.columns)
    return [row_factory(*row) for row in relation.fetchall()]


def assert_matches_sql(result_df: DataFrame, source: Path | str, sql: str) -> None:
    """Check a result's column names, types and rows against a SQL statement over the same exports."""
    expected = query_exports(source, sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ]
    assert actual_schema == list(
        zip(expected.columns, map(str, expected.types), strict=True)
    )
    assert_same_rows(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def periods_read() -> Iterator[set[str]]:
    """Record the period partitions that pruned reads of versioned tables would scan within the block."""
    periods = set()
    original_read = VersionedTable.read

    def spy_read(
        versioned_table: VersionedTable, requested_periods: set[str] | None = None
    ) -> DataFrame:
        df = original_read(versioned_table, requested_periods)
        if requested_periods is not None:
            periods.update(
                Path(file).parent.name.partition("=")[2] for file in df.inputFiles()
            )
        return df

    with patch.object(VersionedTable, "read", spy_read):
        yield periods


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
