"""Schema changes and row filters. Unlike Spark's `drop` and `withColumnRenamed`, these fail on unknown columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from tallyhouse.errors import SchemaError
from tallyhouse.functions.names import quoted

_STORED_METADATA_KEY = "stored"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `SchemaError` if any of the columns is missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise SchemaError(f"missing columns {missing}; the table has {df.columns}")


def _require_unique_names(names: Sequence[str]) -> None:
    if len(set(names)) < len(names):
        raise SchemaError(f"a column name would occur twice in {names}")


def project_columns(df: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Select and alias columns. `sources` maps each output name to its source column."""
    require_columns(df, sources.values())
    return df.selectExpr(
        *(f"{quoted(source)} AS {quoted(name)}" for name, source in sources.items())
    )


def add_constant(
    df: DataFrame, name: str, value: object, dtype: DataType | str
) -> DataFrame:
    """Append a column containing a literal value or a typed null."""
    _require_unique_names([*df.columns, name])
    return df.withColumn(name, lit(value).cast(dtype))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep the rows for which the predicate is true; null counts as false."""
    return df.filter(predicate)


def without_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to Parquet and keeps NaN."""
    return filter_rows(
        df, " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


def mark_as_stored(df: DataFrame) -> DataFrame:
    """Mark columns just read from storage as needing no parsing. Derived columns don't inherit this metadata."""
    return df.select(
        *(
            col(quoted(name)).alias(name, metadata={_STORED_METADATA_KEY: True})
            for name in df.columns
        )
    )


def get_parsed_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of `columns` that may require parsing: non-string columns not marked by `mark_as_stored`."""
    typed_fields = (
        field
        for field in df.schema
        if field.name in columns and field.dataType.typeName() != "string"
    )
    return [
        field.name
        for field in typed_fields
        if _STORED_METADATA_KEY not in field.metadata
    ]


def filled_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows like `without_nulls`, but avoid re-evaluating columns that were parsed from strings.

    Catalyst pushes filters, including those inferred from joins, below the projection, which parses every value twice.
    It can't push them below a generator, so parsed columns go through a single-row generator as a pushdown barrier.
    Stored columns bypass it, so their filters are still pushed down to the scan.
    """
    parsed_columns = get_parsed_columns(df, columns)
    if not parsed_columns:
        return without_nulls(df, columns)
    other_columns = [quoted(name) for name in df.columns if name not in parsed_columns]
    parsed_df = df.selectExpr(
        *other_columns,
        f"inline(array(struct({', '.join(map(quoted, parsed_columns))})))",
    )
    return without_nulls(parsed_df, columns).selectExpr(*map(quoted, df.columns))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order."""
    require_columns(df, new_names)
    names = [new_names.get(column, column) for column in df.columns]
    _require_unique_names(names)
    return df.toDF(*names)


def change_column(
    df: DataFrame, old_name: str, new_name: str, dtype: DataType | str
) -> DataFrame:
    """Rename and cast a column, preserving its position."""
    return rename_columns(df, {old_name: new_name}).withColumn(
        new_name, col(new_name).cast(dtype)
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns."""
    require_columns(df, columns)
    return df.drop(*columns)


def move_column(df: DataFrame, column: str, after: str | None = None) -> DataFrame:
    """Move a column to follow `after`, or to the first position by default."""
    require_columns(df, [column, after or column])
    names = [name for name in df.columns if name != column]
    names.insert(names.index(after) + 1 if after else 0, column)
    return df.select(*names)
