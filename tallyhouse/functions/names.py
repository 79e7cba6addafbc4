"""Helpers for referencing columns by name."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. Column expressions are returned unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(column: str) -> str:
    """Return the column name as a backtick-quoted SQL identifier."""
    return "`" + column.replace("`", "``") + "`"
