"""Standardize flags, labels and sentinel values. Every transformation preserves all rows and the column order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_replace, when

from tallyhouse.functions.labels import translate_label


def parse_flags(
    df: DataFrame, columns: Sequence[str], true_token: str = "TRUE"
) -> DataFrame:
    """Parse flags as booleans: `true_token` (case-insensitive) is true; anything else, even null or `yes`, is false."""
    return df.withColumns(
        {column: lower(column).eqNullSafe(true_token.lower()) for column in columns}
    )


def encode_enum(
    df: DataFrame, column: str, codes: Mapping[str, int], default: int
) -> DataFrame:
    """Encode labels as integer codes. Null and unmapped labels get `default`."""
    return df.withColumn(column, coalesce(translate_label(column, codes), lit(default)))


def shift_code(df: DataFrame, column: str, by: int) -> DataFrame:
    """Add an offset to a code column, e.g. to convert 0-based codes to 1-based ids."""
    return df.withColumn(column, col(column) + by)


def sentinel_to_null(
    df: DataFrame, tokens_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each column's sentinel values with null. Matching is exact, so `-` doesn't match `-1.5`."""
    return df.withColumns(
        {
            column: when(~col(column).isin(*tokens), col(column))
            for column, tokens in tokens_by_column.items()
        }
    )


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return sentinel_to_null(df, {column: [""] for column in columns})


def recode_values(
    df: DataFrame, column: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace the labels listed in `replacements`, leaving other values unchanged."""
    return df.withColumn(
        column, coalesce(translate_label(column, replacements), column)
    )


def classify_values(
    df: DataFrame, column: str, groups: Mapping[str, Sequence[str]], output: str
) -> DataFrame:
    """Add an `output` column with the group that each label belongs to, or null if there is none."""
    group_by_label = {
        label: group for group, labels in groups.items() for label in labels
    }
    return df.withColumn(output, translate_label(column, group_by_label))


def camel_to_snake(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert values to snake case (`VirtualRide` -> `virtual_ride`). Consecutive capitals aren't split (`ebike_ride`)."""
    return df.withColumns(
        {
            column: lower(regexp_replace(column, "(?<=[a-z])(?=[A-Z])", "_"))
            for column in columns
        }
    )
