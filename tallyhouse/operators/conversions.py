"""Convert string columns to typed values.

A value is malformed if it isn't null, isn't one of its column's null placeholders, and can't be converted. `on_error`
controls how malformed values are handled:

- `fail` fails the job, reporting the column name and raw value;
- `null` returns null;
- `flag` returns null and stores the raw value in an error column (see `get_error_columns`).
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DataType

from tallyhouse.functions import parsing

OnError = Literal["fail", "null", "flag"]

MONEY_TYPE = "decimal(10,2)"

_ERROR_COLUMN_PREFIX = "_unreadable_"


def convert_columns(
    df: DataFrame,
    columns: Sequence[str],
    parser: Callable[[str], Column],
    placeholders: Sequence[str] = (),
    on_error: OnError = "fail",
) -> DataFrame:
    """Replace columns with their parsed values. `parser` must return null for malformed input."""
    outputs = {}
    for column in columns:
        raw = col(column)
        parsed = parser(column)
        if placeholders:
            has_value = ~raw.isin(*placeholders)
            raw = when(has_value, raw)
            parsed = when(has_value, parsed)
        if on_error == "fail":
            message = concat(lit(f"unreadable value in {column}: "), col(column))
            parsed = coalesce(parsed, when(raw.isNotNull(), raise_error(message)))
        elif on_error == "flag":
            outputs[_ERROR_COLUMN_PREFIX + column] = when(parsed.isNull(), raw)
        elif on_error != "null":
            raise ValueError(
                f"on_error must be 'fail', 'null' or 'flag', not {on_error!r}"
            )
        outputs[column] = parsed
    return df.withColumns(outputs) if outputs else df


def get_error_columns(df: DataFrame) -> dict[str, str]:
    """Map each column converted with `flag` to the error column that holds its malformed values."""
    return {
        name.removeprefix(_ERROR_COLUMN_PREFIX): name
        for name in df.columns
        if name.startswith(_ERROR_COLUMN_PREFIX)
    }


def cast_columns(
    df: DataFrame, types: Mapping[str, DataType | str], on_error: OnError = "fail"
) -> DataFrame:
    """Cast columns using Spark's cast rules, whether or not the session is in ANSI mode."""
    return convert_columns(
        df,
        list(types),
        lambda column: col(column).try_cast(types[column]),
        (),
        on_error,
    )


def offset_to_utc(
    df: DataFrame, columns: Sequence[str], on_error: OnError = "fail"
) -> DataFrame:
    """Parse timestamps with a trailing UTC offset."""
    return convert_columns(df, columns, parsing.offset_time, (), on_error)


def fractional_offset_to_utc(
    df: DataFrame, columns: Sequence[str], on_error: OnError = "fail"
) -> DataFrame:
    """Parse end timestamps with a UTC offset and optional milliseconds. Empty strings (not yet ended) become null."""
    return convert_columns(df, columns, parsing.offset_time, [""], on_error)


def zulu_to_timestamp(
    df: DataFrame, columns: Sequence[str], on_error: OnError = "fail"
) -> DataFrame:
    """Parse timestamps with a `Z` suffix. Empty strings become null."""
    return convert_columns(df, columns, parsing.zulu_time, [""], on_error)


def parse_date(
    df: DataFrame, columns: Sequence[str], on_error: OnError = "fail"
) -> DataFrame:
    """Parse ISO dates. Empty strings become null."""
    return convert_columns(df, columns, parsing.iso_date, [""], on_error)


def epoch_to_timestamp(
    df: DataFrame,
    column: str,
    placeholders: Sequence[str] = (),
    on_error: OnError = "fail",
) -> DataFrame:
    """Convert Unix epoch seconds to timestamps."""
    return convert_columns(df, [column], parsing.epoch_time, placeholders, on_error)


def parse_numbers(
    df: DataFrame,
    columns: Sequence[str],
    placeholders: Sequence[str] = (),
    on_error: OnError = "fail",
) -> DataFrame:
    """Convert finite numbers to doubles."""
    return convert_columns(df, columns, parsing.number, placeholders, on_error)


def to_money(
    df: DataFrame,
    column: str,
    placeholders: Sequence[str] = (),
    on_error: OnError = "fail",
    dtype: str = MONEY_TYPE,
) -> DataFrame:
    """Parse amounts and round them to whole currency units, since pledges can't be fractional."""
    return convert_columns(
        df,
        [column],
        lambda name: parsing.parse_rounded_int(name).cast(dtype),
        placeholders,
        on_error,
    )
