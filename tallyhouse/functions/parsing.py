"""Parsers for the string formats used in the exports.

Each parser takes a string column name and returns null unless the entire value matches the format. Values are
validated by regex first because Spark's casts are lenient: they trim spaces, accept partial dates and ignore offsets.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.functions.names import quoted

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d"
_OFFSET_TIMESTAMP_PATTERN = (
    _LOCAL_TIMESTAMP_PATTERN + r"(?:\.\d{3})?[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00)"
)
_ZULU_TIMESTAMP_PATTERN = _LOCAL_TIMESTAMP_PATTERN + r"(?:\.\d{1,6})?Z"
_EPOCH_PATTERN = r"\d+(?:\.\d+)?"
_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"

# Exclusive upper bound for epoch seconds (January 3001). Timestamps exported in milliseconds exceed it.
EPOCH_LIMIT = 32_536_771_200


def _full_match_sql(col_sql: str, pattern: str) -> str:
    return rf"{col_sql} RLIKE r'^{pattern}\z'"


def _local_timestamp_sql(col_sql: str) -> str:
    return f"try_cast(substring({col_sql}, 1, 19) AS timestamp_ntz)"


def _utc_offset_sql(col_sql: str) -> str:
    # Binary values can be sliced from the end without first counting characters.
    hours, minutes = (
        f"try_cast(string(substring(binary({col_sql}), {start}, 2)) AS int)"
        for start in (-5, -2)
    )
    return f"cast(({hours} * 60 + {minutes}) * if(contains({col_sql}, '+'), 1, -1) AS interval minute)"


def parse_utc_offset(column: str) -> Column:
    """Parse a timestamp's trailing UTC offset as an interval."""
    col_sql = quoted(column)
    return expr(
        f"CASE WHEN {_full_match_sql(col_sql, _OFFSET_TIMESTAMP_PATTERN)} THEN {_utc_offset_sql(col_sql)} END"
    )


def offset_time(column: str) -> Column:
    """`2019-03-10T02:30:00-05:00` as UTC time, with any milliseconds cut off."""
    col_sql = quoted(column)
    return expr(
        f"CASE WHEN {_full_match_sql(col_sql, _OFFSET_TIMESTAMP_PATTERN)} THEN {_local_timestamp_sql(col_sql)} - {_utc_offset_sql(col_sql)} END"
    )


def zulu_time(column: str) -> Column:
    """`2019-03-10T02:30:00Z` as UTC time. A fraction of half a second or more counts as the next second."""
    col_sql = quoted(column)
    carry = (
        f"if(substring({col_sql}, 21, 1) >= '5', INTERVAL 1 SECOND, INTERVAL 0 SECOND)"
    )
    return expr(
        f"CASE WHEN {_full_match_sql(col_sql, _ZULU_TIMESTAMP_PATTERN)} THEN {_local_timestamp_sql(col_sql)} + {carry} END"
    )


def epoch_time(column: str) -> Column:
    """Parse Unix epoch seconds as a UTC timestamp, truncating fractional seconds."""
    col_sql = quoted(column)
    seconds = f"try_cast(substring_index({col_sql}, '.', 1) AS bigint)"
    return expr(
        f"CASE WHEN {_full_match_sql(col_sql, _EPOCH_PATTERN)} AND {seconds} < {EPOCH_LIMIT} "
        f"THEN TIMESTAMP_NTZ '1970-01-01' + cast({seconds} AS interval second) END"
    )


def iso_date(column: str) -> Column:
    """Parse a value like `2019-03-10` as a date."""
    col_sql = quoted(column)
    return expr(
        f"CASE WHEN {_full_match_sql(col_sql, _DATE_PATTERN)} THEN try_cast({col_sql} AS date) END"
    )


def number(column: str) -> Column:
    """Parse a finite number like `-1.5e-05` as a double."""
    col_sql = quoted(column)
    value = f"try_cast({col_sql} AS double)"
    return expr(
        f"CASE WHEN {_full_match_sql(col_sql, _NUMBER_PATTERN)} AND abs({value}) < double('inf') THEN {value} END"
    )


def parse_rounded_int(column: str) -> Column:
    """Parse a number as an integer of at most eight digits, rounding half away from zero.

    The decimal cast rounds ties exactly. The magnitude is checked first because an extreme exponent would stall it.
    """
    col_sql = quoted(column)
    magnitude = f"abs(try_cast({col_sql} AS double))"
    return expr(
        f"CASE WHEN NOT {_full_match_sql(col_sql, _NUMBER_PATTERN)} THEN NULL WHEN {magnitude} < 0.25 THEN 0 "
        f"WHEN {magnitude} < 1e8 THEN int(try_cast({col_sql} AS decimal(8, 0))) END"
    )
