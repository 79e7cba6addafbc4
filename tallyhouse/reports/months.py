"""Sets of months encoded as integer bitmasks.

A user's months are aggregated with `bit_or`, which uses constant space and supports partial aggregation before the
shuffle. Months are indexed 1 to 12 within the report year; 0 is the previous December and -1 covers all earlier months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitwise_not,
    call_function,
    explode,
    greatest,
    least,
    lit,
    make_date,
    month,
    sequence,
)

_MIN_MONTH_INDEX = -1
_MAX_MONTH_INDEX = 12


def month_index(time_column: str, year: int) -> Column:
    """Return the month index of a date or timestamp, where 0 is the December before `year`."""
    return (F.year(time_column) - year) * 12 + month(time_column)


def months_before_mask(index: Column) -> Column:
    """Return a bitmask of all months before the given month index."""
    num_bits = greatest(
        least(index, lit(_MAX_MONTH_INDEX + 1)) - _MIN_MONTH_INDEX, lit(0)
    )
    return call_function("shiftleft", lit(1), num_bits) - 1


def month_range_mask(start_index: Column, end_index: Column) -> Column:
    """Return a bitmask of the months from `start_index` to `end_index` inclusive. A null `end_index` is open-ended."""
    return months_before_mask(end_index + 1).bitwiseAND(
        bitwise_not(months_before_mask(start_index))
    )


def single_month_mask(index: Column) -> Column:
    """Return the bitmask for a single month. All months after the report year share one overflow bit."""
    bit_position = (
        greatest(least(index, lit(_MAX_MONTH_INDEX + 1)), lit(_MIN_MONTH_INDEX))
        - _MIN_MONTH_INDEX
    )
    return call_function("shiftleft", lit(1), bit_position)


def mask_contains_month(mask_column: str, index: Column) -> Column:
    """Return whether the bitmask contains the given month index."""
    return bit_get(mask_column, index - _MIN_MONTH_INDEX) == 1


def expand_by_month(df: DataFrame, year: int) -> DataFrame:
    """Explode each row of a small summary into twelve, adding the month's index (`number`) and start date (`month`)."""
    exploded = df.withColumn("number", explode(sequence(lit(1), lit(_MAX_MONTH_INDEX))))
    return exploded.withColumn("month", make_date(lit(year), "number", lit(1)))
