"""Numeric helpers for consistent handling of missing rows, zero divisors and non-finite values across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, coalesce, col, lit, when


def is_finite(column: str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null."""
    return F.abs(column) < float("inf")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return sum_or_zero(when(condition, col(column)))


def bitset_agg(position: Column) -> Column:
    """Aggregate bit positions from 0 to 63 into a bigint bitset.

    Applying `bit_count` to the result gives an exact distinct count in constant space with no extra shuffle.
    """
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
    )
