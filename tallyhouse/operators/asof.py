"""As-of joins implemented as a single ordered scan over the union of both sides, which avoids a join explosion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.columns import without_nulls
from tallyhouse.operators.ordered import OrderedGroups, first_after, last_before
from tallyhouse.operators.skew import HotKeys


def asof_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value: str,
    before: str | None = None,
    after: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row to the nearest non-null `value` for its key in `history`, which must be unique by key and time.

    `before` names the output column for the last value at or before the row's time, and `after` the column for the
    first value at or after it. If both are given, an exact time match goes to `before`. Times in `rows` must not be
    null. `hot` optionally supplies precomputed hot keys covering both sides.
    """
    history = without_nulls(history, [*keys, time_column]).select(
        *keys, time_column, col(value).alias("_value")
    )
    combined_df = rows.withColumn("_is_row", lit(True)).unionByName(
        history.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    # On equal times, sort history first for a backward lookup and last otherwise, so exact matches are included.
    combined_df = combined_df.withColumn(
        "_turn", col("_is_row") if before else ~col("_is_row")
    )
    scans = {
        name: scan(col("_value"))
        for name, scan in ((before, last_before), (after, first_after))
        if name
    }
    matched_df = (
        OrderedGroups.of(combined_df, keys, [time_column, "_turn"], hot)
        .scan(**scans)
        .rows()
    )
    return matched_df.filter("_is_row").select(*rows.columns, *scans)
