"""Helpers for adding computed columns to a DataFrame of any schema without column name collisions."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.functions.names import quoted

# Vectorized code needs tens of bytes of working memory per byte of text, so limit each slice to about this size.
_MAX_SLICE_BYTES = 1 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `expr`, evaluating `expr` once per row however often `func` references it.

    Catalyst may inline a column into the body of a lambda, where it would be re-evaluated for every element.
    """
    return transform(array(expr), func)[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    tmp_col = unique_column_name(df, "fields")
    nested = df.withColumn(tmp_col, struct)
    return nested.withColumns(
        {
            field: F.col(tmp_col)[field]
            for field in nested.schema[tmp_col].dataType.names
        }
    ).drop(tmp_col)


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Split a batch of strings or lists into size-bounded slices on row boundaries. Primitive arrays are not split."""
    if pa.types.is_primitive(values.type):
        return iter([slice(len(values))])
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    boundaries = (
        np.flatnonzero(
            np.diff(np.cumsum(lengths.fill_null(0).to_numpy()) // _MAX_SLICE_BYTES)
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def with_arrow_columns(
    df: DataFrame, inputs: Sequence[Column], func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to `inputs` in an Arrow UDF.

    Only the input columns are sent to Python. Batches are sliced based on the size of the first input.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch.field(0)):
                results = zip(func(*batch[row_slice].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF as nondeterministic so Catalyst doesn't duplicate the call in every filter on its result.
    udf = arrow_udf(evaluate, result_type).asNondeterministic()
    return with_struct_fields(
        df,
        udf(
            F.struct(*(col.alias(f"input{index}") for index, col in enumerate(inputs)))
        ),
    )
