"""Helpers for applying vectorized functions to a text column in slices of bounded size."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

SLICE_SIZE = 2**21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Iterate over slices of a string or list array, each about `size` bytes or elements. Values are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
    )
    return map(
        slice, [0, *split_points.tolist()], [*split_points.tolist(), len(values)]
    )


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str | DataType, size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` slice by slice, using `iter_slices` on the first argument."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0], size)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every filter and field that uses its result.
    return arrow_udf(evaluate, return_type).asNondeterministic()


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already has a limit configured.

    A UDF returns a whole batch at once, so slicing alone can't bound memory when its output is larger than its input.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, max_bytes)


def record(**fields) -> pa.StructArray:
    """Build a struct array from Arrow or NumPy arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(
    df: DataFrame, struct: Column, packed_row: str | None = None
) -> DataFrame:
    """Flatten `struct` into top-level columns, replacing any existing columns with the same names.

    If `packed_row` names a struct column, its fields replace all the original columns before the new ones are added.
    """
    temp_column = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_column, struct)
    df = df.select(f"{packed_row}.*", temp_column) if packed_row else df
    return df.withColumns(
        {name: col(temp_column)[name] for name in df.schema[temp_column].dataType.names}
    ).drop(temp_column)
