"""Helpers for applying vectorized Python functions to a column in size-bounded Arrow batches."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.operators.projection import struct_type
from millrace.shipping import ship_package

# Slice size limit, in text bytes or list elements. A single larger value is never split.
SLICE_SIZE = 2 * 1024 * 1024

# Per-row overhead, which bounds the row count of a slice when texts are very short.
_ROW_SIZE = 256

# Spark's default batches are tens of megabytes, and a task holds several copies of each in memory.
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(struct_type(schema))


def slices_by_size(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Split rows into balanced contiguous slices, each smaller than `limit` excluding its last row."""
    total_size = max(int(sizes.sum()), 1)
    slice_ids = (np.cumsum(sizes) - sizes) * math.ceil(total_size / limit) // total_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flat_byte_view(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one entry for the values between each pair of adjacent offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` using `batch_fn`, which maps a slice of `input_col` to one array per column.

    Only `input_col` is serialized to the Python workers, and only the results are sent back.
    """
    _prepare_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    @F.arrow_udf(struct_type(schema))
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slices_by_size(value_lengths(values) + _ROW_SIZE):
                yield pa.record_batch(
                    list(batch_fn(values[row_slice])), schema=output_schema
                ).to_struct_array()

    # The UDF is marked nondeterministic only so the optimizer won't re-evaluate it for a downstream filter.
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, process_slices.asNondeterministic()(input_col))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def filter_by_computed_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter rows by a `condition` on the columns that `transform` derives from `text`.

    Input columns are returned unchanged, even if their names collide with the derived columns.
    """
    transformed_df = transform(docs.select(F.struct("*").alias("document"), "text"))
    return transformed_df.where(condition).select("document.*")


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields one array or list for each column of `schema`."""
    _prepare_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in batch_fn(batches):
            yield pa.record_batch(list(columns), schema=output_schema)

    return df.mapInArrow(process_batches, schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless it is already configured."""
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 3 * SLICE_SIZE // 2)
