"""Run numpy code over text columns on executors, in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough that the arrays built from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Each batch has several off-heap copies, both in transit to Python and in the Python worker.
BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def slices(*columns: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with about `size` bytes of text each. A single text is never split."""
    text_columns = [
        col for col in columns if col.type in (pa.string(), pa.large_string())
    ]
    end_offsets = np.cumsum(
        sum(pc.binary_length(col).fill_null(0).to_numpy() + 1 for col in text_columns)
    )
    start = byte_offset = 0
    while start < len(end_offsets):
        end = max(start + 1, int(np.searchsorted(end_offsets, byte_offset + size)))
        yield slice(start, end)
        start, byte_offset = end, end_offsets[end - 1]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of rows. It must return the columns of `schema`, keyed by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(*batch.columns, size=size):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap `func` as a scalar Arrow UDF that runs per slice. At least one input must be text."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(col[row_slice] for col in columns))
            for row_slice in slices(*columns, size=size)
        ]
        return pa.concat_arrays(results)

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()
