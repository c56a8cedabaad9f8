"""Helpers for running NumPy and Arrow code over text in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from wattcurve.llm.expressions import text_or_empty

# Intermediate arrays use tens of bytes per byte of text, so the chunk size bounds task memory.
PIECE_BYTES = 1 << 19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select("doc_id", text_or_empty().alias("text"))


def id_field(rows: DataFrame) -> str:
    """Return the DDL field for ``doc_id``, so an output schema can match its input type."""
    return f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"


def _chunk_slices(column: pa.Array) -> Iterator[slice]:
    """Return row slices that each hold about ``PIECE_BYTES`` string bytes or list elements.

    An oversized value is never split.
    """
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    chunk_ids = offsets(length_func(column).fill_null(0).to_numpy())[:-1] // PIECE_BYTES
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(column)]
    return map(slice, bounds, bounds[1:])


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the session already sets one.

    With full documents, Spark's default makes executors and workers hold very large buffers.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * PIECE_BYTES))


def apply_text_udf(
    func: Callable[[Iterator[pa.Array]], Iterable], result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``text``, with nulls passed as empty strings."""
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in func(
            batch[chunk] for batch in batches for chunk in _chunk_slices(batch)
        ):
            yield pa.array(values, arrow_type)

    return F.arrow_udf(run, spark_type)(text_or_empty())


def map_chunks(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
    bulky: str = "text",
) -> DataFrame:
    """Apply ``func`` to each partition, in chunks sized by the string or list column ``bulky``.

    ``func`` must yield lists of columns that match ``schema``.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch[chunk] for batch in batches for chunk in _chunk_slices(batch[bulky])
        ):
            yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(run, spark_schema)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + size)``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments of these sizes, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer of a non-null column and the :func:`offsets` of its values."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying; the inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(value_offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(value_offsets) - 1, buffers)
