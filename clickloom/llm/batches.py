"""Vectorised operations on Arrow batches of bounded size.

A batch of strings or lists is represented as one flat array and its `offsets`: segment `i` is
`flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20


def map_batches(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to `column` in Arrow batches of at most `batch_bytes`. Oversized values are passed individually."""

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, bounded_slices(batch, batch_bytes))
            # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    return process_batches(column)


def bounded_slices(
    values: pa.Array | pa.RecordBatch, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most `max_bytes`. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from bounded_slices(values[: len(values) // 2], max_bytes)
        yield from bounded_slices(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of `data`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the segments of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = bounds_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, with 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty_ids = np.flatnonzero(np.diff(offsets))
    sums[non_empty_ids] = np.add.reduceat(
        values, offsets[non_empty_ids], dtype=sums.dtype
    )
    return sums


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows, converting one bounded slice at a time to Python objects to limit memory use."""
    for batch in batches:
        for batch_slice in bounded_slices(batch, BATCH_BYTES):
            yield from batch_slice.to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches, flushing when the estimated size reaches `BATCH_BYTES`."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) if isinstance(value, str | bytes) else 8
            for value in row.values()
        )
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each partition's row iterator, streaming input and output rows in order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: rows_to_batches(func(batches_to_rows(batches)), arrow_schema),
        schema_ddl,
    )
