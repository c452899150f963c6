"""Run NumPy and Arrow code over a column in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from stockfeed.storage.workspace import ship_package

# Peak memory is proportional to the slice size. A single value over the limit is never split.
SLICE_BYTES = 2 << 20
SLICE_ELEMENTS = 1 << 19


def make_sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_elements: int = SLICE_ELEMENTS,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a non-null string or array column."""
    ship_package(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, max_elements))

    # Mark as nondeterministic so Spark does not evaluate the UDF twice when filtering on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def iter_slices(
    values: pa.Array, max_elements: int = SLICE_ELEMENTS
) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` for strings, or about ``max_elements`` for lists."""
    if pa.types.is_list(values.type):
        sizes, limit = pc.list_value_length(values), max_elements
    else:
        sizes, limit = pc.binary_length(values), SLICE_BYTES
    return (values[part] for part in split_by_size(sizes.to_numpy(), limit))


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding their last item, is below ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``values``, and their offsets."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


def lookup_distinct_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Like ``lookup_indices``, for a much larger ``value_set``. Neither input may have duplicates."""
    reverse_indices = lookup_indices(value_set, values)
    matches = np.flatnonzero(reverse_indices >= 0)
    indices = np.full(len(values), -1)
    indices[reverse_indices[matches]] = matches
    return indices
