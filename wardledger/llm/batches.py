"""Running numpy code over Arrow batches of a bounded size, and the ragged arrays that it uses.

A ragged array is a flat array with ``bounds``: item ``i`` owns ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger.shipping import ship_package

BATCH_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], Mapping]


def map_arrow(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """``mapInArrow``, after sending this package to executors that may not have it installed."""

    def one_task(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    ship_package(rows.sparkSession)
    return rows.mapInArrow(one_task, schema)


def release_memory() -> None:
    """Give freed memory back. A reused worker would otherwise stay as large as it has ever been."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    rows: DataFrame,
    function: BatchFunction,
    schema: str,
    recut: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Apply ``function`` to each batch.

    It returns columns by name. Those of ``schema`` that it leaves out are copied from its input.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in recut(batches):
            made = function(batch)
            columns = [
                made[name] if name in made else batch[name] for name in struct.names
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return map_arrow(rows, apply, struct)


def map_text_batches(
    rows: DataFrame, function: BatchFunction, schema: str
) -> DataFrame:
    """``map_batches`` over about ``BATCH_BYTES`` of ``text`` at a time; no text is ever cut."""
    return map_batches(rows, function, schema, small_batches)


def map_groups(
    rows: DataFrame, key: str, function: BatchFunction, schema: str
) -> DataFrame:
    """``map_batches`` over whole groups with the same bigint ``key``, many small ones at a time.

    The caller bounds the size of a group.
    """

    def whole_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in small_batches(batches):
            last_start = group_bounds(batch[key].to_numpy())[-2]
            goes_on = unfinished and unfinished[0][key][0] == batch[key][last_start]
            if not goes_on and (unfinished or last_start):
                yield pa.concat_batches([*unfinished, batch[:last_start]])
                unfinished = []
            unfinished.append(batch[last_start:])
        if unfinished:
            yield pa.concat_batches(unfinished)

    grouped = rows.repartition(key).sortWithinPartitions(key)
    return map_batches(grouped, function, schema, whole_groups)


def small_batches(
    batches: Batches, n_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``n_bytes`` of ``text``, none of them empty."""
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        if "text" in batch.schema.names:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            group_bounds(sizes_to_bounds(sizes)[:-1] // n_bytes)
        ):
            yield batch[start:end]


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal keys."""
    changes = np.ones(len(keys) + 1, bool)
    changes[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(changes)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """The bounds of items with these sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The item that owns each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, one after the other."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each item's elements or rows; 0 for an item without any."""
    filled = bounds[:-1] < bounds[1:]
    totals = np.zeros((len(filled), *values.shape[1:]), values.dtype)
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return totals


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The raw bytes of each item of a ragged array, as an Arrow column."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
