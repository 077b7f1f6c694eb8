"""Apply NumPy functions to size-bounded Arrow batches, and convert between NumPy and Arrow."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.llm.arrays import lengths_to_offsets, run_offsets

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]

_ROW_OVERHEAD = 64


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply `func` to slices of whole rows holding about `slice_bytes` of data in column `by`."""
    arrow_schema = _arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy() + _ROW_OVERHEAD
            for start, end in pairwise(
                run_offsets(lengths_to_offsets(sizes)[:-1] // slice_bytes)
            ):
                yield pa.RecordBatch.from_pydict(func(batch[start:end]), arrow_schema)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must bound the group size."""
    arrow_schema = _arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames by `key` and pass both groups to `func`."""
    arrow_schema = _arrow_schema(schema)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(left_group, right_group), arrow_schema)

    # toDF assigns new attribute IDs, avoiding ambiguous columns when both sides share lineage.
    left, right = (df.toDF(*df.columns).groupBy(key) for df in (left, right))
    return left.cogroup(right).applyInArrow(apply, schema)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object once per worker, including its class definition."""
    return spark.sparkContext.broadcast(_PickledFunction(value))


class _PickledFunction:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_rows(
    values: np.ndarray, offsets: np.ndarray | Sequence[int], width: int
) -> pa.Array:
    """Pack a ragged integer array into a binary column, `width` little-endian bytes per value.

    Spark then pays the per-row shuffle overhead once, however many integers the row holds.
    """
    packed = (
        np.ascontiguousarray(values, "<i8").view(_low_bytes_dtype(width))["low"].copy()
    )
    byte_offsets = (np.asarray(offsets) * width).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(packed.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column produced by `pack_rows` into values and offsets."""
    data, offsets = flatten_bytes(column)
    values = np.zeros(len(data) // width, "<i8")
    values.view(_low_bytes_dtype(width))["low"] = data.view(f"V{width}")
    return values, offsets // width


def byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store integers up to `max_value`."""
    return max(1, (int(max_value).bit_length() + 7) // 8)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary column without nulls."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _low_bytes_dtype(width: int) -> np.dtype:
    return np.dtype({"names": ["low"], "formats": [f"V{width}"], "itemsize": 8})


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
