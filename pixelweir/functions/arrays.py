"""Array columns as NumPy matrices inside tasks, with one matrix row per table row."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    ShortType,
)

DOUBLE_ARRAY = ArrayType(DoubleType())
FLOAT_ARRAY = ArrayType(FloatType())
INT_ARRAY = ArrayType(IntegerType())
SHORT_ARRAY = ArrayType(ShortType())
VECTOR = VectorUDT()

_VECTOR_FIELDS = to_arrow_type(VECTOR)
_SPARSE, _DENSE = 0, 1

# Few enough rows for the intermediate arrays of a computation to stay in the processor's cache.
_ROWS_PER_CHUNK = 128

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def iter_chunks(
    batches: Iterable[Batch], n_rows: int = _ROWS_PER_CHUNK
) -> Iterator[Batch]:
    """Slices of up to ``n_rows``, so that what is derived from one does not depend on the session's batch size."""
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            yield batch.slice(start, n_rows)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """One or more rows, of any lengths, as an Arrow list array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def to_vectors(rows: Sequence[np.ndarray]) -> pa.StructArray:
    """Rows as Spark ML vectors. One that is mostly zeros, as padded descriptors are, becomes sparse."""

    def fields(row: np.ndarray) -> tuple:
        filled = np.flatnonzero(row != 0)
        if 2 * len(filled) > len(row):
            return _DENSE, None, None, np.asarray(row, float)
        return (
            _SPARSE,
            len(row),
            filled.astype(np.int32),
            np.asarray(row[filled], float),
        )

    return pa.array([fields(np.asarray(row)) for row in rows], _VECTOR_FIELDS)


def vectors_to_matrix(vectors: pa.StructArray) -> np.ndarray:
    """One or more unwrapped Spark ML vectors of equal length, dense or sparse, as a matrix."""
    kinds, sizes, indices, values = (
        field.to_numpy(zero_copy_only=False) for field in vectors.flatten()
    )
    matrix = np.zeros(
        (len(vectors), len(values[0]) if kinds[0] == _DENSE else int(sizes[0]))
    )
    for row, kind, filled, own in zip(matrix, kinds, indices, values):
        row[slice(None) if kind == _DENSE else filled] = own
    return matrix


def are_present(values: pa.Array) -> np.ndarray:
    return values.is_valid().to_numpy(zero_copy_only=False)


def only(values: pa.Array, wanted: np.ndarray) -> pa.Array:
    """The ``wanted`` values, copied run by run. Arrow's own filter copies lists element by element."""
    runs = np.flatnonzero(np.diff(wanted, prepend=False, append=False)).reshape(-1, 2)
    return pa.concat_arrays([values[:0], *(values[start:end] for start, end in runs)])


def apply_where(
    wanted: np.ndarray, function: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    """Apply ``function`` to the ``wanted`` values, and put nulls in the places of the others."""
    if not wanted.any():
        return pa.nulls(len(values))
    if wanted.all():
        return function(values)
    return function(only(values, wanted)).take(
        pa.array(wanted.cumsum() - 1, mask=~wanted)
    )


def map_rows(
    name: str,
    function: Callable[[np.ndarray], Sequence[np.ndarray]],
    arrays: Column | str,
    result_type: DataType = DOUBLE_ARRAY,
    are_usable: Callable[[pa.Array], np.ndarray] = are_present,
    side_by_side: bool = False,
) -> Column:
    """Apply a function from matrix to matrix to a column of arrays; plans show it as ``name``.

    The usable arrays must be equally long. The others never reach the function and give null.
    Results can be far larger than their input, so they are handed on chunk by chunk. With ``side_by_side`` they are
    handed on by the batch, which takes more memory but lets several such columns share one Python worker.
    """
    to_column = to_vectors if result_type == VECTOR else to_lists
    arrow_type = to_arrow_type(result_type)

    def apply(lists: pa.Array) -> pa.Array:
        wanted = are_usable(lists)
        if not wanted.any():
            return pa.array([None] * len(lists), arrow_type)
        return apply_where(
            wanted, lambda usable: to_column(function(to_matrix(usable))), lists
        )

    def by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(apply, iter_chunks(batches))

    def by_batch(batch: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(apply, iter_chunks([batch])), arrow_type
        ).combine_chunks()

    mapper = by_batch if side_by_side else by_chunk
    mapper.__name__ = name
    return F.arrow_udf(mapper, result_type)(arrays)
