"""Helpers for applying vectorised functions to a text column in size-limited chunks."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep chunks small enough for the intermediate arrays to fit in the CPU cache.
_MAX_CHUNK_BYTES = 1 << 20


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def get_chunk_bounds(
    texts: pa.Array, max_bytes: int = _MAX_CHUNK_BYTES
) -> list[tuple[int, int]]:
    """Return (start, end) row indices of consecutive chunks. Only a chunk's last text can take it past ``max_bytes``."""
    sizes = as_numpy(pc.binary_length(texts).fill_null(0)).astype(np.int64) + 1
    chunk_ids = (sizes.cumsum() - sizes) // max_bytes
    return list(
        pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)])
    )


def with_text_fields(
    df: DataFrame, text_col: str, func: Callable[[pa.Array], Mapping], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to ``text_col``, without a shuffle.

    ``func`` takes an array of texts and returns a mapping of column names to values.
    """
    schema = ddl_to_arrow_schema(schema_ddl)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in get_chunk_bounds(texts):
                yield pa.record_batch(func(texts[start:end]), schema).to_struct_array()

    apply.__name__ = func.__name__
    return with_fields(
        df, F.arrow_udf(apply, schema_ddl)(F.col(text_col).cast("string")), schema.names
    )


def with_fields(df: DataFrame, struct_col: Column, field_names: list[str]) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any existing columns in ``field_names``.

    Using a generator expression stops predicate pushdown from duplicating the computation in a downstream filter.
    """
    temp_col = f"fields_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, struct_col)
        .drop(*field_names)
        .select("*", F.inline(F.array(temp_col)))
        .drop(temp_col)
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group and cast the result to ``schema_ddl``. Groups must be bounded in size."""
    schema = ddl_to_arrow_schema(schema_ddl)

    def apply(group: pa.Table) -> pa.Table:
        return func(group).cast(schema)

    apply.__name__ = func.__name__
    return groups.applyInArrow(apply, schema_ddl)


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the original columns from the ``row`` struct and append ``extra_cols``, replacing same-named columns."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *extra_cols
    )
