"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.llm.batches import as_numpy
from pixelweir.llm.staging import Store, join_lookup

_EDGE_BATCH_SIZE = 1_000_000


def connected_components(pairs_df: DataFrame, checkpoint: Store) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest ID in its component) for each non-root vertex.

    ``pairs_df`` is an edge list with two long columns. Edges always point from the larger ID to the smaller and are
    only grouped by the larger. This avoids skew: the edges of a large component's root never end up in a single task.
    """
    endpoints_df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df = endpoints_df.select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("parent")
    )
    while True:
        partitioned_df = edges_df.repartition("id").sortWithinPartitions("id", "parent")
        edges_df = checkpoint(
            partitioned_df.mapInArrow(
                _contract_edges, "id long, parent long"
            ).distinct()
        )
        unconverged_df = checkpoint(_find_unconverged_vertices(edges_df))
        if unconverged_df.isEmpty():
            return edges_df.withColumnRenamed("parent", "component_id")
        edges_df = join_lookup(
            edges_df, unconverged_df, "parent", spread_by="id", how="left"
        ).select("id", F.coalesce("grandparent", "parent").alias("parent"))


def find_local_components(
    n_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label vertices 0 to ``n_vertices`` - 1 of an in-memory graph with the smallest vertex in their component."""
    roots = np.arange(n_vertices)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots


def _find_unconverged_vertices(edges_df: DataFrame) -> DataFrame:
    """Return the vertices that are not yet the root or a leaf of a star, each with its smallest parent."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, id, parent, parent, null) as (vertex, above)"
    )
    return (
        endpoints_df.groupBy(F.col("vertex").alias("parent"))
        .agg(F.min("above").alias("grandparent"), F.count("*").alias("degree"))
        .filter("grandparent is not null and degree > 1")
        .drop("degree")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars in size-limited batches, preserving connectivity."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    ids, endpoint_idx = np.unique(
        np.concatenate([as_numpy(edges["id"]), as_numpy(edges["parent"])]),
        return_inverse=True,
    )
    roots = ids[find_local_components(len(ids), *endpoint_idx.reshape(2, -1))]
    return pa.record_batch({"id": ids[ids != roots], "parent": roots[ids != roots]})
