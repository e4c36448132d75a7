"""Find large cliques of near-duplicate vectors without pairwise comparisons.

By the triangle inequality for angles, vectors within half the threshold angle of a centroid all match each other.
The choice of centroids affects performance only: pairs outside a clique go through the regular similarity search.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import to_lists
from pixelweir.llm.rotation_codes import iter_unit_vectors_by_dim

# With this many random hyperplanes, unrelated vectors rarely hash to the same cell, while near-duplicates usually do.
_N_HYPERPLANES = 20
_FEWEST_MEMBERS, _MOST_CENTRES = 32, 512


def find_dense_centroids(vectors_df: DataFrame, seed: int) -> dict[int, np.ndarray]:
    """Return the unit centroids of the densest hash cells, keyed by vector dimension and ordered densest first."""

    def aggregate_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, unit_vectors in (
            dim_group
            for batch in batches
            for dim_group in iter_unit_vectors_by_dim(batch["vector"])
        ):
            dims = unit_vectors.shape[1]
            sign_bits = (
                unit_vectors
                @ np.random.default_rng(seed).standard_normal((dims, _N_HYPERPLANES))
                > 0
            )
            hashes, cell_idx, counts = np.unique(
                sign_bits @ 2 ** np.arange(_N_HYPERPLANES),
                return_inverse=True,
                return_counts=True,
            )
            sums = np.zeros((len(hashes), dims))
            np.add.at(sums, cell_idx, unit_vectors)
            if (has_collision := counts > 1).any():
                cell_ids = hashes[has_collision] + (dims << _N_HYPERPLANES)
                yield pa.record_batch(
                    {
                        "cell": cell_ids,
                        "size": counts[has_collision],
                        "total": to_lists(sums[has_collision]),
                    }
                )

    cells_df = (
        vectors_df.select("vector")
        .mapInArrow(aggregate_cells, "cell long, size long, total array<double>")
        .groupBy("cell")
        .agg(
            F.sum("size").alias("size"),
            Summarizer.sum(array_to_vector("total")).alias("total"),
        )
    )
    centroids = defaultdict(list)
    for row in (
        cells_df.filter(F.col("size") >= _FEWEST_MEMBERS)
        .orderBy(F.desc("size"), "cell")
        .take(_MOST_CENTRES)
    ):
        centroids[row.total.size].append(row.total.toArray() / row.total.norm(2))
    return {dims: np.array(directions) for dims, directions in centroids.items()}


def assign_clique_ids(
    unit_vectors: np.ndarray, centroids: dict[int, np.ndarray], threshold: float
) -> list[int | None]:
    """Return the ID of the first centroid within half the threshold angle of each unit vector, or None.

    All vectors must have the same dimension.
    """
    dims = unit_vectors.shape[1]
    if dims not in centroids:
        return [None] * len(unit_vectors)
    # The margin far exceeds any rounding error, so the computed cosine between members also meets the threshold.
    is_close = (
        unit_vectors @ centroids[dims].T >= math.cos(math.acos(threshold) / 2) + 1e-9
    )
    return np.where(
        is_close.any(axis=1), dims * _MOST_CENTRES + is_close.argmax(axis=1), None
    ).tolist()
