"""Quantile binning of feature vectors, which reduces each feature to one byte for tree training."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import (
    vectors_to_matrix,
    iter_chunks,
    to_lists,
    to_matrix,
)

# Matches the sample size Spark ML uses to estimate quantiles.
_QUANTILE_SAMPLE_SIZE = 10_000
_FEATURES_PER_GROUP = 128


def compute_bin_edges(df: DataFrame, column: str, n_bins: int, seed: int) -> np.ndarray:
    """Compute the edges that split each feature of a vector column into ``n_bins`` bins, shaped (edge, feature)."""

    def split_feature_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            matrix = vectors_to_matrix(chunk["vector"])
            starts = np.arange(0, matrix.shape[1], _FEATURES_PER_GROUP)
            groups = [
                matrix[:, start : start + _FEATURES_PER_GROUP] for start in starts
            ]
            widths = [group.shape[1] for group in groups]
            values = to_lists([group.ravel() for group in groups])
            yield pa.record_batch({"first": starts, "width": widths, "values": values})

    def compute_group_edges(group: pa.Table) -> pa.Table:
        columns = (
            np.concatenate(group["values"].to_numpy())
            .reshape(-1, group["width"][0].as_py())
            .T
        )
        edges = np.concatenate([_cuts(values, n_bins) for values in columns])
        return pa.table({"first": group["first"][:1], "cuts": to_lists([edges])})

    hashed_df = df.select(
        F.unwrap_udt(column).alias("vector"),
        F.xxhash64(F.lit(seed), column).alias("draw"),
    )
    sample_fraction = (
        max(_QUANTILE_SAMPLE_SIZE, n_bins**2)
        / hashed_df.agg(F.approx_count_distinct("draw")).first()[0]
    )
    edges_table = (
        hashed_df.filter(F.col("draw") / 2.0**64 + 0.5 <= sample_fraction)
        .dropDuplicates(["draw"])
        .mapInArrow(
            split_feature_groups, "first long, width long, values array<double>"
        )
        .groupBy("first")
        .applyInArrow(compute_group_edges, "first long, cuts array<double>")
        .toArrow()
    )
    return (
        np.concatenate(edges_table.sort_by("first")["cuts"].to_numpy())
        .reshape(-1, n_bins - 1)
        .T.copy()
    )


def to_bins(vectors: pa.StructArray, edges: np.ndarray) -> pa.Array:
    """Encode each vector's bin indices as bytes. A single terminating zero represents any trailing zeros."""
    matrix = vectors_to_matrix(vectors)
    bins = np.zeros((len(matrix), matrix.shape[1] + 1), np.min_scalar_type(len(edges)))
    for edge in edges:
        bins[:, :-1] += matrix > edge
    lengths = np.where(
        bins.any(axis=1), bins.shape[1] - (bins[:, ::-1] > 0).argmax(axis=1), 0
    )
    return pa.array(
        [row[: length + 1].tobytes() for row, length in zip(bins, lengths)], pa.binary()
    )


def _cuts(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges at midpoints between adjacent distinct values, padding unused edges with the largest float."""
    distinct_values, counts = np.unique(values, return_counts=True)
    edges = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    if len(distinct_values) > n_bins:
        quantile_indices = np.searchsorted(
            counts.cumsum(), np.arange(1, n_bins) * len(values) / n_bins
        )
        edges = np.unique(edges.take(quantile_indices, mode="clip"))
    return np.pad(
        edges, (0, n_bins - 1 - len(edges)), constant_values=np.finfo(float).max
    )
