"""Kernel functions, and feature maps whose dot products approximate them.

An exact kernel machine compares every pair of rows. With an approximate feature map, a linear model does the
same work at a cost linear in the row count.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import map_rows, to_matrix
from pixelweir.operators.features import compute_feature_profiles
from pixelweir.options import SEED

KERNELS = ("linear", "poly", "rbf", "sigmoid")

# Small enough for a chunk's distances to fit in the CPU cache.
_ROWS_PER_CHUNK = 64


@dataclass(frozen=True)
class Kernel:
    name: str
    gamma: float = 1.0
    degree: int = 3

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the rows of ``left`` and the rows of ``right``."""
        products = left @ right.T
        if self.name == "rbf":
            right_norms = np.square(right).sum(axis=1)
            for chunk in (
                slice(start, start + _ROWS_PER_CHUNK)
                for start in range(0, len(left), _ROWS_PER_CHUNK)
            ):
                distances = np.square(left[chunk]).sum(axis=1)[:, None] + right_norms
                distances -= np.multiply(products[chunk], 2, out=products[chunk])
                np.maximum(distances, 0, out=distances)
                distances *= -self.gamma
                np.exp(distances, out=products[chunk])
        elif self.name == "poly":
            products *= self.gamma
            products **= self.degree
        elif self.name == "sigmoid":
            products *= self.gamma
            np.tanh(products, out=products)
        return products


def compute_gamma_scale(features_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute gamma='scale' per group: 1 / (n_features * variance of all ``features`` values), or 1 if undefined."""
    # Every feature has the same row count, so total variance is within-feature plus between-feature variance.
    return (
        compute_feature_profiles(features_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("max(n_rows) as n_rows"),
            F.expr("int(count(*)) as n_features"),
            F.expr("avg(feature_variance) + var_pop(feature_mean) as feature_variance"),
        )
        .selectExpr(
            "*", "coalesce(try_divide(1, n_features * feature_variance), 1) as gamma"
        )
    )


def sample_landmarks(
    features_df: DataFrame, n_landmarks: int, n_rows: int, seed: int = SEED
) -> np.ndarray:
    """Return the ``n_landmarks`` distinct ``features`` vectors with the lowest hashes, or all if there are fewer.

    Only rows below a hash threshold are shuffled, about twice as many as requested. The threshold is raised if
    duplicates among the ``n_rows`` rows leave too few distinct vectors.
    """
    hashed_df = features_df.selectExpr(
        "features", f"xxhash64({seed}, features) as draw"
    )
    fraction = 2 * n_landmarks / n_rows
    while True:
        candidates_df = (
            hashed_df.filter(f"draw / pow(2, 64) + 0.5 <= {fraction}")
            .dropDuplicates(["draw"])
            .orderBy("draw")
        )
        landmarks = candidates_df.limit(n_landmarks).toArrow()
        if len(landmarks) == n_landmarks or fraction >= 1:
            return to_matrix(landmarks["features"])
        fraction *= 16


def compute_nystroem_basis(kernel: Kernel, landmarks: np.ndarray) -> np.ndarray:
    """Compute the projection from a row's landmark kernel values to its Nystroem features (Williams and Seeger, 2001).

    The map is exact on the landmarks, and therefore on any training set no larger than the landmark set.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.between(landmarks, landmarks))
    above_tolerance = eigenvalues > 1e-12 * np.abs(eigenvalues).max()
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def map_fourier_features(
    features: Column,
    n_features: int,
    gamma: float,
    n_components: int = 1024,
    seed: int = SEED,
) -> Column:
    """Compute random Fourier features for the RBF kernel (Rahimi and Recht, 2007), with no fitting pass over the data.

    Frequencies are sampled in orthogonal blocks (Yu et al., 2016), which lowers the error for a given ``n_components``.
    """
    rng = np.random.default_rng(seed)
    n_frequencies = n_components // 2
    block_sizes = np.diff([*range(0, n_frequencies, n_features), n_frequencies])
    directions = np.hstack(
        [
            np.linalg.qr(rng.standard_normal((n_features, size))).Q
            for size in block_sizes
        ]
    )
    frequencies = _quantize(
        directions * np.sqrt(rng.chisquare(n_features, n_frequencies))
    )

    def transform_chunk(chunk: np.ndarray) -> np.ndarray:
        phases = _quantize(chunk * np.sqrt(2 * gamma)) @ frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(n_frequencies)

    return map_rows("fourier_map", transform_chunk, features)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-20, so products sum exactly and a row's result is independent of its batch position."""
    return np.ldexp(np.rint(np.ldexp(values, 20)), -20)
