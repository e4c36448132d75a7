"""Binary quantization of randomly rotated vectors, with bias correction factors (Gao and Long, 2024).

A unit vector x is randomly rotated and quantized to its sign bits. These represent a hypercube vertex c, and the
stored correction factor is f = <c, x>. Then c / f equals x plus an error that is orthogonal to x, with a known norm
and a uniformly random direction. Each vector is encoded under two independent rotations. The inner product of one
vector's first code and another's second is therefore an unbiased estimate of their cosine similarity, with a variance
that can be computed from the factors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pixelweir.functions.arrays import to_matrix

_MIN_BITS = 256


class RotationCoder:
    """Binary quantizer for ``dims``-dimensional vectors. The same ``seed`` gives the same rotations in every task."""

    def __init__(self, dims: int, seed: int):
        self._dims = dims
        self.n_bits = max(_MIN_BITS, 64 * math.ceil(dims / 64))
        rng = np.random.default_rng([seed, dims])
        q, r = np.linalg.qr(rng.standard_normal((2, self.n_bits, dims)))
        self._rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's packed sign bits and correction factors for both rotations."""
        rotated = (unit_vectors @ self._rotations.reshape(-1, self._dims).T).reshape(
            len(unit_vectors), 2, self.n_bits
        )
        codes = np.packbits(rotated > 0, axis=2).reshape(len(unit_vectors), -1)
        return codes, np.abs(rotated).sum(axis=2) / math.sqrt(self.n_bits)

    def decode(
        self, bits: np.ndarray, factors: np.ndarray, rotation: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased vector estimates from one rotation's sign bits, and their per-direction variances."""
        signs = (
            2 * bits.reshape(len(bits), 2, self.n_bits)[:, rotation].astype(np.float32)
            - 1
        )
        factor = factors[:, rotation]
        vertices = signs @ (self._rotations[rotation] / math.sqrt(self.n_bits)).astype(
            np.float32
        )
        return vertices / factor[:, None], (1 / factor**2 - 1) / (self.n_bits - 1)

    def deviations(
        self, var_a: np.ndarray, var_b: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Bound the standard deviation of each pair's estimate, given its variances and a cosine >= ``min_cosine``."""
        return np.sqrt(
            (1 - min_cosine**2) * np.add.outer(var_a, var_b)
            + (self._dims - 1) * np.outer(var_a, var_b)
        )


class LshBands:
    """Bit-sampling LSH with ``width`` bits per band and enough bands for a false negative rate <= ``miss_rate``."""

    def __init__(self, width: int, min_cosine: float, miss_rate: float, seed: int):
        n_bits = 2 * _MIN_BITS
        p_flip = math.acos(min_cosine) / math.pi
        n_flips = np.arange(n_bits + 1)
        pmf = (
            np.array([float(math.comb(n_bits, k)) for k in n_flips])
            * p_flip**n_flips
            * (1 - p_flip) ** n_flips[::-1]
        )
        p_band_mismatch = 1 - (1 - n_flips / n_bits) ** width
        self.count = 1
        while pmf @ p_band_mismatch**self.count > miss_rate:
            self.count += 1
        self._places = np.random.default_rng(seed).random((self.count, width))

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Pack the sampled bits into integer bucket keys, with shape (n_codes, n_bands)."""
        sampled_bits = bits[:, (self._places * bits.shape[1]).astype(int)]
        return sampled_bits @ (1 << np.arange(self._places.shape[1], dtype=np.int64))


def iter_unit_vectors_by_dim(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized vectors."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        yield row_indices, normalize_rows(to_matrix(vectors.take(row_indices)))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so its squared norm cannot overflow or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
