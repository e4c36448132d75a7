"""Compute MinHash signatures and parity sketches of shingle sets for batches of texts.

Min-max hashing (Ji et al., 2013) keeps both the minimum and the maximum value under each permutation. Each matches
between two sets with probability equal to their Jaccard similarity, so a signature of the same length needs half as
many permutations. The two values are sampled without replacement, which also slightly lowers the estimate's variance.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pixelweir.llm.words import Words, combine_hashes

_PERMUTATIONS_PER_BAND = 3


class MinMaxHasher:
    """Min-max hasher for locality-sensitive hashing (LSH).

    Uses enough bands that two sets with similarity ``threshold`` share no bucket with probability at most ``miss_rate``.
    """

    def __init__(self, width: int, threshold: float, miss_rate: float, seed: int):
        band_match_prob = threshold ** (2 * _PERMUTATIONS_PER_BAND)
        self.n_bands = (
            math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob))
            if threshold < 1
            else 1
        )
        self._width = width
        shape = (2, self.n_bands * _PERMUTATIONS_PER_BAND)
        factors, self._shifts = np.random.default_rng(seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        self._factors = factors | 1

    def sign(self, texts: pa.Array) -> dict:
        """Return each text's shingle count, shingle set digest (null for an empty set) and LSH buckets."""
        shingle_sets = hash_shingles(texts, self._width)
        non_empty_sets = [shingles for shingles in shingle_sets if len(shingles)]
        bands = self.signatures(non_empty_sets).reshape(
            len(non_empty_sets), self.n_bands, 2 * _PERMUTATIONS_PER_BAND
        )
        buckets = np.arange(self.n_bands, dtype=np.uint64) << 32
        for values in np.moveaxis(bands, 2, 0):
            buckets = combine_hashes(buckets, values)
        offsets = np.cumsum(
            [0, *(self.n_bands * bool(len(shingles)) for shingles in shingle_sets)],
            dtype=np.int32,
        )
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "buckets": pa.ListArray.from_arrays(
                offsets, buckets.ravel().view(np.int64)
            ),
        }

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the min and max hash per permutation, shaped (n_sets, n_permutations, 2). Sets must be non-empty."""
        min_max = np.empty((len(shingle_sets), len(self._factors), 2), np.uint32)
        if shingle_sets:
            hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
            starts = np.cumsum([0, *map(len, shingle_sets[:-1])])
            permuted = np.empty_like(hashes)
            for index, (factor, shift) in enumerate(zip(self._factors, self._shifts)):
                np.add(np.multiply(hashes, factor, out=permuted), shift, out=permuted)
                min_max[:, index, 0] = np.minimum.reduceat(permuted, starts)
                min_max[:, index, 1] = np.maximum.reduceat(permuted, starts)
        return min_max

    def sketch(self, texts: pa.Array) -> dict:
        """Return each text's shingle count and ``parity`` bitmap.

        The bitmap has two to four bits per shingle, and each shingle flips one bit. The Hamming distance between two
        bitmaps is a lower bound on the size of their sets' symmetric difference (Sandes et al., 2020).
        """
        shingle_sets = hash_shingles(texts, self._width)
        parities = []
        for shingles in shingle_sets:
            n_bits = max(64, 2 << len(shingles).bit_length())
            flip_counts = np.bincount(
                (shingles >> 24).astype(np.int64) % n_bits, minlength=n_bits
            )
            parities.append(np.packbits(flip_counts & 1).tobytes())
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "parity": parities,
        }


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated 64-bit hashes of each text's ``shingle_set``."""
    words = Words(pc.ascii_lower(texts))
    window_hashes = words.windows(words.hashes(), width)
    shingle_sets = []
    for start, n_words in zip(words.offsets.tolist(), words.counts.tolist()):
        shingles = np.sort(
            window_hashes[start : start + min(n_words, max(n_words - width + 1, 1))]
        )
        shingle_sets.append(
            np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
        )
    return shingle_sets


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``width``-word shingles, lowercasing ASCII letters only.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def fold_parities(parities: list[bytes], n_bytes: int) -> np.ndarray:
    """XOR-fold parity bitmaps of at least ``n_bytes`` down to that size and return them as rows of 64-bit words.

    The result is the same as if every bitmap had been built with ``n_bytes`` bytes.
    """
    rows = [
        np.frombuffer(parity, np.uint64).reshape(-1, n_bytes // 8)
        for parity in parities
    ]
    return np.array(
        [row[0] if len(row) == 1 else np.bitwise_xor.reduce(row) for row in rows]
    )
