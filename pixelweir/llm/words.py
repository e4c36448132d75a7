"""Vectorized word tokenization for batches of texts. A word is a run of characters other than ASCII whitespace."""

import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pixelweir.llm.batches import as_numpy

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio, the usual odd multiplier for combining hashes.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of an array of texts as one flat, dictionary-encoded sequence. Null texts are treated as empty.

    ``ids`` indexes into ``vocabulary``, so per-word properties are computed only once per distinct word.
    Text ``i`` has ``counts[i]`` words starting at ``offsets[i]``, and ``owners`` holds the text index of each word.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        self.owners = as_numpy(pc.list_parent_indices(word_lists))
        non_empty = as_numpy(pc.binary_length(words)) > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            self.owners = self.owners[non_empty]
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = as_numpy(encoded.indices)
        self.offsets = np.searchsorted(self.owners, np.arange(len(texts) + 1))
        self.counts = np.diff(self.offsets)

    def joined(self, bounds: np.ndarray) -> "Words":
        """Return a shallow copy that merges the texts between consecutive ``bounds`` into one text."""
        merged = copy.copy(self)
        merged.offsets = self.offsets[bounds]
        merged.counts = np.diff(merged.offsets)
        merged.owners = np.repeat(np.arange(len(merged.counts)), merged.counts)
        return merged

    def total(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Sum over the words of each text, given one integer or boolean value per vocabulary entry."""
        return segment_sums(as_numpy(vocabulary_values)[self.ids], self.offsets)

    def matching(self, pattern: str) -> np.ndarray:
        """Count the words in each text that contain a match for ``pattern``."""
        return self.total(pc.match_substring_regex(self.vocabulary, pattern))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[self.ids]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hash ``values`` over the ``width``-word window starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        hashes = np.zeros(len(values), np.uint64)
        for shift in range(width):
            hashes = combine_hashes(
                hashes, np.where(shift < remaining, np.roll(values, -shift), 0)
            )
        return hashes

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram of length ``width`` that repeats within that text."""
        starts = np.flatnonzero(self.remaining() >= width)
        keys = combine_hashes(
            self.windows(self.ids.astype(np.uint64) + 1, width),
            self.owners.astype(np.uint64),
        )[starts]
        order = np.argsort(keys)
        duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        duplicate_starts = starts[
            order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        ]
        covered = np.zeros(len(self.ids), bool)
        for shift in range(width):
            covered[duplicate_starts + shift] = True
        return segment_sums(covered, self.offsets)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one value into each unsigned 64-bit hash. The result depends on the order in which values are mixed in."""
    mixed = (hashes + values) * _GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    return mixed * _GOLDEN_RATIO_64


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])
