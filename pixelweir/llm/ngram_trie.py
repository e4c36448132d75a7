"""Store one shard of an n-gram model as an Elias-Fano trie in a memory-mapped file (Pibiri and Venturini, 2017).

A trie path consists of the previous token, the predicted token, and then the earlier tokens in reverse order. Each
level stores the sorted children of all parent nodes as one monotone sequence, a monotone sequence of pointers into
it, and one byte each for a node's smoothed log probability and its back-off weight.

Smoothing puts a Dirichlet prior on each context (MacKay and Peto, 1995):

    P(w | u v) = (P(w | v) + c(u v w) / strength) * backoff(u v),  with backoff(u v) = 1 / (1 + c(u v) / strength).

The first factor is stored on the path of ``w`` and the second on the path of ``v``. A token's contribution to a text's
log probability therefore takes one traversal, in a shard that only needs the n-grams ending in the same two tokens.
"""

import uuid
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs

from pixelweir.llm.integer_codes import VALUE_BATCH_SIZE, EliasFano, QuantisedArray
from pixelweir.llm.token_blocks import UNKNOWN, Unigrams
from pixelweir.storage import get_task_file_system

# By Heaps' law, a word's number of distinct successors grows roughly as this power of its count, so its prior does too.
_HEAPS_EXPONENT = 0.75
_STRENGTH_PER_SUCCESSOR = 4.0
# Lookups are sorted only for speed. Rarer token ids are clamped to this value, so a token pair sorts in one pass.
_LAST_SORTED_TOKEN = (1 << 21) - 1


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet smoothing. ``strength`` is the pseudo-count of a two-token context; it halves with each extra token."""

    unigrams: Unigrams
    strength: float

    def bigram(
        self, previous: np.ndarray, tokens: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        context_counts = self.unigrams.count(previous)
        prior = _STRENGTH_PER_SUCCESSOR * (context_counts + 1) ** _HEAPS_EXPONENT
        return (counts + prior * self.unigrams.probability(tokens)) / (
            context_counts + prior
        )

    def weight(self, order: int) -> float:
        """Return the probability mass added per occurrence of an n-gram of order three or higher, before back-off."""
        return 2.0 ** (order - 3) / self.strength


class _TrieLevel(NamedTuple):
    pointers: EliasFano
    tokens: EliasFano
    probabilities: QuantisedArray
    backoffs: QuantisedArray

    def children(
        self, parents: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``parents`` that have a child for their token, and the matching child nodes.

        A child is stored as its token plus the last value before its parent's range, so lookups add the same offset.
        """
        starts = self.pointers.at(parents)
        ends = self.pointers.at(parents + 1)
        targets = self.tokens.at(starts) + tokens
        positions = self.tokens.successors(targets, within=(starts + 1, ends))
        found = np.flatnonzero(
            (starts < positions) & (self.tokens.at(positions) == targets)
        )
        return found, positions.take(found) - 1


class NgramTrie:
    """A shard loaded from ``uri``, or empty if it is None. Local files are memory-mapped; remote files are read."""

    def __init__(self, uri: str | None, smoothing: Smoothing):
        self._smoothing = smoothing
        self._levels: list[_TrieLevel] = []
        if uri is not None:
            file_system, path = get_task_file_system(uri)
            is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
            with (
                pa.memory_map(path) if is_local else file_system.open_input_file(path)
            ) as file:
                for row in zip(*pa.ipc.open_file(file).get_batch(0).columns):
                    pointers, tokens, probabilities, backoffs = (
                        cell.as_buffer() for cell in row
                    )
                    self._levels.append(
                        _TrieLevel(
                            EliasFano(pointers),
                            EliasFano(tokens),
                            QuantisedArray(probabilities),
                            QuantisedArray(backoffs),
                        )
                    )

    def log10_shares(self, paths: np.ndarray) -> np.ndarray:
        """Return each path's log probability at its deepest matching node plus the next token's log back-off weight."""
        pairs = np.stack(
            [np.minimum(column, _LAST_SORTED_TOKEN) for column in paths.T[:2]]
        ).T
        order = _argsort_rows(pairs)
        log_scores = np.empty(len(paths))
        for start in range(0, len(paths), VALUE_BATCH_SIZE):
            batch_indices = order[start : start + VALUE_BATCH_SIZE]
            log_scores[batch_indices] = self._descend(
                *paths.take(batch_indices, axis=0).T.copy()
            )
        return log_scores

    def _descend(
        self, previous: np.ndarray, tokens: np.ndarray, *history: np.ndarray
    ) -> np.ndarray:
        """Score paths. Adjacent paths with a common prefix share lookups; sorted paths read each level sequentially."""
        probabilities = np.full(len(tokens), np.nan)
        backoffs = np.zeros(len(tokens))
        rows = np.arange(len(tokens))
        nodes = np.zeros(len(tokens), np.int64)
        for depth, (level, column) in enumerate(
            zip(self._levels, (previous, tokens, *history))
        ):
            column = column.take(rows)
            is_run_start = _differs_from_previous(nodes) | _differs_from_previous(
                column
            )
            run_starts = np.flatnonzero(is_run_start)
            found, children = level.children(
                nodes.take(run_starts), column.take(run_starts)
            )
            nodes = np.full(len(run_starts), -1)
            nodes[found] = children
            nodes = nodes.take(is_run_start.cumsum() - 1)
            active_indices = np.flatnonzero(nodes >= 0)
            rows = rows.take(active_indices)
            nodes = nodes.take(active_indices)
            if depth:
                probabilities[rows] = level.probabilities.at(nodes)
            if 0 < depth < len(self._levels) - 1:
                backoffs[rows] = level.backoffs.at(nodes)
        unseen = np.flatnonzero(np.isnan(probabilities))
        probabilities[unseen] = np.log10(
            self._smoothing.bigram(previous[unseen], tokens[unseen], 0)
        )
        return probabilities + backoffs * (tokens != self._smoothing.unigrams.end_id)


def build_ngram_paths(
    tokens: np.ndarray, lengths: np.ndarray, order: int, end_id: int
) -> np.ndarray:
    """Build a path per token of concatenated texts. Context before a text's start is ``end_id``, then ``UNKNOWN``."""
    starts = np.cumsum(lengths) - lengths
    paths = np.empty((len(tokens), order), np.uint32)
    paths[:, 1] = shifted = tokens
    for column in (0, *range(2, order)):
        shifted = np.roll(shifted, 1)
        shifted[starts] = UNKNOWN if column else end_id
        paths[:, column] = shifted
    return paths


def merge_counts(
    paths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct paths in sorted order, with their summed counts."""
    order = _argsort_rows(paths)
    paths = paths.take(order, axis=0)
    run_starts = np.flatnonzero(
        reduce(np.logical_or, map(_differs_from_previous, paths.T))
    )
    cumulative_counts = np.append(0, counts.take(order).cumsum(dtype=np.int64))
    return paths.take(run_starts, axis=0), np.diff(
        cumulative_counts.take(run_starts), append=cumulative_counts[-1]
    ).astype(counts.dtype)


def write_trie(
    output_dir: str, paths: np.ndarray, counts: np.ndarray, smoothing: Smoothing
) -> str:
    """Write ``merge_counts`` output as a trie and return its file name, made unique so task attempts cannot collide."""
    levels = []
    is_run_start, parents, n_parents = (
        np.zeros(len(paths), bool),
        np.zeros(len(paths), np.int64),
        1,
    )
    masses = normalisers = np.empty(0)
    for depth in range(paths.shape[1]):
        is_active = paths[:, depth] != UNKNOWN
        is_run_start |= _differs_from_previous(paths[:, depth])
        if not is_active.all():
            active_indices = np.flatnonzero(is_active)
            paths, counts, parents, is_run_start = (
                values.take(active_indices, axis=0)
                for values in (paths, counts, parents, is_run_start)
            )
        run_starts = np.flatnonzero(is_run_start)
        node_parents = parents[run_starts]
        tokens = paths[:, depth][run_starts]
        totals = np.add.reduceat(counts, run_starts)
        if depth == 1:
            masses = smoothing.bigram(paths[:, 0][run_starts], tokens, totals)
            normalisers = 1 + totals * smoothing.weight(3)
        elif depth > 1:
            masses = masses[node_parents] + totals * smoothing.weight(depth + 1)
            normalisers = normalisers[node_parents] + totals * smoothing.weight(
                depth + 2
            )
        if depth + 1 == paths.shape[1]:
            normalisers = np.empty(0)
        gaps = np.where(
            _differs_from_previous(node_parents),
            tokens,
            np.diff(tokens.astype(np.int64), prepend=0),
        )
        levels.append(
            {
                "pointers": EliasFano.encode(
                    np.append(
                        0, np.bincount(node_parents, minlength=n_parents).cumsum()
                    )
                ),
                "tokens": EliasFano.encode(np.append(0, gaps.cumsum())),
                "probabilities": QuantisedArray.encode(
                    np.log10(masses), totals[: len(masses)]
                ),
                "backoffs": QuantisedArray.encode(
                    -np.log10(normalisers), totals[: len(normalisers)]
                ),
            }
        )
        parents, n_parents = np.cumsum(is_run_start) - 1, len(run_starts)

    file_name = f"{uuid.uuid4().hex}.arrow"
    batch = pa.RecordBatch.from_pylist(levels)
    file_system, base_path = get_task_file_system(output_dir)
    file_system.create_dir(base_path)
    with file_system.open_output_stream(
        f"{base_path}/{file_name}"
    ) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)
    return file_name


def _argsort_rows(paths: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically.

    This is a least-significant-digit radix sort. Because ``sort`` is several times faster than ``argsort``, each pass
    packs one digit of a row together with its index into a 64-bit key and sorts the keys directly.
    """
    index_bits = len(paths).bit_length()
    column_bits = int(paths.max(initial=1)).bit_length()
    row_indices = np.arange(len(paths), dtype=np.uint64)
    order = None
    for bit_offset in range(0, column_bits * paths.shape[1], 64 - index_bits):
        keys = np.zeros(len(paths), np.uint64)
        for shift, column in zip(count(-bit_offset, column_bits), paths.T[::-1]):
            if -column_bits < shift < 64 - index_bits:
                keys |= (
                    np.left_shift(column, shift, dtype=np.uint64)
                    if shift > 0
                    else column >> -shift
                )
        keys = keys if order is None else keys.take(order)
        keys <<= index_bits
        keys |= row_indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = (
            keys.view(np.int64) if order is None else order.take(keys.view(np.int64))
        )
    return order


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
