"""The arithmetic of Gini splits on binned rows, inside tasks.

Every random choice is a hash of the tree and of a row or node, and all counts are whole numbers. So a node is split
in the same way whether one task holds its rows or many do.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pixelweir.ml.hashing import splitmix64

# A tree's vote is shared out in whole parts, so that the order of the trees cannot change their sum.
_VOTE_SCALE = 1 << 20
_VALUES_AT_ONCE = 50_000
_MIN_CANDIDATES_PER_CHUNK = 9
# Putting rows aside copies the others, which pays once less than this share of them is left.
_COMPACTION_THRESHOLD = 0.9
_LEVELS_PER_PASS = 6
_BRANCHES_PER_TALLY = 8
_MIN_GAIN = 1e-9
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)]) * 2.0**64
)

# For each level from the root down: a feature, the highest bin that goes left, and 1 if the way leads right.
Path = tuple[tuple[int, int, int], ...]


class Node(NamedTuple):
    tree: int
    path: Path = ()

    @property
    def number(self) -> int:
        """The root is 1, and the children of n are 2n and 2n + 1."""
        return reduce(lambda number, step: 2 * number + step[2], self.path, 1)


class Rows(NamedTuple):
    """Some rows of a batch: their ``places`` in it, and where their bins start and end among all ``bins``."""

    bins: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, binned: pa.Array, n_bins: int) -> "Rows":
        binned = binned.cast(pa.large_binary())
        bin_type = np.min_scalar_type(n_bins - 1)
        _, offsets, values = binned.buffers()
        bounds = (
            np.frombuffer(offsets, np.int64, len(binned) + 1, 8 * binned.offset)
            // bin_type.itemsize
        )
        return cls(
            np.frombuffer(values, bin_type, bounds[-1]),
            np.arange(len(binned)),
            bounds[:-1],
            bounds[1:] - 1,
        )

    def at(self, features: np.ndarray | int) -> np.ndarray:
        return self.bins.take(np.minimum(self.starts + features, self.ends))

    def at_each(
        self, candidates: np.ndarray, node_of: np.ndarray | int = 0
    ) -> np.ndarray:
        """Bins by (candidate, row) for features by (candidate, node). Each row is fetched from memory once."""
        by_node, node_of = candidates.T.copy(), np.broadcast_to(
            node_of, self.places.shape
        )
        found = np.empty((len(candidates), len(node_of)), self.bins.dtype)
        step = _VALUES_AT_ONCE // len(candidates)
        for some in (
            slice(start, start + step) for start in range(0, len(node_of), step)
        ):
            places = by_node.take(node_of[some], axis=0)
            places += self.starts[some, None]
            found[:, some] = self.bins.take(
                np.minimum(places, self.ends[some, None], out=places)
            ).T
        return found

    def only(self, wanted: np.ndarray) -> "Rows":
        kept = np.flatnonzero(wanted)
        return Rows(self.bins, self.places[kept], self.starts[kept], self.ends[kept])

    def along(self, path: Path) -> "Rows":
        rows = self
        for feature, cut, side in path:
            rows = rows.only((rows.at(feature) > cut) == side)
        return rows


@dataclass(frozen=True)
class Splitter:
    """A Poisson bootstrap per tree, and per node the best split among the square root of the features."""

    n_features: int
    n_classes: int
    n_bins: int
    max_depth: int
    min_leaf_rows: int
    seed: int

    def drawn(
        self, node: Node, rows: Rows, keys: np.ndarray
    ) -> tuple[Rows, np.ndarray]:
        """The rows that reach a node and are in its tree's bootstrap, and how often each of them was drawn."""
        rows = rows.along(node.path)
        weights = np.searchsorted(
            _POISSON_THRESHOLDS, self._hash(node.tree, keys[rows.places])
        ).astype(float)
        return rows.only(weights > 0), weights[weights > 0]

    def candidates(self, tree: int, numbers: np.ndarray) -> np.ndarray:
        """Different features for each node, as (candidate, node), drawn by Floyd's algorithm."""
        count = math.ceil(math.sqrt(self.n_features))
        tops = np.arange(self.n_features - count, self.n_features, dtype=np.uint64)[
            :, None
        ]
        chosen = (splitmix64(self._hash(~tree, numbers) + tops) % (tops + 1)).astype(
            np.intp
        )
        for at in range(1, count):
            chosen[at, (chosen[:at] == chosen[at]).any(axis=0)] = (
                self.n_features - count + at
            )
        return chosen

    def first_slots(
        self, classes: np.ndarray, node_of: np.ndarray | int = 0
    ) -> np.ndarray:
        """Where the bins of each row's node and class begin in a histogram. That is the same for all candidates."""
        return (node_of * self.n_classes + classes) * np.intp(self.n_bins)

    def histograms(
        self,
        bins: np.ndarray,
        first_slots: np.ndarray | int,
        weights: np.ndarray,
        n_nodes: int = 1,
    ) -> np.ndarray:
        """The rows' weights by (bin, class, candidate, node), from their bins by (candidate, row)."""
        sums = np.empty((self.n_bins, self.n_classes, len(bins), n_nodes))
        slots = np.empty(len(weights), np.intp)
        for at, own in enumerate(bins):
            counted = np.bincount(
                np.add(first_slots, own, out=slots), weights, sums[:, :, at].size
            )
            sums[:, :, at] = counted.reshape(n_nodes, self.n_classes, self.n_bins).T
        return sums

    def sums_by_bin(
        self,
        candidates: np.ndarray,
        rows: Rows,
        classes: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """One node's ``histograms``, with the rows' ``sizes`` as one more class. Padding is not gone through."""
        sums = np.zeros((self.n_bins, self.n_classes + 1, len(candidates), 1))
        order = candidates[:, 0].argsort()
        totals = np.append(np.bincount(classes, weights, self.n_classes), sizes.sum())
        for some in np.array_split(
            order, math.ceil(len(order) / _MIN_CANDIDATES_PER_CHUNK)
        ):
            reaches = rows.starts + candidates[some[0], 0] < rows.ends
            if not reaches.any():
                break
            if reaches.mean() < _COMPACTION_THRESHOLD:
                rows = rows.only(reaches)
                classes = classes[reaches]
                weights = weights[reaches]
                sizes = sizes[reaches]
            bins = rows.at_each(candidates[some])
            sums[:, :-1, some] = self.histograms(
                bins, self.first_slots(classes), weights
            )
            sums[:, -1:, some] = self.histograms(bins, 0, sizes)[:, :1]
        sums[0] = totals[:, None, None] - sums[1:].sum(axis=0)
        return sums

    def best_cuts(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest gain by (candidate, node) and its cut. The gain is 0 where no cut is of use."""
        left = histograms.copy()
        for bin_no in range(1, self.n_bins):
            left[bin_no] += left[bin_no - 1]
        sides = left, left[-1] - left
        sizes = [side.sum(axis=1) for side in sides]
        purity = sum(
            np.einsum("bckn,bckn->bkn", side, side) / np.maximum(size, 1)
            for side, size in zip(sides, sizes)
        )
        gains = purity - purity[-1]
        gains *= (np.minimum(*sizes) >= self.min_leaf_rows) & (gains > _MIN_GAIN)
        return gains.max(axis=0), gains.argmax(axis=0)

    def may_split(self, counts: np.ndarray, depth: int) -> np.ndarray:
        is_mixed = np.count_nonzero(counts, axis=-1) > 1
        return (
            is_mixed
            & (counts.sum(axis=-1) >= 2 * self.min_leaf_rows)
            & (depth < self.max_depth)
        )

    def grow(
        self, node: Node, rows: Rows, keys: np.ndarray, classes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """The ``branch`` below a node whose rows are all here."""
        return build_branch(
            node,
            *map(
                np.concatenate,
                zip(*self._levels(node, *self.drawn(node, rows, keys), classes)),
            ),
        )

    def _levels(
        self, node: Node, rows: Rows, weights: np.ndarray, classes: np.ndarray
    ) -> Iterator[tuple]:
        numbers, node_of = np.array([node.number]), np.zeros(len(weights), np.intp)
        classes = classes[rows.places].astype(np.intp)

        def keep(wanted: np.ndarray) -> None:
            nonlocal rows, weights, classes, node_of, numbers
            if not wanted.all():
                stays = wanted[node_of]
                rows, weights, classes = (
                    rows.only(stays),
                    weights[stays],
                    classes[stays],
                )
                node_of, numbers = (wanted.cumsum() - 1)[node_of[stays]], numbers[
                    wanted
                ]

        for depth in range(len(node.path), self.max_depth + 1):
            counts = np.bincount(
                node_of * self.n_classes + classes,
                weights,
                len(numbers) * self.n_classes,
            )
            counts = counts.reshape(-1, self.n_classes)
            features, cuts = np.full((2, len(numbers)), -1)
            keep(is_open := self.may_split(counts, depth))
            if len(numbers):
                candidates = self.candidates(node.tree, numbers)
                gains, tried_cuts = self._tried(
                    candidates, counts[is_open], rows, classes, weights, node_of
                )
                best = gains.argmax(axis=0), np.arange(len(numbers))
                features[is_open], cuts[is_open] = np.where(
                    gains[best] > 0, (candidates[best], tried_cuts[best]), -1
                )
                keep(gains[best] > 0)
            is_split = features >= 0
            yield features, cuts, counts[~is_split]
            if not len(numbers):
                return
            node_of = 2 * node_of + (
                rows.at(features[is_split][node_of]) > cuts[is_split][node_of]
            )
            numbers = (2 * numbers[:, None] + (0, 1)).ravel()

    def _tried(
        self,
        candidates: np.ndarray,
        counts: np.ndarray,
        rows: Rows,
        classes: np.ndarray,
        weights: np.ndarray,
        node_of: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``best_cuts`` of a level whose nodes have ``counts`` per class.

        Candidates are tried in ascending order, so that a row can be put aside once only its padding is left, and a
        node once all its rows are. What a histogram then lacks of the node's counts belongs in its first bin.
        """
        order = candidates.argsort(axis=0)
        nodes = np.arange(len(counts))
        ascending = np.take_along_axis(candidates, order, axis=0)
        gains = np.zeros(order.shape)
        cuts = np.zeros(order.shape, np.intp)
        at_once = max(
            _MIN_CANDIDATES_PER_CHUNK,
            _VALUES_AT_ONCE // max(len(weights), counts.size * self.n_bins),
        )
        if (
            np.mean(rows.starts + ascending[-1].take(node_of) < rows.ends)
            >= _COMPACTION_THRESHOLD
        ):
            # No rows would be put aside, so each is fetched once for all its candidates.
            at_once = len(order)
        for first in range(0, len(order), at_once):
            features, places = (
                values[first : first + at_once] for values in (ascending, order)
            )
            reaches = rows.starts + features[0, nodes].take(node_of) < rows.ends
            if not reaches.any():
                break
            if reaches.mean() < _COMPACTION_THRESHOLD:
                rows = rows.only(reaches)
                classes = classes[reaches]
                weights = weights[reaches]
                has_rows = (
                    np.bincount(node_of := node_of[reaches], minlength=len(nodes)) > 0
                )
                node_of = (has_rows.cumsum() - 1).take(node_of)
                nodes = nodes[has_rows]
            bins, totals = (
                rows.at_each(features[:, nodes], node_of),
                counts[nodes].T[:, None],
            )
            slots, step = self.first_slots(classes, node_of), max(
                1, _VALUES_AT_ONCE // (totals.size * self.n_bins)
            )
            for some in (
                slice(start, start + step) for start in range(0, len(bins), step)
            ):
                histograms = self.histograms(bins[some], slots, weights, len(nodes))
                histograms[0] = totals - histograms[1:].sum(axis=0)
                tried = places[some, nodes], nodes
                gains[tried], cuts[tried] = self.best_cuts(histograms)
        return gains, cuts

    def _hash(self, salt: int, values: np.ndarray) -> np.ndarray:
        start = splitmix64(
            splitmix64(np.array([self.seed]).view(np.uint64))
            + np.array([salt]).view(np.uint64)
        )
        return splitmix64(values.view(np.uint64) ^ start)


def build_branch(
    node: Node, features: np.ndarray, cuts: np.ndarray, leaf_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """A node and all below it, level by level. A leaf has the feature -1, and ``votes`` for every class."""
    votes = np.rint(
        _VOTE_SCALE
        * leaf_counts
        / np.maximum(leaf_counts.sum(axis=1, keepdims=True), 1)
    )
    arrays = {"path": node.path, "features": features, "cuts": cuts, "votes": votes}
    return {name: np.array(values, np.int32).ravel() for name, values in arrays.items()}


def predict_by_majority_vote(
    rows: Rows, branches: Iterable[tuple], n_classes: int, n_trees: int | None
) -> np.ndarray:
    """Each row's class with the most votes. A row is put aside once the trees still to vote cannot change that."""
    totals = np.zeros((len(rows.places), n_classes), np.int64)
    for count, arrays in enumerate(branches, 1):
        add_votes(totals, rows, *arrays)
        if n_trees and 2 * count > n_trees and count % _BRANCHES_PER_TALLY == 0:
            ranked = np.sort(totals[rows.places], axis=1)
            lead = ranked[:, -1] - ranked[:, -2:-1].sum(axis=1)
            # Rounding can add half a part per class to a vote.
            to_come = n_trees * (_VOTE_SCALE + n_classes) - ranked.sum(axis=1)
            rows = rows.only(lead <= to_come)
            if not len(rows.places):
                break
    return totals.argmax(axis=1)


def add_votes(
    totals: np.ndarray,
    rows: Rows,
    path: np.ndarray,
    features: np.ndarray,
    cuts: np.ndarray,
    votes: np.ndarray,
) -> None:
    """Add a branch's votes to the ``totals`` of the rows that reach it."""
    rows = rows.along(path.reshape(-1, 3).tolist())
    is_split = features >= 0
    # A leaf is its own left child and no bin is above its cut, so rows can wait there until they are put aside.
    n_splits = is_split.cumsum()
    left_child = np.where(is_split, 2 * n_splits - 1, np.arange(len(features)))
    features = np.maximum(features, 0, dtype=np.intp)
    cuts = cuts.astype(rows.bins.dtype)
    reached = rows.places
    ends = np.empty(len(totals), np.intp)
    at = np.zeros(len(rows.places), np.intp)
    while len(at):
        for _ in range(_LEVELS_PER_PASS):
            at = left_child.take(at) + (rows.at(features.take(at)) > cuts.take(at))
        ends[rows.places], goes_on = at, is_split.take(at)
        rows = rows.only(goes_on)
        at = at.compress(goes_on)
    ends = ends.take(reached)
    won = votes.reshape(-1, totals.shape[1]).take(ends - n_splits.take(ends), axis=0)
    totals[reached if len(reached) < len(totals) else slice(None)] += won
