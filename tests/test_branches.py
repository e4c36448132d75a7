"""Tests for random forests that do not fit in memory and are trained as a table of branches."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from pixelweir.ml.branches import StoredTrees, _concat_block_columns
from pixelweir.ml.forest import Forest
from pixelweir.ml.splits import (
    Node,
    Rows,
    Splitter,
    add_votes,
    predict_by_majority_vote,
)
from pixelweir.ml.stages import predict
from pixelweir.sinks.models import ModelStore


def make_quadrant_df(spark, n_rows: int, seed: int):
    """Generate dense and sparse vectors labelled by the signs of their first two features, with 2% label noise."""
    rng = np.random.default_rng(seed)
    points = rng.standard_normal((n_rows, 3))
    labels = np.where(
        rng.random(n_rows) < 0.02, 7, (points[:, 0] > 0) + 3 * (points[:, 1] > 0)
    )
    rows = [
        (
            i,
            label,
            (
                Vectors.dense([*point, 0])
                if i % 2
                else Vectors.sparse(4, [0, 1], point[:2])
            ),
        )
        for i, (label, point) in enumerate(zip(labels.tolist(), points.tolist()))
    ]
    return spark.createDataFrame(rows, ["id", "label", "features"])


def predictions(model, df) -> list[int]:
    return [row.prediction for row in sorted(predict(model, df).collect())]


def test_large_forest_is_stored_as_table_and_predictions_match_after_reload(
    spark, tmp_path
):
    model = Forest().fit(make_quadrant_df(spark, 6000, seed=0))
    test_df = make_quadrant_df(spark, 500, seed=1)
    assert isinstance(model.stages[1], StoredTrees)
    assert spark.read.parquet(model.stages[1].folder).count() == 100
    store = ModelStore(spark, str(tmp_path / "m[1]"))
    store.save(model)
    predicted = predictions(store.load(), test_df)
    assert predicted == predictions(model, test_df)
    assert np.equal(predicted, [row.label for row in test_df.collect()]).mean() >= 0.95


@pytest.mark.parametrize("max_depth", [1, 30])
def test_trees_are_unchanged_when_rows_exceed_task_memory_limit(
    spark, monkeypatch, max_depth
):
    monkeypatch.setattr("pixelweir.ml.forest._MOST_NODES_IN_MEMORY", 0)
    forest = Forest(n_trees=3, max_depth=max_depth)
    train_df = make_quadrant_df(spark, 1000, seed=0)
    baseline_model = forest.fit(train_df)
    monkeypatch.setattr("pixelweir.ml.branches._BYTES_PER_TASK", 20_000)
    partitioned_model = forest.fit(train_df.repartition(3))

    def read_leaf_votes(model) -> list:
        branches = spark.read.parquet(model.stages[1].folder).collect()
        return sorted(
            np.concatenate([row.votes for row in branches]).reshape(-1, 5).tolist()
        )

    assert spark.read.parquet(partitioned_model.stages[1].folder).count() >= 6
    assert read_leaf_votes(partitioned_model) == read_leaf_votes(baseline_model)
    assert predictions(partitioned_model, train_df) == predictions(
        baseline_model, train_df
    )


@pytest.mark.parametrize("n_bins", [16, 300])
def test_split_minimizes_gini_impurity_over_candidates(n_bins):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, n_bins, (400, 10)).astype(np.min_scalar_type(n_bins - 1))
    keys = rng.integers(0, 2**62, 400)
    classes = rng.integers(0, 3, 400)
    splitter = Splitter(9, 3, n_bins, 30, 1, 42)
    rows = Rows.of(pa.array([row.tobytes() for row in bins]), n_bins)
    sampled_rows, weights = splitter.drawn(Node(0), rows, keys)
    bootstrap = sampled_rows.places.repeat(weights.astype(int))

    def compute_impurity(feature: int, threshold: int) -> float:
        sides = [
            classes[bootstrap][(bins[bootstrap, feature] > threshold) == side]
            for side in (0, 1)
        ]
        return sum(
            len(side) - np.square(np.bincount(side)).sum() / len(side)
            for side in sides
            if len(side)
        )

    candidates = set(splitter.candidates(0, np.array([1])).ravel())
    min_impurity = min(
        compute_impurity(feature, threshold)
        for feature in candidates
        for threshold in range(n_bins)
    )
    tree = splitter.grow(Node(0), rows, keys, classes)
    assert len(candidates) == 3 and 340 < len(bootstrap) < 460
    assert compute_impurity(tree["features"][0], tree["cuts"][0]) == pytest.approx(
        min_impurity
    )


def make_padded_rows(
    n_bins: int = 16,
) -> tuple[np.ndarray, Rows, np.ndarray, np.ndarray]:
    """Return bins for 900 features, their ``Rows``, keys and classes. Most rows are zero-padded after 90 features."""
    rng = np.random.default_rng(0)
    lengths = np.where(np.arange(2000) % 50, 90, 900)
    bins = rng.integers(0, n_bins, (2000, 901), np.min_scalar_type(n_bins - 1)) * (
        np.arange(901) < lengths[:, None]
    )
    rows = Rows.of(
        pa.array([row[: length + 1].tobytes() for row, length in zip(bins, lengths)]),
        n_bins,
    )
    return bins, rows, rng.integers(0, 2**62, 2000), rng.integers(0, 3, 2000)


def test_histograms_skip_padding_without_changing_tree(monkeypatch):
    (bins, rows, keys, classes), values_scanned, original_histograms = (
        make_padded_rows(),
        [],
        Splitter.histograms,
    )

    def histograms_spy(splitter, batch_bins, *args):
        values_scanned[-1] += batch_bins.size
        return original_histograms(splitter, batch_bins, *args)

    def grow_tree(input_rows: Rows) -> dict:
        values_scanned.append(0)
        return Splitter(900, 3, 16, 30, 1, 42).grow(Node(0), input_rows, keys, classes)

    monkeypatch.setattr(Splitter, "histograms", histograms_spy)
    monkeypatch.setattr("pixelweir.ml.splits._VALUES_AT_ONCE", 1000)
    np.testing.assert_equal(
        grow_tree(rows),
        grow_tree(Rows.of(pa.array([row.tobytes() for row in bins]), 16)),
    )
    assert values_scanned[0] < values_scanned[1] / 2


@pytest.mark.parametrize("n_bins", [16, 256, 300])
def test_votes_match_naive_traversal_without_copying_rows_at_every_level(
    monkeypatch, n_bins
):
    (bins, rows, keys, classes), copies, original_only = (
        make_padded_rows(n_bins),
        [],
        Rows.only,
    )
    tree = Splitter(90, 3, n_bins, 30, 1, 42).grow(Node(0), rows, keys, classes)
    n_splits = (tree["features"] >= 0).cumsum()
    totals = np.ones((len(bins), 3), np.int64)

    def traverse(row: np.ndarray, node: int = 0) -> np.ndarray:
        while tree["features"][node] >= 0:
            node = (
                2 * n_splits[node]
                - 1
                + (row[tree["features"][node]] > tree["cuts"][node])
            )
        return tree["votes"].reshape(-1, 3)[node - n_splits[node]]

    monkeypatch.setattr(
        Rows,
        "only",
        lambda self, selection: copies.append(len(selection))
        or original_only(self, selection),
    )
    add_votes(totals, rows, **tree)
    np.testing.assert_array_equal(totals - 1, [traverse(row) for row in bins])
    assert len(copies) <= 5


@pytest.mark.parametrize("n_bins", [16, 300])
def test_sums_by_bin_skips_padding_and_matches_naive_sums(monkeypatch, n_bins):
    (bins, rows, keys, classes), values_read, original_at_each = (
        make_padded_rows(n_bins),
        [],
        Rows.at_each,
    )
    splitter = Splitter(900, 3, n_bins, 30, 1, 42)
    weights = keys % 3 + 1.0
    sizes = keys % 100 + 1.0
    candidates = splitter.candidates(0, np.array([1]))
    expected = np.zeros((n_bins, 4, 30, 1))
    for i, (feature,) in enumerate(candidates):
        np.add.at(expected, (bins[:, feature], classes, i, 0), weights)
        np.add.at(expected, (bins[:, feature], 3, i, 0), sizes)

    def at_each_spy(subset: Rows, features: np.ndarray) -> np.ndarray:
        values_read.append(len(subset.places) * len(features))
        return original_at_each(subset, features)

    monkeypatch.setattr(Rows, "at_each", at_each_spy)
    np.testing.assert_array_equal(
        splitter.sums_by_bin(candidates, rows, classes, weights, sizes), expected
    )
    assert sum(values_read) < len(bins) * len(candidates) / 2


def test_rows_without_padding_are_fetched_once_per_level(monkeypatch):
    (_, rows, keys, classes), fetches, original_at_each = (
        make_padded_rows(),
        [],
        Rows.at_each,
    )
    splitter = Splitter(90, 3, 16, 4, 1, 42)
    tree = splitter.grow(Node(0), rows, keys, classes)
    monkeypatch.setattr("pixelweir.ml.splits._VALUES_AT_ONCE", 1000)
    monkeypatch.setattr(
        Rows,
        "at_each",
        lambda *args: fetches.append(len(args[1])) or original_at_each(*args),
    )
    np.testing.assert_equal(splitter.grow(Node(0), rows, keys, classes), tree)
    assert fetches == [10] * 4


@pytest.mark.parametrize("n_classes", [1, 3])
def test_majority_vote_stops_early_without_changing_predictions(monkeypatch, n_classes):
    (_, rows, keys, classes), rows_scored = make_padded_rows(), []
    splitter, classes = (
        Splitter(90, n_classes, 16, 30, 1, 42),
        classes * (keys % 4 == 0) % n_classes,
    )
    trees = [
        tuple(splitter.grow(Node(tree), rows, keys, classes).values())
        for tree in range(40)
    ]
    totals = np.zeros((len(keys), n_classes), np.int64)
    for tree in trees:
        add_votes(totals, rows, *tree)

    def add_votes_spy(vote_totals: np.ndarray, subset: Rows, *tree) -> None:
        rows_scored.append(len(subset.places))
        add_votes(vote_totals, subset, *tree)

    np.testing.assert_array_equal(
        predict_by_majority_vote(rows, trees, n_classes, None), totals.argmax(axis=1)
    )
    monkeypatch.setattr("pixelweir.ml.splits.add_votes", add_votes_spy)
    np.testing.assert_array_equal(
        predict_by_majority_vote(rows, trees, n_classes, len(trees)),
        totals.argmax(axis=1),
    )
    assert sum(rows_scored) < 0.8 * len(trees) * len(keys)


@pytest.mark.parametrize("n_bins", [16, 300])
def test_concatenating_blocks_keeps_one_copy_of_rows_in_memory(n_bins):
    bins, _, keys, classes = make_padded_rows(n_bins)
    blocks = (
        pa.record_batch(
            {
                "key": keys[idx],
                "class_no": classes[idx],
                "bins": [row.tobytes() for row in bins[idx]],
            }
        )
        for idx in np.split(np.arange(len(bins)), 50)
    )
    tracemalloc.start()
    try:
        rows, *other_columns = _concat_block_columns(
            blocks, Splitter(900, 3, n_bins, 30, 1, 42), bins.nbytes
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(rows.at_each(np.arange(901)[:, None]).T, bins)
    np.testing.assert_array_equal(other_columns, [keys, classes])
    assert peak_bytes < 1.3 * bins.nbytes
