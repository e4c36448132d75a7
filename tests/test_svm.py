"""Tests comparing the distributed SVM with an exact local solver."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from pixelweir.ml import newton
from pixelweir.ml.hinge import fit_pairs
from pixelweir.ml.kernels import sample_landmarks
from pixelweir.ml.svm import Svm
from pixelweir.plans import features
from tests import brute_force


def make_clusters(
    seed: int, n_samples: int, cluster_std: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate points and labels for three imbalanced classes, which overlap unless ``cluster_std`` is small."""
    rng = np.random.default_rng(seed)
    labels = rng.choice([0, 2, 5], n_samples, p=[0.6, 0.3, 0.1])
    return (
        2 * np.eye(6)[labels] + 1 + cluster_std * rng.standard_normal((n_samples, 6)),
        labels,
    )


def to_labeled_df(spark, points: np.ndarray, labels: np.ndarray):
    rows = zip(range(len(labels)), labels.tolist(), points.tolist())
    return spark.createDataFrame(rows, "row_no int, label int, features array<double>")


def compute_svm_objective(
    weights: np.ndarray,
    intercept: float,
    points: np.ndarray,
    signs: np.ndarray,
    c: float,
) -> float:
    return (
        weights @ weights / 2
        + c * np.maximum(0, 1 - signs * (points @ weights + intercept)).sum()
    )


@pytest.mark.parametrize(
    ("c", "spread", "start_rows"),
    [(1, 1, 1000), (100, 0.1, 1000), (0.01, 1, 1000), (1, 1, 15), (10, 0.1, 15)],
    ids=[
        "overlapping",
        "separable",
        "strong penalty",
        "passes over all rows",
        "separable passes",
    ],
)
def test_each_class_pair_converges_to_optimum(spark, c, spread, start_rows):
    points, labels = make_clusters(1, 300, spread)
    class_counts = dict(sorted(Counter(labels.tolist()).items()))
    solutions = fit_pairs(
        to_labeled_df(spark, points, labels), class_counts, c, start_rows=start_rows
    )
    for solution, pair in zip(solutions, combinations(class_counts, 2), strict=True):
        pair_points = points[np.isin(labels, pair)]
        signs = np.where(labels[np.isin(labels, pair)] == pair[0], 1, -1)
        optimum, _, _ = brute_force.solve_svm_dual(
            pair_points @ pair_points.T, signs, c
        )
        assert (
            optimum
            <= compute_svm_objective(solution[:-1], solution[-1], pair_points, signs, c)
            <= 1.025 * optimum
        )


@pytest.mark.parametrize(
    ("svm", "kernel"),
    [
        (Svm(kernel="linear"), lambda a, b, gamma: a @ b.T),
        (
            Svm(kernel="poly", degree=2, gamma="auto"),
            lambda a, b, gamma: (a @ b.T / 6) ** 2,
        ),
        (
            Svm(kernel="sigmoid", gamma=0.01),
            lambda a, b, gamma: np.tanh(0.01 * a @ b.T),
        ),
        (
            Svm(),
            lambda a, b, gamma: np.exp(-gamma * np.square(a[:, None] - b).sum(axis=2)),
        ),
        (
            Svm(n_landmarks=100),
            lambda a, b, gamma: np.exp(-gamma * np.square(a[:, None] - b).sum(axis=2)),
        ),
    ],
    ids=["linear", "poly", "sigmoid", "rbf", "rbf with fewer landmarks than rows"],
)
def test_predictions_match_exact_kernel_svm(spark, svm, kernel):
    (train_points, train_labels), (test_points, test_labels) = make_clusters(
        1, 300
    ), make_clusters(2, 400)
    gamma = 1 / (6 * train_points.var())
    votes = np.zeros((400, 6))
    for positive_label, negative_label in combinations([0, 2, 5], 2):
        pair_mask = np.isin(train_labels, [positive_label, negative_label])
        signs = np.where(train_labels[pair_mask] == positive_label, 1, -1)
        _, coefficients, intercept = brute_force.solve_svm_dual(
            kernel(train_points[pair_mask], train_points[pair_mask], gamma), signs, 1
        )
        margins = (
            kernel(test_points, train_points[pair_mask], gamma) @ coefficients
            + intercept
        )
        votes[range(400), np.where(margins > 0, positive_label, negative_label)] += 1

    train_df, test_df = (
        to_labeled_df(spark, *data).withColumn("features", array_to_vector("features"))
        for data in [(train_points, train_labels), (test_points, test_labels)]
    )
    predictions = [
        row.prediction
        for row in svm.fit(train_df).transform(test_df).orderBy("row_no").collect()
    ]
    assert np.mean(predictions == votes.argmax(axis=1)) >= 0.98


def test_landmarks_are_distinct_and_independent_of_partitioning(spark):
    points, labels = make_clusters(1, 40)
    df = to_labeled_df(spark, points.repeat(5, axis=0), labels.repeat(5))
    landmarks = sample_landmarks(df, 30, n_rows=200)
    assert len(np.unique(landmarks, axis=0)) == 30
    np.testing.assert_array_equal(
        landmarks, sample_landmarks(df.repartition(3), 30, n_rows=200)
    )


def test_separates_many_classes_with_one_sample_each(spark):
    points = np.random.default_rng(0).standard_normal((129, 8))
    df = to_labeled_df(spark, points, np.arange(129)).withColumn(
        "features", array_to_vector("features")
    )
    assert (
        Svm(n_landmarks=24, c=10)
        .fit(df)
        .transform(df)
        .filter("label = prediction")
        .count()
        > 120
    )


def test_fits_classes_missing_from_initial_sample(spark):
    df = to_labeled_df(spark, np.eye(2).repeat(500, axis=0), np.repeat([0, 1], 500))
    np.testing.assert_allclose(
        fit_pairs(df, {0: 500, 1: 500}, c=1, start_rows=1), [[1, -1, 0]], atol=0.02
    )


def test_samples_distinct_landmarks_from_heavily_duplicated_data(spark):
    points, labels = make_clusters(1, 12)
    df = to_labeled_df(spark, points.repeat(200, axis=0), labels.repeat(200))
    assert len(np.unique(sample_landmarks(df, 10, n_rows=2400), axis=0)) == 10
    assert len(sample_landmarks(df, 20, n_rows=2400)) == 12


def test_batching_class_pairs_does_not_change_weights(spark, monkeypatch):
    points, labels = make_clusters(1, 100)
    df = to_labeled_df(spark, points, labels)
    class_counts = dict(sorted(Counter(labels.tolist()).items()))
    expected_weights = fit_pairs(df, class_counts, c=1)
    monkeypatch.setattr("pixelweir.ml.hinge._PAIRS_AT_ONCE", 2)
    np.testing.assert_allclose(fit_pairs(df, class_counts, c=1), expected_weights)
    np.testing.assert_allclose(
        fit_pairs(df.coalesce(2), class_counts, c=1, start_rows=8),
        expected_weights,
        atol=0.1,
    )


def test_solver_raises_when_max_iterations_exceeded():
    def compute_non_converging_step(weights, band_width):
        return np.array([[0, 0, 1e9]])

    with pytest.raises(ArithmeticError, match="converge"):
        newton.minimize(
            np.zeros((1, 2)),
            1,
            (1.0,),
            compute_non_converging_step,
            lambda *_: 100.0 - np.arange(41)[None],
        )


@pytest.mark.parametrize(
    "settings", [{"kernel": "RBF"}, {"gamma": "wide"}, {"gamma": 0}, {"c": -1}]
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Svm(**settings)
