"""Tests that the SVM processes rows in blocks, regardless of the session's Arrow batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pixelweir.functions.arrays import to_lists
from pixelweir.ml import hinge, newton
from pixelweir.ml.hinge import fit_pairs
from pixelweir.ml.kernels import Kernel
from pixelweir.session import overriding


@pytest.fixture
def overlapping(spark):
    features_expr = "array(id % 2 + sin(id), cos(3 * id)) as features"
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}):
        yield spark.range(6000, numPartitions=1).selectExpr(
            "int(id % 2) as label", features_expr
        )


def test_feature_map_is_applied_in_blocks(overlapping):
    def feature_map(vectors: np.ndarray) -> np.ndarray:
        if len(vectors) > 2048:
            raise MemoryError(f"{len(vectors)} rows at once")
        return vectors

    assert fit_pairs(overlapping, {0: 3000, 1: 3000}, 1.0, feature_map)[0, 0] < 0


def test_refinement_converges_with_bounded_block_and_partition_counts(
    spark, overlapping, monkeypatch
):
    input_sizes = []
    original_refine = hinge._refine
    parallelism = spark.sparkContext.defaultParallelism

    def refine_spy(blocks_df, *args):
        input_sizes.append((blocks_df.count(), blocks_df.rdd.getNumPartitions()))
        return original_refine(blocks_df, *args)

    expected_weights = fit_pairs(overlapping, {0: 3000, 1: 3000}, 1.0)
    monkeypatch.setattr(hinge, "_refine", refine_spy)
    refined_weights = fit_pairs(
        overlapping.repartition(parallelism + 2),
        {0: 3000, 1: 3000},
        1.0,
        start_rows=500,
    )
    assert input_sizes == [(2 * (parallelism + 2), parallelism)]
    np.testing.assert_allclose(refined_weights, expected_weights, atol=0.1)


def measure_peak_memory(func, *args) -> tuple:
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "name, plain",
    [("poly", lambda dot_products: dot_products**3), ("sigmoid", np.tanh)],
)
def test_dot_product_kernel_peak_memory_is_one_matrix(name, plain):
    vectors = np.random.default_rng(0).random((1000, 8))
    kernel_matrix, peak_bytes = measure_peak_memory(
        Kernel(name, 0.3).between, vectors, vectors[:500]
    )
    np.testing.assert_array_equal(
        kernel_matrix, plain(0.3 * (vectors @ vectors[:500].T))
    )
    assert peak_bytes < 1.1 * kernel_matrix.nbytes


def test_rbf_kernel_peak_memory_is_at_most_two_matrices():
    vectors = np.random.default_rng(0).random((1000, 8))
    kernel_matrix, peak_bytes = measure_peak_memory(
        Kernel("rbf", 0.3).between, vectors, vectors[:500]
    )
    np.testing.assert_allclose(
        kernel_matrix,
        np.exp(-0.3 * np.square(vectors[:, None] - vectors[:500]).sum(axis=2)),
    )
    assert peak_bytes < 2.1 * kernel_matrix.nbytes


def test_build_signed_sample_keeps_single_copy_in_memory():
    columns = {"pair_no": [0] * 1000, "label": [0, 1] * 500, "copies": [1] * 1000}
    batches = (
        pa.record_batch(columns | {"features": to_lists(np.ones((1000, 100)))})
        for _ in range(30)
    )
    (_, signed_rows, sample_weights), peak_bytes = measure_peak_memory(
        hinge._build_signed_sample, batches, np.asarray, [(0, 1)]
    )
    assert (
        signed_rows.sum(axis=1).tolist() == [101, -101] * 15_000
        and sample_weights.sum() == 30_000
    )
    assert peak_bytes < 1.4 * signed_rows.nbytes


def test_line_search_does_not_materialize_margins_for_all_step_sizes():
    rng = np.random.default_rng(0)
    signed_rows, (weights, direction), sample_weights = (
        rng.standard_normal((30_000, 4)),
        rng.random((2, 4)),
        rng.random(30_000),
    )
    losses, peak_bytes = measure_peak_memory(
        newton.losses_along,
        signed_rows,
        weights,
        direction,
        newton.BAND_WIDTHS[-1],
        sample_weights,
    )
    expected_losses = [
        newton.compute_final_loss(
            signed_rows, weights + step_size * direction, sample_weights
        )
        for step_size in newton._STEP_SIZES
    ]
    np.testing.assert_allclose(losses, expected_losses, rtol=1e-12)
    assert peak_bytes < 10 * sample_weights.nbytes


def test_build_signed_rows_allocates_single_copy():
    features = np.random.default_rng(0).random((2000, 100))
    labels = np.tile([3, 5], 1000)
    signed_rows, peak_bytes = measure_peak_memory(
        hinge._build_signed_rows, labels, features, (3, 5)
    )
    np.testing.assert_array_equal(
        signed_rows, np.c_[features, np.ones(2000)] * (4 - labels)[:, None]
    )
    assert peak_bytes < 1.1 * signed_rows.nbytes


def test_rbf_kernel_computes_distances_in_blocks():
    vectors = np.random.default_rng(0).random((2000, 8))
    kernel_matrix, peak_bytes = measure_peak_memory(
        Kernel("rbf", 0.3).between, vectors, vectors[:500]
    )
    squared_norms = np.square(vectors).sum(axis=1)
    squared_distances = np.maximum(
        squared_norms[:, None] + squared_norms[:500] - 2 * (vectors @ vectors[:500].T),
        0,
    )
    np.testing.assert_array_equal(kernel_matrix, np.exp(-0.3 * squared_distances))
    assert peak_bytes < 1.1 * kernel_matrix.nbytes
