import numpy as np
import pytest

from pixelweir.plans import bitmaps
from tests import brute_force
from tests.tables import collect_rows, read_table_rows


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def results(spark, request):
    """Return a function that runs a query and pairs each result row with its source bitmap as an RGB image."""
    data_dir = request.getfixturevalue(request.param)
    images = {
        row["bitmap_id"]: brute_force.bitmap_to_rgb(row)
        for row in read_table_rows(data_dir, "bitmaps")
    }

    def run_query(query, **options) -> list[tuple[dict, np.ndarray]]:
        rows = collect_rows(query(spark, data_dir, **options))
        assert sorted(row["bitmap_id"] for row in rows) == sorted(
            key for key in images if images[key] is not None
        )
        return [(row, images[row["bitmap_id"]]) for row in rows]

    return run_query


@pytest.mark.parametrize("size", [{}, {"width": 5, "height": 48}])
def test_bilinear_resize_matches_brute_force_within_rounding(results, size):
    for row, image in results(bitmaps.resize_bilinear, **size):
        np.testing.assert_allclose(
            row["tensor"], brute_force.resize_image(image, **size), atol=0.5001
        )


@pytest.mark.parametrize("size", [{}, {"width": 5, "height": 48}])
def test_nearest_neighbor_resize_matches_brute_force_exactly(results, size):
    for row, image in results(bitmaps.resize_nearest, **size):
        np.testing.assert_array_equal(
            row["tensor"], brute_force.resize_image(image, nearest=True, **size)
        )


def test_converts_to_grayscale_before_resizing(results):
    for row, image in results(bitmaps.grayscale_tensors):
        np.testing.assert_allclose(
            row["tensor"],
            brute_force.resize_image(brute_force.gray(image)),
            atol=0.5001,
        )


def test_grid_descriptors_are_truncated_padded_or_empty(results):
    for row, image in results(bitmaps.dense_descriptors):
        descriptors = brute_force.compute_grid_descriptors(brute_force.gray(image))
        expected = np.ravel(
            (descriptors + [np.zeros(128)] * 128)[:128] if descriptors else []
        )
        assert row["n_patches"] == len(descriptors)
        np.testing.assert_allclose(row["features"], expected, atol=1e-7, strict=True)


def test_native_size_textures_match_brute_force(results):
    for row, image in results(bitmaps.native_size_textures):
        gray_image = brute_force.gray(image)
        np.testing.assert_allclose(row["lbp"], brute_force.lbp(gray_image), atol=1e-12)
        if min(gray_image.shape) == 1:
            assert row["glcm"] is None
        else:
            np.testing.assert_allclose(
                row["glcm"], brute_force.glcm(gray_image), rtol=1e-9, atol=1e-12
            )
