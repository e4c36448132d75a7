import numpy as np
import pytest

from pixelweir.functions.extractors import (
    BUILT_IN_EXTRACTORS,
    FIXED_LENGTH_EXTRACTORS,
    extract,
    resolve_extractor,
)
from pixelweir.functions.keypoints import sift
from pixelweir.jobs.features import FeatureTable
from pixelweir.plans import features
from tests import brute_force
from tests.pictures import (
    SIMPLE_GRAY_IMAGES,
    flatten_image,
    gray_to_rgb,
    make_noise_image,
)
from tests.tables import collect_rows, read_table_rows

_RECORDS_SCHEMA = "record_id bigint, split string, label int, image array<smallint>"


@pytest.fixture(scope="module")
def expected(odd_dir) -> dict[int, dict]:
    """Return the valid edge-case records with their brute-force feature vectors, keyed by record ID."""
    records = {}
    for row in read_table_rows(odd_dir, "image_records"):
        if (image := brute_force.parse_image(row)) is not None:
            vectors = {
                name: getattr(brute_force, name)(brute_force.gray(image))
                for name in FIXED_LENGTH_EXTRACTORS
            }
            records[row["record_id"]] = row | vectors
    return records


def extract_feature_vectors(spark, extractor, *images) -> list:
    rows = [
        (i, "", 0, None if image is None else flatten_image(image))
        for i, image in enumerate(images)
    ]
    df = spark.createDataFrame(rows, _RECORDS_SCHEMA).coalesce(1)
    return [row[0] for row in df.select(extract("image", extractor)).collect()]


def make_blob_image(size: int, *blobs: tuple[float, float, float]) -> np.ndarray:
    """Generate a grayscale image of Gaussian blobs, each given as (row, column, radius) in fractions of ``size``."""
    y, x = (np.indices((size, size)) + 0.5) / size
    return 150 * sum(
        np.exp(-((y - row) ** 2 + (x - column) ** 2) / (2 * radius**2))
        for row, column, radius in blobs
    )


def unpack_descriptors(vector) -> np.ndarray:
    rows = np.reshape(vector, (128, 128))
    return rows[rows.any(axis=1)]


@pytest.mark.parametrize("name", FIXED_LENGTH_EXTRACTORS)
def test_extractor_matches_brute_force(spark, odd_dir, expected, name):
    rows = collect_rows(getattr(features, f"{name}_features")(spark, odd_dir))
    assert sorted(row["record_id"] for row in rows) == sorted(expected)
    for row in rows:
        assert len(row["features"]) == BUILT_IN_EXTRACTORS[name].length
        np.testing.assert_allclose(
            row["features"], expected[row["record_id"]][name], rtol=1e-9, atol=1e-12
        )


def test_simple_images_match_hand_computed_features(spark):
    black, flat, checkered = (
        gray_to_rgb(SIMPLE_GRAY_IMAGES[name]) for name in ("black", "flat", "checkered")
    )
    assert extract_feature_vectors(spark, "hog", flat) == [[0] * 324]
    assert extract_feature_vectors(spark, "lbp", black) == [[0] * 8 + [1]]
    assert extract_feature_vectors(spark, "glcm", flat) == [[0] * 8 + [1] * 16]
    assert extract_feature_vectors(spark, "glcm", checkered)[0][:4] == [
        255**2,
        0,
        255**2,
        0,
    ]
    assert extract_feature_vectors(spark, "gabor", flat)[0][1::2] == [0] * 16
    assert extract_feature_vectors(spark, "sift", flat) == [[0] * 16_384]


def test_valid_edge_case_images_have_finite_keypoint_descriptors(
    spark, odd_dir, expected
):
    vectors = dict(features.sift_features(spark, odd_dir).collect())
    assert sorted(vectors) == sorted(expected)
    assert all(
        np.allclose(np.linalg.norm(unpack_descriptors(vector), axis=1), 1)
        for vector in vectors.values()
    )


def test_null_image_returns_null_features(spark):
    assert extract_feature_vectors(spark, "lbp", None) == [None]
    assert extract_feature_vectors(spark, "lbp", None, make_noise_image(1), None) == [
        None,
        *extract_feature_vectors(spark, "lbp", make_noise_image(1)),
        None,
    ]


def test_custom_extractor_is_called_per_image(spark):
    image = make_noise_image(1)
    assert extract_feature_vectors(
        spark, lambda img: [*img.shape, img[3, 5, 1]], image
    ) == [[32, 32, 3, image[3, 5, 1]]]


@pytest.mark.parametrize(
    "extractor",
    [
        "HOG",
        {"cell": 4},
        {"name": "hog", "cells": 4},
        {"name": "hog", "block": 5},
        {"name": "glcm", "distances": [32]},
    ],
)
def test_rejects_unknown_extractor_or_invalid_settings(spark, extractor):
    with pytest.raises(ValueError, match="extractor"):
        extract("image", extractor)


def test_non_default_extractor_settings():
    gray_image = make_noise_image(1, 32, 32)

    def extract_vector(name: str, **settings) -> np.ndarray:
        return resolve_extractor({"name": name} | settings).measure(gray_image[None])[0]

    asymmetric_glcm = brute_force.glcm(gray_image, [(0, -3), (-2, -2)], symmetric=False)
    np.testing.assert_allclose(
        extract_vector("glcm", distances=[3], angles=[180, 225], symmetric=False),
        asymmetric_glcm,
    )
    for norm, power in [("L1", 1), ("L1-sqrt", 2), ("L2", 2)]:
        blocks = extract_vector(
            "hog", cell=[16, 4], block=[1, 2], block_norm=norm
        ).reshape(2 * 7, 2 * 9)
        np.testing.assert_allclose((blocks**power).sum(axis=1), 1, rtol=1e-6)
    histogram = extract_vector("lbp", points=12, radius=1.5)
    assert len(histogram) == 13 and histogram.sum() == pytest.approx(1)


def test_keypoint_descriptors_have_unit_norm_and_precede_padding(spark, small_dir):
    vectors = [
        row["features"]
        for row in collect_rows(features.sift_features(spark, small_dir))
    ]
    assert len(vectors) == features.gray_images(spark, small_dir).count()
    assert np.mean([len(unpack_descriptors(vector)) > 0 for vector in vectors]) > 0.8
    for vector in vectors:
        descriptors = unpack_descriptors(vector)
        np.testing.assert_allclose(np.linalg.norm(descriptors, axis=1), 1, atol=1e-6)
        np.testing.assert_array_equal(vector[: descriptors.size], descriptors.ravel())


@pytest.mark.parametrize(
    "changed",
    [
        np.rot90,
        lambda image: image * 0.6 + 40,
        lambda image: image.repeat(2, 0).repeat(2, 1),
    ],
    ids=["turned", "dimmed", "enlarged"],
)
def test_keypoint_descriptors_are_invariant_to_rotation_illumination_and_scale(changed):
    image = make_blob_image(48, (0.4, 0.4, 0.06), (0.5, 0.62, 0.04), (0.68, 0.35, 0.03))
    before, after = (
        unpack_descriptors(sift(img[None])[0]) for img in (image, changed(image))
    )
    unrelated = unpack_descriptors(sift(make_noise_image(1, 1, 48, 48))[0])
    assert np.median((before @ after.T).max(axis=1)) > 0.97
    assert np.median((before @ unrelated.T).max(axis=1)) < 0.9


def test_feature_table_concatenates_fixed_length_vectors(spark, odd_dir, expected):
    rows = collect_rows(features.build_feature_table(spark, odd_dir))
    assert sorted(row["record_id"] for row in rows) == sorted(expected)
    for row in rows:
        record = expected[row["record_id"]]
        assert (row["split"], row["label"]) == (record["split"], record["label"])
        concatenated = np.concatenate(
            [record[name] for name in FIXED_LENGTH_EXTRACTORS]
        )
        np.testing.assert_allclose(row["features"], concatenated, rtol=1e-9, atol=1e-12)


def test_feature_table_upserts_records_and_quarantines_invalid_rows(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path))

    def load(*rows) -> list[tuple]:
        table.load(spark.createDataFrame(rows, _RECORDS_SCHEMA))
        return sorted(map(tuple, table.features().drop("features").collect()))

    image = flatten_image(make_noise_image(1))
    invalid_rows = [
        (3, "train", 0, None),
        (4, "train", 0, image[1:]),
        (5, "train", 0, [None, *image[1:]]),
    ]
    initial_rows = [(1, "train", 0, image), (2, "test", None, image), *invalid_rows]
    assert (
        load(*initial_rows)
        == load(*initial_rows)
        == [(1, "train", 0), (2, "test", None)]
    )
    assert load((2, "train", 1, image)) == [(1, "train", 0), (2, "train", 1)]
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("features/*/split=*")
    } == {"split=train", "split=test"}
    assert dict(table.rejects().drop("split").collect()) == {
        3: "no_image",
        4: "bad_shape",
        5: "bad_pixel",
    }

    assert load((1, "train", 0, None), (3, "train", 0, image)) == [
        (2, "train", 1),
        (3, "train", 0),
    ]
    assert dict(table.rejects().drop("split").collect()) == {
        1: "no_image",
        4: "bad_shape",
        5: "bad_pixel",
    }


def test_class_profiles_match_brute_force(spark, odd_dir, expected):
    rows = collect_rows(features.class_feature_profiles(spark, odd_dir))
    assert len(rows) == 389 * len(
        {record["label"] for record in expected.values()} - {None, -1}
    )
    for row in rows:
        class_records = [
            record for record in expected.values() if record["label"] == row["label"]
        ]
        values = [
            record[row["extractor"]][row["feature_no"]] for record in class_records
        ]
        assert (
            row["n_rows"],
            row["feature_mean"],
            row["feature_variance"],
        ) == pytest.approx((len(values), np.mean(values), np.var(values)))
