"""Feature extractors as column expressions. Each returns null for an array that is not a valid image."""

from collections.abc import Callable, Mapping
from functools import partial
from pkgutil import resolve_name
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.types import DataType

from pixelweir.functions.arrays import DOUBLE_ARRAY, FLOAT_ARRAY, SHORT_ARRAY, map_rows
from pixelweir.functions.gradients import DESCRIPTOR_LENGTH, MAX_DESCRIPTORS, hog
from pixelweir.functions.keypoints import sift
from pixelweir.functions.pixels import are_images, rgb_to_gray
from pixelweir.functions.textures import LBP_BINS, gabor, glcm, lbp
from pixelweir.options import IMAGE_SIDE, require_choice

# One of: a built-in name; a mapping with that "name" plus keyword arguments for its function, such as
# {"name": "hog", "cell": 4}; a function from one 32x32x3 RGB image to a vector; or that function's "module:name".
Extractor = str | Mapping[str, object] | Callable[[np.ndarray], ArrayLike]

# Maps a batch of grayscale images (image, row, column) to their features.
GrayFeatureFn = Callable[[np.ndarray], np.ndarray]


class BuiltInExtractor(NamedTuple):
    measure: GrayFeatureFn
    length: int
    array_type: DataType = DOUBLE_ARRAY


BUILT_IN_EXTRACTORS = {
    "hog": BuiltInExtractor(hog, 324),
    "lbp": BuiltInExtractor(lbp, LBP_BINS),
    "glcm": BuiltInExtractor(glcm, 24),
    "gabor": BuiltInExtractor(gabor, 32),
    "sift": BuiltInExtractor(sift, MAX_DESCRIPTORS * DESCRIPTOR_LENGTH, FLOAT_ARRAY),
}

# Extractors that compute global image features and need no padding.
FIXED_LENGTH_EXTRACTORS = ("hog", "lbp", "glcm", "gabor")


def resolve_extractor(
    extractor: Extractor,
) -> BuiltInExtractor | Callable[[np.ndarray], ArrayLike]:
    """Resolve an extractor spec to a built-in extractor or callable. Raises on unknown names or invalid settings."""
    if callable(extractor):
        return extractor
    if isinstance(extractor, Mapping):
        return _configure_extractor(**extractor)
    if ":" in str(extractor):
        return resolve_name(extractor)
    require_choice("extractor", extractor, BUILT_IN_EXTRACTORS)
    return BUILT_IN_EXTRACTORS[extractor]


def extract(
    image: Column | str,
    extractor: Extractor,
    result_type: DataType | None = None,
    share_worker: bool = False,
) -> Column:
    """Extract each image's features as an array, or as a Spark ML vector if ``result_type`` specifies one.

    Columns extracted with ``share_worker`` share a single transfer of the images to Python.
    """
    resolved = resolve_extractor(extractor)
    if isinstance(resolved, BuiltInExtractor):
        name = extractor if isinstance(extractor, str) else extractor["name"]
        return extract_gray_features(
            name,
            image,
            [resolved.measure],
            result_type or resolved.array_type,
            share_worker,
        )

    def apply_extractor(images: np.ndarray) -> list[np.ndarray]:
        rgb_images = images.astype(np.uint8).reshape(-1, IMAGE_SIDE, IMAGE_SIDE, 3)
        return [
            np.array(resolved(rgb_image), dtype=float).ravel()
            for rgb_image in rgb_images
        ]

    return map_rows(
        "custom_extractor",
        apply_extractor,
        image,
        result_type or DOUBLE_ARRAY,
        are_images,
        share_worker,
    )


def extract_concatenated(
    image: Column | str, names: tuple[str, ...] = FIXED_LENGTH_EXTRACTORS
) -> Column:
    """Concatenate several built-in feature vectors, using one transfer to Python and one grayscale conversion."""
    for name in names:
        require_choice("extractor", name, BUILT_IN_EXTRACTORS)
    return extract_gray_features(
        "_".join(names), image, [BUILT_IN_EXTRACTORS[name].measure for name in names]
    )


def to_grayscale(image: Column | str) -> Column:
    """Return the 1,024 grayscale values that the built-in extractors take as input, in row-major order."""
    return extract_gray_features("gray", image, [np.int16], SHORT_ARRAY)


def extract_gray_features(
    name: str,
    image: Column | str,
    feature_funcs: list[GrayFeatureFn],
    result_type: DataType = DOUBLE_ARRAY,
    share_worker: bool = False,
) -> Column:
    """Convert images to grayscale and concatenate the ``feature_funcs`` outputs. Shown as ``name`` in query plans."""

    def compute_features(images: np.ndarray) -> np.ndarray:
        gray_images = rgb_to_gray(images.reshape(-1, IMAGE_SIDE, IMAGE_SIDE, 3))
        return np.hstack(
            [func(gray_images).reshape(len(gray_images), -1) for func in feature_funcs]
        )

    return map_rows(
        name, compute_features, image, result_type, are_images, share_worker
    )


def _configure_extractor(name: str | None = None, **settings) -> BuiltInExtractor:
    """Bind settings to a built-in extractor, running it on a blank image to validate them and get the vector length."""
    require_choice("extractor", name, BUILT_IN_EXTRACTORS)
    feature_func = partial(BUILT_IN_EXTRACTORS[name].measure, **settings)
    try:
        length = feature_func(np.zeros((1, IMAGE_SIDE, IMAGE_SIDE), np.int32)).size
    except (TypeError, ValueError) as error:
        raise ValueError(
            f"extractor {name!r} cannot work with {settings}: {error}"
        ) from error
    return BuiltInExtractor(feature_func, length, BUILT_IN_EXTRACTORS[name].array_type)
