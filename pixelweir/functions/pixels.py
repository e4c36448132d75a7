"""Validation and layout conversion for 32x32 images stored as ``array<smallint>``.

An *image* is channels-last (HWC); a *tensor* is channels-first (CHW). An image is valid if
it has exactly 3,072 values, all non-null and in 0..255.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelweir.functions.arrays import only
from pixelweir.options import IMAGE_SIDE

PIXELS_PER_CHANNEL = IMAGE_SIDE * IMAGE_SIDE
IMAGE_VALUES = 3 * PIXELS_PER_CHANNEL

# Maps each tensor (CHW) index to its image (HWC) index.
TENSOR_ORDER = np.arange(IMAGE_VALUES).reshape(PIXELS_PER_CHANNEL, 3).T.ravel()

# The BT.601 luma weights of red, green and blue, in units of 2**-14.
_GRAY_WEIGHTS = (4899, 9617, 1868)
_GRAY_BITS = 14
_GRAY_ROUNDING_OFFSET = 1 << (_GRAY_BITS - 1)


def are_images(arrays: pa.Array) -> np.ndarray:
    """Return a boolean mask of the arrays that are valid images. Runs on executors."""
    is_valid = arrays.value_lengths().fill_null(0).to_numpy() == IMAGE_VALUES
    values = (
        only(arrays, is_valid)
        .flatten()
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, IMAGE_VALUES)
    )
    is_valid[is_valid] = (values.min(axis=1) >= 0) & (values.max(axis=1) <= 255)
    return is_valid


def is_valid_image(image: Column | str) -> Column:
    """Check whether an array is a valid image. Extractors validate their own input, so they need no pre-filtering."""

    @F.arrow_udf("boolean")
    def check_images(arrays: pa.Array) -> pa.Array:
        return pa.array(are_images(arrays))

    return check_images(image)


def get_invalid_image_reason(image: Column | str) -> Column:
    """Return the rejection reason for an image known to be invalid: 'no_image', 'bad_shape' or 'bad_pixel'."""
    return (
        F.when(F.isnull(image), "no_image")
        .when(F.size(image) != IMAGE_VALUES, "bad_shape")
        .otherwise("bad_pixel")
    )


def tensor_to_image(tensor_col: str) -> Column:
    """Convert an RGB tensor column from planar (CHW) to interleaved (HWC) layout."""
    source_indices = string_array_literal(np.argsort(TENSOR_ORDER)).cast("array<int>")
    return F.transform(source_indices, lambda idx: F.get(tensor_col, idx))


def rgb_to_gray(rgb: np.ndarray) -> np.ndarray:
    """Convert RGB values along the last axis to 8-bit grayscale. Runs on executors."""
    weighted_sum = sum(
        rgb[..., channel] * np.int32(weight)
        for channel, weight in enumerate(_GRAY_WEIGHTS)
    )
    return (weighted_sum + _GRAY_ROUNDING_OFFSET) >> _GRAY_BITS


def string_array_literal(values: Iterable) -> Column:
    """Build a constant string array by splitting a single delimited literal.

    Spark constant-folds the split, whereas thousands of separate literals would slow down query planning.
    """
    return F.split(F.lit("|".join(map(str, values))), r"\|")
