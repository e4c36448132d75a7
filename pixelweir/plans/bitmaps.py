"""Queries on decoded bitmaps of any size.

A bitmap holds grayscale, BGR or BGRA bytes, ordered row, column, channel. Bitmaps whose dimensions do not match
their byte length are filtered out, and the alpha channel is dropped. A ``tensor`` is ordered channel, row, column,
and does not preserve the aspect ratio.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelweir.functions.bitmaps import to_tensor
from pixelweir.operators.features import (
    extract_grid_descriptors,
    extract_native_textures,
)
from pixelweir.operators.records import select_valid_bitmaps
from pixelweir.options import IMAGE_SIDE, LoaderOptions
from pixelweir.sources.tables import read_image_table


def resize_bilinear(
    spark: SparkSession,
    data_dir: str,
    width: int = IMAGE_SIDE,
    height: int = IMAGE_SIDE,
) -> DataFrame:
    """Resize bitmaps to RGB tensors using bilinear interpolation."""
    return _load_tensors(spark, data_dir, LoaderOptions(width=width, height=height))


def resize_nearest(
    spark: SparkSession,
    data_dir: str,
    width: int = IMAGE_SIDE,
    height: int = IMAGE_SIDE,
) -> DataFrame:
    """Resize bitmaps to RGB tensors using nearest-neighbor interpolation."""
    return _load_tensors(
        spark,
        data_dir,
        LoaderOptions(interpolation="nearest", width=width, height=height),
    )


def grayscale_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bitmaps to grayscale, then resize them to single-channel 32x32 tensors."""
    return _load_tensors(spark, data_dir, LoaderOptions(color_mode="grayscale"))


def dense_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract local gradient descriptors on a dense grid, truncated or padded to 128 descriptors.

    Each descriptor has 128 values and covers a 16x16 patch, with a stride of four pixels. This is useful for images
    in which a keypoint detector finds nothing. A bitmap smaller than a patch gets an empty vector.
    """
    return extract_grid_descriptors(_read_bitmaps(spark, data_dir))


def native_size_textures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract texture features at each bitmap's native resolution to avoid blurring from resizing.

    ``lbp`` and ``glcm`` hold the vectors from those two extractors. A bitmap with a single row or column of pixels
    has no ``glcm``.
    """
    return extract_native_textures(_read_bitmaps(spark, data_dir))


def _read_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_valid_bitmaps(read_image_table(spark, data_dir, "bitmaps"))


def _load_tensors(
    spark: SparkSession, data_dir: str, options: LoaderOptions
) -> DataFrame:
    return _read_bitmaps(spark, data_dir).select(
        "bitmap_id", to_tensor(F.col("bitmap"), options).alias("tensor")
    )
