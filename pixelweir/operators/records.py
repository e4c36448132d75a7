"""Filters for selecting valid image records and bitmaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.bitmaps import is_bitmap
from pixelweir.functions.pixels import is_valid_image
from pixelweir.operators.projection import with_columns_no_pushdown


def filter_valid_images(df: DataFrame) -> DataFrame:
    """Return the records whose ``image`` is a complete 32x32 RGB image."""
    return df.filter(is_valid_image("image"))


def with_features(
    df: DataFrame, features: Column, output_col: str = "features"
) -> DataFrame:
    """Add an extractor's output column and drop records where it is null (no valid image)."""
    return with_columns_no_pushdown(df, **{output_col: features}).filter(
        f"{output_col} is not null"
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the records with a non-negative ``label``, which can be used for training or testing."""
    return df.filter("label >= 0")


def filter_by_split(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(F.col("split").isin(*splits))


def select_valid_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    """Select ``bitmap_id`` and a ``bitmap`` struct from rows whose dimensions match their pixel data length."""
    valid_df = bitmaps_df.filter(
        is_bitmap(F.col("height"), F.col("width"), F.col("channels"), F.col("pixels"))
    )
    return valid_df.selectExpr("bitmap_id", "struct(height, width, pixels) as bitmap")
