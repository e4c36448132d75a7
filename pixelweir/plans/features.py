"""Feature extraction queries on the image records.

A valid image has 3,072 values in 0..255, representing 32x32 RGB pixels. Records with invalid images are filtered
out, and images are not deduplicated. Per-class statistics include only records with a non-negative label.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pixelweir.functions.extractors import Extractor, extract, to_grayscale
from pixelweir.jobs.features import FeatureTable
from pixelweir.operators.features import (
    compute_feature_profiles,
    compute_hog_cells,
    aggregate_cooccurrences,
    extract_feature_vectors,
)
from pixelweir.operators.records import filter_labelled, with_features
from pixelweir.sources.tables import read_image_table
from pixelweir.storage import create_workspace
from pixelweir.streaming.backfill import backfill
from pixelweir.streaming.monitoring import ClassTextures


def gray_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 8-bit grayscale images that all built-in extractors use as input."""
    return with_features(
        _records(spark, data_dir), to_grayscale("image"), "gray"
    ).select("record_id", "label", "gray")


def hog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the default feature vector, a 324-value histogram of oriented gradients (HOG).

    Each of the nine overlapping blocks of 2x2 cells is L2-normalized, clipped at 0.2 and renormalized (L2-Hys).
    Values are ordered block, cell, orientation. A constant image produces all zeros.
    """
    return _extract_vectors(spark, data_dir, "hog")


def hog_cell_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient magnitude in nine orientation bins for each 8x8 cell, before normalization."""
    return compute_hog_cells(_records(spark, data_dir))


def lbp_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a normalized nine-bin histogram of local binary patterns (LBP), which captures fine texture.

    A pixel's code is the number of its eight neighbors that are at least as bright, provided they form one
    contiguous arc (a uniform pattern). Non-uniform patterns share the last bin with code 8.
    """
    return _extract_vectors(spark, data_dir, "lbp")


def glcm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract six gray-level co-occurrence matrix (GLCM) properties at four angles.

    They are contrast, dissimilarity, homogeneity, angular second moment, energy and correlation, each at 0, 45,
    90 and 135 degrees.
    """
    return _extract_vectors(spark, data_dir, "glcm")


def gabor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of the responses to 16 Gabor filters.

    The filters are ordered by angle (four), width (two) and wavelength (two). Image borders are padded by
    reflection.
    """
    return _extract_vectors(spark, data_dir, "gabor")


def sift_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract SIFT descriptors for up to 128 keypoints, zero-padded to 16,384 values.

    Each descriptor has 128 values and unit norm, and the highest-contrast keypoint comes first. An image without
    keypoints produces all zeros, so every vector has the same length.
    """
    return _extract_vectors(spark, data_dir, "sift")


def custom_extractor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features with a custom function, here ``channel_moments``, instead of a built-in extractor."""
    return _extract_vectors(spark, data_dir, channel_moments)


def channel_moments(image: np.ndarray) -> np.ndarray:
    """Return the mean and variance of each channel, in RGB order."""
    return np.column_stack([image.mean(axis=(0, 1)), image.var(axis=(0, 1))]).ravel()


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of the four fixed-length vectors, concatenated into 389 values per image.

    The order is hog, lbp, glcm, gabor. The table is partitioned by split and upserted by record, so reloading a
    record replaces its row. Records without a valid image are quarantined in the table with a rejection reason.
    """
    table = FeatureTable(spark, create_workspace(spark, "features"))
    table.load(_records(spark, data_dir))
    return table.features()


def class_feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class mean and variance of every feature, to show which features separate the classes."""
    images = filter_labelled(_records(spark, data_dir)).select("label", "image")
    return compute_feature_profiles(
        extract_feature_vectors(images), ["label", "extractor"]
    )


def glcm_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one gray-level co-occurrence matrix per class and angle, aggregated over the class's images.

    The result has one row per pair of gray levels found in adjacent pixels. ``share`` is the pair's entry in the
    symmetric, normalized matrix.
    """
    return aggregate_cooccurrences(filter_labelled(_records(spark, data_dir)))


def stream_class_lbp_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records to maintain the mean LBP histogram per split, batch and class.

    This reveals drift in a class before model performance degrades. A record updates its own five-second batch
    regardless of how late it arrives.
    """
    job = ClassTextures(spark, create_workspace(spark, "class-textures"))
    backfill(job, data_dir, "image_records")
    return job.table.read()


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_image_table(spark, data_dir, "image_records")


def _extract_vectors(
    spark: SparkSession, data_dir: str, extractor: Extractor
) -> DataFrame:
    return with_features(_records(spark, data_dir), extract("image", extractor)).select(
        "record_id", "features"
    )
