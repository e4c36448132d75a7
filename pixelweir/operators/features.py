"""Per-image feature tables and per-class feature statistics."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions import gradients, textures
from pixelweir.functions.arrays import iter_chunks, to_lists, to_matrix
from pixelweir.functions.bitmaps import pictures
from pixelweir.functions.extractors import (
    BUILT_IN_EXTRACTORS,
    FIXED_LENGTH_EXTRACTORS,
    extract_concatenated,
    extract_gray_features,
)
from pixelweir.functions.pixels import are_images, rgb_to_gray
from pixelweir.operators.records import with_features
from pixelweir.options import IMAGE_SIDE

# Each co-occurrence matrix takes 0.5 MB, so a task flushes its partial counts once it exceeds this many matrices.
_MATRICES_PER_TASK = 256


def compute_hog_cells(images_df: DataFrame) -> DataFrame:
    """Return one row per image and 8x8 cell, with the gradient ``strengths`` of its nine orientation bins."""
    cells_per_side = IMAGE_SIDE // gradients.HOG_CELL
    n_bins = gradients.HOG_BINS
    return (
        with_features(
            images_df,
            extract_gray_features("hog_cells", "image", [gradients.hog_cells]),
        )
        .selectExpr(
            "record_id",
            "features",
            f"explode(sequence(0, {cells_per_side * cells_per_side - 1})) as cell_no",
        )
        .selectExpr(
            "record_id",
            f"int(cell_no div {cells_per_side}) as cell_row",
            f"cell_no % {cells_per_side} as cell_col",
            f"slice(features, cell_no * {n_bins} + 1, {n_bins}) as strengths",
        )
    )


def extract_feature_vectors(
    images_df: DataFrame, names: tuple[str, ...] = FIXED_LENGTH_EXTRACTORS
) -> DataFrame:
    """Extract ``features`` in a single pass over the images, returning one row per image and ``extractor``."""
    lengths = [BUILT_IN_EXTRACTORS[name].length for name in names]
    feature_structs = [
        F.struct(
            F.lit(name).alias("extractor"),
            F.slice("joined", start, length).alias("features"),
        )
        for name, start, length in zip(names, accumulate(lengths, initial=1), lengths)
    ]
    concatenated_df = with_features(
        images_df, extract_concatenated("image", names), "joined"
    )
    return concatenated_df.select(
        *images_df.drop("image").columns, F.inline(F.array(*feature_structs))
    )


def compute_feature_profiles(features_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each feature's mean and population variance per group. Only partial aggregates are shuffled."""
    summary = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector("features")
    )
    moments = F.arrays_zip(
        vector_to_array("summary.mean").alias("mean"),
        vector_to_array("summary.variance").alias("variance"),
    )
    n_rows = F.col("n_rows")
    return (
        features_df.groupBy(*keys)
        .agg(summary.alias("summary"))
        .select(
            *keys,
            F.col("summary.count").alias("n_rows"),
            F.posexplode(moments).alias("feature_no", "of"),
        )
        .select(
            *keys,
            "feature_no",
            n_rows,
            F.col("of.mean").alias("feature_mean"),
            (F.col("of.variance") * (n_rows - 1) / n_rows).alias("feature_variance"),
        )
    )


def aggregate_cooccurrences(images_df: DataFrame) -> DataFrame:
    """Aggregate gray-level co-occurrence matrices by label and angle, returning one row per non-zero cell.

    An image has about 4,000 pixel pairs. Each task pre-aggregates them across its images, so matrix cells are
    shuffled instead of individual pairs. Each window partition is one matrix of at most 32,896 cells.
    """
    levels = textures.GRAY_LEVELS
    cell_keys = ["label", "angle", "level_low", "level_high"]

    def flush_matrices(
        matrices: dict[tuple[int, int], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        while matrices:
            (label, angle), counts = matrices.popitem()
            cells = np.flatnonzero(counts)
            keys = np.int32(
                np.broadcast_arrays(label, angle, cells // levels, cells % levels)
            )
            yield pa.record_batch([*keys, counts[cells]], names=[*cell_keys, "n_pairs"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = defaultdict(int)
        for batch in batches:
            valid_batch = batch.filter(are_images(batch["image"]))
            labels = valid_batch["label"].to_numpy()
            for label in np.unique(labels):
                rgb = to_matrix(valid_batch["image"].filter(labels == label)).reshape(
                    -1, IMAGE_SIDE, IMAGE_SIDE, 3
                )
                for angle, low, high in textures.iter_gray_level_pairs(
                    rgb_to_gray(rgb)
                ):
                    matrices[label, angle] += np.bincount(
                        (low * levels + high).ravel(), minlength=levels**2
                    )
                if len(matrices) > _MATRICES_PER_TASK:
                    yield from flush_matrices(matrices)
        yield from flush_matrices(matrices)

    total_pairs_expr = "sum(n_pairs) over (partition by label, angle)"
    return (
        images_df.select("label", "image")
        .mapInArrow(
            count_pairs,
            "label int, angle int, level_low int, level_high int, n_pairs bigint",
        )
        .groupBy(*cell_keys)
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .selectExpr(
            "*",
            f"n_pairs / ({total_pairs_expr} * if(level_low = level_high, 1, 2)) as share",
        )
    )


def extract_native_textures(bitmaps_df: DataFrame) -> DataFrame:
    """Compute ``lbp`` and ``glcm`` at each bitmap's native resolution. ``glcm`` is null if height or width is 1."""

    @F.arrow_udf("lbp array<double>, glcm array<double>")
    def measure_textures(column: pa.Array) -> pa.Array:
        rows = [
            {
                "lbp": textures.lbp(gray[None])[0],
                "glcm": textures.glcm(gray[None])[0] if min(gray.shape) > 1 else None,
            }
            for gray in pictures(column, "grayscale")
        ]
        return pa.array(
            rows, pa.struct(dict.fromkeys(["lbp", "glcm"], pa.list_(pa.float64())))
        )

    return bitmaps_df.withColumn("textures", measure_textures("bitmap")).select(
        "bitmap_id", "textures.*"
    )


def extract_grid_descriptors(
    bitmaps_df: DataFrame, max_descriptors: int = gradients.MAX_DESCRIPTORS
) -> DataFrame:
    """Return each bitmap's patch count and the gradient descriptors of its overlapping 16x16 patches."""

    @F.arrow_udf("array<float>")
    def describe_patches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            gray_images = pictures(chunk, "grayscale")
            yield to_lists(
                [
                    gradients.compute_grid_descriptors(gray, max_descriptors)
                    for gray in gray_images
                ]
            )

    n_patch_rows, n_patch_cols = (
        F.greatest(
            F.floor((F.col(dimension) - gradients.GRID_PATCH) / gradients.GRID_STEP)
            + 1,
            F.lit(0),
        )
        for dimension in ("bitmap.height", "bitmap.width")
    )
    n_patches = (n_patch_rows * n_patch_cols).cast("int")
    return bitmaps_df.select(
        "bitmap_id",
        n_patches.alias("n_patches"),
        describe_patches("bitmap").alias("features"),
    )
