"""SIFT keypoints and descriptors (Lowe, 2004), computed on executors over batches of square grayscale images."""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pixelweir.functions.gradients import (
    DESCRIPTOR_BINS,
    DESCRIPTOR_CELLS,
    DESCRIPTOR_LENGTH,
    MAX_DESCRIPTORS,
    concat_descriptors,
    compute_polar_gradients,
)
from pixelweir.functions.textures import build_filter_matrix
from pixelweir.options import require_positive

# Standard SIFT parameters: layers per octave, sigma of an octave's first layer, minimum contrast on a 0..1
# scale, maximum principal curvature ratio, excluded border pixels, and the orientation histogram settings.
_LAYERS = 3
_BASE_SIGMA = 1.6
_MIN_CONTRAST = 0.04 / _LAYERS
_MAX_CURVATURE_RATIO = 10
_BORDER = 5
_ORIENTATION_BINS = 36
_SECONDARY_PEAK_RATIO = 0.8

# Keeps the pyramid layers and keypoint arrays of one batch to a few megabytes.
_IMAGE_BATCH_SIZE = 16


def sift(images: np.ndarray, max_descriptors: int = MAX_DESCRIPTORS) -> np.ndarray:
    """Compute each image's unit-length SIFT descriptors, sorted by descending contrast and truncated or zero-padded."""
    require_positive("max_descriptors", max_descriptors)
    detections = [(np.empty(0, int), np.empty(0), np.empty((0, DESCRIPTOR_LENGTH)))]
    for start in range(0, len(images), _IMAGE_BATCH_SIZE):
        for layers in _iter_octaves(images[start : start + _IMAGE_BATCH_SIZE] / 255):
            image_idx, coords, contrasts = _find_extrema(np.diff(layers, axis=1))
            if len(image_idx):
                keypoint_idx, histograms = _compute_descriptors(
                    layers, image_idx, coords
                )
                detections.append(
                    (
                        start + image_idx[keypoint_idx],
                        contrasts[keypoint_idx],
                        histograms,
                    )
                )
    image_idx, contrasts, histograms = map(np.concatenate, zip(*detections))
    order = np.lexsort([-contrasts, image_idx])
    histograms_by_image = np.split(
        histograms[order], np.searchsorted(image_idx[order], np.arange(1, len(images)))
    )
    return np.stack(
        [concat_descriptors(ranked, max_descriptors) for ranked in histograms_by_image]
    )


def _iter_octaves(images: np.ndarray) -> Iterator[np.ndarray]:
    """Yield Gaussian pyramid octaves (image, layer, row, column), starting at 2x resolution and halving each time."""
    side = images.shape[1]
    upsample = build_filter_matrix(np.array([0.25, 0.5, 0.25]), 2 * side) @ np.eye(
        side
    ).repeat(2, axis=0)
    # Assume the input already has a blur of sigma 0.5, which becomes 1 after 2x upsampling.
    upsample_and_blur = (
        _build_blur_matrix(np.sqrt(_BASE_SIGMA**2 - 1), 2 * side) @ upsample
    )
    base = upsample_and_blur @ images @ upsample_and_blur.T
    added_sigmas = _BASE_SIGMA * np.sqrt(4 ** (np.arange(1, _LAYERS + 3) / _LAYERS) - 1)
    while base.shape[1] > 2 * _BORDER:
        layers = np.empty((len(base), len(added_sigmas) + 1, *base.shape[1:]))
        layers[:, 0] = base
        for layer_idx, sigma in enumerate(added_sigmas, 1):
            blur = _build_blur_matrix(sigma, base.shape[1])
            np.matmul(blur @ base, blur.T, out=layers[:, layer_idx])
        yield layers
        base = layers[:, _LAYERS, ::2, ::2].copy()


@lru_cache(maxsize=64)
def _build_blur_matrix(sigma: float, size: int) -> np.ndarray:
    radius = np.ceil(4 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return build_filter_matrix(kernel / kernel.sum(), size)


def _find_extrema(dog: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find difference-of-Gaussians (DoG) extrema, rejecting low-contrast points and edge responses.

    Returns their image indices, subpixel (layer, row, column) coordinates and contrasts.
    """
    inner = dog[:, :, _BORDER:-_BORDER, _BORDER:-_BORDER].copy()
    below = inner[:, :-2]
    center = inner[:, 1:-1]
    above = inner[:, 2:]
    # Few samples are extrema across layers, so only those are compared with their remaining neighbors.
    is_extremum = (center >= below) & (center >= above) | (center <= below) & (
        center <= above
    )
    is_candidate = np.zeros(dog.shape, bool)
    is_candidate[:, 1:-1, _BORDER:-_BORDER, _BORDER:-_BORDER] = is_extremum & (
        np.abs(center) > _MIN_CONTRAST / 2
    )
    candidate_idx, strides = np.flatnonzero(is_candidate), np.array(
        is_candidate.strides
    )
    neighbor_offsets = (np.argwhere(np.ones((3, 3, 3))) - 1) @ strides[1:]
    for offsets in (np.array([-1, 1]), neighbor_offsets):
        values = dog.take(candidate_idx)
        neighbors = dog.take(candidate_idx + offsets[:, None])
        candidate_idx = candidate_idx[
            (values >= neighbors.max(axis=0)) | (values <= neighbors.min(axis=0))
        ]
    extrema = np.column_stack(np.unravel_index(candidate_idx, dog.shape))

    def sample_at(step: np.ndarray | int) -> np.ndarray:
        return dog.take(candidate_idx + np.sum(step * strides))

    def compute_second_derivative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if np.array_equal(a, b):
            return sample_at(a) + sample_at(-a) - 2 * sample_at(0)
        return (
            sample_at(a + b) - sample_at(a - b) - sample_at(b - a) + sample_at(-a - b)
        ) / 4

    # Refine each extremum to subpixel accuracy by fitting a quadratic to its neighbors.
    steps = np.eye(4, dtype=int)[1:]
    gradient = np.column_stack(
        [(sample_at(step) - sample_at(-step)) / 2 for step in steps]
    )
    hessian = np.array(
        [[compute_second_derivative(a, b) for a in steps] for b in steps]
    ).T
    spatial_hessian = hessian[:, 1:, 1:]
    edge_threshold = (_MAX_CURVATURE_RATIO + 1) ** 2 / _MAX_CURVATURE_RATIO
    is_blob = np.linalg.trace(spatial_hessian) ** 2 < edge_threshold * np.linalg.det(
        spatial_hessian
    )
    subpixel_offset = np.zeros(gradient.shape)
    subpixel_offset[is_blob] = -(
        np.linalg.pinv(hessian[is_blob]) @ gradient[is_blob, :, None]
    )[..., 0]
    contrast = np.abs(sample_at(0) + (gradient * subpixel_offset).sum(axis=1) / 2)
    is_valid = (
        is_blob
        & (contrast >= _MIN_CONTRAST)
        & (np.abs(subpixel_offset) < 1).all(axis=1)
    )
    return (
        extrema[is_valid, 0],
        extrema[is_valid, 1:] + subpixel_offset[is_valid],
        contrast[is_valid],
    )


def _compute_descriptors(
    layers: np.ndarray, image_idx: np.ndarray, coords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keypoint index and rotation-aligned 4x4 cell histograms for each keypoint's dominant orientations.

    Intermediate arrays have one row per keypoint or orientation and one column per pixel of its layer.
    """
    n_layers, side = layers.shape[1:3]
    used_layers, layer_idx = np.unique(
        image_idx * n_layers + np.rint(coords[:, 0]).astype(int), return_inverse=True
    )
    gradients = compute_polar_gradients(layers.reshape(-1, side, side)[used_layers])
    magnitude, degrees = (
        values.astype(np.float32).reshape(len(used_layers), -1)[layer_idx]
        for values in gradients
    )
    angle_turns = degrees / 360
    cell_width = 3 * _BASE_SIGMA * 2 ** (coords[:, :1] / _LAYERS)
    dy, dx = (
        ((np.arange(side) - coords[:, [axis]]) / cell_width).astype(np.float32)
        for axis in (1, 2)
    )

    def apply_outer(
        ufunc: np.ufunc, row_values: np.ndarray, col_values: np.ndarray
    ) -> np.ndarray:
        return ufunc(row_values[:, :, None], col_values[:, None]).reshape(
            -1, side * side
        )

    def apply_gaussian_window(width: float) -> np.ndarray:
        return magnitude * apply_outer(
            np.multiply, *(np.exp(-2 * (offset / width) ** 2) for offset in (dy, dx))
        )

    keypoint_idx, orientations = _find_dominant_orientations(
        angle_turns, apply_gaussian_window(1)
    )
    orientations = orientations.astype(np.float32)[:, None]
    cosine = np.cos(2 * np.pi * orientations)
    sine = np.sin(2 * np.pi * orientations)
    rows = apply_outer(np.subtract, dy[keypoint_idx] * cosine, dx[keypoint_idx] * sine)
    cols = apply_outer(np.add, dy[keypoint_idx] * sine, dx[keypoint_idx] * cosine)
    radius = (DESCRIPTOR_CELLS + 1) / 2
    in_window = np.maximum(np.abs(rows), np.abs(cols)) < radius
    bins = ((angle_turns[keypoint_idx] - orientations)[in_window] + 2) * DESCRIPTOR_BINS
    weights = apply_gaussian_window(DESCRIPTOR_CELLS)[keypoint_idx][in_window]
    return keypoint_idx, _interpolate_histograms(
        in_window.sum(axis=1),
        rows[in_window] + radius,
        cols[in_window] + radius,
        bins,
        weights,
    )


def _interpolate_histograms(
    sample_counts: np.ndarray,
    rows: np.ndarray,
    cols: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Accumulate weights by trilinear interpolation. Histogram i uses the next ``sample_counts[i]`` samples.

    The grid is padded with one cell before and two after to absorb out-of-bounds contributions.
    """
    side = DESCRIPTOR_CELLS + 3
    (row_idx, row_frac), (col_idx, col_frac), (bin_idx, bin_frac) = (
        (np.int32(values), values - np.floor(values)) for values in (rows, cols, bins)
    )
    cell_idx = np.repeat(np.arange(len(sample_counts)) * side**2, sample_counts) + (
        row_idx * side + col_idx
    )
    flat_idx = cell_idx * DESCRIPTOR_BINS + (bin_idx & DESCRIPTOR_BINS - 1)
    shape = len(sample_counts), side, side, DESCRIPTOR_BINS
    histograms = np.zeros(
        (len(sample_counts), DESCRIPTOR_CELLS, DESCRIPTOR_CELLS, DESCRIPTOR_BINS)
    )
    for row_step, row_weight in enumerate(
        [weights * (1 - row_frac), weights * row_frac]
    ):
        for col_step, cell_weight in enumerate(
            [row_weight * (1 - col_frac), row_weight * col_frac]
        ):
            for bin_step, bin_weight in enumerate(
                [cell_weight * (1 - bin_frac), cell_weight * bin_frac]
            ):
                padded = np.bincount(flat_idx, bin_weight, math.prod(shape)).reshape(
                    shape
                )
                cropped = padded[
                    :, 1 - row_step : -2 - row_step, 1 - col_step : -2 - col_step
                ]
                histograms += np.roll(cropped, 1, axis=3) if bin_step else cropped
    return histograms.reshape(-1, DESCRIPTOR_LENGTH)


def _find_dominant_orientations(
    angle_turns: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and angle, in turns, of the dominant peaks in each row's smoothed orientation histogram."""
    n_keypoints = len(angle_turns)
    bin_idx = np.rint(angle_turns * _ORIENTATION_BINS).astype(np.int32)
    bin_idx += _ORIENTATION_BINS * (
        (bin_idx < 0) + np.arange(n_keypoints, dtype=np.int32)[:, None]
    )
    histograms = np.bincount(
        bin_idx.ravel(), weights.ravel(), n_keypoints * _ORIENTATION_BINS
    ).reshape(n_keypoints, -1)
    smoothed = sum(
        tap * np.roll(histograms, shift, axis=1)
        for shift, tap in enumerate((1, 4, 6, 4, 1), -2)
    )
    left = np.roll(smoothed, 1, axis=1)
    right = np.roll(smoothed, -1, axis=1)
    peaks = np.nonzero(
        (smoothed > left)
        & (smoothed >= right)
        & (smoothed >= _SECONDARY_PEAK_RATIO * smoothed.max(axis=1, keepdims=True))
    )
    return (
        peaks[0],
        (peaks[1] + (left - right)[peaks] / (2 * (left - 2 * smoothed + right)[peaks]))
        / _ORIENTATION_BINS,
    )
