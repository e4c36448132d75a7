"""Texture features, computed on executors from batches of grayscale images shaped (image, row, column)."""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import product

import numpy as np

from pixelweir.options import require_choice, require_positive

LBP_BINS = 9
GRAY_LEVELS = 256

# Fixed-point scale: neighbor offsets are rounded to five decimal places.
_LBP_STEP = 100_000

# The default co-occurrence angles in degrees, and the properties in their default order.
GLCM_ANGLES = (0, 45, 90, 135)
GLCM_PROPERTIES = (
    "contrast",
    "dissimilarity",
    "homogeneity",
    "ASM",
    "energy",
    "correlation",
)

# The default Gabor filter bank is every combination of these angles (in degrees), sigmas and wavelengths.
_GABOR_ANGLES = (0, 45, 90, 135)
_GABOR_SIGMAS = (1, 3)
_GABOR_WAVELENGTHS = (np.pi / 4, np.pi / 2)
_NEGLIGIBLE_VARIANCE = 1e-12
# Keep batches small enough for the filter responses to fit in the CPU cache.
_FILTER_BATCH_SIZE = 16


def lbp(
    images: np.ndarray, points: int = LBP_BINS - 1, radius: float = 1
) -> np.ndarray:
    """Compute a normalized histogram of uniform local binary patterns (LBP) for each image.

    The last bin combines uniform pattern ``points`` with all non-uniform patterns.
    """
    require_choice("points", points, range(1, 65))
    require_positive("radius", radius)
    n_images, height, width = images.shape
    padding = math.ceil(radius)
    padded = np.pad(images, ((0, 0), (padding, padding), (padding, padding)))

    def get_neighbor_diff(dy: int, dx: int) -> np.ndarray:
        return padded[:, padding + dy :, padding + dx :][:, :height, :width] - images

    def threshold_neighbor(angle: float) -> np.ndarray:
        # Take the sign of the bilinear interpolation, using integer arithmetic so that ties are exact.
        corners = product(
            _get_interpolation_weights(-radius * math.sin(angle)),
            _get_interpolation_weights(radius * math.cos(angle)),
        )
        weights = {
            (dy, dx): y_weight * x_weight
            for (dy, y_weight), (dx, x_weight) in corners
            if dy or dx
        }
        divisor = math.gcd(*weights.values()) or 1
        dtype = (
            np.int32
            if sum(weights.values()) // divisor * GRAY_LEVELS < 2**31
            else np.int64
        )
        return (
            sum(
                dtype(weight // divisor) * get_neighbor_diff(*corner)
                for corner, weight in weights.items()
                if weight
            )
            >= 0
        )

    bits = np.stack(
        [threshold_neighbor(2 * math.pi * point / points) for point in range(points)]
    )
    transitions = (bits != np.roll(bits, 1, axis=0)).sum(axis=0, dtype=np.uint8)
    bins = np.where(transitions <= 2, bits.sum(axis=0, dtype=np.uint8), points)
    offset_bins = (
        bins.reshape(n_images, -1) + (points + 1) * np.arange(n_images)[:, None]
    )
    return np.bincount(offset_bins.ravel(), minlength=n_images * (points + 1)).reshape(
        n_images, -1
    ) / (height * width)


def _get_interpolation_weights(offset: float) -> list[tuple[int, int]]:
    """Return the integer offsets on either side of ``offset``, each with its interpolation weight."""
    lower, remainder = divmod(round(offset * _LBP_STEP), _LBP_STEP)
    return [(lower, _LBP_STEP - remainder), (lower + 1, remainder)]


def glcm(
    images: np.ndarray,
    distances: Sequence[int] = (1,),
    angles: Sequence[float] = GLCM_ANGLES,
    properties: Sequence[str] = GLCM_PROPERTIES,
    symmetric: bool = True,
) -> np.ndarray:
    """Compute normalized gray-level co-occurrence matrix (GLCM) properties, ordered by property, distance and angle.

    Properties are computed directly from pixel pairs, since a 32x32 image has far fewer pairs than a GLCM has cells.
    """
    for name in properties:
        require_choice("property", name, GLCM_PROPERTIES)
    by_offset = [
        _compute_glcm_properties(*_get_pixel_pairs(images, *offset), symmetric)
        for offset in product(distances, angles)
    ]
    return np.column_stack(
        [values[name] for name in properties for values in by_offset]
    )


def iter_gray_level_pairs(
    images: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each default angle with the min and max gray levels of adjacent pixel pairs, shaped (image, pair)."""
    for angle in GLCM_ANGLES:
        pixels, neighbors = _get_pixel_pairs(images, 1, angle)
        yield angle, np.minimum(pixels, neighbors), np.maximum(pixels, neighbors)


def _get_pixel_pairs(
    images: np.ndarray, distance: int, angle: float
) -> tuple[np.ndarray, np.ndarray]:
    n_images, height, width = images.shape
    dy, dx = (
        round(distance * trig_func(math.radians(angle)))
        for trig_func in (math.sin, math.cos)
    )
    if abs(dy) >= height or abs(dx) >= width:
        raise ValueError(f"no two pixels lie {distance} apart at {angle} degrees")

    def crop_to_overlap(dy: int, dx: int) -> np.ndarray:
        return images[
            :, max(0, -dy) : height - max(0, dy), max(0, -dx) : width - max(0, dx)
        ]

    return crop_to_overlap(dy, dx).reshape(n_images, -1), crop_to_overlap(
        -dy, -dx
    ).reshape(n_images, -1)


def _compute_glcm_properties(
    pixels: np.ndarray, neighbors: np.ndarray, symmetric: bool
) -> dict[str, np.ndarray]:
    abs_diff = np.abs(neighbors - pixels)
    contrast = np.mean(abs_diff * abs_diff, axis=1)
    if symmetric:
        second_moment = _compute_angular_second_moment(
            abs_diff * GRAY_LEVELS + np.minimum(pixels, neighbors), mirrored=True
        )
        std_product = np.concatenate([pixels, neighbors], axis=1).var(axis=1)
        covariance = std_product - contrast / 2
    else:
        second_moment = _compute_angular_second_moment(
            pixels * GRAY_LEVELS + neighbors, mirrored=False
        )
        std_product = pixels.std(axis=1) * neighbors.std(axis=1)
        covariance = np.mean(
            (pixels - pixels.mean(axis=1, keepdims=True)) * neighbors, axis=1
        )
    correlation = np.divide(
        covariance, std_product, out=np.ones_like(std_product), where=std_product > 0
    )
    homogeneity = np.mean(1 / (1 + abs_diff * abs_diff), axis=1)
    values = (
        contrast,
        abs_diff.mean(axis=1),
        homogeneity,
        second_moment,
        np.sqrt(second_moment),
        correlation,
    )
    return dict(zip(GLCM_PROPERTIES, values))


def _compute_angular_second_moment(cell_ids: np.ndarray, mirrored: bool) -> np.ndarray:
    n_pairs = cell_ids.shape[1]
    cell_ids = np.sort(cell_ids, axis=1)
    run_starts = np.flatnonzero(np.diff(cell_ids, axis=1, prepend=-1))
    squared_counts = np.square(np.diff(run_starts, append=cell_ids.size))
    if mirrored:
        # Off-diagonal counts are split across two symmetric cells, which halves their sum of squares.
        squared_counts = np.where(
            cell_ids.ravel()[run_starts] < GRAY_LEVELS,
            squared_counts,
            squared_counts / 2,
        )
    return np.bincount(run_starts // n_pairs, squared_counts) / n_pairs**2


def gabor(
    images: np.ndarray,
    angles: Sequence[float] = _GABOR_ANGLES,
    sigmas: Sequence[float] = _GABOR_SIGMAS,
    wavelengths: Sequence[float] = _GABOR_WAVELENGTHS,
) -> np.ndarray:
    """Compute the mean and variance of each Gabor filter response, ordered by angle, sigma and wavelength.

    A Gabor filter is the real part of a product of two complex one-dimensional filters, so a response
    costs a few small matrix products instead of a two-dimensional convolution.
    """
    require_positive("sigma and wavelength", min([*sigmas, *wavelengths]))
    _, height, width = images.shape
    filters = [
        _build_gabor_filter(*params, height, width)
        for params in product(np.radians(angles), sigmas, wavelengths)
    ]
    require_positive("the number of filters", len(filters))
    moments = np.empty((len(images), len(filters), 2))
    for batch_slice in (
        slice(start, start + _FILTER_BATCH_SIZE)
        for start in range(0, len(images), _FILTER_BATCH_SIZE)
    ):
        batch = images[batch_slice, None].astype(float)
        for filter_idx, (vertical, horizontal) in enumerate(filters):
            response = (
                vertical @ (batch @ horizontal).reshape(len(batch), -1, width)
            ).reshape(len(batch), -1)
            moments[batch_slice, filter_idx, 0] = mean = response.sum(axis=1) / (
                height * width
            )
            response -= mean[:, None]
            moments[batch_slice, filter_idx, 1] = np.square(response, out=response).sum(
                axis=1
            ) / (height * width)
    moments[..., 1] *= moments[..., 1] >= _NEGLIGIBLE_VARIANCE
    return moments.reshape(len(images), 2 * len(filters))


@lru_cache(maxsize=64)
def _build_gabor_filter(
    angle: float, sigma: float, wavelength: float, height: int, width: int
) -> tuple[np.ndarray, ...]:
    """Build the real and imaginary parts of the vertical and horizontal filter matrices."""
    radius = np.ceil(3 * sigma * max(abs(np.cos(angle)), abs(np.sin(angle))))
    offsets = np.arange(-radius, radius + 1)
    envelope = np.exp(-0.5 * (offsets / sigma) ** 2) / (np.sqrt(2 * np.pi) * sigma)
    phase = 2j * np.pi * offsets / wavelength
    vertical = build_filter_matrix(envelope * np.exp(phase * np.sin(angle)), height)
    horizontal = build_filter_matrix(envelope * np.exp(phase * np.cos(angle)), width).T
    if not vertical.imag.any():
        return vertical.real.copy(), horizontal.real[None].copy()
    return (
        np.hstack([vertical.real, -vertical.imag]),
        np.stack([horizontal.real, horizontal.imag]).copy(),
    )


def build_filter_matrix(taps: np.ndarray, size: int) -> np.ndarray:
    """Build the matrix that applies ``taps`` along one axis, using symmetric padding (edge pixel repeated)."""
    padded_identity = np.pad(np.eye(size), ((len(taps) // 2,), (0,)), mode="symmetric")
    return sum(
        tap * padded_identity[offset : offset + size] for offset, tap in enumerate(taps)
    )
