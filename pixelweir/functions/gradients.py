"""Gradient orientation histograms, computed on executors over batches of grayscale images (image, row, column)."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pixelweir.options import require_choice, require_positive

# The side length of a square, or a (height, width) pair.
Size = int | Sequence[int]

# Histogram of oriented gradients (Dalal and Triggs, 2005): bins, pixels per cell side, cells per block side.
HOG_BINS = 9
HOG_CELL = 8
_HOG_BLOCK = 2

# Local descriptors (Lowe, 2004): bins, cells per side, and maximum descriptors per image.
DESCRIPTOR_BINS = 8
DESCRIPTOR_CELLS = 4
MAX_DESCRIPTORS = 128
DESCRIPTOR_LENGTH = DESCRIPTOR_BINS * DESCRIPTOR_CELLS**2

# Dense grid descriptors: pixels per cell side, which is also the stride between patches.
GRID_STEP = 4
GRID_PATCH = GRID_STEP * DESCRIPTOR_CELLS

# Normalized histogram bins are clipped to this value so that no single orientation dominates.
_CLIP_THRESHOLD = 0.2


def hog_cells(
    images: np.ndarray, orientations: int = HOG_BINS, cell: Size = HOG_CELL
) -> np.ndarray:
    """Compute the mean gradient magnitude per unsigned orientation, with shape (image, cell row, cell column, bin)."""
    return _compute_cell_histograms(images, cell, orientations, degrees=180) / np.prod(
        _to_size_pair(cell)
    )


def hog(
    images: np.ndarray,
    orientations: int = HOG_BINS,
    cell: Size = HOG_CELL,
    block: Size = _HOG_BLOCK,
    block_norm: str = "L2-Hys",
) -> np.ndarray:
    """Compute HOG features by contrast-normalizing overlapping blocks of ``hog_cells``.

    ``cell`` is measured in pixels and ``block`` in cells. The defaults produce 324 values for a 32x32 image.
    """
    require_positive("orientations", orientations)
    require_choice("block_norm", block_norm, ("L1", "L1-sqrt", "L2", "L2-Hys"))
    blocks = _extract_blocks(hog_cells(images, orientations, cell), block)
    if block_norm.startswith("L1"):
        normalized = blocks / (blocks.sum(axis=-1, keepdims=True) + 1e-5)
        return (normalized if block_norm == "L1" else np.sqrt(normalized)).reshape(
            len(images), -1
        )
    return (normalize if block_norm == "L2-Hys" else _l2_normalize)(
        blocks, epsilon=1e-10
    ).reshape(len(images), -1)


def compute_grid_descriptors(image: np.ndarray, max_descriptors: int) -> np.ndarray:
    """Compute an image's 16x16 patch descriptors in row-major order, truncated or padded. Empty if no patch fits."""
    if min(image.shape) < GRID_PATCH:
        return np.zeros(0, np.float32)
    cells = _compute_cell_histograms(
        image[None], GRID_STEP, DESCRIPTOR_BINS, degrees=360
    )
    return concat_descriptors(
        _extract_blocks(cells, DESCRIPTOR_CELLS)[0], max_descriptors
    )


def concat_descriptors(histograms: np.ndarray, max_descriptors: int) -> np.ndarray:
    """Normalize the first ``max_descriptors`` histograms and concatenate them into one zero-padded vector."""
    values = normalize(histograms[:max_descriptors]).astype(np.float32).ravel()
    return np.pad(values, (0, max_descriptors * DESCRIPTOR_LENGTH - len(values)))


def normalize(
    histograms: np.ndarray, epsilon: float = np.finfo(float).tiny
) -> np.ndarray:
    """Apply L2-Hys normalization: L2-normalize, clip and renormalize. All-zero histograms are unchanged."""
    return _l2_normalize(
        np.minimum(_l2_normalize(histograms, epsilon), _CLIP_THRESHOLD), epsilon
    )


def compute_polar_gradients(images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return gradient magnitude and orientation in degrees from central differences, which are 0 across the border."""
    grad_y, grad_x = np.zeros((2, *images.shape))
    grad_y[:, 1:-1] = images[:, 2:] - images[:, :-2]
    grad_x[:, :, 1:-1] = images[:, :, 2:] - images[:, :, :-2]
    return np.sqrt(grad_y * grad_y + grad_x * grad_x), np.degrees(
        np.arctan2(grad_y, grad_x)
    )


def _l2_normalize(values: np.ndarray, epsilon: float) -> np.ndarray:
    return values / np.sqrt(np.square(values).sum(axis=-1, keepdims=True) + epsilon)


def _compute_cell_histograms(
    images: np.ndarray, cell: Size, n_bins: int, degrees: int
) -> np.ndarray:
    height, width = _to_size_pair(cell)
    n_images = len(images)
    n_rows = images.shape[1] // height
    n_cols = images.shape[2] // width
    magnitude, angle = (
        values[:, : n_rows * height, : n_cols * width]
        for values in compute_polar_gradients(images)
    )
    # The epsilon puts an angle that lies exactly on a bin edge, such as 45 degrees, into the upper bin.
    bin_idx = np.floor(angle * (n_bins / degrees) + 1e-9).astype(np.intp) % n_bins
    cell_idx = (
        np.arange(n_images * n_rows * n_cols)
        .reshape(n_images, n_rows, n_cols)
        .repeat(height, 1)
        .repeat(width, 2)
    )
    sums = np.bincount(
        (cell_idx * n_bins + bin_idx).ravel(),
        magnitude.ravel(),
        n_images * n_rows * n_cols * n_bins,
    )
    return sums.reshape(n_images, n_rows, n_cols, n_bins)


def _extract_blocks(cells: np.ndarray, block: Size) -> np.ndarray:
    """Extract sliding blocks of cells as (image, block, values), with values ordered by cell row, cell column, bin."""
    height, width = _to_size_pair(block)
    windows = np.moveaxis(
        sliding_window_view(cells, (height, width), axis=(1, 2)), 3, -1
    )
    return windows.reshape(len(cells), -1, height * width * cells.shape[-1])


def _to_size_pair(size: Size) -> list[int]:
    dims = np.broadcast_to(size, 2).tolist()
    require_positive("size", min(dims))
    return dims
