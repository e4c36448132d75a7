"""Slow reference implementations of the library's computations, applying each formula pixel by pixel."""

import json
import math
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np


def parse_image(row: dict) -> np.ndarray | None:
    values = row["image"] or []
    is_valid = len(values) == 3072 and all(value in range(256) for value in values)
    return np.reshape(values, (32, 32, 3)) if is_valid else None


def bitmap_to_rgb(bitmap: dict) -> np.ndarray | None:
    height, width, channels, pixels = (
        bitmap[name] for name in ("height", "width", "channels", "pixels")
    )
    if (
        None in (height, width, pixels)
        or min(height, width) < 1
        or channels not in (1, 3, 4)
    ):
        return None
    if len(pixels) != height * width * channels:
        return None
    return np.reshape(list(pixels), (height, width, channels))[
        ..., [0, 0, 0] if channels == 1 else [2, 1, 0]
    ]


def gray(rgb: np.ndarray) -> np.ndarray:
    return (
        4899 * rgb[..., 0] + 9617 * rgb[..., 1] + 1868 * rgb[..., 2] + 8192
    ) // 16384


def resize_image(
    image: np.ndarray, nearest: bool = False, width: int = 32, height: int = 32
) -> np.ndarray:
    """Return the resized image as a flattened channels-first tensor, without rounding to integers."""
    image = np.atleast_3d(image)
    rows, columns, channels = image.shape
    result = np.zeros((channels, height, width))
    for y, x in np.ndindex(height, width):
        if nearest:
            result[:, y, x] = image[y * rows // height, x * columns // width]
            continue
        row = min(max((y + 0.5) * rows / height - 0.5, 0), rows - 1)
        column = min(max((x + 0.5) * columns / width - 0.5, 0), columns - 1)
        for r, c in product(
            {math.floor(row), math.ceil(row)}, {math.floor(column), math.ceil(column)}
        ):
            result[:, y, x] += (1 - abs(row - r)) * (1 - abs(column - c)) * image[r, c]
    return result.ravel()


def hog(image: np.ndarray, bins: int = 9, cell: int = 8, block: int = 2) -> np.ndarray:
    cells = np.zeros((32 // cell, 32 // cell, bins))
    for y, x, magnitude, angle in _iter_gradients(image):
        cells[y // cell, x // cell, int(angle % 180 // (180 // bins))] += (
            magnitude / cell**2
        )
    origins = product(range(len(cells) - block + 1), repeat=2)
    return np.concatenate(
        [
            _normalize_l2_hys(cells[y : y + block, x : x + block].ravel(), 1e-10)
            for y, x in origins
        ]
    )


def compute_grid_descriptors(image: np.ndarray) -> list[np.ndarray]:
    height, width = image.shape
    votes = np.zeros((height, width, 8))
    for y, x, magnitude, angle in _iter_gradients(image):
        votes[y, x, int(angle // 45)] = magnitude
    patches = [
        votes[y : y + 16, x : x + 16]
        for y in range(0, height - 15, 4)
        for x in range(0, width - 15, 4)
    ]
    return [
        _normalize_l2_hys(patch.reshape(4, 4, 4, 4, 8).sum(axis=(1, 3)).ravel(), 0)
        for patch in patches
    ]


def lbp(image: np.ndarray, radius: int = 1) -> list[float]:
    pixels = Counter(
        {position: int(level) for position, level in np.ndenumerate(image)}
    )
    offset, frac = divmod(Fraction(f"{radius / math.sqrt(2):.5f}"), 1)
    histogram = Counter()
    for y, x in np.ndindex(image.shape):
        bits = []
        for dy, dx in [
            (-1, -1),
            (-1, 0),
            (-1, 1),
            (0, 1),
            (1, 1),
            (1, 0),
            (1, -1),
            (0, -1),
        ]:
            neighbor = pixels[y + radius * dy, x + radius * dx]
            if dy and dx:
                r, c = y + offset * dy, x + offset * dx
                side_sum = pixels[r + dy, c] + pixels[r, c + dx]
                neighbor = (
                    frac * frac * pixels[r + dy, c + dx]
                    + frac * (1 - frac) * side_sum
                    + (1 - frac) ** 2 * pixels[r, c]
                )
            bits.append(neighbor >= pixels[y, x])
        histogram[
            sum(bits) if sum(bits[i] != bits[i - 1] for i in range(8)) <= 2 else 9
        ] += 1
    return [histogram[code] / image.size for code in range(8)] + [
        (histogram[8] + histogram[9]) / image.size
    ]


def glcm(
    image: np.ndarray, offsets=((0, 1), (1, 1), (1, 0), (1, -1)), symmetric: bool = True
) -> np.ndarray:
    i, j = np.indices((256, 256))
    features_by_angle = []
    for dy, dx in offsets:
        counts = np.zeros((256, 256))
        for (y, x), level in np.ndenumerate(image):
            if 0 <= y + dy < image.shape[0] and 0 <= x + dx < image.shape[1]:
                counts[level, image[y + dy, x + dx]] += 1
        p = (
            (counts + counts.T) / (2 * counts.sum())
            if symmetric
            else counts / counts.sum()
        )
        centered_i = i - (p * i).sum()
        centered_j = j - (p * j).sum()
        std_product = math.sqrt((p * centered_i**2).sum() * (p * centered_j**2).sum())
        correlation = (
            (p * centered_i * centered_j).sum() / std_product if std_product else 1
        )
        weighted_sums = [
            (p * weight).sum()
            for weight in ((i - j) ** 2, abs(i - j), 1 / (1 + (i - j) ** 2), p)
        ]
        features_by_angle.append(
            [*weighted_sums, math.sqrt(weighted_sums[-1]), correlation]
        )
    return np.transpose(features_by_angle).ravel()


def gabor(
    image: np.ndarray,
    orientations=range(4),
    sigmas=(1, 3),
    wavelengths=(math.pi / 4, math.pi / 2),
) -> list[float]:
    features = []
    for orientation, sigma, wavelength in product(orientations, sigmas, wavelengths):
        angle = orientation * math.pi / 4
        radius = 7 if (sigma, orientation % 2) == (3, 1) else 3 * sigma
        padded = np.pad(image, radius, mode="symmetric")
        response = np.zeros((32, 32))
        for y, x in product(range(-radius, radius + 1), repeat=2):
            carrier = math.cos(
                2 * math.pi * (x * math.cos(angle) + y * math.sin(angle)) / wavelength
            )
            weight = (
                math.exp(-(x * x + y * y) / (2 * sigma**2))
                * carrier
                / (2 * math.pi * sigma**2)
            )
            response += (
                weight
                * padded[radius - y : radius - y + 32, radius - x : radius - x + 32]
            )
        features += [response.mean(), response.var() if response.var() >= 1e-12 else 0]
    return features


def decode(payload: str | None, any_mode: bool = False) -> dict[str, str | tuple]:
    """Map each record key to its rejection reason or its decoded (channels, label encoding, label, image) tuple."""
    try:
        batch = json.loads(payload)
    except (TypeError, ValueError):
        batch = None
    if not isinstance(batch, dict):
        return {"": "bad_line"}
    return {key: _decode_record(fields, any_mode) for key, fields in batch.items()}


def metrics(pairs: list[tuple[int, int]]) -> dict[str, float]:
    scores = []
    for class_id in {value for pair in pairs for value in pair}:
        tp = pairs.count((class_id, class_id))
        n_actual, n_predicted = (
            sum(pair[i] == class_id for pair in pairs) for i in (0, 1)
        )
        scores.append(
            [
                tp / max(n_predicted, 1),
                tp / max(n_actual, 1),
                2 * tp / (n_actual + n_predicted),
            ]
        )
    accuracy = sum(label == prediction for label, prediction in pairs) / len(pairs)
    return dict(
        zip(["macro_precision", "macro_recall", "macro_f1"], np.mean(scores, axis=0)),
        accuracy=accuracy,
    )


def solve_svm_dual(
    kernel: np.ndarray, labels: np.ndarray, c: float
) -> tuple[float, np.ndarray, float]:
    """Solve the SVM dual by sequential minimal optimization. Return (objective, signed coefficients, intercept)."""
    lower_bounds = np.minimum(0, c * labels)
    upper_bounds = np.maximum(0, c * labels)
    coefficients = np.zeros(len(labels))
    gradient = labels.astype(float)
    while True:
        i = np.where(coefficients < upper_bounds - 1e-12, gradient, -np.inf).argmax()
        j = np.where(coefficients > lower_bounds + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-6:
            objective = coefficients @ labels - coefficients @ kernel @ coefficients / 2
            return objective, coefficients, (gradient[i] + gradient[j]) / 2
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_step = min(
            upper_bounds[i] - coefficients[i], coefficients[j] - lower_bounds[j]
        )
        step = min(max_step, (gradient[i] - gradient[j]) / curvature)
        coefficients[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])


def _decode_record(fields: object, any_mode: bool) -> str | tuple:
    def is_int_in_range(value: object, max_value: int) -> bool:
        return (
            type(value) in (int, float)
            and 0 <= value <= max_value
            and value == int(value)
        )

    keys = list(fields) if isinstance(fields, dict) else []
    channels = len(keys) // 1024
    feature_keys = [f"feature-{i}" for i in range(1024 * channels)]
    if channels not in ((1, 3) if any_mode else (3,)) or keys != [
        *feature_keys,
        "label",
    ]:
        return "bad_shape"
    if not all(is_int_in_range(fields[key], 255) for key in feature_keys):
        return "bad_pixel"
    image = [
        int(fields[f"feature-{1024 * c + pixel}"])
        for pixel in range(1024)
        for c in range(channels)
    ]
    label = fields["label"]
    if is_int_in_range(label, 2**31 - 1):
        return channels, "number", int(label), image
    if (
        any_mode
        and isinstance(label, list)
        and all(is_int_in_range(value, 1) for value in label)
        and sum(label) == 1
    ):
        return channels, "one_hot", label.index(1), image
    return "bad_label"


def _iter_gradients(image: np.ndarray):
    height, width = image.shape
    for y, x in np.ndindex(height, width):
        gy = image[y + 1, x] - image[y - 1, x] if 0 < y < height - 1 else 0
        gx = image[y, x + 1] - image[y, x - 1] if 0 < x < width - 1 else 0
        yield y, x, math.hypot(gx, gy), round(math.degrees(math.atan2(gy, gx)), 8) % 360


def _normalize_l2_hys(values: np.ndarray, epsilon: float) -> np.ndarray:
    if not values.any():
        return values
    clipped = np.minimum(values / math.sqrt(values @ values + epsilon), 0.2)
    return clipped / math.sqrt(clipped @ clipped + epsilon)
