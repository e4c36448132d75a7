"""Synthetic test images and encoders that serialize them as image files and JSON lines."""

import json
import struct
import zlib

import numpy as np

_ROW, _COLUMN = np.indices((32, 32))

SIMPLE_GRAY_IMAGES = {
    "black": 0 * _ROW,
    "flat": 0 * _ROW + 200,
    "vertical step": 255 * (_COLUMN >= 16),
    "horizontal step": 255 * (_ROW < 16),
    "checkered": 255 * ((_ROW + _COLUMN) % 2),
    "one dot": 255 * ((_ROW == 9) & (_COLUMN == 20)),
    "diagonal ramp": 4 * (_ROW + _COLUMN),
}


def make_noise_image(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, shape or (32, 32, 3))


def gray_to_rgb(gray: np.ndarray) -> np.ndarray:
    return np.dstack([gray] * 3)


def make_striped_image(pattern: int, seed: int) -> np.ndarray:
    """Generate a noisy RGB image from one of three easily separable classes.

    The stripes differ in width as well as orientation because local binary patterns are invariant to 90-degree rotation.
    """
    stripes = (_ROW, _COLUMN // 2, _ROW + _COLUMN)[pattern] // 3 % 2
    return gray_to_rgb(150 * stripes) + make_noise_image(seed) // 4


def flatten_image(image: np.ndarray) -> list[int]:
    return image.ravel().tolist()


def make_record(image: np.ndarray, label: object) -> dict:
    values = flatten_image(np.atleast_3d(image).transpose(2, 0, 1))
    return dict(zip(map("feature-{}".format, range(len(values))), values), label=label)


def to_json_line(*records: object, **json_options) -> str:
    return json.dumps(dict(enumerate(records)), **json_options)


def encode_png(
    samples: np.ndarray,
    palette: np.ndarray | None = None,
    bits: int = 8,
    **extra_chunks: bytes,
) -> bytes:
    """Encode a PNG from 1 to 4 channels (grayscale, grayscale with alpha, RGB, RGBA) or from palette indices."""
    samples = np.atleast_3d(samples)
    height, width, channels = samples.shape
    color_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    rows = [
        np.packbits(row) if bits == 1 else row.astype(f">u{bits // 8}")
        for row in samples
    ]
    chunks = {"IHDR": struct.pack(">IIBBBBB", width, height, bits, color_type, 0, 0, 0)}
    if palette is not None:
        chunks["PLTE"] = palette.astype(np.uint8).tobytes()
    chunks |= extra_chunks
    chunks |= {
        "IDAT": zlib.compress(b"".join(b"\0" + row.tobytes() for row in rows)),
        "IEND": b"",
    }
    bodies = [name.encode() + data for name, data in chunks.items()]
    encoded_chunks = [
        struct.pack(">I", len(body) - 4) + body + struct.pack(">I", zlib.crc32(body))
        for body in bodies
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)


def encode_jpeg(image: np.ndarray) -> bytes:
    """Encode a grayscale or RGB image as a baseline JPEG without quantization, making it nearly lossless."""
    height, width = image.shape[:2]
    rgb_to_ycbcr = [
        [0.299, 0.587, 0.114],
        [-0.168736, -0.331264, 0.5],
        [0.5, -0.418688, -0.081312],
    ]
    planes = (
        image[..., None] - 128
        if image.ndim == 2
        else (image - 128) @ np.transpose(rgb_to_ycbcr)
    )
    planes = np.pad(planes, ((0, -height % 8), (0, -width % 8), (0, 0)), mode="edge")
    dct_basis = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / 2
    dct_basis[0] /= np.sqrt(2)
    zigzag = sorted(
        np.ndindex(8, 8), key=lambda index: (sum(index), index[1 - sum(index) % 2])
    )

    def encode_coefficient(value: int, run_length: int = 0) -> str:
        # Each symbol serves as its own 8-bit Huffman code, followed by the amplitude bits.
        size = abs(value).bit_length()
        bits = (
            format(value if value > 0 else value + (1 << size) - 1, f"0{size}b")
            if size
            else ""
        )
        return format(16 * run_length + size, "08b") + bits

    bitstream, previous_dc = "", [0, 0, 0]
    for top, left, channel in np.ndindex(
        planes.shape[0] // 8, planes.shape[1] // 8, planes.shape[2]
    ):
        coefficients = (
            dct_basis
            @ planes[8 * top : 8 * top + 8, 8 * left : 8 * left + 8, channel]
            @ dct_basis.T
        )
        dc_coefficient, *ac_coefficients = (
            int(np.rint(coefficients[index])) for index in zigzag
        )
        bitstream += encode_coefficient(dc_coefficient - previous_dc[channel])
        previous_dc[channel], zero_run = dc_coefficient, 0
        for value in ac_coefficients:
            if value:
                bitstream += encode_coefficient(0, 15) * (
                    zero_run // 16
                ) + encode_coefficient(value, zero_run % 16)
            zero_run = 0 if value else zero_run + 1
        bitstream += encode_coefficient(0) if zero_run else ""
    bitstream += "1" * (-len(bitstream) % 8)

    components = range(1, planes.shape[2] + 1)
    ac_huffman_table = bytes([0] * 7 + [255] + [0] * 8) + bytes(range(255))
    frame_header = struct.pack(">BHHB", 8, height, width, len(components))
    segments = [
        (0xDB, b"\0" + b"\1" * 64),
        (
            0xC0,
            frame_header
            + b"".join(bytes([component, 0x11, 0]) for component in components),
        ),
        (0xC4, b"\x00" + bytes([0] * 7 + [12] + [0] * 8) + bytes(range(12))),
        (0xC4, b"\x10" + ac_huffman_table),
        (
            0xDA,
            bytes([len(components)])
            + b"".join(bytes([component, 0]) for component in components)
            + b"\0\x3f\0",
        ),
    ]
    scan = int(bitstream, 2).to_bytes(len(bitstream) // 8).replace(b"\xff", b"\xff\0")
    return (
        b"\xff\xd8"
        + b"".join(encode_jpeg_segment(*segment) for segment in segments)
        + scan
        + b"\xff\xd9"
    )


def encode_jpeg_segment(marker: int, data: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data
