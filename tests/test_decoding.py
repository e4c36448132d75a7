"""Image decoding test helpers and checks that the decoder JAR is up to date. The corrupted files are synthetic."""

import struct
import zipfile
import zlib

import numpy as np
import pytest

from pixelweir.functions.decoding import DECODER_JAR
from tests.pictures import encode_jpeg_segment


def add_orientation_tag(
    content: bytes, orientation: int, byte_order: str = "<"
) -> bytes:
    """Insert an EXIF segment into a JPEG, with the orientation tag placed after another tag."""
    tags = struct.pack(
        f"{byte_order}HIH HHIHH HHIHH I",
        42,
        8,
        2,
        0x0100,
        3,
        1,
        6,
        0,
        0x0112,
        3,
        1,
        orientation,
        0,
        0,
    )
    return (
        content[:2]
        + encode_jpeg_segment(
            0xE1, b"Exif\0\0" + {"<": b"II", ">": b"MM"}[byte_order] + tags
        )
        + content[2:]
    )


def forge_png_size(content: bytes, side_length: int) -> bytes:
    """Rewrite a PNG header to declare a square image of the given side length, with a valid checksum."""
    header = b"IHDR" + struct.pack(">II", side_length, side_length) + content[24:29]
    return content[:12] + header + struct.pack(">I", zlib.crc32(header)) + content[33:]


def to_rgb_array(decoded: dict) -> np.ndarray:
    return np.reshape(
        list(decoded["pixels"]), (decoded["height"], decoded["width"], 3)
    )[..., ::-1]


def test_jar_contains_current_image_decoder_source():
    with zipfile.ZipFile(DECODER_JAR) as jar:
        assert (
            jar.read("DecodeImage.java")
            == DECODER_JAR.with_name("DecodeImage.java").read_bytes()
        )


def test_jar_contains_current_line_decoder_source():
    with zipfile.ZipFile(DECODER_JAR) as jar:
        assert (
            jar.read("DecodeLine.java")
            == DECODER_JAR.with_name("DecodeLine.java").read_bytes()
        )
