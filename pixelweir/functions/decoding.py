"""Decode columns of PNG and JPEG bytes, and of the producer's JSON lines.

Spark's image data source decodes with Java ImageIO, but only for files it reads itself. A small Java UDF in
``pixelweir/jvm`` makes the same call on a column, so the bytes can come from any table or stream.
"""

from pathlib import Path
from weakref import WeakSet

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pixelweir.options import LoaderOptions

DECODER_JAR = Path(__file__).resolve().parents[1] / "jvm" / "decode-image.jar"

_DECODE_IMAGE_UDF = "pixelweir_decode_image"
_DECODED_IMAGE_SCHEMA = (
    "image_format string, orientation int, height int, width int, pixels binary"
)
_DECODE_LINE_UDF = "pixelweir_decode_line"
_RECORDS_SCHEMA = (
    "array<struct<record_key: string, label: int, image: array<smallint>>>"
)
_registered_sessions: WeakSet[SparkSession] = WeakSet()


def decode_image(
    spark: SparkSession, file_bytes: Column, resize: LoaderOptions | None = None
) -> Column:
    """Decode image bytes into a struct (image_format, orientation, height, width, pixels).

    Returns null unless the bytes are a complete PNG or JPEG. Pixels are in row-major BGR order. Grayscale is
    expanded to three channels, palettes are resolved and alpha is dropped; no gamma or color profile is applied.
    JPEGs are auto-oriented using their orientation tag.

    With ``resize``, ``pixels`` holds only the sample grid that ``bitmaps.blend`` needs, keeping memory use low for
    any image size. ``pixels`` is null if the image exceeds 2**31 pixels or 2**24 columns, or if its full bitmap
    would exceed 2 GB.
    """
    _register_udfs(spark)
    resize_args = (
        (resize.height, resize.width, resize.interpolation == "bilinear")
        if resize
        else (0, 0, False)
    )
    return F.call_udf(_DECODE_IMAGE_UDF, file_bytes, *map(F.lit, resize_args))


def decode_regular_line(spark: SparkSession, payload: Column) -> Column:
    """Decode a line in the producer's exact default format into records (record_key, label, image).

    This fast path skips JSON parsing by matching bytes against the expected keys. Any other line returns null.
    """
    _register_udfs(spark)
    return F.call_udf(_DECODE_LINE_UDF, payload.cast("binary"))


def _register_udfs(spark: SparkSession) -> None:
    if spark not in _registered_sessions:
        spark.sql(f'ADD JAR "{DECODER_JAR.as_uri()}"')
        spark.udf.registerJavaFunction(
            _DECODE_IMAGE_UDF, "pixelweir.DecodeImage", _DECODED_IMAGE_SCHEMA
        )
        spark.udf.registerJavaFunction(
            _DECODE_LINE_UDF, "pixelweir.DecodeLine", _RECORDS_SCHEMA
        )
        _registered_sessions.add(spark)
