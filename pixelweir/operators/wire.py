"""Encode and decode the wire format, which stores a batch of images as one line of JSON.

    {"0": {"feature-0": 17, ..., "feature-3071": 0, "label": 2}, "1": {...}}

The features are a 32x32 tensor, ordered channel, row, column. Decoding runs in the JVM and needs no shuffle, so it
works on both batch and streaming DataFrames. Only lines that deviate from this exact format fall back to Spark's
JSON parser, which allocates objects for all 3,072 keys and values of every record.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import to_matrix
from pixelweir.functions.decoding import decode_regular_line
from pixelweir.functions.labels import decode_one_hot
from pixelweir.functions.pixels import (
    IMAGE_VALUES,
    PIXELS_PER_CHANNEL,
    tensor_to_image,
    string_array_literal,
)
from pixelweir.operators.projection import with_columns_no_pushdown

_MAX_LABEL = 2**31 - 1
_PIXEL_VALUES = ", ".join(f"{value}D" for value in range(256))


def group_into_batches(records: DataFrame) -> DataFrame:
    """Group by split and ``batch_no``, collecting the other columns into ``records``, sorted by ``record_no``."""
    record = F.struct(
        "record_no", *records.drop("split", "batch_no", "record_no").columns
    )
    return records.groupBy("split", "batch_no").agg(
        F.sort_array(F.collect_list(record)).alias("records")
    )


def encode_batches(batches: DataFrame, feature_order: np.ndarray) -> DataFrame:
    """Replace each batch's ``records`` with a serialized JSON ``line``.

    Each record has ``pixels`` and a ``label`` in any mode. ``feature_order`` gives each feature's index in
    ``pixels``. The JSON is ten times as large as the pixels, so it is built after the shuffle, one line at a time.
    Filling a template is several times faster than ``to_json``, which rebuilds and escapes the 3,072 keys for
    every record.
    """
    # Reserve three null bytes as a placeholder for each value. Unused bytes are stripped after writing the digits.
    template = np.frombuffer(
        "".join(
            f'"{key}": \0\0\0, ' for key in _get_feature_keys(len(feature_order))
        ).encode(),
        "u1",
    )
    placeholder_offsets = np.flatnonzero(template == 0)
    digits = np.arange(256).astype("S3")

    def encode_record(key: int, pixels: np.ndarray, label: str) -> bytes:
        buffer = template.copy()
        buffer[placeholder_offsets] = digits[pixels[feature_order]].view("u1")
        return b'"%d": {%s"label": %s}' % (
            key,
            buffer.tobytes().replace(b"\0", b""),
            label.encode(),
        )

    def encode_line(pixels: pa.Array, labels: list[str]) -> pa.Array:
        return pa.array(
            [
                b"{%s}"
                % b", ".join(map(encode_record, count(), to_matrix(pixels), labels))
            ],
            pa.string(),
        )

    @F.arrow_udf("string")
    def encode(
        arrow_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for arrow_batch in arrow_batches:
            for pixels, labels in zip(*arrow_batch):
                yield encode_line(pixels.values, labels.as_py())

    line = encode("records.pixels", F.col("records.label").cast("array<string>"))
    return batches.withColumn("line", line).drop("records")


def decode_lines(lines: DataFrame, any_mode: bool = False) -> DataFrame:
    """Decode each ``payload`` into one row per record, preserving the line's other columns.

    A valid record has a ``label`` and an ``image``, ordered row, column, channel. An invalid record does not affect
    the others in its line. It is returned with its ``raw_text`` and the first ``reason`` that applies:

    * 'bad_line': the payload is not one complete JSON object. It produces a single row with an empty key.
    * 'bad_shape': the record's keys are not exactly the feature keys in order, followed by the label.
    * 'bad_pixel': a feature is not an integer in 0..255.
    * 'bad_label': the label is not a non-negative integer that fits in an int.

    If a line has duplicate record keys, the last occurrence is kept. ``any_mode`` also accepts grayscale images
    and one-hot labels; ``channels`` and ``label_form`` report the detected format.
    """
    line_columns = [name for name in lines.columns if name != "payload"]
    parsed_records = _parse_fields(_explode_records(lines, line_columns), any_mode)
    reason_expr = f"""
        case when regular is not null then null
             when record_key is null then 'bad_line'
             when channels is null then 'bad_shape'
             when forall(features, value -> value in ({_PIXEL_VALUES})) is not true then 'bad_pixel'
             when label is null then 'bad_label' end"""
    image = F.when(F.expr("channels = 3"), tensor_to_image("features")).otherwise(
        F.col("features")
    )
    return with_columns_no_pushdown(parsed_records, reason=F.expr(reason_expr)).select(
        *line_columns,
        F.expr("coalesce(record_key, '') as record_key"),
        F.expr("if(regular is null, channels, 3) as channels"),
        F.expr(
            "if(regular is null and numbers is null, 'one_hot', 'number') as label_form"
        ),
        F.expr("coalesce(regular.label, label) as label"),
        F.coalesce(
            "regular.image", F.when(F.isnull("reason"), image).cast("array<smallint>")
        ).alias("image"),
        "reason",
        F.expr("if(reason is null, null, raw_text) as raw_text"),
    )


def convert_gray_to_rgb(decoded: DataFrame) -> DataFrame:
    """Replicate grayscale values across all three channels. Converting back to grayscale is lossless."""
    rgb_expr = "flatten(transform(image, level -> array_repeat(level, 3)))"
    return decoded.withColumn("image", F.expr(f"if(channels = 1, {rgb_expr}, image)"))


def filter_valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason is null").drop("reason", "raw_text")


def filter_rejected_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason is not null").select(
        "line_id", "record_key", "reason", "raw_text"
    )


def _explode_records(lines: DataFrame, line_columns: list[str]) -> DataFrame:
    """Explode each line into one row per record.

    If the whole line matches the exact wire format, its records are decoded into ``regular``. Otherwise they keep
    their raw JSON text. A malformed line keeps its entire payload under a null key.
    """
    # Once unescaped, a string containing a JSON-encoded record looks like the record itself. Masking the escapes
    # removes its quotes, which distinguishes the two. Only lines with a backslash need this second parse.
    masked_payload = F.when(
        F.contains("payload", F.lit("\\")), F.regexp_replace("payload", r"\\.", "_")
    )
    fast_path_expr = """
        transform(regular_records, regular -> struct(
            regular.record_key as record_key, string(null) as raw_text, false as is_object, regular as regular))"""
    records_expr = """
        transform(map_entries(members), (entry, place) -> struct(
            entry.key as record_key,
            entry.value as raw_text,
            contains(get(blanked, place), '"') is not false as is_object,
            null as regular))"""
    is_last_occurrence = "(entry, place) -> not array_contains(slice(keys, place + 2, size(keys)), entry.record_key)"
    deduplicated_expr = f"filter({records_expr}, {is_last_occurrence})"
    bad_line_expr = "array(struct(string(null) as record_key, payload as raw_text, false as is_object, null as regular))"
    return (
        lines.withColumn(
            "regular_records", decode_regular_line(lines.sparkSession, F.col("payload"))
        )
        .withColumn("payload", F.expr("if(regular_records is null, payload, null)"))
        .withColumns(
            {
                "members": _parse_json_object("payload"),
                "blanked": F.map_values(_parse_json_object(masked_payload)),
            }
        )
        .withColumn("keys", F.map_keys("members"))
        .select(
            *line_columns,
            F.expr(
                f"inline(coalesce({fast_path_expr}, {deduplicated_expr}, {bad_line_expr}))"
            ),
        )
    )


def _parse_json_object(text: Column | str) -> Column:
    """Parse a JSON object into a map of strings, or return null if ``text`` is not exactly one object."""
    # from_json stops after the first value and returns partial results on error. Wrapping the text in an envelope
    # between two sentinels exposes both truncation and trailing text. The text cannot close the envelope or open
    # another one, because it would have to contain its own hash to forge either sentinel.
    sentinel = F.xxhash64(text).cast("string")
    envelope = F.from_json(
        F.concat(
            F.lit('{"found": [{"seal": '),
            sentinel,
            F.lit("}, "),
            text,
            F.lit(', {"seal": '),
            sentinel,
            F.lit("}]}"),
        ),
        "found array<map<string, string>>, broken string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"},
    )

    def unwrap_envelope(parsed: Column) -> Column:
        sentinels_match = (F.get(parsed.found, 0)["seal"] == sentinel) & (
            F.get(parsed.found, 2)["seal"] == sentinel
        )
        return F.when(sentinels_match & F.isnull(parsed.broken), F.get(parsed.found, 1))

    # Bind the envelope to a lambda argument so it is parsed once, regardless of how many fields are accessed.
    return F.get(F.transform(F.array(envelope), unwrap_envelope), 0)


def _parse_fields(records: DataFrame, any_mode: bool) -> DataFrame:
    """Parse each record's fields. All-numeric records are parsed once; only the others use the fallback parsers."""
    json_expr = "if(is_object, raw_text, null)"
    null_label_expr = (
        f"""concat(substring_index({json_expr}, '"label"', 1), '"label": null}}')"""
    )
    channels = F.when(_has_expected_keys(IMAGE_VALUES), 3)
    label = F.expr(
        f"if(number between 0 and {_MAX_LABEL} and number = rint(number), int(number), null)"
    )
    if any_mode:
        channels = channels.when(_has_expected_keys(PIXELS_PER_CHANNEL), 1)
        label = F.coalesce(
            label,
            decode_one_hot(
                F.expr(f"from_json({json_expr}, 'label array<double>').label")
            ),
        )

    return (
        records.selectExpr("*", f"{_build_numeric_map_expr(json_expr)} as numbers")
        .selectExpr(
            "*",
            f"coalesce(map_keys(numbers), json_object_keys({json_expr})) as keys",
            f"map_values(coalesce(numbers, {_build_numeric_map_expr(null_label_expr)})) as fields",
            "numbers['label'] as number",
        )
        .withColumns({"channels": channels, "label": label})
        .selectExpr(
            "*", f"slice(fields, 1, channels * {PIXELS_PER_CHANNEL}) as features"
        )
    )


def _build_numeric_map_expr(json_expr: str) -> str:
    return f"from_json({json_expr}, 'map<string, double>')"


def _has_expected_keys(n_values: int) -> Column:
    return F.col("keys") == string_array_literal(
        [*_get_feature_keys(n_values), "label"]
    )


def _get_feature_keys(n_values: int) -> list[str]:
    return [f"feature-{i}" for i in range(n_values)]
