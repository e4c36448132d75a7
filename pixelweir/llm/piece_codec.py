"""SentencePiece encoding and decoding with the ``tokenizers`` library, verified against ``sentencepiece``."""

import operator
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pixelweir.llm.batches import as_numpy, with_fields, with_text_fields
from pixelweir.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from pixelweir.llm.words import segment_sums

DEFAULT_MODEL = "piece_bpe_32k.model"

_PROBE_TEXTS = [
    "",
    " ",
    "Hello,  world! ",
    "  a\tb\n\nc" + " " * 40 + "d",
    "<s> <unk> <0x41>",
    "Größe 2024 日本語 🙂 é",
]
_ENCODED_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.list_(pa.int32()), "agrees": pa.bool_()}
)
# Each task caches roughly the first 500,000 distinct words it sees, which covers all frequent words.
_MAX_CACHE_BYTES = 24 << 20
_WORD_BATCH_SIZE = 4096
_UNDECODABLE_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encode and decode text with the model at ``model_path`` (default: ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``).

    The model is loaded on construction and serialized with the tasks. Each task uses ``threads`` threads (default:
    ``spark.task.cpus``). Raises ``ValueError`` if the rebuilt model differs from ``sentencepiece`` on the probe texts.
    """

    def __init__(self, model_path: str | None = None, threads: int | None = None):
        serialized = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        model = PieceModel.parse(serialized)
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._threads = threads
        self._by_words = model.encodes_words_alone
        self._unknown_id = model.unknown_id
        self._surfaces = pa.array(model.surfaces(), pa.binary())
        strip_leading_space = model.dummy_prefix or model.squeeze_spaces
        self._has_prefix = np.array(
            [
                strip_leading_space and piece.text.startswith(SPACE_MARKER)
                for piece in model.pieces
            ]
        )
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        self._is_squeezed = np.array(
            [
                model.squeeze_spaces and piece.text == SPACE_MARKER
                for piece in model.pieces
            ]
        )
        self._met = pa.RecordBatch.from_pylist([], _ENCODED_SCHEMA)
        if self.encode_texts(pa.array(_PROBE_TEXTS))[
            "token_ids"
        ].to_pylist() != self._original.encode(_PROBE_TEXTS):
            raise ValueError("the rebuilt model does not encode as sentencepiece does")

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each ``text`` in full, adding ``token_ids``, ``n_tokens`` and two per-row validation flags.

        ``parity`` is true if ``sentencepiece`` produces the same ids for every word. ``round_trip`` is true if the ids
        decode to the original text, which fails if normalisation changes it or it contains the space marker. Empty text
        yields no ids and null text yields null. No shuffle is needed. Existing columns with these names are replaced.
        """
        fields = (
            "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean"
        )
        return with_text_fields(docs, "text", self.encode_texts, fields)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``text`` column, replacing any existing one. A null array yields null text.

        Control ids are skipped, null or out-of-range ids decode as the unknown piece, and each invalid UTF-8 byte is
        replaced with U+FFFD.
        """

        @F.arrow_udf("string")
        def decode_pieces(ids: pa.Array) -> pa.Array:
            return self.decode_ids(ids)

        return with_fields(
            df, F.struct(decode_pieces("token_ids").alias("text")), ["text"]
        )

    def encode_texts(self, texts: pa.Array) -> dict:
        """Compute the columns added by ``encode``, reusing the task's cached word encodings."""
        non_null_texts = texts.fill_null("").cast(pa.large_string())
        words, word_offsets = (
            _words(non_null_texts)
            if self._by_words
            else (non_null_texts, np.arange(len(texts) + 1))
        )
        words = words.dictionary_encode()
        encoded = self._encode_distinct(words.dictionary)
        ids_per_word = encoded["ids"].take(words.indices)
        token_offsets = as_numpy(ids_per_word.offsets)[word_offsets]
        ids = pa.ListArray.from_arrays(
            token_offsets, ids_per_word.values, mask=texts.is_null()
        )
        return {
            "token_ids": ids,
            "n_tokens": np.diff(token_offsets).astype(np.int64),
            "parity": segment_sums(
                ~as_numpy(encoded["agrees"])[as_numpy(words.indices)], word_offsets
            )
            == 0,
            "round_trip": pc.equal(self.decode_ids(ids), texts).fill_null(True),
        }

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids by concatenating its pieces and stripping the leading space added by encoding."""
        ids = as_numpy(id_lists.flatten().fill_null(-1))
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        offsets = np.append(
            0, as_numpy(pc.list_value_length(id_lists).fill_null(0)).cumsum()
        )
        is_skipped = self._is_control[ids]
        if self._is_squeezed.any():
            n_visible = np.append(0, np.cumsum(~(is_skipped | self._is_squeezed[ids])))
            is_skipped |= n_visible[1:] == np.repeat(
                n_visible[offsets[:-1]], np.diff(offsets)
            )
        if is_skipped.any():
            ids = ids[~is_skipped]
            offsets = np.append(0, segment_sums(~is_skipped, offsets).cumsum())
        pieces = pa.LargeListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=id_lists.is_null()
        )
        joined = pc.binary_join(pieces, b"")
        has_prefix = np.zeros(len(id_lists), bool)
        has_prefix[np.diff(offsets) > 0] = self._has_prefix[
            ids[offsets[:-1][np.diff(offsets) > 0]]
        ]
        contents = pc.if_else(
            has_prefix, pc.binary_replace_slice(joined, 0, 1, b""), joined
        )
        try:
            return contents.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    content and _decode_utf8_lossy(content)
                    for content in contents.to_pylist()
                ],
                pa.string(),
            )

    def _encode_distinct(self, words: pa.Array) -> pa.RecordBatch:
        """Return each ``word`` with its ``ids`` and an ``agrees`` flag for parity with ``sentencepiece``."""
        task_context = TaskContext.get()
        threads = self._threads or (task_context.cpus() if task_context else 1)
        if task_context:
            os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        if not len(self._met):
            # Disable the library's cache: it would only see new words, and its threads retain it after the task ends.
            self._tokenizer.model._resize_cache(0)
        batches = [self._met.filter(pc.is_in(self._met["word"], words))]
        uncached_words = words.filter(pc.invert(pc.is_in(words, batches[0]["word"])))
        for start in range(0, len(uncached_words), _WORD_BATCH_SIZE):
            word_batch = uncached_words[start : start + _WORD_BATCH_SIZE]
            word_list = word_batch.to_pylist()
            token_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    word_list, add_special_tokens=False
                )
            ]
            matches_reference = list(
                map(
                    operator.eq,
                    token_ids,
                    self._original.encode(word_list, num_threads=threads),
                )
            )
            batches.append(
                pa.record_batch(
                    [word_batch, token_ids, matches_reference], _ENCODED_SCHEMA
                )
            )
        if self._met.nbytes < _MAX_CACHE_BYTES:
            self._met = pa.concat_batches([self._met, *batches[1:]])
        encoded = pa.concat_batches(batches)
        return encoded.take(pc.index_in(words, encoded["word"]))


def _words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, dropping the first space between words because the next word's dummy prefix restores it.

    Returns the words and each text's offset into them. A space after the space marker's last byte is not a delimiter.
    """
    starts = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8)[starts[0] : starts[-1]]
    starts = starts - starts[0]
    is_delimiter = np.zeros(len(data) + 1, bool)
    is_delimiter[1:-1] = (
        (data[1:] == ord(" "))
        & (data[:-1] != ord(" "))
        & (data[:-1] != SPACE_MARKER.encode()[-1])
    )
    is_delimiter[starts] = is_delimiter[starts - 1] = False
    split_indices = np.flatnonzero(is_delimiter)
    n_splits_before = np.searchsorted(split_indices, starts)
    offsets = np.insert(
        split_indices - np.arange(len(split_indices)),
        n_splits_before,
        starts - n_splits_before,
    )
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[~is_delimiter[:-1]])
    )
    return words, n_splits_before + np.arange(len(starts))


def _decode_utf8_lossy(content: bytes) -> str:
    return _UNDECODABLE_BYTE_PATTERN.sub("�", content.decode(errors="surrogateescape"))
