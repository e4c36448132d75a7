import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from pixelweir.llm import queries
from pixelweir.llm.piece_codec import DEFAULT_MODEL, PieceCodec
from pixelweir.llm.piece_model import PieceType, PieceModel
from tests.llm.corpora import get_physical_plan

_TEXT_FRAGMENTS = [
    "the",
    "Größe",
    " ",
    " ",
    " " * 17,
    "\n",
    "\t",
    "▁",
    "<s>",
    "<0x41>",
    "🙂",
    "日本",
    "\x00",
    "ﬁ",
    "42",
    "Ё",
]
_TEXT_FRAGMENTS += ["<mask>", "<ma", "sk>", "<", ">"]
_NFKC = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
TEXTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
)


def encode_field(field_number, payload):
    """Encode a length-delimited protobuf field. Appending it to a model overrides the corresponding settings."""
    size, varint_prefix = len(payload), b""
    while size > 127:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def encode_piece_field(text, score, piece_type):
    return encode_field(
        1,
        encode_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type]),
    )


def convert_to_unigram(serialized):
    """Build a unigram model with byte fallback from the same pieces, replacing ranks with random log probabilities."""
    rng = random.Random(0)
    pieces = [
        encode_piece_field(text, -rng.uniform(5, 15), piece_type)
        for text, _, piece_type in PieceModel.parse(serialized).pieces
    ]
    return b"".join(pieces) + encode_field(2, b"\x18\x01\x98\x02\x01")


def user_pieces(*texts):
    return b"".join(
        encode_piece_field(text, 0, PieceType.USER_DEFINED) for text in texts
    )


_CHARACTER_MAP = encode_field(3, _NFKC + b"\x18\x01\x20\x01\x28\x01")
# Pieces that overlap, are prefixes or suffixes of one another, contain whitespace markers, or need byte fallback.
_USER_PIECES = user_pieces(
    "<mask>", "<mask><", "sk>", "▁<ma", "\n", "\n\n", "🙂日", "2the", "▁" * 17
)

# Overrides that enable features the stored model does not use.
VARIANTS = {
    "as stored": b"",
    "no dummy prefix": encode_field(3, b"\x18\x00"),
    "squeezed spaces": encode_field(3, b"\x20\x01"),
    "character map": _CHARACTER_MAP,
    "a piece across words": encode_piece_field("▁the▁the", -40_000, PieceType.NORMAL),
    "user-defined pieces": _USER_PIECES,
    "user-defined pieces and a character map": user_pieces("<mask>", "sk>")
    + _CHARACTER_MAP,
    "unigram": b"",
    "unigram with user-defined pieces": user_pieces(
        "<mask>", "sk>", "▁<ma", "\n", "🙂日"
    ),
}


@pytest.fixture(scope="module")
def stored_model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module", params=VARIANTS)
def both(request, stored_model, tmp_path_factory):
    """Return the codec and the reference SentencePiece processor for one model variant."""
    path = tmp_path_factory.mktemp("model") / "variant.model"
    variant_model = stored_model + VARIANTS[request.param]
    path.write_bytes(
        convert_to_unigram(variant_model)
        if request.param.startswith("unigram")
        else variant_model
    )
    return PieceCodec(str(path)), SentencePieceProcessor(model_file=str(path))


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_encode_and_decode_match_sentencepiece(both, texts):
    codec, reference = both
    encoded = codec.encode_texts(pa.array(["sliced off", *texts])[1:])
    expected_ids = reference.encode(texts)
    assert encoded["token_ids"].to_pylist() == expected_ids and encoded["parity"].all()
    decoded_texts = [reference.decode(ids) for ids in expected_ids]
    assert codec.decode_ids(encoded["token_ids"]).to_pylist() == decoded_texts
    assert encoded["round_trip"].to_pylist() == [
        decoded == text for decoded, text in zip(decoded_texts, texts)
    ]


def test_parity_mismatch_is_flagged_in_every_affected_row(stored_model):
    codec = PieceCodec()
    codec._tokenizer = PieceModel.parse(
        stored_model + VARIANTS["no dummy prefix"]
    ).tokenizer()
    for _ in range(2):
        assert codec.encode_texts(pa.array(["unmet", ""]))["parity"].tolist() == [
            False,
            True,
        ]


def test_rejects_unsupported_and_corrupt_models(stored_model):
    normalization_conflicts = [
        user_pieces(text) + _CHARACTER_MAP for text in ("<ﬁ>", "▁<ma")
    ]
    overrides = (
        encode_field(2, b"\x18\x03"),
        encode_piece_field("<gap>", 0, PieceType.UNUSED),
        *normalization_conflicts,
    )
    for serialized in (
        b"",
        stored_model[:-5],
        *(stored_model + override for override in overrides),
    ):
        with pytest.raises(ValueError):
            PieceModel.parse(serialized)


def test_user_defined_pieces_are_not_split_on_executors(spark, stored_model, tmp_path):
    (tmp_path / "user.model").write_bytes(stored_model + _USER_PIECES)
    reference = SentencePieceProcessor(model_proto=stored_model + _USER_PIECES)
    text = "a<mask>b\n\n\nrisk> <ma"
    docs_df = spark.createDataFrame([(text,)], "text string")
    row = PieceCodec(str(tmp_path / "user.model")).encode(docs_df).first()
    assert (
        reference.piece_to_id("<mask>") in row.token_ids
        and row.token_ids == reference.encode(text)
        and row.round_trip
    )


def test_stored_document_token_ids_match_sentencepiece(spark, data_dir, stored_model):
    reference = SentencePieceProcessor(model_proto=stored_model)
    texts_by_id = {
        doc.doc_id: doc.text
        for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }
    for row in queries.piece_encoding(spark, data_dir).collect():
        expected_ids = reference.encode(texts_by_id.pop(row.doc_id))
        assert row[1:] == (expected_ids, len(expected_ids), True, True)
    assert not texts_by_id


def test_round_trip_handles_edge_cases_and_empty_input(awkward, no_docs):
    codec = PieceCodec()
    decoded_df = codec.decode(codec.encode(awkward))
    assert (
        decoded_df.select("doc_id", "text").collect()
        == awkward.select("doc_id", "text").collect()
    )
    assert codec.encode(awkward).filter(
        "not (parity and round_trip)"
    ).isEmpty() and "Exchange" not in get_physical_plan(decoded_df)
    assert codec.decode(codec.encode(no_docs)).collect() == []


def test_decode_handles_special_and_invalid_token_ids(stored_model):
    reference = SentencePieceProcessor(model_proto=stored_model)
    invalid_utf8_ids = [
        reference.piece_to_id(piece) for piece in ("<0xF0>", "<0x9F>", "<0x41>")
    ]
    id_sequences = [
        [1, *reference.encode("two words"), 2],
        [0, 272],
        invalid_utf8_ids,
        [],
        [1],
    ]
    decoded = PieceCodec().decode_ids(
        pa.array([*id_sequences, None, [None, -1, 10**6]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *map(reference.decode, id_sequences),
        None,
        reference.decode([0, 0, 0]),
    ]
