"""Parse a SentencePiece model file and rebuild it as a ``tokenizers`` pipeline."""

import struct
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Field numbers and model types from sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
# Protobuf wire types: varint, and the byte sizes of the fixed-width types.
_VARINT, _FIXED_SIZES = 0, {1: 8, 5: 4}
# Unigram score of a user-defined piece, per byte after the first.
_USER_BONUS = 0.1


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed for encoding. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str

    def __post_init__(self):
        if self.character_map:
            normalize = normalizers.Precompiled(self.character_map).normalize_str
            if any(normalize(text) != text for text in self.user_pieces):
                raise ValueError(
                    "user-defined pieces that the model's character map would change are not supported"
                )

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raises ``ValueError`` if it uses a feature that cannot be rebuilt exactly."""
        model = _parse_fields(serialized)
        trainer, normalizer = (
            _parse_singular_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            Piece(
                piece[_PIECE_TEXT].decode(),
                struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0],
                PieceType(piece.get(_PIECE_KIND, PieceType.NORMAL)),
            )
            for piece in map(_parse_singular_fields, model[_PIECES])
        ]
        piece_types = {piece.kind for piece in pieces}
        if PieceType.UNKNOWN not in piece_types or trainer.get(
            _MODEL_TYPE, _UNIGRAM
        ) not in (_UNIGRAM, _BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that put the marker for a space before a word are supported"
            )
        if PieceType.UNUSED in piece_types:
            raise ValueError("models with unused pieces are not supported")
        return cls(
            pieces,
            is_unigram=trainer.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    @property
    def unknown_id(self) -> int:
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == PieceType.UNKNOWN
        )

    @property
    def user_pieces(self) -> list[str]:
        """User-defined pieces such as ``<mask>``, which are never split, sorted longest first."""
        return sorted(
            (
                piece.text
                for piece in self.pieces
                if piece.kind == PieceType.USER_DEFINED
            ),
            key=len,
            reverse=True,
        )

    @property
    def splits_at_words(self) -> bool:
        """True if no piece crosses a word boundary, so text can be split before space markers."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    @property
    def encodes_words_alone(self) -> bool:
        """True if a word encodes to the same ids in isolation as it does after a space within a text."""
        return (
            self.splits_at_words
            and self.dummy_prefix
            and (self.squeeze_spaces or not self.character_map)
        )

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        steps = self._normalizer_steps()
        splits = (
            [pre_tokenizers.Split(Regex(f"{SPACE_MARKER}+"), "merged_with_next")]
            if self.splits_at_words
            else []
        )
        if self.user_pieces and not self.is_unigram:
            # Isolate each user-defined piece with a trailing space, which anchors the merges from ``_user_merges``.
            user_pattern = "|".join(
                "".join(rf"\x{{{ord(char):x}}}" for char in text)
                for text in self.user_pieces
            )
            steps.append(normalizers.Replace(Regex(rf"(?:{user_pattern})\K"), " "))
            splits.append(
                pre_tokenizers.Split(Regex(f"(?:{user_pattern}) "), "isolated")
            )
        tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Sequence(
            steps
        ), pre_tokenizers.Sequence(splits)
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each piece, indexed by id."""
        special_surfaces = {
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: self.unknown_surface,
        }
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == PieceType.BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ")
                ).encode()
            )
            for text, _, kind in self.pieces
        ]

    def _names(self) -> list[str]:
        """Return the vocabulary tokens, padding control and unknown pieces with spaces.

        Normalised text contains no spaces, so a literal ``<s>`` in the input cannot match a control token.
        """
        return [
            f" {text} " if kind in (PieceType.CONTROL, PieceType.UNKNOWN) else text
            for text, _, kind in self.pieces
        ]

    def _unigram(self) -> models.Unigram:
        # A byte token such as <0x41> must score lower than any other segmentation of those six literal characters.
        byte_score = 7 * (min(piece.score for piece in self.pieces) - 10)
        scores = [
            {
                PieceType.BYTE: byte_score,
                PieceType.USER_DEFINED: _USER_BONUS * (len(text.encode()) - 1),
            }.get(kind, score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(
            list(zip(self._names(), scores)), self.unknown_id, self.byte_fallback
        )

    def _bpe(self) -> models.BPE:
        """Build a BPE model that merges any two pieces forming a third, by highest score, then longest left piece."""
        normal_scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        ranked_merges = sorted(
            (-score, -split_index, text[:split_index], text[split_index:])
            for text, score in normal_scores.items()
            for split_index in range(1, len(text))
            if text[:split_index] in normal_scores
            and text[split_index:] in normal_scores
        )
        merges_by_piece = {
            text: self._user_merges(text, normal_scores) for text in self.user_pieces
        }
        user_merges = list(
            dict.fromkeys(
                merge for merges in merges_by_piece.values() for merge in merges
            )
        )
        vocab = [
            "".join(merges_by_piece[token][-1]) if token in merges_by_piece else token
            for token in self._names()
        ]
        vocab += sorted({right for _, right in user_merges} - set(vocab))
        return models.BPE(
            {token: token_id for token_id, token in enumerate(vocab)},
            user_merges + [(left, right) for _, _, left, right in ranked_merges],
            unk_token=vocab[self.unknown_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _user_merges(
        self, text: str, normal_pieces: Container[str]
    ) -> list[tuple[str, str]]:
        """Build a user-defined piece's merges right to left from its trailing space, so they match no other text."""
        if not self.byte_fallback and not all(char in normal_pieces for char in text):
            raise ValueError(
                f"the user-defined piece {text!r} has characters that the model cannot spell"
            )
        merges, suffix = [], " "
        for char in reversed(text):
            for symbol in (
                [char]
                if char in normal_pieces
                else [f"<0x{byte:02X}>" for byte in reversed(char.encode())]
            ):
                merges.append((symbol, suffix))
                suffix = symbol + suffix
        return merges

    def _normalizer_steps(self) -> list[normalizers.Normalizer]:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +|(?<= ) +"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        steps.append(normalizers.Replace(" ", SPACE_MARKER))
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"(?<!{SPACE_MARKER}){SPACE_MARKER}+\z"), "")
            )
        return steps


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, raw bytes otherwise."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                (_FIXED_SIZES[tag & 7], offset)
                if tag & 7 in _FIXED_SIZES
                else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    if offset > len(message):
        raise ValueError("the model file is cut off")
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for offset in range(start, len(message)):
        value |= (message[offset] & 127) << 7 * (offset - start)
        if message[offset] < 128:
            return value, offset + 1
    raise ValueError("the model file is cut off")
