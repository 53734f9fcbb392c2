"""Parse SentencePiece model files and rebuild them from ``tokenizers`` components."""

import dataclasses
import enum
import struct
from collections.abc import Iterator

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Protobuf field numbers in the SentencePiece model schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(enum.IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclasses.dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. A piece's id is its index in ``pieces``, ``scores`` and ``kinds``."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model that uses the space marker as a word prefix. Raise ``ValueError`` otherwise."""
        entries = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _fields(content):
            if field_number == _PIECES:
                entries.append(dict(_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_fields(value))
        trainer_spec = specs[_TRAINER]
        normalizer_spec = specs[_NORMALIZER]
        if not entries or trainer_spec.get(_ALGORITHM, _UNIGRAM) not in (
            _UNIGRAM,
            _BPE,
        ):
            raise ValueError("expected a unigram or BPE SentencePiece model")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normalizer_spec.get(
            _MARK_SPACES, True
        ):
            raise ValueError(
                "expected a SentencePiece model that marks the space before each word"
            )
        return cls(
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, PieceType.NORMAL.value) for entry in entries],
            is_unigram=trainer_spec.get(_ALGORITHM, _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            add_prefix=bool(normalizer_spec.get(_ADD_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normalizer that prepares raw text for segmentation, replacing spaces with ``SPACE_MARKER``."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +|(?<= ) +"), ""))
        if self.add_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        steps.append(normalizers.Replace(" ", SPACE_MARKER))
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"(?<!{SPACE_MARKER}){SPACE_MARKER}+\z"), "")
            )
        return normalizers.Sequence(steps)

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalized."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        user_defined_pieces = [
            piece
            for piece, kind in zip(self.pieces, self.kinds)
            if kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(piece, normalized=True) for piece in user_defined_pieces]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each token id decodes to in the middle of a text."""
        space_decoder = decoders.Replace(SPACE_MARKER, " ")
        special_surfaces = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.unknown_surface.encode(),
        }
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == PieceType.BYTE
                else special_surfaces.get(kind, space_decoder.decode([piece]).encode())
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def has_pieces_across_words(self) -> bool:
        """Return whether any piece crosses a word boundary."""
        return any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces)

    def _unigram(self) -> models.Model:
        """Build the unigram model.

        Special pieces must not match input text. Byte pieces have to keep their names for byte fallback, so they
        get a prohibitively low score instead of being renamed.
        """
        min_score = min(
            score
            for score, kind in zip(self.scores, self.kinds)
            if kind == PieceType.NORMAL
        )
        vocab = [
            (
                (piece, (min_score - 10) * len(piece))
                if kind == PieceType.BYTE
                else (_vocabulary_key(piece, kind), score)
            )
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(
            vocab, self.kinds.index(PieceType.UNKNOWN), self.byte_fallback
        )

    def _bpe(self) -> models.Model:
        """Build the BPE model, ranking merges by the score of the merged piece.

        Ties favour the longer left part, which emulates leftmost-first merging.
        """
        vocab = {
            _vocabulary_key(*entry): token_id
            for token_id, entry in enumerate(zip(self.pieces, self.kinds))
        }
        ranked_merges = sorted(
            (-score, -split_index, piece[:split_index], piece[split_index:])
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == PieceType.NORMAL
            for split_index in range(1, len(piece))
            if piece[:split_index] in vocab and piece[split_index:] in vocab
        )
        return models.BPE(
            vocab,
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=_vocabulary_key(
                self.pieces[self.kinds.index(PieceType.UNKNOWN)], PieceType.UNKNOWN
            ),
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def disable_normalizer(content: bytes) -> bytes:
    """Return the serialized model with normalization disabled, for text that is already normalized.

    This relies on appended protobuf fields overriding earlier values.
    """
    overrides = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _ADD_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return content + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides


def _vocabulary_key(piece: str, kind: int) -> str:
    """Prefix special pieces such as ``<s>`` with a space so they never match normalized text, which has no spaces."""
    return (
        f" {piece}"
        if kind in (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        else piece
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a message encoded in the protobuf wire format."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("the model file is damaged")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("the model file is damaged")
