"""SentencePiece model loading, and vectorized pre- and post-processing for lattice segmentation."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillkeeper.llm.arrays import sizes_to_offsets
from tillkeeper.llm.words import to_code_points

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_PIECES = 500_000
MAX_WORD_CHARS = 256

# Protobuf field numbers and model type enum values used in the model file.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _USER_SYMBOLS, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 31, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _TRIMS_SPACES = 2, 3, 4
_UNIGRAM, _BPE = 1, 2
# Appending this to a model file disables its character map, dummy prefix and whitespace trimming.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")

_PAIR_BITS = 20


class PieceModel:
    """A unigram or BPE model. Pieces and words use plain spaces in place of the file's U+2581."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        trainer = _parse_settings(model_proto, _TRAINER)
        normalizer = _parse_settings(model_proto, _NORMALIZER)
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        has_unsupported_options = _USER_SYMBOLS in trainer or trainer.get(
            _SPACE_AS_SUFFIX
        )
        if model_type not in (_UNIGRAM, _BPE) or has_unsupported_options:
            raise ValueError(
                "need a unigram or BPE model without user symbols or space suffixes"
            )
        if len(processor) > MAX_PIECES:
            raise ValueError(f"the model has more than {MAX_PIECES} pieces")

        self.is_bpe = model_type == _BPE
        self.unknown_id = processor.unk_id()
        self.first_byte_id = (
            processor["<0x00>"] if trainer.get(_BYTE_FALLBACK) else None
        )
        self._prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        needs_normalizer = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _TRIMS_SPACES, True
        )
        self._normalizer = processor if needs_normalizer else None
        self._plain = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZATION
        )

        ids = list(range(len(processor)))
        is_byte = np.array(processor.is_byte(ids))
        is_control = np.array(processor.is_control(ids))
        texts = [
            piece.replace(SPACE_SYMBOL, " ") for piece in processor.id_to_piece(ids)
        ]
        is_normal = ~(
            is_byte | is_control | processor.is_unknown(ids) | processor.is_unused(ids)
        )
        table = {
            "piece": texts,
            "id": pa.array(ids, pa.int32()),
            "score": processor.get_score(ids),
        }
        self.pieces = pa.table(table).filter(is_normal)
        self.longest_piece = pc.max(pc.utf8_length(self.pieces["piece"])).as_py()
        if self.longest_piece > MAX_WORD_CHARS:
            raise ValueError(
                f"the model has pieces of more than {MAX_WORD_CHARS} characters"
            )

        surfaces = [
            bytes.fromhex(text[3:5]) if byte else b"" if control else text.encode()
            for text, byte, control in zip(texts, is_byte, is_control)
        ]
        surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())

        self._joins = np.zeros(2**_PAIR_BITS, bool)
        code_points = to_code_points(
            SPACE_SYMBOL.join(self.pieces["piece"].to_pylist())
        )
        self._joins[_hash_adjacent_pairs(code_points)] = True

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, defaulting to `piece_bpe_32k.model` in $TOKENIZER_DIR."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return cls(file.read())

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and pre-tokenize texts, returning the words and each text's word offsets.

        Text is split between characters that are never adjacent in any piece, so words can be
        segmented independently, even in scripts without spaces. No word exceeds `MAX_WORD_CHARS`.
        """
        normalized = self._normalize(texts)
        combined = "".join(normalized)
        text_offsets = sizes_to_offsets([len(text) for text in normalized])
        is_boundary = np.ones(len(combined) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            _hash_adjacent_pairs(to_code_points(combined))
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if len(oversized := np.flatnonzero(np.diff(boundaries) > MAX_WORD_CHARS)):
            for start, stop in zip(boundaries[oversized], boundaries[oversized + 1]):
                is_boundary[start + self._inner_cuts(combined[start:stop])] = True
            boundaries = np.flatnonzero(is_boundary)

        data = (combined + " ").encode()
        char_starts = np.flatnonzero(np.frombuffer(data, np.int8) >= -0x40)
        byte_offsets = pa.py_buffer(char_starts[boundaries].astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, byte_offsets, pa.py_buffer(data)
        )
        return words, np.searchsorted(boundaries, text_offsets)

    def join(self, word_ids: pa.ListArray, word_offsets: np.ndarray) -> pa.ListArray:
        """Concatenate per-word token IDs for each text, collapsing consecutive unknown IDs."""
        ids = word_ids.values.to_numpy()
        offsets = word_ids.offsets.to_numpy()[word_offsets]
        unknown_indices = np.flatnonzero(ids == self.unknown_id)
        repeat_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        offsets = (offsets - np.searchsorted(repeat_indices, offsets)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, repeat_indices))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to bytes. Null and out-of-range IDs are treated as unknown."""
        ids = token_ids.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        offsets = sizes_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        decoded = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary()))
        if not self._prefix:
            return decoded
        unprefixed = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, self._prefix), unprefixed, decoded)

    def _inner_cuts(self, span: str) -> np.ndarray:
        """Return split offsets for a span with no guaranteed boundary, such as a run of dashes.

        Lattice cost is quadratic in word length, so the span is split at a subset of the piece
        boundaries found by SentencePiece. Splitting there does not change the tokenization.
        """
        lengths = [
            (
                int(piece[3] not in "89AB")
                if self._plain.is_byte(self._plain[piece])
                else len(piece)
            )
            for piece in self._plain.encode(span, out_type=str)
        ]
        return sizes_to_offsets(lengths)[:: MAX_WORD_CHARS // self.longest_piece]

    def _normalize(self, texts: pa.Array) -> list[str]:
        raw_texts = [text or "" for text in texts.to_pylist()]
        if self._normalizer:
            return [
                self._normalizer.normalize(text).replace(SPACE_SYMBOL, " ")
                for text in raw_texts
            ]
        return [
            text and self._prefix + text.replace(SPACE_SYMBOL, " ")
            for text in raw_texts
        ]


def _hash_adjacent_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each adjacent code point pair to `_PAIR_BITS` bits. Collisions only lengthen words."""
    hashes = code_points[:-1] * np.uint32(0x85EBCA6B) + code_points[1:] * np.uint32(
        0x9E3779B1
    )
    return hashes >> (32 - _PAIR_BITS)


def _parse_settings(model_proto: bytes, section: int) -> dict[int, int | bytes]:
    return dict(
        _iter_protobuf_fields(
            b"".join(
                value
                for field, value in _iter_protobuf_fields(model_proto)
                if field == section
            )
        )
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized Protocol Buffers message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field, message[position - size : position]
