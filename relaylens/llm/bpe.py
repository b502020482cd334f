"""Byte-level BPE tokenization from a token rank file, using sentencepiece to apply the merges.

Sentencepiece merges the adjacent pair whose concatenation has the highest score, leftmost first.
Mapping each byte to one character and scoring each piece by its negated rank makes this equivalent
to rank-based BPE. The model is built directly from the vocabulary, without training.
"""

import base64
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from relaylens.llm.blocks import (
    Strings,
    to_list_array,
    map_text_blocks,
    sizes_to_offsets,
)
from relaylens.llm.documents import doc_id, to_utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokens: English contractions; letters, digits or symbols after an optional space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to this code point plus b. These are all letters, which sentencepiece leaves as is.
_BYTE_CODE_POINT_OFFSET = 0x100
# Larger blocks have a higher share of repeated words, which are only encoded once.
_ENCODE_BLOCK_BYTES = 1 << 23
_PRE_TOKENS_PER_CALL = 1 << 10
_DECODE_BATCH_ROWS = 256


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes ordered by rank. A token's rank is also its id."""

    tokens: list[bytes]

    @classmethod
    def from_file(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line, by default from ``$TOKENIZER_DIR``.

        Only the driver reads the file; executors receive the tokens in the task closure.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ) as lines:
            tokens_by_rank = {
                int(rank): token for token, rank in filter(None, map(str.split, lines))
            }
        return cls(
            [
                base64.b64decode(tokens_by_rank.get(rank, ""))
                for rank in range(max(tokens_by_rank) + 1)
            ]
        )

    def __post_init__(self):
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )

    def model(self) -> bytes:
        """Return a serialized sentencepiece ``ModelProto`` whose piece ids are the ranks."""
        normal_type = 1
        unknown_type = 2
        control_type = 3
        bpe_model_type = 2
        typed_pieces = [
            (piece, normal_type) if piece else (f"<unused {rank}>", control_type)
            for rank, piece in enumerate(_tokens_to_pieces(pa.array(self.tokens)))
        ]
        piece_fields = [
            _encode_protobuf_field(
                1,
                _encode_protobuf_field(1, piece.encode())
                + _encode_protobuf_field(2, -float(rank))
                + _encode_protobuf_field(3, piece_type),
            )
            for rank, (piece, piece_type) in enumerate(
                [*typed_pieces, ("<unk>", unknown_type)]
            )
        ]
        trainer_spec = _encode_protobuf_field(3, bpe_model_type)
        # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
        normalizer_spec = (
            _encode_protobuf_field(1, b"identity")
            + _encode_protobuf_field(3, 0)
            + _encode_protobuf_field(4, 0)
            + _encode_protobuf_field(5, 0)
        )
        return b"".join(
            [
                *piece_fields,
                _encode_protobuf_field(2, trainer_spec),
                _encode_protobuf_field(3, normalizer_spec),
            ]
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row; null or empty text gives an empty list.

    There are no special tokens: their names are encoded as ordinary text. Invalid UTF-8 bytes are
    encoded too, so decoding always round-trips.
    """
    return with_token_ids(
        docs.select(doc_id(), to_utf8_bytes().alias("text")), vocabulary
    )


def with_token_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the binary ``text`` column with its token ``ids``."""
    encoder = _Encoder(vocabulary)
    return map_text_blocks(
        df,
        lambda texts: {"ids": encoder.encode(texts)},
        "ids ARRAY<INT>",
        _ENCODE_BLOCK_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing one.

    A null list decodes to empty bytes. A null or out-of-vocabulary id fails the job.
    """
    model, df = vocabulary.model(), df.drop("decoded")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = _pieces_to_bytes(
            processor.id_to_piece(list(range(processor.unk_id())))
        )
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                block = batch.slice(start, _DECODE_BATCH_ROWS)
                token_bytes = Strings.of(tokens.take(block["ids"].flatten()))
                row_offsets = sizes_to_offsets(
                    block["ids"].value_lengths().fill_null(0).to_numpy()
                )
                decoded = Strings(
                    token_bytes.data, token_bytes.offsets[row_offsets]
                ).to_arrow()
                yield block.append_column("decoded", decoded.cast(pa.binary()))

    return df.mapInArrow(
        decode_batches, StructType([*df.schema, StructField("decoded", BinaryType())])
    )


class _Encoder:
    """BPE encoder that splits each distinct word and encodes each distinct pre-token once per block."""

    def __init__(self, vocabulary: Vocabulary):
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.model()
        )
        pieces = _tokens_to_pieces(pa.array(vocabulary.tokens))
        encoded_pieces = enumerate(
            zip(pieces, self._processor.encode(pieces, num_threads=1))
        )
        # A pre-token in the vocabulary maps to one token, even if no merge sequence produces it.
        self._unreachable = {
            piece: [rank] for rank, (piece, ids) in encoded_pieces if ids != [rank]
        }

    def encode(self, texts: Strings) -> pa.Array:
        split_offsets = _find_safe_split_offsets(texts)
        words = Strings(texts.data, split_offsets).to_arrow().dictionary_encode()
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        pre_tokens, offsets = [], [0]
        for word in Strings.of(words.dictionary):
            pre_tokens += pre_tokenize(word.decode(errors="surrogateescape"))
            offsets.append(len(pre_tokens))
        pre_token_bytes = [
            pre_token.encode(errors="surrogateescape") for pre_token in pre_tokens
        ]
        pre_token_array = pa.array(
            pre_token_bytes, pa.large_binary()
        ).dictionary_encode()
        ids_by_word = _concatenate_lists(
            self._merge(pre_token_array.dictionary).take(pre_token_array.indices),
            np.array(offsets),
        )
        return _concatenate_lists(
            ids_by_word.take(words.indices),
            np.searchsorted(split_offsets, texts.offsets),
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        id_arrays = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(pre_tokens), _PRE_TOKENS_PER_CALL):
            pieces = _tokens_to_pieces(pre_tokens.slice(start, _PRE_TOKENS_PER_CALL))
            merged_ids = self._processor.encode(pieces, num_threads=1)
            id_arrays.append(
                pa.array(
                    map(self._unreachable.get, pieces, merged_ids), id_arrays[0].type
                )
            )
        return pa.concat_arrays(id_arrays)


def _find_safe_split_offsets(texts: Strings) -> np.ndarray:
    """Return offsets that no pre-token spans: text boundaries and spaces after a visible character.

    It is enough to detect visible ASCII characters and two-byte characters from U+00C0 upward.
    """
    data = texts.data
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0) & (data[1:] >= 0x80)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _tokens_to_pieces(tokens: pa.Array) -> list[str]:
    token_bytes = Strings.of(tokens)
    chars = (
        (token_bytes.data.astype("<u2") + _BYTE_CODE_POINT_OFFSET)
        .tobytes()
        .decode("utf-16-le")
    )
    return [chars[start:stop] for start, stop in pairwise(token_bytes.offsets.tolist())]


def _pieces_to_bytes(pieces: list[str]) -> pa.Array:
    """Invert ``_tokens_to_pieces``. Placeholders for unused ranks map to empty bytes."""
    pieces = ["" if piece.isascii() else piece for piece in pieces]
    byte_values = (
        np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        - _BYTE_CODE_POINT_OFFSET
    )
    return Strings(
        byte_values.astype(np.uint8), sizes_to_offsets(list(map(len, pieces)))
    ).to_arrow()


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one message field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
