"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists each token's bytes with its rank. The model is serialised directly from
it: every byte becomes one character, so a token becomes a piece, and its score
is the negative rank, so that merges happen in rank order. Text is not normalised. Piece
numbers equal ranks, and decoding looks the bytes of each id up again.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.llm.pretokens import TextEncoder, rows_of_ids
from reportpulse.llm.storage import shipped

# Each byte becomes the character of the same number; a piece may not hold character 0.
_NUL, _NUL_STAND_IN = chr(0), chr(256)
ROWS_AT_ONCE = 512


def as_characters(data: bytes) -> str:
    """One character per byte, as the model's pieces are written."""
    return data.decode("latin-1").replace(_NUL, _NUL_STAND_IN)


def read_ranks(path: str) -> list[bytes]:
    """Each token's bytes, in rank order. Ranks run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[k] for k in range(len(ranks))]


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes([*out, number])


def _bytes_field(number: int, value: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _number_field(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def serialized_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model (a protocol buffer) whose piece numbers are the ranks."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _bytes_field(1, _bytes_field(1, text.encode()) + _varint(2 << 3 | 5)
                            + struct.pack("<f", score) + _number_field(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(as_characters(token), -rank, normal)
              for rank, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0.0, unknown))
    absent = _varint(2**64 - 1)
    trainer = (_number_field(3, bpe) + _number_field(4, len(pieces))
               + _number_field(40, len(tokens))
               + b"".join(_varint(field << 3) + absent for field in (41, 42, 43)))
    # No prefix space, no removal of white space, no escape of white space.
    identity = _bytes_field(1, b"identity") + b"".join(_number_field(k, 0) for k in (3, 4, 5))
    return b"".join(pieces) + _bytes_field(2, trainer) + _bytes_field(3, identity)


class BytePairs:
    """Encodes texts by the ranks of one file."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(
            model_proto=serialized_model(read_ranks(path)))
        self._encoder = TextEncoder(lambda pretokens: model.encode(
            [as_characters(p.encode("utf-8", "replace")) for p in pretokens], num_threads=1))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, packed as little-endian 32-bit numbers."""
        return self._encoder.packed(texts)


def decoded(tokens: list[bytes], ids: list[int]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


@functools.cache
def _tokens(name: str) -> list[bytes]:
    return read_ranks(SparkFiles.get(name))


@functools.cache
def _tokenizer(name: str) -> BytePairs:
    """This Python worker's tokenizer, from the copy of the rank file sent to its executor."""
    return BytePairs(SparkFiles.get(name))


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text",
                 ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col`` (array of int).

    A NULL or empty text has no ids. Other columns and repeated rows stay as they are; a
    column already named ``ids_col`` is replaced. ``rank_file`` is a local file of the
    submitting machine and is shipped to the executors.
    """
    name = shipped(docs.sparkSession, rank_file)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE).to_pylist()
                yield rows_of_ids(_tokenizer(name).encode(some))

    return docs.withColumn(ids_col, encode(F.col(text_col).cast("string")))


def decode_ids(docs: DataFrame, rank_file: str, ids_col: str = "ids",
               bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids in ``ids_col`` stand for in ``bytes_col``.

    NULL ids give NULL, no ids give no bytes, and an id outside the vocabulary is an error.
    The bytes of a whole text are its UTF-8 form.
    """
    name = shipped(docs.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def decode(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rows:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE).to_pylist()
                yield pa.array([None if ids is None else decoded(_tokens(name), ids)
                                for ids in some], pa.binary())

    return docs.withColumn(bytes_col, decode(ids_col))
