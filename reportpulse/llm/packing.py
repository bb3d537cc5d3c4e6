"""Packing documents into training sequences by linear grouping.

Every document is cut into pieces of at most one sequence, and the pieces go into as few
sequences as possible:

1. Large pieces are sorted by length and cut into groups of equal count; within a group
   every length is rounded up to the longest, which leaves few sizes.
2. Configurations, multisets of those sizes that fit one sequence, are chosen one after
   another: the fullest one that holds the largest size left, as often as counts allow.
3. Actual pieces take the places of the rounded ones.
4. Small pieces, longest first, go where the least space remains (best fit).

Only how many pieces there are of each length matters to these steps, so they run on a
histogram with one row per length, however large the corpus. The outcome is a short list of
runs of pieces in the order by length. Spark numbers the pieces in that order and looks up
each one's run.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.llm.packing_plan import plan_packing
from reportpulse.llm.pretokens import SPLIT_PATTERN
from reportpulse.llm.storage import numbered, shipped, stored

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary's token strings.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@functools.cache
def _encoding(name: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level ``tokenizer.json``, whose ids are its merge ranks.

    Strings of special tokens inside a text are ordinary text.
    """
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    shown = token_bytes()
    ranks = {bytes(map(shown.__getitem__, token)): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def piece_starts(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document start: all but the first are full."""
    return [0, *range(tokens % capacity or capacity, tokens, capacity)]


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str,
                  text_col: str) -> DataFrame:
    """The pieces of all documents, with a checksum of each piece's ids."""
    name = shipped(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(name).encode_ordinary
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                starts = piece_starts(len(ids), capacity)
                for piece, (low, high) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, low, high - low, zlib.crc32(ids[low:high])))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        cut, PIECES_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one row per piece.

    A document's tokens are those of its text and one that ends it; a NULL or empty text
    has only the latter. Only documents longer than ``capacity`` are cut; their first piece
    may be shorter than a sequence. ``start`` counts the document's tokens before the piece
    and ``offset`` those before it in its sequence. Repeated rows are packed each, and rows
    with a NULL id as well. An empty table gives an empty result. Other columns are not
    used. ``tokenizer_file`` is a byte-level BPE ``tokenizer.json`` on the submitting
    machine.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, capacity, id_col, text_col), "pieces")
    histogram = dict(map(tuple, pieces.groupBy("length").count().collect()))
    runs = np.array(sorted(plan_packing(histogram, capacity).runs), np.int64).reshape(-1, 4)
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    @F.arrow_udf("sequence_id long, offset long")
    def placed(position: pa.Array) -> pa.Array:
        at = position.to_numpy()
        run = shared.value[np.searchsorted(shared.value[:, 0], at, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + at - run[:, 0]),
                                           pa.array(run[:, 3])], ["sequence_id", "offset"])

    order = [F.desc("length"), F.col("doc_id"), F.col("piece")]
    return (numbered(pieces, order).withColumn("place", placed("position"))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))
