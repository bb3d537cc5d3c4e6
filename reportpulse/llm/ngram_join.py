"""Documents whose word n-grams overlap almost wholly, by a blocked sparse matrix product.

Two documents are linked when the sets of their three-word shingles have a Jaccard
similarity of at least 0.9. Every link is found; nothing is estimated.

* Documents with equal sets collapse to the one with the smallest id.
* Sets of so many members can only differ in so many of them. Every set is therefore cut
  into more parts than two linked sets have differences, by the value of the hashes, and
  linked sets agree on a whole part. Documents that share a part, directly or through
  others, form a cluster; a passage common to many documents rarely fills a part alone.
* The incidence matrix of a cluster, documents by n-grams, is multiplied with its transpose
  block by block. Documents meet those of their own size grade and of the next, since
  others can't be linked. Overlaps grow one slice of n-grams at a time, and a pair goes as
  soon as its overlap can no longer reach the bound that its sizes set.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.llm.components import connected_components
from reportpulse.llm.copies import first_copies, with_copy_columns
from reportpulse.llm.hashing import mix
from reportpulse.llm.shingles import shingle_set
from reportpulse.llm.storage import sent_if_small, stored

NGRAM_WORDS = 3
SIMILARITY_PERCENT = 90
BLOCK_DOCUMENTS = 256
# Sets that may be linked differ in size by a ninth at most, so by one grade.
GRADE_RATIO = 1.12
# Parts of a set beyond those that can differ. Sets with more empty parts than this also
# meet on empty ones, so that none of their links is lost.
SPARE_PARTS = 2
_CLASS_RATIO = 1.3
_SLICE = 4096


def most_differences(size: int) -> int:
    """How many members in all two linked sets of up to ``size`` members don't share."""
    return 2 * size * (100 - SIMILARITY_PERCENT) // (100 + SIMILARITY_PERCENT)


def _class_starts(largest: int = 2**31) -> np.ndarray:
    starts = [1]
    while starts[-1] < largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * _CLASS_RATIO)))
    return np.array(starts)


_STARTS = _class_starts()
_PARTS = np.array([most_differences(end - 1) + 1 + SPARE_PARTS for _, end in pairwise(_STARTS.tolist())])


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per part of a sorted set, for its own class of sizes and for the next
    one if a larger set in it could still be linked."""
    size = len(shingles)
    largest = size * 100 // SIMILARITY_PERCENT
    first, last = np.searchsorted(_STARTS, [size, largest], side="right") - 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    keys = []
    for kind in range(first, last + 1):
        parts = int(_PARTS[kind])
        if parts == 1 + SPARE_PARTS:
            continue  # Sets this small are linked only if they are equal.
        edges = np.searchsorted((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32),
                                np.arange(parts + 1, dtype=np.uint64))
        content = sums[edges[1:]] - sums[edges[:-1]]
        names = np.uint64(kind << 32) + np.arange(parts, dtype=np.uint64)
        filled = edges[1:] > edges[:-1]
        if parts - filled.sum() > SPARE_PARTS:
            filled[:] = True
        keys.append(mix(content + mix(names + np.uint64(1)))[filled])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


_SIGNED = "id long, n_shingles long, digest binary, parts array<long>"


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, parts = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), NGRAM_WORDS)
            counts.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            parts.append(part_keys(shingles).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(parts, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "parts"])


def _incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py(), NGRAM_WORDS).tobytes() for text in batch.column("text")]
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sets, pa.binary())],
                                         [*names, "shingles"])


def linked_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Which sets are linked, as a square matrix: the incidence matrix times its transpose,
    summed over slices of n-grams for as long as a pair can still reach its bound."""
    sizes = np.array([len(s) for s in sets])
    both = sizes[:, None] + sizes[None, :]
    bound = -(-SIMILARITY_PERCENT * both // (100 + SIMILARITY_PERCENT))
    alive = np.minimum(sizes[:, None], sizes[None, :]) >= bound
    np.fill_diagonal(alive, False)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    rows = [column[end - size:end] for size, end in zip(sizes, ends)]
    overlap, left = np.zeros(both.shape, np.float32), sizes.astype(np.float32)
    for low in range(0, int(column.max()) + 1, _SLICE):
        open_rows = np.flatnonzero(alive.any(axis=1))
        if not len(open_rows):
            break
        block = np.zeros((len(open_rows), _SLICE), np.float32)
        for at, row in enumerate(open_rows):
            span = slice(*np.searchsorted(rows[row], [low, low + _SLICE]))
            block[at, rows[row][span] - low] = 1
        square = np.ix_(open_rows, open_rows)
        overlap[square] += block @ block.T
        left[open_rows] -= block.sum(axis=1)
        alive[square] &= (overlap[square] + np.minimum(left[open_rows][:, None], left[open_rows][None, :])
                          >= bound[square])
    return alive


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links ``(id, smallest id)`` that connect the same documents as all linked pairs do."""
    links, waiting = [], np.ones(len(ids), bool)
    for first in np.argsort(ids, kind="stable"):
        edge = np.array([first])[waiting[[first]]]
        waiting[edge] = False
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & waiting)
            waiting[edge] = False
            links += [(int(ids[k]), int(ids[first])) for k in edge]
    return links


def _multiplied(table: pa.Table) -> pa.Table:
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
    links = spanning_links(table.column("id").to_numpy(), linked_pairs(sets))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def overlapping_links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``(a, b)``: links that connect what the linked pairs of each cluster connect.

    ``texts(id, text)`` holds the documents, ``members(id, n_shingles, component)`` those to
    compare. The documents of a cluster and size grade, with those of the next grade, are
    dealt into blocks of about 256, and each two blocks are multiplied in one task.
    """
    grade = F.floor(F.ln("n_shingles") / F.lit(float(np.log(GRADE_RATIO)))).cast("int")
    placed = members.select("id", F.col("component").alias("cluster"),
                            F.explode(F.array(grade, grade - 1)).alias("grade"))
    placed = placed.withColumn("digest", F.concat_ws(" ", "cluster", "grade").cast("binary"))
    sizes = stored(placed.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1").withColumn(
        "blocks", F.ceil(F.col("copies") / BLOCK_DOCUMENTS).cast("int")), "sizes")
    dealt = with_copy_columns(placed, sizes, ["blocks"]).where("blocks is not null").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = sent_if_small(stored(dealt.drop("digest"), "members"))
    sets = texts.join(dealt, "id").select("id", "cluster", "grade", "block", "blocks", "text").mapInArrow(
        _incidence, "id long, cluster long, grade int, block int, blocks int, shingles binary")
    # A cluster of one block meets itself; otherwise a block meets each of the others.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1),
                      lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    meetings = sets.withColumn("other", F.explode(others)).select(
        "id", "shingles", "cluster", "grade", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    return (meetings.groupBy("cluster", "grade", "low", "high")
            .applyInArrow(_multiplied, "a long, b long"))


def overlap_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id that a document reaches by links, its own included.
    A text that is NULL or has no words has no shingles and is linked with nothing. A row
    whose id is NULL is linked with nothing either and has a NULL ``component_id``. Rows
    that repeat an id share their group. An empty table gives an empty result. Other
    columns of ``docs`` are not used.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signed, _SIGNED), "signatures")
    firsts = first_copies(signed)
    distinct = signed.join(firsts.select("digest", F.col("first").alias("id")), ["digest", "id"], "left_semi")
    keys = distinct.select("id", F.explode("parts").alias("part"))
    shared = (keys.groupBy("part").agg(F.min("id").alias("b"), F.max("id").alias("last"))
              .where("b != last").drop("last"))
    candidates = keys.join(shared, "part").select(F.col("id").alias("a"), "b")
    clusters = connected_components(candidates)
    members = clusters.join(distinct.select("id", "n_shingles").distinct(), "id")
    groups = connected_components(overlapping_links(texts, members))
    named = firsts.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", "copies", F.coalesce("component", "first").alias("component"))
    own = with_copy_columns(signed.select("id", "n_shingles", "digest"), named, ["component"])
    return own.select(F.col("id").alias(id_col), "n_shingles", F.when(
        F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
