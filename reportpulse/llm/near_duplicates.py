"""Near-duplicate documents by circulant MinHash, banding and exact verification.

Two documents are linked when the sets of their five-word shingles have a Jaccard
similarity of at least 0.75, and groups are the connected components of those links.

* Documents with equal sets collapse to the one with the smallest id.
* Two permutations give every signature coordinate: the first scatters the shingles over a
  ring of 2**32 places, and the second, shifted along the ring by one place per
  coordinate, ranks them. Bands of four coordinates are hashed to buckets. With 32 bands a
  pair at the threshold shares no bucket in about 5 of a million cases.
* Documents that share buckets, directly or through others, form a cluster. A common footer
  can join many unrelated documents that way. So a cluster of more than one block is parted
  first: its documents are compared inside each of their buckets by a sketch of the
  signature, one byte per coordinate, and those that differ in half of it are not linked.
* Full shingle sets are compared within each cluster, a large one in pairs of blocks, so no
  task holds a whole large group. A task returns links that span what it found, never all
  pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.llm.components import connected_components
from reportpulse.llm.copies import first_copies, with_copy_columns
from reportpulse.llm.shingles import shingle_set
from reportpulse.llm.storage import free_name, numbered, sent_if_small, stored

SIMILARITY_PERCENT = 75
BAND_ROWS = 4
BANDS = 32
BLOCK_DOCUMENTS = 256
# A pair at the threshold agrees in 96 of 128 coordinates on average; in fewer than these,
# about once in a thousand million pairs.
ALIKE_COORDINATES = 64
BIN_ROWS = 4_096
_SHIFTS = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
_SLICE = 2048


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a non-empty set of (already scattered) hashes."""
    lowest = np.full(len(_SHIFTS), 2**32 - 1, np.uint32)
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(places), _SLICE):
        x = places[at:at + _SLICE][None, :] + _SHIFTS
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band of a signature."""
    bands = np.ascontiguousarray(lowest.reshape(BANDS, BAND_ROWS))
    return np.array([xxhash.xxh64_intdigest(band.tobytes(), seed=k)
                     for k, band in enumerate(bands)], np.uint64).view(np.int64)


_SIGNATURE_SCHEMA = "id long, n_shingles long, digest binary, bands array<long>, sketch binary"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, bands, sketches = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            counts.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            lowest = signature(shingles) if len(shingles) else None
            bands.append(None if lowest is None else band_keys(lowest))
            sketches.append(None if lowest is None else lowest.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["id", "n_shingles", "digest", "bands", "sketch"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in ("id", "cluster", "block", "blocks")),
             pa.array(sets, pa.binary())], ["id", "cluster", "block", "blocks", "shingles"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets have in common, as a square matrix."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one document only is in no intersection.
    number = np.cumsum(uses > 1) - 1
    kept = uses[column] > 1
    owners, column = owners[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    total = np.zeros((len(sets), len(sets)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _SLICE):
        span = slice(*np.searchsorted(column, [low, low + _SLICE]))
        member = np.zeros((len(sets), _SLICE), np.float32)
        member[owners[span], column[span] - low] = 1
        total += member @ member.T
    return total.astype(np.int64)


def spanning_links(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links ``(id, smallest id)`` that connect the same documents as all similar pairs do."""
    sizes = np.array([len(s) for s in sets])
    common = shared_counts(sets)
    similar = 100 * common >= SIMILARITY_PERCENT * (sizes[:, None] + sizes[None, :] - common)
    links, waiting = [], np.ones(len(ids), bool)
    for first in np.argsort(ids, kind="stable"):
        if not waiting[first]:
            continue
        waiting[first] = False
        edge = np.array([first])
        while len(edge):
            edge = np.flatnonzero(similar[edge].any(axis=0) & waiting)
            waiting[edge] = False
            links += [(int(ids[k]), int(ids[first])) for k in edge]
    return links


def _linked(table: pa.Table) -> pa.Table:
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
    links = spanning_links(table.column("id").to_numpy(), sets)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def in_blocks(members: DataFrame, group: str) -> DataFrame:
    """``members`` of groups of two or more, dealt into blocks of about 256 documents: adds
    ``block`` and the group's number of ``blocks``."""
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1").select(
        group, F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    return members.join(sizes, group).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def meetings(members: DataFrame) -> DataFrame:
    """Each row once for every meeting of its block, named by ``low`` and ``high``.

    A group of one block meets itself; otherwise a block meets each of the others.
    """
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1),
                      lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    return (members.withColumn("other", F.explode(others))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("block", "blocks", "other"))


def alike_links(ids: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the documents whose sketches agree, directly or through others."""
    links, waiting = [], np.argsort(ids, kind="stable")
    while len(waiting) > 1:
        edge, waiting = [waiting[0]], waiting[1:]
        while edge and len(waiting):
            node = edge.pop()
            alike = (sketches[waiting] == sketches[node]).sum(axis=1) >= ALIKE_COORDINATES
            links += [(int(ids[k]), int(ids[node])) for k in waiting[alike]]
            edge += list(waiting[alike])
            waiting = waiting[~alike]
    return links


def _alike(table: pa.Table) -> pa.Table:
    """The links inside each of the meetings that share this bin."""
    table = table.sort_by([("band", "ascending"), ("low", "ascending"), ("high", "ascending")])
    ids, band, low, high = (table.column(c).to_numpy() for c in ("id", "band", "low", "high"))
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
    starts = np.flatnonzero((np.diff(band) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
    links = {link for at, end in zip([0, *starts], [*starts, len(ids)])
             for link in alike_links(ids[at:end], sketches[at:end])}
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def parted(clusters: DataFrame, signed: DataFrame) -> DataFrame:
    """``clusters(id, component)`` with those of more than one block parted into documents
    that are alike by their sketches, directly or through others.

    Only documents of one bucket are compared, and each pair above the threshold shares one,
    so no such pair is parted. Documents that are like no other are left out.
    """
    clusters = stored(clusters, "clusters")
    large = clusters.groupBy("component").count().where(F.col("count") > BLOCK_DOCUMENTS).select("component")
    members = stored(clusters.join(large, "component", "left_semi").select("id"), "large")
    if members.isEmpty():
        return clusters
    buckets = (signed.join(sent_if_small(members), "id", "left_semi")
               .select("id", "sketch", F.explode("bands").alias("band")))
    meeting = stored(meetings(in_blocks(buckets, "band")), "meetings")
    bins = meeting.count() // BIN_ROWS + 1
    links = (meeting.groupBy(F.pmod(F.xxhash64("band", "low", "high"), F.lit(bins)).alias("bin"))
             .applyInArrow(_alike, "a long, b long"))
    return clusters.join(large, "component", "left_anti").select("id", "component").unionByName(
        connected_components(links))


def similar_links(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(a, b)``: verified links among the documents of each cluster.

    ``texts(id, text)`` holds the documents and ``clusters(id, component)`` those to
    compare. A cluster is dealt into blocks of about 256 documents, and each two blocks
    meet in one task.
    """
    # Few documents are in clusters; then the other texts need not move.
    members = sent_if_small(stored(in_blocks(clusters, "component").select(
        "id", F.col("component").alias("cluster"), "block", "blocks"), "members"))
    sets = texts.join(members, "id").mapInArrow(
        _shingle_sets, "id long, cluster long, block int, blocks int, shingles binary")
    return (meetings(sets).groupBy("cluster", "low", "high")
            .applyInArrow(_linked, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``component_id`` is the smallest id in the document's group and ``kept`` marks that
    document. A text that is NULL or has no words has no shingles and stands alone, and so
    does a row whose id is NULL, with a NULL ``component_id``; both are kept. Rows that
    repeat an id count as one document each and share their group. An empty table gives an
    empty result. Other columns of ``docs`` are not used.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures, _SIGNATURE_SCHEMA), "signatures")
    firsts = first_copies(signed)
    distinct = signed.join(firsts.select("digest", F.col("first").alias("id")), ["digest", "id"], "left_semi")
    buckets = distinct.select("id", F.explode("bands").alias("band"))
    shared = (buckets.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last"))
              .where(F.col("b") != F.col("last")).drop("last"))
    candidates = buckets.join(shared, "band").select(F.col("id").alias("a"), "b")
    links = similar_links(texts, parted(connected_components(candidates), distinct))
    groups = connected_components(links).withColumnRenamed("id", "first")
    named = firsts.join(groups, "first", "left").select(
        "digest", "copies", F.coalesce("component", "first").alias("component"))
    own = with_copy_columns(signed.select("id", "n_shingles", "digest"), named, ["component"])
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return own.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      (F.col("id").isNull() | (component == F.col("id"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the
    smallest id, and every row whose id is NULL.

    Where ids repeat, every row counts as a document of its own: of near copies under one id
    a single row stays, and different texts under one id all stay.
    """
    rows, key = docs, id_col
    repeats = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    if not repeats.isEmpty():
        key, tie = free_name(docs, "row"), free_name(docs, "tie")
        # Places in the order of ids tell the rows apart; the second column spreads one id.
        rows = numbered(docs.withColumn(tie, F.monotonically_increasing_id()),
                        [F.col(id_col), F.col(tie)], key)
        rows = rows.withColumn(key, F.when(F.col(id_col).isNotNull(), F.col(key)))
    dropped = near_duplicate_groups(rows, key, text_col).where(~F.col("kept")).select(key)
    return rows.join(dropped, key, "left_anti").select(docs.columns)
