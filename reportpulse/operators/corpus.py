"""The corpus of report files: listing, document keys, extraction and ingest.

File contents are only read by the extraction step. Keys are computed from paths alone,
the incremental anti-join runs on keys alone, and the files to extract are then picked out
by a semi-join on ``path``, broadcast when the new-file list is below a checked size. So
the heavy ``content`` column is not shuffled by the key comparison.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.config import fits_broadcast
from reportpulse.functions.fold import ascii_fold
from reportpulse.sources import decode as decode_mod
from reportpulse.sources.decode import DEFAULT_DECODERS, Decoder, decode_file

# The six report formats, compared without case.
REPORT_FORMATS = ("pdf", "txt", "doc", "docx", "ppt", "pptx")

EXTRACT_SCHEMA = "path string, text string, created string, error string"

# Python workers get this module's and the decoders' code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(decode_mod)


def scan_corpus(files: DataFrame, formats: tuple[str, ...] = REPORT_FORMATS) -> DataFrame:
    """Report files by extension (case-insensitive), with ``ext`` lower-cased."""
    pattern = r"\.(" + "|".join(re.escape(f) for f in formats) + r")\z"
    lower = F.lower("path")
    return (files.where(lower.rlike(pattern))
            .withColumn("ext", F.regexp_extract(lower, r"\.([^./]*)\z", 1)))


def document_keys(corpus: DataFrame, root: str) -> DataFrame:
    """Adds ``doc_key`` and ``doc_path`` to listed files.

    The key is the path relative to ``root`` with the file name's last extension removed
    and the file name (not the folders) folded to ASCII; the store path is
    ``store/<doc_key>.json``.
    """
    prefix = root.rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(prefix),
                 F.substring(F.col("path"), len(prefix) + 1, 1 << 30)).otherwise(F.col("path"))
    with_rel = corpus.withColumn("_rel", rel)
    folders = F.regexp_extract("_rel", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("_rel", r"[^/]*$", 0)
    stem = ascii_fold(F.regexp_replace(name, r"\.[^.]*$", ""))
    key = F.when(folders == "", stem).otherwise(F.concat(folders, F.lit("/"), stem))
    return (with_rel.withColumn("doc_key", key)
            .withColumn("doc_path", F.concat(F.lit("store/"), F.col("doc_key"), F.lit(".json")))
            .drop("_rel"))


def new_files(keyed: DataFrame, stored_paths: DataFrame) -> DataFrame:
    """Keyed files whose store path is not yet stored (all files of a new key).

    The store grows with every run while a run's listing stays small. When the listing's
    keys pass the broadcast size check, the stored paths are first filtered map-side
    against them (a broadcast semi-join, no shuffle of the store), and the few matches
    are then anti-joined by broadcast; otherwise both sides are shuffled by key.
    """
    keys = keyed.select("doc_path")
    stored = stored_paths.select("doc_path")
    if fits_broadcast(keys):
        # Semi and anti joins ignore repeated keys on their right side, so neither side
        # needs a distinct (which would add an exchange).
        present = stored.join(F.broadcast(keys), "doc_path", "left_semi")
        return keyed.join(F.broadcast(present), "doc_path", "left_anti")
    return keyed.join(stored, "doc_path", "left_anti")


def files_for(files: DataFrame, paths: DataFrame) -> DataFrame:
    """The rows of ``files`` whose path is in ``paths``; content stays put when the path
    list is small enough to broadcast."""
    wanted = paths.select("path").distinct()
    if fits_broadcast(wanted):
        wanted = F.broadcast(wanted)
    return files.join(wanted, "path", "left_semi")


def extract(files: DataFrame, decoders: dict[str, Decoder] | None = None) -> DataFrame:
    """``(path, text, created, error)`` for each file of ``(path, ext, content)``.

    txt, docx and pptx are decoded by default; ``decoders`` maps further extensions to a
    function ``bytes -> (text, created)``. Failures give NULL text and created and an error.
    Files reach Python in Arrow batches bounded in bytes by
    ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default) as well as in rows,
    so large binary files do not pile up in one batch.
    """
    table = dict(DEFAULT_DECODERS)
    table.update(decoders or {})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [decode_file(e, c, table) for e, c in zip(b["ext"], b["content"])]
            yield pd.DataFrame({"path": b["path"],
                                "text": [o[0] for o in out],
                                "created": [o[1] for o in out],
                                "error": [o[2] for o in out]})

    return files.select("path", "ext", "content").mapInPandas(run, EXTRACT_SCHEMA)


def legacy_texts(files: DataFrame) -> DataFrame:
    """``(path, charset, text)`` of the txt files among ``(path, ext, content)`` that aren't
    valid UTF-8, read in the charset that suits their bytes best."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            read = [(path, *found) for path, content in zip(b["path"], b["content"])
                    if content is not None and (found := decode_mod.decode_legacy(bytes(content)))]
            yield pd.DataFrame(read, columns=["path", "charset", "text"])

    return (files.where("ext = 'txt'").select("path", "content")
            .mapInPandas(run, "path string, charset string, text string"))


def pick_per_key(extracted: DataFrame) -> DataFrame:
    """Among successful extractions sharing a ``doc_key``, the one with the smallest path."""
    ok = extracted.where(F.col("error").isNull())
    best = F.min(F.struct("path", "text", "created"))
    return (ok.groupBy("doc_key").agg(best.alias("_b"))
            .select("doc_key", F.col("_b.path").alias("source_path"),
                    F.col("_b.text").alias("text"), F.col("_b.created").alias("created")))


def key_collisions(keyed: DataFrame, extracted: DataFrame) -> DataFrame:
    """Keys shared by two or more files, their sorted paths and the path that is kept.

    Paths are unique and a key is a folder plus a folded file stem, so the files of one
    key differ only in their extension or the accents of their name: a group holds a few
    paths at most, however large the corpus, and its list is safe to gather.
    """
    groups = (keyed.groupBy("doc_key")
              .agg(F.count("*").alias("n_files"), F.array_sort(F.collect_list("path")).alias("paths"))
              .where(F.col("n_files") >= 2))
    kept = (extracted.where(F.col("error").isNull())
            .groupBy("doc_key").agg(F.min("path").alias("kept_path")))
    return groups.join(kept, "doc_key", "left").select("doc_key", "n_files", "paths", "kept_path")


# Metadata keys of the stored documents: the creation date as the file gave it, and the
# source file the document was extracted from.
CREATED_KEY = "Creation-Date"
SOURCE_KEY = "Source-Path"


def as_store_rows(ingested: DataFrame, with_source: bool = False) -> DataFrame:
    """Ingested documents in the store's shape: ``doc_path, text, metadata, lang``.

    ``metadata`` holds the creation date when known and, with ``with_source``, the source
    path, so a manifest can be derived from the store alone.
    """
    created = F.when(F.col("created").isNotNull(),
                     F.create_map(F.lit(CREATED_KEY), F.col("created")))
    if with_source:
        source = F.create_map(F.lit(SOURCE_KEY), F.col("source_path"))
        metadata = F.when(created.isNull(), source).otherwise(F.map_concat(created, source))
    else:
        metadata = created
    return ingested.select(
        F.concat(F.lit("store/"), F.col("doc_key"), F.lit(".json")).alias("doc_path"),
        "text", metadata.cast("map<string,string>").alias("metadata"), "lang")


def manifest_rows(store_rows: DataFrame) -> DataFrame:
    """``(source_path, doc_path, lang, created)`` derived from stored documents; created
    is the raw creation-date text, '' when absent, as the append-only manifest holds it."""
    meta = F.col("metadata")
    return store_rows.select(
        F.try_element_at(meta, F.lit(SOURCE_KEY)).alias("source_path"), "doc_path", "lang",
        F.coalesce(F.try_element_at(meta, F.lit(CREATED_KEY)), F.lit("")).alias("created"))


def ingested_rows(store_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, doc_key, source_path, text, created, lang)`` of stored documents."""
    meta = F.col("metadata")
    key = F.regexp_replace(F.regexp_replace("doc_path", r"^store/", ""), r"\.json$", "")
    return store_rows.select(
        *keep, key.alias("doc_key"), F.try_element_at(meta, F.lit(SOURCE_KEY)).alias("source_path"),
        "text", F.try_element_at(meta, F.lit(CREATED_KEY)).alias("created"), "lang")
