"""Corpus jobs: listing report files, keys, extraction, rejects and incremental ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import uuid

from reportpulse.config import materialize, new_run_folder
from reportpulse.operators import corpus as C
from reportpulse.operators.language import detect_language
from reportpulse.plans.context import Corpus
from reportpulse.sources.decode import Decoder
from reportpulse.sources.outputs import (REJECTS_SCHEMA, read_table_or_empty, write_manifest,
                                         write_rejects)
from reportpulse.sources.tables import REPORT_DOCS_SCHEMA

# Where the analysts' report folders are mounted; keys are relative to it.
CORPUS_ROOT = "/data/informes"


def _keyed(c: Corpus, root: str = CORPUS_ROOT) -> DataFrame:
    return C.document_keys(C.scan_corpus(c.listing),
                           root)


def scan_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Report files whose extension is one of the six report formats."""
    c = Corpus(spark, folder)
    return C.scan_corpus(c.listing).select(
        "path", "ext", "modification_time", "length")


def document_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every report file with its document key and store path."""
    return _keyed(Corpus(spark, folder)).select("path", "doc_key", "doc_path")


def new_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report files whose store path is not stored yet."""
    c = Corpus(spark, folder)
    return C.new_files(_keyed(c), c.docs).select("path", "doc_key", "doc_path")


def extract_all(c: Corpus, decoders: dict[str, Decoder] | None = None) -> DataFrame:
    return C.extract(C.scan_corpus(c.files), decoders)


def extract_documents(spark: SparkSession, folder: str,
                      decoders: dict[str, Decoder] | None = None) -> DataFrame:
    """Text and creation date of every report file, or the reason it failed."""
    return extract_all(Corpus(spark, folder), decoders)


def extraction_rejects(spark: SparkSession, folder: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Report files that could not be extracted, with their extension and the reason.

    The rejects are written to ``out_dir`` (a fresh folder by default) so they can be
    inspected and retried, and returned as read back from there.
    """
    c = Corpus(spark, folder)
    ext = C.scan_corpus(c.listing).select("path", "ext")
    rejects = (extract_all(c).where(F.col("error").isNotNull())
               .join(ext, "path").select("path", "ext", "error"))
    path = out_dir or new_run_folder(spark, "rejects")
    write_rejects(rejects, path)
    return read_table_or_empty(spark, path, REJECTS_SCHEMA)


def document_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Document keys shared by several report files, and which file is kept."""
    c = Corpus(spark, folder)
    keyed = _keyed(c)
    shared = (keyed.groupBy("doc_key").agg(F.count("*").alias("_n"))
              .where(F.col("_n") >= 2).select("doc_key"))
    colliding = keyed.join(shared, "doc_key", "left_semi")
    files = C.files_for(C.scan_corpus(c.files), colliding)
    extracted = C.extract(files).join(colliding.select("path", "doc_key"), "path")
    return C.key_collisions(colliding, extracted)


def ingest_batch(c: Corpus, root: str = CORPUS_ROOT,
                 decoders: dict[str, Decoder] | None = None,
                 stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(documents, rejects)`` of one incremental ingest run.

    New files (keys whose store path is not in ``stored``, by default the document store)
    are extracted; among a key's successful files the smallest path wins; failures are
    returned as rejects and retried on a later run. Languages are detected from the
    extracted text with the word profiles.
    """
    fresh = C.new_files(_keyed(c, root), c.docs if stored is None else stored)
    # Decoding is the costly step; documents, languages and rejects all start from its rows.
    extracted = materialize(C.extract(c.report_files(fresh), decoders)
                            .join(fresh.select("path", "doc_key"), "path"))
    docs = C.pick_per_key(extracted)
    langs = detect_language(docs.select("doc_key", "text"), c.table("lang_profiles"), key="doc_key")
    documents = docs.join(langs.select("doc_key", "lang"), "doc_key", "left").select(
        "doc_key", "source_path", "text", "created", "lang")
    rejects = (extracted.where(F.col("error").isNotNull())
               .join(C.scan_corpus(c.listing).select("path", "ext"), "path")
               .select("path", "ext", "error"))
    return documents, rejects


class IngestStore:
    """A document store made of a base table plus the documents ingest runs appended.

    ``<out_dir>/store/run=<id>`` holds what each run added, ``<out_dir>/manifest`` the
    manifest derived from everything appended, ``<out_dir>/rejects`` the last run's
    failures. A run first appends its documents and only then rewrites the manifest from
    the store, so a run stopped between the two writes loses nothing: the next run skips
    the stored keys and derives the manifest again. Stored rows are never rewritten.
    """

    def __init__(self, c: Corpus, out_dir: str, root: str = CORPUS_ROOT):
        self.c, self.out_dir, self.root = c, out_dir.rstrip("/"), root

    def appended(self) -> DataFrame:
        return read_table_or_empty(self.c.spark, f"{self.out_dir}/store",
                                   REPORT_DOCS_SCHEMA + ", run string")

    def stored_paths(self) -> DataFrame:
        return self.c.docs.select("doc_path").unionByName(self.appended().select("doc_path"))

    def run(self, decoders: dict[str, Decoder] | None = None) -> DataFrame:
        """Ingest the files whose keys are not stored yet; returns this run's documents."""
        documents, rejects = ingest_batch(self.c, self.root, decoders, self.stored_paths())
        run_id = self.append(documents)
        write_rejects(rejects, f"{self.out_dir}/rejects")
        return self.documents(run_id)

    def append(self, documents: DataFrame) -> str:
        """Store documents under a new run, whose id is returned, and derive the manifest."""
        run_id = uuid.uuid4().hex[:12]
        (C.as_store_rows(documents, with_source=True)
         .write.mode("overwrite").parquet(f"{self.out_dir}/store/run={run_id}"))
        write_manifest(self.manifest(), f"{self.out_dir}/manifest")
        return run_id

    def rejects(self) -> DataFrame:
        """``(path, ext, error)``: the files that the last run could not read."""
        return read_table_or_empty(self.c.spark, f"{self.out_dir}/rejects", REJECTS_SCHEMA)

    def manifest(self) -> DataFrame:
        """``(source_path, doc_path, lang, created)``: one row per appended document."""
        return C.manifest_rows(self.appended())

    def documents(self, run_id: str | None = None) -> DataFrame:
        """``(doc_key, source_path, text, created, lang)`` of the appended documents."""
        rows = self.appended()
        if run_id is not None:
            rows = rows.where(F.col("run") == run_id)
        return C.ingested_rows(rows)

    def merged(self) -> DataFrame:
        """The whole store with ``is_new`` marking the appended rows."""
        old = self.c.docs.select("doc_path", "text", "lang", F.lit(False).alias("is_new"))
        new = self.appended().select("doc_path", "text", "lang", F.lit(True).alias("is_new"))
        return old.unionByName(new)


def ingest_reports(spark: SparkSession, folder: str, out_dir: str | None = None,
                   decoders: dict[str, Decoder] | None = None) -> DataFrame:
    """The documents one incremental ingest run stores (appended under ``out_dir``).

    ``decoders`` adds formats such as pdf, as in ``operators.corpus.extract``.
    """
    store = IngestStore(Corpus(spark, folder), out_dir or new_run_folder(spark, "ingest"))
    return store.run(decoders)


def recover_legacy_texts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``(path, charset, text, is_new)``: the txt reports that ingest rejects because they
    aren't UTF-8, read with their accents.

    Those whose document isn't stored yet are appended to the ingest store under ``out_dir``
    (a fresh folder by default), one per document key, with their manifest rows, and all of
    them leave its rejects table.
    """
    c = Corpus(spark, folder)
    store = IngestStore(c, out_dir or new_run_folder(spark, "ingest"))
    keyed = _keyed(c)
    read = materialize(C.legacy_texts(C.scan_corpus(c.files)).join(keyed.select("path", "doc_key", "doc_path"), "path"))
    fresh = materialize(C.new_files(read.select("path", "doc_path"), store.stored_paths()).select("path"))
    documents = C.pick_per_key(read.join(fresh, "path").withColumns(
        {"created": F.lit(None).cast("string"), "error": F.lit(None).cast("string")}))
    langs = detect_language(documents.select("doc_key", "text"), c.table("lang_profiles"), key="doc_key")
    store.append(documents.join(langs.select("doc_key", "lang"), "doc_key", "left"))
    rejects = materialize(store.rejects().join(read, "path", "left_anti"))
    write_rejects(rejects, f"{store.out_dir}/rejects")
    return read.join(fresh.withColumn("is_new", F.lit(True)), "path", "left").select(
        "path", "charset", "text", F.coalesce("is_new", F.lit(False)).alias("is_new"))


def upsert_documents(spark: SparkSession, folder: str, out_dir: str | None = None,
                     decoders: dict[str, Decoder] | None = None) -> DataFrame:
    """The store after one ingest: every stored document unchanged plus the new ones,
    written as one table under ``out_dir`` and read back."""
    out = out_dir or new_run_folder(spark, "ingest")
    store = IngestStore(Corpus(spark, folder), out)
    store.run(decoders)
    merged = store.merged()
    merged.write.mode("overwrite").parquet(f"{out}/merged")
    return spark.read.schema(merged.schema).parquet(f"{out}/merged")
