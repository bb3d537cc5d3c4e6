"""Manifest and store jobs: dates, cleaning, validation, languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.config import materialize, new_run_folder
from reportpulse.operators import language as L
from reportpulse.operators import manifest as M
from reportpulse.operators import spelling as S
from reportpulse.plans.context import Corpus
from reportpulse.sources.outputs import STORE_MANIFEST_SCHEMA, write_manifest


def document_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document's Creation-Date text and its UTC timestamp."""
    return M.document_dates(Corpus(spark, folder).docs)


def clean_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One clean manifest row per stored document path."""
    return Corpus(spark, folder).clean_manifest().drop("created_text")


def manifest_gaps(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Unlisted documents, orphan manifest rows and repeated appends.

    The manifest is also rebuilt from the store into ``out_dir`` (a fresh folder by
    default), so the unlisted documents become visible to the jobs that read it.
    """
    c = Corpus(spark, folder)
    write_manifest(M.rebuild_manifest(c.docs), out_dir or new_run_folder(spark, "manifest"))
    return M.manifest_gaps(c.manifest, c.docs)


def manifest_with_text(spark: SparkSession, folder: str) -> DataFrame:
    """Clean manifest rows with their stored text."""
    c = Corpus(spark, folder)
    return M.manifest_with_text(c.clean_manifest(), c.docs)


def language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean manifest documents and dated documents per language bucket."""
    c = Corpus(spark, folder)
    return M.language_counts(c.clean_manifest(), c.target_lang)


def rebuild_manifest(spark: SparkSession, folder: str, out_dir: str | None = None
                     ) -> DataFrame:
    """The manifest derived from the document store, overwritten in ``out_dir`` (a fresh
    folder by default) and returned as read back from there."""
    path = out_dir or new_run_folder(spark, "manifest")
    write_manifest(M.rebuild_manifest(Corpus(spark, folder).docs), path)
    return spark.read.schema(STORE_MANIFEST_SCHEMA).parquet(path)


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """The best-matching language profile of every stored document."""
    c = Corpus(spark, folder)
    return L.detect_language(c.docs, c.table("lang_profiles"))


def language_detection_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Stored versus detected language, counted per pair."""
    c = Corpus(spark, folder)
    return L.language_agreement(c.docs, L.detect_language(c.docs, c.table("lang_profiles")))


def backfill_languages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``(doc_path, lang)``: a language for every stored report that has none, learned from how
    the labelled reports are spelled.

    Under ``out_dir`` (a fresh folder by default) lie the model, the store's rows of these
    reports with their new language and their manifest rows, likewise.
    """
    c, out = Corpus(spark, folder), out_dir or new_run_folder(spark, "languages")
    blank = F.coalesce(F.trim("lang"), F.lit("")) == ""
    S.learn_spelling(c.docs.where(~blank)).write.mode("overwrite").parquet(f"{out}/model")
    model = spark.read.schema("piece string, lang string, weight long").parquet(f"{out}/model")
    learned = materialize(S.detect_spelling(c.docs.where(blank).select("doc_path", "text"), model))
    (c.docs.where(blank).drop("lang").join(learned, "doc_path")
     .write.mode("overwrite").parquet(f"{out}/store"))
    rows = c.manifest.drop("lang").join(learned, "doc_path").select(c.manifest.columns)
    write_manifest(rows, f"{out}/manifest")
    return learned
