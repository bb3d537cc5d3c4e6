"""Readers for the corpus and its side files as they sit in folders.

The jobs take tables; these readers turn the usual on-disk forms into those tables: a
folder tree of report files, a store of one JSON document per report, the manifest CSV,
a stopword text file and a JSON lexicon. Each declares its schema, so nothing is inferred
from the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reportpulse.sources.tables import read_manifest_csv

# Field names of a stored document's JSON object: its text, parser metadata and language.
DOCUMENT_TEXT_FIELD = "contenido"
DOCUMENT_METADATA_FIELD = "metadata"
DOCUMENT_LANG_FIELD = "idioma"

# Manifest file names in a working folder: a curated manifest, when present, replaces the
# append-only log of extracted files.
CURATED_MANIFEST = "metadata.csv"
APPEND_ONLY_MANIFEST = "procesados.csv"


def read_corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, modification_time, length, content)`` of every file under ``root``.

    A recursive binary-file listing; Spark's file source skips names starting with ``_``
    or ``.`` and the listing is split across tasks like any other file scan. Local paths
    lose their ``file:`` scheme so they read as plain absolute paths (``/data/...``), the
    form document keys are cut from; paths of other file systems keep their scheme, and
    the corpus root given to the key step must then carry it too.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    path = F.regexp_replace("path", r"^file:(//)?(?=/)", "")
    return listing.select(path.alias("path"),
                          F.col("modificationTime").alias("modification_time"), "length",
                          "content")


def read_document_store(spark: SparkSession, store_root: str,
                        text_field: str = DOCUMENT_TEXT_FIELD,
                        metadata_field: str = DOCUMENT_METADATA_FIELD,
                        lang_field: str = DOCUMENT_LANG_FIELD) -> DataFrame:
    """``(doc_path, text, metadata, lang)`` from a folder tree of one JSON object per file.

    ``doc_path`` is the file's path relative to ``store_root``'s parent, for example
    ``store/<firm>/<year>/<stem>.json``. A file that is not valid JSON gives NULL fields
    rather than failing the job.
    """
    schema = f"`{text_field}` string, `{metadata_field}` map<string,string>, `{lang_field}` string"
    root = store_root.rstrip("/")
    parent = os.path.dirname(root)
    docs = (spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
            .json(root))
    # The file path is a URI: percent-decode it (keeping a literal '+') and cut it after
    # the store's parent folder.
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    start = F.instr(path, parent + "/") + F.lit(len(parent) + 1)
    rel = F.expr("substring(_p, _s)").alias("doc_path")
    return (docs.select(path.alias("_p"), start.alias("_s"), F.col(text_field).alias("text"),
                        F.col(metadata_field).alias("metadata"),
                        F.col(lang_field).alias("lang"))
            .select(rel, "text", "metadata", "lang"))


def read_manifest(spark: SparkSession, work_folder: str) -> DataFrame:
    """The manifest of a working folder: the curated file when present, else the
    append-only log (the two are never merged)."""
    try:
        return read_manifest_csv(spark, os.path.join(work_folder, CURATED_MANIFEST))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_manifest_csv(spark, os.path.join(work_folder, APPEND_ONLY_MANIFEST))


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """``word``: one stopword per line of a text file, as written (the stopword set trims
    and lower-cases them)."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """``(category, word)`` from a JSON object mapping each category to its word list."""
    whole = spark.read.text(path, wholetext=True)
    cats = whole.select(F.explode(F.from_json("value", "map<string,array<string>>"))
                        .alias("category", "words"))
    return cats.select("category", F.explode("words").alias("word"))
