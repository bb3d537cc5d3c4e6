"""The manifest of extracted documents: cleaning, validation and joining to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.functions.dates import parse_created

TARGET_LANG = "es"


def document_dates(docs: DataFrame, key: str = "doc_path") -> DataFrame:
    """``(key, created_text, created)`` from each document's ``Creation-Date`` metadata."""
    created_text = F.try_element_at("metadata", F.lit("Creation-Date"))
    return (docs.select(key, created_text.alias("created_text"))
            .withColumn("created", parse_created("created_text")))


def language_bucket(lang, target: str = TARGET_LANG):
    """``target`` when the language is exactly the target, else ``other`` (NULL included)."""
    return F.when(lang == F.lit(target), F.lit(target)).otherwise(F.lit("other"))


def clean_manifest(manifest: DataFrame, target: str = TARGET_LANG) -> DataFrame:
    """One row per ``doc_path`` of an append-only manifest.

    Among a path's rows the one with the smallest ``source_path``, then the smallest
    ``created`` text (NULL last), is kept; ``n_rows`` counts all its rows. The choice is a
    single aggregation keyed by ``doc_path``: a struct minimum, so reruns that appended a
    row again, in any order, give the same result.
    """
    choice = F.min(F.struct(
        F.col("source_path"), F.col("created").isNull().alias("_no_created"),
        F.col("created"), F.col("lang")))
    grouped = manifest.groupBy("doc_path").agg(choice.alias("_pick"),
                                                F.count("*").alias("n_rows"))
    return grouped.select(
        "doc_path",
        F.col("_pick.source_path").alias("source_path"),
        F.col("_pick.lang").alias("lang"),
        language_bucket(F.col("_pick.lang"), target).alias("lang_bucket"),
        parse_created(F.col("_pick.created")).alias("created"),
        F.col("_pick.created").alias("created_text"),
        "n_rows")


def manifest_gaps(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Problems between manifest and store: ``(issue, doc_path, n)``.

    ``unlisted``: a stored document no manifest row names (n = 0). ``orphan``: a manifest
    path with no stored document (n = its rows). ``repeated``: a path with a row appended
    more than once (n = the most copies of one row).
    """
    stored = docs.select("doc_path").distinct()
    per_path = manifest.groupBy("doc_path").agg(F.count("*").alias("n"))
    unlisted = (stored.join(per_path, "doc_path", "left_anti")
                .select(F.lit("unlisted").alias("issue"), "doc_path", F.lit(0).cast("bigint").alias("n")))
    orphan = (per_path.join(stored, "doc_path", "left_anti")
              .select(F.lit("orphan").alias("issue"), "doc_path", "n"))
    copies = (manifest.groupBy("source_path", "doc_path", "lang", "created")
              .agg(F.count("*").alias("copies")))
    repeated = (copies.where(F.col("copies") >= 2).groupBy("doc_path")
                .agg(F.max("copies").alias("n"))
                .select(F.lit("repeated").alias("issue"), "doc_path", "n"))
    return unlisted.unionByName(orphan).unionByName(repeated)


def manifest_with_text(clean: DataFrame, docs: DataFrame) -> DataFrame:
    """Clean manifest rows with their stored text; ``found`` tells whether the store has it."""
    stored = docs.select("doc_path", "text", F.lit(True).alias("_found"))
    return (clean.join(stored, "doc_path", "left")
            .select("doc_path", "source_path", "lang", "created", "text",
                    F.coalesce("_found", F.lit(False)).alias("found")))


def language_counts(clean: DataFrame, target: str = TARGET_LANG) -> DataFrame:
    """Documents and dated documents per language bucket; both buckets always appear."""
    spark = clean.sparkSession
    buckets = spark.createDataFrame([(target,), ("other",)], "lang_bucket string")
    counts = clean.groupBy("lang_bucket").agg(F.count("*").alias("n_docs"),
                                              F.count("created").alias("n_dated"))
    return (buckets.join(counts, "lang_bucket", "left")
            .select("lang_bucket",
                    F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
                    F.coalesce("n_dated", F.lit(0)).cast("bigint").alias("n_dated")))


def rebuild_manifest(docs: DataFrame) -> DataFrame:
    """The manifest derived from the store itself: one row per stored document.

    ``created`` is the raw ``Creation-Date`` text, '' when absent, as the append-only log
    records it.
    """
    created = F.coalesce(F.try_element_at("metadata", F.lit("Creation-Date")), F.lit(""))
    return docs.select("doc_path", "lang", created.alias("created"))
