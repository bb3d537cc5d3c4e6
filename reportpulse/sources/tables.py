"""Reading the input tables and the fixed word lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.config import MAX_WORD_LIST_ROWS, bounded_rows

POSITIVE = "mejora"
NEGATIVE = "deterioro"

# Declared schemas of the tables these jobs read.
REPORT_FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
REPORT_DOCS_SCHEMA = "doc_path string, text string, metadata map<string,string>, lang string"
REPORT_MANIFEST_SCHEMA = "source_path string, doc_path string, lang string, created string"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame, key: str, scan: DataFrame | None = None) -> DataFrame:
    """Spread a scanned table over the cluster's cores when its scan is narrower.

    The text work is CPU-bound per row. A table stored as a few large files (or one row
    group) scans into a few tasks, which would then do all of it; hash-partitioning by
    ``key`` spreads the rows first. A large table already scans into at least as many
    splits as there are cores and is returned unchanged, with no shuffle. When ``df`` is
    more than a scan, ``scan`` is the table whose splits count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (scan or df).rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """An append-only manifest written as headerless CSV (quotes escaped by doubling)."""
    return (spark.read.schema(REPORT_MANIFEST_SCHEMA)
            .option("header", "false").option("escape", '"').option("multiLine", "true")
            .csv(path))


def word_list(df: DataFrame, column: str, what: str) -> list:
    """Distinct non-NULL values of a small fixed table's column, collected with a bound."""
    rows = bounded_rows(df.select(column).where(F.col(column).isNotNull()).distinct(),
                        MAX_WORD_LIST_ROWS, what)
    return sorted(r[0] for r in rows)


def abbreviation_values(abbreviations: DataFrame) -> list[str]:
    """Abbreviations, trimmed and lower-cased, as used by sentence splitting."""
    norm = abbreviations.select(
        F.lower(F.regexp_replace("abbrev", r"^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$", ""))
        .alias("abbrev")).where(F.col("abbrev") != "")
    return word_list(norm, "abbrev", "abbreviations")


def lexicon_lists(sentiment_words: DataFrame, positive: str = POSITIVE,
                  negative: str = NEGATIVE) -> tuple[list[str], list[str]]:
    """Positive and negative entries exactly as written (duplicates once)."""
    pos = word_list(sentiment_words.where(F.col("category") == positive), "word", "positive words")
    neg = word_list(sentiment_words.where(F.col("category") == negative), "word", "negative words")
    return pos, neg
