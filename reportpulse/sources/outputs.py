"""The tables the jobs write: document scores, the monthly index, rejects and manifests.

Every writer overwrites (or appends) one folder given by the caller, so re-running a job
after a lost executor or a failed attempt rewrites the same output instead of adding to
it. Readers declare their schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from reportpulse.functions.dates import utc_month_end

SCORE_COLUMNS = ("doc_path", "source_path", "lang", "created", "score", "n_scored",
                 "n_sentences")
SCORE_SCHEMA = ("doc_path string, source_path string, lang string, created timestamp, "
                "score double, n_scored bigint, n_sentences bigint")
INDEX_SCHEMA = "month date, n_docs bigint, n_scored bigint, n_sentences bigint, score double"
REJECTS_SCHEMA = "path string, ext string, error string"
STORE_MANIFEST_SCHEMA = "doc_path string, lang string, created string"


def write_scores(scores: DataFrame, path: str) -> None:
    """Overwrite the document score table, partitioned by the UTC month of creation.

    The rebalance lets adaptive execution split a month holding a large share of all
    documents over several writers while still writing few files per month.
    """
    (scores.select(*SCORE_COLUMNS).withColumn("month", utc_month_end("created"))
     .hint("rebalance", "month")
     .write.mode("overwrite").partitionBy("month").parquet(path))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The document score table written by ``write_scores`` (without its month column).

    The schema is declared, so a table with no rows (no month folder at all) reads as an
    empty table.
    """
    return spark.read.schema(SCORE_SCHEMA + ", month date").parquet(path).select(*SCORE_COLUMNS)


def write_index_csv(index: DataFrame, path: str) -> None:
    """Write a monthly series as one CSV file with a header, ordered by month.

    The series holds one row per month, so a single writer task is enough.
    """
    (index.coalesce(1).sortWithinPartitions("month")
     .write.mode("overwrite").option("header", "true").csv(path))


def read_index_csv(spark: SparkSession, path: str, schema: str = INDEX_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("header", "true").csv(path)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Overwrite the rejects table: files that failed this run and are retried on the next."""
    rejects.select("path", "ext", "error").write.mode("overwrite").parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A written Parquet table, or an empty one of ``schema`` when nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Overwrite a manifest table (one row per stored document)."""
    manifest.write.mode("overwrite").parquet(path)
