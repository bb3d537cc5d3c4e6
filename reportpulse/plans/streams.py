"""Streaming jobs run to completion over what is available, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportpulse.plans.corpus import CORPUS_ROOT
from reportpulse.plans.context import Corpus
from reportpulse.sources.tables import table_path
from reportpulse.streaming.ingest import IngestStream
from reportpulse.streaming.scores import ScoreStream
from reportpulse.config import new_run_folder


def stream_ingest_reports(spark: SparkSession, folder: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Ingest the report-file listing as a stream; returns the documents it stored."""
    c = Corpus(spark, folder)
    out = out_dir or new_run_folder(spark, "stream-ingest")
    job = IngestStream(spark, c.docs, c.table("lang_profiles"), out, CORPUS_ROOT)
    job.run(table_path(folder, "report_files"), f"{out}/_checkpoint")
    return job.documents()


def _score_stream(spark: SparkSession, folder: str, out_dir: str | None, with_index: bool
                  ) -> ScoreStream:
    c = Corpus(spark, folder)
    out = out_dir or new_run_folder(spark, "stream-scores")
    job = ScoreStream(spark, c.docs, c.rules, c.lexicon, out, c.target_lang, with_index)
    job.run(table_path(folder, "report_manifest"), f"{out}/_checkpoint")
    return job


def stream_document_scores(spark: SparkSession, folder: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Score manifest rows as they stream in; returns the final score table."""
    return _score_stream(spark, folder, out_dir, False).score_table()


def stream_monthly_index(spark: SparkSession, folder: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Keep the monthly index current while manifest rows stream in; returns it."""
    return _score_stream(spark, folder, out_dir, True).monthly_index()
