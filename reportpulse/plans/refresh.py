"""The regular run from new report files to the monthly index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.config import new_run_folder
from reportpulse.functions.dates import utc_month_end
from reportpulse.operators.index import monthly_index
from reportpulse.plans.context import Corpus
from reportpulse.plans.corpus import IngestStore
from reportpulse.plans.sentiment import score_table
from reportpulse.sources.decode import Decoder
from reportpulse.sources.outputs import read_index_csv, write_index_csv

REFRESHED_INDEX_SCHEMA = ("month date, n_docs bigint, n_new bigint, n_scored bigint, "
                          "n_sentences bigint, score double")


def refresh_index(spark: SparkSession, folder: str, out_dir: str | None = None,
                  decoders: dict[str, Decoder] | None = None) -> DataFrame:
    """Ingest the new report files, then recompute the monthly index over old and new
    reports together; ``n_new`` counts a month's reports that this run stored.

    Documents, manifest, rejects, scores and the series are written under ``out_dir`` (a
    fresh folder by default). A run repeated with the same folder finds the documents of
    the one before and gives the same series, with ``n_new`` 0.
    """
    c = Corpus(spark, folder)
    out = out_dir or new_run_folder(spark, "refresh")
    store = IngestStore(c, out)
    fresh = store.run(decoders).select(
        F.concat(F.lit("store/"), "doc_key", F.lit(".json")).alias("doc_path"))
    scores = score_table(c.extended(store.appended(), store.manifest()), out_dir=f"{out}/scores")
    new = (scores.join(fresh, "doc_path", "left_semi")
           .groupBy(utc_month_end("created").alias("month")).agg(F.count("*").alias("n_new")))
    index = monthly_index(scores).join(new, "month", "left").select(
        "month", "n_docs", F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
        "n_scored", "n_sentences", "score")
    write_index_csv(index, f"{out}/index")
    return read_index_csv(spark, f"{out}/index", REFRESHED_INDEX_SCHEMA)
