"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before has kept, is written as Parquet and
read again by the next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.llm.near_duplicates import drop_near_duplicates
from reportpulse.llm.packing import pack_documents
from reportpulse.llm.personal_data import mask_personal_data
from reportpulse.llm.quality import fit_quality, score_quality
from reportpulse.llm.queries import tokenizer_path
from reportpulse.llm.storage import free_name, sent_if_small, stored
from reportpulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = fit_quality(docs.select("doc_id", "text").join(sent_if_small(labels), "doc_id"))
    score = free_name(docs, "score")
    return score_quality(docs, weights, score_col=score).where(F.col(score) >= 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_copies),
    ("personal_data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
