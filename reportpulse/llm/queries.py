"""The operators of this package over the tables of one folder.

Each query takes ``(spark, folder)``, runs over a whole table and reduces the operator's
output to ids, numbers and digests that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.llm.byte_pairs import decode_ids, encode_texts
from reportpulse.llm.collision_search import nearest_neighbours
from reportpulse.llm.middle_filling import fill_in_middle, index_boundaries, restore_text
from reportpulse.llm.near_duplicates import near_duplicate_groups
from reportpulse.llm.ngram_join import overlap_groups
from reportpulse.llm.packing import pack_documents
from reportpulse.llm.personal_data import find_personal_data
from reportpulse.llm.personal_rules import KINDS
from reportpulse.llm.quality import fit_quality, score_quality
from reportpulse.llm.segment_search import top_inner_products
from reportpulse.llm.sharding import hilbert_shards
from reportpulse.llm.storage import sent_if_small
from reportpulse.sources.tables import read_table

SHARDS = 8
NEIGHBOURS = 20
QUERY_EVERY = 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document's text, and the text decoded from them, as digests."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document along source, language and text size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return hilbert_shards(docs, "doc_id", ["source", "lang", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "curve")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors found for every twentieth vector id, by inner product."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"),
                              F.col("id") % QUERY_EVERY == 0, NEIGHBOURS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return pack_documents(read_table(spark, folder, "documents"),
                          tokenizer_path("byte_bpe_50k.json"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, counted by kind and listed as ``kind:start:end``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")

    return find_personal_data(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = fit_quality(docs.join(sent_if_small(labels.where(~held_out)), "doc_id"))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The highest integer inner products for every twentieth vector id, exactly."""
    return top_inner_products(read_table(spark, folder, "embeddings"),
                              F.col("id") % QUERY_EVERY == 0, NEIGHBOURS)


def middle_filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for filling in the middle, and the text restored from that."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fill_in_middle(index_boundaries(docs)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly the same three-word shingles that each belongs to."""
    return overlap_groups(read_table(spark, folder, "documents"))
