"""Text jobs: cleaning, trimming, sentences, tokens and n-grams of the stored documents."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.config import new_run_folder
from reportpulse.functions.stem import stem_table
from reportpulse.operators import abbreviations as A
from reportpulse.operators import sentences as S
from reportpulse.operators.rows import struct_rows
from reportpulse.plans.context import Corpus
from reportpulse.sources.tables import abbreviation_values


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored text with line-end hyphens joined and whitespace collapsed."""
    return S.clean_documents(Corpus(spark, folder).docs)


def trim_text_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned text without a tenth of its words at each end."""
    c = Corpus(spark, folder)
    return S.trim_documents(c.docs, c.profile.trim)


def learn_abbreviations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Words after which a period doesn't end a sentence, learned from the stored texts and
    saved under ``out_dir`` (a fresh folder by default), where ``split_sentences`` reads them."""
    path = out_dir or new_run_folder(spark, "abbreviations")
    A.learn_abbreviations(Corpus(spark, folder).docs).write.mode("overwrite").parquet(path)
    return spark.read.schema("abbrev string, n_period bigint, n_plain bigint").parquet(path)


def split_sentences(spark: SparkSession, folder: str, abbreviations_dir: str | None = None) -> DataFrame:
    """The ordered sentences of every trimmed text. The abbreviations saved under
    ``abbreviations_dir`` replace the given list."""
    c = Corpus(spark, folder)
    if abbreviations_dir is None:
        return S.split_sentences(c.docs, c.rules)
    learned = spark.read.schema("abbrev string").parquet(abbreviations_dir)
    return S.split_sentences(c.docs, replace(c.rules, abbreviations=tuple(abbreviation_values(learned))))


def tokenize_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word and punctuation runs of every sentence."""
    c = Corpus(spark, folder)
    return S.tokenize_sentences(c.docs, c.rules)


SENTENCE_TABLE_SCHEMA = "doc_path string, sent_idx int, tokens array<string>"


def sentence_tokens(spark: SparkSession, folder: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Filtered tokens of every sentence that keeps enough of them.

    They are kept in the sentence table that phrase and topic jobs read too, so whichever
    job comes first splits the texts. With an ``out_dir`` the rows are also written there.
    """
    c = Corpus(spark, folder)
    rows = struct_rows(c.with_sentences(c.store.select("doc_path")), ["doc_path"], "kept")
    if out_dir is None:
        return rows
    rows.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(SENTENCE_TABLE_SCHEMA).parquet(out_dir)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One token list per stored document."""
    c = Corpus(spark, folder)
    return S.document_tokens(c.docs, c.rules)


def document_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Word-pair counts of every document's token list."""
    return S.document_ngrams(document_tokens(spark, folder), 2)


def document_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Word-triple counts of every document's token list."""
    return S.document_ngrams(document_tokens(spark, folder), 3)


def stopword_set(spark: SparkSession, folder: str) -> DataFrame:
    """The stopword set used by the token filter."""
    return S.stopword_set(Corpus(spark, folder).table("stop_words"))


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct kept token with its Spanish stem."""
    tokens = sentence_tokens(spark, folder).select(F.explode("tokens").alias("term"))
    return stem_table(tokens)
