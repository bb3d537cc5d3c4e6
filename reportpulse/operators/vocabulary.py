"""Vocabulary and bag-of-words tables of a token view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.config import fits_broadcast, materialize
from reportpulse.operators.ranking import dense_ids
from reportpulse.operators.rows import element_counts

MIN_DOC_FREQ = 2
# Above this many terms, the vocabulary of a token view is joined by a shuffle: n-grams are long
# strings, and several views are counted side by side.
MAX_BROADCAST_TERMS = 200_000


def term_document_frequency(doc_tokens: DataFrame, key: str = "doc_path",
                            tokens: str = "tokens") -> DataFrame:
    """``(term, doc_freq, n_total)`` over the documents' token lists.

    Terms are counted inside each document first, then per term, so a very frequent term is
    pre-aggregated before it is shuffled.
    """
    return document_frequency(element_counts(doc_tokens, key, tokens, "term"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """``term_document_frequency`` of ``(key, term, n)``, the term counts of each document."""
    return counts.groupBy("term").agg(F.count("*").alias("doc_freq"),
                                      F.sum("n").cast("bigint").alias("n_total"))


def prune_vocabulary(tdf: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``(term_id, term, doc_freq)``: terms in at least ``min_doc_freq`` documents,
    numbered 0, 1, ... by document frequency descending, then term (code-point order)."""
    kept = tdf.where(F.col("doc_freq") >= min_doc_freq).select("term", "doc_freq")
    numbered = dense_ids(kept, [F.desc("doc_freq"), F.asc("term")], "term_id")
    return materialize(numbered.select("term_id", "term", "doc_freq"))


def bag_of_words(doc_tokens: DataFrame, vocabulary: DataFrame, key: str = "doc_path",
                 tokens: str = "tokens") -> DataFrame:
    """``(key, term_id, n)``: in-vocabulary term counts per document."""
    return known_counts(element_counts(doc_tokens, key, tokens, "term"), vocabulary, key)


def known_counts(counts: DataFrame, vocabulary: DataFrame, key: str = "doc_path") -> DataFrame:
    """``bag_of_words`` of ``(key, term, n)``, the term counts of each document."""
    vocab = vocabulary.select("term", "term_id")
    if fits_broadcast(vocab, MAX_BROADCAST_TERMS):
        vocab = F.broadcast(vocab)
    return counts.join(vocab, "term").select(key, "term_id", "n")
