"""From document text to sentences and filtered tokens.

Everything here is row-local: one document's text becomes its sentences and token arrays
inside a single projection, with no shuffle. Sentence-level tables are produced by
exploding the per-document arrays (see ``rows``), and document token lists are
``flatten``-ed from them, so no step regroups sentences by document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.config import DEFAULT_PROFILE, MAX_WORD_LIST_ROWS, TokenProfile, bounded_rows
from reportpulse.operators.rows import element_counts, element_rows, struct_rows
from reportpulse.functions.text import (ASCII_PUNCTUATION, TOKEN_PATTERN, WHITESPACE_CLASS,
                                        WORD_PATTERN, clean_text, filter_tokens, sentence_texts,
                                        tokens_of, trim_words, words_of)
from reportpulse.sources.tables import abbreviation_values


def stopword_set(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct stopwords: trimmed and lower-cased, empties dropped, plus ASCII punctuation."""
    spark = stop_words.sparkSession
    edge = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    listed = (stop_words.select(F.lower(F.regexp_replace(F.col(column), edge, "")).alias("word"))
              .where(F.col("word").isNotNull() & (F.col("word") != "")))
    punct = spark.createDataFrame([(p,) for p in ASCII_PUNCTUATION], "word string")
    return listed.unionByName(punct).distinct()


@dataclass(frozen=True)
class TextRules:
    """Everything sentence splitting and token filtering need: the profile, the stopword
    set and the abbreviation list (both small, fixed word lists)."""

    stopwords: tuple[str, ...]
    abbreviations: tuple[str, ...]
    profile: TokenProfile = DEFAULT_PROFILE

    @staticmethod
    def from_tables(stop_words: DataFrame, abbreviations: DataFrame,
                    profile: TokenProfile = DEFAULT_PROFILE) -> "TextRules":
        rows = bounded_rows(stopword_set(stop_words), MAX_WORD_LIST_ROWS, "stopword set")
        return TextRules(tuple(sorted(r[0] for r in rows)),
                         tuple(abbreviation_values(abbreviations)), profile)


def clean_documents(docs: DataFrame, key: str = "doc_path", text: str = "text") -> DataFrame:
    """``(key, text)``: hyphenated line ends joined, whitespace collapsed, ends stripped."""
    return docs.select(key, clean_text(text).alias("text"))


def _add_trimmed(docs: DataFrame, text: str, fraction: float) -> DataFrame:
    """Add ``_null``, ``n_words`` and ``_trimmed`` to every row, other columns kept.

    Each intermediate array gets its own projection so it is computed once.
    """
    cleaned = docs.withColumn("_clean", clean_text(text))
    words = (cleaned.withColumn("_null", F.col("_clean").isNull())
             .withColumn("_words", F.coalesce(words_of("_clean"),
                                              F.array().cast("array<string>")))
             .drop("_clean"))
    return (words.withColumn("n_words", F.size("_words").cast("bigint"))
            .withColumn("_trimmed", F.when(F.col("_null"), F.lit(None).cast("string"))
                        .otherwise(F.array_join(trim_words("_words", fraction), " ")))
            .drop("_words"))


def trim_documents(docs: DataFrame, fraction: float = DEFAULT_PROFILE.trim,
                   key: str = "doc_path", text: str = "text") -> DataFrame:
    """``(key, n_words, text)``: the cleaned text without ``fraction`` of its words at each end.

    NULL text stays NULL with ``n_words`` 0; a text with nothing left becomes ''.
    """
    return (_add_trimmed(docs.select(key, text), text, fraction)
            .select(key, "n_words", F.col("_trimmed").alias("text")))


def add_sentences(docs: DataFrame, rules: TextRules, text: str = "text",
                  out: str = "sentences") -> DataFrame:
    """Add ``out``: the ordered sentence strings of each row's trimmed text."""
    t = _add_trimmed(docs, text, rules.profile.trim)
    return (t.withColumn(out, sentence_texts("_trimmed", rules.abbreviations))
            .drop("_null", "n_words", "_trimmed"))


def split_sentences(docs: DataFrame, rules: TextRules, key: str = "doc_path",
                    text: str = "text") -> DataFrame:
    """One row per sentence: ``(key, sent_idx, sentence)``; empty text gives no rows."""
    return element_rows(add_sentences(docs.select(key, text), rules, text), [key],
                        "sentences", "sentence", pos="sent_idx")


def tokenize_sentences(docs: DataFrame, rules: TextRules, key: str = "doc_path",
                       text: str = "text") -> DataFrame:
    """One row per sentence with its lower-cased word and punctuation runs."""
    return (split_sentences(docs, rules, key, text)
            .select(key, "sent_idx", tokens_of("sentence").alias("tokens")))


def add_kept_sentences(docs: DataFrame, rules: TextRules, text: str = "text",
                       out: str = "kept") -> DataFrame:
    """Add ``out``, an ``array<struct<sent_idx:int, tokens:array<string>>>`` holding the
    filtered tokens of every sentence that keeps at least ``min_tokens`` of them.

    Sentence indexes are those of the unfiltered split, so dropped sentences leave gaps.
    The text column is dropped; every other column is kept.
    """
    p = rules.profile
    stops = list(rules.stopwords)
    # No run of punctuation is alphabetic.
    pattern = WORD_PATTERN if p.alphabetic else TOKEN_PATTERN
    with_s = add_sentences(docs, rules, text, "_sentences").drop(text)
    structs = F.transform(
        "_sentences",
        lambda s, i: F.struct(i.alias("sent_idx"),
                              filter_tokens(tokens_of(s, pattern), stops, p.min_token_len,
                                            p.alphabetic).alias("tokens")))
    return (with_s.withColumn("_all", structs).drop("_sentences")
            .withColumn(out, F.filter("_all", lambda x: F.size(x["tokens"]) >= p.min_tokens))
            .drop("_all"))


def sentence_tokens(docs: DataFrame, rules: TextRules, key: str = "doc_path",
                    text: str = "text") -> DataFrame:
    """The standard token profile, one row per kept sentence: ``(key, sent_idx, tokens)``."""
    return struct_rows(add_kept_sentences(docs.select(key, text), rules, text), [key], "kept")


def flatten_kept(kept: str = "kept"):
    """A document's kept tokens, concatenated in sentence order (empty, never NULL)."""
    return F.coalesce(F.flatten(F.transform(kept, lambda x: x["tokens"])),
                      F.array().cast("array<string>"))


def document_tokens(docs: DataFrame, rules: TextRules, key: str = "doc_path",
                    text: str = "text") -> DataFrame:
    """One token list per document, ``(key, tokens)``; no kept sentence gives ``[]``."""
    return (add_kept_sentences(docs.select(key, text), rules, text)
            .select(key, flatten_kept("kept").alias("tokens")))


def ngram_array(tokens: str, n: int):
    """The space-joined n-grams of a token array, in order (empty when it is too short)."""
    t = F.col(tokens)
    size = F.size(t)
    idx = F.sequence(F.lit(0), size - n)
    # ``slice`` would copy the whole array for every n-gram.
    grams = F.transform(idx, lambda i: F.concat_ws(" ", *[F.get(t, i + j) for j in range(n)]))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def document_ngrams(doc_tokens: DataFrame, n: int, key: str = "doc_path",
                    tokens: str = "tokens") -> DataFrame:
    """``(key, ngram, n)``: each document's n-gram counts over its whole token list.

    Windows span sentence boundaries and removed words.
    """
    return element_counts(doc_tokens, key, ngram_array(tokens, n), "ngram")
