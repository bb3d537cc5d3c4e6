"""Lexicon hits, sentence scores, document scores and polarity.

A sentence with ``p`` positive and ``n`` negative lexicon occurrences scores the relative
difference ``(p - n) / ((p + n) / 2)``, in [-2, 2]; a document scores the mean of its scored
sentences. The lexicon is a small fixed word list, so hits are counted with a hashed ``IN``
test inside each sentence's token array: scoring needs no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportpulse.config import fits_broadcast, materialize
from reportpulse.functions.dates import utc_day
from reportpulse.functions.stem import stem_table
from reportpulse.operators.sentences import TextRules, add_kept_sentences
from reportpulse.operators.rows import element_rows, struct_rows
from reportpulse.sources.tables import NEGATIVE, POSITIVE, lexicon_lists

POLARITIES = ("positive", "negative", "neutral")


@dataclass(frozen=True)
class Lexicon:
    """Positive and negative word sets, matched exactly against tokens."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @staticmethod
    def from_table(sentiment_words: DataFrame, positive: str = POSITIVE,
                   negative: str = NEGATIVE) -> "Lexicon":
        pos, neg = lexicon_lists(sentiment_words, positive, negative)
        return Lexicon(tuple(pos), tuple(neg))

    def swapped(self) -> "Lexicon":
        return Lexicon(self.negative, self.positive)


def lexicon_entries(sentiment_words: DataFrame) -> DataFrame:
    """Distinct ``(category, word)`` entries as written, with how often each is listed."""
    return sentiment_words.groupBy("category", "word").agg(F.count("*").alias("n"))


def _count_in(tokens: Column, words: tuple[str, ...]) -> Column:
    if not words:
        return F.lit(0).cast("bigint")
    return F.size(F.filter(tokens, lambda t: t.isin(list(words)))).cast("bigint")


def add_sentence_hits(df: DataFrame, lexicon: Lexicon, kept: str = "kept",
                      out: str = "hits") -> DataFrame:
    """Add ``out``: ``array<struct<sent_idx, tokens, p, n>>`` for each kept sentence."""
    hits = F.transform(kept, lambda x: F.struct(
        x["sent_idx"].alias("sent_idx"), x["tokens"].alias("tokens"),
        _count_in(x["tokens"], lexicon.positive).alias("p"),
        _count_in(x["tokens"], lexicon.negative).alias("n")))
    return df.withColumn(out, hits)


def sentence_score(p: Column, n: Column) -> Column:
    """``(p - n) / ((p + n) / 2)`` when ``p + n > 0``, else NULL (never NaN)."""
    total = p + n
    return F.when(total > 0, (p - n).cast("double") / (total.cast("double") / F.lit(2.0)))


def document_measures(hits: str = "hits") -> list[Column]:
    """``score``, ``n_scored`` and ``n_sentences`` from a document's sentence hits.

    No kept sentence: all three NULL. Kept sentences without a hit: score NULL, n_scored 0.
    """
    h = F.col(hits)
    scored = F.filter(h, lambda x: (x["p"] + x["n"]) > 0)
    n_sent = F.size(h)
    n_scored = F.size(scored)
    total = F.aggregate(scored, F.lit(0.0), lambda acc, x: acc + sentence_score(x["p"], x["n"]))
    has = F.coalesce(n_sent, F.lit(0)) > 0
    return [
        F.when(has & (n_scored > 0), total / n_scored).alias("score"),
        F.when(has, n_scored.cast("bigint")).alias("n_scored"),
        F.when(has, n_sent.cast("bigint")).alias("n_sentences"),
    ]


def score_documents(docs: DataFrame, rules: TextRules, lexicon: Lexicon,
                    key: str = "doc_path", text: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``(key, *keep, score, n_scored, n_sentences)`` for every input row.

    Text to sentences, tokens, hits and the document mean all happen inside one
    projection per row; rows are neither dropped nor duplicated.
    """
    base = docs.select(key, *keep, text)
    kept = add_kept_sentences(base, rules, text)
    hits = add_sentence_hits(kept, lexicon)
    return hits.select(key, *keep, *document_measures("hits"))


def sentence_hits_table(docs: DataFrame, rules: TextRules, lexicon: Lexicon,
                        key: str = "doc_path", text: str = "text") -> DataFrame:
    """One row per kept sentence: ``(key, sent_idx, p, n)``."""
    kept = add_kept_sentences(docs.select(key, text), rules, text)
    hits = add_sentence_hits(kept, lexicon)
    return struct_rows(hits.select(key, "hits"), [key], "hits").select(key, "sent_idx", "p", "n")


def sentence_scores(sentence_hits: DataFrame, key: str = "doc_path") -> DataFrame:
    """Adds ``has_hits`` and the sentence ``score`` to ``(key, sent_idx, p, n)`` rows."""
    return sentence_hits.select(key, "sent_idx", "p", "n",
                                ((F.col("p") + F.col("n")) > 0).alias("has_hits"),
                                sentence_score(F.col("p"), F.col("n")).alias("score"))


def polarity(score: str | Column = "score") -> Column:
    """Sign of the score rounded to 9 decimals; NULL or zero is neutral."""
    s = F.round(F.col(score) if isinstance(score, str) else score, 9)
    return (F.when(s > 0, F.lit("positive")).when(s < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def check_polarity(value: str | None) -> None:
    if value is not None and value not in POLARITIES:
        raise ValueError(f"unknown polarity {value!r}; expected one of {POLARITIES} or None")


def select_polarity(df: DataFrame, value: str | None) -> DataFrame:
    """Rows of one polarity; ``None`` keeps all three."""
    check_polarity(value)
    return df if value is None else df.where(F.col("polarity") == value)


def select_period(df: DataFrame, start=None, end=None, column: str = "created") -> DataFrame:
    """Rows whose UTC instant lies in a date range, both ends inclusive and optional.

    Bounds are ``yyyy-mm-dd`` days or ``yyyy-mm`` months (strings or dates); the end bound
    covers its whole day or month, so it becomes the start of the next period.
    """
    import datetime as dt

    def parse(bound, is_end):
        if bound is None:
            return None
        if isinstance(bound, dt.date):
            day = bound
            return day + dt.timedelta(days=1) if is_end else day
        text = str(bound)
        if len(text) == 7:
            y, m = int(text[:4]), int(text[5:7])
            if not is_end:
                return dt.date(y, m, 1)
            return dt.date(y + (m == 12), m % 12 + 1, 1)
        day = dt.date.fromisoformat(text)
        return day + dt.timedelta(days=1) if is_end else day

    lo, hi = parse(start, False), parse(end, True)
    day = utc_day(column)
    cond = F.col(column).isNotNull()
    if lo is not None:
        cond = cond & (day >= F.lit(lo))
    if hi is not None:
        cond = cond & (day < F.lit(hi))
    return df.where(cond)


def stemmed_lexicon(sentiment_words: DataFrame, positive: str = POSITIVE,
                    negative: str = NEGATIVE) -> DataFrame:
    """``(category, stem)``: each positive or negative entry stemmed as written, deduplicated."""
    entries = sentiment_words.where(F.col("category").isin(positive, negative))
    stems = stem_table(entries.select(F.col("word").alias("term")))
    return (entries.join(stems, entries["word"] == stems["term"])
            .select("category", "stem").distinct())


def stemmed_sentence_hits(kept_docs: DataFrame, sentiment_words: DataFrame,
                          key: str = "doc_path", positive: str = POSITIVE,
                          negative: str = NEGATIVE) -> DataFrame:
    """``(key, sent_idx, p, n)`` of every kept sentence, tokens and lexicon both stemmed.

    Each distinct token is stemmed once and meets the stemmed lexicon by its stem; the
    hitting tokens then meet the sentences by a join, so neither list has a size limit.
    """
    sentences = struct_rows(kept_docs, [key], "kept")
    tokens = element_rows(sentences, [key, "sent_idx"], "tokens", "term")
    lexicon = stemmed_lexicon(sentiment_words, positive, negative)
    # Joined directly, the stems would be checked for NULL below the step that makes the terms
    # distinct, which stems every single token.
    stems = materialize(stem_table(tokens))
    words = materialize(stems.join(lexicon, "stem").groupBy("term").agg(
        F.count_if(F.col("category") == positive).alias("p"),
        F.count_if(F.col("category") == negative).alias("n")))
    return (tokens.join(F.broadcast(words) if fits_broadcast(words) else words, "term", "left")
            .groupBy(key, "sent_idx")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("p", "n")]))


def scores_of_sentences(sentence_hits: DataFrame, key: str = "doc_path") -> DataFrame:
    """``(key, score, n_scored, n_sentences)`` of the documents in a sentence hit table."""
    return sentence_scores(sentence_hits, key).groupBy(key).agg(
        F.avg("score").alias("score"), F.count("score").alias("n_scored"),
        F.count("*").alias("n_sentences"))
