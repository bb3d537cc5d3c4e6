"""The tone of the sentences around a phrase or a word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportpulse.config import materialize
from reportpulse.operators.rows import element_rows


def phrase_tone(docs: DataFrame, key: str = "doc_path") -> DataFrame:
    """``(phrase, n_sentences, n_docs, n_scored, score)`` of every merged token.

    ``docs`` holds one row per document: its merged sentences ``kept`` and, in the same order,
    their scores ``tones``. Only tokens joined from several words are phrases. Sentences are
    summed per document first, so a phrase of every report costs one row for each.
    """
    sentences = element_rows(docs, [key], F.arrays_zip("kept", "tones"), "s")
    joined = F.filter(F.arrays_zip(F.col("s.kept.tokens").alias("token"), F.col("s.kept.parts").alias("parts")),
                      lambda t: t["parts"] >= 2)
    phrases = element_rows(sentences, [key, F.col("s.tones").alias("tone")],
                           F.array_distinct(F.transform(joined, lambda t: t["token"])), "phrase")
    per_doc = phrases.groupBy("phrase", key).agg(
        F.count("*").alias("n"), F.count("tone").alias("scored"), F.sum("tone").alias("total"))
    return per_doc.groupBy("phrase").agg(
        F.sum("n").alias("n_sentences"), F.count("*").alias("n_docs"), F.sum("scored").alias("n_scored"),
        (F.sum("total") / F.nullif(F.sum("scored"), F.lit(0))).alias("score"))


def _surprise(seen: Column, row: Column, column: Column, total: int) -> Column:
    """A cell's part of the log-likelihood ratio: ``O ln(O / E)``, 0 for an empty cell."""
    seen = seen.cast("double")
    return F.when(seen > 0, seen * F.log(seen * F.lit(float(total)) / (row.cast("double") * column.cast("double")))
                  ).otherwise(F.lit(0.0))


def tone_associations(docs: DataFrame, hits: str = "hits") -> DataFrame:
    """``(term, n_positive, n_negative, strength, side)`` of every token in a sentence with
    more positive than negative words, or fewer.

    ``hits`` are a document's sentences with their tokens and counts ``p`` and ``n``.
    ``strength`` is the log-likelihood ratio of the term and the tone of its sentences. A NULL
    term added to each sentence counts the sentences themselves in the same pass.
    """
    toned = element_rows(docs, [], F.filter(hits, lambda s: s["p"] != s["n"]), "s")
    terms = element_rows(toned, [(F.col("s.p") > F.col("s.n")).alias("positive")],
                         F.concat(F.array_distinct("s.tokens"), F.array(F.lit(None).cast("string"))), "term")
    counts = materialize(terms.groupBy("term").agg(
        F.count_if("positive").alias("n_positive"), F.count_if(~F.col("positive")).alias("n_negative")))
    sums = counts.where("term is null").first()
    positive, negative = (sums["n_positive"], sums["n_negative"]) if sums else (0, 0)
    total, p, n = positive + negative, F.col("n_positive"), F.col("n_negative")
    without_p, without_n = F.lit(positive) - p, F.lit(negative) - n
    strength = 2 * (_surprise(p, p + n, F.lit(positive), total) + _surprise(n, p + n, F.lit(negative), total)
                    + _surprise(without_p, without_p + without_n, F.lit(positive), total)
                    + _surprise(without_n, without_p + without_n, F.lit(negative), total))
    # The products of two counts can exceed 64 bits.
    lean = (p.cast("decimal(19,0)") * F.lit(negative).cast("decimal(19,0)")
            - n.cast("decimal(19,0)") * F.lit(positive).cast("decimal(19,0)"))
    side = F.when(lean > 0, "positive").when(lean < 0, "negative").otherwise("neutral")
    return counts.where("term is not null").select("term", "n_positive", "n_negative",
                                                   strength.alias("strength"), side.alias("side"))
