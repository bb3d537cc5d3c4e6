"""Languages told apart by their spelling, learned from labelled texts.

A text is reduced to its letters in lower case, with one space for all else, and cut into
three-letter pieces. A language gives every piece a probability; the text gets the language
under which its pieces are likeliest (naive Bayes). Logarithms are whole millionths, so that
their sums, and ties, don't depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportpulse.config import bounded_rows, fits_broadcast, materialize
from reportpulse.operators.rows import element_rows

PIECE = 3
MAX_LANGUAGES = 10_000
_UNIT = 1_000_000
_SMOOTHING = 0.5


def _pieces(text: str) -> Column:
    letters = F.concat(F.lit(" "), F.lower(F.regexp_replace(text, r"[^\p{L}]+", " ")), F.lit(" "))
    # A look-ahead matches at every letter, so the pieces overlap; one scan finds them all.
    return F.regexp_extract_all(letters, F.lit("(?=(.{%d}))" % PIECE), F.lit(1))


def learn_spelling(labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(piece, lang, weight)``: how likely each piece is in each language, on a logarithmic
    scale. Every piece has a weight in every language, so the table's size is bounded by the
    alphabets, not by the texts."""
    counts = (element_rows(labelled.where(F.col(text).rlike(r"\p{L}")), [F.col(lang).alias("lang")],
                           _pieces(text), "piece").groupBy("lang", "piece").agg(F.count("*").alias("n")))
    counts = materialize(counts)
    totals = bounded_rows(counts.groupBy("lang").agg(F.sum("n")), MAX_LANGUAGES, "list of languages")
    pieces = counts.select("piece").distinct()
    n_pieces = pieces.count()
    languages = F.array(*[F.struct(F.lit(code).alias("lang"), F.lit(total + _SMOOTHING * n_pieces).alias("size"))
                          for code, total in totals])
    if not totals:
        return counts.select("piece", "lang", F.lit(0).cast("long").alias("weight"))
    every = pieces.select("piece", F.explode(languages).alias("l")).select("piece", "l.lang", "l.size")
    likely = F.ln((F.coalesce("n", F.lit(0)) + _SMOOTHING) / F.col("size"))
    return every.join(counts, ["piece", "lang"], "left").select(
        "piece", "lang", F.round(likely * _UNIT).cast("long").alias("weight"))


def detect_spelling(docs: DataFrame, model: DataFrame, key: str = "doc_path", text: str = "text"
                    ) -> DataFrame:
    """``(key, lang)`` for every row: the likeliest language of its text, the smaller code
    when two are equally likely. A text without letters has none. Pieces that the model
    doesn't know speak for no language; a text of only such pieces gets the smallest code.
    """
    ranked = F.array_sort(F.collect_list(F.struct("lang", "weight")))
    by_piece = model.groupBy("piece").agg(ranked.alias("weights"))
    default = model.agg(F.min("lang")).first()[0]
    pieces = (element_rows(docs.where(F.col(text).rlike(r"\p{L}")), [key], _pieces(text), "piece")
              .groupBy(key, "piece").agg(F.count("*").alias("n")))
    known = pieces.join(F.broadcast(by_piece) if fits_broadcast(by_piece) else by_piece, "piece")
    sums = (known.select(key, "n", F.explode("weights").alias("w"))
            .groupBy(key, "w.lang").agg(F.sum(F.col("w.weight") * F.col("n")).alias("total")))
    best = sums.groupBy(key).agg(F.min(F.struct(-F.col("total"), "lang")).alias("best"))
    named = F.when(F.col(text).rlike(r"\p{L}"), F.coalesce("best.lang", F.lit(default)))
    return docs.join(best, key, "left").select(key, named.alias("lang"))
