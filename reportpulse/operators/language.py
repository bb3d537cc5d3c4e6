"""Language detection by word profiles.

Each document's word tokens are exploded and joined to a ``(lang, word, weight)`` profile
table. When the profile's size check allows a broadcast, the join runs inside the scan's
tasks and the per-(document, language) sums are combined map-side, so the shuffle carries
at most one row per document and language. A profile too large to broadcast is joined by
shuffle after the tokens are first counted per (document, word).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.config import fits_broadcast
from reportpulse.functions.text import WORD_PATTERN
from reportpulse.operators.rows import element_rows


def detect_language(docs: DataFrame, profiles: DataFrame, key: str = "doc_path",
                    text: str = "text") -> DataFrame:
    """``(key, lang, hits)``: the language whose profile weights sum highest.

    Every token occurrence adds the weight of each profile row with that word; ties go to
    the smallest code, no hit gives NULL, and ``hits`` counts the token occurrences found
    in the chosen profile.
    """
    # Decimals add up to the same total in any order, so ties are exact.
    prof = profiles.select("lang", "word", F.col("weight").cast("decimal(18,9)").alias("weight")).distinct()
    words = F.transform(F.regexp_extract_all(F.col(text), F.lit(WORD_PATTERN), 0),
                        lambda t: F.lower(t))
    tokens = element_rows(docs, [key], words, "word")
    if fits_broadcast(prof):
        hits = tokens.join(F.broadcast(prof), "word").withColumn("n", F.lit(1))
    else:
        per_word = tokens.groupBy(key, "word").agg(F.count("*").alias("n"))
        hits = per_word.join(prof, "word")
    per_lang = (hits.groupBy(key, "lang")
                .agg(F.sum(F.col("weight") * F.col("n")).alias("total"),
                     F.sum("n").alias("hits")))
    best = per_lang.groupBy(key).agg(
        F.min(F.struct((-F.col("total")).alias("neg_total"), F.col("lang"),
                       F.col("hits"))).alias("_best"))
    return (docs.select(key).join(best, key, "left")
            .select(key, F.col("_best.lang").alias("lang"),
                    F.coalesce(F.col("_best.hits"), F.lit(0)).cast("bigint").alias("hits")))


def language_agreement(docs: DataFrame, detected: DataFrame, key: str = "doc_path") -> DataFrame:
    """Documents per (stored, detected) language pair, NULLs grouped together."""
    return (docs.select(key, F.col("lang").alias("stored_lang"))
            .join(detected.select(key, F.col("lang").alias("detected_lang")), key)
            .groupBy("stored_lang", "detected_lang").agg(F.count("*").alias("n_docs")))
