"""Abbreviations learned from the texts themselves.

A word ends a sentence by chance, and the next word then starts with a capital. After an
abbreviation the sentence goes on. Each word that carries a period is therefore tested: do
small letters, digits or marks follow it far more often than they follow the words that
mostly stand without a period? The test is a likelihood ratio as in Punkt [Kiss and Strunk
2006], so a few occurrences can suffice when they all agree, and a word that ends many
sentences, such as the last one of a disclaimer, doesn't pass however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.functions.text import clean_text
from reportpulse.operators.rows import element_rows

# Ratio that one word in a thousand reaches by chance.
MIN_RATIO = 10.83
_CAPITAL = r"^[^\p{L}\p{N}]*\p{Lu}"


def learn_abbreviations(docs: DataFrame, text: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """``(abbrev, n_period, n_plain)``: words, without their final period and in lower case,
    after which a period doesn't end the sentence, with how often they stand with and
    without one. A missing text has no words.

    Words are counted in the tasks that read them, and only counts are shuffled.
    """
    cleaned = docs.select(F.split(clean_text(text), " ").alias("_words"))
    following = F.transform("_words", lambda w, i: F.struct(
        F.lower(w).alias("word"), F.get("_words", i + 1).alias("next")))
    words = element_rows(cleaned, [], following, "pair").select("pair.*").where("word != ''")
    dotted = F.col("word").endswith(".")
    goes_on = dotted & F.col("next").isNotNull() & ~F.col("next").rlike(_CAPITAL)
    counts = (words.groupBy(F.regexp_replace("word", r"\.$", "").alias("abbrev"))
              .agg(F.count_if(dotted).alias("n_period"), F.count_if(~dotted).alias("n_plain"),
                   F.count_if(goes_on).alias("_on"))
              .where((F.col("n_period") > 0) & F.col("abbrev").rlike(r"\p{L}")))
    plain = F.col("n_plain") > F.col("n_period")
    usual = counts.agg(((F.sum(F.when(plain, F.col("_on"))) + 0.5)
                        / (F.sum(F.when(plain, F.col("n_period"))) + 1)).alias("usual")).first()["usual"]
    chance = F.lit(0.5 if usual is None else float(usual))
    share = F.col("_on") / F.col("n_period")

    def gain(count, own, usual):
        return F.when(count > 0, count * F.ln(own / usual)).otherwise(0.0)

    ratio = 2 * (gain(F.col("_on"), share, chance)
                 + gain(F.col("n_period") - F.col("_on"), 1 - share, 1 - chance))
    return counts.where((share > chance) & (ratio >= min_ratio)).select("abbrev", "n_period", "n_plain")
