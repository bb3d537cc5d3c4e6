"""The monthly relative sentiment index and related monthly views.

Months are UTC calendar months labelled by their last day. Grouping by month is a
shuffle of a few numbers per document after a map-side partial aggregate, and the
number of months is tiny, so a month holding a third of all documents costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportpulse.config import fits_broadcast
from reportpulse.functions.dates import utc_month_end
from reportpulse.operators.rows import element_rows
from reportpulse.sources.tables import NEGATIVE, POSITIVE


def monthly_aggregate(scores: DataFrame, created: str = "created") -> DataFrame:
    """Per month: documents (scored or not), sums of sentence counts, mean document score.

    The score is the unweighted mean of document means; sums are NULL when all are NULL.
    """
    return (scores.where(F.col(created).isNotNull())
            .withColumn("month", utc_month_end(created))
            .groupBy("month")
            .agg(F.count("*").alias("n_docs"),
                 F.sum("n_scored").cast("bigint").alias("n_scored"),
                 F.sum("n_sentences").cast("bigint").alias("n_sentences"),
                 F.avg("score").alias("score")))


def month_range(monthly: DataFrame, month: str = "month") -> DataFrame:
    """Every month end from the first to the last month present (nothing when empty)."""
    bounds = monthly.agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    starts = bounds.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                                F.expr("interval 1 month"))).alias("m"))
    return starts.select(F.last_day("m").alias(month))


def fill_months(monthly: DataFrame) -> DataFrame:
    """Add the empty months between the first and last one: ``n_docs`` 0, NULL elsewhere."""
    months = month_range(monthly)
    return (months.join(monthly, "month", "left")
            .select("month", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
                    "n_scored", "n_sentences", "score"))


def monthly_index(scores: DataFrame, created: str = "created") -> DataFrame:
    """The gap-filled monthly sentiment index of scored documents."""
    return fill_months(monthly_aggregate(scores, created))


def firm_of(path: str, root: str) -> Column:
    """The research firm of a source path: its first folder under the corpus ``root``."""
    prefix = root.rstrip("/") + "/"
    rel = F.when(F.col(path).startswith(prefix),
                 F.substring(F.col(path), len(prefix) + 1, 1 << 30))
    return F.nullif(F.regexp_extract(rel, r"^([^/]+)/", 1), F.lit(""))


def group_monthly_index(scores: DataFrame, group: str, created: str = "created") -> DataFrame:
    """The monthly index per group, each group's empty months filled between its own first
    and last month.

    Month sums are combined map-side per (group, month), so a group holding a third of all
    documents adds only its partial sums to the shuffle; the month range of each group is a
    short generated sequence (one row per month), joined back on (group, month).
    """
    monthly = (scores.where(F.col(created).isNotNull() & F.col(group).isNotNull())
               .withColumn("month", utc_month_end(created))
               .groupBy(group, "month")
               .agg(F.count("*").alias("n_docs"),
                    F.sum("n_scored").cast("bigint").alias("n_scored"),
                    F.sum("n_sentences").cast("bigint").alias("n_sentences"),
                    F.avg("score").alias("score")))
    bounds = monthly.groupBy(group).agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(group, F.explode(F.sequence(
        F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias("m"))
    months = months.select(group, F.last_day("m").alias("month"))
    return (months.join(monthly, [group, "month"], "left")
            .select(group, "month", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
                    "n_scored", "n_sentences", "score"))


def revisions(scores: DataFrame, arrived: str, created: str = "created") -> DataFrame:
    """``(month, as_of, n_new, n_docs, score)``: each month's documents and mean score as
    known at the end of every month ``as_of`` in which some of its documents arrived.

    Documents are summed per pair of months first; the running totals then go over those
    few rows.
    """
    known = Window.partitionBy("month").orderBy("as_of")
    return (scores.where(F.col(created).isNotNull())
            .groupBy(utc_month_end(created).alias("month"),
                     utc_month_end(F.greatest(arrived, created)).alias("as_of"))
            .agg(F.count("*").alias("n_new"), F.sum("score").alias("_sum"),
                 F.count("score").alias("_n"))
            .select("month", "as_of", "n_new", F.sum("n_new").over(known).alias("n_docs"),
                    (F.sum("_sum").over(known) / F.nullif(F.sum("_n").over(known), F.lit(0)))
                    .alias("score")))


def monthly_score_quantiles(scores: DataFrame, accuracy: int = 10_000,
                            created: str = "created") -> DataFrame:
    """Per month with a score: scored documents, approximate 10/50/90th percentiles, mean.

    ``percentile_approx`` keeps a bounded sketch per month and merges sketches across
    partitions, so a month of any size never gathers its scores in one place.
    """
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    return (scores.where(F.col("score").isNotNull() & F.col(created).isNotNull())
            .withColumn("month", utc_month_end(created))
            .groupBy("month")
            .agg(F.count("*").alias("n_scored_docs"), q.alias("_q"), F.avg("score").alias("mean"))
            .select("month", "n_scored_docs", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"), "mean"))


def lexicon_word_frequency(kept_docs: DataFrame, sentiment_words: DataFrame,
                           key: str = "doc_path", created: str = "created",
                           positive: str = POSITIVE, negative: str = NEGATIVE) -> DataFrame:
    """Occurrences of each lexicon word per month, with the documents holding it.

    Tokens are first counted per (document, word) on the map side; only lexicon words
    survive the semi-join (a broadcast when the lexicon passes the size check), so the
    shuffle carries a few rows per document.
    """
    words = (sentiment_words.where(F.col("category").isin(positive, negative))
             .select("category", "word").distinct())
    dated = kept_docs.where(F.col(created).isNotNull()).select(
        key, utc_month_end(created).alias("month"), "kept")
    sentences = element_rows(dated, [key, "month"], "kept", "s")
    toks = element_rows(sentences, [key, "month"], "s.tokens", "word")
    lexicon_words = words.select("word").distinct()
    if fits_broadcast(words):
        lexicon_words, words = F.broadcast(lexicon_words), F.broadcast(words)
    hits = toks.join(lexicon_words, "word", "left_semi")
    per_doc = hits.groupBy("month", key, "word").agg(F.count("*").alias("n"))
    per_month = per_doc.groupBy("month", "word").agg(F.sum("n").alias("n_occurrences"),
                                                     F.count("*").alias("n_docs"))
    return (per_month.join(words, "word")
            .select("month", "category", "word", F.col("n_occurrences").cast("bigint"),
                    F.col("n_docs").cast("bigint")))
