"""Sentiment jobs: document scores, polarity, periods and the monthly index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.config import materialize, new_run_folder
from reportpulse.functions.dates import parse_created
from reportpulse.operators import estimates
from reportpulse.operators import index as idx
from reportpulse.operators import sentiment as sen
from reportpulse.operators.sentences import add_kept_sentences
from reportpulse.operators.tone import tone_associations
from reportpulse.plans.context import Corpus
from reportpulse.sources.outputs import (SCORE_COLUMNS, read_index_csv, read_scores,
                                         write_index_csv, write_scores)

FIRST_HALF_2016 = (dt.date(2016, 1, 1), dt.date(2016, 6, 30))


def with_scores(c: Corpus, manifest_rows: DataFrame, scores: DataFrame | None = None
                ) -> DataFrame:
    """Manifest rows with the measures of their document, NULL where it is missing.

    The texts of these rows are scored where they are read, on all cores, and only numbers
    are joined. ``scores`` replaces the plain lexicon scores by others of the same columns.
    """
    if scores is None:
        scores = sen.score_documents(c.texts_of(manifest_rows), c.rules, c.lexicon)
    return manifest_rows.join(scores, "doc_path", "left").select(*SCORE_COLUMNS)


def score_table(c: Corpus, scores: DataFrame | None = None, out_dir: str | None = None,
                name: str = "scores", start=None, end=None) -> DataFrame:
    """Score the reports, overwrite the score table (partitioned by month) and read it back.
    With a ``start`` or ``end``, only reports created between them are scored.

    Later steps (polarity, periods, the index, quantiles, topic selection) read the written
    table: each document is scored once, the lineage back to the text is cut, and filters
    on scores or months reach a Parquet scan instead of the text pipeline.
    """
    path = out_dir or new_run_folder(c.spark, name)
    reports = c.target_manifest(dated=True)
    if start is not None or end is not None:
        reports = sen.select_period(reports, start, end)
    write_scores(with_scores(c, reports, scores), path)
    return read_scores(c.spark, path)


def period_scores(c: Corpus, start=None, end=None, scores_dir: str | None = None) -> DataFrame:
    """Scores of the reports created between two bounds, both inclusive: from the score
    table saved under ``scores_dir``, or by scoring just these reports."""
    if scores_dir is None:
        return score_table(c, start=start, end=end)
    return sen.select_period(read_scores(c.spark, scores_dir), start, end)


def score_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score every dated Spanish report: mean sentence score, scored and kept sentences.

    The scores are written to ``out_dir`` (a fresh folder under the shared work root when
    not given), partitioned by month, and returned as read from there.
    """
    return score_table(Corpus(spark, folder), out_dir=out_dir)


def union_groups(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score the dated reports of every language, each language by itself, in one table.

    A NULL or empty language is one group. Within a group a document's row with the
    smallest source path, then created text, counts; a document listed under two languages
    appears in both. The table is written like that of ``score_reports``.
    """
    c = Corpus(spark, folder)
    rows = (c.manifest.where(parse_created("created").isNotNull())
            .groupBy(F.nullif("lang", F.lit("")).alias("lang"), "doc_path")
            .agg(F.min(F.struct("source_path", "created")).alias("row"))
            .select("lang", "doc_path", "row.source_path", parse_created("row.created").alias("created")))
    path = out_dir or new_run_folder(spark, "language-scores")
    write_scores(with_scores(c, rows), path)
    return read_scores(spark, path).select("lang", *[n for n in SCORE_COLUMNS if n != "lang"])


def stemmed_hits_of(c: Corpus) -> DataFrame:
    """Lexicon hits of the kept sentences of the dated Spanish reports, counted on stems."""
    kept = materialize(add_kept_sentences(c.texts_of(c.target_manifest(dated=True)), c.rules))
    return sen.stemmed_sentence_hits(kept, c.table("sentiment_words"))


def stemmed_scores_of(c: Corpus, out_dir: str | None = None) -> DataFrame:
    """Scores with tokens and lexicon both reduced to Spanish stems before matching,
    written to their own score table."""
    return score_table(c, sen.scores_of_sentences(stemmed_hits_of(c)), out_dir, "stemmed-scores")


def score_reports_stemmed(spark: SparkSession, folder: str, out_dir: str | None = None
                          ) -> DataFrame:
    """The report scores computed on Spanish stems (written like ``score_reports``)."""
    return stemmed_scores_of(Corpus(spark, folder), out_dir)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every stored document, whatever its language or date."""
    c = Corpus(spark, folder)
    return sen.score_documents(c.docs, c.rules, c.lexicon)


def of_reports(c: Corpus, rows: DataFrame) -> DataFrame:
    """The rows that belong to dated target-language reports."""
    return rows.join(c.target_manifest(dated=True).select("doc_path"), "doc_path", "left_semi")


def report_hits(c: Corpus) -> DataFrame:
    """Lexicon hits of every kept sentence of the dated target-language reports."""
    texts = c.texts_of(c.target_manifest(dated=True))
    return of_reports(c, sen.sentence_hits_table(texts, c.rules, c.lexicon))


def sentence_lexicon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative hits of every kept sentence of the dated Spanish reports."""
    return report_hits(Corpus(spark, folder))


def sentence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Relative-difference score of every kept sentence of the dated Spanish reports."""
    return sen.sentence_scores(sentence_lexicon_hits(spark, folder))


def with_polarity(scores: DataFrame) -> DataFrame:
    return scores.select("doc_path", "created", "score", sen.polarity("score").alias("polarity"))


def sentence_scores_stemmed(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and score of every kept sentence of the dated Spanish reports with tokens and
    lexicon reduced to Spanish stems, beside the exact-match hits, to show which sentences
    stemming turns from unscored to scored. Columns: ``doc_path, sent_idx, p, n, has_hits,
    score`` (stemmed) and ``p_exact, n_exact``."""
    c = Corpus(spark, folder)
    stemmed = sen.sentence_scores(of_reports(c, stemmed_hits_of(c)))
    exact = report_hits(c).select(
        "doc_path", "sent_idx", F.col("p").alias("p_exact"), F.col("n").alias("n_exact"))
    return stemmed.join(exact, ["doc_path", "sent_idx"]).select(
        "doc_path", "sent_idx", "p", "n", "has_hits", "score", "p_exact", "n_exact")


def document_polarity(spark: SparkSession, folder: str, scores_dir: str | None = None) -> DataFrame:
    """Each scored report labelled positive, negative or neutral, from the score table under
    ``scores_dir`` when one was saved before."""
    return with_polarity(period_scores(Corpus(spark, folder), scores_dir=scores_dir))


def documents_in_period(spark: SparkSession, folder: str, start=FIRST_HALF_2016[0],
                        end=FIRST_HALF_2016[1], scores_dir: str | None = None) -> DataFrame:
    """Scored reports created within a period, both end days included whole; scores saved
    before are taken from ``scores_dir``."""
    return with_polarity(period_scores(Corpus(spark, folder), start, end, scores_dir))


def period_polarity_documents(spark: SparkSession, folder: str, start=FIRST_HALF_2016[0],
                              end=FIRST_HALF_2016[1], polarity: str | None = "negative",
                              scores_dir: str | None = None) -> DataFrame:
    """The reports of one period and polarity: the document set of a topic run."""
    return sen.select_polarity(documents_in_period(spark, folder, start, end, scores_dir), polarity)


def index_series(scores: DataFrame, out_dir: str | None = None, name: str = "index"
                 ) -> DataFrame:
    """Write the gap-filled monthly index of a score table as one CSV with a header,
    ordered by month, and return it as read from that file."""
    path = out_dir or new_run_folder(scores.sparkSession, name)
    write_index_csv(idx.monthly_index(scores), path)
    return read_index_csv(scores.sparkSession, path)


def monthly_sentiment_index(spark: SparkSession, folder: str, out_dir: str | None = None
                            ) -> DataFrame:
    """The gap-filled monthly relative sentiment index (also written as CSV)."""
    return index_series(score_table(Corpus(spark, folder)), out_dir)


def monthly_index_between(spark: SparkSession, folder: str, start, end,
                          out_dir: str | None = None, scores_dir: str | None = None) -> DataFrame:
    """The monthly index of reports created between two bounds (both inclusive), from the
    scores saved under ``scores_dir`` or by scoring these reports."""
    return index_series(period_scores(Corpus(spark, folder), start, end, scores_dir), out_dir)


def monthly_index_2016(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly index for January to December 2016."""
    return monthly_index_between(spark, folder, "2016-01", "2016-12")


def monthly_index_stemmed(spark: SparkSession, folder: str, out_dir: str | None = None
                          ) -> DataFrame:
    """The monthly index computed from stemmed document scores."""
    return index_series(stemmed_scores_of(Corpus(spark, folder)), out_dir, "stemmed-index")


def firm_monthly_index(spark: SparkSession, folder: str, root: str = "/data/informes"
                       ) -> DataFrame:
    """The monthly sentiment index of each research firm (the first folder of a report's
    source path under ``root``), to compare how positive each firm's analysts were.

    Same measures and gap filling as the overall index, per firm between its own first and
    last month; reports whose source path is outside ``root`` have no firm and are left out.
    """
    scores = score_table(Corpus(spark, folder))
    return idx.group_monthly_index(scores.withColumn("firm", idx.firm_of("source_path", root)),
                                   "firm")


def monthly_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10/50/90th percentiles and mean of document scores per month."""
    return idx.monthly_score_quantiles(score_table(Corpus(spark, folder)))


def index_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How late reports revised the index: each month's document count and score after every
    month in which reports for it arrived.

    A report arrives when its source file was last modified, or when it was created if that
    is later or the file is not listed.
    """
    c = Corpus(spark, folder)
    files = c.listing.select(F.col("path").alias("source_path"),
                                           "modification_time")
    return idx.revisions(score_table(c).join(files, "source_path", "left"), "modification_time")


def index_confidence(spark: SparkSession, folder: str, scores_dir: str | None = None) -> DataFrame:
    """How far each month's index can be trusted: the range it could take by chance.

    Computed from the score table saved under ``scores_dir``; without one, the reports are
    scored and saved first.
    """
    return estimates.month_confidence(period_scores(Corpus(spark, folder), scores_dir=scores_dir))


def firm_adjusted_index(spark: SparkSession, folder: str, scores_dir: str | None = None) -> DataFrame:
    """The monthly index freed of who happened to publish: each month's tone without every
    research firm's usual optimism or pessimism."""
    scores = period_scores(Corpus(spark, folder), scores_dir=scores_dir)
    return estimates.firm_adjusted_months(scores, estimates.firm_of_document())


def lexicon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Words missing from the lexicon, with how strongly they keep company with its positive
    or negative words in the sentences of dated Spanish reports."""
    c = Corpus(spark, folder)
    kept = c.with_sentences(c.target_manifest(dated=True).select("doc_path"))
    terms = tone_associations(sen.add_sentence_hits(kept, c.lexicon))
    return terms.where(~F.col("term").isin([*c.lexicon.positive, *c.lexicon.negative]))


def lexicon_word_frequency_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each positive and negative word in dated Spanish reports, per month."""
    c = Corpus(spark, folder)
    kept = c.with_sentences(c.target_manifest(dated=True).select("doc_path", "created"))
    return idx.lexicon_word_frequency(kept, c.table("sentiment_words"))


def lexicon_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lexicon entries as written, with their listing counts."""
    return sen.lexicon_entries(Corpus(spark, folder).table("sentiment_words"))


def stemmed_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative entries stemmed and deduplicated per category."""
    return sen.stemmed_lexicon(Corpus(spark, folder).table("sentiment_words"))


def corpus_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """One row of counts: where documents drop out between manifest and scored reports.

    The clean manifest is joined to the store keys, to the documents with a Spanish row,
    whichever row the clean manifest keeps, and to the report scores, all keyed by
    ``doc_path``, and a single aggregation counts every stage.
    """
    c = Corpus(spark, folder)
    stored = c.docs.select("doc_path", F.lit(True).alias("_stored"))
    scored = (score_table(c)
              .select("doc_path", F.lit(True).alias("_dated"), "n_sentences", "score",
                      sen.polarity("score").alias("polarity")))
    spanish = c.target_manifest(dated=False).select("doc_path", F.lit(True).alias("_spanish"))
    rows = (c.clean_manifest().join(stored, "doc_path", "left").join(spanish, "doc_path", "left")
            .join(scored, "doc_path", "left"))
    dated = F.col("_dated").isNotNull()
    counts = rows.agg(
        F.count("*").alias("n_manifest"),
        F.count_if(F.col("_stored").isNull()).alias("n_missing"),
        F.count("_spanish").alias("n_spanish"),
        F.count_if(dated).alias("n_dated"),
        F.count_if(dated & F.col("n_sentences").isNotNull()).alias("n_kept"),
        F.count_if(dated & F.col("score").isNotNull()).alias("n_scored"),
        F.count_if(dated & (F.col("polarity") == "positive")).alias("n_positive"),
        F.count_if(dated & (F.col("polarity") == "negative")).alias("n_negative"),
        F.count_if(dated & (F.col("polarity") == "neutral")).alias("n_neutral"))
    return counts.select(*[F.col(n).cast("bigint") for n in counts.columns])
