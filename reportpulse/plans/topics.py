"""Topic jobs: vocabularies, bags of words, LDA fits and their summaries."""

from __future__ import annotations

import datetime as dt
import os
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reportpulse.config import materialize, new_run_folder, scratch_tables
from reportpulse.functions.dates import utc_day, utc_month_end
from reportpulse.operators import lda
from reportpulse.operators import topics as T
from reportpulse.operators import vocabulary as V
from reportpulse.operators.rows import count_rows, counted_lists
from reportpulse.operators.sentences import flatten_kept, ngram_array
from reportpulse.operators.sentiment import select_period, select_polarity, polarity
from reportpulse.plans import phrases as PH
from reportpulse.plans.context import Corpus
from reportpulse.plans.sentiment import FIRST_HALF_2016, score_table
from reportpulse.sources.outputs import read_table_or_empty

GRID_K = (5, 10, 20, 40)
VIEWS = ("phrase", "uni", "bi", "tri")
SINGLE_K = 10


def selected_reports(c: Corpus, start=None, end=None, polarity_value: str | None = None,
                     scores: DataFrame | None = None) -> DataFrame:
    """``doc_path`` of the dated reports of a period and polarity (all when unset).

    ``scores`` is a score table saved before, whose reports are then taken. Only a polarity
    needs scores; without one the manifest tells which reports to take.
    """
    if scores is None and polarity_value is None:
        reports = c.target_manifest(dated=True).select("doc_path", "created")
    else:
        scores = score_table(c, start=start, end=end) if scores is None else scores
        reports = scores.select("doc_path", "created", polarity("score").alias("polarity"))
    if start is not None or end is not None:
        reports = select_period(reports, start, end)
    if polarity_value is not None:
        reports = select_polarity(reports, polarity_value)
    return reports.select("doc_path")


def unigram_view(c: Corpus, selection: DataFrame) -> DataFrame:
    """``(doc_path, tokens)``: the document token lists of the selected reports."""
    return c.with_sentences(selection).select("doc_path", flatten_kept("kept").alias("tokens"))


def token_views(c: Corpus, selection: DataFrame, views=VIEWS,
                phrases: PH.PhraseModel | None = None) -> dict[str, DataFrame]:
    """The four token views of the selected reports (only those asked for are built).

    All come from one table of sentences, so each text is read once. The phrase view uses
    the model ``phrases``, or learns one from all target-language documents.
    """
    learn = phrases is None and "phrase" in views
    docs = PH.spanish_documents(c, None if learn else selection)
    chosen = docs.join(selection, "doc_path", "left_semi")
    uni = chosen.select("doc_path", flatten_kept("kept").alias("tokens"))
    out: dict[str, DataFrame] = {}
    if "uni" in views:
        out["uni"] = uni
    if "bi" in views:
        out["bi"] = uni.select("doc_path", ngram_array("tokens", 2).alias("tokens"))
    if "tri" in views:
        out["tri"] = uni.select("doc_path", ngram_array("tokens", 3).alias("tokens"))
    if "phrase" in views:
        model = PH.learn(c, docs).model if learn else phrases
        view = PH.phrase_view(c, model.rewrite(chosen))
        out["phrase"] = materialize(view.select("doc_path", "tokens"))
    return out


@dataclass
class TopicInputs:
    """A view's pruned vocabulary and bag of words, and the paths of all its documents."""

    vocabulary: DataFrame
    bow: DataFrame
    documents: DataFrame

    @staticmethod
    def build(doc_tokens: DataFrame) -> "TopicInputs":
        """From ``(doc_path, tokens)``, which is computed once."""
        bags = materialize(counted_lists(doc_tokens, "doc_path", "tokens", "term"))
        counts = count_rows(bags, "doc_path", "term")
        vocab = V.prune_vocabulary(V.document_frequency(counts))
        return TopicInputs(vocab, V.known_counts(counts, vocab), bags.select("doc_path"))

    def save(self, path: str) -> None:
        """Vocabulary and counts saved together."""
        self.vocabulary.write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
        self.bow.write.mode("overwrite").parquet(os.path.join(path, "bow"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
        """``(vocabulary, bag of words)`` as saved by ``save``."""
        vocab = spark.read.schema("term_id int, term string, doc_freq bigint").parquet(
            os.path.join(path, "vocabulary"))
        bow = spark.read.schema("doc_path string, term_id int, n bigint").parquet(
            os.path.join(path, "bow"))
        return vocab, bow


MODEL = ["view", "k"]


@dataclass
class SavedRun:
    """The topic models saved under one folder, to be summarised without fitting again.

    ``<path>/<view>`` holds a view's vocabulary and counts, ``<path>/models/view=<view>/k=<k>``
    the term weights of a model and ``<path>/mixtures/view=<view>/k=<k>`` the topic shares of
    its documents. A view without vocabulary has no models.
    """

    spark: SparkSession
    path: str

    def models(self) -> DataFrame:
        """``(view, k, term_id, term, weights)``, a term's probability in every topic."""
        return read_table_or_empty(self.spark, f"{self.path}/models",
                                   "term_id int, term string, weights array<double>, view string, k int")

    def phi(self) -> DataFrame:
        """``(view, k, topic, term, weight)``."""
        return T.topic_terms(self.models(), MODEL)

    def theta(self) -> DataFrame:
        """``(view, k, doc_path, topic, theta, doc_len)``."""
        return T.document_topics(read_table_or_empty(
            self.spark, f"{self.path}/mixtures",
            "doc_path string, doc_len bigint, theta array<double>, view string, k int"), MODEL)

    def held_terms(self, terms: DataFrame) -> DataFrame:
        """``(view, doc_path, term)``: which of a few ``terms(view, term)`` each document holds.
        Only their rows of the vocabularies are sent to the counts."""
        views = []
        for view in VIEWS:
            with suppress(AnalysisException):
                vocab, bow = TopicInputs.load(self.spark, os.path.join(self.path, view))
                wanted = vocab.join(F.broadcast(terms.where(F.col("view") == view)), "term", "left_semi")
                views.append(bow.join(F.broadcast(wanted), "term_id").select(F.lit(view).alias("view"), "doc_path", "term"))
        return reduce(DataFrame.unionByName, views)

    def fit(self, view: str, inputs: TopicInputs, ks: tuple[int, ...], seed: int = lda.SEED) -> None:
        """Fit and save one model per number of topics over one view."""
        self.fit_views({view: inputs}, ks, seed)

    def fit_views(self, views: dict[str, TopicInputs], ks: tuple[int, ...], seed: int = lda.SEED) -> None:
        """Fit and save one model per view and number of topics, all in the same passes."""
        def dealt(view: str) -> tuple[lda.DocumentBlocks, DataFrame]:
            views[view].save(os.path.join(self.path, view))
            vocabulary, bow = TopicInputs.load(self.spark, os.path.join(self.path, view))
            return lda.DocumentBlocks.build(bow), vocabulary

        def save(view: str, blocks: lda.DocumentBlocks, weights: DataFrame, documents: DataFrame) -> None:
            (_by_model(weights.select("term_id", "term", "weights"), "weights", ks).write.mode("overwrite").partitionBy("k")
             .parquet(f"{self.path}/models/view={view}"))
            save_mixtures(blocks, weights, documents, ks, f"{self.path}/mixtures/view={view}")

        inputs = {view: dealt(view) for view in views}
        known = {view: found for view, found in inputs.items() if not found[1].isEmpty()}
        with scratch_tables(self.spark, "topic-fit") as stored:
            fitted_views = lda.fit_topics(list(known.values()), ks, stored, seed) if known else []
            models = dict(zip(known, fitted_views))
            for view, (blocks, vocabulary) in inputs.items():
                if view in models:
                    save(view, blocks, stored(models[view]), views[view].documents)
                else:
                    save(view, blocks, vocabulary.withColumn("weights", F.array(F.lit(0.0))), views[view].documents.limit(0))


def _by_model(df: DataFrame, column: str, ks: tuple[int, ...]) -> DataFrame:
    """One row per model, with its own part of an array that holds model after model."""
    starts = accumulate(ks, initial=1)
    parts = F.array(*[F.struct(F.lit(k).alias("k"), F.slice(column, start, k).alias(column))
                      for start, k in zip(starts, ks)])
    rest = [c for c in df.columns if c != column]
    return df.select(*rest, F.explode(parts).alias("model")).select(*rest, "model.*")


def save_mixtures(blocks: lda.DocumentBlocks, weights: DataFrame, documents: DataFrame,
                  ks: tuple[int, ...], path: str) -> None:
    """Infer and save the topic shares of all ``documents``; one without a known word has
    ``doc_len`` 0 and equal shares."""
    mixtures = lda.topic_mixtures(blocks, weights, ks).withColumnRenamed("doc", "doc_path")
    even = F.array(*[F.lit(1.0 / k) for k in ks for _ in range(k)])
    rows = documents.join(mixtures, "doc_path", "left").select(
        "doc_path", F.coalesce("doc_len", F.lit(0)).alias("doc_len"), F.coalesce("theta", even).alias("theta"))
    _by_model(rows, "theta", ks).write.mode("overwrite").partitionBy("k").parquet(path)


def grid(c: Corpus, selection: DataFrame, path: str, ks=GRID_K, views=VIEWS, seed: int = lda.SEED,
         phrases: PH.PhraseModel | None = None) -> SavedRun:
    """Fit and save the models of every view and k over the selected reports.

    All models are fitted in the same passes over the documents.
    """
    run = SavedRun(c.spark, path)
    run.fit_views({view: TopicInputs.build(tokens) for view, tokens in token_views(c, selection, views, phrases).items()},
            tuple(ks), seed)
    return run


def topic_run_folder(base: str, start, end, polarity_value: str | None) -> str:
    """The folder of one topic run, named by its period and polarity."""
    return os.path.join(base, f"{start or 'start'}_{end or 'end'}_{polarity_value or 'all'}")


def saved_topic_run(spark: SparkSession, folder: str, start=None, end=None,
                    polarity_value: str | None = None, out_dir: str | None = None,
                    ks=GRID_K, views=VIEWS, scores: DataFrame | None = None,
                    phrases: PH.PhraseModel | None = None) -> SavedRun:
    """The topic models of one period and polarity, every view and k, from a score table
    and phrase model saved before or, by default, made anew.

    They are saved under ``<out_dir>/<start>_<end>_<polarity>`` (``out_dir`` defaults to a
    fresh folder under the shared work root).
    """
    c = Corpus(spark, folder)
    sel = materialize(selected_reports(c, start, end, polarity_value, scores))
    base = out_dir or new_run_folder(spark, "topics")
    return grid(c, sel, topic_run_folder(base, start, end, polarity_value), ks, views, phrases=phrases)


def topic_run(spark: SparkSession, folder: str, *args, **kwargs) -> DataFrame:
    """``(view, k, topic, term, weight)`` of a topic run (see ``saved_topic_run``)."""
    return saved_topic_run(spark, folder, *args, **kwargs).phi()


def fit_topic_grid(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Sixteen topic models (four views, k of 5, 10, 20, 40) over all scored reports."""
    return topic_run(spark, folder, out_dir=out_dir)


def _run(spark: SparkSession, folder: str, out_dir: str | None, run_dir: str | None) -> SavedRun:
    """The run saved under ``run_dir``, or a new one over all scored reports."""
    return SavedRun(spark, run_dir) if run_dir else saved_topic_run(spark, folder, out_dir=out_dir)


def topic_grid_relevant_terms(spark: SparkSession, folder: str, out_dir: str | None = None,
                              run_dir: str | None = None) -> DataFrame:
    """The 30 most relevant terms (weight 0.6) of every topic of the sixteen grid models
    over all scored reports: what each model says the reports talk about, as a topic
    browser shows it model by model. Columns ``view, k, topic, rank, term, relevance,
    weight``. A run saved before is summarised from ``run_dir``."""
    run = _run(spark, folder, out_dir, run_dir)
    return T.relevant_terms(run.models(), run.theta(), by=MODEL)


def topic_map(spark: SparkSession, folder: str, out_dir: str | None = None,
              run_dir: str | None = None) -> DataFrame:
    """The topics of every model of a saved run on a plane, near each other when they use
    similar words, with their share of the tokens."""
    run = _run(spark, folder, out_dir, run_dir)
    return T.topic_map(run.models(), run.theta(), MODEL)


def compare_topic_models(spark: SparkSession, folder: str, out_dir: str | None = None,
                         run_dir: str | None = None) -> DataFrame:
    """Which number of topics reads best: the ten top terms of every topic of a saved run,
    how well they belong together, and each model's mean and rank within its view."""
    run = _run(spark, folder, out_dir, run_dir)
    return T.topic_coherence(run.phi(), run.held_terms, MODEL)


def negative_topics_first_half_2016(spark: SparkSession, folder: str,
                                    out_dir: str | None = None) -> DataFrame:
    """The sixteen-model topic run of the negative reports of January to June 2016."""
    return topic_run(spark, folder, FIRST_HALF_2016[0], FIRST_HALF_2016[1], "negative",
                     out_dir)


def topic_runs_by_polarity(spark: SparkSession, folder: str, out_dir: str | None = None
                           ) -> DataFrame:
    """What positive and what negative reports talk about: a run of sixteen models each.

    The score table and the phrase model are saved under ``out_dir`` first and loaded by
    both runs, which neither score a report nor learn a phrase again.
    """
    c = Corpus(spark, folder)
    base = out_dir or new_run_folder(spark, "topics-by-polarity")
    docs = PH.spanish_documents(c)
    scores = score_table(c, PH.sentence_scores(c, docs), out_dir=f"{base}/scores")
    PH.learn(c, docs).model.save(f"{base}/phrase-model")
    phrases = PH.PhraseModel.load(spark, f"{base}/phrase-model")
    positive, negative = (
        topic_run(spark, folder, polarity_value=value, out_dir=base, scores=scores,
                  phrases=phrases).select(F.lit(value).alias("polarity"), "*")
        for value in ("positive", "negative"))
    return positive.unionByName(negative)


SUMMARY_SCHEMA = ("view string, k int, kind string, topic int, topic_b int, rank int, term string, "
                  "n_tokens double, value double")


def topic_grid_summaries(spark: SparkSession, folder: str, out_dir: str | None = None,
                         run_dir: str | None = None) -> DataFrame:
    """Topic shares, salient terms and topic distances of the sixteen grid models, as a
    topic browser shows them (rows as in ``operators.topics.model_summary``), saved by view
    and k and returned as read back. A run saved before is summarised from ``run_dir``."""
    base = out_dir or new_run_folder(spark, "topics")
    run = _run(spark, folder, base, run_dir)
    path = f"{base}/summaries"
    (T.model_summary(run.models(), run.theta(), MODEL)
     .write.mode("overwrite").partitionBy("view", "k").parquet(path))
    columns = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]
    return read_table_or_empty(spark, path, SUMMARY_SCHEMA).select(*columns)


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram terms of the scored reports with document and total frequency."""
    c = Corpus(spark, folder)
    return V.term_document_frequency(unigram_view(c, selected_reports(c)))


def topic_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The pruned, densely numbered unigram vocabulary of the scored reports."""
    c = Corpus(spark, folder)
    return V.prune_vocabulary(V.term_document_frequency(unigram_view(c, selected_reports(c))))


def bag_of_words(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Sparse unigram counts per scored report over the pruned vocabulary, saved together
    with the vocabulary under ``out_dir`` and returned as read back from there."""
    c = Corpus(spark, folder)
    tokens = materialize(unigram_view(c, selected_reports(c)))
    vocab = V.prune_vocabulary(V.term_document_frequency(tokens))
    inputs = TopicInputs(vocab, V.bag_of_words(tokens, vocab), tokens.limit(0))
    path = out_dir or new_run_folder(spark, "bag-of-words")
    inputs.save(path)
    return TopicInputs.load(spark, path)[1]


def fitted(spark: SparkSession, folder: str, model_dir: str | None = None, k: int = SINGLE_K,
           out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(model, theta)`` of the unigram model saved under ``model_dir``; without one, a model
    is fitted to all scored reports and saved under ``out_dir`` (a fresh folder by default)."""
    path = model_dir or out_dir or new_run_folder(spark, "topic-model")
    run = SavedRun(spark, path)
    if model_dir is None:
        c = Corpus(spark, folder)
        run.fit("uni", TopicInputs.build(unigram_view(c, materialize(selected_reports(c)))), (k,))
    return run.models().select("term", "weights"), run.theta().drop(*MODEL)


def fit_topics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Term distribution of each topic of a ten-topic unigram model, saved under ``out_dir``."""
    return T.topic_terms(fitted(spark, folder, out_dir=out_dir)[0])


def document_topics(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Topic mixture of every scored report under the ten-topic model. Like the summaries
    below, it reads the model saved under ``model_dir`` if one is given."""
    return fitted(spark, folder, model_dir)[1]


def topic_prevalence(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Token share of each topic, ranked."""
    return T.topic_prevalence(fitted(spark, folder, model_dir)[1])


def relevant_terms(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """The 30 most relevant terms of each topic at weight 0.6."""
    return T.relevant_terms(*fitted(spark, folder, model_dir))


def salient_terms(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """The 30 most salient terms of the model."""
    return T.salient_terms(*fitted(spark, folder, model_dir))


def term_topic_share(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """How each term's expected frequency divides among the topics."""
    return T.term_topic_share(*fitted(spark, folder, model_dir))


def topic_distances(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Jensen-Shannon divergence of every pair of topics."""
    return T.topic_distances(fitted(spark, folder, model_dir)[0])


def topic_sentiment_by_month(spark: SparkSession, folder: str, model_dir: str | None = None
                             ) -> DataFrame:
    """What reports talk about over time, and in what tone: each topic's monthly share of
    the tokens and its mean document score, weighted by the document's tokens on it."""
    return T.topic_sentiment(fitted(spark, folder, model_dir)[1], score_table(Corpus(spark, folder)),
                             utc_month_end("created"))


def new_report_topics(spark: SparkSession, folder: str, first_day: dt.date = dt.date(2017, 1, 1),
                      k: int = SINGLE_K, out_dir: str | None = None) -> DataFrame:
    """Topic mixtures of the reports created from ``first_day`` (UTC) on, under a model of
    the earlier ones.

    Vocabulary and model are saved under ``out_dir``, loaded, and applied as they are. A
    report without a known term has ``doc_len`` 0 and no meaningful mixture.
    """
    c = Corpus(spark, folder)
    dated = c.target_manifest(dated=True).select(
        "doc_path", (utc_day("created") >= F.lit(first_day)).alias("later"))
    tokens = materialize(c.with_sentences(dated).select(
        "doc_path", "later", flatten_kept("kept").alias("tokens")))
    earlier, later = (tokens.where(F.col("later") == new).drop("later") for new in (False, True))
    run = SavedRun(spark, out_dir or new_run_folder(spark, "topic-model"))
    run.fit("uni", TopicInputs.build(earlier), (k,))
    model = run.models()
    blocks = lda.DocumentBlocks.build(V.bag_of_words(later, model))
    path = f"{run.path}/new-mixtures"
    save_mixtures(blocks, model, later.select("doc_path"), (k,), path)
    rows = spark.read.schema("doc_path string, doc_len bigint, theta array<double>").parquet(path)
    return T.document_topics(rows)
