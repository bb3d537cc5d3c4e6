"""Phrase jobs: two stacked collocation levels learned from the Spanish documents."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.config import TokenProfile, materialize, new_run_folder
from reportpulse.operators import phrases as P
from reportpulse.operators.ranking import top_k
from reportpulse.operators.rows import element_rows, struct_rows
from reportpulse.operators.sentiment import (add_sentence_hits, document_measures, polarity,
                                             sentence_score)
from reportpulse.operators.tone import phrase_tone
from reportpulse.plans.context import Corpus
from reportpulse.plans.sentiment import score_table

TOP_PHRASES = 20
PHRASE_TABLE_SCHEMA = ("a string, b string, n_ab bigint, n_a bigint, n_b bigint, score double, "
                       "level int")


def spanish_documents(c: Corpus, selection: DataFrame | None = None) -> DataFrame:
    """Kept sentences (with ``parts``) of every target-language manifest document, dated
    or not, or of a ``selection``, computed once for the several passes that follow."""
    if selection is None:
        selection = c.target_manifest(dated=False)
    return materialize(P.with_parts(c.with_sentences(selection.select("doc_path"))))


def sentence_scores(c: Corpus, docs: DataFrame) -> DataFrame:
    """Document scores from the kept sentences of ``spanish_documents``, without splitting
    their texts again."""
    return add_sentence_hits(docs, c.lexicon).select("doc_path", *document_measures("hits"))


@dataclass
class PhraseModel:
    """Both collocation levels with the token profile they were learned under."""

    level1: DataFrame
    level2: DataFrame
    profile: TokenProfile

    def table(self) -> DataFrame:
        """``(level, a, b, n_ab, score)`` rows of both levels."""
        cols = ["a", "b", "n_ab", "score"]
        return (self.level1.select(F.lit(1).alias("level"), *cols)
                .unionByName(self.level2.select(F.lit(2).alias("level"), *cols)))

    def save(self, path: str) -> None:
        """Write both levels (partitioned by level) and the profile beside them."""
        full = self.level1.select(F.lit(1).alias("level"), "*").unionByName(
            self.level2.select(F.lit(2).alias("level"), "*"))
        full.write.mode("overwrite").partitionBy("level").parquet(os.path.join(path, "phrases"))
        spark = self.level1.sparkSession
        spark.createDataFrame([(self.profile.to_json(),)], "profile string").coalesce(1) \
            .write.mode("overwrite").json(os.path.join(path, "profile"))

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the phrases of both levels joined."""
        return P.merge_phrases(P.merge_phrases(docs, self.level1), self.level2)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PhraseModel":
        full = spark.read.schema(PHRASE_TABLE_SCHEMA).parquet(os.path.join(path, "phrases"))
        profile = TokenProfile.from_json(
            spark.read.json(os.path.join(path, "profile")).first()["profile"])
        cols = ["a", "b", "n_ab", "n_a", "n_b", "score"]
        return PhraseModel(full.where(F.col("level") == 1).select(*cols),
                           full.where(F.col("level") == 2).select(*cols), profile)


@dataclass
class PhraseRun:
    """A learned model and the documents rewritten by each level."""

    model: PhraseModel
    merged1: DataFrame
    merged2: DataFrame


def learn(c: Corpus, docs: DataFrame | None = None) -> PhraseRun:
    """Learn level 1, rewrite with it, learn level 2 on the rewritten sentences, rewrite."""
    docs = docs if docs is not None else spanish_documents(c)
    level1 = materialize(P.learn_level(docs))
    merged1 = materialize(P.merge_phrases(docs, level1))
    level2 = materialize(P.learn_level(merged1))
    merged2 = P.merge_phrases(merged1, level2)
    return PhraseRun(PhraseModel(level1, level2, c.profile), merged1, merged2)


def collocation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token and joined-pair counts over the Spanish sentences."""
    return P.key_counts(spanish_documents(Corpus(spark, folder)))


def level1_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """First-level phrases that pass the collocation threshold."""
    return P.learn_level(spanish_documents(Corpus(spark, folder)))


def learn_phrases(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Accepted phrases of both levels.

    The model (both levels and the token profile they were learned under) is saved to
    ``out_dir`` (a fresh folder under the shared work root by default) and the phrases are
    returned from the reloaded model.
    """
    path = out_dir or new_run_folder(spark, "phrases")
    learn(Corpus(spark, folder)).model.save(path)
    return PhraseModel.load(spark, path).table()


def _sentence_rows(docs: DataFrame) -> DataFrame:
    return struct_rows(docs, ["doc_path"], "kept")


def merge_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Every Spanish sentence rewritten with the first-level phrases."""
    c = Corpus(spark, folder)
    docs = spanish_documents(c)
    merged = P.merge_phrases(docs, P.learn_level(docs))
    return _sentence_rows(merged).select("doc_path", "sent_idx", "tokens", "n_merges")


def phrased_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every Spanish sentence rewritten with both levels, as one space-joined string."""
    run = learn(Corpus(spark, folder))
    return _sentence_rows(run.merged2).select(
        "doc_path", "sent_idx", F.array_join("tokens", " ").alias("text"))


def phrase_view(c: Corpus, merged2: DataFrame) -> DataFrame:
    """``(doc_path, tokens, parts)``: merged sentences filtered and gated again, then
    concatenated; a document without a kept sentence gets empty arrays."""
    p = c.profile
    again = P.refilter(merged2, list(c.rules.stopwords), p.min_token_len, p.min_tokens,
                       p.alphabetic)
    empty = F.array().cast("array<string>")
    return again.select(
        "doc_path",
        F.coalesce(F.flatten(F.transform("kept", lambda s: s["tokens"])), empty).alias("tokens"),
        F.coalesce(F.flatten(F.transform("kept", lambda s: s["parts"])),
                   F.array().cast("array<int>")).alias("parts"))


def phrased_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The phrase view of every Spanish document."""
    c = Corpus(spark, folder)
    return phrase_view(c, learn(c).merged2).select("doc_path", "tokens")


def top_phrases_by_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent learned phrases of positive and of negative reports."""
    c = Corpus(spark, folder)
    docs = spanish_documents(c)
    view = phrase_view(c, learn(c, docs).merged2)
    labelled = (score_table(c, sentence_scores(c, docs)).select("doc_path", polarity("score").alias("polarity"))
                .where(F.col("polarity").isin("positive", "negative")))
    occ = (element_rows(view.join(labelled, "doc_path"), ["doc_path", "polarity"],
                        F.arrays_zip("tokens", "parts"), "z")
           .where(F.col("z.parts") >= 2)
           .select("doc_path", "polarity", F.col("z.tokens").alias("phrase")))
    per_doc = occ.groupBy("polarity", "phrase", "doc_path").agg(F.count("*").alias("n"))
    counts = per_doc.groupBy("polarity", "phrase").agg(
        F.sum("n").cast("bigint").alias("n_occurrences"), F.count("*").alias("n_docs"))
    order: list[Column] = [F.desc("n_occurrences"), F.asc("phrase")]
    return top_k(counts, ["polarity"], order, TOP_PHRASES, ["phrase"]).select(
        "polarity", F.col("rank").cast("int"), "phrase", "n_occurrences", "n_docs")


def phrase_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """In what tone reports speak of each subject: the mean score of the sentences that hold
    each learned phrase, over the dated Spanish reports.

    Sentences are scored before merging and carry their scores through both phrase levels.
    """
    c = Corpus(spark, folder)
    docs = add_sentence_hits(spanish_documents(c), c.lexicon)
    tones = F.transform("hits", lambda s: sentence_score(s["p"], s["n"]))
    merged = learn(c, docs.withColumn("tones", tones).drop("hits")).merged2
    dated = c.target_manifest(dated=True).select("doc_path")
    return phrase_tone(merged.join(dated, "doc_path", "left_semi"))
