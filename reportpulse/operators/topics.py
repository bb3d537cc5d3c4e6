"""Summaries of fitted topic models.

They follow LDAvis [Sievert and Shirley 2014] and Termite [Chuang, Manning and Heer 2012] and
take plain tables: ``phi(topic, term, weight)``, the probability of every term in every
topic, or the same as saved, ``phi(term, weights)``, which moves no term; and ``theta(doc_path, topic, theta, doc_len)``, the share of every topic in every
document and the document's known words. ``by`` names columns that tell several models apart,
which are then all summarised by one job.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportpulse.config import materialize
from reportpulse.operators.ranking import top_k

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RELEVANCE_LAMBDA = 0.6
TOP_TERMS = 30
READ_TERMS = 10


def topic_terms(models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, topic, term, weight)`` of saved models ``(*by, term, weights)``."""
    return models.select(*by, "term", F.posexplode("weights").alias("topic", "weight")).select(
        *by, "topic", "term", "weight")


def document_topics(mixtures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, doc_path, topic, theta, doc_len)`` of saved mixtures ``(*by, doc_path,
    doc_len, theta)``."""
    return mixtures.select(*by, "doc_path", "doc_len", F.posexplode("theta").alias("topic", "theta")).select(
        *by, "doc_path", "topic", "theta", "doc_len")


def topic_sizes(theta: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, topic, n_tokens, share)``: N_k = sum over documents of theta * doc_len, and its
    part of all the model's tokens. One row per topic."""
    sizes = theta.groupBy(*by, "topic").agg(F.sum(F.col("theta") * F.col("doc_len")).alias("n_tokens"))
    return sizes.withColumn("share", F.col("n_tokens") / F.sum("n_tokens").over(Window.partitionBy(*by)))


def topic_prevalence(theta: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, topic, n_tokens, share, rank)``: token share per topic, ranked."""
    return topic_sizes(theta, by).withColumn("rank", F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc("share"), F.asc("topic"))).cast("int"))


def term_weights(phi: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term, weights)``: a term's probability in every topic, in one row."""
    if "weights" in phi.columns:
        return phi.select(*by, "term", "weights")
    return phi.groupBy(*by, "term").agg(
        F.array_sort(F.collect_list(F.struct("topic", "weight")))["weight"].alias("weights"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def term_frequencies(phi: DataFrame, theta: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term, weights, sizes, p_w)``: ``term_weights`` with the ``n_tokens`` and ``share``
    of every topic and the term's probability in the whole model, the sum over topics of
    phi * share. Topics, a few rows, are broadcast."""
    sizes = topic_sizes(theta, by).groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("topic", "n_tokens", "share"))).alias("sizes"))
    terms = term_weights(phi, by)
    joined = terms.join(F.broadcast(sizes), list(by)) if by else terms.crossJoin(F.broadcast(sizes))
    return joined.withColumn("p_w", _total(F.zip_with("weights", "sizes", lambda w, s: w * s["share"])))


def relevant_terms(phi: DataFrame, theta: DataFrame, lam: float = RELEVANCE_LAMBDA,
                   top: int = TOP_TERMS, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, topic, rank, term, relevance, weight)``: the ``top`` terms of each topic by
    relevance = lam * ln(phi) + (1 - lam) * ln(phi / p_w)."""
    scored = term_frequencies(phi, theta, by).select(
        *by, "term", "p_w", F.posexplode("weights").alias("topic", "weight")).withColumn(
        "relevance", F.lit(lam) * F.ln("weight") + F.lit(1.0 - lam) * F.ln(F.col("weight") / F.col("p_w")))
    ranked = top_k(scored, [*by, "topic"], [F.desc_nulls_last("relevance"), F.asc("term")], top, ["term"])
    return ranked.select(*by, "topic", F.col("rank").cast("int"), "term", "relevance", "weight")


def salient_terms(phi: DataFrame, theta: DataFrame, top: int = TOP_TERMS, by: Sequence[str] = ()
                  ) -> DataFrame:
    """``(*by, rank, term, saliency, p_w)``: the ``top`` terms by
    saliency = p_w * sum_k q_kw ln(q_kw / P(k)), with q_kw = phi_kw / sum_j phi_jw."""
    terms = term_frequencies(phi, theta, by).withColumn("total", _total(F.col("weights")))
    q = terms.withColumn("q", F.transform("weights", lambda w: w / F.col("total")))
    known = F.zip_with("q", "sizes", lambda q, s: F.when(q > 0, q * F.ln(q / s["share"])).otherwise(0.0))
    sal = q.select(*by, "term", "p_w", (F.col("p_w") * _total(known)).alias("saliency"))
    ranked = top_k(sal, list(by), [F.desc("saliency"), F.asc("term")], top, ["term"])
    return ranked.select(*by, F.col("rank").cast("int"), "term", "saliency", "p_w")


def term_topic_share(phi: DataFrame, theta: DataFrame) -> DataFrame:
    """``(term, topic, freq, share)``: how each term's expected frequency divides."""
    freq = F.zip_with("weights", "sizes", lambda w, s: w * s["n_tokens"])
    terms = term_frequencies(phi, theta).select("term", freq.alias("freq"))
    return terms.select("term", _total(F.col("freq")).alias("total"), F.posexplode("freq").alias("topic", "freq")).select(
        "term", "topic", "freq", (F.col("freq") / F.col("total")).alias("share"))


def _divergences(weights: np.ndarray) -> np.ndarray:
    """What the terms of ``weights``, one per row, add to the Jensen-Shannon divergence of
    every two topics, its columns: a square matrix, filled above the diagonal."""
    out = np.zeros((weights.shape[1],) * 2)
    for a in range(weights.shape[1] - 1):
        p, q = weights[:, a, None], weights[:, a + 1:]
        middle = (p + q) / 2
        # A weight of 0 adds nothing; the 1 only keeps its logarithm finite.
        out[a, a + 1:] = sum((x * np.log(np.where(x > 0, x, 1) / np.where(x > 0, middle, 1))).sum(axis=0)
                             for x in (p, q)) / 2
    return out


def topic_distances(phi: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, topic_a, topic_b, js)``: Jensen-Shannon divergence for every topic pair a < b.

    Each task adds up the parts of its own terms and returns one row per model and pair.
    """
    terms = term_weights(phi, by)
    types = {c: terms.schema[c].dataType.simpleString() for c in by}
    whole = {c: "int32" for c in ["topic_a", "topic_b", *(c for c in by if types[c] == "int")]}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray | float] = defaultdict(float)
        for batch in batches:
            models = batch.select(list(by)).to_pandas().groupby(list(by)).indices if by else {
                (): np.arange(batch.num_rows)}
            for model, rows in models.items():
                if len(rows):
                    lists = batch.column("weights").take(pa.array(rows))
                    sums[model if isinstance(model, tuple) else (model,)] += _divergences(
                        lists.flatten().to_numpy().reshape(len(rows), -1))
        found = [(*model, a, b, total[a, b]) for model, total in sums.items()
                 for a, b in zip(*np.triu_indices(len(total), 1))]
        if found:
            pairs = pd.DataFrame(found, columns=[*by, "topic_a", "topic_b", "js"]).astype(whole)
            yield pa.RecordBatch.from_pandas(pairs, preserve_index=False)

    parts = terms.select(*by, "weights").mapInArrow(
        add_up, "".join(f"{c} {t}, " for c, t in types.items()) + "topic_a int, topic_b int, js double")
    return parts.groupBy(*by, "topic_a", "topic_b").agg(F.sum("js").alias("js"))


def model_summary(phi: DataFrame, theta: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, kind, topic, topic_b, rank, term, n_tokens, value)``: the summaries of a model.

    Kind ``topic`` holds each topic's tokens and share of them, ``term`` the most salient
    terms and ``pair`` the distance of two topics; columns a kind lacks are NULL.
    """
    kinds = [
        topic_prevalence(theta, by).select(*by, F.lit("topic").alias("kind"), "topic", "rank", "n_tokens",
                                           F.col("share").alias("value")),
        salient_terms(phi, theta, by=by).select(*by, F.lit("term").alias("kind"), "rank", "term",
                                                F.col("saliency").alias("value")),
        topic_distances(phi, by).select(*by, F.lit("pair").alias("kind"), F.col("topic_a").alias("topic"),
                                        "topic_b", F.col("js").alias("value")),
    ]
    rows = kinds[0].unionByName(kinds[1], True).unionByName(kinds[2], True)
    return rows.select(*by, "kind", "topic", "topic_b", "rank", "term", "n_tokens", "value")


def scale_distances(distances: np.ndarray) -> np.ndarray:
    """Two coordinates per point from a square matrix of distances, by classical
    multidimensional scaling. An axis whose eigenvalue isn't positive is 0 throughout."""
    centred = np.eye(len(distances)) - 1 / len(distances)
    values, vectors = np.linalg.eigh(centred @ (-distances ** 2 / 2) @ centred)
    # Below this an eigenvalue is rounding noise of a zero.
    noise = 1e-12 * max(1.0, abs(values).max())
    places = np.zeros((len(distances), 2))
    for axis in range(min(2, len(distances))):
        value, vector = values[-1 - axis], vectors[:, -1 - axis]
        if value > noise:
            places[:, axis] = vector * np.sqrt(value)
    return places


def topic_map(phi: DataFrame, theta: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, topic, x, y, share)``: the topics of each model on a plane, as far apart as
    their distances allow. A task gets the distances of one model, k values per topic."""
    pairs = topic_distances(phi, by)
    both = pairs.unionByName(pairs.select(*by, F.col("topic_b").alias("topic_a"),
                                          F.col("topic_a").alias("topic_b"), "js"))
    apart = both.groupBy(*by, F.col("topic_a").alias("topic")).agg(
        F.array_sort(F.collect_list(F.struct("topic_b", "js")))["js"].alias("apart"))
    topics = topic_sizes(theta, by).join(apart, [*by, "topic"], "left").select(*by, "topic", "share", "apart")

    def place(models: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
        rows = models.sort_values("topic")
        # Each row lists the other topics in order, so its own zero goes in its own place.
        matrix = np.array([np.insert(np.array([] if a is None else a, float), k, 0.0)
                           for k, a in enumerate(rows["apart"])])
        places = scale_distances(matrix)
        return rows.assign(x=places[:, 0], y=places[:, 1])[[*by, "topic", "x", "y", "share"]]

    kinds = ", ".join(f"{c} {topics.schema[c].dataType.simpleString()}" for c in by)
    return topics.groupBy(*by).applyInPandas(place, f"{kinds}, topic int, x double, y double, share double")


def topic_coherence(phi: DataFrame, held_terms: Callable[[DataFrame], DataFrame], models: Sequence[str],
                    top: int = READ_TERMS) -> DataFrame:
    """How well the top terms of every topic belong together, and each model's rank.

    ``phi(view, k, topic, term, weight)`` are the models, told apart by the columns ``models``
    (``view`` and ``k``), and ``held_terms`` gives ``(view, doc_path, term)``, which of the given
    terms ``(view, term)`` each document of a view holds. With D the number of documents holding all the terms given, a topic's
    coherence is the mean of ln((D(a, b) + 1) / D(a)) over its pairs of top terms, a above b
    [Mimno et al. 2011]. Only documents' top terms are looked at, a few per topic.
    """
    first = materialize(top_k(phi, [*models, "topic"], [F.desc("weight"), F.asc("term")], top, ["term"], "place"))
    tops = first.select(*models, "topic", "term", "place")
    held = (held_terms(tops.select("view", "term")).join(F.broadcast(tops), ["view", "term"])
            .groupBy(*models, "topic", "doc_path").agg(F.array_sort(F.collect_list("place")).alias("places")))
    # A place paired with itself counts the documents that hold the term.
    pairs = F.flatten(F.transform("places", lambda a: F.transform(
        F.filter("places", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    together = (held.select(*models, "topic", F.explode(pairs).alias("pair"))
                .groupBy(*models, "topic", "pair.a", "pair.b").agg(F.count("*").alias("n")))
    counted = together.groupBy(*models, "topic").agg(F.map_from_entries(F.collect_list(F.struct(
        F.struct("a", "b"), "n"))).alias("n"))
    topics = (first.groupBy(*models, "topic")
              .agg(F.array_sort(F.collect_list(F.struct("place", "term")))["term"].alias("terms"))
              .join(counted, [*models, "topic"], "left"))

    def documents(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_element_at("n", F.struct(a.alias("a"), b.alias("b"))), F.lit(0))

    places = F.sequence(F.lit(1), F.size("terms"))
    fits = F.flatten(F.transform(places, lambda a: F.transform(
        F.filter(places, lambda b: b > a),
        lambda b: F.ln((documents(a, b) + 1) / documents(a, a)))))
    mean = F.aggregate("fits", F.lit(0.0), lambda total, x: total + x) / F.nullif(F.size("fits"), F.lit(0))
    scored = topics.withColumn("fits", fits).select(*models, "topic", "terms", mean.alias("coherence"))
    ranked = scored.groupBy(*models).agg(F.avg("coherence").alias("model_coherence")).withColumn(
        "model_rank", F.row_number().over(Window.partitionBy("view").orderBy(
            F.desc_nulls_last("model_coherence"), "k")))
    return scored.join(F.broadcast(ranked), list(models)).select(
        *models, "topic", "terms", "coherence", "model_coherence", "model_rank")


def topic_sentiment(theta: DataFrame, scores: DataFrame, month: Column,
                    key: str = "doc_path") -> DataFrame:
    """``(month, topic, n_tokens, share, n_scored_tokens, score)`` per month and topic.

    A document adds ``theta * doc_len`` tokens to each topic of its month; ``score`` is the
    mean document score weighted by them, over documents that have one.
    """
    w = F.col("theta") * F.col("doc_len")
    scored = F.when(F.col("score").isNotNull(), w)
    sums = (theta.where("doc_len > 0")
            .join(scores.select(key, "score", month.alias("month")), key)
            .groupBy("month", "topic")
            .agg(F.sum(w).alias("n_tokens"),
                 F.coalesce(F.sum(scored), F.lit(0.0)).alias("n_scored_tokens"),
                 F.sum(w * F.col("score")).alias("_weighted")))
    return sums.select("month", "topic", "n_tokens",
                       (F.col("n_tokens") / F.sum("n_tokens").over(Window.partitionBy("month")))
                       .alias("share"), "n_scored_tokens",
                       (F.col("_weighted") / F.nullif("n_scored_tokens", F.lit(0.0))).alias("score"))
