"""Vocabulary, bag of words, LDA fits and the topic summaries."""

import math
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reportpulse.operators import lda
from reportpulse.operators import topics as T
from reportpulse.operators import vocabulary as V
from reportpulse.operators.ranking import dense_ids
from reportpulse.plans import topics as TP
from reportpulse.plans.context import Corpus


def tokens_df(spark, docs):
    return spark.createDataFrame([(f"d{i:03d}", t) for i, t in enumerate(docs)],
                                 "doc_path string, tokens array<string>")


def test_pruning_is_by_document_frequency(spark):
    df = tokens_df(spark, [["x", "x", "x", "y"], ["y", "z"]])
    vocab = V.prune_vocabulary(V.term_document_frequency(df)).collect()
    assert [(r["term_id"], r["term"], r["doc_freq"]) for r in vocab] == [(0, "y", 2)]


def test_dense_ids_follow_the_order_across_partitions(spark):
    rows = [(f"t{i:04d}", (i * 7919) % 13) for i in range(2000)]
    df = spark.createDataFrame(rows, "term string, doc_freq long").repartition(16)
    got = [(r["term_id"], r["term"]) for r in
           dense_ids(df, [F.desc("doc_freq"), F.asc("term")], "term_id").orderBy("term_id").collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i, t) for i, (t, _) in enumerate(expected)]


def test_bag_of_words_sums_to_term_totals(spark):
    df = tokens_df(spark, [["a", "b", "a"], ["a", "c"], ["b", "b", "d"]])
    tdf = V.term_document_frequency(df)
    vocab = V.prune_vocabulary(tdf)
    bow = V.bag_of_words(df, vocab)
    sums = {r[0]: r[1] for r in bow.join(vocab, "term_id").groupBy("term").agg(F.sum("n")).collect()}
    totals = {r["term"]: r["n_total"] for r in tdf.where("doc_freq >= 2").collect()}
    assert sums == totals


def test_terms_are_counted_inside_their_documents(spark, capsys):
    df = tokens_df(spark, [["b", "a", "b"], ["a", "b"], []]).repartition(2).localCheckpoint()
    vocab = spark.createDataFrame([(0, "b")], "term_id int, term string")
    bow = V.bag_of_words(df, vocab)
    capsys.readouterr()
    bow.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(map(tuple, bow.collect())) == [("d000", 0, 2), ("d001", 0, 1)]


def planted_docs():
    # Three disjoint made-up vocabularies; each document draws from one of them.
    rng = np.random.default_rng(3)
    sets = [[f"{p}{i}" for i in range(20)] for p in ("alfa", "beta", "gama")]
    docs = [list(rng.choice(sets[g], 40)) for g in range(3) for _ in range(30)]
    return sets, docs + [[]]


def test_planted_topics_are_recovered_and_models_reload(spark, scratch_dir):
    sets, docs = planted_docs()
    run = TP.SavedRun(spark, scratch_dir)
    run.fit("uni", TP.TopicInputs.build(tokens_df(spark, docs)), (3, 10))
    phi = run.phi().collect()
    weights = {(r["k"], r["topic"], r["term"]): r["weight"] for r in phi}
    for k in (3, 10):
        totals = [sum(w for (m, t, _), w in weights.items() if (m, t) == (k, topic)) for topic in range(k)]
        assert totals == pytest.approx([1] * k)
        pure = set()
        for topic in range(k):
            terms = sorted((-w, term) for (m, t, term), w in weights.items() if (m, t) == (k, topic))
            pure |= {i for i, s in enumerate(sets) if {term for _, term in terms[:10]} <= set(s)}
        assert pure == {0, 1, 2}
    theta = run.theta().groupBy("k", "doc_path").agg(
        F.sum("theta").alias("total"), F.max("theta").alias("top"), F.max("doc_len").alias("doc_len")).collect()
    assert len(theta) == 2 * len(docs) and all(abs(r["total"] - 1) < 1e-9 for r in theta)
    assert all(r["top"] > 0.9 for r in theta if r["k"] == 3 and r["doc_len"])
    assert {r["doc_len"] for r in theta} == {0, 40}


def test_a_model_does_not_depend_on_how_documents_are_dealt(spark, monkeypatch, scratch_dir):
    docs = planted_docs()[1]
    found = []
    for entries in (50, 100_000):
        monkeypatch.setattr(lda, "BLOCK_ENTRIES", entries)
        run = TP.SavedRun(spark, f"{scratch_dir}/{entries}")
        run.fit("uni", TP.TopicInputs.build(tokens_df(spark, docs)), (4,))
        found.append({(r["topic"], r["term"]): r["weight"] for r in run.phi().collect()})
    assert found[0] == found[1]


def test_views_are_fitted_in_the_same_passes(spark, monkeypatch, scratch_dir):
    docs = planted_docs()[1]
    views = {"uni": docs, "bi": [[f"{a} {b}" for a, b in zip(d, d[1:])] for d in docs], "tri": [["once"], []]}
    fits, fit = [], lda.fit_topics
    monkeypatch.setattr(lda, "fit_topics", lambda *args: fits.append(1) or fit(*args))
    run = TP.SavedRun(spark, f"{scratch_dir}/together")
    run.fit_views({view: TP.TopicInputs.build(tokens_df(spark, d)) for view, d in views.items()}, (2, 3))
    assert len(fits) == 1
    alone = TP.SavedRun(spark, f"{scratch_dir}/alone")
    for view in ("uni", "bi"):
        alone.fit(view, TP.TopicInputs.build(tokens_df(spark, views[view])), (2, 3))
    found, expected = (sorted(map(tuple, r.phi().collect())) for r in (run, alone))
    assert found == expected and {row[0] for row in found} == {"uni", "bi"}


def test_term_weights_are_not_sent_through_the_driver(spark, capsys):
    # An array counts as one number in Spark's estimates, so small ones here stand for large ones.
    words = spark.range(40).selectExpr("cast(id % 7 as string) doc_path", "cast(id as int) term_id", "2L n")
    weights = spark.range(40).select(F.col("id").cast("int").alias("term_id"), F.array(F.lit(0.5), F.lit(0.5)).alias("weights"))
    mixtures = lda.topic_mixtures(lda.DocumentBlocks.build(words), weights, (2,))
    mixtures.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(r["doc_len"] for r in mixtures.collect()) == [10, 10, 12, 12, 12, 12, 12]


def test_documents_are_refined_in_batches_of_similar_length():
    rng = np.random.default_rng(4)
    lengths = np.array([0, 1, 700, 3, 90, 0, 91, 20_000, 5, 3])
    entries = lengths.sum()
    block = lda._Block(lengths, rng.integers(1, 5, entries).astype(float), rng.integers(0, 50, entries),
                       np.arange(50), rng.random((50, 7)))
    held = lengths[lengths > 0]
    dealt = list(lda._batches(held))
    assert sorted(np.concatenate([docs for docs, _ in dealt])) == list(range(len(held)))
    assert all((held[docs] <= width).all() and (width < held[docs] * 1.25 + 4).all() for docs, width in dealt)
    shares, divided = block.divide(2, 7)
    weights = block.weights[block.term, 2:7]
    ends = np.cumsum(held)
    for i, part in enumerate(slice(end - n, end) for end, n in zip(ends, held)):
        expected = np.ones(5)
        for _ in range(lda.REFINEMENTS):
            expected = 1 / 5 + expected * ((block.counts[part] / (weights[part] @ expected)) @ weights[part])
        assert np.allclose(shares[i], expected)
        assert np.allclose(divided[part].sum(axis=1), block.counts[part])


def test_dividing_words_holds_no_spare_copies_of_them():
    rng = np.random.default_rng(6)
    lengths = np.full(400, 50)
    block = lda._Block(lengths, np.ones(20_000), rng.integers(0, 90, 20_000), np.arange(90), rng.random((90, 40)))
    tracemalloc.start()
    divided = block.divide(0, 40)[1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2.5 * divided.nbytes


def count_based_model(spark, n_docs=60, k=5):
    """phi: add-one smoothed term distribution of the documents assigned to each topic
    (document i to topic i % k); theta: one-hot."""
    rng = np.random.default_rng(5)
    words = [f"w{i:02d}" for i in range(25)]
    docs = [list(rng.choice(words, 15 + (i % 7))) for i in range(n_docs)]
    phi = np.ones((k, len(words)))
    for i, d in enumerate(docs):
        for w in d:
            phi[i % k, words.index(w)] += 1
    phi /= phi.sum(axis=1, keepdims=True)
    phi_df = spark.createDataFrame([(t, words[j], float(phi[t, j])) for t in range(k) for j in range(len(words))],
                                   "topic int, term string, weight double")
    theta_df = spark.createDataFrame([(f"d{i}", t, 1.0 if t == i % k else 0.0, len(d))
                                      for i, d in enumerate(docs) for t in range(k)],
                                     "doc_path string, topic int, theta double, doc_len bigint")
    lens = np.array([len(d) for d in docs])
    theta = np.array([[1.0 if t == i % k else 0.0 for t in range(k)] for i in range(n_docs)])
    return words, phi, theta, lens, phi_df, theta_df


def test_summaries_match_the_formulas(spark):
    words, phi, theta, lens, phi_df, theta_df = count_based_model(spark)
    nk = (theta * lens[:, None]).sum(axis=0)
    pk = nk / nk.sum()
    f = phi * nk[:, None]
    pw = f.sum(axis=0) / nk.sum()

    prev = {r["topic"]: (r["share"], r["rank"]) for r in T.topic_prevalence(theta_df).collect()}
    assert all(abs(prev[t][0] - pk[t]) < 1e-12 for t in range(len(nk)))
    assert sorted(r for _, r in prev.values()) == list(range(1, len(nk) + 1))

    rel = 0.6 * np.log(phi) + 0.4 * np.log(phi / pw)
    got = T.relevant_terms(phi_df, theta_df).collect()
    for t in range(len(nk)):
        expected = sorted(range(len(words)), key=lambda j: (-rel[t, j], words[j]))[:30]
        mine = sorted((r for r in got if r["topic"] == t), key=lambda r: r["rank"])
        assert [r["term"] for r in mine] == [words[j] for j in expected]
        assert all(abs(r["relevance"] - rel[t, words.index(r["term"])]) < 1e-9 for r in mine)

    q = phi / phi.sum(axis=0)
    sal = pw * (q * np.log(q / pk[:, None])).sum(axis=0)
    top = sorted(range(len(words)), key=lambda j: (-sal[j], words[j]))[:30]
    got_sal = sorted(T.salient_terms(phi_df, theta_df).collect(), key=lambda r: r["rank"])
    assert [r["term"] for r in got_sal] == [words[j] for j in top]
    assert all(abs(r["saliency"] - sal[words.index(r["term"])]) < 1e-9 for r in got_sal)

    share = f / f.sum(axis=0)
    for r in T.term_topic_share(phi_df, theta_df).collect():
        assert abs(r["share"] - share[r["topic"], words.index(r["term"])]) < 1e-9

    dist = {(r[0], r[1]): r[2] for r in T.topic_distances(phi_df).collect()}
    assert len(dist) == len(nk) * (len(nk) - 1) // 2
    for (a, b), js in dist.items():
        m = (phi[a] + phi[b]) / 2
        expected = 0.5 * (phi[a] * np.log(phi[a] / m)).sum() + 0.5 * (phi[b] * np.log(phi[b] / m)).sum()
        assert abs(js - expected) < 1e-9 and 0 <= js <= math.log(2)


def test_saved_models_are_summarised_without_moving_their_terms(spark, capsys):
    phi, theta = count_based_model(spark)[4:]
    models = T.term_weights(phi).localCheckpoint()
    theta = theta.localCheckpoint()
    for job in (T.relevant_terms, T.salient_terms, T.term_topic_share, lambda phi, _: T.topic_distances(phi)):
        summary = job(models, theta)
        capsys.readouterr()
        summary.explain()
        assert "hashpartitioning(term#" not in capsys.readouterr().out
        rows, expected = (sorted(map(tuple, df.collect()), key=lambda r: [x for x in r if not isinstance(x, float)])
                          for df in (summary, job(phi, theta)))
        assert len(rows) == len(expected) and all(a == pytest.approx(b) for a, b in zip(rows, expected))


def test_grid_relevant_terms_rank_each_models_topics(spark, data_dir, scratch_dir):
    rows = TP.topic_grid_relevant_terms(spark, os.path.join(data_dir, "sf0.001"), scratch_dir)
    groups = rows.groupBy("view", "k", "topic").agg(
        F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert groups.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("n") > 30)).count() == 0
    assert {(r["view"], r["k"]) for r in groups.select("view", "k").distinct().collect()} <= {
        (v, k) for v in TP.VIEWS for k in TP.GRID_K}
    order = Window.partitionBy("view", "k", "topic").orderBy("rank")
    prev = rows.withColumn("_prev", F.lag("relevance").over(order))
    assert prev.where(F.col("_prev") < F.col("relevance") - 1e-12).count() == 0
    assert os.path.isdir(os.path.join(scratch_dir, "start_end_all", "models", "view=uni", "k=5"))


@pytest.mark.parametrize("job, run", [
    (TP.fit_topic_grid, "start_end_all"),
    (TP.negative_topics_first_half_2016, "2016-01-01_2016-06-30_negative")])
def test_a_topic_run_gives_sixteen_models_over_their_vocabularies(spark, medium, scratch_dir, job, run):
    models = {(r["view"], r["k"]): r for r in job(spark, medium, scratch_dir).groupBy("view", "k").agg(
        F.count("*").alias("rows"), F.collect_set("term").alias("terms"),
        F.collect_set("topic").alias("topics"), F.sum("weight").alias("total")).collect()}
    assert models.keys() == {(v, k) for v in TP.VIEWS for k in TP.GRID_K}
    for view in TP.VIEWS:
        vocabulary, _ = TP.TopicInputs.load(spark, os.path.join(scratch_dir, run, view))
        terms = {r["term"] for r in vocabulary.collect()}
        for k in TP.GRID_K:
            model = models[view, k]
            assert set(model["terms"]) == terms and set(model["topics"]) == set(range(k))
            assert model["rows"] == k * len(terms) and abs(model["total"] - k) < 1e-6


def test_model_summaries_hold_every_topic_term_and_pair(spark):
    phi, theta = count_based_model(spark)[4:]
    rows = T.model_summary(phi, theta).collect()
    for kind, expected, key in (("topic", T.topic_prevalence(theta), "share"),
                                ("term", T.salient_terms(phi, theta), "saliency"),
                                ("pair", T.topic_distances(phi), "js")):
        got = sorted(r["value"] for r in rows if r["kind"] == kind)
        assert got == pytest.approx(sorted(r[key] for r in expected.collect()))


def test_topic_sentiment_weighs_scores_by_tokens(spark):
    theta = spark.createDataFrame(
        [("a", 0, 0.25, 8), ("a", 1, 0.75, 8), ("b", 0, 1.0, 2), ("b", 1, 0.0, 2), ("c", 0, 0.0, 0)],
        "doc_path string, topic int, theta double, doc_len bigint")
    scores = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 2.0)], "doc_path string, score double")
    rows = {r["topic"]: tuple(r)[2:] for r in T.topic_sentiment(theta, scores, F.lit("m")).collect()}
    assert rows == {0: (4.0, 0.4, 2.0, 1.0), 1: (6.0, 0.6, 6.0, 1.0)}


def test_new_reports_get_mixtures_of_the_earlier_model(spark, medium, scratch_dir):
    rows = TP.new_report_topics(spark, medium, out_dir=scratch_dir)
    docs = rows.groupBy("doc_path").agg(F.count("*").alias("n"), F.sum("theta").alias("total"),
                                        F.max("doc_len").alias("doc_len")).collect()
    later = {r["doc_path"] for r in TP.selected_reports(Corpus(spark, medium), "2017-01-01").collect()}
    assert {r["doc_path"] for r in docs} == later
    assert all(r["n"] == 10 and (not r["doc_len"] or abs(r["total"] - 1) < 1e-6) for r in docs)


def test_points_on_a_plane_keep_their_distances():
    points = np.random.default_rng(2).normal(size=(12, 2)) * [3, 1]
    places = T.scale_distances(np.linalg.norm(points[:, None] - points[None], axis=2))
    assert np.allclose(np.linalg.norm(places[:, None] - places[None], axis=2),
                       np.linalg.norm(points[:, None] - points[None], axis=2))
    assert np.allclose(places.sum(axis=0), 0) and abs(places.prod(axis=1).sum()) < 1e-9
    assert not T.scale_distances(np.zeros((3, 3))).any() and not T.scale_distances(np.zeros((1, 1))).any()


def test_vocabularies_are_cut_to_the_terms_asked_for_before_they_are_sent(spark, scratch_dir, capsys):
    docs = tokens_df(spark, [["a", "b", "c"], ["b", "a"], ["c"]])
    TP.TopicInputs.build(docs).save(os.path.join(scratch_dir, "uni"))
    held = TP.SavedRun(spark, scratch_dir).held_terms(spark.createDataFrame([("uni", "a"), ("bi", "b")], "view string, term string"))
    assert sorted(map(tuple, held.collect())) == [("uni", "d000", "a"), ("uni", "d001", "a")]
    capsys.readouterr()
    held.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_saved_runs_are_summarised_without_tokenising_or_fitting(spark, scratch_dir, monkeypatch):
    docs = planted_docs()[1]
    run = TP.SavedRun(spark, scratch_dir)
    run.fit("uni", TP.TopicInputs.build(tokens_df(spark, docs)), (2, 5))
    run.fit("tri", TP.TopicInputs.build(tokens_df(spark, [["once"], []])), (2, 5))
    monkeypatch.setattr(lda, "fit_topics", None)
    monkeypatch.setattr(Corpus, "with_sentences", None)

    places = TP.topic_map(spark, "", run_dir=scratch_dir).collect()
    assert sorted((r.view, r.k, r.topic) for r in places) == [("uni", k, t) for k in (2, 5) for t in range(k)]
    js = {(r.k, r.topic_a, r.topic_b): r.js for r in T.topic_distances(run.phi(), TP.MODEL).collect()}
    for k in (2, 5):
        rows = sorted((r for r in places if r.k == k), key=lambda r: r.topic)
        assert sum(r.share for r in rows) == pytest.approx(1)
        matrix = np.array([[js.get((k, min(a, b), max(a, b)), 0.0) for b in range(k)] for a in range(k)])
        assert np.allclose(np.abs([(r.x, r.y) for r in rows]), np.abs(T.scale_distances(matrix)))

    weights = {}
    for r in run.phi().collect():
        weights.setdefault((r.k, r.topic), []).append((-r.weight, r.term))
    held = [set(d) for d in docs]
    compared = TP.compare_topic_models(spark, "", run_dir=scratch_dir).collect()
    assert len(compared) == 7
    means = {}
    for r in compared:
        top = [term for _, term in sorted(weights[r.k, r.topic])[:10]]
        fits = [math.log((sum({a, b} <= d for d in held) + 1) / sum(a in d for d in held))
                for i, a in enumerate(top) for b in top[i + 1:]]
        assert r.terms == top and r.coherence == pytest.approx(np.mean(fits))
        means.setdefault(r.k, []).append(r.coherence)
    best = sorted(means, key=lambda k: (-np.mean(means[k]), k))
    for r in compared:
        assert r.model_coherence == pytest.approx(np.mean(means[r.k])) and r.model_rank == best.index(r.k) + 1
    assert TP.topic_prevalence(spark, "", f"{scratch_dir}/none").count() == 0
