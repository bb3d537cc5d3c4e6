"""Collocation counts, scores and greedy merges against a sequential scan."""

import os
from collections import Counter

from pyspark.sql import functions as F
from reportpulse.operators import sentiment
from reportpulse.plans import phrases as PH
from reportpulse.plans.context import Corpus
from tests import brute_force as ref


def merged_rows(df):
    return {(r["doc_path"], r["sent_idx"]): (r["tokens"], r["n_merges"])
            for r in df.select("doc_path", F.inline("kept")).collect()}


def brute_force_level(sents, min_count=5, threshold=10.0):
    counts = Counter()
    pairs = set()
    for s in sents:
        counts.update(s)
        for a, b in zip(s, s[1:]):
            counts[a + "_" + b] += 1
            pairs.add((a, b))
    v = len(counts)
    out = {}
    for a, b in pairs:
        score = (counts[a + "_" + b] - min_count) / counts[a] / counts[b] * v
        if score > threshold:
            out[(a, b)] = score
    return out


def test_learned_levels_and_merges_match_a_sequential_scan(spark, data_dir):
    c = Corpus(spark, os.path.join(data_dir, "sf0.01"))
    docs = PH.spanish_documents(c)
    sents = {(r["doc_path"], r["sent_idx"]): r["tokens"]
             for r in docs.select("doc_path", F.inline("kept")).collect()}
    run = PH.learn(c, docs)
    level1 = {(r["a"], r["b"]): r["score"] for r in run.model.level1.collect()}
    expected1 = brute_force_level(list(sents.values()))
    assert level1.keys() == expected1.keys() and len(level1) > 0
    for k, v in expected1.items():
        assert abs(level1[k] - v) < 1e-9 * max(1.0, abs(v))
    merged1 = {k: ref.greedy_merge(v, set(expected1)) for k, v in sents.items()}
    got1 = merged_rows(run.merged1)
    assert {k: (v[0], v[1]) for k, v in got1.items()} == {k: (m[0], m[1]) for k, m in merged1.items()}
    expected2 = brute_force_level([m[0] for m in merged1.values()])
    level2 = {(r["a"], r["b"]) for r in run.model.level2.collect()}
    assert level2 == set(expected2)
    for key, (toks, _) in got1.items():
        restored = [p for t in toks for p in t.split("_")]
        assert restored == [p for t in sents[key] for p in t.split("_")]


def test_phrase_model_round_trip(spark, data_dir, scratch_dir):
    c = Corpus(spark, os.path.join(data_dir, "sf0.01"))
    model = PH.learn(c).model
    model.save(scratch_dir)
    back = PH.PhraseModel.load(spark, scratch_dir)
    assert back.profile == model.profile
    assert sorted(map(tuple, back.table().collect())) == sorted(map(tuple, model.table().collect()))


def test_top_phrases_split_each_text_once(spark, small, monkeypatch):
    c = Corpus(spark, small)
    docs = PH.spanish_documents(c)
    rows = [sorted(map(tuple, scores.join(docs, "doc_path", "left_semi").collect())) for scores in (
        PH.sentence_scores(c, docs), sentiment.score_documents(c.docs, c.rules, c.lexicon))]
    stored = {r[0] for r in rows[1]}
    assert [r for r in rows[0] if r[0] in stored] == rows[1]
    monkeypatch.setattr(sentiment, "score_documents", None)
    assert {r["polarity"] for r in PH.top_phrases_by_polarity(spark, small).collect()} <= {"positive", "negative"}
