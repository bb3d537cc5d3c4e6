"""Sentence and document scores, polarity, periods and the monthly index."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from reportpulse.plans import text as T
from reportpulse.functions.stem import spanish_stem
from reportpulse.config import TokenProfile, materialize
from reportpulse.functions.dates import parse_created, utc_month_end
from reportpulse.operators import index as idx
from reportpulse.operators import sentiment as sen
from reportpulse.operators.sentences import TextRules, document_tokens
from reportpulse.plans import context, sentence_table
from reportpulse.plans import phrases as PH
from reportpulse.plans import sentiment as S
from reportpulse.plans import streams as ST
from reportpulse.plans import topics as TP
from reportpulse.plans.context import Corpus
from tests import brute_force as ref

FILL = ["bolsa", "tasas", "deuda", "renta", "euro", "bonos", "plata", "oro"]


def sentence(p, n):
    words = ["alza"] * p + ["caida"] * n
    words += FILL[:max(0, 6 - len(words))]
    return " ".join(words) + "."


def hand_corpus(spark):
    # Each document: created text and the (p, n) hits of each kept sentence.
    table = [
        ("1", "2016-01-05T10:00:00Z", [(3, 1), (2, 0), (0, 0)]),
        ("2", "2016-01-31T23:00:00Z", [(0, 1)]),
        ("3", "2016-01-20T00:00:00Z", [(0, 0)]),
        ("4", "2016-03-10T00:00:00Z", []),
        ("5", "2016-03-31T23:30:00-05:00", [(1, 1)]),
        ("6", "", [(1, 0)]),
    ]
    rows = []
    for doc, created, sents in table:
        text = " ".join(sentence(p, n) for p, n in sents) if sents else "corto."
        rows.append((doc, created, text))
    return spark.createDataFrame(rows, "doc_path string, created_text string, text string")


RULES = TextRules(tuple(sorted(ref.stopword_set([]))), (), TokenProfile(trim=0.0))
LEX = sen.Lexicon(("alza",), ("caida",))


def test_hand_derived_document_scores_and_polarity(spark):
    df = hand_corpus(spark)
    got = {r["doc_path"]: (r["score"], r["n_scored"], r["n_sentences"])
           for r in sen.score_documents(df, RULES, LEX).collect()}
    assert got["1"] == (1.5, 2, 3)
    assert got["2"] == (-2.0, 1, 1)
    assert got["3"] == (None, 0, 1)
    assert got["4"] == (None, None, None)
    assert got["5"] == (0.0, 1, 1)
    pol = (sen.score_documents(df, RULES, LEX).select("doc_path", sen.polarity("score").alias("p"))
           .collect())
    assert {r[0]: r[1] for r in pol} == {"1": "positive", "2": "negative", "3": "neutral",
                                         "4": "neutral", "5": "neutral", "6": "positive"}


def test_hand_derived_monthly_index(spark):
    df = hand_corpus(spark).withColumn("created", parse_created("created_text"))
    scores = sen.score_documents(df, RULES, LEX, keep=("created",)).where(F.col("created").isNotNull())
    rows = [tuple(r) for r in idx.monthly_index(scores).orderBy("month").collect()]
    assert rows == [
        (dt.date(2016, 1, 31), 3, 3, 5, -0.25),
        (dt.date(2016, 2, 29), 0, None, None, None),
        (dt.date(2016, 3, 31), 1, None, None, None),
        (dt.date(2016, 4, 30), 1, 1, 1, 0.0),
    ]


def test_period_bounds_include_whole_end_day_or_month(spark):
    df = hand_corpus(spark).withColumn("created", parse_created("created_text"))
    by_day = {r[0] for r in sen.select_period(df, None, "2016-01-31").collect()}
    by_month = {r[0] for r in sen.select_period(df, None, "2016-01").collect()}
    assert by_day == by_month == {"1", "2", "3"}
    with pytest.raises(ValueError):
        sen.select_polarity(df, "todos")


def test_sentence_scores_laws(spark):
    df = spark.createDataFrame([("d", i, p, n) for i, (p, n) in enumerate(
        [(3, 1), (1, 1), (0, 2), (5, 0), (0, 0)])], "doc_path string, sent_idx int, p bigint, n bigint")
    rows = sen.sentence_scores(df).orderBy("sent_idx").collect()
    assert [r["score"] for r in rows] == [1.0, 0.0, -2.0, 2.0, None]
    assert [r["has_hits"] for r in rows] == [True, True, True, True, False]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_scores_match_brute_force(spark, data_dir, folder):
    c = Corpus(spark, os.path.join(data_dir, folder))
    stops = set(c.rules.stopwords)
    abbrevs = set(c.rules.abbreviations)
    pos, neg = set(c.lexicon.positive), set(c.lexicon.negative)
    docs = c.docs.select("doc_path", "text").collect()
    expected = {}
    for d in docs:
        kept = ref.kept_sentences(d["text"], stops, abbrevs)
        expected[d["doc_path"]] = ref.score_document(kept, pos, neg)
    got = {r["doc_path"]: (r["score"], r["n_scored"], r["n_sentences"])
           for r in sen.score_documents(c.docs, c.rules, c.lexicon).collect()}
    assert got.keys() == expected.keys()
    for k, (s, ns, nt) in expected.items():
        gs, gns, gnt = got[k]
        assert (gns, gnt) == (ns, nt), k
        assert (gs is None) == (s is None), k
        if s is not None:
            assert abs(gs - s) < 1e-9, k


def test_swapping_lexicon_negates_scores_and_bounds_hold(spark, data_dir):
    c = Corpus(spark, os.path.join(data_dir, "sf0.001"))
    a = {r[0]: r for r in sen.score_documents(c.docs, c.rules, c.lexicon).collect()}
    b = {r[0]: r for r in sen.score_documents(c.docs, c.rules, c.lexicon.swapped()).collect()}
    for k, r in a.items():
        if r["score"] is not None:
            assert -2 <= r["score"] <= 2
            assert abs(r["score"] + b[k]["score"]) < 1e-12
            assert r["n_scored"] <= r["n_sentences"]


def test_firm_indexes_add_up_to_the_overall_index(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    firms = S.firm_monthly_index(spark, folder)
    overall = S.monthly_sentiment_index(spark, folder)
    per_month = firms.groupBy("month").agg(F.sum("n_docs").alias("n"))
    joined = overall.join(per_month, "month", "left").select(
        "month", "n_docs", F.coalesce("n", F.lit(0)).alias("n")).collect()
    assert all(r["n_docs"] == r["n"] for r in joined)
    assert firms.select("firm").distinct().count() > 1


def test_stemmed_scores_equal_a_scan_of_the_tokens(spark, small, monkeypatch):
    words = {"mejora": set(), "deterioro": set()}
    entries = spark.read.parquet(os.path.join(small, "sentiment_words.parquet"))
    for r in entries.where(F.col("category").isin(*words)).collect():
        words[r["category"]].add(spanish_stem(r["word"]))
    assert {(r["category"], r["stem"]) for r in S.stemmed_lexicon(spark, small).collect()} == {
        (c, s) for c, stems in words.items() for s in stems}
    per_doc = {}
    for r in T.sentence_tokens(spark, small).collect():
        stems = [spanish_stem(t) for t in r["tokens"]]
        p, n = (sum(s in words[c] for s in stems) for c in ("mejora", "deterioro"))
        per_doc.setdefault(r["doc_path"], []).append((p - n) / ((p + n) / 2) if p + n else None)

    def check():
        rows = S.score_reports_stemmed(spark, small).collect()
        assert any(r["n_scored"] for r in rows)
        for r in rows:
            scores = per_doc.get(r["doc_path"])
            hit = [s for s in scores or [] if s is not None]
            assert r["n_sentences"] == (len(scores) if scores else None)
            assert r["n_scored"] == (len(hit) if scores else None)
            assert r["score"] == (pytest.approx(sum(hit) / len(hit)) if hit else None)

    check()
    monkeypatch.setattr(sen, "fits_broadcast", lambda df: False)
    check()


def test_the_stemmed_index_covers_the_same_reports(spark, small):
    stemmed = {r["month"]: r for r in S.monthly_index_stemmed(spark, small).collect()}
    plain = {r["month"]: r for r in S.monthly_sentiment_index(spark, small).collect()}
    assert stemmed.keys() == plain.keys()
    for month, r in plain.items():
        assert stemmed[month]["n_docs"] == r["n_docs"]
        assert (stemmed[month]["n_scored"] or 0) >= (r["n_scored"] or 0)


def test_stemmed_sentence_hits_cover_the_exact_hits(spark, data_dir):
    rows = S.sentence_scores_stemmed(spark, os.path.join(data_dir, "sf0.01"))
    exact = S.sentence_scores(spark, os.path.join(data_dir, "sf0.01"))
    assert rows.count() == exact.count()
    assert rows.where((F.col("p") < F.col("p_exact")) | (F.col("n") < F.col("n_exact"))).count() == 0
    assert rows.where((F.col("score") < -2) | (F.col("score") > 2)).count() == 0
    assert rows.where(F.col("has_hits") != F.col("score").isNotNull()).count() == 0
    stemmed_docs = {r["doc_path"]: r["n_scored"]
                    for r in S.score_reports_stemmed(spark, os.path.join(data_dir, "sf0.01")).collect()}
    per_doc = {r["doc_path"]: r["k"] for r in rows.groupBy("doc_path").agg(
        F.count_if("has_hits").alias("k")).collect()}
    assert all(stemmed_docs[d] == k for d, k in per_doc.items())


def test_monthly_quantiles_are_scores_near_the_exact_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r["month"]: r for r in S.monthly_score_quantiles(spark, folder).collect()}
    per_month = {}
    for r in S.score_reports(spark, folder).where(F.col("score").isNotNull()).select(
            utc_month_end("created").alias("month"), "score").collect():
        per_month.setdefault(r["month"], []).append(r["score"])
    assert set(got) == set(per_month)
    for month, scores in per_month.items():
        scores.sort()
        n = len(scores)
        row = got[month]
        assert row["n_scored_docs"] == n
        assert abs(row["mean"] - sum(scores) / n) < 1e-9
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, s in enumerate(scores) if s == row[col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack, (month, col)


def test_jobs_over_a_corpus_without_spanish_reports(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    tables = {
        "report_manifest": ([("/d/a.pdf", "store/a.json", "en", "2016-01-01")],
                            "source_path string, doc_path string, lang string, created string"),
        "report_docs": ([("store/a.json", "The market rose. " * 20, None, "en")],
                        "doc_path string, text string, metadata map<string,string>, lang string"),
        "sentiment_words": ([("mejora", "alza")], "category string, word string"),
        "stop_words": ([("para",)], "word string"),
        "abbreviations": ([("sr",)], "abbrev string"),
        "lang_profiles": ([("es", "mercado", 1.0)], "lang string, word string, weight double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert S.score_reports(spark, folder).count() == 0
    assert S.monthly_sentiment_index(spark, folder).count() == 0
    assert S.monthly_score_quantiles(spark, folder).count() == 0
    assert PH.learn_phrases(spark, folder).count() == 0
    assert TP.bag_of_words(spark, folder).count() == 0
    assert S.corpus_funnel(spark, folder).first()["n_spanish"] == 0
    assert TP.fit_topics(spark, folder).count() == 0
    assert TP.relevant_terms(spark, folder).count() == 0
    assert TP.fit_topic_grid(spark, folder, os.path.join(scratch_dir, "topics")).count() == 0
    assert ST.stream_document_scores(spark, folder, os.path.join(scratch_dir, "s")).count() == 0
    assert ST.stream_monthly_index(spark, folder, os.path.join(scratch_dir, "i")).count() == 0


def test_only_the_texts_of_a_period_are_scored(spark, medium, scratch_dir, monkeypatch):
    seen = []
    score = sen.score_documents

    def counted(docs, *args, **kwargs):
        seen.append(docs.count())
        return score(docs, *args, **kwargs)

    monkeypatch.setattr(sen, "score_documents", counted)
    stored = Corpus(spark, medium).store.count()
    few = S.documents_in_period(spark, medium)
    assert few.count() == seen[0] < stored / 5
    saved = f"{scratch_dir}/scores"
    S.score_reports(spark, medium, saved)
    assert seen[1] < stored and len(seen) == 2
    again = S.documents_in_period(spark, medium, scores_dir=saved)
    assert len(seen) == 2 and again.exceptAll(few).isEmpty() and few.exceptAll(again).isEmpty()
    month = S.monthly_index_between(spark, medium, "2016-02", "2016-02", f"{scratch_dir}/index", saved)
    assert len(seen) == 2 and [r.month.isoformat() for r in month.collect()] == ["2016-02-29"]


def test_texts_are_split_once_and_only_when_selected(spark, medium, scratch_dir, monkeypatch):
    seen = []
    split = sentence_table.add_kept_sentences
    monkeypatch.setattr(sentence_table, "add_kept_sentences",
                        lambda texts, rules: seen.append(texts.count()) or split(texts, rules))
    monkeypatch.setattr(context, "lasting_folder", lambda spark, name: f"{scratch_dir}/{name}")
    corpus = Corpus(spark, medium)
    quarter = TP.selected_reports(corpus, "2016-01-01", "2016-03-31")
    first = TP.unigram_view(corpus, quarter).collect()
    assert len(first) >= seen[0] > 0 and seen[0] < corpus.store.count() / 10
    assert sorted(TP.unigram_view(Corpus(spark, medium), quarter).collect()) == sorted(first)
    assert len(seen) == 1

    half = TP.selected_reports(corpus, "2016-01-01", "2016-06-30")
    expected = {r.doc_path: r.tokens for r in document_tokens(
        corpus.store.join(half, "doc_path", "left_semi"), corpus.rules).collect()}
    found = {r.doc_path: r.tokens for r in TP.unigram_view(corpus, half).collect()}
    assert {k: v for k, v in found.items() if v} == {k: v for k, v in expected.items() if v}
    assert len(seen) == 2 and sum(seen) <= len(expected)

    # Two reports come in: one new text and one that is stored already.
    old = corpus.store.join(half, "doc_path", "left_semi").where("length(text) > 500").first().text
    new = spark.createDataFrame([("store/new.json", old + " Fin."), ("store/copy.json", old)],
                                "doc_path string, text string")
    grown = corpus.extended(new, corpus.manifest.limit(0))
    TP.unigram_view(grown, half.union(new.select("doc_path"))).collect()
    assert seen[2:] == [1]

    # A job that ran at the same time has stored everything again; each text counts once.
    corpus.sentences.read().write.mode("append").parquet(corpus.sentences.path + "-copy")
    spark.read.parquet(corpus.sentences.path + "-copy").write.mode("append").parquet(corpus.sentences.path)
    assert TP.unigram_view(Corpus(spark, medium), quarter).count() == len(first)


def test_selected_texts_are_the_same_above_the_broadcast_bound(spark, medium, monkeypatch):
    corpus = Corpus(spark, medium)
    selection = TP.selected_reports(corpus, "2016-01-01", "2016-03-31")
    picked = corpus.texts_of(selection)
    monkeypatch.setattr(context, "fits_broadcast", lambda df: False)
    joined = corpus.texts_of(selection)
    assert joined.exceptAll(picked).isEmpty() and picked.exceptAll(joined).isEmpty()


def test_only_distinct_tokens_are_stemmed(spark, monkeypatch):
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(sen, "materialize", recorded)
    kept = spark.createDataFrame(
        [("a", [(0, ["mejoras", "mejoras", "tasa"]), (2, ["tasa"])]), ("b", []), ("c", None)],
        "doc_path string, kept array<struct<sent_idx:int,tokens:array<string>>>")
    words = spark.createDataFrame([("mejora", "mejora"), ("deterioro", "caída")],
                                  "category string, word string")
    rows = sen.stemmed_sentence_hits(kept, words).collect()
    assert sorted(map(tuple, rows)) == [("a", 0, 2, 0), ("a", 2, 0, 0)]
    stemming = [p.split("Generate")[0] for p in plans if "Generate" in p]
    assert stemming and all("Aggregate" in p.rsplit("ArrowEvalPython", 1)[1] for p in stemming)
