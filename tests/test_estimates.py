"""The index's margin of chance, its firm-adjusted form, and the tone around words."""

import datetime as dt
import itertools
import math
import os

import numpy as np
from pyspark.sql import functions as F

from reportpulse.operators import estimates as E
from reportpulse.operators import tone
from reportpulse.plans import phrases as PH
from reportpulse.plans import sentiment as S

JANUARY, MARCH = dt.datetime(2016, 1, 10), dt.datetime(2016, 3, 10)


def score_rows(spark, rows):
    return spark.createDataFrame(rows, "doc_path string, created timestamp, score double")


def test_chance_range_holds_the_exact_tails(spark):
    few = [-2.0, -0.5, 0.0, 0.0, 1.0]
    rows = [(f"store/a/{k}.json", JANUARY, s) for k, s in enumerate(few)]
    rows += [("store/a/x.json", MARCH, 0.7), ("store/a/y.json", MARCH, None), ("store/a/z.json", None, 1.0)]
    got = {r["month"].month: r for r in E.month_confidence(score_rows(spark, rows)).collect()}
    assert set(got) == {1, 3}
    assert (got[3]["low"], got[3]["score"], got[3]["high"], got[3]["n_scored_docs"]) == (0.7, 0.7, 0.7, 1)
    means = np.array([sum(draw) / 5 for draw in itertools.product(few, repeat=5)])
    low, high = got[1]["low"], got[1]["high"]
    assert np.mean(means < low - 1e-9) <= 0.04 and np.mean(means <= low + 1e-9) >= 0.01
    assert np.mean(means > high + 1e-9) <= 0.04 and np.mean(means >= high - 1e-9) >= 0.01
    assert math.isclose(got[1]["score"], sum(few) / 5)


def test_chance_range_of_many_distinct_scores(spark, monkeypatch):
    monkeypatch.setattr(E, "DISTINCT_SCORES", 100)
    scores = np.random.default_rng(1).normal(0.2, 0.5, 3_000).clip(-2, 2)
    rows = [(f"store/a/{k}.json", JANUARY, float(s)) for k, s in enumerate(scores)]
    got = E.month_confidence(score_rows(spark, rows)).first()
    margin = 1.96 * scores.std() / math.sqrt(len(scores))
    assert math.isclose(got["low"], scores.mean() - margin, abs_tol=0.1 * margin)
    assert math.isclose(got["high"], scores.mean() + margin, abs_tol=0.1 * margin)


def least_squares(rows):
    """Month values by a dense fit of all documents, the smallest offsets first."""
    months = sorted({m for _, m, _ in rows})
    firms = sorted({f for f, _, _ in rows})
    design = np.zeros((len(rows), len(months) + len(firms)))
    for k, (firm, month, _) in enumerate(rows):
        design[k, months.index(month)] = design[k, len(months) + firms.index(firm)] = 1
    fit = np.linalg.lstsq(design, np.array([s for _, _, s in rows]), rcond=None)[0]
    return months, firms, fit


def test_adjusted_months_equal_a_dense_fit(spark):
    rng = np.random.default_rng(7)
    # Firms 0 to 3 share the months 1 to 5; firm 9 publishes alone in the months 8 and 9.
    rows = [(f"f{rng.integers(4)}", int(rng.integers(1, 6)), float(rng.uniform(-2, 2))) for _ in range(60)]
    rows += [("f9", m, float(rng.uniform(-2, 2))) for m in (8, 8, 9)]
    table = score_rows(spark, [(f"store/{f}/2016/{k}.json", dt.datetime(2016, m, 5), s)
                               for k, (f, m, s) in enumerate(rows)])
    got = {r["month"].month: r for r in E.firm_adjusted_months(table, E.firm_of_document()).collect()}
    for part in ([r for r in rows if r[0] != "f9"], [r for r in rows if r[0] == "f9"]):
        months, firms, fit = least_squares(part)
        offsets = dict(zip(firms, fit[len(months):]))
        shift = np.mean([offsets[f] for f, _, _ in part])
        for month, value in zip(months, fit):
            assert math.isclose(got[month]["adjusted"], value + shift, abs_tol=1e-9)
            assert got[month]["n_firms"] == len({f for f, m, _ in part if m == month})
    assert math.isclose(got[8]["adjusted"], got[8]["score"], abs_tol=1e-9)


def test_firm_of_a_store_path(spark):
    paths = spark.createDataFrame([("store/Norte/2016/a.json",), ("store/a.json",), ("a",), ("store//a",)],
                                  "doc_path string")
    assert [r[0] for r in paths.select(E.firm_of_document()).collect()] == ["Norte", "", "", ""]


def test_estimates_of_no_scores_are_empty(spark):
    nothing = score_rows(spark, [("store/a/b/c.json", JANUARY, None)])
    assert E.month_confidence(nothing).count() == 0
    assert E.firm_adjusted_months(nothing, E.firm_of_document()).count() == 0


def test_saved_scores_are_enough(spark, small, scratch_dir):
    S.score_reports(spark, small, scratch_dir)
    missing = os.path.join(scratch_dir, "no-tables-here")
    assert S.index_confidence(spark, missing, scratch_dir).count() > 0
    assert S.firm_adjusted_index(spark, missing, scratch_dir).count() > 0


def test_phrase_tone_counts_a_sentence_once(spark):
    sentence = "struct<sent_idx:int,tokens:array<string>,parts:array<int>>"
    docs = spark.createDataFrame([
        ("a", [(0, ["tipo_fijo", "x", "tipo_fijo"], [2, 1, 2]), (3, ["tipo_fijo"], [2])], [2.0, None]),
        ("b", [(0, ["tipo_fijo"], [1])], [1.0]),
        ("c", [(0, ["tipo_fijo", "a_b_c"], [2, 3])], [-1.0]),
        ("d", [], [])], f"doc_path string, kept array<{sentence}>, tones array<double>")
    got = {r["phrase"]: tuple(r)[1:] for r in tone.phrase_tone(docs).collect()}
    assert got == {"tipo_fijo": (3, 2, 2, 0.5), "a_b_c": (1, 1, 1, -1.0)}


def test_phrase_sentiment_equals_a_scan_of_its_parts(spark, small):
    """The sentences of each phrase, found again in the tables of scores and merged texts."""
    scores = {(r["doc_path"], r["sent_idx"]): r["score"] for r in S.sentence_scores(spark, small).collect()}
    merged = PH.learn(PH.Corpus(spark, small)).merged2.select("doc_path", F.inline("kept")).collect()
    expected = {}
    for r in merged:
        if (r["doc_path"], r["sent_idx"]) in scores:
            for phrase in {t for t, n in zip(r["tokens"], r["parts"]) if n > 1}:
                expected.setdefault(phrase, []).append((r["doc_path"], scores[r["doc_path"], r["sent_idx"]]))
    got = {r["phrase"]: r for r in PH.phrase_sentiment(spark, small).collect()}
    assert expected and set(got) == set(expected)
    for phrase, held in expected.items():
        known = [s for _, s in held if s is not None]
        assert (got[phrase]["n_sentences"], got[phrase]["n_docs"], got[phrase]["n_scored"]) == (
            len(held), len({d for d, _ in held}), len(known))
        assert got[phrase]["score"] is None if not known else math.isclose(
            got[phrase]["score"], sum(known) / len(known), abs_tol=1e-9)
