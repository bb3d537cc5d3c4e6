"""Repaired conversations and texts for filling in the middle, on small odd tables."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from reportpulse.llm import middle_filling as mf
from reportpulse.llm import turn_repair as tr

NAMES = {"u": "user", "a": "assistant"}


def every_repair(roles, faults):
    """The least (cost, audit) over all edits with up to two insertions at each place."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(roles) + 1):
        for edits in itertools.product("DKR", repeat=len(roles)):
            audit = "".join("I" * n + e for n, e in zip(inserts, (*edits, "")))
            cost, kept = 5 * sum(inserts), ""
            for n, edit, role, fault in zip(inserts, edits, roles, faults):
                kept += "?" * n + {"D": "", "K": role, "R": "?"}[edit]
                cost += {"D": 2, "K": 0, "R": 1}[edit] + 5 * (edit != "D" and fault == tr.TRUNCATED)
                if edit != "D" and fault in (tr.BLANK, tr.DUPLICATE):
                    cost += 1000
            kept += "?" * inserts[-1]
            if re.fullmatch(r"([s]?([u?][a?])+)?", kept) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_the_search_finds_the_cheapest_repair():
    rng = random.Random(5)
    kinds = [tr.SOUND] * 5 + [tr.TRUNCATED, tr.BLANK, tr.DUPLICATE]
    for size in (0, 1, 2, 3, 4):
        for _ in range(25):
            roles, faults = rng.choices("uuaas ", k=size), rng.choices(kinds, k=size)
            assert tr.cheapest_repair(roles, faults) == every_repair(roles, faults), (roles, faults)


def test_long_conversations_are_repaired():
    rng = random.Random(6)
    roles = rng.choices("ua", k=1000)
    cost, audit = tr.cheapest_repair(roles, [tr.SOUND] * 1000)
    turns = [(NAMES[r], "x.") for r in roles]
    repaired = "".join(role[0] for role, _ in tr.apply_repair(turns, audit))
    assert re.fullmatch("(ua)+", repaired)
    assert cost == audit.count("R") + 2 * audit.count("D") + 5 * audit.count("I") < 1000


def test_repaired_conversations(spark):
    # Made-up turns: a repeated one, a blank one, NULLs, a cut-off answer.
    turns = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 3, "user", "\t"),
             (2, None, None, None), (3, 5, "system", "Be brief."), (3, 6, "user", "And?"), (3, 7, "assistant", "So it"),
             (None, 1, "assistant", "Ok."), (4, 2, "user", "b."), (4, 2, "assistant", "a."), (4, None, "user", "c.")]
    rows = tr.repair_conversations(spark.createDataFrame(
        [(*t, "own") for t in turns], "conv_id long, turn long, role string, text string, audit string")).collect()
    found = {r.conv_id: (r.gaps, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired]) for r in rows}
    assert found == {
        1: (1, 2, 4, "KDDK", [("user", "Hi."), ("assistant", "Yes.")]), 2: (0, 0, 2, "D", []),
        3: (0, 0, 4, "RRD", [("user", "Be brief."), ("assistant", "And?")]),
        None: (0, 0, 2, "D", []), 4: (0, 0, 2, "KKD", [("user", "c."), ("assistant", "a.")])}
    assert next(r for r in rows if r.conv_id == 1).faults == ["sound", "duplicate", "blank", "sound"]
    assert tr.repair_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


TEXTS = [None, "", " ", "word", "naïve 日本語 🎉 ½\n", "x" * 5000 + " y " + "z1" * 9000, "a <P> mark", "<M", "<S",
         "one two  three. " * 400, "one two  three. " * 400]


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "own", 7) for k, t in enumerate(texts)],
                                 "doc_id long, text string, form string, n int")


def test_the_index_gives_every_boundary(spark):
    for text in TEXTS:
        places = mf.boundaries((text or "").encode())
        tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
        assert places.tolist() == np.cumsum([0] + [len(t) for t in tokens]).tolist()
        lines = mf.fit_segments(places)
        assert np.abs(places - mf.predict(places, *lines)).max() <= 127
    ranks = mf.index_boundaries(documents(spark, TEXTS)).withColumn(
        "rank", F.explode(F.sequence(F.lit(0), F.size("residuals") - 1)))
    rows = ranks.groupBy("doc_id").agg(F.sort_array(F.collect_list(mf.boundary_at(F.col("rank")))).alias("at")).collect()
    assert {r.doc_id: r["at"] for r in rows} == {
        k: mf.boundaries((t or "").encode()).tolist() for k, t in enumerate(TEXTS)}


def test_texts_are_restored(spark):
    texts = TEXTS + [f"Some text, number {k}; <b> and more." for k in range(300)]
    indexed = mf.index_boundaries(documents(spark, texts))
    rows = mf.fill_in_middle(indexed).withColumn("restored", mf.restore_text()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.restored == text
        if r.form != "plain":
            middle = r.output.split("<M>")[1]
            assert len(middle) == r.middle_chars and text[r.prefix_chars:].startswith(middle)
    forms = [r.form for r in rows]
    assert forms[:3] == ["plain", "plain", forms[2]] and forms[6] == "plain"
    assert 15 < forms.count("plain") < 60 and 30 < forms.count("spm") < forms.count("psm")
    again = mf.fill_in_middle(indexed, epoch=2).where("form != 'plain'").select("doc_id", "prefix_chars").collect()
    assert {tuple(r) for r in again} != {(r.doc_id, r.prefix_chars) for r in rows if r.form != "plain"}
    assert mf.fill_in_middle(mf.index_boundaries(documents(spark, []))).count() == 0
