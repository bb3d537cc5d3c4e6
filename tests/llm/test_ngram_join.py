"""The n-gram join against all pairs."""

import random
import re

import numpy as np

from reportpulse.llm import ngram_join as nj
from reportpulse.llm.copies import first_copies, with_copy_columns


def brute_groups(texts):
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def edited_copies(rng):
    words = [f"w{k}" for k in range(500)]
    texts = [None, "", "  ", "One two", "one TWO", "a b c d", "A b c d", "É x y z", "é x y z"]
    for size in (8, 12, 15, 25, 40, 70, 150, 400, 2000):
        for _ in range(4):
            copy = rng.choices(words, k=size)
            for _ in range(6):
                texts.append(" ".join(copy))
                copy = list(copy)
                for _ in range(rng.randint(1, max(1, size // 45))):
                    at = rng.randrange(len(copy))
                    copy[at:at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 2))
    passage = " ".join(rng.choices(words, k=60))
    return texts + [" ".join((passage, *rng.choices(words, k=60))) for _ in range(40)]


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nj, "BLOCK_DOCUMENTS", 4)
    texts = edited_copies(random.Random(3))
    docs = spark.createDataFrame([(k, t, "own", "own") for k, t in enumerate(texts)],
                                 "doc_id long, text string, parts string, first string")
    rows = nj.overlap_groups(docs).collect()
    expected = brute_groups(texts)
    assert len({g for _, g in expected.values()}) < len(texts) - 40
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert nj.overlap_groups(docs.limit(0)).count() == 0


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(1)
    for size in [*range(10, 60), 100, 333, 1000, 5000]:
        for _ in range(20):
            own = rng.integers(0, 2**64, size, np.uint64)
            other = own.copy()
            # As many members are dropped or replaced as the threshold allows.
            gone = rng.integers(0, size // 10 + 1)
            other = other[gone:]
            swapped = (len(other) * 10 - size * 9) // 19
            other[:swapped] = rng.integers(0, 2**64, swapped, np.uint64)
            shared = len(np.intersect1d(own, other))
            assert 100 * shared >= 90 * (len(own) + len(other) - shared)
            keys = [set(nj.part_keys(np.sort(s)).tolist()) for s in (own, other)]
            assert keys[0] & keys[1] or shared == size == len(other)


def test_repeated_rows_and_missing_ids(spark):
    text = "one two three four five six"
    rows = spark.createDataFrame([(3, text), (3, text), (None, text), (2, text), (9, "else")],
                                 "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.component_id) for r in nj.overlap_groups(rows).collect()))
    assert found == [(0, None), (2, 2), (3, 2), (3, 2), (9, 9)]


def test_frequent_digests_reach_all_their_rows(spark):
    rows = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, X'01', encode(cast(id % 7000 as string), 'utf-8')) digest")
    firsts = first_copies(rows)
    joined = with_copy_columns(rows, firsts, ["first", "copies"])
    assert joined.count() == 30_000
    assert joined.where("digest = X'01' and (first != 0 or copies != 10000)").count() == 0
    plain = rows.join(firsts, "digest").select("id", "digest", "first", "copies")
    assert joined.exceptAll(plain).count() == 0
