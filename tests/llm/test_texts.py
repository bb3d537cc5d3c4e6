"""Token ids, packing, personal data, near duplicates and quality of small odd documents."""

import bisect
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from reportpulse.llm import packing_plan, personal_data, quality
from reportpulse.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from reportpulse.llm.components import connected_components
from reportpulse.llm.near_duplicates import (drop_near_duplicates, near_duplicate_groups,
                                             similar_links)
from reportpulse.llm.packing import pack_documents
from reportpulse.llm.personal_rules import find_base_spans
from reportpulse.llm.pretokens import SPLIT_PATTERN
from reportpulse.llm.quality import fit_quality, score_quality

DOCS = "doc_id long, text string, ids string, score string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the tests: odd white space, marks of other tokenizers, long runs.
ODD = [None, "", " ", "a  b\n\n c ", "naïve 日本語 🎉 ½ ²", "<unk> ▁ <|endoftext|>", "we've 12345'll",
       "x" * 3000, "word " * 2500, "\0 \x1c\x85 z", "word " * 2500]


def frame(spark, texts):
    """Documents with extra columns named like those that the operators add."""
    return spark.createDataFrame([(k, t, "own", "own") for k, t in enumerate(texts)], DOCS)


def test_ids_equal_the_reference_library_and_decode_to_the_text(spark):
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={t: k for k, t in enumerate(read_ranks(RANKS))})
    rows = decode_ids(encode_texts(frame(spark, ODD), RANKS), RANKS).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row.ids == encoding.encode_ordinary(ODD[row.doc_id] or "")
        assert bytes(row.decoded) == (ODD[row.doc_id] or "").encode()


def test_packed_pieces_cover_every_document(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in ODD]
    rows = pack_documents(frame(spark, ODD), TOKENIZER, capacity=256).collect()
    sequences, documents = {}, {}
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    for k, parts in documents.items():
        ends = np.cumsum([0] + [n for *_, n in sorted(parts)])
        assert [s for _, s, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] == len(ids[k])
        assert all(n == 256 for *_, n in sorted(parts)[1:])
    assert len(documents) == len(ODD)
    assert pack_documents(frame(spark, []), TOKENIZER).count() == 0


def test_a_plan_places_each_piece_once_in_few_sequences():
    rng = random.Random(1)
    histogram = {rng.randint(1, 1024): rng.randint(1, 50) for _ in range(300)}
    plan = packing_plan.plan_packing(histogram, 1024)
    runs = sorted(plan.runs)
    assert runs[0][0] == 0
    assert all(a[0] + a[1] == b[0] for a, b in zip(runs, runs[1:]))
    assert runs[-1][0] + runs[-1][1] == sum(histogram.values())
    free = []
    for length in sorted(histogram, reverse=True):  # Best fit, one piece after another.
        for _ in range(histogram[length]):
            at = bisect.bisect_left(free, length)
            bisect.insort(free, (free.pop(at) if at < len(free) else 1024) - length)
    assert plan.sequences <= 1.01 * len(free) + 1


def brute_groups(texts):
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", "  ", "One two", "one TWO", "one two three", "É five", "é five"]
    for _ in range(12):
        base = rng.choices(words, k=80)
        for _ in range(6):
            copy = list(base)
            for at in rng.sample(range(80), rng.randint(0, 4)):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    monkeypatch.setattr("reportpulse.llm.near_duplicates.BLOCK_DOCUMENTS", 3)
    sizes, groups = brute_groups(texts)
    rows = near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        k: (sizes[k], groups[k], groups[k] == k) for k in range(len(texts))}
    assert drop_near_duplicates(frame(spark, texts)).count() == len(set(groups))
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_a_common_footer_forms_no_cluster(spark, monkeypatch):
    rng = random.Random(5)
    footer = " ".join(f"f{k}" for k in range(120))
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(160)) + " " + footer for _ in range(400)]
    # Made-up near copies of some of them: one word differs.
    texts += [text.replace("f60 ", "f61 ") for text in texts[:40]]
    compared = []

    def watched(docs, clusters):
        compared.extend(clusters.collect())
        return similar_links(docs, clusters)

    monkeypatch.setattr("reportpulse.llm.near_duplicates.similar_links", watched)
    monkeypatch.setattr("reportpulse.llm.near_duplicates.BLOCK_DOCUMENTS", 50)
    rows = near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {k: k % 400 for k in range(440)}
    # Only clusters within one block stay as the shared buckets make them.
    assert max(Counter(r.component for r in compared).values()) <= 50


def test_one_row_stays_of_copies_under_one_id(spark):
    first, other = "one two three four five six", "seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([("a", 3, first), ("b", 5, first), ("c", 5, other), ("c", 5, other),
                                  ("d", 7, other), ("e", None, first), ("e", None, first)],
                                 "source string, doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == [
        ("a", 3, first), ("c", 5, other), ("e", None, first), ("e", None, first)]


def test_components_of_chains_hubs_and_nothing(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (900, 900)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# Made-up personal data.
PEOPLE = "Mail ana.lopez7@mail.example.com or call +1 (974) 555-3436 from 10.0.0.255, not 10.0.0.256."


def test_rules_find_whole_spans():
    found = [(s.kind, PEOPLE[s.start:s.end]) for s in find_base_spans(PEOPLE)]
    assert found == [(0, "ana.lopez7@mail.example.com"), (3, "+1 (974) 555-3436"), (1, "10.0.0.255")]


def test_repeated_mentions_take_the_label_of_known_ones(spark):
    texts = [PEOPLE + " Again: 974 555 3436, says ana.lopez7 today.", "Order 974 555 3436 is plain.",
             None, "", *[PEOPLE + " " + PEOPLE] * 300]
    docs = frame(spark, texts)
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    added = {(s.kind, texts[0][s.start:s.end]) for s in rows[0] if not s.base}
    assert added == {("phone", "974 555 3436"), ("email", "ana.lopez7")}
    assert rows[1] == rows[2] == rows[3] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == ("Mail [email] or call [phone] from [ip], not 10.0.0.256. Again: [phone], "
                         "says [email] today.")
    assert (masked[1], masked[2], masked[3]) == (texts[1], None, "")


def test_repeats_are_labelled_where_most_lack_their_form(spark):
    # Made-up numbers: each phone number comes once with its form and then always without,
    # among plain numbers of the same length.
    texts = [f"Call +1 974 555 {k:04}, order 300 444 {k:04}." + f" So 974 555 {k:04}, 811 222 {k:04}." * 20
             for k in range(1000, 1400)]
    rows = personal_data.mask_personal_data(frame(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == {
        k: t.replace("+1 974 555 " + t[16:20], "[phone]").replace("974 555 " + t[16:20], "[phone]")
        for k, t in enumerate(texts)}


def test_numbers_are_compared_whole(spark):
    # Made-up numbers: an invoice ends like the phone number before it.
    text = "Call +1 974 555 1234. Invoice 300745551234, or 0974 555 1234, or 001 974 555 1234."
    rows = personal_data.mask_personal_data(frame(spark, [text])).collect()
    assert rows[0].text == "Call [phone]. Invoice 300745551234, or [phone], or [phone]."


def test_names_without_digits_are_labelled(spark):
    # A made-up address whose name part comes back by itself.
    text = "Write to Anna.Lopez@mail.example.com. Signed: anna.lopez. Not anna.lopezz or lopez."
    rows = personal_data.mask_personal_data(frame(spark, [text, "By anna.lopez, 2 pages."])).collect()
    assert {r.doc_id: r.text for r in rows} == {
        0: "Write to [email]. Signed: [email]. Not anna.lopezz or lopez.", 1: "By anna.lopez, 2 pages."}


def test_quality_is_learned_and_held_out(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet"))
    known = docs.join(labels.selectExpr("doc_id", "quality as label"), "doc_id")
    rows = score_quality(known.where("crc32(cast(doc_id as string)) % 3 = 1"), fit_quality(
        known.where("crc32(cast(doc_id as string)) % 3 != 1"))).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in rows]) > 0.95
    odd = score_quality(frame(spark, ODD), fit_quality(known.limit(0))).collect()
    assert len(odd) == len(ODD) and {r.score for r in odd} == {0.5}


def test_copies_spread_over_all_training_groups(spark, monkeypatch):
    def group_size(rows, labels):
        return np.bincount([len(rows)], minlength=2**quality.BITS + 1).astype(float)

    monkeypatch.setattr(quality, "GROUP_TEXTS", 50)
    monkeypatch.setattr(quality, "learn", group_size)
    texts = ["the same"] * 203 + [None] * 101 + [f"text {k}" for k in range(196)]
    rows = spark.createDataFrame([(t, k % 2) for k, t in enumerate(texts)], "text string, label int")
    shares = fit_quality(rows)  # By group size, the share of the 10 groups that have it.
    sizes = np.flatnonzero(shares)
    assert round(10 * float(shares[sizes] @ sizes)) == len(texts)
    assert sizes.max() < 80
