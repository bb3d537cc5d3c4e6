"""Chats, shards, URL lists and vector searches on small odd tables."""

import numpy as np
from pyspark.sql import functions as F

from reportpulse.llm.chat import format_conversations, parse_turns
from reportpulse.llm.collision_search import nearest_neighbours
from reportpulse.llm.segment_search import top_inner_products
from reportpulse.llm.sharding import hilbert_index, hilbert_shards, write_shards
from reportpulse.llm.url_lists import judge_captures

# Made-up turns that hold the template's own marks and escapes.
TURNS = [(1, 1, "assistant", "<turn x></turn>\\"), (1, 0, "user", "\\</turn>"), (1, 2, "assistant", "ok"),
         (2, None, None, None), (2, 0, "a>b <", ""), (2, 0, "a>b <", ""), (None, 0, "user", "é\n<")]


def test_turns_read_back_exactly(spark):
    turns = spark.createDataFrame([(*t, "own") for t in TURNS],
                                  "conv_id long, turn long, role string, text string, formatted string")
    rows = format_conversations(turns).withColumn("read", parse_turns(F.col("formatted"))).collect()
    read = {r.conv_id: [tuple(t) for t in r.read] for r in rows}
    assert read == {1: [("user", "\\</turn>"), ("assistant", "<turn x></turn>\\"), ("assistant", "ok")],
                    2: [("a>b <", ""), ("a>b <", ""), ("", "")], None: [("user", "é\n<")]}
    first = next(r for r in rows if r.conv_id == 1)
    assert "".join(s.text for s in first.segments) == first.formatted
    assert first.formatted.count("<turn assistant>") == 1
    assert [s.text for s in first.segments if s.trained][-1] == "ok"
    assert format_conversations(turns.limit(0)).count() == 0


def test_the_curve_visits_neighbouring_cells(spark):
    cells = spark.range(512).selectExpr("int(id div 64) a", "int(id div 8 % 8) b", "int(id % 8) c")
    rows = sorted(cells.select(hilbert_index([F.col(c) for c in "abc"], 3).alias("at"), "*").collect())
    assert [r["at"] for r in rows] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_gapless_and_narrow(spark, scratch_dir):
    docs = spark.range(1003).select("id", F.when(F.col("id") % 9 > 0, F.col("id") % 7).alias("n"),
                                    F.concat(F.lit("s"), F.col("id") % 5).alias("source"))
    cut = hilbert_shards(docs, "id", ["n", "source"], 8)
    rows = cut.groupBy("shard").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("slot")).alias("s")).collect()
    assert sorted(r.shard for r in rows) == list(range(8)) and {r.n for r in rows} == {125, 126}
    assert all(r.s == list(range(r.n)) for r in rows)
    write_shards(cut, scratch_dir + "/shards")
    assert spark.read.parquet(scratch_dir + "/shards").count() == 1003
    assert hilbert_shards(docs.limit(0), "id", ["n"], 8).count() == 0


def test_long_strings_spread_over_the_cells_and_no_column_is_lost(spark):
    docs = spark.range(2000).select("id", F.concat(F.lit("crawl-20"), F.col("id") % 20 + 10).alias("source"),
                                    F.lit("own").alias("position"), F.lit("own").alias("_part"))
    cut = hilbert_shards(docs, "id", ["source"], 4)
    assert cut.select("curve").distinct().count() >= 15
    assert cut.where("position = 'own' and _part = 'own'").count() == 2000
    bounds = cut.groupBy("shard").agg(F.min("source").alias("low"), F.max("source").alias("high")).orderBy("shard").collect()
    assert all(a.high <= b.low for a, b in zip(bounds, bounds[1:]))


def test_captures_meet_the_list_of_their_day(spark):
    entries = spark.createDataFrame(
        [("bad.example", "spam", "2024-02-01", True), ("bad.example", None, "2024-05-01", False),
         ("a.bad.example", "malware", "2024-03-01", True), (None, "spam", "2024-01-01", True)],
        "domain string, category string, day string, listed boolean"
    ).withColumn("listed_at", F.to_timestamp("day"))
    captures = spark.createDataFrame(
        [(1, "https://bad.example/x", "2024-01-31"), (2, "https://BAD.example:80/x", "2024-02-01"),
         (3, "http://u@a.bad.example", "2024-04-01"), (4, "http://a.bad.example", "2024-06-01"),
         (5, "http://bad.example", "2024-05-01"), (6, None, "2024-03-01"), (7, "junk", "2024-03-01"),
         (8, "http://bad.example", None), (9, "http://notbad.example", "2024-03-01")],
        "page_id long, url string, day string").withColumn("fetched_at", F.to_timestamp("day"))
    found = {r.page_id: (r.domain, r.category) for r in judge_captures(captures, entries).collect() if r.blocked}
    assert found == {2: ("bad.example", "spam"), 3: ("a.bad.example", "malware"), 4: ("a.bad.example", "malware")}
    assert judge_captures(captures, entries.limit(0)).where("not blocked").count() == 9


def test_a_delisting_ends_only_its_own_category(spark):
    entries = spark.createDataFrame(
        [("bad.example", "spam", "2024-01-01", True), ("bad.example", "malware", "2024-02-01", True),
         ("bad.example", "spam", "2024-03-01", False), ("bad.example", None, "2024-05-01", False)],
        "domain string, category string, day string, listed boolean"
    ).withColumn("listed_at", F.to_timestamp("day"))
    captures = spark.createDataFrame(
        [(k, "http://bad.example", f"2024-0{k}-15") for k in range(1, 6)],
        "page_id long, url string, day string").withColumn("fetched_at", F.to_timestamp("day"))
    found = {r.page_id: r.category for r in judge_captures(captures, entries).collect()}
    assert found == {1: "spam", 2: "malware", 3: "malware", 4: "malware", 5: None}


def vectors(spark, rng):
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(1500, 64)))]
    rows += [(2000 + k, rows[0][1]) for k in range(60)]
    rows += [(3000, None), (3020, [0.0] * 64), (3040, [1.0, None]), (3060, [float("nan")] * 64), (None, [1.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_repeated_rows_take_no_places(spark):
    rows = [(k, [1.0, float(k)]) for k in range(1, 31)]
    table = spark.createDataFrame(rows + rows[:1] * 2 + rows[-1:], "vec_id long, embedding array<double>")
    found = top_inner_products(table, F.col("id") == 1, 20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(30, 10, -1))


def test_searches_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("reportpulse.llm.vector_blocks.BLOCK_VECTORS", 600)
    table = vectors(spark, np.random.default_rng(4))
    rows = {r.vec_id: np.array(r.embedding) for r in table.where("vec_id < 3000").collect()}
    ids = np.array(sorted(rows))
    held = np.array([rows[k] for k in ids])

    def expected(query, scores, k=20):
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:k]
        return [(int(ids[j]), scores[j]) for j in order]

    def found(result):
        hits = {}
        for r in result.orderBy("query_id", "rank").collect():
            hits.setdefault(r.query_id, []).append((r.vec_id, r.score))
        return hits

    asked = F.col("id") % 100 == 0
    whole = np.floor(held * 64).astype(int)
    exact = found(top_inner_products(table, asked, 20))
    assert all(exact[q] == expected(q, whole @ whole[ids == q][0]) for q in ids if q % 100 == 0)
    near = found(nearest_neighbours(table, asked, 20))
    recall = [len(dict(near[q]).keys() & dict(expected(q, held @ held[ids == q][0])).keys()) / 20
              for q in ids if q % 100 == 0]
    assert np.mean(recall) >= 0.9
    # Copies of the query tie for the first places and come in the order of their ids.
    assert [k for k, _ in near[0]] == list(range(2000, 2020))
    assert nearest_neighbours(table.limit(0), asked, 20).count() == 0
