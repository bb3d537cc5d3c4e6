"""Readers and writers: folder listings, JSON stores, manifests, word lists and the
score, index and vocabulary tables round-trip."""

import datetime as dt
import json
import os

from reportpulse.plans.topics import TopicInputs
from reportpulse.sources import files as FS
from reportpulse.sources import outputs as OUT


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    mode = "wb" if isinstance(data, bytes) else "w"
    with open(path, mode) as f:
        f.write(data)


def test_corpus_folder_listing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "informes")
    write(f"{root}/firma/2016/Informe anual.txt", b"uno")
    write(f"{root}/firma/2016/otro.PDF", b"%PDF")
    write(f"{root}/firma/2017/_oculto.txt", b"x")
    files = {r["path"]: r for r in FS.read_corpus_files(spark, root).collect()}
    assert set(files) == {f"{root}/firma/2016/Informe anual.txt", f"{root}/firma/2016/otro.PDF"}
    assert all(r["length"] == len(r["content"]) for r in files.values())


def test_document_store_reads_json_with_relative_paths(spark, scratch_dir):
    store = os.path.join(scratch_dir, "work", "store")
    write(f"{store}/firma/2016/año uno.json",
          json.dumps({"contenido": "Texto.", "metadata": {"Creation-Date": "2016-01-02"},
                      "idioma": "es"}))
    # Made-up broken file for the test: not valid JSON.
    write(f"{store}/firma/2016/roto.json", "{no es json")
    write(f"{store}/firma/2016/notas.txt", "ignored")
    write(f"{store}/firma/2017/vacio.json", json.dumps({"contenido": None, "idioma": ""}))
    write(f"{store}/firma/2017/lista.json",
          json.dumps({"contenido": "Otro.", "metadata": {"Author": ["a", "b"]}, "idioma": "es"}))
    docs = {r["doc_path"]: r for r in FS.read_document_store(spark, store).collect()}
    assert set(docs) == {"store/firma/2016/año uno.json", "store/firma/2016/roto.json",
                         "store/firma/2017/vacio.json", "store/firma/2017/lista.json"}
    ok = docs["store/firma/2016/año uno.json"]
    assert (ok["text"], ok["lang"], ok["metadata"]["Creation-Date"]) == ("Texto.", "es", "2016-01-02")
    assert docs["store/firma/2016/roto.json"]["text"] is None
    empty = docs["store/firma/2017/vacio.json"]
    assert (empty["text"], empty["metadata"], empty["lang"]) == (None, None, "")
    listed = docs["store/firma/2017/lista.json"]
    assert listed["text"] == "Otro." and listed["metadata"]["Author"] is not None


def test_manifest_prefers_the_curated_file(spark, scratch_dir):
    work = os.path.join(scratch_dir, "work")
    write(f"{work}/procesados.csv", '"/data/a,""b"".pdf",store/a.json,es,2016-01-01\n')
    rows = FS.read_manifest(spark, work).collect()
    assert [tuple(r) for r in rows] == [('/data/a,"b".pdf', "store/a.json", "es", "2016-01-01")]
    write(f"{work}/metadata.csv", "/data/c.pdf,store/c.json,en,\n")
    rows = FS.read_manifest(spark, work).collect()
    assert [r["doc_path"] for r in rows] == ["store/c.json"]


def test_word_list_files(spark, scratch_dir):
    write(f"{scratch_dir}/stop.txt", "para\n  Tambien \n\npara\n")
    assert [r["word"] for r in FS.read_stopwords(spark, f"{scratch_dir}/stop.txt").collect()] == [
        "para", "  Tambien ", "", "para"]
    write(f"{scratch_dir}/lex.json", json.dumps({"mejora": ["alza", "alza"], "deterioro": ["caída"]}))
    got = sorted(tuple(r) for r in FS.read_lexicon(spark, f"{scratch_dir}/lex.json").collect())
    assert got == [("deterioro", "caída"), ("mejora", "alza"), ("mejora", "alza")]


def test_score_and_index_tables_round_trip(spark, scratch_dir):
    rows = [("store/a.json", "/d/a.pdf", "es", dt.datetime(2016, 1, 31, 23, 0), 1.5, 2, 3),
            ("store/b.json", "/d/b.pdf", "es", dt.datetime(2016, 3, 1), None, 0, 4)]
    scores = spark.createDataFrame(rows, OUT.SCORE_SCHEMA)
    OUT.write_scores(scores, f"{scratch_dir}/scores")
    back = sorted(tuple(r) for r in OUT.read_scores(spark, f"{scratch_dir}/scores").collect())
    assert back == sorted(rows)
    months = sorted(os.listdir(f"{scratch_dir}/scores"))
    assert [m for m in months if m.startswith("month=")] == ["month=2016-01-31", "month=2016-03-31"]
    index = spark.createDataFrame([(dt.date(2016, 2, 29), 0, None, None, None),
                                   (dt.date(2016, 1, 31), 1, 2, 3, 1.5)], OUT.INDEX_SCHEMA)
    OUT.write_index_csv(index, f"{scratch_dir}/index")
    csvs = [f for f in os.listdir(f"{scratch_dir}/index") if f.endswith(".csv")]
    assert len(csvs) == 1
    with open(f"{scratch_dir}/index/{csvs[0]}") as f:
        lines = f.read().splitlines()
    assert lines[0] == "month,n_docs,n_scored,n_sentences,score"
    assert [ln.split(",")[0] for ln in lines[1:]] == ["2016-01-31", "2016-02-29"]
    assert sorted(tuple(r) for r in OUT.read_index_csv(spark, f"{scratch_dir}/index").collect()) == \
        sorted(tuple(r) for r in index.collect())


def test_vocabulary_and_counts_round_trip(spark, scratch_dir):
    vocab = spark.createDataFrame([(0, "tasa", 2), (1, "alza", 2)], "term_id int, term string, doc_freq bigint")
    bow = spark.createDataFrame([("store/a.json", 0, 3), ("store/b.json", 1, 1)],
                                "doc_path string, term_id int, n bigint")
    TopicInputs(vocab, bow, bow.limit(0)).save(f"{scratch_dir}/topics")
    v, b = TopicInputs.load(spark, f"{scratch_dir}/topics")
    assert sorted(tuple(r) for r in v.collect()) == sorted(tuple(r) for r in vocab.collect())
    assert sorted(tuple(r) for r in b.collect()) == sorted(tuple(r) for r in bow.collect())
