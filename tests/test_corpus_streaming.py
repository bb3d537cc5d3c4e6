"""Listing, keys, extraction and incremental ingest on generated files; streaming
restarts; streaming results equal to batch results."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from reportpulse.functions.dates import utc_month_end
from reportpulse.operators import corpus as C
from reportpulse.plans import corpus as CP
from reportpulse.plans import sentiment as SP
from reportpulse.plans import streams as ST
from reportpulse.plans.context import Corpus
from reportpulse.plans.refresh import refresh_index
from reportpulse.streaming.ingest import IngestStream
from reportpulse.streaming.scores import ScoreStream
from reportpulse.streaming import tables
from reportpulse.streaming.tables import MonthlyLog

ROOT = "/data/informes"
SPANISH = "la inflación y el mercado de bonos con las tasas del banco central " * 3


def docx(paragraphs, created):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        body = "".join(f"<w:p><w:r><w:t>{p[:5]}</w:t></w:r><w:r><w:t>{p[5:]}</w:t></w:r></w:p>"
                       for p in paragraphs)
        z.writestr("word/document.xml",
                   '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
                   f"<w:body>{body}</w:body></w:document>")
        z.writestr("docProps/core.xml", '<cp:coreProperties xmlns:dcterms="http://purl.org/dc/terms/">'
                   f"<dcterms:created>{created}</dcterms:created></cp:coreProperties>")
    return buf.getvalue()


def pptx(slides, created):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for n, text in slides.items():
            z.writestr(f"ppt/slides/slide{n}.xml",
                       '<p:sld xmlns:p="http://schemas.openxmlformats.org/presentationml/2006/main" '
                       'xmlns:a="http://schemas.openxmlformats.org/drawingml/2006/main">'
                       f"<a:t>{text}</a:t></p:sld>")
        z.writestr("docProps/core.xml", '<cp:coreProperties xmlns:dcterms="http://purl.org/dc/terms/">'
                   f"<dcterms:created>{created}</dcterms:created></cp:coreProperties>")
    return buf.getvalue()


def files_table(spark, items):
    t = dt.datetime(2016, 5, 1)
    return spark.createDataFrame([(f"{ROOT}/{p}", t, len(b), b) for p, b in items],
                                 "path string, modification_time timestamp, length bigint, content binary")


def generated_files():
    # A made-up corpus for the test, broken files included on purpose: a docx that is not a
    # zip, a pdf stub, an empty file and a Latin-1 text that is not valid UTF-8.
    return [
        ("firma/2016/Año.TXT", "﻿".encode() + ("Año\r\n" + SPANISH).encode("utf-8")),
        ("firma/2016/a.txt", SPANISH.encode()),
        ("firma/2016/a.docx", docx(["uno dos", "tres"], "2016-02-01T10:00:00Z")),
        ("firma/2016/deck.pptx", pptx({10: "diez", 2: "dos"}, "2016-03-01T00:00:00Z")),
        ("firma/2016/roto.docx", b"not a zip"),
        ("firma/2016/informe.pdf", b"%PDF-1.4"),
        ("firma/2016/tabla.xls", b"xx"),
        ("firma/2016/_vacio.txt", b""),
        ("firma/2016/latin.txt", "inflación".encode("latin-1")),
        ("firma/2017/ya.txt", SPANISH.encode()),
    ]


def write_inputs(spark, folder, items, stored=("firma/2017/ya",)):
    files_table(spark, items).write.mode("overwrite").parquet(os.path.join(folder, "report_files.parquet"))
    spark.createDataFrame([(f"store/{k}.json", "texto", None, "es") for k in stored],
                          "doc_path string, text string, metadata map<string,string>, lang string") \
        .write.mode("overwrite").parquet(os.path.join(folder, "report_docs.parquet"))
    # A made-up two-language word profile.
    spark.createDataFrame([("es", "inflación", 1.0), ("es", "mercado", 1.0), ("en", "market", 1.0)],
                          "lang string, word string, weight double") \
        .write.mode("overwrite").parquet(os.path.join(folder, "lang_profiles.parquet"))


def test_scan_keys_and_extraction(spark):
    files = files_table(spark, generated_files())
    listed = C.scan_corpus(files)
    assert {r["path"].rsplit("/", 1)[1] for r in listed.collect()} == {
        "Año.TXT", "a.txt", "a.docx", "deck.pptx", "roto.docx", "informe.pdf", "_vacio.txt",
        "latin.txt", "ya.txt"}
    keys = {r["path"].rsplit("/", 1)[1]: r["doc_key"] for r in C.document_keys(listed, ROOT).collect()}
    assert keys["Año.TXT"] == "firma/2016/Ano" and keys["a.txt"] == keys["a.docx"] == "firma/2016/a"
    got = {r["path"].rsplit("/", 1)[1]: r for r in C.extract(listed).collect()}
    assert got["Año.TXT"]["text"].startswith("Año\r\n") and got["Año.TXT"]["error"] is None
    assert got["a.docx"]["text"] == "uno dos\ntres"
    assert got["a.docx"]["created"] == "2016-02-01T10:00:00Z"
    assert got["deck.pptx"]["text"] == "dos\ndiez"
    for bad in ("roto.docx", "informe.pdf", "_vacio.txt", "latin.txt"):
        assert got[bad]["text"] is None and got[bad]["error"], bad


def test_batch_ingest_is_incremental(spark, scratch_dir):
    write_inputs(spark, scratch_dir, generated_files())
    docs, rejects = CP.ingest_batch(Corpus(spark, scratch_dir), ROOT)
    rows = {r["doc_key"]: r for r in docs.collect()}
    assert set(rows) == {"firma/2016/Ano", "firma/2016/a", "firma/2016/deck"}
    assert rows["firma/2016/a"]["source_path"].endswith("/a.docx")
    assert rows["firma/2016/Ano"]["lang"] == "es"
    assert {r["path"].rsplit("/", 1)[1] for r in rejects.collect()} == {
        "roto.docx", "informe.pdf", "_vacio.txt", "latin.txt"}
    stored = ["firma/2017/ya"] + list(rows)
    write_inputs(spark, scratch_dir, generated_files(), stored)
    assert CP.ingest_batch(Corpus(spark, scratch_dir), ROOT)[0].count() == 0


def test_stream_ingest_survives_a_restart(spark, scratch_dir):
    inputs = os.path.join(scratch_dir, "in")
    write_inputs(spark, inputs, generated_files()[:4])
    listing = os.path.join(scratch_dir, "listing")
    files_table(spark, generated_files()[:4]).write.parquet(os.path.join(listing, "part=1"))
    c = Corpus(spark, inputs)
    out = os.path.join(scratch_dir, "out")
    job = IngestStream(spark, c.docs, c.table("lang_profiles"), out, ROOT)
    job.run(listing, os.path.join(out, "_checkpoint"))
    first = {r["doc_key"] for r in job.documents().collect()}
    assert first == {"firma/2016/Ano", "firma/2016/a", "firma/2016/deck"}
    files_table(spark, generated_files()[4:]).write.parquet(os.path.join(listing, "part=2"))
    job = IngestStream(spark, c.docs, c.table("lang_profiles"), out, ROOT)
    job.run(listing, os.path.join(out, "_checkpoint"))
    docs = job.documents()
    assert docs.count() == docs.select("doc_key").distinct().count() == 3
    manifest = job.manifest.read()
    assert manifest.count() == 3
    rejects = {r["path"].rsplit("/", 1)[1] for r in job.rejects.read().collect()}
    assert rejects == {"roto.docx", "informe.pdf", "_vacio.txt", "latin.txt"}


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_files_of_one_key_in_different_batches_give_the_batch_result(spark, scratch_dir, order):
    files = generated_files()
    inputs, listing, out = (os.path.join(scratch_dir, d) for d in ("in", "listing", "out"))
    write_inputs(spark, inputs, files[1:3])
    c = Corpus(spark, inputs)
    for part in order:
        files_table(spark, [files[part]]).write.parquet(os.path.join(listing, f"part={part}"))
        job = IngestStream(spark, c.docs, c.table("lang_profiles"), out, ROOT)
        job.run(listing, os.path.join(out, "_checkpoint"))
    expected = CP.ingest_batch(c, ROOT)[0]
    assert rows_of(job.documents(), ["doc_key"]) == rows_of(expected, ["doc_key"])
    assert job.documents().columns == expected.columns


def test_an_unfinished_score_update_is_not_read_and_can_be_repeated(spark, scratch_dir):
    schema = "doc_path string, created timestamp, score double"
    path = os.path.join(scratch_dir, "scores")
    log = MonthlyLog(spark, path, schema, "doc_path", utc_month_end("created"))
    jan, feb = dt.datetime(2016, 1, 5), dt.datetime(2016, 2, 5)

    def scores():
        return {r["doc_path"]: (r["month"].month, r["score"]) for r in log.read().collect()}

    assert scores() == {}
    log.append(spark.createDataFrame([("a", jan, 1.0), ("b", jan, None)], schema), 0)
    update = spark.createDataFrame([("a", feb, 2.0)], schema)
    log.append(update, 1)
    assert scores() == {"a": (2, 2.0), "b": (1, None)}
    os.remove(os.path.join(path, "epoch=1", "_SUCCESS"))  # as if the job had stopped halfway
    assert scores() == {"a": (1, 1.0), "b": (1, None)}
    log.append(update, 1)
    assert scores() == {"a": (2, 2.0), "b": (1, None)}
    assert {r["month"].month for r in log.months_of(1).collect()} == {1, 2}


def rows_of(df, key):
    return {tuple(r[c] for c in key): r.asDict() for r in df.collect()}


def close(a, b):
    for k in a:
        x, y = a[k], b[k]
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 1e-9:
                return False
        elif x != y:
            return False
    return True


def test_a_long_log_is_read_from_its_last_snapshot(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "EPOCHS_PER_SNAPSHOT", 3)
    schema, path = "doc_path string, created timestamp, score double", f"{scratch_dir}/log"

    def opened():
        return MonthlyLog(spark, path, schema, "doc_path", utc_month_end("created"))

    def changes(epoch):
        # Every epoch moves one report to another month and changes the score of another.
        rows = [(f"r{epoch % 4}", dt.datetime(2016, 1 + epoch % 5, 9), float(epoch)), ("r9", dt.datetime(2016, 7, 1), -1.0 * epoch)]
        return spark.createDataFrame(rows, schema), rows

    log, expected, files = opened(), {}, []
    for epoch in range(10):
        rows, plain = changes(epoch)
        if epoch == 6:
            # The run stops after the snapshot was written and before it counts.
            starts = MonthlyLog._start_anew
            with monkeypatch.context() as m:
                m.setattr(MonthlyLog, "_start_anew", lambda self, epoch: (
                    self._write(self.read(before=epoch).limit(1).withColumn("gone", F.lit(False)),
                                self._folder(epoch), epoch - 1), 1 / 0))
                with pytest.raises(ZeroDivisionError):
                    log.append(rows, epoch)
            assert MonthlyLog._start_anew is starts
            log = opened()
            assert {r.doc_path: r.score for r in log.read().collect()} == expected
        log.append(rows, epoch)
        expected |= {key: score for key, _, score in plain}
        files.append(len(log._rows().inputFiles()))
        assert {r.doc_path: r.score for r in opened().read().collect()} == expected
    assert log.since == 9 and max(files[3:]) <= max(files[:6]) + 2


def test_streams_equal_batch(spark, small, scratch_dir):
    batch = rows_of(SP.score_reports(spark, small), ["doc_path"])
    streamed = rows_of(ST.stream_document_scores(spark, small, os.path.join(scratch_dir, "s")), ["doc_path"])
    assert batch.keys() == streamed.keys()
    assert all(close(batch[k], streamed[k]) for k in batch)
    bi = rows_of(SP.monthly_sentiment_index(spark, small), ["month"])
    si = rows_of(ST.stream_monthly_index(spark, small, os.path.join(scratch_dir, "i")), ["month"])
    assert bi.keys() == si.keys()
    assert all(close(bi[k], si[k]) for k in bi)


def test_clean_manifest_choice_gaps_and_buckets(spark):
    from reportpulse.operators import manifest as M
    rows = [("b/x.pdf", "store/x.json", "es", "2016-01-01"), ("a/x.pdf", "store/x.json", "es", "2016-02-01"),
            ("a/x.pdf", "store/x.json", "es", "2016-02-01"), ("y.pdf", "store/y.json", None, ""),
            ('q,"z".pdf', "store/gone.json", "en", "sin fecha")]
    man = spark.createDataFrame(rows, "source_path string, doc_path string, lang string, created string")
    clean = {r["doc_path"]: r for r in M.clean_manifest(man).collect()}
    assert clean["store/x.json"]["source_path"] == "a/x.pdf" and clean["store/x.json"]["n_rows"] == 3
    assert clean["store/y.json"]["lang_bucket"] == "other"
    assert clean["store/gone.json"]["source_path"] == 'q,"z".pdf'
    docs = spark.createDataFrame([("store/x.json",), ("store/y.json",), ("store/new.json",)], "doc_path string")
    gaps = {(r[0], r[1]): r[2] for r in M.manifest_gaps(man, docs).collect()}
    assert gaps == {("unlisted", "store/new.json"): 0, ("orphan", "store/gone.json"): 1,
                    ("repeated", "store/x.json"): 2}
    counts = {r[0]: (r[1], r[2]) for r in M.language_counts(M.clean_manifest(man)).collect()}
    assert counts == {"es": (1, 1), "other": (2, 0)}


def test_stream_scores_with_late_rows_restart_and_replay(spark, small, scratch_dir):
    manifest = spark.read.parquet(os.path.join(small, "report_manifest.parquet"))
    listing = os.path.join(scratch_dir, "manifest")
    # Rows arrive in four files in hash order, so a document's chosen row (smallest source
    # path) often comes after a worse one and must replace it.
    parts = manifest.withColumn("_p", F.pmod(F.xxhash64("source_path", "created"), F.lit(4)))
    c = Corpus(spark, small)
    out = os.path.join(scratch_dir, "out")

    def run_stream():
        job = ScoreStream(spark, c.docs, c.rules, c.lexicon, out, with_index=True)
        job.run(listing, os.path.join(out, "_checkpoint"), max_files_per_trigger=1)
        return job

    for p in (0, 1):
        parts.where(F.col("_p") == p).drop("_p").write.parquet(os.path.join(listing, f"part={p}"))
    run_stream()
    for p in (2, 3):
        parts.where(F.col("_p") == p).drop("_p").write.parquet(os.path.join(listing, f"part={p}"))
    job = run_stream()

    batch = rows_of(SP.score_reports(spark, small), ["doc_path"])
    streamed = rows_of(job.score_table(), ["doc_path"])
    assert batch.keys() == streamed.keys()
    assert all(close(batch[k], streamed[k]) for k in batch)
    bi = rows_of(SP.monthly_sentiment_index(spark, small), ["month"])
    si = rows_of(job.monthly_index(), ["month"])
    assert bi.keys() == si.keys()
    assert all(close(bi[k], si[k]) for k in bi)

    # Replaying the last epoch (as after a failure) finds its scores: nothing changes.
    last = max(int(d.split("=")[1]) for d in os.listdir(os.path.join(out, "scores")))
    job.process(spark.createDataFrame([], "doc_path string, best struct<source_path:string,"
                                          "created:string,lang:string>"), last)
    assert rows_of(job.score_table(), ["doc_path"]).keys() == batch.keys()
    again = rows_of(job.monthly_index(), ["month"])
    assert all(close(bi[k], again[k]) for k in bi)


def test_ingest_store_appends_once_and_derives_its_manifest(spark, scratch_dir):
    inputs = os.path.join(scratch_dir, "in")
    write_inputs(spark, inputs, generated_files())
    out = os.path.join(scratch_dir, "out")
    store = CP.IngestStore(Corpus(spark, inputs), out, ROOT)
    first = {r["doc_key"]: r for r in store.run().collect()}
    assert set(first) == {"firma/2016/Ano", "firma/2016/a", "firma/2016/deck"}
    assert first["firma/2016/a"]["created"] == "2016-02-01T10:00:00Z"
    manifest = {r["doc_path"]: r for r in store.manifest().collect()}
    assert set(manifest) == {f"store/{k}.json" for k in first}
    assert manifest["store/firma/2016/Ano.json"]["created"] == ""
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert {r["path"].rsplit("/", 1)[1] for r in rejects.collect()} == {
        "roto.docx", "informe.pdf", "_vacio.txt", "latin.txt"}
    again = CP.IngestStore(Corpus(spark, inputs), out, ROOT)
    assert again.run().count() == 0
    merged = again.merged()
    assert merged.where("is_new").count() == 3
    assert merged.count() == merged.select("doc_path").distinct().count() == 4


def test_key_collisions_name_the_file_that_is_kept(spark, scratch_dir):
    write_inputs(spark, scratch_dir, generated_files())
    rows = CP.document_key_collisions(spark, scratch_dir).collect()
    assert [(r["doc_key"], r["n_files"], [p.rsplit("/", 1)[1] for p in r["paths"]],
             r["kept_path"].rsplit("/", 1)[1]) for r in rows] == [
        ("firma/2016/a", 2, ["a.docx", "a.txt"], "a.docx")]


def test_refreshing_the_index_adds_new_reports_once(spark, medium, scratch_dir):
    before = rows_of(SP.monthly_sentiment_index(spark, medium), ["month"])
    first = rows_of(refresh_index(spark, medium, scratch_dir), ["month"])
    again = rows_of(refresh_index(spark, medium, scratch_dir), ["month"])
    added = sum(r["n_new"] for r in first.values())
    assert added > 0
    assert added == sum(r["n_docs"] for r in first.values()) - sum(r["n_docs"] for r in before.values())
    assert all(close({**r, "n_new": 0}, again[k]) for k, r in first.items())
    assert first.keys() == again.keys()
    assert all(close(r, first[k]) for k, r in before.items() if not first[k]["n_new"])


def test_a_supplied_decoder_reads_pdf_once_in_batch_and_stream(spark, scratch_dir):
    # Made-up bytes that only the test's own decoder understands.
    def read(data):
        with open(f"{scratch_dir}/calls", "a") as calls:
            calls.write("x")
        return data.decode().removeprefix("PDF "), None

    table = spark.createDataFrame([("/data/informes/f/2017/a.pdf", "pdf", b"PDF hola")],
                                  "path string, ext string, content binary")
    assert C.extract(table, {"pdf": read}).first().text == "hola"
    write_inputs(spark, scratch_dir, [("/data/informes/f/2017/b.PDF", b"PDF que tal")])
    open(f"{scratch_dir}/calls", "w").close()
    rows = CP.ingest_reports(spark, scratch_dir, f"{scratch_dir}/out", {"pdf": read}).collect()
    assert [r.text for r in rows] == ["que tal"]
    with open(f"{scratch_dir}/calls") as calls:
        assert calls.read() == "x"


def test_text_boxes_are_read_once():
    from reportpulse.sources.decode import decode_docx
    w = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    xml = (f'<w:document xmlns:w="{w}"><w:p><w:r><w:t>uno</w:t><w:box><w:p><w:r><w:t>caja</w:t>'
           "</w:r></w:p></w:box></w:r></w:p></w:document>")
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.writestr("word/document.xml", xml)
    assert decode_docx(data.getvalue())[0] == "uno\ncaja"


def test_language_groups_hold_the_spanish_scores(spark, small, scratch_dir):
    groups = SP.union_groups(spark, small, f"{scratch_dir}/groups")
    spanish = SP.score_reports(spark, small, f"{scratch_dir}/scores")
    assert rows_of(groups.where("lang = 'es'"), ["doc_path"]) == rows_of(spanish, ["doc_path"])
    assert groups.select("lang").distinct().count() > 1
