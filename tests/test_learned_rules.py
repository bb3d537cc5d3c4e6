"""Abbreviations, languages and charsets found from the texts themselves."""

import os

import pytest
from pyspark.sql import functions as F

from reportpulse.operators.abbreviations import learn_abbreviations
from reportpulse.operators.spelling import detect_spelling, learn_spelling
from reportpulse.plans import corpus as C
from reportpulse.plans import manifest as M
from reportpulse.plans import text as T
from reportpulse.sources.decode import decode_legacy
from reportpulse.sources.outputs import write_rejects
from reportpulse.sources.tables import abbreviation_values


def test_planted_abbreviations_are_found(spark):
    # Made-up reports: "fig." goes on, "clientes." ends a disclaimer, "subida" does both.
    texts = [f"Vemos la fig. {k} y la subida. Luego sigue la subida de tasas. Solo para clientes. Fin {k}."
             for k in range(30)] + [None, "", "sr."]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [tuple(r) for r in learn_abbreviations(docs).collect()] == [("fig", 30, 0)]
    assert learn_abbreviations(docs.limit(0)).count() == 0


def test_learned_abbreviations_can_replace_the_list(spark, medium, scratch_dir):
    learned = T.learn_abbreviations(spark, medium, scratch_dir).where("n_period >= 20").collect()
    given = set(abbreviation_values(spark.read.parquet(os.path.join(medium, "abbreviations.parquet"))))
    assert len(learned) >= 5 and {r.abbrev for r in learned} <= given
    same = T.split_sentences(spark, medium)
    ours = T.split_sentences(spark, medium, scratch_dir)
    assert ours.columns == same.columns
    assert abs(ours.count() - same.count()) < 0.02 * same.count()


def test_languages_come_back_from_the_spelling(spark, medium, scratch_dir):
    docs = spark.read.parquet(os.path.join(medium, "report_docs.parquet")).where("trim(lang) != ''")
    hidden = F.crc32("doc_path") % 5 == 0
    model = learn_spelling(docs.where(~hidden))
    kept = docs.where(~hidden).groupBy("lang").count().where("count >= 20").select("lang")
    long = docs.where(hidden & (F.size(F.split("text", " ")) >= 50)).join(kept, "lang", "left_semi")
    found = detect_spelling(long, model).withColumnRenamed("lang", "found").join(long, "doc_path")
    assert found.where("found = lang").count() >= 0.95 * found.count() > 10
    upper = detect_spelling(long.withColumn("text", F.upper("text")), model)
    assert upper.exceptAll(found.select("doc_path", "found")).isEmpty()

    odd = spark.createDataFrame([("a", None), ("b", "12 %"), ("c", "ж"), ("d", "")], "doc_path string, text string")
    assert {r.doc_path: r.lang is None for r in detect_spelling(odd, model).collect()} == {
        "a": True, "b": True, "c": False, "d": True}
    assert detect_spelling(odd, learn_spelling(docs.limit(0))).where("lang is not null").isEmpty()

    rows = M.backfill_languages(spark, medium, scratch_dir)
    blank = spark.read.parquet(os.path.join(medium, "report_docs.parquet")).where("coalesce(trim(lang), '') = ''")
    assert rows.count() == blank.count() == spark.read.parquet(f"{scratch_dir}/store").count()


@pytest.mark.parametrize("charset", ["utf-16", "windows-1252", "macintosh", "ibm850"])
def test_old_charsets_are_recognised(charset):
    text = "Inflación: más caída\r\n"
    assert decode_legacy(text.encode(charset)) == (charset, text)
    assert decode_legacy(text.encode()) is None and decode_legacy(b"") is None


def test_recovered_texts_leave_the_rejects(spark, medium, scratch_dir):
    rejects = C.extraction_rejects(spark, medium).where("ext = 'txt' and error like 'not valid UTF-8%'")
    write_rejects(C.extraction_rejects(spark, medium), f"{scratch_dir}/rejects")
    before = spark.read.parquet(f"{scratch_dir}/rejects").count()
    rows = C.recover_legacy_texts(spark, medium, scratch_dir).collect()
    assert {r.path for r in rows} == {r.path for r in rejects.collect()} and rows
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == before - len(rows)
    assert spark.read.parquet(f"{scratch_dir}/manifest").count() == sum(r.is_new for r in rows)
    again = C.recover_legacy_texts(spark, medium, scratch_dir)
    assert again.count() == len(rows) and again.where("is_new").isEmpty()
