"""Creation dates, ASCII folding of file names and Spanish stems."""

import datetime as dt

from reportpulse.functions.dates import parse_created, utc_month_end
from reportpulse.functions.fold import ascii_fold
from reportpulse.functions.stem import spanish_stem, stem_table


def test_parse_created_accepts_iso_forms_only(spark):
    cases = {
        "2016-01-05T10:00:00Z": dt.datetime(2016, 1, 5, 10),
        "2016-03-31T23:30:00-05:00": dt.datetime(2016, 4, 1, 4, 30),
        "2016-01-20": dt.datetime(2016, 1, 20),
        "2016-07-28 22:15:03": dt.datetime(2016, 7, 28, 22, 15, 3),
        "2016-01-05T10:00Z": dt.datetime(2016, 1, 5, 10),
        "2016-01-05T10:00:00.5+02:00": dt.datetime(2016, 1, 5, 8, 0, 0, 500000),
        "1904-01-01T00:00:00Z": dt.datetime(1904, 1, 1),
        " 2016-01-05": None, "03/04/2016": None, "D:20160101120000": None, "sin fecha": None,
        "": None, "2016-02-30": None, "2016": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", parse_created("t")).collect()}
    assert got == cases


def test_month_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2016-03-31T23:30:00-05:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        month = df.select(utc_month_end(parse_created("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert month == dt.date(2016, 4, 30)


def test_ascii_fold_keeps_case_and_other_characters(spark):
    df = spark.createDataFrame([("Año_en_revisión",), ("ÑANDÚ über",), ("straße ø",),
                                ("Niño",)], "n string")
    got = [r[0] for r in df.select(ascii_fold("n")).collect()]
    assert got == ["Ano_en_revision", "NANDU uber", "straße ø", "Nino"]


def test_snowball_spanish_examples():
    expected = {"recuperación": "recuper", "caída": "caid", "crecimiento": "crecimient",
                "mejoras": "mejor", "mejora": "mejor", "desaceleración": "desaceler",
                "volatilidad": "volatil", "comiéndolo": "com", "rápidamente": "rapid",
                "trabajadoras": "trabaj", "inflación": "inflacion", "bien": "bien",
                "debilidad": "debil", "pérdidas": "perd"}
    assert {w: spanish_stem(w) for w in expected} == expected


def test_stem_table_runs_on_spark(spark):
    df = spark.createDataFrame([("mejoras",), ("mejora",), ("mejoras",), (None,)], "term string")
    got = {r["term"]: r["stem"] for r in stem_table(df).collect()}
    assert got == {"mejoras": "mejor", "mejora": "mejor"}


def test_trailing_line_feeds_late_letters_and_exact_ties(spark):
    from reportpulse.functions.dates import parse_created
    from reportpulse.functions.fold import ascii_fold
    from reportpulse.operators.language import detect_language
    row = spark.createDataFrame([("2016-03-01\n", "Việt Nguyễn")], "d string, n string").select(
        parse_created("d").alias("d"), ascii_fold("n").alias("n")).first()
    assert (row.d, row.n) == (None, "Viet Nguyen")
    profiles = spark.createDataFrame(
        [("es", "a", .1), ("es", "b", .2), ("es", "c", .3), ("en", "a", .3), ("en", "b", .2), ("en", "c", .1)],
        "lang string, word string, weight double")
    docs = spark.createDataFrame([("x", "a b c")], "doc_path string, text string")
    assert detect_language(docs, profiles).first().lang == "en"
