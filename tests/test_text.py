"""Cleaning, trimming, sentence splitting, tokenizing and filtering on hand-made text."""

from pyspark.sql import functions as F

from reportpulse.config import TokenProfile
from reportpulse.operators import sentences as S
from reportpulse.functions.text import (SPACE_START, UNEVEN_SPACE, WHITESPACE_CLASS, WORD_PATTERN,
                                        clean_text)


def docs(spark, *texts):
    return spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)],
                                 "doc_path string, text string")


def rules(stops=(), abbrevs=(), profile=TokenProfile()):
    from reportpulse.functions.text import ASCII_PUNCTUATION
    return S.TextRules(tuple(sorted(set(stops) | set(ASCII_PUNCTUATION))), tuple(abbrevs), profile)


def test_clean_text_joins_line_end_hyphens_and_collapses_space(spark):
    df = docs(spark, "infla-\n\nción  alta\t hoy ", "infla-\r\nción", None, "", "a b\x85c")
    out = {r[0]: r[1] for r in df.select("doc_path", clean_text("text")).collect()}
    assert out == {"d0": "inflación alta hoy", "d1": "infla- ción", "d2": None, "d3": "",
                   "d4": "a b c"}


def test_single_spaces_are_not_replaced(spark):
    row = docs(spark, "a b  c\td \u00a0 e f").select(F.regexp_count("text", F.lit(UNEVEN_SPACE)), clean_text("text")).first()
    assert tuple(row) == (3, "a b c d e f")


def test_trim_keeps_the_middle_positions(spark):
    w = lambda n: " ".join(f"w{i}" for i in range(1, n + 1))
    df = docs(spark, w(10), w(5), w(1), None, w(90))
    out = {r["doc_path"]: (r["n_words"], r["text"]) for r in S.trim_documents(df, 0.1).collect()}
    assert out["d0"] == (10, " ".join(f"w{i}" for i in range(2, 10)))
    assert out["d1"] == (5, "w1 w2 w3 w4")
    assert out["d2"] == (1, "")
    assert out["d3"] == (0, None)
    at3 = {r["doc_path"]: r["text"] for r in S.trim_documents(df, 0.3).collect()}
    assert at3["d4"] == " ".join(f"w{i}" for i in range(28, 63))


def test_sentences_respect_abbreviations_and_round_trip(spark):
    text = "El Sr. Paz habló. ¿Sube 3.5%? Sí. Viven en EE.UU. desde hoy!"
    df = docs(spark, text)
    r = rules(abbrevs=("sr", "ee.uu"), profile=TokenProfile(trim=0.0))
    rows = S.split_sentences(df, r).orderBy("sent_idx").collect()
    sents = [x["sentence"] for x in rows]
    assert sents == ["El Sr. Paz habló.", "¿Sube 3.5%?", "Sí.", "Viven en EE.UU. desde hoy!"]
    assert " ".join(sents) == text
    assert [x["sent_idx"] for x in rows] == [0, 1, 2, 3]


def test_only_the_last_word_before_a_mark_is_looked_up(spark):
    df = docs(spark, "Sube etc.. Baja ETC. Sigue . Cierra a la par, etc.", "etc.", ". . .")
    rows = S.split_sentences(df, rules(abbrevs=("etc",), profile=TokenProfile(trim=0.0)))
    found = {}
    for r in rows.orderBy("doc_path", "sent_idx").collect():
        found.setdefault(r["doc_path"], []).append(r["sentence"])
    assert found == {"d0": ["Sube etc..", "Baja ETC. Sigue .", "Cierra a la par, etc."],
                     "d1": ["etc."], "d2": [".", ".", "."]}


def test_character_classes_agree_with_their_unicode_categories(spark):
    chars = (spark.range(1, 0x110000).where(~F.col("id").between(0xD800, 0xDFFF))
             .select(F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("c")))
    differ = [F.col("c").rlike(a) != F.col("c").rlike(b) for a, b in (
        (WORD_PATTERN, r"[\p{L}\p{N}_]"), (SPACE_START, WHITESPACE_CLASS))]
    assert chars.where(F.col("c").rlike(WORD_PATTERN)).count() > 100_000
    assert chars.where(differ[0] | differ[1]).isEmpty()


def test_empty_and_null_text_give_no_sentences(spark):
    df = docs(spark, "", None, "   ")
    assert S.split_sentences(df, rules(profile=TokenProfile(trim=0.0))).count() == 0


def test_tokenizer_splits_word_and_punctuation_runs(spark):
    df = docs(spark, "¿Subió 3,5%?")
    toks = S.tokenize_sentences(df, rules(profile=TokenProfile(trim=0.0))).first()["tokens"]
    assert toks == ["¿", "subió", "3", ",", "5", "%?"]


def test_token_filter_and_sentence_gate(spark):
    # Sentence one keeps six tokens; sentence two keeps four and is dropped.
    text = ("tasa tasa_real ____ alza PARA alza no año 2016 tasa_2016 #### bolsa. "
            "uno dos tres cuatro cinco seis siete dos.")
    df = docs(spark, text)
    r = rules(stops=("para",), profile=TokenProfile(trim=0.0))
    rows = S.sentence_tokens(df, r).collect()
    assert len(rows) == 1
    assert rows[0]["sent_idx"] == 0
    assert rows[0]["tokens"] == ["tasa", "tasa_real", "____", "alza", "alza", "bolsa"]


def test_document_tokens_concatenate_in_order_and_empty_is_empty(spark):
    text = ("alfa beta gama delta epsilon zeta. corto. "
            "theta iota kappa lambda omega sigma.")
    df = docs(spark, text, None)
    out = {r["doc_path"]: r["tokens"]
           for r in S.document_tokens(df, rules(profile=TokenProfile(trim=0.0))).collect()}
    assert out["d0"] == ["alfa", "beta", "gama", "delta", "epsilon", "zeta",
                         "theta", "iota", "kappa", "lambda", "omega", "sigma"]
    assert out["d1"] == []


def test_ngrams_count_windows_across_sentences(spark):
    df = spark.createDataFrame([("d", ["a", "b", "a", "b"]), ("e", ["x"])],
                               "doc_path string, tokens array<string>")
    got = {(r["doc_path"], r["ngram"]): r["n"] for r in S.document_ngrams(df, 2).collect()}
    assert got == {("d", "a b"): 2, ("d", "b a"): 1}
    tri = S.document_ngrams(df, 3).collect()
    assert sorted((r["ngram"], r["n"]) for r in tri) == [("a b a", 1), ("b a b", 1)]


def test_stopword_set_trims_folds_and_adds_punctuation(spark):
    sw = spark.createDataFrame([("  PARA ",), ("para",), ("también",), ("tambien",), ("",)],
                               "word string")
    words = {r[0] for r in S.stopword_set(sw).collect()}
    assert {"para", "también", "tambien"} <= words
    assert "" not in words
    assert len(words) == 3 + 32


def test_ngrams_are_counted_without_a_shuffle(spark, capsys):
    docs = [("a", "x y x y x".split()), ("b", ["x"]), ("c", []), ("d", None), (None, ["x", "y"])]
    counts = S.document_ngrams(spark.createDataFrame(docs, "doc_path string, tokens array<string>"), 2)
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(map(tuple, counts.collect()), key=str) == [("a", "x y", 2), ("a", "y x", 2), (None, "x y", 1)]
    twice = spark.createDataFrame(docs + docs[:1] + docs[-1:], "doc_path string, tokens array<string>")
    assert sorted(map(tuple, S.document_ngrams(twice, 2).collect()), key=str) == [
        ("a", "x y", 4), ("a", "y x", 4), (None, "x y", 2)]
