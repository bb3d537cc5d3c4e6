"""Property tests: random small documents through the Spark text and scoring jobs agree
with the brute-force versions, and the scoring laws hold whatever the input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reportpulse.config import TokenProfile
from reportpulse.operators import sentiment as sen
from reportpulse.operators.sentences import TextRules, sentence_tokens
from tests import brute_force as ref

# Made-up word pools for generated documents: lexicon words (one in both lists), filler
# words, stopwords, short words, abbreviations, numbers and punctuation.
POSITIVE = ("alza", "mejora", "repunte", "ajuste")
NEGATIVE = ("caída", "crisis", "ajuste", "déficit")
FILLER = ("bolsa", "tasas", "deuda", "renta", "bonos", "inflación", "mercado_real", "Índice")
STOPS = ("para", "entre", "sobre")
OTHER = ("no", "año", "Sr.", "EE.UU.", "2016", "3,5%", "tasa_2016", "____", "¿sube?", "fin.",
         "hoy!", "infla-\nción", "ca-\r\nída", "eco-\n\nnomía")
SPACES = (" ", "  ", "\t", "\n", "\r\n", " ", " ", "\x85")

WORD = st.sampled_from(POSITIVE + NEGATIVE + FILLER + STOPS + OTHER)
DOC = st.lists(st.tuples(WORD, st.sampled_from(SPACES)), min_size=0, max_size=80).map(
    lambda ws: "".join(w + s for w, s in ws))

STOPWORDS = tuple(sorted(ref.stopword_set(STOPS)))
ABBREVIATIONS = ("sr", "ee.uu")


def rules(trim):
    return TextRules(STOPWORDS, ABBREVIATIONS, TokenProfile(trim=trim))


PROPERTY = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROPERTY
@given(docs=st.lists(st.one_of(st.none(), DOC), min_size=1, max_size=8),
       trim=st.sampled_from([0.0, 0.1, 0.3]))
def test_sentence_tokens_match_the_brute_force_version(spark, docs, trim):
    df = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(docs)],
                               "doc_path string, text string")
    got = {(r["doc_path"], r["sent_idx"]): r["tokens"]
           for r in sentence_tokens(df, rules(trim)).collect()}
    want = {}
    for i, t in enumerate(docs):
        for idx, toks in ref.kept_sentences(t, set(STOPWORDS), set(ABBREVIATIONS), trim):
            want[(f"d{i}", idx)] = toks
    assert got == want


@PROPERTY
@given(docs=st.lists(DOC, min_size=1, max_size=8))
def test_scores_are_bounded_swap_negates_and_counts_are_ordered(spark, docs):
    df = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(docs)],
                               "doc_path string, text string")
    lex = sen.Lexicon(tuple(sorted(set(POSITIVE))), tuple(sorted(set(NEGATIVE))))
    r = rules(0.0)
    plain = {x["doc_path"]: x for x in sen.score_documents(df, r, lex).collect()}
    swapped = {x["doc_path"]: x for x in sen.score_documents(df, r, lex.swapped()).collect()}
    spread = {x["doc_path"]: x for x in sen.score_documents(df.repartition(3), r, lex).collect()}
    for key, row in plain.items():
        text = docs[int(key[1:])]
        want = ref.score_document(ref.kept_sentences(text, set(STOPWORDS), set(ABBREVIATIONS), 0.0),
                                  set(lex.positive), set(lex.negative))
        assert (row["n_scored"], row["n_sentences"]) == want[1:]
        if row["score"] is None:
            assert want[0] is None and swapped[key]["score"] is None
        else:
            assert abs(row["score"] - want[0]) < 1e-12
            assert -2.0 <= row["score"] <= 2.0
            assert abs(row["score"] + swapped[key]["score"]) < 1e-12
        if row["n_sentences"] is not None:
            assert row["n_scored"] <= row["n_sentences"]
        assert spread[key].asDict() == row.asDict()
