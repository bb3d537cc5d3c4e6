"""Spanish stemming by the published Snowball algorithm.

Stemming is applied to a vocabulary, not to every token: ``stem_table`` takes the distinct
terms of a corpus (a table that grows with the vocabulary, not with the text), stems them in
Arrow batches and returns ``(term, stem)`` rows that are joined back to the tokens.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOWELS = "aeiouáéíóúü"

# Suffix lists of the Snowball Spanish stemmer, as published.
ATTACHED_PRONOUNS = ("me", "se", "sela", "selo", "selas", "selos", "la", "le", "lo",
                     "las", "les", "los", "nos")
PRONOUN_VERB_ENDINGS = ("iéndo", "ándo", "ár", "ér", "ír", "ando", "iendo", "ar", "er", "ir",
                        "yendo")
STEP1_PLAIN = ("anza", "anzas", "ico", "ica", "icos", "icas", "ismo", "ismos", "able", "ables",
               "ible", "ibles", "ista", "istas", "oso", "osa", "osos", "osas", "amiento",
               "amientos", "imiento", "imientos")
STEP1_IC = ("adora", "ador", "ación", "adoras", "adores", "aciones", "ante", "antes", "ancia",
            "ancias")
STEP1_LOG = ("logía", "logías")
STEP1_U = ("ución", "uciones")
STEP1_ENTE = ("encia", "encias")
STEP1_AMENTE = ("amente",)
STEP1_MENTE = ("mente",)
STEP1_IDAD = ("idad", "idades")
STEP1_IV = ("iva", "ivo", "ivas", "ivos")
STEP2A = ("ya", "ye", "yan", "yen", "yeron", "yendo", "yo", "yó", "yas", "yes", "yais", "yamos")
STEP2B_GU = ("en", "es", "éis", "emos")
STEP2B_DELETE = (
    "arían", "arías", "arán", "arás", "aríais", "aría", "aréis", "aríamos", "aremos", "ará",
    "aré", "erían", "erías", "erán", "erás", "eríais", "ería", "eréis", "eríamos", "eremos",
    "erá", "eré", "irían", "irías", "irán", "irás", "iríais", "iría", "iréis", "iríamos",
    "iremos", "irá", "iré", "aba", "ada", "ida", "ía", "ara", "iera", "ad", "ed", "id", "ase",
    "iese", "aste", "iste", "an", "aban", "ían", "aran", "ieran", "asen", "iesen", "aron",
    "ieron", "ado", "ido", "ando", "iendo", "ió", "ar", "er", "ir", "as", "abas", "adas",
    "idas", "ías", "aras", "ieras", "ases", "ieses", "ís", "áis", "abais", "íais", "arais",
    "ierais", "aseis", "ieseis", "asteis", "isteis", "ados", "idos", "amos", "ábamos",
    "íamos", "imos", "áramos", "iéramos", "iésemos", "ásemos")
STEP3_DELETE = ("os", "a", "o", "á", "í", "ó")
STEP3_E = ("e", "é")
ACUTE = str.maketrans("áéíóú", "aeiou")


def _regions(w: str) -> tuple[int, int, int]:
    n = len(w)

    def is_v(i: int) -> bool:
        return w[i] in VOWELS

    def after_next(start: int, want_vowel: bool) -> int:
        for i in range(start, n):
            if is_v(i) == want_vowel:
                return i + 1
        return n

    rv = n
    if n >= 2:
        if is_v(0):
            rv = after_next(2, True) if not is_v(1) else after_next(2, False)
        else:
            rv = after_next(2, True) if not is_v(1) else min(3, n)
    r1 = n
    for i in range(1, n):
        if not is_v(i) and is_v(i - 1):
            r1 = i + 1
            break
    r2 = n
    for i in range(r1 + 1, n):
        if not is_v(i) and is_v(i - 1):
            r2 = i + 1
            break
    return rv, r1, r2


def _longest(w: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if w.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _step1(w: str, r1: int, r2: int) -> str | None:
    groups = (STEP1_PLAIN, STEP1_IC, STEP1_LOG, STEP1_U, STEP1_ENTE, STEP1_AMENTE, STEP1_MENTE,
              STEP1_IDAD, STEP1_IV)
    suf = _longest(w, [s for g in groups for s in g])
    if suf is None:
        return None
    start = len(w) - len(suf)

    def in_r2(i: int) -> bool:
        return i >= r2

    if suf in STEP1_PLAIN:
        return w[:start] if in_r2(start) else None
    if suf in STEP1_IC:
        if not in_r2(start):
            return None
        w = w[:start]
        if w.endswith("ic") and in_r2(len(w) - 2):
            w = w[:-2]
        return w
    if suf in STEP1_LOG:
        return w[:start] + "log" if in_r2(start) else None
    if suf in STEP1_U:
        return w[:start] + "u" if in_r2(start) else None
    if suf in STEP1_ENTE:
        return w[:start] + "ente" if in_r2(start) else None
    if suf in STEP1_AMENTE:
        if start < r1:
            return None
        w = w[:start]
        if w.endswith("iv") and in_r2(len(w) - 2):
            w = w[:-2]
            if w.endswith("at") and in_r2(len(w) - 2):
                w = w[:-2]
        else:
            for s in ("os", "ic", "ad"):
                if w.endswith(s):
                    if in_r2(len(w) - 2):
                        w = w[:-2]
                    break
        return w
    if suf in STEP1_MENTE:
        if not in_r2(start):
            return None
        w = w[:start]
        for s in ("ante", "able", "ible"):
            if w.endswith(s):
                if in_r2(len(w) - len(s)):
                    w = w[:-len(s)]
                break
        return w
    if suf in STEP1_IDAD:
        if not in_r2(start):
            return None
        w = w[:start]
        for s in ("abil", "ic", "iv"):
            if w.endswith(s):
                if in_r2(len(w) - len(s)):
                    w = w[:-len(s)]
                break
        return w
    if suf in STEP1_IV:
        if not in_r2(start):
            return None
        w = w[:start]
        if w.endswith("at") and in_r2(len(w) - 2):
            w = w[:-2]
        return w
    return None


def spanish_stem(word: str | None) -> str | None:
    """Stem one word with the Snowball Spanish algorithm (the word is used as given)."""
    if word is None:
        return None
    w = word
    rv, r1, r2 = _regions(w)

    # Step 0: attached pronoun after a gerund or infinitive inside RV.
    pron = _longest(w, ATTACHED_PRONOUNS)
    if pron is not None:
        base = w[:-len(pron)]
        verb = _longest(base, PRONOUN_VERB_ENDINGS)
        if verb is not None and len(base) - len(verb) >= rv:
            if verb in ("iéndo", "ándo", "ár", "ér", "ír"):
                w = base[:-len(verb)] + verb.translate(ACUTE)
            elif verb == "yendo":
                if base[:-len(verb)].endswith("u"):
                    w = base
            else:
                w = base

    # Step 1, else step 2a, else step 2b.
    done = _step1(w, r1, r2)
    if done is not None:
        w = done
    else:
        rv_part = w[rv:]
        suf = _longest(rv_part, STEP2A)
        if suf is not None and w[:-len(suf)].endswith("u"):
            w = w[:-len(suf)]
        else:
            suf = _longest(rv_part, STEP2B_GU + STEP2B_DELETE)
            if suf is not None:
                w = w[:-len(suf)]
                if suf in STEP2B_GU and w.endswith("gu"):
                    w = w[:-1]

    # Step 3: residual suffix.
    suf = _longest(w, STEP3_DELETE + STEP3_E)
    if suf is not None and len(w) - len(suf) >= rv:
        w = w[:-len(suf)]
        if suf in STEP3_E and w.endswith("gu") and len(w) - 1 >= rv:
            w = w[:-1]

    return w.translate(ACUTE)


# Ship this module's code with the UDF so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def stem_udf(words: pd.Series) -> pd.Series:
    """Arrow-batched Spanish stemmer."""
    return words.map(spanish_stem)


def stem(c: Column) -> Column:
    return stem_udf(c)


def stem_table(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """``(term, stem)`` for the distinct values of ``term_col``."""
    distinct = terms.select(F.col(term_col).alias("term")).where(F.col("term").isNotNull()).distinct()
    return distinct.select("term", stem_udf(F.col("term")).alias("stem"))
