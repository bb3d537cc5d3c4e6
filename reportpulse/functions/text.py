"""Column expressions for cleaning, trimming, sentence splitting and tokenizing text.

All of them are built-in Spark SQL expressions (regular expressions, ``split``, array
higher-order functions), so they run inside the JVM without a Python round trip.
The character classes are written out explicitly: Java's ``\\w`` and ``\\s`` differ from
Unicode-aware word and space rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: Unicode space separators, tab through carriage return, the four information
# separators U+001C-U+001F and NEXT LINE (U+0085).
WHITESPACE_CLASS = r"[\p{Z}\t-\r\x1c-\x1f\x85]"
# The same class, but visible ASCII characters, which most of a text consists of, are ruled out
# by their range before any Unicode category is looked up.
SPACE_START = rf"[\x00-\x20\x7f-\x{{10ffff}}&&{WHITESPACE_CLASS}]"
# The runs that collapsing changes: most words stand a single space apart already.
UNEVEN_SPACE = f"{SPACE_START}(?:(?<=[^ ]){WHITESPACE_CLASS}*|{WHITESPACE_CLASS}+)"
# A word is a maximal run of letters, numbers and '_'. The range a-z is part of the letters; it
# stands first because it decides most characters without a look at their category.
WORD_PATTERN = r"[a-z[\p{L}\p{N}_]]+"
# A token is a word or a maximal run of any other non-space characters.
TOKEN_PATTERN = WORD_PATTERN + r"|[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]+"
# A hyphen directly followed by line feeds joins the two halves of a broken word.
LINE_END_HYPHEN = r"-\n+"

# The 32 ASCII punctuation characters, always treated as stopwords.
ASCII_PUNCTUATION = list(string.punctuation)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: str | Column) -> Column:
    """Rejoin words broken by ``-`` at a line end, collapse whitespace runs, strip the ends.

    ``-\\r\\n`` is not a line-end hyphen and is left as ``- `` after collapsing.
    NULL stays NULL.
    """
    joined = F.regexp_replace(col_of(text), LINE_END_HYPHEN, "")
    return F.trim(F.regexp_replace(joined, UNEVEN_SPACE, " "))


def words_of(cleaned: str | Column) -> Column:
    """The words of a cleaned text: split on single spaces, empty pieces dropped."""
    return F.array_remove(F.split(col_of(cleaned), " "), "")


def trim_words(words: str | Column, fraction: float) -> Column:
    """Keep zero-based positions ``floor(n*f) <= i < floor(n*(1-f))`` of a word array.

    The bounds are computed in double precision, so they match integer truncation of
    ``n * f`` for every realistic document length.
    """
    w = col_of(words)
    n = F.size(w).cast("double")
    lo = F.floor(n * F.lit(float(fraction)))
    hi = F.floor(n * F.lit(1.0 - float(fraction)))
    length = F.greatest(hi - lo, F.lit(0)).cast("int")
    return F.when(length > 0, F.slice(w, (lo + 1).cast("int"), length)).otherwise(
        F.array().cast("array<string>"))


def _normalized(words: Iterable[str]) -> list[str]:
    return sorted({w for w in words})


def sentence_texts(trimmed: str | Column, abbreviations: Iterable[str]) -> Column:
    """Split a trimmed text into its sentences, in order.

    A sentence ends after a word ending in ``.``, ``!`` or ``?`` that is followed by
    another word, unless the word ends in ``.`` and, without that period and lower-cased,
    is an abbreviation. The text is split after all such marks; then the pieces are joined
    again, with a space after an abbreviation and a line feed (which cannot survive cleaning)
    after any other, and split at the line feeds. So only the last word of a piece is looked up.
    Empty or NULL text gives an empty array.
    """
    abbrevs = [f"{a}." for a in _normalized(abbreviations)]
    # The space comes first in the pattern, so only spaces are checked for a mark before them.
    pieces = F.split(col_of(trimmed), " (?<=[.!?] )")
    if abbrevs:
        marked = F.transform(pieces, lambda p: F.concat(p, F.when(
            F.lower(F.substring_index(p, " ", -1)).isin(abbrevs), " ").otherwise("\n")))
        pieces = F.split(F.rtrim(F.array_join(marked, "")), "\n")
    return F.coalesce(F.filter(pieces, lambda s: s != ""), F.array().cast("array<string>"))


def tokens_of(sentence: str | Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-cased word runs and punctuation runs of a sentence, in order, or what else
    ``pattern`` takes for a token."""
    return F.transform(F.regexp_extract_all(col_of(sentence), F.lit(pattern), 0),
                       lambda t: F.lower(t))


def keep_token(t: Column, stopwords: list[str], min_len: int, alphabetic: bool) -> Column:
    """The token filter: long enough, not a stopword, and (optionally) alphabetic.

    Alphabetic means all letters, or containing ``_`` with no decimal digit.
    """
    cond = F.length(t) >= F.lit(min_len)
    if stopwords:
        cond = cond & ~t.isin(stopwords)
    if alphabetic:
        cond = cond & (t.rlike(r"^[a-z\p{L}]+$") | (t.contains("_") & ~t.rlike(r"\p{Nd}")))
    return cond


def filter_tokens(tokens: str | Column, stopwords: list[str], min_len: int,
                  alphabetic: bool) -> Column:
    """Apply the token filter to an array, keeping order and repeats."""
    return F.filter(col_of(tokens), lambda t: keep_token(t, stopwords, min_len, alphabetic))
