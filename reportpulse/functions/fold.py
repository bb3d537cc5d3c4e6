"""ASCII folding of file names: accented Latin letters lose their accents."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportpulse.functions.text import col_of


@lru_cache(maxsize=1)
def latin_fold_table() -> tuple[str, str]:
    """Source and target strings for ``translate``.

    Built by rule over Latin-1 Supplement, Latin Extended-A/B (U+00C0-U+024F) and Latin
    Extended Additional (U+1E00-U+1EFF): a letter
    whose canonical decomposition is an ASCII letter followed only by combining marks maps
    to that ASCII letter (á -> a, Ñ -> N, ü -> u). Letters without such a decomposition
    (ß, æ, ø, đ) are left alone.
    """
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        dec = unicodedata.normalize("NFD", ch)
        if (len(dec) > 1 and dec[0].isascii() and dec[0].isalpha()
                and all(unicodedata.combining(c) for c in dec[1:])):
            src.append(ch)
            dst.append(dec[0])
    return "".join(src), "".join(dst)


def ascii_fold(name: str | Column) -> Column:
    """Fold accented Latin letters to ASCII, keeping case and every other character.

    Precomposed letters go through ``translate``; a combining mark that follows an ASCII
    letter (decomposed text) is removed.
    """
    src, dst = latin_fold_table()
    folded = F.translate(col_of(name), src, dst)
    return F.regexp_replace(folded, r"(?<=[A-Za-z])\p{M}+", "")
