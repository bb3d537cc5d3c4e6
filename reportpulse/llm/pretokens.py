"""Token ids of whole texts from the remembered ids of their pre-tokens.

A byte-pair tokenizer encodes every match of its split pattern by itself, so a text's ids
are those of its pre-tokens one after another, and most pre-tokens are frequent words.
"""

from __future__ import annotations

import array
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex

# The published split pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64

_any_text = regex.compile(SPLIT_PATTERN).findall
# The same pattern in the terms of the standard library, which is faster. Its letters also
# take in numerals other than digits, and its white space some control characters, so it
# serves texts that have neither and stay within the Latin alphabets.
_latin_text = re.compile(r" ?[^\W\d_]++|'(?:[stmd]|re|ve|ll)| ?\d++| ?(?:[^\s\w]|_)++"
                         r"|\s+(?!\S)|\s+").findall
_beyond_latin = re.compile("[^\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]").search


def pretokens(text: str) -> list[str]:
    """The matches of the split pattern, which make up the whole text."""
    return _any_text(text) if _beyond_latin(text) else _latin_text(text)


class TextEncoder:
    """Packs the ids of whole texts; ``encode_all`` gives the ids of each of many pre-tokens.

    The first pre-tokens seen are remembered, which the frequent ones are among; others are
    encoded again in each call, so memory stays bounded.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode_all = encode_all
        self._known: dict[str, bytes] = {}

    def packed(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text (NULL: of the empty text)."""
        split = [pretokens(text or "") for text in texts]
        new = list(set().union(*split).difference(self._known))
        self._known.update(zip(new, (array.array("I", ids).tobytes()
                                     for ids in self._encode_all(new))))
        packed = [b"".join(map(self._known.__getitem__, own)) for own in split]
        for pretoken in new:
            if len(self._known) > REMEMBERED or len(pretoken) > LONGEST_REMEMBERED:
                del self._known[pretoken]
        return packed


def rows_of_ids(packed: list[bytes]) -> pa.Array:
    """A column with one list of ids per packed text."""
    ends = np.cumsum([0, *map(len, packed)]) // 4
    ids = np.frombuffer(b"".join(packed), "<i4")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
