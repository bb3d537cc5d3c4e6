"""Word shingles of a text as a set of 64-bit hashes.

Words are runs of anything but ASCII white space, with ``A-Z`` lower-cased. A text's set
holds one hash per distinct run of five words (or as many as asked for); a text of fewer
words gives its whole sequence as one shingle, and a text without words the empty set.
"""

from __future__ import annotations

import numpy as np

from reportpulse.llm.hashing import WHITE_SPACE, mix, run_hashes

SHINGLE_WORDS = 5
# Odd multipliers, one per place in a shingle, so that the order of words counts.
_PLACES = np.array([pow(0xD6E8FEB86659FD93, k + 1, 2**64) for k in range(SHINGLE_WORDS)],
                   dtype=np.uint64)


def shingle_set(text: str | None, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of up to five words each (NULL: the
    empty set)."""
    words = run_hashes((text or "").encode("utf-8", "replace").lower(), WHITE_SPACE, skip=1)
    if not len(words):
        return np.empty(0, np.uint64)
    width = min(len(words), words_each)
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += words[k:k + n] * _PLACES[k]
    return np.unique(mix(total))
