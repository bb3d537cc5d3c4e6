"""Straightforward single-machine versions of the text and scoring rules, used by the tests
as brute-force checks of the Spark jobs."""

import re
import string

TOKEN = re.compile(r"[^\W]+|[^\w\s]+")


def clean(text):
    text = re.sub(r"-\n+", "", text)
    return " ".join(text.split())


def trim(words, fraction):
    n = len(words)
    return words[int(n * fraction):int(n * (1 - fraction))]


def sentences(words, abbrevs):
    out, cur = [], []
    for i, w in enumerate(words):
        cur.append(w)
        ends = w[-1:] in (".", "!", "?") and i < len(words) - 1
        if ends and w.endswith(".") and w[:-1].lower() in abbrevs:
            ends = False
        if ends:
            out.append(" ".join(cur))
            cur = []
    if cur:
        out.append(" ".join(cur))
    return out


def tokens(sentence):
    return [t.lower() for t in TOKEN.findall(sentence)]


def keep(t, stops, min_len=4):
    if len(t) < min_len or t in stops:
        return False
    return t.isalpha() or ("_" in t and not any(c.isdigit() for c in t))


def kept_sentences(text, stops, abbrevs, fraction=0.1, min_tokens=6):
    if text is None:
        return []
    words = trim(clean(text).split(" ") if clean(text) else [], fraction)
    out = []
    for i, s in enumerate(sentences(words, abbrevs)):
        toks = [t for t in tokens(s) if keep(t, stops)]
        if len(toks) >= min_tokens:
            out.append((i, toks))
    return out


def stopword_set(words):
    return {w.strip().lower() for w in words if w is not None and w.strip()} | set(string.punctuation)


def score_document(kept, pos, neg):
    if not kept:
        return None, None, None
    scores = []
    for _, toks in kept:
        p = sum(1 for t in toks if t in pos)
        n = sum(1 for t in toks if t in neg)
        if p + n:
            scores.append((p - n) / ((p + n) / 2))
    return (sum(scores) / len(scores) if scores else None), len(scores), len(kept)


def greedy_merge(toks, phrases, delimiter="_"):
    out, i, merges = [], 0, 0
    while i < len(toks):
        if i + 1 < len(toks) and (toks[i], toks[i + 1]) in phrases:
            out.append(toks[i] + delimiter + toks[i + 1])
            i += 2
            merges += 1
        else:
            out.append(toks[i])
            i += 1
    return out, merges
