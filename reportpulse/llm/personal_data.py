"""Personal data by fixed rules and a skip-chain conditional random field.

The rules find what its form gives away. The same number or name often comes back without
that form: a phone number without ``+``, the name part of an e-mail address by itself. The
field labels such mentions from the rest of the document:

* Nodes are the spans found by rule, whose labels are fixed, and all other mentions: runs
  of nine or more digits, words with a digit or ``@``, and words equal to the name part of
  an address in the same document, if it has six characters or more.
* Neighbouring nodes are linked (the chain), and every node is linked to the first span found
  by rule with the same last nine digits or the same name part, however far apart (the skips).
* Loopy message passing carries labels along both kinds of link, and a mention whose most
  likely label is a kind of personal data becomes a span.

The potentials are learned from counts over all documents, factor by factor. What a mention
that repeats known personal data without its form is labelled is the question, so such
mentions are not counted. A mention without a skip link to known personal data can't win a
label, so plain numbers stay alone.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportpulse.llm.personal_rules import KINDS, Span, digits_of, find_base_spans
from reportpulse.llm.storage import free_name

NONE = len(KINDS)
# A number repeated without its country code has at least so many digits.
LOCAL_DIGITS = 9
LONGEST_COUNTRY_CODE = 3
SHORTEST_NAME = 6
MOST_DIGITS = 20
SHAPES = MOST_DIGITS + 2
ROUNDS = 12
# Bounds of the learned log potentials, and the price of lacking the form of a kind.
SHAPE_BOUND, CHAIN_BOUND, MISSING_FORM = 1.5, 0.25, 2.25
# A skip link outweighs a missing form whatever the other factors say, also when the kinds
# share it evenly.
SAME_KEY = MISSING_FORM + SHAPE_BOUND + 4 * CHAIN_BOUND + 2.0

_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){8,}")
# A full stop or hyphen at either end belongs to the sentence.
_WORD = re.compile(r"[A-Za-z0-9_%+@](?:[A-Za-z0-9._%+@-]*[A-Za-z0-9_%+@])?")
_HINT = re.compile(r"[0-9@]")


@dataclass(frozen=True)
class Node:
    start: int
    end: int
    label: int
    shape: int
    key: str


def _node(text: str, start: int, end: int, label: int) -> Node:
    """``label`` is NONE for a mention that no rule has found."""
    said = text[start:end]
    digits = digits_of(said)
    if label == 0 or re.search("[A-Za-z@]", said):
        return Node(start, end, label, SHAPES - 1, said.partition("@")[0].strip(".-").lower())
    return Node(start, end, label, min(len(digits), MOST_DIGITS), digits.lstrip("0"))


def document_nodes(text: str, base: list[Span]) -> list[Node]:
    """Spans found by rule and all other mentions, in order of their start."""
    taken = sorted((s.start, s.end) for s in base)
    nodes = [_node(text, s.start, s.end, s.kind) for s in base]

    def free(found: Iterator[re.Match]) -> Iterator[tuple[int, int]]:
        at = 0
        for m in found:
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if at == len(taken) or taken[at][0] >= m.end():
                yield m.span()

    numbers = list(free(_NUMBER.finditer(text)))
    nodes += [_node(text, a, b, NONE) for a, b in numbers]
    taken = sorted(taken + numbers)
    names = {n.key for n in nodes if n.label == 0}
    words = (m for m in _WORD.finditer(text) if m.end() - m.start() >= SHORTEST_NAME
             and (_HINT.search(m[0]) or m[0].lower() in names))
    nodes += [_node(text, a, b, NONE) for a, b in free(words)
              if re.search("[A-Za-z@]", text[a:b])]
    return sorted(nodes, key=lambda n: (n.start, n.label))


def short_forms(node: Node) -> Iterator[str]:
    """A node's key, and that of a phone number also without its country code: whole numbers,
    apart from leading zeros."""
    yield node.key
    if node.label == KINDS.index("phone"):
        for code in range(1, LONGEST_COUNTRY_CODE + 1):
            local = node.key[code:].lstrip("0")
            if len(local) >= LOCAL_DIGITS:
                yield local


def skip_links(nodes: list[Node]) -> list[tuple[int, int]]:
    """The first span found by rule of each key, with every other node of that key."""
    first: dict[str, int] = {}
    for k, node in enumerate(nodes):
        if node.label != NONE and len(node.key) >= SHORTEST_NAME:
            for key in short_forms(node):
                first.setdefault(key, k)
    return [(first[node.key], k) for k, node in enumerate(nodes)
            if first.get(node.key, k) != k]


@dataclass(frozen=True)
class Potentials:
    """Log potentials: by shape and label, and by the labels of two linked nodes."""

    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def infer_labels(nodes: list[Node], skips: list[tuple[int, int]],
                 potentials: Potentials) -> np.ndarray:
    """The most likely label of every node after loopy sum-product message passing.

    Only mentions at the far end of a skip link are open; all other nodes keep their label.
    """
    fixed = np.array([n.label for n in nodes])
    own = potentials.shape[[n.shape for n in nodes]].copy()
    own[:, :NONE] -= MISSING_FORM
    known = np.setdiff1d(np.arange(len(nodes)), [k for _, k in skips])
    own[known] = -50.0
    own[known, fixed[known]] = 0.0
    chain = [(k, k + 1) for k in range(len(nodes) - 1)]
    links = np.array(chain + skips)
    pair = np.concatenate([np.repeat(potentials.chain[None], len(chain), 0),
                           np.repeat(potentials.skip[None], len(skips), 0)])
    source, target = links.T.ravel(), links[:, ::-1].T.ravel()
    table = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(links))
    sent = np.zeros((len(source), NONE + 1))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, sent)
        outgoing = (belief[source] - sent[back])[:, :, None] + table
        top = outgoing.max(axis=1, keepdims=True)
        message = np.log(np.exp(outgoing - top).sum(axis=1)) + top[:, 0]
        sent = 0.5 * sent + 0.5 * (message - message.max(axis=1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, target, sent)
    return belief.argmax(axis=1)


def find_spans(text: str | None, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """Spans found by rule, and spans that the field adds."""
    if not text or not _HINT.search(text):
        return [], []
    base = find_base_spans(text)
    if not base:
        return [], []
    nodes = document_nodes(text, base)
    skips = [(a, b) for a, b in skip_links(nodes) if nodes[b].label == NONE]
    if not skips:
        return base, []
    labels = infer_labels(nodes, skips, potentials)
    added = [Span(n.start, int(label), n.end) for n, label in zip(nodes, labels)
             if n.label == NONE and label != NONE]
    return base, added


def count_factors(text: str | None) -> Iterator[tuple[str, int, int]]:
    """Each factor of a document's field whose labels are known."""
    if not text or not _HINT.search(text):
        return
    nodes = document_nodes(text, find_base_spans(text))
    skips = skip_links(nodes)
    unsure = {b for _, b in skips if nodes[b].label == NONE}
    for k, node in enumerate(nodes):
        if k not in unsure:
            yield "shape", node.shape, node.label
    for k, (a, b) in enumerate(itertools.pairwise(nodes)):
        if k not in unsure and k + 1 not in unsure:
            yield "chain", a.label, b.label
    for a, b in skips:
        if b not in unsure:
            yield "skip", nodes[a].label, nodes[b].label


def _against_none(counts: np.ndarray, bound: float) -> np.ndarray:
    """How much more often two labels meet than each meets none, as a bounded logarithm."""
    seen = np.log(counts + counts.T + 1)
    return np.clip(seen - (seen[:, NONE:] + seen[NONE:, :]) / 2, -bound, bound)


def _same_key(counts: np.ndarray) -> np.ndarray:
    """``SAME_KEY`` for a kind linked to itself, shared with other kinds as often as rules
    have found them under one key; nothing for none."""
    seen = (counts + counts.T)[:NONE, :NONE] + np.where(np.eye(NONE), 1, 0.01)
    shared = np.zeros((NONE + 1, NONE + 1))
    shared[:NONE, :NONE] = np.maximum(SAME_KEY + np.log(seen / seen.sum(axis=1, keepdims=True)), 0)
    return shared


def learn_potentials(docs: DataFrame, text_col: str = "text") -> Potentials:
    """Potentials from the counts of every factor over all documents.

    The counts form one small table of fixed size. An empty corpus gives neutral ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(f for text in batch.column(0) for f in count_factors(text.as_py()))
            factor, a, b = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(factor, pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                 pa.array(found.values(), pa.int64())], ["factor", "a", "b", "n"])

    total = (docs.select(F.col(text_col).cast("string"))
             .mapInArrow(count, "factor string, a int, b int, n long")
             .groupBy("factor", "a", "b").agg(F.sum("n").alias("n")))
    tables = {"shape": np.zeros((SHAPES, NONE + 1)), "chain": np.zeros((NONE + 1, NONE + 1)),
              "skip": np.zeros((NONE + 1, NONE + 1))}
    for factor, a, b, n in total.collect():
        tables[factor][a, b] = n
    by_shape = np.log((tables["shape"] + 1) / (tables["shape"][:, NONE:] + 1))
    return Potentials(np.clip(by_shape, -SHAPE_BOUND, SHAPE_BOUND),
                      _against_none(tables["chain"], CHAIN_BOUND),
                      _same_key(tables["skip"]))


def personal_spans(text: Column, potentials: Potentials) -> Column:
    """The spans of a text: ``array<struct<start, kind, end, base>>`` by start and kind.

    ``start`` and ``end`` are code points, end exclusive; ``kind`` is a name in ``KINDS``
    and ``base`` tells what a rule has found. A NULL or empty text has none.
    """
    @F.arrow_udf("array<struct<start: int, kind: string, end: int, base: boolean>>")
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()),
                                   ("end", pa.int32()), ("base", pa.bool_())]))
        for batch in texts:
            rows = []
            for text in batch:
                base, added = find_spans(text.as_py(), potentials)
                both = sorted([(s, True) for s in base] + [(s, False) for s in added])
                rows.append([{"start": s.start, "kind": KINDS[s.kind], "end": s.end, "base": b}
                             for s, b in both])
            yield pa.array(rows, kind)

    return spans(text.cast("string"))


def find_personal_data(docs: DataFrame, text_col: str = "text",
                       spans_col: str = "spans") -> DataFrame:
    """``docs`` with the personal data of each whole text in ``spans_col`` (see
    ``personal_spans``). Other columns and repeated rows stay as they are; a column already
    named ``spans_col`` is replaced."""
    return docs.withColumn(spans_col, personal_spans(F.col(text_col), learn_potentials(docs, text_col)))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text_col`` replaced by its kind, as in
    ``[email]``. Where spans overlap, the earliest names what they cover together."""
    spans = free_name(docs, "spans")
    found = find_personal_data(docs, text_col, spans)
    # Text between spans, from the greatest end so far to the next start.
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    whole = F.col(text_col)
    masked = F.aggregate(
        spans, start,
        lambda done, s: F.when(s["start"] >= done["end"], F.struct(
            s["end"].alias("end"),
            F.concat(done["text"], F.substr(whole, done["end"] + 1, s["start"] - done["end"]),
                     F.lit("["), s["kind"], F.lit("]")).alias("text")))
        .otherwise(F.struct(F.greatest(done["end"], s["end"]).alias("end"),
                            done["text"].alias("text"))),
        lambda done: F.concat(done["text"], F.substr(whole, done["end"] + 1)))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(whole)).drop(spans)
