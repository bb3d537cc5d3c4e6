"""Latent Dirichlet allocation over tables of any size, by joins and sums.

The fit follows collapsed variational Bayes of order zero [Asuncion, Welling, Smyth and Teh
2009], applied in whole passes. A pass sends the topic weights of a term to the blocks of
documents that use it, divides every document's words among the topics there, and adds up
the divided counts per term. The table of terms by topics is never in one place: tasks see
the terms of their own block, and only one total per topic reaches the driver.

Counts are added as whole millionths, so sums don't depend on the order of tasks, and a
document is worked on by itself: the same input and seed give the same model however the
documents are dealt. Models of several sizes can be fitted together, reading the documents
once per pass for all of them, and so can several views of the documents, each with its own
vocabulary: a pass is one job for all views and sizes, so the work of planning it, which falls
to Spark's driver, doesn't grow with their number.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportpulse.config import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSES = 10
SEED = 7
# Times that a document's topic shares are refined within a pass.
REFINEMENTS = 20
# Distinct words, summed over its documents, that one block holds at most on average.
BLOCK_ENTRIES = 200_000
# Distinct words whose documents are refined together: their weights fit a processor's cache.
BATCH_ENTRIES = 8_000
# Counts, one per topic, of terms in blocks that one task adds up at a time on average.
GROUP_USES = 50_000
_UNIT = 1_000_000
# In place of a term: the row holds the sums over a group of terms.
_SUMS = -1


@dataclass(frozen=True)
class DocumentBlocks:
    """Bags of words dealt into blocks, and the terms that each block uses."""

    docs: DataFrame  # doc, block, terms, counts
    uses: DataFrame  # block, term_id

    @staticmethod
    def build(bow: DataFrame, key: str = "doc_path") -> "DocumentBlocks":
        """From ``(key, term_id, n)`` rows. A document is one row and stays in one block."""
        blocks = max(bow.sparkSession.sparkContext.defaultParallelism, bow.count() // BLOCK_ENTRIES + 1)
        dealt = bow.select(F.col(key).alias("doc"), F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"),
                           F.col("term_id").cast("int").alias("term_id"), F.col("n").cast("long").alias("n"))
        bags = dealt.groupBy("block").applyInArrow(_gather, "doc string, block int, terms array<int>, counts array<long>")
        docs = materialize(bags)
        return DocumentBlocks(docs, materialize(
            docs.select("block", F.explode("terms").alias("term_id")).distinct()))

    def with_weights(self, weights: DataFrame, work, schema: str) -> DataFrame:
        """``work(docs, terms)`` for each block, with the ``weights(term_id, weights)`` of the
        terms that it uses. Blocks without such a term are left out."""
        sent = self.uses.join(_never_broadcast(weights), "term_id").select(F.col("block").alias("to"), "term_id", "weights")
        return self.docs.groupBy("block").cogroup(sent.groupBy("to")).applyInArrow(work, schema)


def _gather(entries: pa.Table) -> pa.Table:
    """One row per document of a block, with its terms in order and their counts."""
    doc = entries.column("doc").combine_chunks().dictionary_encode("encode")
    owner, term = doc.indices.to_numpy(), entries.column("term_id").to_numpy()
    order = np.lexsort((term, owner))
    ends = pa.array(np.concatenate(([0], np.cumsum(np.bincount(owner)))), pa.int32())
    return pa.table([
        doc.dictionary, pa.array(np.full(len(doc.dictionary), entries.column("block")[0].as_py()), pa.int32()),
        pa.ListArray.from_arrays(ends, pa.array(term[order])),
        pa.ListArray.from_arrays(ends, pa.array(entries.column("n").to_numpy()[order]))],
        names=["doc", "block", "terms", "counts"])


def _never_broadcast(weights: DataFrame) -> DataFrame:
    """``weights`` for a join that keeps them off the driver. Spark takes an array for one
    number when it estimates sizes, so it would broadcast tables many times its limit."""
    return weights.hint("merge")


def _batches(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Documents of similar length, and the length that all of a batch are filled up to. It
    follows from a document's own length alone, and so do the sums over its words."""
    step = 2 ** np.maximum(np.log2(lengths).astype(int) - 3, 2)
    widths = -(-lengths // step) * step
    order = np.argsort(widths, kind="stable")
    for alike in np.split(order, np.flatnonzero(np.diff(widths[order])) + 1):
        width = int(widths[alike[0]]) if len(alike) else 1
        size = max(1, BATCH_ENTRIES // width)
        for start in range(0, len(alike), size):
            yield alike[start:start + size], width


def _spans(ks: tuple[int, ...]) -> list[tuple[int, int]]:
    """Where the topics of each model stand among those of all models."""
    return list(pairwise(accumulate(ks, initial=0)))


@dataclass
class _Block:
    """The known words of one block's documents, one entry per document and term."""

    lengths: np.ndarray
    counts: np.ndarray
    term: np.ndarray
    term_ids: np.ndarray
    weights: np.ndarray

    @staticmethod
    def read(docs: pa.Table, terms: pa.Table) -> "_Block":
        ids = terms.column("term_id").to_numpy()
        order = np.argsort(ids)
        ids = ids[order]
        rows = terms.column("weights").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        lists = docs.column("terms").combine_chunks()
        used = lists.flatten().to_numpy()
        term = np.minimum(np.searchsorted(ids, used), max(len(ids) - 1, 0))
        known = ids[term] == used if len(ids) else np.zeros(len(used), bool)
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[known]
        counts = docs.column("counts").combine_chunks().flatten().to_numpy().astype(float)[known]
        return _Block(np.bincount(owner, minlength=len(lists)), counts, term[known], ids, rows[order])

    def divide(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """``(shares, divided)`` under the model whose topics stand from ``low`` to ``high``:
        the topic counts of every document with known words, priors included, and those of
        every entry."""
        prior = 1 / (high - low)
        held = self.lengths[self.lengths > 0]
        starts = np.concatenate(([0], np.cumsum(held)[:-1]))
        weights = self.weights[:, low:high]
        shares = np.ones((len(held), high - low))
        for docs, width in _batches(held):
            filled = np.arange(width) < held[docs, None]
            entries = np.where(filled, starts[docs, None] + np.arange(width), 0)
            # A topic's weights stand side by side, so that products run along a document's words.
            used = np.ascontiguousarray(weights[self.term[entries]].transpose(0, 2, 1))
            counts = np.where(filled, self.counts[entries], 0.0)[:, None]
            refined = np.ones((len(docs), 1, high - low))
            for _ in range(REFINEMENTS):
                scale = counts / (refined @ used)
                refined = prior + refined * (used @ scale.transpose(0, 2, 1)).transpose(0, 2, 1)
            shares[docs] = refined[:, 0]
        divided = weights[self.term]
        divided *= np.repeat(shares, held, axis=0)
        divided *= (self.counts / np.einsum("ij->i", divided))[:, None]
        return shares, divided


def _priors(ks: tuple[int, ...]) -> np.ndarray:
    """The prior count of a term in each topic, and of a topic in each document."""
    return np.repeat([1 / k for k in ks], ks)


def _lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix, one list each."""
    flat = pa.array(np.ascontiguousarray(rows).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), flat)


_COUNTS = "view int, term_id int, weights array<long>"


def _counts(view: int, terms: np.ndarray, rows: np.ndarray) -> pa.Table:
    return pa.table([pa.array(np.full(len(terms), view), pa.int32()), pa.array(terms, pa.int32()), _lists(rows)],
                    names=["view", "term_id", "weights"])


def _pass(ks: tuple[int, ...], totals: dict[int, np.ndarray], n_terms: dict[int, int]):
    """The work of one pass on a block whose terms come with their counts. ``totals`` are the
    counts of each topic over all terms of a view."""
    def work(docs: pa.Table, terms: pa.Table) -> pa.Table:
        if not docs.num_rows or not terms.num_rows:
            return _counts(0, np.zeros(0, int), np.zeros((0, sum(ks)), np.int64))
        view = docs.column("view")[0].as_py()
        block = _Block.read(docs, terms)
        block.weights = (block.weights / _UNIT + _priors(ks)) / (totals[view] / _UNIT + n_terms[view] * _priors(ks))
        used = np.flatnonzero(np.bincount(block.term))
        columns = []
        for span in _spans(ks):
            # Whole numbers of this size add up exactly in any order.
            whole = np.rint(block.divide(*span)[1] * _UNIT)
            columns += [np.bincount(block.term, c)[used].astype(np.int64) for c in whole.T]
        return _counts(view, block.term_ids[used], np.stack(columns, axis=1))

    return work


def _add_up(counts: pa.Table) -> pa.Table:
    """The sums of each term of a group, and in one more row those of the whole group."""
    terms = counts.column("term_id").to_numpy()
    rows = counts.column("weights").combine_chunks().flatten().to_numpy().reshape(len(terms), -1)
    order = np.argsort(terms, kind="stable")
    found, starts = np.unique(terms[order], return_index=True)
    sums = np.add.reduceat(rows[order], starts, axis=0)
    return _counts(counts.column("view")[0].as_py(), np.append(found, _SUMS), np.vstack([sums, sums.sum(axis=0)]))


def fit_topics(views: list[tuple[DocumentBlocks, DataFrame]], ks: tuple[int, ...],
               stored: Callable[[DataFrame], DataFrame], seed: int = SEED, passes: int = PASSES
               ) -> list[DataFrame]:
    """Fit one model for each view and number of topics in ``ks``. A view is its blocks and its
    ``vocabulary(term_id, term)``, which must not be empty, and gets ``(term_id, term, weights)``,
    where ``weights`` holds the term's probability in every topic, model after model. Document
    and term priors are 1/k.

    ``stored`` writes the table of each pass and reads it back, so a lost executor costs no
    more than its part of one pass.
    """
    def together(tables: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, [t.withColumn("view", F.lit(i)) for i, t in enumerate(tables)])

    docs, uses = together([blocks.docs for blocks, _ in views]), together([blocks.uses for blocks, _ in views])
    terms = together([vocabulary.select("term_id") for _, vocabulary in views])
    n_terms = {r["view"]: r["count"] for r in terms.groupBy("view").count().collect()}
    groups = max(terms.sparkSession.sparkContext.defaultParallelism, uses.count() // GROUP_USES + 1)

    def added(counts: DataFrame) -> tuple[DataFrame, dict[int, np.ndarray]]:
        """The counts of every term, and of each view's topics over all its terms."""
        sums = stored(counts.groupBy("view", F.pmod("term_id", F.lit(groups))).applyInArrow(_add_up, _COUNTS))
        totals = {view: np.zeros(sum(ks)) for view in n_terms}
        for row in sums.where(F.col("term_id") == _SUMS).collect():
            totals[row["view"]] += row["weights"]
        return sums, totals

    # Every term starts near one count per topic; the differences break the symmetry.
    start = F.transform(F.sequence(F.lit(0), F.lit(sum(ks) - 1)), lambda j: F.pmod(
        F.xxhash64("term_id", F.lit(seed), j), F.lit(_UNIT * 2 // 5)) + _UNIT * 4 // 5)
    counts, totals = added(terms.select("view", "term_id", start.alias("weights")))
    for _ in range(passes):
        sent = uses.join(_never_broadcast(counts), ["view", "term_id"]).select("view", F.col("block").alias("to"), "term_id", "weights")
        counts, totals = added(docs.groupBy("view", "block").cogroup(sent.groupBy("view", "to")).applyInArrow(
            _pass(ks, totals, n_terms), _COUNTS))

    def probabilities(view: int, vocabulary: DataFrame) -> DataFrame:
        priors, sizes = (F.array(*[F.lit(float(x)) for x in values]) for values in (
            _priors(ks), totals[view] / _UNIT + n_terms[view] * _priors(ks)))
        weights = F.transform("weights", lambda c, j: (c / _UNIT + F.get(priors, j)) / F.get(sizes, j))
        return vocabulary.select("term_id", "term").join(_never_broadcast(
            counts.where(F.col("view") == view).select("term_id", weights.alias("weights"))), "term_id")

    return [probabilities(view, vocabulary) for view, (_, vocabulary) in enumerate(views)]


def topic_mixtures(blocks: DocumentBlocks, model: DataFrame, ks: tuple[int, ...]) -> DataFrame:
    """``(doc, doc_len, theta)`` of every document with a known word: how many of its words
    ``model(term_id, weights)`` knows, and its share of every topic, model after model."""
    def work(docs: pa.Table, terms: pa.Table) -> pa.Table:
        schema = pa.schema([("doc", pa.string()), ("doc_len", pa.int64()), ("theta", pa.list_(pa.float64()))])
        if not docs.num_rows or not terms.num_rows:
            return schema.empty_table()
        block = _Block.read(docs, terms)
        held = block.lengths > 0
        starts = np.concatenate(([0], np.cumsum(block.lengths[held])[:-1]))
        shares = [block.divide(*span)[0] for span in _spans(ks)]
        theta = np.concatenate([s / s.sum(axis=1, keepdims=True) for s in shares], axis=1)
        return pa.table([docs.column("doc").combine_chunks().filter(pa.array(held)).cast(pa.string()),
                         pa.array(np.add.reduceat(block.counts, starts).astype(np.int64)),
                         pa.FixedSizeListArray.from_arrays(pa.array(theta.ravel()), theta.shape[1])
                         .cast(pa.list_(pa.float64()))], schema=schema)

    return blocks.with_weights(model.select("term_id", "weights"), work,
                               "doc string, doc_len long, theta array<double>")
