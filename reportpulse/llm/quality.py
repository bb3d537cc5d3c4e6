"""A quality classifier: logistic regression on hashed word n-grams, learned by
follow-the-regularised-leader updates.

Words are runs of letters and digits or runs of other visible characters, so that noise
glued to a word is a word of its own. Words and pairs of neighbouring words are hashed to a
fixed number of weights. Labelled texts are dealt into groups; each group learns its own
weights, one text after another, and the weights are averaged. A score is the logistic
function of a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.llm.hashing import mix, run_hashes

BITS = 18
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.02
PASSES = 3
GROUP_TEXTS = 4096

WORDS, MARKS, SPACE = 0, 1, 2
_CLASSES = np.full(256, MARKS, np.uint8)
_CLASSES[[0x20, *range(0x09, 0x0E)]] = SPACE
_CLASSES[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = WORDS
_PAIR = np.uint64(0x9E3779B97F4A7C15)
# A word said twice in a row is one feature, whatever the word.
_REPEATED = mix(np.array([_PAIR]))[0]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's n-grams, of length 1 together, and a constant."""
    words = run_hashes((text or "").encode("utf-8", "replace"), _CLASSES, skip=SPACE)
    pairs = mix(words[:-1] * _PAIR + words[1:])
    pairs[words[:-1] == words[1:]] = _REPEATED
    index, counts = np.unique(np.concatenate([words, pairs]) & np.uint64(2**BITS - 1),
                              return_counts=True)
    index, value = index.astype(np.int64), np.sqrt(counts)
    value /= max(np.sqrt((value * value).sum()), 1.0)
    return np.append(index, 2**BITS), np.append(value, 1.0)


def probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def learn(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights after ``PASSES`` passes of follow-the-regularised-leader over the rows."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(own_z: np.ndarray, own_n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(own_z) * np.maximum(np.abs(own_z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(own_n)) / ALPHA + L2)

    for _ in range(PASSES):
        for (index, value), label in zip(rows, labels):
            own_z, own_n = z[index], n[index]
            own = weights(own_z, own_n)
            slope = (probability(own @ value) - label) * value
            step = (np.sqrt(own_n + slope * slope) - np.sqrt(own_n)) / ALPHA
            z[index] = own_z + slope - step * own
            n[index] = own_n + slope * slope
    return weights(z, n)


def fit_quality(labelled: DataFrame, text_col: str = "text",
                label_col: str = "label") -> np.ndarray:
    """The weights learned from ``labelled`` texts with labels 0 and 1.

    Groups hold about 4,096 texts, so no task grows with the table; the result has a fixed
    size. Copies of a text are counted, then spread evenly over the groups, and each one is
    learned from. Rows with another or no label are ignored. Without labelled rows all weights are
    zero and every score is 0.5.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"),
                           F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    groups = max(1, -(-rows.count() // GROUP_TEXTS))
    # Copy k of a text goes to the k-th group from the text's own, and round again.
    dealt = (rows.groupBy("text", "label").agg(F.count("*").alias("copies"))
             .select("text", "label", "copies", F.explode(F.sequence(
                 F.lit(0), F.least("copies", F.lit(groups)).cast("int") - 1)).alias("k"))
             .select("text", "label",
                     F.expr(f"(copies - k + {groups - 1}) div {groups}").alias("copies"),
                     ((F.pmod(F.xxhash64("text"), F.lit(groups)) + F.col("k")) % groups).alias("part")))

    def learn_group(table: pa.Table) -> pa.Table:
        # Texts are shuffled by their hash order, the same in every run.
        table = table.sort_by([("text", "ascending"), ("label", "ascending")])
        rows = np.repeat(np.arange(table.num_rows), table.column("copies").to_numpy())
        order = np.random.default_rng(11).permutation(rows)
        known = [features(text.as_py()) for text in table.column("text")]
        found = learn([known[k] for k in order], table.column("label").to_numpy()[order])
        index = np.flatnonzero(found)
        return pa.table({"feature": index, "weight": found[index]})

    means = (dealt.groupBy("part").applyInArrow(learn_group, "feature long, weight double")
             .groupBy("feature").agg((F.sum("weight") / groups).alias("weight")))
    weights = np.zeros(2**BITS + 1)
    for feature, weight in means.collect():  # At most one row per weight.
        weights[feature] = weight
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in ``score_col``.

    A NULL text scores as an empty one, by the constant alone. Other columns and repeated
    rows stay as they are; a column already named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            totals = []
            for text in batch:
                index, value = features(text.as_py())
                totals.append(shared.value[index] @ value)
            yield pa.array(probability(np.array(totals, float)))

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
