"""Statistics of the monthly index: its margin of chance and its value freed of the firms.

Both start from a written score table and reduce it to a few numbers per month before
anything is drawn or solved, so their last step does not grow with the reports.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportpulse.config import bounded_rows, materialize
from reportpulse.functions.dates import utc_month_end

DRAWS = 4_000
TAIL = 0.025
# A month with more distinct scores than this is drawn from cells of this width instead.
DISTINCT_SCORES = 10_000
CELL_WIDTH = 1 / 1_024
# Pairs of months that share a firm: those of 160 years, if every two months do.
MAX_MONTH_PAIRS = 4_000_000


def _chance_range(cells: pd.DataFrame) -> pd.DataFrame:
    """The central range of one month's mean when its scores are drawn anew."""
    month, total = cells["month"].iloc[0], int(cells["n"].sum())
    lowest, highest = cells["low"].min(), cells["high"].max()
    cells = cells.sort_values("low")
    # Two equally likely values keep the mean and the spread of a cell of several scores.
    mean = np.where(cells["low"] == cells["high"], cells["low"], cells["total"] / cells["n"])
    spread = np.sqrt(np.maximum(cells["squares"] / cells["n"] - mean ** 2, 0))
    spread = np.where(cells["low"] == cells["high"], 0.0, spread)
    wide = spread > 0
    values = np.concatenate([mean - spread, (mean + spread)[wide]])
    share = cells["n"].to_numpy() / total
    chances = np.concatenate([np.where(wide, share / 2, share), (share / 2)[wide]])
    rng = np.random.default_rng(month.toordinal())
    step = max(1, 2_000_000 // len(values))
    means = np.sort(np.concatenate([
        rng.multinomial(total, chances, size=min(step, DRAWS - at)) @ values / total
        for at in range(0, DRAWS, step)]))
    edge = int(np.ceil(TAIL * DRAWS))
    low, high = np.clip([means[edge - 1], means[-edge]], lowest, highest)
    return pd.DataFrame({"month": [month], "low": [low], "high": [high]})


def month_confidence(scores: DataFrame, created: str = "created") -> DataFrame:
    """``(month, n_scored_docs, score, low, high)`` of every month with a document score.

    ``low`` and ``high`` bound the central 95 % of the mean of as many scores drawn from the
    month's own, with replacement (a bootstrap of 4,000 draws with a fixed seed). Equal scores
    are counted first, and a draw says how often each distinct score comes up, so a month of
    any size reaches its task as at most 10,000 rows.
    """
    dated = (scores.where(F.col("score").isNotNull() & F.col(created).isNotNull())
             .select(utc_month_end(created).alias("month"), "score"))
    counted = materialize(dated.groupBy("month", "score").agg(F.count("*").alias("n")))
    months = materialize(counted.groupBy("month").agg(
        F.sum("n").alias("n_scored_docs"), F.count("*").alias("distinct_scores"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("score").alias("least"), F.max("score").alias("most")))
    cell = F.when(F.col("distinct_scores") > DISTINCT_SCORES,
                  F.floor(F.col("score") / CELL_WIDTH) * CELL_WIDTH).otherwise(F.col("score"))
    cells = (counted.join(F.broadcast(months.select("month", "distinct_scores")), "month")
             .groupBy("month", cell.alias("cell"))
             .agg(F.sum("n").alias("n"), F.min("score").alias("low"), F.max("score").alias("high"),
                  F.sum(F.col("score") * F.col("n")).alias("total"),
                  F.sum(F.col("score") ** 2 * F.col("n")).alias("squares")))
    ranges = cells.groupBy("month").applyInPandas(_chance_range, "month date, low double, high double")
    score = F.greatest("least", F.least("most", "mean"))
    return months.join(ranges, "month").select("month", "n_scored_docs", score.alias("score"),
                                               "low", "high")


def firm_of_document(doc_path: str = "doc_path") -> Column:
    """The research firm of a store path: what lies between its first two slashes, or ''."""
    return F.regexp_extract(doc_path, r"\A[^/]*/([^/]*)/", 1)


def _month_values(n: np.ndarray, total: np.ndarray, expected: np.ndarray,
                  shared: np.ndarray) -> np.ndarray:
    """The least-squares value of each month once every firm has its best offset.

    ``shared[a, b]`` is the weight that firms give to both months and ``expected`` the sum a
    month would have if its documents scored like their firms do on average.
    """
    values, waiting = np.empty(len(n)), np.ones(len(n), bool)
    for first in range(len(n)):
        if not waiting[first]:
            continue
        group, edge = np.zeros(len(n), bool), np.arange(len(n)) == first
        while edge.any():
            group |= edge
            edge = (shared[edge] > 0).any(axis=0) & ~group
        waiting &= ~group
        own = n[group]
        # The added term lets the values of a group sum to its scores; without it, any
        # constant could move between months and firms.
        left = np.diag(own) - shared[np.ix_(group, group)] + np.outer(own, own) / own.sum()
        right = total[group] - expected[group] + own * total[group].sum() / own.sum()
        values[group] = np.linalg.solve(left, right)
    return values


def firm_adjusted_months(scores: DataFrame, firm: Column, created: str = "created") -> DataFrame:
    """``(month, n_docs, n_firms, score, adjusted)``: each month's mean score, and its value
    when every firm's usual tone is taken out.

    Months and firms are fitted together by least squares over all scored documents. Among
    months that share firms, directly or through others, the firms' offsets sum to 0 over the
    documents. Documents are summed per firm and month, the firms' offsets are eliminated by
    a join on the firm, and what is left to solve is one equation per calendar month.
    """
    cells = materialize(
        scores.where(F.col("score").isNotNull() & F.col(created).isNotNull())
        .groupBy(firm.alias("firm"), utc_month_end(created).alias("month"))
        .agg(F.count("*").alias("n"), F.sum("score").alias("total")))
    firms = cells.groupBy("firm").agg(F.sum("n").alias("firm_n"), F.sum("total").alias("firm_total"))
    weighted = cells.join(firms, "firm")
    months = weighted.groupBy("month").agg(
        F.sum("n").alias("n_docs"), F.count("*").alias("n_firms"), F.sum("total").alias("total"),
        F.sum(F.col("n") * F.col("firm_total") / F.col("firm_n")).alias("expected")).orderBy("month")
    pairs = (weighted.select("firm", "month", (F.col("n") / F.col("firm_n")).alias("share"))
             .join(cells.select("firm", F.col("month").alias("other"), F.col("n").alias("other_n")), "firm")
             .groupBy("month", "other").agg(F.sum(F.col("share") * F.col("other_n")).alias("weight")))
    rows = bounded_rows(months, MAX_MONTH_PAIRS, "the monthly index")
    place = {r["month"]: k for k, r in enumerate(rows)}
    shared = np.zeros((len(rows), len(rows)))
    for r in bounded_rows(pairs, MAX_MONTH_PAIRS, "the table of months that share a firm"):
        shared[place[r["month"]], place[r["other"]]] = r["weight"]
    n, total, expected = (np.array([r[c] for r in rows], float) for c in ("n_docs", "total", "expected"))
    values = _month_values(n, total, expected, shared)
    return scores.sparkSession.createDataFrame(
        [(r["month"], r["n_docs"], r["n_firms"], r["total"] / r["n_docs"], float(v))
         for r, v in zip(rows, values)],
        "month date, n_docs bigint, n_firms bigint, score double, adjusted double")
