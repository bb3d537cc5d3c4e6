"""Approximate nearest neighbours by query-aware collision counting.

Every vector is projected on some random lines, and each line keeps its vectors in sorted
order. A query opens a window around its own projection on every line. A vector that lies
in enough windows at once is a candidate and its true score is computed. While too few
candidates are found, all windows widen (virtual rehashing), without new hash tables.

Largest inner product is turned into least distance: one more component fills every vector
up to the greatest length in its block, and stays zero in the queries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportpulse.llm.vector_blocks import search_blocks, usable_vectors

LINES = 64
COLLISIONS = 42
# Half-widths of windows, for lines on which vectors of full length have unit variance.
FIRST_WINDOW = 1.2
WIDEN = 1.1
CANDIDATE_SHARE = 0.4
CANDIDATES_PER_HIT = 15


def collision_search(queries: np.ndarray, held: np.ndarray,
                     k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the best rows verified, at least ``k + 1``, and their inner products."""
    lengths = np.sqrt((held * held).sum(axis=1))
    longest = lengths.max()
    filled = np.column_stack([held, np.sqrt(np.maximum(longest**2 - lengths**2, 0))]) / longest
    asked = queries / np.sqrt((queries * queries).sum(axis=1))[:, None]
    lines = np.random.default_rng(7).standard_normal((filled.shape[1], LINES))
    places, centres = (filled @ lines).T, asked @ lines[:-1]
    order = np.argsort(places, axis=1)
    along = np.take_along_axis(places, order, axis=1)
    # Where each vector stands on each line; a window is a range of these ranks.
    ranks = np.empty(order.shape, np.uint32)
    np.put_along_axis(ranks, order, np.arange(len(held), dtype=np.uint32)[None, :], axis=1)
    wanted = min(len(held), max(CANDIDATES_PER_HIT * k, int(CANDIDATE_SHARE * len(held))))
    results: list = [None] * len(queries)
    open_queries, width = np.arange(len(queries)), FIRST_WINDOW
    while len(open_queries):
        low, high = (np.array([np.searchsorted(along[j], centres[open_queries, j] + side, where)
                               for j in range(LINES)]).T.astype(np.uint32)[:, :, None]
                     for side, where in ((-width, "left"), (width, "right")))
        complete = (high - low == len(held)).all()
        still = []
        for at, query in enumerate(open_queries):
            # Ranks below the window wrap around to large numbers.
            inside = ranks - low[at] < high[at] - low[at]
            rows = np.flatnonzero(inside.sum(axis=0, dtype=np.uint8) >= COLLISIONS)
            if len(rows) >= wanted or complete:
                results[query] = best_rows(held, rows, queries[query], k + 1)
            else:
                still.append(query)
        open_queries, width = np.array(still, int), width * WIDEN
    return results


def best_rows(held: np.ndarray, rows: np.ndarray, query: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the ``k`` highest inner products and all ties of the last, with scores
    that are equal for equal vectors."""
    rough = held[rows] @ query
    if len(rows) > k:
        floor = np.partition(rough, len(rows) - k)[len(rows) - k]
        rows = rows[rough >= floor - 1e-9 * np.abs(rough).max()]
    return rows, (held[rows] * query).sum(axis=1)


def nearest_neighbours(df: DataFrame, is_query: Column, k: int, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row its ``k`` nearest found.

    ``is_query`` is a condition on the column ``id``, the row's key. The score is the inner
    product in double precision. Rows whose key or vector is NULL, and vectors that are
    zero or hold a component that is NULL or not finite, take no part. Vectors of different
    length compare as if filled up with zeros. With fewer than ``k`` other rows all are
    returned; equal scores, as of repeated vectors, are ranked by the smaller key.
    """
    rows = usable_vectors(df, key, vector).where(F.exists("vector", lambda x: x != 0))
    return search_blocks(rows, is_query, collision_search, k, "double")
