"""Exact top-k inner products with bounds from segment means and deviations.

Each vector is cut into equal segments, first few and long, then more and shorter. From a
segment's mean and standard deviation in both vectors follows the least distance that the
segments can have, and so the largest inner product. Rows whose bound falls below the k-th
best score known so far are dropped, level by level, and the exact score is computed for
the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportpulse.llm.vector_blocks import search_blocks, usable_vectors

LEVELS = (8, 32)
# Bounds are rounded; a row is dropped only when it is below by more than this share.
SLACK = 1e-9
QUERIES_AT_ONCE = 256


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that a dot product of two rows is the
    largest inner product that vectors with these statistics can have."""
    width = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), segments * width))
    padded[:, :vectors.shape[1]] = vectors
    cut = padded.reshape(len(vectors), segments, width)
    return np.concatenate([cut.mean(axis=2), cut.std(axis=2)], axis=1) * np.sqrt(width)


def segment_search(queries: np.ndarray, held: np.ndarray,
                   k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query rows that include its top ``k + 1``, and their exact scores."""
    if not held.shape[1]:
        return [(np.arange(len(held)), np.zeros(len(held), np.int64)) for _ in queries]
    known = [segment_features(held, s) for s in LEVELS]
    # Floating-point sums of integers are exact up to a limit, and faster to compute.
    largest = np.abs(queries).max() * np.abs(held).max() * held.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    exact = held.astype(kind)
    k = min(k + 1, len(held))
    results = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[at:at + QUERIES_AT_ONCE]
        own = some.astype(kind)
        rows, floor = np.arange(len(held)), None
        for level, segments in enumerate(LEVELS):
            bound = segment_features(some, segments) @ known[level][rows].T
            if floor is None:
                # The k-th best of any k exact scores is a floor for the k-th best of all.
                likely = np.argpartition(-bound, k - 1, axis=1)[:, :k]
                floor = np.einsum("qkd,qd->qk", exact[likely], own).min(axis=1)[:, None]
            open_pairs = bound >= floor - SLACK * (1 + np.abs(bound) + np.abs(floor))
            wanted = open_pairs.any(axis=0)
            rows, open_pairs = rows[wanted], open_pairs[:, wanted]
        scores = own @ exact[rows].T
        for pairs, own_scores in zip(open_pairs & (scores >= floor), scores):
            results.append((rows[pairs], own_scores[pairs].astype(np.int64)))
    return results


def top_inner_products(df: DataFrame, is_query: Column, k: int, scale: int = 64,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the ``k`` rows with the
    highest inner product of the vectors turned into integers ``floor(scale * x)``.

    ``is_query`` is a condition on the column ``id``, the row's key. Rows whose key or
    vector is NULL, and vectors that hold a component that is NULL or not finite, take no
    part. Vectors of different length compare as if filled up with zeros. With fewer than
    ``k`` other rows all are returned; equal scores are ranked by the smaller key. Scores
    are exact while they fit into 64 bits.
    """
    rows = usable_vectors(df, key, vector)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    return search_blocks(rows.withColumn("vector", whole), is_query, segment_search, k, "long")
