"""A stated query set against all vectors, block by block.

Vectors and queries are dealt into blocks by id, and each query block meets each vector
block in one task, which returns its best hits per query. The hits of a query over all
vector blocks, a few per block, are then ranked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096

# (query vectors, vectors) -> for each query, candidate rows and their scores.
Search = Callable[[np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector)`` as doubles, without NULL ids and without vectors that are NULL or
    hold a NULL, infinite or undefined component."""
    parts = F.col(vector).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.select(F.col(key).cast("long").alias("id"), parts.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite))


def matrix(rows: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of one matrix, short ones filled up with zeros."""
    rows = rows.combine_chunks()
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    filled = np.zeros((len(lengths), width))
    filled[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return filled


def search_blocks(vectors: DataFrame, is_query: Column, search: Search, k: int,
                  score_type: str) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of each query.

    ``vectors(id, vector)`` holds all rows, and ``is_query`` marks the queries among them.
    A query is no candidate for itself. Equal scores are ranked by the smaller id. Rows that
    repeat both id and vector count once, so that copies take no places.
    """
    vectors = vectors.distinct()
    counts = vectors.agg(F.count("*").alias("all"), F.count_if(is_query).alias("asked")).first()
    blocks, asking = (max(1, -(-counts[c] // BLOCK_VECTORS)) for c in ("all", "asked"))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, others: int,
              asks: bool) -> DataFrame:
        return rows.select(
            "id", "vector", F.lit(asks).alias("asks"),
            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    meetings = (dealt(vectors, "block", blocks, "asking", asking, False)
                .unionByName(dealt(vectors.where(is_query), "asking", asking, "block", blocks, True)))

    def best(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, all_vectors = table.column("id").to_numpy(), matrix(table.column("vector"))
        query_ids, ids = ids[asks], ids[~asks]
        queries, held = all_vectors[asks], all_vectors[~asks]
        found = []
        hits = search(queries, held, k) if len(queries) and len(held) else []
        for query_id, (rows, scores) in zip(query_ids, hits):
            own = ids[rows] != query_id
            rows, scores = rows[own], scores[own]
            first = np.lexsort((ids[rows], -scores))[:k]
            found.append((np.full(len(first), query_id), ids[rows[first]], scores[first]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0)] * 3
        kinds = (pa.int64(), pa.int64(), pa.int64() if score_type == "long" else pa.float64())
        return pa.table({name: pa.array(c, kind, from_pandas=False) for name, c, kind in
                         zip(("query_id", "vec_id", "score"), columns, kinds)})

    hits = meetings.groupBy("block", "asking").applyInArrow(
        best, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
