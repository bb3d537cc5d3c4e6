"""Rows that share a digest, however many share the same one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportpulse.llm.storage import stored

# A digest is frequent when it holds more than this share of all rows, so there are at most
# as many frequent digests as its inverse.
FREQUENT_SHARE = 1 / 10_000


def first_copies(rows: DataFrame) -> DataFrame:
    """``(digest, first, copies)``: the smallest id of each digest and how many rows have it.

    Rows whose ``digest`` or ``id`` is NULL don't count.
    """
    usable = rows.where(F.col("digest").isNotNull() & F.col("id").isNotNull())
    return stored(usable.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
                  "copies")


def with_copy_columns(rows: DataFrame, digests: DataFrame, columns: list[str]) -> DataFrame:
    """``rows(id, digest, ...)`` with ``columns`` of ``digests(digest, copies, ...)``, NULL
    where there is none.

    The few frequent digests are sent to the rows. Their rows then take part in the join of
    the others under keys of their own, so that no task gets all copies of one text.
    """
    total = digests.agg(F.sum("copies")).first()[0] or 0
    frequent = F.col("copies") > max(1, total * FREQUENT_SHARE)
    few = digests.where(frequent).select(
        F.col("digest").alias("_frequent"), *[F.col(c).alias(f"_{c}") for c in columns])
    known = rows.join(F.broadcast(few), F.col("digest") == F.col("_frequent"), "left")
    own_key = F.concat(F.lit("row "), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary")
    key = F.when(F.col("_frequent").isNull() & F.col("digest").isNotNull(), F.col("digest")).otherwise(own_key)
    others = digests.where(~frequent).select(F.col("digest").alias("_key"), *columns)
    joined = known.withColumn("_key", key).join(others, "_key", "left")
    return joined.select(*rows.columns, *[F.coalesce(f"_{c}", c).alias(c) for c in columns])
