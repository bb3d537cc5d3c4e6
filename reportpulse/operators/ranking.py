"""Top-k per group and dense numbering without funnelling a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportpulse.config import materialize

DEFAULT_SALT_BUCKETS = 64


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
          tie_cols: list[str], rank_col: str = "rank",
          buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    A group may be huge (a polarity holds half the phrases), so ranking runs in two
    stages: first within (group, hash bucket of the tie columns), keeping ``k`` rows per
    bucket, then within the group over at most ``k * buckets`` survivors. The result equals
    a single global ranking when ``order`` ends with a total tie-break.
    """
    salt = F.pmod(F.xxhash64(*tie_cols), F.lit(buckets))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    local = (df.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(first))
             .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return (local.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))


def dense_ids(df: DataFrame, order: list[Column], id_col: str) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without a single-partition window.

    The frame is range-partitioned and sorted, each partition's rows are counted, the
    per-partition offsets (one row per partition) are summed up, and every row gets its
    offset plus its position inside the partition. ``df`` should be materialized first
    when it is not deterministic.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = F.broadcast(offsets.select("_pid", "_first",
                                         F.coalesce("_offset", F.lit(0)).alias("_offset")))
    return (ordered.join(offsets, "_pid")
            .withColumn(id_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("int"))
            .drop("_pid", "_mid", "_first", "_offset"))
