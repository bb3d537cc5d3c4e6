"""Intermediate tables on shared storage, and row positions in a global order."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportpulse.config import new_run_folder

SENT_ROWS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder and read back.

    Later steps then start from files that survive lost executors, instead of running the
    work before them again.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked to be sent to every executor when its rows, counted here, are few; a
    join with a larger one shuffles. Meant for tables of a few numbers per row."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """``df`` with each row's place (0, 1, 2, ...) in a global ``order``.

    The rows are sorted by range over many tasks and written with their place inside their
    partition; only the partitions' row counts, one row each, are summed up in one task.
    ``order`` should end in a column without ties, which also spreads equal values over
    partitions.
    """
    part, at, shift = (free_name(df, name) for name in ("_part", "_at", "_shift"))
    run = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(df.orderBy(*order)
                    .withColumns({part: F.spark_partition_id(),
                                  at: F.monotonically_increasing_id()}), "ordered")
    parts = (placed.groupBy(part).agg(F.count("*").alias("rows"), F.min(at).alias("first"))
             .select(part, (F.coalesce(F.sum("rows").over(run), F.lit(0)) - F.col("first")).alias(shift)))
    return (placed.join(F.broadcast(parts), part)
            .withColumn(position, F.col(at) + F.col(shift)).drop(part, at, shift))


def shipped(spark: SparkSession, path: str) -> str:
    """Send a local file to every executor; its name there, for ``SparkFiles.get``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
