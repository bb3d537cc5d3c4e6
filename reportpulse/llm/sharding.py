"""Shards along a Hilbert curve, so that few files match a filter on any of several columns.

Each dimension is quantised at its own quantiles, the cells are ordered along the curve,
and the ordered rows are cut into shards whose row counts differ by at most one. Rows that
are close in all dimensions end up in the same or neighbouring shards, and the minimum and
maximum that Parquet keeps per file let readers skip the other files. All steps are Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportpulse.llm.storage import free_name, numbered, sent_if_small, stored

BITS = 4


def with_ordered_number(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with a number in ``name`` that keeps the column's order: for strings, the place
    of the whole string among all distinct ones."""
    if not isinstance(df.schema[column].dataType, T.StringType):
        return df.withColumn(name, F.col(column).cast("double"))
    distinct = df.select(F.col(column).alias("value")).where("value is not null").distinct()
    places = numbered(distinct, [F.col("value")], "place")
    return (df.join(sent_if_small(places), F.col(column) == F.col("value"), "left")
            .select(*[df[c] for c in df.columns], F.col("place").cast("double").alias(name)))


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell given by its coordinates (0 to 2**bits - 1).

    Skilling's transform: per bit, from high to low, each axis either flips or swaps the
    lower bits of the first axis; a Gray decoding and an interleaving of bits follow.
    """
    last = len(cells) - 1
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(axis).alias("axis"))
                      for b in range(bits - 1, 0, -1) for axis in range(len(cells))])

    def turn(x: Column, step: Column) -> Column:
        low, own, first = step["bit"] - 1, F.get(x, step["axis"]), F.get(x, F.lit(0))
        flips = own.bitwiseAND(step["bit"]) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        return F.transform(x, lambda v, k: v.bitwiseXOR(
            F.when(flips, F.when(k == 0, low).otherwise(0))
            .when((k == 0) | (k == step["axis"]), swap).otherwise(0)))

    def position(x: Column) -> Column:
        gray = [F.get(x, F.lit(0))]
        for axis in range(1, len(cells)):
            gray.append(gray[-1].bitwiseXOR(F.get(x, F.lit(axis))))
        flip = F.lit(0)
        for b in range(bits - 1, 0, -1):
            flip = flip.bitwiseXOR(F.when(gray[last].bitwiseAND(F.lit(1 << b)) != 0,
                                          (1 << b) - 1).otherwise(0))
        index = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for g in gray:
                bit = F.shiftright(g.bitwiseXOR(flip), b).bitwiseAND(F.lit(1))
                index = index * 2 + bit
        return index

    return F.aggregate(steps, F.array(*[c.cast("int") for c in cells]), turn, position)


def hilbert_shards(df: DataFrame, key: str, dimensions: list[str], shards: int,
                   bits: int = BITS) -> DataFrame:
    """``df`` with ``curve``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Shards are runs of the order by curve position and ``key``, and their row counts differ
    by at most one. Columns of ``df`` with these names are replaced, all others stay. NULL
    in a dimension sorts below all values. Ties in ``key``, such as repeated rows, get places
    in any order; an empty table gives an empty result. Pass only the columns that later
    steps need: the table is written once and sorted.
    """
    numbers, table = [free_name(df, f"d{k}") for k in range(len(dimensions))], df
    for name, column in zip(numbers, dimensions):
        table = with_ordered_number(table, column, name)
    table = stored(table, "dimensions")
    shares = [k / 2**bits for k in range(1, 2**bits)]
    # One row with a few quantiles per dimension, whatever the table's size.
    bounds = table.agg(*[F.percentile_approx(c, shares).alias(c) for c in numbers]).first()
    cells = []
    for c in numbers:
        above = [F.when(F.col(c) > v, 1).otherwise(0) for v in dict.fromkeys(bounds[c] or [])]
        cells.append(sum(above, F.lit(0)))
    position = free_name(df, "position")
    placed = numbered(table.withColumn("curve", hilbert_index(cells, bits)).drop(*numbers),
                      [F.col("curve"), F.col(key)], position)
    rows = table.count()
    # Shard s holds the positions from ceil(s * rows / shards) on.
    shard = F.expr(f"`{position}` * {shards} div {max(rows, 1)}").cast("int")
    start = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard)
            .withColumn("slot", F.col(position) - start).drop(position))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard under ``path``, its rows in slot order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
