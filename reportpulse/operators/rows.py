"""One row per array element, without a filter that computes the array twice.

For a plain ``explode``, ``posexplode`` or ``inline``, Spark infers a ``size(array) > 0``
filter and pushes it below the projections that compute the array. When the array comes
out of the text pipeline, that filter alone runs the whole pipeline once more for every
document, and it runs before any repartitioning of the input. The outer generators infer
no such filter; dropping the single row they emit for an empty or NULL array (the one
whose position is NULL) gives exactly the rows of the plain generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def element_rows(df: DataFrame, keep: list[str | Column], array: str | Column,
                 value: str = "value", pos: str | None = None) -> DataFrame:
    """``(*keep, [pos,] value)``: one row per element of ``array``, in order; an empty or
    NULL array gives no row. ``pos`` names the zero-based position column when wanted."""
    pos_name = pos or "_pos"
    rows = (df.select(*keep, F.posexplode_outer(array).alias(pos_name, value))
            .where(F.col(pos_name).isNotNull()))
    return rows if pos else rows.drop(pos_name)


def struct_rows(df: DataFrame, keep: list[str], array: str | Column) -> DataFrame:
    """``(*keep, *fields)``: one row per struct element of ``array``, its fields as columns
    (what ``inline`` gives); an empty or NULL array gives no row."""
    return element_rows(df, keep, array, "_element").select(*keep, "_element.*")


def counted_lists(lists: DataFrame, key: str, array: str | Column, value: str) -> DataFrame:
    """``(key, counts)``: each array as its distinct elements, never NULL, and how often each
    occurs, ``array<struct<value, n>>``. Equal elements are counted where they stand next to
    each other in the sorted array, so none is shuffled."""
    listed = lists.select(key, F.sort_array(array).alias("_sorted"))
    # Beyond its ends an array gives NULL, so the first place always starts a run.
    starts = listed.withColumn("_starts", F.filter(
        F.sequence(F.lit(0), F.size("_sorted")),
        lambda i: ~F.get("_sorted", i).eqNullSafe(F.get("_sorted", i - 1))))
    runs = F.transform(F.slice("_starts", 1, F.size("_starts") - 1), lambda at, i: F.struct(
        F.get("_sorted", at).alias(value),
        (F.get("_starts", i + 1) - at).cast("bigint").alias("n")))
    return starts.select(key, F.when(F.size("_sorted") > 0, runs).alias("counts"))


def count_rows(counted: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value, n)`` of ``counted_lists``. Only when a ``key`` comes in several rows are
    its counts shuffled, to be added up."""
    counts = struct_rows(counted, [key], "counts")
    if counted.groupBy(key).count().where("count > 1").isEmpty():
        return counts
    return counts.groupBy(key, value).agg(F.sum("n").alias("n"))


def element_counts(lists: DataFrame, key: str, array: str | Column, value: str) -> DataFrame:
    """``(key, value, n)``: how often each element stands in the arrays of a key."""
    return count_rows(counted_lists(lists, key, array, value), key, value)
