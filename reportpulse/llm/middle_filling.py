"""Fill-in-the-middle texts, cut with a learned index of token boundaries.

A token is a run of ASCII letters or any other single character. Every document keeps an
index of its boundaries: straight lines that predict a boundary's place from its rank, none
off by more than a byte can hold, and the residual of every boundary. A cut at any rank is
then one prediction and one correction, so new cuts can be drawn for every epoch without
splitting the text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
# Lines stay within this of every boundary; rounding down adds less than one more.
MAX_ERROR = 126
_STEP = 4096
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

INDEX_FIELDS = "segments array<struct<first:int,place:int,slope:double>>, residuals array<tinyint>"


def boundaries(text: bytes) -> np.ndarray:
    """The places, in characters, where the tokens of a UTF-8 text start, and its end."""
    raw = np.frombuffer(text, np.uint8)
    letters = _LETTERS[raw[(raw & 0xC0) != 0x80]]
    inside = letters[1:] & letters[:-1]
    return np.concatenate(([0], np.flatnonzero(~inside) + 1, [len(letters)][:len(letters)]))


def fit_segments(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(first rank, slope)`` of the fewest lines that start on a boundary and stay within
    ``MAX_ERROR`` of all that follow, each line as long as any slope allows."""
    firsts, slopes = [], []
    first = 0
    while first < len(places):
        low, high, at = -np.inf, np.inf, first + 1
        while at < len(places):
            rise = places[at:at + _STEP] - places[first]
            ranks = np.arange(at - first, at - first + len(rise))
            lows = np.maximum.accumulate(np.maximum((rise - MAX_ERROR) / ranks, low))
            highs = np.minimum.accumulate(np.minimum((rise + MAX_ERROR) / ranks, high))
            fits = len(rise) if lows[-1] <= highs[-1] else int(np.argmax(lows > highs))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            at += fits
            if fits < len(rise):
                break
        firsts.append(first)
        slopes.append((low + high) / 2 if at > first + 1 else 0.0)
        first = at
    return np.array(firsts), np.array(slopes)


def predict(places: np.ndarray, firsts: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """Where the lines put each boundary."""
    ranks = np.arange(len(places))
    line = np.searchsorted(firsts, ranks, side="right") - 1
    return places[firsts[line]] + np.floor(slopes[line] * (ranks - firsts[line])).astype(np.int64)


def _lists(parts: list[np.ndarray], values: pa.Array) -> pa.ListArray:
    ends = np.cumsum([0] + [len(p) for p in parts])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        firsts, starts, slopes, residuals = [], [], [], []
        for text in batch.column("text").cast(pa.binary()):
            places = boundaries(text.as_py())
            first, slope = fit_segments(places)
            firsts.append(first)
            starts.append(places[first])
            slopes.append(slope)
            residuals.append(places - predict(places, first, slope))
        if not firsts:
            continue
        segments = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(firsts), pa.int32()), pa.array(np.concatenate(starts), pa.int32()),
             pa.array(np.concatenate(slopes), pa.float64())], ["first", "place", "slope"])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, _lists(firsts, segments),
             _lists(residuals, pa.array(np.concatenate(residuals).astype(np.int8)))],
            ["id", "text", "segments", "residuals"])


def index_boundaries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, text, segments, residuals)``: every text with its boundary index.

    There is one residual per boundary, so a text of n tokens has n + 1. A NULL text counts
    as empty. Rows are neither dropped nor merged; other columns are not used.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_indexed, f"id {kind}, text string, {INDEX_FIELDS}")
            .withColumnRenamed("id", id_col))


def boundary_at(rank: Column) -> Column:
    """The place of the boundary of a rank, from the index columns: the last line that
    starts at or before it, corrected by the stored residual."""
    lines = F.filter("segments", lambda s: s["first"] <= rank)
    guesses = F.transform(F.slice(lines, F.size(lines), 1), lambda s: (
        s["place"] + F.floor(s["slope"] * (rank - s["first"]))))
    return (guesses[0] + F.get("residuals", rank.cast("int"))).cast("long")


def fill_in_middle(indexed: DataFrame, epoch: int = 1, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, n, form, prefix_chars, middle_chars, output)`` of texts with their index.

    Two cuts between the ``n`` tokens, drawn from the epoch and the id, part a text into
    prefix, middle and suffix. Form ``psm`` puts the suffix before the middle, ``spm`` in
    front of all. ``plain`` texts stay as they are: a tenth of all, empty ones, and those
    that hold one of the marks. Rows with equal ids draw equal numbers; a NULL id draws as
    an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("long")

    marked = F.lit(False)
    for mark in (PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (draw(2) % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(draw(3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    cuts = (indexed.withColumns({"_digest": digest, "n": (F.size("residuals") - 1).cast("long")})
            .select(id_col, "text", "n", form.alias("form"),
                    boundary_at(F.least(draw(0) % (F.col("n") + 1), draw(1) % (F.col("n") + 1))).alias("_from"),
                    boundary_at(F.greatest(draw(0) % (F.col("n") + 1), draw(1) % (F.col("n") + 1))).alias("_to")))
    start, end = F.col("_from").cast("int"), F.col("_to").cast("int")
    prefix, middle = F.substr("text", F.lit(1), start), F.substr("text", start + 1, end - start)
    suffix = F.substr("text", end + 1)
    parts = {"plain": [F.col("text")],
             "psm": [F.lit(PREFIX_MARK), prefix, F.lit(SUFFIX_MARK), suffix, F.lit(MIDDLE_MARK), middle],
             "spm": [F.lit(SUFFIX_MARK), suffix, F.lit(PREFIX_MARK), prefix, F.lit(MIDDLE_MARK), middle]}
    output = F.when(F.col("form") == "plain", F.col("text"))
    for name in ("psm", "spm"):
        output = output.when(F.col("form") == name, F.concat(*parts[name]))
    cut = F.col("form") != "plain"
    return cuts.select(id_col, "n", "form", F.when(cut, F.col("_from")).alias("prefix_chars"),
                       F.when(cut, F.col("_to") - F.col("_from")).alias("middle_chars"),
                       output.alias("output"))


def restore_text(output: str = "output", form: str = "form") -> Column:
    """The text that a transformed one was made from. No part holds a mark, so the marks
    show where the parts begin."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.col(output)))
