"""Chat formatting: one training text per conversation, with the parts that bear loss.

A run of turns of one role shares a header, and every turn ends with a mark of its own:

    <turn user>first question</turn>more of it</turn><turn assistant>answer</turn>

A backslash inside a text keeps it from holding either mark, and roles are URL-encoded, so
the original turns can be read back exactly. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_OPEN = "<turn "
TURN_CLOSE = "</turn>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` with every backslash doubled and both marks broken by a backslash."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<turn "), F.lit("<\\turn ")),
                     F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    """The inverse of ``escape``: each backslash goes and the character after it stays."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """``(conv_id, formatted, segments)``, one row per conversation of
    ``turns(conv_id, turn, role, text)``.

    ``formatted`` is the whole text. ``segments`` cuts it into consecutive pieces
    ``(text, trained)``, where the trained ones, the loss mask, are exactly the escaped
    texts of ``trained_role``.

    Turns stand in the order of ``turn``, NULL last; equal numbers are ordered by role and
    text, and repeated rows are all kept. A NULL role or text counts as empty. A NULL
    ``conv_id`` is a conversation of its own. Other columns are not used. A conversation is
    one text in the result, so its turns come together in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNull().alias("last"), F.coalesce("turn", F.lit(0)).alias("turn"),
        role.alias("role"), text.alias("text"))))
    talks = turns.groupBy("conv_id").agg(ordered.alias("turns"))

    def segments_of(turn: Column, at: Column) -> Column:
        before = F.when(at > 0, F.get("turns", at - 1)["role"])
        header = F.concat(F.lit(TURN_OPEN), F.url_encode(turn["role"]), F.lit(">"))
        merged = turn["role"].eqNullSafe(before)
        return F.array(
            F.struct(F.when(merged, "").otherwise(header).alias("text"),
                     F.lit(False).alias("trained")),
            F.struct(escape(turn["text"]).alias("text"),
                     (turn["role"] == trained_role).alias("trained")),
            F.struct(F.lit(TURN_CLOSE).alias("text"), F.lit(False).alias("trained")))

    cut = talks.select("conv_id", F.flatten(F.transform("turns", segments_of)).alias("segments"))
    return cut.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def parse_turns(formatted: Column) -> Column:
    """The original turns ``array<struct<role, text>>`` of a formatted conversation."""
    # What stands before the first mark and after the last one is empty.
    runs = F.filter(F.split(formatted, TURN_OPEN), lambda run, k: k > 0)

    def turns_of(run: Column) -> Column:
        role = F.substring_index(run, ">", 1)
        texts = F.split(F.substr(run, F.length(role) + 2), TURN_CLOSE)
        return F.transform(F.slice(texts, 1, F.greatest(F.size(texts) - 1, F.lit(0))),
                           lambda text: F.struct(F.url_decode(role).alias("role"),
                                                 unescape(text).alias("text")))

    return F.flatten(F.transform(runs, turns_of))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What a trainer would read back from each formatted conversation, as digests.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed per turn) come from
    the formatted text, ``loss_chars`` and ``loss_sha256`` from the text under the loss
    mask, without escapes. ``formatted_chars`` is the length of the whole text.
    """
    said = format_conversations(turns).withColumn("read", parse_turns(F.col("formatted")))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["trained"]),
                          lambda s: unescape(s["text"]))
    return said.withColumn("loss", F.array_join(trained, "")).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
