"""The kept sentences of texts, stored once and shared by all jobs.

The table is keyed by the digest of a text and lies in a folder named by the rules that made
its sentences. A job looks up the digests of the texts it needs and adds those that are
missing, so that a second job over the same reports splits no text again, and after an
ingest only the new texts are split. A text that changes has a new digest.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.config import fits_broadcast, materialize
from reportpulse.operators.sentences import TextRules, add_kept_sentences
from reportpulse.sources.outputs import read_table_or_empty

SCHEMA = "text_key binary, kept array<struct<sent_idx:int,tokens:array<string>>>"


def text_key(text: str = "text") -> Column:
    """A 128-bit digest of a text, NULL for a missing one."""
    return F.unhex(F.md5(text))


class SentenceTable:
    """The sentences that one set of rules keeps, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, rules: TextRules):
        named = json.dumps([rules.profile.to_json(), rules.stopwords, rules.abbreviations])
        self.spark, self.rules = spark, rules
        self.path = f"{root}/{hashlib.md5(named.encode()).hexdigest()}"

    def read(self) -> DataFrame:
        """``(text_key, kept)``, one row per stored text."""
        rows = read_table_or_empty(self.spark, self.path, SCHEMA)
        # Jobs that add the same text at the same time both store it.
        if rows.groupBy("text_key").count().where("count > 1").isEmpty():
            return rows
        return rows.dropDuplicates(["text_key"])

    def extend(self, texts: DataFrame, keys: DataFrame) -> None:
        """Add the sentences of the texts that are missing.

        ``keys(doc_path, text_key)`` are the documents wanted and ``texts(doc_path, text)``
        holds at least theirs. Of equal texts one is split.
        """
        known = read_table_or_empty(self.spark, self.path, SCHEMA).select("text_key")
        missing = materialize(keys.where("text_key is not null").join(known, "text_key", "left_anti")
                              .groupBy("text_key").agg(F.min("doc_path").alias("doc_path")))
        if missing.isEmpty():
            return
        chosen = texts.join(F.broadcast(missing) if fits_broadcast(missing) else missing, "doc_path")
        add_kept_sentences(chosen.select("text_key", "text"), self.rules).write.mode("append").parquet(self.path)
