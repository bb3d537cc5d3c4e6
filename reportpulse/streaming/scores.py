"""Streaming document scores and monthly index over an arriving manifest.

Manifest rows arrive in any order, repeats included. A streaming aggregation keyed by
``doc_path`` keeps, in Spark's fault-tolerant state store, the best qualifying row seen so
far (smallest source path, then created text) and emits only the documents whose choice
changed in each micro-batch. Each micro-batch appends the changed documents' new scores
to the score table, and the months those documents left or entered are recomputed from it
into a new version of the monthly index. A re-run of a failed micro-batch finds its scores
appended and repeats only the index.
Late reports are never dropped: there is no watermark, and state holds one row per
document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.config import fits_broadcast
from reportpulse.functions.dates import parse_created, utc_month_end
from reportpulse.operators.index import fill_months, monthly_aggregate
from reportpulse.operators.sentences import TextRules
from reportpulse.operators.sentiment import Lexicon, score_documents
from reportpulse.sources.tables import REPORT_MANIFEST_SCHEMA
from reportpulse.streaming.tables import (EpochAppendTable, MonthlyLog, VersionedTable,
                                          read_table_stream)

SCORES_SCHEMA = ("doc_path string, source_path string, lang string, created timestamp, "
                 "score double, n_scored bigint, n_sentences bigint")
INDEX_SCHEMA = "month date, n_docs bigint, n_scored bigint, n_sentences bigint, score double"


class ScoreStream:
    """Keep a document score table (and optionally the monthly index) current."""

    def __init__(self, spark: SparkSession, docs: DataFrame, rules: TextRules, lexicon: Lexicon,
                 out_dir: str, target_lang: str = "es", with_index: bool = False):
        self.spark, self.docs, self.rules, self.lexicon = spark, docs, rules, lexicon
        self.target_lang, self.with_index = target_lang, with_index
        self.scores = MonthlyLog(spark, f"{out_dir}/scores", SCORES_SCHEMA, "doc_path",
                                 utc_month_end("created"))
        self.chosen = EpochAppendTable(spark, f"{out_dir}/chosen", REPORT_MANIFEST_SCHEMA)
        self.index = VersionedTable(spark, f"{out_dir}/index", INDEX_SCHEMA)

    def best_rows(self, manifest: DataFrame) -> DataFrame:
        """Per document, the best qualifying manifest row so far (a stateful aggregate)."""
        rows = manifest.where((F.col("lang") == self.target_lang)
                              & parse_created("created").isNotNull())
        best = F.min(F.struct("source_path", "created", "lang"))
        return rows.groupBy("doc_path").agg(best.alias("best"))

    def _scored(self, rows: DataFrame) -> DataFrame:
        """Manifest rows with the scores of their documents; other texts are not processed."""
        keys = rows.select("doc_path")
        if fits_broadcast(keys):
            keys = F.broadcast(keys)
        texts = self.docs.select("doc_path", "text").join(keys, "doc_path", "left_semi")
        return rows.join(score_documents(texts, self.rules, self.lexicon), "doc_path", "left")

    def process(self, changed: DataFrame, epoch: int) -> None:
        if not self.scores.has(epoch):
            # Written first, so that the streaming aggregation runs once per batch.
            self.chosen.write(changed.select("doc_path", "best.*"), epoch)
            rows = self.chosen.read(only=epoch)
            self.scores.append(self._scored(rows.withColumn("created", parse_created("created"))),
                               epoch)
        if self.with_index:
            self._update_index(epoch)

    def _update_index(self, epoch: int) -> None:
        touched = self.scores.months_of(epoch)
        recomputed = monthly_aggregate(
            self.scores.read(before=epoch + 1, months=touched).drop("month"))
        current = self.index.latest(before=epoch)
        merged = current.join(F.broadcast(touched), "month", "left_anti").unionByName(recomputed)
        self.index.write(merged, epoch)

    def run(self, manifest_table: str, checkpoint: str,
            max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop (restartable from ``checkpoint``)."""
        stream = read_table_stream(self.spark, manifest_table, REPORT_MANIFEST_SCHEMA,
                                   max_files_per_trigger)
        query = (self.best_rows(stream).writeStream.outputMode("update")
                 .foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def score_table(self) -> DataFrame:
        return self.scores.read().drop("month")

    def monthly_index(self) -> DataFrame:
        """The index table with the empty months between first and last filled in."""
        return fill_months(self.index.latest())
