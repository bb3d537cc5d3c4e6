"""Streaming ingest: report files arrive on a stream and are extracted once.

The file source's checkpoint remembers which listing files were read, so a restart does
not extract them again. Each micro-batch appends its documents, their manifest rows
(derived from the stored documents) and its rejects as one epoch folder per table; a
re-run of a failed epoch overwrites exactly that epoch, so nothing is lost or repeated.

Files that share a document key may arrive in different micro-batches. Each is appended,
and readers keep the one with the smallest source path, so the order of arrival does not
matter and the result is that of one batch ingest over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.operators import corpus as C
from reportpulse.operators.language import detect_language
from reportpulse.sources.decode import Decoder
from reportpulse.sources.tables import REPORT_DOCS_SCHEMA, REPORT_FILES_SCHEMA, REPORT_MANIFEST_SCHEMA
from reportpulse.streaming.tables import EpochAppendTable, read_table_stream

REJECTS_SCHEMA = "path string, ext string, error string"


class IngestStream:
    """Extract new report files into an appended store, manifest and rejects table."""

    def __init__(self, spark: SparkSession, base_docs: DataFrame, profiles: DataFrame,
                 out_dir: str, root: str, decoders: dict[str, Decoder] | None = None):
        self.spark, self.base_docs, self.profiles, self.root = spark, base_docs, profiles, root
        self.out_dir, self.decoders = out_dir, decoders
        self.store = EpochAppendTable(spark, f"{out_dir}/store", REPORT_DOCS_SCHEMA)
        self.manifest = EpochAppendTable(spark, f"{out_dir}/manifest", REPORT_MANIFEST_SCHEMA)
        self.rejects = EpochAppendTable(spark, f"{out_dir}/rejects", REJECTS_SCHEMA)

    def process(self, batch: DataFrame, epoch: int) -> None:
        keyed = C.document_keys(C.scan_corpus(batch.select("path")), self.root)
        fresh = C.new_files(keyed, self.base_docs)
        files = C.files_for(C.scan_corpus(batch), fresh)
        extracted = C.extract(files, self.decoders).join(fresh.select("path", "doc_key"), "path")
        extracted = extracted.persist()
        docs = C.pick_per_key(extracted)
        langs = detect_language(docs.select("doc_key", "text"), self.profiles, key="doc_key")
        new_docs = docs.join(langs.select("doc_key", "lang"), "doc_key", "left")
        self.store.write(C.as_store_rows(new_docs, with_source=True), epoch)
        self.manifest.write(C.manifest_rows(self.store.read(only=epoch)), epoch)
        rejects = (extracted.where(F.col("error").isNotNull())
                   .join(C.scan_corpus(batch.select("path")).select("path", "ext"), "path")
                   .select("path", "ext", "error"))
        self.rejects.write(rejects, epoch)
        extracted.unpersist()

    def run(self, files_table: str, checkpoint: str,
            max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop (restartable from ``checkpoint``)."""
        stream = read_table_stream(self.spark, files_table, REPORT_FILES_SCHEMA,
                                   max_files_per_trigger)
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def documents(self) -> DataFrame:
        """``(doc_key, source_path, text, created, lang)`` of everything ingested, one row
        per key. Only the narrow manifest is grouped; the texts meet its chosen paths."""
        chosen = (self.manifest.read().groupBy("doc_path")
                  .agg(F.min("source_path").alias("source_path")))
        rows = C.ingested_rows(self.store.read(), keep=("doc_path",))
        return rows.join(chosen, ["doc_path", "source_path"], "left_semi").select(
            "doc_key", "source_path", "text", "created", "lang")
