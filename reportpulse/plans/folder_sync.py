"""Ingest straight from a corpus folder, with a report of what became of every file."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.config import materialize, new_run_folder
from reportpulse.operators import corpus as C
from reportpulse.plans.context import Corpus
from reportpulse.plans.corpus import IngestStore
from reportpulse.sources.decode import Decoder
from reportpulse.sources.folder import list_corpus_folder, with_contents


@dataclass
class FolderCorpus(Corpus):
    """A corpus whose report files lie in the folder ``root``; other tables as usual."""

    root: str = ""

    @cached_property
    def listing(self) -> DataFrame:
        """The folder as it was when first looked at, so that one run sees one state."""
        return materialize(list_corpus_folder(self.spark, self.root))

    def report_files(self, paths: DataFrame) -> DataFrame:
        return C.scan_corpus(with_contents(C.files_for(self.listing, paths), self.root))


def sync_corpus_folder(spark: SparkSession, folder: str, root: str, out_dir: str | None = None,
                       decoders: dict[str, Decoder] | None = None) -> DataFrame:
    """``(path, length, outcome)`` of every report file below ``root``, after storing the new
    ones as ``plans.corpus.ingest_reports`` does.

    ``path`` is relative to ``root``. ``outcome`` is ``known`` when the document was stored
    before this run, ``failed`` when the file could not be read (see the rejects table),
    ``stored`` for the file that its document was taken from, and ``duplicate`` for other
    files of the same document. Files are only read, and only new ones are opened. A later
    run with the same ``out_dir`` goes on from what this one stored.
    """
    root = root.rstrip("/")
    c = FolderCorpus(spark, folder, root=root)
    store = IngestStore(c, out_dir or new_run_folder(spark, "ingest"), root)
    keyed = C.document_keys(C.scan_corpus(c.listing), root)
    # What is new must be settled before the run stores it.
    fresh = materialize(C.new_files(keyed, store.stored_paths()).select("path"))
    taken = store.run(decoders).select(F.col("source_path").alias("path"), F.lit("stored").alias("result"))
    failed = store.rejects().select("path", F.lit("failed").alias("result"))
    results = fresh.join(taken.unionByName(failed), "path", "left").select(
        "path", F.coalesce("result", F.lit("duplicate")).alias("outcome"))
    return keyed.join(results, "path", "left").select(
        F.substring("path", len(root) + 2, 1 << 30).alias("path"), "length",
        F.coalesce("outcome", F.lit("known")).alias("outcome"))
