"""Loading the inputs shared by the sentiment, phrase and topic jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportpulse.config import (DEFAULT_PROFILE, TokenProfile, fits_broadcast, lasting_folder,
                                materialize)
from reportpulse.functions.dates import parse_created
from reportpulse.operators.corpus import files_for, scan_corpus
from reportpulse.operators.manifest import TARGET_LANG, clean_manifest
from reportpulse.operators.sentences import TextRules
from reportpulse.operators.sentiment import Lexicon
from reportpulse.plans.sentence_table import SentenceTable, text_key
from reportpulse.sources.tables import read_table, spread


def target_rows(manifest: DataFrame, target_lang: str, dated: bool) -> DataFrame:
    """Clean manifest rows of the qualifying raw rows (see ``Corpus.target_manifest``)."""
    rows = manifest.where(F.col("lang") == target_lang)
    if dated:
        rows = rows.where(parse_created("created").isNotNull())
    return clean_manifest(rows, target_lang)


@dataclass
class Corpus:
    """The tables of one corpus folder, with word lists read once."""

    spark: SparkSession
    folder: str
    profile: TokenProfile = DEFAULT_PROFILE
    target_lang: str = TARGET_LANG

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def store(self) -> DataFrame:
        """The document store as it is scanned."""
        return self.table("report_docs")

    @cached_property
    def docs(self) -> DataFrame:
        """The document store, spread over the cores when its scan is narrow (the text
        pipeline is CPU-bound per document)."""
        return spread(self.store, "doc_path")

    def texts_of(self, rows: DataFrame) -> DataFrame:
        """``(doc_path, text)`` of the stored documents that ``rows`` name, spread like
        ``docs``; the others are dropped where they are read, before any work on their text.

        Up to a checked number of rows, the tasks that scan the store get one 64-bit hash per
        path, whatever the length of the paths. Another document may share a hash by chance,
        so callers still join on ``doc_path``.
        """
        texts = self.store.select("doc_path", "text")
        hashes = rows.select(F.xxhash64("doc_path").alias("_path_hash"))
        if fits_broadcast(hashes):
            chosen = texts.join(F.broadcast(hashes), F.xxhash64("doc_path") == F.col("_path_hash"),
                                "left_semi")
        else:
            chosen = texts.join(rows.select("doc_path"), "doc_path", "left_semi")
        return spread(chosen, "doc_path", self.store)

    @cached_property
    def manifest(self) -> DataFrame:
        return self.table("report_manifest")

    @property
    def listing(self) -> DataFrame:
        """The report files without their content."""
        return self.table("report_files").select("path", "modification_time", "length")

    @cached_property
    def files(self) -> DataFrame:
        """The report-file listing, spread like ``docs`` (extraction is CPU-bound per file)."""
        return spread(self.table("report_files"), "path")

    def report_files(self, paths: DataFrame) -> DataFrame:
        """The report files that ``paths`` names, with their content."""
        return files_for(scan_corpus(self.files), paths)

    @cached_property
    def rules(self) -> TextRules:
        return TextRules.from_tables(self.table("stop_words"), self.table("abbreviations"),
                                     self.profile)

    @cached_property
    def sentences(self) -> SentenceTable:
        return SentenceTable(self.spark, lasting_folder(self.spark, "sentences"), self.rules)

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon.from_table(self.table("sentiment_words"))

    def clean_manifest(self) -> DataFrame:
        return clean_manifest(self.manifest, self.target_lang)

    def target_manifest(self, dated: bool) -> DataFrame:
        """One row per document among the manifest rows in the target language (and, when
        ``dated``, with a valid creation date): the qualifying rows are selected first,
        then each path's row with the smallest source path and created text is kept."""
        return target_rows(self.manifest, self.target_lang, dated)

    def with_sentences(self, manifest_rows: DataFrame) -> DataFrame:
        """Manifest rows with the kept sentences of their document (``kept``), empty when it
        is missing. They come from the shared sentence table, to which the texts of these
        rows are added first if they are new."""
        texts = self.texts_of(manifest_rows)
        keys = materialize(texts.select("doc_path", text_key().alias("text_key")))
        self.sentences.extend(texts, keys)
        none = F.array().cast("array<struct<sent_idx:int,tokens:array<string>>>")
        return (manifest_rows.join(keys, "doc_path", "left")
                .join(self.sentences.read(), "text_key", "left").drop("text_key")
                .withColumn("kept", F.coalesce("kept", none)))

    def extended(self, docs: DataFrame, manifest: DataFrame) -> "Corpus":
        """The same corpus with further stored documents and manifest rows."""
        grown = replace(self)
        grown.store = self.store.select("doc_path", "text").unionByName(
            docs.select("doc_path", "text"))
        grown.manifest = self.manifest.unionByName(manifest)
        return grown
