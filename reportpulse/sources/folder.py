"""A folder tree of report files as a Spark data source that lists every file.

Spark's own file sources leave out names that start with ``_`` or ``.``; a corpus folder may
hold reports under such names. Sub-folders are listed in tasks of their own, and contents are
read by the tasks that need them, so listing a folder opens no file.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reportpulse.sources.tables import spread

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint"
# Folders are opened level by level until this many of them can be listed side by side.
LISTING_TASKS = 256
BATCH_BYTES = 64 << 20

# Python workers get this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Branch(InputPartition):
    """A folder to list: with everything below it, or only the files right in it."""

    folder: str
    deep: bool


class CorpusFolderReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def partitions(self) -> list[Branch]:
        files, top = fs.FileSystem.from_uri(self.root)
        opened, level = [], [top]
        while level and len(opened) + len(level) < LISTING_TASKS:
            opened += level
            level = [entry.path for folder in level for entry in files.get_file_info(fs.FileSelector(folder))
                     if entry.type == fs.FileType.Directory]
        return [Branch(folder, False) for folder in opened] + [Branch(folder, True) for folder in level]

    def read(self, partition: Branch) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(self.root)
        found = [entry for entry in files.get_file_info(fs.FileSelector(partition.folder, recursive=partition.deep))
                 if entry.type == fs.FileType.File]
        yield pa.RecordBatch.from_arrays(
            [pa.array([self.root + entry.path[len(top.rstrip("/")):] for entry in found], pa.string()),
             pa.array([entry.mtime for entry in found], pa.timestamp("us", "UTC")),
             pa.array([entry.size for entry in found], pa.int64())],
            ["path", "modification_time", "length"])


class CorpusFolder(DataSource):
    """``spark.read.format("corpus_folder").load(root)``: every file below ``root``."""

    @classmethod
    def name(cls) -> str:
        return "corpus_folder"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def reader(self, schema) -> CorpusFolderReader:
        return CorpusFolderReader(self.options["path"])


def list_corpus_folder(spark: SparkSession, root: str) -> DataFrame:
    """``(path, modification_time, length)`` of every file below ``root``, hidden and empty
    ones included. Paths start with ``root`` as it is given."""
    spark.dataSource.register(CorpusFolder)
    return spark.read.format("corpus_folder").load(root)


def with_contents(listed: DataFrame, root: str) -> DataFrame:
    """``(path, content)`` of listed files, read on all cores; NULL for a file that is gone."""
    root = root.rstrip("/")

    def batch_of(paths: list[str], contents: list[bytes | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(contents, pa.binary())],
                                          ["path", "content"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(root)
        paths, contents, held = [], [], 0
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            try:
                with files.open_input_stream(top.rstrip("/") + path[len(root):], compression=None) as stream:
                    contents.append(stream.read())
            except FileNotFoundError:
                contents.append(None)
            paths.append(path)
            held += len(contents[-1] or b"")
            if held >= BATCH_BYTES:
                yield batch_of(paths, contents)
                paths, contents, held = [], [], 0
        yield batch_of(paths, contents)

    return spread(listed.select("path"), "path").mapInArrow(read, "path string, content binary")
