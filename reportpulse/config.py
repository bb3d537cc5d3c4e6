"""Shared settings: the token profile, size bounds and lineage helpers."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TokenProfile:
    """How documents become filtered sentence tokens.

    ``trim`` is the fraction of words dropped at each end of a document, ``min_token_len``
    the shortest kept token (code points), ``min_tokens`` the fewest tokens a sentence must
    keep to count, and ``alphabetic`` keeps only all-letter tokens and digit-free tokens
    holding an underscore. Training and applying a phrase model must use the same profile,
    so the profile is saved beside each model.
    """

    trim: float = 0.1
    min_token_len: int = 4
    min_tokens: int = 6
    alphabetic: bool = True

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "TokenProfile":
        return TokenProfile(**json.loads(text))


DEFAULT_PROFILE = TokenProfile()

# Word lists (stopwords, lexicon, abbreviations, language profiles) are fixed, small tables
# that become literal sets inside expressions. Reading more rows than this is an error
# rather than a silent slowdown: such a list belongs in a join instead.
MAX_WORD_LIST_ROWS = 200_000

# A table joined by broadcast must stay below this many rows; above it the join shuffles.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    """Collect a table known to be small, failing loudly when it is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it cannot be used as a word list")
    return rows


def fits_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``limit`` rows. Each task counts its own rows."""
    return df.count() <= limit


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse by several later steps.

    With a shared checkpoint folder the result is checkpointed, which cuts the lineage and
    survives lost executors; without one it is persisted to memory and disk, and Spark
    recomputes any lost partition from its lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and output tables.

    The cluster's checkpoint folder (``spark.checkpoint.dir``) first, then the streaming
    checkpoint location. Only a session on one machine may do without both and use the
    warehouse folder, which would be local to each machine of a cluster.
    """
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def lasting_folder(spark: SparkSession, name: str) -> str:
    """A shared folder that later sessions find again (the checkpoint folder of a session
    is its own)."""
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or work_root(spark)).rstrip('/')}/{name}"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run has made, on whatever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a table to shared storage and reads it back, for tables that
    only this run needs: they are removed when the block ends."""
    folder, numbers = new_run_folder(spark, name), count()

    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stored
    finally:
        remove_folder(spark, folder)
