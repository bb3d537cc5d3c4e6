"""Stream sources over table files, the shared work folder and versioned output tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reportpulse.config import fits_broadcast
from reportpulse.sources.outputs import read_table_or_empty


def read_table_stream(spark: SparkSession, table_file: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of a Parquet table stored as a file or a folder of files.

    A single file is addressed through a one-match glob so the file source can list it;
    the source's checkpoint then records which files were already read.
    """
    path = table_file.rstrip("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith("/" + path.rsplit("/", 1)[-1]):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class VersionedTable:
    """A table rewritten as whole versions ``<path>/version=<n>``.

    Writing a version overwrites only that version's folder, so re-running a micro-batch
    after a failure rewrites the same version; readers take the highest version. (A table
    format with MERGE would upsert in place; plain Parquet needs whole versions.)
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def latest(self, before: int | None = None) -> DataFrame:
        if before is not None and written(self.spark, f"{self.path}/version={before - 1}"):
            # The usual case, found without listing the older versions.
            return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={before - 1}")
        try:
            all_versions = self.spark.read.parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        if before is not None:
            all_versions = all_versions.where(F.col("version") < before)
        top = all_versions.agg(F.max("version")).first()[0]
        if top is None:
            return self.spark.createDataFrame([], self.schema)
        return all_versions.where(F.col("version") == top).drop("version")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/version={version}")


class EpochAppendTable:
    """A table appended one micro-batch at a time as ``<path>/epoch=<n>`` folders; a
    re-run of an epoch overwrites that epoch's folder only."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self, only: int | None = None) -> DataFrame:
        """All rows, or those of one epoch."""
        if only is not None:
            return read_table_or_empty(self.spark, f"{self.path}/epoch={only}", self.schema)
        return read_table_or_empty(self.spark, self.path, self.schema + ", epoch int").drop("epoch")

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}")


def written(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write left its success marker in ``path`` (a failed or
    interrupted write leaves none, whatever partial files it left behind)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


# A log is summed up after this many epochs.
EPOCHS_PER_SNAPSHOT = 20


class MonthlyLog:
    """A table with one row per key, kept as the changes each micro-batch appended.

    ``<path>/epoch=<n>/month=<m>`` holds an epoch's new rows under their month, and a row
    marked ``gone`` under the month that a changed key has left. Within a month the last
    epoch's row of a key counts. Nothing written is ever replaced or deleted: a batch that
    stops halfway leaves earlier epochs as they were, its re-run overwrites only its own
    folder, and a few months can be read without the others.

    After some epochs the log starts anew in ``<path>-since/<n>``, whose first epoch is a
    snapshot of all current rows. One row appended to ``<path>-starts`` makes it count, so a
    run that stops before leaves the old log in use. A micro-batch therefore reads a snapshot
    and a few epochs, however many there have been.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, month: Column):
        self.spark, self.path, self.schema, self.key, self.month = spark, path, schema, key, month
        self.since = self._starts().agg(F.max("epoch")).first()[0] or 0

    def _starts(self) -> DataFrame:
        return read_table_or_empty(self.spark, f"{self.path}-starts", "epoch int")

    def _folder(self, since: int | None = None) -> str:
        """Where the log lies that holds all rows from epoch ``since`` on (the current one)."""
        since = self.since if since is None else since
        return f"{self.path}-since/{since}" if since else self.path

    def _rows(self) -> DataFrame:
        return read_table_or_empty(self.spark, self._folder(),
                                   self.schema + ", gone boolean, epoch int, month date")

    def read(self, before: int | None = None, months: DataFrame | None = None,
             keys: DataFrame | None = None) -> DataFrame:
        """Current rows with their ``month``: as of the epochs ``before`` one, and only of
        some ``months`` or ``keys`` if given. An epoch that was never finished does not count."""
        rows = self._rows()
        if before is None:
            last = rows.agg(F.max("epoch")).first()[0]
            before = 0 if last is None else last + self.has(last)
        rows = rows.where(F.col("epoch") < before)
        if months is not None:
            rows = rows.join(F.broadcast(months), "month", "left_semi")
        if keys is not None:
            rows = rows.join(keys, self.key, "left_semi")
        columns = [c for c in rows.columns if c not in (self.key, "month", "epoch")]
        return (rows.groupBy(self.key, "month")
                .agg(F.max_by(F.struct(*columns), "epoch").alias("row"))
                .where(~F.col("row.gone")).select(self.key, "row.*", "month").drop("gone"))

    def has(self, epoch: int) -> bool:
        return written(self.spark, f"{self._folder()}/epoch={epoch}")

    def append(self, rows: DataFrame, epoch: int) -> None:
        """Let ``rows`` replace the earlier rows of their keys."""
        if epoch - self.since >= EPOCHS_PER_SNAPSHOT:
            self._start_anew(epoch)
        new = rows.withColumns({"gone": F.lit(False), "month": self.month}).persist()
        keys = new.select(self.key, F.col("month").alias("new_month"))
        if fits_broadcast(keys):
            keys = F.broadcast(keys)
        left = (self.read(before=epoch, keys=keys).select(self.key, "month").join(keys, self.key)
                .where("month != new_month").select(self.key, "month", F.lit(True).alias("gone")))
        self._write(new.unionByName(left, allowMissingColumns=True), self._folder(), epoch)
        new.unpersist()

    def _write(self, rows: DataFrame, folder: str, epoch: int) -> None:
        (rows.write.mode("overwrite").partitionBy("month").parquet(f"{folder}/epoch={epoch}"))

    def _start_anew(self, epoch: int) -> None:
        snapshot = self.read(before=epoch).withColumn("gone", F.lit(False)).hint("rebalance", "month")
        self._write(snapshot, self._folder(epoch), epoch - 1)
        self.spark.range(1).select(F.lit(epoch).alias("epoch")).write.mode("append").parquet(f"{self.path}-starts")
        self.since = epoch

    def months_of(self, epoch: int) -> DataFrame:
        """The months that an epoch's rows entered or left."""
        return self._rows().where(F.col("epoch") == epoch).select("month").distinct()
