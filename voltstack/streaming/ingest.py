"""Incremental load of newly landed ``.json`` files into bronze."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.plans import daily
from voltstack.sources import STAGE_SCHEMA, Warehouse, json_files
from voltstack.sources.landing import qualified_path

CLOCK_TABLE = "ev_raw_stream_clock"
# The file source would otherwise skip files a week older than the newest, and forget known paths.
ANY_AGE = "36500d"


def landing_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Whole ``.json`` files under ``landing_dir`` as a stream, oldest modification first.

    Spark's file source remembers every path it has listed, so a file is read
    once; content that later appears at a known path is ignored.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_dir).select(
        # Spark reports paths percent-encoded; a plus sign stands for itself.
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("abs_path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("content"),
    )


def _relative(root: str) -> Column:
    inside = F.col("abs_path").startswith(root)
    return F.when(inside, F.substring("abs_path", len(root) + 1, 1 << 30)).otherwise(F.col("abs_path"))


def landed_files(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """:func:`landing_stream` as ``file_path`` (relative to the folder), ``modified_at`` and ``content``."""
    root = qualified_path(spark, landing_dir).rstrip("/") + "/"
    return landing_stream(spark, landing_dir, max_files).select(
        _relative(root).alias("file_path"), F.col("modified").cast("timestamp_ntz").alias("modified_at"), "content"
    )


def listed_files(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """A stored table of landed files as a stream of its rows; files added to the table later follow."""
    reader = spark.readStream.schema(STAGE_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(location)


def ingest_new_files_stream(files: DataFrame, wh: Warehouse, checkpoint: str):
    """Load each new ``.json`` file of a stream of landed files into bronze exactly once.

    ``files`` has ``file_path``, ``modified_at`` and ``content``, as from :func:`landed_files` or
    :func:`listed_files`. The query takes what has landed, then stops. Documents join the bronze table of
    the daily job, and paths that are in it are skipped, so a repeated micro-batch adds nothing. Every document gets the
    time of its micro-batch: the newest modification time among all ``.json`` files taken so far,
    which never falls when a file lands late. The batch id names the micro-batch. With a fixed
    number of files in each, every row is the same after a stop and restart.
    """
    clock = f"{CLOCK_TABLE}_{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}"

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = json_files(batch)
        if not batch.take(1):
            return
        # One value for each micro-batch, kept for those after it.
        earlier = wh.read_epochs("bronze", clock, "t timestamp_ntz", before=epoch)
        newest = batch.select(F.col("modified_at").alias("t")).unionByName(earlier).agg(F.max("t").alias("t"))
        when = str(wh.spark.read.parquet(wh.write_epoch(newest, "bronze", clock, epoch)).first()[0])
        daily.ingest(wh, batch, f"{daily.batch_name(wh.spark, when)}_{epoch}", when)

    return files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
