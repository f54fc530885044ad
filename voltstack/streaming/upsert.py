"""Keep silver current from a stream of bronze files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.plans import silver
from voltstack.sources import BRONZE_SCHEMA, Warehouse
from voltstack.streaming import state
from voltstack.streaming.ingest import ANY_AGE


def bronze_stream(spark: SparkSession, bronze_dir: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Bronze Parquet files as a stream, oldest file first."""
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("maxFileAge", ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(bronze_dir)


def silver_stream_upsert(
    spark: SparkSession,
    bronze_dir: str,
    wh: Warehouse,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
    processing_time: str = "10 minutes",
):
    """Upsert each bronze micro-batch into silver by vehicle id; returns the started query.

    Rows replace silver rows of the same id when newer by the silver order
    (ingested_at, file name, row number in file, position; descending). The
    result after any split into micro-batches, restarts or replays equals silver
    rebuilt from all of bronze. ``available_now`` processes what is there and
    stops; otherwise the query triggers every ``processing_time``.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        if not batch.take(1):
            return
        if not state.committed(wh, epoch):
            state.upsert(wh, silver.positional_rows(batch), epoch)
        # Also after a replay: the run may have stopped between the two writes.
        state.record_refresh(wh, epoch, batch.agg(F.max("ingested_at")).first()[0])

    writer = bronze_stream(spark, bronze_dir, glob, max_files).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
