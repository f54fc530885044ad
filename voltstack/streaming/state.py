"""Silver kept as streaming state: one version per micro-batch, idempotent on replay.

The state table is silver plus the lineage columns that decide which delivered
row is newest (``file_name``, ``file_row_number``, ``position``). Each micro-batch
writes the buckets of the vehicles it touches once; a replayed micro-batch finds it committed and changes
nothing, and a write that stopped midway is ignored and done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.plans import monitoring, silver
from voltstack.sources import BRONZE_SCHEMA, Warehouse, merged_buckets, read_buckets

STATE_LAYER = "silver"
STATE_TABLE = "registrations_state"
REFRESH_TABLE = "refresh_log_stream"


def committed(wh: Warehouse, epoch: int) -> bool:
    return wh.epoch_path(STATE_LAYER, STATE_TABLE, epoch) is not None


def previous_state(wh: Warehouse, epoch: int | None) -> DataFrame:
    """The state as of before micro-batch ``epoch`` (empty before the first one; None: the newest)."""
    earlier = wh.epoch_paths(STATE_LAYER, STATE_TABLE, epoch)
    if not earlier:
        schema = silver.positional_rows(wh.spark.createDataFrame([], BRONZE_SCHEMA)).schema
        return wh.spark.createDataFrame([], schema)
    return read_buckets(wh.spark, earlier)


def upsert(wh: Warehouse, new_rows: DataFrame, epoch: int) -> None:
    """Write what ``epoch`` changes: the newest row per vehicle id over old state and new rows, in the buckets it touches."""
    earlier = wh.epoch_paths(STATE_LAYER, STATE_TABLE, epoch)
    if earlier:
        merged, column = merged_buckets(wh.spark, earlier, new_rows, "dol_vehicle_id", silver.merge_latest)
        wh.write_epoch(merged, STATE_LAYER, STATE_TABLE, epoch, partition_by=column)
    else:
        wh.write_epoch(silver.merge_latest(previous_state(wh, epoch), new_rows), STATE_LAYER, STATE_TABLE, epoch)


def current_silver(wh: Warehouse) -> DataFrame:
    """Silver as of the last committed micro-batch (lineage columns dropped)."""
    return previous_state(wh, None).select(*silver.SILVER_COLUMNS)


def record_refresh(wh: Warehouse, epoch: int, data_timestamp) -> None:
    """Log the refresh that a micro-batch made, once however often it is replayed."""
    tables = wh.spark.createDataFrame([("registrations",)], "table_name string")
    rec = monitoring.refresh_records(tables, data_timestamp, data_timestamp, schema="SILVER")
    rec = rec.withColumn("target_lag", F.lit("10 minutes")).withColumn("refresh_mode", F.lit("INCREMENTAL")).withColumn(
        "refresh_action", F.lit("INCREMENTAL")
    )
    wh.write_epoch(rec, "governance", REFRESH_TABLE, epoch)


def refreshes(wh: Warehouse) -> DataFrame:
    """One refresh record per non-empty micro-batch, in the layout of the refresh log."""
    return wh.read_epochs("governance", REFRESH_TABLE, monitoring.REFRESH_LOG_SCHEMA)
