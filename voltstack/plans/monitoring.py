"""Refresh status of the derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REFRESH_LOG_SCHEMA = (
    "table_name string, schema_name string, target_lag string, refresh_mode string, scheduling_state string, "
    "data_timestamp timestamp_ntz, refresh_start timestamp_ntz, refresh_end timestamp_ntz, "
    "refresh_action string, state string"
)


def refresh_status(refresh_log: DataFrame) -> DataFrame:
    """Per table: settings and scheduling state of its latest refresh, and the newest
    data time any successful refresh reached.

    One grouped aggregate (partial aggregation before the shuffle); no window
    over the whole log.
    """
    latest = F.max_by(F.struct("target_lag", "refresh_mode", "scheduling_state"), F.col("refresh_start"))
    g = refresh_log.groupBy("table_name", "schema_name").agg(
        latest.alias("__l"),
        F.max(F.when(F.col("state") == "SUCCEEDED", F.col("data_timestamp"))).alias("data_timestamp"),
    )
    return g.select(
        F.col("table_name").alias("name"),
        "schema_name",
        "__l.target_lag",
        "__l.refresh_mode",
        "__l.scheduling_state",
        "data_timestamp",
    )


def refresh_records(tables: DataFrame, as_of, data_timestamp, schema: str = "GOLD") -> DataFrame:
    """Refresh-log rows for a full refresh of each table named in ``tables.table_name``."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    return tables.select(
        F.upper("table_name").alias("table_name"),
        F.lit(schema).alias("schema_name"),
        F.lit("DOWNSTREAM").alias("target_lag"),
        F.lit("FULL").alias("refresh_mode"),
        F.lit("ACTIVE").alias("scheduling_state"),
        F.lit(data_timestamp).cast("timestamp_ntz").alias("data_timestamp"),
        ts.alias("refresh_start"),
        ts.alias("refresh_end"),
        F.lit("FULL").alias("refresh_action"),
        F.lit("SUCCEEDED").alias("state"),
    )
