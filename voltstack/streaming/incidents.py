"""Failures of reconciliation as incidents: on-call hears once when one opens and once when it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstack.plans.audit import ALERT_STATUSES, AUDIT_SCHEMA
from voltstack.sources import Warehouse
from voltstack.streaming.ingest import ANY_AGE

INCIDENTS, MESSAGES = "incidents", "incident_messages"
INCIDENT_SCHEMA = "first_audit_id bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, run_count bigint, worst_status string"
STATE_SCHEMA = f"{INCIDENT_SCHEMA}, carried boolean"
MESSAGE_SCHEMA = "first_audit_id bigint, event string, event_time timestamp_ntz, message string"


def audit_stream(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """The stored log of reconciliation runs as a stream, oldest file first."""
    reader = spark.readStream.schema(AUDIT_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(location)


def find_incidents(runs: DataFrame, still_open: DataFrame) -> DataFrame:
    """Incidents among ``runs``, in order of time and audit id; the first ones may continue the one ``still_open``.

    An incident is an unbroken series of WARN and FAIL runs and ends with the next PASS. All runs
    between two PASS runs, the later one included, have the same number of PASS runs before them,
    so each incident is one group of that number. ``carried`` tells whether it was open before.
    """
    counted = runs.where(F.col("run_timestamp").isNotNull() & F.col("overall_status").isin("PASS", *ALERT_STATUSES))
    passed = F.col("overall_status") == "PASS"
    counted = counted.select("audit_id", "run_timestamp", "overall_status", F.to_date("run_timestamp").alias("day"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # Counted within each day first, so that only one row a day is added up in a single task.
    days = counted.groupBy("day").agg(F.count_if(passed).alias("n"))
    days = days.select("day", F.sum("n").over(earlier.orderBy("day")).alias("before"))
    within = F.count_if(passed).over(earlier.partitionBy("day").orderBy("run_timestamp", "audit_id"))
    numbered = counted.withColumn("within", within).join(days, "day").withColumn("group", F.coalesce("before", F.lit(0)) + F.col("within"))
    start = F.when(~passed, F.struct(F.col("run_timestamp").alias("opened_at"), F.col("audit_id").alias("first_audit_id")))
    pieces = numbered.select(
        "group", start.alias("start"), F.when(passed, F.col("run_timestamp")).alias("closed_at"),
        F.when(passed, 0).otherwise(1).cast("bigint").alias("run_count"), (F.col("overall_status") == "FAIL").alias("failed"), F.lit(False).alias("carried"),
    ).unionByName(still_open.select(
        F.lit(0).cast("bigint").alias("group"), F.struct("opened_at", "first_audit_id").alias("start"), "closed_at",
        "run_count", (F.col("worst_status") == "FAIL").alias("failed"), F.lit(True).alias("carried"),
    ))
    found = pieces.groupBy("group").agg(
        F.min("start").alias("start"), F.max("closed_at").alias("closed_at"), F.sum("run_count").alias("run_count"),
        F.bool_or("failed").alias("failed"), F.bool_or("carried").alias("carried"),
    )
    worst = F.when(F.col("failed"), "FAIL").otherwise("WARN").alias("worst_status")
    return found.where("run_count > 0").select("start.first_audit_id", "start.opened_at", "closed_at", "run_count", worst, "carried")


def new_messages(incidents: DataFrame) -> DataFrame:
    """What to tell on-call: each incident that has just opened, and each that has just closed."""
    opened = incidents.where(~F.col("carried")).select(
        "first_audit_id", F.lit("OPENED").alias("event"), F.col("opened_at").alias("event_time"),
        F.format_string("Reconciliation has been failing since %s (run %d).", F.col("opened_at").cast("string"), "first_audit_id").alias("message"),
    )
    closed = incidents.where(F.col("closed_at").isNotNull()).select(
        "first_audit_id", F.lit("CLOSED").alias("event"), F.col("closed_at").alias("event_time"),
        F.format_string(
            "Reconciliation recovered at %s after %d runs, worst status %s.", F.col("closed_at").cast("string"), "run_count", "worst_status"
        ).alias("message"),
    )
    return opened.unionByName(closed)


def incident_stream(runs: DataFrame, wh: Warehouse, checkpoint: str, every: str | None = None):
    """Follow a stream of reconciliation runs and log incidents and messages; returns the started query.

    Runs come in order of time and audit id; where a micro-batch ends makes no difference. Each
    micro-batch writes the incidents it changes, and its messages, once however often it is
    repeated. A checkpoint belongs to one warehouse. The query takes what there is and stops, or runs on
    with a trigger ``every`` so often.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        earlier = wh.epoch_paths("governance", INCIDENTS, epoch)
        last = wh.spark.read.schema(STATE_SCHEMA).parquet(earlier[-1]) if earlier else wh.spark.createDataFrame([], STATE_SCHEMA)
        written = wh.write_epoch(find_incidents(batch, last.where("closed_at IS NULL")), "governance", INCIDENTS, epoch)
        wh.write_epoch(new_messages(wh.spark.read.schema(STATE_SCHEMA).parquet(written)), "governance", MESSAGES, epoch)

    writer = runs.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def incidents(wh: Warehouse) -> DataFrame:
    """One row per incident so far. Closed ones were written as such once, the open one by the last micro-batch."""
    paths = wh.epoch_paths("governance", INCIDENTS)
    if not paths:
        return wh.spark.createDataFrame([], INCIDENT_SCHEMA)
    closed = wh.spark.read.schema(INCIDENT_SCHEMA).parquet(*paths).where("closed_at IS NOT NULL")
    return closed.unionByName(wh.spark.read.schema(INCIDENT_SCHEMA).parquet(paths[-1]).where("closed_at IS NULL"))


def messages(wh: Warehouse) -> DataFrame:
    """Every message to on-call so far."""
    return wh.read_epochs("governance", MESSAGES, MESSAGE_SCHEMA)
