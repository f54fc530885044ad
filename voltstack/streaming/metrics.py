"""Re-measure the quality checks each time silver changes, from a bronze stream.

Bronze rows sharing one ``ingested_at`` form one logical load; after each load
silver is brought up to date and the nine checks are measured on the whole of
it, at that load's time. A physical micro-batch may hold many loads, so each
micro-batch computes the measurements of all its loads at once, exactly:

* every silver row is *alive* from the load that delivers it until a load that
  delivers a newer row for the same vehicle id;
* the additive checks (NULL counts, row count, invalid range, invalid years) at
  a load time are the checks over the previous state plus a running sum of the
  +1 / -1 changes of rows becoming alive or being replaced;
* surplus rows of one vehicle id are counted in the previous state; they go with the first
  load that delivers the id;
* freshness is the load time minus the newest ingest time seen so far.

All per-vehicle work is grouped by (id, load time), so a hot id contributes one
row per load, and the running sums run over the loads of the micro-batch only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstack.operators import bounded_broadcast, dedup_latest
from voltstack.plans import gold, quality, silver
from voltstack.sources import Warehouse
from voltstack.streaming import state
from voltstack.streaming.upsert import bronze_stream

K = silver.LATEST_FIRST
METRICS_TABLE = "dq_metric_log_stream"
OUT_SCHEMA = quality.RUN_SCHEMA


def _indicators(years: list[int]) -> dict[str, Column]:
    out = {
        "null_vehicle_id": F.col("dol_vehicle_id").isNull(),
        "null_make": F.col("make").isNull(),
        "null_county": F.col("county").isNull(),
        "row_count": F.lit(True),
        "invalid_range_count": F.coalesce(F.col("range_is_researched") & (F.col("electric_range") <= 0), F.lit(False)),
        "year_low": F.coalesce(F.col("model_year") < quality.MIN_MODEL_YEAR, F.lit(False)),
    }
    for y in years:
        out[f"year_high_{y}"] = F.coalesce(F.col("model_year") > y + quality.MODEL_YEAR_LEAD, F.lit(False))
    return out


def _with_indicators(inds: dict[str, Column], sign: int) -> list[Column]:
    return [(F.when(c, sign).otherwise(0)).cast("bigint").alias(n) for n, c in inds.items()]


def _key(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in K])


def measure_loads(prev: DataFrame, batch: DataFrame, orphan_facts: int = 0) -> DataFrame:
    """Quality checks at every load time in ``batch``, given the state ``prev`` before it.

    ``orphan_facts`` is the number of fact rows without a vehicle in the dimension.
    Returns rows of (measurement_time, metric_name, table_name, column_list, value).
    """
    spark = batch.sparkSession
    times = batch.select(F.col("ingested_at").alias("t")).distinct()
    span = times.agg(F.year(F.min("t")).alias("lo"), F.year(F.max("t")).alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], OUT_SCHEMA)
    years = list(range(span["lo"], span["hi"] + 1))
    inds = _indicators(years)
    names = [*inds, "duplicate_count"]
    single = inds | {"duplicate_count": F.lit(False)}

    rows = silver.positional_rows(batch)
    # Newest row of each vehicle within each load.
    groups = dedup_latest(rows, ["dol_vehicle_id", "ingested_at"], K)
    # Only previous rows of vehicles this micro-batch touches can change; the
    # touched ids are broadcast when their measured count is small.
    touched = bounded_broadcast(
        groups.select(F.col("dol_vehicle_id").alias("__tid")).distinct(), silver.BROADCAST_TOUCHED_IDS
    )
    prev_touched = prev.join(touched, prev["dol_vehicle_id"].eqNullSafe(touched["__tid"]), "left_semi")
    newest_first = Window.partitionBy("dol_vehicle_id").orderBy(*[F.col(c).desc() for c in K])
    prev_touched = prev_touched.withColumn("__rank", F.row_number().over(newest_first))
    p = prev_touched.where("__rank = 1").select(
        F.col("dol_vehicle_id").alias("__pid"),
        *[F.col(c).alias(f"__p_{c}") for c in K],
        F.lit(True).alias("__has_prev"),
    )
    g = groups.join(p, groups["dol_vehicle_id"].eqNullSafe(p["__pid"]), "left")
    beats_prev = F.col("__has_prev").isNull() | (_key() > _key("__p_"))
    # Loads per id within one micro-batch are few, so this window is small per key.
    nxt = F.lead("ingested_at").over(Window.partitionBy("dol_vehicle_id").orderBy("ingested_at"))
    g = g.withColumn("__alive", beats_prev).withColumn("__end", nxt)

    starts = g.where("__alive").select(F.col("ingested_at").alias("t"), *_with_indicators(single, 1))
    ends = g.where(F.col("__alive") & F.col("__end").isNotNull()).select(
        F.col("__end").alias("t"), *_with_indicators(single, -1)
    )
    # A vehicle's previous row is replaced at the first load whose newest row beats it. Should
    # there be surplus ones, they go at the first load that holds the vehicle.
    beaten = F.when(F.col("__alive") & F.col("__has_prev").isNotNull(), F.col("ingested_at"))
    leaves = g.groupBy(F.col("dol_vehicle_id").alias("__rid")).agg(
        F.min(beaten).alias("__beaten"), F.min("ingested_at").alias("__touched")
    )
    gone = prev_touched.join(leaves, prev_touched["dol_vehicle_id"].eqNullSafe(leaves["__rid"]), "inner")
    gone = gone.withColumn("t", F.when(F.col("__rank") == 1, F.col("__beaten")).otherwise(F.col("__touched"))).where("t IS NOT NULL")
    surplus = {"duplicate_count": (F.col("__rank") > 1) & F.col("dol_vehicle_id").isNotNull()}
    gone = gone.select("t", *_with_indicators(inds | surplus, -1))
    changes = starts.unionByName(ends).unionByName(gone).groupBy("t").agg(*[F.sum(n).alias(n) for n in names])

    # Checks over the state before this micro-batch and its newest ingest time:
    # a handful of numbers, read by one aggregate and applied as literals.
    base = prev.select(*_with_indicators(inds, 1), "dol_vehicle_id", "ingested_at").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in inds],
        quality.duplicate_count("dol_vehicle_id").alias("duplicate_count"),
        F.max("ingested_at").alias("__newest_prev"),
    ).first()
    flat_times = rows.select(F.col("ingested_at").alias("t")).distinct().withColumn("__has_rows", F.lit(True))

    # One row per load time of this micro-batch, so the ordered window is small.
    w = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = times.join(changes, "t", "left").join(flat_times, "t", "left")
    cols = [(F.lit(base[n]) + F.coalesce(F.sum(F.coalesce(F.col(n), F.lit(0))).over(w), F.lit(0))).alias(n)
            for n in names]
    newest = F.greatest(
        F.lit(base["__newest_prev"]).cast("timestamp_ntz"), F.max(F.when(F.col("__has_rows"), F.col("t"))).over(w)
    )
    series = series.select("t", *cols, newest.alias("__newest"))

    high = F.lit(None).cast("bigint")
    for y in years:
        high = F.when(F.year("t") == y, F.col(f"year_high_{y}")).otherwise(high)
    values = {
        "null_vehicle_id": F.col("null_vehicle_id"),
        "null_make": F.col("null_make"),
        "null_county": F.col("null_county"),
        "duplicate_count": F.col("duplicate_count"),
        "row_count": F.col("row_count"),
        "freshness_seconds": F.timestamp_diff("SECOND", F.col("__newest"), F.col("t")),
        "invalid_range_count": F.col("invalid_range_count"),
        "invalid_model_year_count": F.col("year_low") + high,
    }
    silver_rows = [
        F.struct(
            F.lit(name).alias("metric_name"),
            F.lit(quality.SILVER_TABLE[2]).alias("table_name"),
            F.lit(", ".join(cols_)).alias("column_list"),
            values[col].cast("bigint").alias("value"),
        )
        for name, cols_, col, _ in quality.ATTACHED_CHECKS
    ]
    orphan = F.struct(
        F.lit("ORPHAN_FACT_COUNT").alias("metric_name"),
        F.lit(quality.FACT_TABLE[2]).alias("table_name"),
        F.lit("VEHICLE_KEY").alias("column_list"),
        F.lit(orphan_facts).cast("bigint").alias("value"),
    )
    out = series.select("t", F.explode(F.array(*silver_rows, orphan)).alias("m"))
    return out.select(F.col("t").alias("measurement_time"), "m.*")


def metrics_on_change_stream(
    spark: SparkSession,
    bronze_dir: str,
    wh: Warehouse,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
):
    """Stream bronze, keep silver current and log the nine checks after every load.

    Returns the started query (``availableNow``). Each micro-batch writes its
    measurements to its own folder and its silver state as its own version, so
    a replayed micro-batch is skipped and adds nothing twice.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        measured = wh.epoch_path("governance", METRICS_TABLE, epoch) is not None
        if (measured and state.committed(wh, epoch)) or not batch.take(1):
            return
        prev = state.previous_state(wh, epoch)
        if not state.committed(wh, epoch):
            state.upsert(wh, silver.positional_rows(batch), epoch)
        if not measured:
            checks = measure_loads(prev, batch, _orphan_facts(wh, state.previous_state(wh, epoch + 1)))
            wh.write_epoch(quality.to_metric_log(checks), "governance", METRICS_TABLE, epoch)

    return (
        bronze_stream(spark, bronze_dir, glob, max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _orphan_facts(wh: Warehouse, current: DataFrame) -> int:
    """Orphans in the warehouse's fact table or, while it has none, in the one that ``current`` silver gives."""
    if wh.current_path("gold", "fact_registration") is None or wh.current_path("gold", "dim_vehicle") is None:
        current = current.select(*silver.SILVER_COLUMNS)
        return quality.orphan_fact_count(gold.fact_registration(current), gold.dim_vehicle(current)).first()[0]
    return quality.orphan_fact_count(wh.read("gold", "fact_registration"), wh.read("gold", "dim_vehicle")).first()[0]


def metric_log_rows(wh: Warehouse) -> DataFrame:
    """The stream's metric-log rows, one per load time and metric.

    A load whose files came in several micro-batches was measured after each; the last
    measurement, which saw the whole load, counts.
    """
    paths = wh.epoch_paths("governance", METRICS_TABLE)
    if not paths:
        return wh.spark.createDataFrame([], quality.METRIC_LOG_SCHEMA)
    reader = wh.spark.read.schema(f"{quality.METRIC_LOG_SCHEMA}, epoch int").option("basePath", wh.table_dir("governance", METRICS_TABLE))
    rows = reader.parquet(*paths)
    metric = [c for c in rows.columns if c not in ("value", "epoch", "attempt")]
    return rows.groupBy(*metric).agg(F.max_by("value", "epoch").alias("value"))


def logged_measurements(wh: Warehouse) -> DataFrame:
    """The stream's measurements as (measurement_time, metric_name, table_name, column_list, value)."""
    return metric_log_rows(wh).select(
        "measurement_time",
        "metric_name",
        "table_name",
        F.array_join("column_names", ", ").alias("column_list"),
        "value",
    )
