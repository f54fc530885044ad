"""Refreshing the layers inside a warehouse, and the end-to-end daily job.

Table layout under the warehouse root:

* ``bronze/ev_raw``                 append-only log of loaded documents
* ``bronze/ev_raw_keys``            per-load vehicle-id counts (what reconciliation counts)
* ``bronze/ev_raw_redelivered``     current documents of files that were replaced after loading
* ``silver/registrations``          versioned, in buckets of the vehicle id; a load writes
                                    those it touches. Stores the delivery-order columns
* ``gold/<table>``                  fact, dimensions and marts, versioned
* ``gold/<name>_parts``             what each silver bucket adds to dimensions and star
* ``governance/pipeline_audit``     append-only reconciliation log
* ``governance/dq_metric_log``      append-only metric log
* ``governance/refresh_log``        append-only refresh history
* ``governance/run_summary``        append-only end-of-run messages

Every refresh writes a complete new version and the next step reads that
written version back, which both cuts the lineage and guarantees that all gold
tables come from the same silver version.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.functions import batch_id_for
from voltstack.operators import bounded_broadcast
from voltstack.plans import audit, gold, monitoring, quality, silver
from voltstack.sources import BRONZE_SCHEMA, Warehouse, follow_marts, merged_buckets, new_documents
from voltstack.sources.buckets import bucket_of, current_buckets, read_buckets

GOLD_TABLES = [
    "fact_registration",
    "dim_vehicle",
    "dim_location",
    "dim_utility",
    "mart_year_make",
    "mart_county_adoption",
    "mart_type_share",
]


def write_tables(wh: Warehouse, layer: str, frames: dict[str, DataFrame], parallel: int = 4, partition_by: str | None = None) -> dict[str, int]:
    """Write independent tables as concurrent Spark jobs; returns rows written per table.

    Small tables use a fraction of the task slots each; submitting them together
    keeps the cluster busy instead of waiting for each write in turn.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
        futures = {name: pool.submit(wh.replace_counted, df, layer, name, partition_by) for name, df in frames.items()}
        return {name: f.result()[1] for name, f in futures.items()}


def batch_name(spark: SparkSession, as_of) -> str:
    """The batch id of a run that starts at ``as_of``."""
    return spark.range(1).select(batch_id_for(F.lit(as_of).cast("timestamp_ntz"))).first()[0]


REDELIVERED = "ev_raw_redelivered"
# Largest number of replaced files whose paths are broadcast to bronze.
BROADCAST_REDELIVERED = 500_000


def loaded_log(wh: Warehouse) -> DataFrame:
    """Every document that was ever loaded, also those of files that were replaced since."""
    return wh.read_log("bronze", "ev_raw", BRONZE_SCHEMA)


def redelivered(wh: Warehouse) -> DataFrame | None:
    """What replaced files hold now, with one row without a document for each; None if there are none."""
    return wh.read("bronze", REDELIVERED).select(*loaded_log(wh).columns) if wh.versions("bronze", REDELIVERED) else None


def replaced_paths(replaced: DataFrame) -> DataFrame:
    return bounded_broadcast(replaced.select("file_name").distinct(), BROADCAST_REDELIVERED)


def bronze(wh: Warehouse) -> DataFrame:
    """The loaded documents as they are now."""
    log, replaced = loaded_log(wh), redelivered(wh)
    if replaced is None:
        return log
    return log.join(replaced_paths(replaced), "file_name", "left_anti").select(*log.columns).unionByName(replaced.where("raw_record IS NOT NULL"))


def append_bronze(wh: Warehouse, rows: DataFrame) -> None:
    """Append documents to bronze, and their per-batch vehicle-id counts to the key index.

    ``rows`` must give the same rows when evaluated twice (a stored table, or a
    checkpointed frame), since both appends read it.
    """
    wh.append(rows, "bronze", "ev_raw")
    wh.append(silver.bronze_keys(rows), "bronze", "ev_raw_keys")


# What identifies one load of one file.
LOAD = ["batch_id", "file_name"]
# Largest number of loads missing from the key index that is broadcast to bronze.
BROADCAST_LOADS = 500_000
KEY_INDEX_SCHEMA = "batch_id string, file_name string, dol_vehicle_id string, rows bigint"


def bronze_key_index(wh: Warehouse) -> DataFrame:
    """The per-load vehicle-id index, first completed for any bronze batch it lacks.

    A run that stopped between the bronze append and the index append leaves a
    load unindexed; it is found by comparing batch ids and file names (two narrow
    columns of bronze) and indexed from its documents, so the counts never miss a load.
    """
    index, log = wh.read_log("bronze", "ev_raw_keys", KEY_INDEX_SCHEMA), loaded_log(wh)
    missing = log.select(*LOAD).distinct().join(index.select(*LOAD).distinct(), LOAD, "left_anti")
    if missing.take(1):
        # The documents stay where they are: without an index all of them are missing, and later on few.
        gap = log.dropna(subset=LOAD) if index.isEmpty() else log.join(bounded_broadcast(missing, BROADCAST_LOADS), LOAD, "left_semi")
        wh.append(silver.bronze_keys(gap), "bronze", "ev_raw_keys")
        index = wh.read_log("bronze", "ev_raw_keys", KEY_INDEX_SCHEMA)
    replaced = redelivered(wh)
    if replaced is None:
        return index
    # Replaced files are few; their ids are taken from what they hold now.
    index = index.join(replaced_paths(replaced), "file_name", "left_anti").select(*index.columns)
    return index.unionByName(silver.bronze_keys(replaced.where("raw_record IS NOT NULL")))


def audit_log(wh: Warehouse) -> DataFrame:
    return wh.read_log("governance", "pipeline_audit", audit.AUDIT_SCHEMA)


def metric_log(wh: Warehouse) -> DataFrame:
    return wh.read_log("governance", "dq_metric_log", quality.METRIC_LOG_SCHEMA)


def refresh_log(wh: Warehouse) -> DataFrame:
    return wh.read_log("governance", "refresh_log", monitoring.REFRESH_LOG_SCHEMA)


def ingest(wh: Warehouse, stage: DataFrame, batch_id: str, as_of) -> DataFrame:
    """Append the not-yet-loaded ``.json`` files of ``stage`` to bronze; returns the appended rows."""
    # The new documents depend on what bronze already holds, so they are pinned
    # (checkpointed to the shared folder) before bronze changes under them.
    rows = new_documents(stage, loaded_log(wh), batch_id, as_of).checkpoint(eager=True)
    append_bronze(wh, rows)
    return rows


def current_silver(wh: Warehouse) -> DataFrame:
    """The current silver version (the stored lineage columns are not part of it)."""
    return wh.read("silver", "registrations").select(*silver.SILVER_COLUMNS)


def refresh_silver(wh: Warehouse, bronze_rows: DataFrame | None = None, lenient: bool = False) -> DataFrame:
    """Rebuild silver from all of bronze as a new version; returns the written version.

    The stored version keeps the delivery-order columns (file name, row number
    in file, position) so that later loads can be merged incrementally.
    """
    src = bronze(wh) if bronze_rows is None else bronze_rows
    wh.replace(silver.silver_with_lineage(src, lenient), "silver", "registrations")
    return current_silver(wh)


def merge_silver(wh: Warehouse, new_bronze: DataFrame, lenient: bool = False) -> DataFrame:
    """Merge newly loaded bronze rows into silver as a new version; returns it.

    Only the new documents are parsed, and only the buckets of vehicles that they
    touch are read and written; the result equals a rebuild from all of bronze. Falls back to the full rebuild when no silver version exists yet.
    """
    if not wh.versions("silver", "registrations"):
        return refresh_silver(wh, lenient=lenient)
    paths = wh.version_paths("silver", "registrations")
    merged = merged_buckets(wh.spark, paths, silver.positional_rows(new_bronze, lenient), "dol_vehicle_id", silver.merge_latest)
    wh.replace(merged[0], "silver", "registrations", partition_by=merged[1])
    return current_silver(wh)


# What identifies a load to silver. Loads may share a batch id, and any part may be NULL.
MERGED = [*LOAD, "ingested_at"]


def _loads(df: DataFrame, loads: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``df`` with some loads."""
    named = loads.select(*[F.col(c).alias(f"load_{c}") for c in MERGED])
    same = [df[c].eqNullSafe(named[f"load_{c}"]) for c in MERGED]
    return df.join(named, reduce(and_, same), how)


def unmerged_loads(wh: Warehouse) -> DataFrame:
    """The loads in bronze that silver lacks."""
    ledger = wh.read_log("silver", "merged_loads", "batch_id string, file_name string, ingested_at timestamp_ntz")
    return _loads(bronze(wh).select(*MERGED).distinct(), ledger, "left_anti").checkpoint()


def catch_up_silver(wh: Warehouse, loaded: DataFrame) -> DataFrame:
    """Merge ``loaded`` and every earlier load that silver lacks; returns the new version.

    A run that stopped after its bronze append left silver behind. The ledger of
    merged loads is appended after each silver write, so whatever is missing from
    it is merged here; merging a load twice changes nothing.
    """
    waiting = unmerged_loads(wh)
    if wh.versions("silver", "registrations"):
        behind = _loads(waiting, loaded.select(*MERGED).distinct(), "left_anti")
        if behind.take(1):
            loaded = loaded.unionByName(_loads(bronze(wh), behind, "left_semi"))
    current = merge_silver(wh, loaded)
    wh.append(waiting, "silver", "merged_loads")
    return current


def catch_up_refresh(wh: Warehouse, as_of) -> DataFrame:
    """Merge every load that stopped runs left out of silver, refresh gold, and report the loads.

    Returns per ``batch_id`` the ``documents``, their ``delivered_rows`` and the
    ``kept_rows`` that are now in silver (of equal copies in several batches the greatest
    batch id counts). With nothing to merge it returns no rows and changes nothing.
    """
    waiting = unmerged_loads(wh)
    if not waiting.take(1):
        return wh.spark.createDataFrame([], "batch_id string, documents bigint, delivered_rows bigint, kept_rows bigint")
    late = _loads(bronze(wh), waiting, "left_semi")
    merge_silver(wh, late)
    wh.append(waiting, "silver", "merged_loads")
    refresh_changed_gold(wh, as_of)

    version = ["dol_vehicle_id", *silver.LATEST_FIRST]
    # Parsed once; only the narrow columns are stored.
    delivered = silver.positional_rows(late, keep=["batch_id"]).select("batch_id", *version).checkpoint()
    seen = delivered.select("batch_id", *version, F.lit(1).alias("late"), F.lit(0).alias("kept")).unionByName(
        wh.read("silver", "registrations").select(F.lit(None).cast("string").alias("batch_id"), *version, F.lit(0).alias("late"), F.lit(1).alias("kept"))
    )
    kept = seen.groupBy(*version).agg(F.max("batch_id").alias("batch_id"), F.max("late").alias("late"), F.sum("kept").alias("kept_rows"))
    none = F.lit(0).cast("bigint")
    counts = [
        late.select("batch_id", F.lit(1).alias("documents"), none.alias("delivered_rows"), none.alias("kept_rows")),
        delivered.select("batch_id", none.alias("documents"), F.lit(1).alias("delivered_rows"), none.alias("kept_rows")),
        kept.where("late = 1").select("batch_id", none.alias("documents"), none.alias("delivered_rows"), "kept_rows"),
    ]
    totals = [F.sum(c).cast("bigint").alias(c) for c in ("documents", "delivered_rows", "kept_rows")]
    return reduce(DataFrame.unionByName, counts).groupBy("batch_id").agg(*totals)


def gold_refresh(wh: Warehouse, silver_version: DataFrame, as_of) -> DataFrame:
    """Write fact, the three dimensions and the three marts from one silver version.

    Dimensions and marts are recomputed from silver rather than patched, so a
    group whose last vehicle left disappears. Appends one refresh record per
    table and returns ``(table_name, row_count)``.
    """
    # Only the fact and the dimensions read silver. The marts start from the star, which is
    # counted once from the tables just written.
    counted = write_tables(wh, "gold", gold.build_base(silver_version))
    fact, vehicles, locations = (wh.read("gold", t) for t in ("fact_registration", "dim_vehicle", "dim_location"))
    newest = fact.agg(F.max("ingested_at")).first()[0]
    return _refresh_marts(wh, gold.star_counts(fact, vehicles, locations), counted, newest, as_of)


def _refresh_marts(wh: Warehouse, star: DataFrame, counted: dict[str, int], newest, as_of) -> DataFrame:
    """Write the marts, and log and return the row counts of all gold tables; ``counted`` has those of the others."""
    counted = counted | write_tables(wh, "gold", gold.build_marts(star.checkpoint()))
    follow_marts(wh, gold.VIEW_NAMES)
    out = wh.spark.createDataFrame([(name, counted[name]) for name in GOLD_TABLES], "table_name string, row_count bigint")
    wh.append(monitoring.refresh_records(out, as_of, newest), "governance", "refresh_log")
    return out


def refresh_changed_gold(wh: Warehouse, as_of) -> DataFrame:
    """:func:`gold_refresh` over the current silver that reads only the buckets changed since the last one.

    Each silver bucket has its own part of the fact table and its own counts and maxima. Those of
    changed buckets are written anew; dimensions and marts are put together from all of them, so a
    group whose last vehicle left disappears. The ledger of covered silver versions is appended
    last: after a stop, the same buckets are written again. Silver that is not in buckets yet, as
    after a rebuild, gives a full refresh.
    """
    writes = wh.version_paths("silver", "registrations")
    known = current_buckets(wh.spark, writes)
    if known is None:
        return gold_refresh(wh, current_silver(wh), as_of)
    total, folders = known
    versions = {bucket: path.split("/")[-2] for bucket, path in folders.items()}
    covered = wh.read_log("gold", "covered_silver", "silver_version string").agg(F.max("silver_version")).first()[0]
    stored = [current_buckets(wh.spark, wh.version_paths("gold", t)) for t in ("fact_registration", *gold.PARTS)]
    complete = covered is not None and all(s is not None and s[0] == total for s in stored)
    changed = {bucket for bucket, version in versions.items() if not complete or version > covered}
    if changed:
        column = f"{'bucket' if len(changed) == len(folders) else 'changed'}_of_{total}"
        rows = read_buckets(wh.spark, writes, changed).withColumn(column, bucket_of("dol_vehicle_id", total))
        write_tables(wh, "gold", gold.build_parts(rows, column), partition_by=column)
        wh.append(wh.spark.createDataFrame([(max(versions.values()),)], "silver_version string"), "gold", "covered_silver")

    vehicles, locations, utilities, pairs = (wh.read("gold", t) for t in gold.PARTS)
    dimensions = {"dim_vehicle": gold.dim_vehicle(vehicles), "dim_location": gold.dim_location(locations), "dim_utility": gold.dim_utility(utilities)}
    counted = write_tables(wh, "gold", dimensions)
    facts, newest = pairs.agg(F.sum("n_rows"), F.max("ingested_at")).first()
    pairs = pairs.groupBy("vehicle_key", "location_key").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_registrations")])
    star = gold.join_star(pairs, wh.read("gold", "dim_vehicle"), wh.read("gold", "dim_location"))
    return _refresh_marts(wh, star, counted | {"fact_registration": facts}, newest, as_of)


def measure(wh: Warehouse, silver_version: DataFrame, as_of) -> DataFrame:
    """Measure the nine checks on the current silver and gold and append them to the metric log."""
    rows = quality.measure_quality(
        silver_version, wh.read("gold", "fact_registration"), wh.read("gold", "dim_vehicle"), as_of
    ).checkpoint()  # nine rows, both logged and returned; measured once
    wh.append(quality.to_metric_log(rows), "governance", "dq_metric_log")
    return rows


def reconcile(wh: Warehouse, batch_id: str, as_of) -> DataFrame:
    """Reconcile bronze, silver and fact as stored; append and return the audit row."""
    row = audit.reconcile_counts(
        silver.quarantine_from_keys(bronze_key_index(wh)), current_silver(wh), wh.read("gold", "fact_registration"),
        audit_log(wh), batch_id, as_of,
    )
    wh.append(row, "governance", "pipeline_audit")
    # Read the appended row back: recomputing ``row`` now would see the new log.
    mine = audit_log(wh).where(F.col("batch_id") == F.lit(batch_id))
    return mine.orderBy(F.col("audit_id").desc()).limit(1)


def daily_run(wh: Warehouse, stage: DataFrame, as_of, batch_id: str | None = None) -> DataFrame:
    """Ingest, refresh silver and gold, measure quality, reconcile and summarise.

    One batch id is used by every step (default ``batch_`` + ``as_of``). Silver is
    refreshed incrementally from the documents that it lacks, those of stopped
    runs included (a full rebuild on the first run). Returns the audit row of this run. Re-running with the
    same inputs appends no bronze rows and yields the same counts.
    """
    if batch_id is None:
        batch_id = batch_name(stage.sparkSession, as_of)
    loaded = ingest(wh, stage, batch_id, as_of)
    current = catch_up_silver(wh, loaded)
    refresh_changed_gold(wh, as_of)
    measure(wh, current, as_of)
    row = reconcile(wh, batch_id, as_of)
    wh.append(audit.run_summary(row, as_of), "governance", "run_summary")
    return row
