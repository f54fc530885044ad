"""Files that were replaced under their old path after loading: taken in, with all that follows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.operators import bounded_broadcast
from voltstack.plans import daily, silver
from voltstack.plans.quarantine import rejected_documents
from voltstack.sources import Warehouse, json_files, merged_buckets, split_documents
from voltstack.sources.bronze import BROADCAST_PATHS, checked_document

CHANGES_SCHEMA = "dol_vehicle_id string, change string"
_STATE = [c for c in silver.SILVER_COLUMNS if c not in ("dol_vehicle_id", "ingested_at")]


def replaced_files(stage: DataFrame, loaded: DataFrame, bronze: DataFrame) -> DataFrame:
    """Paths of landed ``.json`` files that were loaded before and now hold other documents than ``bronze`` has of them.

    ``loaded`` has the ``file_name`` of everything ever loaded. Documents are compared by number and
    the SHA-256 of their text, so no texts are shuffled.
    """
    paths = json_files(stage).select(F.col("file_path").alias("file_name")).join(loaded.select("file_name"), "file_name", "left_semi")
    paths = bounded_broadcast(paths.distinct(), BROADCAST_PATHS)
    now = split_documents(stage).withColumnRenamed("file_path", "file_name")
    sides = [
        df.join(paths, "file_name", "left_semi").select("file_name", "file_row_number", F.sha2("raw_record", 256).alias("text"), F.lit(side).alias("side"))
        for df, side in ((now, 1), (bronze, 2))
    ]
    both = sides[0].unionByName(sides[1]).groupBy("file_name", "file_row_number", "text").agg(F.min("side").alias("a"), F.max("side").alias("b"))
    return both.where("a = b").select("file_name").distinct()


def _same_id(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose vehicle id is among ``ids``; NULL counts as an id."""
    named = ids.select(F.col("dol_vehicle_id").alias("wanted_id"))
    return df.join(named, df["dol_vehicle_id"].eqNullSafe(named["wanted_id"]), how)


def redelivered_files(wh: Warehouse, stage: DataFrame, batch_id: str, as_of) -> DataFrame:
    """Replace the documents of re-delivered files in bronze, correct silver and gold, and report per vehicle what changed.

    A vehicle whose current row came from a replaced file falls back to its newest other delivery,
    or vanishes. Only files that hold such vehicles are parsed again. New documents that are not
    valid JSON make the run fail before anything is written. Bronze is replaced last: a run that
    stopped before that is repeated, and then reports what is still to change. Returns ``dol_vehicle_id`` and ``change`` (ADDED, REMOVED,
    CHANGED or UNCHANGED, load time apart) for every vehicle in the old or new documents.
    """
    bronze = daily.bronze(wh)
    paths = replaced_files(stage, daily.loaded_log(wh), bronze.unionByName(rejected_documents(wh))).checkpoint()
    if not paths.take(1):
        return wh.spark.createDataFrame([], CHANGES_SCHEMA)
    few = bounded_broadcast(paths, BROADCAST_PATHS)
    landed = stage.join(few.withColumnRenamed("file_name", "file_path"), "file_path", "left_semi")
    new = split_documents(landed).select(
        checked_document(wh.spark).alias("raw_record"), F.col("file_path").alias("file_name"), "file_row_number",
        F.lit(as_of).cast("timestamp_ntz").alias("ingested_at"), F.lit(batch_id).alias("batch_id"),
    ).checkpoint()

    rows = silver.positional_rows(new).checkpoint()
    index = daily.bronze_key_index(wh).where("rows > 0")
    old_ids = index.join(few, "file_name", "left_semi").select("dol_vehicle_id")
    touched = old_ids.unionByName(rows.select("dol_vehicle_id")).distinct().checkpoint()

    # Other deliveries matter only to vehicles that lose their current row.
    stored = wh.read("silver", "registrations")
    before = _same_id(stored, touched).checkpoint()
    lost = before.join(few, "file_name", "left_semi").select("dol_vehicle_id")
    holders = _same_id(index.join(few, "file_name", "left_anti"), lost).select("file_name").distinct()
    others = bronze.join(bounded_broadcast(holders, BROADCAST_PATHS), "file_name", "left_semi")
    rows = rows.unionByName(_same_id(silver.positional_rows(others), lost))
    # A row without a position only says that its vehicle is concerned.
    rows = rows.unionByName(touched, allowMissingColumns=True)

    def correct(current: DataFrame, changes: DataFrame) -> DataFrame:
        return silver.merge_latest(current.join(few, "file_name", "left_anti"), changes.where("position IS NOT NULL"))

    merged, column = merged_buckets(wh.spark, wh.version_paths("silver", "registrations"), rows, "dol_vehicle_id", correct, drops=True)
    wh.replace(merged, "silver", "registrations", partition_by=column)
    daily.refresh_changed_gold(wh, as_of)
    after = _same_id(wh.read("silver", "registrations"), touched)
    changes = compare(before, after).checkpoint()

    marks = paths.select(*[F.col(c) if c == "file_name" else F.lit(None).cast(new.schema[c].dataType).alias(c) for c in new.columns])
    documents, earlier = new.unionByName(marks), daily.redelivered(wh)
    if earlier is not None:
        documents = documents.unionByName(earlier.join(few, "file_name", "left_anti"))
    wh.replace(documents, "bronze", daily.REDELIVERED)
    wh.append(new.select(*daily.MERGED).distinct(), "silver", "merged_loads")
    return changes


def compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per vehicle of either silver version, how its row changed in all columns but the load time."""
    state = F.struct(*_STATE)
    none = F.lit(None).cast(before.select(state.alias("s")).schema["s"].dataType)
    sides = before.select("dol_vehicle_id", state.alias("old"), none.alias("new")).unionByName(after.select("dol_vehicle_id", none.alias("old"), state.alias("new")))
    both = sides.groupBy("dol_vehicle_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").when(F.col("old").eqNullSafe(F.col("new")), "UNCHANGED")
    return both.select("dol_vehicle_id", change.otherwise("CHANGED").alias("change"))
