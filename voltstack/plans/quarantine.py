"""Loads that go on past malformed content: what can't be used is set aside with a reason.

Reasons, of which the first that applies counts:

* ``DOCUMENT``  no JSON object, or its ``data`` is something other than an array or null
* ``ROW``       an element of ``data`` that is no array
* ``ID``        an array without a vehicle id
* ``NUMBER``    a number field with anything but a whole number that fits its column
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstack.operators import dedup_latest
from voltstack.plans import daily, silver
from voltstack.sources import BRONZE_SCHEMA, Warehouse, new_documents
from voltstack.sources.bronze import parsed_document
from voltstack.sources.store import written

NUMBERS = {"model_year": "int", "electric_range": "int", "base_msrp": "bigint", "legislative_district": "int"}
REJECTED_DOCUMENTS, QUARANTINE = "ev_raw_rejected", "quarantined_items"
_ELEMENTS = "struct<data:array<string>>"


def with_envelopes(documents: DataFrame) -> DataFrame:
    """``documents`` with their ``data`` member, and whether they are ``usable``: JSON objects whose ``data`` is an array, null or missing."""
    parsed = documents.withColumn("parsed", parsed_document(documents.sparkSession))
    parsed = parsed.withColumn("data", F.try_variant_get("parsed", "$.d.data", "variant"))
    fits = F.col("data").isNull() | F.is_variant_null("data") | F.try_variant_get("data", "$", "array<variant>").isNotNull()
    usable = F.col("parsed").isNotNull() & F.col("raw_record").rlike(r"^\s*\{") & fits
    return parsed.withColumn("usable", F.coalesce(usable, F.lit(False))).drop("parsed")


def _unfit(name: str, type_: str) -> Column:
    text = F.get("row", silver.POSITION[name])
    return text.isNotNull() & ~(text.rlike(r"^-?[0-9]+\z") & text.try_cast(type_).isNotNull())


def checked_rows(documents: DataFrame) -> DataFrame:
    """The elements of all documents as :func:`voltstack.plans.silver.exploded_rows` gives them, with a ``reason``.

    ``reason`` is NULL for usable ones, and ``text`` is what came in. A document that is set
    aside is one row without ``position``.
    """
    # As text, elements keep their numbers as written; as variants, arrays can be told from text that looks like one.
    arrays = F.try_variant_get("data", "$", "array<array<variant>>")
    elements = F.arrays_zip(F.from_json("raw_record", _ELEMENTS)["data"].alias("text"), arrays.alias("array"))
    items = F.transform(
        elements, lambda e, i: F.struct(i.cast("int").alias("position"), e["text"].alias("text"), e["array"].isNotNull().alias("is_array"))
    )
    whole = F.array(F.struct(F.lit(None).cast("int").alias("position"), F.col("raw_record").alias("text"), F.lit(False).alias("is_array")))
    lineage = ["file_name", "file_row_number", "ingested_at", "batch_id"]
    rows = with_envelopes(silver.spread(documents)).select(*lineage, F.explode(F.when(F.col("usable"), items).otherwise(whole)).alias("item"))
    rows = rows.select(*lineage, "item.*")
    rows = rows.withColumn("row", F.when(F.col("is_array"), F.from_json("text", "array<string>")))
    reason = (
        F.when(F.col("position").isNull(), "DOCUMENT")
        .when(~F.col("is_array"), "ROW")
        .when(F.get("row", silver.POSITION["dol_vehicle_id"]).isNull(), "ID")
        .when(reduce(or_, [_unfit(name, type_) for name, type_ in NUMBERS.items()]), "NUMBER")
    )
    return rows.select(*lineage, "position", "row", F.coalesce("text", F.lit("null")).alias("text"), reason.alias("reason"))


def typed_rows(checked: DataFrame) -> DataFrame:
    """Checked elements with the silver columns of the usable ones and the text of the others."""
    usable = F.col("reason").isNull()
    rows = checked.withColumn("row", F.when(usable, F.col("row"))).withColumn("text", F.when(~usable, F.col("text")))
    return rows.select(*silver.typed_columns(lenient=True), *silver.LATEST_FIRST, "batch_id", "reason", "text")


def rejected_documents(wh: Warehouse) -> DataFrame:
    """Malformed documents of loaded files, as long as the file wasn't replaced since."""
    log, replaced = wh.read_log("bronze", REJECTED_DOCUMENTS, BRONZE_SCHEMA), daily.redelivered(wh)
    return log if replaced is None else log.join(daily.replaced_paths(replaced), "file_name", "left_anti").select(*log.columns)


def quarantine_load(wh: Warehouse, stage: DataFrame, batch_id: str, as_of) -> DataFrame:
    """Load the new ``.json`` files of ``stage``, and rebuild silver from all that is usable in bronze.

    Malformed documents of new files don't enter bronze but a log of their own. Everything set
    aside, from earlier loads too, is written with its text and reason, and returned. A second run
    changes nothing: a file without any usable document is read again, but logged only once.
    """
    rejected = rejected_documents(wh)
    docs = new_documents(stage, daily.loaded_log(wh), batch_id, as_of, check=False)
    docs = with_envelopes(docs).drop("data").checkpoint()
    # First the malformed ones: after a stop, the file still counts as new and the rest follows.
    malformed = docs.where("NOT usable").drop("usable").join(rejected, ["file_name", "file_row_number", "raw_record"], "left_anti")
    wh.append(malformed.select(*rejected.columns).checkpoint(), "bronze", REJECTED_DOCUMENTS)
    daily.append_bronze(wh, docs.where("usable").drop("usable"))

    merged = daily.unmerged_loads(wh)
    rows = typed_rows(checked_rows(daily.bronze(wh).unionByName(rejected_documents(wh))))
    # Stored, so that the documents are parsed once for both tables, and no filter repeats the parsing for each field it looks at.
    rows = written(rows, "checked-rows")
    aside = rows.where("reason IS NOT NULL").select("file_name", "file_row_number", "position", "reason", "text", "batch_id", "ingested_at")
    wh.replace(aside, "governance", QUARANTINE)
    latest = dedup_latest(rows.where("reason IS NULL").drop("reason", "text", "batch_id"), ["dol_vehicle_id"], silver.LATEST_FIRST)
    wh.replace(latest.select(*silver.SILVER_COLUMNS, *silver.LINEAGE), "silver", "registrations")
    wh.append(merged, "silver", "merged_loads")
    return wh.read("governance", QUARANTINE)
