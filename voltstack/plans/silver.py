"""Bronze documents to the typed, deduplicated silver registrations table.

A bronze document is a JSON envelope whose ``data`` member is an array of
positional arrays (one per vehicle record). Positions 0-7 are export metadata;
positions 8-24 carry the registration fields listed in :data:`FIELDS`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltstack.functions import normalize_text, zero_to_null
from voltstack.operators import bounded_broadcast, dedup_latest, flag_contains_ci, flag_equals, losers_with_winner

# Envelope position -> silver column (zero-based positions in each data element).
FIELDS = [
    (8, "vin_prefix"),
    (9, "county"),
    (10, "city"),
    (11, "state"),
    (12, "postal_code"),
    (13, "model_year"),
    (14, "make"),
    (15, "model"),
    (16, "ev_type"),
    (17, "cafv_eligibility"),
    (18, "electric_range"),
    (19, "base_msrp"),
    (20, "legislative_district"),
    (21, "dol_vehicle_id"),
    (22, "vehicle_location"),
    (23, "electric_utility"),
    (24, "census_tract"),
]
POSITION = {name: pos for pos, name in FIELDS}
# Export metadata: when the source last changed the record, in epoch seconds.
UPDATED_AT = 5

# Eligibility text that marks a range as not researched (matched in any case).
NOT_RESEARCHED = "not been researched"
HOME_STATE = "WA"

SILVER_COLUMNS = [
    "dol_vehicle_id",
    "vin_prefix",
    "county",
    "city",
    "state",
    "postal_code",
    "model_year",
    "make",
    "model",
    "ev_type",
    "cafv_eligibility",
    "electric_range",
    "base_msrp",
    "legislative_district",
    "vehicle_location",
    "electric_utility",
    "census_tract",
    "range_is_researched",
    "is_wa_registration",
    "ingested_at",
]
LINEAGE = ["file_name", "file_row_number", "position"]
# Newest-first order that decides which delivered row of a vehicle wins.
LATEST_FIRST = ["ingested_at", "file_name", "file_row_number", "position"]

_ELEMENTS_SCHEMA = "struct<data:array<string>>"
_VALUES_SCHEMA = "struct<data:array<variant>>"
_FIELDS_SCHEMA = "array<string>"
_POINT = r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"


def spread(bronze: DataFrame) -> DataFrame:
    """Spread documents over all task slots when the scan yields fewer splits than slots.

    Parsing JSON is the expensive step, and a few large Parquet row groups would
    otherwise parse on a handful of cores. A bronze table of many files already
    has more splits than slots and is left as it is (no shuffle).
    """
    slots = bronze.sparkSession.sparkContext.defaultParallelism
    return bronze.repartition(slots) if bronze.rdd.getNumPartitions() < slots else bronze


def flatten_envelope(bronze: DataFrame) -> DataFrame:
    """One row per element of each document's ``data`` array, with lineage.

    ``row_json`` is the element re-serialised as compact JSON, text in quotes and null as
    ``null``. A missing, null or empty ``data`` member gives no rows; repeated bronze rows
    give repeated output.
    """
    doc = F.from_json(F.col("raw_record"), _VALUES_SCHEMA)
    rows = spread(bronze).select(
        "file_name", "file_row_number", "batch_id", "ingested_at", F.posexplode(doc["data"]).alias("position", "value")
    )
    return rows.withColumn("row_json", F.coalesce(F.to_json("value"), F.lit("null"))).drop("value")


def exploded_rows(bronze: DataFrame) -> DataFrame:
    """Flattened elements as ``array<string>`` (JSON text of each field), with lineage.

    Strings come back unquoted, bare numbers as their JSON text, JSON null as
    NULL. Each element is parsed on its own, so an element that is not an array
    becomes a row of NULL fields instead of voiding its whole document.
    """
    doc = F.from_json(F.col("raw_record"), _ELEMENTS_SCHEMA)
    return spread(bronze).select(
        "file_name",
        "file_row_number",
        "ingested_at",
        "batch_id",
        F.posexplode(doc["data"]).alias("position", "element"),
    ).select(
        "file_name",
        "file_row_number",
        "ingested_at",
        "batch_id",
        "position",
        F.from_json(F.col("element"), _FIELDS_SCHEMA).alias("row"),
    )


def _field(name: str) -> Column:
    # F.get returns NULL past the end of a short row instead of failing.
    return F.get(F.col("row"), POSITION[name])


def _whole(name: str, lenient: bool) -> Column:
    # Numbers may be quoted or bare; going through decimal(38,0) rounds a
    # fractional value half-up instead of truncating it.
    dec = _field(name).try_cast("decimal(38,0)") if lenient else _field(name).cast("decimal(38,0)")
    return dec


def parse_point(c: Column) -> Column:
    """``'POINT (lon lat)'`` text to ``struct<lon:double,lat:double>``; anything else NULL."""
    lon = F.regexp_extract(c, _POINT, 1)
    lat = F.regexp_extract(c, _POINT, 2)
    lon_d = F.when(lon != "", lon).try_cast("double")
    lat_d = F.when(lat != "", lat).try_cast("double")
    point = F.struct(lon_d.alias("lon"), lat_d.alias("lat"))
    return F.when(lon_d.isNotNull() & lat_d.isNotNull(), point).otherwise(
        F.lit(None).cast("struct<lon:double,lat:double>")
    )


def typed_columns(lenient: bool = False) -> list[Column]:
    """The silver projection of one exploded row (without ``ingested_at``)."""
    elig = _field("cafv_eligibility")
    state = _field("state")
    return [
        _field("dol_vehicle_id").alias("dol_vehicle_id"),
        _field("vin_prefix").alias("vin_prefix"),
        _field("county").alias("county"),
        _field("city").alias("city"),
        state.alias("state"),
        _field("postal_code").alias("postal_code"),
        _whole("model_year", lenient).cast("int").alias("model_year"),
        normalize_text(_field("make")).alias("make"),
        _field("model").alias("model"),
        _field("ev_type").alias("ev_type"),
        elig.alias("cafv_eligibility"),
        _whole("electric_range", lenient).cast("int").alias("electric_range"),
        zero_to_null(_whole("base_msrp", lenient).cast("bigint")).alias("base_msrp"),
        _whole("legislative_district", lenient).cast("int").alias("legislative_district"),
        parse_point(_field("vehicle_location")).alias("vehicle_location"),
        _field("electric_utility").alias("electric_utility"),
        _field("census_tract").alias("census_tract"),
        flag_contains_ci(elig, NOT_RESEARCHED).alias("range_is_researched"),
        flag_equals(state, HOME_STATE).alias("is_wa_registration"),
    ]


def positional_rows(bronze: DataFrame, lenient: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows before deduplication: silver columns plus lineage, and the bronze columns in ``keep``.

    ``lenient`` turns malformed numbers into NULL instead of failing the job.
    """
    rows = exploded_rows(bronze)
    return rows.select(
        *typed_columns(lenient),
        "ingested_at",
        "file_name",
        "file_row_number",
        F.col("position").cast("int").alias("position"),
        *keep,
    )


def silver_registrations(bronze: DataFrame, lenient: bool = False) -> DataFrame:
    """One row per ``dol_vehicle_id`` (NULL ids form one group): the newest delivered row.

    Newest means latest ``ingested_at``, ties broken by file name, row number in
    the file and position in the array, all descending. An old extract that is
    loaded later therefore wins.
    """
    latest = dedup_latest(positional_rows(bronze, lenient), ["dol_vehicle_id"], LATEST_FIRST)
    return latest.select(*SILVER_COLUMNS)


def superseded_rows(bronze: DataFrame) -> DataFrame:
    """Flattened rows that lost deduplication, with the winning row's file and position.

    Identical repeated bronze rows appear once per extra copy, so the row count
    equals flattened rows minus silver rows.
    """
    keys = positional_rows(bronze).select("dol_vehicle_id", *LATEST_FIRST)
    out = losers_with_winner(
        keys,
        "dol_vehicle_id",
        LATEST_FIRST,
        {"winner_file_name": "file_name", "winner_position": "position"},
    )
    return out.select(
        "dol_vehicle_id",
        "file_name",
        "file_row_number",
        "position",
        "ingested_at",
        "winner_file_name",
        "winner_position",
    )


def stale_overwrites(bronze: DataFrame) -> DataFrame:
    """Vehicles whose current row is older, by the source's own update time, than one delivered before.

    An old extract that is loaded late wins in silver. Each such vehicle is listed with both update
    times, the files that delivered the two rows, and the columns that the late one set back. Rows
    without an id, and update times that are no whole number of seconds, are left out.
    """
    state = [c for c in SILVER_COLUMNS if c not in ("dol_vehicle_id", "ingested_at")]
    updated = F.get("row", UPDATED_AT)
    updated = F.when(updated.rlike(r"^-?\d+$"), updated).try_cast("bigint")
    rows = positional_rows(bronze, keep=["row"]).where("dol_vehicle_id IS NOT NULL").withColumn("updated", updated)
    # The greatest struct is the row that comes first in the order of its fields; vehicles with many rows shrink before the shuffle.
    latest = F.struct(*LATEST_FIRST, "updated", *state)
    freshest = F.when(F.col("updated").isNotNull(), F.struct("updated", *LATEST_FIRST, *state))
    both = rows.groupBy("dol_vehicle_id").agg(F.max(latest).alias("now"), F.max(freshest).alias("fresh"))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    changed = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"fresh.{c}")), F.lit(c)) for c in state]
    return both.where("now.updated < fresh.updated").select(
        "dol_vehicle_id",
        F.timestamp_add("SECOND", F.col("now.updated"), start).alias("current_updated_at"),
        F.timestamp_add("SECOND", F.col("fresh.updated"), start).alias("fresh_updated_at"),
        F.col("now.file_name").alias("current_file_name"),
        F.col("fresh.file_name").alias("fresh_file_name"),
        F.concat_ws(", ", *changed).alias("changed_columns"),
    )


def quarantine_count(bronze: DataFrame) -> DataFrame:
    """Flattened rows, distinct non-NULL vehicle ids, and their difference (one pass)."""
    ids = exploded_rows(bronze).select(F.get(F.col("row"), POSITION["dol_vehicle_id"]).alias("id"))
    counts = ids.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    return counts.select(
        "bronze_rows", "distinct_ids", (F.col("bronze_rows") - F.col("distinct_ids")).alias("quarantine_count")
    )


def bronze_keys(bronze: DataFrame) -> DataFrame:
    """Per load batch, file and vehicle id: the number of flattened rows (NULL id kept as a group).

    A compact index of bronze: it holds everything the reconciliation counts
    need, so they can be recomputed without parsing the documents again.
    """
    ids = exploded_rows(bronze).select("batch_id", "file_name", F.get(F.col("row"), POSITION["dol_vehicle_id"]).alias("dol_vehicle_id"))
    counted = ids.groupBy("batch_id", "file_name", "dol_vehicle_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    # One zero-count row per loaded file marks it as indexed even when its documents hold no rows.
    markers = bronze.select("batch_id", "file_name").distinct().select(
        "batch_id", "file_name", F.lit(None).cast("string").alias("dol_vehicle_id"), F.lit(0).cast("bigint").alias("rows")
    )
    return counted.unionByName(markers)


def quarantine_from_keys(keys: DataFrame) -> DataFrame:
    """:func:`quarantine_count` from a :func:`bronze_keys` index."""
    counts = keys.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.count_distinct("dol_vehicle_id").alias("distinct_ids"),
    )
    return counts.select(
        "bronze_rows", "distinct_ids", (F.col("bronze_rows") - F.col("distinct_ids")).alias("quarantine_count")
    )


# Largest number of touched vehicle ids that is broadcast to the current silver rows.
BROADCAST_TOUCHED_IDS = 2_000_000


def merge_latest(current: DataFrame, new_rows: DataFrame, broadcast_limit: int = BROADCAST_TOUCHED_IDS) -> DataFrame:
    """Silver rows (with lineage) updated by newly typed rows: the newest row per vehicle id.

    Only vehicles present in ``new_rows`` are deduplicated again; every other
    current row passes through an anti join against the touched ids, so a load
    that touches few vehicles does not re-sort the whole table. The touched ids
    are counted first (a job over the new rows only); up to ``broadcast_limit``
    of them are broadcast, so the current rows are filtered where they lie
    instead of being shuffled; beyond it both sides are shuffled by id. The
    result equals :func:`silver_registrations` over all rows seen so far. Both
    inputs carry the silver columns plus ``file_name``, ``file_row_number`` and
    ``position``.
    """
    cols = [*SILVER_COLUMNS, *LINEAGE]
    touched = bounded_broadcast(new_rows.select(F.col("dol_vehicle_id").alias("__tid")).distinct(), broadcast_limit)
    on = current["dol_vehicle_id"].eqNullSafe(touched["__tid"])
    untouched = current.join(touched, on, "left_anti").select(*cols)
    contenders = current.join(touched, on, "left_semi").select(*cols).unionByName(new_rows.select(*cols))
    return untouched.unionByName(dedup_latest(contenders, ["dol_vehicle_id"], LATEST_FIRST))


def silver_with_lineage(bronze: DataFrame, lenient: bool = False) -> DataFrame:
    """Silver plus the lineage columns that order deliveries (kept for incremental merges)."""
    latest = dedup_latest(positional_rows(bronze, lenient), ["dol_vehicle_id"], LATEST_FIRST)
    return latest.select(*SILVER_COLUMNS, *LINEAGE)


def vehicle_history(bronze: DataFrame) -> DataFrame:
    """How each vehicle's registration changed: one row per distinct state and its period.

    The newest row of a vehicle within each load time is its state from then on; a state
    equal to the one before it (load time apart) starts no new version. Rows without an id
    are left out. ``valid_to`` is NULL for the current version.
    """
    state = [c for c in SILVER_COLUMNS if c not in ("dol_vehicle_id", "ingested_at")]
    rows = positional_rows(bronze).where(F.col("dol_vehicle_id").isNotNull())
    # A vehicle has at most one row per load after this, so the windows below stay small.
    loads = dedup_latest(rows, ["dol_vehicle_id", "ingested_at"], LATEST_FIRST)
    in_time = Window.partitionBy("dol_vehicle_id").orderBy("ingested_at")
    now = F.struct(*state)
    changed = loads.withColumn("before", F.lag(now).over(in_time)).where(~now.eqNullSafe(F.col("before")))
    until = F.lead("ingested_at").over(in_time)
    return changed.select(
        "dol_vehicle_id", F.row_number().over(in_time).alias("version"), F.col("ingested_at").alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"), *state,
    )
