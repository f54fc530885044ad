"""Star schema and aggregate marts built from one version of silver.

The fact table has one row per silver row and reaches its dimensions through
MD5 hash keys computed from the same attributes, so the fact load needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.functions import ratio_half_up, surrogate_key
from voltstack.operators import rank_by, share_of_parent

VEHICLE_ATTRS = ["make", "model", "model_year", "ev_type", "cafv_eligibility"]
LOCATION_ATTRS = ["county", "city", "state", "postal_code"]

FACT_COLUMNS = [
    "registration_key",
    "dol_vehicle_id",
    "vin_prefix",
    "vehicle_key",
    "location_key",
    "utility_key",
    "model_year",
    "base_msrp",
    "vehicle_location",
    "ingested_at",
]

# Published names of the three marts (used by exports and consumer views).
MART_EXPORT_NAMES = {
    "mart_year_make": "agg_registrations_by_year_make",
    "mart_county_adoption": "agg_adoption_by_county",
    "mart_type_share": "agg_ev_type_share_by_county",
}

# Consumer view name for each publishable mart.
VIEW_NAMES = {
    "mart_year_make": "sv_agg_registrations_by_year_make",
    "mart_county_adoption": "sv_agg_adoption_by_county",
    "mart_type_share": "sv_agg_ev_type_share_by_county",
}


def vehicle_key():
    return surrogate_key(*VEHICLE_ATTRS)


def location_key():
    return surrogate_key(*LOCATION_ATTRS)


def utility_key():
    return surrogate_key("electric_utility")


def fact_registration(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per silver row with registration, vehicle, location and utility keys, and the columns in ``keep``.

    ``registration_key`` is the MD5 of the vehicle id and stays NULL for a NULL id.
    """
    return silver.select(
        F.md5(F.col("dol_vehicle_id")).alias("registration_key"),
        "dol_vehicle_id",
        "vin_prefix",
        vehicle_key().alias("vehicle_key"),
        location_key().alias("location_key"),
        utility_key().alias("utility_key"),
        "model_year",
        "base_msrp",
        "vehicle_location",
        "ingested_at",
        *keep,
    )


def dim_vehicle(silver: DataFrame) -> DataFrame:
    """One row per distinct (make, model, model_year, ev_type, cafv_eligibility).

    ``electric_range`` is the group maximum and ``range_is_researched`` is true if
    any row is researched. Groups that differ only by NULL versus empty text share
    a key (the key treats NULL as empty text).
    """
    g = silver.groupBy(*VEHICLE_ATTRS).agg(
        F.max("electric_range").alias("electric_range"),
        F.bool_or("range_is_researched").alias("range_is_researched"),
    )
    return g.select(vehicle_key().alias("vehicle_key"), *VEHICLE_ATTRS, "electric_range", "range_is_researched")


def dim_location(silver: DataFrame) -> DataFrame:
    """One row per distinct (county, city, state, postal_code); maxima of district and tract."""
    g = silver.groupBy(*LOCATION_ATTRS).agg(
        F.max("legislative_district").alias("legislative_district"),
        F.max("census_tract").alias("census_tract"),
        F.bool_or("is_wa_registration").alias("is_wa_registration"),
    )
    return g.select(
        location_key().alias("location_key"),
        *LOCATION_ATTRS,
        "legislative_district",
        "census_tract",
        "is_wa_registration",
    )


def dim_utility(silver: DataFrame) -> DataFrame:
    """One row per utility key with the largest non-NULL utility text (NULL if none)."""
    return silver.groupBy(utility_key().alias("utility_key")).agg(
        F.max("electric_utility").alias("electric_utility")
    )


def star_counts(
    fact: DataFrame, vehicles: DataFrame, locations: DataFrame, wa_only: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """The star, pre-aggregated to one row per (vehicle_key, location_key) pair and fact columns in ``keep``.

    ``n_rows`` counts fact rows and ``n_registrations`` non-NULL registration
    keys. Counting the fact before joining makes the joins work on distinct key
    pairs instead of every fact row; every star query below is a sum of these
    weights, so results equal the row-level star exactly.
    """
    pairs = fact.groupBy("vehicle_key", "location_key", *keep).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("registration_key").alias("n_registrations"),
    )
    return join_star(pairs, vehicles, locations, wa_only)


def join_star(pairs: DataFrame, vehicles: DataFrame, locations: DataFrame, wa_only: bool = True) -> DataFrame:
    """Counted key pairs with the attributes of their vehicles and locations."""
    loc = locations.where(F.col("is_wa_registration")) if wa_only else locations
    return pairs.join(vehicles, "vehicle_key").join(loc, "location_key")


def _researched_range_parts():
    ok = F.col("range_is_researched") & F.col("electric_range").isNotNull()
    num = F.sum(F.when(ok, F.col("electric_range").cast("bigint") * F.col("n_rows")))
    den = F.sum(F.when(ok, F.col("n_rows")))
    return num, den


def mart_year_make(star: DataFrame) -> DataFrame:
    """WA registrations by model year, make and EV type.

    ``avg_range_miles``: mean dimension range over researched rows (1 decimal,
    half-up; NULL if none). ``pct_of_year``: share of the model year (2 decimals).
    """
    num, den = _researched_range_parts()
    g = star.groupBy("model_year", "make", "ev_type").agg(
        F.sum("n_rows").cast("bigint").alias("registration_count"),
        num.alias("__num"),
        den.alias("__den"),
    )
    g = g.withColumn("avg_range_miles", ratio_half_up("__num", "__den", 1)).drop("__num", "__den")
    return share_of_parent(g, ["model_year"], "registration_count", "pct_of_year", 2)


def mart_county_adoption(star: DataFrame) -> DataFrame:
    """WA registrations by county, distinct makes and models, year span and rank."""
    g = star.groupBy("county").agg(
        F.sum("n_rows").cast("bigint").alias("registration_count"),
        F.count_distinct("make").alias("unique_makes"),
        F.count_distinct("model").alias("unique_models"),
        F.min("model_year").alias("earliest_year"),
        F.max("model_year").alias("latest_year"),
    )
    return rank_by(g, "registration_count", "county_rank").withColumn(
        "county_rank", F.col("county_rank").cast("int")
    )


def mart_type_share(star: DataFrame) -> DataFrame:
    """WA registrations by county and EV type, with each type's share of the county."""
    g = star.groupBy("county", "ev_type").agg(F.sum("n_rows").cast("bigint").alias("registration_count"))
    return share_of_parent(g, ["county"], "registration_count", "pct_of_county", 2)


def build_gold(silver: DataFrame) -> dict[str, DataFrame]:
    """Fact, dimensions and marts from one silver DataFrame (lazy; nothing is written)."""
    base = build_base(silver)
    return base | build_marts(star_counts(base["fact_registration"], base["dim_vehicle"], base["dim_location"]))


def build_base(silver: DataFrame) -> dict[str, DataFrame]:
    """The fact table and the dimensions."""
    return {
        "fact_registration": fact_registration(silver),
        "dim_vehicle": dim_vehicle(silver),
        "dim_location": dim_location(silver),
        "dim_utility": dim_utility(silver),
    }


# What each bucket of silver adds to the dimensions and to the star.
PARTS = ["vehicle_parts", "location_parts", "utility_parts", "pair_parts"]


def build_parts(silver: DataFrame, bucket: str) -> dict[str, DataFrame]:
    """The fact table and :data:`PARTS` of some silver rows, per value of the column ``bucket``.

    Maxima and counts can be put together from those of the buckets, so a bucket that
    did not change need not be read again.
    """
    fact = fact_registration(silver, keep=[bucket])
    pairs = silver.groupBy(bucket, vehicle_key().alias("vehicle_key"), location_key().alias("location_key")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("dol_vehicle_id").alias("n_registrations"), F.max("ingested_at").alias("ingested_at")
    )
    parts = {
        "vehicle_parts": silver.groupBy(bucket, *VEHICLE_ATTRS).agg(
            F.max("electric_range").alias("electric_range"), F.bool_or("range_is_researched").alias("range_is_researched")
        ),
        "location_parts": silver.groupBy(bucket, *LOCATION_ATTRS).agg(
            F.max("legislative_district").alias("legislative_district"),
            F.max("census_tract").alias("census_tract"),
            F.bool_or("is_wa_registration").alias("is_wa_registration"),
        ),
        "utility_parts": silver.select(bucket, "electric_utility").distinct(),
        "pair_parts": pairs,
    }
    return {"fact_registration": fact} | {name: df.repartition(bucket) for name, df in parts.items()}


def build_marts(star: DataFrame) -> dict[str, DataFrame]:
    """The three marts from the Washington star."""
    return {
        "mart_year_make": mart_year_make(star),
        "mart_county_adoption": mart_county_adoption(star),
        "mart_type_share": mart_type_share(star),
    }
