"""Dashboard figures computed from the three marts.

The marts are small pre-aggregated tables, so these jobs read tens to
thousands of rows instead of the row-level fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.functions import ratio_half_up
from voltstack.operators import pivot_fill


def _top_county_order():
    # Smallest rank, ties to the smaller county text, NULL county last.
    return F.struct(F.col("county_rank"), F.col("county").isNull(), F.col("county"))


def headline_kpis(year_make: DataFrame, county: DataFrame) -> DataFrame:
    """Total WA registrations, county rows, distinct makes and the top county ('N/A' if none)."""
    c = county.agg(
        F.coalesce(F.sum("registration_count"), F.lit(0)).cast("bigint").alias("total_registrations"),
        F.count(F.lit(1)).cast("bigint").alias("county_rows"),
        F.min_by(F.struct("county"), _top_county_order()).alias("__top"),
    )
    m = year_make.agg(F.count_distinct("make").cast("bigint").alias("distinct_makes"))
    row = c.unionByName(m, allowMissingColumns=True).agg(
        F.max("total_registrations").alias("total_registrations"),
        F.max("county_rows").alias("county_rows"),
        F.max("distinct_makes").alias("distinct_makes"),
        F.max("__top").alias("__top"),
    )
    top = F.when(F.col("county_rows") == 0, F.lit("N/A")).otherwise(F.col("__top.county"))
    return row.select("total_registrations", "county_rows", "distinct_makes", top.alias("top_county"))


def top_makes(year_make: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` makes with most registrations (ties to the smaller make)."""
    g = year_make.where(F.col("make").isNotNull()).groupBy("make").agg(
        F.sum("registration_count").cast("bigint").alias("registrations")
    )
    return g.orderBy(F.col("registrations").desc(), F.col("make").asc()).limit(k)


def top_county(county: DataFrame) -> DataFrame:
    """One-row frame with the top county (no rows when the mart is empty)."""
    return county.orderBy(
        F.col("county_rank").asc(), F.col("county").asc_nulls_last()
    ).limit(1).select("county")


def county_drilldown(type_share: DataFrame, county: DataFrame, county_name: str | None = None, k: int = 15) -> DataFrame:
    """One county's EV-type split (``k`` largest) with the county total on every row.

    Without ``county_name`` the top county is used, chosen by a join rather than
    by collecting it to the driver.
    """
    if county_name is None:
        chosen = top_county(county)
    else:
        chosen = county.sparkSession.createDataFrame([(county_name,)], "county string")
    # ``chosen`` holds at most one row, so broadcasting it is size-safe.
    rows = type_share.join(F.broadcast(chosen), "county", "left_semi")
    totals = county.join(F.broadcast(chosen), "county", "left_semi").select(
        "county", F.col("registration_count").alias("county_total")
    )
    out = rows.join(totals, "county", "left").select("ev_type", "registration_count", "county_total")
    return out.orderBy(F.col("registration_count").desc(), F.col("ev_type").asc_nulls_last()).limit(k)


def make_summary(year_make: DataFrame) -> DataFrame:
    """Per make: registrations and the plain (unweighted) mean of its groups' average ranges."""
    g = year_make.where(F.col("make").isNotNull()).groupBy("make").agg(
        F.sum("registration_count").cast("bigint").alias("registrations"),
        F.avg("avg_range_miles").alias("avg_range"),
    )
    return g.orderBy(F.col("registrations").desc(), F.col("make").asc())


def bev_share(year_make: DataFrame) -> DataFrame:
    """Battery (type text contains 'BEV') and plug-in hybrid ('PHEV') totals, battery percent."""
    row = year_make.agg(
        F.coalesce(F.sum(F.when(F.col("ev_type").contains("BEV"), F.col("registration_count"))), F.lit(0))
        .cast("bigint").alias("bev_total"),
        F.coalesce(F.sum(F.when(F.col("ev_type").contains("PHEV"), F.col("registration_count"))), F.lit(0))
        .cast("bigint").alias("phev_total"),
    )
    return row.withColumn(
        "bev_pct", ratio_half_up(F.lit(100) * F.col("bev_total"), F.col("bev_total") + F.col("phev_total"), 1)
    )


def range_coverage(year_make: DataFrame) -> DataFrame:
    """Registrations with a known average range (> 0), without one (NULL or 0), percent excluded."""
    avg = F.col("avg_range_miles")
    row = year_make.agg(
        F.coalesce(F.sum(F.when(avg > 0, F.col("registration_count"))), F.lit(0)).cast("bigint").alias("included"),
        F.coalesce(F.sum(F.when(avg.isNull() | (avg == 0), F.col("registration_count"))), F.lit(0))
        .cast("bigint").alias("excluded"),
    )
    pct = ratio_half_up(F.lit(100) * F.col("excluded"), F.col("excluded") + F.col("included"), 1)
    return row.withColumn("exclusion_pct", F.coalesce(pct, F.lit(0.0)))


def weighted_range_by_year(year_make: DataFrame) -> DataFrame:
    """Registration-weighted mean of group ranges per model year over groups with a known range.

    Mart ranges carry one decimal, so ``10 * range`` is a whole number and the
    weighted mean is rounded exactly.
    """
    known = year_make.where((F.col("avg_range_miles") > 0) & F.col("model_year").isNotNull())
    tenths = F.round(F.col("avg_range_miles") * 10).cast("bigint")
    g = known.groupBy("model_year").agg(
        F.sum(tenths * F.col("registration_count")).alias("__num"),
        (F.sum("registration_count") * 10).alias("__den"),
    )
    out = g.select("model_year", ratio_half_up("__num", "__den", 1).alias("weighted_range"))
    return out.orderBy("model_year")


def county_list(type_share: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL counties (exact text) for the county filter."""
    return type_share.where(F.col("county").isNotNull()).select("county").distinct().orderBy("county")


def type_by_year_pivot(year_make: DataFrame) -> DataFrame:
    """Model year by EV type matrix of registrations; absent cells are 0."""
    known = year_make.where(F.col("model_year").isNotNull() & F.col("ev_type").isNotNull())
    return pivot_fill(known, ["model_year"], "ev_type", "registration_count").orderBy("model_year")
