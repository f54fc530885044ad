"""Gold, quality and reconciliation rules on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import bronze, envelope, record, ts
from voltstack.functions import ratio_half_up
from voltstack.plans import gold, quality, semantic, silver

AS_OF = "2026-01-02 06:30:00"


def _silver(spark, *rows):
    b = bronze(spark, [(envelope(*rows), "f.json", 1, ts("2026-01-02 06:00:00"), "b")])
    return silver.silver_registrations(b)


def test_dimension_takes_group_maximum_and_any_flag(spark):
    s = _silver(spark, record("1", rng="200"), record("2", rng="250"))
    dims = gold.dim_vehicle(s).collect()
    assert len(dims) == 1 and dims[0].electric_range == 250 and dims[0].range_is_researched is True


def test_null_and_empty_city_share_a_key_and_are_reported(spark):
    s = _silver(spark, record("1", city=None), record("2", city=""))
    loc = gold.dim_location(s)
    assert loc.count() == 2 and loc.select("location_key").distinct().count() == 1
    fact = gold.fact_registration(s)
    checks = {r.check_name: r.violations for r in semantic.model_key_violations(fact, gold.dim_vehicle(s), loc).collect()}
    assert checks["dim_location.location_key"] == 1 and checks["fact_to_location"] == 0


def test_registration_key_null_for_null_id_and_hash_format(spark):
    s = _silver(spark, record(None), record("1"))
    rows = {r.dol_vehicle_id: r for r in gold.fact_registration(s).collect()}
    assert rows[None].registration_key is None
    assert len(rows["1"].vehicle_key) == 32 and rows["1"].vehicle_key == rows["1"].vehicle_key.lower()


def test_invalid_model_years_at_the_bounds(spark):
    s = _silver(spark, *[record(str(i), year=y) for i, y in enumerate(["1989", "1990", "2028", "2029", None])])
    r = quality.silver_checks(s, AS_OF).first()
    assert r.invalid_model_year_count == 2


def test_orphans_follow_not_in_rules(spark):
    fact = spark.createDataFrame([("a",), ("b",), (None,)], "vehicle_key string")
    with_null = spark.createDataFrame([("a",), (None,)], "vehicle_key string")
    empty = spark.createDataFrame([], "vehicle_key string")
    normal = spark.createDataFrame([("a",)], "vehicle_key string")
    assert quality.orphan_fact_count(fact, with_null).first().orphan_count == 0
    assert quality.orphan_fact_count(fact, empty).first().orphan_count == 3
    assert quality.orphan_fact_count(fact, normal).first().orphan_count == 1


def test_freshness_labels_at_the_limit(spark):
    log = spark.createDataFrame(
        [(ts("2026-01-01 00:00:00"), "FRESHNESS", "REGISTRATIONS", 3600),
         (ts("2026-01-01 01:00:00"), "FRESHNESS", "REGISTRATIONS", 3601),
         (ts("2026-01-01 02:00:00"), "FRESHNESS", "REGISTRATIONS", None)],
        "measurement_time timestamp_ntz, metric_name string, table_name string, value bigint",
    )
    got = [r.status for r in quality.freshness_history(log).collect()]
    assert got == ["FRESH", "STALE (>60 min)", "FRESH"]


def test_make_by_county_keeps_groups_of_min_rows(spark):
    rows = [record(str(i), county="Nine") for i in range(9)] + [record(f"t{i}", county="Ten") for i in range(10)]
    s = _silver(spark, *rows)
    star = gold.star_counts(gold.fact_registration(s), gold.dim_vehicle(s), gold.dim_location(s))
    got = semantic.make_by_county(star).collect()
    assert [(r.county, r.total, r.make_count) for r in got] == [("Ten", 10, 10)]


def test_ratio_half_up_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8, 2), (-1, 8, 2), (1, 3, 1), (5, 0, 1), (2, 40, 1)], "n long, d long, k int")
    got = [
        r[0]
        for r in df.select(
            F.when(F.col("k") == 2, ratio_half_up("n", "d", 2)).otherwise(ratio_half_up("n", "d", 1))
        ).collect()
    ]
    assert got == [0.13, -0.13, 0.3, None, 0.1]


def test_marts_sum_to_the_wa_star(spark):
    rows = [record(str(i), county=c, state=st, ev_type=t)
            for i, (c, st, t) in enumerate([("A", "WA", "BEV x"), ("A", "OR", "BEV x"), ("B", "WA", "PHEV y"),
                                            (None, "WA", "BEV x"), ("B", "wa", "PHEV y")])]
    s = _silver(spark, *rows)
    built = gold.build_gold(s)
    for name in ("mart_year_make", "mart_county_adoption", "mart_type_share"):
        assert built[name].agg(F.sum("registration_count")).first()[0] == 3


def test_ratio_half_up_agrees_with_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rnd = random.Random(7)
    cases = []
    for _ in range(400):
        den = rnd.choice([1, 2, 3, 4, 7, 8, 16, 40, 125, 1000, rnd.randint(1, 10**9)]) * rnd.choice([1, -1])
        num = rnd.randint(-10**12, 10**12)
        cases.append((num, den, rnd.choice([0, 1, 2, 3])))
    cases += [(5, 10, 0), (-5, 10, 0), (25, 1000, 2), (-25, 1000, 2), (1, 8, 2), (2253, 10, 1)]
    df = spark.createDataFrame(cases, "n long, d long, k int")
    got = {}
    for k in range(4):
        for r in df.where(F.col("k") == k).select("n", "d", "k", ratio_half_up("n", "d", k).alias("v")).collect():
            got[(r.n, r.d, r.k)] = r.v
    for n, d, k in cases:
        exact = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP)
        assert got[(n, d, k)] == float(exact), (n, d, k)
