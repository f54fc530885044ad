"""Jobs whose result has no reference SQL, checked against brute-force recomputations."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltstack import DEFAULT_AS_OF
from voltstack.plans import gold, insights, jobs, quality


def test_type_by_year_pivot_matches_a_pandas_pivot(spark, sf001):
    current = jobs.silver_registrations(spark, sf001)
    mart = gold.build_gold(current)["mart_year_make"]
    got = insights.type_by_year_pivot(mart).toPandas().set_index("model_year")
    rows = mart.where(F.col("model_year").isNotNull() & F.col("ev_type").isNotNull()).toPandas()
    expected = rows.pivot_table(index="model_year", columns="ev_type", values="registration_count",
                                aggfunc="sum", fill_value=0).sort_index()
    assert list(got.columns) == sorted(expected.columns)
    for col in expected.columns:
        assert got[col].astype("int64").tolist() == expected[col].astype("int64").tolist()


def test_custom_metric_counts_what_its_function_says(spark, sf001):
    current = jobs.silver_registrations(spark, sf001)
    row = quality.custom_metric(
        current, "missing_location_count", ["vehicle_location"], lambda loc: F.count_if(loc.isNull()), DEFAULT_AS_OF
    ).first()
    assert row.metric_name == "MISSING_LOCATION_COUNT" and row.column_names == ["VEHICLE_LOCATION"]
    assert row.value == current.where(F.col("vehicle_location").isNull()).count()
    two = quality.custom_metric(
        current, "wa_without_county", ["is_wa_registration", "county"],
        lambda wa, county: F.count_if(wa & county.isNull()), DEFAULT_AS_OF,
    ).first()
    assert two.value == current.where(F.col("is_wa_registration") & F.col("county").isNull()).count()
    logged = jobs.custom_metric(spark, sf001).collect()
    assert [r.value for r in logged] == [row.value]
