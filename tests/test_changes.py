"""History of vehicles, rows behind quality counts, changes between snapshots, and late merges."""

from __future__ import annotations

import os

import pytest

from tests.builders import bronze, envelope, record, ts
from voltstack import DEFAULT_AS_OF
from voltstack.plans import daily, gold, jobs, quality, silver
from voltstack.sources import Warehouse, snapshot_changes


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_history_joins_equal_states_and_splits_returns(spark):
    days = [("King", 1), ("King", 2), ("Pierce", 3), (None, 4), ("King", 5)]
    docs = [(envelope(record("1", county=c), record(None)), "f", 1, ts(f"2024-01-0{d} 00:00:00"), "b") for c, d in days]
    docs.append(docs[0])  # delivered twice
    docs.append((envelope(record("1", county="Lost")), "e", 1, ts("2024-01-05 00:00:00"), "b"))  # an older file of the same load
    got = silver.vehicle_history(bronze(spark, docs)).orderBy("version").collect()
    assert [(r.version, r.county, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in got] == [
        (1, "King", 1, 3, False), (2, "Pierce", 3, 4, False), (3, None, 4, 5, False), (4, "King", 5, None, True)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_versions_are_silver(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    history = jobs.vehicle_history(spark, tables)
    columns = [c for c in silver.SILVER_COLUMNS if c != "ingested_at"]
    current = jobs.silver_registrations(spark, tables).where("dol_vehicle_id IS NOT NULL")
    assert rows_of(history.where("is_current").select(columns)) == rows_of(current.select(columns))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exceptions_number_the_metrics(spark, data_root, folder):
    found = jobs.quality_exceptions(spark, os.path.join(data_root, folder))
    counts = {(r.metric_name, r.column_list): r["count"] for r in found.groupBy("metric_name", "column_list").count().collect()}
    checks = jobs.quality_metrics_run(spark, os.path.join(data_root, folder)).where("metric_name RLIKE '^(NULL|INVALID)'")
    assert counts == {(r.metric_name, r.column_list): r.value for r in checks.collect() if r.value}


def test_exceptions_show_the_value_and_its_place(spark):
    docs = [(envelope(record("1", year="1980", rng="0"), record("2", make=None)), "f", 3, ts("2024-01-01 00:00:00"), "b")]
    got = quality.quality_exceptions(silver.silver_with_lineage(bronze(spark, docs)), DEFAULT_AS_OF)
    assert sorted(map(tuple, got.collect())) == [
        ("INVALID_MODEL_YEAR_COUNT", "MODEL_YEAR", "1", "1980", "f", 3, 0),
        ("INVALID_RANGE_COUNT", "ELECTRIC_RANGE, RANGE_IS_RESEARCHED", "1", "0", "f", 3, 0),
        ("NULL_COUNT", "MAKE", "2", None, "f", 3, 1)]


def test_snapshot_changes(spark):
    schema = "county string, registration_count bigint, county_rank int"
    old = spark.createDataFrame([("A", 5, 1), (None, 3, 2), ("gone", 1, 3)], schema)
    new = spark.createDataFrame([("A", 4, 2), (None, 9, 1), ("come", 2, 3)], schema)
    got = {r.county: tuple(r)[1:] for r in snapshot_changes(old, new).collect()}
    assert got == {"A": (5, 4, -1, 1, 2), None: (3, 9, 6, 2, 1), "gone": (1, None, -1, 3, None), "come": (None, 2, 2, None, 3)}


def test_exported_versions_differ_by_the_later_loads(spark, sf0001):
    changes = jobs.snapshot_changes(spark, sf0001)
    new = jobs.mart_county_adoption(spark, sf0001).select("county", "registration_count", "county_rank")
    assert rows_of(changes.where("new_count IS NOT NULL").selectExpr("county", "new_count registration_count", "new_rank county_rank")) == rows_of(new)


def test_late_loads_are_merged_once(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    first = bronze(spark, [(envelope(record("1"), record("2")), "a", 1, ts("2024-01-01 00:00:00"), "b1")])
    wh.append(first, "bronze", "ev_raw")
    assert [tuple(r) for r in daily.catch_up_refresh(wh, DEFAULT_AS_OF).collect()] == [("b1", 1, 2, 2)]
    same = (envelope(record("2", county="X")), "c", 1, ts("2024-01-03 00:00:00"))
    late = [(envelope(record("1", county="Y"), record("2")), "b", 1, ts("2024-01-02 00:00:00"), "b1"),
            (*same, "b2"), (*same, "b3"), ('{"data": []}', "d", 1, ts("2024-01-03 00:00:00"), None)]
    wh.append(bronze(spark, late), "bronze", "ev_raw")
    got = {tuple(r) for r in daily.catch_up_refresh(wh, DEFAULT_AS_OF).collect()}
    assert got == {("b1", 1, 2, 1), ("b2", 1, 1, 0), ("b3", 1, 1, 1), (None, 1, 0, 0)}
    assert rows_of(daily.current_silver(wh)) == rows_of(silver.silver_registrations(daily.bronze(wh)))
    built = gold.build_gold(daily.current_silver(wh))
    assert all(rows_of(wh.read("gold", t)) == rows_of(built[t]) for t in daily.GOLD_TABLES)
    versions = wh.versions("silver", "registrations")
    assert daily.catch_up_refresh(wh, DEFAULT_AS_OF).count() == 0 and wh.versions("silver", "registrations") == versions


def test_continuous_refresh_equals_the_batch_jobs(spark, sf0001):
    streamed = jobs.continuous_refresh(spark, sf0001)
    documents = jobs.read_table(spark, sf0001, "ev_raw").unionByName(jobs.bronze_ingest(spark, sf0001))
    expected = gold.build_gold(silver.silver_registrations(documents))["mart_county_adoption"]
    assert rows_of(streamed) == rows_of(expected)
