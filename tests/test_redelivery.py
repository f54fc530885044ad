"""Replaced files: bronze, silver and gold end up as if only their new content had ever come. All records are made up."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import bronze, envelope, record, ts
from voltstack.plans import daily, gold, redelivery, silver
from voltstack.sources import Warehouse

DAYS = [ts(f"2024-01-0{i} 06:00:00") for i in range(1, 9)]


def stage(spark, files):
    return spark.createDataFrame(list(files.items()), "file_path string, content string")


def text(df):
    return sorted(map(str, df.collect()))


def warehouse(spark, scratch):
    """Vehicles 0-49 from a backfill; later files move some, add one, and deliver a row without an id."""
    docs = [
        (envelope(*[record(str(i)) for i in range(50)]), "a.json", 1, DAYS[0], "b1"),
        (envelope(record("1", county="Moved"), record("2", county="Moved"), record("only here")), "b.json", 1, DAYS[1], "b2"),
        (envelope(record(None)), "b.json", 2, DAYS[1], "b2"),
        (envelope(record("3", county="Moved")), "c.json", 1, DAYS[2], "b3"),
        (envelope(record("4", county="Gone from the folder")), "d.json", 1, DAYS[2], "b3"),
    ]
    wh = Warehouse(spark, scratch)
    daily.append_bronze(wh, bronze(spark, docs))
    daily.refresh_silver(wh)
    return wh, docs


def check(wh, docs):
    expected = bronze(wh.spark, docs)
    assert text(daily.bronze(wh).select(*expected.columns)) == text(expected)
    assert text(daily.current_silver(wh)) == text(silver.silver_registrations(expected))
    for name, table in gold.build_gold(silver.silver_registrations(expected)).items():
        assert text(wh.read("gold", name)) == text(table), name
    counts = silver.quarantine_from_keys(daily.bronze_key_index(wh)).first()
    assert counts == silver.quarantine_count(expected).first()


def test_replaced_and_emptied_files(spark, scratch):
    wh, docs = warehouse(spark, scratch)
    same = {"a.json": docs[0][0], "new.json": envelope(record("new")), "c.txt": "x"}
    first = same | {"b.json": envelope(record("1", county="Elsewhere"), record("2"), record("added")) + "\n\n", "c.json": docs[3][0] + "\n"}
    changes = redelivery.redelivered_files(wh, stage(spark, first), "b4", DAYS[3])
    assert {tuple(r) for r in changes.collect()} == {
        ("1", "CHANGED"), ("2", "CHANGED"), ("only here", "REMOVED"), (None, "REMOVED"), ("added", "ADDED")
    }
    docs = [docs[0], (first["b.json"].strip(), "b.json", 1, DAYS[3], "b4"), *docs[3:]]
    check(wh, docs)
    assert redelivery.redelivered_files(wh, stage(spark, first), "b5", DAYS[4]).count() == 0

    second = first | {"b.json": " \n", "c.json": envelope(record("3", county="Moved"), record("5"))}
    changes = redelivery.redelivered_files(wh, stage(spark, second), "b4", DAYS[3])  # the same batch and time again
    assert {tuple(r) for r in changes.collect()} == {("1", "CHANGED"), ("2", "UNCHANGED"), ("added", "REMOVED"), ("3", "UNCHANGED"), ("5", "UNCHANGED")}
    docs = [docs[0], (second["c.json"], "c.json", 1, DAYS[3], "b4"), docs[3]]
    check(wh, docs)
    assert redelivery.redelivered_files(wh, stage(spark, second), "b5", DAYS[4]).count() == 0

    # A load of new files takes neither of them again, and an emptied file may be filled once more.
    assert {r.file_name for r in daily.ingest(wh, stage(spark, second), "b6", DAYS[5]).collect()} == {"new.json"}
    daily.catch_up_silver(wh, daily.bronze(wh).where("batch_id = 'b6'"))
    changes = redelivery.redelivered_files(wh, stage(spark, second | {"b.json": envelope(record("back"))}), "b7", DAYS[6])
    assert [tuple(r) for r in changes.collect()] == [("back", "ADDED")]
    check(wh, [*docs, (same["new.json"], "new.json", 1, DAYS[5], "b6"), (envelope(record("back")), "b.json", 1, DAYS[6], "b7")])


def test_a_malformed_file_changes_nothing(spark, scratch):
    wh, docs = warehouse(spark, scratch)
    before = text(daily.current_silver(wh))
    with pytest.raises((PySparkException, Py4JJavaError), match="malformed"):
        redelivery.redelivered_files(wh, stage(spark, {"b.json": envelope(record("1")), "c.json": "{"}), "b4", DAYS[3])
    assert len(wh.versions("silver", "registrations")) == 1 and text(daily.current_silver(wh)) == before
    assert text(daily.bronze(wh)) == text(bronze(spark, docs))


def test_documents_are_indexed_where_they_lie(spark, scratch, monkeypatch):
    wh, read = Warehouse(spark, scratch), spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    stored = daily.loaded_log
    monkeypatch.setattr(daily, "loaded_log", lambda wh: stored(wh).withColumn("raw_record", F.udf(seen)("raw_record")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for it
    try:
        for names, loaded, reads in ((["a", "b", "c"], "abc", 3), (["d"], "abcd", 3 + 4)):
            wh.append(bronze(spark, [(envelope(record(n)), f"{n}.json", 1, DAYS[0], "b1") for n in names]), "bronze", "ev_raw")
            index = daily.bronze_key_index(wh).where("rows > 0")
            assert sorted(r.dol_vehicle_id for r in index.collect()) == list(loaded)
            assert read.value == reads  # shuffled for a join, they would be read twice each time
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
