"""Malformed content is set aside with a reason, and everything else is loaded. All documents are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.builders import bronze, envelope, record, ts
from voltstack.plans import daily, quarantine, silver
from voltstack.sources import STAGE_SCHEMA, Warehouse

TIME = "2024-04-01 06:30:00"
GOOD = [record("1"), record("2", year=2021, rng=None, msrp="-5", district="007"), record("3", msrp=str(2**40))]
BAD = [
    ("ROW", "text"), ("ROW", json.dumps(record("9"))), ("ROW", None), ("ROW", {"a": 1}), ("ID", record("9")[:21]), ("ID", record(None, year="x")),
    ("NUMBER", record("9", year="2020.0")), ("NUMBER", record("9", year=2020.0)), ("NUMBER", record("9", rng="")), ("NUMBER", record("9", rng="12\n")),
    ("NUMBER", record("9", district=str(2**31))), ("NUMBER", record("9", msrp="+5")), ("NUMBER", record("9", msrp=[1])), ("NUMBER", record("9", year=True)),
]
BROKEN = ["{", "[1]", '{"data": "[[1]]"}', '{"data": {}}', '{"data": []} x', "7"]


def landed(spark, files):
    rows = [(path, len(text), ts(TIME), text) for path, text in files.items()]
    return spark.createDataFrame(rows, STAGE_SCHEMA)


def sizes(wh):
    logs = [("bronze", "ev_raw"), ("bronze", quarantine.REJECTED_DOCUMENTS)]
    return [wh.spark.read.parquet(wh.table_dir(*log)).count() for log in logs]


def test_bad_content_is_set_aside_and_the_rest_is_loaded(spark, scratch):
    wh = Warehouse(spark, scratch)
    old = bronze(spark, [(envelope(record("old"), "x"), "old.json", 1, ts("2024-01-01 06:00:00"), "b0")] * 2)
    wh.append(old, "bronze", "ev_raw")
    mixed = envelope(*GOOD, *[row for _, row in BAD])
    stage = landed(spark, {
        "mixed.json": "\n".join([BROKEN[0], "", mixed, '{"data": null}', "{}"]), "bad.json": "\n".join(BROKEN), "old.json": "{", "other.txt": "{",
    })
    expected = [("old.json", 1, 1, "ROW")] * 2 + [("mixed.json", 1, None, "DOCUMENT")]
    expected += [("mixed.json", 2, len(GOOD) + i, reason) for i, (reason, _) in enumerate(BAD)]
    expected += [("bad.json", i + 1, None, "DOCUMENT") for i in range(len(BROKEN))]
    for _ in range(2):
        found = quarantine.quarantine_load(wh, stage, "b1", TIME)
        rows = [tuple(r) for r in found.select("file_name", "file_row_number", "position", "reason").collect()]
        assert sorted(rows, key=str) == sorted(expected, key=str)
        assert sizes(wh) == [2 + 3, 1 + len(BROKEN)]
        usable = bronze(spark, [(envelope(record("old")), "old.json", 1, ts("2024-01-01 06:00:00"), "b0"), (envelope(*GOOD), "mixed.json", 2, ts(TIME), "b1")])
        assert sorted(map(str, daily.current_silver(wh).collect())) == sorted(map(str, silver.silver_registrations(usable).collect()))
    texts = {r.text for r in found.where("reason = 'DOCUMENT'").collect()}
    assert texts == set(BROKEN)
    assert daily.unmerged_loads(wh).count() == 0


def test_documents_are_parsed_once_for_silver_and_what_is_set_aside(spark, scratch, monkeypatch):
    wh, parsed = Warehouse(spark, scratch), spark.sparkContext.accumulator(0)
    docs = [(envelope(record(str(i)), "x"), f"{i}.json", 1, ts("2024-01-01 06:00:00"), "b0") for i in range(5)]
    wh.append(bronze(spark, docs), "bronze", "ev_raw")

    def seen(text):
        parsed.add(1)
        return text

    stored = daily.bronze
    monkeypatch.setattr(daily, "bronze", lambda wh: stored(wh).withColumn("raw_record", F.udf(seen)("raw_record")))
    assert quarantine.quarantine_load(wh, landed(spark, {"none.txt": ""}), "b1", TIME).count() == 5
    assert daily.current_silver(wh).count() == 5
    assert parsed.value == 5
