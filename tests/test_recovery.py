"""Runs that stopped midway, files that land late, and documents that are not JSON."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.builders import bronze, envelope, record, ts
from voltstack.plans import daily, gold, silver
from voltstack.sources import STAGE_SCHEMA, Warehouse, new_documents, publish_views, read_landing
from voltstack.streaming import continuous_refresh, landed_files, listed_files, metrics_on_change_stream, silver_stream_upsert, state
from voltstack.streaming.ingest import ingest_new_files_stream
from voltstack.streaming.metrics import logged_measurements, measure_loads

TIME = "2024-04-01 06:30:00"


def put(folder: str, name: str, text: str, stamp: int) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (stamp, stamp))


def stage(spark, **files):
    rows = [(name, text) for name, text in files.items()]
    return spark.createDataFrame(rows, "file_path string, content string").selectExpr("concat(file_path, '.json') file_path", "content")


def test_late_files_known_paths_and_names_with_spaces(spark, scratch):
    landing, day = os.path.join(scratch, "landing"), 86_400
    wh, ckpt = Warehouse(spark, os.path.join(scratch, "wh")), os.path.join(scratch, "ckpt")
    put(landing, "d/a.json", envelope(record("1")), 1_700_000_000)
    ingest_new_files_stream(landed_files(spark, landing), wh, ckpt).awaitTermination()
    put(landing, "d/new+b c%.json", envelope(record("2")), 1_700_000_000 + 30 * day)
    ingest_new_files_stream(landed_files(spark, landing), wh, ckpt).awaitTermination()
    put(landing, "d/late.json", envelope(record("3")), 1_700_000_000 + day)
    put(landing, "d/a.json", envelope(record("4")), 1_700_000_000 + 41 * day)
    ingest_new_files_stream(landed_files(spark, landing), wh, ckpt).awaitTermination()
    rows = {r.file_name: r for r in daily.bronze(wh).collect()}
    assert len(rows) == daily.bronze(wh).count() == 3
    assert set(rows) == {"d/a.json", "d/new+b c%.json", "d/late.json"}
    assert "\"1\"" in rows["d/a.json"].raw_record
    assert rows["d/late.json"].ingested_at == rows["d/new+b c%.json"].ingested_at  # time never falls


def test_silver_stream_survives_a_broken_write_and_keeps_its_log(spark, scratch):
    source = os.path.join(scratch, "bronze")
    docs = [(envelope(record(str(i % 7), make=f"M{i}")), f"f{i}", 1, ts(f"2024-01-0{i + 1} 06:00:00"), f"b{i}") for i in range(4)]
    for doc in docs:
        bronze(spark, [doc]).coalesce(1).write.mode("append").parquet(source)
    wh, ckpt = Warehouse(spark, os.path.join(scratch, "wh")), os.path.join(scratch, "ckpt")
    # What a write leaves that stopped midway: a folder without a commit mark.
    os.makedirs(os.path.join(wh.epoch_dir(state.STATE_LAYER, state.STATE_TABLE, 0), "attempt=broken", "_temporary"))
    silver_stream_upsert(spark, source, wh, ckpt, max_files=1).awaitTermination()
    expected = silver.silver_registrations(bronze(spark, docs))
    assert sorted(map(str, state.current_silver(wh).collect())) == sorted(map(str, expected.collect()))
    assert state.refreshes(wh).count() == 4
    # A replay from the start changes neither silver nor the log.
    silver_stream_upsert(spark, source, wh, f"{ckpt}2", max_files=1).awaitTermination()
    assert state.refreshes(wh).count() == 4


def test_daily_run_catches_up_after_a_stop(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    daily.daily_run(wh, stage(spark, a=envelope(record("1"))), TIME)
    # This run stops right after its bronze append; the next one reuses its batch id.
    lost = new_documents(stage(spark, b=envelope(record("2"), record("2"))), daily.bronze(wh), "again", TIME)
    wh.append(lost, "bronze", "ev_raw")
    row = daily.daily_run(wh, stage(spark, c=envelope(record("3"))), TIME, "again").first()
    assert {r.dol_vehicle_id for r in daily.current_silver(wh).collect()} == {"1", "2", "3"}
    counts = silver.quarantine_count(daily.bronze(wh)).first()
    assert (row.overall_status, row.silver_row_count) == ("PASS", 3)
    assert (row.bronze_row_count, row.quarantine_count) == (counts.bronze_rows, counts.quarantine_count) == (4, 1)


@pytest.mark.parametrize("text", ['{"data": []} trailing ]', '{"data": []} {"data": []}', '{"data": []}]', '{"data": [', '{"a": 1}, {"b": 2}'])
def test_malformed_json_fails_the_load(spark, text):
    empty = bronze(spark, [])
    with pytest.raises(Exception, match="malformed JSON document in x.json"):
        new_documents(stage(spark, x=text), empty, "b", TIME).collect()


def test_repeated_keys_are_valid_json(spark):
    text = '{"data": [], "a": 1, "a": 2}'
    assert [r.raw_record for r in new_documents(stage(spark, x=text), bronze(spark, []), "b", TIME).collect()] == [text]


def test_stream_and_batch_share_all_tables_and_views_follow(spark, scratch):
    landing, wh = os.path.join(scratch, "landing"), Warehouse(spark, os.path.join(scratch, "wh"))
    daily.daily_run(wh, stage(spark, a=envelope(record("1"))), TIME)
    publish_views(spark, {m: wh.current_path("gold", m) for m in gold.VIEW_NAMES}, gold.VIEW_NAMES)
    put(landing, "a.json", envelope(record("8")), 1_700_000_000)  # known to bronze
    put(landing, "b.json", envelope(record("2")), 1_600_000_000)
    put(landing, "c.json", envelope(record("3"), record("3")), 1_700_000_000)
    # A run that stopped after its bronze append: the stream finishes it.
    wh.append(new_documents(stage(spark, b=envelope(record("2"))), daily.bronze(wh), "lost", TIME), "bronze", "ev_raw")
    for _ in range(2):  # the second run finds nothing new
        continuous_refresh(landed_files(spark, landing, max_files=2), wh, os.path.join(scratch, "ckpt"), TIME).awaitTermination()
        assert {r.dol_vehicle_id for r in daily.current_silver(wh).collect()} == {"1", "2", "3"}
        assert [r.registration_count for r in spark.table(gold.VIEW_NAMES["mart_county_adoption"]).collect()] == [3]
    assert new_documents(read_landing(spark, landing), daily.bronze(wh), "b", TIME).count() == 0
    assert daily.bronze(wh).count() == 3


def test_stream_metrics_report_surplus_rows_until_the_vehicle_comes_again(spark):
    held = bronze(spark, [(envelope(record("1"), record("1"), record("2")), "a", 1, ts("2024-01-01 06:00:00"), "b")])
    loads = [(envelope(record("2")), "b", 1, ts("2024-01-02 06:00:00"), "b"), (envelope(record("1")), "c", 1, ts("2024-01-03 06:00:00"), "b")]
    rows = measure_loads(silver.positional_rows(held), bronze(spark, loads), orphan_facts=4).collect()
    got = {(r.measurement_time.day, r.metric_name): r.value for r in rows}
    assert [got[day, "DUPLICATE_COUNT"] for day in (2, 3)] == [1, 0]
    assert [got[day, "ROW_COUNT"] for day in (2, 3)] == [3, 2]
    assert got[3, "ORPHAN_FACT_COUNT"] == 4


def test_stream_metrics_of_a_load_in_two_files(spark, scratch):
    source, wh = os.path.join(scratch, "bronze"), Warehouse(spark, os.path.join(scratch, "wh"))
    for i in "12":
        doc = (envelope(record(i)), f"{i}.json", 1, ts("2024-01-01 06:00:00"), "b")
        bronze(spark, [doc]).coalesce(1).write.mode("append").parquet(source)
    facts = spark.createDataFrame([("known",), ("lost",), ("lost",)], "vehicle_key string")
    wh.replace(facts, "gold", "fact_registration")
    wh.replace(facts.limit(1), "gold", "dim_vehicle")
    metrics_on_change_stream(spark, source, wh, os.path.join(scratch, "ckpt"), max_files=1).awaitTermination()
    rows = logged_measurements(wh).collect()
    assert len(rows) == len({(r.metric_name, r.column_list) for r in rows}) == 9
    got = {r.metric_name: r.value for r in rows}
    assert (got["ROW_COUNT"], got["ORPHAN_FACT_COUNT"], got["DUPLICATE_COUNT"]) == (2, 2, 0)


def test_metric_stream_measures_orphans_without_a_fact_table(spark, sf0001, monkeypatch):
    from voltstack.plans import jobs
    from voltstack.streaming import metrics

    count = metrics.quality.orphan_fact_count
    monkeypatch.setattr(metrics.quality, "orphan_fact_count", lambda fact, vehicles: count(fact, vehicles.limit(0)))
    rows = jobs.metrics_on_change_stream(spark, sf0001).where("metric_name = 'ORPHAN_FACT_COUNT'").collect()
    assert rows and all(r.value > 0 for r in rows)


def test_streamed_files_keep_their_exact_times_and_share_bronze(spark, scratch):
    """Files that come in two parts of the table, the later one with an older time; then a known path again."""
    def land(part, rows):
        spark.createDataFrame(rows, STAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/stage/part={part}")

    wh, ckpt = Warehouse(spark, f"{scratch}/wh"), f"{scratch}/ckpt"
    times = [dt.datetime(2024, 3, 30, 4, 2, 16, 657277), dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 31)]
    doc = envelope(record("1"))
    for part, rows in enumerate([
        [("a.json", 1, times[0], doc), ("b.txt", 1, times[2], "x")],
        [("late.json", 1, times[1], f"{doc}\n\n{doc}"), ("empty.json", 0, times[1], "")],
        [("a.json", 1, times[2], f"{doc}\n{doc}")],
    ]):
        land(part, rows)
        files = listed_files(spark, f"{scratch}/stage/*")
        ingest_new_files_stream(files, wh, ckpt).awaitTermination()
        ingest_new_files_stream(files, wh, ckpt).awaitTermination()
    got = sorted((r.file_name, r.file_row_number, r.ingested_at) for r in daily.bronze(wh).collect())
    assert got == [("a.json", 1, times[0]), ("late.json", 1, times[0]), ("late.json", 2, times[0])]
    assert daily.ingest(wh, spark.read.parquet(f"{scratch}/stage/part=1"), "b", "2024-04-01 00:00:00").count() == 0


def test_a_finished_refresh_is_logged_once(spark, scratch, monkeypatch):
    """The same micro-batch comes again after it was finished."""
    applied = []
    writer = type(spark.readStream.schema(STAGE_SCHEMA).parquet(scratch).writeStream)
    monkeypatch.setattr(writer, "foreachBatch", lambda self, f: (applied.append(f), self)[1])
    monkeypatch.setattr(writer, "start", lambda self: None)
    wh = Warehouse(spark, f"{scratch}/wh")
    continuous_refresh(listed_files(spark, scratch), wh, f"{scratch}/ckpt", "2024-04-01 06:30:00")
    batch = spark.createDataFrame([("a.json", 1, dt.datetime(2024, 3, 30), envelope(record("1")))], STAGE_SCHEMA)
    for _ in range(2):
        applied[0](batch, 0)
        assert daily.metric_log(wh).count() == 9 and daily.refresh_log(wh).count() == 7
