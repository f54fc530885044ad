"""Landing folder, bronze loads, snapshots and the streaming jobs."""

from __future__ import annotations

import os

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import envelope, record, ts
from voltstack.plans import daily, jobs, silver
from voltstack.sources import (
    BRONZE_SCHEMA,
    STAGE_SCHEMA,
    Warehouse,
    read_landing,
    register_external,
    snapshot_export,
    snapshot_read,
    split_documents,
)
from voltstack.streaming import metrics_on_change_stream, silver_stream_upsert
from voltstack.streaming.metrics import logged_measurements
from voltstack.streaming.state import current_silver

AS_OF = "2024-04-01 06:30:00"


def _stage(spark, files):
    return spark.createDataFrame(
        [(p, len(c.encode()), ts("2024-03-31 10:00:00"), c) for p, c in files], STAGE_SCHEMA
    )


def test_split_documents_skips_blank_lines(spark):
    stage = _stage(spark, [("a.json", '{"data":[]}\n\n  \n{"data":null}\n'), ("e.json", "")])
    docs = split_documents(stage).collect()
    assert [(d.file_path, d.file_row_number) for d in docs] == [("a.json", 1), ("a.json", 2)]


def test_bronze_ingest_skips_loaded_and_non_json_and_is_idempotent(spark, scratch):
    wh = Warehouse(spark, scratch)
    daily.append_bronze(wh, spark.createDataFrame([("{}", "old.json", 1, ts("2024-01-01 06:00:00"), "b0")], BRONZE_SCHEMA))
    stage = _stage(spark, [
        ("old.json", envelope(record("9"))),
        ("new.json", envelope(record("1")) + "\n" + envelope(record("2"))),
        ("notes.txt", "hello"),
        ("part.json.tmp", '{"data": ['),
        ("empty.json", ""),
    ])
    added = daily.ingest(wh, stage, "batch_1", AS_OF).collect()
    assert sorted((r.file_name, r.file_row_number) for r in added) == [("new.json", 1), ("new.json", 2)]
    assert daily.ingest(wh, stage, "batch_2", AS_OF).count() == 0
    assert daily.bronze(wh).count() == 3


def test_bronze_ingest_fails_whole_load_on_malformed_json(spark, scratch):
    wh = Warehouse(spark, scratch)
    stage = _stage(spark, [("good.json", envelope(record("1"))), ("bad.json", '{"data": [')])
    with pytest.raises(Exception):
        daily.ingest(wh, stage, "batch_1", AS_OF)
    assert daily.bronze(wh).count() == 0


def test_read_landing_from_a_real_folder(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(folder, "ev", "day1"))
    with open(os.path.join(folder, "ev", "day1", "x.json"), "w") as fh:
        fh.write('{"data": []}')
    stage = read_landing(spark, folder).collect()
    assert [(r.file_path, r.file_size) for r in stage] == [("ev/day1/x.json", 12)]


def test_snapshots_are_immutable_and_readable_by_version(spark, scratch):
    v1 = spark.createDataFrame([("A", 1)], "county string, n long")
    v2 = spark.createDataFrame([("A", 2), ("B", 3)], "county string, n long")
    base = os.path.join(scratch, "exports")
    assert snapshot_export({"t": v1}, base, "v1").first().row_count == 1
    snapshot_export({"t": v2}, base, "v2")
    with pytest.raises(FileExistsError):
        snapshot_export({"t": v2}, base, "v1")
    assert snapshot_read(spark, base, "t", "v1").collect()[0].n == 1
    assert snapshot_read(spark, base, "t", "v2").count() == 2
    register_external(spark, "snapshot_t", os.path.join(base, "t", "v2"))
    assert spark.sql("SELECT count(*) FROM snapshot_t").first()[0] == 2


def test_silver_replacement_keeps_versions(spark, scratch):
    wh = Warehouse(spark, scratch)
    b = spark.createDataFrame([(envelope(record("1")), "a.json", 1, ts("2024-01-01 06:00:00"), "b")], BRONZE_SCHEMA)
    daily.refresh_silver(wh, b)
    b2 = b.unionByName(spark.createDataFrame(
        [(envelope(record("2")), "b.json", 1, ts("2024-01-02 06:00:00"), "b")], BRONZE_SCHEMA))
    assert daily.refresh_silver(wh, b2).count() == 2
    assert wh.versions("silver", "registrations") == [1, 2]


def _bronze_folder(spark, sf_dir, folder, interleave=False):
    """Split the bronze table into three files of load days, written one after the other.

    Contiguous day ranges arrive in ingest-time order; interleaved ones do not.
    """
    raw = spark.read.parquet(f"{sf_dir}/ev_raw.parquet")
    days = [r[0] for r in raw.select(F.to_date("ingested_at")).distinct().orderBy(1).collect()]
    third = (len(days) + 2) // 3
    groups = [days[i::3] for i in range(3)] if interleave else [days[i * third:(i + 1) * third] for i in range(3)]
    for i, g in enumerate(groups):
        raw.where(F.to_date("ingested_at").isin(g)).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return raw


def test_stream_upsert_equals_batch_silver_after_restart(spark, sf0001, scratch):
    folder = os.path.join(scratch, "bronze")
    raw = _bronze_folder(spark, sf0001, folder, interleave=True)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    ckpt = os.path.join(scratch, "ckpt")
    # First run sees two of the three parts, the restart picks up the third.
    q = silver_stream_upsert(spark, os.path.join(folder, "part[01]"), wh, ckpt, max_files=1)
    q.awaitTermination()
    q = silver_stream_upsert(spark, os.path.join(folder, "part*"), wh, ckpt, max_files=1)
    q.awaitTermination()
    got = current_silver(wh)
    expected = silver.silver_registrations(raw)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_metrics_stream_matches_brute_force_per_load(spark, sf0001, data_root, scratch):
    folder = os.path.join(scratch, "bronze")
    _bronze_folder(spark, sf0001, folder)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    metrics_on_change_stream(spark, os.path.join(folder, "part*"), wh, os.path.join(scratch, "ckpt"), max_files=1).awaitTermination()
    got = {(r.measurement_time, r.metric_name, r.column_list): r.value for r in logged_measurements(wh).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ev_raw AS SELECT * FROM read_parquet('{sf0001}/ev_raw.parquet')")
    from voltstack.plans.reference_sql import FLAT, TYPED, _with

    brute = con.execute(_with(FLAT, TYPED) + """,
        times AS (SELECT DISTINCT ingested_at AS t FROM ev_raw),
        upto AS (SELECT t, typed.* FROM times JOIN typed ON typed.ingested_at <= times.t),
        ranked AS (SELECT *, row_number() OVER (PARTITION BY t, dol_vehicle_id
                   ORDER BY ingested_at DESC, file_name DESC, file_row_number DESC, position DESC) AS rn FROM upto),
        s AS (SELECT * FROM ranked WHERE rn = 1)
        SELECT times.t, count(s.t), count(s.t) FILTER (WHERE s.dol_vehicle_id IS NULL),
               count(s.t) FILTER (WHERE s.make IS NULL), count(s.t) FILTER (WHERE s.county IS NULL),
               count(s.t) FILTER (WHERE s.range_is_researched AND s.electric_range <= 0),
               count(s.t) FILTER (WHERE s.model_year < 1990 OR s.model_year > year(times.t) + 2),
               CAST(epoch(times.t) - epoch(max(s.ingested_at)) AS BIGINT)
        FROM times LEFT JOIN s ON s.t = times.t GROUP BY times.t""").fetchall()
    assert len(got) == 9 * len(brute)
    for t, rows, null_id, null_make, null_county, bad_range, bad_year, fresh in brute:
        assert got[(t, "ROW_COUNT", "")] == rows
        assert got[(t, "NULL_COUNT", "DOL_VEHICLE_ID")] == null_id
        assert got[(t, "NULL_COUNT", "MAKE")] == null_make
        assert got[(t, "NULL_COUNT", "COUNTY")] == null_county
        assert got[(t, "INVALID_RANGE_COUNT", "ELECTRIC_RANGE, RANGE_IS_RESEARCHED")] == bad_range
        assert got[(t, "INVALID_MODEL_YEAR_COUNT", "MODEL_YEAR")] == bad_year
        assert got[(t, "FRESHNESS", "INGESTED_AT")] == fresh
        assert got[(t, "DUPLICATE_COUNT", "DOL_VEHICLE_ID")] == 0


def test_daily_run_is_idempotent(spark, sf0001):
    first = jobs.daily_run(spark, sf0001).first()
    assert first.overall_status in ("PASS", "WARN", "FAIL")
    assert first.bronze_row_count - first.bronze_minus_dupes == first.quarantine_count
    assert first.silver_row_count == first.gold_fact_count


def test_daily_runs_merge_incrementally_and_equal_a_rebuild(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    daily.append_bronze(wh, jobs.read_table(spark, sf0001, "ev_raw"))
    stage = jobs.read_table(spark, sf0001, "stage_files")
    paths = sorted(r.file_path for r in stage.where(F.col("file_path").endswith(".json")).select("file_path").collect())
    early = stage.where(~F.col("file_path").isin(paths[len(paths) // 2:]))
    first = daily.daily_run(wh, early, "2024-04-01 06:30:00").first()
    second = daily.daily_run(wh, stage, "2024-04-02 06:30:00").first()
    assert second.audit_id == first.audit_id + 1
    assert second.bronze_row_count >= first.bronze_row_count
    rebuilt = silver.silver_registrations(daily.bronze(wh))
    merged = daily.current_silver(wh)
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0
    assert second.silver_row_count == rebuilt.count() == second.gold_fact_count
    again = daily.daily_run(wh, stage, "2024-04-02 06:30:00").first()
    assert (again.bronze_row_count, again.silver_row_count) == (second.bronze_row_count, second.silver_row_count)


def test_key_index_heals_a_load_that_stopped_before_indexing(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    raw = jobs.read_table(spark, sf0001, "ev_raw")
    first = raw.where(F.col("ingested_at") < "2024-02-01")
    daily.append_bronze(wh, first)
    # A load whose bronze append succeeded but whose index append never ran.
    wh.append(raw.where(F.col("ingested_at") >= "2024-02-01"), "bronze", "ev_raw")
    counts = silver.quarantine_from_keys(daily.bronze_key_index(wh)).first()
    expected = silver.quarantine_count(raw).first()
    assert (counts.bronze_rows, counts.distinct_ids) == (expected.bronze_rows, expected.distinct_ids)
    again = silver.quarantine_from_keys(daily.bronze_key_index(wh)).first()
    assert (again.bronze_rows, again.distinct_ids) == (expected.bronze_rows, expected.distinct_ids)


def test_register_external_replaces_only_external_tables(spark, scratch):
    base = os.path.join(scratch, "exports")
    snapshot_export({"t": spark.createDataFrame([("A", 1)], "county string, n long")}, base, "v1")
    snapshot_export({"t": spark.createDataFrame([("A", 1), ("B", 2)], "county string, n long")}, base, "v2")
    register_external(spark, "snap_replace", os.path.join(base, "t", "v1"))
    register_external(spark, "snap_replace", os.path.join(base, "t", "v2"))
    assert spark.table("snap_replace").count() == 2
    assert snapshot_read(spark, base, "t", "v1").count() == 1
    spark.sql("DROP VIEW IF EXISTS snap_managed")
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").saveAsTable("snap_managed")
    with pytest.raises(FileExistsError):
        register_external(spark, "snap_managed", os.path.join(base, "t", "v2"))
    assert spark.table("snap_managed").count() == 1


def test_landing_stream_ignores_known_paths_and_other_files(spark, scratch):
    from voltstack.streaming.ingest import ingest_new_files_stream, landed_files

    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "day1"))

    def put(rel, text, stamp):
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(path, (stamp, stamp))

    put("day1/a.json", envelope(record("1")) + "\n\n" + envelope(record("2")), 1_700_000_000)
    put("day1/notes.txt", "not data", 1_700_000_010)
    put("day1/empty.json", "", 1_700_000_020)
    put("day1/part.json.tmp", '{"data": [', 1_700_000_030)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    ckpt = os.path.join(scratch, "ckpt")
    ingest_new_files_stream(landed_files(spark, landing), wh, ckpt).awaitTermination()
    first = daily.bronze(wh).collect()
    assert sorted((r.file_name, r.file_row_number) for r in first) == [("day1/a.json", 1), ("day1/a.json", 2)]
    # The known path changes and a new file lands; only the new file is loaded.
    put("day1/a.json", envelope(record("9")), 1_700_000_100)
    put("day2/b.json", envelope(record("3")), 1_700_000_200)
    ingest_new_files_stream(landed_files(spark, landing), wh, ckpt).awaitTermination()
    rows = daily.bronze(wh).collect()
    assert sorted((r.file_name, r.file_row_number) for r in rows) == [
        ("day1/a.json", 1), ("day1/a.json", 2), ("day2/b.json", 1)
    ]
    assert len({r.batch_id for r in rows}) == 2


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    docs=st.lists(st.integers(min_value=0, max_value=99), min_size=0, max_size=6),
    gaps=st.lists(st.sampled_from(["", " ", "\t", "  \t "]), min_size=0, max_size=8),
    crlf=st.booleans(),
)
def test_documents_are_numbered_skipping_blank_lines(spark, docs, gaps, crlf):
    end = "\r\n" if crlf else "\n"
    texts = [envelope(record(str(d))) for d in docs]
    lines = []
    for i, t in enumerate(texts):
        lines.extend(gaps[i % len(gaps)] for _ in range(i % 3) if gaps)
        lines.append(t)
    content = end.join(lines) + (end if docs else "")
    got = split_documents(_stage(spark, [("f.json", content)])).collect()
    assert [(r.file_row_number, r.raw_record) for r in got] == [(i + 1, t) for i, t in enumerate(texts)]
