"""Flattening, typing and deduplication on hand-built envelopes."""

from __future__ import annotations

import pytest

from tests.builders import bronze, envelope, record, ts
from voltstack.plans import silver


def _docs(*pairs):
    out = []
    for i, (raw, when) in enumerate(pairs):
        out.append((raw, f"f{i:02d}.json", 1, ts(when), "batch_x"))
    return out


def test_later_ingest_wins_and_counts_quarantine(spark):
    b = bronze(spark, _docs(
        (envelope(record("1", city="OLD")), "2024-01-01 06:00:00"),
        (envelope(record("1", city="NEW")), "2024-01-02 06:00:00"),
    ))
    rows = silver.silver_registrations(b).collect()
    assert [r.city for r in rows] == ["NEW"]
    q = silver.quarantine_count(b).first()
    assert (q.bronze_rows, q.distinct_ids, q.quarantine_count) == (2, 1, 1)


def test_old_extract_loaded_later_wins(spark):
    b = bronze(spark, _docs(
        (envelope(record("1", year="2024")), "2024-01-02 06:00:00"),
        (envelope(record("1", year="2019")), "2024-01-03 06:00:00"),
    ))
    assert silver.silver_registrations(b).first().model_year == 2019


def test_same_id_twice_in_one_envelope_later_position_wins(spark):
    b = bronze(spark, _docs((envelope(record("7", city="A"), record("7", city="B")), "2024-01-01 06:00:00")))
    assert [r.city for r in silver.silver_registrations(b).collect()] == ["B"]


def test_null_ids_collapse_to_one_row(spark):
    b = bronze(spark, _docs((envelope(record(None, city="A"), record(None, city="B"), record("5")), "2024-01-01 06:00:00")))
    s = silver.silver_registrations(b)
    assert s.count() == 2
    q = silver.quarantine_count(b).first()
    assert (q.bronze_rows, q.distinct_ids, q.quarantine_count) == (3, 1, 2)


def test_missing_null_and_empty_data_give_no_rows(spark):
    b = bronze(spark, _docs(
        ('{"meta": {}}', "2024-01-01 06:00:00"),
        ('{"data": null}', "2024-01-01 06:00:00"),
        ('{"data": []}', "2024-01-01 06:00:00"),
    ))
    assert silver.flatten_envelope(b).count() == 0
    assert silver.positional_rows(b).count() == 0


def test_short_row_gives_trailing_nulls_and_long_row_is_fine(spark):
    short = record("1")[:23]
    long = record("2") + ["extra"]
    b = bronze(spark, _docs((envelope(short, long), "2024-01-01 06:00:00")))
    rows = {r.dol_vehicle_id: r for r in silver.positional_rows(b).collect()}
    assert rows["1"].electric_utility is None and rows["1"].census_tract is None
    assert rows["2"].census_tract == "53033000100"


def test_bare_numbers_and_fraction_rounding(spark):
    row = record("1")
    row[13] = 2021  # bare number
    row[18] = "12.5"
    b = bronze(spark, _docs((envelope(row), "2024-01-01 06:00:00")))
    r = silver.positional_rows(b).first()
    assert (r.model_year, r.electric_range) == (2021, 13)


def test_junk_number_fails_strict_and_is_null_when_lenient(spark):
    b = bronze(spark, _docs((envelope(record("1", year="abc")), "2024-01-01 06:00:00")))
    with pytest.raises(Exception):
        silver.positional_rows(b).collect()
    assert silver.positional_rows(b, lenient=True).first().model_year is None


def test_flags_make_price_and_location(spark):
    b = bronze(spark, _docs((envelope(
        record("1", elig=None, state="wa", make="  tesla ", msrp="0", location="POINT EMPTY"),
        record("2", elig="Eligibility unknown as battery range has NOT BEEN RESEARCHED", state=None,
               msrp="45000", location="POINT (-122.5)"),
        record("3", location="POINT (-117.25 46.5)"),
    ), "2024-01-01 06:00:00")))
    rows = {r.dol_vehicle_id: r for r in silver.positional_rows(b).collect()}
    assert rows["1"].range_is_researched is None and rows["1"].is_wa_registration is False
    assert rows["1"].make == "TESLA" and rows["1"].base_msrp is None and rows["1"].vehicle_location is None
    assert rows["2"].range_is_researched is False and rows["2"].is_wa_registration is None
    assert rows["2"].base_msrp == 45000 and rows["2"].vehicle_location is None
    assert (rows["3"].vehicle_location.lon, rows["3"].vehicle_location.lat) == (-117.25, 46.5)
    assert rows["3"].range_is_researched is True and rows["3"].is_wa_registration is True


def test_flatten_keeps_repeats_and_serialises_compactly(spark):
    raw = envelope(record("1"), record("2"))
    b = bronze(spark, [(raw, "a.json", 1, ts("2024-01-01 06:00:00"), "b"), (raw, "a.json", 1, ts("2024-01-01 06:00:00"), "b")])
    flat = silver.flatten_envelope(b).collect()
    assert len(flat) == 4
    assert sorted({r.position for r in flat}) == [0, 1]
    assert all(", " not in r.row_json.split('"')[0] for r in flat)


def test_superseded_rows_count_and_winner(spark):
    first = envelope(record("1", city="A"), record("2"))
    second = envelope(record("1", city="B"))
    b = bronze(spark, [
        (first, "a.json", 1, ts("2024-01-01 06:00:00"), "b1"),
        (first, "a.json", 1, ts("2024-01-01 06:00:00"), "b1"),  # the same file loaded twice
        (second, "b.json", 1, ts("2024-01-02 06:00:00"), "b2"),
    ])
    lost = silver.superseded_rows(b).collect()
    assert len(lost) == silver.positional_rows(b).count() - silver.silver_registrations(b).count() == 3
    for r in lost:
        if r.dol_vehicle_id == "1":
            assert (r.winner_file_name, r.winner_position) == ("b.json", 0)


def test_replaying_bronze_rows_changes_nothing(spark, sf0001):
    b = spark.read.parquet(f"{sf0001}/ev_raw.parquet")
    once = silver.silver_registrations(b)
    replayed = silver.silver_registrations(b.unionByName(b).unionByName(b.limit(7)))
    assert once.exceptAll(replayed).count() == 0 and replayed.exceptAll(once).count() == 0


def test_a_non_array_element_does_not_void_its_document(spark):
    raw = '{"data": [' + ",".join([
        envelope(record("1"))[len('{"meta": {"view": {"id": "test"}}, "data": ['):-2],
        '"stray text"',
        '{"not": "an array"}',
    ]) + "]}"
    b = bronze(spark, _docs((raw, "2024-01-01 06:00:00")))
    rows = silver.positional_rows(b).orderBy("position").collect()
    assert [r.dol_vehicle_id for r in rows] == ["1", None, None]
    assert silver.flatten_envelope(b).count() == 3


def test_superseded_rows_with_a_large_null_id_group(spark):
    docs = []
    for day in range(1, 6):
        raw = envelope(*[record(None, city=f"c{day}_{i}") for i in range(40)], record(str(day)))
        when = ts(f"2024-01-0{day} 06:00:00")
        docs.append((raw, f"d{day}.json", 1, when, "b"))
        if day == 5:
            docs.append((raw, f"d{day}.json", 1, when, "b"))  # the newest file loaded twice
    b = bronze(spark, docs)
    lost = silver.superseded_rows(b).collect()
    assert len(lost) == silver.positional_rows(b).count() - silver.silver_registrations(b).count() == 200 + 41 - 1
    nulls = [r for r in lost if r.dol_vehicle_id is None]
    assert len(nulls) == 200 + 40 - 1
    assert {(r.winner_file_name, r.winner_position) for r in nulls} == {("d5.json", 39)}
