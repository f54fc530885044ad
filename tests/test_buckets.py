"""A load writes only the buckets of the vehicles it touches."""

from __future__ import annotations

import glob
import os

from tests.builders import bronze, envelope, record, ts
from voltstack.plans import daily, gold, silver
from voltstack.sources import Warehouse
from voltstack.streaming import state


def loads(spark):
    """A backfill of 200 vehicles, and two small loads: an update, then a new vehicle and a row without an id."""
    day = [ts(f"2024-01-0{i} 06:00:00") for i in (1, 2, 3)]
    first = envelope(*[record(str(i), county=f"C{i % 5}") for i in range(200)])
    return [
        bronze(spark, [(first, "a.json", 1, day[0], "b1")]),
        bronze(spark, [(envelope(record("7", county="Moved")), "b.json", 1, day[1], "b2")]),
        bronze(spark, [(envelope(record("new"), record(None)), "c.json", 1, day[2], "b3"), (envelope(), "d.json", 1, day[2], "b3")]),
    ]


def as_text(df):
    return sorted(map(str, df.collect()))


def test_untouched_buckets_keep_their_files(spark, scratch):
    wh, parts = Warehouse(spark, scratch), loads(spark)
    everything = parts[0]
    daily.refresh_silver(wh, parts[0])
    for part in (parts[1], parts[1], parts[2]):
        everything = everything.unionByName(part)
        current = daily.merge_silver(wh, part)
        assert as_text(current) == as_text(silver.silver_registrations(everything))
    folders = [sorted(os.path.basename(p) for p in glob.glob(f"{path}/*_of_*")) for path in wh.version_paths("silver", "registrations")]
    assert [len(f) for f in folders] == [0, 16, 1, 2]
    # A rebuild replaces all buckets, and what comes after starts from it.
    daily.refresh_silver(wh, parts[0])
    assert as_text(daily.merge_silver(wh, parts[1])) == as_text(silver.silver_registrations(parts[0].unionByName(parts[1])))


def test_gold_follows_changed_buckets(spark, scratch):
    wh, parts = Warehouse(spark, scratch), loads(spark)
    back = bronze(spark, [(envelope(record("7", county="C2"), record("8", state="OR")), "e.json", 1, ts("2024-01-04 06:00:00"), "b4")])
    daily.refresh_silver(wh, parts[0])
    daily.refresh_changed_gold(wh, "2024-01-05 06:00:00")  # silver has no buckets yet

    def check():
        counts = {r.table_name: r.row_count for r in daily.refresh_changed_gold(wh, "2024-01-05 06:00:00").collect()}
        for name, expected in gold.build_gold(daily.current_silver(wh)).items():
            stored = wh.read("gold", name)
            assert stored.columns == expected.columns
            assert as_text(stored) == as_text(expected), name
            assert counts[name] == stored.count()

    for part in (parts[1], parts[2], back):  # the county "Moved" comes and goes
        daily.merge_silver(wh, part)
        check()
    paths = wh.version_paths("gold", "fact_registration")
    assert [len(glob.glob(f"{path}/*_of_*")) for path in paths] == [0, 16, 2, 2]
    # A fact table that was replaced as a whole is put back into buckets.
    wh.replace(wh.read("gold", "fact_registration").limit(5), "gold", "fact_registration")
    check()


def test_stream_state_in_buckets(spark, scratch):
    parts = loads(spark)
    for epoch, part in enumerate([*parts, bronze(spark, [(envelope(), "e.json", 1, ts("2024-01-04 06:00:00"), "b4")])]):
        for _ in range(2):  # a repeated micro-batch changes nothing
            wh = Warehouse(spark, scratch)
            state.upsert(wh, silver.positional_rows(part), epoch)
    expected = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert as_text(state.current_silver(wh)) == as_text(silver.silver_registrations(expected))
    before = state.previous_state(wh, 2).select(*silver.SILVER_COLUMNS)
    assert as_text(before) == as_text(silver.silver_registrations(parts[0].unionByName(parts[1])))


def test_elements_of_any_kind_are_compact_json(spark):
    docs = ['{"data": [["a", null, 1], "txt", null, {"k": 1}, 2.5, true]}', '{"data": "x"}', '{"data": null}', "{}"]
    rows = silver.flatten_envelope(bronze(spark, [(d, "a.json", i, ts("2024-01-01 06:00:00"), "b") for i, d in enumerate(docs)])).collect()
    assert [(r.position, r.row_json) for r in sorted(rows, key=lambda r: r.position)] == [
        (0, '["a",null,1]'), (1, '"txt"'), (2, "null"), (3, '{"k":1}'), (4, "2.5"), (5, "true")
    ]
