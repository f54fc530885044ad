"""Incremental silver equals the full rebuild for any split of bronze into batches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import envelope, record, ts
from voltstack.plans import silver
from voltstack.sources import BRONZE_SCHEMA, Warehouse
from voltstack.streaming import state

# Ten loads of made-up registrations: ids repeat across loads and within one load,
# one load repeats an earlier file, and some rows have no id.
LOADS = [
    [(envelope(record(str(n % 4), city=f"c{n}"), record(str((n * 7) % 5), city=f"x{n}"), record(None, city=f"n{n}")),
      f"d{n}/a.json", 1)]
    + ([(envelope(record("1", city=f"dup{n}"), record("1", city=f"dup{n}b")), f"d{n}/b.json", 1)] if n % 3 == 0 else [])
    for n in range(10)
]
LOADS[7] = LOADS[7] + [(envelope(record("2", city="again")), "d2/a.json", 1)]


def _bronze(spark):
    rows = []
    for n, docs in enumerate(LOADS):
        for raw, name, num in docs:
            rows.append((raw, name, num, ts(f"2024-01-{n + 1:02d} 06:00:00"), f"batch_{n}"))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cuts=st.sets(st.integers(min_value=1, max_value=9), max_size=4), replay=st.booleans())
def test_any_split_gives_the_full_rebuild(spark, tmp_path_factory, cuts, replay):
    b = _bronze(spark)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("inc")))
    bounds = [0, *sorted(cuts), 10]
    epoch = 0
    for lo, hi in zip(bounds, bounds[1:]):
        part = b.where(b.batch_id.isin([f"batch_{n}" for n in range(lo, hi)]))
        state.upsert(wh, silver.positional_rows(part), epoch)
        epoch += 1
        if replay:
            # The same batch delivered a second time, as a new micro-batch, changes nothing.
            state.upsert(wh, silver.positional_rows(part), epoch)
            epoch += 1
    got = state.current_silver(wh)
    expected = silver.silver_registrations(b)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_merge_gives_the_same_rows_with_and_without_broadcast(spark):
    b = _bronze(spark)
    first = b.where(b.batch_id.isin([f"batch_{n}" for n in range(5)]))
    rest = b.where(~b.batch_id.isin([f"batch_{n}" for n in range(5)]))
    current = silver.silver_with_lineage(first)
    new_rows = silver.positional_rows(rest)
    broadcast = silver.merge_latest(current, new_rows)
    shuffled = silver.merge_latest(current, new_rows, broadcast_limit=0)
    expected = silver.silver_with_lineage(b)
    for got in (broadcast, shuffled):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
