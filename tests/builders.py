"""Small hand-built inputs for tests. All values below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from voltstack.sources import BRONZE_SCHEMA


def record(
    vid,
    county="King",
    city="Seattle",
    state="WA",
    postal="98101",
    year="2020",
    make="TESLA",
    model="MODEL 3",
    ev_type="Battery Electric Vehicle (BEV)",
    elig="Clean Alternative Fuel Vehicle Eligible",
    rng="200",
    msrp="0",
    district="43",
    location="POINT (-122.5 47.25)",
    utility="UTILITY 1",
    tract="53033000100",
):
    """One positional data element (positions 0-7 are export metadata)."""
    return [None] * 8 + [
        "VIN0000000", county, city, state, postal, year, make, model, ev_type, elig,
        rng, msrp, district, vid, location, utility, tract,
    ]


def envelope(*rows) -> str:
    return json.dumps({"meta": {"view": {"id": "test"}}, "data": list(rows)})


def bronze(spark, docs):
    """``docs``: tuples of (raw_record, file_name, file_row_number, ingested_at, batch_id)."""
    return spark.createDataFrame(list(docs), BRONZE_SCHEMA)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
