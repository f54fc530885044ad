"""Archives written and read back: nothing lost, repeats referred to, ZIP64 and missing indexes understood."""

from __future__ import annotations

import gzip
import hashlib
import zipfile

from pyarrow import fs

from voltstack.llm import warc_zip

DATE = "2024-01-01T00:00:00Z"


def read_back(spark, rows, folder):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = warc_zip.write_archives(df, f"file://{folder}", DATE)
    assert sum(r.records for r in archives.collect()) == len(rows)
    return warc_zip.read_archives(archives).collect()


def test_round_trip_with_repeats(spark, scratch, monkeypatch):
    long = "<p>é</p>" * 200
    rows = [(i, f"http://x.example/{i}?q=a b\r\nc", f"page {i} " * (i * 20)) for i in range(60)]
    rows += [(100 + i, None, long) for i in range(30)] + [(7000, "u", "small"), (7001, "u", "small"), (7002, "u", None), (None, "u", long)]
    got = read_back(spark, rows, scratch)
    texts = {i: (html or "").encode() for i, _, html in rows}
    assert len(got) == len(rows)
    for r in got:
        page = int(r.record_id[9:]) if r.record_id[9:] else None
        assert (r.payload_bytes, r.payload_digest) == (len(texts[page]), hashlib.sha1(texts[page]).hexdigest())
        repeat = page is not None and 100 <= page < 129
        assert r.record_type == ("revisit" if repeat else "response")
        assert r.refers_to == ("urn:page:129" if repeat else None)
        assert r.payload == (None if repeat else texts[page])


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc_zip.read_archives(warc_zip.write_archives(df, f"file://{scratch}", DATE)).count() == 0


def test_zip64_directory_and_records_without_index(scratch, monkeypatch):
    records = [gzip.compress(warc_zip._record("response", f"urn:page:{i}", None, "u", DATE, b"x" * i * 9999)) for i in range(30)]
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = f"{scratch}/other.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("packed.txt", "x" * 999, zipfile.ZIP_DEFLATED)
        archive.writestr("archive/one.warc.gz", b"".join(records))
        archive.comment = b"a comment"
    with fs.LocalFileSystem().open_input_file(path) as file:
        assert list(warc_zip.members(file)) == ["archive/one.warc.gz"]
        read = [warc_zip._fields(gzip.decompress(file.read_at(n, at))) for at, n in warc_zip._places(file)]
    assert [(r[0], r[4]) for r in read] == [(f"urn:page:{i}", i * 9999) for i in range(30)]
