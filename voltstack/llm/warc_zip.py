"""WARC archives packed in ZIP files: written in parallel, read by ranges.

Each ZIP file holds two stored members: the records, each compressed on its own, and an
index with their places. Readers take the central directory from the end of a file, find
the members' bytes from it, and fetch single records by their range; nothing is extracted.
Files larger than 4 GB or with very many members are described by ZIP64 fields. Any file
system that pyarrow opens by URI works, as long as driver and executors share it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.llm.storage import written
from voltstack.operators.joins import bounded_broadcast

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 8 << 20
MAX_BROADCAST_ROWS = 200_000
# The end of a ZIP file: its last record and the longest comment after it.
TAIL_BYTES = 22 + 65_535
# Characters that stand for themselves in an address.
SAFE = "!#$%&'()*+,/:;=?@[]~"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = (
    "record_id string, record_type string, refers_to string, target_uri string,"
    " payload_bytes long, payload_digest string, payload binary"
)


# -- writing -----------------------------------------------------------------

def _record(kind: str, name: str, refers_to: str | None, uri: str | None, date: str, payload: bytes) -> bytes:
    """One WARC record; a revisit keeps the length and digest of its payload, not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if kind == "response" else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if uri is not None:
        head.append(f"WARC-Target-URI: {quote(uri, safe=SAFE)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _save(folder: str, records: list[bytes], index: list[dict]) -> tuple[str, int]:
    """Write one archive under a name of its own, so that a repeated task never meets its first try."""
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(RECORDS, b"".join(records))
        archive.writestr(INDEX, "".join(f"{json.dumps(entry)}\n" for entry in index))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.wacz"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(made.getbuffer())
    return f"{folder}/{name}", made.tell()


def write_archives(
    pages: DataFrame, folder: str, date: str, id_column: str = "page_id", uri: str = "url", text: str = "html", revisit_from: int = 1000
) -> DataFrame:
    """Write one record per row of ``pages`` and return the archives: ``path``, ``records``.

    The payload is the text in UTF-8, empty if null. Of equal payloads of at least
    ``revisit_from`` bytes, the one with the largest id is written; the others become
    revisits that refer to it. Rows alike in payload and id are all written. Records are
    named ``urn:page:<id>``; a row without an id never stands for others. ``folder`` must be
    visible to all executors.
    """
    payload = F.coalesce(F.col(text), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(uri).alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.when((F.octet_length("payload") >= revisit_from) & F.col("id").isNotNull(), F.sha1("payload")))
    copies = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = written(copies.where("n > 1").select("digest", "first"), "equal-payloads")
    # Few payloads repeat as a rule: the pages then stay where they are. Otherwise both sides are shuffled.
    rows = rows.join(bounded_broadcast(copies, MAX_BROADCAST_ROWS), "digest", "left")
    refers_to = F.when(F.col("first") != F.col("id"), F.col("first"))
    # The text of a revisit is still needed for its length and digest.
    rows = rows.select("id", refers_to.alias("refers_to"), "uri", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, index, size = [], [], 0

        def close() -> pa.RecordBatch:
            path, _ = _save(folder, records, index)
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(records)], pa.int64())], ["path", "records"])

        for batch in batches:
            for i in range(batch.num_rows):
                page, first, address, content = (batch.column(c)[i].as_py() for c in range(4))
                name = f"urn:page:{'' if page is None else page}"
                kind, refers = ("response", None) if first is None else ("revisit", f"urn:page:{first}")
                packed = gzip.compress(_record(kind, name, refers, address, date, content.encode()), 6, mtime=0)
                index.append({"id": name, "offset": size, "length": len(packed)})
                records.append(packed)
                size += len(packed)
                if size >= ARCHIVE_BYTES:
                    yield close()
                    records, index, size = [], [], 0
        if records:
            yield close()

    return written(rows.mapInArrow(run, "path string, records long"), "archives")


# -- reading -----------------------------------------------------------------

def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Put the 8-byte values of a ZIP64 extra field where the 4-byte ones are full."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Place and length of the bytes of each stored member, from the central directory."""
    size = file.size()
    start = max(0, size - TAIL_BYTES)
    tail = file.read_at(size - start, start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        wide = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, offset = struct.unpack_from("<QQQ", wide, 32)
    directory, at, found = file.read_at(length, offset), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        local = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
        plain, packed, local = _wide(extra, [plain, packed, local])
        if method == 0:  # only stored members can be read by ranges
            skipped = struct.unpack("<HH", file.read_at(4, local + 26))
            found[name] = local + 30 + sum(skipped), plain
        at += 46 + name_length + extra_length + comment_length
    return found


def _places(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Place and length of every record: from the index, or by walking the records if there is none."""
    found = members(file)
    for name, (start, size) in found.items():
        if not name.endswith(".warc.gz"):
            continue
        if name == RECORDS and INDEX in found:
            at, length = found[INDEX]
            for line in file.read_at(length, at).splitlines():
                entry = json.loads(line)
                yield start + entry["offset"], entry["length"]
            continue
        at = begun = start
        unpack, waiting = zlib.decompressobj(31), b""
        while waiting or at < start + size:
            if not waiting:
                waiting = file.read_at(min(1 << 20, start + size - at), at)
                at += len(waiting)
            while waiting and not unpack.eof:
                unpack.decompress(waiting, 1 << 20)
                waiting = unpack.unconsumed_tail
            if unpack.eof:
                waiting = unpack.unused_data
                ended = at - len(waiting)
                yield begun, ended - begun
                begun, unpack = ended, zlib.decompressobj(31)


def _fields(record: bytes) -> tuple:
    """The values of ``RECORD_FIELDS`` of one record."""
    head, _, body = record.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = body[: int(named["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    kind, refers_to = named["WARC-Type"], named.get("WARC-Refers-To")
    if kind == "revisit":
        sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        length, payload = int(sizes[0]) if sizes else None, None
        digest = base64.b32decode(named["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    else:
        length, digest = len(payload), hashlib.sha1(payload).hexdigest()
    name = named["WARC-Record-ID"].strip("<>")
    return name, kind, refers_to and refers_to.strip("<>"), named.get("WARC-Target-URI"), length, digest, payload


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named by the column ``path``.

    Returns the path with ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
    ``payload_bytes``, ``payload_digest`` (SHA-1, hexadecimal) and ``payload`` (null for revisits,
    whose length and digest are those of the full payload). The places of records are found
    first and dealt out by ranges, so one large archive is read by many tasks.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, local = fs.FileSystem.from_uri(path)
                with store.open_input_file(local) as file:
                    found = list(_places(file))
                starts, lengths = zip(*found, strict=True) if found else ((), ())
                columns = [pa.array([path] * len(found), pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["path", "start", "length"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file, opened, rows, held = None, None, [], 0
            for path, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != opened:
                    if file:
                        file.close()
                    store, local = fs.FileSystem.from_uri(path)
                    file, opened = store.open_input_file(local), path
                rows.append((path, *_fields(gzip.decompress(file.read_at(length, start)))))
                held += length + (rows[-1][5] or 0)
                if held >= READ_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
            if file:
                file.close()
            if rows:
                yield _batch(rows)

    places = archives.select("path").mapInArrow(locate, "path string, start long, length long")
    piece = F.floor(F.col("start") / READ_BYTES)
    # The places are few bytes but stand for many: their number of tasks must not shrink with their size.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = places.repartition(tasks, F.col("path"), piece).sortWithinPartitions("path", "start")
    return dealt.mapInArrow(fetch, f"path string, {RECORD_FIELDS}")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
    names = ["path", *[f.split()[0] for f in RECORD_FIELDS.split(", ")]]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
