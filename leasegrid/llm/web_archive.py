"""WARC archives of web pages with a two-level capture index.

Pages are written as gzipped WARC records, one member each, so that a record can
be read by its place alone. Pages with a payload seen before are revisit records.

The index sorts captures by url key (the host reversed, ``com,example)/path``) into
compressed blocks. Each index file ends with a sparse directory of its blocks. A
lookup finds the file among the files' first keys, then the block in the file's
directory, both by binary search, and reads only that block and the records.

Files are written and read below the cluster's shared folder. Every attempt of a
task writes files of its own; those of lost attempts are never referred to.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.llm.bloom import bloom_filter, maybe_in
from leasegrid.llm.store import saved
from leasegrid.session import new_work_dir

#: Captures in a block of the index.
BLOCK = 1000
#: Archived bytes that a task reads back, and payload bytes that it holds at a time.
READ_BYTES = 8 << 20
HELD_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PLACE = "page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """A url with its host reversed, for sorting sites and their pages together."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # not a valid url: sorted as it is
        return quote(url, safe="/:?=&%")
    query = f"?{parts.query}" if parts.query else ""
    return quote(f"{host}{port}){parts.path or '/'}{query}", safe="/:?=&%,)")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzipped WARC record; a revisit keeps the response's headers but not its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="/:?#[]@!$&'()*+,;=%~")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _write_records(folder: str, date: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        file = None
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                file = file or store.open_output_stream(f"{path}/{name}", compression=None)
                record = _record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                file.write(record)
                rows.append((url_key(url.as_py()), page_id.as_py(), name, at, len(record)))
                at += len(record)
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "page_id", "file", "offset", "length"])
        if file:
            file.close()

    return write


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files and return their captures.

    Of pages with equal payloads of at least ``least_bytes`` bytes the smallest id
    is the response and the others revisit it. Null html is an empty payload; a
    page without an id is always a response. Returns ``key``, ``page_id``,
    ``file``, ``offset`` and ``length``.
    """
    html = F.coalesce("html", F.lit(""))
    digests = saved(pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("n")), "payload-digests")
    first = digests.where(F.col("n") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = saved(digests.where(F.col("n") >= least_bytes).join(first, "digest").where("page_id > refers_to").select(
        "page_id", "refers_to").distinct(), "revisits")
    flagged = maybe_in(pages.select("page_id", "url", "html"), "page_id",
                       bloom_filter(revisits, "page_id", revisits.count()), "_maybe")
    rows = flagged.where("NOT _maybe").withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        flagged.where("_maybe").join(revisits, "page_id", "left")).drop("_maybe")
    _create(folder)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(rows.mapInArrow(_write_records(folder, date), f"key string, {_PLACE}"), "captures")


def _create(folder: str) -> None:
    store, path = _open(folder)
    store.create_dir(path, recursive=True)


def _write_index(folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        if (first := next(lines, None)) is None:
            return
        store, path = _open(folder)
        name, at, directory, block = f"{uuid.uuid4().hex}.idx", 0, [], [first]
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            while block:
                while len(block) < BLOCK and (line := next(lines, None)) is not None:
                    block.append(line)
                packed = zlib.compress(json.dumps(block).encode())
                file.write(packed)
                directory.append((block[0][0], at, len(packed)))
                at += len(packed)
                block = [line] if (line := next(lines, None)) is not None else []
            tail = zlib.compress(json.dumps(directory).encode())
            file.write(tail)
        yield pa.RecordBatch.from_pylist([{"first": first[0], "file": name, "offset": at, "length": len(tail)}])

    return write


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, int, int]]:
    """Write the capture index; returns each index file's first key, name and directory place.

    There is one file per shuffle partition, so this list stays short.
    """
    _create(folder)
    ordered = captures.select("key", "page_id", "file", "offset", "length").repartitionByRange("key").sortWithinPartitions("key", "page_id")
    files = saved(ordered.mapInArrow(_write_index(folder), "first string, file string, offset long, length long"), "index-files")
    return sorted(tuple(r) for r in files.collect())


def _find(folder: str, files: list[tuple[str, str, int, int]]) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        firsts = [f[0] for f in files]
        held: dict = {}  # the latest directory and the latest block

        def read(kind: str, name: str, offset: int, length: int) -> list:
            if held.get(kind, (None,))[0] != (name, offset):
                with store.open_input_file(f"{path}/{name}") as file:
                    held[kind] = (name, offset), json.loads(zlib.decompress(file.read_at(length, offset)))
            return held[kind][1]

        for batch in batches:
            rows = []
            for key in batch["key"].to_pylist():
                if not (number := bisect_right(firsts, key)):
                    continue
                _, name, offset, length = files[number - 1]
                directory = read("directory", name, offset, length)
                keys = [d[0] for d in directory]
                # Captures of one url may fill several blocks.
                for block in range(max(0, bisect_left(keys, key) - 1), bisect_right(keys, key)):
                    lines = read("block", name, *directory[block][1:])
                    start = bisect_left(lines, key, key=lambda line: line[0])
                    for line in lines[start:bisect_right(lines, key, key=lambda line: line[0])]:
                        rows.append(dict(zip(("page_id", "file", "offset", "length"), line[1:], strict=True)))
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    return find


_RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _read_records(folder: str) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for row in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length")), strict=True):
                if row[0] != name:
                    name, file = row[0], store.open_input_file(f"{path}/{row[0]}")
                rows.append(parsed(file.read_at(row[2], row[1])))
                held += len(rows[-1]["payload"] or b"")
                if held > HELD_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return read


def parsed(record: bytes) -> dict:
    """Fields of a gzipped WARC record; a response's payload is measured, not taken from its headers."""
    head, _, block = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda field: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(field, ""))) else None
    out = {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
           "refers_to": number("WARC-Refers-To")}
    if out["record_type"] == "revisit":
        length = re.search(rb"Content-Length: (\d+)", http)[1]
        return out | {"payload_bytes": int(length), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": None}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return out | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload}


def look_up(keys: DataFrame, folder: str, files: list[tuple[str, str, int, int]]) -> DataFrame:
    """All archived records of the url keys in ``keys``, whole payloads included."""
    wanted = keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
    places = saved(wanted.mapInArrow(_find(folder, files), _PLACE), "capture-places")
    # Places are short rows, so Spark can't tell from them how much a task will read.
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // READ_BYTES + 1
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(
        _read_records(folder), "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                               "payload_digest string, payload binary")


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table and read every page back through the index."""
    folder = new_work_dir(spark, "web-archive")
    captures = write_archive(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return look_up(captures, folder, write_index(captures, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
