"""Web pages as WARC records in ZIP-packaged archives, written and read in ranges.

An archive is a ZIP file with two stored members: ``archive/data.warc.gz``, whose
records are compressed one by one, and ``indexes/index.cdxj``, which tells where
each record lies.  A reader finds both by the ZIP directory and fetches single
records from within the archive; nothing is extracted.

Of pages with the same payload only one record holds it.  The others are *revisit*
records, which name that record and repeat the digest and the HTTP headers.

Archives are written one after another by each task under names of their own, and a
table lists those of tasks that ended, so lost or repeated tasks leave no trace in it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, urlsplit
from zipfile import ZIP_STORED, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.shared import in_small_batches, utf8
from tidewatch.llm.zip_members import content_place, members

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31  # zlib's name for the format

_UNSAFE = re.compile(r"[\x00-\x20\x7F]+")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of ``payload`` in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    """The page that :func:`record_name` names."""
    number = (name or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, refers_to_url: str | None,
           date: str) -> tuple[bytes, str]:
    """A WARC record and the digest of its payload; a revisit if ``refers_to`` is given."""
    head, digest = HTTP.format(len(payload)).encode(), payload_digest(payload)
    said = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_name(page_id),
            "WARC-Date": date, "WARC-Target-URI": _clean(url), "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        said |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_name(refers_to),
                 "WARC-Refers-To-Target-URI": _clean(refers_to_url)}
        payload = b""
    said |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(head) + len(payload))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in said.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", head, payload, b"\r\n\r\n"]), digest


def _clean(url: str | None) -> str:
    """``url`` without white space and control characters, which would end its line."""
    return _UNSAFE.sub(lambda m: quote(m[0]), url or "about:blank")


def _sort_key(url: str) -> str:
    """``url`` with its host name reversed, so that an index keeps a domain together."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return url
    host = ",".join(reversed((parts.hostname or "").split(".")))
    return f"{host}){parts.path}{'?' if parts.query else ''}{parts.query}".lower()


class _Archive:
    """An archive that is being written."""

    def __init__(self, out: BinaryIO, date: str):
        self.package = ZipFile(out, "w", ZIP_STORED)
        self.records = self.package.open(RECORDS, "w", force_zip64=True)
        self.date, self.at, self.index = date, 0, []

    def add(self, page_id: int | None, url: str | None, *rest) -> None:
        raw, digest = record(page_id, url, *rest, self.date)
        packer = zlib.compressobj(wbits=GZIP)
        packed = packer.compress(raw) + packer.flush()
        self.records.write(packed)
        fields = {"url": _clean(url), "digest": f"sha1:{digest}", "offset": self.at, "length": len(packed)}
        when = re.sub(r"\D", "", self.date)
        self.index.append(f"{_sort_key(fields['url'])} {when} {json.dumps(fields)}\n")
        self.at += len(packed)

    def close(self) -> None:
        self.records.close()
        self.package.writestr(INDEX, "".join(sorted(self.index)))
        self.package.close()


def write_archives(pages: DataFrame, folder: str, least: int = 0, most: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; returns (path, records).

    The payload is the html in UTF-8; null counts as empty.  Of pages with equal
    payloads of at least ``least`` bytes the one with the largest ``page_id`` holds
    the payload and the others refer to it.  A null ``page_id`` is the smallest;
    rows that share the largest all hold the payload.  A null ``url`` becomes
    ``about:blank``.  An archive is closed once it has ``most`` bytes of records.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = in_small_batches(pages).select("page_id", "url", utf8("html").alias("payload"))
    digest = F.when(F.length("payload") >= least, F.sha1("payload"))
    newest = (pages.select("page_id", "url", digest.alias("same")).where("same is not null").groupBy("same")
              .agg(F.max(F.struct("page_id", "url")).alias("newest"), F.count("*").alias("n"))
              .where("n > 1 and newest.page_id is not null"))
    older = ~F.col("page_id").eqNullSafe(F.col("newest.page_id"))
    pages = pages.join(newest, digest == F.col("same"), "left").select(
        "page_id", "url", "payload", *[F.when(older, F.col(f"newest.{part}")).alias(f"holder_{part}") for part in ("page_id", "url")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = FileSystem.from_uri(folder)
        store.create_dir(place)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        while row:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{place}/{name}") as out:
                archive = _Archive(out, date)
                while row and archive.at < most:
                    archive.add(*row)
                    row = next(rows, None)
                archive.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(archive.index)]})

    pages.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/archives")
    return archives(pages.sparkSession, folder)


def archives(spark: SparkSession, folder: str) -> DataFrame:
    """(path, records) of the archives in ``folder``."""
    return spark.read.parquet(f"{folder}/archives")


def _parsed(raw: bytes) -> dict:
    """One WARC record as a row of :func:`read_archives`."""
    head, _, block = raw.partition(b"\r\n\r\n")
    said = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(said["Content-Length"])].partition(b"\r\n\r\n")
    response = said["WARC-Type"] == "response"
    size = len(payload) if response else int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
    return {"page_id": page_of(said["WARC-Record-ID"]), "url": said["WARC-Target-URI"], "record_type": said["WARC-Type"],
            "payload_bytes": size,
            "payload_digest": payload_digest(payload) if response else said["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": page_of(said.get("WARC-Refers-To")), "payload": payload if response else None}


def records_in(path: str) -> Iterator[bytes]:
    """The records of one archive, each fetched from its place in the archive."""
    store, place = FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        def read(at: int, size: int) -> bytes:
            return file.read_at(size, at)

        found = {member.name: member for member in members(read, file.size())}
        index = read(content_place(read, found[INDEX]), found[INDEX].size).decode().splitlines()
        start = content_place(read, found[RECORDS])
        fields = (json.loads(line.split(" ", 2)[2]) for line in index)
        for at, size in sorted((f["offset"], f["length"]) for f in fields):
            yield zlib.decompress(read(start + at, size), GZIP)


def read_archives(found: DataFrame, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives in ``found`` (path).

    Returns page_id, url, record_type, payload_bytes and payload_digest (both of the
    full payload, also for revisits), refers_to (the page whose record holds it) and
    payload, null for revisits and if ``payloads`` is false.
    """
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            for raw in records_in(path):
                row = _parsed(raw)
                rows.append(row if payloads else row | {"payload": None})
                held += 1000 + payloads * len(raw)
                if held > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.select("path").repartition(parts).mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
              "payload binary")
