"""Web archives in the WARC format, written with an index and read back through it.

Every task writes archives of gzip members, one per record, into a shared
folder and returns one index row per record (file, offset, length, URL,
digest).  The index is stored as a table, so it names only archives of tasks
that succeeded.  Reading starts from selected index rows: they are sorted by
place, and neighbouring byte ranges are fetched together.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.texts import read_table, shuffle_width, whole
from regimewatch.session import work_dir

#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 0
#: Bytes of an archive before the next is begun; of one read; between ranges that are read together.
ARCHIVE_BYTES, READ_BYTES, GAP_BYTES = 1 << 28, 1 << 23, 1 << 16
#: Archived bytes that one task reads back, on average.
TASK_BYTES = 1 << 26
INDEX = ("file string, offset long, length long, url string, payload_digest string, record_type string, "
         "page_id long, refers_to long")
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _page(identifier: str | None) -> int | None:
    kind, _, number = (identifier or "").strip("<>").rpartition(":")
    return int(number) if kind == "urn:page" else None


def record_bytes(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, whose length is the full payload's, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:{f'page:{page_id}' if page_id is not None else uuid.uuid4().urn[4:]}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='!#$&()*+,/:;=?@[]~')}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of RECORD from one WARC record; a response whose digest is wrong is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": None if url is None else unquote(url), "record_type": kind,
            "refers_to": _page(fields.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if kind == "response" else None}


def _store(folder: str):
    """The file system of a URI or path, and the path within it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def with_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with an equal payload, or null for that page and for small payloads.

    Only ids and digests are grouped and joined by digest; the pages
    themselves move by page_id, which is even.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", whole("html").alias("html"))
    keys = rows.where(F.octet_length("html") >= least).where("page_id is not null").select(
        "page_id", F.unhex(F.sha1("html")).alias("digest"))
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    links = keys.join(firsts, "digest").where("page_id != refers_to").groupBy("page_id").agg(F.min("refers_to").alias("refers_to"))
    return rows.join(links, "page_id", "left")


def write_archives(pages: DataFrame, folder: str, least: int = REVISIT_BYTES) -> DataFrame:
    """Archive every row of (page_id, url, html) under ``folder`` and return the stored index.

    The payload is the html in UTF-8, empty for null.  Payloads of at least
    ``least`` bytes are stored once; later pages with the same one become
    revisits.  Pages without an id, and rows that repeat an id with the same
    payload, are responses of their own.  No pages give an empty index.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _store(f"{folder}/archives")
        files.create_dir(root)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                payload = row["html"].encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                data = zlib.compress(record_bytes(row["page_id"], row["url"], payload, digest, row["refers_to"], date), 3, 31)
                out.write(data)
                index.append({"file": name, "offset": offset, "length": len(data), "url": row["url"], "payload_digest": digest,
                              "record_type": "response" if row["refers_to"] is None else "revisit",
                              "page_id": row["page_id"], "refers_to": row["refers_to"]})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(index, schema=index_schema)
        if out:
            out.close()

    index_schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in INDEX.split(", "))])
    with_revisits(pages, least).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that the selected index rows name, from the archives under ``folder``.

    Rows are dealt by stretches of an archive and sorted by place.  Ranges
    with small gaps between them are fetched in one read.  The number of tasks
    follows from the bytes to read, since the index rows alone are tiny.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _store(f"{folder}/archives")
        name, source = None, None
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            at = 0
            while at < len(rows):
                file, first, size = rows[at]
                end, stop = first + size, at + 1
                while (stop < len(rows) and rows[stop][0] == file and rows[stop][1] - end <= GAP_BYTES
                       and rows[stop][1] + rows[stop][2] - first <= READ_BYTES):
                    end, stop = max(end, rows[stop][1] + rows[stop][2]), stop + 1
                if file != name:
                    name, source = file, files.open_input_file(f"{root}/{file}")
                data = source.read_at(end - first, first)
                found = [parse_record(zlib.decompress(data[o - first:o - first + n], 31)) for _, o, n in rows[at:stop]]
                yield pa.RecordBatch.from_pylist(found, schema=record_schema)
                at = stop

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    record_schema = pa.schema([(n, kinds[t]) for n, t in (c.split() for c in RECORD.split(", "))])
    places = selected.select("file", "offset", "length", F.floor(F.col("offset") / READ_BYTES).alias("stretch"))
    total = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(shuffle_width(selected.sparkSession), total // TASK_BYTES + 1)
    return (places.repartition(tasks, "file", "stretch").sortWithinPartitions("file", "offset")
            .select("file", "offset", "length").mapInArrow(fetch, RECORD))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read every record back through the index."""
    folder = work_dir(spark, "warc")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
