"""Write web pages to WARC archives, index them, and read records back by byte ranges.

Archives are plain files of whole records.  The index comes first in every later use: one row
for each record with its file, offset, length, URL and digest.  Records are chosen on the index
alone; the ranges of the chosen ones are sorted, neighbours are joined, and each joined range is
one read.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slarisk.llm.arrays import slices
from slarisk.llm.storage import new_folder, saved

RECORDS_PER_FILE = 20_000
#: Ranges no farther apart are read together, up to READ_BYTES at once.
GAP_BYTES = 1 << 16
READ_BYTES = 8 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "file string, offset long, length long, page_id long, url string, digest string, payload_bytes long, record_type string, refers_to long"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """A record up to its closing blank lines; ``written`` is its date."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {written}", f"WARC-Payload-Digest: sha1:{digest(payload)}", f"Payload-Length: {len(payload)}"]
    head.append(f"WARC-Record-ID: <urn:uuid:{uuid4()}>" if page_id is None else f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))).replace('%', ''))}")
    block = HTTP_HEAD + payload
    if refers_to is not None:
        block = HTTP_HEAD
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block


def write_archives(pages: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to new archives in ``folder``.

    The payload is the html in UTF-8 (null: empty).  Of equal payloads the one with the largest id
    is a response, the others are revisits that refer to it.  Repeated rows each give a record.  A
    row without an id is a response of its own.  Ids must be whole numbers.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    told = saved(pages.where("page_id is not null").select("page_id", F.sha1("html").alias("sha"), F.octet_length("html").alias("n")), "page-digests")
    groups = told.groupBy("sha", "n").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = told.join(saved(groups.drop("least"), "page-groups"), ["sha", "n"]).where("page_id < refers_to")
    revisits = saved(revisits.select("page_id", "refers_to").distinct(), "revisits")

    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                rows = batch.slice(part.first_row, len(part)).to_pydict()
                texts = (_record(i, u, h.encode(), r, now).decode() for i, u, h, r in zip(rows["page_id"], rows["url"], rows["html"], rows["refers_to"]))
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["record"])

    records = pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to").mapInArrow(write, "record string")
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(folder)


def _open(path: str) -> pa.NativeFile:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem().open_input_file(unquote(urlsplit(path).path))
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``, from the records' heads alone."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, kinds = [], [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                with _open(path) as archive:
                    offset, size, start, held = 0, archive.size(), 0, b""
                    while offset < size:
                        end = held.find(b"\r\n\r\n", offset - start) if offset - start < len(held) else -1
                        if end < 0:
                            wanted = 1 << 20 if start != offset or not held else 2 * len(held)
                            start, held = offset, archive.read_at(wanted, offset)
                            if len(held) < wanted and b"\r\n\r\n" not in held:
                                raise ValueError(f"{path}: no record at {offset}")
                            continue
                        head = dict(line.split(": ", 1) for line in held[offset - start : end].decode().split("\r\n")[1:])
                        length = end + 4 - (offset - start) + int(head["Content-Length"])
                        number = lambda name: int(head[name][10:-1]) if head.get(name, "").startswith("<urn:page:") else None
                        url = unquote(head["WARC-Target-URI"]) if "WARC-Target-URI" in head else None
                        rows.append((path, offset, length, number("WARC-Record-ID"), url, head["WARC-Payload-Digest"][5:], int(head["Payload-Length"]), head["WARC-Type"], number("WARC-Refers-To")))
                        offset += length + 4
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.split()[0] for f in INDEX.split(", ")])
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.split()[0] for f in INDEX.split(", ")])

    files = spark.read.format("binaryFile").load(folder).select("path").where("path like '%.txt'")
    return files.repartition("path").mapInArrow(scan, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """The chosen rows of an index with ``payload``: null for revisits, which hold none.

    Fails if a payload doesn't have the digest that the index names.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, path = None, None
        for batch in batches:
            files, offsets, lengths, digests, types = (batch.column(i).to_pylist() for i in (0, 1, 2, 5, 7))
            row = 0
            while row < len(files):
                stop, end = row + 1, offsets[row] + lengths[row]
                while stop < len(files) and files[stop] == files[row] and offsets[stop] - end <= GAP_BYTES and offsets[stop] + lengths[stop] - offsets[row] <= READ_BYTES:
                    end, stop = offsets[stop] + lengths[stop], stop + 1
                if files[row] != path:
                    if archive:
                        archive.close()
                    archive, path = _open(files[row]), files[row]
                held, payloads = archive.read_at(end - offsets[row], offsets[row]), []
                for i in range(row, stop):
                    record = held[offsets[i] - offsets[row] : offsets[i] - offsets[row] + lengths[i]]
                    payload = record.split(b"\r\n\r\n", 2)[2] if types[i] == "response" else None
                    if payload is not None and digest(payload) != digests[i]:
                        raise ValueError(f"{path}: the record at {offsets[i]} has another digest than its index")
                    payloads.append(payload)
                columns = batch.slice(row, stop - row).columns
                yield pa.RecordBatch.from_arrays([*columns, pa.array(payloads, pa.binary())], names=[*batch.schema.names, "payload"])
                row = stop
        if archive:
            archive.close()

    names = [f.split()[0] for f in INDEX.split(", ")]
    return index.select(*names).repartition("file").sortWithinPartitions("file", "offset").mapInArrow(read, INDEX + ", payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in a new shared folder, index these and read every record back."""
    folder = new_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_records(saved(index_archives(pages.sparkSession, folder), "archive-index"))
