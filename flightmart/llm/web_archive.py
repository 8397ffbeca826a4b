"""Web pages as WARC records in ZIP packages, written and read in parallel.

A package holds two stored members: the WARC file, each of its records
compressed on its own, and an index with a line per record. Since members are
stored as they are, a record is read from its place in the package; nothing is
unpacked. Pages whose payload another page has too are written as revisits of
the first one.

Files are opened through Arrow's file systems, so packages can lie wherever
the shared folder does.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import time
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart import storage
from flightmart.llm import zip_members
from flightmart.llm.tables import stored

WARC, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 256 << 20
RUN_BYTES = 4 << 20
TASK_RUNS = 4
PAGE = "urn:x-page:"
UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str | None, payload: bytes, first: str | None, written: str) -> bytes:
    """One WARC record; with ``first`` a revisit of that page, without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{page}>",
        "WARC-Date": written,
        "WARC-Target-URI": url and "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Refers-To": first and f"<{PAGE}{first}>",
        "WARC-Profile": first and UNCHANGED,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in head.items() if value is not None and value != ""]
    return ("\r\n".join(["WARC/1.1", *lines]) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers, payload length and payload of a record. A payload that doesn't match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and f"sha1:{digest(payload)}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return fields, length, payload


def write_packages(pages: DataFrame, least_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html; others are ignored) to packages and return their paths.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is written in full. A null html is an empty
    payload. Each task writes packages of its own; only those of tasks that
    finished are listed, so a task that ran twice leaves no double records.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha"))
    repeated = stored(
        pages.where(F.octet_length("html") >= least_bytes).groupBy("sha")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    first = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    folder = storage.new_run_dir(pages.sparkSession, "packages")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        now = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        rows = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns, strict=True))
        row = next(rows, None)
        while row is not None:
            name, lines, at = f"{uuid.uuid4().hex}.zip", [], 0
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(WARC, "w", force_zip64=True) as warc:
                    while row is not None and at < package_bytes:
                        page, url, payload, original = row
                        data = gzip.compress(record(
                            "" if page is None else str(page), url, payload.encode(),
                            None if original is None else str(original), now), 1, mtime=0)
                        warc.write(data)
                        lines.append(json.dumps({"offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(lines))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(lines)])], ["path", "n_records"])

    rows = pages.join(repeated, "sha", "left").select("page_id", "url", "html", first.alias("first"))
    return stored(rows.mapInArrow(written, "path string, n_records bigint"), "package-list")


def _runs(path: str) -> Iterator[tuple[int, list[int]]]:
    """Neighbouring records of a package: where they start, and their lengths."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        found = zip_members.members(file, file.size())
        start = found[WARC].start(file)
        file.seek(found[INDEX].start(file))
        index = file.read(found[INDEX].size).decode().splitlines()
    places = sorted((x["offset"], x["length"]) for x in map(json.loads, index))
    first, lengths = 0, []
    for offset, length in places:
        if lengths and (offset != first + sum(lengths) or offset + length - first > RUN_BYTES):
            yield start + first, lengths
            lengths = []
        if not lengths:
            first = offset
        lengths.append(length)
    if lengths:
        yield start + first, lengths


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages at ``path``, each run of neighbours with one range read.

    Returns page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload (null for revisits, which have none).
    """

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                starts, lengths = zip(*runs) if (runs := list(_runs(path))) else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.list_(pa.int64()))], ["path", "start", "lengths"])

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    file.seek(start)
                    data, at, rows = file.read(sum(lengths)), 0, []
                for length in lengths:
                    fields, size, payload = parse(zlib.decompress(data[at : at + length], 31))
                    at += length
                    full = fields["WARC-Type"] == "response"
                    rows.append({
                        "page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                        "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
                        "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "payload": payload if full else None,
                    })
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    # A run is a short row but much to read, so tasks are dealt by the number of runs and not by the size of rows.
    runs = stored(packages.select("path").repartition(max(1, packages.count()), "path")
                  .mapInArrow(located, "path string, start bigint, lengths array<bigint>"), "package-runs")
    return (
        runs.repartition(-(-runs.count() // TASK_RUNS) or 1, "path", "start")
        .mapInArrow(fetched, "page_id bigint, url string, record_type string, refers_to bigint, "
                             "payload_bytes bigint, payload_digest string, payload binary")
    )


RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None
