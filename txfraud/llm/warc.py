"""WARC archives written from and read into tables, payload by chunks.

Reading gives a chunked record table: a payload of any size is a series of
rows (record, chunk number, bytes), each with the size and SHA-1 of the payload
up to that row.  Neither side holds more of a payload than one chunk besides
the row that it came from.  A task writes one archive of one gzip member a
record; the table of written archives names those of successful attempts only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfraud.llm.scratch import written
from txfraud.llm.text import utf8

CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 1000

CHUNKS_SCHEMA = (
    "record_id string, uri string, record_type string, refers_to string, chunk_no int, "
    "n_bytes long, sha1 string, last boolean, data binary"
)
_ARROW_CHUNKS = pa.schema(
    [(n, pa.string()) for n in ("record_id", "uri", "record_type", "refers_to")]
    + [("chunk_no", pa.int32()), ("n_bytes", pa.int64()), ("sha1", pa.string()), ("last", pa.bool_()), ("data", pa.binary())]
)


def with_revisits(pages: DataFrame, key: str = "page_id", payload: str = "html",
                  min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the largest key among rows of equal payload, null where that is the row's own.

    Payloads under ``min_bytes`` always stand for themselves.  Rows that repeat
    the largest key all stand for themselves; a row without a key refers to the
    largest key there is.
    """
    content = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.withColumn("_sha1", F.sha1(content))
    groups = (
        rows.where(F.octet_length(content) >= min_bytes)
        .groupBy("_sha1")
        .agg(F.max(key).alias("_largest"), F.count("*").alias("_n"))
        .where("_n > 1")
    )
    other = F.coalesce(F.col(key) != F.col("_largest"), F.lit(True))
    return rows.join(groups, "_sha1", "left").withColumn("refers_to", F.when(other, F.col("_largest"))).drop(
        "_sha1", "_largest", "_n"
    )


def _line(value: str | None) -> str:
    """A header value on one line."""
    return " ".join((value or "").split())


def _headers(record_id: str, uri: str, refers_to: str | None, size: int, sha1: bytes) -> tuple[bytes, bytes]:
    """WARC header and HTTP header of a record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {uri}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:record:{refers_to}>",
        ]
    return "\r\n".join([*lines, "", ""]).encode(), http


def write_archives(records: DataFrame, folder: str, key: str = "page_id", uri: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write a record per row of ``records`` to ``folder`` and return the archives (path, n_records).

    Rows with ``refers_to`` become revisit records without a payload.  The
    payload's date is not known and written as the epoch.  ``folder`` is a path
    or URI that Arrow can open on every executor.  An attempt that fails leaves
    a file that no row of the result names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                ids, uris, targets = (batch.column(c).to_pylist() for c in ("key", "uri", "refers_to"))
                for record_id, target, refers_to, value in zip(ids, uris, targets, utf8(batch.column("payload"))):
                    content = memoryview(value.as_buffer())
                    pieces = [content[i : i + CHUNK_BYTES] for i in range(0, len(content), CHUNK_BYTES)]
                    digest = hashlib.sha1()
                    for piece in pieces:
                        digest.update(piece)
                    header, http = _headers(_line(record_id), _line(target), refers_to, len(content), digest.digest())
                    member = zlib.compressobj(4, zlib.DEFLATED, 31)
                    for piece in (header, http, *(pieces if refers_to is None else ()), b"\r\n\r\n"):
                        out.write(member.compress(piece))
                    out.write(member.flush())
                    n += 1
        # Arrow's own path lacks the scheme, without which readers would look on their local disk.
        yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "n_records": pa.array([n], pa.int64())})

    rows = records.select(
        F.col(key).cast("string").alias("key"),
        F.col(uri).cast("string").alias("uri"),
        F.col("refers_to").cast("string").alias("refers_to"),
        F.col(payload).alias("payload"),
    )
    return written(rows.mapInArrow(write, "path string, n_records long"), "archives")


def _read_header(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """Fields of the next header by lower-case name, its first line under ''; None at the end."""
    first = stream.readline()
    while first == b"\r\n":
        first = stream.readline()
    if not first:
        return None
    fields = {"": first.decode().strip()}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _record_name(value: str | None) -> str | None:
    return None if value is None else value.removeprefix("<urn:record:").removesuffix(">") or None


def _chunks(stream: io.BufferedIOBase, with_data: bool) -> Iterator[tuple]:
    """Rows of the chunked record table for one archive."""
    while (warc := _read_header(stream)) is not None:
        kind = warc["warc-type"]
        http = _read_header(stream)
        left = int(http["content-length"])
        record = (_record_name(warc["warc-record-id"]), warc["warc-target-uri"], kind, _record_name(warc.get("warc-refers-to")))
        if kind == "revisit":
            stated = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield (*record, 0, left, stated, True, None)
            continue
        digest, size, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise EOFError(f"record {record[0]} ends {left} bytes early")
            digest.update(data)
            size, left = size + len(data), left - len(data)
            yield (*record, number, size, digest.hexdigest(), left == 0, data if with_data else None)
            number += 1
            if not left:
                break


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunked record table of ``archives``, a table with a column ``path``.

    ``n_bytes`` and ``sha1`` cover the payload up to the row, so the row marked
    ``last`` has those of the whole payload.  An empty payload is one empty
    chunk.  A revisit is one row without data, with the size and digest that it
    states.  ``with_data=False`` leaves the bytes out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in _chunks(io.BufferedReader(stream, 1 << 16), with_data):
                        rows.append(row)
                        held += 200 + len(row[-1] or b"")
                        if held >= 4 * CHUNK_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_CHUNKS)], schema=_ARROW_CHUNKS
        )

    files = max(archives.count(), 1)
    return archives.select("path").repartitionByRange(files, "path").mapInArrow(read, CHUNKS_SCHEMA)
