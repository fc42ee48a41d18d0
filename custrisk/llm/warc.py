"""WARC archives from and to a chunked record table.

A payload travels as rows of (record, chunk number, bytes), so neither the writer
nor the reader holds more than one chunk of a record. The digest is carried from
chunk to chunk. Archives lie in a shared folder, one gzip member for each record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrisk.sources import storage

CHUNK_BYTES = 1 << 20
END = b"\r\n\r\n"
DIGESTS = "page_id long, payload_key long, payload_bytes long, payload_digest string"
ARCHIVES = "path string, records long"
CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "chunk int, is_last boolean, data binary, running_digest string"
)


def _base32(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _open(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (pyarrow.fs.LocalFileSystem(), uri)


def chunk_rows(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Replace the binary column ``payload`` by rows of ``chunk`` (from 0), ``is_last`` and ``data``; an empty payload has one empty chunk."""
    count = F.greatest(F.ceil(F.octet_length("payload") / chunk_bytes), F.lit(1)).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.struct(i.alias("chunk"), (i == count - 1).alias("is_last"), F.substring("payload", i * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data")),
    )
    others = [c for c in records.columns if c != "payload"]
    return records.select(*others, F.inline(pieces))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha1, size = hashlib.sha1(), 0
    for batch in batches:
        done = []
        for page, key, chunk, last, data in zip(*(batch.column(c) for c in ("page_id", "payload_key", "chunk", "is_last", "data"))):
            if chunk.as_py() == 0:
                sha1, size = hashlib.sha1(), 0
            sha1.update(data.as_buffer())
            size += len(data.as_buffer())
            if last.as_py():
                done.append((page.as_py(), key.as_py(), size, _base32(sha1)))
        names = ("page_id", "payload_key", "payload_bytes", "payload_digest")
        yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], schema=pa.schema([("page_id", pa.int64()), ("payload_key", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))


def _headers(row: dict) -> bytes:
    """The record's header and, for a response, the HTTP header that stands before its payload."""
    name = "".join(c for c in row["url"] or "" if c > " ") or f"urn:page:{row['page_id']}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Target-URI: {name}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        f"X-Payload-Length: {row['payload_bytes']}",
        "Content-Type: application/http; msgtype=response",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Content-Length: 0"]
    else:
        lines += [f"Content-Length: {len(http) + row['payload_bytes']}"]
    return "\r\n".join(lines).encode() + END + (b"" if revisit else http)


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open(folder)
        path, count, out, packer = f"{uuid.uuid4().hex}.warc.gz", 0, None, None
        for batch in batches:
            data = batch.column("data")
            for i, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
                out = out or fs.open_output_stream(f"{base}/{path}", compression=None)
                if row["chunk"] == 0:
                    packer = zlib.compressobj(1, wbits=31)
                    out.write(packer.compress(_headers(row)))
                    count += 1
                if row["record_type"] == "response":
                    out.write(packer.compress(data[i].as_buffer()))
                if row["is_last"]:
                    out.write(packer.compress(END) + packer.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{path}", "records": count}])

    return write


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one WARC record for each page into new archives in ``folder``; return their paths and record counts.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest page_id is a response and the others are revisits of it. NULL html
    is an empty payload; a NULL url is replaced by the record's name; a row without
    page_id is always a response, and so is each repetition of the first row.
    A task that runs twice leaves a file that the returned list doesn't name.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", F.col("url"), payload.alias("payload"), F.xxhash64(payload).alias("payload_key"))
    digests = storage.cut_lineage(chunk_rows(records.drop("url")).mapInArrow(_digests, DIGESTS))
    same = ["payload_digest", "payload_bytes"]
    firsts = digests.groupBy(*same).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = (F.col("first") < F.col("page_id")) & (F.col("payload_bytes") >= min_revisit_bytes)
    kinds = (
        digests.dropDuplicates(["page_id", "payload_key"])
        .join(firsts, same, "left")
        .select(
            F.col("page_id").alias("id"), F.col("payload_key").alias("key"), *same,
            F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first")).alias("refers_to"),
        )
    )
    known = records.join(kinds, records["page_id"].eqNullSafe(kinds["id"]) & (F.col("payload_key") == F.col("key"))).drop("id", "key", "payload_key")
    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)
    return storage.cut_lineage(chunk_rows(known).mapInArrow(_writer(folder), ARCHIVES))


def _blocks(stream, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The content of consecutive gzip members, a bounded block at a time."""
    unzip, raw = zlib.decompressobj(31), b""
    while raw := raw or stream.read(size):
        block = unzip.decompress(raw, size)
        raw = unzip.unconsumed_tail
        if unzip.eof:
            raw, unzip = unzip.unused_data, zlib.decompressobj(31)
        if block:
            yield block


def read_records(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[dict, int, bool, bytes]]:
    """(header, chunk number, whether it is the last, bytes) of each record in an archive."""
    blocks, rest = _blocks(stream), b""

    def until(mark: bytes) -> bytes | None:
        nonlocal rest
        while mark not in rest:
            if not (block := next(blocks, b"")):
                return None
            rest += block
        found, _, rest = rest.partition(mark)
        return found

    while (head := until(END)) is not None:
        header = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        left, chunk = int(header["Content-Length"]), 0
        if left:
            left -= len(until(END)) + len(END)
        while True:
            while len(rest) < min(left, chunk_bytes):
                if not (block := next(blocks, b"")):
                    raise ValueError(f"{header['WARC-Record-ID']} ends early")
                rest += block
            data, rest = rest[: min(left, chunk_bytes)], rest[min(left, chunk_bytes) :]
            left -= len(data)
            yield header, chunk, not left, data
            chunk += 1
            if not left:
                break
        until(END)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = lambda x: None if x in (None, "<urn:page:None>") else int(x[1:-1].rpartition(":")[2])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            fs, file = _open(path)
            rows, held, sha1 = [], 0, hashlib.sha1()
            with fs.open_input_stream(file, compression=None) as stream:
                for header, chunk, last, data in read_records(stream):
                    sha1 = sha1 if chunk else hashlib.sha1()
                    sha1.update(data)
                    digest, kind = header["WARC-Payload-Digest"].removeprefix("sha1:"), header["WARC-Type"]
                    if last and kind == "response" and _base32(sha1) != digest:
                        raise ValueError(f"{header['WARC-Record-ID']} in {path} doesn't match its digest")
                    rows.append({
                        "page_id": name(header["WARC-Record-ID"]), "url": header["WARC-Target-URI"], "record_type": kind, "refers_to": name(header.get("WARC-Refers-To")),
                        "payload_bytes": int(header["X-Payload-Length"]), "payload_digest": digest, "chunk": chunk, "is_last": last, "data": data, "running_digest": _base32(sha1),
                    })
                    held += len(data)
                    if held > 4 * CHUNK_BYTES or len(rows) >= 2000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_CHUNK_SCHEMA)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_CHUNK_SCHEMA)


_CHUNK_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("chunk", pa.int32()), ("is_last", pa.bool_()), ("data", pa.binary()), ("running_digest", pa.string()),
])


def read_archives(archives: DataFrame) -> DataFrame:
    """Read archives back as a chunked record table; a response whose payload doesn't match its digest stops the job.

    ``running_digest`` covers the record up to and with this chunk. A revisit has
    one empty chunk; its length and digest are those of the payload that it repeats.
    """
    paths = storage.cut_lineage(archives.select("path"))
    # A given number of partitions stays as it is; others are merged, as a list of paths is small.
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(_reader, CHUNKS)
