"""Writing pages as WARC archives, and reading archives that are partly damaged.

Archives hold one gzip member per record.  The reader checks everything it
can: the member's checksum, the version line, the headers, the length and the
block digest.  Where a check fails it searches for the next byte at which a
valid member or version line begins, goes on from there, and reports the bytes
in between as a gap.  One damaged record thus costs that record alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.session import work_path
from loanstar.sources.sinks import publish_table

#: Shorter payloads are always stored; a reference to another record would save nothing.
MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 20_000
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WINDOW = 1 << 20
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")

RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_bytes long, payload_digest string, payload binary, problem string"
)


def open_folder(path: str):
    """A file system and the path in it, for local paths and URIs."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


# --- writing -----------------------------------------------------------------

def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """pages with payload_digest (hex SHA-256) and refers_to.

    Of the pages with equal payloads of at least min_bytes, the one with the
    smallest id is stored; refers_to is its id on all the others, and null
    elsewhere.  Copies are counted before the join, so only payloads that do
    repeat take part in it.
    """
    digested = pages.withColumn("payload_digest", F.sha2(F.col(payload_col), 256))
    copies = digested.where(F.octet_length(payload_col) >= min_bytes).groupBy("payload_digest").agg(
        F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_copies")
    )
    joined = digested.join(copies.where("_copies > 1"), "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("_first").eqNullSafe(F.col(id_col)), F.col("_first"))).drop("_first", "_copies")


def format_record(record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record; with refers_to, a revisit record that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", "", uri),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": IDENTICAL_PAYLOAD}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write records (record_id, uri, payload, refers_to) as archives below folder; returns (archive, records).

    Tasks write in parallel, each archive under a temporary name first, so a
    task that is lost leaves no half archive; its repetition adds whole ones
    of its own.  Only the archives in the result belong to the table.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = open_folder(folder)
        files.create_dir(base, recursive=True)
        out, name, written = None, "", 0

        def close() -> pd.DataFrame:
            out.close()
            files.move(f"{base}/{name}.partial", f"{base}/{name}")
            return pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [written]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name, written = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{base}/{name}.partial", compression=None)
                packer = zlib.compressobj(wbits=31)
                record = format_record(row.record_id, row.uri or "", date, row.payload or b"", row.refers_to)
                out.write(packer.compress(record) + packer.flush())
                written += 1
                if written == RECORDS_PER_ARCHIVE:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    rows = records.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    # The list of archives is written down: a second evaluation would write them again.
    return publish_table(rows.mapInPandas(write, "archive string, records long"), f"{folder}-list")


# --- reading -----------------------------------------------------------------

class _Bytes:
    """Bytes of a file by position, read in large windows."""

    def __init__(self, file):
        self.file, self.size, self.start, self.window = file, file.size(), 0, b""

    def at(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        if start < self.start or end > self.start + len(self.window):
            self.file.seek(start)
            self.start, self.window = start, self.file.read(max(end - start, min(_WINDOW, self.size - start)))
        return self.window[start - self.start : end - self.start]


def _parse(record: bytes) -> dict | str:
    """The fields of one record, or what is wrong with it."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not _VERSION.match(record) or not found:
        return "no version line or headers"
    headers = {}
    for line in head.split(b"\r\n")[1:]:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            return "malformed header"
        headers[name.strip().lower()] = value.strip()
    size = headers.get("content-length", "")
    if not size.isdecimal() or len(rest) != int(size) + 4 or not rest.endswith(b"\r\n\r\n"):
        return "wrong length"
    block = rest[:-4]
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != base64.b32encode(hashlib.sha1(block).digest()).decode():
        return "wrong block digest"
    payload, declared = block, None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        lengths = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        declared = int(lengths[1]) if lengths else None
    kind = headers.get("warc-type", "")
    revisit = kind == "revisit"
    stated = headers.get("warc-payload-digest", "")
    return {
        "record_type": kind, "record_id": headers.get("warc-record-id", "").strip("<>"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None, "target_uri": headers.get("warc-target-uri"),
        "payload_bytes": declared if revisit else len(payload),
        "payload_digest": stated.removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def _read_member(data: _Bytes, start: int) -> tuple[bytes, int] | str:
    """The content of the gzip member at start and its end; zlib checks the checksum and length."""
    unpack, parts, at = zlib.decompressobj(wbits=31), [], start
    try:
        while not unpack.eof:
            piece = data.at(at, 1 << 16)
            if not piece:
                return "member cut off"
            parts.append(unpack.decompress(piece))
            at += len(piece)
    except zlib.error:
        return "damaged member"
    return b"".join(parts), at - len(unpack.unused_data)


def _read_plain(data: _Bytes, start: int) -> tuple[bytes, int] | str:
    """The uncompressed record at start and its end, by its stated length."""
    size = 1 << 12
    while (end := (head := data.at(start, size)).find(b"\r\n\r\n")) < 0:
        if start + size >= data.size or size > 1 << 20:
            return "no version line or headers"
        size *= 4
    length = re.search(rb"(?im)^content-length:\s*(\d{1,18})\s*$", head[:end])
    if not length or start + end + 8 + int(length[1]) > data.size:
        return "wrong length"
    whole = end + 8 + int(length[1])
    return data.at(start, whole), start + whole


def _record_at(data: _Bytes, start: int) -> tuple[dict, int] | str:
    read = _read_member(data, start) if data.at(start, 3) == _MEMBER else _read_plain(data, start)
    if isinstance(read, str):
        return read
    fields = _parse(read[0])
    return fields if isinstance(fields, str) else (fields, read[1])


def _next_start(data: _Bytes, start: int) -> int:
    """The first position from start on at which a member or version line might begin, or the end of the file."""
    while start < data.size:
        part = data.at(start, 1 << 16)
        version = _VERSION.search(part)
        found = [p for p in (part.find(_MEMBER), version.start() if version else -1) if p >= 0]
        if found:
            return start + min(found)
        start += max(1, len(part) - 9)  # a version line of ten bytes may lie across the border
        if len(part) < 10:
            break
    return data.size


def salvage(file) -> Iterator[dict]:
    """All valid records of an archive in order, and each gap between them with the first problem found in it.

    file needs size(), seek() and read().  A gap has record_type `gap`.  One
    record is held in memory at a time.
    """
    data = _Bytes(file)
    at = good = 0
    problem = None
    while at < data.size:
        result = _record_at(data, at)
        if isinstance(result, str):
            problem = problem or result
            at = _next_start(data, at + 1)
            continue
        if at > good:
            yield {"offset": good, "length": at - good, "record_type": "gap", "problem": problem}
        fields, end = result
        yield fields | {"offset": at, "length": end - at}
        at, good, problem = end, end, None
    if data.size > good:
        yield {"offset": good, "length": data.size - good, "record_type": "gap", "problem": problem}


def read_archives(archives: DataFrame) -> DataFrame:
    """All records and gaps of the archives named in column archive; columns as in RECORD_SCHEMA.

    Digests and sizes are of the whole payload, for revisits as stated in
    their headers.  A gap has record_type `gap`, its place and its problem;
    other columns are null.  Archives are read in parallel, each by one task.
    An empty or null archive name gives an error, an empty file no rows.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORD_SCHEMA.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                files, path = open_folder(archive)
                rows, held = [], 0
                with files.open_input_file(path) as file:
                    for record in salvage(file):
                        rows.append({"archive": archive} | record)
                        held += len(record.get("payload") or b"")
                        if held > 8 << 20 or len(rows) == 5_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("archive").repartition(archives.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, RECORD_SCHEMA)


def log_gaps(records: DataFrame, path: str) -> DataFrame:
    """Write the gaps among records to a table (archive, offset, length, problem) and return it."""
    return publish_table(records.where("record_type = 'gap'").select("archive", "offset", "length", "problem"), path)


def archive_pages(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page into new archives in the shared folder and return their list (archive, records).

    The payload is the page's html in UTF-8.  Null html counts as empty, null
    addresses as an empty address; repeated rows and ids are written as often
    as they come.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    marked = mark_revisits(pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), payload.alias("payload")), "id", "payload")
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    named = marked.select(F.coalesce(name("id"), F.lit("urn:page:")).alias("record_id"), "uri", "payload", name("refers_to").alias("refers_to"))
    return write_archives(named, work_path(spark, "warc"))
