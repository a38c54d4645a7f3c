"""Web archives: WARC records in Zstandard frames, one frame a record.

An archive starts with a skippable frame that holds the dictionary for its other frames.
Records with equal payloads are stored once: one is a response, the others revisit it.
Archives are written by Spark tasks into the shared folder; the list of archives holds
those of the tasks that succeeded, so that a lost or repeated task leaves no trace.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.common import with_group_value, written
from postlane.session import run_dir

#: Magic number of the skippable frame that carries an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
#: Bytes of an archive's first records that its dictionary is made from, and after which it is closed.
SAMPLE_BYTES = 1 << 21
ARCHIVE_BYTES = 1 << 27
READ_BYTES = 1 << 20
#: Payload bytes that a task gathers before it passes rows on.
BATCH_BYTES = 1 << 24
#: Payloads of fewer bytes are stored each time.
LEAST_REVISIT_BYTES = 0
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers of the response and leaves out its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>",
        "WARC-Date": date, "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": PROFILE if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def headers(lines: list[str]) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with white space continues the one before."""
    fields, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parse_record(data: bytes) -> dict:
    """The fields of a record of any type; raises ValueError when a header, a length or the digest doesn't fit.

    The payload is what follows the HTTP headers, or the whole block where there are none
    (warcinfo, metadata).  Its length is checked where the HTTP headers state it and the
    record isn't marked as truncated; its digest where it is a SHA-1 of an untruncated payload
    without transfer encoding.  A missing digest is worked out.  A revisit has no payload, and
    a length only if its headers state one.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = headers(lines)
    if not version.startswith("WARC/1.") or not {"warc-type", "warc-record-id", "warc-date",
                                                 "content-length"} <= fields.keys():
        raise ValueError(f"not a WARC record: {head[:200]!r}")
    name, kind = fields["warc-record-id"], fields["warc-type"].lower()
    if fields["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{name}: Content-Length doesn't match the record")
    http, payload = {}, rest[:-4]
    if fields.get("content-type", "").lower().startswith("application/http"):
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = headers(top.decode("latin-1").split("\r\n")[1:])
    stated = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
    digest = fields.get("warc-payload-digest", "")
    if digest.lower().startswith("sha1:"):
        digest = digest[5:].upper()
    if kind != "revisit":
        whole = "warc-truncated" not in fields and "transfer-encoding" not in http
        own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if whole and (stated not in (None, len(payload)) or ":" not in digest and digest not in ("", own)):
            raise ValueError(f"{name}: the payload doesn't match its length or digest")
        stated, digest = len(payload), digest or own
    page = lambda field: int(fields[field][10:-1]) if fields.get(field, "").startswith("<urn:page:") else None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": page("warc-refers-to"), "payload_digest": digest or None, "payload_bytes": stated,
            "payload": payload if kind != "revisit" else None}


def write_archive(records: Iterable[bytes], out: BinaryIO, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Writes records until `archive_bytes` are reached; gives their number.

    An iterator of records can be read on from there, for the next archive.  The dictionary is
    made from the first records.  Too few or too uniform ones give none, and the archive then
    starts with its first record.
    """
    first, size, count = [], 0, 0
    records = iter(records)
    for data in records:
        first.append(data)
        size += len(data)
        if size >= min(SAMPLE_BYTES, archive_bytes):
            break
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, [x[:SAMPLE_BYTES] for x in first])
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes())
    except zstandard.ZstdError:
        words = None
    packer = zstandard.ZstdCompressor(level=3, dict_data=words)
    while True:
        for data in first:
            out.write(packer.compress(data))
        count += len(first)
        if size >= archive_bytes or not (first := [x for x in [next(records, None)] if x is not None]):
            return count
        size += len(first[0])


def read_archive(file: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one at a time; raises ValueError when the last frame is cut short.

    The dictionary may itself be a Zstandard frame.  Frames without content are passed over.
    """
    buffer, words = file.read(8), None
    if len(buffer) == 8 and struct.unpack("<I", buffer[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", buffer[4:])[0]
        data = file.read(size)
        if len(data) != size:
            raise ValueError("the archive ends within its dictionary")
        if data.startswith(zstandard.FRAME_HEADER):
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        words, buffer = zstandard.ZstdCompressionDict(data), b""
    reader = zstandard.ZstdDecompressor(dict_data=words)
    while buffer := buffer or file.read(READ_BYTES):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not (buffer := buffer or file.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(buffer))
            buffer = frame.unused_data if frame.eof else b""
        if data := b"".join(parts):
            yield data


def with_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Adds refers_to: of the rows with equal payloads, the largest id, for all but that row itself.

    Equal means the same length, SHA-1 and a further 64-bit hash.
    """
    payload = F.col(payload_col)
    rows = pages.withColumn("content", F.concat_ws(
        "-", F.sha1(payload), F.octet_length(payload).cast("string"), F.hex(F.xxhash64(payload))))
    groups = written(rows.filter(F.octet_length(payload_col) >= LEAST_REVISIT_BYTES).groupBy("content")
                     .agg(F.max(id_col).alias("refers_to"), F.count("*").alias("rows")).filter("rows > 1"), "equal-payloads")
    return with_group_value(rows, groups, "content", "refers_to", F.xxhash64(id_col, "url")).withColumn(
        "refers_to", F.when(F.col(id_col) != F.col("refers_to"), F.col("refers_to"))).drop("content")


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record per row into new archives in the shared folder; gives their paths and numbers of records.

    A task starts another archive whenever one has reached `archive_bytes` of records.
    Null pages have empty payloads.  A row whose id is null is always a response, as is every
    row that carries the largest id of its group.  Other columns of `pages` are not read.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(
        F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    folder = run_dir(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (record(None if pd.isna(r.page_id) else int(r.page_id), r.url, bytes(r.payload),
                          None if pd.isna(r.refers_to) else int(r.refers_to), date)
                   for batch in batches for r in batch.itertuples())
        store, top = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        store.create_dir(top, recursive=True)
        for first in records:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(posixpath.join(top, name), compression=None) as out:
                count = write_archive(chain([first], records), out, archive_bytes)
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})

    return written(with_revisits(rows, "page_id", "payload").mapInPandas(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in column `path`; without `payloads` that column stays null."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
                fs.LocalFileSystem(), path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as file:
                for data in read_archive(file):
                    rows.append(parse_record(data) | ({} if payloads else {"payload": None}))
                    size += len(rows[-1]["payload"] or b"") + 1000
                    if size >= BATCH_BYTES:
                        yield _frame(rows)
                        rows, size = [], 0
            if rows:
                yield _frame(rows)

    return archives.select("path").mapInPandas(read, RECORDS)


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every page and reads the archives back: length, digest and kind of each page's record."""
    archives = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
